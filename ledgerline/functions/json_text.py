"""Canonical text of a document's ``Messages`` value.

The warehouse stores the messages as JSON text the way the document database
prints it: object keys shorter first, then by code point; ', ' and ': ' as
separators; non-ASCII characters as lower-case \\uXXXX escapes. Re-serialising
arbitrary JSON in that form is not expressible with Spark's JSON functions, so
it is a small Arrow-batched helper that runs once per document, before the
document's series are exploded into points."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ledgerline.functions.metric_fields import JSON_LIMITS

# Ship this module's code to the Python workers with the function, so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _ordered(value):
    if isinstance(value, dict):
        return {k: _ordered(value[k]) for k in sorted(value, key=lambda k: (len(k), k))}
    if isinstance(value, list):
        return [_ordered(v) for v in value]
    return value


def canonical_json(text: str | None) -> str | None:
    """Re-print one JSON text in the warehouse's canonical form."""
    if text is None:
        return None
    return json.dumps(_ordered(json.loads(text)), ensure_ascii=True)


@pandas_udf(T.StringType())
def _canonical_json_udf(texts: pd.Series) -> pd.Series:
    cache: dict[str, str] = {}
    out = []
    for t in texts:
        if t is None:
            out.append(None)
            continue
        if t not in cache:
            cache[t] = canonical_json(t)
        out.append(cache[t])
    return pd.Series(out, dtype=object)


def messages_text(raw_messages: Column, document: Column) -> Column:
    """Text of the document's ``Messages``: '[]' when absent, 'null' when null.

    ``raw_messages`` is the compact JSON text Spark read for the field, null
    both when the key is absent and when its value is null; only for those
    rows is the document's key list consulted to tell them apart. A string
    value is read without its quotes; it gets them back, so that the string
    "123" is not taken for a number."""
    field = F.from_json(document, "Messages variant", JSON_LIMITS)["Messages"]
    is_string = document.rlike(r'"Messages"\s*:\s*"') & (F.schema_of_variant(field) == "STRING")
    quoted = F.regexp_replace(F.to_json(F.array(raw_messages)), r"^\[|\]$", "")
    raw_messages = F.when(is_string, quoted).otherwise(raw_messages)
    absent_or_null = F.when(
        F.array_contains(F.json_object_keys(document), F.lit("Messages")), F.lit("null")
    ).otherwise(F.lit("[]"))
    return F.when(raw_messages.isNull(), absent_or_null).otherwise(_canonical_json_udf(raw_messages))


def message_descriptions(message: Column) -> Column:
    """The distinct ``Description`` texts of the objects in a document's list of messages,
    given as its canonical text, in which no object repeats a key.

    Messages that are not a list, and descriptions that are not text, give none."""
    messages = F.try_variant_get(F.from_json(message, "variant", JSON_LIMITS), "$", "array<variant>")
    is_text = lambda m: F.schema_of_variant(F.try_variant_get(m, "$.Description", "variant")) == "STRING"
    texts = F.transform(F.filter(messages, is_text), lambda m: F.try_variant_get(m, "$.Description", "string"))
    return F.array_distinct(F.coalesce(texts, F.array().cast("array<string>")))
