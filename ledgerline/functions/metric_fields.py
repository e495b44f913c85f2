"""Column expressions that read metric documents and turn raw points into
(local day, minutes) pairs. All are built-in Spark expressions, so they run
inside whole-stage code generation."""

from __future__ import annotations

from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline import settings

# Decimal or exponent notation, or the IEEE special words, with optional sign
# and surrounding white space: the text the pipeline accepts as a number.
NUMERIC_TEXT = (r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
                r"|[Nn][Aa][Nn]|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)\s*$")

# ISO 8601 date or date-time, optional fraction, optional offset or Z.
ISO_INSTANT = (r"^\d{4}-\d{2}-\d{2}"
               r"(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)?)?$")

# Documents may hold strings and nesting of any size.
JSON_LIMITS = {"maxStringLen": "2147483647", "maxNestingDepth": "100000"}

# The form that needs no rewriting: with seconds and a full offset.
_COMPLETE_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
_OFFSET_AT_END = r"(Z|z|[+-]\d{2}(:?\d{2})?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_json_fields(c: Column | str, strict: bool = False) -> Column:
    """Parse a document's text into its series list and raw ``Messages`` text.

    Keys are case-sensitive. Arrays are read as text elements, so a bad
    element stays a bad element instead of nulling the array. Malformed text
    reads as a document without series; with ``strict`` it raises instead.
    Strict parsing belongs on inputs that hold only documents: the optimizer
    may evaluate the parse before filters or anti-joins that drop rows."""
    options = {"mode": "FAILFAST"} if strict else {"mode": "PERMISSIVE"}
    return F.from_json(_col(c), settings.DOCUMENT_SCHEMA, {**JSON_LIMITS, **options})


def mark_text_true(series: Column, document: Column | str) -> Column:
    """Put quotes around the text "true" among the series' values, so that it differs from
    JSON's true, which reads as the same text. Only documents holding either are read again."""
    typed = F.from_json(_col(document), "MetricDataResults array<struct<Values array<variant>>>", JSON_LIMITS)["MetricDataResults"]

    def value(text: Column, kind: Column) -> Column:
        return F.when((text == "true") & (F.schema_of_variant(kind) == "STRING"), F.lit('"true"')).otherwise(text)

    marked = F.zip_with(series, typed, lambda s, t: F.when(s["Values"].isNull(), s).otherwise(
        s.withField("Values", F.zip_with(s["Values"], t["Values"], value))))
    return F.when(F.exists(series, lambda s: F.array_contains(s["Values"], "true")), F.coalesce(marked, series)).otherwise(series)


def default_if_empty(arr: Column | str) -> Column:
    """A missing, null or empty array becomes a one-element array holding null.

    A null timestamp element and '' are dated alike, and a null value and 0
    both read as 0, so one null stands for either filler."""
    arr = _col(arr)
    return F.when(F.size(arr) > 0, arr).otherwise(F.array(F.lit(None).cast("string")))


def pad_arrays(a: Column | str, b: Column | str, fill_a: Column, fill_b: Column) -> Column:
    """Pad the shorter of two arrays at its end so both have equal length; never truncate."""
    a, b = _col(a), _col(b)
    n = F.greatest(F.size(a), F.size(b))
    pad = lambda arr, fill: F.concat(arr, F.array_repeat(fill, n - F.size(arr)))
    return F.struct(pad(a, fill_a).alias("a"), pad(b, fill_b).alias("b"))


def normalize_instant_text(c: Column | str) -> Column:
    """Rewrite ISO 8601 text so that it always carries seconds and an offset.

    Text without an offset is read as UTC. The result casts to a timestamp
    the same way in any session time zone. Complete text, the usual case, is only looked at once."""
    text = s = _col(c)
    s = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2})$", "$1T00:00:00")
    s = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(?=$|[Zz+-])", "$1:00")
    s = F.regexp_replace(s, r"([+-]\d{2})(\d{2})$", "$1:$2")
    s = F.regexp_replace(s, r"(T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2})$", "$1:00")
    return F.when(text.rlike(_COMPLETE_INSTANT), text).when(s.rlike(_OFFSET_AT_END), s).otherwise(F.concat(s, F.lit("+00:00")))


def parse_instant(c: Column | str) -> Column:
    """Parse ISO 8601 text into an instant; an offset is honoured, none means UTC.

    Blank text gives null. Malformed text raises under ANSI mode (the default)."""
    s = F.nullif(_col(c), F.lit(""))
    return F.to_timestamp(normalize_instant_text(s))


def try_parse_instant(c: Column | str) -> Column:
    """Like :func:`parse_instant` but malformed text gives null."""
    s = F.nullif(_col(c), F.lit(""))
    return F.try_to_timestamp(normalize_instant_text(s))


def local_wall_time(ts: Column | str, zone: str = settings.REPORTING_ZONE) -> Column:
    """The wall-clock time of an instant in ``zone``, as a zoneless timestamp.

    Counted from the epoch: the session zone's own wall time is ambiguous when
    summer time ends."""
    seconds = (F.unix_micros(_col(ts).cast("timestamp")) / 1_000_000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_date(ts: Column | str, zone: str = settings.REPORTING_ZONE) -> Column:
    """Calendar date of an instant in ``zone`` (Jakarta's day turns at 17:00 UTC)."""
    return F.to_date(local_wall_time(ts, zone))


def utc_wall_time(ts: Column | str) -> Column:
    """An instant as a zoneless timestamp holding its UTC wall time."""
    return local_wall_time(ts, "UTC")


def run_local_date(run_ts: datetime, zone: str = settings.REPORTING_ZONE) -> date:
    """Local calendar date of a run instant; naive datetimes are taken as UTC."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return run_ts.astimezone(ZoneInfo(zone)).date()


def date_or_run_date(c: Column | str, run_ts: datetime, zone: str = settings.REPORTING_ZONE) -> Column:
    """Local date of a timestamp text; blank or null text takes the run's local date."""
    return F.coalesce(local_date(parse_instant(c), zone), F.lit(run_local_date(run_ts, zone)))


def is_numeric_text(c: Column | str) -> Column:
    """True for a number's text or numeric text, 'NaN' included; false for null."""
    return F.coalesce(_col(c).rlike(NUMERIC_TEXT), F.lit(False))


def number_or_zero(c: Column | str) -> Column:
    """Read a number or numeric text as a double, and JSON's true as 1; anything else, null included, is 0."""
    c = _col(c)
    return F.coalesce(F.when(is_numeric_text(c), F.trim(c).try_cast("double")).when(c == "true", 1.0), F.lit(0.0))


def ms_to_minutes(c: Column | str) -> Column:
    """Milliseconds to minutes: divide by 1000, then by 60, without rounding."""
    return _col(c) / F.lit(1000.0) / F.lit(60.0)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null so that averages skip it."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
