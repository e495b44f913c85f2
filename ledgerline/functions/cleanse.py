"""Cleansing of free-typed text columns: fill, upper-case, whole-value remap."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import settings


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_unknown(c: Column | str, default: str = settings.UNKNOWN) -> Column:
    """Replace null with ``default``; an empty string stays empty."""
    return F.coalesce(_col(c), F.lit(default))


def upper_case(c: Column | str) -> Column:
    """Upper-case with full Unicode case mapping (so 'ß' becomes 'SS'); no trimming."""
    return F.upper(_col(c))


def remap_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass through."""
    c = _col(c)
    if not mapping:
        return c
    (first, value), *others = mapping.items()
    expr = F.when(c == F.lit(first), F.lit(value))
    for k, v in others:
        expr = expr.when(c == F.lit(k), F.lit(v))
    return expr.otherwise(c)


def cleanse_value(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Fill, upper-case, then remap: the fixed order of the cleansing rules."""
    return remap_values(upper_case(fill_unknown(c)), mapping)


def cleanse_columns(df: DataFrame,
                    rules: Mapping[str, Mapping[str, str]] = settings.SHIPMENT_CLEANSE_RULES
                    ) -> DataFrame:
    """Apply :func:`cleanse_value` to every configured column in one projection."""
    return df.withColumns({name: cleanse_value(name, mapping) for name, mapping in rules.items()})
