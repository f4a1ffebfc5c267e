"""Strict, JVM-side parsers for raw feed text.

Every parser returns a pair ``(value, ok)``: ``value`` is the typed column and
``ok`` is false exactly when the text is present but cannot be read as that
type, so callers can both type a record and name the first failing field.
All work stays in built-in expressions (no Python UDF), so it runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _missing(raw: Column) -> Column:
    return raw.isNull() | (raw == "")


def parse_key(raw: Column) -> Column:
    """Record key: ASCII digits only and within bigint range, else NULL."""
    return F.when(raw.rlike(DIGITS), raw.try_cast("bigint"))


def parse_int(raw: Column, missing_as=0) -> tuple[Column, Column]:
    """Reference id: absent or '' give ``missing_as``; an integer within bigint range is taken as it is."""
    value = F.when(_missing(raw), F.lit(missing_as).cast("bigint")).when(
        raw.rlike(INTEGER_TEXT), raw.try_cast("bigint"))
    return value, _missing(raw) | value.isNotNull()


def parse_decimal(raw: Column, missing_as=None, precision: int = 18, scale: int = 4) -> tuple[Column, Column]:
    """Decimal with an optional '.' fraction; ',' or other text fails."""
    dtype = f"decimal({precision},{scale})"
    missing = F.lit(missing_as).cast(dtype)
    value = F.when(_missing(raw), missing).when(raw.rlike(DECIMAL_TEXT), raw.try_cast(dtype))
    ok = _missing(raw) | value.isNotNull()
    return value, ok


def parse_date(raw: Column) -> tuple[Column, Column]:
    """Calendar date written yyyy-MM-dd; absent or '' give NULL."""
    value = F.when(raw.rlike(DATE_TEXT), raw.try_cast("date"))
    return value, _missing(raw) | value.isNotNull()


def parse_instant(raw: Column) -> tuple[Column, Column]:
    """ISO-8601 instant with 'Z' or an offset; absent or '' give NULL."""
    value = F.when(raw.rlike(INSTANT_TEXT), raw.try_cast("timestamp"))
    return value, _missing(raw) | value.isNotNull()


def text_or_empty(raw: Column) -> tuple[Column, Column]:
    """Free text kept exactly as written; an absent value becomes ''."""
    return F.coalesce(raw, F.lit("")), F.lit(True)
