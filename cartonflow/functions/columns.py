"""Reusable column expressions.

All helpers return ``Column`` objects made of built-in functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for NULL or the empty string."""
    c = col(c)
    return c.isNull() | (c == "")


def not_blank(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & (c != "")


def blank_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def first_non_blank(*cols: str | Column) -> Column:
    return F.coalesce(*[blank_to_null(c) for c in cols])


def is_number(c: str | Column) -> Column:
    """True when the text reads as a plain decimal number.

    Surrounding spaces and one leading sign are allowed; letters, exponents
    and inner signs are not.  NULL is not a number.
    """
    c = col(c)
    return F.coalesce(c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"), F.lit(False))


def digits_only(c: str | Column) -> Column:
    c = col(c)
    return F.coalesce(c.rlike(r"^[0-9]+$"), F.lit(False))


def substr_if_long(c: str | Column, pos: int, length: int) -> Column:
    """``substring`` that is NULL when the text does not reach ``pos``."""
    c = col(c)
    return F.when(F.length(c) >= pos, F.substring(c, pos, length))


def last_chars(c: str | Column, n: int) -> Column:
    """Last ``n`` characters, NULL when the text is shorter than ``n``."""
    c = col(c)
    return F.when(F.length(c) >= n, F.substring(c, -n, n))


def site_of(code: str | Column) -> Column:
    """Shipping site: GE or GW as given, anything else AV."""
    code = col(code)
    return F.when(code.isin("GE", "GW"), code).otherwise(F.lit("AV"))


def outbound_carton(prefix: str = "") -> Column:
    return (F.col(prefix + "lpn_type") == 1) & (F.col(prefix + "inbound_outbound_indicator") == "O")


def ts(value) -> Column:
    """Timestamp literal without time zone."""
    return F.lit(value).cast("timestamp_ntz")
