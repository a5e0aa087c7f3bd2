"""Lenient text-to-number parsing as column expressions.

Values and limits arrive as text. A text is a number when, after optional surrounding whitespace,
it is an optionally signed decimal with an optional exponent, or ``inf``, ``infinity`` or ``nan`` in
any case. NaN is treated as missing; infinities are kept unless finiteness is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted number syntax (Java regex, case-insensitive).
NUMBER_PATTERN = r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_number(text: Column | str) -> Column:
    """The text's number; NaN and non-numbers give null, infinities are kept."""
    t = _col(text)
    parsed = F.when(t.rlike(NUMBER_PATTERN), F.trim(t).try_cast("double"))
    return F.when(F.isnan(parsed), F.lit(None).cast("double")).otherwise(parsed)


def as_limit(text: Column | str) -> Column:
    """Like ``as_number`` after turning decimal commas into points (limit sheets)."""
    return as_number(F.regexp_replace(_col(text), ",", "."))


def is_finite(x: Column | str) -> Column:
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def as_finite(x: Column | str) -> Column:
    """The number if finite, else null."""
    c = _col(x)
    return F.when(is_finite(c), c)


def truncate(x: Column | str) -> Column:
    """Truncation toward zero of a finite double, as a double."""
    c = _col(x)
    # From 2 ** 53 on every double is whole, and past 2 ** 63 floor and ceil would overflow.
    return F.when(F.abs(c) >= 2.0**53, c).when(c >= 0, F.floor(c).cast("double")).otherwise(F.ceil(c).cast("double"))


def shortest_decimal(x: Column | str) -> Column:
    """A double as its shortest round-trip decimal text, '.0' kept for whole numbers."""
    c = _col(x)
    return F.when(c.isNotNull(), c.cast("string"))
