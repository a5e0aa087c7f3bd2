"""Name-matching keys and readable labels for test names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (Unicode-aware)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def key_underscore(c: Column | str) -> Column:
    """Match key (a): trimmed, lower-cased, each single space becomes '_'."""
    return F.regexp_replace(F.lower(strip_ws(c)), " ", "_")


def key_spaces(c: Column | str) -> Column:
    """Match key (b): trimmed, lower-cased, each whitespace run collapsed to one space."""
    return F.regexp_replace(F.lower(strip_ws(c)), r"(?U)\s+", " ")


def key_alnum(c: Column | str) -> Column:
    """Match key (c): lower-cased, keeping only ASCII a-z and 0-9."""
    return F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]", "")


def tester_aliases(normalised: Column | str) -> Column:
    """The alias family of a normalised tester, operation, source or station name.

    A name is its own alias; names mentioning rf, sub or final (or equal to ft) also answer to the
    site's common spellings of that tester family.
    """
    n = _col(normalised)
    rf = F.when(n.contains("rf"), F.array(F.lit("rf"), F.lit("rf tester")))
    sub = F.when(n.contains("sub"), F.array(F.lit("sub fct"), F.lit("sub-assy"), F.lit("sub assy")))
    fin = F.when(n.contains("final") | (n == "ft"), F.array(F.lit("final fct"), F.lit("ft")))
    empty = F.array().cast("array<string>")
    return F.array_distinct(
        F.concat(F.array(n), F.coalesce(rf, empty), F.coalesce(sub, empty), F.coalesce(fin, empty))
    )


def candidate_keys(c: Column | str) -> Column:
    """For a non-blank name: its normalised form first, then its other aliases alphabetically."""
    n = key_spaces(c)
    others = F.array_sort(F.array_except(tester_aliases(n), F.array(n)))
    return F.when(n.isNotNull() & (n != ""), F.concat(F.array(n), others)).otherwise(
        F.array().cast("array<string>")
    )


def readable_label(c: Column | str) -> Column:
    """Readable test label: ``a_b_c_d`` becomes ``A b - c d``.

    The name is trimmed and split on '_', empty parts dropped. The first part gets an upper-case
    first character, the second follows after a space, the rest after a dash.
    """
    t = strip_ws(c)
    parts = F.filter(F.split(t, "_"), lambda p: p != "")
    first = F.try_element_at(parts, F.lit(1))
    head = F.concat(F.upper(F.substring(first, 1, 1)), F.substring(first, 2, 1 << 30))
    second = F.try_element_at(parts, F.lit(2))
    rest = F.array_join(F.slice(parts, 3, 1 << 30), " ")
    n = F.size(parts)
    return (
        F.when(n == 0, t)
        .when(n == 1, head)
        .when(n == 2, F.concat(head, F.lit(" "), second))
        .otherwise(F.concat(head, F.lit(" "), second, F.lit(" - "), rest))
    )
