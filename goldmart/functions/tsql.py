"""Column expressions with the source database's arithmetic and comparison rules.

The warehouse was first written for a database whose default comparison
ignores letter case and trailing blanks, whose integer division truncates
toward zero, and whose month and year differences count calendar boundaries.
These helpers express each rule once with built-in Spark functions, so every
query that depends on them stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fold(col: Column | str) -> Column:
    """Comparison form of a text: trailing U+0020 blanks removed, lower case.

    Two texts are equal in the source system exactly when their folded forms
    are equal; leading blanks still count. Used as join and grouping key.
    """
    return F.lower(F.rtrim(_col(col)))


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Number of month boundaries crossed from ``start`` to ``end``.

    31 January to 1 February is 1, unlike Spark's ``months_between``.
    """
    s, e = _col(start), _col(end)
    return (F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))


def year_diff(start: Column | str, end: Column | str) -> Column:
    """Number of year boundaries crossed from ``start`` to ``end``."""
    return F.year(_col(end)) - F.year(_col(start))


def int_div(num: Column | str, den: Column | str) -> Column:
    """Whole-number division truncated toward zero; NULL when the divisor is 0 or NULL.

    Exact for every ``bigint`` (no detour through floating point).
    """
    n, d = _col(num), _col(den)
    return F.when(d != 0, F.call_function("div", n.cast("bigint"), d.cast("bigint")))


def int_avg(col: Column | str) -> Column:
    """Aggregate: sum of the non-NULL values divided by their count, truncated toward zero."""
    c = _col(col)
    return int_div(F.sum(c), F.count(c))


def concat_nn(*cols: Column | str) -> Column:
    """Concatenate texts reading NULL parts as empty text (the source system's CONCAT)."""
    return F.concat(*[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def percent_text(value: Column | str, digits: int = 2) -> Column:
    """Percentage text: ``value`` rounded half away from zero, trailing zeros and point dropped, then ``%``.

    96.456 gives ``96.46%``, 96.5 gives ``96.5%``, 96.0 gives ``96%``; NULL gives ``%``.
    """
    v = _col(value)
    text = F.when(v.isNotNull(), F.format_string(f"%.{digits}f", F.round(v, digits)))
    text = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    text = F.when(text == F.lit("-0"), F.lit("0")).otherwise(text)
    return F.concat(F.coalesce(text, F.lit("")), F.lit("%"))
