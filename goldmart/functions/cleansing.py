"""Column expressions shared by the cleansing rules.

All helpers return built-in Spark column expressions, so they stay inside
whole-stage code generation and need no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 blanks only; NULL stays NULL.

    Spark's ``trim`` removes the ASCII space and nothing else, so a no-break
    space or a tab inside or around the text survives, as the cleansing rules
    require.
    """
    return F.trim(_col(col))


def code_matches(col: Column | str, letter: str) -> Column:
    """True when a raw code equals ``letter`` the way the source system compares.

    The source database ignores trailing blanks and case in comparisons, but a
    leading blank makes the values differ: ``'s '`` matches ``S``, ``' S'`` does not.
    """
    return F.upper(F.rtrim(_col(col))) == F.lit(letter.upper())


def code_matches_trimmed(col: Column | str, letter: str) -> Column:
    """True when the code, stripped of blanks on both sides, equals ``letter`` ignoring case."""
    return F.upper(strip_spaces(col)) == F.lit(letter.upper())


def decode(col: Column, mapping: dict[str, str], default: str = "n/a") -> Column:
    """CASE expression mapping normalised codes to labels, ``default`` otherwise (NULL included)."""
    expr = None
    for code, label in mapping.items():
        cond = col == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def yyyymmdd_to_date(col: Column | str) -> Column:
    """Turn an integer yyyymmdd into a date.

    NULL when the number is NULL, not positive, not exactly eight digits or not
    a real calendar day (``20231340``, ``20230229``). Computed with integer
    arithmetic and ``make_date``, which is only reached for a valid month and
    day, so no text is formatted or parsed per value and nothing fails under
    ANSI mode.
    """
    c = _col(col)
    year, month, day = F.floor(c / 10000).cast("int"), (F.floor(c / 100) % 100).cast("int"), (c % 100).cast("int")
    eight_digits = (c >= F.lit(10_000_000)) & (c <= F.lit(99_999_999))
    month_ok = month.between(1, 12)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(
        eight_digits & month_ok,
        F.when((day >= 1) & (day <= days_in_month), F.make_date(year, month, day)),
    )


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
