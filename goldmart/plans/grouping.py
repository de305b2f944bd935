"""Grouping by text the way the source system compares it.

Texts that differ only in letter case or trailing blanks form one group; the
group is shown with its smallest spelling, so repeated runs show the same one.
Rows are first summed up by the text as written, which Spark does by hashing
before it shuffles; only the distinct spellings are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldmart.functions.tsql import fold


def group_by_text(df: DataFrame, text_cols: list[str], keys: list[str] = (), **sums: Column) -> DataFrame:
    """``df`` grouped by the folded ``text_cols`` (plus plain ``keys``), with ``sums``.

    ``sums`` are aggregates whose parts add up: sums and counts. Output
    columns: ``keys``, then ``text_cols`` in their smallest spelling, then the
    sums.
    """
    written = df.groupBy(*keys, *text_cols)
    written = written.agg(*(total.alias(name) for name, total in sums.items())) if sums else df.select(*keys, *text_cols).distinct()
    folded = [fold(c).alias(f"_g_{i}") for i, c in enumerate(text_cols)]
    grouped = written.groupBy(*keys, *folded).agg(*(F.min(c).alias(c) for c in text_cols), *(F.sum(name).alias(name) for name in sums))
    return grouped.select(*keys, *text_cols, *sums)


def distinct_text(df: DataFrame, text_cols: list[str]) -> DataFrame:
    """Distinct values of ``text_cols`` under the source-system comparison."""
    return group_by_text(df, text_cols)
