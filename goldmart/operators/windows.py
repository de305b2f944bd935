"""``lead()`` over the rows of one key without gathering them in one task.

A window over all rows of a key sends them to a single task. Here the distinct
values of each key are aggregated first, which Spark combines before it
shuffles, and only they meet in a window. All rows of a value but the last one
are followed by the same value; the last one is followed by the next value.
Rows that are equal in all columns are counted and repeated at the end, so the
result depends on the rows alone and never on the order they are read in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lead_by_key(df: DataFrame, key: Column, value: str, ties: list[str], out: str) -> DataFrame:
    """``df`` with ``out`` = ``lead(value) OVER (PARTITION BY key ORDER BY value, ties)``, nulls first.

    Null keys form one group. Rows equal in key, value and ties are ordered by
    their other columns.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_key", key)
    rows = rows.withColumn("_place", F.struct(*ties, *(c for c in df.columns if c not in ties)))
    values = rows.groupBy(F.col("_key").alias("_same_key"), F.col(value).alias("_same_value")).agg(F.max("_place").alias("_last"))
    by_value = Window.partitionBy("_same_key").orderBy(F.col("_same_value").asc_nulls_first())
    following = values.withColumn("_next", F.lead("_same_value").over(by_value))
    same = F.col("_key").eqNullSafe(F.col("_same_key")) & F.col(value).eqNullSafe(F.col("_same_value"))
    joined = rows.join(following, same).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    is_last = F.col("_place").eqNullSafe(F.col("_last")) & (F.col("_copy") == F.col("_copies"))
    return joined.select(*df.columns, F.when(is_last, F.col("_next")).otherwise(F.col(value)).alias(out))
