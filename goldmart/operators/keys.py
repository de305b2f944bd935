"""Dense surrogate keys without a single-partition sort.

A global ``row_number()`` over an unpartitioned window moves every row into
one task. Here the rows are range-partitioned on the ordering columns, sorted
inside each partition and numbered locally; a tiny table of per-partition row
counts (one row per partition) gives each partition its offset. The ranged
and numbered rows are checkpointed first, so the sampled range boundaries and
the local numbers are fixed before the offsets are counted.

Keys that number rows in the order of their ids can be looked up without a row
for each id: 64 neighbouring ids share one, in which a bit marks every id that
exists. An id's key is that of the first, plus the number of rows in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldmart.sources.storage import checkpoint_root


def _order(cols: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def dense_key(df: DataFrame, order_cols: list[str | Column], key_name: str, num_partitions: int | None = None) -> DataFrame:
    """``df`` with a first column ``key_name`` numbering its rows 1..N in ``order_cols`` order.

    Rows equal in all ordering columns take consecutive numbers; pass enough
    columns to make the order total when the numbering must repeat exactly.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # The number of ranges comes from the session's setting: asking the plan for its partitions would run its joins.
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order(order_cols)
    part = F.spark_partition_id()
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", part)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    key = (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(key_name)
    return ranged.join(F.broadcast(offsets), "_part").select(key, *[F.col(c) for c in df.columns])


#: Blocks of keys up to this number are sent to every task, which takes some 60 MB; of more, Spark may shuffle both sides.
MOST_SENT_BLOCKS = 1_000_000


def sent_if_few(df: DataFrame, most: int) -> DataFrame:
    """``df``, to be sent to every task that joins it if it has up to ``most`` rows; of more, Spark decides by their size."""
    return F.broadcast(df) if df.count() <= most else df


def key_blocks(df: DataFrame, id_name: str, key_name: str) -> DataFrame:
    """Keys of the whole numbers in column ``id_name``, for :func:`with_keys`.

    ``key_name`` must number the rows without gaps in the order of their ids, as
    :func:`dense_key` does with ``id_name`` as its first column. An id may have several rows.
    """
    checkpoint_root(df.sparkSession)
    i = F.col(id_name).cast("bigint")
    ids = df.where(i.isNotNull()).groupBy(i.alias("_id")).agg(F.min(key_name).alias("_key"), (F.count(F.lit(1)) - 1).alias("_more"))
    place = _place(F.col("_id"))
    blocks = ids.groupBy(F.shiftright("_id", 6).alias("_block")).agg(
        F.bit_or(_shifted(1, place)).alias("_ids"),
        F.min("_key").alias("_first"),
        F.collect_list(F.when(F.col("_more") > 0, F.struct(place.alias("place"), F.col("_more").alias("more")))).alias("_repeats"),
    )
    return sent_if_few(blocks.checkpoint(), MOST_SENT_BLOCKS)


def _place(i: Column) -> Column:
    """Place of an id in its block, 0 to 63."""
    return i.bitwiseAND(F.lit(63)).cast("int")


def _shifted(bits: int, place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(bits).cast("bigint"), place)


def with_keys(df: DataFrame, id_name: str, blocks: DataFrame, key_name: str) -> DataFrame:
    """``df`` left-joined to the rows that ``blocks`` were made of, by id: with ``key_name``, and the columns of ``blocks``."""
    i = F.col(id_name).cast("bigint")
    place = _place(i)

    def repeats(which) -> Column:
        return F.aggregate(F.filter("_repeats", which), F.lit(0).cast("bigint"), lambda total, r: total + r["more"])

    before = F.bit_count(F.col("_ids").bitwiseAND(F.bitwise_not(_shifted(-1, place)))) + repeats(lambda r: r["place"] < place)
    first = F.col("_first") + before
    keys = F.sequence(first, first + repeats(lambda r: r["place"] == place))
    found = F.col("_ids").bitwiseAND(_shifted(1, place)) != 0
    joined = df.join(blocks, F.shiftright(i, 6) == F.col("_block"), "left")
    return joined.select("*", F.explode_outer(F.when(found, keys)).alias(key_name))
