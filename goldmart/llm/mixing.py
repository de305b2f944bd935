"""Mixing of sources to target shares of a training set, with a limit on repetition.

Targets come from water-filling: every source gets its share by weight, none
more than it can give in the allowed epochs, and what capped sources leave
over goes to the others by weight. A source is then taken a whole number of
times, plus once more for a seeded choice of its documents that makes up the
rest of the target.

The choice is made on the counts of documents of each size, a small table even
for a huge source, from the largest size down. What rounding leaves over at
one size is passed on to the smaller ones, so a source ends within about one
small document of its target. Documents of one size are then picked by a
seeded order that no single task has to sort.
"""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldmart.operators.keys import dense_key


def count_words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sizes: dict, weights: dict, max_epochs: float = 3.0) -> dict[object, float]:
    """Target size of each source: together the sum of ``sizes`` where the limit allows it.

    A source stops at ``max_epochs`` times its size; its excess is shared among
    the others by weight until none is above its limit.
    """
    total, limit = sum(sizes.values()), {s: max_epochs * n for s, n in sizes.items()}
    full: set = set()
    while True:
        left = total - sum(limit[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        targets = {s: limit[s] if s in full else left * weights[s] / weight for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > limit[s]}
        if not above:
            return targets
        full |= above


def _choose(source: pd.DataFrame, seed: int) -> pd.DataFrame:
    """How many documents of each size of one source to take once more, so that their words add up to ``share`` of all."""
    source = source.sort_values("size", ascending=False)
    share, left, owed, extra = float(source["share"].iloc[0]), int((source["size"] * source["n"]).sum()), 0.0, []
    for size, n, first in zip(source["size"].tolist(), source["n"].tolist(), source["first"].tolist()):
        left -= size * n
        wanted = share * size * n + owed
        if size == 0:
            extra.append(round(share * n))
            continue
        # Smaller documents can still make up for anything between these bounds.
        low, high = math.ceil((wanted - (1 - share) * left) / size), math.floor((wanted + share * left) / size)
        taken = math.floor(wanted / size + random.Random(f"{seed} {first}").random())
        taken = min(max(taken, low), high) if low <= high else round(wanted / size)
        extra.append(min(max(taken, 0), n))
        owed = wanted - extra[-1] * size
    return source.assign(extra=extra)[["first", "extra"]]


def mix_sources(
    docs: DataFrame, weights: dict, size_col: str = "size", source_col: str = "source", max_epochs: float = 3.0, seed: int = 7
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (both of the row's source) and ``repeats``, how often the mix takes the row.

    ``weights`` has a weight for each value of ``source_col``, null (None)
    included, and so bounds the number of sources. ``docs`` should be narrow:
    join the texts afterwards. The same rows and seed give the same choice
    however the rows are laid out; rows equal in all columns are
    interchangeable. Columns of ``docs`` named like a result are replaced.
    """
    # Sizes of all sources: one row for each key of ``weights``.
    sizes = {r[0]: int(r[1] or 0) for r in docs.groupBy(source_col).agg(F.sum(size_col)).collect()}
    targets = water_fill(sizes, weights, max_epochs)
    rows = [(s, n, float(targets[s]), min(targets[s] / n, max_epochs) if n else 0.0) for s, n in sizes.items()]
    kind = f"_source {docs.schema[source_col].dataType.simpleString()}, source_size long, target double, epochs double"
    sources = docs.sparkSession.createDataFrame(rows, kind)

    # Rows are numbered by source, size and seeded hash: a row's place among those of its size is its number less the first.
    kept = [c for c in docs.columns if c not in ("source_size", "target", "repeats")]
    drawn = docs.select(
        F.struct(*kept).alias("doc"), F.col(source_col).alias("source"), F.col(size_col).alias("size"), F.xxhash64(F.lit(seed), *kept).alias("draw")
    )
    numbered = dense_key(drawn, ["source", "size", "draw"], "number")
    same_size = numbered.groupBy("source", "size").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    known = same_size.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    counts = known.select("source", "size", "n", "first", (F.col("epochs") - F.floor("epochs")).alias("share"))
    extra = counts.groupBy("source").applyInPandas(lambda source: _choose(source, seed), "first long, extra long")
    chosen = known.join(extra, "first").withColumnsRenamed({"source": "_source", "size": "_size"})
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    once_more = (F.col("number") - F.col("first") < F.col("extra")).cast("long")
    repeats = (F.floor("epochs") + once_more).alias("repeats")
    return numbered.join(chosen, same).select(*(F.col("doc")[c].alias(c) for c in kept), "source_size", "target", repeats)
