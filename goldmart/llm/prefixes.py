"""Prefix tree of conversations: what they share at their beginnings, and what sharing it would save.

Equal conversations are first collapsed into one sequence with a weight, so
thousands of copies cost as much as one. A prefix is known by a 128-bit hash
that grows message by message. Sequences that are a proper prefix of another
one are dropped by an anti-join; those left are the tree's leaves. All figures
of a node are then sums over the sequences that pass through it.

Sums over subtrees need no walk through the tree: each node belongs to the
sequence with the smallest id that passes through it, and what a sequence owns
is the end of its path. A running sum from the end of each path, added up over
the sequences at a node, counts every node below it once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldmart.llm.mixing import count_words
from goldmart.llm.tables import stored

KEY = ["high", "low"]


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth: the key of its prefix and of the one before, and the last message's words."""
    told = turns.where("conv_id is not null").select(
        "conv_id",
        F.lit(True).alias("told"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ids = conversations.select("conv_id").where("conv_id is not null").union(told.select("conv_id")).distinct()
    starts = ids.selectExpr("conv_id", "false", "null", "null", "null")
    in_order = Window.partitionBy("conv_id").orderBy("told", "turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = told.unionAll(starts).withColumn("depth", F.row_number().over(in_order) - 1)
    # A message's place is part of its hash, so the XOR of all hashes so far stands for their sequence.
    hashes = [F.xxhash64("depth", "role", "text"), F.xxhash64("text", "role", "depth")]
    keyed = numbered.withColumns({k: F.coalesce(F.bit_xor(F.when(F.col("told"), h)).over(so_far), F.lit(0)) for k, h in zip(KEY, hashes)})
    return keyed.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("depth").cast("long").alias("depth"),
        *KEY,
        *(F.lag(k).over(in_order).alias(f"parent_{k}") for k in KEY),
        count_words(F.col("text")).alias("words"),
        F.lead("depth").over(in_order).isNull().alias("ends"),
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix tree of ``turns (conv_id, turn, role, text)``, and where each conversation ends in it.

    Turns follow each other by ``turn`` (null first), then role and text; null
    roles and texts are empty. ``conversations (conv_id)`` may name some
    without turns, which end at the root. Rows without ``conv_id`` belong to no
    conversation and are left out.

    A node stands for the first ``depth`` messages of one or more
    conversations; its last message is number ``depth`` of conversation
    ``conv_id``, the smallest of them. Nodes are ``(high, low, conv_id, depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens)``, where
    ``saved_tokens`` says how many words of the subtree need no second
    encoding when every prefix is encoded once. Ends are ``(high, low, conv_id)``.
    """
    paths = stored(_paths(turns, conversations), "prefixes")
    ends = paths.where("ends").select(*KEY, "conv_id")
    sequences = stored(ends.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight")), "prefixes")

    # One path stands for all conversations that say the same.
    kept = stored(paths.join(sequences.select("conv_id", "weight"), "conv_id"), "prefixes")
    leaves = sequences.join(kept.where("not ends").select(*KEY).distinct(), KEY, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = kept.groupBy(*KEY).agg(
        F.min(F.struct("conv_id", "depth", "parent_high", "parent_low", "words")).alias("first"), F.sum("weight").alias("n_convs")
    )
    nodes = stored(nodes.select(*KEY, "first.*", "n_convs"), "prefixes")

    owned = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    to_end = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = kept.join(owned, ["conv_id", "depth"], "left").join(leaves, "conv_id", "left")
    none = F.lit(0).cast("long")
    shares = shares.select(*KEY, F.coalesce("leaf", none).alias("leaf"), F.coalesce(F.sum("saved").over(to_end), none).alias("saved"), none.alias("child"))
    children = nodes.where("depth > 0").select("parent_high", "parent_low", none, none, F.lit(1).cast("long"))
    sums = shares.unionAll(children).groupBy(*KEY).agg(
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    )
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    # A node may have very many children: this join comes last, where Spark can split their partition.
    found = stored(nodes.join(sums, KEY), "prefixes").join(parents, ["parent_high", "parent_low"], "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return found.select(*KEY, *columns), ends


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids that follow each other under one key, joined by commas: one row for each key and batch."""
    for batch in batches:
        rows = zip(*(c.to_pylist() for c in batch.columns))
        runs = [(*key, [r[2] for r in run]) for key, run in groupby(rows, itemgetter(0, 1))]
        high, low, ids = zip(*runs) if runs else ((), (), ())
        texts = [",".join(map(str, some)) for some in ids]
        yield pa.RecordBatch.from_arrays(
            [pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array([i[0] for i in ids], pa.int64()), pa.array(texts, pa.string())],
            [*KEY, "first", "text"],
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (high, low), run in groupby(rows, itemgetter(0, 1)):
        digest = hashlib.sha256(next(run)[3].encode())
        for row in run:
            digest.update(b"," + row[3].encode())
        yield pa.RecordBatch.from_pylist([{"high": high, "low": low, "ends_sha256": digest.hexdigest()}])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids that end at each node, joined by commas: ``(high, low, ends_sha256)``.

    Ids are sorted in ranges, so one node's many ids are spread over tasks and
    arrive at the digest as a few long texts, which stream through it.
    """
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = ends.repartitionByRange(parts, *KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
    texts = ranged.mapInArrow(_texts, "high long, low long, first long, text string")
    return texts.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(_digests, "high long, low long, ends_sha256 string")
