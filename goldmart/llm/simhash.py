"""Near-duplicate texts by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found through a lower bound of their
distance: counting the set bits of every 2-bit segment maps a fingerprint to a
point on a small grid, and two fingerprints are at least as many bits apart as
their points are in Manhattan distance. The grid's 32 coordinates are dealt
into parts so that two fingerprints within the limit differ in one bit at most
in one part at least. There they lie on the same point with equal bits, or one
step apart along one segment with equal bits in all others. Those equal bits
belong to the cell, so cells stay small however many fingerprints there are.
Joining each cell with the one a step below finds every pair, and an exact bit
count confirms it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldmart.llm.components import name_components
from goldmart.llm.tables import stored

SEED = 42


def text_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Majority of the shingle hashes' bits, as a signed 64-bit integer; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column of a text column; null counts as a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    """

    @F.pandas_udf("bigint")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return fingerprints(F.coalesce(text, F.lit("")).cast("binary"))


def _cells(fingerprint: Column, parts: int) -> tuple[Column, Column]:
    """The cells that a fingerprint lies in, and for each the one a step below it (null where there is none).

    Each part gives a cell of all its bits, which counts as its own neighbour,
    and for each of its segments a cell of that segment's count and the bits of
    the others.
    """
    bounds = [32 * i // parts for i in range(parts + 1)]
    own, below = [], []
    for part, (first, last) in enumerate(zip(bounds, bounds[1:])):
        bits = F.shiftrightunsigned(fingerprint, 2 * first).bitwiseAND(F.lit((1 << 2 * (last - first)) - 1))
        whole = F.struct(F.lit(part << 8 | 255).alias("segment"), F.lit(0).cast("long").alias("count"), bits.alias("others"))
        own.append(whole)
        below.append(whole)
        for i in range(last - first):
            count = F.bit_count(bits.bitwiseAND(F.lit(3 << 2 * i))).cast("long")
            segment, others = F.lit(part << 8 | i).alias("segment"), bits.bitwiseAND(F.lit(~(3 << 2 * i))).alias("others")
            own.append(F.struct(segment, count.alias("count"), others))
            below.append(F.when(count > 0, F.struct(segment, (count - 1).alias("count"), others)))
    return F.array(*own), F.array_compact(F.array(*below))


def close_fingerprints(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Every pair ``(a, b)`` of the distinct ``fingerprint`` values that differ in 1 to ``max_bits`` bits, once."""
    own, below = _cells(F.col("fingerprint"), max(2, max_bits // 2 + 1))
    low = fingerprints.select(F.col("fingerprint").alias("b"), F.explode(own).alias("cell")).select("b", F.xxhash64("cell.*").alias("cell"))
    high = fingerprints.select(F.col("fingerprint").alias("a"), F.explode(below).alias("cell")).select("a", F.xxhash64("cell.*").alias("cell"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Spark judges a side's size by the table it comes from; its cells are many times that, too many to broadcast.
    return high.join(low.hint("merge"), "cell").where(near & (F.col("a") != F.col("b"))).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``(id, text_hash, fingerprint, root, component_id)`` for each row; ``root`` is the group's least fingerprint."""
    fingerprint = simhash(F.col(text_col), shingle_words).alias("fingerprint")
    marked = stored(docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_hash"), fingerprint), "simhash")
    nodes = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("smallest")), "simhash")
    links = close_fingerprints(nodes, max_bits)
    labels = name_components(nodes.withColumnRenamed("fingerprint", "node"), links).withColumnRenamed("node", "fingerprint")
    return marked.join(labels, "fingerprint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for each row of ``docs``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked,
    and ``component_id`` is the smallest id reachable through links. Equal
    fingerprints meet as one node, so copies cost nothing beyond their row.
    Rows without an id keep a null id and take the component of their text.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_bits).select(id_col, "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The row with the smallest id of each group of near duplicates, with its columns as they are.

    Different texts may share an id or have none: each group still keeps one
    row, and a row without an id only where the whole group lacks them.
    """
    groups = _grouped(docs, "doc_id", "text", shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    chosen = groups.groupBy("root").agg(first).select(F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash"))
    # Rows are packed, so their other columns can have any name.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("doc_key"), F.xxhash64("text").alias("doc_hash"))
    kept = rows.join(chosen, F.col("doc_key").eqNullSafe(F.col("id")) & (F.col("doc_hash") == F.col("hash")), "left_semi")
    return kept.dropDuplicates(["doc_key", "doc_hash"]).select(*(F.col("doc")[c].alias(c) for c in docs.columns))
