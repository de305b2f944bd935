"""Removal of lines that many documents share, kept in one of them.

Only hashes of lines travel: they are range-partitioned and sorted by hash,
document and position, and each task streams over its range. A line found in
too many documents is dropped everywhere but in its first document of that
order, the one with the largest id. Ranges are cut by hash and document, so a
line that a third of all documents share is spread over many tasks; the few
lines that cross from one range to the next (two for each range at most) are
counted beforehand. What comes back is a compressed bitmap of kept lines for
each document that loses any, not its text.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from goldmart.sources.storage import checkpoint_root

LINES = "high long, low long, id long, text_key long, n_lines int, position int"
_key, _id = itemgetter(0, 1), itemgetter(2)


def _hashed_lines(text: bytes, min_chars: int) -> tuple[int, list[int], bytes]:
    """Number of lines, positions of the long ones, and the 128-bit hashes of their keys."""
    lines = text.split(b"\n")
    positions, hashes = [], []
    for i, line in enumerate(lines):
        key = line.strip().lower()
        if len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars:
            positions.append(i)
            hashes.append(xxhash.xxh3_128_digest(key))
    return len(lines), positions, b"".join(hashes)


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each line of at least ``min_chars`` code points of ``docs (id, text_key, text)``."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_hashed_lines(text, min_chars) for text in batch["text"].to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(positions) for _, positions, _ in found])
            hashes = np.frombuffer(b"".join(h for *_, h in found), ">i8").astype("<i8").reshape(-1, 2)
            counts = np.array([n for n, *_ in found], "i4")
            positions = np.array([i for _, each, _ in found for i in each], "i4")
            columns = [hashes[:, 0], hashes[:, 1], batch["id"].take(row), batch["text_key"].take(row), counts[row], positions]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["high", "low", "id", "text_key", "n_lines", "position"])

    return docs.mapInArrow(lines, LINES)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last line of a range, with the number of its documents there."""
    first = last = None
    for key, run in groupby(_rows(batches), _key):
        last = (*key, TaskContext.get().partitionId(), sum(1 for _ in groupby(run, _id)))
        first = first or last
    for edge in {first, last} - {None}:
        yield pa.RecordBatch.from_pylist([dict(zip(("high", "low", "part", "n_docs"), edge))])


def common_lines(ordered: DataFrame, min_docs: int) -> DataFrame:
    """Lines to drop: all lines of a key found in ``min_docs`` documents or more, except in its first document."""
    crossing = defaultdict(list)
    for high, low, part, n_docs in ordered.mapInArrow(_edges, "high long, low long, part long, n_docs long").collect():
        crossing[high, low].append((part, n_docs))
    crossing = {key: (min(parts)[0], sum(n for _, n in parts)) for key, parts in crossing.items() if len(parts) > 1}

    def dropped(rows: Iterator[tuple], part: int) -> Iterator[tuple]:
        for key, run in groupby(rows, _key):
            begins_in, n_docs = crossing.get(key, (part, 0))
            docs = (list(lines) for _, lines in groupby(run, _id))
            head = list(islice(docs, min_docs))
            if max(n_docs, len(head)) >= min_docs:
                for lines in head[begins_in == part :]:
                    yield from lines
                for lines in docs:
                    yield from lines

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = dropped(_rows(batches), TaskContext.get().partitionId())
        while some := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*some))[2:], (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                ["id", "text_key", "n_lines", "position"],
            )

    return ordered.mapInArrow(stream, "id long, text_key long, n_lines int, position int")


@F.pandas_udf(BinaryType())
def _bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
    def packed(n: int, positions: np.ndarray) -> bytes:
        keep = np.ones(n, bool)
        keep[positions] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([packed(n, positions) for n, positions in zip(n_lines, dropped)], dtype=object)


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """``(id, text_key, n_lines, n_dropped, keep)`` for each document that loses a line.

    A line is compared without ASCII white space at its ends and with A-Z
    lower-cased. Lines shorter than ``min_chars`` code points always stay.
    ``keep`` holds one bit for each line, packed and deflated. ``text_key``
    tells apart rows that share an id; such rows count as one document. Rows
    without an id count together as the document with the smallest id. A null
    text is one empty line.
    """
    checkpoint_root(docs.sparkSession)
    keyed = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(text_col).alias("text_key"),
        F.coalesce(text_col, F.lit("")).cast("binary").alias("text"),
    )
    order = [F.col("high"), F.col("low"), F.col("id").desc_nulls_last()]
    # The ranges are fixed by the checkpoint before the lines that cross them are counted.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _long_lines(keyed, min_chars).repartitionByRange(parts, *order)
    ordered = ranged.sortWithinPartitions(*order, "position").checkpoint()
    return (
        common_lines(ordered, min_docs)
        .groupBy("id", "text_key", "n_lines")
        .agg(F.collect_set("position").alias("dropped"))
        .select("id", "text_key", "n_lines", F.size("dropped").alias("n_dropped"), _bitmap("n_lines", "dropped").alias("keep"))
    )


@F.pandas_udf(StringType())
def _kept(text: pd.Series, keep: pd.Series) -> pd.Series:
    def lines(text: str, keep: bytes | None) -> str:
        if keep is None:
            return text
        each = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(each))
        return "\n".join(line for line, bit in zip(each, bits) if bit)

    return pd.Series([lines(*x) for x in zip(text, keep)], dtype=object)


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the kept text of every row (null becomes empty), and ``_dropped_lines``, how many lines it lost.

    A column of ``docs`` with that name is replaced.
    """
    kept = [c for c in docs.columns if c != "_dropped_lines"]
    # Rows are packed, so their other columns can have any name.
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(id_col).cast("long").alias("doc_key"), F.xxhash64(text_col).alias("doc_text_key"))
    same: Column = F.col("doc_key").eqNullSafe(F.col("id")) & (F.col("doc_text_key") == F.col("text_key"))
    joined = rows.join(keep_bitmaps(docs, id_col, text_col, **options), same, "left")
    text = _kept(F.coalesce(F.col("doc")[text_col], F.lit("")), F.col("keep")).alias(text_col)
    columns = [text if c == text_col else F.col("doc")[c].alias(c) for c in kept]
    return joined.select(*columns, F.coalesce("n_dropped", F.lit(0)).cast("long").alias("_dropped_lines"))
