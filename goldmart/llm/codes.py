"""Short codes for vectors by product quantization.

Vectors are cut into equal parts, and every part is replaced by the number of
the nearest entry in a codebook of its own, so a vector takes one byte a part.
Components are whole numbers, which makes distances and averages exact and
results independent of how the rows are laid out.

The nearest entry is found by slicing and intersecting. For each dimension the
entries are sorted by their coordinate, and every prefix of that order has a
bit mask of its entries. A radius around a point cuts a range from each order;
the two masks at its ends give the range's entries, and the ranges of all
dimensions ANDed leave the entries in the box around the point. Only their
distances are computed. Once the nearest of them is no farther than the
radius, nothing outside the box can be nearer; otherwise the radius widens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldmart.llm.tables import stored

#: Components stop at this many units either way, which keeps squared distances within a long.
LIMIT = 1 << 24
#: Components compared at a time, over all candidates of a block of points.
BLOCK = 1 << 19


class Codebook:
    """Entries of one part, sorted and masked for the search."""

    def __init__(self, entries: np.ndarray):
        n = np.arange(len(entries))
        bits = np.zeros((len(n), -(-len(n) // 64)), "<u8")
        bits[n, n // 64] = np.uint64(1) << (n % 64).astype("u8")
        order = np.argsort(entries, axis=0, kind="stable")
        self.entries, self.sorted = entries, np.take_along_axis(entries, order, 0)
        self.masks = np.zeros((entries.shape[1], len(n) + 1, bits.shape[1]), "<u8")
        self.masks[:, 1:] = np.bitwise_or.accumulate(bits[order.T], axis=1)
        # A vector is about as far from its entry as entries are from each other.
        squares = (entries.astype(float) ** 2).sum(1)
        apart = squares[:, None] + squares - 2.0 * entries @ entries.T + np.diag(np.full(len(n), float(LIMIT)))
        self.radius = int(np.sqrt(max(np.median(apart.min(1)), 0))) + 1 if len(n) else 1

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Bit masks of the entries that differ from each point by its ``radius`` at most in every dimension."""
        found = np.full((len(points), self.masks.shape[2]), ~np.uint64(0), "<u8")
        for at, coordinates, masks in zip(points.T, self.sorted.T, self.masks):
            first = np.searchsorted(coordinates, at - radius, "left")
            found &= masks[first] ^ masks[np.searchsorted(coordinates, at + radius, "right")]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry (the lowest of equally near ones) and its squared distance for each point."""
        block = max(BLOCK // self.entries.size, 1)
        found = [self._nearest(points[at : at + block]) for at in range(0, len(points), block)]
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        number, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        todo, radius = np.arange(len(points)), np.full(len(points), self.radius)
        while len(todo):
            inside = np.unpackbits(self.within(points[todo], radius).view(np.uint8), axis=1, bitorder="little")
            row, entry = np.nonzero(inside)
            apart = ((points[todo[row]] - self.entries[entry]) ** 2).sum(1)
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            least = np.repeat(np.minimum.reduceat(apart, starts), np.diff(starts, append=len(row))) if len(row) else apart
            best = np.flatnonzero(apart == least)
            best = best[np.diff(row[best], prepend=-1) > 0]
            number[todo[row[best]]], distance[todo[row[best]]] = entry[best], apart[best]
            wider = 2 * radius
            wider[row[best]] = np.sqrt(apart[best]).astype(np.int64) + 1
            done = np.zeros(len(todo), bool)
            done[row[best]] = apart[best] <= radius[row[best]] ** 2
            todo, radius = todo[~done], wider[~done]
        return number, distance


def whole_components(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null or holds a null, NaN or infinity."""
    finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    units = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(LIMIT)), F.lit(-LIMIT))).cast("int"))
    return F.when(finite, units)


def _points(column: pa.Array, parts: int) -> np.ndarray:
    """A column of component lists as an array of (part, row, component)."""
    flat = column.flatten().to_numpy().astype(np.int64)
    return flat.reshape(len(column), parts, -1).transpose(1, 0, 2)


def _averages(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after every entry has moved to the average of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(book) for book in codebooks]
        totals = np.zeros((parts, entries, width + 1), np.int64)  # the last one counts
        for batch in filter(len, batches):
            for total, book, points in zip(totals, books, _points(batch["units"], parts)):
                np.add.at(total, book.nearest(points)[0], np.insert(points, width, 1, axis=1))
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], ["place", "total"])

    found = vectors.select("units").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total"))
    totals = np.zeros(codebooks.size + parts * entries, np.int64)
    for place, total in found.collect():  # as many rows as the codebooks have components
        totals[place] = total
    totals = totals.reshape(parts, entries, width + 1)
    n = totals[..., -1:]
    return np.where(n > 0, totals[..., :-1] // np.maximum(n, 1), codebooks)


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks ``[part, entry, component]`` for ``vectors (id, units)``, learned from all rows.

    They start as the vectors with the smallest ids (null ids last, equal ids
    by their components). Entries without any part stay where they are. There
    are fewer entries only where there are fewer vectors.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "units").select("units").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _averages(vectors, books)
    return books


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` as ``(row, code, error)``, and the codebooks that the codes point into.

    ``row`` holds the other columns of ``vectors``, ``code`` one byte a part,
    and ``error`` the squared distance of the vector from what its code stands
    for, in units of 1/1024. Vectors that are null or hold a null, NaN or
    infinite component are left out. Components beyond 16,384 count as 16,384,
    and shorter vectors are filled up with zeros, as are all where the longest
    cannot be cut into equal ``parts``.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte a part: entries must be 1 to 256")
    others = [c for c in vectors.columns if c != vector_col]
    units = vectors.select(F.struct(*others).alias("row"), F.col(id_col).alias("id"), whole_components(F.col(vector_col)).alias("units"))
    units = stored(units.where("units is not null"), "codes")
    longest = max(units.agg(F.max(F.size("units"))).first()[0] or 0, 1)
    width = -(-longest // parts) * parts
    filled = units.withColumn("units", F.concat("units", F.array_repeat(F.lit(0), F.lit(width) - F.size("units"))))
    codebooks = fit_codebooks(filled, parts, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(book) for book in codebooks]
        for batch in filter(len, batches):
            numbers, errors = zip(*(book.nearest(points) for book, points in zip(books, _points(batch["units"], parts))))
            codes = pa.array([code.tobytes() for code in np.stack(numbers, 1).astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row"], codes, pa.array(sum(errors))], ["row", "code", "error"])

    row = filled.schema["row"].dataType.simpleString()
    return filled.select("row", "units").mapInArrow(encode, f"row {row}, code binary, error long"), codebooks


def with_group_error(coded: DataFrame, group: Column) -> DataFrame:
    """``coded`` with ``group_error``, the sum of ``error`` over rows of equal ``group`` (nulls are equal; null beyond a long)."""
    keyed = stored(coded.withColumn("group", group), "codes")
    sums = keyed.groupBy(F.col("group").alias("same")).agg(F.try_sum("error").alias("group_error"))
    return keyed.join(sums, F.col("group").eqNullSafe(F.col("same"))).drop("group", "same")
