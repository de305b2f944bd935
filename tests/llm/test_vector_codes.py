"""Vector codes against exhaustive search in plain Python integers."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from goldmart.llm.codes import LIMIT, Codebook, compress, whole_components
from goldmart.llm.queries import vector_codes


def nearest(point, book):
    distances = ((np.array(book) - np.array(point)) ** 2).sum(1).tolist()
    return min(zip(distances, range(len(book))))


def expected_codes(vectors, parts=4, entries=256, rounds=4):
    """``{id: (code, error)}`` and the codebooks for ``{id: vector}``."""
    units = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(units.values()))) // parts
    cut = {i: [u[p * width : (p + 1) * width] for p in range(parts)] for i, u in units.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for u in cut.values():
                members[nearest(u[p], book)[1]].append(u[p])
            for k, some in members.items():
                book[k] = [sum(x) // len(some) for x in zip(*some)]
    found = {}
    for i, u in cut.items():
        best = [nearest(part, book) for part, book in zip(u, books)]
        found[i] = ("".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best))
    return found, books


def test_codes_equal_exhaustive_search(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    usable = {r["vec_id"]: r for r in rows if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    expected, books = expected_codes({i: r["embedding"] for i, r in usable.items()}, rounds=4)
    by_label = defaultdict(int)
    for i, (_, error) in expected.items():
        by_label[usable[i]["label"]] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = {r["vec_id"]: tuple(r)[1:] for r in vector_codes(spark, odd_dir).collect()}
    assert found == {i: (*expected[i], by_label[usable[i]["label"]], digest) for i in expected}


@given(st.lists(st.lists(st.integers(-40, 40), min_size=3, max_size=3), min_size=1, max_size=130), st.lists(st.lists(st.integers(-90, 90), min_size=3, max_size=3), min_size=1, max_size=20))
def test_search_finds_the_first_nearest_entry(entries, points):
    numbers, distances = Codebook(np.array(entries)).nearest(np.array(points))
    assert list(zip(distances.tolist(), numbers.tolist())) == [nearest(p, entries) for p in points]


def test_vectors_of_all_kinds(spark):
    inf, nan = float("inf"), float("nan")
    vectors = [None, [1.0, None], [nan, 0.0], [0.0, inf], [-inf, 0.0], [-0.0001, 0.5], [1e30, -1e30], [], [0.25], [-0.0001, 0.5]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").withColumn("code", F.lit("other"))
    units = [r[0] for r in df.orderBy("vec_id").select(whole_components(F.col("embedding"))).collect()]
    assert units == [None] * 5 + [[-1, 512], [LIMIT, -LIMIT], [], [256], [-1, 512]]
    coded, books = compress(df, parts=2)
    found = {r["row"]["vec_id"]: (r["row"]["code"], len(r["code"]), r["error"]) for r in coded.collect()}
    assert found == {i: ("other", 2, 0) for i in range(5, 10)}
    assert books.shape == (2, 5, 1)
    assert compress(df.limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        compress(df, entries=257)


def test_codes_come_close_to_vectors(spark):
    # Made-up vectors around eight centres that differ in every part.
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 16))
    rows = [(i, (centres[i % 8] + rng.normal(scale=0.01, size=16)).tolist()) for i in range(400)]
    coded, _ = compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), entries=64)
    assert max(r["error"] for r in coded.collect()) < 16 * (1024 * 0.05) ** 2
