"""SimHash and vector near-duplicates against comparisons of all pairs."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from goldmart.llm.components import connected_components
from goldmart.llm.graph import build, close_pairs, linked_pairs, widened
from goldmart.llm.queries import simhash_near_duplicates
from goldmart.llm.simhash import close_fingerprints, near_duplicates, one_per_group
from goldmart.llm.vectors import near_vectors


def smallest_reachable(ids, linked):
    """Component of each id by plain search; ``linked(i, j)`` tells links between positions."""
    component = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if linked(i, j):
                a, b = component[i], component[j]
                component = [min(a, b) if c in (a, b) else c for c in component]
    least = {c: min(ids[i] for i in range(len(ids)) if component[i] == c) for c in set(component)}
    return [least[c] for c in component]


def fingerprint(text):
    """Bit by bit, as defined."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_of_whole_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    prints = [fingerprint(d["text"]) for d in docs]
    expected = smallest_reachable([d["doc_id"] for d in docs], lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_near_duplicates(spark, small_dir).collect()}
    assert found == {d["doc_id"]: (f"{p:016x}", c) for d, p, c in zip(docs, prints, expected)}


def test_every_close_pair_of_fingerprints_is_found_once(spark):
    rng = np.random.default_rng(1)
    values = {0, -1, 1 << 62, -(1 << 63)}
    for seed in rng.integers(-(1 << 63), 1 << 63, 60).tolist():
        values |= {seed, *(_flip(seed, rng.choice(64, k, False)) for k in (1, 2, 3, 4, 5) for _ in range(4))}
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = [tuple(sorted(r)) for r in close_fingerprints(df).collect()]
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert len(found) == len(set(found)) and set(found) == expected


def _flip(value, bits):
    for bit in bits.tolist():
        value ^= 1 << bit if bit < 63 else -(1 << 63)
    return value


def test_simhash_of_odd_rows(spark):
    rows = [(3, None, "x"), (1, "", "y"), (None, "  \n", "z"), (7, "One two THREE four", "a"), (9, "one  two three\tfour", None), (9, "one two three four", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted((r["doc_id"] or -1, r["component_id"]) for r in near_duplicates(docs).collect())
    assert found == [(-1, 1), (1, 1), (3, 1), (7, 7), (9, 7), (9, 7)]
    assert sorted(r["doc_id"] for r in one_per_group(docs).collect()) == [1, 7]
    assert one_per_group(docs).columns == docs.columns
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chain_star_and_loop(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(1, 40)]
    df = spark.createDataFrame([*chain, *star, (7, 7), (1, 500), (None, 3), (900, 901), (902, 901)], "a long, b long")
    found = dict(connected_components(df).collect())
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 1 for i in [*range(2, 40), 500]}, 901: 900, 902: 900}


def cosine(a, b):
    a, b = np.array(a, float), np.array(b, float)
    return a @ b / np.linalg.norm(a) / np.linalg.norm(b)


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for centre in rng.normal(size=(25, 12)):
        for _ in range(12):
            rows.append((len(rows), (centre + rng.normal(size=12) * rng.choice([0.05, 0.3])).tolist(), int(rng.integers(3))))
    rows += [(1000 + i, rows[5][1], rows[5][2]) for i in range(6)]
    odd = [(2000, None, 1), (2001, [0.0] * 12, 1), (2002, [1.0, None] * 6, 1), (2003, [float("nan")] * 12, 1), (2004, rows[5][1], None), (2005, [1.0], 1), (2006, [], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("n_links", F.lit("other"))
    exact = [(v, np.array(e, "f4"), label) for v, e, label in rows]
    linked = [[a is not b and a[2] == b[2] and cosine(a[1], b[1]) >= 0.93 for b in exact] for a in exact]
    component = smallest_reachable([r[0] for r in rows], lambda i, j: linked[i][j])
    expected = {r[0]: (sum(row), c, r[0] == c) for r, row, c in zip(rows, linked, component)} | {r[0]: (0, r[0], True) for r in odd}
    # Small shards: every vector queries several graphs.
    found = {r["vec_id"]: tuple(r)[1:] for r in near_vectors(df, shard_rows=40).collect()}
    assert found == expected
    assert near_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.02, 0.12, 1.0])
def test_graph_finds_links_in_groups_of_any_density(spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 32))
    vectors = (centres[rng.integers(20, size=3000)] + rng.normal(size=(3000, 32)) * spread).astype("f4")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    truth = vectors @ vectors.T >= 0.93
    found = np.zeros_like(truth)
    for q, r in close_pairs(build(vectors), vectors, 0.93):
        assert not found[q, r].any()
        found[q, r] = True
    assert not (found & ~truth).any()
    assert (found & truth).sum() >= 0.97 * truth.sum()


def test_every_vector_can_be_reached():
    rng = np.random.default_rng(6)
    dense = np.repeat(rng.normal(size=(3, 16)), 300, axis=0) + rng.normal(size=(900, 16)) * 0.01
    vectors = rng.permutation(np.vstack([dense, rng.normal(size=(100, 16))])).astype("f4")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for links in build(vectors).layers:
        reached, ahead = {len(links)}, {0}
        while ahead:
            reached |= ahead
            ahead = set(links[list(ahead)].ravel().tolist()) - reached
        assert reached == set(range(len(links) + 1))


def test_vectors_in_shards_that_are_searched_through_their_graphs(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(6000, 24))
    vectors[rng.permutation(6000)[:900]] = np.repeat(rng.normal(size=(300, 24)), 3, axis=0) + rng.normal(size=(900, 24)) * 0.1
    vectors = vectors.astype("f4")
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    unit = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1, keepdims=True)
    truth = (unit @ unit.T >= 0.93).sum(1) - 1
    found = np.array([r[1] for r in near_vectors(df, shard_rows=2500).orderBy("vec_id").collect()])
    assert (found <= truth).all() and found.sum() >= 0.99 * truth.sum() > 1000


def test_rare_links_between_large_shards_are_found_beside_dense_groups():
    rng = np.random.default_rng(1)

    def groups():
        return rng.normal(size=(12, 24))[rng.integers(12, size=5000)] + rng.normal(size=(5000, 24)) * 0.05

    sides, lone = [groups(), groups()], rng.normal(size=(200, 24))
    for side, noise in zip(sides, (0, 0.3)):
        side[rng.choice(5000, 200, False)] = lone + rng.normal(size=lone.shape) * noise
    a, b = ((s / np.linalg.norm(s, axis=1, keepdims=True)).astype("f4") for s in sides)
    truth = set(zip(*(x.tolist() for x in np.nonzero(a @ b.T >= 0.93))))
    found = [pair for q, r in linked_pairs(*(widened(build(x), 0.93) for x in (a, b)), 0.93) for pair in zip(q.tolist(), r.tolist())]
    assert 100 < len(truth) and len(found) == len(set(found)) and set(found) <= truth
    assert len(found) >= 0.98 * len(truth)


def test_different_texts_with_one_id_or_none_all_stay(spark):
    texts = [(None, "red apples fall early"), (None, "the sea is calm tonight"), (4, "nine old keys"), (4, "a long road north"), (2, "nine old keys")]
    docs = spark.createDataFrame(texts + texts[:1], "doc_id long, text string")
    kept = [tuple(r) for r in one_per_group(docs).collect()]
    assert len(kept) == 4 and set(kept) == {*texts} - {(4, "nine old keys")}
