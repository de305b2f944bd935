"""Prefix tree of conversations against a walk over every prefix of every conversation."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from goldmart.llm.queries import conversation_prefixes


def expected_nodes(conversations):
    """Result rows for ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    rows = set()
    for node, convs in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add(
            (
                min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                sum(not children[n] for n in subtree), saved, hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


def found_nodes(spark, rows, ids):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("other"))
    found = conversation_prefixes(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return [tuple(r) for r in found.collect()]


def test_stored_conversations(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    told = defaultdict(list)
    for c, turn, role, text in rows:
        told[c].append((turn is not None, turn or 0, role or "", text or ""))
    found = found_nodes(spark, [tuple(r) for r in rows], [])
    assert len(found) == len(set(found))
    assert set(found) == expected_nodes({c: [t[2:] for t in sorted(turns)] for c, turns in told.items()})


def test_shared_beginnings_copies_and_silence(spark):
    # Made-up conversations: copies, proper prefixes, the same text under another role, and none at all.
    a, b, c = ("user", "say one two"), ("assistant", "one two"), ("user", "")
    told = {9: [a, b], 10: [a, b], 2: [a, b, a], 30: [a], 4: [("system", "say one two"), b], 5: [c], 6: [], 70: [a, b, a, b], 71: [a, b, a, b]}
    rows = [(i, n, *turn) for i, turns in told.items() for n, turn in enumerate(turns)]
    rows[-1] = (71, 3, "assistant", "one two")
    rows += [(None, 1, "user", "lost")]
    rows = [(i, n, role, None if text == "" else text) for i, n, role, text in rows]
    found = found_nodes(spark, rows, [6, 9])
    assert len(found) == len(set(found)) and set(found) == expected_nodes(told)
    assert found_nodes(spark, [], []) == []
    assert len(found_nodes(spark, [], [3])) == 1


def test_many_copies_of_one_conversation(spark):
    told = {i: [("user", "hello there"), ("assistant", "hi")] if i % 3 else [("user", f"number {i}")] for i in range(25_000)}
    rows = [(i, n, *turn) for i, turns in told.items() for n, turn in enumerate(turns)]
    found = {r[0]: r for r in found_nodes(spark, rows, []) if r[1] == 2}
    ends = ",".join(str(i) for i in told if i % 3)
    copies = sum(1 for i in told if i % 3)
    assert found == {1: (1, 2, 1, copies, 0, 1, copies - 1, hashlib.sha256(ends.encode()).hexdigest())}
