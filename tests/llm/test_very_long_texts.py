"""Texts of some million characters, in many words and in one, beside a short one."""

import pytest
from pyspark.sql import functions as F

from goldmart.llm.chat import format_conversations, read_back
from goldmart.llm.licenses import license_finds
from goldmart.llm.lines import drop_common_lines
from goldmart.llm.mixing import count_words
from goldmart.llm.shards import balanced_shards
from goldmart.llm.simhash import near_duplicates
from goldmart.llm.winnowing import fingerprint_edits

TEXTS = {1: "many words\n" * 150_000 + "mit license", 2: "x" * 2_000_000, 3: "short", 4: "many words\n" * 150_000 + "mit license"}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")


def test_lines_and_words(docs):
    assert {r["doc_id"]: r["text"] for r in drop_common_lines(docs).collect()} == TEXTS
    assert dict(docs.select("doc_id", count_words(F.col("text"))).collect()) == {1: 300_002, 2: 1, 3: 1, 4: 300_002}


def test_copies(docs):
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == {1: 1, 2: 2, 3: 3, 4: 1}
    shards = {r["doc_id"]: r["shard"] for r in balanced_shards(docs, ["text"], 2).collect()}
    assert shards[1] == shards[4] != shards[2] == shards[3]


def test_fingerprints(docs):
    likeness = {r["doc_id"]: r["near_edited"] for r in fingerprint_edits(docs).collect()}
    assert set(likeness) == set(TEXTS) and all(0 <= n <= 1 for n in likeness.values()) and likeness[1] > 0.2


def test_licence_at_the_very_end(docs):
    found = {r["doc_id"]: [p["start"] for p in r["phrases"]] for r in license_finds(docs).collect()}
    assert found == {1: [300_000], 2: [], 3: [], 4: [300_000]}


def test_one_long_message(spark):
    log = spark.createDataFrame([(1, 0, "message", None, "user", TEXTS[1])], "conv_id long, seq long, kind string, target int, role string, text string")
    assert read_back(format_conversations(log).first()["formatted"]) == [("user", TEXTS[1])]
