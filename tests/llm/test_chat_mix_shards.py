"""Chat formatting, source mixing and sharding: round trips, targets and balance."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from statistics import median

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from goldmart.llm.chat import BEGIN, END, escape, fold, format_conversations, read_back, render, unescape
from goldmart.llm.mixing import mix_sources, water_fill
from goldmart.llm.queries import balanced_document_shards, formatted_conversations, source_mix
from goldmart.llm.shards import admitted_shares, balanced_shards, plan_groups, propagate

# Made-up chat texts, built from pieces that look like a template's marks.
TEXTS = st.lists(st.sampled_from(["<", "[", "\\", "/", "s>", "INST]", "SYS>", "</s>", "<s>", "\n", "a", "é"])).map("".join)


@given(st.lists(st.tuples(TEXTS, TEXTS)))
def test_reading_back_gives_the_same_turns(messages):
    formatted, _ = render(messages)
    assert read_back(formatted) == messages
    assert formatted.count(BEGIN) == formatted.count(END) == len(messages)


@given(TEXTS)
def test_escape_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(mark in escape(text) for mark in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_fold_of_streams_edits_and_regenerations(spark):
    # A made-up chat log.
    log = [
        ("message", None, "user", "Hi"),
        ("message", None, "assistant", "Hel"),
        ("delta", None, "", "lo"),
        ("regenerate", None, "", "Good "),
        ("delta", None, "", "day"),
        ("message", None, "user", "Tell"),
        ("message", None, "assistant", "No"),
        ("edit", 2, "", "Ask"),
        ("delta", None, "", "!"),
    ]
    expected = [("user", "Hi"), ("assistant", "Good day"), ("user", "Ask!")]
    assert fold(log) == expected
    rows = [(c, i, *event) for c in (1, 2, None) for i, event in reversed(list(enumerate(log)))] + [(5, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, seq long, kind string, target int, role string, text string")
    found = {r["conv_id"]: r for r in format_conversations(df.withColumn("loss", F.lit(0))).collect()}
    assert {c: read_back(r["formatted"]) for c, r in found.items()} == {1: expected, 2: expected, None: expected, 5: [("", "")]}
    assert [found[1]["formatted"][s["start"] : s["end"]] for s in found[1]["loss"]] == ["Good day"]
    assert format_conversations(df.limit(0)).count() == 0


def test_deltas_go_to_their_own_message():
    # A made-up chat log: an answer that begins with a delta, then deltas of two messages in turn.
    log = [
        ("message", None, "user", "Hi"),
        ("delta", None, "assistant", "Hel"),
        ("delta", None, "assistant", "lo"),
        ("message", None, "tool", "4"),
        ("delta", 1, "assistant", "!"),
        ("delta", 2, "tool", "2"),
    ]
    assert fold(log) == [("user", "Hi"), ("assistant", "Hello!"), ("tool", "42")]


def test_conversation_digests(spark, odd_dir):
    messages = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    turns = defaultdict(list)
    for r in messages.collect():
        turns[r["conv_id"]].append((r["turn"] if r["turn"] is not None else -1, r["role"] or "", r["text"] or ""))
    for r in formatted_conversations(messages).collect():
        own = sorted(turns.pop(r["conv_id"]))
        told = "".join(f"{role}\n{text}\n" for _, role, text in own)
        said = "".join(text for _, role, text in own if role == "assistant")
        assert tuple(r)[1:5] == (len(own), hashlib.sha256(told.encode()).hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest())
    assert not turns


def test_water_fill_caps_and_shares_again():
    assert water_fill({"a": 10, "b": 100, "c": 100}, {"a": 8, "b": 1, "c": 1}) == {"a": 30, "b": 90, "c": 90}
    assert water_fill({"a": 1, "b": 2, "c": 97}, {"a": 60, "b": 30, "c": 10}) == pytest.approx({"a": 3, "b": 6, "c": 91})
    assert water_fill({"a": 0, None: 5}, {"a": 1, None: 1}) == {"a": 0, None: 5}
    assert water_fill({}, {}) == {}


def test_mix_meets_every_target(spark, small_dir, odd_dir):
    # With ten documents a source, whole documents come within half a typical one; with fifty, within one percent.
    for folder, allowed in ((small_dir, lambda sizes, t: median(sizes) / 2), (odd_dir, lambda sizes, t: 0.01 * t)):
        rows = source_mix(spark, folder).collect()
        docs = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        taken, target, sizes = Counter(), {}, defaultdict(list)
        for r in rows:
            taken[docs[r["doc_id"]]] += r["taken"]
            target[docs[r["doc_id"]]] = r["target"]
            sizes[docs[r["doc_id"]]].append(r["size"])
            assert r["taken"] <= 3 * r["size"]
        assert all(abs(taken[s] - t) <= allowed(sizes[s], t) for s, t in target.items())
        words = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        whole = Counter()
        for i, n in words.items():
            whole[docs[i]] += n
        names = sorted(whole, key=lambda s: (s is None, s or ""))
        expected = water_fill(dict(whole), {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)})
        assert all((r["size"], r["source_size"]) == (words[r["doc_id"]], whole[docs[r["doc_id"]]]) for r in rows)
        assert target == pytest.approx(expected)
        assert sorted(rows, key=str) == sorted(source_mix(spark, folder).collect(), key=str)


def test_mix_of_odd_rows(spark):
    rows = [("a", 5)] * 40 + [("b", 1000)] + [(None, 7)] * 3 + [("c", 0)] * 4
    df = spark.createDataFrame(rows, "source string, size long").withColumn("first", F.lit("other"))
    found = mix_sources(df, {"a": 1, "b": 1, "c": 1, None: 1}).collect()
    assert len(found) == len(rows)
    assert {r["repeats"] for r in found if r["source"] is None} == {3}
    assert all(r["repeats"] == 0 for r in found if r["source"] == "c")
    assert mix_sources(df.limit(0), {}).count() == 0


def shard_counts(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[s]) for s in range(shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1


def test_shards_are_even_and_keep_equal_texts_together(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = balanced_document_shards(spark, folder).collect()
        shard_counts(rows, 16)
        groups = defaultdict(set)
        for r in rows:
            groups[r["text_crc32"], r["size"]].add(r["shard"])
        assert all(len(shards) == 1 for shards in groups.values())


def test_a_group_larger_than_a_shard_is_cut_as_little_as_possible(spark):
    rows = [("huge", i) for i in range(400)] + [(f"pair{i // 2}", i) for i in range(200)] + [(f"own{i}", i) for i in range(600)] + [(None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "text string, shard long").withColumnRenamed("shard", "number")
    found = balanced_shards(df, ["text"], 8).collect()
    shard_counts(found, 8)
    shards = defaultdict(set)
    for r in found:
        shards[r["text"]].add(r["shard"])
    assert len(shards["huge"]) <= 5
    assert sum(len(s) > 1 for text, s in shards.items() if text != "huge") <= 3
    assert balanced_shards(df.limit(0), ["text"], 8).count() == 0


def test_no_pair_is_cut_when_every_text_has_a_copy(spark):
    df = spark.range(32_000).select("id", (F.col("id") % 16_000).alias("text"))
    found = balanced_shards(df, ["text"], 16).collect()
    shard_counts(found, 16)
    shards = defaultdict(set)
    for r in found:
        shards[r["text"]].add(r["shard"])
    assert sum(len(s) > 1 for s in shards.values()) == 0


@given(st.data(), st.lists(st.integers(0, 200), min_size=1, max_size=8))
def test_groups_are_left_out_only_where_no_shard_has_room(data, room):
    homes = st.lists(st.integers(0, 9), min_size=len(room) + 1, max_size=len(room) + 1)
    sizes = data.draw(st.dictionaries(st.integers(2, 30), homes))
    for members, (stay, taken) in plan_groups(sizes, room).items():
        placed = sum(stay) + sum(taken)
        assert placed <= sum(sizes[members]) and min(stay + taken) >= 0
        assert all(kept == min(n, r // members) for kept, n, r in zip(stay, sizes[members], room))
        room = [r - (a + b) * members for r, a, b in zip(room, stay, taken)]
        assert min(room) >= 0 and (placed == sum(sizes[members]) or max(room) < members)


def test_full_shards_exchange_documents():
    assert admitted_shares({(0, 1): 10, (1, 0): 10}, [0, 0]) == [1, 1]
    assert admitted_shares({(0, 1): 10, (1, 0): 5}, [0, 0]) == pytest.approx([1, 0.5])
    assert admitted_shares({(0, 1): 10}, [0, 4]) == pytest.approx([1, 0.4])
    assert admitted_shares({}, [3]) == [1]


def test_propagation_gathers_groups(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    texts = spark.read.parquet(f"{folder}/documents.parquet").groupBy("text").agg(F.collect_list("doc_id").alias("ids"), F.count(F.lit(1)).alias("members"))
    linked = texts.where("members > 1").select(F.explode("ids").alias("row"), F.xxhash64("text").alias("group"), "members")
    drawn = linked.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(16)).cast("int"))

    def cut(df):
        return df.groupBy("group").agg(F.countDistinct("shard").alias("n")).where("n > 1").count()

    assert cut(drawn) > 10 and cut(propagate(drawn, [63] * 16)) == 0


def test_sizes_and_checksums_of_texts(spark, odd_dir):
    texts = dict(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())
    for r in balanced_document_shards(spark, odd_dir).collect():
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 1, zlib.crc32(data), "rows")
