"""Line removal, winnowing, piece encoding, token counts and quality scores against plain versions."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from goldmart.llm import token_counts
from goldmart.llm.lines import drop_common_lines, keep_bitmaps
from goldmart.llm.pieces import default_model, encode_pieces, read_model
from goldmart.llm.quality import AGAIN, END, fit_quality, quality_score, train, word_features
from goldmart.llm.queries import common_line_removal, piece_encoding, quality_scores, winnowed_fingerprints
from goldmart.llm.token_counts import PATTERN, count_tokens, read_ranks, tokens_before
from goldmart.llm.winnowing import LAST, POSITION_BITS, fingerprint_edits, winnow

BLANKS = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lines_kept(docs, min_docs=5, min_chars=40):
    """``docs`` (id, text) without shared lines, by dictionaries; equal ids are one document."""

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))

    holders = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(-1 if doc_id is None else doc_id)
    common = {k: max(ids) for k, ids in holders.items() if len(k) >= min_chars and len(ids) >= min_docs}
    return [[x for x in (text or "").split("\n") if common.get(key(x), doc_id) == (-1 if doc_id is None else doc_id) or key(x) not in common] for doc_id, text in docs]


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_shared_lines_that_cross_ranges(spark, parts):
    shared = ["A line that many of the documents in here share", "ÄÖÜ " * 11, "another line that five documents hold, no more"]
    docs = [(i, "\n".join([f"own line number {i}, long enough to be compared", f" {shared[0].upper()}\t", shared[1], shared[0], "short"])) for i in range(60)]
    docs += [(100 + i, f"{shared[2]}\n{shared[2]}") for i in range(5)] + [(200 + i, "a line that only four documents hold, so it stays") for i in range(4)]
    docs += [(300, None), (301, ""), (302, "\n"), (None, shared[0]), (None, "x"), (5, docs[5][1]), (5, shared[0])]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("keep", F.lit(1)).withColumn("_id", F.lit(2)).withColumn("id", F.lit(3))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        found = sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["text"], r["_dropped_lines"]) for r in drop_common_lines(df).collect())
        bitmap = keep_bitmaps(df).where("id = 3").first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = [(-1 if i is None else i, "\n".join(kept), len((t or "").split("\n")) - len(kept)) for (i, t), kept in zip(docs, lines_kept(docs))]
    assert found == sorted(expected)
    assert np.unpackbits(np.frombuffer(zlib.decompress(bitmap["keep"]), np.uint8), count=5).tolist() == [1, 0, 0, 0, 1]


def test_shared_lines_of_whole_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        expected = [(i or -1, len((t or "").split("\n")), len((t or "").split("\n")) - len(k), sha("\n".join(k))) for (i, t), k in zip(docs, lines_kept(docs))]
        assert sorted((r[0] or -1, *r[1:]) for r in common_line_removal(spark, folder).collect()) == sorted(expected)
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_edited_texts_and_their_likeness(spark, small_dir):
    docs = sorted(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    found = {r["doc_id"]: r for r in winnowed_fingerprints(spark, small_dir).collect()}
    assert len(found) == len(docs)
    by_text = {}
    for (doc_id, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        n, cut = len(text), len(text) // 4
        assert (found[doc_id]["n_chars"], found[doc_id]["edited_sha256"]) == (n, sha(text[: n - cut] + after[:cut]))
        assert by_text.setdefault(text, found[doc_id]["fingerprint"]) == found[doc_id]["fingerprint"]
    assert np.median([r["near_edited"] for r in found.values()]) > 0.5
    assert np.median([r["near_next"] for r in found.values()]) < 0.05


def test_marks_are_the_rightmost_minima_of_every_window(spark):
    texts = [" ".join(np.random.default_rng(i).choice(list("abc"), n)) for i, n in enumerate((0, 1, 4, 5, 6, 12, 13, 40, 200))]
    rows = winnow(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "marks", 5, 8).collect()
    # One word more than a window's reach gives every hash by itself.
    hashes = [r["marks"] for r in winnow(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "marks", 5, 1).collect()]
    for row, every in zip(rows, hashes):
        grams = [(m >> POSITION_BITS, LAST - (m & LAST)) for m in every]
        windows = [grams[i : i + 8] for i in range(max(1, len(grams) - 7))]
        chosen = {min(w, key=lambda g: (g[0], -g[1])) for w in windows}
        assert {(m >> POSITION_BITS, LAST - (m & LAST)) for m in row["marks"]} == chosen


def test_likeness_of_every_edited_text(spark, odd_dir):
    for r in winnowed_fingerprints(spark, odd_dir).collect():
        own, edited = ({m >> POSITION_BITS for m in map(int, r[c].strip("[]").split(","))} for c in ("fingerprint", "edited_fingerprint"))
        assert r["near_edited"] == pytest.approx(len(own & edited) / len(own | edited))


def test_short_and_unspaced_texts_are_recognised(spark):
    # Made-up texts: Chinese characters drawn at random, encoded data, and nine or ten words.
    rng = np.random.default_rng(5)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9000, 300))) for _ in range(2)]
    texts += [rng.bytes(200).hex(), rng.bytes(200).hex(), "one two three four five six seven eight nine", "ten eleven twelve more words are here and now again"]
    found = fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r["near_edited"] > 0.1 and r["near_next"] < 0.1 for r in found)


def test_next_document_of_odd_rows(spark):
    rows = [(4, None), (2, "abcdefgh"), (2, "abcdefgh"), (None, "xy"), (9, "12345678")]
    found = fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string").withColumn("marks", F.lit("other"))).collect()
    assert sorted((r["doc_id"] or 0, r["edited"]) for r in found) == [(0, "xy"), (2, "abcdef"), (2, "abcdefab"), (4, ""), (9, "123456xy")]
    assert fingerprint_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert fingerprint_edits(spark.createDataFrame([(1, "abcd")], "doc_id long, text string")).first()["edited"] == "abca"


ODD_TEXTS = [None, "", " ", "  two  blanks ", "ﬁ ① é́ 日本語 🙂\n\ttab", "</s><s><unk>", "\x00\x01", "▁a▁", "word " * 50_000]


def test_piece_encoding_is_the_library_s(spark, small_dir):
    sp = SentencePieceProcessor(model_file=default_model())
    docs = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    for r in piece_encoding(spark, small_dir).collect():
        ids = sp.encode(docs[r["doc_id"]] or "", add_eos=True)
        assert tuple(r)[1:4] == (len(ids), sha(" ".join(map(str, ids))), sha(sp.decode(ids)))
        assert r["spanned_bytes"] == len((docs[r["doc_id"]] or "").encode())


def test_piece_spans_point_at_the_original_text(spark):
    sp = SentencePieceProcessor(model_file=default_model())
    df = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    for r in encode_pieces(df, read_model()).collect():
        data = (ODD_TEXTS[r["doc_id"]] or "").encode()
        assert r["ids"] == sp.encode(data.decode(), add_eos=True)
        assert r["starts"][0] == 0 and r["ends"][-1] == len(data)
        for i, start, end in zip(r["ids"], r["starts"], r["ends"]):
            if not sp.is_byte(i) and not sp.is_control(i):
                assert data[start:end].decode() in (sp.id_to_piece(i).replace("▁", " "), sp.id_to_piece(i).replace("▁", " ")[1:], sp.id_to_piece(i), sp.id_to_piece(i)[1:])
    assert encode_pieces(df.limit(0), read_model()).count() == 0


@pytest.mark.parametrize("rule", ["first", "last", "share"])
def test_section_tokens_add_up_to_the_document(spark, rule):
    import base64

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_ranks().splitlines())}
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame([(i, t, "head\n\n\n") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, field string")
    rows = count_tokens(df, read_ranks(), ("field", "text"), rule=rule).collect()
    for i, text in enumerate(ODD_TEXTS):
        whole = "head\n\n\n\n" + (text or "")
        own = sorted((r["start_byte"], r["end_byte"], r["tokens"]) for r in rows if r["doc_id"] == i)
        assert sum(t for *_, t in own) == pytest.approx(len(encoding.encode_ordinary(whole)))
        assert own[0][0] == 0 and own[-1][1] == len(whole.encode()) and all(a[1] == b[0] for a, b in zip(own, own[1:]))
    assert count_tokens(df.limit(0), read_ranks()).count() == 0


def test_long_runs_of_blanks_are_encoded(spark, monkeypatch):
    ranks, runs = read_ranks(), ["\n", " ", " \n", "\u3000"]
    texts = [f"{a}{run * n}{b}" for run in runs for n in (9, 10, 11, 40) for a in ("", "word", "!") for b in ("", "next", "7", "?", "\x1c")]
    expected = [token_counts.encode(text, ranks) for text in texts]
    monkeypatch.setattr(token_counts, "_LONG_RUNS", regex.compile(r"\p{White_Space}{10,}"))
    assert [token_counts.encode(text, ranks) for text in texts] == expected
    long = spark.createDataFrame([(1, "a" + "\n" * 1_100_000 + "b"), (2, " " * 1_100_000)], "doc_id long, text string")
    tokens = {r["doc_id"]: r["t"] for r in count_tokens(long, ranks).groupBy("doc_id").agg(F.sum("tokens").alias("t")).collect()}
    assert tokens[1] > 500_000 and tokens[2] > 1000


def test_tokens_of_every_line(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("doc_id < 40")
    rows = {(r["doc_id"], r["section"]): r["tokens"] for r in count_tokens(docs, read_ranks()).collect()}
    encoding, *_ = token_counts._encoding(read_ranks())
    for doc_id, text in docs.select("doc_id", "text").collect():
        counts, line = Counter(), 0
        for token in encoding.encode_ordinary(text):
            counts[doc_id, line] += 1  # a token belongs to the line of its first byte
            line += encoding.decode_single_token_bytes(token).count(b"\n")
        found = {key: n for key, n in rows.items() if key[0] == doc_id and n}
        assert found == dict(counts)


def test_who_gets_a_token_that_crosses_a_border():
    ends, at = np.array([2, 6, 7]), np.array([0, 4, 7])
    assert np.diff(tokens_before(at, ends, "first")).tolist() == [2, 1]
    assert np.diff(tokens_before(at, ends, "last")).tolist() == [1, 2]
    assert np.diff(tokens_before(at, ends, "share")).tolist() == [1.5, 1.5]


def test_quality_on_held_out_documents(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    labels = dict(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").collect())
    rows = [r for r in quality_scores(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 and 0 <= r["score"] <= 1 for r in rows)
    for label in (0, 1):
        of_label = [r["predicted"] == label for r in rows if labels[r["doc_id"]] == label]
        assert len(of_label) > 50 and np.mean(of_label) > 0.95


def test_scores_are_the_softmax_of_a_text_s_average_vector(spark):
    model = train(["good words here", "a calm day"] * 5, [1, 0] * 5, buckets=1000)
    texts = ["", "good good words", "a day of good words here", "日本語 unseen", "calm " * 1000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, score in df.select("text", quality_score(F.col("text"), model)).collect():
        words = text.split()
        words += [AGAIN for a, b in zip(words, words[1:]) if a == b] + [END]
        average = np.mean([model.vectors[f] for w in words for f in word_features(w, 1000)], axis=0)
        odds = np.exp(average @ model.output)
        assert score == pytest.approx(odds[1] / odds.sum(), abs=1e-5)


def test_quality_of_odd_texts_and_without_labels(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    model = train(["good words here"] * 5 + ["BAD BAD BAD"] * 5, [1] * 5 + [0] * 5)
    scores = [r[0] for r in df.select(quality_score(F.col("text"), model)).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    empty = fit_quality(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int"))
    assert df.select(quality_score(F.col("text"), empty)).distinct().collect() == [(0.5,)]
