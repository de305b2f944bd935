"""Text preparation jobs as functions of ``(spark, source_dir)`` over the corpus tables in ``source_dir``."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from goldmart.llm.chat import format_conversations, read_back, unescape
from goldmart.llm.codes import compress, with_group_error
from goldmart.llm.licenses import certainty, license_finds
from goldmart.llm.lines import drop_common_lines
from goldmart.llm.mixing import count_words, mix_sources
from goldmart.llm.pieces import decode_pieces, encode_pieces, read_model
from goldmart.llm.prefixes import end_digests, prefix_tree
from goldmart.llm.quality import fit_quality, held_out, quality_score
from goldmart.llm.shards import balanced_shards
from goldmart.llm.simhash import near_duplicates
from goldmart.llm.tables import stored
from goldmart.llm.token_counts import count_tokens, read_ranks
from goldmart.llm.vectors import near_vectors
from goldmart.llm.winnowing import fingerprint_edits, mark_positions


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document in hex, and the smallest document it is linked with."""
    found = near_duplicates(_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def common_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document has and loses because many documents share them, and a digest of what stays."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long")
    kept = drop_common_lines(docs.withColumn("n_lines", lines))
    return kept.select("doc_id", "n_lines", F.col("_dropped_lines").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))


def source_weights(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1)) -> dict:
    """Weights that repeat ``cycle`` over the sources of ``docs`` in code point order, null last."""
    names = sorted((r[0] for r in docs.select("source").distinct().collect()), key=lambda s: (s is None, s or ""))
    return {name: cycle[i % len(cycle)] for i, name in enumerate(names)}


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the training mix takes of each document, for sources weighted 5, 2, 1 in turn."""
    docs = _table(spark, source_dir, "documents")
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    mixed = mix_sources(stored(sized, "mixing"), source_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def balanced_document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of equal counts that keep equal texts together."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = balanced_shards(docs, ["text_hash", "text_crc32", "size"], shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def winnowed_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    found = fingerprint_edits(_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.col("marks").cast("string").alias("fingerprint"),
        F.col("edited_marks").cast("string").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
        # Marks carry their positions: a mark at the same place in both texts says how far they are the same.
        F.array_max(mark_positions(F.array_intersect("marks", "edited_marks"))).alias("same_until_word"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document from a classifier trained on the labelled ones that are not held out."""
    docs = _table(spark, source_dir, "documents")
    model = fit_quality(docs, _table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def piece_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to, and the bytes that the pieces span."""
    model = read_model()
    encoded = encode_pieces(_table(spark, source_dir, "documents"), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(decode_pieces(F.col("ids"), model), 256).alias("decoded_sha256"),
        (F.element_at("ends", -1) - F.element_at("starts", 1)).cast("long").alias("spanned_bytes"),
    )


def line_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of each document."""
    return count_tokens(_table(spark, source_dir, "documents"), read_ranks())


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of all embeddings of equal label with a cosine of 0.93 or more."""
    return near_vectors(_table(spark, source_dir, "embeddings"))


_DIGESTS = (
    StructType()
    .add("n_turns", LongType())
    .add("turns_sha256", StringType())
    .add("loss_chars", LongType())
    .add("loss_sha256", StringType())
    .add("formatted_chars", LongType())
)


@F.pandas_udf(_DIGESTS)
def _read_back_digests(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(formatted, loss):
        turns = read_back(text)
        learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
        told = "".join(f"{role}\n{said}\n" for role, said in turns)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (told, learned)]
        rows.append((len(turns), digests[0], len(learned), digests[1], len(text)))
    return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Format every conversation of ``messages (conv_id, turn, role, text)`` and digest what reading the result back gives."""
    events = messages.select(
        "conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), F.lit(None).cast("int").alias("target"), "role", "text"
    )
    return format_conversations(events).select("conv_id", _read_back_digests("formatted", "loss").alias("d")).select("conv_id", "d.*")


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-byte code of every embedding, its error and that of its label, and a digest of the codebooks."""
    coded, codebooks = compress(_table(spark, source_dir, "embeddings").select("vec_id", "label", "embedding"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_group_error(coded, F.col("row.label")).select(
        "row.vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        F.col("group_error").alias("label_error"),
        F.lit(digest).alias("codebooks_sha256"),
    )


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every prefix that ``turns`` of ``conversations`` begin with, what sharing it saves, and a digest of the ids that end there."""
    nodes, ends = prefix_tree(turns, conversations)
    none = hashlib.sha256(b"").hexdigest()
    found = nodes.join(end_digests(ends), ["high", "low"], "left").drop("high", "low")
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none)))


def license_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in every document, with the places of four well-known phrases."""

    def labels(*places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(F.concat(*places), lambda p: p["label"]))), ",")

    starts = F.transform("phrases", lambda p: p["start"])
    phrases, finds = F.col("phrases"), F.col("finds")
    return license_finds(_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(phrases, finds).alias("labels"),
        certainty(finds).alias("score"),
    )
