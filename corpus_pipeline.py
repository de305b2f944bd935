"""From raw documents to encoded training text in five stages.

Low-quality documents go first, then lines that many documents share, then all
but one document of each group of near duplicates. What is left is mixed to the
sources' target weights and encoded. Every stage but the last takes and returns
the columns of ``documents``; :func:`run` writes each stage's result to the
shared folder and reads it back, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldmart.llm.lines import drop_common_lines
from goldmart.llm.mixing import count_words, mix_sources
from goldmart.llm.pieces import encode_pieces, read_model
from goldmart.llm.quality import fit_quality, quality_score
from goldmart.llm.queries import source_weights
from goldmart.llm.simhash import one_per_group
from goldmart.llm.tables import stored

#: Documents that are less likely than this to be good are rejected.
MIN_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, as they are."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return docs.where(quality_score(F.col("text"), fit_quality(docs, labels)) >= MIN_QUALITY)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that stay in another one; ``n_chars`` follows the text."""
    kept = drop_common_lines(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of texts whose fingerprints differ in three bits or fewer."""
    return one_per_group(docs, shingle_words=3, max_bits=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, at most three times: repeated rows stand for repeated epochs."""
    keys = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), count_words(F.col("text")).alias("size"))
    mixed = mix_sources(stored(keys, "mixing"), source_weights(docs)).where("repeats > 0")
    # Equal rows, if any are left, share the highest of their counts.
    taken = mixed.groupBy("doc_id", "source", "text_key").agg(F.max("repeats").cast("int").alias("repeats"))
    # Rows are packed, so their other columns can have any name.
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & F.col("doc.source").eqNullSafe(F.col("source"))
    repeated = rows.join(taken, same & (F.xxhash64("doc.text") == F.col("text_key"))).select("doc", F.explode(F.sequence(F.lit(1), "repeats")))
    return repeated.select(*(F.col("doc")[c].alias(c) for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text with their byte spans in it."""
    return encode_pieces(docs, read_model())


STAGES = [
    ("quality", keep_good),
    ("common_lines", remove_common_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
