"""The stages of the corpus pipeline, one after the other."""

from collections import Counter

from corpus_pipeline import STAGES, run


def test_stages_filter_and_keep_the_columns(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        labels = dict(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").collect())
        rows, seen = docs.collect(), [docs.count()]
        for name, stage in STAGES[:-1]:
            docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
            before, rows = rows, docs.collect()
            seen.append(len(rows))
            if name == "quality":
                gone = {r["doc_id"] for r in before} - {r["doc_id"] for r in rows}
                assert gone and all(labels.get(i, 0) == 0 for i in gone)
            if name == "near_duplicates":
                assert len({r["doc_id"] for r in rows}) == len(rows)
        assert seen[0] > seen[1] == seen[2] > seen[3]
        assert max(Counter(r["doc_id"] for r in rows).values()) <= 3
        assert STAGES[-1][1](spark, docs, folder).count() == len(rows)


def test_run_gives_encoded_texts(spark, small_dir):
    assert all(r["ids"][-1] == 2 for r in run(spark, small_dir).collect())


def test_run_over_an_empty_table(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert run(spark, str(tmp_path)).count() == 0
