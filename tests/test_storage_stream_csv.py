"""Atomic layer replacement, stream restart without loss or repeats, and delimited reads with rejects."""

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from goldmart.plans.silver import crm_sales_details
from goldmart.sources.extracts import SOURCE_SCHEMAS
from goldmart.sources.files import create_text, read_text
from goldmart.sources.storage import SMALL_TASKS, UNSORTED_JOINS, LayerStore, Overtaken, settings
from goldmart.streaming.sales import cleanse_available_lines, cleanse_extract


def test_uncommitted_run_is_invisible_and_replace_keeps_other_tables(spark):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = store.begin()
    first.write("silver", "a", spark.range(3))
    first.write("silver", "b", spark.range(5))
    assert store.table_names("silver") == []
    first.commit()
    half = store.begin()
    half.write("silver", "a", spark.range(100))  # a run stopped before its commit
    assert store.read("silver", "a").count() == 3
    store.replace("silver", "b", spark.range(7))
    assert (store.read("silver", "a").count(), store.read("silver", "b").count()) == (3, 7)


def _sales_rows(start, n):
    return [(f"SO{start + i}", "P-1", 1, 20240101, 20240105, 20240110, 10 * (i % 3), 2, 5 if i % 4 else 0) for i in range(n)]


def test_stream_restart_neither_loses_nor_repeats_lines(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, sink, ckpt = f"{work}/landing", f"{work}/sink", f"{work}/ckpt"
    schema = SOURCE_SCHEMAS["crm_sales_details"]
    first = _sales_rows(0, 50) + _sales_rows(0, 3)  # three lines stored twice
    spark.createDataFrame(first, schema).write.parquet(f"{landing}/batch1")
    os.rename(f"{landing}/batch1", f"{landing}/part1")
    out1 = cleanse_available_lines(spark, f"{landing}/part1", sink, ckpt)
    assert out1.count() == 53
    second = _sales_rows(100, 20)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(f"{landing}/part1")
    out2 = cleanse_available_lines(spark, f"{landing}/part1", sink, ckpt)
    expected = crm_sales_details(spark.createDataFrame(first + second, schema))
    assert out2.count() == 73
    assert out2.exceptAll(expected).count() == 0 and expected.exceptAll(out2).count() == 0
    again = cleanse_available_lines(spark, f"{landing}/part1", sink, ckpt)
    assert again.count() == 73


def test_committed_tables_as_sql_views(spark):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    run = store.begin()
    run.write("gold", "fact_sales", spark.range(4).withColumnRenamed("id", "sales_amount"))
    run.commit()
    assert store.register_views(("gold",)) == ["gold_fact_sales"]
    assert spark.sql("SELECT sum(sales_amount) AS s FROM gold_fact_sales").first().s == 6


def test_stream_reads_an_extract_of_one_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(_sales_rows(0, 9), SOURCE_SCHEMAS["crm_sales_details"]).coalesce(1).write.parquet(f"{folder}/parts")
    part = next(f"{folder}/parts/{f}" for f in os.listdir(f"{folder}/parts") if f.endswith(".parquet"))
    assert cleanse_available_lines(spark, part, f"{folder}/sink", f"{folder}/ckpt").count() == 9


def test_writers_of_different_tables_keep_both(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    LayerStore(spark, root).replace("silver", "t", spark.range(1))
    first, second = LayerStore(spark, root).begin(), LayerStore(spark, root).begin()
    first.write("silver", "t", spark.range(5))
    second.write("silver", "u", spark.range(7))
    first.commit()
    second.commit()
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: LayerStore(spark, root).replace("gold", f"t{i}", spark.range(i)), range(6)))
    store = LayerStore(spark, root)
    assert (store.read("silver", "t").count(), store.read("silver", "u").count()) == (5, 7)
    assert [store.table("gold", f"t{i}").rows for i in range(6)] == list(range(6))


def test_an_update_of_a_replaced_table_stops(spark):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.replace("silver", "t", spark.range(3))
    slow = store.begin()
    slow.update("silver", "t", slow.read("silver", "t").where("id > 0"), None, None, {})
    store.replace("silver", "t", spark.range(9))
    with pytest.raises(Overtaken):
        slow.commit()
    assert store.read("silver", "t").count() == 9


def test_one_of_many_writers_creates_a_file(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/log/1.json"
    with ThreadPoolExecutor(8) as pool:
        created = list(pool.map(lambda i: create_text(spark, path, f"é{i}"), range(8)))
    assert created.count(True) == 1 and read_text(spark, path) == f"é{created.index(True)}"


def test_folders_are_replaced_one_by_one(spark):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    df, place = spark.range(40).select("id", F.when(F.col("id") % 2 == 0, F.col("id")).alias("even")), F.col("id") % 4
    run = store.begin()
    first = run.write("silver", "t", df, folder=place, folders=4)
    run.commit()
    run = store.begin()
    kept = store.read_table(first, [1]).where("id > 10")
    table = run.update("silver", "t", kept, [1], place, {})
    run.commit()
    assert {n for n in first.paths if first.paths[n] != table.paths[n]} == {"1"}
    rows = store.read("silver", "t")
    assert (table.rows, table.columns[1][2]) == (rows.count(), rows.where("even is null").count()) == (37, 17)


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_follows_a_replaced_extract(spark, parts):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store, path, schema = LayerStore(spark, f"{folder}/store"), f"{folder}/lines.parquet", SOURCE_SCHEMAS["crm_sales_details"]

    def write(rows, mode):
        spark.createDataFrame(rows, schema).repartition(parts).write.mode(mode).parquet(path)

    def cleansed():
        return sorted(r.sls_ord_num for r in cleanse_extract(spark, path, store).collect())

    write(_sales_rows(0, 9), "overwrite")
    assert cleansed() == cleansed() == sorted(f"SO{i}" for i in range(9))
    write(_sales_rows(20, 4), "append")
    assert len(cleansed()) == 13
    write(_sales_rows(50, 6), "overwrite")
    assert cleansed() == cleansed() == [f"SO{i}" for i in range(50, 56)]


def test_rows_reach_their_folders_without_a_shuffle(spark):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    store, before = LayerStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")), spark.conf.get(setting, None)
    table = store.begin().write("silver", "t", spark.range(0, 60, 1, 3), folder=F.col("id") % 4, folders=4)
    for number, path in table.paths.items():
        stored = spark.read.parquet(path)
        assert {r.id for r in stored.collect()} == set(range(int(number), 60, 4))
        assert len(stored.inputFiles()) == 3  # one of each task
    assert spark.conf.get(setting, None) == before


def test_large_tables_are_joined_without_sorting_them(spark):
    broadcasts = "spark.sql.autoBroadcastJoinThreshold"
    own = {name: spark.conf.get(name) for name in (broadcasts, *UNSORTED_JOINS)}
    spark.conf.set(broadcasts, "-1")
    try:
        lines = spark.range(1000, 0, -1, 1)
        store = LayerStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        table = store.begin().write("gold", "t", lines.join(spark.range(500).withColumn("known", F.lit(True)), "id", "left"))
        stored = [r.id for r in spark.read.parquet(*table.paths.values()).collect()]
        assert sorted(stored) == list(range(1, 1001))
        assert stored != sorted(stored)  # a sort would have put them in order
        assert all(spark.conf.get(name) == own[name] for name in UNSORTED_JOINS)
    finally:
        spark.conf.set(broadcasts, own[broadcasts])


def test_groupings_of_large_tables_read_them_in_small_tasks(spark):
    store, seen = LayerStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")), []
    own = {name: spark.conf.get(name, None) for name in SMALL_TASKS}
    with settings(spark, SMALL_TASKS):
        with settings(spark, SMALL_TASKS):
            pass
        seen.append({name: spark.conf.get(name) for name in SMALL_TASKS})  # a second job has ended, this one goes on
    assert seen == [SMALL_TASKS]
    assert store.begin().write("gold", "t", spark.range(9).groupBy("id").count(), grouped=True).rows == 9
    assert {name: spark.conf.get(name, None) for name in SMALL_TASKS} == own
