"""What a warehouse writes again when its inputs change, and queries over one loaded from text files."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from goldmart import queries as q
from goldmart.sources import storage
from goldmart.sources.extracts import SOURCE_TABLES, read_source
from goldmart.warehouse import Warehouse

AS_OF = dt.date(2026, 1, 1)
STAR = ("fact_sales", "report", "product_report")


def same_rows(a, b):
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def source(spark, small_dir):
    """A copy of the small extracts in which empty texts are NULL, as text files have them."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SOURCE_TABLES:
        df = read_source(spark, small_dir, name)
        df = df.select([F.nullif(c, F.lit("")).alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes])
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_corrected_clean_table_shows_in_the_star(spark, source):
    warehouse = Warehouse(spark, source, AS_OF)
    locations = warehouse.clean("erp_loc_a101")
    warehouse.correct("erp_loc_a101", locations.withColumn("cntry", F.lit("Iceland")))
    assert {r.country for r in q.eda_customers_by_country(spark, source).collect()} <= {"Iceland", None}
    q.silver_erp_loc_a101(spark, source)
    assert q.eda_customers_by_country(spark, source).count() > 2


def test_queries_over_text_files(spark, source):
    options = {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "header": "true"}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SOURCE_TABLES:
        read_source(spark, source, name).write.options(**options, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(f"{folder}/{name}")
    # Two made-up damaged lines: one field too few, and a text where a number belongs.
    with open(f"{folder}/crm_prd_info/damaged.csv", "w") as f:
        f.write("prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n1,AC-HE-X,Hat,5,R,2020-01-01\nx,AC-HE-X,Hat,5,R,2020-01-01,\n")
    paths, root = {name: f"{folder}/{name}" for name in SOURCE_TABLES}, f"{folder}/warehouse"
    results = {r.analysis: r for r in q.analyses_from_files(spark, paths, root, AS_OF, multiLine="true", quote='"', escape='"').collect()}
    loaded = Warehouse(spark, root=root)
    assert set(results) == set(q.ANALYSES) == set(loaded.store.table_names("analyses"))
    for name in ("report_customers", "report_products", "eda_key_metrics", "adv_sales_by_year", "adv_category_share"):
        func = getattr(q, name)
        expected = func(spark, source, AS_OF) if name.startswith("report") else func(spark, source)
        assert same_rows(loaded.store.read("analyses", name), expected), name
        assert results[name].row_count == expected.count()

    refreshed = {(r.layer, r.table_name): r for r in q.refresh_from_files(spark, paths, root, AS_OF, multiLine="true", quote='"', escape='"').collect()}
    expected = {(r.layer, r.table_name): r.row_count for r in q.warehouse_refresh(spark, source, AS_OF).collect()}
    assert {key: r.row_count for key, r in refreshed.items()} == expected
    assert {key: r.rows_rejected for key, r in refreshed.items() if r.rows_rejected} == {("bronze", "crm_prd_info"): 2}
    assert sorted(r.line for r in loaded.store.read("rejected", "crm_prd_info").collect())[0] == "1,AC-HE-X,Hat,5,R,2020-01-01"


@pytest.fixture
def partitions(monkeypatch):
    """Into how many partitions the shuffles of each grouped table start, when a task may get 100 rows."""
    found, settings, name = [], storage.settings, "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

    def noted(spark, values):
        found.extend(int(values[n]) for n in values if n == name)
        return settings(spark, values)

    monkeypatch.setattr(storage, "GROUPED_ROWS", 100)
    monkeypatch.setattr(storage, "settings", noted)
    return found


def test_reports_over_more_lines_start_with_more_partitions(spark, source, partitions):
    warehouse = Warehouse(spark, source, AS_OF)
    warehouse.gold("product_report")
    assert partitions == [-(-warehouse.store.table("gold", "fact_sales").rows // 100)]
