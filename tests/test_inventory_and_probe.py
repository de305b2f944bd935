"""Column profile of the stored warehouse, and the end-date probe for chosen products."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from goldmart import queries as q
from goldmart.plans import quality
from goldmart.sources.extracts import SOURCE_TABLES, typed

# Column order and Spark SQL type of the clean customer and report tables.
CLEAN_CUSTOMER_COLUMNS = [
    ("cst_id", "bigint"), ("cst_key", "string"), ("cst_firstname", "string"), ("cst_lastname", "string"),
    ("cst_marital_status", "string"), ("cst_gndr", "string"), ("cst_create_date", "date"),
]
REPORT_TYPES = {"age": "int", "recency": "int", "lifespan": "int", "total_orders": "bigint", "last_order_date": "date"}


def test_end_date_probe_for_chosen_keys(spark):
    schema = "prd_id bigint, prd_key string, prd_nm string, prd_cost bigint, prd_line string, prd_start_dt date, prd_end_dt date"
    raw = spark.createDataFrame(
        [
            (1, "AC-HE-HL-01", "Helmet", 10, "S", dt.date(2019, 7, 1), dt.date(2018, 1, 1)),
            (2, "AC-HE-HL-01", "Helmet", 12, "S", dt.date(2021, 7, 1), None),
            (3, "AC-HE-HL-01 ", "Helmet", 12, "S", dt.date(2023, 7, 1), None),
            (4, "CA-TE-TE-02", "Tent", 50, "R", dt.date(2019, 7, 1), None),
        ],
        schema,
    )
    got = sorted((r.prd_id, r.prd_end_dt_test) for r in quality.prd_end_date_probe(raw, ["ac-he-hl-01"]).collect())
    # The blank-ended key is the same product to the source system, so it is the third version.
    assert got == [(1, dt.date(2021, 7, 1)), (2, dt.date(2023, 7, 1)), (3, None)]


def test_bronze_load_names_the_failed_table(spark, small_dir):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SOURCE_TABLES:
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (df.drop("cntry") if name == "erp_loc_a101" else df).write.parquet(f"{source}/{name}.parquet")
    with pytest.raises(RuntimeError, match="erp_loc_a101"):
        q.bronze_load(spark, source)


def test_misfit_values_are_left_out_everywhere(spark):
    # Made-up birth dates; one is no date.
    rows = spark.createDataFrame([("AW1", "1980-02-03", "F"), ("AW2", "unknown", "M"), ("AW3", None, None)], "cid string, bdate string, gen string")
    assert [(r.cid, r._misfit) for r in typed(rows, "erp_cust_az12").collect()] == [("AW1", False), ("AW2", True), ("AW3", False)]
