"""Declared schemas of the six source extracts and typed readers for them.

Extracts are always read with these schemas, never with schema inference. A row
with a value that does not fit its declared type is left out everywhere alike:
the raw load counts such rows, and queries over the extracts never see them.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DateType()

# Column names and types of each source extract, in file order.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D),
    ),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", L), ("prd_line", S),
        ("prd_start_dt", D), ("prd_end_dt", D),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", L), ("sls_quantity", L), ("sls_price", L),
    ),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, name: str) -> DataFrame:
    """``df`` in the declared schema of extract ``name``, and ``_misfit``: does the row hold a value that does not fit?

    Columns are selected by name. Those that have their declared type already
    are taken as they are, so filters on them still reach the scan.
    """
    fields = SOURCE_SCHEMAS[name].fields
    converted = {f.name: F.col(f.name).try_cast(f.dataType) for f in fields if df.schema[f.name].dataType != f.dataType}
    misfit = reduce(or_, (F.col(c).isNotNull() & value.isNull() for c, value in converted.items()), F.lit(False))
    return df.select(*(converted.get(f.name, F.col(f.name)).alias(f.name) for f in fields), misfit.alias("_misfit"))


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet extract in its declared schema, without rows that do not fit it."""
    return typed(spark.read.parquet(source_path(source_dir, name)), name).where("not _misfit").drop("_misfit")


def source_states(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """For each extract, a fingerprint of its files that changes when one is added, removed or rewritten.

    It comes from names, sizes and times of change; no file is opened.
    """
    paths = [source_path(source_dir, name) for name in SOURCE_TABLES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    name = F.regexp_extract("path", rf"/({'|'.join(SOURCE_TABLES)})\.parquet", 1)
    state = F.concat_ws(":", F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length")))
    found = dict(files.groupBy(name).agg(state).collect())
    return {name: found.get(name, "none") for name in SOURCE_TABLES}
