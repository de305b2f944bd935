"""Data-quality checks of the raw and clean layers.

Violation checks return the offending rows (empty means the check passes);
listings return the distinct values of a column; previews show what a rule
would produce before it is adopted. :func:`quality_suite` counts the
violations of every check in one job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldmart.functions.cleansing import decode, strip_spaces
from goldmart.functions.tsql import fold
from goldmart.plans.grouping import distinct_text, group_by_text
from goldmart.plans.silver import (
    erp_birth_date,
    erp_cid_without_prefix,
    erp_country,
    repaired_price,
    repaired_sales,
    with_next_start_date,
)

# The bound of the production date check as written (nine digits), and the intended one.
ORDER_DATE_BOUND_AS_WRITTEN = 205000101
ORDER_DATE_BOUND_INTENDED = 20500101

ONE_LETTER_GENDER = {"F": "Female", "M": "Male"}


def repeated_or_missing(df: DataFrame, key: str) -> DataFrame:
    """Groups of ``key`` with more than one row, plus the NULL group if any, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter((F.col("row_count") > 1) | F.col(key).isNull())


def leading_blank(col: Column) -> Column:
    """The source-system test ``x != TRIM(x)``: trailing blanks are ignored, so only leading ones count."""
    return F.rtrim(col) != strip_spaces(col)


def cust_dup_pk(clean_cust: DataFrame) -> DataFrame:
    return repeated_or_missing(clean_cust, "cst_id")


def cust_gender_spaces(clean_cust: DataFrame) -> DataFrame:
    return clean_cust.filter(leading_blank(F.col("cst_gndr"))).select("cst_gndr")


def cust_gender_domain(clean_cust: DataFrame) -> DataFrame:
    return distinct_text(clean_cust, ["cst_gndr"])


def cust_marital_domain(raw_cust: DataFrame) -> DataFrame:
    return distinct_text(raw_cust, ["cst_marital_status"])


def prd_dup_pk(prd: DataFrame) -> DataFrame:
    return repeated_or_missing(prd, "prd_id")


def prd_name_spaces(raw_prd: DataFrame) -> DataFrame:
    return raw_prd.filter(leading_blank(F.col("prd_nm"))).select("prd_nm")


def prd_name_spaces_intended(raw_prd: DataFrame) -> DataFrame:
    """Names with any leading or trailing blank, compared character for character."""
    nm = F.col("prd_nm")
    return raw_prd.filter(nm != strip_spaces(nm)).select("prd_nm")


def prd_bad_cost(prd: DataFrame) -> DataFrame:
    cost = F.col("prd_cost")
    return prd.filter((cost < 0) | cost.isNull()).select("prd_cost")


def prd_line_domain(raw_prd: DataFrame) -> DataFrame:
    return distinct_text(raw_prd, ["prd_line"])


def prd_end_date_probe(raw_prd: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Raw versions with the recomputed end date beside the stored one; all keys when ``keys`` is None."""
    rows = raw_prd
    if keys is not None:
        folded = [k.rstrip(" ").lower() for k in keys]
        rows = rows.filter(fold("prd_key").isin(folded))
    return with_next_start_date(rows, "prd_end_dt_test").select(
        "prd_id", "prd_key", "prd_nm", "prd_start_dt", "prd_end_dt", "prd_end_dt_test"
    )


def sales_orphan_customers(raw_sales: DataFrame, clean_cust: DataFrame) -> DataFrame:
    """Raw order lines whose customer id the clean customer table does not know.

    Ids are first reduced to distinct values on both sides (map-side
    combined), the unknown ones found by an anti join of id sets, and only
    then matched back to the lines, so a hot customer never lands in one task
    with the whole customer table.
    """
    ids = raw_sales.filter(F.col("sls_cust_id").isNotNull()).select("sls_cust_id").distinct()
    known = clean_cust.select(F.col("cst_id").alias("sls_cust_id"))
    orphans = ids.join(known, "sls_cust_id", "left_anti")
    return raw_sales.join(orphans, "sls_cust_id", "left_semi").select("sls_cust_id")


def _bad_order_dates(raw_sales: DataFrame, bound: int) -> DataFrame:
    d = F.col("sls_order_dt")
    bad = (d <= 0) | (F.length(d.cast("string")) != 8) | (d > F.lit(bound))
    return raw_sales.filter(bad).select(F.nullif(d, F.lit(0)).alias("sls_order_dt"))


def sales_bad_dates(raw_sales: DataFrame) -> DataFrame:
    return _bad_order_dates(raw_sales, ORDER_DATE_BOUND_AS_WRITTEN)


def sales_bad_dates_intended(raw_sales: DataFrame) -> DataFrame:
    return _bad_order_dates(raw_sales, ORDER_DATE_BOUND_INTENDED)


def _inconsistent(s: Column, q: Column, p: Column) -> Column:
    """Sales differ from quantity x price, or any of the three is missing or not positive."""
    missing = s.isNull() | q.isNull() | p.isNull()
    return missing | (s != q * p) | (s <= 0) | (q <= 0) | (p <= 0)


def sales_consistency(clean_sales: DataFrame) -> DataFrame:
    """Clean lines whose sales, quantity and price disagree or are not positive, with the repair each would get."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = clean_sales.filter(F.coalesce(_inconsistent(s, q, p), F.lit(True)))
    # Many lines have the same three values: the last columns let Spark cut them into several ranges.
    nulls_first = [c.asc_nulls_first() for c in (s, q, p)]
    return bad.orderBy(*nulls_first, "sls_ord_num", "sls_prd_key").select(
        "sls_sales", "sls_quantity", "sls_price",
        repaired_sales(s, q, p).alias("sls_sales_new"),
        repaired_price(s, q, p).alias("sls_price_new"),
    )


def erp_cust_dup(raw_az12: DataFrame) -> DataFrame:
    """Customer numbers of more than one row. The rows are counted first, so only those numbers' spellings are compared."""
    repeated = raw_az12.groupBy(fold("cid").alias("_cid")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    rows = raw_az12.join(repeated, fold("cid").eqNullSafe(F.col("_cid")), "left_semi")
    return group_by_text(rows, ["cid"], row_count=F.count(F.lit(1)))


def erp_cid_preview(raw_az12: DataFrame) -> DataFrame:
    return raw_az12.select(erp_cid_without_prefix(F.col("cid")).alias("cid"))


def erp_bdate_preview(raw_az12: DataFrame, as_of: _dt.date | Column) -> DataFrame:
    return raw_az12.select(erp_birth_date(F.col("bdate"), as_of).alias("bdate")).distinct()


def erp_gender_preview(raw_az12: DataFrame) -> DataFrame:
    return raw_az12.select(decode(F.upper(strip_spaces("gen")), ONE_LETTER_GENDER).alias("gen")).distinct()


def erp_country_preview(raw_loc: DataFrame) -> DataFrame:
    return distinct_text(raw_loc.select(erp_country(F.col("cntry")).alias("cntry")), ["cntry"])


SUITE_CHECKS = (
    "dq_cust_dup_pk", "dq_cust_gender_spaces", "dq_prd_dup_pk_bronze", "dq_prd_name_spaces",
    "dq_prd_cost_bronze", "dq_prd_dup_pk_silver", "dq_prd_cost_silver", "dq_sales_orphan_customers",
    "dq_sales_bad_dates", "dq_sales_consistency", "dq_erp_cust_dup",
)


def quality_suite(spark: SparkSession, raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Number of offending rows of every violation check, with pass flags, in one job.

    Row-level checks of one table are counted together in a single pass with
    conditional counts; grouped checks count their offending groups.
    """
    raw_prd, clean_prd = raw["crm_prd_info"], clean["crm_prd_info"]
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    d = F.col("sls_order_dt")
    cost = F.col("prd_cost")
    parts = [
        clean["crm_cust_info"].agg(F.count_if(F.coalesce(leading_blank(F.col("cst_gndr")), F.lit(False))).alias("dq_cust_gender_spaces")),
        raw_prd.agg(
            F.count_if(F.coalesce(leading_blank(F.col("prd_nm")), F.lit(False))).alias("dq_prd_name_spaces"),
            F.count_if((cost < 0) | cost.isNull()).alias("dq_prd_cost_bronze"),
        ),
        clean_prd.agg(F.count_if((cost < 0) | cost.isNull()).alias("dq_prd_cost_silver")),
        raw["crm_sales_details"].agg(
            F.count_if(
                F.coalesce((d <= 0) | (F.length(d.cast("string")) != 8) | (d > F.lit(ORDER_DATE_BOUND_AS_WRITTEN)), F.lit(False))
            ).alias("dq_sales_bad_dates")
        ),
        clean["crm_sales_details"].agg(F.count_if(F.coalesce(_inconsistent(s, q, p), F.lit(True))).alias("dq_sales_consistency")),
        cust_dup_pk(clean["crm_cust_info"]).agg(F.count(F.lit(1)).alias("dq_cust_dup_pk")),
        prd_dup_pk(raw_prd).agg(F.count(F.lit(1)).alias("dq_prd_dup_pk_bronze")),
        prd_dup_pk(clean_prd).agg(F.count(F.lit(1)).alias("dq_prd_dup_pk_silver")),
        sales_orphan_customers(raw["crm_sales_details"], clean["crm_cust_info"]).agg(
            F.count(F.lit(1)).alias("dq_sales_orphan_customers")
        ),
        erp_cust_dup(raw["erp_cust_az12"]).agg(F.count(F.lit(1)).alias("dq_erp_cust_dup")),
    ]
    rows = [part.unpivot([], part.columns, "check_name", "violations") for part in parts]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select(
        "check_name", F.col("violations").cast("bigint").alias("violations"), (F.col("violations") == 0).alias("passed")
    )


GOLD_CHECKS = (
    "gold_customer_key_repeated", "gold_product_key_repeated", "gold_customer_id_repeated",
    "gold_product_number_repeated", "gold_fact_without_customer", "gold_fact_without_product",
    "gold_fact_unknown_customer_key", "gold_fact_unknown_product_key",
)


def _repeated_values(df: DataFrame, col: Column) -> DataFrame:
    """Number of non-NULL values of ``col`` held by more than one row."""
    counts = df.filter(col.isNotNull()).groupBy(col.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.count_if(F.col("_n") > 1).alias("v"))


def _lines_with_unknown_key(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact lines whose non-NULL ``key`` is missing from the dimension.

    Lines are first counted per key (map-side combined), so the anti join
    sees one row per key and a hot key costs no more than any other.
    """
    per_key = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    unknown = per_key.join(dim.select(key).distinct(), key, "left_anti")
    return unknown.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("v"))


def gold_integrity(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Violations of the star schema's key rules, one row per check, with pass flags.

    Surrogate keys must be unique; business keys repeated in a dimension
    multiply fact lines; fact lines without a dimension row or with a key the
    dimension does not hold break the joins of every report.
    """
    parts = {
        "gold_customer_key_repeated": _repeated_values(customers, F.col("customer_key")),
        "gold_product_key_repeated": _repeated_values(products, F.col("product_key")),
        "gold_customer_id_repeated": _repeated_values(customers, F.col("customer_id")),
        "gold_product_number_repeated": _repeated_values(products, fold("product_number")),
        "gold_fact_without_customer": fact.agg(F.count_if(F.col("customer_key").isNull()).alias("v")),
        "gold_fact_without_product": fact.agg(F.count_if(F.col("product_key").isNull()).alias("v")),
        "gold_fact_unknown_customer_key": _lines_with_unknown_key(fact, customers, "customer_key"),
        "gold_fact_unknown_product_key": _lines_with_unknown_key(fact, products, "product_key"),
    }
    rows = [df.select(F.lit(name).alias("check_name"), F.col("v").cast("bigint").alias("violations")) for name, df in parts.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("passed", F.col("violations") == 0)
