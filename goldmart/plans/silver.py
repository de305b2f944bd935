"""Clean layer: one DataFrame transform per raw table.

Each function takes the raw (bronze) DataFrame and returns the clean one with
the columns and types of the clean table. All rules are built-in column
expressions; the only shuffles are the latest-record choice for customers
(an aggregate, combined on the map side) and the end-date derivation for
products (an aggregate and a window over the start dates of one product key).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldmart.functions.cleansing import code_matches, code_matches_trimmed, decode, strip_spaces, yyyymmdd_to_date
from goldmart.functions.tsql import fold, int_div
from goldmart.operators.windows import lead_by_key

_TO_END = 2_147_483_647  # substring length meaning "to the end of the text"

# Code tables of the cleansing rules: normalised code -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales"}
PRODUCT_LINE_WITH_TOURING = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
GERMANY_SPELLINGS = ("DE", "GERMANY")
USA_SPELLINGS = ("USA", "US", "UNITED STATES")


def _decode_matching(col: Column, mapping: dict[str, str], matches) -> Column:
    expr = None
    for code, label in mapping.items():
        cond = matches(col, code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("n/a"))


def latest_per_customer(raw: DataFrame) -> DataFrame:
    """One raw row per non-NULL ``cst_id``: the one with the latest ``cst_create_date``.

    Done as a grouped maximum of a struct led by the date, so Spark combines
    partial maxima before the shuffle and a customer id with very many rows
    costs no more than one with a single row. NULL dates rank lowest; ties on
    the date are settled by the remaining columns, which makes reruns repeat.
    """
    order_fields = [
        "cst_create_date", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
    ]
    best = F.max(F.struct(*[F.col(c) for c in order_fields])).alias("_best")
    return (
        raw.filter(F.col("cst_id").isNotNull())
        .groupBy("cst_id")
        .agg(best)
        .select("cst_id", *[F.col(f"_best.{c}").alias(c) for c in order_fields])
    )


def _crm_cust_info(raw: DataFrame, matches) -> DataFrame:
    latest = latest_per_customer(raw)
    return latest.select(
        F.col("cst_id").cast("bigint").alias("cst_id"),
        F.col("cst_key"),
        strip_spaces("cst_firstname").alias("cst_firstname"),
        strip_spaces("cst_lastname").alias("cst_lastname"),
        _decode_matching(F.col("cst_marital_status"), MARITAL_STATUS, matches).alias("cst_marital_status"),
        _decode_matching(F.col("cst_gndr"), CRM_GENDER, matches).alias("cst_gndr"),
        F.col("cst_create_date"),
    )


def crm_cust_info(raw: DataFrame) -> DataFrame:
    """Clean CRM customers: latest record per id, names trimmed, codes decoded.

    A code matches a letter when it equals it after dropping trailing blanks,
    ignoring case; a leading blank prevents the match (source-system rule).
    """
    return _crm_cust_info(raw, code_matches)


def crm_cust_info_intended(raw: DataFrame) -> DataFrame:
    """As :func:`crm_cust_info`, but codes are compared after trimming blanks on both sides."""
    return _crm_cust_info(raw, code_matches_trimmed)


def with_next_start_date(raw: DataFrame, out: str, partition_col: str = "prd_key") -> DataFrame:
    """``raw`` with ``out``: start date of the next version of the same raw product key, NULL for the last one.

    Keys are the same when the source system's comparison says so (case and
    trailing blanks ignored), as its window partitioning does.
    """
    return lead_by_key(raw, fold(partition_col), "prd_start_dt", ["prd_id"], out)


def _crm_prd_info(raw: DataFrame, line_codes: dict[str, str], end_shift_days: int) -> DataFrame:
    nxt = F.col("_next_start")
    end = nxt if end_shift_days == 0 else F.date_sub(nxt, end_shift_days)
    return with_next_start_date(raw, "_next_start").select(
        F.col("prd_id"),
        F.replace(F.substring("prd_key", 1, 5), F.lit("-"), F.lit("_")).alias("cat_id"),
        F.substring("prd_key", 7, _TO_END).alias("prd_key"),
        F.col("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0).cast("bigint")).alias("prd_cost"),
        decode(F.upper(strip_spaces("prd_line")), line_codes).alias("prd_line"),
        F.col("prd_start_dt"),
        end.alias("prd_end_dt"),
    )


def crm_prd_info(raw: DataFrame) -> DataFrame:
    """Clean product versions: category id split off, cost defaulted, line decoded, end dates derived.

    The end date is the next version's start date (no day subtracted) and the
    line code ``T`` is not decoded, as the production rule does.
    """
    return _crm_prd_info(raw, PRODUCT_LINE, 0)


def crm_prd_info_intended(raw: DataFrame) -> DataFrame:
    """As :func:`crm_prd_info` with ``T`` decoded as Touring and end dates one day before the next start."""
    return _crm_prd_info(raw, PRODUCT_LINE_WITH_TOURING, 1)


def repaired_sales(sales: Column, quantity: Column, price: Column) -> Column:
    """Sales amount repaired to quantity x |price| when missing, not positive or inconsistent."""
    expected = quantity * F.abs(price)
    bad = sales.isNull() | (sales <= 0) | (price.isNotNull() & (sales != expected))
    return F.when(bad, expected).otherwise(sales)


def repaired_price(sales: Column, quantity: Column, price: Column) -> Column:
    """Unit price: sales / quantity (truncated) when missing or zero, else its absolute value."""
    return F.when(price.isNull() | (price == 0), int_div(sales, quantity)).otherwise(F.abs(price))


def crm_sales_details(raw: DataFrame, *more: str | Column) -> DataFrame:
    """Clean order lines: yyyymmdd numbers to dates, sales and price repaired from the raw values.

    Row for row with no shuffle; both repairs read the raw columns, so a raw
    price of 0 gives repaired sales 0 and a price of raw sales / quantity.
    ``more`` columns of ``raw`` may be kept beside.
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        yyyymmdd_to_date("sls_order_dt").alias("sls_order_dt"),
        yyyymmdd_to_date("sls_ship_dt").alias("sls_ship_dt"),
        yyyymmdd_to_date("sls_due_dt").alias("sls_due_dt"),
        repaired_sales(s, q, p).alias("sls_sales"),
        q.alias("sls_quantity"),
        repaired_price(s, q, p).alias("sls_price"),
        *more,
    )


def erp_cid_without_prefix(cid: Column) -> Column:
    """ERP customer number with a leading ``NAS`` (any case) removed after trimming blanks."""
    return F.when(F.upper(cid).startswith("NAS"), F.substring(strip_spaces(cid), 4, _TO_END)).otherwise(cid)


def erp_birth_date(bdate: Column, as_of: _dt.date | Column) -> Column:
    """Birth date, NULL when it lies after ``as_of``."""
    limit = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.when(bdate > limit, F.lit(None).cast("date")).otherwise(bdate)


def erp_gender(gen: Column, mapping: dict[str, str] = ERP_GENDER) -> Column:
    """Gender label from the ERP spelling: trimmed and upper-cased, then decoded."""
    return decode(F.upper(strip_spaces(gen)), mapping)


def erp_cust_az12(raw: DataFrame, as_of: _dt.date | Column) -> DataFrame:
    """Clean ERP birth dates and gender; ``as_of`` is the date after which birth dates are impossible."""
    return raw.select(
        erp_cid_without_prefix(F.col("cid")).alias("cid"),
        erp_birth_date(F.col("bdate"), as_of).alias("bdate"),
        erp_gender(F.col("gen")).alias("gen"),
    )


def erp_country(cntry: Column) -> Column:
    """One country name for the codes and spellings of the ERP extract, ``n/a`` when blank."""
    t = strip_spaces(cntry)
    u = F.upper(t)
    return (
        F.when(u.isin(*GERMANY_SPELLINGS), F.lit("Germany"))
        .when(u.isin(*USA_SPELLINGS), F.lit("United States of America"))
        .when(t.isNull() | (t == F.lit("")), F.lit("n/a"))
        .otherwise(t)
    )


def erp_loc_cid(cid: Column) -> Column:
    """Customer number without the dash after ``AW``; NULL for numbers not starting ``AW-``."""
    t = strip_spaces(cid)
    return F.when(F.upper(cid).startswith("AW-"), F.concat(F.substring(t, 1, 2), F.substring(t, 4, _TO_END)))


def erp_loc_a101(raw: DataFrame) -> DataFrame:
    """Clean ERP countries: customer number normalised, country mapped to one spelling."""
    return raw.select(erp_loc_cid(F.col("cid")).alias("cid"), erp_country(F.col("cntry")).alias("cntry"))


def erp_px_cat_g1v2(raw: DataFrame) -> DataFrame:
    """Clean product category master: blanks stripped from all four columns."""
    return raw.select(*[strip_spaces(c).alias(c) for c in ("id", "cat", "subcat", "maintenance")])


def clean_all(raw: dict[str, DataFrame], as_of: _dt.date | Column) -> dict[str, DataFrame]:
    """The six clean tables from the six raw ones, keyed by source table name."""
    return {
        "crm_cust_info": crm_cust_info(raw["crm_cust_info"]),
        "crm_prd_info": crm_prd_info(raw["crm_prd_info"]),
        "crm_sales_details": crm_sales_details(raw["crm_sales_details"]),
        "erp_cust_az12": erp_cust_az12(raw["erp_cust_az12"], as_of),
        "erp_loc_a101": erp_loc_a101(raw["erp_loc_a101"]),
        "erp_px_cat_g1v2": erp_px_cat_g1v2(raw["erp_px_cat_g1v2"]),
    }
