"""Every job and query of the warehouse as a function of ``(spark, source)``.

``source_dir`` is a folder holding the six source extracts as Parquet
(``crm_cust_info.parquet`` and so on). Jobs that store tables keep them in
the warehouse of that source folder under the session's shared checkpoint
folder (:func:`goldmart.warehouse.warehouse_root`). Queries over the star
schema share one stored build (:meth:`Warehouse.gold`), which follows the extracts.

Rules that depend on the reporting date take ``as_of``, which defaults to today.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldmart.plans import analytics, eda, quality, refresh, reports, repurchase, silver, trade
from goldmart.plans.refresh import BRONZE, GOLD, SILVER, Update
from goldmart.sources.extracts import SOURCE_TABLES, source_path
from goldmart.sources.storage import LayerStore
from goldmart.streaming.sales import cleanse_extract
from goldmart.warehouse import Warehouse, warehouse_root

#: A folder of extracts, or a warehouse: one loaded from text files has no such folder.
Source = str | Warehouse


def _wh(spark: SparkSession, source: Source) -> Warehouse:
    return source if isinstance(source, Warehouse) else Warehouse(spark, source)


def _dated(spark: SparkSession, source: Source, as_of: _dt.date | None) -> Warehouse:
    """The warehouse for a reporting date, today by default."""
    return _wh(spark, source).dated(as_of)


# Clean layer: one table per source extract, each stored by its own rule.

def _clean(w: Warehouse, name: str) -> DataFrame:
    return Update(w, "clean", (SILVER,)).bring(SILVER, [name]).commit().run.read(SILVER, name)


def silver_crm_cust_info(spark: SparkSession, source: Source) -> DataFrame:
    """Latest record per CRM customer id, names trimmed, codes decoded as the source system compares."""
    return _clean(_wh(spark, source), "crm_cust_info")


def silver_crm_cust_info_intended(spark: SparkSession, source: Source) -> DataFrame:
    """As :func:`silver_crm_cust_info`, with codes compared after trimming blanks on both sides."""
    return silver.crm_cust_info_intended(_wh(spark, source).raw("crm_cust_info"))


def silver_crm_prd_info(spark: SparkSession, source: Source) -> DataFrame:
    """Product versions with category id split off, cost defaulted, line decoded and end dates derived."""
    return _clean(_wh(spark, source), "crm_prd_info")


def silver_crm_prd_info_intended(spark: SparkSession, source: Source) -> DataFrame:
    """As :func:`silver_crm_prd_info`, with Touring decoded and end dates one day before the next start."""
    return silver.crm_prd_info_intended(_wh(spark, source).raw("crm_prd_info"))


def silver_crm_sales_details(spark: SparkSession, source: Source) -> DataFrame:
    """Order lines with yyyymmdd numbers turned into dates and sales and prices repaired."""
    return _clean(_wh(spark, source), "crm_sales_details")


def silver_erp_cust_az12(spark: SparkSession, source: Source, as_of: _dt.date | None = None) -> DataFrame:
    """ERP birth dates and gender: prefix stripped, future birth dates dropped, spellings decoded."""
    return _clean(_dated(spark, source, as_of), "erp_cust_az12")


def silver_erp_loc_a101(spark: SparkSession, source: Source) -> DataFrame:
    """ERP countries: customer number without the dash, one spelling per country."""
    return _clean(_wh(spark, source), "erp_loc_a101")


def silver_erp_px_cat_g1v2(spark: SparkSession, source: Source) -> DataFrame:
    """Product category master with blanks stripped from all four columns."""
    return _clean(_wh(spark, source), "erp_px_cat_g1v2")


# Star schema.

def gold_dim_customers(spark: SparkSession, source: Source, as_of: _dt.date | None = None) -> DataFrame:
    """Customer dimension with ERP birth date, gender fallback and country, dense surrogate key."""
    return _dated(spark, source, as_of).gold("dim_customers")


def gold_dim_product(spark: SparkSession, source: Source) -> DataFrame:
    """Product dimension of current versions with category attributes, dense surrogate key."""
    return _wh(spark, source).gold("dim_product")


def gold_fact_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Sales fact: clean order lines with the dimensions' surrogate keys."""
    return _wh(spark, source).gold("fact_sales")


def gold_flat_sales(spark: SparkSession, source: Source, as_of: _dt.date | None = None) -> DataFrame:
    """Every line of the sales fact with its customer's and product's attributes, stored as gold table ``flat_sales``."""
    return _dated(spark, source, as_of).gold(refresh.FLAT_SALES)


def gold_sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Sales, units, orders and customers per period, country and category with every subtotal, stored as gold table ``sales_cube``."""
    return _wh(spark, source).gold(refresh.SALES_CUBE)


# KPI reports.

def report_customers(spark: SparkSession, source: Source, as_of: _dt.date | None = None) -> DataFrame:
    """Customer KPI report, stored as gold table ``report``."""
    return _dated(spark, source, as_of).gold("report")


def report_customers_intended(spark: SparkSession, source: Source, as_of: _dt.date | None = None) -> DataFrame:
    """Customer KPI report with recency counted from the last order."""
    w = _dated(spark, source, as_of)
    return reports.customer_report(w.gold("fact_sales"), w.gold("dim_customers"), w.as_of, recency_from_last_order=True)


def report_customers_by_segment(spark: SparkSession, source: Source, as_of: _dt.date | None = None) -> DataFrame:
    """Customer report rolled up per age group and spending segment, with each pair's share of sales."""
    return reports.customer_segment_rollup(report_customers(spark, source, as_of))


def report_products(spark: SparkSession, source: Source, as_of: _dt.date | None = None) -> DataFrame:
    """Product KPI report, stored as gold table ``product_report``."""
    return _dated(spark, source, as_of).gold("product_report")


def report_products_by_segment(spark: SparkSession, source: Source, as_of: _dt.date | None = None) -> DataFrame:
    """Product report rolled up per category and revenue segment, with each pair's share of sales."""
    return reports.product_segment_rollup(report_products(spark, source, as_of))


# Exploration.

def eda_product_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    return eda.product_hierarchy(_wh(spark, source).gold("dim_product"))


def eda_key_metrics(spark: SparkSession, source: Source) -> DataFrame:
    return eda.key_metrics(*_wh(spark, source).star())


def eda_customers_by_country(spark: SparkSession, source: Source) -> DataFrame:
    return eda.customers_by_country(_wh(spark, source).gold("dim_customers"))


def eda_customers_by_gender(spark: SparkSession, source: Source) -> DataFrame:
    return eda.customers_by_gender(_wh(spark, source).gold("dim_customers"))


def eda_products_by_category(spark: SparkSession, source: Source) -> DataFrame:
    return eda.products_by_category(_wh(spark, source).gold("dim_product"))


def eda_avg_cost_by_category(spark: SparkSession, source: Source) -> DataFrame:
    return eda.avg_cost_by_category(_wh(spark, source).gold("dim_product"))


def eda_revenue_by_category(spark: SparkSession, source: Source) -> DataFrame:
    w = _wh(spark, source)
    return eda.revenue_by_category(w.gold("fact_sales"), w.gold("dim_product"))


def eda_revenue_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    w = _wh(spark, source)
    return eda.revenue_by_customer(w.gold("fact_sales"), w.gold("dim_customers"))


def eda_revenue_by_country(spark: SparkSession, source: Source) -> DataFrame:
    w = _wh(spark, source)
    return eda.revenue_by_country(w.gold("fact_sales"), w.gold("dim_customers"))


def eda_items_by_country(spark: SparkSession, source: Source) -> DataFrame:
    w = _wh(spark, source)
    return eda.items_by_country(w.gold("fact_sales"), w.gold("dim_customers"))


def eda_top_five_products(spark: SparkSession, source: Source) -> DataFrame:
    w = _wh(spark, source)
    return eda.top_products(w.gold("fact_sales"), w.gold("dim_product"), 5)


def eda_bottom_five_products(spark: SparkSession, source: Source) -> DataFrame:
    w = _wh(spark, source)
    return eda.bottom_products(w.gold("fact_sales"), w.gold("dim_product"), 5)


def eda_top_five_products_ranked(spark: SparkSession, source: Source) -> DataFrame:
    w = _wh(spark, source)
    return eda.top_products_ranked(w.gold("fact_sales"), w.gold("dim_product"), 5)


def eda_top_five_products_ranked_sub(spark: SparkSession, source: Source) -> DataFrame:
    w = _wh(spark, source)
    return eda.top_products_ranked_sub(w.gold("fact_sales"), w.gold("dim_product"), 5)


def eda_top_ten_customers(spark: SparkSession, source: Source) -> DataFrame:
    w = _wh(spark, source)
    return eda.top_customers(w.gold("fact_sales"), w.gold("dim_customers"), 10)


# Analytics.

def adv_sales_by_year(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.sales_by_year(_wh(spark, source).gold(refresh.SALES_MONTHS))


def adv_sales_by_year_approx(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.sales_by_year_approx(_wh(spark, source).gold("fact_sales"))


def adv_sales_by_month(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.sales_by_month(_wh(spark, source).gold(refresh.SALES_MONTHS))


def adv_running_total(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.running_total(_wh(spark, source).gold("fact_sales"))


def adv_running_total_intended(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.running_total_intended(_wh(spark, source).gold("fact_sales"))


def adv_product_yoy(spark: SparkSession, source: Source) -> DataFrame:
    w = _wh(spark, source)
    return analytics.product_yoy(w.gold("fact_sales"), w.gold("dim_product"))


def adv_category_share(spark: SparkSession, source: Source) -> DataFrame:
    w = _wh(spark, source)
    return analytics.category_share(w.gold("fact_sales"), w.gold("dim_product"))


def adv_cost_segments(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.cost_segments(_wh(spark, source).gold("dim_product"))


def adv_customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    w = _wh(spark, source)
    return analytics.customer_segments(w.gold("dim_customers"), w.gold("fact_sales"))


# Data quality.

def dq_cust_dup_pk(spark: SparkSession, source: Source) -> DataFrame:
    return quality.cust_dup_pk(_wh(spark, source).clean("crm_cust_info"))


def dq_cust_gender_spaces(spark: SparkSession, source: Source) -> DataFrame:
    return quality.cust_gender_spaces(_wh(spark, source).clean("crm_cust_info"))


def dq_cust_gender_domain(spark: SparkSession, source: Source) -> DataFrame:
    return quality.cust_gender_domain(_wh(spark, source).clean("crm_cust_info"))


def dq_cust_marital_domain(spark: SparkSession, source: Source) -> DataFrame:
    return quality.cust_marital_domain(_wh(spark, source).raw("crm_cust_info"))


def dq_prd_dup_pk_bronze(spark: SparkSession, source: Source) -> DataFrame:
    return quality.prd_dup_pk(_wh(spark, source).raw("crm_prd_info"))


def dq_prd_name_spaces(spark: SparkSession, source: Source) -> DataFrame:
    return quality.prd_name_spaces(_wh(spark, source).raw("crm_prd_info"))


def dq_prd_name_spaces_intended(spark: SparkSession, source: Source) -> DataFrame:
    return quality.prd_name_spaces_intended(_wh(spark, source).raw("crm_prd_info"))


def dq_prd_cost_bronze(spark: SparkSession, source: Source) -> DataFrame:
    return quality.prd_bad_cost(_wh(spark, source).raw("crm_prd_info"))


def dq_prd_line_domain(spark: SparkSession, source: Source) -> DataFrame:
    return quality.prd_line_domain(_wh(spark, source).raw("crm_prd_info"))


def dq_prd_end_date_probe(spark: SparkSession, source: Source, keys: list[str] | None = None) -> DataFrame:
    """Raw versions of the products in ``keys`` (all products when None) with recomputed end dates."""
    return quality.prd_end_date_probe(_wh(spark, source).raw("crm_prd_info"), keys)


def dq_prd_dup_pk_silver(spark: SparkSession, source: Source) -> DataFrame:
    return quality.prd_dup_pk(_wh(spark, source).clean("crm_prd_info"))


def dq_prd_cost_silver(spark: SparkSession, source: Source) -> DataFrame:
    return quality.prd_bad_cost(_wh(spark, source).clean("crm_prd_info"))


def dq_sales_orphan_customers(spark: SparkSession, source: Source) -> DataFrame:
    w = _wh(spark, source)
    return quality.sales_orphan_customers(w.raw("crm_sales_details"), w.clean("crm_cust_info"))


def dq_sales_bad_dates(spark: SparkSession, source: Source) -> DataFrame:
    return quality.sales_bad_dates(_wh(spark, source).raw("crm_sales_details"))


def dq_sales_bad_dates_intended(spark: SparkSession, source: Source) -> DataFrame:
    return quality.sales_bad_dates_intended(_wh(spark, source).raw("crm_sales_details"))


def dq_sales_consistency(spark: SparkSession, source: Source) -> DataFrame:
    return quality.sales_consistency(_wh(spark, source).clean("crm_sales_details"))


def dq_erp_cust_dup(spark: SparkSession, source: Source) -> DataFrame:
    return quality.erp_cust_dup(_wh(spark, source).raw("erp_cust_az12"))


def dq_erp_cid_preview(spark: SparkSession, source: Source) -> DataFrame:
    return quality.erp_cid_preview(_wh(spark, source).raw("erp_cust_az12"))


def dq_erp_bdate_preview(spark: SparkSession, source: Source, as_of: _dt.date | None = None) -> DataFrame:
    return quality.erp_bdate_preview(_wh(spark, source).raw("erp_cust_az12"), as_of or _dt.date.today())


def dq_erp_gender_preview(spark: SparkSession, source: Source) -> DataFrame:
    return quality.erp_gender_preview(_wh(spark, source).raw("erp_cust_az12"))


def dq_erp_country_preview(spark: SparkSession, source: Source) -> DataFrame:
    return quality.erp_country_preview(_wh(spark, source).raw("erp_loc_a101"))


def quality_suite(spark: SparkSession, source: Source) -> DataFrame:
    """Violations of every check of the raw and clean layers, counted in one job."""
    w = _wh(spark, source)
    return quality.quality_suite(spark, w.raw_all(), w.clean_all())


def dq_gold_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Key rules of the star schema: unique surrogate keys, repeated business keys, fact lines without or with unknown keys."""
    return quality.gold_integrity(*_wh(spark, source).star())


# Refresh jobs.

ROW_COUNTS = "layer string, table_name string, row_count bigint"


def bronze_load(spark: SparkSession, source: Source) -> DataFrame:
    """Replace the raw layer with the six extracts in their declared types; rows read, written, rejected."""
    loads = _wh(spark, source).loading("bronze_load", (BRONZE,)).bring(BRONZE, SOURCE_TABLES).commit().run.loads
    rows = [(r.layer, r.table_name, r.rows_read, r.rows_loaded, r.rows_rejected) for r in loads]
    return spark.createDataFrame(
        rows, "layer string, table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint"
    )


def silver_load(spark: SparkSession, source: Source, as_of: _dt.date | None = None) -> DataFrame:
    """Replace the clean layer from a fresh raw load; rows in and out per table."""
    update = _dated(spark, source, as_of).loading("silver_load", (BRONZE, SILVER))
    run = update.bring(BRONZE, SOURCE_TABLES).bring(SILVER, SOURCE_TABLES).commit().run
    rows = [(name, run.table(BRONZE, name).rows, run.table(SILVER, name).rows) for name in SOURCE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint")


def gold_build(spark: SparkSession, source: Source, as_of: _dt.date | None = None) -> DataFrame:
    """Replace the star schema, and the reports over it, from fresh raw and clean layers; row count per star table."""
    rows = [row[1:] for row in _dated(spark, source, as_of).refresh().counts(GOLD) if row[1] in refresh.GOLD_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def warehouse_refresh(spark: SparkSession, source: Source, as_of: _dt.date | None = None) -> DataFrame:
    """Raw, clean and gold layers and both reports in dependency order; row count per stored object."""
    return spark.createDataFrame(_dated(spark, source, as_of).refresh().counts(BRONZE, SILVER, GOLD), ROW_COUNTS)


def refresh_from_files(spark: SparkSession, paths: dict[str, str], root: str, as_of: _dt.date | None = None, **csv_options: str) -> DataFrame:
    """Raw, clean and gold layers of the warehouse at ``root`` from delimited text files; rows and rejected lines per object.

    ``paths`` has the file or folder of each extract. Lines that do not fit
    are kept with their text in the ``rejected`` layer. Every query runs on the
    result: pass it ``Warehouse(spark, root=root)``.
    """
    loads = Warehouse(spark, None, as_of or _dt.date.today(), root).refresh(refresh.load_text(paths, **csv_options)).run.loads
    rows = [(r.layer, r.table_name, r.rows_loaded, r.rows_rejected) for r in loads]
    return spark.createDataFrame(rows, f"{ROW_COUNTS}, rows_rejected bigint")


#: Analyses that :func:`analyses_from_files` runs, and whether they need a reporting date.
ANALYSES = (
    "eda_product_hierarchy", "eda_key_metrics", "eda_customers_by_country", "eda_customers_by_gender", "eda_products_by_category",
    "eda_avg_cost_by_category", "eda_revenue_by_category", "eda_revenue_by_customer", "eda_revenue_by_country", "eda_items_by_country",
    "eda_top_five_products", "eda_bottom_five_products", "eda_top_five_products_ranked", "eda_top_five_products_ranked_sub",
    "eda_top_ten_customers", "adv_sales_by_year", "adv_sales_by_month", "adv_running_total", "adv_product_yoy", "adv_category_share",
    "adv_cost_segments", "adv_customer_segments", "report_customers", "report_products",
)


def analyses_from_files(spark: SparkSession, paths: dict[str, str], root: str, as_of: _dt.date | None = None, **csv_options: str) -> DataFrame:
    """Load the warehouse at ``root`` from delimited text files, run every analysis on it and store each result.

    Results are tables of the layer ``analyses``. Returns rows and the sum of
    the first total of each.
    """
    refresh_from_files(spark, paths, root, as_of, **csv_options)
    warehouse = Warehouse(spark, None, as_of, root)
    run, rows = warehouse.store.begin("analyses"), []
    for name in ANALYSES:
        run.write("analyses", name, globals()[name](spark, warehouse))
        result = run.read("analyses", name)
        total = next((c for c in result.columns if c.startswith("total")), None)
        summed = result.agg(F.sum(total).cast("long")).first()[0] if total else None
        rows.append((name, run.table("analyses", name).rows, summed))
    run.commit()
    return spark.createDataFrame(rows, "analysis string, row_count bigint, total bigint")


def load_audit(spark: SparkSession, source: Source, as_of: _dt.date | None = None) -> DataFrame:
    """Audit of one raw and clean load: rows, start, end, duration and error per table."""
    return refresh.audited_load(spark, _dated(spark, source, as_of))


def sales_stream_cleanse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines cleansed as a stream into the append-only clean sales table of the warehouse."""
    return cleanse_extract(spark, source_path(source_dir, "crm_sales_details"), LayerStore(spark, warehouse_root(spark, source_dir)))


# Sales analyses over clean order lines.

def customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """How many customers of each first-order month order again in later months, and for how much."""
    w = _wh(spark, source)
    return trade.customer_cohorts(w.clean("crm_sales_details"), w.clean("crm_cust_info"))


def report_product_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Yearly revenue, cost and margin per product, each line costed by the version in force on its order date."""
    w = _wh(spark, source)
    return trade.product_margin(w.clean("crm_sales_details"), w.clean("crm_prd_info"))


def product_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Products bought together in one order, with confidence and lift."""
    w = _wh(spark, source)
    return trade.product_pairs(w.raw("crm_sales_details"), w.clean("crm_prd_info"))


def customer_repurchase_scores(spark: SparkSession, source: Source, cutoff: _dt.date | None = None) -> DataFrame:
    """Each customer's chance of ordering again within 180 days from ``cutoff`` (today by default), and whether it happened."""
    w = _wh(spark, source)
    return repurchase.repurchase_scores(w.clean("crm_sales_details"), w.clean("crm_cust_info"), cutoff or _dt.date.today())


def sales_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Order lines and revenue per year from the raw extract to the sales fact."""
    w = _wh(spark, source)
    return trade.reconciliation(w.raw("crm_sales_details"), w.gold("fact_sales"))
