"""Trend, cumulative, year-over-year, part-to-whole and segmentation analyses of the fact.

Windows run only over already aggregated rows (years, months, product-years,
categories), never over order lines, so their partitions stay small however
large the fact grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldmart.functions.tsql import fold, int_avg, int_div, month_diff, percent_text
from goldmart.plans.grouping import group_by_text
from goldmart.plans.reports import spending_segment

# Distinct counts below this size are always counted exactly by the approximate summary.
EXACT_BELOW = 1_000


def _dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull())


def sales_months(fact: DataFrame) -> DataFrame:
    """Sales of every month and range of 32,768 customer keys, with a bitmap of the customers who ordered.

    Sums and bitmaps of months add up to those of any longer period, so exact
    counts of different customers never need the fact again. Keys are dense, so
    bitmaps are full; lines without a customer have a range of their own.
    """
    return (
        _dated(fact)
        .groupBy(F.trunc("order_date", "month").alias("month"), F.bitmap_bucket_number("customer_key").alias("key_range"))
        .agg(
            F.sum("sales_amount").alias("sales_amount"),
            F.sum("quantity").alias("quantity"),
            F.bitmap_construct_agg(F.bitmap_bit_position("customer_key")).alias("customers"),
        )
    )


def _sales_by(months: DataFrame, period: F.Column, name: str) -> DataFrame:
    per_range = months.groupBy(period.cast("int").alias(name), "key_range").agg(
        F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("units"), F.bitmap_or_agg("customers").alias("customers")
    )
    counted = F.when(F.col("key_range").isNotNull(), F.bitmap_count("customers")).otherwise(0)
    return (
        per_range.groupBy(name)
        .agg(F.sum("sales").alias("total_sales"), F.sum(counted).alias("total_customers"), F.sum("units").alias("total_quantity"))
        .orderBy(name)
    )


def sales_by_year(months: DataFrame) -> DataFrame:
    """Yearly sales and customers from :func:`sales_months`."""
    return _sales_by(months, F.year("month"), "order_year")


def sales_by_month(months: DataFrame) -> DataFrame:
    """Sales per calendar month number, all years pooled (seasonality), from :func:`sales_months`."""
    return _sales_by(months, F.month("month"), "order_month")


def sales_by_year_approx(fact: DataFrame, log_size: int = 15) -> DataFrame:
    """Yearly sales with distinct customers estimated by a HyperLogLog sketch of ``2 ** log_size`` places.

    Sums are exact, and the sketch's relative standard error is about half a
    percent. Years whose estimate is small are recounted exactly, so a count
    below 1,000 is always exact, and the recount reads only those years' lines.
    """
    dated = _dated(fact).withColumn("order_year", F.year("order_date").cast("int"))
    years = dated.groupBy("order_year").agg(
        F.sum("sales_amount").alias("total_sales"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", F.lit(log_size))), F.lit(0)).alias("_approx"),
        F.sum("quantity").alias("total_quantity"),
    )
    # One row per calendar year, so this list stays tiny however large the fact grows.
    found = years.collect()
    approx = fact.sparkSession.createDataFrame(found, years.schema)
    small_years = [r.order_year for r in found if r["_approx"] < EXACT_BELOW * 1.1]
    result = approx.withColumn("_exact", F.lit(None).cast("bigint"))
    if small_years:
        exact = (
            dated.filter(F.col("order_year").isin(small_years))
            .groupBy("order_year")
            .agg(F.countDistinct("customer_key").alias("_exact"))
        )
        result = approx.join(F.broadcast(exact), "order_year", "left")
    return result.select(
        "order_year",
        "total_sales",
        F.coalesce("_exact", "_approx").cast("bigint").alias("total_customers"),
        "total_quantity",
    ).orderBy("order_year")


def _running(fact: DataFrame, unit: str, cumulative: bool) -> DataFrame:
    periods = (
        _dated(fact)
        .groupBy(F.trunc("order_date", unit).alias("order_date"))
        .agg(F.sum("sales_amount").alias("total_sales"), int_avg("price").alias("avg_price"))
    )
    so_far = Window.orderBy("order_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # The production script partitions the running sum by its own period, so it equals the period's sales.
    running_window = so_far if cumulative else Window.partitionBy("order_date").orderBy("order_date")
    return periods.select(
        "order_date",
        "total_sales",
        F.sum("total_sales").over(running_window).alias("running_total_sales"),
        int_div(F.sum("avg_price").over(so_far), F.count("avg_price").over(so_far)).alias("moving_average_price"),
    ).orderBy("order_date")


def running_total(fact: DataFrame) -> DataFrame:
    """Yearly sales with the running total and moving average price as the production script computes them."""
    return _running(fact, "year", cumulative=False)


def running_total_intended(fact: DataFrame) -> DataFrame:
    """Monthly sales with a cumulative running total and moving average price."""
    return _running(fact, "month", cumulative=True)


def product_yoy(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each product name's yearly sales against its own average and its previous year present."""
    per_key_year = (
        _dated(fact)
        .groupBy("product_key", F.year("order_date").cast("int").alias("order_year"))
        .agg(F.sum("sales_amount").alias("_part"))
    )
    names = products.select(F.col("product_key").alias("_pk"), "product_name")
    joined = per_key_year.join(names, per_key_year["product_key"] == names["_pk"], "left")
    yearly = group_by_text(joined, ["product_name"], ["order_year"], total_sales=F.sum("_part"))
    yearly = yearly.withColumn("_name", fold("product_name"))
    whole = Window.partitionBy("_name")
    by_year = Window.partitionBy("_name").orderBy("order_year")
    avg = int_div(F.sum("total_sales").over(whole), F.count("total_sales").over(whole))
    shaped = yearly.select(
        "order_year", "product_name", "total_sales",
        avg.alias("average_price"),
        F.lag("total_sales").over(by_year).alias("py_sale"),
    )
    diff_avg = F.col("total_sales") - F.col("average_price")
    diff_py = F.col("total_sales") - F.col("py_sale")
    return shaped.select(
        "order_year", "product_name", "total_sales", "average_price",
        diff_avg.alias("diff_avg"),
        F.when(diff_avg > 0, "Above average").when(diff_avg < 0, "Below average").otherwise("Average").alias("avg_change"),
        "py_sale",
        diff_py.alias("diff_py_sale"),
        F.when(diff_py > 0, "Better than last year")
        .when(diff_py < 0, "Worse than last year")
        .otherwise("Same as last year")
        .alias("py_change"),
    ).orderBy(F.col("product_name").asc_nulls_first(), "order_year")


def category_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales, the overall sales and the category's share as percentage text."""
    per_key = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("_part"))
    cats = products.select(F.col("product_key").alias("_pk"), "category")
    joined = per_key.join(cats, per_key["product_key"] == cats["_pk"], "left")
    by_cat = group_by_text(joined, ["category"], total_sales=F.sum("_part"))
    overall = F.sum("total_sales").over(Window.partitionBy())
    with_total = by_cat.select("category", "total_sales", overall.alias("overall_sales"))
    share = F.try_divide(F.col("total_sales").cast("double") * 100.0, F.col("overall_sales").cast("double"))
    return with_total.select("category", "total_sales", "overall_sales", percent_text(share).alias("percentage_of_total"))


def cost_range(cost: F.Column) -> F.Column:
    """First matching range wins, so 500 falls in 100-500 and NULL in Above 1000."""
    return (
        F.when(cost < 100, "Below 100")
        .when(cost.between(100, 500), "100-500")
        .when(cost.between(500, 1000), "500-1000")
        .otherwise("Above 1000")
    )


def cost_segments(products: DataFrame) -> DataFrame:
    return (
        products.groupBy(cost_range(F.col("cost")).alias("cost_range"))
        .agg(F.count("product_key").alias("total_products"))
        .orderBy(F.col("total_products").desc(), "cost_range")
    )


def customer_segments(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers per spending segment, customers without any sales counted as New."""
    per_key = fact.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("spending"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    keys = customers.select(F.col("customer_key").alias("_ck"))
    joined = keys.join(per_key, keys["_ck"] == per_key["customer_key"], "left")
    ranked = joined.select(spending_segment(month_diff("_first", "_last"), F.col("spending")).alias("customer_rank"))
    return ranked.groupBy("customer_rank").agg(F.count(F.lit(1)).alias("total")).orderBy("total", "customer_rank")
