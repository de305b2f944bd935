"""Customer and product KPI reports over the star schema.

Both reports aggregate the fact per surrogate key first and only then join
the dimension: the grouping attributes depend on the key alone, so the result
is the same as grouping the joined lines, but the join sees one row per key
instead of every order line, and a hot customer or product never meets a
shuffle join with all its lines. Orders, products and customers are counted from
their distinct pairs with the key, which spreads one key's values over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldmart.functions.tsql import concat_nn, int_div, month_diff, year_diff

REPORT_CUSTOMERS_COLUMNS = [
    "customer_key", "customer_number", "customer_name", "age", "age_group", "customer_segment",
    "last_order_date", "recency", "total_orders", "total_sales", "avg_order_value", "avg_monthly_spend",
    "total_quantity", "total_products", "lifespan",
]
REPORT_PRODUCTS_COLUMNS = [
    "product_key", "product_name", "category", "sub_category", "cost", "last_sale_date", "recency",
    "product_segment", "lifespan", "total_orders", "total_customers", "total_sales", "total_quantity_sold",
    "avg_selling_price", "avg_order_revenue", "avg_monthly_revenue",
]

_EPOCH = _dt.date(1900, 1, 1)


def _lit_date(d: _dt.date | Column) -> Column:
    return d if isinstance(d, Column) else F.lit(d)


def age_group(age: Column) -> Column:
    return (
        F.when(age < 20, "Under 20")
        .when(age.between(20, 29), "20-29")
        .when(age.between(30, 39), "30-39")
        .when(age.between(40, 49), "40-49")
        .otherwise("50 and Above")
    )


def spending_segment(lifespan: Column, sales: Column) -> Column:
    """VIP: a year or more of history and over 5000 spent; Regular: a year or more; else New."""
    return (
        F.when((lifespan >= 12) & (sales > 5000), "VIP")
        .when((lifespan >= 12) & (sales <= 5000), "Regular")
        .otherwise("New")
    )


def average_per_month(total: Column, lifespan: Column) -> Column:
    return F.when(lifespan == 0, F.lit(0).cast("bigint")).otherwise(int_div(total, lifespan))


def _totals_per_key(lines: DataFrame, key: str, different: dict[str, str], *totals: Column) -> DataFrame:
    """``totals`` of the ``lines`` of each ``key``, and how many different values they have in the columns of ``different``.

    Each column's values are found by a grouping of their own. Distinct
    aggregates beside the totals would repeat every line for each of them and
    carry all totals with every value, which large tables have no memory for.
    """
    parts = lines
    for name, column in different.items():
        pairs = lines.where(F.col(column).isNotNull()).select(key, column).distinct()
        parts = parts.unionByName(pairs.select(key, F.lit(1).alias(name)), allowMissingColumns=True)
    return parts.groupBy(key).agg(*(F.count(name).alias(name) for name in different), *totals)


def customer_report(fact: DataFrame, customers: DataFrame, as_of: _dt.date | Column, recency_from_last_order: bool = False) -> DataFrame:
    """One row per customer with orders, sales, segment, recency and averages.

    ``recency`` follows the production report, which reads the lifespan in
    months as a number of days after 1900-01-01; with
    ``recency_from_last_order`` it is the months since the last order, as the
    report's description intends.
    """
    as_of_col = _lit_date(as_of)
    per_key = _totals_per_key(
        fact.filter(F.col("order_date").isNotNull()),
        "customer_key",
        {"total_orders": "order_number", "total_products": "product_key"},
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    dim = customers.select(
        F.col("customer_key").alias("_ck"), "customer_number", "first_name", "last_name", "birth_date"
    )
    joined = per_key.join(dim, per_key["customer_key"] == dim["_ck"], "left")
    lifespan = month_diff("first_order_date", "last_order_date")
    age = year_diff("birth_date", as_of_col).cast("int")
    if recency_from_last_order:
        recency = month_diff("last_order_date", as_of_col)
    else:
        recency = month_diff(F.date_add(F.lit(_EPOCH), lifespan), as_of_col)
    shaped = joined.select(
        "customer_key",
        "customer_number",
        concat_nn("first_name", F.lit(" "), "last_name").alias("customer_name"),
        age.alias("age"),
        "last_order_date",
        lifespan.cast("int").alias("lifespan"),
        recency.cast("int").alias("recency"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
    )
    return shaped.select(
        "customer_key",
        "customer_number",
        "customer_name",
        "age",
        age_group(F.col("age")).alias("age_group"),
        spending_segment(F.col("lifespan"), F.col("total_sales")).alias("customer_segment"),
        "last_order_date",
        "recency",
        "total_orders",
        "total_sales",
        int_div("total_sales", "total_orders").alias("avg_order_value"),
        average_per_month(F.col("total_sales"), F.col("lifespan")).alias("avg_monthly_spend"),
        "total_quantity",
        "total_products",
        "lifespan",
    )


def product_segment(sales: Column) -> Column:
    """Low below 100, mid-range 100 to 300, high otherwise; the low label keeps its historic spelling."""
    return F.when(sales < 100, "Low-perfomers").when(sales.between(100, 300), "Mid-range").otherwise("High-performers")


def product_report(fact: DataFrame, products: DataFrame, as_of: _dt.date | Column) -> DataFrame:
    """One row per product with orders, customers, sales, segment, recency and averages."""
    as_of_col = _lit_date(as_of)
    q, s = F.col("quantity"), F.col("sales_amount")
    unit_price = F.when(q.isNotNull() & s.isNotNull() & (q != 0), s.cast("double") / q.cast("double"))
    per_key = _totals_per_key(
        fact.filter(F.col("order_date").isNotNull()),
        "product_key",
        {"total_orders": "order_number", "total_customers": "customer_key"},
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.avg(unit_price).alias("_avg_price"),
    )
    dim = products.select(F.col("product_key").alias("_pk"), "product_name", "category", "sub_category", "cost")
    joined = per_key.join(dim, per_key["product_key"] == dim["_pk"], "left")
    lifespan = month_diff("first_sale_date", "last_sale_date").cast("int")
    shaped = joined.select(
        "product_key", "product_name", "category", "sub_category", "cost", "last_sale_date",
        month_diff("last_sale_date", as_of_col).cast("int").alias("recency"),
        lifespan.alias("lifespan"),
        "total_orders", "total_customers", "total_sales", "total_quantity_sold",
        F.round("_avg_price", 1).alias("avg_selling_price"),
    )
    return shaped.select(
        "product_key", "product_name", "category", "sub_category", "cost", "last_sale_date", "recency",
        product_segment(F.col("total_sales")).alias("product_segment"),
        "lifespan", "total_orders", "total_customers", "total_sales", "total_quantity_sold", "avg_selling_price",
        int_div("total_sales", "total_orders").alias("avg_order_revenue"),
        average_per_month(F.col("total_sales"), F.col("lifespan")).alias("avg_monthly_revenue"),
    )


REPORT_SEGMENT_COLUMNS = [
    "age_group", "customer_segment", "total_customers", "total_orders", "total_sales", "total_quantity",
    "avg_order_value", "avg_sales_per_customer", "sales_share",
]


def customer_segment_rollup(report: DataFrame) -> DataFrame:
    """Customer report rolled up per age group and spending segment.

    One row per (age group, segment) pair present: customers, orders, sales
    and quantity summed over the report's rows, sales per order and per
    customer (integer division, 0 when there is nothing to divide by), and the
    pair's percent of all sales, rounded to two places. The grouping is
    combined map-side; its output is bounded by the five age groups times the
    three segments, so the share is taken over that small result.
    """
    per_group = report.groupBy("age_group", "customer_segment").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_sales").alias("total_sales"),
        F.sum("total_quantity").alias("total_quantity"),
    )
    all_sales = F.sum("total_sales").over(Window.partitionBy(F.lit(0)))
    return per_group.select(
        "age_group",
        "customer_segment",
        "total_customers",
        "total_orders",
        "total_sales",
        "total_quantity",
        F.when(F.col("total_orders") == 0, F.lit(0).cast("bigint"))
        .otherwise(int_div("total_sales", "total_orders"))
        .alias("avg_order_value"),
        int_div("total_sales", "total_customers").alias("avg_sales_per_customer"),
        F.when(all_sales == 0, F.lit(None).cast("double"))
        .otherwise(F.round(F.col("total_sales").cast("double") * 100.0 / all_sales, 2))
        .alias("sales_share"),
    )


REPORT_PRODUCT_SEGMENT_COLUMNS = [
    "category", "product_segment", "total_products", "total_sales", "total_quantity_sold",
    "avg_sales_per_product", "sales_share",
]


def product_segment_rollup(report: DataFrame) -> DataFrame:
    """Product report rolled up per category and revenue segment.

    One row per (category, segment) pair present, NULL category included:
    products, sales and quantity summed over the report's rows, sales per
    product (integer division) and the pair's percent of all sales, rounded to
    two places. The output is bounded by categories times three segments.
    """
    per_group = report.groupBy("category", "product_segment").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.sum("total_sales").alias("total_sales"),
        F.sum("total_quantity_sold").alias("total_quantity_sold"),
    )
    all_sales = F.sum("total_sales").over(Window.partitionBy(F.lit(0)))
    return per_group.select(
        "category",
        "product_segment",
        "total_products",
        "total_sales",
        "total_quantity_sold",
        int_div("total_sales", "total_products").alias("avg_sales_per_product"),
        F.when(all_sales == 0, F.lit(None).cast("double"))
        .otherwise(F.round(F.col("total_sales").cast("double") * 100.0 / all_sales, 2))
        .alias("sales_share"),
    )
