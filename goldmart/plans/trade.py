"""Analyses of order lines: customer retention, product margins, products bought together, and a reconciliation.

Lines are summed up per key and period before anything is joined, so a customer
or product with very many lines takes part in a join with a few rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldmart.plans.silver import crm_sales_details
from goldmart.sources.storage import checkpoint_root


def _number(col: str) -> Column:
    """A product or order number as it is compared and shown: upper case, no trailing blanks."""
    return F.upper(F.rtrim(col))


def _sum(col: str | Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def customer_cohorts(clean_sales: DataFrame, clean_cust: DataFrame) -> DataFrame:
    """One row per month of first order and months since then: customers that order, their share, and their sales."""
    lines = clean_sales.where("sls_order_dt is not null")
    monthly = lines.groupBy("sls_cust_id", F.trunc("sls_order_dt", "month").alias("month")).agg(F.sum("sls_sales").alias("sales"))
    known = monthly.join(clean_cust, F.col("sls_cust_id") == F.col("cst_id"), "left_semi")
    first = F.min("month").over(Window.partitionBy("sls_cust_id"))
    since = (12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")).cast("int")
    active = known.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), _sum("sales").alias("total_sales")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "total_sales",
    )


def product_margin(clean_sales: DataFrame, clean_prd: DataFrame) -> DataFrame:
    """Quantity, sales, cost and margin per product and order year.

    The unit cost is that of the version with the latest start not after the
    order date, or of the earliest version for orders before all of them. Of
    versions that start on one day the highest id counts.
    """
    known = clean_sales.where("sls_order_dt is not null and sls_sales is not null and sls_quantity is not null")
    lines = known.groupBy(_number("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day")).agg(
        F.sum("sls_quantity").alias("quantity"), F.sum("sls_sales").alias("sales")
    )
    latest = F.max(F.struct("prd_id", "prd_cost"))["prd_cost"]
    versions = clean_prd.groupBy(_number("prd_key").alias("product_number"), F.col("prd_start_dt").alias("day")).agg(latest.alias("cost"))
    # Days of orders and days of new costs meet in one window per product, so no version multiplies a line.
    days = Window.partitionBy("product_number")
    in_force = F.last("cost", ignorenulls=True).over(days.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    earliest = F.min(F.when(F.col("cost").isNotNull(), F.struct("day", "cost"))).over(days)["cost"]
    costed = lines.unionByName(versions, allowMissingColumns=True).withColumn("unit_cost", F.coalesce(in_force, earliest))
    yearly = costed.where("quantity is not null and unit_cost is not null").groupBy("product_number", F.year("day").alias("order_year")).agg(
        F.sum("quantity").alias("quantity"),
        F.sum("sales").alias("total_sales"),
        F.sum(F.col("quantity") * F.col("unit_cost")).alias("total_cost"),
    )
    margin = F.col("total_sales") - F.col("total_cost")
    percent = F.try_divide(100.0 * margin, F.col("total_sales"))
    return yearly.select("*", margin.alias("margin"), percent.alias("margin_pct"))


def product_pairs(raw_sales: DataFrame, clean_prd: DataFrame, slice_products: int = 1000) -> DataFrame:
    """Each pair of known products that share an order, with counts of orders, confidence both ways, and lift.

    An order holds a product once. Its products are listed in one row, which
    gives its pairs without a join. The pairs of an order with more than
    ``slice_products`` products are formed in several tasks: each slice of its
    products meets all that follow.
    """
    spark = raw_sales.sparkSession
    lines = raw_sales.select(_number("sls_ord_num").alias("order_number"), _number("sls_prd_key").alias("product"))
    lines = lines.join(clean_prd.select(_number("prd_key").alias("product")), "product", "left_semi")
    checkpoint_root(spark)
    baskets = lines.groupBy("order_number").agg(F.sort_array(F.collect_set("product")).alias("products"))
    baskets = baskets.withColumn("size", F.size("products")).checkpoint()  # read by every step below
    orders = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    several = baskets.where("order_number is not null and size > 1")
    large = several.where(F.col("size") > slice_products)
    large = large.withColumn("first", F.explode(F.sequence(F.lit(1), "size", F.lit(slice_products))))
    # Spark leaves a given number of partitions as it is; it would merge those of a few long rows into one task.
    large = large.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "order_number", "first")
    slices = several.where(F.col("size") <= slice_products).withColumn("first", F.lit(1)).unionByName(large)
    last = F.least(F.col("first") + (slice_products - 1), "size")
    places = slices.select("products", "size", F.explode(F.sequence("first", last)).alias("place"))
    shared = places.select(
        F.get("products", F.col("place") - 1).alias("product_a"), F.explode(F.slice("products", F.col("place") + 1, F.col("size"))).alias("product_b")
    )
    both = shared.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    counted = both.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
    all_orders = baskets.agg(F.count("order_number")).scalar()
    return counted.select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b",
        (F.col("orders_both") / F.col("orders_a")).alias("confidence_a_to_b"),
        (F.col("orders_both") / F.col("orders_b")).alias("confidence_b_to_a"),
        (F.col("orders_both").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def reconciliation(raw_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and revenue per order year: raw, repaired, repeated, and as they stand in the fact."""
    copies = raw_sales.groupBy(*raw_sales.columns).agg(F.count(F.lit(1)).alias("copies"))
    # The repair reads each line's own values, so equal lines are repaired once.
    repaired = crm_sales_details(copies, "copies", F.col("sls_sales").alias("raw_sales"))
    n, clean = F.col("copies"), F.col("sls_sales")
    lines = repaired.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        _sum(n).alias("raw_lines"), _sum(n * F.col("raw_sales")).alias("raw_sales"), _sum(n * clean).alias("clean_sales"),
        _sum(n - 1).alias("repeated_lines"), _sum((n - 1) * clean).alias("repeated_sales"),
    )
    amount = F.col("sales_amount")
    sold = fact.groupBy(F.year("order_date").alias("_year")).agg(
        F.count(F.lit(1)).alias("fact_lines"), _sum(amount).alias("fact_sales"),
        _sum(F.when(F.col("product_key").isNull(), amount)).alias("no_product_sales"),
        _sum(F.when(F.col("customer_key").isNull(), amount)).alias("no_customer_sales"),
    )
    return lines.join(sold, F.col("order_year").eqNullSafe(F.col("_year")), "left").drop("_year")
