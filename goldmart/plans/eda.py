"""Exploration of the star schema: dimension profiles, revenue rankings and headline measures.

Revenue queries sum the fact per surrogate key before joining the dimension,
then group the few per-key rows by the dimension attribute. The sums are
identical to grouping the joined lines, while the join and the final grouping
see one row per key, which keeps hot customers and products out of the
shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldmart.functions.tsql import fold, int_avg, int_div
from goldmart.plans.grouping import distinct_text, group_by_text


def _count_by(dim: DataFrame, text_col: str, counted: str, name: str) -> DataFrame:
    grouped = group_by_text(dim, [text_col], **{name: F.count(counted)})
    return grouped.orderBy(F.col(name).desc_nulls_last(), F.col(text_col).asc_nulls_first())


def customers_by_country(customers: DataFrame) -> DataFrame:
    return _count_by(customers, "country", "customer_id", "total_customers")


def customers_by_gender(customers: DataFrame) -> DataFrame:
    return _count_by(customers, "gender", "customer_id", "total_customers")


def products_by_category(products: DataFrame) -> DataFrame:
    return _count_by(products, "category", "product_id", "total_products")


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    """Integer average of the known costs per category (NULL category is a group)."""
    grouped = group_by_text(products, ["category"], costs=F.sum("cost"), known=F.count("cost"))
    return grouped.select(int_div("costs", "known").alias("avg_cost"), "category")


def product_hierarchy(products: DataFrame) -> DataFrame:
    return distinct_text(products, ["category", "sub_category", "product_name"])


def _sum_per_key(fact: DataFrame, key: str, measure: str, name: str) -> DataFrame:
    return fact.groupBy(key).agg(F.sum(measure).alias(name))


def _with_dimension(per_key: DataFrame, dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    d = dim.select(F.col(key).alias("_dim_key"), *attrs)
    return per_key.join(d, per_key[key] == d["_dim_key"], "left").drop("_dim_key")


def _by_dimension_text(fact: DataFrame, dim: DataFrame, key: str, text_col: str, measure: str, name: str) -> DataFrame:
    per_key = _sum_per_key(fact, key, measure, "_part")
    joined = _with_dimension(per_key, dim, key, [text_col])
    grouped = group_by_text(joined, [text_col], **{name: F.sum("_part")})
    return grouped.orderBy(F.col(name).desc_nulls_last(), F.col(text_col).asc_nulls_first())


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    return _by_dimension_text(fact, products, "product_key", "category", "sales_amount", "total_revenue")


def revenue_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    return _by_dimension_text(fact, customers, "customer_key", "country", "sales_amount", "total_revenue")


def items_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    return _by_dimension_text(fact, customers, "customer_key", "country", "quantity", "total_sold_items")


def revenue_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer key with the customer's names, largest first."""
    per_key = _sum_per_key(fact, "customer_key", "sales_amount", "total_revenue")
    joined = _with_dimension(per_key, customers, "customer_key", ["first_name", "last_name"])
    return joined.select("customer_key", "first_name", "last_name", "total_revenue").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()
    )


def revenue_by_product_name(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product name (names compared as the source system does)."""
    per_key = _sum_per_key(fact, "product_key", "sales_amount", "_part")
    joined = _with_dimension(per_key, products, "product_key", ["product_name"])
    return group_by_text(joined, ["product_name"], total_revenue=F.sum("_part"))


def top_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue, highest first (a top-n report)."""
    ranked = revenue_by_product_name(fact, products)
    return ranked.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()).limit(n)


def bottom_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the lowest revenue, lowest first; NULL revenue counts lowest."""
    ranked = revenue_by_product_name(fact, products)
    return ranked.orderBy(F.col("total_revenue").asc_nulls_first(), F.col("product_name").asc_nulls_first()).limit(n)


def _revenue_rank() -> F.Column:
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first())
    return F.row_number().over(w).cast("bigint")


def top_products_ranked(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` product names with their revenue rank; Spark plans the rank filter as a top-n."""
    ranked = revenue_by_product_name(fact, products).withColumn("rank_products", _revenue_rank())
    return ranked.filter(F.col("rank_products") <= n).select("rank_products", "product_name", "total_revenue").orderBy(
        "rank_products"
    )


def top_products_ranked_sub(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Same ranking written as a query over the ranked groups, filtered afterwards by rank."""
    groups = revenue_by_product_name(fact, products)
    ranked = groups.select(_revenue_rank().alias("rank_products"), "product_name", "total_revenue")
    return ranked.where(F.col("rank_products") <= F.lit(n)).orderBy("rank_products")


def top_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue, with their names (a top-n report)."""
    return revenue_by_customer(fact, customers).limit(n)


def _labelled(row: DataFrame, labels: dict[str, str]) -> DataFrame:
    """A one-row aggregate turned into (measure_name, measure_value) rows, one per column."""
    pairs = [
        F.struct(F.lit(label).alias("measure_name"), F.col(col).cast("bigint").alias("measure_value"))
        for col, label in labels.items()
    ]
    return row.select(F.explode(F.array(*pairs)).alias("_m")).select("_m.*")


def key_metrics(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Six labelled whole-number measures; one aggregate per table (one scan each), then turned into rows."""
    fact_row = fact.agg(
        F.sum("sales_amount").alias("sales"),
        F.sum("quantity").alias("quantity"),
        int_avg("price").alias("price"),
        F.countDistinct("order_number").alias("orders"),
    )
    product_row = products.agg(F.countDistinct(fold("product_name")).alias("products"))
    customer_row = customers.agg(F.countDistinct("customer_key").alias("customers"))
    return (
        _labelled(fact_row, {"sales": "Total Sales", "quantity": "Total Quantity", "price": "Average Price", "orders": "Total Nr. Orders"})
        .unionByName(_labelled(product_row, {"products": "Total Nr. Products"}))
        .unionByName(_labelled(customer_row, {"customers": "Total Nr. Customers"}))
    )
