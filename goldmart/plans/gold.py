"""Star schema: customer and product dimensions with dense surrogate keys, and the sales fact.

Business keys are compared the way the source system compares text (case and
trailing blanks ignored), through a folded key column on both join sides.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldmart.functions.tsql import fold
from goldmart.operators.keys import dense_key, key_blocks, sent_if_few, with_keys

DIM_CUSTOMERS_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birth_date", "create_date",
]
DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "sub_category", "maintenance", "cost", "product_line", "start_date",
]
FACT_SALES_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
    "sales_amount", "quantity", "price",
]
CUBE_COLUMNS = ["period", "period_start", "by_country", "country", "by_category", "category"]
FLAT_CUSTOMER_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name", "country", "marital_status", "gender", "birth_date"]
FLAT_PRODUCT_COLUMNS = ["product_number", "product_name", "category", "sub_category", "maintenance", "product_line", "cost"]
#: Products up to this number are sent to the order lines, with all their attributes some 100 MB.
MOST_SENT_PRODUCTS = 500_000


def dim_customers(cust: DataFrame, az12: DataFrame, loc: DataFrame) -> DataFrame:
    """Clean CRM customers with ERP birth date, gender fallback and country, numbered 1..N.

    Both ERP tables join on the same folded customer number, so one shuffle
    of the CRM side serves the two joins. ERP numbers that occur twice repeat
    the customer, as the source data dictates; the key still numbers every row.
    """
    ci = cust.withColumn("_ck", fold("cst_key"))
    ca = az12.select(fold("cid").alias("_ck"), "bdate", "gen")
    la = loc.select(fold("cid").alias("_ck"), "cntry")
    joined = ci.join(ca, "_ck", "left").join(la, "_ck", "left")
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.when(F.col("cst_gndr") != F.lit("n/a"), F.col("cst_gndr"))
        .otherwise(F.coalesce(F.col("gen"), F.lit("n/a")))
        .alias("gender"),
        F.col("bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
    )
    return dense_key(rows, DIM_CUSTOMERS_COLUMNS[1:], "customer_key")


def current_products(prd: DataFrame) -> DataFrame:
    """Current product versions: those without a derived end date."""
    return prd.filter(F.col("prd_end_dt").isNull())


def dim_product(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Current product versions with category attributes, numbered by start date and product number."""
    pc = cat.select(fold("id").alias("_cat"), "cat", "subcat", "maintenance")
    current = current_products(prd).withColumn("_cat", fold("cat_id"))
    rows = current.join(pc, "_cat", "left").select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("sub_category"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = ["start_date", "product_number"] + [c for c in DIM_PRODUCT_COLUMNS[1:] if c not in ("start_date", "product_number")]
    return dense_key(rows, order, "product_key").select(*DIM_PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean order lines with business keys replaced by the dimensions' surrogate keys.

    Two left joins, no filter: lines without a match keep a NULL key, and a
    business key repeated in a dimension repeats the line. The lines are read
    once. Customers are numbered in the order of their ids, so their keys are
    looked up in blocks of ids, few enough to be sent to the lines of very
    large tables, and so are the products, unless they are very many.
    """
    lines = sales.withColumn("_pk", fold("sls_prd_key"))
    prod = products.select(fold("product_number").alias("_pk"), "product_key")
    blocks = key_blocks(customers, "customer_id", "customer_key")
    return with_keys(lines.join(sent_if_few(prod, MOST_SENT_PRODUCTS), "_pk", "left"), "sls_cust_id", blocks, "customer_key").select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def flat_sales(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every line of the fact with its customer's and its product's attributes, for tools that read one wide table.

    Lines are shuffled to meet their customers while they are narrow. The
    products are sent to them, so wide lines are only shuffled if products are very many.
    """
    people = customers.select("customer_key", *FLAT_CUSTOMER_COLUMNS)
    goods = sent_if_few(products.select("product_key", *FLAT_PRODUCT_COLUMNS), MOST_SENT_PRODUCTS)
    measures = [c for c in FACT_SALES_COLUMNS if not c.endswith("_key")]
    return fact.join(people, "customer_key", "left").join(goods, "product_key", "left").select(
        *measures, *FLAT_CUSTOMER_COLUMNS, *FLAT_PRODUCT_COLUMNS
    )


def _one_spelling(dimension: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, text)`` of a dimension, each text in the smallest of the spellings that compare equal."""
    rows = dimension.select(key, F.col(text).alias("_as_written"), fold(text).alias("_same"))
    spelled = rows.groupBy("_same").agg(F.min("_as_written").alias(text))
    return rows.join(spelled.withColumnRenamed("_same", "_text"), F.col("_same") == F.col("_text"), "left").select(key, text)


def _cube_groups(cells: Column) -> Column:
    """Every group of the cube that one of ``cells (month, country, category)`` belongs to, once.

    Groups of different kinds are never equal, so each kind is made distinct by itself.
    ``cells`` are distinct, and so are their groups of the finest kind.
    """

    def kind(period: str, by_country: bool, by_category: bool) -> Column:
        def group(cell: Column) -> Column:
            month, none = cell["month"], F.lit(None)
            start = {"all": none.cast("date"), "year": F.trunc(month, "year"), "month": month}[period]
            return F.struct(
                F.lit(period).alias("period"), start.alias("period_start"),
                F.lit(by_country).alias("by_country"), (cell["country"] if by_country else none.cast("string")).alias("country"),
                F.lit(by_category).alias("by_category"), (cell["category"] if by_category else none.cast("string")).alias("category"),
            )

        groups = F.transform(cells, group)
        return groups if period == "month" and by_country and by_category else F.array_distinct(groups)

    return F.flatten(F.array(*(kind(p, *by) for p in ("all", "year", "month") for by in product((False, True), repeat=2))))


def sales_cube(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, units, orders and customers by period, country and category, with every subtotal.

    Orders and customers are counted without a distinct aggregate over the
    lines: each lists the cells it has lines in, which are few however many the
    lines, and counts once in every group that one of them belongs to. Most
    orders list the same cells as many others and are counted together first.
    """
    people, goods = _one_spelling(customers, "customer_key", "country"), _one_spelling(products, "product_key", "category")
    lines = fact.where("order_date is not null").join(people, "customer_key", "left").join(goods, "product_key", "left")
    cell = F.struct(F.trunc("order_date", "month").alias("month"), "country", "category")
    lines = lines.select("order_number", "customer_key", "sales_amount", "quantity", cell.alias("cell"))
    nothing, one = F.lit(None).cast("long"), F.lit(1).cast("long")

    def listed(key: str) -> DataFrame:
        return lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_set("cell")).alias("cells"))

    def once_each(listing: DataFrame, orders: Column, buyers: Column) -> DataFrame:
        return listing.select(F.explode(_cube_groups(F.col("cells"))).alias("group"), nothing, nothing, orders, buyers)

    sums = lines.groupBy("cell").agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("units"))
    sums = sums.select(F.explode(_cube_groups(F.array("cell"))).alias("group"), "sales", "units", nothing.alias("orders"), nothing.alias("buyers"))
    orders = listed("order_number").groupBy("cells").agg(F.count(F.lit(1)).alias("orders"))
    parts = sums.union(once_each(orders, F.col("orders"), nothing)).union(once_each(listed("customer_key"), nothing, one))
    return (
        parts.groupBy("group")
        .agg(
            F.sum("sales").alias("total_sales"),
            F.sum("units").alias("total_quantity"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("total_orders"),
            F.coalesce(F.sum("buyers"), F.lit(0)).cast("long").alias("total_customers"),
        )
        .select(*(F.col(f"group.{c}") for c in CUBE_COLUMNS), "total_sales", "total_quantity", "total_orders", "total_customers")
    )
