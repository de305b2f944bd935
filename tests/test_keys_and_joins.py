"""Distributed surrogate keys and per-key lead against their plain definitions."""

import datetime as _dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from goldmart.functions.tsql import fold
from goldmart.operators.keys import dense_key, key_blocks, with_keys
from goldmart.operators.windows import lead_by_key
from goldmart.plans import gold


def test_dense_key_equals_global_row_number(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), rng.choice(["a", "b", None, "c "])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "x int, y string")
    keyed = dense_key(df, ["x", "y"], "k", num_partitions=7)
    got = sorted((r.k, r.x, r.y) for r in keyed.collect())
    order = Window.orderBy(F.col("x").asc_nulls_first(), F.col("y").asc_nulls_first())
    expected = sorted((r.k, r.x, r.y) for r in df.withColumn("k", F.row_number().over(order)).collect())
    assert [k for k, _, _ in got] == list(range(1, 3001))
    # Rows equal in (x, y) are identical, so the sorted (key, row) lists must match exactly.
    assert got == expected


def test_dense_key_on_empty_input(spark):
    df = spark.createDataFrame([], "x int")
    assert dense_key(df, ["x"], "k").count() == 0


def test_keys_from_blocks_equal_a_join(spark):
    rng = random.Random(3)
    ids = [None, None, -(2**63), 2**63 - 1, -65, -64, -1, 0, 63, 63, 63, 64, 127, *(rng.randint(-300, 300) for _ in range(300))]
    keyed = dense_key(spark.createDataFrame([(i,) for i in ids], "id bigint"), ["id"], "k")
    lines = spark.createDataFrame([(i,) for i in [*range(-400, 400), None, -(2**63), 2**63 - 1, 5, 5]], "i bigint")
    got = with_keys(lines, "i", key_blocks(keyed, "id", "k"), "k").select("i", "k")
    expected = lines.join(keyed, lines.i == keyed.id, "left").select("i", "k")
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_order_lines_are_not_shuffled_to_find_their_customers(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    own = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the customers were too many to be broadcast
    try:
        customers = spark.range(1, 1001).select((F.col("id") * 3).alias("customer_id"), F.col("id").alias("customer_key"))
        products = spark.createDataFrame([("A", 1)], "product_number string, product_key bigint")
        kinds = {"sls_ord_num": "string", "sls_prd_key": "string", "sls_order_dt": "date", "sls_ship_dt": "date", "sls_due_dt": "date"}
        numbers = ("sls_sales", "sls_quantity", "sls_price")
        sales = spark.range(3000).select(F.col("id").alias("sls_cust_id"), *(F.lit(None).cast(k).alias(c) for c, k in kinds.items()), *(F.lit(1).alias(c) for c in numbers))
        fact = gold.fact_sales(sales, products, customers)
        assert "hashpartitioning(sls_cust_id" not in fact._jdf.queryExecution().executedPlan().toString()
        assert fact.agg(F.count("customer_key"), F.sum("customer_key")).first()[:] == (999, 999 * 1000 // 2)
    finally:
        spark.conf.set(threshold, own)


def test_order_lines_are_not_shuffled_to_find_their_products(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    own = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if Spark took the products for too many to be broadcast
    try:
        customers = spark.createDataFrame([(7, 1)], "customer_id bigint, customer_key bigint")
        products = spark.range(1, 101).select(F.concat(F.lit("P-"), "id").alias("product_number"), F.col("id").alias("product_key"))
        kinds = {"sls_ord_num": "string", "sls_order_dt": "date", "sls_ship_dt": "date", "sls_due_dt": "date"}
        numbers = ("sls_cust_id", "sls_sales", "sls_quantity", "sls_price")
        keys = F.concat(F.lit("p-"), F.col("id"), F.lit(" ")).alias("sls_prd_key")
        sales = spark.range(300).select(keys, *(F.lit(None).cast(k).alias(c) for c, k in kinds.items()), *(F.lit(1).alias(c) for c in numbers))
        fact = gold.fact_sales(sales, products, customers)
        assert "hashpartitioning(_pk" not in fact._jdf.queryExecution().executedPlan().toString()
        assert fact.agg(F.count(F.lit(1)), F.count("product_key"), F.sum("product_key")).first()[:] == (300, 100, 5050)
    finally:
        spark.conf.set(threshold, own)


def test_wide_order_lines_are_not_shuffled(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    own = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if Spark took both dimensions for too many to be broadcast
    try:
        def dimension(key, attributes):
            return spark.range(1, 11).select(F.col("id").alias(key), *(F.concat(F.lit(c), "id").alias(c) for c in attributes))

        i = F.col("id")
        lines = {"product_key": F.when(i < 15, i), "customer_key": F.when(i > 4, i)}
        fact = spark.range(20).select(*(lines.get(c, i).alias(c) for c in gold.FACT_SALES_COLUMNS))
        flat = gold.flat_sales(fact, dimension("product_key", gold.FLAT_PRODUCT_COLUMNS), dimension("customer_key", gold.FLAT_CUSTOMER_COLUMNS))
        assert "hashpartitioning(product_key" not in flat._jdf.queryExecution().executedPlan().toString()
        got = {(r.order_number, r.product_name, r.first_name) for r in flat.collect()}
        assert got == {(n, f"product_name{n}" if 1 <= n <= 10 else None, f"first_name{n}" if 5 <= n <= 10 else None) for n in range(20)}
    finally:
        spark.conf.set(threshold, own)


def _brute_force_next_start(rows):
    """Successor's start date per prd_id: same folded key, ordered by (start NULLs first, id)."""
    def fold_key(k):
        return None if k is None else k.rstrip(" ").lower()

    def order(r):
        return (r[2] is not None, r[2] or _dt.date.min, r[0])

    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(fold_key(r[1]), []).append(r)
    for members in groups.values():
        members.sort(key=order)
        for i, r in enumerate(members):
            out[r[0]] = members[i + 1][2] if i + 1 < len(members) else None
    return out


def test_lead_by_key_equals_brute_force(spark):
    d = _dt.date
    # Product versions: one key spelled three ways (case, trailing blank), NULL keys,
    # NULL start dates, a leading blank that keeps a key apart, a key with one version.
    rows = [
        (1, "AB-1", d(2020, 1, 1)), (2, "ab-1", d(2021, 1, 1)), (3, "AB-1 ", d(2019, 6, 1)),
        (4, "AB-1", None), (5, " AB-1", d(2020, 1, 1)), (6, None, d(2022, 1, 1)),
        (7, None, d(2018, 1, 1)), (8, None, None), (9, "CD-2", d(2023, 3, 1)),
        (10, "AB-1", d(2021, 1, 1)), (11, "EF-3", d(2020, 5, 5)), (12, "ef-3", d(2020, 5, 5)),
    ]
    df = spark.createDataFrame(rows, "prd_id int, prd_key string, prd_start_dt date")
    got = lead_by_key(df, fold("prd_key"), "prd_start_dt", ["prd_id"], "nxt")
    assert got.columns == ["prd_id", "prd_key", "prd_start_dt", "nxt"]
    result = {r.prd_id: r.nxt for r in got.collect()}
    assert len(result) == len(rows) and got.count() == len(rows)
    assert result == _brute_force_next_start(rows)
