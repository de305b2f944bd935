"""Pairs of products within orders, a very large order among them."""

from collections import Counter
from itertools import combinations

from goldmart.plans.trade import product_pairs


def test_pairs_of_a_large_order_are_complete(spark):
    # Made-up orders: one with 40 products, some with a few, one with an unknown product only.
    baskets = {"SO1": range(40), "SO2": (3, 1, 3), "SO3": (1,), "SO4": (3, 1, 39), "SO5": (99,)}
    lines = spark.createDataFrame([(o, f"P{p:02d}") for o, products in baskets.items() for p in products], "sls_ord_num string, sls_prd_key string")
    known = spark.createDataFrame([(f"p{p:02d} ",) for p in range(40)], "prd_key string")
    held = [{f"P{p:02d}" for p in products if p < 40} for products in baskets.values()]
    both = Counter(pair for products in held for pair in combinations(sorted(products), 2))
    orders = Counter(p for products in held for p in products)
    for size in (1000, 7, 1):
        found = {(r.product_a, r.product_b): r for r in product_pairs(lines, known, size).collect()}
        assert {pair: r.orders_both for pair, r in found.items()} == both
        assert all((r.orders_a, r.orders_b) == (orders[a], orders[b]) for (a, b), r in found.items())
        assert abs(found["P01", "P03"].lift - 3 * 4 / (4 * 3)) < 1e-12


def test_orders_are_not_joined_with_themselves(spark, capsys):
    # Made-up orders: all lines of an order meet in one row, so only the pairs are joined, with the orders of each product.
    lines = spark.createDataFrame([("SO1", "A"), ("SO1", "B"), ("so1 ", "b"), ("SO2", "B")], "sls_ord_num string, sls_prd_key string")
    pairs = product_pairs(lines, spark.createDataFrame([("A",), ("B",)], "prd_key string"))
    pairs.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not any("order_number" in line for line in joins)
    assert [tuple(r)[:5] for r in pairs.collect()] == [("A", "B", 1, 1, 2)]
