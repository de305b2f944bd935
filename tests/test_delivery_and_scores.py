"""Incremental loads and repurchase scores over small rows, all made up for the tests."""

import datetime as dt
import tempfile

import pytest
from goldmart.plans.repurchase import repurchase_scores
from goldmart.plans.silver import crm_sales_details

CUTOFF = dt.date(2025, 6, 15)


def scores(spark, orders, **options):
    sales = spark.createDataFrame(orders, "sls_cust_id int, sls_order_dt date")
    customers = spark.createDataFrame([(c,) for c in range(100)], "cst_id int")
    return {r["customer_id"]: r for r in repurchase_scores(sales, customers, CUTOFF, **options).collect()}


def days_before(n):
    return CUTOFF - dt.timedelta(n)


def test_scores_are_shares_of_alike_customers(spark):
    # Customers 0 to 9 ordered once before the last period; 0 to 2 of them came back in it. 50 is new and like them.
    orders = [(c, days_before(200)) for c in range(10)] + [(c, days_before(100)) for c in range(3)]
    orders += [(50, days_before(20)), (50, days_before(20)), (200, days_before(20)), (60, None), (70, CUTOFF)]
    got = scores(spark, orders, periods=1, prior=1)
    assert set(got) == {*range(10), 50}
    average = (3 + 1) / (10 + 2)
    assert got[50]["score"] == pytest.approx((3 + average) / (10 + 1)) and got[50]["last_order_date"] == days_before(20)
    assert not any(r["ordered_again"] for r in got.values())


def test_later_orders_change_outcomes_but_no_score(spark):
    orders = [(c, days_before(30 * k)) for c in range(20) for k in range(1, 20, c % 5 + 1)]
    later = [(1, CUTOFF), (2, days_before(-179)), (3, days_before(-180)), (99, CUTOFF)]
    plain, more = scores(spark, orders), scores(spark, orders + later)
    assert {c: r["score"] for c, r in more.items()} == pytest.approx({c: r["score"] for c, r in plain.items()})
    assert {c for c, r in more.items() if r["ordered_again"]} == {1, 2}


def test_scores_without_history(spark):
    assert scores(spark, []) == {}
    assert scores(spark, [(1, days_before(1))])[1]["score"] == pytest.approx(0.5)


def test_scores_beat_the_average(spark):
    # Even customers order every month, odd ones every two years.
    orders = [(c, days_before(30 * k + c % 30)) for c in range(100) for k in range(-6, 60) if c % 2 == 0 or k % 24 == c % 24]
    rows = scores(spark, orders).values()
    outcome = [float(r["ordered_again"]) for r in rows]
    share = sum(outcome) / len(outcome)
    error = sum((r["score"] - o) ** 2 for r, o in zip(rows, outcome))
    assert error < 0.8 * sum((share - o) ** 2 for o in outcome)


def test_scores_do_not_repeat_order_days_for_each_period(spark, capsys):
    lines = spark.createDataFrame([(1, dt.date(2024, 1, 5)), (1, dt.date(2024, 3, 5))], "sls_cust_id long, sls_order_dt date")
    scores = repurchase_scores(lines, spark.createDataFrame([(1,)], "cst_id long"), dt.date(2024, 2, 1))
    assert [tuple(r)[::3] for r in scores.collect()] == [(1, True)]
    scores.explain()
    assert "explode(" not in capsys.readouterr().out
