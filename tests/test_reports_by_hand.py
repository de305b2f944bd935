"""Both KPI reports and the trend analyses over a few made-up order lines, with results worked out by hand."""

import datetime as dt
import time

import pytest

from goldmart.plans import analytics, gold, reports

AS_OF = dt.date(2026, 1, 1)


@pytest.fixture(scope="module")
def star(spark):
    d = dt.date
    lines = [
        ("A", 1, 1, d(2023, 1, 31), 100, 2, 50), ("A", 2, 1, d(2023, 1, 31), 50, 1, 50),
        ("B", 1, 1, d(2024, 2, 1), 6000, 3, 2000), ("C", 2, 2, d(2025, 12, 31), 19, None, 19),
        ("D", None, None, d(2025, 3, 5), 7, 0, 7), ("E", 1, 1, None, 1000, 1, 1000),
    ]
    fact = spark.createDataFrame(
        lines, "order_number string, product_key long, customer_key long, order_date date, sales_amount long, quantity long, price long"
    )
    customers = spark.createDataFrame(
        [(1, 11, "AW1", "Ann", "Lee", d(1990, 12, 31)), (2, 12, "AW2", None, "Roy", None), (3, 13, "AW3", "No", "Orders", None)],
        "customer_key long, customer_id long, customer_number string, first_name string, last_name string, birth_date date",
    )
    products = spark.createDataFrame(
        [(1, "Tent", "Camping", "Tents", 40), (2, "Cup", "Kitchen", "Cups", 2)],
        "product_key long, product_name string, category string, sub_category string, cost long",
    )
    return fact, customers, products


def test_customer_report(star):
    fact, customers, _ = star
    found = {r.customer_key: tuple(r)[1:] for r in reports.customer_report(fact, customers, AS_OF).collect()}
    assert found == {
        # 13 months from January 2023 to February 2024; 1,512 months from January 1900 to January 2026.
        1: ("AW1", "Ann Lee", 36, "30-39", "VIP", dt.date(2024, 2, 1), 1512, 2, 6150, 3075, 473, 6, 2, 13),
        2: ("AW2", " Roy", None, "50 and Above", "New", dt.date(2025, 12, 31), 1512, 1, 19, 19, 0, None, 1, 0),
        None: (None, " ", None, "50 and Above", "New", dt.date(2025, 3, 5), 1512, 1, 7, 7, 0, 0, 0, 0),
    }
    intended = reports.customer_report(fact, customers, AS_OF, recency_from_last_order=True)
    assert {r.customer_key: r.recency for r in intended.collect()} == {1: 23, 2: 1, None: 10}


def test_product_report(star):
    fact, _, products = star
    found = {r.product_key: tuple(r)[1:] for r in reports.product_report(fact, products, AS_OF).collect()}
    assert found == {
        1: ("Tent", "Camping", "Tents", 40, dt.date(2024, 2, 1), 23, "High-performers", 13, 2, 1, 6100, 5, 1025.0, 3050, 469),
        2: ("Cup", "Kitchen", "Cups", 2, dt.date(2025, 12, 31), 1, "Low-perfomers", 35, 2, 2, 69, 1, 50.0, 34, 1),
        None: (None, None, None, None, dt.date(2025, 3, 5), 10, "Low-perfomers", 0, 1, 0, 7, 0, None, 7, 0),
    }


def test_year_over_year(star):
    fact, _, products = star
    found = [tuple(r) for r in analytics.product_yoy(fact, products).where("product_name is not null").collect()]
    assert found == [
        (2023, "Cup", 50, 34, 16, "Above average", None, None, "Same as last year"),
        (2025, "Cup", 19, 34, -15, "Below average", 50, -31, "Worse than last year"),
        (2023, "Tent", 100, 3050, -2950, "Below average", None, None, "Same as last year"),
        (2024, "Tent", 6000, 3050, 2950, "Above average", 100, 5900, "Better than last year"),
    ]


def test_category_shares(star):
    fact, _, products = star
    found = {r.category: tuple(r)[1:] for r in analytics.category_share(fact, products).collect()}
    assert found == {"Camping": (7100, 7176, "98.94%"), "Kitchen": (69, 7176, "0.96%"), None: (7, 7176, "0.1%")}


def test_running_totals(star):
    yearly = [tuple(r) for r in analytics.running_total(star[0]).collect()]
    first = [dt.date(y, 1, 1) for y in (2023, 2024, 2025)]
    assert yearly == [(first[0], 150, 150, 50), (first[1], 6000, 6000, 1025), (first[2], 26, 26, 687)]
    monthly = [tuple(r)[1:] for r in analytics.running_total_intended(star[0]).collect()]
    assert monthly == [(150, 150, 50), (6000, 6150, 1025), (7, 6157, 685), (19, 6176, 519)]


def test_periods_from_monthly_bitmaps(spark, star):
    months = analytics.sales_months(star[0])
    assert [tuple(r) for r in analytics.sales_by_year(months).collect()] == [(2023, 150, 1, 3), (2024, 6000, 1, 3), (2025, 26, 1, 0)]
    # Made-up keys on both sides of a range of 32,768, ordering in several months.
    rows = [(k, dt.date(2020 + k % 2, 1 + (k + i) % 12, 3), 1, 1) for k in (1, 2, 32_768, 32_769, 32_770, 100_000) for i in range(5)]
    fact = spark.createDataFrame(rows, "customer_key long, order_date date, sales_amount long, quantity long")
    assert [tuple(r) for r in analytics.sales_by_year(analytics.sales_months(fact)).collect()] == [(2020, 20, 4, 20), (2021, 10, 2, 10)]


def test_reports_do_not_repeat_lines_to_count(star, capsys):
    fact, customers, products = star
    for report in (reports.customer_report(fact, customers, AS_OF), reports.product_report(fact, products, AS_OF)):
        report.explain()
        assert "Expand" not in capsys.readouterr().out


def test_cube_of_a_customer_with_very_many_cells(spark):
    # Made-up orders: each of 200 months has one with a line in each of 20 categories.
    month = "add_months(date'1990-01-01', cast(id div 20 as int)) order_date"
    fact = spark.range(4000).selectExpr(
        "cast(id div 20 as string) order_number", "id % 20 product_key", "1L customer_key", month, "2L sales_amount", "1L quantity"
    )
    products = spark.range(20).selectExpr("id product_key", "concat('c', id) category")
    began = time.monotonic()
    rows = gold.sales_cube(fact, products, spark.createDataFrame([(1, "X")], "customer_key long, country string")).collect()
    assert time.monotonic() - began < 15
    assert len(rows) == 2 * (1 + 17 + 200) * (1 + 20)
    assert {r.total_customers for r in rows} == {1}
    assert {r.total_orders for r in rows if r.period == "all"} == {200}
    assert {r.total_orders for r in rows if r.period == "month"} == {1}
