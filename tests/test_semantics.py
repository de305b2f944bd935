"""Hand-built rows for each rule where the source database differs from Spark's defaults.

All names, keys and amounts in these rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from goldmart.functions.cleansing import code_matches, code_matches_trimmed, yyyymmdd_to_date
from goldmart.functions.tsql import concat_nn, fold, int_avg, int_div, month_diff, percent_text, year_diff
from goldmart.plans import analytics, quality, silver


def test_month_and_year_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 31), dt.date(2024, 2, 1)), (dt.date(2023, 12, 31), dt.date(2024, 1, 1)), (dt.date(2024, 3, 1), dt.date(2024, 3, 31))],
        "a date, b date",
    )
    rows = df.select(month_diff("a", "b").alias("m"), year_diff("a", "b").alias("y")).collect()
    assert [(r.m, r.y) for r in rows] == [(1, 0), (1, 1), (0, 0)]


def test_integer_division_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-7, 2), (7, 2), (7, 0), (None, 3), (9_007_199_254_740_993, 1)], "n bigint, d bigint")
    assert [r.q for r in df.select(int_div("n", "d").alias("q")).collect()] == [-3, 3, None, None, 9_007_199_254_740_993]
    avg = spark.createDataFrame([(-7,), (0,), (None,)], "v bigint").agg(int_avg("v").alias("a")).first().a
    assert avg == -3


def test_percent_text(spark):
    df = spark.createDataFrame([(96.456,), (96.5,), (96.0,), (0.0,), (None,), (0.004,)], "v double")
    got = [r.t for r in df.select(percent_text("v").alias("t")).collect()]
    assert got == ["96.46%", "96.5%", "96%", "0%", "%", "0%"]


def test_concat_reads_null_as_empty(spark):
    df = spark.createDataFrame([("Ann", None), (None, None)], "a string, b string")
    assert [r.c for r in df.select(concat_nn("a", F.lit(" "), "b").alias("c")).collect()] == ["Ann ", " "]


def test_fold_ignores_case_and_trailing_blanks_only(spark):
    df = spark.createDataFrame([("Abc  ",), (" abc",), ("ABC",), ("abc ",)], "s string")
    folded = [r.f for r in df.select(fold("s").alias("f")).collect()]
    assert folded == ["abc", " abc", "abc", "abc "]


def test_code_matching_rules(spark):
    df = spark.createDataFrame([("s ",), (" S",), ("S",), (None,), ("",)], "c string")
    rows = df.select(code_matches("c", "S").alias("src"), code_matches_trimmed("c", "S").alias("trim")).collect()
    assert [(r.src, r.trim) for r in rows] == [(True, True), (False, True), (True, True), (None, None), (False, False)]


def test_yyyymmdd_dates(spark):
    df = spark.createDataFrame([(20231015,), (20231340,), (0,), (2023101,), (None,), (-20231015,), (20240229,), (20230229,)], "d int")
    got = [r.x for r in df.select(yyyymmdd_to_date("d").alias("x")).collect()]
    assert got == [dt.date(2023, 10, 15), None, None, None, None, None, dt.date(2024, 2, 29), None]


def _sales(spark, rows):
    schema = "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales bigint, sls_quantity bigint, sls_price bigint"
    return spark.createDataFrame([("SO1", "P", 1, 20240101, 20240102, 20240103, *r) for r in rows], schema)


def test_sales_repair_reads_raw_values(spark):
    raw = _sales(spark, [(10, 2, 0), (None, 2, 5), (-4, 2, -3), (7, 2, None), (9, 0, None), (12, 3, 4), (11, 3, 4)])
    got = [(r.sls_sales, r.sls_price) for r in silver.crm_sales_details(raw).collect()]
    assert got == [(0, 5), (10, 5), (6, 3), (7, 3), (9, None), (12, 4), (12, 4)]


def test_latest_customer_record(spark):
    schema = "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"
    raw = spark.createDataFrame(
        [
            (1, "AW1", None, "Old ", "M", "F", dt.date(2020, 1, 1)),
            (1, "AW1", "  Ann ", " New", "s ", " M", dt.date(2024, 1, 1)),
            (2, "AW2", "Bo", "B", None, "f", None),
            (None, "AW3", "X", "Y", "S", "M", dt.date(2024, 1, 1)),
        ],
        schema,
    )
    rows = {r.cst_id: r for r in silver.crm_cust_info(raw).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].cst_firstname, rows[1].cst_lastname, rows[1].cst_marital_status, rows[1].cst_gndr) == ("Ann", "New", "Single", "n/a")
    assert (rows[2].cst_marital_status, rows[2].cst_gndr) == ("n/a", "Female")
    intended = {r.cst_id: r for r in silver.crm_cust_info_intended(raw).collect()}
    assert intended[1].cst_gndr == "Male"


def test_product_versions(spark):
    schema = "prd_id bigint, prd_key string, prd_nm string, prd_cost bigint, prd_line string, prd_start_dt date, prd_end_dt date"
    raw = spark.createDataFrame(
        [
            (1, "CA-TE-TE-01", "Tent", None, " r ", dt.date(2019, 7, 1), None),
            (2, "CA-TE-TE-01", "Tent", 5, "T", dt.date(2021, 7, 1), dt.date(2019, 1, 1)),
            (3, "SP-PL-PL-02", "Peg", -3, None, dt.date(2023, 7, 1), None),
        ],
        schema,
    )
    rows = {r.prd_id: r for r in silver.crm_prd_info(raw).collect()}
    assert (rows[1].cat_id, rows[1].prd_key, rows[1].prd_cost, rows[1].prd_line) == ("CA_TE", "TE-01", 0, "Road")
    assert rows[1].prd_end_dt == dt.date(2021, 7, 1) and rows[2].prd_end_dt is None
    assert rows[2].prd_line == "n/a" and rows[3].prd_cost == -3
    intended = {r.prd_id: r for r in silver.crm_prd_info_intended(raw).collect()}
    assert intended[1].prd_end_dt == dt.date(2021, 6, 30) and intended[2].prd_line == "Touring"


def test_erp_rules(spark):
    az = spark.createDataFrame(
        [(" nasAW1 ", dt.date(2031, 1, 1), "FEMALE "), ("AW2 ", dt.date(2026, 1, 1), " m"), ("AW3", None, "x")],
        "cid string, bdate date, gen string",
    )
    rows = silver.erp_cust_az12(az, dt.date(2026, 1, 1)).collect()
    assert [(r.cid, r.bdate, r.gen) for r in rows] == [(" nasAW1 ", None, "Female"), ("AW2 ", dt.date(2026, 1, 1), "Male"), ("AW3", None, "n/a")]
    loc = spark.createDataFrame([("aw-0001 ",), ("AW0002",), ("XX-3",)], "cid string").withColumn("cntry", F.lit(" us "))
    assert [(r.cid, r.cntry) for r in silver.erp_loc_a101(loc).collect()] == [
        ("aw0001", "United States of America"), (None, "United States of America"), (None, "United States of America")
    ]
    blank = spark.createDataFrame([("AW-1", "   "), ("AW-2", None), ("AW-3", " Österreich ")], "cid string, cntry string")
    assert [r.cntry for r in silver.erp_loc_a101(blank).collect()] == ["n/a", "n/a", "Österreich"]


def test_cost_ranges_first_match_wins(spark):
    df = spark.createDataFrame([(1, -5), (2, 500), (3, 1000), (4, 1001), (5, None)], "product_key bigint, cost bigint")
    got = {r.cost_range: r.total_products for r in analytics.cost_segments(df).collect()}
    assert got == {"Below 100": 1, "100-500": 1, "500-1000": 1, "Above 1000": 2}


def test_leading_blank_check_ignores_trailing_blanks(spark):
    df = spark.createDataFrame([("a ",), (" a",), ("a",), (None,)], "prd_nm string")
    assert [r.prd_nm for r in quality.prd_name_spaces(df).collect()] == [" a"]
    assert [r.prd_nm for r in quality.prd_name_spaces_intended(df).collect()] == ["a ", " a"]


def test_bad_order_dates(spark):
    raw = _sales(spark, [(1, 1, 1)]).drop("sls_order_dt")
    raw = raw.crossJoin(spark.createDataFrame([(0,), (-1,), (2024011,), (20240101,), (None,), (20501231,)], "sls_order_dt int"))
    assert sorted(r.sls_order_dt or 0 for r in quality.sales_bad_dates(raw).collect()) == [-1, 0, 2024011]
    assert sorted(r.sls_order_dt or 0 for r in quality.sales_bad_dates_intended(raw).collect()) == [-1, 0, 2024011, 20501231]


def test_approximate_yearly_customers_within_two_percent(spark):
    # Made-up fact lines: year 2020 has 20,000 distinct customers, 2021 has 300.
    rows = [(i, dt.date(2020, 1 + i % 12, 1), 1, 1) for i in range(20_000)] + [(i, dt.date(2021, 5, 1), 2, 3) for i in range(300)] * 2
    fact = spark.createDataFrame(rows, "customer_key bigint, order_date date, sales_amount bigint, quantity bigint")
    got = {r.order_year: r for r in analytics.sales_by_year_approx(fact).collect()}
    assert abs(got[2020].total_customers - 20_000) <= 400 and got[2021].total_customers == 300
    assert (got[2020].total_sales, got[2021].total_sales, got[2021].total_quantity) == (20_000, 1200, 1800)


def _brute_rollup(rows, group_idx, sums_idx):
    """Group rows by the columns at ``group_idx``; count rows and sum the columns at ``sums_idx`` (NULLs skipped)."""
    groups = {}
    for r in rows:
        g = groups.setdefault(tuple(r[i] for i in group_idx), [0] + [None] * len(sums_idx))
        g[0] += 1
        for j, i in enumerate(sums_idx, start=1):
            if r[i] is not None:
                g[j] = r[i] if g[j] is None else g[j] + r[i]
    return groups


def _share(part, whole):
    return None if part is None or not whole else round(part * 100.0 / whole, 2)


def test_customer_segment_rollup_equals_brute_force(spark):
    from goldmart.plans.reports import customer_segment_rollup

    # Customer report rows: a NULL sales total, a zero-order row, two segments sharing an age group.
    rows = [
        ("20-29", "VIP", 3, 9000, 10), ("20-29", "VIP", 1, 6001, 2), ("20-29", "New", 0, None, None),
        ("50 and Above", "Regular", 2, 700, 4), ("Under 20", "New", 1, 5, 1), ("20-29", "New", 2, 301, 3),
    ]
    report = spark.createDataFrame(rows, "age_group string, customer_segment string, total_orders bigint, "
                                         "total_sales bigint, total_quantity bigint")
    got = {(r.age_group, r.customer_segment): tuple(r)[2:] for r in customer_segment_rollup(report).collect()}
    groups = _brute_rollup(rows, (0, 1), (2, 3, 4))
    whole = sum(g[2] or 0 for g in groups.values())
    expected = {
        k: (n, orders, sales, qty, 0 if orders == 0 else int(sales / orders), int(sales / n), _share(sales, whole))
        for k, (n, orders, sales, qty) in groups.items()
    }
    assert got == expected


def test_product_segment_rollup_equals_brute_force(spark):
    from goldmart.plans.reports import product_segment_rollup

    # Product report rows: a NULL category, a NULL sales total, two segments in one category.
    rows = [
        ("Bikes", "High-performers", 5000, 7), ("Bikes", "Low-perfomers", 50, 1), (None, "Mid-range", 150, 2),
        (None, "Mid-range", None, None), ("Bikes", "High-performers", 400, 1),
    ]
    report = spark.createDataFrame(rows, "category string, product_segment string, total_sales bigint, "
                                         "total_quantity_sold bigint")
    got = {(r.category, r.product_segment): tuple(r)[2:] for r in product_segment_rollup(report).collect()}
    groups = _brute_rollup(rows, (0, 1), (2, 3))
    whole = sum(g[1] or 0 for g in groups.values())
    expected = {k: (n, sales, qty, int(sales / n), _share(sales, whole)) for k, (n, sales, qty) in groups.items()}
    assert got == expected


def test_segment_rollup_share_is_null_when_all_sales_are_zero(spark):
    from goldmart.plans.reports import product_segment_rollup

    report = spark.createDataFrame([("Bikes", "Low-perfomers", 0, 1), ("Parts", "Low-perfomers", 0, 2)],
                                   "category string, product_segment string, total_sales bigint, total_quantity_sold bigint")
    assert {r.sales_share for r in product_segment_rollup(report).collect()} == {None}
