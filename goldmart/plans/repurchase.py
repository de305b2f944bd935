"""How likely each customer is to order again, judged by what customers like them did before."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Customers are alike when they ordered on as many days, up to this number, and have been away for as many periods.
MOST_ORDER_DAYS, MOST_ABSENCES = 12, 3


def repurchase_scores(
    clean_sales: DataFrame, clean_cust: DataFrame, cutoff: _dt.date, days: int = 180, periods: int = 4, prior: int = 20
) -> DataFrame:
    """One row per customer with an order before ``cutoff``: last order date, score, and whether the customer ordered again.

    ``score`` estimates the chance of an order in the ``days`` days from
    ``cutoff`` on. It is the share of alike customers that did order again in
    the ``periods`` periods of that length before ``cutoff``, so nothing later
    takes part. ``prior`` customers (one or more) of the average share are added
    to each kind, which keeps rare kinds near the average. Without any earlier
    period, every score is one half.
    """
    lines = clean_sales.where("sls_order_dt is not null")
    order_days = lines.select(F.col("sls_cust_id").cast("bigint").alias("customer_id"), F.col("sls_order_dt").alias("day")).distinct()
    known = order_days.join(clean_cust, F.col("customer_id") == F.col("cst_id"), "left_semi")

    def period(start: _dt.date) -> Column:
        before = F.col("day") < F.lit(start)
        return F.struct(
            F.lit(start).alias("start"),
            F.count_if(before).alias("order_days"),
            F.max(F.when(before, F.col("day"))).alias("last_order_date"),
            F.bool_or(~before & (F.col("day") < F.lit(start + _dt.timedelta(days)))).alias("ordered_again"),
        )

    # All periods of a customer are added up in one row, so no order day is repeated for each of them.
    per_customer = known.groupBy("customer_id").agg(F.array(*(period(cutoff - _dt.timedelta(days * k)) for k in range(periods + 1))).alias("history"))
    history = per_customer.select("customer_id", F.inline("history"))
    absences = F.floor(F.date_diff("start", "last_order_date") / days)
    history = history.where("order_days > 0").withColumns(
        {"frequency": F.least("order_days", F.lit(MOST_ORDER_DAYS)), "absence": F.least(absences, F.lit(MOST_ABSENCES))}
    )

    is_now = F.col("start") == F.lit(cutoff)
    learned = history.where(~is_now).groupBy("frequency", "absence").agg(
        F.count(F.lit(1)).alias("alike"), F.count_if("ordered_again").alias("returned")
    )
    average = F.coalesce((F.sum("returned") + 1) / (F.sum("alike") + 2), F.lit(0.5))
    # One row per kind of customer: the two limits above bound their number.
    scored = history.where(is_now).join(F.broadcast(learned), ["frequency", "absence"], "left")
    returned = F.coalesce("returned", F.lit(0)) + prior * learned.agg(average).scalar()
    score = returned / (F.coalesce("alike", F.lit(0)) + prior)
    return scored.select("customer_id", "last_order_date", score.alias("score"), "ordered_again")
