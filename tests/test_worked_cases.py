"""Small cases worked out by hand: value features at their borders, and the rules of scores and segments."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from customer_value.operators.payments import value_features
from customer_value.operators.rfm import filter_lookback, rfm_metrics
from customer_value.operators.scoring import ScoreKey, apply_scale, find_scale, quantile_starts, tile_starts
from customer_value.operators.segments import COMPACT_DEFAULT, COMPACT_RULES, CRM_DEFAULT, CRM_RULES, segment_expr

PAYMENTS = [
    (1, "2022-08-31 00:00", 100.0, "starter", 2, 1),      # starts at a month's end
    (1, "2022-11-30 00:00", 200.0, "starter", 5, 0),      # exactly three months later
    (1, "2023-02-28 00:00", 600.0, "pro", 3, 2),          # exactly the end of observation
    (1, "2023-03-01 00:00", 1000.0, "enterprise", 9, 4),
    (1, "2024-02-28 00:00", 4000.0, "enterprise", 9, 0),  # exactly the end of the label
    (1, "2024-02-29 00:00", 9999.0, "enterprise", 9, 0),  # in the label only if 18 months were added at once
    (2, "2022-01-01 00:00", 50.0, "Growth", None, None),
    (3, "2022-01-01 23:00", 0.0, "pro", 1, 0),
    (3, "2022-05-02 01:00", 40.0, None, 1, 0),            # two hours more than 120 days
]
EXPECTED = {
    1: (0, 3, 900, 300, 264.5751311, 1, 90.5, 2, 5, 3, 5000),
    2: (181, 1, 50, 50, 0, -1, 180, 0, None, 0, 0),
    3: (60, 2, 40, 20, 28.2842712, 40, 120, 0, 1, 0, 0),
}


def payments(spark, rows):
    data = [(n, c, None if t is None else dt.datetime.fromisoformat(t), *rest) for n, (c, t, *rest) in enumerate(rows)]
    return spark.createDataFrame(data, "payment_id long, customer_id long, transaction_date timestamp_ntz, revenue double, "
                                       "product_tier string, num_users int, support_tickets int")


def test_value_features(spark):
    extra = [(None, "2022-01-01 00:00", 5.0, "pro", 1, 1), (1, None, 5.0, "pro", 1, 1)]  # these change nothing
    for r in value_features(payments(spark, PAYMENTS + extra)).collect():
        assert list(r[1:]) == [None if v is None else pytest.approx(v) for v in EXPECTED.pop(r.customer_id)]
    assert not EXPECTED
    bare = value_features(payments(spark, PAYMENTS).drop("product_tier", "num_users", "support_tickets"))
    assert {tuple(r) for r in bare.select("product_tier_score", "num_users", "support_tickets").collect()} == {(0, 1, 0)}


def test_lookback_and_order_metrics(spark):
    orders = spark.createDataFrame(
        [(1, 7, dt.date(2001, 8, 3), 10, "completed"), (1, 7, dt.date(1999, 8, 2), 5, "completed"), (1, 8, dt.date(1999, 8, 1), 99, "completed")],
        "customer_id long, order_id long, order_date date, revenue int, status string")
    assert filter_lookback(orders, "2001-08-02").count() == 2
    row = rfm_metrics(orders, "2001-08-02").first()
    assert (row.frequency, row.monetary, row.recency_days) == (1, 15, -1)


def scores(spark, values, starts, tie_break="id"):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v int")
    scored = apply_scale(df, find_scale(df, [ScoreKey("s", "v", tie_break=tie_break)], starts))
    return [r.s for r in scored.orderBy("id").collect()]


def test_three_kinds_of_fifths(spark):
    assert scores(spark, range(7), tile_starts) == [1, 1, 2, 2, 3, 4, 5]
    assert scores(spark, range(7), quantile_starts) == [1, 1, 2, 3, 4, 5, 5]
    assert scores(spark, range(3), tile_starts) == [1, 2, 3]
    assert scores(spark, range(3), quantile_starts) == [1, 3, 5]
    recency = [1, 2, 2, 3, 5, 8, 8, 13, 21, 34, 55, 89]
    assert [6 - s for s in scores(spark, recency, quantile_starts, None)] == [5, 5, 5, 4, 4, 3, 3, 2, 2, 1, 1, 1]


def test_segments_of_all_scores(spark):
    cells = spark.range(125).selectExpr("1 + id div 25 as r", "1 + id div 5 % 5 as f", "1 + id % 5 as m")
    r, f, m = F.col("r"), F.col("f"), F.col("m")
    rows = cells.select(r, f, m, segment_expr(r, f, m, CRM_RULES, CRM_DEFAULT).alias("crm"),
                        segment_expr(r, f, m, COMPACT_RULES, COMPACT_DEFAULT).alias("compact")).collect()
    named = {(x.r, x.f, x.m): (x.crm, x.compact) for x in rows}
    assert [named[c] for c in ((1, 1, 1), (1, 5, 5), (1, 5, 3), (4, 4, 4), (5, 5, 1))] == [
        ("Hibernating", "Lost"), ("At Risk", "At Risk"), ("Cannot Lose Them", "At Risk"), ("Loyal Customers", "Champions"),
        ("Loyal Customers", "Lost")]
    counts = [sum(x.crm == name for x in rows) for name in
              ("Champions", "Loyal Customers", "Potential Loyalists", "New Customers", "Promising", "Need Attention",
               "About to Sleep", "At Risk", "Cannot Lose Them", "Hibernating", "Lost", "Others")]
    assert counts == [4, 26, 20, 5, 5, 3, 10, 8, 6, 8, 0, 30]
    assert [sum(x.compact == name for x in rows) for name in ("Champions", "Loyal", "Promising", "At Risk", "Hibernating", "Lost")] == [
        8, 19, 30, 18, 22, 28]
