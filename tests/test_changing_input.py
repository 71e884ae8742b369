"""Results follow their input: replaced tables, time zones, units of money and restarted streams."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from customer_value.functions.dates import parse_payment_time
from customer_value.plans.orders import rfm_order_scoring
from customer_value.sources.schemas import SCHEMAS
from customer_value.streaming.jobs import clean_payments_table, rejected_payments_table, run_payments_ingest


def order_lines(spark, rows):
    """Rows of customer, day and revenue as completed order lines."""
    return spark.createDataFrame(
        [(i, 1, c, day, r, "completed", "web", dt.datetime(2026, 1, 1)) for i, (c, day, r) in enumerate(rows)],
        "order_id long, line_no int, customer_id long, order_date date, revenue double, status string, channel string, "
        "loaded_at timestamp_ntz").selectExpr(*[f"cast({f.name} as {f.dataType.simpleString()}) {f.name}"
                                               for f in SCHEMAS["shop_orders"]])


def test_scores_follow_a_replaced_table(spark, tmp_path):
    def scores(customers):
        order_lines(spark, [(c, dt.date(2025, 6, 1), float(c)) for c in customers]).write.mode("overwrite").parquet(
            f"{tmp_path}/shop_orders.parquet")
        return {r.customer_id: r.m_score for r in rfm_order_scoring(spark, str(tmp_path)).collect()}

    assert scores(range(1, 6)) == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5}
    assert scores(range(3, 13)) == {3: 1, 4: 1, 5: 2, 6: 2, 7: 3, 8: 3, 9: 4, 10: 4, 11: 5, 12: 5}


def test_payment_times_do_not_depend_on_the_session_zone(spark):
    texts = ["2025-03-09 02:30:00", "2025-03-09T02:30:00", "2025-03-09", "2025-02-30 10:00:00", "14/03/2025", "", None]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string")
        found = [r[0] for r in rows.select(parse_payment_time(rows.t).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == ["2025-03-09 02:30:00", "2025-03-09 02:30:00", "2025-03-09 00:00:00", None, None, None, None]


def test_quarantine_keeps_the_rows_of_all_batches(spark, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("in", "accepted", "rejected", "state")]

    def load(number):
        texts = [f"unreadable {number}", "2025-01-01 10:00:00"]
        rows = spark.createDataFrame([(number * 10 + i, 1, t) for i, t in enumerate(texts)],
                                     "payment_id long, customer_id long, transaction_date string")
        filled = {f.name: rows[f.name] if f.name in rows.columns else None for f in SCHEMAS["payments"]}
        rows.selectExpr(*[f"cast({name if column is not None else 'null'} as {SCHEMAS['payments'][name].dataType.simpleString()}) {name}"
                          for name, column in filled.items()]).coalesce(1).write.mode("append").parquet(paths[0])

    for numbers in ((1, 2), (3, 4)):  # the second run goes on from the state of the first
        for number in numbers:
            load(number)
        query = run_payments_ingest(spark, *paths, max_files=1)
        if query is not None and hasattr(query, "awaitTermination"):
            query.awaitTermination()
    rejected = rejected_payments_table(spark, paths[2])
    assert sorted(r.transaction_date for r in rejected.collect()) == [f"unreadable {n}" for n in (1, 2, 3, 4)]
    assert clean_payments_table(spark, paths[1]).count() == 4
