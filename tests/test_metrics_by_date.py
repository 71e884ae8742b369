"""RFM metrics for several dates: right for every customer, in tasks of bounded size."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from customer_value.operators import rfm
from customer_value.sources.batches import latest_versions

DATES = [dt.date(2025, 3, 1), dt.date(2025, 4, 1)]


def test_copies_for_the_dates_stay_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(rfm, "LINES_PER_PARTITION", 100, raising=False)
    march = dt.date(2025, 3, 10)
    lines = [(c, 10 * c + n, day, Decimal(5), "completed") for c in range(2000) for n, day in enumerate((dt.date(2024, 5, 5), march))]
    # An order on two days counts once, and lines without a customer are one customer.
    lines += [(7, 70, march, Decimal(1), "completed"), (None, 1, march, Decimal(2), "completed"), (None, 2, march, None, "completed")]
    orders = spark.createDataFrame(lines, "customer_id long, order_id long, order_date date, revenue decimal(18,2), status string")
    found = rfm.rfm_metrics_by_date(orders, DATES)
    assert max(found.rdd.glom().map(len).collect()) < 600
    rows = {(r.as_of, r.customer_id): (r.frequency, r.monetary) for r in found.collect()}
    assert len(rows) == found.count() == 4001
    assert rows[DATES[0], 7] == (1, 5) and rows[DATES[1], 7] == (2, 11) and rows[DATES[1], None] == (2, 2)


def test_latest_versions_are_found_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr("customer_value.sources.batches.ROWS_PER_PARTITION", 100, raising=False)
    rows = spark.range(6000).selectExpr("id % 3000 as key", "id as version", "string(id) as text")
    found = latest_versions(rows, ["key"], "version")
    assert max(found.rdd.glom().map(len).collect()) < 200
    assert found.where("version = key + 3000 and text = string(version)").count() == 3000
