"""Changes over time on small tables built by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from customer_value.operators.payments import value_features_at
from customer_value.plans import reports
from tests.test_worked_cases import PAYMENTS, payments

MONTHS = [dt.date(2025, m, 1) for m in range(1, 7)]


def test_spells_add_up_to_the_monthly_history(spark, sf0001):
    spells = reports.customer_segment_spells(spark, sf0001)
    months = spark.createDataFrame([(m,) for m in reports.HISTORY_MONTHS], "as_of date")
    covering = spells.join(months, (F.col("as_of") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("as_of") < F.col("valid_to"))))
    assert covering.groupBy("customer_id", "as_of").count().where("count > 1").count() == 0
    counted = covering.groupBy("as_of", "rfm_segment").count().collect()
    history = reports.rfm_segment_history(spark, sf0001).select("as_of", "rfm_segment", "customers").collect()
    assert sorted(map(tuple, counted)) == sorted(map(tuple, history))


def snapshot(spark, recencies):
    return spark.createDataFrame([(i, "Growth", r, 3, 10.0, False, "2025-01-01") for i, r in enumerate(recencies)],
                                 "customer_id long, plan_type string, recency_days int, frequency long, monetary_value double, "
                                 "churned boolean, last_purchase_date string")


def test_features_at_a_date_ignore_later_payments(spark):
    at = "2023-03-01"
    rows = value_features_at(payments(spark, PAYMENTS), at).collect()
    assert [(r.customer_id, r.frequency, r.monetary_6m, r.recency_days, r.clv_12m) for r in rows] == [(1, 2, 800.0, 1, 14999.0)]
    changed = [(c, t, 7.0 if t >= at else r, *rest) for c, t, r, *rest in PAYMENTS] + [(2, "2023-03-01 00:00", 9.0, "pro", 1, 1)]
    again = value_features_at(payments(spark, changed), at)
    assert [r[:-1] for r in again.collect()] == [r[:-1] for r in rows]
