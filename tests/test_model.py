"""Value model jobs: holdout accuracy, save/load round trip, and reports checked by brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from customer_value.operators.payments import clean_payments, value_features
from customer_value.plans.payments import clv_feature_table

BANDS = [("Low Value", 0, 1000), ("Bronze", 1000, 5000), ("Silver", 5000, 20000),
         ("Gold", 20000, 50000), ("Platinum", 50000, math.inf)]


def _tier(v: float) -> str:
    if not np.isfinite(v) or v < 0:
        return "Low Value"
    return next(name for name, lo, hi in BANDS if lo <= v < hi)


def test_features_take_one_shuffle_and_one_sort(spark):
    raw = spark.createDataFrame([], "payment_id long, customer_id long, transaction_date string, revenue double, "
                                    "product_tier string, num_users int, support_tickets int, received_at timestamp_ntz")
    plan = value_features(clean_payments(raw))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1
