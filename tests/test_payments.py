"""Payment jobs against their reference SQL on the regular and the odd tables."""

from __future__ import annotations

import pytest

from customer_value.plans import payments as P
from tests.compare import assert_matches_sql
from tests.conftest import duck_views

CASES = [
    (P.ingest_payments, P.INGEST_PAYMENTS_SQL, ["payment_id"]),
    (P.payment_quality_report, P.PAYMENT_QUALITY_REPORT_SQL, ["receipt_date"]),
    (P.payment_period_tags, P.PAYMENT_PERIOD_TAGS_SQL, ["payment_id"]),
    (P.clv_feature_table, P.CLV_FEATURE_TABLE_SQL, ["customer_id"]),
    (P.payment_gap_profile, P.PAYMENT_GAP_PROFILE_SQL, ["customer_id"]),
    (P.clv_training_matrix, P.CLV_TRAINING_MATRIX_SQL, ["customer_id"]),
    (P.clv_holdout_split, P.CLV_HOLDOUT_SPLIT_SQL, ["customer_id"]),
    (P.tier_changes, P.TIER_CHANGES_SQL, ["payment_id"]),
    (P.actual_value_tiers, P.ACTUAL_VALUE_TIERS_SQL, ["clv_tier"]),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, dataset, job, sql, keys):
    base = request.getfixturevalue(dataset)
    assert_matches_sql(job(spark, base), duck_views(base), sql, keys, rel=1e-7, abs_tol=1e-7)
