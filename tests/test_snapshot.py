"""Snapshot jobs against their reference SQL on the regular and the odd tables."""

from __future__ import annotations

import pytest

from customer_value.plans import snapshot as P
from tests.compare import assert_matches_sql
from tests.conftest import duck_views

CASES = [
    (P.rfm_snapshot_scoring, P.RFM_SNAPSHOT_SCORING_SQL, ["customer_id"]),
    (P.rfm_snapshot_summary, P.RFM_SNAPSHOT_SUMMARY_SQL, ["segment"]),
    (P.snapshot_segment_actions, P.SNAPSHOT_SEGMENT_ACTIONS_SQL, ["segment"]),
    (P.snapshot_plan_distribution, P.SNAPSHOT_PLAN_DISTRIBUTION_SQL, ["plan_type"]),
    (P.customer_table_profile, P.CUSTOMER_TABLE_PROFILE_SQL, ["table_name"]),
    (P.validate_account_snapshot, P.VALIDATE_ACCOUNT_SNAPSHOT_SQL, ["customer_id"]),
    (P.build_account_snapshot, P.BUILD_ACCOUNT_SNAPSHOT_SQL, ["customer_id"]),
    (P.snapshot_segment_drift, P.SNAPSHOT_SEGMENT_DRIFT_SQL, ["segment"]),
    (P.snapshot_segment_by_plan, P.SNAPSHOT_SEGMENT_BY_PLAN_SQL, ["plan", "segment"]),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, dataset, job, sql, keys):
    base = request.getfixturevalue(dataset)
    assert_matches_sql(job(spark, base), duck_views(base), sql, keys)


def test_export_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "scored_csv")
    P.export_scored_snapshot(spark, sf001, out)
    P.export_scored_snapshot(spark, sf001, out)
    back = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(out))
    want = P.rfm_snapshot_scoring(spark, sf001)
    assert back.columns == want.columns
    assert back.count() == want.count()
    text = want.selectExpr(*[f"cast({c} as string) as {c}" for c in want.columns])
    assert back.exceptAll(text).count() == 0
