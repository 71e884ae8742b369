"""Report and targeting jobs against their reference SQL on the regular and the odd tables."""

from __future__ import annotations

import pytest

from customer_value.plans import reports as P
from tests.compare import assert_matches_sql
from tests.conftest import duck_views

CASES = [
    (P.segment_monthly_revenue, P.SEGMENT_MONTHLY_REVENUE_SQL, ["month", "rfm_segment"]),
    (P.value_tier_by_segment, P.VALUE_TIER_BY_SEGMENT_SQL, ["rfm_segment", "value_tier"]),
    (P.rfm_segment_migration, P.RFM_SEGMENT_MIGRATION_SQL, ["from_segment", "to_segment"]),
    (P.rfm_segment_history, P.RFM_SEGMENT_HISTORY_SQL, ["as_of", "rfm_segment"]),
    (P.customer_segment_spells, P.CUSTOMER_SEGMENT_SPELLS_SQL, ["customer_id", "valid_from"]),
    (P.contact_effect_by_segment, P.CONTACT_EFFECT_BY_SEGMENT_SQL, ["rfm_segment"]),
    (P.segment_transition_value, P.SEGMENT_TRANSITION_VALUE_SQL, ["from_segment", "to_segment"]),
    (P.cohort_value_curve, P.COHORT_VALUE_CURVE_SQL, ["cohort_month", "month_number"]),
    (P.customer_revenue_deciles, P.CUSTOMER_REVENUE_DECILES_SQL, ["decile"]),
    (P.segment_revenue_concentration, P.SEGMENT_REVENUE_CONCENTRATION_SQL, ["rfm_segment"]),
    (P.order_segment_by_plan, P.ORDER_SEGMENT_BY_PLAN_SQL, ["plan_type", "rfm_segment"]),
    (P.segment_value_profile, P.SEGMENT_VALUE_PROFILE_SQL, ["rfm_segment"]),
    (P.account_priorities, P.ACCOUNT_PRIORITIES_SQL, ["customer_id"]),
    (P.reallocate_budget, P.REALLOCATE_BUDGET_SQL, ["segment"]),
    (P.upsell_candidates, P.UPSELL_CANDIDATES_SQL, ["customer_id"]),
    (P.winback_audience, P.WINBACK_AUDIENCE_SQL, ["customer_id"]),
    (P.winback_rate_by_segment, P.WINBACK_RATE_BY_SEGMENT_SQL, ["campaign_code", "segment"]),
    (P.campaign_response_by_segment, P.CAMPAIGN_RESPONSE_BY_SEGMENT_SQL, ["channel", "segment"]),
    (P.customer_value_profile, P.CUSTOMER_VALUE_PROFILE_SQL, ["customer_id"]),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, dataset, job, sql, keys):
    base = request.getfixturevalue(dataset)
    assert_matches_sql(job(spark, base), duck_views(base), sql, keys, rel=1e-9, abs_tol=1e-9)
