"""Order-line jobs against their reference SQL on the regular and the odd tables."""

from __future__ import annotations

import pytest

from customer_value.plans import orders as P
from tests.compare import assert_matches_sql
from tests.conftest import duck_views

CASES = [
    (P.order_rfm_metrics, P.ORDER_RFM_METRICS_SQL, ["customer_id"]),
    (P.rfm_order_scoring, P.RFM_ORDER_SCORING_SQL, ["customer_id"]),
    (P.rfm_order_segment_summary, P.RFM_ORDER_SEGMENT_SUMMARY_SQL, ["rfm_segment"]),
    (P.top_rfm_customers, P.TOP_RFM_CUSTOMERS_SQL, ["position"]),
    (P.current_order_lines, P.CURRENT_ORDER_LINES_SQL, ["order_id", "line_no"]),
    (P.order_quality_report, P.ORDER_QUALITY_REPORT_SQL, ["load_date"]),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, dataset, job, sql, keys):
    base = request.getfixturevalue(dataset)
    assert_matches_sql(job(spark, base), duck_views(base), sql, keys)
