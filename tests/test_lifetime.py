"""Probabilistic value jobs: reference SQL for fixed parameters, likelihood checks for fits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from customer_value.plans import lifetime as P
from tests.compare import assert_matches_sql
from tests.conftest import duck_views

CASES = [
    (P.repeat_purchase_summary, P.REPEAT_PURCHASE_SUMMARY_SQL, ["customer_id"]),
    (P.bgnbd_forecast, P.BGNBD_FORECAST_SQL, ["customer_id"]),
    (P.gamma_gamma_spend, P.GAMMA_GAMMA_SPEND_SQL, ["customer_id"]),
    (P.probabilistic_value_fixed, P.PROBABILISTIC_VALUE_FIXED_SQL, ["customer_id"]),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, dataset, job, sql, keys):
    base = request.getfixturevalue(dataset)
    assert_matches_sql(job(spark, base), duck_views(base), sql, keys, rel=1e-9, abs_tol=1e-9)


def _bgnbd_ll(rows, r, alpha, a, b):
    total = 0.0
    for x, t_x, T in rows:
        ll = (math.lgamma(r + x) - math.lgamma(r) + math.lgamma(a + b) + math.lgamma(b + x)
              - math.lgamma(b) - math.lgamma(a + b + x) + r * math.log(alpha)
              - (r + x) * math.log(alpha + T))
        d = a / (b + x - 1) * ((alpha + T) / (alpha + t_x)) ** (r + x) if x > 0 else 0.0
        total += ll + math.log1p(d)
    return total


def test_bgnbd_fit_is_a_maximum(spark, sf001):
    fit = P.bgnbd_fit(spark, sf001).collect()[0]
    rows = [(r["x"], r["t_x"], r["T"]) for r in P.repeat_purchase_summary(spark, sf001).collect()]
    best = _bgnbd_ll(rows, fit["r"], fit["alpha"], fit["a"], fit["b"])
    assert math.isclose(best, fit["log_likelihood"], rel_tol=1e-9)
    assert fit["customers"] == len(rows)
    for i in range(4):
        for f in (0.98, 1.02):
            p = [fit["r"], fit["alpha"], fit["a"], fit["b"]]
            p[i] *= f
            assert _bgnbd_ll(rows, *p) <= best + 1e-6 * abs(best)


def _gg_ll(rows, p, q, g):
    out = 0.0
    for x, m in rows:
        out += (math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q) + q * math.log(g)
                + (p * x - 1) * math.log(m) + p * x * math.log(x) - (p * x + q) * math.log(g + x * m))
    return out


def test_gamma_gamma_fit_is_a_maximum(spark, sf001):
    fit = P.gamma_gamma_fit(spark, sf001).collect()[0]
    rows = [(r["x"], r["m"]) for r in P.repeat_purchase_summary(spark, sf001).collect()
            if r["x"] > 0 and r["m"] is not None and r["m"] > 0]
    best = _gg_ll(rows, fit["p"], fit["q"], fit["g"])
    assert math.isclose(best, fit["log_likelihood"], rel_tol=1e-9)
    assert fit["customers"] == len(rows)
    for i in range(3):
        for f in (0.98, 1.02):
            p = [fit["p"], fit["q"], fit["g"]]
            p[i] *= f
            assert _gg_ll(rows, *p) <= best + 1e-6 * abs(best)


def test_holdout_purchases_per_frequency(spark, sf001):
    found = {r.frequency_band: r for r in P.bgnbd_holdout_check(spark, sf001).collect()}
    want = duck_views(sf001).sql(f"""
        WITH days AS (SELECT DISTINCT customer_id, order_date FROM ({P.CURRENT_LINES_SQL}) c
                      WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date < DATE '2026-03-01'),
        per AS (SELECT customer_id, count(*) FILTER (WHERE order_date < DATE '2025-03-01') AS n,
                       count(*) FILTER (WHERE order_date >= DATE '2025-03-01') AS later FROM days GROUP BY 1)
        SELECT least(n - 1, 7), count(*), avg(later) FROM per WHERE n > 0 GROUP BY 1""").fetchall()
    assert {band: (n, mean) for band, n, mean in want} == {b: (r.customers, pytest.approx(r.mean_actual)) for b, r in found.items()}
    # The model was fitted to earlier purchases only, yet it tells rare from frequent buyers.
    assert found[7].mean_expected > found[0].mean_expected > 0


def test_holdout_purchases_do_not_reach_the_fit(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    lines.where("order_date < '2025-03-01'").write.parquet(f"{tmp_path}/shop_orders.parquet")
    full, cut = ({r.frequency_band: r.mean_expected for r in P.bgnbd_holdout_check(spark, d).collect()} for d in (sf001, str(tmp_path)))
    assert full == pytest.approx(cut, rel=1e-6)
