"""Jobs of the probabilistic value models over current completed order lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.operators import lifetime as lt
from customer_value.operators.ranking import RankSpec, SortKey, exact_row_numbers
from customer_value.plans.orders import current_order_lines
from customer_value.plans.sql_fragments import CURRENT_LINES_SQL
from customer_value.session import SharedResults
from customer_value.sources import read_table, table_path

AS_OF = "2026-03-01"
HORIZON_DAYS = 365.0
# Stand-in purchase and spend parameters (days) for value ranking without a fit.
FIXED_BGNBD = lt.BgNbdParams(r=0.3, alpha=20.0, a=0.8, b=2.5)
FIXED_GAMMA_GAMMA = lt.GammaGammaParams(p=2.0, q=3.5, g=4000.0)

_SUMMARIES = SharedResults()


def summary(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Repeat purchase summary of ``base_dir``'s orders, persisted for reuse in one process."""
    return _SUMMARIES.get(spark, table_path(base_dir, "shop_orders"), (as_of,), lambda: lt.repeat_purchase_summary(
        current_order_lines(spark, base_dir), as_of).persist(StorageLevel.MEMORY_AND_DISK))


def repeat_purchase_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer x, t_x, T, mean repeat spend and first purchase day."""
    return summary(spark, base_dir)


def bgnbd_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """P(alive) and expected purchases next year under the stand-in purchase parameters."""
    return lt.bgnbd_score(summary(spark, base_dir), FIXED_BGNBD, HORIZON_DAYS)


def gamma_gamma_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected spend per future purchase under the stand-in spend parameters."""
    return lt.gamma_gamma_score(summary(spark, base_dir), FIXED_GAMMA_GAMMA)


def _fit_row(spark: SparkSession, names: list[str], fit: lt.FitResult) -> DataFrame:
    cols = ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(
        [(*fit.params, fit.log_likelihood, fit.customers, fit.converged)],
        f"{cols}, log_likelihood double, customers bigint, converged boolean")


_FITS = SharedResults()


def fitted(spark: SparkSession, base_dir: str, model: str) -> lt.FitResult:
    fit = lt.fit_bgnbd if model == "bgnbd" else lt.fit_gamma_gamma
    return _FITS.get(spark, table_path(base_dir, "shop_orders"), (model,), lambda: fit(summary(spark, base_dir)))


def bgnbd_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum-likelihood BG/NBD parameters over all customers."""
    return _fit_row(spark, ["r", "alpha", "a", "b"], fitted(spark, base_dir, "bgnbd"))


def gamma_gamma_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum-likelihood Gamma-Gamma parameters over repeat buyers."""
    return _fit_row(spark, ["p", "q", "g"], fitted(spark, base_dir, "gamma_gamma"))


def value_table(s: DataFrame, purchase: lt.BgNbdParams, spend: lt.GammaGammaParams,
                horizon: float = HORIZON_DAYS, keep_alive: bool = False) -> DataFrame:
    """Expected purchases times expected spend per customer, ranked by value (exact, distributed)."""
    purchases = lt.bgnbd_score(s, purchase, horizon)
    spends = lt.gamma_gamma_score(s, spend)
    joined = purchases.join(spends, "customer_id").withColumn(
        "expected_value_12m", F.col("expected_purchases") * F.col("expected_spend")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    ranked, _ = exact_row_numbers(joined, [RankSpec("value_rank", (
        SortKey("expected_value_12m", descending=True, nulls_first=False), SortKey("customer_id")))])
    cols = ["customer_id"] + (["p_alive"] if keep_alive else []) + [
        "expected_purchases", "expected_spend", "expected_value_12m", "value_rank"]
    return ranked.select(*cols)


def probabilistic_value_fixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve-month expected value and rank under the stand-in parameters."""
    return value_table(summary(spark, base_dir), FIXED_BGNBD, FIXED_GAMMA_GAMMA)


def probabilistic_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve-month expected value and rank under parameters fitted to the data."""
    purchase = lt.BgNbdParams(*fitted(spark, base_dir, "bgnbd").params)
    spend = lt.GammaGammaParams(*fitted(spark, base_dir, "gamma_gamma").params)
    return value_table(summary(spark, base_dir), purchase, spend, keep_alive=True)


def bgnbd_holdout_check(spark: SparkSession, base_dir: str, split_at: str = "2025-03-01") -> DataFrame:
    """Expected against actual purchases of the year after ``split_at``, by number of purchases before.

    The model is fitted to purchases before ``split_at`` alone.
    """
    before = summary(spark, base_dir, split_at)
    fit = _FITS.get(spark, table_path(base_dir, "shop_orders"), ("bgnbd", split_at), lambda: lt.fit_bgnbd(before))
    expected = lt.bgnbd_score(before, lt.BgNbdParams(*fit.params), HORIZON_DAYS)
    return lt.purchases_by_frequency(before, expected, current_order_lines(spark, base_dir),
                                     split_at, int(HORIZON_DAYS))


# Reference statements of the jobs above (DuckDB dialect).

REPEAT_PURCHASE_SUMMARY_SQL = f"""
WITH days AS (
    SELECT customer_id, order_date, sum(revenue) AS spend
    FROM ({CURRENT_LINES_SQL}) c
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date < DATE '2026-03-01'
    GROUP BY 1, 2
), firsts AS (SELECT customer_id, min(order_date) AS first_d FROM days GROUP BY 1)
SELECT d.customer_id, CAST(count(*) - 1 AS BIGINT) AS x,
       CAST(date_diff('day', min(d.order_date), max(d.order_date)) AS INTEGER) AS t_x,
       CAST(date_diff('day', min(d.order_date), DATE '2026-03-01') AS INTEGER) AS T,
       CAST(avg(spend) FILTER (WHERE d.order_date > f.first_d) AS DOUBLE) AS m,
       min(d.order_date) AS first_purchase
FROM days d JOIN firsts f USING (customer_id)
GROUP BY d.customer_id
"""

_R, _ALPHA, _A, _B = FIXED_BGNBD.r, FIXED_BGNBD.alpha, FIXED_BGNBD.a, FIXED_BGNBD.b

BGNBD_FORECAST_SQL = f"""
WITH RECURSIVE s AS (
    SELECT customer_id, x::DOUBLE AS x, t_x::DOUBLE AS t_x, T::DOUBLE AS T,
           CAST({(HORIZON_DAYS)!r} AS DOUBLE) / (CAST({(_ALPHA)!r} AS DOUBLE) + T + CAST({(HORIZON_DAYS)!r} AS DOUBLE)) AS z
    FROM ({REPEAT_PURCHASE_SUMMARY_SQL}) r
), terms(customer_id, k, term, total, done) AS (
    SELECT customer_id, 0, 1.0::DOUBLE, 1.0::DOUBLE, false FROM s
    UNION ALL
    SELECT t.customer_id, t.k + 1, t.term * q.ratio, t.total + t.term * q.ratio,
           abs(t.term * q.ratio) <= 1e-12 * abs(t.total + t.term * q.ratio) AND abs(q.ratio) < 1
    FROM terms t JOIN s ON t.customer_id = s.customer_id,
         LATERAL (SELECT (CAST({(_A + _B - 1 - _R)!r} AS DOUBLE) + t.k) * (CAST({(_A - 1)!r} AS DOUBLE) + t.k)
                         / ((CAST({(_A + _B - 1)!r} AS DOUBLE) + s.x + t.k) * (t.k + 1)) * s.z AS ratio) q
    WHERE NOT t.done AND t.k < 100000
), h AS (SELECT customer_id, total FROM terms WHERE done),
alive AS (
    SELECT s.*, h.total AS h,
           CASE WHEN x > 0 THEN 1 / (1 + CAST({(_A)!r} AS DOUBLE) / (CAST({(_B)!r} AS DOUBLE) + x - 1)
                * pow((CAST({(_ALPHA)!r} AS DOUBLE) + T) / (CAST({(_ALPHA)!r} AS DOUBLE) + t_x), CAST({(_R)!r} AS DOUBLE) + x)) ELSE 1.0 END AS p_alive
    FROM s JOIN h USING (customer_id)
)
SELECT customer_id, p_alive,
       greatest(p_alive * (CAST({(_A + _B - 1)!r} AS DOUBLE) + x) / (CAST({(_A - 1)!r} AS DOUBLE)) * (1 - pow(1 - z, CAST({(_A - 1)!r} AS DOUBLE)) * h), 0) AS expected_purchases
FROM alive
"""

_P, _Q, _G = FIXED_GAMMA_GAMMA.p, FIXED_GAMMA_GAMMA.q, FIXED_GAMMA_GAMMA.g

GAMMA_GAMMA_SPEND_SQL = f"""
SELECT customer_id,
       CASE WHEN x > 0 AND m > 0 THEN CAST({(_P)!r} AS DOUBLE) * (CAST({(_G)!r} AS DOUBLE) + x * m) / (CAST({(_P)!r} AS DOUBLE) * x + CAST({(_Q)!r} AS DOUBLE) - 1)
            ELSE CAST({(_P * _G / (_Q - 1))!r} AS DOUBLE) END AS expected_spend
FROM ({REPEAT_PURCHASE_SUMMARY_SQL}) r
"""

PROBABILISTIC_VALUE_FIXED_SQL = f"""
WITH v AS (
    SELECT b.customer_id, b.expected_purchases, g.expected_spend,
           b.expected_purchases * g.expected_spend AS expected_value_12m
    FROM ({BGNBD_FORECAST_SQL}) b JOIN ({GAMMA_GAMMA_SPEND_SQL}) g USING (customer_id)
)
SELECT *, CAST(row_number() OVER (ORDER BY expected_value_12m DESC NULLS LAST, customer_id) AS BIGINT) AS value_rank
FROM v
"""
