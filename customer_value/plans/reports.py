"""Report and targeting jobs combining segments, expected values, accounts and campaigns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.operators import changes, cohorts
from customer_value.operators import targeting as tg
from customer_value.operators.reports import compact_summary
from customer_value.operators.rfm import rfm_metrics_by_date, score_orders_by_group
from customer_value.plans.lifetime import PROBABILISTIC_VALUE_FIXED_SQL, probabilistic_value_fixed
from customer_value.plans.orders import AS_OF, ORDER_COLUMNS, current_order_lines, order_rfm_metrics, scored_orders
from customer_value.plans.snapshot import SCORED_SNAPSHOT_SQL, scored_snapshot
from customer_value.plans.sql_fragments import CURRENT_LINES_SQL, scored_orders_sql, value_tier_case
from customer_value.sources import read_table

HISTORY_MONTHS = [dt.date(2025, m, 1) for m in range(4, 13)] + [dt.date(2026, m, 1) for m in range(1, 4)]
CONTACT_MONTHS = [dt.date(2025, m, 1) for m in range(1, 12)]
TRANSITION_DATES = [dt.date(2024, 3, 1), dt.date(2025, 3, 1)]
MIGRATION_DATES = [dt.date(2025, 3, 1), dt.date(2026, 3, 1)]


def _orders(spark, base_dir):
    return read_table(spark, base_dir, "shop_orders", ORDER_COLUMNS)


def segment_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue per calendar month and current CRM segment."""
    return tg.monthly_segment_revenue(_orders(spark, base_dir), scored_orders(spark, base_dir), AS_OF)


def value_tier_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected-value tiers within each CRM segment."""
    return tg.value_tiers_by_segment(scored_orders(spark, base_dir), probabilistic_value_fixed(spark, base_dir))


def scored_by_dates(spark: SparkSession, base_dir: str, dates: list) -> DataFrame:
    """CRM scoring as of each date, on rows before that date, each date ranked on its own."""
    return score_orders_by_group(rfm_metrics_by_date(_orders(spark, base_dir), dates))


def rfm_segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers moving between CRM segments from one year to the next."""
    both = scored_by_dates(spark, base_dir, MIGRATION_DATES)
    first = both.where(F.col("as_of") == F.lit(MIGRATION_DATES[0]))
    second = both.where(F.col("as_of") == F.lit(MIGRATION_DATES[1]))
    return tg.segment_migration(first, second)


def rfm_segment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly CRM segment sizes and revenue, scored as of each month start."""
    return tg.segment_history(scored_by_dates(spark, base_dir, HISTORY_MONTHS))


def customer_segment_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Since when each customer has been in its CRM segment, and in which ones before, by month."""
    return changes.segment_spells(scored_by_dates(spark, base_dir, HISTORY_MONTHS), HISTORY_MONTHS)


def contact_effect_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue in the quarter after a month with and without a campaign contact, per CRM segment."""
    lines = current_order_lines(spark, base_dir)
    return changes.contact_effect(scored_by_dates(spark, base_dir, CONTACT_MONTHS),
                                  read_table(spark, base_dir, "campaign_contacts", ["customer_id", "sent_at"]),
                                  changes.later_revenue(lines, CONTACT_MONTHS, skip_months=1, months=3))


def segment_transition_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of the following year for each move between CRM segments, to price a move."""
    both = scored_by_dates(spark, base_dir, TRANSITION_DATES).select("as_of", "customer_id", "rfm_segment")
    first, second = (both.where(F.col("as_of") == F.lit(d)).drop("as_of") for d in TRANSITION_DATES)
    lines = current_order_lines(spark, base_dir)
    return changes.transition_value(first, second, changes.later_revenue(lines, TRANSITION_DATES[1:], skip_months=0, months=12))


def cohort_value_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention and revenue per customer of each monthly cohort of new buyers."""
    return cohorts.cohort_value_curve(current_order_lines(spark, base_dir), AS_OF)


def customer_revenue_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of two-year completed revenue held by each tenth of customers."""
    return tg.revenue_deciles(order_rfm_metrics(spark, base_dir))


def segment_revenue_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative customer and revenue shares by CRM segment, best first."""
    return tg.revenue_concentration(scored_orders(spark, base_dir))


def order_segment_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM segment against the account's plan."""
    return tg.segment_by_account_plan(scored_orders(spark, base_dir),
                                      read_table(spark, base_dir, "accounts", ["customer_id", "plan_type"]))


def segment_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per CRM segment: shares and the mean and median expected value."""
    return tg.segment_value_profile(scored_orders(spark, base_dir), probabilistic_value_fixed(spark, base_dir))


def account_priorities(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Dedicated managers for Champions and Loyal, outreach with a due date for At Risk."""
    return tg.account_priorities(scored_snapshot(spark, base_dir),
                                 read_table(spark, base_dir, "accounts", ["customer_id", "account_manager"]),
                                 AS_OF, days)


def reallocate_budget(spark: SparkSession, base_dir: str, budget: float = 1_000_000.0,
                      share: float = 0.6) -> DataFrame:
    """Even retention spend per account, then sixty percent of Lost's part to At Risk."""
    return tg.reallocate_budget(compact_summary(scored_snapshot(spark, base_dir)), budget, share)


def upsell_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top tenth by expected value on Starter or Growth plans."""
    return tg.upsell_candidates(probabilistic_value_fixed(spark, base_dir),
                                read_table(spark, base_dir, "accounts", ["customer_id", "plan_type"]))


def winback_audience(spark: SparkSession, base_dir: str, minimum: float = 5000.0) -> DataFrame:
    """Churned accounts with expected value above the minimum."""
    return tg.winback_audience(read_table(spark, base_dir, "account_snapshot"),
                               probabilistic_value_fixed(spark, base_dir), minimum)


def winback_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Win-back campaign reactivation within 90 days per campaign and snapshot segment."""
    return tg.winback_rates(read_table(spark, base_dir, "campaign_contacts"),
                            current_order_lines(spark, base_dir),
                            scored_snapshot(spark, base_dir))


def campaign_response_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts, opens and open rate per channel and snapshot segment."""
    return tg.campaign_response(read_table(spark, base_dir, "campaign_contacts"), scored_snapshot(spark, base_dir))


def customer_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per account with both segments, expected value and latest contact."""
    return tg.customer_profile(read_table(spark, base_dir, "accounts"), scored_snapshot(spark, base_dir),
                               scored_orders(spark, base_dir), probabilistic_value_fixed(spark, base_dir),
                               read_table(spark, base_dir, "campaign_contacts"))


# Reference statements of the jobs above (DuckDB dialect).

SCORED_ORDERS = scored_orders_sql()

SEGMENT_MONTHLY_REVENUE_SQL = f"""
WITH s AS ({SCORED_ORDERS})
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       coalesce(s.rfm_segment, 'Unscored') AS rfm_segment,
       CAST(sum(o.revenue) AS DECIMAL(28, 2)) AS revenue,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT o.customer_id) + max(CASE WHEN o.customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS customers
FROM shop_orders o LEFT JOIN s ON o.customer_id IS NOT DISTINCT FROM s.customer_id
WHERE o.status = 'completed' AND o.order_date IS NOT NULL AND o.order_date < DATE '2026-03-01'
GROUP BY 1, 2
"""

VALUE_TIER_BY_SEGMENT_SQL = f"""
WITH j AS (
    SELECT s.rfm_segment, v.expected_value_12m
    FROM ({SCORED_ORDERS}) s JOIN ({PROBABILISTIC_VALUE_FIXED_SQL}) v ON s.customer_id = v.customer_id
), c AS (
    SELECT rfm_segment, {value_tier_case('expected_value_12m')} AS value_tier,
           CAST(count(*) AS BIGINT) AS customers, sum(expected_value_12m) AS value_total
    FROM j GROUP BY 1, 2
)
SELECT *, customers / sum(customers) OVER (PARTITION BY rfm_segment) AS share_of_segment FROM c
"""


def _scored_before(as_of: str) -> str:
    return scored_orders_sql(as_of, before=True)


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH a AS ({_scored_before('2025-03-01')}), b AS ({_scored_before('2026-03-01')})
SELECT coalesce(a.rfm_segment, 'None') AS from_segment, coalesce(b.rfm_segment, 'None') AS to_segment,
       CAST(count(*) AS BIGINT) AS customers
FROM a FULL OUTER JOIN b ON a.customer_id IS NOT DISTINCT FROM b.customer_id
GROUP BY 1, 2
"""

RFM_SEGMENT_HISTORY_SQL = "\nUNION ALL\n".join(
    f"""SELECT DATE '{d.isoformat()}' AS as_of, rfm_segment, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(monetary_exact) AS DECIMAL(28, 2)) AS revenue,
       count(*) / sum(count(*)) OVER () AS share_of_customers
FROM ({_scored_before(d.isoformat())}) s GROUP BY rfm_segment"""
    for d in HISTORY_MONTHS)

_MONTHLY_SEGMENTS = " UNION ALL ".join(
    f"SELECT DATE '{d.isoformat()}' AS as_of, customer_id, rfm_segment FROM ({_scored_before(d.isoformat())}) s"
    for d in HISTORY_MONTHS)

CUSTOMER_SEGMENT_SPELLS_SQL = f"""
WITH states AS ({_MONTHLY_SEGMENTS}),
marked AS (
    SELECT *, lag(as_of) OVER (PARTITION BY customer_id ORDER BY as_of) = as_of - INTERVAL 1 MONTH
              AND lag(rfm_segment) OVER (PARTITION BY customer_id ORDER BY as_of) = rfm_segment AS goes_on
    FROM states
), numbered AS (
    SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY customer_id ORDER BY as_of) AS spell FROM marked
)
SELECT customer_id, rfm_segment, min(as_of) AS valid_from,
       CASE WHEN max(as_of) < DATE '2026-03-01' THEN CAST(max(as_of) + INTERVAL 1 MONTH AS DATE) END AS valid_to,
       CAST(count(*) AS INTEGER) AS months
FROM numbered GROUP BY customer_id, rfm_segment, spell
"""

CONTACT_EFFECT_BY_SEGMENT_SQL = "WITH scored AS (" + " UNION ALL ".join(
    f"SELECT DATE '{d.isoformat()}' AS as_of, customer_id, rfm_segment FROM ({_scored_before(d.isoformat())}) s "
    "WHERE customer_id IS NOT NULL" for d in CONTACT_MONTHS) + f"""), judged AS (
    SELECT rfm_segment,
           EXISTS (SELECT 1 FROM campaign_contacts c
                   WHERE c.customer_id = s.customer_id AND date_trunc('month', c.sent_at) = s.as_of) AS contacted,
           coalesce((SELECT CAST(sum(revenue) AS DOUBLE) FROM ({CURRENT_LINES_SQL}) l
                     WHERE l.customer_id = s.customer_id AND l.status = 'completed'
                       AND l.order_date >= s.as_of + INTERVAL 1 MONTH AND l.order_date < s.as_of + INTERVAL 4 MONTH), 0) AS later
    FROM scored s
)
SELECT rfm_segment, CAST(count(*) FILTER (WHERE contacted) AS BIGINT) AS contacted,
       CAST(count(*) FILTER (WHERE NOT contacted) AS BIGINT) AS uncontacted,
       avg(later) FILTER (WHERE contacted) AS mean_contacted, avg(later) FILTER (WHERE NOT contacted) AS mean_uncontacted,
       avg(later) FILTER (WHERE contacted) - avg(later) FILTER (WHERE NOT contacted) AS difference
FROM judged GROUP BY rfm_segment
"""

SEGMENT_TRANSITION_VALUE_SQL = f"""
WITH later AS (
    SELECT customer_id, sum(revenue) AS revenue FROM ({CURRENT_LINES_SQL}) c
    WHERE status = 'completed' AND order_date >= DATE '2025-03-01' AND order_date < DATE '2026-03-01' GROUP BY 1
), pairs AS (
    SELECT coalesce(a.rfm_segment, 'None') AS from_segment, coalesce(b.rfm_segment, 'None') AS to_segment,
           coalesce(a.customer_id, b.customer_id) AS customer_id
    FROM ({_scored_before('2024-03-01')}) a FULL JOIN ({_scored_before('2025-03-01')}) b
      ON a.customer_id IS NOT DISTINCT FROM b.customer_id
), moves AS (
    SELECT from_segment, to_segment, CAST(count(*) AS BIGINT) AS customers,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS next_revenue
    FROM pairs LEFT JOIN later ON pairs.customer_id IS NOT DISTINCT FROM later.customer_id GROUP BY 1, 2
), means AS (SELECT *, CAST(next_revenue AS DOUBLE) / customers AS mean_next_revenue FROM moves)
SELECT m.*, m.mean_next_revenue - s.mean_next_revenue AS gain_over_staying
FROM means m LEFT JOIN means s ON s.from_segment = m.from_segment AND s.to_segment = m.from_segment AND m.from_segment <> 'None'
"""

CUSTOMER_REVENUE_DECILES_SQL = """
WITH m AS (
    SELECT customer_id, CAST(sum(revenue) AS DECIMAL(28, 2)) AS monetary
    FROM shop_orders WHERE status = 'completed' AND order_date >= DATE '2024-03-01'
    GROUP BY customer_id
), d AS (
    SELECT *, ntile(10) OVER (ORDER BY monetary DESC, customer_id ASC NULLS FIRST) AS decile
    FROM m WHERE monetary IS NOT NULL
), g AS (
    SELECT CAST(decile AS INTEGER) AS decile, CAST(count(*) AS BIGINT) AS customers,
           CAST(sum(monetary) AS DECIMAL(28, 2)) AS revenue
    FROM d GROUP BY 1
)
SELECT decile, customers, revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS revenue_share,
       CAST(sum(customers) OVER (ORDER BY decile) AS DOUBLE) / nullif(sum(customers) OVER (), 0)
           AS cum_customer_share,
       CAST(sum(revenue) OVER (ORDER BY decile) AS DOUBLE) / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0)
           AS cum_revenue_share
FROM g
"""

SEGMENT_REVENUE_CONCENTRATION_SQL = f"""
WITH c AS (
    SELECT rfm_segment, CAST(count(*) AS BIGINT) AS customers,
           CAST(sum(monetary_exact) AS DECIMAL(28, 2)) AS revenue
    FROM ({SCORED_ORDERS}) s GROUP BY 1
), p AS (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, rfm_segment) AS INTEGER) AS position,
           rfm_segment, customers, revenue,
           CAST(customers AS DOUBLE) * 100 / nullif(CAST(sum(customers) OVER () AS DOUBLE), 0) AS customer_pct,
           CAST(revenue AS DOUBLE) * 100 / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS revenue_pct
    FROM c
)
SELECT *, sum(customer_pct) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS cum_customer_pct,
          sum(revenue_pct) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS cum_revenue_pct
FROM p
"""

ORDER_SEGMENT_BY_PLAN_SQL = f"""
WITH c AS (
    SELECT a.plan_type, s.rfm_segment, CAST(count(*) AS BIGINT) AS customers,
           CAST(sum(s.monetary_exact) AS DECIMAL(28, 2)) AS revenue
    FROM ({SCORED_ORDERS}) s LEFT JOIN accounts a ON s.customer_id = a.customer_id
    GROUP BY 1, 2
)
SELECT *, customers / sum(customers) OVER (PARTITION BY plan_type) AS share_in_plan FROM c
"""

SEGMENT_VALUE_PROFILE_SQL = f"""
WITH j AS (
    SELECT s.rfm_segment, s.monetary_exact, v.expected_value_12m
    FROM ({SCORED_ORDERS}) s LEFT JOIN ({PROBABILISTIC_VALUE_FIXED_SQL}) v ON s.customer_id = v.customer_id
), c AS (
    SELECT rfm_segment, CAST(count(*) AS BIGINT) AS customers, sum(monetary_exact) AS rev,
           CAST(count(expected_value_12m) AS BIGINT) AS valued_customers,
           avg(expected_value_12m) AS mean_value_12m,
           quantile_cont(expected_value_12m, 0.5) AS median_value_12m
    FROM j GROUP BY 1
)
SELECT rfm_segment, customers,
       CAST(customers AS DOUBLE) * 100 / nullif(CAST(sum(customers) OVER () AS DOUBLE), 0) AS customer_pct,
       CAST(rev AS DOUBLE) * 100 / nullif(CAST(sum(rev) OVER () AS DOUBLE), 0) AS revenue_pct,
       valued_customers, mean_value_12m, median_value_12m
FROM c
"""

ACCOUNT_PRIORITIES_SQL = f"""
SELECT s.customer_id, s.segment,
       CASE WHEN s.segment = 'At Risk' THEN 'outreach' ELSE 'dedicated_manager' END AS priority,
       CASE WHEN s.segment = 'At Risk' THEN DATE '2026-03-31' END AS due_date,
       a.account_manager, a.account_manager IS NULL AS unassigned
FROM ({SCORED_SNAPSHOT_SQL}) s LEFT JOIN accounts a ON s.customer_id = a.customer_id
WHERE s.segment IN ('Champions', 'Loyal', 'At Risk')
"""

REALLOCATE_BUDGET_SQL = f"""
WITH c AS (
    SELECT segment, CAST(count(*) AS BIGINT) AS customer_count FROM ({SCORED_SNAPSHOT_SQL}) s
    WHERE segment IS NOT NULL GROUP BY 1
), b AS (
    SELECT *, 1000000.0::DOUBLE * customer_count / sum(customer_count) OVER () AS base_budget FROM c
), m AS (
    SELECT *, CASE WHEN count(*) FILTER (WHERE segment IN ('Lost', 'At Risk')) OVER () = 2
                   THEN 0.6::DOUBLE * max(CASE WHEN segment = 'Lost' THEN base_budget END) OVER () ELSE 0 END AS moved
    FROM b
)
SELECT segment, customer_count, base_budget,
       CASE WHEN segment = 'Lost' THEN base_budget - moved WHEN segment = 'At Risk' THEN base_budget + moved
            ELSE base_budget END AS new_budget,
       (CASE WHEN segment = 'Lost' THEN base_budget - moved WHEN segment = 'At Risk' THEN base_budget + moved
             ELSE base_budget END) / customer_count AS per_account
FROM m
"""

UPSELL_CANDIDATES_SQL = f"""
WITH v AS ({PROBABILISTIC_VALUE_FIXED_SQL}),
d AS (SELECT *, ntile(10) OVER (ORDER BY expected_value_12m DESC, customer_id) AS decile
      FROM v WHERE expected_value_12m IS NOT NULL)
SELECT d.customer_id, a.plan_type, d.expected_value_12m, d.value_rank
FROM d JOIN accounts a ON d.customer_id = a.customer_id
WHERE d.decile = 1 AND a.plan_type IN ('Starter', 'Growth')
"""

WINBACK_AUDIENCE_SQL = f"""
SELECT s.customer_id, s.plan_type, v.expected_value_12m
FROM account_snapshot s JOIN ({PROBABILISTIC_VALUE_FIXED_SQL}) v ON s.customer_id = v.customer_id
WHERE s.churned AND v.expected_value_12m > 5000
"""

WINBACK_RATE_BY_SEGMENT_SQL = f"""
WITH c AS (SELECT * FROM campaign_contacts WHERE campaign_code LIKE 'WB-%'),
lines AS (SELECT DISTINCT customer_id, order_date FROM ({CURRENT_LINES_SQL}) x
          WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
hit AS (
    SELECT c.campaign_code, c.customer_id,
           max(CASE WHEN EXISTS (SELECT 1 FROM lines l WHERE l.customer_id = c.customer_id
                                 AND l.order_date > CAST(c.sent_at AS DATE)
                                 AND l.order_date <= CAST(c.sent_at AS DATE) + 90) THEN 1 ELSE 0 END) AS ok
    FROM c GROUP BY 1, 2
)
SELECT h.campaign_code, s.segment, CAST(count(*) AS BIGINT) AS contacted, CAST(sum(ok) AS BIGINT) AS reactivated,
       sum(ok) / count(*) AS winback_rate
FROM hit h LEFT JOIN ({SCORED_SNAPSHOT_SQL}) s ON h.customer_id = s.customer_id
GROUP BY 1, 2
"""

CAMPAIGN_RESPONSE_BY_SEGMENT_SQL = f"""
SELECT c.channel, s.segment, CAST(count(*) AS BIGINT) AS contacts,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE c.opened) AS BIGINT) AS opened,
       count(*) FILTER (WHERE c.opened) / nullif(count(c.opened), 0) AS open_rate
FROM campaign_contacts c LEFT JOIN ({SCORED_SNAPSHOT_SQL}) s ON c.customer_id = s.customer_id
GROUP BY 1, 2
"""

CUSTOMER_VALUE_PROFILE_SQL = f"""
WITH t AS (SELECT customer_id, max(sent_at) AS last_contact_at, count(*) AS contacts
           FROM campaign_contacts GROUP BY 1)
SELECT a.customer_id, a.account_name, a.plan_type, a.account_manager, s.segment AS snapshot_segment,
       o.rfm_segment, o.rfm_weighted_score, v.expected_value_12m, t.last_contact_at,
       CAST(coalesce(t.contacts, 0) AS BIGINT) AS contacts
FROM accounts a
LEFT JOIN ({SCORED_SNAPSHOT_SQL}) s ON a.customer_id = s.customer_id
LEFT JOIN ({SCORED_ORDERS}) o ON a.customer_id = o.customer_id
LEFT JOIN ({PROBABILISTIC_VALUE_FIXED_SQL}) v ON a.customer_id = v.customer_id
LEFT JOIN t ON a.customer_id = t.customer_id
"""

COHORT_VALUE_CURVE_SQL = f"""
WITH bought AS (
    SELECT customer_id, revenue, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM ({CURRENT_LINES_SQL}) c
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date < DATE '2026-03-01'
), first AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM first GROUP BY 1),
grid AS (
    SELECT cohort_month, cohort_customers, n AS month_number,
           CAST(cohort_month + to_months(CAST(n AS INTEGER)) AS DATE) AS month
    FROM sizes, range(0, 1200) r(n)
    WHERE cohort_month + to_months(CAST(n AS INTEGER)) < DATE '2026-03-01'
)
SELECT g.cohort_month, CAST(month_number AS INTEGER) AS month_number, cohort_customers,
       count(DISTINCT b.customer_id) FILTER (WHERE b.month = g.month) AS active_customers,
       count(DISTINCT b.customer_id) FILTER (WHERE b.month = g.month) / cohort_customers AS retention,
       CAST(coalesce(sum(b.revenue) FILTER (WHERE b.month = g.month), 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(coalesce(sum(b.revenue), 0) AS DOUBLE) / cohort_customers AS revenue_per_customer
FROM grid g JOIN first f ON f.cohort_month = g.cohort_month
JOIN bought b ON b.customer_id = f.customer_id AND b.month <= g.month
GROUP BY g.cohort_month, month_number, cohort_customers
"""
