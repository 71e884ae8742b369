"""Jobs over the account snapshot: scoring, summaries, validation, and building it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.operators import reports
from customer_value.operators import snapshot as snap
from customer_value.operators.changes import segment_drift
from customer_value.operators.rfm import rfm_from_snapshot, segments_on_one_scale
from customer_value.plans.orders import current_order_lines
from customer_value.plans.sql_fragments import COMPACT_SEGMENT_CASE, CURRENT_LINES_SQL, half_up
from customer_value.sources import read_table, write_csv, write_table
from customer_value.sources.schemas import CUSTOMER_TABLES

AS_OF = "2026-03-01"


def scored_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm_from_snapshot(read_table(spark, base_dir, "account_snapshot"))


def rfm_snapshot_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantile RFM scores and six-label segment of every snapshot row."""
    return scored_snapshot(spark, base_dir)


def export_scored_snapshot(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the 13 scored snapshot columns as CSV with a header, replacing ``path``."""
    write_csv(scored_snapshot(spark, base_dir), path)


def rfm_snapshot_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot segment: size, means, summed spend, churn rate and shares."""
    return reports.compact_summary(scored_snapshot(spark, base_dir))


def snapshot_segment_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommended action for Champions, At Risk and Lost with their shares."""
    return snap.segment_actions(rfm_snapshot_summary(spark, base_dir))


def snapshot_plan_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot customers per stored plan value."""
    return snap.plan_distribution(read_table(spark, base_dir, "account_snapshot", ["plan_type"]))


def customer_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and exact distinct customers of each customer-bearing table."""
    return snap.table_profile({name: read_table(spark, base_dir, name, ["customer_id"])
                               for name in CUSTOMER_TABLES})


def validate_account_snapshot(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Snapshot rows that break a rule, with the first rule they break."""
    _, bad = snap.split_valid_snapshot(read_table(spark, base_dir, "account_snapshot"), as_of)
    return bad


def validate_and_store_snapshot(spark: SparkSession, base_dir: str, clean_path: str,
                                quarantine_path: str, as_of: str = AS_OF) -> None:
    """Write failing rows with their reason to quarantine and passing rows as the clean snapshot."""
    clean, bad = snap.split_valid_snapshot(read_table(spark, base_dir, "account_snapshot"), as_of)
    write_table(bad, quarantine_path)
    write_table(clean, clean_path)


def build_account_snapshot(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The customer snapshot as of a date, from current completed order lines and accounts."""
    lines = current_order_lines(spark, base_dir)
    accounts = read_table(spark, base_dir, "accounts", ["customer_id", "plan_type"])
    return snap.build_snapshot(lines, accounts, as_of)


def snapshot_segment_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot segments against cleaned plan names, with churn rate per cell."""
    return snap.segment_by_plan(scored_snapshot(spark, base_dir))


def snapshot_segment_drift(spark: SparkSession, base_dir: str, before: str = "2025-03-01", after: str = AS_OF) -> DataFrame:
    """Share of customers in each snapshot segment at two dates, both on the scale of the earlier one."""
    snapshots = (build_account_snapshot(spark, base_dir, as_of).where(F.col("monetary_value").isNotNull())
                 for as_of in (before, after))
    return segment_drift(*segments_on_one_scale(*snapshots))


# Reference statements of the jobs above (DuckDB dialect).

SCORED_SNAPSHOT_SQL = f"""
    WITH scorable AS (
        SELECT * FROM account_snapshot WHERE recency_days IS NOT NULL AND monetary_value IS NOT NULL
    ), n AS (SELECT count(*) AS n FROM scorable),
    ranks AS (
        SELECT s.*, n.n,
               rank() OVER (ORDER BY recency_days) AS ri,
               row_number() OVER (ORDER BY frequency, customer_id) AS fi,
               row_number() OVER (ORDER BY monetary_value, customer_id) AS mi
        FROM scorable s, n
    ), bins AS (
        SELECT customer_id,
               CAST(6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((ri - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS r,
               CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((fi - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS f,
               CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((mi - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS m
        FROM ranks
    )
    SELECT a.customer_id, a.plan_type, a.recency_days, a.frequency, a.monetary_value, a.churned,
           a.last_purchase_date, r AS r_score, f AS f_score, m AS m_score,
           CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_score,
           CAST(r + f + m AS INTEGER) AS rfm_total,
           {COMPACT_SEGMENT_CASE} AS segment
    FROM account_snapshot a LEFT JOIN bins b ON a.customer_id = b.customer_id"""

RFM_SNAPSHOT_SCORING_SQL = SCORED_SNAPSHOT_SQL


def _even(x: str) -> str:
    return f"round_even(({x}) * 10, 0) / 10"


RFM_SNAPSHOT_SUMMARY_SQL = f"""
WITH scored AS ({SCORED_SNAPSHOT_SQL}),
tot AS (SELECT count(*) AS all_rows, sum(monetary_value) AS all_money FROM scored),
seg AS (
    SELECT segment, count(*) AS n, avg(recency_days) AS ar, avg(frequency) AS af,
           avg(monetary_value) AS am, sum(monetary_value) AS tr, avg(CAST(churned AS INTEGER)) AS cr
    FROM scored WHERE segment IS NOT NULL GROUP BY segment
)
SELECT segment, CAST(n AS BIGINT) AS customer_count,
       {_even('ar')} AS avg_recency, {_even('af')} AS avg_frequency, {_even('am')} AS avg_monetary,
       {_even('tr')} AS total_revenue, {_even('cr')} AS churn_rate,
       {_even('n / all_rows * 100')} AS pct_customers,
       {_even(_even('tr') + ' / all_money * 100')} AS pct_revenue
FROM seg, tot
"""

SNAPSHOT_SEGMENT_ACTIONS_SQL = f"""
WITH summary AS ({RFM_SNAPSHOT_SUMMARY_SQL}),
actions(segment, action_code, due_days, only_present) AS (
    VALUES ('Champions', 'dedicated_csm_and_upsell', NULL, true),
           ('At Risk', 'reengage_within_14_days', 14, true),
           ('Lost', 'reduce_email_spend', NULL, false)
)
SELECT a.segment, s.pct_customers, s.pct_revenue, a.action_code, CAST(a.due_days AS INTEGER) AS due_days
FROM actions a LEFT JOIN summary s ON a.segment = s.segment
WHERE NOT a.only_present OR s.segment IS NOT NULL
"""

SNAPSHOT_PLAN_DISTRIBUTION_SQL = """
SELECT plan_type, CAST(count(*) AS BIGINT) AS customers
FROM account_snapshot WHERE plan_type IS NOT NULL GROUP BY plan_type
"""

CUSTOMER_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, "
    f"CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customers FROM {t}"
    for t in CUSTOMER_TABLES)

VALIDATE_ACCOUNT_SNAPSHOT_SQL = """
SELECT customer_id, reason FROM (
    SELECT customer_id, CASE
        WHEN plan_type IS NULL OR plan_type NOT IN ('Starter', 'Growth', 'Enterprise') THEN 'plan'
        WHEN recency_days IS NULL OR recency_days < 1 THEN 'recency'
        WHEN frequency IS NULL OR frequency < 1 THEN 'frequency'
        WHEN monetary_value IS NULL OR isnan(monetary_value) OR isinf(monetary_value)
             OR monetary_value < 0 THEN 'monetary'
        WHEN churned IS NULL THEN 'churned'
        WHEN last_purchase_date IS NULL OR last_purchase_date
             <> strftime(DATE '2026-03-01' - CAST(recency_days AS INTEGER), '%Y-%m-%d') THEN 'last_purchase'
    END AS reason
    FROM account_snapshot
) WHERE reason IS NOT NULL
"""

BUILD_ACCOUNT_SNAPSHOT_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}),
per AS (
    SELECT customer_id, min(order_date) AS first_d, max(order_date) AS last_d,
           count(DISTINCT order_id) AS frequency, sum(revenue) AS revenue
    FROM cur
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date < DATE '2026-03-01'
    GROUP BY customer_id
)
SELECT p.customer_id, a.plan_type,
       CAST(date_diff('day', last_d, DATE '2026-03-01') AS INTEGER) AS recency_days,
       CAST(frequency AS BIGINT) AS frequency,
       {half_up('CAST(revenue * 100 AS HUGEINT)', 'frequency * 100', 2)} AS monetary_value,
       date_diff('day', last_d, DATE '2026-03-01') > 365 AS churned,
       strftime(first_d, '%Y-%m-%d') AS first_purchase_date,
       strftime(last_d, '%Y-%m-%d') AS last_purchase_date
FROM per p LEFT JOIN accounts a ON p.customer_id = a.customer_id
"""

SNAPSHOT_SEGMENT_BY_PLAN_SQL = f"""
WITH scored AS ({SCORED_SNAPSHOT_SQL})
SELECT CASE lower(trim(plan_type)) WHEN 'starter' THEN 'Starter' WHEN 'growth' THEN 'Growth'
            WHEN 'enterprise' THEN 'Enterprise' END AS plan,
       segment, CAST(count(*) AS BIGINT) AS customers,
       avg(CAST(churned AS INTEGER)) AS churn_rate, avg(monetary_value) AS avg_monetary
FROM scored WHERE segment IS NOT NULL
GROUP BY ALL
"""


def _snapshot_sql(as_of: str) -> str:
    return BUILD_ACCOUNT_SNAPSHOT_SQL.replace("2026-03-01", as_of)


SNAPSHOT_SEGMENT_DRIFT_SQL = f"""
WITH earlier AS (SELECT * FROM ({_snapshot_sql('2025-03-01')}) WHERE monetary_value IS NOT NULL),
later AS (SELECT * FROM ({_snapshot_sql('2026-03-01')}) WHERE monetary_value IS NOT NULL),
both_dates AS (SELECT *, 'before' AS side FROM earlier UNION ALL SELECT *, 'after' AS side FROM later),
n AS (SELECT count(*) AS n FROM earlier),
bins AS (
    SELECT side, {', '.join(
        f"CASE WHEN n < 2 THEN 1 ELSE least(5, greatest(1, CAST(ceil(5.0 * (SELECT count(*) FROM earlier e "
        f"WHERE e.{c} < b.{c}) / (n - 1)) AS INTEGER))) END AS bin_{c[0]}"
        for c in ('recency_days', 'frequency', 'monetary_value'))}
    FROM both_dates b, n
), scored AS (SELECT side, 6 - bin_r AS r, bin_f AS f, bin_m AS m FROM bins),
counts AS (
    SELECT {COMPACT_SEGMENT_CASE} AS segment,
           CAST(count(*) FILTER (WHERE side = 'before') AS BIGINT) AS customers_before,
           CAST(count(*) FILTER (WHERE side = 'after') AS BIGINT) AS customers_after
    FROM scored GROUP BY 1
), shares AS (
    SELECT *, customers_before / sum(customers_before) OVER () AS share_before,
           customers_after / sum(customers_after) OVER () AS share_after
    FROM counts
)
SELECT *, share_after - share_before AS share_change, abs(share_after - share_before) > 0.02 AS shifted FROM shares
"""
