"""Jobs over the billing export: ingest, quality, periods, value features and cadence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.functions.tiers import value_tier
from customer_value.operators import payments as pay
from customer_value.plans.sql_fragments import CLEAN_PAYMENTS_SQL, PARSED_PAYMENTS_SQL, value_tier_case
from customer_value.session import SharedResults
from customer_value.sources import read_table, table_path, write_table

AS_OF = "2026-03-01"


#: The nightly run puts the table here that it has written, so that its reports don't parse all rows again.
CLEAN_PAYMENTS = SharedResults()


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return CLEAN_PAYMENTS.get(spark, table_path(base_dir, "payments"), (), lambda: pay.clean_payments(
        read_table(spark, base_dir, "payments")))


def ingest_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted payments with parsed times, one per distinct row."""
    return _clean(spark, base_dir)


def ingest_and_store_payments(spark: SparkSession, base_dir: str, clean_path: str,
                              quarantine_path: str) -> None:
    """Write rejected rows with their original text to quarantine and accepted rows as clean payments."""
    accepted, rejected = pay.split_payments(read_table(spark, base_dir, "payments"))
    write_table(rejected, quarantine_path)
    write_table(accepted, clean_path)


def payment_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily data-quality counts of the billing export."""
    return pay.quality_report(read_table(spark, base_dir, "payments"))


def payment_period_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period of every payment counted from its customer's first payment."""
    return pay.period_tags(_clean(spark, base_dir))


def clv_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten behaviour features of the first six months and the next twelve months' revenue."""
    return pay.value_features(_clean(spark, base_dir))


def payment_gap_profile(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per customer payment cadence over the whole history."""
    return pay.gap_profile(_clean(spark, base_dir), f"{as_of} 00:00:00")


def clv_training_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows of the value model: customers with later revenue, features filled."""
    return pay.training_matrix(clv_feature_table(spark, base_dir))


def clv_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded train/test split of trainable customers with standardised features."""
    split = pay.holdout_split(clv_training_matrix(spark, base_dir))
    return split.select("customer_id", "split", *[f"z_{c}" for c in pay.FEATURES])


def tier_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product tier moves between consecutive payments of a customer."""
    return pay.tier_changes(_clean(spark, base_dir))


def actual_value_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and revenue per value tier of the realised twelve-month label."""
    feats = clv_feature_table(spark, base_dir)
    return (feats.groupBy(value_tier(F.col("clv_12m")).alias("clv_tier"))
                 .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                      F.sum("clv_12m").alias("revenue"))
                 .withColumn("mean_value", F.col("revenue") / F.col("customers")))


# Reference statements of the jobs above (DuckDB dialect).

INGEST_PAYMENTS_SQL = CLEAN_PAYMENTS_SQL

PAYMENT_QUALITY_REPORT_SQL = f"""
WITH parsed AS ({PARSED_PAYMENTS_SQL}),
daily AS (
    SELECT CAST(received_at AS DATE) AS receipt_date, count(*) AS rows,
           count(*) FILTER (WHERE ts IS NULL) AS bad_date,
           count(*) FILTER (WHERE product_tier IS NULL OR product_tier NOT IN
                            ('free', 'starter', 'pro', 'enterprise')) AS unknown_tier,
           count(*) FILTER (WHERE revenue IS NULL) AS null_revenue,
           count(*) FILTER (WHERE revenue < 0) AS negative_revenue,
           count(*) FILTER (WHERE ts IS NOT NULL AND received_at > ts + INTERVAL 24 HOUR) AS late_rows
    FROM parsed GROUP BY 1
), copies AS (
    SELECT CAST(received_at AS DATE) AS receipt_date, sum(c - 1) AS replayed_rows FROM (
        SELECT payment_id, customer_id, transaction_date, revenue, product_tier, num_users,
               support_tickets, received_at, count(*) AS c
        FROM payments GROUP BY ALL HAVING count(*) > 1
    ) GROUP BY 1
)
SELECT d.receipt_date, CAST(rows AS BIGINT) AS rows, CAST(coalesce(replayed_rows, 0) AS BIGINT) AS replayed_rows,
       CAST(bad_date AS BIGINT) AS bad_date, CAST(unknown_tier AS BIGINT) AS unknown_tier,
       CAST(null_revenue AS BIGINT) AS null_revenue, CAST(negative_revenue AS BIGINT) AS negative_revenue,
       CAST(late_rows AS BIGINT) AS late_rows
FROM daily d LEFT JOIN copies c ON d.receipt_date = c.receipt_date
"""

PERIODS_SQL = f"""
    SELECT *, CASE WHEN transaction_date <= mid THEN 'first_half'
                   WHEN transaction_date <= "end" THEN 'second_half'
                   WHEN transaction_date <= label_end THEN 'label'
                   ELSE 'beyond' END AS period
    FROM (
        SELECT r.*, s.t0, s.t0 + INTERVAL 3 MONTH AS mid, s.t0 + INTERVAL 6 MONTH AS "end",
               (s.t0 + INTERVAL 6 MONTH) + INTERVAL 12 MONTH AS label_end
        FROM ({CLEAN_PAYMENTS_SQL}) r
        JOIN (SELECT customer_id, min(transaction_date) AS t0 FROM ({CLEAN_PAYMENTS_SQL}) c
              WHERE customer_id IS NOT NULL GROUP BY 1) s USING (customer_id)
        WHERE r.customer_id IS NOT NULL
    ) t"""

PAYMENT_PERIOD_TAGS_SQL = f"""
WITH p AS ({PERIODS_SQL}),
m AS (SELECT *, (year(transaction_date) - year(t0)) * 12 + month(transaction_date) - month(t0) AS m0 FROM p)
SELECT payment_id, customer_id, transaction_date, period,
       CAST(CASE WHEN t0 + to_months(m0) > transaction_date THEN m0 - 1 ELSE m0 END AS INTEGER)
           AS months_since_first
FROM m
"""

CLV_FEATURE_TABLE_SQL = f"""
WITH p AS ({PERIODS_SQL}),
obs AS (SELECT * FROM p WHERE period IN ('first_half', 'second_half')),
gaps AS (
    SELECT customer_id, avg(date_sub('day', prev, transaction_date)) AS gap FROM (
        SELECT *, lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date, payment_id) AS prev
        FROM obs) WHERE prev IS NOT NULL GROUP BY 1
), last_obs AS (
    SELECT customer_id, product_tier FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC, payment_id DESC) AS rn
        FROM obs) WHERE rn = 1
), agg AS (
    SELECT customer_id,
           max(transaction_date) FILTER (WHERE period IN ('first_half', 'second_half')) AS last_t,
           max("end") AS end_t,
           count(*) FILTER (WHERE period IN ('first_half', 'second_half')) AS frequency,
           sum(revenue) FILTER (WHERE period IN ('first_half', 'second_half')) AS m6,
           avg(revenue) FILTER (WHERE period IN ('first_half', 'second_half')) AS aov,
           stddev_samp(revenue) FILTER (WHERE period IN ('first_half', 'second_half')) AS sd,
           coalesce(sum(revenue) FILTER (WHERE period = 'first_half'), 0) AS h1,
           coalesce(sum(revenue) FILTER (WHERE period = 'second_half'), 0) AS h2,
           max(num_users) FILTER (WHERE period IN ('first_half', 'second_half')) AS nu,
           sum(support_tickets) FILTER (WHERE period IN ('first_half', 'second_half')) AS st,
           sum(revenue) FILTER (WHERE period = 'label') AS lab
    FROM p GROUP BY customer_id
)
SELECT a.customer_id,
       CAST(date_sub('day', last_t, end_t) AS INTEGER) AS recency_days,
       CAST(frequency AS BIGINT) AS frequency,
       CAST(coalesce(m6, 0) AS DOUBLE) AS monetary_6m,
       CAST(aov AS DOUBLE) AS avg_order_value,
       CAST(CASE WHEN frequency = 1 THEN 0 ELSE sd END AS DOUBLE) AS std_order_value,
       CAST((h2 - h1) / greatest(h1, 1) AS DOUBLE) AS revenue_trend_pct,
       CAST(CASE WHEN frequency = 1 THEN 180 ELSE g.gap END AS DOUBLE) AS avg_purchase_gap_days,
       CAST(CASE l.product_tier WHEN 'free' THEN 0 WHEN 'starter' THEN 1 WHEN 'pro' THEN 2
            WHEN 'enterprise' THEN 3 ELSE 0 END AS INTEGER) AS product_tier_score,
       CAST(nu AS INTEGER) AS num_users,
       CAST(coalesce(st, 0) AS BIGINT) AS support_tickets,
       CAST(coalesce(lab, 0) AS DOUBLE) AS clv_12m
FROM agg a LEFT JOIN gaps g USING (customer_id) LEFT JOIN last_obs l USING (customer_id)
"""

PAYMENT_GAP_PROFILE_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_PAYMENTS_SQL}) x WHERE customer_id IS NOT NULL),
l AS (SELECT *, date_sub('day', lag(transaction_date) OVER (PARTITION BY customer_id
          ORDER BY transaction_date, payment_id), transaction_date) AS gap FROM c)
SELECT customer_id, CAST(count(*) AS BIGINT) AS payments, min(transaction_date) AS first_payment,
       max(transaction_date) AS last_payment, CAST(avg(gap) AS DOUBLE) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days,
       CAST(date_sub('day', max(transaction_date), TIMESTAMP '2026-03-01 00:00:00') AS INTEGER) AS days_since_last
FROM l GROUP BY customer_id
"""

CLV_TRAINING_MATRIX_SQL = f"""
SELECT customer_id,
       coalesce(CAST(recency_days AS DOUBLE), 0) AS recency_days,
       coalesce(CAST(frequency AS DOUBLE), 0) AS frequency,
       coalesce(monetary_6m, 0) AS monetary_6m,
       coalesce(avg_order_value, 0) AS avg_order_value,
       coalesce(std_order_value, 0) AS std_order_value,
       coalesce(revenue_trend_pct, 0) AS revenue_trend_pct,
       coalesce(avg_purchase_gap_days, 0) AS avg_purchase_gap_days,
       coalesce(CAST(product_tier_score AS DOUBLE), 0) AS product_tier_score,
       coalesce(CAST(num_users AS DOUBLE), 0) AS num_users,
       coalesce(CAST(support_tickets AS DOUBLE), 0) AS support_tickets,
       clv_12m
FROM ({CLV_FEATURE_TABLE_SQL}) f
WHERE clv_12m > 0
"""

_Z_FEATURES = ["recency_days", "frequency", "monetary_6m", "avg_order_value", "std_order_value",
               "revenue_trend_pct", "avg_purchase_gap_days", "product_tier_score", "num_users",
               "support_tickets"]

CLV_HOLDOUT_SPLIT_SQL = f"""
WITH m AS ({CLV_TRAINING_MATRIX_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(customer_id AS VARCHAR)), customer_id) AS pos,
             count(*) OVER () AS n FROM m),
s AS (SELECT *, CASE WHEN pos <= ceil(n * 2 / 10) THEN 'test' ELSE 'train' END AS split FROM r),
st AS (SELECT {', '.join(f'avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}' for c in _Z_FEATURES)}
       FROM s WHERE split = 'train')
SELECT customer_id, split, {', '.join(f'({c} - m_{c}) / s_{c} AS z_{c}' for c in _Z_FEATURES)}
FROM s, st
"""

TIER_CHANGES_SQL = f"""
WITH c AS (
    SELECT * FROM ({CLEAN_PAYMENTS_SQL}) x
    WHERE customer_id IS NOT NULL AND product_tier IN ('free', 'starter', 'pro', 'enterprise')
), l AS (
    SELECT *, lag(product_tier) OVER (PARTITION BY customer_id ORDER BY transaction_date, payment_id) AS prev
    FROM c
)
SELECT payment_id, customer_id, transaction_date AS changed_at, prev AS from_tier, product_tier AS to_tier,
       CASE WHEN list_position(['free', 'starter', 'pro', 'enterprise'], product_tier)
                 > list_position(['free', 'starter', 'pro', 'enterprise'], prev) THEN 'up' ELSE 'down' END
           AS direction
FROM l WHERE prev IS NOT NULL AND prev <> product_tier
"""

ACTUAL_VALUE_TIERS_SQL = f"""
SELECT {value_tier_case('clv_12m')} AS clv_tier, CAST(count(*) AS BIGINT) AS customers,
       sum(clv_12m) AS revenue, sum(clv_12m) / count(*) AS mean_value
FROM ({CLV_FEATURE_TABLE_SQL}) f GROUP BY 1
"""
