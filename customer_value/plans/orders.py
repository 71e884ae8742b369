"""Jobs over the shop's order lines: RFM metrics, scores, segments and reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.operators import orders as order_ops
from customer_value.operators import reports
from customer_value.operators.rfm import ORDER_SCORE_COLUMNS, rfm_from_orders, rfm_metrics
from customer_value.plans.sql_fragments import CURRENT_LINES_SQL, half_up, scored_orders_sql
from customer_value.session import SharedResults
from customer_value.sources import read_table, table_path

AS_OF = "2026-03-01"
ORDER_COLUMNS = ["customer_id", "order_id", "order_date", "revenue", "status"]


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_orders", ORDER_COLUMNS)


def order_rfm_metrics(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per customer recency, frequency and exact monetary value of recent completed orders."""
    return rfm_metrics(_orders(spark, base_dir), as_of)


_SCORED = SharedResults()
#: The nightly run puts the table here that it has written, so that its reports don't merge all loads again.
CURRENT_LINES = SharedResults()


def scored_orders(spark: SparkSession, base_dir: str, as_of: str = AS_OF,
                  keep_exact: bool = True) -> DataFrame:
    """Scored customers of ``base_dir``, ranked once for each state of the input and persisted.

    The summaries, targeting lists and cluster checks of one run all start from
    this table, so its ranking passes run once rather than once per report.
    """
    scored = _SCORED.get(spark, table_path(base_dir, "shop_orders"), (str(as_of),), lambda: rfm_from_orders(
        _orders(spark, base_dir), as_of, keep_exact=True).persist(StorageLevel.MEMORY_AND_DISK))
    return scored if keep_exact else scored.select(*ORDER_SCORE_COLUMNS)


def rfm_order_scoring(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Flagship: 1-5 RFM scores and CRM segment of every recent completed-order customer."""
    return scored_orders(spark, base_dir, as_of, keep_exact=False)


def rfm_order_segment_summary(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per CRM segment: size, spend, recency, frequency and shares."""
    return reports.crm_summary(scored_orders(spark, base_dir, as_of))


def top_rfm_customers(spark: SparkSession, base_dir: str, as_of: str = AS_OF, n: int = 100) -> DataFrame:
    """The best customers by weighted RFM score, for account review."""
    return reports.top_by_weighted_score(scored_orders(spark, base_dir, as_of), n)


def current_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current version per order line: the latest load, replays collapsed."""
    return CURRENT_LINES.get(spark, table_path(base_dir, "shop_orders"), (), lambda: order_ops.current_lines(
        read_table(spark, base_dir, "shop_orders")))


def order_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily data-quality counts of loaded order lines."""
    return order_ops.quality_report(read_table(spark, base_dir, "shop_orders"))


# Reference statements of the jobs above (DuckDB dialect).

ORDER_RFM_METRICS_SQL = """
SELECT customer_id,
       max(order_date) AS last_order_date,
       CAST(date_diff('day', max(order_date), DATE '2026-03-01') AS INTEGER) AS recency_days,
       CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS monetary
FROM shop_orders
WHERE status = 'completed' AND order_date >= DATE '2024-03-01'
GROUP BY customer_id
"""

RFM_ORDER_SCORING_SQL = f"""
SELECT customer_id, last_order_date, recency_days, frequency, monetary, r_score, f_score, m_score,
       rfm_cell, rfm_total_score, rfm_weighted_score, rfm_segment
FROM ({scored_orders_sql()}) scored
"""

RFM_ORDER_SEGMENT_SUMMARY_SQL = f"""
WITH seg AS (
    SELECT rfm_segment, count(*) AS n,
           CAST(sum(monetary_exact) * 100 AS HUGEINT) AS cents,
           count(monetary_exact) AS n_m,
           sum(recency_days)::HUGEINT AS r_sum, count(recency_days) AS r_n,
           sum(frequency)::HUGEINT AS f_sum, count(frequency) AS f_n
    FROM ({scored_orders_sql()}) scored
    GROUP BY rfm_segment
), tot AS (SELECT sum(n)::HUGEINT AS all_n, sum(cents)::HUGEINT AS all_cents FROM seg)
SELECT rfm_segment, CAST(n AS BIGINT) AS customer_count,
       {half_up('cents', 'n_m * 100', 0)} AS avg_ltv,
       {half_up('cents', '100', 0)} AS total_revenue,
       {half_up('r_sum', 'r_n', 0)} AS avg_recency_days,
       {half_up('f_sum', 'f_n', 1)} AS avg_frequency,
       {half_up('n * 100', 'all_n', 1)} AS pct_of_customers,
       {half_up('cents * 100', 'all_cents', 1)} AS pct_of_revenue
FROM seg, tot
"""

TOP_RFM_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rfm_weighted_score DESC, monetary_exact DESC NULLS LAST,
                               customer_id ASC NULLS LAST) AS INTEGER) AS position,
       customer_id, rfm_weighted_score, monetary, rfm_cell, rfm_segment
FROM ({scored_orders_sql()}) scored
ORDER BY position
LIMIT 100
"""

CURRENT_ORDER_LINES_SQL = CURRENT_LINES_SQL

ORDER_QUALITY_REPORT_SQL = """
WITH base AS (
    SELECT *, CAST(loaded_at AS DATE) AS load_date FROM shop_orders
), daily AS (
    SELECT load_date, count(*) AS rows,
           count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
           count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
           count(*) FILTER (WHERE revenue IS NULL) AS null_revenue,
           count(*) FILTER (WHERE status IS NULL OR status NOT IN
                            ('completed', 'pending', 'cancelled', 'refunded', 'open')) AS unknown_status,
           count(*) FILTER (WHERE date_diff('day', order_date, load_date) > 2) AS late_rows,
           count(*) FILTER (WHERE order_date > load_date) AS future_rows
    FROM base GROUP BY load_date
), copies AS (
    SELECT CAST(loaded_at AS DATE) AS load_date, sum(c - 1) AS replayed_rows FROM (
        SELECT order_id, line_no, customer_id, order_date, revenue, status, channel, loaded_at,
               count(*) AS c
        FROM shop_orders GROUP BY ALL HAVING count(*) > 1
    ) GROUP BY 1
)
SELECT d.load_date, CAST(rows AS BIGINT) AS rows, CAST(coalesce(replayed_rows, 0) AS BIGINT) AS replayed_rows,
       CAST(null_customer AS BIGINT) AS null_customer, CAST(null_order_date AS BIGINT) AS null_order_date,
       CAST(null_revenue AS BIGINT) AS null_revenue, CAST(unknown_status AS BIGINT) AS unknown_status,
       CAST(late_rows AS BIGINT) AS late_rows, CAST(future_rows AS BIGINT) AS future_rows
FROM daily d LEFT JOIN copies c ON d.load_date = c.load_date
"""
