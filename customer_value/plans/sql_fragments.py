"""SQL building blocks shared by the reference statements of the jobs (DuckDB dialect)."""

from __future__ import annotations

import datetime as dt

CRM_SEGMENT_CASE = """CASE
        WHEN r = 5 AND f >= 4 AND m >= 4 THEN 'Champions'
        WHEN r >= 3 AND f >= 4 THEN 'Loyal Customers'
        WHEN r >= 4 AND f IN (2, 3) THEN 'Potential Loyalists'
        WHEN r = 5 AND f <= 2 THEN 'New Customers'
        WHEN r >= 4 AND f = 1 THEN 'Promising'
        WHEN r = 3 AND f >= 3 AND m >= 3 THEN 'Need Attention'
        WHEN r = 3 AND f <= 2 THEN 'About to Sleep'
        WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'At Risk'
        WHEN r = 1 AND f >= 4 THEN 'Cannot Lose Them'
        WHEN r <= 2 AND f <= 2 AND m <= 2 THEN 'Hibernating'
        WHEN r = 1 AND f = 1 AND m = 1 THEN 'Lost'
        ELSE 'Others'
    END"""

COMPACT_SEGMENT_CASE = """CASE
        WHEN r IS NULL THEN NULL
        WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
        WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal'
        WHEN r >= 3 AND f <= 2 THEN 'Promising'
        WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'At Risk'
        WHEN r <= 2 AND f >= 2 THEN 'Hibernating'
        ELSE 'Lost'
    END"""

VALUE_TIER_CASE = """CASE
        WHEN {x} >= 0 AND {x} < 1000 THEN 'Low Value'
        WHEN {x} >= 1000 AND {x} < 5000 THEN 'Bronze'
        WHEN {x} >= 5000 AND {x} < 20000 THEN 'Silver'
        WHEN {x} >= 20000 AND {x} < 50000 THEN 'Gold'
        WHEN {x} >= 50000 AND {x} < 'inf'::DOUBLE THEN 'Platinum'
        ELSE 'Low Value'
    END"""


def value_tier_case(x: str) -> str:
    return VALUE_TIER_CASE.format(x=x)


def half_up(num: str, den: str, digits: int) -> str:
    """Exact round-half-up of num/den for integer (HUGEINT) operands."""
    f = 10 ** digits
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"sign(({num}) * ({den})) * ((2 * abs({num}) * {f} + abs({den})) // (2 * abs({den}))) "
            f"/ {f}.0 END)::DOUBLE")


def two_years_before(as_of: str) -> str:
    d = dt.date.fromisoformat(as_of)
    try:
        return d.replace(year=d.year - 2).isoformat()
    except ValueError:
        return d.replace(year=d.year - 2, day=28).isoformat()


def scored_orders_sql(as_of: str = "2026-03-01", before: bool = False, source: str = "shop_orders") -> str:
    """SELECT of order-scored customers with ``monetary_exact`` kept unrounded.

    ``before`` also drops order dates on or after ``as_of``.
    """
    upper = f" AND order_date < DATE '{as_of}'" if before else ""
    return f"""
    SELECT customer_id, last_order_date, recency_days, CAST(frequency AS BIGINT) AS frequency,
           CAST(round(monetary, 2) AS DOUBLE) AS monetary, monetary AS monetary_exact,
           CAST(r AS INTEGER) AS r_score, CAST(f AS INTEGER) AS f_score, CAST(m AS INTEGER) AS m_score,
           CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_cell,
           CAST(r + f + m AS INTEGER) AS rfm_total_score,
           CAST(round(0.4 * r + 0.3 * f + 0.3 * m, 2) AS DOUBLE) AS rfm_weighted_score,
           {CRM_SEGMENT_CASE} AS rfm_segment
    FROM (
        SELECT *,
               ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id ASC NULLS FIRST) AS r,
               ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS f,
               ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS m
        FROM (
            SELECT customer_id, max(order_date) AS last_order_date,
                   CAST(date_diff('day', max(order_date), DATE '{as_of}') AS INTEGER) AS recency_days,
                   count(DISTINCT order_id) AS frequency,
                   CAST(sum(revenue) AS DECIMAL(28, 2)) AS monetary
            FROM {source}
            WHERE status = 'completed' AND order_date >= DATE '{two_years_before(as_of)}'{upper}
            GROUP BY customer_id
        ) metrics
    ) ranked"""


CURRENT_LINES_SQL = """
    SELECT order_id, line_no, customer_id, order_date, revenue, status, channel, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) AS rn
        FROM shop_orders
    ) WHERE rn = 1"""

PARSED_PAYMENTS_SQL = """
    SELECT payment_id, customer_id,
           CASE
               WHEN regexp_full_match(transaction_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                   THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S')
               WHEN regexp_full_match(transaction_date, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')
                   THEN try_strptime(transaction_date, '%Y-%m-%dT%H:%M:%S')
               WHEN regexp_full_match(transaction_date, '\\d{4}-\\d{2}-\\d{2}')
                   THEN try_strptime(transaction_date, '%Y-%m-%d')
           END AS ts,
           transaction_date, revenue, product_tier, num_users, support_tickets, received_at
    FROM payments"""

CLEAN_PAYMENTS_SQL = f"""
    SELECT DISTINCT payment_id, customer_id, CAST(ts AS TIMESTAMP) AS transaction_date, revenue,
           product_tier, num_users, support_tickets, received_at
    FROM ({PARSED_PAYMENTS_SQL}) parsed
    WHERE ts IS NOT NULL"""
