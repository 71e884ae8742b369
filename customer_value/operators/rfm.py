"""Recency, frequency and monetary metrics and their 1-5 scores.

Two scoring schemes are kept apart because their binning and tie handling
differ:

* order scoring: ``NTILE(5)`` of a strict order with ``customer_id`` as the
  tie-breaker (recency descending, frequency and monetary ascending);
* snapshot scoring: quantile bins of ranks, where equal recencies share the
  lowest rank and frequency and monetary ties are broken by ``customer_id``.

Both count the borders of the scores with :mod:`customer_value.operators.scoring`, so
customers are neither sorted nor gathered into one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from customer_value.operators.scoring import Scale, ScoreKey, apply_scale, find_scale, quantile_starts, tile_starts
from customer_value.operators.segments import (
    COMPACT_DEFAULT,
    COMPACT_RULES,
    CRM_DEFAULT,
    CRM_RULES,
    rfm_cell,
    rfm_total,
    rfm_weighted,
    segment_expr,
)
from customer_value.session import spread_by_rows

# Order lines per partition where each is copied for up to a dozen report dates.
LINES_PER_PARTITION = 100_000

ORDER_SCORE_COLUMNS = [
    "customer_id", "last_order_date", "recency_days", "frequency", "monetary",
    "r_score", "f_score", "m_score", "rfm_cell", "rfm_total_score",
    "rfm_weighted_score", "rfm_segment",
]


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def lookback_start(as_of, years: int = 2) -> dt.date:
    """``as_of`` minus whole calendar years (29 February clamps to the 28th)."""
    d = as_date(as_of)
    try:
        return d.replace(year=d.year - years)
    except ValueError:
        return d.replace(year=d.year - years, day=28)


def filter_lookback(orders: DataFrame, as_of, years: int = 2, date_col: str = "order_date") -> DataFrame:
    """Keep rows on or after ``as_of`` minus ``years``; no upper bound."""
    return orders.where(F.col(date_col) >= F.lit(lookback_start(as_of, years)))


def filter_status(orders: DataFrame, status: str = "completed") -> DataFrame:
    """Keep rows whose status is exactly ``status`` (case and spaces count)."""
    return orders.where(F.col("status") == F.lit(status))


def rfm_metrics(orders: DataFrame, as_of, years: int = 2, status: str = "completed") -> DataFrame:
    """Per customer: last order date, recency in days, distinct orders and exact revenue.

    Null customer ids form one customer. Revenue stays decimal, so the sum is
    exact and independent of row order.
    """
    as_of_d = as_date(as_of)
    rows = filter_lookback(filter_status(orders, status), as_of_d, years)
    agg = rows.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("revenue").alias("monetary"),
    )
    return agg.select(
        F.col("customer_id").cast("bigint"),
        F.col("last_order_date").cast("date"),
        F.datediff(F.lit(as_of_d), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("decimal(28,2)"),
    )


ORDER_KEYS = [
    ScoreKey("r_score", "recency_days", descending=True, tie_break="customer_id"),
    ScoreKey("f_score", "frequency", tie_break="customer_id"),
    ScoreKey("m_score", "monetary", tie_break="customer_id"),
]


def score_orders(metrics: DataFrame, k: int = 5, rules=CRM_RULES, default=CRM_DEFAULT,
                 weights=(0.4, 0.3, 0.3)) -> DataFrame:
    """NTILE(k) scores, cell, totals and CRM segment for every customer of ``metrics``.

    The metric table is persisted for the rounds of counting (it is deterministic,
    so a lost block is recomputed to the same values).
    """
    base = metrics.persist(StorageLevel.MEMORY_AND_DISK)
    scored = apply_scale(base, find_scale(base, ORDER_KEYS, tile_starts, k))
    rs, fs, ms = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        "customer_id", "last_order_date", "recency_days", "frequency",
        F.round(F.col("monetary"), 2).cast("double").alias("monetary"),
        F.col("monetary").alias("monetary_exact"),
        rs, fs, ms,
        rfm_cell(rs, fs, ms).alias("rfm_cell"),
        rfm_total(rs, fs, ms).alias("rfm_total_score"),
        rfm_weighted(rs, fs, ms, weights).alias("rfm_weighted_score"),
        segment_expr(rs, fs, ms, rules, default).alias("rfm_segment"),
    )


def rfm_from_orders(orders: DataFrame, as_of, years: int = 2, status: str = "completed",
                    keep_exact: bool = False) -> DataFrame:
    """Order RFM pipeline: lookback, status filter, metrics, NTILE scores, CRM segment.

    With ``keep_exact`` the unrounded decimal monetary stays as
    ``monetary_exact`` for summaries that must read it.
    """
    scored = score_orders(rfm_metrics(orders, as_of, years, status))
    cols = ORDER_SCORE_COLUMNS + (["monetary_exact"] if keep_exact else [])
    return scored.select(*cols)


SNAPSHOT_COLUMNS = ["customer_id", "plan_type", "recency_days", "frequency", "monetary_value",
                    "churned", "last_purchase_date"]


def _scorable(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(F.col("recency_days").isNotNull() & F.col("monetary_value").isNotNull())


def rfm_from_snapshot(snapshot: DataFrame, k: int = 5, tie_break: str = "customer_id",
                      rules=COMPACT_RULES, default=COMPACT_DEFAULT) -> DataFrame:
    """Snapshot RFM: quantile bins of ranks and the compact six-label segment.

    Rows with null recency or monetary value are left out of the ranks and get null
    scores and segment; all rows are returned.
    """
    base = snapshot.select(*SNAPSHOT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    scale = find_scale(_scorable(base), [
        ScoreKey("r_score", "recency_days"),
        ScoreKey("f_score", "frequency", tie_break=tie_break),
        ScoreKey("m_score", "monetary_value", tie_break=tie_break),
    ], quantile_starts, k)
    return _snapshot_segments(base, scale, k, rules, default)


def _snapshot_segments(snapshot: DataFrame, scale: Scale, k: int = 5, rules=COMPACT_RULES,
                       default=COMPACT_DEFAULT) -> DataFrame:
    """Scores and segments by the borders of ``scale``; null where recency or monetary value is."""
    complete = F.col("recency_days").isNotNull() & F.col("monetary_value").isNotNull()
    scored = apply_scale(snapshot, scale)
    out = scored.withColumns({
        "r_score": F.when(complete, F.lit(k + 1) - F.col("r_score")),
        "f_score": F.when(complete, F.col("f_score")),
        "m_score": F.when(complete, F.col("m_score")),
    })
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return out.select(
        *SNAPSHOT_COLUMNS, r, f, m,
        F.when(r.isNull(), F.lit(None).cast("string")).otherwise(rfm_cell(r, f, m)).alias("rfm_score"),
        rfm_total(r, f, m).alias("rfm_total"),
        segment_expr(r, f, m, rules, default).alias("segment"),
    )


def segments_on_one_scale(before: DataFrame, after: DataFrame, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Score two snapshots by the quantiles of ``before``, so that a shift of the whole base shows.

    Equal values share a score. Rows with null recency or monetary value get null scores.
    """
    before = before.select(*SNAPSHOT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    scale = find_scale(_scorable(before), [
        ScoreKey("r_score", "recency_days"), ScoreKey("f_score", "frequency"), ScoreKey("m_score", "monetary_value"),
    ], quantile_starts, k)
    return _snapshot_segments(before, scale, k), _snapshot_segments(after.select(*SNAPSHOT_COLUMNS), scale, k)


def rfm_metrics_by_date(orders: DataFrame, as_ofs: list, years: int = 2,
                        status: str = "completed") -> DataFrame:
    """Order RFM metrics for several as-of dates in one aggregation.

    Each completed row is tagged with every as-of date whose window
    ``[as_of - years, as_of)`` holds its order date, then one grouped
    aggregation on (as_of, customer_id) produces all dates' metrics.

    Rows are dealt out by customer before they are copied for the dates, so that the copies
    never leave their task. Those without a customer would all meet in one task and are counted apart.
    """
    dates = sorted(as_date(a) for a in as_ofs)
    d = F.col("order_date")
    tags = F.array(*[F.when((d >= F.lit(lookback_start(a, years))) & (d < F.lit(a)), F.lit(a))
                     for a in dates])
    rows = (filter_status(orders, status)
            .where(d.isNotNull() & (d >= F.lit(lookback_start(dates[0], years))) & (d < F.lit(dates[-1])))
            .select("customer_id", "order_id", "order_date", "revenue"))

    def by_date(part: DataFrame) -> DataFrame:
        tagged = part.withColumn("as_of", F.explode(tags)).where(F.col("as_of").isNotNull())
        return tagged.groupBy("as_of", "customer_id").agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("frequency"),
            F.sum("revenue").alias("monetary"))

    known = spread_by_rows(rows.where(F.col("customer_id").isNotNull()), LINES_PER_PARTITION, "customer_id", rows=orders.count())
    agg = by_date(known).union(by_date(rows.where(F.col("customer_id").isNull())))
    return agg.select(
        F.col("as_of").cast("date"), F.col("customer_id").cast("bigint"),
        F.col("last_order_date"),
        F.datediff(F.col("as_of"), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint"), F.col("monetary").cast("decimal(28,2)"))


def score_orders_by_group(metrics: DataFrame, group: str = "as_of", k: int = 5,
                          rules=CRM_RULES, default=CRM_DEFAULT) -> DataFrame:
    """NTILE scores and CRM segment ranked independently within each ``group`` value (there must be few)."""
    base = metrics.persist(StorageLevel.MEMORY_AND_DISK)
    scored = apply_scale(base, find_scale(base, ORDER_KEYS, tile_starts, k, group))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        group, "customer_id", "last_order_date", "recency_days", "frequency",
        F.col("monetary").alias("monetary_exact"), r, f, m,
        segment_expr(r, f, m, rules, default).alias("rfm_segment"))
