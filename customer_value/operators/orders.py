"""Order-line loads: current versions and load quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from customer_value.sources.batches import latest_versions

LINE_KEY = ["order_id", "line_no"]
KNOWN_STATUSES = ("completed", "pending", "cancelled", "refunded", "open")


def current_lines(lines: DataFrame, keys=LINE_KEY, version_col: str = "loaded_at") -> DataFrame:
    """Latest version of each order line; exact replays collapse into one row.

    One aggregation keyed by the line keeps the whole row with the greatest
    ``loaded_at``; partial aggregation does most of the work before the shuffle.
    """
    return latest_versions(lines, keys, version_col)


def quality_report(lines: DataFrame) -> DataFrame:
    """Per load date: rows, replays, nulls, unknown statuses, late and future rows.

    Replays are counted by grouping identical rows (all columns) once; each
    group's extra copies count on the group's load date.
    """
    load_date = F.to_date(F.col("loaded_at"))
    flagged = lines.select(
        load_date.alias("load_date"),
        F.col("customer_id").isNull().cast("int").alias("null_customer"),
        F.col("order_date").isNull().cast("int").alias("null_order_date"),
        F.col("revenue").isNull().cast("int").alias("null_revenue"),
        (F.col("status").isNull() | ~F.col("status").isin(*KNOWN_STATUSES)).cast("int")
        .alias("unknown_status"),
        F.coalesce(F.datediff(load_date, F.col("order_date")) > 2, F.lit(False)).cast("int")
        .alias("late_rows"),
        F.coalesce(F.col("order_date") > load_date, F.lit(False)).cast("int").alias("future_rows"),
    )
    daily = flagged.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).alias(c) for c in ("null_customer", "null_order_date", "null_revenue",
                                       "unknown_status", "late_rows", "future_rows")],
    )
    copies = lines.groupBy(*lines.columns).count().where(F.col("count") > 1) \
        .groupBy(F.to_date(F.col("loaded_at")).alias("load_date")) \
        .agg(F.sum(F.col("count") - 1).alias("replayed_rows"))
    out = daily.join(copies, "load_date", "left")
    return out.select(
        F.col("load_date").cast("date"),
        F.col("rows").cast("bigint"),
        F.coalesce(F.col("replayed_rows"), F.lit(0)).cast("bigint").alias("replayed_rows"),
        *[F.col(c).cast("bigint") for c in ("null_customer", "null_order_date", "null_revenue",
                                             "unknown_status", "late_rows", "future_rows")],
    )
