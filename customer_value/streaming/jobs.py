"""Structured Streaming jobs over arriving order-line and billing files.

Each job reads its files as a stream with the declared schema and keeps its progress in
a checkpoint. Every batch appends its own rows, or sums over them, to a table of batches
(:mod:`customer_value.sources.batches`), so no earlier row is written again, no state is
kept besides the table, and a batch replayed after a restart counts once. Reading the table
combines the batches; late rows take part like any other.

The ``(spark, base_dir)`` functions run the stream to completion over the
table's current files (``availableNow``) in a fresh folder below the
checkpoint root and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.operators.orders import current_lines
from customer_value.operators.payments import PAYMENT_COLUMNS, parse_payments
from customer_value.plans.sql_fragments import CLEAN_PAYMENTS_SQL, CURRENT_LINES_SQL
from customer_value.session import scratch_path
from customer_value.sources.batches import append_batch, latest_versions, read_batches
from customer_value.sources.readers import table_path
from customer_value.sources.schemas import PAYMENTS, SHOP_ORDERS

LINES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SHOP_ORDERS)
CLEAN_PAYMENTS = ("payment_id long, customer_id long, transaction_date timestamp_ntz, revenue double, product_tier string, "
                  "num_users int, support_tickets int, received_at timestamp_ntz")
REJECTED_PAYMENTS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAYMENTS)


def stream_path(path: str) -> str:
    """A glob that names exactly ``path``: the file source needs a directory or a pattern."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _read_stream(spark: SparkSession, source: str, schema, max_files: int | None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(source))


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# --- Order metrics per customer ---------------------------------------------------

ORDER_SUMS = ("customer_id long, order_id long, lines long, completed_lines long, completed_revenue decimal(38,2), "
              "first_order_date date, last_order_date date, last_loaded_at timestamp_ntz")


def order_sums(lines: DataFrame) -> DataFrame:
    """Sums over the lines of each (customer, order), from which the customer metrics are built."""
    completed = F.col("status") == F.lit("completed")
    return lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(completed).alias("completed_lines"),
        F.sum(F.when(completed, F.col("revenue"))).cast("decimal(38,2)").alias("completed_revenue"),
        F.min(F.when(completed, F.col("order_date"))).alias("first_order_date"),
        F.max(F.when(completed, F.col("order_date"))).alias("last_order_date"),
        F.max("loaded_at").alias("last_loaded_at"))


def combine_order_sums(sums: DataFrame) -> DataFrame:
    """One row for each (customer, order) from those of several batches."""
    return sums.groupBy("customer_id", "order_id").agg(
        F.sum("lines").alias("lines"), F.sum("completed_lines").alias("completed_lines"),
        F.sum("completed_revenue").cast("decimal(38,2)").alias("completed_revenue"),
        F.min("first_order_date").alias("first_order_date"), F.max("last_order_date").alias("last_order_date"),
        F.max("last_loaded_at").alias("last_loaded_at"))


def customer_metrics(sums: DataFrame) -> DataFrame:
    """Per-customer metrics from sums over orders; an order may have rows of several batches."""
    agg = sums.groupBy("customer_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count_distinct(F.when(F.col("completed_lines") > 0, F.col("order_id"))).cast("bigint").alias("completed_orders"),
        F.sum("completed_revenue").alias("_rev"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.max("last_loaded_at").alias("last_loaded_at"))
    return agg.select(
        F.col("customer_id").cast("bigint"), "lines", "completed_orders",
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(28,2)").alias("completed_revenue"),
        "first_order_date", "last_order_date", "last_loaded_at")


def run_order_metrics(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True):
    """Keep the order sums at ``target`` current as order files arrive."""
    lines = _read_stream(spark, source, SHOP_ORDERS, max_files)

    def sink(batch: DataFrame, number: int) -> None:
        append_batch(order_sums(batch), target, number)

    return _run(lines.writeStream.foreachBatch(sink), checkpoint, available_now)


def order_metrics_table(spark: SparkSession, target: str) -> DataFrame:
    return customer_metrics(read_batches(spark, target, ORDER_SUMS))


def stream_order_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer order metrics maintained from the order-line stream."""
    work = scratch_path(spark, "stream-order-metrics")
    run_order_metrics(spark, table_path(base_dir, "shop_orders"), f"{work}/table", f"{work}/checkpoint")
    return order_metrics_table(spark, f"{work}/table")


# --- Current order lines -------------------------------------------------------------

def run_current_lines(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True):
    """Append streamed order-line loads to ``target``; reading keeps the latest load of each line."""
    lines = _read_stream(spark, source, SHOP_ORDERS, max_files)

    def sink(batch: DataFrame, number: int) -> None:
        append_batch(batch, target, number)

    return _run(lines.writeStream.foreachBatch(sink), checkpoint, available_now)


def current_lines_table(spark: SparkSession, target: str) -> DataFrame:
    return current_lines(read_batches(spark, target, LINES))


def stream_current_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every order line, maintained from the order-line stream."""
    work = scratch_path(spark, "stream-current-lines")
    run_current_lines(spark, table_path(base_dir, "shop_orders"), f"{work}/table", f"{work}/checkpoint")
    return current_lines_table(spark, f"{work}/table")


# --- Payments ingest -----------------------------------------------------------------

def run_payments_ingest(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True):
    """Parse billing rows as they arrive; quarantine unreadable times, drop replays across batches.

    Accepted rows go to ``target`` and rejected ones, as they came, to ``quarantine``. A payment that
    several batches hold is one row when the table is read (replays are exact copies).
    """
    parsed = parse_payments(_read_stream(spark, source, PAYMENTS, max_files))

    def sink(batch: DataFrame, number: int) -> None:
        accepted = batch.where(F.col("_ts").isNotNull()).withColumn("transaction_date", F.col("_ts"))
        append_batch(accepted.select(*PAYMENT_COLUMNS), target, number)
        append_batch(batch.where(F.col("_ts").isNull()).drop("_ts"), quarantine, number)

    return _run(parsed.writeStream.foreachBatch(sink), checkpoint, available_now)


def clean_payments_table(spark: SparkSession, target: str) -> DataFrame:
    return latest_versions(read_batches(spark, target, CLEAN_PAYMENTS), ["payment_id"], "received_at")


def rejected_payments_table(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_batches(spark, quarantine, REJECTED_PAYMENTS)


def stream_payments_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean payments maintained from the billing stream."""
    work = scratch_path(spark, "stream-payments")
    run_payments_ingest(spark, table_path(base_dir, "payments"), f"{work}/table", f"{work}/quarantine",
                        f"{work}/checkpoint")
    return clean_payments_table(spark, f"{work}/table")


# --- Daily completed revenue ---------------------------------------------------------

DAY_SUMS = "order_date date, channel string, order_id long, lines long, revenue decimal(38,2)"


def day_sums(lines: DataFrame) -> DataFrame:
    """Sums over the completed lines of each (order day, channel, order)."""
    rows = lines.where((F.col("status") == F.lit("completed")) & F.col("order_date").isNotNull())
    return rows.groupBy("order_date", "channel", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def daily_revenue(sums: DataFrame) -> DataFrame:
    """Revenue per (order day, channel) from sums over orders; an order may have rows of several batches."""
    agg = sums.groupBy("order_date", "channel").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("revenue").alias("_rev"))
    return agg.select("order_date", "channel", "lines", "orders",
                      F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))


def run_daily_revenue(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True):
    """Completed revenue per order day and channel; late lines count on their day."""
    lines = _read_stream(spark, source, SHOP_ORDERS, max_files)

    def sink(batch: DataFrame, number: int) -> None:
        append_batch(day_sums(batch), target, number)

    return _run(lines.writeStream.foreachBatch(sink), checkpoint, available_now)


def daily_revenue_table(spark: SparkSession, target: str) -> DataFrame:
    return daily_revenue(read_batches(spark, target, DAY_SUMS))


def stream_daily_order_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue per order day and channel maintained from the order stream."""
    work = scratch_path(spark, "stream-daily-revenue")
    run_daily_revenue(spark, table_path(base_dir, "shop_orders"), f"{work}/table", f"{work}/checkpoint")
    return daily_revenue_table(spark, f"{work}/table")


# Reference statements: the final tables equal these batch computations (DuckDB dialect).

STREAM_ORDER_METRICS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT order_id) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_orders,
       CAST(coalesce(sum(revenue) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(28, 2)) AS completed_revenue,
       min(order_date) FILTER (WHERE status = 'completed') AS first_order_date,
       max(order_date) FILTER (WHERE status = 'completed') AS last_order_date,
       max(loaded_at) AS last_loaded_at
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STREAM_CURRENT_ORDER_LINES_SQL = CURRENT_LINES_SQL

STREAM_PAYMENTS_INGEST_SQL = CLEAN_PAYMENTS_SQL

STREAM_DAILY_ORDER_REVENUE_SQL = """
SELECT order_date, channel, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS revenue
FROM shop_orders WHERE status = 'completed' AND order_date IS NOT NULL GROUP BY 1, 2
"""
