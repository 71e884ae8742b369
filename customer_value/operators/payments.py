"""Billing payments: ingest, quality, per-customer periods, value features and cadence.

A customer has few payments, so its first payment and the gaps between payments come from
plain windows over ``customer_id``. Accepted payments are dealt out by customer already, and
all windows share one order, so features need one shuffle and one sort.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from customer_value.functions.dates import days_between, parse_payment_time, shift_months
from customer_value.operators.ranking import RankSpec, SortKey, exact_row_numbers

PAYMENT_COLUMNS = ["payment_id", "customer_id", "transaction_date", "revenue", "product_tier",
                   "num_users", "support_tickets", "received_at"]

# Product tier ordinals; other spellings (such as 'Pro' or 'trial') are unknown.
TIER_RANKS = (("free", 0), ("starter", 1), ("pro", 2), ("enterprise", 3))

FEATURES = ["recency_days", "frequency", "monetary_6m", "avg_order_value", "std_order_value",
            "revenue_trend_pct", "avg_purchase_gap_days", "product_tier_score", "num_users",
            "support_tickets"]


def _previous(column: str) -> Column:
    """The value on the customer's payment before."""
    return F.lag(column).over(Window.partitionBy("customer_id").orderBy("transaction_date", "payment_id"))


def tier_rank(col: Column) -> Column:
    """Ordinal of an exactly spelled product tier, else null."""
    expr = None
    for name, rank in TIER_RANKS:
        cond = col == F.lit(name)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr


def parse_payments(raw: DataFrame) -> DataFrame:
    """Raw rows with ``_ts``: the parsed payment time, null when unreadable."""
    return raw.withColumn("_ts", parse_payment_time(F.col("transaction_date")))


def split_payments(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, one per distinct row, with a parsed time; rejected rows as received).

    Equal rows have the same customer, so they meet where its other payments are.
    """
    parsed = parse_payments(raw)
    accepted = parsed.where(F.col("_ts").isNotNull()).select(
        "payment_id", "customer_id", F.col("_ts").alias("transaction_date"), "revenue",
        "product_tier", "num_users", "support_tickets", "received_at").repartition("customer_id").distinct()
    rejected = parsed.where(F.col("_ts").isNull()).drop("_ts")
    return accepted, rejected


def clean_payments(raw: DataFrame) -> DataFrame:
    return split_payments(raw)[0]


def quality_report(raw: DataFrame) -> DataFrame:
    """Per receipt date: rows, replays, unreadable times, unknown tiers, amounts, late receipt."""
    parsed = parse_payments(raw)
    receipt = F.to_date("received_at")
    known_tier = F.col("product_tier").isin(*[t for t, _ in TIER_RANKS])
    late = F.col("_ts").isNotNull() & (F.col("received_at") > F.col("_ts") + F.expr("INTERVAL 24 HOURS"))
    daily = parsed.groupBy(receipt.alias("receipt_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_ts").isNull()).alias("bad_date"),
        F.count_if(~F.coalesce(known_tier, F.lit(False))).alias("unknown_tier"),
        F.count_if(F.col("revenue").isNull()).alias("null_revenue"),
        F.count_if(F.col("revenue") < 0).alias("negative_revenue"),
        F.count_if(late).alias("late_rows"),
    )
    copies = (raw.groupBy(*raw.columns).count().where(F.col("count") > 1)
                 .groupBy(F.to_date("received_at").alias("receipt_date"))
                 .agg(F.sum(F.col("count") - 1).alias("replayed_rows")))
    out = daily.join(copies, "receipt_date", "left")
    return out.select(
        F.col("receipt_date").cast("date"), F.col("rows").cast("bigint"),
        F.coalesce("replayed_rows", F.lit(0)).cast("bigint").alias("replayed_rows"),
        *[F.col(c).cast("bigint") for c in ("bad_date", "unknown_tier", "null_revenue",
                                             "negative_revenue", "late_rows")])


def with_periods(payments: DataFrame, obs_months: int = 6, horizon_months: int = 12) -> DataFrame:
    """Add t0, mid, end, label_end and the period of every payment of a customer.

    Periods: first_half ``t <= mid``, second_half ``mid < t <= end``, label
    ``end < t <= label_end``, else beyond. ``label_end`` is ``end`` plus the
    horizon (not t0 plus both). Null ids and null times are left out.
    """
    rows = payments.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    in_order = Window.partitionBy("customer_id").orderBy(*[c for c in ("transaction_date", "payment_id") if c in payments.columns])
    first = F.first("transaction_date").over(in_order)
    half = obs_months // 2
    t = F.col("transaction_date")
    return (rows.withColumn("t0", first)
                .withColumn("mid", shift_months(F.col("t0"), half))
                .withColumn("end", shift_months(F.col("t0"), obs_months))
                .withColumn("label_end", shift_months(F.col("end"), horizon_months))
                .withColumn("period",
                            F.when(t <= F.col("mid"), "first_half")
                             .when(t <= F.col("end"), "second_half")
                             .when(t <= F.col("label_end"), "label")
                             .otherwise("beyond")))


def whole_months(t0: Column, t: Column) -> Column:
    """Largest m with ``t0 + m months <= t`` (calendar shift clamping to month end)."""
    m0 = (F.year(t) - F.year(t0)) * 12 + F.month(t) - F.month(t0)
    shifted = t0 + F.make_ym_interval(F.lit(0), m0)
    return F.when(shifted > t, m0 - 1).otherwise(m0).cast("int")


def period_tags(payments: DataFrame) -> DataFrame:
    tagged = with_periods(payments)
    return tagged.select("payment_id", "customer_id", "transaction_date", "period",
                         whole_months(F.col("t0"), F.col("transaction_date")).alias("months_since_first"))


def value_features(payments: DataFrame, obs_months: int = 6, horizon_months: int = 12,
                   default_gap: float = 180.0) -> DataFrame:
    """One row per customer: ten behaviour features of its first ``obs_months`` and the label.

    The label ``clv_12m`` is the revenue of the ``horizon_months`` after them.
    """
    return _features_of_periods(with_periods(payments, obs_months, horizon_months), default_gap)


def value_features_at(payments: DataFrame, at, obs_months: int = 6, horizon_months: int = 12,
                      default_gap: float = 180.0) -> DataFrame:
    """The same features from the ``obs_months`` before the date ``at``, and the revenue from then on as label.

    One row for each customer with payments in those months. No payment from ``at`` on reaches a
    feature, so a model fitted at an earlier date can predict from today.
    """
    end = F.lit(str(at)).cast("timestamp_ntz")
    t = F.col("transaction_date")
    rows = payments.where(F.col("customer_id").isNotNull() & (t >= shift_months(end, -obs_months)))
    tagged = rows.withColumn("end", end).withColumn(
        "period", F.when(t >= shift_months(end, horizon_months), "beyond").when(t >= end, "label")
        .when(t <= shift_months(end, -(obs_months // 2)), "first_half").otherwise("second_half"))
    return _features_of_periods(tagged, default_gap).where("frequency > 0")


def _features_of_periods(tagged: DataFrame, default_gap: float) -> DataFrame:
    """Features and label from payments with their ``period`` and the ``end`` of observation.

    Everything is one grouped aggregation on customer_id. Optional columns (tier, seats,
    tickets) fall back to their defaults when absent.
    """
    cols = set(tagged.columns)
    if "payment_id" not in cols:
        tagged = tagged.withColumn("payment_id", F.monotonically_increasing_id())
    # The payment before an observed one is observed too, so gaps need no table of their own.
    tagged = tagged.withColumn("_previous", _previous("transaction_date"))
    observed = F.col("period").isin("first_half", "second_half")
    rev = F.col("revenue")

    def in_obs(x: Column) -> Column:
        return F.when(observed, x)

    tier = tier_rank(F.col("product_tier")) if "product_tier" in cols else F.lit(None).cast("int")
    agg = tagged.groupBy("customer_id").agg(
        F.max(in_obs(F.col("transaction_date"))).alias("_last"),
        F.max("end").alias("_end"),
        F.count_if(observed).alias("frequency"),
        F.sum(in_obs(rev)).alias("_m6"),
        F.avg(in_obs(rev)).alias("avg_order_value"),
        F.stddev_samp(in_obs(rev)).alias("_std"),
        F.sum(F.when(F.col("period") == "first_half", rev)).alias("_h1"),
        F.sum(F.when(F.col("period") == "second_half", rev)).alias("_h2"),
        F.max_by(tier, F.when(observed, F.struct("transaction_date", "payment_id"))).alias("_tier"),
        (F.max(in_obs(F.col("num_users"))) if "num_users" in cols else F.lit(1)).alias("num_users"),
        (F.sum(in_obs(F.col("support_tickets"))) if "support_tickets" in cols else F.lit(0))
        .alias("_tickets"),
        F.sum(F.when(F.col("period") == "label", rev)).alias("_label"),
        F.avg(in_obs(days_between(F.col("_previous"), F.col("transaction_date"))).cast("double")).alias("_gap"),
    )
    h1 = F.coalesce(F.col("_h1"), F.lit(0.0))
    h2 = F.coalesce(F.col("_h2"), F.lit(0.0))
    return agg.select(
        F.col("customer_id").cast("bigint"),
        days_between(F.col("_last"), F.col("_end")).alias("recency_days"),
        F.col("frequency").cast("bigint"),
        F.coalesce(F.col("_m6"), F.lit(0.0)).cast("double").alias("monetary_6m"),
        F.col("avg_order_value").cast("double"),
        F.when(F.col("frequency") == 1, F.lit(0.0)).otherwise(F.col("_std")).cast("double")
        .alias("std_order_value"),
        ((h2 - h1) / F.greatest(h1, F.lit(1.0))).cast("double").alias("revenue_trend_pct"),
        F.when(F.col("frequency") == 1, F.lit(default_gap)).otherwise(F.col("_gap")).cast("double")
        .alias("avg_purchase_gap_days"),
        F.coalesce(F.col("_tier"), F.lit(0)).cast("int").alias("product_tier_score"),
        F.col("num_users").cast("int"),
        F.coalesce(F.col("_tickets"), F.lit(0)).cast("bigint").alias("support_tickets"),
        F.coalesce(F.col("_label"), F.lit(0.0)).cast("double").alias("clv_12m"),
    )


def training_matrix(features: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Trainable customers with the ten features as doubles, nulls as 0.

    Those with ``clv_12m > 0``, or with ``keep_zero`` all.
    """
    rows = features if keep_zero else features.where(F.col("clv_12m") > 0)
    return rows.select(
        "customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
        F.col("clv_12m").cast("double"))


def split_key(customer: Column, seed: int) -> Column:
    """Seeded, portable hash of the customer id that orders the holdout draw."""
    return F.md5(F.concat(F.lit(f"{seed}:"), customer.cast("string")))


def holdout_split(matrix: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Mark exactly ``ceil(test_fraction * n)`` customers as test, by a seeded id hash.

    Membership depends only on the ids and the seed, never on partitioning.
    Adds ``z_<feature>`` standardised with the training rows' mean and
    population deviation (a zero deviation counts as 1).
    """
    base = matrix.withColumn("_h", split_key(F.col("customer_id"), seed)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    ranked, n = exact_row_numbers(base, [RankSpec("_pos", (SortKey("_h"), SortKey("customer_id")))])
    n_test = math.ceil(Fraction(str(test_fraction)) * n)
    split = ranked.withColumn("split", F.when(F.col("_pos") <= n_test, "test").otherwise("train")) \
        .drop("_h", "_pos")
    stats = split.where(F.col("split") == "train").agg(
        *[F.avg(c).alias(f"m_{c}") for c in FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).collect()[0]
    zs = []
    for c in FEATURES:
        mean = stats[f"m_{c}"] if stats[f"m_{c}"] is not None else 0.0
        sd = stats[f"s_{c}"]
        sd = 1.0 if sd is None or sd == 0 else sd
        zs.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(f"z_{c}"))
    return split.select("customer_id", "split", *zs, *FEATURES, "clv_12m")


def gap_profile(payments: DataFrame, as_of) -> DataFrame:
    """Per customer over the whole history: count, first, last, mean and longest gap, days since last."""
    rows = payments.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()) \
        .select("customer_id", "transaction_date", "payment_id")
    lagged = rows.withColumn("previous", _previous("transaction_date"))
    gap = days_between(F.col("previous"), F.col("transaction_date"))
    agg = lagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.min("transaction_date").alias("first_payment"),
        F.max("transaction_date").alias("last_payment"),
        F.avg(gap.cast("double")).alias("mean_gap_days"),
        F.max(gap).alias("max_gap_days"),
    )
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    return agg.select(
        F.col("customer_id").cast("bigint"), F.col("payments").cast("bigint"),
        "first_payment", "last_payment", F.col("mean_gap_days").cast("double"),
        F.col("max_gap_days").cast("int"),
        days_between(F.col("last_payment"), as_of_ts).alias("days_since_last"))


def tier_changes(payments: DataFrame) -> DataFrame:
    """Consecutive payments of a customer whose exactly spelled tiers differ."""
    rows = payments.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
                          & tier_rank(F.col("product_tier")).isNotNull()) \
        .select("payment_id", "customer_id", "transaction_date", "product_tier")
    lagged = rows.withColumn("previous_tier", _previous("product_tier"))
    changed = lagged.where(F.col("previous_tier") != F.col("product_tier"))
    return changed.select(
        F.col("payment_id").cast("bigint"), F.col("customer_id").cast("bigint"),
        F.col("transaction_date").alias("changed_at"),
        F.col("previous_tier").alias("from_tier"), F.col("product_tier").alias("to_tier"),
        F.when(tier_rank(F.col("product_tier")) > tier_rank(F.col("previous_tier")), "up")
         .otherwise("down").alias("direction"))
