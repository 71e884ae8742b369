"""Reports and targeting lists that combine segments, values, accounts and campaigns.

Joins are on ``customer_id`` between per-customer tables; aggregated report
rows (a few per segment, plan or decile) take their totals from windows over
those few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from customer_value.functions.tiers import value_tier
from customer_value.operators.ranking import (
    RankSpec,
    SortKey,
    exact_group_row_numbers,
    exact_row_numbers,
    group_size,
    ntile_of,
)
from customer_value.operators.reports import share
from customer_value.operators.rfm import as_date


def _ratio(part, whole):
    return F.try_divide(part.cast("double"), whole.cast("double"))


# --- Segment reports ---------------------------------------------------------------

def monthly_segment_revenue(orders: DataFrame, scored: DataFrame, before, status: str = "completed",
                            unscored: str = "Unscored") -> DataFrame:
    """Completed revenue, orders and customers per (month, current segment).

    Lines are first reduced to one row per (customer, month, order) so the
    join with the segments moves orders, not lines; null ids join the null-id
    customer.
    """
    rows = orders.where((F.col("status") == status) & F.col("order_date").isNotNull()
                        & (F.col("order_date") < F.lit(as_date(before))))
    per_order = rows.groupBy("customer_id", F.trunc("order_date", "month").alias("month"), "order_id") \
        .agg(F.sum("revenue").alias("revenue"))
    seg = scored.select(F.col("customer_id").alias("_cid"), "rfm_segment")
    joined = per_order.join(seg, per_order["customer_id"].eqNullSafe(seg["_cid"]), "left")
    labelled = joined.withColumn("rfm_segment", F.coalesce("rfm_segment", F.lit(unscored)))
    return labelled.groupBy("month", "rfm_segment").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        (F.count_distinct("customer_id") + F.max(F.col("customer_id").isNull().cast("int")))
        .cast("bigint").alias("customers"),
    ).select(F.col("month").cast("date"), "rfm_segment", "revenue", "orders", "customers")


def value_tiers_by_segment(scored: DataFrame, values: DataFrame) -> DataFrame:
    """Distribution of value tiers within each segment (inner join on customer)."""
    joined = scored.select("customer_id", "rfm_segment").join(
        values.select("customer_id", "expected_value_12m"), "customer_id")
    cells = joined.groupBy("rfm_segment", value_tier(F.col("expected_value_12m")).alias("value_tier")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
             F.sum("expected_value_12m").alias("value_total"))
    per_seg = F.sum("customers").over(Window.partitionBy("rfm_segment"))
    return cells.withColumn("share_of_segment", F.col("customers") / per_seg)


def segment_migration(first: DataFrame, second: DataFrame, missing: str = "None") -> DataFrame:
    """Customers per (segment in first scoring, segment in second); unscored is ``missing``."""
    a = first.select(F.col("customer_id").alias("a_id"), F.col("rfm_segment").alias("from_segment"))
    b = second.select(F.col("customer_id").alias("b_id"), F.col("rfm_segment").alias("to_segment"))
    both = a.join(b, a["a_id"].eqNullSafe(b["b_id"]), "full_outer")
    return both.groupBy(F.coalesce("from_segment", F.lit(missing)).alias("from_segment"),
                        F.coalesce("to_segment", F.lit(missing)).alias("to_segment")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))


def segment_history(scored_by_date: DataFrame) -> DataFrame:
    """Per (as_of, segment): customers, unrounded revenue and share of that date's customers."""
    cells = scored_by_date.groupBy("as_of", "rfm_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("monetary_exact").cast("decimal(28,2)").alias("revenue"))
    total = F.sum("customers").over(Window.partitionBy("as_of"))
    return cells.withColumn("share_of_customers", F.col("customers") / total)


def revenue_deciles(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Share of revenue held by each tenth of customers, best first, with cumulative shares."""
    base = metrics.where(F.col("monetary").isNotNull()).select("customer_id", "monetary") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    ranked, n = exact_row_numbers(base, [RankSpec("_pos", (
        SortKey("monetary", descending=True), SortKey("customer_id", nulls_first=True)))])
    deciles = ranked.withColumn("decile", ntile_of(F.col("_pos"), n, k)).groupBy("decile").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("monetary").cast("decimal(28,2)").alias("revenue"))
    allw = Window.partitionBy()
    cum = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    return deciles.select(
        F.col("decile").cast("int"), "customers", "revenue",
        _ratio(F.col("revenue"), F.sum("revenue").over(allw)).alias("revenue_share"),
        _ratio(F.sum("customers").over(cum), F.sum("customers").over(allw)).alias("cum_customer_share"),
        _ratio(F.sum("revenue").over(cum), F.sum("revenue").over(allw)).alias("cum_revenue_share"))


def revenue_concentration(scored: DataFrame) -> DataFrame:
    """Segments by revenue, best first, with their and cumulative percentages."""
    cells = scored.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("monetary_exact").cast("decimal(28,2)").alias("revenue"))
    order = [F.col("revenue").desc_nulls_last(), F.col("rfm_segment").asc()]
    allw = Window.partitionBy()
    pct_c = F.try_divide(F.col("customers").cast("double") * 100,
                         F.sum("customers").over(allw).cast("double"))
    pct_r = F.try_divide(F.col("revenue").cast("double") * 100, F.sum("revenue").over(allw).cast("double"))
    with_pct = cells.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .withColumn("customer_pct", pct_c).withColumn("revenue_pct", pct_r)
    cum = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return with_pct.select(
        "position", "rfm_segment", "customers", "revenue", "customer_pct", "revenue_pct",
        F.sum("customer_pct").over(cum).alias("cum_customer_pct"),
        F.sum("revenue_pct").over(cum).alias("cum_revenue_pct"))


def segment_by_account_plan(scored: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cross table of CRM segment against the account's plan (null without an account)."""
    plans = accounts.select(F.col("customer_id").alias("_cid"), "plan_type")
    joined = scored.join(plans, scored["customer_id"] == plans["_cid"], "left")
    cells = joined.groupBy("plan_type", "rfm_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("monetary_exact").cast("decimal(28,2)").alias("revenue"))
    return cells.withColumn("share_in_plan",
                            F.col("customers") / F.sum("customers").over(Window.partitionBy("plan_type")))


def exact_group_median(df: DataFrame, group: str, value: str, output: str,
                       tie: str = "customer_id") -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values).

    Values are numbered within their group by the distributed ranking, and only
    the one or two middle rows of each group are kept, so no group is ever held
    in one task.
    """
    rows = df.where(F.col(value).isNotNull()).select(group, value, tie) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    ranked, counts = exact_group_row_numbers(rows, group, [RankSpec("_pos", (SortKey(value), SortKey(tie)))])
    if not counts:
        return df.sparkSession.createDataFrame([], f"{group} {df.schema[group].dataType.simpleString()}, "
                                                   f"{output} double")
    n = group_size(F.col(group), counts, df.schema[group].dataType)
    lo = F.floor((n + 1) / 2)
    hi = F.ceil((n + 1) / 2)
    middle = ranked.where((F.col("_pos") == lo) | (F.col("_pos") == hi))
    return middle.groupBy(group).agg(F.avg(value).alias(output))


def segment_value_profile(scored: DataFrame, values: DataFrame) -> DataFrame:
    """Per segment: shares of customers and revenue, and mean and median expected value."""
    joined = scored.select("customer_id", "rfm_segment", "monetary_exact").join(
        values.select("customer_id", "expected_value_12m"), "customer_id", "left").persist()
    cells = joined.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("monetary_exact").alias("_rev"),
        F.count("expected_value_12m").cast("bigint").alias("valued_customers"),
        F.avg("expected_value_12m").alias("mean_value_12m"))
    medians = exact_group_median(joined, "rfm_segment", "expected_value_12m", "median_value_12m")
    allw = Window.partitionBy()
    out = cells.join(medians, "rfm_segment", "left")
    return out.select(
        "rfm_segment", "customers",
        F.try_divide(F.col("customers").cast("double") * 100,
                     F.sum("customers").over(allw).cast("double")).alias("customer_pct"),
        F.try_divide(F.col("_rev").cast("double") * 100, F.sum("_rev").over(allw).cast("double"))
        .alias("revenue_pct"),
        "valued_customers", "mean_value_12m", "median_value_12m")


# --- Targeting lists -----------------------------------------------------------------

PRIORITY_SEGMENTS = (("Champions", "dedicated_manager"), ("Loyal", "dedicated_manager"),
                     ("At Risk", "outreach"))


def account_priorities(scored_snapshot: DataFrame, accounts: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Champions and Loyal get a dedicated manager; At Risk gets outreach by a due date."""
    due = as_date(as_of) + dt.timedelta(days=days)
    priority = None
    for seg, label in PRIORITY_SEGMENTS:
        cond = F.col("segment") == F.lit(seg)
        priority = F.when(cond, F.lit(label)) if priority is None else priority.when(cond, F.lit(label))
    rows = scored_snapshot.where(F.col("segment").isin(*[s for s, _ in PRIORITY_SEGMENTS])) \
        .select("customer_id", "segment")
    managers = accounts.select("customer_id", "account_manager")
    joined = rows.join(managers, "customer_id", "left")
    return joined.select(
        F.col("customer_id").cast("bigint"), "segment", priority.alias("priority"),
        F.when(priority == "outreach", F.lit(due)).cast("date").alias("due_date"),
        "account_manager", F.col("account_manager").isNull().alias("unassigned"))


def reallocate_budget(summary: DataFrame, budget: float = 1_000_000.0, share_moved: float = 0.6,
                      source: str = "Lost", target: str = "At Risk") -> DataFrame:
    """Even spend per scored customer, then ``share_moved`` of the source's part goes to the target."""
    allw = Window.partitionBy()
    counts = summary.select("segment", F.col("customer_count").cast("bigint"))
    base = F.lit(budget) * F.col("customer_count") / F.sum("customer_count").over(allw)
    with_base = counts.withColumn("base_budget", base)
    src_base = F.max(F.when(F.col("segment") == source, F.col("base_budget"))).over(allw)
    both = (F.max((F.col("segment") == source).cast("int")).over(allw)
            + F.max((F.col("segment") == target).cast("int")).over(allw)) == 2
    moved = F.when(both, src_base * F.lit(share_moved)).otherwise(F.lit(0.0))
    new = (F.when(F.col("segment") == source, F.col("base_budget") - moved)
            .when(F.col("segment") == target, F.col("base_budget") + moved)
            .otherwise(F.col("base_budget")))
    return with_base.withColumn("new_budget", new).withColumn(
        "per_account", F.col("new_budget") / F.col("customer_count")).select(
        "segment", "customer_count", "base_budget", "new_budget", "per_account")


def upsell_candidates(values: DataFrame, accounts: DataFrame, plans=("Starter", "Growth"),
                      k: int = 10) -> DataFrame:
    """Top tenth of all valued customers by expected value that are on the given plans."""
    valued = values.where(F.col("expected_value_12m").isNotNull()) \
        .select("customer_id", "expected_value_12m", "value_rank").persist(StorageLevel.MEMORY_AND_DISK)
    ranked, n = exact_row_numbers(valued, [RankSpec("_pos", (
        SortKey("expected_value_12m", descending=True), SortKey("customer_id")))])
    top = ranked.where(ntile_of(F.col("_pos"), n, k) == 1)
    acc = accounts.select("customer_id", "plan_type").where(F.col("plan_type").isin(*plans))
    return top.join(acc, "customer_id").select(
        F.col("customer_id").cast("bigint"), "plan_type", "expected_value_12m",
        F.col("value_rank").cast("bigint"))


def winback_audience(snapshot: DataFrame, values: DataFrame, minimum: float = 5000.0) -> DataFrame:
    """Churned accounts whose expected value is strictly above ``minimum``."""
    churned = snapshot.where(F.col("churned") == F.lit(True)).select("customer_id", "plan_type")
    worth = values.where(F.col("expected_value_12m") > F.lit(minimum)) \
        .select("customer_id", "expected_value_12m")
    return churned.join(worth, "customer_id").select(
        F.col("customer_id").cast("bigint"), "plan_type", "expected_value_12m")


def winback_rates(contacts: DataFrame, lines: DataFrame, scored_snapshot: DataFrame,
                  prefix: str = "WB-", days: int = 90, status: str = "completed") -> DataFrame:
    """Share of contacted customers with a completed order within ``days`` after a contact.

    For each contact the next order day after the contact's date comes from one window
    over the customer's contacts and order days together, so contacts are never paired
    with all orders. Lines are first reduced to one row a customer and day.
    """
    sends = contacts.where(F.col("campaign_code").startswith(prefix)).select(
        "customer_id", "campaign_code", "contact_id", F.to_date("sent_at").alias("day"))
    order_days = lines.where((F.col("status") == status) & F.col("customer_id").isNotNull()
                             & F.col("order_date").isNotNull()) \
        .select("customer_id", F.col("order_date").alias("day")).distinct()
    events = (sends.select("customer_id", "day", F.lit(0).alias("kind"), "contact_id", "campaign_code",
                           F.lit(None).cast("date").alias("order_day"))
              .unionByName(order_days.select("customer_id", "day", F.lit(1).alias("kind"),
                                             F.lit(None).cast("bigint").alias("contact_id"),
                                             F.lit(None).cast("string").alias("campaign_code"),
                                             F.col("day").alias("order_day"))))
    # At equal days the order comes first, so a contact only sees strictly later ones.
    later = Window.partitionBy("customer_id").orderBy("day", F.desc("kind")).rowsBetween(1, Window.unboundedFollowing)
    filled = events.withColumn("next_order_day", F.min("order_day").over(later))
    hits = filled.where(F.col("kind") == 0).withColumn(
        "success", F.coalesce(F.col("next_order_day") <= F.date_add("day", days), F.lit(False)))
    per_customer = hits.groupBy("campaign_code", "customer_id").agg(F.max(F.col("success").cast("int")).alias("ok"))
    segs = scored_snapshot.select("customer_id", "segment")
    joined = per_customer.join(segs, "customer_id", "left")
    return joined.groupBy("campaign_code", "segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("contacted"),
        F.sum("ok").cast("bigint").alias("reactivated")).withColumn(
        "winback_rate", F.col("reactivated") / F.col("contacted"))


def campaign_response(contacts: DataFrame, scored_snapshot: DataFrame) -> DataFrame:
    """Contacts, customers, opens and open rate per (channel, snapshot segment)."""
    segs = scored_snapshot.select("customer_id", "segment")
    joined = contacts.join(segs, "customer_id", "left")
    return joined.groupBy("channel", "segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("contacts"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count_if(F.col("opened") == F.lit(True)).cast("bigint").alias("opened"),
        F.count("opened").alias("_known")).select(
        "channel", "segment", "contacts", "customers", "opened",
        share(F.col("opened"), F.col("_known")).alias("open_rate"))


def customer_profile(accounts: DataFrame, scored_snapshot: DataFrame, scored_orders: DataFrame,
                     values: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per account: register data, both segments, expected value and latest contact."""
    snap = scored_snapshot.select("customer_id", F.col("segment").alias("snapshot_segment"))
    orders = scored_orders.where(F.col("customer_id").isNotNull()) \
        .select("customer_id", "rfm_segment", "rfm_weighted_score")
    vals = values.select("customer_id", "expected_value_12m")
    touch = contacts.groupBy("customer_id").agg(F.max("sent_at").alias("last_contact_at"),
                                                F.count(F.lit(1)).alias("contacts"))
    out = (accounts.select("customer_id", "account_name", "plan_type", "account_manager")
           .join(snap, "customer_id", "left").join(orders, "customer_id", "left")
           .join(vals, "customer_id", "left").join(touch, "customer_id", "left"))
    return out.select(
        F.col("customer_id").cast("bigint"), "account_name", "plan_type", "account_manager",
        "snapshot_segment", "rfm_segment", "rfm_weighted_score", "expected_value_12m",
        "last_contact_at", F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts"))
