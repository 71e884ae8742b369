"""Mix the sources of a corpus to target weights, document by document.

Each source has a number of words to reach. Whole rounds take all of its documents; the
rest is a subset-sum problem. Documents of equal length are interchangeable, so it is solved
over the counts of lengths: first every length gives its share, then a bounded-knapsack
table finds lengths for what is left. A seeded order picks the documents of each length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from customer_value.llm.words import SPACED_WORD
from customer_value.session import reliable_checkpoint
from customer_value.sources.readers import table_path

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
#: Documents of one source and length that one task puts in order.
CELL_ROWS = 100_000


def share_budget(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float = MOST) -> list[float]:
    """Divide ``budget`` by weight, where nobody gets more than ``most`` times its size.

    What the full ones leave is shared again by weight among the others.
    """
    targets, open_ones = [most * size for size in sizes], list(range(len(sizes)))
    while open_ones:
        total = sum(weights[i] for i in open_ones)
        full = {i for i in open_ones if budget * weights[i] / total > targets[i]}
        if not full:
            for i in open_ones:
                targets[i] = budget * weights[i] / total
            break
        budget -= sum(targets[i] for i in full)
        open_ones = [i for i in open_ones if i not in full]
    return [float(t) for t in targets]


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget``.

    Every length first gives the same share, rounded down, and the longest ones fill up
    until less than twice the longest length is missing. A table of reachable sums, built
    from the documents left over, closes the gap. It ends early at an exact fit.
    """
    total = int((lengths * counts).sum())
    if budget >= total or not total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts], dtype=np.int64)
    gap = budget - int((taken * lengths).sum())
    window = 2 * int(lengths.max())
    for i in np.argsort(-lengths):
        if gap <= window:
            break
        more = min(int(counts[i] - taken[i]), (gap - window) // int(lengths[i]) + 1)
        taken[i] += more
        gap -= more * int(lengths[i])
    # via[s]: the item by which the sum s was first reached; each item can be used once.
    reach = 2 * gap + 1
    via, items = np.full(reach, -1, dtype=np.int64), []
    reached = np.zeros(reach, dtype=bool)
    reached[0] = True
    for i in np.argsort(-lengths):
        left, times = int(counts[i] - taken[i]), 1
        while left and not reached[gap] and 0 < lengths[i] * min(times, left) < reach:
            times = min(times, left)
            step = int(lengths[i]) * times
            new = np.flatnonzero(reached[:-step] & ~reached[step:]) + step
            via[new] = len(items)
            reached[new] = True
            items.append((i, times, step))
            left, times = left - times, 2 * times
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - gap))])
    while at:
        i, times, step = items[via[at]]
        taken[i] += times
        at -= step
    return taken


def _plan_source(lengths: pd.DataFrame) -> pd.DataFrame:
    """Rounds and further documents for every length of one source."""
    lengths = lengths.sort_values("size", ignore_index=True)
    whole, target = int(lengths["source_size"][0]), lengths["target"][0]
    rounds = int(target // whole) if whole else 0
    more = fit_lengths(lengths["size"].values, lengths["count"].values, round(target - rounds * whole))
    return lengths[["source", "size", "count"]].assign(rounds=rounds, more=more if whole else 0)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST,
                seed: int = 1) -> DataFrame:
    """How often to use each row of ``docs`` (``doc_id``, ``source``, ``text``) so that sources get their weights.

    A document's size is its number of words between ASCII white space; a null text has none.
    Sources in alphabetical order, null last, take turns at ``weights``. Together they
    get ``share`` times all words, but none more than ``most`` times its own. Sources, with one weight
    each, are few; everything else stays distributed. Other columns of ``docs`` are ignored,
    and repeated rows count each.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (of the source) and ``taken``
    (words that the mix takes, repeats counted).
    """
    spark = docs.sparkSession
    sized = reliable_checkpoint(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(SPACED_WORD)), F.lit(0)).cast("long").alias("size")))
    lengths = sized.groupBy("source", "size").count().persist()
    sources = sorted(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("size")).collect(),
                     key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r["size"] for r in sources]
    targets = share_budget(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    goals = spark.createDataFrame([(r.source, s, t) for r, s, t in zip(sources, sizes, targets)],
                                  "goal_of string, source_size long, target double")

    def with_goals(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("goal_of"))).drop("goal_of")

    plan = reliable_checkpoint(with_goals(lengths).groupBy("source").applyInPandas(
        _plan_source, "source string, size long, count long, rounds long, more long"))
    lengths.unpersist()
    plan = plan.select(F.col("source").alias("plan_of"), F.col("size").alias("plan_size"), "count", "rounds", "more")
    same = F.col("source").eqNullSafe(F.col("plan_of")) & (F.col("size") == F.col("plan_size"))
    placed = sized.join(plan, same).drop("plan_of", "plan_size").withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    return with_goals(_first_of_each_length(placed)).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("size") * (F.col("rounds") + F.col("chosen").cast("long"))).alias("taken"))


def _first_of_each_length(placed: DataFrame) -> DataFrame:
    """Add ``chosen``: whether a row is among the first ``more`` of its source and size, in the order of ``draw``.

    A large group is cut into cells by its draws, so that no task has to sort all of it.
    """
    cells = F.ceil(F.col("count") / CELL_ROWS)
    part = F.shiftrightunsigned("draw", 34).cast("double") / 2 ** 30
    placed = placed.withColumn("cell", F.floor(part * cells))
    group = ["source", "size", "cell"]
    large = placed.where(F.col("count") > CELL_ROWS).groupBy(*group).agg(F.count("*").alias("inside"))
    before = Window.partitionBy("source", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = large.select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("cell").alias("c"),
                           F.coalesce(F.sum("inside").over(before), F.lit(0)).alias("before"))
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("cell") == F.col("c"))
    order = F.row_number().over(Window.partitionBy(*group).orderBy(F.shiftrightunsigned("draw", 34), "draw", "doc_id"))
    return placed.withColumn("place", order).join(offsets, same, "left").withColumn(
        "chosen", F.coalesce("before", F.lit(0)) + F.col("place") <= F.col("more"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A mix of all documents half as large again as the corpus, in which sources have their weights."""
    return mix_sources(spark.read.parquet(table_path(base_dir, "documents")))
