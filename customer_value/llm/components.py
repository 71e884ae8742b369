"""Connected components of a graph that lives in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from customer_value.session import reliable_checkpoint


#: Links that one task handles: steps over few links would otherwise mostly start tasks. A single
#: task needs no shuffles either.
LINKS_PER_TASK = 50_000


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (columns ``a`` and ``b``) the smallest node it is linked with.

    Alternates two steps: each node hands its larger neighbours, then its smaller
    ones, to the smallest neighbour it knows. Links turn into stars after a number
    of steps that grows with the logarithm of the longest path. A node with many
    links only meets aggregates that combine before the shuffle and joins whose
    other side has one row a key, which adaptive execution can split.

    Returns ``node`` and ``component``. Nodes without links are not in the result.
    """
    spark = edges.sparkSession
    if edges.isEmpty():
        return spark.createDataFrame([], edges.selectExpr("a as node", "b as component").schema)
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    links = reliable_checkpoint(links)
    before = None
    while before != (now := _state(links)):
        before, tasks = now, 1 + now[0] // LINKS_PER_TASK
        both = links.coalesce(tasks).select(F.inline(F.array(
            F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = reliable_checkpoint(large.coalesce(tasks)).coalesce(tasks)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = reliable_checkpoint(small.union(least).coalesce(tasks).distinct().coalesce(tasks)).coalesce(tasks)
    return links.select(F.inline(F.array(
        F.struct(F.col("u").alias("node"), F.col("v").alias("component")),
        F.struct(F.col("v").alias("node"), F.col("v").alias("component"))))).distinct()
