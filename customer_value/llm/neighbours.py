"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is filed in one of its leaves.
A query walks the tree with a priority queue, nearest branch first, and so orders the
leaves. How many of them it visits follows from sample queries whose true neighbours
are known: as many as it takes to reach the wanted recall, and always enough to hold as many
other vectors as were asked for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from customer_value.session import reliable_checkpoint
from customer_value.sources.readers import table_path

NEIGHBOURS = 20
RECALL = 0.97
#: Vectors the tree is fitted on, and queries that calibrate the visits, as expected numbers.
SAMPLE = 30_000
SAMPLE_QUERIES = 300
BRANCHES = 16
LEAF_VECTORS = 400
#: A leaf needs so many vectors of the sample, which bounds the number of leaves.
LEAF_SAMPLE = 10
#: Vectors and queries that one task compares at a time.
CELL = 2_000


@dataclass
class Tree:
    """Centres of each level; the children of node ``i`` are ``BRANCHES * i`` and following."""

    levels: list[np.ndarray]
    longest: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """One more place makes all vectors equally long, so the nearest has the largest product."""
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.column_stack((vectors, np.sqrt(rest)))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        points, node = self.lifted(vectors), np.zeros(len(vectors), dtype=np.int64)
        for centres in self.levels:
            options = node[:, None] * BRANCHES + np.arange(BRANCHES)
            apart = np.stack([((centres[options[:, k]] - points) ** 2).sum(axis=1) for k in range(BRANCHES)], axis=1)
            node = options[np.arange(len(node)), apart.argmin(axis=1)]
        return node

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves from the nearest branch on."""
        length = np.linalg.norm(query)
        point = np.append(query * (self.longest / length if length else 1.0), 0.0)
        queue = [(0.0, 0, 0)]
        while queue:
            _, depth, node = heapq.heappop(queue)
            if depth == len(self.levels):
                yield node
                continue
            first = node * BRANCHES
            apart = ((self.levels[depth][first:first + BRANCHES] - point) ** 2).sum(axis=1)
            for k in np.flatnonzero(np.isfinite(apart)).tolist():
                heapq.heappush(queue, (float(apart[k]), depth + 1, first + k))


def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """K-means with at most ``BRANCHES`` centres; missing ones are infinitely far."""
    centres = np.full((BRANCHES, points.shape[1]), np.inf)
    distinct = np.unique(points, axis=0)
    if not len(distinct):
        centres[0] = 0
        return centres, np.zeros(0, dtype=np.int64)
    chosen = rng.permutation(len(distinct))[:BRANCHES]
    centres[:len(chosen)] = distinct[chosen]
    for _ in range(12):
        known = centres[:len(chosen)]
        owner = ((known ** 2).sum(axis=1) - 2 * points @ known.T).argmin(axis=1)
        for k in np.unique(owner):
            centres[k] = points[owner == k].mean(axis=0)
    return centres, owner


def fit_tree(sample: np.ndarray, longest: float, leaves: int) -> Tree:
    tree, rng = Tree([], longest), np.random.Generator(np.random.PCG64(17))
    points = tree.lifted(sample)
    groups = [np.arange(len(points))]
    while len(groups) < leaves or not tree.levels:
        centres, following = [], []
        for group in groups:
            c, owner = _split(points[group], rng)
            centres.append(c)
            following += [group[owner == k] for k in range(BRANCHES)]
        tree.levels.append(np.concatenate(centres))
        groups = following
    return tree


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> pd.DataFrame:
    """The ``count`` best of ``vectors`` for each query, without itself; ties go to the smaller id."""
    rough, out = queries @ vectors.T, []
    rough[query_ids[:, None] == ids] = -np.inf
    take = min(count, len(ids))
    worst = np.partition(rough, len(ids) - take, axis=1)[:, len(ids) - take]
    for row, query in enumerate(queries):
        near = np.flatnonzero((rough[row] >= worst[row] - 1e-9 * max(1, abs(worst[row]))) & np.isfinite(rough[row]))
        # The same sum for each vector, so that equal vectors tie.
        score = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -score))[:count]
        out.append(pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[near[best]], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _top(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``vector``. A query never finds its own vec_id. Vectors that
    are null, zero, or hold a null or non-finite number take no part. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``. ``vec_id`` is meant to be unique: rows that repeat one
    are candidates each. Where vectors have several lengths, only those of the most frequent length count.
    """
    usable = F.expr("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) "
                    "and exists(vector, x -> x != 0)")
    vectors, queries = (t.select("vec_id", F.col("vector").cast("array<double>")).where(usable) for t in (vectors, queries))
    spark = vectors.sparkSession
    length = vectors.agg(F.mode(F.size("vector"), True)).first()[0]
    vectors, queries = (t.where(F.size("vector") == F.lit(length)) for t in (vectors, queries))
    square = F.expr("aggregate(vector, 0D, (a, x) -> a + x * x)")
    total, longest, asked = *vectors.agg(F.count("*"), F.sqrt(F.max(square))).first(), queries.count()
    if not total or not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def drawn(table: DataFrame, share: float, salt: int) -> pd.DataFrame:
        return table.where(F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(1_000_000)) < share * 1_000_000).toPandas()

    sample = drawn(vectors, SAMPLE / total, 1)
    if sample.empty:
        sample = vectors.limit(1).toPandas()
    leaves = min(total // LEAF_VECTORS, SAMPLE // LEAF_SAMPLE)
    tree = fit_tree(_matrix(sample["vector"]), longest, leaves)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.leaves(_matrix(batch["vector"])))

    filed = reliable_checkpoint(vectors.mapInPandas(file, "vec_id long, vector array<double>, leaf long"))
    known = drawn(queries, SAMPLE_QUERIES / asked, 2)
    visits = tree.levels[-1].shape[0]
    if len(known):
        known_ids, known_vectors = known["vec_id"].values, _matrix(known["vector"])

        def truth(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    best = _best(known_ids, known_vectors, batch["vec_id"].values, _matrix(batch["vector"]), count)
                    yield best.merge(batch[["vec_id", "leaf"]].drop_duplicates("vec_id"), on="vec_id")

        true = _top(filed.mapInPandas(truth, "query_id long, vec_id long, score double, leaf long"), count).toPandas()
        order = {q: {leaf: n for n, leaf in enumerate(tree.visit(v), 1)} for q, v in zip(known_ids, known_vectors)}
        needed = sorted(order[q][leaf] for q, leaf in zip(true["query_id"], true["leaf"]))
        visits = needed[int(np.ceil(RECALL * len(needed))) - 1] if needed else 1

    held = dict(filed.groupBy("leaf").count().collect())  # one row a leaf

    def path(vector: list[float]) -> list[int]:
        """Filled leaves, until enough were visited and they hold ``count`` vectors besides the query."""
        leaves, vectors = [], 0
        for number, leaf in enumerate(tree.visit(np.array(vector))):
            if number >= visits and vectors > count:
                break
            if leaf in held:
                leaves.append(leaf)
                vectors += held[leaf]
        return leaves

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=batch["vector"].map(path))

    walked = queries.mapInPandas(walk, "vec_id long, vector array<double>, leaf array<long>").withColumn("leaf", F.explode("leaf"))
    # Large leaves are cut into cells on both sides, and each pair of cells is compared once.
    cells = lambda table, name: table.groupBy("leaf").agg(F.ceil(F.count("*") / CELL).cast("int").alias(name))
    sizes = cells(filed, "v").join(cells(walked, "q"), "leaf")

    def spread(table: DataFrame, own: str, other: str) -> DataFrame:
        return table.join(sizes, "leaf").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(right["vec_id"].values, _matrix(right["vector"]), left["vec_id"].values, _matrix(left["vector"]), count)

    found = spread(filed, "v", "q").groupBy("leaf", "v", "q").cogroup(spread(walked, "q", "v").groupBy("leaf", "v", "q")).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    return _top(found, count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty nearest embeddings for every twentieth vector, for samples of semantic overlap."""
    vectors = spark.read.parquet(table_path(base_dir, "embeddings")).select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
