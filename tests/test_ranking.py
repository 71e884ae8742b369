"""Distributed ranking against plain windows, with ties, nulls and many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window, functions as F

from customer_value.operators.ranking import RankSpec, SortKey, exact_group_row_numbers, exact_row_numbers


@pytest.fixture(scope="module", params=[1, 60])
def rows(spark, request):
    """A table with a group that holds half the rows, over one or many partitions."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(request.param))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    data = [(i, rng.choice([None, 1, 1, 1, 2, 3]), rng.choice([None, 5, 5, 5, 5, *range(20)]),
             rng.choice([None, None, rng.random()])) for i in range(1500)]
    yield spark.createDataFrame(data, "id int, grp int, value int, mark double")
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def differing(df, ours, expected):
    return df.where(~F.col(ours).eqNullSafe(F.col(expected))).count()


def test_row_numbers_equal_a_plain_window(rows):
    tie = SortKey("id")
    ranked, n = exact_row_numbers(rows, [RankSpec("up", (SortKey("value"), tie)),
                                         RankSpec("down", (SortKey("value", descending=True, nulls_first=False), tie))])
    assert n == 1500 and set(ranked.columns) == {*rows.columns, "up", "down"}
    expected = ranked.withColumn("e1", F.row_number().over(Window.orderBy(F.asc_nulls_first("value"), "id"))) \
        .withColumn("e2", F.row_number().over(Window.orderBy(F.desc_nulls_last("value"), "id")))
    assert differing(expected, "up", "e1") == differing(expected, "down", "e2") == 0


def test_group_row_numbers(rows):
    ranked, counts = exact_group_row_numbers(rows, "grp", [RankSpec("r", (SortKey("value"), SortKey("id")))])
    expected = ranked.withColumn("e", F.row_number().over(Window.partitionBy("grp").orderBy("value", "id")))
    assert sum(counts.values()) == 1500 and differing(expected, "r", "e") == 0


def test_empty_tables(rows):
    none = rows.limit(0)
    ranked, n = exact_row_numbers(none, [RankSpec("r", (SortKey("id"),))])
    assert n == 0 and ranked.count() == 0
