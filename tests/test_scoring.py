"""Scores from counted borders against plain windows, with ties, nulls and groups."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window, functions as F

from customer_value.operators.scoring import ScoreKey, apply_scale, find_scale, quantile_starts, tile_starts

SCHEMA = "id long, grp int, days int, money decimal(28,2), spend double"


def table(spark, rows, seed=1):
    rng = random.Random(seed)
    data = [(None if i == 3 else i * 7919 - 5_000, rng.choice([None, 1, 1, 1, 2]), rng.choice([None, 5, 5, 5, *range(20)]),
             rng.choice([None, Decimal("0.01"), Decimal(rng.randint(-10**6, 10**25)) / 100, Decimal(rng.randint(0, 9))]),
             rng.choice([None, 0.0, -0.0, float("inf"), float("nan"), 1e-320, rng.gauss(0, 1e9), round(rng.random(), 1)]))
            for i in range(rows)]
    return spark.createDataFrame(data, SCHEMA)


def differing(df, pairs):
    return df.where(" or ".join(f"not ({a} <=> {b})" for a, b in pairs)).count()


KEYS = [ScoreKey("r", "days", descending=True, tie_break="id"), ScoreKey("m", "money", tie_break="id"), ScoreKey("s", "spend", tie_break="id")]


def orders(*group):
    w = Window.partitionBy(*group)
    return [w.orderBy(F.desc_nulls_first("days"), "id"), w.orderBy("money", "id"), w.orderBy("spend", "id")]


@pytest.mark.parametrize("rows", [0, 1, 3, 7, 1003])
def test_tiles_equal_a_plain_window(spark, rows):
    df = table(spark, rows)
    scored = apply_scale(df, find_scale(df, KEYS, tile_starts))
    assert scored.columns == [*df.columns, "r", "m", "s"] and scored.count() == rows
    for i, order in enumerate(orders()):
        scored = scored.withColumn(f"e{i}", F.ntile(5).over(order))
    assert differing(scored, [("r", "e0"), ("m", "e1"), ("s", "e2")]) == 0


def test_tiles_of_groups_equal_a_plain_window(spark):
    df = table(spark, 1003)
    scored = apply_scale(df, find_scale(df, KEYS, tile_starts, k=4, group="grp"))
    for i, order in enumerate(orders("grp")):
        scored = scored.withColumn(f"e{i}", F.ntile(4).over(order))
    assert scored.count() == 1003 and differing(scored, [("r", "e0"), ("m", "e1"), ("s", "e2")]) == 0


@pytest.mark.parametrize("rows", [1, 2, 6, 1002])
def test_quantile_bins_of_positions_and_of_values(spark, rows):
    df = table(spark, rows, seed=2)
    scored = apply_scale(df, find_scale(df, [ScoreKey("m", "money", tie_break="id"), ScoreKey("d", "days")], quantile_starts))
    for name, position in (("e0", F.row_number().over(Window.orderBy("money", "id"))), ("e1", F.rank().over(Window.orderBy("days")))):
        scored = scored.withColumn(name, F.greatest(F.lit(1), F.ceil((position - 1) * 5 / max(rows - 1, 1))))
    assert differing(scored, [("m", "e0"), ("d", "e1")]) == 0


def test_a_scale_measures_another_table(spark):
    before = spark.createDataFrame([(i, i) for i in range(101)], "id long, days int")
    after = spark.createDataFrame([(-5, -5), (20, 20), (21, 21), (1000, 1000), (0, None)], "id long, days int")
    scored = apply_scale(after, find_scale(before, [ScoreKey("d", "days")], quantile_starts))
    assert {r.days: r.d for r in scored.collect()} == {-5: 1, 20: 1, 21: 2, 1000: 5, None: 1}
