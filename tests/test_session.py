"""Partition sizing for tables that iterative fits scan many times."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from customer_value.session import SharedResults, coalesce_by_rows, spread_by_rows


def test_small_tables_merge_and_large_ones_keep_their_partitions(spark):
    df = spark.range(0, 1000, numPartitions=8)
    merged = coalesce_by_rows(df, rows_per_partition=300)
    assert merged.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in merged.collect()) == list(range(1000))
    kept = coalesce_by_rows(df, rows_per_partition=10, rows=1000)
    assert kept.rdd.getNumPartitions() == 8
    empty = coalesce_by_rows(spark.range(0, 0, numPartitions=4), rows_per_partition=100)
    assert empty.rdd.getNumPartitions() <= 1 and empty.count() == 0


def test_large_tables_get_more_partitions_and_keep_keys_together(spark):
    df = spark.range(0, 6000, numPartitions=2).selectExpr("id div 3 as key", "id")
    parts = spread_by_rows(df, 100, "key").rdd.glom().map(lambda rows: [r.key for r in rows]).collect()
    assert len(parts) >= 60 and max(map(len, parts)) < 300
    assert sum(len(set(keys)) for keys in parts) == 2000 and sum(map(len, parts)) == 6000


def test_reports_in_several_threads_share_one_result(spark, tmp_path):
    shared, built = SharedResults(), []

    def build():
        time.sleep(0.3)
        built.append(1)
        return len(built)

    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(lambda _: shared.get(spark, str(tmp_path), (), build), range(4)))
    assert found == [1, 1, 1, 1]
