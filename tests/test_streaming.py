"""Streaming jobs: final tables equal the batch computation, across batches and restarts."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from customer_value.sources.batches import append_batch, latest_versions, merge_batches, read_batches
from customer_value.streaming import jobs as S
from tests.compare import assert_matches_sql
from tests.conftest import duck_views

CASES = [
    (S.stream_order_metrics, S.STREAM_ORDER_METRICS_SQL, ["customer_id"]),
    (S.stream_current_order_lines, S.STREAM_CURRENT_ORDER_LINES_SQL, ["order_id", "line_no"]),
    (S.stream_payments_ingest, S.STREAM_PAYMENTS_INGEST_SQL, ["payment_id"]),
    (S.stream_daily_order_revenue, S.STREAM_DAILY_ORDER_REVENUE_SQL, ["order_date", "channel"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_table_matches_batch(spark, odd, job, sql, keys):
    assert_matches_sql(job(spark, odd), duck_views(odd), sql, keys)


def _split_into_files(spark, src: str, out: str, parts: int) -> list[str]:
    # Cut the table into files in a shuffled order, so lines arrive out of load order.
    df = spark.read.parquet(src).orderBy(F.rand(7))
    df.repartition(parts).write.mode("overwrite").parquet(out)
    return sorted(glob.glob(f"{out}/part-*.parquet"))


def test_order_metrics_survive_restart_and_late_files(spark, sf001, tmp_path):
    import os
    import shutil

    files = _split_into_files(spark, f"{sf001}/shop_orders.parquet", str(tmp_path / "all"), 6)
    source = tmp_path / "incoming"
    source.mkdir()
    for f in files[:3]:
        shutil.copy(f, source / os.path.basename(f))
    target, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    S.run_order_metrics(spark, str(source), target, ckpt, max_files=1)
    for f in files[3:]:
        shutil.copy(f, source / os.path.basename(f))
    S.run_order_metrics(spark, str(source), target, ckpt, max_files=1)
    got = S.order_metrics_table(spark, target)
    assert_matches_sql(got, duck_views(sf001), S.STREAM_ORDER_METRICS_SQL, ["customer_id"])


def test_daily_revenue_and_current_lines_in_many_batches(spark, sf001, tmp_path):
    files = _split_into_files(spark, f"{sf001}/shop_orders.parquet", str(tmp_path / "all"), 5)
    src = str(tmp_path / "all")
    S.run_daily_revenue(spark, src, str(tmp_path / "rev"), str(tmp_path / "ck1"), max_files=1)
    assert_matches_sql(S.daily_revenue_table(spark, str(tmp_path / "rev")), duck_views(sf001),
                       S.STREAM_DAILY_ORDER_REVENUE_SQL, ["order_date", "channel"])
    S.run_current_lines(spark, src, str(tmp_path / "cur"), str(tmp_path / "ck2"), max_files=2)
    first = S.current_lines_table(spark, str(tmp_path / "cur"))
    assert_matches_sql(first, duck_views(sf001), S.STREAM_CURRENT_ORDER_LINES_SQL, ["order_id", "line_no"])
    assert len(files) == 5


def _rows(spark, *values):
    return spark.createDataFrame([(k, v) for k, v in values], "k int, version int")


def test_replayed_batches_change_nothing(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k int, version int"
    assert read_batches(spark, path, schema).count() == 0
    append_batch(_rows(spark, (1, 1), (2, 1)), path, 0)
    append_batch(_rows(spark, (2, 2), (2, 0)), path, 1)
    files = sorted(glob.glob(f"{path}/*/*.parquet"))
    append_batch(_rows(spark, (9, 9)), path, 0)
    assert sorted(glob.glob(f"{path}/*/*.parquet")) == files
    found = latest_versions(read_batches(spark, path, schema), ["k"], "version")
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 2)]


def test_a_crash_halfway_loses_and_adds_nothing(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k int, version int"
    append_batch(_rows(spark, (1, 1)), path, 0)
    good = spark.range(0, 1000, numPartitions=4).selectExpr("int(id) as k", "1 as version")
    # The last of four tasks fails after the others have written their files.
    broken = good.withColumn("version", F.expr("if(k = 999, int(raise_error('stopped')), 1)"))
    with pytest.raises(Exception, match="stopped"):
        append_batch(broken, path, 1)
    assert [tuple(r) for r in read_batches(spark, path, schema).collect()] == [(1, 1)]
    append_batch(good, path, 1)
    assert read_batches(spark, path, schema).count() == 1001


def test_merged_batches_read_the_same(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k int, version int"

    def latest(rows):
        return latest_versions(rows, ["k"], "version")

    merge_batches(spark, path, schema, latest)
    for number in range(5):
        append_batch(_rows(spark, (number % 2, number), (7, -number)), path, number)
        if number in (1, 3):
            merge_batches(spark, path, schema, latest)
            files = glob.glob(f"{path}/merged=*/*.parquet")
            merge_batches(spark, path, schema, latest)
            assert glob.glob(f"{path}/merged=*/*.parquet") == files
            assert read_batches(spark, path, schema).count() == 3
    append_batch(_rows(spark, (5, 5)), path, 2)  # a replay of a merged batch
    assert sorted(map(tuple, latest(read_batches(spark, path, schema)).collect())) == [(0, 4), (1, 3), (7, 0)]


def test_merged_order_sums_give_the_same_metrics(spark, odd, tmp_path):
    files = _split_into_files(spark, f"{odd}/shop_orders.parquet", str(tmp_path / "all"), 3)
    target = str(tmp_path / "table")
    S.run_order_metrics(spark, str(tmp_path / "all"), target, str(tmp_path / "ck"), max_files=1)
    merge_batches(spark, target, S.ORDER_SUMS, S.combine_order_sums)
    assert len(files) == 3
    assert_matches_sql(S.order_metrics_table(spark, target), duck_views(odd), S.STREAM_ORDER_METRICS_SQL, ["customer_id"])
