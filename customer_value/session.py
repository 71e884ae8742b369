"""Spark session helpers shared by the jobs."""

from __future__ import annotations

import math
import os
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: zone-less timestamps, adaptive execution with
# skew handling, and Arrow for the few pandas steps.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_SETTING = threading.Lock()


def build_session(master: str | None = None, app_name: str = "customer_value",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone",):
        spark.conf.set(key, JOB_CONF[key])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints and intermediate tables go below it, so that a lost
    executor never takes away data another stage still needs.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    The checkpoint holds the rows, so the shuffle files they came from are removed at
    once; loops of many steps would otherwise fill the executors' disks.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    with _CLEANUP_SETTING:
        before = spark.conf.get(SHUFFLE_CLEANUP, "false")
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            # Spark reads the setting when a frame is made, so ``df`` itself would not follow it.
            cleaned = df.select("*")
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return cleaned.checkpoint()


def default_parallelism(spark: SparkSession) -> int:
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (ValueError, TypeError):
        return os.cpu_count() or 8


def coalesce_by_rows(df, rows_per_partition: int, rows: int | None = None):
    """Fewer, fuller partitions for a table that iterative fits scan many times.

    Every pass of a fit (a boosting level, a Newton step, a k-means update) is a
    job that pays per task, so a small table should not sit in many small
    partitions. Partitions only merge (no shuffle), one per ``rows_per_partition``
    rows, so a large table keeps its spread over the cluster.
    """
    if rows is None:
        rows = df.count()
    parts = max(1, math.ceil(rows / rows_per_partition))
    return df.coalesce(parts) if parts < df.rdd.getNumPartitions() else df


def spread_by_rows(df, rows_per_partition: int, *keys: str, rows: int | None = None):
    """Deal ``df`` out by ``keys`` into so many partitions that each gets about ``rows_per_partition`` rows.

    What is then grouped by these keys needs no further shuffle, and the memory of one task
    stays the same however large the table is. ``rows`` saves counting, and may be too high.
    """
    if rows is None:
        rows = df.count()
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / rows_per_partition))
    return df.repartition(parts, *keys)


def input_version(spark: SparkSession, path: str) -> tuple:
    """Session, names, sizes and times of the files at ``path``: it changes when the input does."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return (spark.sparkContext.applicationId,
            *sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def _release(result) -> None:
    """Drop the stored rows of a table, or of the tables in a tuple."""
    for part in result if isinstance(result, tuple) else (result,):
        if isinstance(part, DataFrame):
            part.unpersist()


class SharedResults:
    """Results that several reports of one run start from, built anew when their input changes.

    Reports may run in several threads: the first one builds a result, and the others wait for it.
    """

    def __init__(self) -> None:
        self._kept: dict = {}
        self._building: defaultdict = defaultdict(threading.RLock)

    def get(self, spark: SparkSession, path: str, key: tuple, build):
        """The result of ``build()`` for ``key`` and the present files at ``path``."""
        with self._building[path, key]:
            version = input_version(spark, path)
            before, result = self._kept.get((path, key), (None, None))
            if before != version:
                if before and before[0] == version[0]:
                    _release(result)
                self._kept[path, key] = (version, build())
            return self._kept[path, key][1]

    @contextmanager
    def using(self, spark: SparkSession, path: str, key: tuple, result) -> Iterator[None]:
        """Hand out ``result`` meanwhile, for example a table that was just written."""
        self._kept[path, key] = (input_version(spark, path), result)
        try:
            yield
        finally:
            self._kept.pop((path, key), None)
