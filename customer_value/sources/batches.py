"""Tables of appended batches: each batch writes its own rows and nothing else.

A batch lies in a folder of its own. Spark writes the file ``_SUCCESS`` there when all rows
are in place, and only folders with this record count. So a batch that stopped halfway is
invisible until its replay has replaced it, and a replay of a finished batch changes nothing.
Rows are combined when the table is read, for example to the latest version of each key.

Now and then ``merge_batches`` combines all finished batches into one, so that reading does
not slow down. Folders that a merged one replaces are no longer read and may be removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.session import spread_by_rows

SINGLE, MERGED = "batch", "merged"
#: Rows that one task compares to find the latest versions.
ROWS_PER_PARTITION = 500_000


def _finished(spark: SparkSession, path: str) -> dict[tuple[int, str], str]:
    """Folders with a commit record, by the number of their (last) batch and their kind."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = {}
    for record in files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(root, "*=*/_SUCCESS")) or []:
        folder = record.getPath().getParent()
        kind, number = folder.getName().split("=")
        found[int(number), kind] = folder.toString()
    return found


def append_batch(rows: DataFrame, path: str, number: int) -> None:
    """Write ``rows`` as batch ``number`` (from 0) of the table at ``path``, unless it is there already."""
    finished = _finished(rows.sparkSession, path)
    if (number, SINGLE) in finished or any(kind == MERGED and last >= number for last, kind in finished):
        return
    rows.write.mode("overwrite").parquet(f"{path}/{SINGLE}={number:09d}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of finished batches at ``path``, copies and earlier versions included."""
    finished = _finished(spark, path)
    merged = max((number for number, kind in finished if kind == MERGED), default=-1)
    folders = [folder for (number, kind), folder in sorted(finished.items())
               if kind == SINGLE and number > merged or (number, kind) == (merged, MERGED)]
    # The folders are named one by one, so their names don't become a column.
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_batches(spark: SparkSession, path: str, schema: str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Replace all finished batches at ``path`` by one that holds ``combine`` of their rows.

    ``combine`` must be repeatable: combined rows are combined again with later ones. A stream
    may go on appending meanwhile.
    """
    finished = _finished(spark, path)
    last = max((number for number, _ in finished), default=-1)
    if finished and (last, MERGED) not in finished:
        combine(read_batches(spark, path, schema)).write.mode("overwrite").parquet(f"{path}/{MERGED}={last:09d}")


def latest_versions(rows: DataFrame, keys: Iterable[str], version: str) -> DataFrame:
    """The row with the greatest ``version`` for each combination of ``keys``.

    Whole rows are sorted for this, so they are first dealt out to tasks of bounded size.
    """
    keys = list(keys)
    rows = spread_by_rows(rows, ROWS_PER_PARTITION, *keys)
    others = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return latest.select(*keys, "_row.*").select(*rows.columns)
