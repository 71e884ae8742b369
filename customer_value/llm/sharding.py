"""Divide documents into shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, then of their doc_id, so copies lie side
by side and a large group of them can still be divided. Rounds of exact byte counts,
each finer around the wanted borders only, place the borders before anything moves.
Then every document moves once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from customer_value.session import default_parallelism
from customer_value.sources.readers import table_path

SHARDS = 16
#: A border may be off by this part of a shard's bytes.
TOLERANCE = 1e-4
DIGITS = 3
CELL_BYTES = 64 << 20


def _digits(value: Column) -> Column:
    return F.lpad(F.hex(value), 16, "0")


def find_borders(sizes: DataFrame, shards: int) -> tuple[list[str], int]:
    """Keys at which shards 1, 2, ... begin, and the bytes of all rows.

    ``sizes`` has ``key`` (hexadecimal digits, compared as text) and ``size``. Every round
    counts the bytes of all keys that share the first digits of an open border, three
    digits further. It ends where a border is within the tolerance, or between two keys.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    allowed = total / shards * TOLERANCE
    borders, open_ranges = {}, {"": (0, list(range(1, shards)))}
    length = 0
    while open_ranges and total:
        within = F.substring("key", 1, length).isin(list(open_ranges)) if length else F.lit(True)
        length += DIGITS
        counts = sizes.where(within).groupBy(F.substring("key", 1, length).alias("key")).agg(F.sum("size").alias("size"))
        found: dict[str, list[tuple[str, int]]] = {}
        for key, size in sorted(counts.collect()):
            found.setdefault(key[:length - DIGITS], []).append((key, size))
        following = {}
        for prefix, (below, wanted) in open_ranges.items():
            for key, size in found[prefix]:
                inside = [s for s in wanted if below <= total * s / shards < below + size]
                for shard in inside:
                    past = total * shard / shards - below
                    if min(past, size - past) <= allowed or length >= 32:
                        # "g" follows every hexadecimal digit: the border is behind this key.
                        borders[shard] = key if past <= size - past else key + "g"
                    else:
                        following.setdefault(key, (below, []))[1].append(shard)
                below += size
        open_ranges = following
    return [borders[s] for s in sorted(borders)], total


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0) to ``docs``.

    A document weighs the UTF-8 bytes of its text plus one; a null text weighs one. Rows
    that repeat both text and doc_id stay together. Columns of ``docs`` that are called
    ``shard`` or ``slot`` are replaced.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    own = F.xxhash64("doc_id", F.lit(1))
    key = F.concat(_digits(F.xxhash64("text")), _digits(own))
    borders, total = find_borders(docs.select(key.alias("key"), size.alias("size")), shards)
    passed = F.filter(F.array(*map(F.lit, borders)), lambda border: border <= F.col("_key")) if borders else F.array()
    cells = -(-max(4 * default_parallelism(docs.sparkSession), total // CELL_BYTES) // shards)
    placed = docs.withColumn("_key", key).withColumns({"shard": F.size(passed), "_cell": F.pmod(own, F.lit(cells))})
    # Slots count on from cell to cell, so no task sorts a whole shard.
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "_cell").count().select(
        "shard", "_cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_key"))
    return (placed.withColumn("_inside", inside).join(offsets, ["shard", "_cell"])
            .withColumn("slot", F.col("_before") + F.col("_inside") - 1)
            .select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen shards of the corpus with nearly equal bytes, for parallel readers."""
    docs = shard_documents(spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text"))
    return docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
