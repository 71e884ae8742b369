"""Exact global ranking without moving every row into one partition.

``Window.orderBy(...)`` with no ``partitionBy`` makes Spark gather the whole
table into a single task. The functions here give the same numbers from one
distributed sort:

1. sort the table by the full key and keep it in a reliable checkpoint, each row
   with its partition and its place in it;
2. count the rows of every partition;
3. join that small table back, so that counting goes on from one partition to
   the next.

The counts have one row a partition, whatever the size of the table, and no
step depends on how many partitions there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from customer_value.session import reliable_checkpoint

PART, PLACE = "_part", "_place"


@dataclass(frozen=True)
class SortKey:
    """One term of a sort order: the column, its direction and where nulls go."""

    column: str
    descending: bool = False
    nulls_first: bool = True

    def term(self) -> Column:
        col = F.col(self.column)
        if self.descending:
            return col.desc_nulls_first() if self.nulls_first else col.desc_nulls_last()
        return col.asc_nulls_first() if self.nulls_first else col.asc_nulls_last()


@dataclass(frozen=True)
class RankSpec:
    """A ranking to compute: output column and its lexicographic sort keys."""

    output: str
    keys: tuple[SortKey, ...]


def _sorted_parts(df: DataFrame, keys: tuple[SortKey, ...]) -> DataFrame:
    """``df`` sorted by ``keys``, with each row's partition and its place there (from 0)."""
    numbered = df.sort(*[k.term() for k in keys]).withColumn(PLACE, F.monotonically_increasing_id())
    # The upper bits of the id are the partition, the lower 33 the place.
    return reliable_checkpoint(numbered.withColumn(PART, F.shiftright(PLACE, 33))
                               .withColumn(PLACE, F.col(PLACE).bitwiseAND(F.lit((1 << 33) - 1))))


def exact_row_numbers(df: DataFrame, specs: list[RankSpec]) -> tuple[DataFrame, int]:
    """Add one exact 1-based global row number per spec; return the frame and its row count.

    Equal to ``row_number().over(Window.orderBy(*keys))`` on every row when the
    keys of a spec are unique (add a tie-breaker column for that).
    """
    n = 0
    for spec in specs:
        parts = _sorted_parts(df, spec.keys)
        sizes, offsets, n = parts.groupBy(PART).count().collect(), [], 0
        for part, size in sorted(sizes):
            offsets.append((part, n))
            n += size
        before = df.sparkSession.createDataFrame(offsets, f"{PART} long, _before long")
        df = (parts.join(F.broadcast(before), PART)
              .withColumn(spec.output, F.col("_before") + F.col(PLACE) + 1).drop(PART, PLACE, "_before"))
    return df, n


def ntile_of(i: Column, n: int, k: int) -> Column:
    """``NTILE(k)`` of 1-based position ``i`` among ``n`` rows: larger tiles first."""
    if n <= 0:
        return F.lit(None).cast("int")
    b, e = divmod(n, k)
    c = e * (b + 1)
    first = ((i - 1) / F.lit(b + 1)).cast("long") + 1
    if b == 0:
        return first.cast("int")
    rest = F.lit(e) + ((i - F.lit(c) - 1) / F.lit(b)).cast("long") + 1
    return F.when(i <= F.lit(c), first).otherwise(rest).cast("int")


def exact_group_row_numbers(df: DataFrame, group: str, specs: list[RankSpec]) -> tuple[DataFrame, dict]:
    """Row numbers 1..n within each value of ``group``; returns the frame and n per group.

    The group key leads each global sort key, so a group's rows are a
    contiguous run of global row numbers; subtracting the group's offset (from
    a small per-group count) gives the position inside the group. The groups
    become literals, so there must be few of them (report dates, segments); a
    single huge group is still split across partitions like any other.
    """
    counts = {r[group]: r["count"] for r in df.groupBy(group).count().collect()}
    inner = [RankSpec(f"_grn{i}", (SortKey(group),) + tuple(s.keys)) for i, s in enumerate(specs)]
    ranked, _ = exact_row_numbers(df, inner)
    # Nulls sort first, then ascending values, matching SortKey(group).
    ordered = sorted(counts, key=lambda k: (k is not None, k if k is not None else 0))
    offsets, running = {}, 0
    for k in ordered:
        offsets[k] = running
        running += counts[k]
    offset = _lookup(F.col(group), offsets, df.schema[group].dataType, T.LongType())
    for i, spec in enumerate(specs):
        ranked = ranked.withColumn(spec.output, F.col(f"_grn{i}") - offset).drop(f"_grn{i}")
    return ranked, counts


def _lookup(key: Column, mapping: dict, key_type: T.DataType, value_type: T.DataType) -> Column:
    """Literal lookup of a small mapping; a null key is matched by ``eqNullSafe``."""
    expr = None
    for k, v in mapping.items():
        cond = key.isNull() if k is None else key == F.lit(k).cast(key_type)
        val = F.lit(v).cast(value_type)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr if expr is not None else F.lit(None).cast(value_type)


def group_size(group: Column, counts: dict, key_type: T.DataType) -> Column:
    return _lookup(group, counts, key_type, T.LongType())
