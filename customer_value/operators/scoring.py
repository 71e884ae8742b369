"""Scores from 1 to k by position in a global order, without sorting.

Five score classes have only four borders. Each border is the key of one row: the first of
its class. Rounds of counting find these keys: every round cuts the ranges in which borders
lie into thousands of parts, counts their rows in one aggregation, and keeps the parts that
hold a border. Then each row compares its own key with the borders.

The borders make up a *scale*. It can also score another table, so that two dates or two
customer bases are measured alike.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CODE = "decimal(38,0)"
#: Parts into which one round of counting cuts a range.
PARTS = 4096


@dataclass(frozen=True)
class ScoreKey:
    """A score to compute: output column, the value that decides, and what breaks ties.

    Nulls come first. Without ``tie_break``, equal values share the lowest of their
    positions and so get the same score.
    """

    output: str
    column: str
    descending: bool = False
    tie_break: str | None = None


@dataclass(frozen=True)
class Scale:
    """Borders of the scores of ``keys``: for each group, a list of borders for every key."""

    keys: tuple[ScoreKey, ...]
    borders: dict
    group: str | None


def tile_starts(n: int, k: int) -> list[int]:
    """Positions (from 1) at which tiles 2, 3, ... of ``NTILE(k)`` begin among ``n`` rows."""
    size, larger = divmod(n, k)
    return [1 + tile * size + min(tile, larger) for tile in range(1, min(n, k))]


def quantile_starts(n: int, k: int) -> list[int]:
    """Positions at which quantile bins 2, 3, ... of ranks 1 to ``n`` begin.

    Position i is in bin ceil(k(i-1) / (n-1)), but at least 1. Empty bins begin where the next one does.
    """
    return [2 + ((b - 1) * (n - 1)) // k for b in range(2, k + 1)] if n > 1 else []


def _code(df: DataFrame, column: str | None, descending: bool = False) -> Column:
    """A whole number that is ordered like ``column``."""
    if column is None:
        return F.lit(0).cast(CODE)
    kind, value = df.schema[column].dataType, F.col(column)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        # The bits of positive doubles are ordered like the numbers, those of negative ones the other way round.
        bits = F.java_method(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), value.cast("double") + F.lit(0.0)).cast("long")
        code = F.when(value.isNotNull(), F.when(bits < 0, bits.bitwiseXOR(F.lit((1 << 63) - 1))).otherwise(bits))
    elif isinstance(kind, T.DecimalType):
        code = value * F.lit(Decimal(10 ** kind.scale))
    elif isinstance(kind, (T.DateType,)):
        code = F.unix_date(value)
    else:
        code = value
    code = code.cast(CODE)
    return -code if descending else code


def _with_codes(df: DataFrame, keys: tuple[ScoreKey, ...]) -> DataFrame:
    """Add ``_key0``, ``_key1``, ...: structs that are ordered like the positions of each key."""
    return df.withColumns({f"_key{i}": F.struct(_code(df, k.column, k.descending).alias("v"), _code(df, k.tie_break).alias("t"))
                           for i, k in enumerate(keys)})


@dataclass
class _Search:
    """A border to find: the key at ``position`` among the rows of a range.

    The range runs from ``low`` to ``high`` over values, or over tie-breakers among the rows with one
    ``value``. Until its first part is chosen, it also holds nulls, which come first.
    """

    group: object
    key: int
    border: int
    position: int
    low: Decimal | None
    high: Decimal | None
    nulls: bool = True
    tied: bool = False
    value: Decimal | None = None

    def range(self) -> tuple:
        return self.group, self.key, self.tied, self.value, self.low, self.high, self.nulls


def _count_ranges(rows: DataFrame, ranges: list[tuple], group_type: T.DataType) -> dict:
    """The parts of each range that hold rows, in order: rows, and lowest and highest values and tie-breakers."""
    schema = (f"range int, range_group {group_type.simpleString()}, range_key int, tied boolean, "
              f"value {CODE}, low {CODE}, high {CODE}, nulls boolean")
    table = rows.sparkSession.createDataFrame([(i, *r) for i, r in enumerate(ranges)], schema)
    x = F.when(F.col("tied"), F.col("t")).otherwise(F.col("v"))
    part = F.coalesce(F.floor((x - F.col("low")).cast("double") * (PARTS - 1)
                              / F.greatest((F.col("high") - F.col("low")).cast("double"), F.lit(1.0))), F.lit(-1))
    same = (F.col("group").eqNullSafe(F.col("range_group")) & (F.col("key") == F.col("range_key"))
            & (~F.col("tied") | F.col("v").eqNullSafe(F.col("value")))
            & (x.between(F.col("low"), F.col("high")) | x.isNull() & F.col("nulls")))
    counted = rows.join(F.broadcast(table), same).groupBy("range", part.alias("part")).agg(
        F.count("*"), F.min(x), F.max(x), F.min("t"), F.max("t"))
    found: dict = {}
    for number, _, *summary in sorted(counted.collect(), key=lambda r: r[:2]):
        found.setdefault(ranges[number], []).append(summary)
    return found


def find_scale(df: DataFrame, keys: list[ScoreKey], starts: Callable[[int, int], list[int]], k: int = 5,
               group: str | None = None) -> Scale:
    """Borders between the ``k`` scores of every key over the rows of ``df``.

    ``starts`` gives the positions at which scores 2, 3, ... begin, from the number of rows.
    With ``group``, each of its values (report dates, segments: they must be few) has borders
    of its own. ``df`` is counted about five times, so a costly one should be persisted.
    """
    keys = tuple(keys)
    coded = _with_codes(df, keys)
    of_group = F.col(group) if group else F.lit(0)
    group_type = df.schema[group].dataType if group else T.IntegerType()
    rows = coded.select(of_group.alias("group"), F.posexplode(F.array(*[F.col(f"_key{i}") for i in range(len(keys))]))
                        ).select("group", F.col("pos").alias("key"), "col.v", "col.t")
    searches, borders = [], {}
    for g, i, n, low, high in rows.groupBy("group", "key").agg(F.count("*"), F.min("v"), F.max("v")).collect():
        positions = starts(n, k)
        borders.setdefault(g, [[] for _ in keys])[i] = [None] * len(positions)
        # Equal values that share a score pass a border if enough rows are below them: the border is behind the row before it.
        searches += [_Search(g, i, b, p - (keys[i].tie_break is None), low, high) for b, p in enumerate(positions)]
    while searches:
        counted = _count_ranges(rows, list(dict.fromkeys(s.range() for s in searches)), group_type)
        following = []
        for s in searches:
            parts = counted[s.range()]
            ends = list(accumulate(part[0] for part in parts))
            at = bisect_left(ends, s.position)
            n, s.low, s.high, first_tie, last_tie = parts[at]
            s.position, s.nulls = s.position - ends[at] + n, False
            if s.low != s.high:
                following.append(s)
            elif keys[s.key].tie_break is None:
                borders[s.group][s.key][s.border] = (s.low, Decimal(1))
            elif s.tied or n == 1:
                borders[s.group][s.key][s.border] = (s.value, s.low) if s.tied else (s.low, first_tie)
            else:
                s.tied, s.nulls, s.value, s.low, s.high = True, True, s.low, first_tie, last_tie
                following.append(s)
        searches = following
    return Scale(keys, borders, group)


def apply_scale(df: DataFrame, scale: Scale) -> DataFrame:
    """Add the score of every key of ``scale`` to ``df``: 1, and one more for each border that a row reaches.

    Rows of groups that the scale doesn't know get null.
    """
    kind = f"array<struct<v: {CODE}, t: {CODE}>>"
    names = [f"_borders{i}" for i in range(len(scale.keys))]
    coded = _with_codes(df, scale.keys)
    if scale.group:
        schema = ", ".join([f"_of {df.schema[scale.group].dataType.simpleString()}", *[f"{name} {kind}" for name in names]])
        table = df.sparkSession.createDataFrame([(g, *b) for g, b in scale.borders.items()], schema)
        coded = coded.join(F.broadcast(table), F.col(scale.group).eqNullSafe(F.col("_of")), "left").drop("_of")
    else:
        for name, borders in zip(names, scale.borders.get(0, [[]] * len(names))):
            literal = F.array(*[F.struct(F.lit(v).cast(CODE).alias("v"), F.lit(t).cast(CODE).alias("t")) for v, t in borders])
            coded = coded.withColumn(name, literal.cast(kind))
    passed = {key.output: F.expr(f"1 + size(filter(_borders{i}, border -> border <= _key{i}))") for i, key in enumerate(scale.keys)}
    return coded.withColumns(passed).drop(*names, *[f"_key{i}" for i in range(len(names))])
