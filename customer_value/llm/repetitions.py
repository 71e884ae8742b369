"""Find stretches of text that repeat themselves, and drop the repeats.

A run is a stretch of words with a period: words so many places apart are equal. It shows
as a maximal pair: two places after different words from which the text goes on equally,
as long as possible. A suffix array orders all places of a text by what follows them. Its
intervals of places with a common beginning form a tree, which is walked from the longest
beginnings to the shortest. In each interval, only neighbouring places can make up a pair
with the smallest period, so the work doesn't grow with the number of pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from customer_value.llm.words import BLOCK_BYTES, limit_batches

#: A run has at least so many words, and holds its period so many times.
LEAST_WORDS = 6
LEAST_TIMES = 4


class _Places:
    """Places of several texts in suffix order. Each text ends with a word of its own."""

    def __init__(self, words: np.ndarray, text: np.ndarray) -> None:
        self.words = words
        key = text * (int(words.max()) + 1) + words
        self.order = np.argsort(key)
        self.ranks = []  # for each power of two: a number shared by places with so many equal words
        slots, key, rank, step = np.arange(len(words)), key[self.order], np.empty(len(words), dtype=np.int32), 1
        while len(slots):
            first = np.concatenate(([True], key[1:] != key[:-1]))
            group = np.cumsum(first) - 1
            rank = rank.copy()
            rank[self.order[slots]] = slots[first][group]
            self.ranks.append(rank)
            slots = slots[np.bincount(group)[group] > 1]
            places = self.order[slots]
            key = rank[places].astype(np.int64) * len(words) + rank[np.minimum(places + step, len(words) - 1)]
            sorting = np.argsort(key)
            self.order[slots], key, step = places[sorting], key[sorting], 2 * step

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from the places ``a`` and ``b`` on."""
        found = np.zeros(len(a), dtype=np.int64)
        for power in reversed(range(len(self.ranks))):
            found += (self.ranks[power][a + found] == self.ranks[power][b + found]).astype(np.int64) << power
        return found


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run, sorted, in an array of three columns.

    ``words`` are numbers from 1 and ``text`` says to which text each belongs. The last
    word of each text has to be 0.
    """
    places = _Places(words, text)
    # From at least ``depth`` equal words follows a run whose period is a quarter of it at most.
    depth = LEAST_WORDS - 1
    before = np.concatenate(([-1], np.where(words[:-1] == 0, -1, words[:-1])))
    near = places.ranks[min(2, len(places.ranks) - 1)][places.order]
    slots = np.flatnonzero(near[1:] == near[:-1]) + 1
    prefix = np.zeros(len(words) + 1, dtype=np.int64)  # equal words of each place and the one before it in the order
    prefix[slots] = places.common(places.order[slots - 1], places.order[slots])
    heights = []
    while depth <= prefix.max():
        heights.append(depth)
        depth = 3 * (depth // 2 + 1)  # every period has a height of twice to three times its length
    found = [np.zeros((0, 3), dtype=np.int64)]
    for depth in reversed(heights):
        # The intervals of this height, without those in which all places follow the same word.
        joined = prefix >= depth
        members = np.flatnonzero(joined[:-1] | joined[1:])
        interval = np.cumsum(~joined[members])
        place = places.order[members]
        left = before[place]
        changes = np.flatnonzero((interval[1:] == interval[:-1]) & (left[1:] != left[:-1])) + 1
        mixed = np.zeros(interval[-1] + 1, dtype=bool)
        mixed[interval[changes]] = True
        kept = mixed[interval]
        interval, place = interval[kept], place[kept]
        sorting = np.argsort(interval * len(words) + place)
        interval, place = interval[sorting], place[sorting]
        start, again = place[:-1], place[1:]
        period = again - start
        pair = (interval[1:] == interval[:-1]) & (2 * period <= depth) & (before[start] != before[again])
        start, again, period = start[pair], again[pair], period[pair]
        length = places.common(start, again) + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        found.append(np.stack((start[long], length[long], period[long]), axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _blocks(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """Words of consecutive texts, about a megabyte at a time."""
    waiting, size = [], 0
    for text in texts:
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if waiting and size + len(data) > BLOCK_BYTES:
            yield waiting
            waiting, size = [], 0
        waiting.append(data.split())  # at ASCII white space alone
        size += len(data)
    if waiting:
        yield waiting


def _collapse(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, str]]:
    """Runs of each text, and its words without the repeats."""
    number = defaultdict(count(1).__next__)
    sizes = np.array([len(words) + 1 for words in texts])
    codes = np.fromiter((n for words in texts for n in (*map(number.__getitem__, words), 0)), np.int64, sizes.sum())
    ends = np.cumsum(sizes)
    runs = find_runs(codes, np.repeat(np.arange(len(texts)), sizes))
    of_text = np.searchsorted(runs[:, 0], np.concatenate(([0], ends)))
    for i, words in enumerate(texts):
        own = runs[of_text[i]:of_text[i + 1]] - [ends[i] - sizes[i], 0, 0]
        if len(own):
            repeats = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(repeats, own[:, 0] + own[:, 2], 1)
            np.add.at(repeats, own[:, 0] + own[:, 1], -1)
            words = compress(words, np.cumsum(repeats) == 0)
        yield own, b" ".join(words).decode()


def collapse_repetitions(docs: DataFrame) -> DataFrame:
    """Runs in every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Words stand between ASCII white space; a null text has none. A run is a stretch with
    smallest period q that has at least six words and four times q, and can't be extended.

    Returns ``doc_id``, ``n_words``, ``runs`` (structs of ``start``, ``length`` and ``period``
    in words, by start, then period) and ``collapsed``: the text with one space between words
    and without those that any run holds after its first period.
    """
    limit_batches(docs.sparkSession)

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = 0
            for texts in _blocks(batch["text"]):
                runs, collapsed = zip(*_collapse(texts))
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].values[first:first + len(texts)], "n_words": [len(words) for words in texts],
                    "start": [r[:, 0] for r in runs], "length": [r[:, 1] for r in runs], "period": [r[:, 2] for r in runs],
                    "collapsed": collapsed})
                first += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    # As text, ids of any type come through pandas unchanged, nulls included.
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        collapse, "doc_id string, n_words long, start array<long>, length array<long>, period array<long>, collapsed string")
    return found.select(F.col("doc_id").cast(kind), "n_words", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def summarise_repetitions(docs: DataFrame) -> DataFrame:
    """How much each document repeats itself, with digests by which two versions of a corpus compare.

    Returns ``doc_id``, ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths
    of length by period) of the run that repeats most often, null without one; ``runs_sha256`` of
    all runs and ``collapsed_sha256`` of the text without repeats.
    """
    often = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_repetitions(docs).withColumn("most", often).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
