"""Near-duplicate documents by weighted MinHash over five-word shingles.

Documents are bags of shingles: a shingle that occurs three times has weight three.
Their similarity is the weighted Jaccard index, the overlap of the bags divided by
their union. Signatures agree in each place with exactly that probability:

* the weight axis of a shingle is cut into integer steps, covered by blocks that
  double in size, and every block has a Poisson process of its own. Its points have
  a time, a place in the signature and a height on the weight axis;
* a document sees the points below its shingles' weights and keeps the earliest
  time of each place. Processes stop as soon as they pass the latest time kept, so
  a document costs about its shingles plus the length of the signature, not their
  product.

Bands of the signature propose candidates, and the bags themselves decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from customer_value.llm.components import connected_components
from customer_value.llm.words import limit_batches, mix, word_blocks
from customer_value.session import reliable_checkpoint
from customer_value.sources.readers import table_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
ROWS_PER_BAND = 5
REST_BANDS = 96
REST_ROWS_PER_BAND = 3
#: New links for each member of an open group from which on components are worked out anew.
CLOSING_LINKS = 0.01
#: Documents for each task that stores an intermediate table. A larger corpus gets more tasks; a small one
#: would otherwise mostly start tasks, as every step writes and reads all partitions of the shuffle before it.
DOCUMENTS_PER_TASK = 2_000
#: 64-bit words of a bag's parity sketch.
SKETCH_WORDS = 32
#: Words of a sketch whose classes are merged: smaller, but it tells long texts apart less often.
FOLDED_WORDS = 16

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                     0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9FB21C651E98DF25],
                    dtype=np.uint64)


def weighted_shingles(hashes: np.ndarray, offsets: np.ndarray,
                      words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, shingle (48 bits) and how often it occurs.

    A text with fewer than ``words`` words is one shingle. A text without words has none.
    """
    counts = np.diff(offsets)
    padded = np.concatenate((hashes, np.zeros(words, dtype=np.uint64)))
    full = np.zeros(len(hashes), dtype=np.uint64)
    for j in range(words):
        full += padded[j:j + len(hashes)] * _FACTORS[j]
    owner = np.repeat(np.arange(len(counts)), counts)
    keep = np.arange(len(hashes)) + words <= offsets[1:][owner]
    short = np.flatnonzero((counts > 0) & (counts < words))
    whole = np.array([np.append(hashes[offsets[i]:offsets[i + 1]] * _FACTORS[:counts[i]], _STEP).sum() for i in short],
                     dtype=np.uint64)
    owner = np.concatenate((owner[keep], short)).astype(np.uint64)
    keys = np.sort((owner << np.uint64(48)) | (mix(np.concatenate((full[keep], whole))) >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, dtype=int)
    weights = np.diff(np.concatenate((first, [len(keys)])))
    return (keys[first] >> np.uint64(48)).astype(np.int64), keys[first] & np.uint64((1 << 48) - 1), weights


def signatures(owner: np.ndarray, shingles: np.ndarray, weights: np.ndarray, texts: int,
               places: int = BANDS * ROWS_PER_BAND) -> np.ndarray:
    """Earliest point time per text and place; the rows of texts without shingles stay infinite."""
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1
    at = np.repeat(np.arange(len(weights)), levels)
    level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    rate = np.maximum(low, 1.0)
    seed = mix(shingles[at] * _FACTORS[0] + (level.astype(np.uint64) + np.uint64(1)) * _FACTORS[1])
    text, weight, time = owner[at], weights[at].astype(float), np.zeros(len(at))
    earliest = np.full((texts, places), np.inf)
    flat, latest = earliest.reshape(-1), np.full(texts, np.inf)
    while len(seed):
        # Few processes left: draw many of their points at once.
        draws = int(np.clip((1 << 15) // len(seed), 1, 256))
        steps = seed[:, None] + _STEP * np.arange(1, draws + 1, dtype=np.uint64)
        waits = -np.log1p(-(mix(steps) >> np.uint64(11)).astype(float) * 2.0 ** -53) / rate[:, None]
        times = np.cumsum(np.concatenate((time[:, None], waits), axis=1), axis=1)[:, 1:]
        bits = mix(steps ^ _FACTORS[2])
        height = low[:, None] + (bits & np.uint64(0xFFFFFFFF)).astype(float) * 2.0 ** -32 * rate[:, None]
        place = ((bits >> np.uint64(32)) * np.uint64(places)) >> np.uint64(32)
        seen = (height < weight[:, None]) & (times < latest[text][:, None])
        np.minimum.at(flat, (text[:, None] * places + place.astype(np.int64))[seen], times[seen])
        latest = earliest.max(axis=1)
        seed, time = steps[:, -1], times[:, -1]
        going = time < latest[text]
        seed, time, text, weight, low, rate = (x[going] for x in (seed, time, text, weight, low, rate))
    return earliest


def band_hashes(earliest: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit number for each band of each signature."""
    values = earliest.view(np.uint64).reshape(len(earliest), bands, -1)
    total = (values * _FACTORS[:values.shape[2]]).sum(axis=2, dtype=np.uint64)
    return mix(total + np.arange(1, bands + 1, dtype=np.uint64) * _STEP).view(np.int64)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block in word_blocks(batch["text"]):
            texts = len(block.offsets) - 1
            owner, shingles, weights = weighted_shingles(block.hashes, block.offsets)
            bands = band_hashes(signatures(owner, shingles, weights, texts))
            rows = batch.iloc[block.first:block.first + texts]
            content = [hashlib.blake2b(block.hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None
                       for a, b in zip(block.offsets[:-1], block.offsets[1:])]
            yield pd.DataFrame({"doc_id": rows["doc_id"].values, "text_hash": rows["text_hash"].values,
                                "content": content, "bands": list(bands)})


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shingle bags as sets: the n-th copy of a shingle is an element of its own.

    The sketch holds one bit for each of 2048 classes of items: whether the bag has an odd
    number of them. Two bags differ in at least as many items as their sketches in bits.
    """
    for batch in batches:
        for block in word_blocks(batch["text"]):
            owner, shingles, weights = weighted_shingles(block.hashes, block.offsets)
            copy = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
            items = mix(np.repeat(shingles, weights) + copy.astype(np.uint64) * _STEP).view(np.int64)
            of_item = np.repeat(owner, weights)
            ends = np.cumsum(np.bincount(of_item, minlength=len(block.offsets) - 1))
            sketch = np.zeros(len(ends) * SKETCH_WORDS, dtype=np.uint64)
            bits = items.view(np.uint64) % np.uint64(64 * SKETCH_WORDS)
            np.bitwise_xor.at(sketch, of_item * SKETCH_WORDS + (bits >> np.uint64(6)).astype(np.int64),
                              np.uint64(1) << (bits & np.uint64(63)))
            yield pd.DataFrame({"content": batch["content"].values[block.first:block.first + len(ends)],
                                "bag": np.split(items, ends[:-1]),
                                "sketch": list(sketch.view(np.int64).reshape(-1, SKETCH_WORDS))})


def _telling_edits(apart: np.ndarray, added: np.ndarray) -> np.ndarray:
    """Edits of a copy, one of which every text shares that is similar to the copy but not to its original.

    An edit that such a text shares brings it nearer to the copy than to the original, any
    other edit takes it away. Edits are left out as long as they could not make up for the
    others. Added items come first: they are rarer than those of the original.
    """
    order = np.argsort(~added, kind="stable")
    shared, other = np.where(added[order], 1, SIMILARITY), np.where(added[order], SIMILARITY, 1)
    left = shared[::-1].cumsum()[::-1]
    return apart[order[left > other.cumsum() - other + 1e-9]]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Similarity of each pair, and what other texts similar to ``b`` have in common with its differences from ``a``.

    ``bands`` are for two texts that are both not similar to ``a``, ``edits`` for one that is and one that is not.
    """
    for batch in batches:
        for at in range(0, len(batch), 512):
            rows = batch.iloc[at:at + 512]
            apart = [np.setxor1d(a, b, assume_unique=True) for a, b in zip(rows["bag_a"], rows["bag_b"])]
            sizes = np.array([len(x) for x in apart])
            total = rows["bag_a"].map(len).values + rows["bag_b"].map(len).values
            similar = (total - sizes) >= SIMILARITY * (total + sizes)
            # Distances add up: a text further off is not similar to any copy of a.
            close = (total - sizes) >= (2 * SIMILARITY - 1 - 1e-9) * (total + sizes)
            edits = [_telling_edits(x, np.isin(x, b, assume_unique=True)) if same else x if near else x[:0]
                     for x, b, same, near in zip(apart, rows["bag_b"], similar, close)]
            bands = [np.zeros(0, dtype=np.int64)] * len(rows)
            others = np.flatnonzero(~similar)
            if len(others):
                items = np.concatenate([apart[i] for i in others]).astype(np.int64).view(np.uint64)
                earliest = signatures(np.repeat(np.arange(len(others)), sizes[others]), items,
                                      np.ones(len(items), dtype=np.int64), len(others), REST_BANDS * REST_ROWS_PER_BAND)
                for i, found in zip(others, band_hashes(earliest, REST_BANDS)):
                    bands[i] = found
            yield pd.DataFrame({"a": rows["a"].values, "b": rows["b"].values, "similar": similar,
                                "bands": bands, "edits": edits})


def _compared(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    left = bags.select(F.col("content").alias("a"), F.col("bag").alias("bag_a"))
    right = bags.select(F.col("content").alias("b"), F.col("bag").alias("bag_b"))
    return pairs.join(right, "b").join(left, "a").mapInPandas(
        _compare, "a binary, b binary, similar boolean, bands array<long>, edits array<long>")


def _may_be_similar(one: str, other: str) -> Column:
    """Whether two bags can be similar, by their numbers of items and their sketches alone."""
    differing = F.zip_with(f"{one}sketch", f"{other}sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differing, F.lit(0), lambda total, x: total + x)
    total = F.col(f"{one}items") + F.col(f"{other}items")
    return total - apart >= SIMILARITY * (total + apart)


def _similar(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    left = bags.select(F.col("content").alias("a"), F.col("bag").alias("bag_a"))
    right = bags.select(F.col("content").alias("b"), F.col("bag").alias("bag_b"))
    shared = F.size(F.array_intersect("bag_a", "bag_b"))
    return (pairs.join(right, "b").join(left, "a")
            .where(shared >= SIMILARITY * (F.size("bag_a") + F.size("bag_b") - shared)).select("a", "b"))


def _sides() -> Column:
    """3 for a group that has texts to compare: in the group of an edit, both copies and others."""
    return F.bit_or(F.when(F.col("copy"), 1).when(~F.col("copy"), 2).otherwise(3)).alias("sides")


def _open_groups(members: DataFrame, components: DataFrame, tasks: int) -> DataFrame:
    """Members of the groups (``band``) that still hold more than one component."""
    placed = (members.drop("component", "size", "best").join(components.withColumnRenamed("node", "content"), "content", "left")
              .withColumn("component", F.coalesce("component", "content")))
    of = F.xxhash64("component")
    sizes = placed.groupBy("band").agg(F.count("*").alias("size"), F.min(of).alias("low"), F.max(of).alias("high"),
                                       F.max(F.xxhash64("content")).alias("best"), _sides())
    wanted = sizes.where("low != high and sides = 3").select("band", "size", "best")
    return reliable_checkpoint(placed.join(wanted, "band").coalesce(tasks))


def _components(groups: DataFrame, bags: DataFrame, tasks: int) -> DataFrame:
    """Components of similar contents among those that share a band.

    ``groups`` has ``band``, ``content`` and ``size`` (members of the band value).

    First every group compares its members with one of them, the one that meets most
    others. That links most copies with their original. Two texts that are similar to
    each other but not to the compared one share a good part of their differences from
    it, so its members are banded once more by these differences: a large group of
    texts that are alike, but not similar enough, falls apart. A text that is similar to a
    copy of the compared one, but not to that one itself, shares an edit with the copy;
    in the groups of an edit, copies (``copy``) are only compared with other texts.

    The smaller groups compare in turns: 64 members with all those that are not
    connected with them yet, and 64 times as many in the next turn. A compared member is
    done, and so is a group with one component left. Components are worked out anew once the
    links found since could close a good part of the groups, and at the end.
    """
    centre = groups.groupBy("content").agg(F.sum("size").alias("meets"))
    pivots = (groups.join(centre, "content").groupBy("band")
              .agg(F.max(F.struct("meets", "content")).alias("pivot")).select("band", F.col("pivot.content").alias("a")))
    pairs = groups.join(pivots, "band").where("a != content").select("a", F.col("content").alias("b")).distinct()
    compared = reliable_checkpoint(_compared(pairs, bags).coalesce(tasks))
    components = reliable_checkpoint(connected_components(compared.where("similar").select("a", "b")))
    edit = F.col("at") >= F.col("bands")
    rest = (compared.select("a", F.col("b").alias("content"), "similar", F.size("bands").alias("bands"),
                            F.posexplode(F.concat("bands", "edits")).alias("at", "value"))
            .select(F.xxhash64("a", "value", edit).alias("band"), "content", F.when(edit, F.col("similar")).alias("copy")))
    # Most differences are a text's own: those bands go before anything wider is shuffled.
    shared = rest.groupBy("band").agg(F.count("*").alias("size"), _sides()).where("size > 1 and sides = 3").select("band")
    wanted = rest.join(shared, "band", "left_semi")
    members, turn, links = _open_groups(wanted, components, tasks), 64, None
    # Folded sketches go along, so that few pairs that can't be similar leave the join.
    folded = F.transform(F.sequence(F.lit(0), F.lit(FOLDED_WORDS - 1)), lambda i: reduce(
        lambda a, b: a.bitwiseXOR(b), [F.get("sketch", i + at) for at in range(0, SKETCH_WORDS, FOLDED_WORDS)]))
    sketches = bags.select("content", F.size("bag").alias("items"), folded.alias("sketch"))
    members = reliable_checkpoint(members.join(sketches, "content").coalesce(tasks))
    while left := members.count():
        drawn = F.pmod(F.xxhash64("content", F.lit(turn)), F.col("size")) < turn - 1
        marked = members.withColumn("pivot", (F.xxhash64("content") == F.col("best")) | drawn)
        pivots = marked.where("pivot").select("band", F.col("content").alias("a"), F.col("component").alias("of"),
                                              F.col("copy").alias("of_copy"), F.col("items").alias("of_items"),
                                              F.col("sketch").alias("of_sketch"))
        pairs = (marked.join(pivots, "band")
                 .where(F.coalesce(F.col("copy") != F.col("of_copy"), F.lit(True)))
                 .where((F.col("of") != F.col("component")) & (~F.col("pivot") | (F.col("a") < F.col("content"))))
                 .where(_may_be_similar("", "of_"))
                 .select("a", F.col("content").alias("b")).distinct())
        found = reliable_checkpoint(_similar(pairs, bags).coalesce(tasks))
        links = found if links is None else links.union(found)
        if links.count() > CLOSING_LINKS * left:
            components, links = reliable_checkpoint(connected_components(components.toDF("a", "b").union(links))), None
        members = _open_groups(marked.where("not pivot"), components, tasks)
        turn *= 64
    if links is not None and not links.isEmpty():
        components = reliable_checkpoint(connected_components(components.toDF("a", "b").union(links)))
    return components


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class of near duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two documents
    are linked if the weighted Jaccard index of their five-word shingles is 0.8 or
    more, and linked documents share a class, also by way of others. Case and
    punctuation do not count. A document without words is a class of its own.

    Returns one row for each row of ``docs``: ``doc_id``, ``text_hash`` (of the text as
    it stands), ``class_id`` (the doc_id of one document of the class) and
    ``keeper`` (true for the rows of that document).
    """
    limit_batches(docs.sparkSession)
    narrow = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    signed = reliable_checkpoint(narrow.mapInPandas(
        _sign, "doc_id long, text_hash long, content binary, bands array<long>"))
    tasks = 1 + signed.count() // DOCUMENTS_PER_TASK
    row = F.struct("doc_id", "text_hash")
    contents = reliable_checkpoint(
        signed.where("content is not null").groupBy("content")
        .agg(F.coalesce(F.min(F.when(F.col("doc_id").isNotNull(), row)), F.min(row)).alias("first"),
             F.first("bands").alias("bands")).coalesce(tasks))
    banded = contents.select("content", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = reliable_checkpoint(banded.join(sizes, "band").coalesce(tasks))
    if members.isEmpty():
        classes = contents.select("content", "first")
    else:
        wanted = contents.join(members.select("content").distinct(), "content").select(
            "content", F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
        same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
        texts = narrow.join(wanted, same).select("content", "text")
        bags = reliable_checkpoint(texts.mapInPandas(_bags, "content binary, bag array<long>, sketch array<long>")
                                   .dropDuplicates(["content"]).coalesce(tasks))
        roots = _components(members, bags, tasks).join(
            contents.select(F.col("content").alias("component"), F.col("first").alias("root")), "component")
        classes = contents.join(roots.withColumnRenamed("node", "content"), "content", "left").select(
            "content", F.coalesce("root", "first").alias("first"))
    found = signed.select("doc_id", "text_hash", "content").join(classes, "content", "left")
    own = F.col("content").isNull()
    return found.select(
        "doc_id", "text_hash", F.when(own, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        (own | (F.struct("doc_id", "text_hash").eqNullSafe(F.col("first")))).alias("keeper"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each class of near duplicates, with all its columns.

    Of rows that repeat the kept document, one stays.
    """
    kept = near_duplicate_classes(docs).where("keeper").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_hash")).distinct()
    marked = docs.withColumns({"_row_id": F.col("doc_id"), "_row_hash": F.xxhash64("text")})
    same = F.col("_row_id").eqNullSafe(F.col("_kept_id")) & (F.col("_row_hash") == F.col("_kept_hash"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["_row_id", "_row_hash"]).drop("_row_id", "_row_hash")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document of the corpus, to keep one of each class."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return near_duplicate_classes(docs).select("doc_id", "class_id", "keeper")
