"""Find benchmark passages in documents, also reworded ones, by latent semantic retrieval.

Documents are cut into overlapping passages of 32 words. A randomised singular value
decomposition of the TF-IDF matrix of all passages gives a latent space of 48 places.
Passages near a benchmark item in that space are candidates if they share enough rare
words with it. So is every passage that holds as many words of a part of an item as a
reworded copy keeps, however short the item and however often it is copied. Candidates are
compared word by word: the longest common subsequence and the item's answer decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, functions as F

from customer_value.llm.words import limit_batches, word_blocks
from customer_value.session import reliable_checkpoint
from customer_value.sources.readers import table_path

STRIDE = 16
PASSAGE = 2 * STRIDE
TERM_BITS = 13
PLACES = 48
#: Terms in more than this share of all passages say little, and weigh next to nothing.
COMMON_TERM = 0.02
NEAR = 0.5
#: Share of the rarity of a passage's or item's words that both must have for a closer look.
COMMON = 0.35
#: Share of an item's words, in order, that a copy holds; and a reworded copy that has the answer too.
COPIED = 0.75
REWORDED = 0.55
#: Items with fewer words stand in ordinary texts too, so finding them says nothing.
LEAST_WORDS = 8
#: Words in more than this share of all item parts are counted together.
OFTEN = 0.02
#: Benchmark items compared in one pass over the documents.
ITEMS_PER_PASS = 1024


def _words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block in word_blocks(batch["text"]):
            words = (block.hashes >> np.uint64(32)).astype("<u4")
            rows = batch.iloc[block.first:block.first + len(block.offsets) - 1]
            yield pd.DataFrame({"doc_id": rows["doc_id"].values, "text_hash": rows["text_hash"].values,
                                "words": [words[a:b].tobytes() for a, b in zip(block.offsets, block.offsets[1:])]})


def _chunks(batch: pd.DataFrame, overlap: int = STRIDE) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of about 16,000 words: first row, words, where each chunk of a stride begins, and its row."""
    waiting, size, first = [], 0, 0

    def piece():
        lengths = np.array([len(w) for w in waiting])
        counts = -(-lengths // STRIDE)
        row = np.repeat(np.arange(len(waiting)), counts)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        return first, np.concatenate(waiting), (np.cumsum(lengths) - lengths)[row] + inner * STRIDE, row

    for i, data in enumerate(batch["words"]):
        words = np.frombuffer(data, dtype="<u4")
        for at in range(0, max(1, len(words)), 1 << 14):
            # A long text goes on with the last words of the piece before it.
            part = words[max(0, at - overlap):at + (1 << 14)]
            if waiting and (at or size + len(part) > 1 << 14):
                yield piece()
                waiting, size = [], 0
            if not waiting:
                first = i
            waiting.append(part)
            size += len(part)
    if size:
        yield piece()


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Passages that hold each term; passages do not overlap here."""
    total, passages = np.zeros(1 << TERM_BITS, dtype=np.int64), 0
    for batch in batches:
        words = np.frombuffer(b"".join(batch["words"]), dtype="<u4")
        if len(words):
            keys = np.unique((np.arange(len(words)) // PASSAGE << TERM_BITS) | (words >> (32 - TERM_BITS)))
            total += np.bincount(keys & ((1 << TERM_BITS) - 1), minlength=len(total))
            passages += -(-len(words) // PASSAGE)
    yield pd.DataFrame({"term": np.arange(-1, len(total)), "n": np.concatenate(([passages], total))})


def _gram_times(idf: np.ndarray, probe: np.ndarray):
    """Rows of (A' A) times ``probe``, where A holds the TF-IDF weights of a partition's passages."""
    weighted, faint = (idf[:, None] * probe).astype(np.float32), 0.03 * idf.max()

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(probe.shape)
        for batch in batches:
            for _, words, starts, _ in _chunks(batch):
                terms = (words >> (32 - TERM_BITS)).astype(np.uint16)
                owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
                telling = np.flatnonzero(idf[terms] > faint)
                if not len(telling):
                    continue
                terms, owner = terms[telling], owner[telling]
                begins = np.diff(owner, prepend=-1) > 0
                seen = np.add.reduceat(weighted[terms], np.flatnonzero(begins), axis=0)
                owner = np.cumsum(begins) - 1
                order = np.argsort(terms, kind="stable")
                ordered = terms[order]
                first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
                total[ordered[first]] += np.add.reduceat(seen[owner[order]], first, axis=0)
        yield pd.DataFrame({"term": np.arange(len(total)), "part": list(total * idf[:, None])})

    return multiply


def latent_terms(words: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Latent position of each term, the mean position of a stride, and the weight and rarity of each term.

    Two passes over all passages: one counts terms, one multiplies their TF-IDF matrix
    with a random probe. What reaches the driver has one row a term, whatever the input.
    """
    counted = dict(words.mapInPandas(_term_counts, "term int, n long").groupBy("term").agg(F.sum("n")).collect())
    passages, n = max(1, counted.pop(-1, 1)), np.zeros(1 << TERM_BITS)
    n[list(counted)] = list(counted.values())
    rarity = np.log((1 + passages) / (1 + n))
    idf = np.maximum(rarity + np.log(COMMON_TERM), 0.02 * rarity)
    probe = np.random.Generator(np.random.PCG64(13)).standard_normal((len(n), PLACES))
    # Each task sends one row a term, so their number follows the cluster's cores, not the input.
    few = words.coalesce(4 * words.sparkSession.sparkContext.defaultParallelism)
    product = (few.mapInPandas(_gram_times(idf, probe), "term int, part array<double>")
               .groupBy("term").agg(vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("row")))
    matrix = np.zeros(probe.shape)
    for term, row in product.collect():
        matrix[term] = row
    basis, strength, _ = np.linalg.svd(matrix, full_matrices=False)
    # All directions weigh alike, else the strongest ones, language and common words, hide the rest.
    even = basis / np.sqrt(np.maximum(strength, strength[:1] * 1e-9 + 1e-12))
    places = (idf[:, None] * even * 1e3).astype(np.float32)
    return places, (n / passages) @ places / (PASSAGE // STRIDE), idf.astype(np.float32), rarity


def common_words(item: np.ndarray, region: np.ndarray) -> int:
    """Length of the longest common subsequence, by one big-integer step for each word."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for word in region.tolist():
        if word in masks:
            hit = row & masks[word]
            row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class _SharedWords:
    """Find the passages that hold as many words of a part of an item as a reworded copy keeps.

    Items are cut into equal parts of one to two strides. A copy that keeps a share of an
    item's words keeps that share of at least one part, and three strides hold a copy of the
    part whole, with room for added words.
    """

    def __init__(self, texts: list[np.ndarray], known: np.ndarray, rarity: np.ndarray):
        parts = [(k, part) for k, text in enumerate(texts) for part in np.array_split(text, max(1, len(text) // STRIDE))]
        self.item = np.array([k for k, _ in parts])
        self.kept = np.array([np.ceil(REWORDED * len(part) - 1e-9) for _, part in parts], dtype=np.float32)
        self.times = np.zeros((len(known), len(parts)), dtype=np.float32)
        for i, (_, part) in enumerate(parts):
            np.add.at(self.times[:, i], np.searchsorted(known, part), 1)
        self.rarity = rarity[known >> (32 - TERM_BITS)]
        self.telling = COMMON * (self.rarity @ self.times)
        # Words of many parts are counted by a matrix product, the others one by one.
        often = (self.times > 0).sum(axis=1) > OFTEN * len(parts)
        self.column = np.where(often, np.cumsum(often) - 1, -1)
        self.of_often = self.times[often]
        word, self.owner = np.nonzero(self.times * ~often[:, None])
        self.count = self.times[word, self.owner]
        self.begin = np.searchsorted(word, np.arange(len(known) + 1))

    def passages(self, number: np.ndarray, starts: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First stride and item of each match; ``number`` has the place of each word in ``known``, or -1."""
        strides, parts = len(starts), len(self.item)
        stride = np.repeat(np.arange(strides), np.diff(np.append(starts, len(number))))[number >= 0]
        word = number[number >= 0]
        often = self.column[word] >= 0
        holds = np.zeros((strides, len(self.of_often)), dtype=np.float32)
        holds[stride[often], self.column[word[often]]] = 1
        stride, word = stride[~often], word[~often]
        times = self.begin[word + 1] - self.begin[word]
        at = np.arange(times.sum()) + np.repeat(self.begin[word] - (np.cumsum(times) - times), times)
        held = np.bincount(np.repeat(stride, times) * parts + self.owner[at], self.count[at], strides * parts)
        held = held.astype(np.float32).reshape(strides, parts)
        total, within = held.copy(), holds.copy()
        for ahead in (1, 2):
            same = (row[ahead:] == row[:-ahead])[:, None]
            total[:-ahead] += held[ahead:] * same
            np.maximum(within[:-ahead], holds[ahead:] * same, out=within[:-ahead])
        total += within @ self.of_often
        near, part = np.divmod(np.flatnonzero(total >= self.kept), parts)
        ends = np.append(starts, len(number))[np.minimum(near + 3, np.searchsorted(row, row[near], side="right"))]
        whole = np.zeros(len(near), dtype=bool)
        for i, (a, b, p) in enumerate(zip(starts[near].tolist(), ends.tolist(), part.tolist())):
            shared = np.unique(number[a:b])
            shared = shared[shared >= 0]
            times = self.times[shared, p]
            whole[i] = times.sum() >= self.kept[p] and times @ self.rarity[shared] >= self.telling[p]
        return near[whole], self.item[part[whole]]


def _search(items: list[tuple[int, np.ndarray, np.ndarray]], places: np.ndarray, mean: np.ndarray, idf: np.ndarray,
            term_rarity: np.ndarray):
    """Compare all passages with ``items``: number, words, and words of the answer."""
    cuts = [(k, words[a:a + PASSAGE]) for k, (_, words, _) in enumerate(items)
            for a in range(0, max(1, len(words) - STRIDE), STRIDE)]
    item_of = np.array([k for k, _ in cuts])
    queries = _unit(np.array([places[w >> (32 - TERM_BITS)].sum(axis=0) - mean * len(w) / STRIDE for _, w in cuts])).T
    queries = np.ascontiguousarray(queries, dtype=np.float32)
    known = np.unique(np.concatenate([words for _, words, _ in items]))
    holds = np.zeros((len(items), len(known)), dtype=bool)
    for k, (_, words, _) in enumerate(items):
        holds[k, np.searchsorted(known, words)] = True
    rarity = np.array([idf[words >> (32 - TERM_BITS)].sum() for _, words, _ in items])
    # A copy across the end of a piece is whole in the next one, also if words were added.
    overlap = PASSAGE + 2 * max(len(words) for _, words, _ in items)
    by_words = _SharedWords([words for _, words, _ in items], known, term_rarity)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[int, int], float] = {}
            for first, words, starts, row in _chunks(batch, overlap):
                ends = np.append(starts[1:], len(words))
                sums = np.add.reduceat(places[words >> (32 - TERM_BITS)], starts, axis=0)
                sums -= (ends - starts)[:, None] / STRIDE * mean.astype(np.float32)
                joined = np.append(row[1:] == row[:-1], False)
                sums[:-1] += sums[1:] * joined[:-1, None]
                near, cut = np.nonzero(_unit(sums) @ queries >= NEAR)
                near, item = np.divmod(np.unique(near * len(items) + item_of[cut]), len(items))
                stops = np.where(joined, np.append(ends[1:], len(words)), ends)
                at_word = starts[near][:, None] + np.arange(PASSAGE)
                inside = at_word < stops[near][:, None]
                at_word = np.minimum(at_word, len(words) - 1)
                number = np.minimum(np.searchsorted(known, words), len(known) - 1)
                weight = idf[words >> (32 - TERM_BITS)]
                shared = np.where(known[number] == words, weight, 0)[at_word] * (holds[item[:, None], number[at_word]] & inside)
                enough = shared.sum(axis=1) >= COMMON * np.minimum((weight[at_word] * inside).sum(axis=1), rarity[item])
                begins = np.searchsorted(row, np.arange(row[-1] + 2))
                held = by_words.passages(np.where(known[number] == words, number, -1), starts, row)
                near, item = np.append(near[enough], held[0]), np.append(item[enough], held[1])
                for at, k in sorted(set(zip(near.tolist(), item.tolist()))):
                    key = (first + int(row[at]), k)
                    _, text, answer = items[k]
                    low = max(starts[begins[row[at]]], starts[at] - len(text))
                    high = min(ends[begins[row[at] + 1] - 1], starts[at] + PASSAGE + len(text))
                    region = words[low:high]
                    share = common_words(text, region) / len(text)
                    if share >= COPIED or share >= REWORDED and common_words(answer, region) == len(answer):
                        found[key] = max(found.get(key, 0.0), share)
            rows = batch.iloc[[r for r, _ in found]]
            yield pd.DataFrame({"doc_id": rows["doc_id"].values, "text_hash": rows["text_hash"].values,
                                "item_id": [items[k][0] for _, k in found], "share": list(found.values())})

    return search


def _as_words(text: str | None) -> np.ndarray:
    return (next(word_blocks([text])).hashes >> np.uint64(32)).astype(np.uint32)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain, whole or reworded.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text`` and may
    have ``answer``; without it the item's last sentence of three words or more counts as
    its answer. Null texts and items of fewer than eight words match nothing, and repeated rows
    are reported again.

    Returns ``doc_id``, ``text_hash``, ``item_id`` and ``share``, the part of the item's words found
    in order.
    """
    limit_batches(docs.sparkSession)
    spark = docs.sparkSession
    schema = "doc_id long, text_hash long, words binary"
    words = reliable_checkpoint(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
                                .mapInPandas(_words, schema))
    terms = latent_terms(words)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).where("text is not null").distinct()
    passes = -(-items.count() // ITEMS_PER_PASS)
    leaks = spark.createDataFrame([], "doc_id long, text_hash long, item_id long, share double")
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        chosen = []
        for item_id, text, given in part.collect():
            ends = [s for s in re.split(r"[.!?]\s*", text) if len(s.split()) >= 3]
            chosen.append((item_id, _as_words(text), _as_words(given or (ends[-1] if ends else text))))
        chosen = [c for c in chosen if len(c[1]) >= LEAST_WORDS]
        if chosen:
            leaks = leaks.union(words.mapInPandas(_search(chosen, *terms), leaks.schema))
    return leaks


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaks = reliable_checkpoint(find_leaks(docs, benchmark).select(
        F.col("doc_id").alias("_leak_id"), F.col("text_hash").alias("_leak_hash")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_leak_id")) & (F.xxhash64("text") == F.col("_leak_hash"))
    return docs.join(leaks, same, "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, to be kept out of training data."""
    leaks = find_leaks(spark.read.parquet(table_path(base_dir, "documents")),
                       spark.read.parquet(table_path(base_dir, "benchmark")))
    return leaks.select("doc_id", "item_id", "share")
