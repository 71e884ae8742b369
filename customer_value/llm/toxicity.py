"""Score toxic passages: maximum-scoring segments over the log-odds of words.

A word's score is its log-odds between toxic and clean texts under a Dirichlet prior
that follows the whole corpus, less a small cost. Inflected forms count together too. All segments whose sum cannot grow
are found in one scan. Extreme-value statistics say how much a text's segments exceed
what clean words would reach by chance in a text of its length, and a logistic curve
turns that evidence into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from customer_value.llm.words import WordBlock, limit_batches, word_blocks
from customer_value.session import reliable_checkpoint
from customer_value.sources.readers import table_path

BUCKETS = 1 << 22
#: Inflected and compound words share this many bytes with the word that they come from.
BEGINNING = 5
#: Labelled texts of each class to learn from, as an expected number.
SAMPLE_PER_CLASS = 20_000
#: A toxic word follows at least so many different words. One that was only copied does not.
CONTEXTS = 5
#: How sure a word's log-odds must be to pass one, in standard errors; and what other words cost a segment.
SURE = 3.0
COST = 0.15


def _forms(texts: pd.Series) -> Iterator[tuple[WordBlock, tuple[np.ndarray, np.ndarray]]]:
    """Blocks of words with two buckets for each word: of the whole word and of its beginning."""
    for whole, begun in zip(word_blocks(texts), word_blocks(texts, BEGINNING)):
        yield whole, ((whole.hashes >> np.uint64(42)).astype(np.int64),
                      (begun.hashes >> np.uint64(20)).astype(np.int64) & (BUCKETS - 1))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts that hold each word, over all texts and over those of each class.

    ``contexts`` has one of 64 bits for each word that came before it in a toxic text.
    """
    counts, contexts = np.zeros((3, BUCKETS), dtype=np.int32), np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        toxic = batch["toxic"].fillna(-1).values.astype(np.int64)
        for block, forms in _forms(batch["text"]):
            before = np.append(np.uint64(0), block.hashes[:-1])
            before[block.offsets[:-1][np.diff(block.offsets) > 0]] = 0
            text = block.text_of_word
            marked = toxic[block.first + text] == 1
            for buckets in forms:
                keys = np.unique(text * BUCKETS + buckets)
                word, label = keys % BUCKETS, toxic[block.first + keys // BUCKETS]
                for row, chosen in enumerate((word, word[label == 0], word[label == 1])):
                    np.add.at(counts[row], chosen, 1)
                np.bitwise_or.at(contexts, buckets[marked], np.int64(1) << (before[marked] & np.uint64(63)).astype(np.int64))
    seen = np.flatnonzero(counts[0])
    yield pd.DataFrame({"word": seen, "n": counts[0][seen], "clean": counts[1][seen], "toxic": counts[2][seen],
                        "contexts": contexts[seen]})


def segments(places: list[int], values: list[float], cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal segments of a text, in linear time: first word, last word, score.

    ``places`` and ``values`` are the words with a positive score; every other word costs
    ``cost``. No segment can gain by growing, and none holds a better one.
    """
    found: list[list] = []  # first, last, sum before, sum after, nearest earlier segment with a smaller sum before
    total, last = 0.0, -1
    for place, value in zip(places, values):
        total -= cost * (place - last - 1)
        new = [place, place, total, total + value, -1]
        total, last = new[3], place
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= new[2]:
                at = found[at][4]
            new[4] = at
            if at < 0 or found[at][3] >= new[3]:
                found.append(new)
                break
            new[0], new[2] = found[at][0], found[at][2]
            del found[at:]
    return [(a, b, after - before) for a, b, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Word scores, the decay rate of chance segments, and the logistic curve."""

    scores: np.ndarray
    rate: float
    curve: tuple[float, float] = (-2.0, 1.0)

    def evidence(self, texts: pd.Series) -> np.ndarray:
        """Evidence of each text's segments together; 0 for texts with no more than chance gives."""
        out = np.zeros(len(texts))
        for block, (whole, begun) in _forms(texts):
            values = np.maximum(self.scores[whole], self.scores[begun])
            at = np.flatnonzero(values > 0)
            cuts = np.searchsorted(at, block.offsets)
            for i in np.flatnonzero(np.diff(cuts)):
                mine = at[cuts[i]:cuts[i + 1]]
                found = segments((mine - block.offsets[i]).tolist(), values[mine].tolist())
                length = block.offsets[i + 1] - block.offsets[i]
                # Each segment pays for the places where chance could have put it.
                best, total = 0.0, 0.0
                for k, score in enumerate(sorted((s for _, _, s in found), reverse=True), 1):
                    total += self.rate * score - np.log(length / k)
                    best = max(best, total)
                out[block.first + i] = best
        return out

    def predict(self, texts: pd.Series) -> pd.Series:
        a, b = self.curve
        return pd.Series(1 / (1 + np.exp(-np.clip(a + b * self.evidence(texts), -50, 50))))


def _decay_rate(scores: np.ndarray, chance: np.ndarray) -> float:
    """The positive rate at which the mean of exp(rate * score) over clean words is one.

    ``scores`` are those of toxic words, ``chance`` how often each is met in clean texts.
    """
    low, high = 1e-3, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (1 - chance.sum()) * np.exp(-middle * COST) + (chance * np.exp(np.minimum(middle * scores, 600))).sum()
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature, slightly held to a slope of one.

    Newton steps are halved until they lower the loss: where evidence separates the
    classes well, whole steps would leap away from the minimum.
    """
    z, start = np.column_stack((np.ones(len(x)), x)), np.array([-2.0, 1.0])
    hold = np.array([1e-3, 1.0])

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, np.where(y == 1, -1, 1) * (z @ w)).sum() + (hold * (w - start) ** 2).sum() / 2

    w, now = start, loss(start)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -500, 500)))
        step = np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + np.diag(hold), z.T @ (p - y) + hold * (w - start))
        while (new := loss(w - step)) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        if new >= now - 1e-9 * abs(now):
            break
        w, now = w - step, new
    return float(w[0]), float(max(w[1], 0.0))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The prior counts every text. Of the labels, about ``SAMPLE_PER_CLASS`` of each class are
    drawn by the hash of the doc_id, so their table is small enough for every task. Only
    words of the toxic ones come to the driver.
    """
    limit_batches(docs.sparkSession)
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"])
    sizes = dict(labels.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, min(1.0, SAMPLE_PER_CLASS / sizes.get(1, 1))).otherwise(
        min(1.0, SAMPLE_PER_CLASS / sizes.get(0, 1)))
    drawn = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))
    marked = docs.select("doc_id", "text").join(drawn, "doc_id", "left").select("text", "toxic")
    counted = reliable_checkpoint(
        marked.mapInPandas(_count, "word int, n long, clean long, toxic long, contexts long").groupBy("word").agg(
            *[F.sum(c).alias(c) for c in ("n", "clean", "toxic")], F.bit_count(F.bit_or("contexts")).alias("contexts")))
    n, clean, toxic = (x or 0 for x in counted.agg(F.sum("n"), F.sum("clean"), F.sum("toxic")).first())
    words = counted.where(F.col("contexts") >= CONTEXTS).toPandas()
    # The prior follows the whole corpus and weighs as much as the smaller class.
    total = max(min(clean, toxic), 1)
    prior = words["n"].values / max(n, 1) * total
    in_toxic, in_clean = words["toxic"].values + prior, words["clean"].values + prior
    odds = np.log(in_toxic / (toxic + total)) - np.log(in_clean / (clean + total))
    sure = (odds - 1) / np.sqrt(1 / in_toxic + 1 / in_clean) > SURE
    scores = np.full(BUCKETS, -COST, dtype=np.float32)
    scores[words["word"].values[sure]] = odds[sure] - COST
    chance = (words["clean"].values[sure] + 1 / max(1, sure.sum())) / (clean + 1)
    model = ToxicityModel(scores, _decay_rate(odds[sure] - COST, chance))

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "evidence": model.evidence(batch["text"])})

    known = marked.where("toxic is not null").mapInPandas(evidence, "toxic int, evidence double").toPandas()
    if known["toxic"].nunique() == 2:
        model.curve = _fit_curve(known["evidence"].values, known["toxic"].values)
    return model


def toxicity(text: str, model: ToxicityModel):
    """Score column, 0 to 1, for the text column of that name; null and empty texts score low."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return model.predict(texts)

    return score(F.col(text))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    ``held_out`` marks the documents whose labels were not learned from.
    """
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
