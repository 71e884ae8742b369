"""Language identification: the family first, then the language within it.

Texts are frequencies of hashed byte trigrams. One linear support vector machine for
each pair of families picks the family, and one for each pair of its languages picks
the language, so closely related languages have a border of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from customer_value.llm.words import limit_batches
from customer_value.sources.readers import table_path

# Language families by ISO 639-1 code. A code that is missing is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl nn nb no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "indic": "bn gu hi mr ne pa sa si ur",
    "turkic": "az kk ky tr uz",
    "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

UNKNOWN = "und"
BUCKETS = 4096
BLOCK = 1 << 20
#: Labelled texts of each language that the machines are fitted on, as an expected number.
SAMPLE_PER_LANGUAGE = 400

_TABLES = np.random.Generator(np.random.PCG64(11)).integers(0, BUCKETS, (3, 256), dtype=np.uint16)
_PLAIN = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _trigrams(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of trigram numbers: first text, numbers, and where each text begins."""
    def block():
        codes = np.frombuffer(b"".join(waiting), dtype=np.uint8)
        grams = _TABLES[0][codes[:-2]] ^ _TABLES[1][codes[1:-1]] ^ _TABLES[2][codes[2:]]
        return first, grams, np.minimum(np.cumsum([0] + [len(w) for w in waiting[:-1]]), len(grams) - 1)

    waiting, size, first = [], 0, 0
    for i, text in enumerate(texts):
        data = b" " + text.lower().encode("utf-8", "replace").translate(_PLAIN) + b"  "
        for at in range(0, len(data) - 2, BLOCK):  # every piece has a trigram of its own
            if waiting and (at or size + len(data) > BLOCK):
                yield block()
                waiting, size = [], 0
            if not waiting:
                first = i
            waiting.append(data[at:at + BLOCK + 2])
            size += len(waiting[-1])
    if waiting:
        yield block()


@dataclass
class PairMachines:
    """Linear machines for all pairs of ``labels``; positive means the first of the pair."""

    labels: list[str]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, truth: np.ndarray) -> PairMachines:
        labels = sorted(set(truth))
        fitted = [_fit_machine(features[(truth == a) | (truth == b)], np.where(truth == a, 1.0, -1.0)[(truth == a) | (truth == b)])
                  for a, b in combinations(labels, 2)]
        return cls(labels, np.array([w for w, _ in fitted]).reshape(len(fitted), features.shape[1]).T,
                   np.array([b for _, b in fitted]))

    def vote(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winner of each row and how sure its closest duel is, from 0 to 1."""
        wins = np.zeros((len(margins), len(self.labels)))
        closest = np.full(wins.shape, np.inf)
        for k, (i, j) in enumerate(combinations(range(len(self.labels)), 2)):
            m = margins[:, k]
            wins[:, i] += (m >= 0) + np.tanh(m) * 1e-3
            wins[:, j] += (m < 0) - np.tanh(m) * 1e-3
            closest[:, i], closest[:, j] = np.minimum(closest[:, i], m), np.minimum(closest[:, j], -m)
        best = wins.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * np.clip(closest[np.arange(len(best)), best], -50, 50)))


def _largest_stretch(z: np.ndarray, steps: int = 30) -> float:
    """Largest singular value of ``z``, by power iteration."""
    v = np.ones(z.shape[1], dtype=z.dtype)
    for _ in range(steps):
        v = z.T @ (z @ (v / np.linalg.norm(v)))
    return float(np.sqrt(np.linalg.norm(v)))


def _fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Squared-hinge machine by accelerated gradient steps, classes weighted alike."""
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-4
    z = np.ones((len(x), x.shape[1] + 1), dtype=x.dtype)
    np.subtract(x, centre, out=z[:, :-1])
    z[:, :-1] /= spread * np.sqrt(x.shape[1], dtype=x.dtype)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * cost
    share, y = share.astype(x.dtype), y.astype(x.dtype)
    # The iteration comes near the largest value from below, hence the allowance.
    rate = x.dtype.type(1 / (2.2 * _largest_stretch(z * np.sqrt(share)[:, None]) ** 2 + 1e-2))
    w = ahead = np.zeros(z.shape[1], dtype=x.dtype)
    for step in range(steps):
        short = np.maximum(0, 1 - y * (z @ ahead))
        new = ahead - rate * (1e-2 * ahead - 2 * z.T @ (share * y * short))
        ahead, w = new + step / (step + 3) * (new - w), new
    weights = w[:-1].astype(float) / spread / np.sqrt(x.shape[1])
    return weights, w[-1] - weights @ centre


@dataclass
class LanguageModel:
    families: PairMachines | None
    members: list[PairMachines]

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language and certainty of each text; ``und`` and 0 for null and for texts without a letter."""
        known = np.array([isinstance(t, str) and any(map(str.isalpha, t)) for t in texts], dtype=bool)
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=range(len(texts)))
        if not known.any() or self.families is None:
            return out
        machines = [self.families, *self.members]
        weights = np.hstack([m.weights for m in machines])
        sums, grams = np.zeros((known.sum(), weights.shape[1])), np.zeros(known.sum())
        for first, numbers, starts in _trigrams(list(texts[known])):
            at = slice(first, first + len(starts))
            for k in range(weights.shape[1]):
                sums[at, k] += np.add.reduceat(weights[:, k][numbers], starts)
            grams[at] += np.diff(np.append(starts, len(numbers)))
        margins = sums / np.maximum(grams, 1)[:, None] + np.concatenate([m.biases for m in machines])
        cuts = np.cumsum([m.weights.shape[1] for m in machines])
        family, sure = self.families.vote(margins[:, :cuts[0]])
        lang, score = np.empty(len(family), dtype=object), sure.copy()
        for f, machine in enumerate(self.members):
            rows = family == f
            best, inner = machine.vote(margins[rows, cuts[f]:cuts[f + 1]])
            lang[rows], score[rows] = np.array(machine.labels, dtype=object)[best], np.minimum(sure[rows], inner)
        out.loc[known, "lang"], out.loc[known, "score"] = lang, score
        return out


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = np.zeros((len(batch), BUCKETS), dtype=np.float32)
        for first, numbers, starts in _trigrams(list(batch["text"])):
            for i, part in enumerate(np.split(numbers, starts[1:])):
                counts[first + i] += np.bincount(part, minlength=BUCKETS)
        counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
        yield pd.DataFrame({"lang": batch["lang"].values, "features": [c.tobytes() for c in counts]})


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit the machines on a sample of ``labelled`` (``text`` and ``lang``).

    Rows without a language or text are left out. About ``SAMPLE_PER_LANGUAGE`` different texts
    of each language are drawn by their hash, so the sample has the same size on any corpus,
    however often a text is copied, and comes again in each run. Whole texts count.
    """
    limit_batches(labelled.sparkSession)
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    labelled = labelled.withColumn("hash", F.xxhash64("text"))
    sizes = dict(labelled.groupBy("lang").agg(F.approx_count_distinct("hash", 0.02)).collect())
    if not sizes:
        return LanguageModel(None, [])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))])
    drawn = F.pmod("hash", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    sample = labelled.where(drawn).dropDuplicates(["lang", "hash"]).orderBy("lang", "hash").mapInPandas(_features, "lang string, features binary").collect()
    truth = np.array([r["lang"] for r in sample], dtype=object)
    x = np.frombuffer(b"".join(r["features"] for r in sample), dtype=np.float32).reshape(-1, BUCKETS)
    if not len(truth):
        return LanguageModel(None, [])
    family = np.array([FAMILY_OF.get(lang, lang) for lang in truth], dtype=object)
    families = PairMachines.fit(x, family)
    return LanguageModel(families, [PairMachines.fit(x[family == f], truth[family == f]) for f in families.labels])


def identify_language(text: str, model: LanguageModel):
    """Column of ``lang`` and ``score`` for the text column of that name."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    # Spark would run a repeatable function once more for a filter on its result.
    return predict.asNondeterministic()(F.col(text))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the given labels.

    ``held_out`` marks the documents whose labels were not learned from, to measure accuracy.
    """
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify_language("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
