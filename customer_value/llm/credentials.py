"""Find credentials in texts: known forms by pattern, others by how random they look.

Two character models, one of random strings and one of ordinary identifiers, give the
chance of each character after the one before it. A long token whose characters are
much likelier under the first model is reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from customer_value.llm.words import limit_batches
from customer_value.sources.readers import table_path

#: Kinds in report order; the last comes from the character models.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
IDENTIFIER = re.compile(r"[A-Za-z0-9_]{8,}")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Documents that the character models learn from, as an expected number.
SAMPLE_DOCUMENTS = 20_000
#: A token counts if random strings explain it this much better (natural logarithm).
EVIDENCE = 12.0
REPLACEMENT = "[secret]"


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the known forms: start, number of the kind, end."""
    lower = text.lower()
    found = []
    if any(word in lower for word in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _outside(matches: Iterator[re.Match], spans: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """The matches, in order of their places, that overlap none of ``spans``; both are walked once."""
    spans, at, latest = sorted(spans), 0, 0
    for match in matches:
        while at < len(spans) and spans[at][0] < match.end():
            latest, at = max(latest, spans[at][2]), at + 1
        if match.start() >= latest:
            yield match


def _samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        samples, secret = [], []
        for text in batch["text"]:
            spans = known_spans(text)
            for start, kind, end in spans:
                samples.append(ASSIGN.match(text, start)[2] if kind == 0 else text[start:end])
                secret.append(True)
            words = {m[0] for m in _outside(IDENTIFIER.finditer(text), spans)}
            samples += words
            secret += [False] * len(words)
        yield pd.DataFrame({"sample": samples, "secret": secret})


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Secrets of known form and ordinary words from a hashed sample of the documents."""
    limit_batches(docs.sparkSession)
    docs = docs.select("text").where("text is not null")
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000
    return docs.where(drawn).mapInPandas(_samples, "sample string, secret boolean")


def fit_randomness(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each pair of ASCII characters, random against ordinary.

    ``samples`` has ``sample`` and ``secret`` (true for random strings). Repeated strings
    count once. Only the counts of character pairs come to the driver.
    """
    pairs = samples.distinct().select("secret", F.explode(F.expr(
        "transform(sequence(1, greatest(length(sample) - 1, 1)), i -> substring(sample, i, 2))")).alias("pair"))
    counts = np.zeros((2, 128, 128))
    for secret, pair, n in pairs.where(r"pair rlike '^[\\x00-\\x7f]{2}$'").groupBy("secret", "pair").count().collect():
        counts[int(secret), ord(pair[0]), ord(pair[1])] += n
    # Pairs that never came up are as likely as their second character is by itself.
    single = counts.sum(axis=1, keepdims=True) + 0.5
    chance = counts + 5 * single / single.sum(axis=2, keepdims=True)
    chance /= chance.sum(axis=2, keepdims=True)
    return np.log(chance[1] / chance[0])


def secret_spans(text: str | None, ratio: np.ndarray) -> list[tuple[int, int, int]]:
    """All spans of one text: start, number of the kind, end; ordered. A null text has none."""
    if not text:
        return []
    spans = known_spans(text)
    more = []
    for m in _outside(TOKEN.finditer(text), spans):
        codes = np.frombuffer(m[0].encode(), dtype=np.uint8)
        if ratio[codes[:-1], codes[1:]].sum() >= EVIDENCE:
            more.append((m.start(), 3, m.end()))
    return sorted(spans + more)


def find_secrets(text: str, ratio: np.ndarray):
    """Column of the spans in the text column of that name (code points, end exclusive)."""
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in secret_spans(t, ratio)] for t in texts])

    return find(F.col(text))


def mask_secrets(text: str, ratio: np.ndarray):
    """The text column of that name with each secret replaced; null stays null."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        masked = []
        for t in texts:
            end, parts = 0, []
            for s, _, e in secret_spans(t, ratio):
                if s >= end:
                    parts += [t[end:s], REPLACEMENT]
                end = max(end, e)
            masked.append("".join(parts) + t[end:] if parts else t)
        return pd.Series(masked, dtype=object)

    return mask(F.col(text))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and all spans as ``kind:start:end``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    ratio = fit_randomness(labelled_samples(docs))
    found = docs.select("doc_id", find_secrets("text", ratio).alias("found"))
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select("doc_id", *counts[:3],
                        F.sha2(F.expr(joined.format("filter(found, s -> s.kind != 'random')")), 256).alias("base_sha256"),
                        F.expr(joined.format("found")).alias("spans"), counts[3])
