"""Columns that the queries over whole tables return, worked out again from the tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest

from customer_value.llm import credentials, language, licenses, neighbours, packing, sharding, toxicity


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}


def test_languages(spark, sf0001, texts):
    rows = language.document_languages(spark, sf0001).collect()
    given = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "lang").collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    known = [r for r in rows if r.held_out and given[r.doc_id] and any(map(str.isalpha, texts[r.doc_id]))]
    assert sum(r.lang_pred == given[r.doc_id] for r in known) >= 0.9 * len(known)


def test_licenses(spark, sf0001, texts):
    for r in licenses.document_licenses(spark, sf0001).collect():
        words = re.findall(licenses.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        starts = sorted(i for p in licenses.PHRASES for i in range(len(words)) if words[i:i + len(p.split())] == p.split())
        assert (r.n_words, r.n_base) == (len(words), len(starts))
        assert (r.first_word, r.last_word) == ((starts[0], starts[-1]) if starts else (None, None))


def test_secrets(spark, sf0001, texts):
    for r in credentials.document_secrets(spark, sf0001).collect():
        text, base = texts[r.doc_id], []
        base += [(m.start(), 0, m.end()) for m in credentials.ASSIGN.finditer(text) if len(m[2]) >= 12]
        base += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        base += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        named = [f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(base)]
        counts = Counter(k for _, k, _ in base)
        assert (r.n_assign, r.n_access, r.n_hex) == (counts[0], counts[1], counts[2])
        assert r.base_sha256 == hashlib.sha256(",".join(named).encode()).hexdigest()
        assert set(named) <= set(r.spans.split(",")) or not named


def test_toxicity_and_shards(spark, sf0001, texts):
    rows = toxicity.document_toxicity(spark, sf0001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.predicted == (r.score >= 0.5) and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    slots: dict = {}
    for r in sharding.sharded_documents(spark, sf0001).collect():
        data = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, slots.values())) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packing_and_neighbours(spark, sf0001, texts):
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths: Counter = Counter()
    for r in packing.packed_documents(spark, sf0001).collect():
        lengths[r.doc_id] += r.length
    assert lengths == {i: len(exact.encode(t, add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    rows = neighbours.embedding_neighbours(spark, sf0001).collect()
    asked = spark.read.parquet(f"{sf0001}/embeddings.parquet").where("vec_id % 20 = 0 and embedding is not null").count()
    assert 0 < len({r.query_id for r in rows}) <= asked
    assert set(Counter(r.query_id for r in rows).values()) == {20}
