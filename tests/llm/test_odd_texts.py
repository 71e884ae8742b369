"""Texts and records at the borders of what operators expect. All of them are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from customer_value.llm import credentials, decontamination, language, licenses, neighbours, revisits
from tests.llm.test_corpus_operators import invented


def test_languages_of_texts_around_each_block_border(spark):
    rng = random.Random(1)
    letters = {"de": "eeenristzß", "en": "eetaoinshw"}
    rows = [(invented(rng, letters[lang]), lang) for lang in ["de", "en"] * 50]
    rows += [rows[0]] * 3000  # one text that is copied very often is one sample
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    long = invented(rng, letters["en"], 250_000)
    for size in range(language.BLOCK - 6, language.BLOCK + 4):
        assert model.predict(pd.Series([rows[0][0], long[:size]]))["lang"].tolist() == ["de", "en"]
    assert model.predict(pd.Series(["½ ² 7 _", None, "", "ß"]))["lang"].tolist()[:3] == ["und"] * 3


def test_short_benchmark_items_accuse_nobody(spark):
    rng = random.Random(2)
    item = invented(rng, "abcdefgh", 12)
    texts = [invented(rng, "abcdefgh", 50) + (" yes. " if i % 2 else f" {item} ") for i in range(40)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes."), (2, item)], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, 2) for i in range(0, 40, 2)]


def test_notices_of_any_length(spark):
    rng = random.Random(3)
    notice = invented(rng, "abcdefgh", 300)
    words = notice.split()
    texts = ["x " + notice + " y", " ".join(words[:150] + ["new"] + words[150:]), " ".join(words[:150]), " ".join(words[::-1])]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs, {notice: "own"}).collect()}
    assert [found[i].labels for i in range(4)] == ["own", "own", "", ""]
    assert found[0].score == 1 and found[1].score == pytest.approx(298 / 299)


def test_secrets_in_a_long_list_of_hashes():
    rng = random.Random(4)
    text = " ".join("%032x" % rng.getrandbits(128) for _ in range(60_000))
    spans = credentials.secret_spans(text, np.full((128, 128), 1.0))
    assert len(spans) == 60_000 and {k for _, k, _ in spans} == {2}


def test_matches_outside_spans_equal_a_comparison_of_all():
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choices("ab ", k=60))
        spans = [(s, 0, s + rng.randint(1, 12)) for s in rng.choices(range(60), k=rng.randint(0, 6))]
        expected = [m.span() for m in re.finditer("[ab]+", text) if not any(m.start() < e and s < m.end() for s, _, e in spans)]
        assert [m.span() for m in credentials._outside(re.finditer("[ab]+", text), spans)] == expected


def test_every_query_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(6)
    points = rng.standard_normal((2500, 8))
    points[:2000] = points[0]  # one very common vector fills a leaf of its own
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(9001, [1.0] * 5), (9002, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), 20)
    ranks = found.groupBy("query_id").agg(F.sort_array(F.collect_list("rank")).alias("ranks"), F.count_distinct("vec_id").alias("n")).collect()
    assert len(ranks) == 250 and all(r.ranks == list(range(1, 21)) and r.n == 20 for r in ranks)
    few = neighbours.nearest_neighbours(vectors.where("vec_id < 5"), vectors.where("vec_id < 5"), 20)
    assert few.count() == 20  # all candidates, where there are fewer


def test_revisits_equal_a_search_through_all_records(spark):
    rng = random.Random(7)
    urls = ["http://a.example", "http://a.example/", "http://a.example/b", "http://a.example/b/", "http://a.example/?next=/",
            "http://a.example/?next=", None]
    rows = [(i, rng.choice(urls), rng.choice([None, *range(12)]), rng.choice([200, 200, 304, 404]), rng.choice([None, "x", "y"])) for i in range(900)]
    records = spark.createDataFrame(rows, "record_id long, url string, second int, status int, etag string").selectExpr(
        "record_id", "url", "timestamp_seconds(second) at", "status", "etag", "cast(null as string) last_modified",
        "cast(null as string) digest", "cast(null as map<string,string>) headers").repartition(7)
    page = {u: u if u is None or u.count("/") > 2 else u + "/" for u in urls}
    expected = {}
    for i, url, at, status, etag in rows:
        if status == 304:
            earlier = [(t, n, tag) for n, u, t, kind, tag in rows
                       if kind == 200 and None not in (url, at, t) and page[u] == page[url] and t < at]
            of = max(earlier)[1:] if earlier else (None, None)
            known = None not in (etag, of[1])
            expected[i] = (of[0], "missing" if not earlier else "unproven" if not known else "resolved" if etag == of[1] else "changed")
    assert {r.record_id: (r.response_id, r.outcome) for r in revisits.resolve_revisits(records).collect()} == expected
