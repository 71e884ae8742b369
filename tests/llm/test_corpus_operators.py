"""Corpus operators on small tables. All texts, secrets and insults are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from customer_value.llm import credentials, decontamination, language, licenses, neighbours, packing, revisits, sharding, toxicity

SCHEMA = "doc_id long, text string, shard string, score string"
ODD = [(None, None, "a", "b"), (900, None, None, None), (901, "", "a", "b"), (902, "...!", "a", "b"), (903, "word", "a", "b"),
       (903, "word", "a", "b"), (904, "x " * 300_000, "a", "b")]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "s", "t") for i, t in enumerate(texts)] + ODD, SCHEMA).repartition(4)


def invented(rng, alphabet, words=60):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    letters = {"de": "eeenristzß", "en": "eetaoinshw", "fr": "eeasitléçu", "es": "eeaosrnñdó"}
    rows = [(i, invented(rng, letters[lang]), lang) for i, lang in enumerate(["de", "en", "fr", "es"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 160"))
    found = docs.where("doc_id >= 160").withColumn("found", language.identify_language("text", model)).collect()
    assert np.mean([r.found.lang == r.lang for r in found]) > 0.95
    odd = table(spark, []).withColumn("found", language.identify_language("text", model)).collect()
    assert {r.found.lang for r in odd if not re.search("[a-z]", r.text or "")} == {"und"}
    empty = language.fit_language_model(docs.limit(0))
    assert docs.select(language.identify_language("text", empty)["lang"]).distinct().collect()[0][0] == "und"


def test_benchmark_items_are_found_whole_and_reworded(spark):
    rng = random.Random(2)
    items = [invented(rng, string.ascii_lowercase, n) for n in (15, 30, 57)]
    words = items[1].split()
    reworded = " ".join("other" if i in (3, 9, 14, 20) else w for i, w in enumerate(words))
    texts = [f"{invented(rng, string.ascii_lowercase, n)} {item} {invented(rng, string.ascii_lowercase, 45)}"
             for n in (0, 7, 100) for item in (*items, reworded)] + [invented(rng, string.ascii_lowercase, 200) for _ in range(30)]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    docs = table(spark, texts)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, (0, 1, 2, 1)[i % 4]) for i in range(12)}
    assert decontamination.drop_leaks(docs, benchmark).count() == 30 + len(ODD)
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_benchmark_items_that_many_documents_hold_are_found_in_all_of_them(spark):
    rng = random.Random(21)
    item = invented(rng, string.ascii_lowercase, 18)
    texts = [" ".join([invented(rng, string.ascii_lowercase, rng.randint(20, 90)), *([item] if i % 3 == 0 else []),
                       invented(rng, string.ascii_lowercase, 50)]) for i in range(600)]
    found = decontamination.find_leaks(table(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == list(range(0, 600, 3))


def test_short_benchmark_items_are_found_with_many_words_replaced(spark):
    rng = random.Random(22)
    items = [f"{invented(rng, string.ascii_lowercase, n - 4)}. {invented(rng, string.ascii_lowercase, 4)}." for n in range(16, 31)]
    texts = []
    for item in items:
        words = item.split()
        for share in (0.56, 0.65, 0.74):
            for at in rng.sample(range(len(words) - 4), int(len(words) * (1 - share))):
                words[at] = invented(rng, string.ascii_lowercase, 1)
            texts.append(" ".join([invented(rng, string.ascii_lowercase, rng.randint(20, 90)), *words, invented(rng, string.ascii_lowercase, 50)]))
            words = item.split()
    found = decontamination.find_leaks(table(spark, texts), spark.createDataFrame(enumerate(items), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i // 3) for i in range(len(texts))}


def test_benchmark_items_are_found_anywhere_in_a_long_text(spark):
    rng = random.Random(23)
    item = invented(rng, string.ascii_lowercase, 200)
    filler = invented(rng, string.ascii_lowercase, 17_000).split()
    texts = [" ".join(filler[:at] + [item] + filler[at:]) for at in range(16_384 - 200, 16_384, 10)]
    found = decontamination.find_leaks(table(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.share for r in found.collect()} == dict.fromkeys(range(len(texts)), 1.0)


def test_common_subsequence_equals_the_table_method():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = rng.integers(0, 6, 20), rng.integers(0, 6, 31)
        best = np.zeros((21, 32), dtype=int)
        for i, j in np.ndindex(20, 31):
            best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
        assert decontamination.common_words(a, b) == best[-1, -1]


def test_license_phrases_equal_a_plain_search(spark):
    notice = "Permission is hereby granted, free of charge, to any new person obtaining a copy of this software and associated documentation files"
    texts = ["All rights reserved. ALL RIGHTS, reserved!", "cc by by cc-BY", "all rights are reserved", notice,
             "the GNU General Public License general public license"]
    found = {r.doc_id: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(licenses.WORD, text.lower())
        starts = {label: [k for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
                  for p, label in licenses.PHRASES.items()}
        flat = sorted(sum(starts.values(), []))
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(flat), *((flat[0], flat[-1]) if flat else (None, None)))
        assert r.base_labels == ",".join(sorted(k for k, v in starts.items() if v))
    assert found[3].labels == "mit"
    assert licenses.scan_licenses(table(spark, texts)).count() == len(texts) + len(ODD)


def test_toxic_segments_and_held_out_scores(spark):
    segments = toxicity.segments([0, 1, 5, 40], [2.0, 1.0, 0.5, 3.0], cost=0.15)
    assert [(a, b) for a, b, _ in segments] == [(0, 5), (40, 40)]  # 2 + 1 - 3 * 0.15 + 0.5 exceeds 2 + 1
    assert toxicity.segments([0, 2], [1.0, 1.0], cost=0.15) == [(0, 2, pytest.approx(1.85))]
    rng = random.Random(4)
    rows = [(i, invented(rng, "abcdef", 80) + (" grobian schuft" * 2 if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 300"))
    scored = docs.where("doc_id >= 300").withColumn("score", toxicity.toxicity("text", model)).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored)
    assert all(0 <= r.score < 0.5 for r in table(spark, []).withColumn("score", toxicity.toxicity("text", model)).collect())


def test_toxic_words_are_known_by_their_beginning_and_not_by_copied_texts(spark):
    rng = random.Random(14)
    copied = invented(rng, "uvwxyz", 40)  # stands in many toxic texts and in no clean one
    rows = []
    for i in range(600):
        words = invented(rng, "abcdef", 60).split()
        if i % 3 == 0:
            for at in (5, 20, 40):
                words.insert(at, "schur" + "".join(rng.choices("mnop", k=4)))
        rows.append((i, " ".join(words) + (" " + copied if i % 6 == 0 else ""), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs)
    texts = pd.Series(["ab cd schurxyz ef fe schurke da schurzz", copied, "ab cd ef"])
    assert (model.predict(texts) >= 0.5).tolist() == [True, False, False]


def test_logistic_curve_of_separate_classes_stays_between_them():
    x = np.concatenate((np.zeros(5000), np.linspace(8, 900, 700)))
    start, slope = toxicity._fit_curve(x, (x > 0).astype(int))
    assert start < 0 < start + 8 * slope


def test_secrets_of_known_form_and_random_tokens(spark):
    rng = random.Random(5)
    draw = lambda n: "".join(rng.choices(string.ascii_letters + string.digits, k=n))
    samples = spark.createDataFrame([(draw(30), True) for _ in range(200)] + [(w, False) for w in invented(rng, "aeionrst", 3000).split()],
                                    "sample string, secret boolean")
    ratio = credentials.fit_randomness(samples)
    text = f'é token="{draw(12)}" secret=short AKIA{"A1" * 8} {"0af" * 6} plain words {draw(40)} anotheroneisnotsarestone'
    spans = credentials.secret_spans(text, ratio)
    assert [credentials.KINDS[k] for _, k, _ in spans] == ["assign", "access", "hex", "random"]
    assert text[spans[0][0]:spans[0][2]].startswith('token="') and credentials.secret_spans(None, ratio) == []
    masked = {r.doc_id: r.m for r in table(spark, [text]).withColumn("m", credentials.mask_secrets("text", ratio)).collect()}
    assert masked[0].count(credentials.REPLACEMENT) == 4 and masked[900] is None and masked[903] == "word"


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(6)
    texts = [invented(rng, "abc", rng.randint(1, 80)) for _ in range(600)] + ["the same text"] * 500
    docs = table(spark, texts).where("doc_id != 904")
    rows = sharding.shard_documents(docs, 8).withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 2 * max(map(len, texts))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_packed_pieces_are_whole_documents(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rng = random.Random(7)
    texts = [invented(rng, "abcdé ,.'s\n", rng.randint(1, 900)) for _ in range(120)] + ["<|endoftext|> it's  we'll\n\n 12", "a" + " " * 1_000_000 + "b"]
    rows = packing.pack_documents(table(spark, texts), path).collect()
    for i, text in enumerate(texts):
        ids = np.array(plain.encode(text, add_special_tokens=False).ids + [2], dtype="<u4")
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in mine] == np.cumsum([0] + [r.length for r in mine])[:-1].tolist()
        assert sum(r.length for r in mine) == len(ids) and all(r.length == 1024 for r in mine[1:])
        assert [r.ids_crc32 for r in mine] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in mine]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 1024
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 1024 + 1
    assert packing.pack_documents(table(spark, []).limit(0), path).count() == 0


def test_neighbours_reach_the_recall_of_a_full_search(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((30, 16))
    points = centres[rng.integers(0, 30, 3000)] + 0.4 * rng.standard_normal((3000, 16))
    points[:300] = points[0]
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10).collect()
    mine: dict = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        mine.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 20):
        score = (points * points[q]).sum(axis=1)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score))[:10]) & set(mine[q]))
    assert len(mine) == 150 and hits / 1500 >= 0.9


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n: f"2024-01-{n:02d} 00:00:00"
    rows = [(1, "HTTP://Site.example:80/a", day(1), 200, '"v1"', {"etag": '"v1"', "server": "x", "date": "1"}),
            (2, "http://site.example/a#top", day(2), 304, 'W/"v1"', {"date": "2", "server": "new"}),
            (3, "http://site.example/a", day(3), 200, '"v2"', {"date": "3"}), (4, "http://site.example/a", day(3), 304, '"v1"', None),
            (5, "http://site.example/a", day(4), 304, '"v1"', {}), (6, "http://site.example/b", day(4), 304, '"v1"', {}),
            (7, None, day(4), 304, '"v1"', {}), (8, "http://site.example/a", day(5), 304, None, {})]
    records = spark.createDataFrame(rows, "record_id long, url string, at string, status int, etag string, headers map<string,string>")
    records = records.selectExpr("record_id", "url", "cast(at as timestamp) at", "status", "etag", "cast(null as string) last_modified",
                                 "cast(null as string) digest", "headers")
    found = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {k: (r.outcome, r.response_id) for k, r in found.items()} == {
        2: ("resolved", 1), 4: ("resolved", 1), 5: ("changed", 3), 6: ("missing", None), 7: ("missing", None), 8: ("unproven", 3)}
    assert found[2].headers == {"etag": '"v1"', "server": "x", "date": "2"}


def test_revisits_are_resolved_only_if_all_common_validators_agree(spark):
    rows = [(1, "2024-01-01", 200, '"v1"', "d1", "m1"), (2, "2024-01-02", 304, '"v1"', "d2", None), (3, "2024-01-02", 304, '"v1"', None, "m2"),
            (4, "2024-01-02", 304, '"v1"', "d1", "m1"), (5, "2024-01-02", 304, None, "d1", None)]
    records = spark.createDataFrame(rows, "record_id long, at string, status int, etag string, digest string, last_modified string")
    records = records.selectExpr("*", "'http://site.example/a' url", "cast(null as map<string,string>) headers").withColumn(
        "at", F.col("at").cast("timestamp"))
    found = {r.record_id: r.outcome for r in revisits.resolve_revisits(records).collect()}
    assert found == {2: "changed", 3: "changed", 4: "resolved", 5: "resolved"}
