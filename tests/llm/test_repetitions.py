"""Runs of repeated words against a search over all periods. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from customer_value.llm.repetitions import collapse_repetitions, find_runs, summarise_repetitions

ODD = [(None, None, "a"), (900, None, None), (901, "", "a"), (902, " \t\n", "a"), (903, "word", "a"), (903, "word", "a")]


def all_runs(words):
    """Every run, by trying all periods at all places."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                length, part = i - start + q, words[start:i + q]
                primitive = all(any(a != b for a, b in zip(part, part[p:])) for p in range(1, q))
                if length >= max(6, 4 * q) and primitive:
                    found.append((start, length, q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = []
    while rng.random() < 0.8 and len(words) < 150:
        words += [rng.randint(1, rng.choice([1, 2, 3, 20])) for _ in range(rng.randint(1, 9))] * rng.randint(1, 7)
        del words[len(words) - rng.randint(0, 3):]
    return words


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(1)
    for _ in range(1000):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 4))]
        codes = np.array([n for words in texts for n in (*words, 0)])
        starts = np.cumsum([0] + [len(words) + 1 for words in texts])
        found = find_runs(codes, np.repeat(np.arange(len(texts)), np.diff(starts)))
        assert [tuple(r) for r in found.tolist()] == [(s + at, n, q) for at, words in zip(starts.tolist(), texts)
                                                      for s, n, q in all_runs(words)]


def test_collapsed_documents(spark):
    rng = random.Random(2)
    texts = [" ".join(map(str, repetitive(rng))) for _ in range(200)] + ["x " * 300_000, "é é " * 7, "A a A a A a A a"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] + ODD, "doc_id long, text string, runs string").repartition(3)
    found = collapse_repetitions(docs).collect()
    assert len(found) == len(texts) + len(ODD)
    for r in found:
        words = (texts[r.doc_id] if r.doc_id is not None and r.doc_id < 900 else "word" if r.doc_id == 903 else "").split(" ")
        words = [w for w in words if w]
        runs = [(0, 300_000, 1)] if len(words) == 300_000 else all_runs(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert collapse_repetitions(docs.limit(0)).count() == 0


def test_the_run_that_repeats_most_often(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 9 + "d " * 9), (2, "a b c")], "doc_id int, text string")
    first, second = summarise_repetitions(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 8, 9, 1, 9000)
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)
    assert second.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
