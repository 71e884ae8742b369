"""Source mixing: budgets, length plans and whole mixes, on made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from customer_value.llm import mixing


def test_budget_is_shared_again_by_weight():
    assert mixing.share_budget([100, 10, 100], [3, 1, 2], 315) == [pytest.approx(177), 20, pytest.approx(118)]
    assert mixing.share_budget([0, 0], [3, 1], 0) == [0, 0]
    for seed in range(200):
        rng = random.Random(seed)
        sizes = [rng.randint(0, 1000) for _ in range(rng.randint(1, 8))]
        weights = [rng.randint(1, 3) for _ in sizes]
        targets = mixing.share_budget(sizes, weights, 1.5 * sum(sizes))
        assert sum(targets) == pytest.approx(1.5 * sum(sizes))
        level = max([t / w for t, s, w in zip(targets, sizes, weights) if t < 2 * s - 1e-6], default=None)
        assert all(t <= 2 * s + 1e-6 for t, s in zip(targets, sizes))
        assert level is None or all(t == pytest.approx(min(2 * s, level * w)) for t, s, w in zip(targets, sizes, weights))


def test_length_plans_come_as_near_as_any_choice():
    rng = np.random.default_rng(3)
    for _ in range(300):
        lengths = np.unique(rng.integers(0, 40, rng.integers(1, 6)))
        counts = rng.integers(1, 5, len(lengths))
        total = int((lengths * counts).sum())
        budget = int(rng.integers(0, total + 1))
        taken = mixing.fit_lengths(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        sums = {0}
        for n, c in zip(lengths.tolist(), counts.tolist()):
            sums = {s + n * k for s in sums for k in range(c + 1)}
        # The proportional start can rule out the very best choice, but never costs more than one document.
        assert abs(int((taken * lengths).sum()) - budget) <= min(abs(s - budget) for s in sums) + lengths.max()


def mix(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string").repartition(5)
    return mixing.mix_sources(docs).collect()


def test_mixes_meet_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CELL_ROWS", 50)  # so that one length fills several cells
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "b", "b", "é", None]), "w " * rng.choice([7, 7, 7, rng.randint(0, 90)]), None) for i in range(3000)]
    rows += [(5000, "a", None, None), (5001, "a", "", None), (5001, "a", "", None), (None, None, "w", None)]
    found = mix(spark, rows)
    assert len(found) == len(rows)
    taken, targets = defaultdict(int), {}
    for r in found:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sorted(map(str, found)) == sorted(map(str, mix(spark, rows[::-1])))


def test_tables_without_words(spark):
    assert mix(spark, []) == []
    assert [r.taken for r in mix(spark, [(1, "a", None, None), (2, None, " ", None)])] == [0, 0]
