"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from customer_value.llm.components import connected_components
from customer_value.llm.near_duplicates import (drop_near_duplicates, near_duplicate_classes, signatures,
                                                weighted_shingles)
from customer_value.llm.words import word_blocks

SCHEMA = "doc_id long, text string, size string, content string"


def bag(text: str | None) -> Counter:
    words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").lower())
    if len(words) < 5:
        return Counter([tuple(words)] if words else [])
    return Counter(zip(*(words[i:] for i in range(5))))


def similarity(a: Counter, b: Counter) -> float:
    return (a & b).total() / max(1, (a | b).total())


def classes_by_all_pairs(texts: list[str | None]) -> list[int]:
    bags = [bag(t) for t in texts]
    label = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if label[i] != label[j] and similarity(bags[i], bags[j]) >= 0.8:
            old, new = label[j], label[i]
            label = [new if x == old else x for x in label]
    return label


def grouping(labels) -> set[frozenset[int]]:
    groups: dict = {}
    for i, label in enumerate(labels):
        groups.setdefault(label, set()).add(i)
    return {frozenset(g) for g in groups.values()}


def invented(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(words)]


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = "edit" + str(rng.randrange(10**6))
    return " ".join(words)


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts: list[str | None] = [None, None, "", "  ...", "One word", "one, WORD!", "other word"]
    hub = invented(rng, 200)
    # Each copy is close to the original only, not to the other copies.
    texts += [" ".join(hub)] + [edited(rng, hub, 4) for _ in range(60)]
    for edits in (0, 1, 2, 5, 9, 30):
        base = invented(rng, 150)
        texts += [" ".join(base), edited(rng, base, edits)]
    repeated = invented(rng, 10)
    texts += [" ".join(repeated * 20), " ".join(repeated * 23), " ".join(repeated * 40)]
    texts += [" ".join(invented(rng, 30)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = {r.doc_id: r for r in near_duplicate_classes(docs).collect()}
    assert len(found) == len(texts)
    assert grouping(found[i].class_id for i in range(len(texts))) == grouping(classes_by_all_pairs(texts))
    assert Counter(r.class_id for r in found.values() if r.keeper) == Counter({r.class_id: 1 for r in found.values()})


def test_edited_copies_of_edited_copies_share_the_class(spark):
    rng = random.Random(8)
    hub = invented(rng, 200)
    copies = [edited(rng, hub, 1) for _ in range(40)]
    # Similar to their copy of the original, mostly not to the original.
    texts = [" ".join(hub), *copies, *(edited(rng, c.split(), 4) for c in copies)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert grouping(found[i] for i in range(len(texts))) == grouping(classes_by_all_pairs(texts))


def test_texts_without_a_doc_id_are_compared_too(spark):
    rng = random.Random(9)
    shared, nameless = invented(rng, 150), invented(rng, 150)
    rows = [(None, " ".join(shared)), (1, " ".join(shared)), (2, edited(rng, shared, 2)),
            (None, " ".join(nameless)), (3, edited(rng, nameless, 2))]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    found = near_duplicate_classes(docs).collect()
    assert len({r.class_id for r in found if r.doc_id in (1, 2)}) == 1
    assert drop_near_duplicates(docs).count() == 2


def test_one_document_of_each_class_stays_with_its_columns(spark):
    text = "a b c d e f g h"
    rows = [(1, text, "s", "c"), (1, text, "s", "c"), (2, text.upper(), "t", "c"), (None, "p q", None, None), (4, None, "u", "c"),
            (1, "same id, other text", "v", "c")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "size", "content"]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "p q"), (1, text), (1, "same id, other text"), (4, "")]
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(5)
    common, own_a, own_b = invented(rng, 60), invented(rng, 20), invented(rng, 40)
    texts = [" ".join(common * 3 + own_a), " ".join(common * 7 + own_b)]
    block = next(iter(word_blocks(texts)))
    owner, shingles, weights = weighted_shingles(block.hashes, block.offsets)
    earliest = signatures(owner, shingles, weights, 2, places=4000)
    assert np.mean(earliest[0] == earliest[1]) == pytest.approx(similarity(*map(bag, texts)), abs=0.03)


def test_words_of_long_texts_do_not_depend_on_the_blocks():
    words = invented(random.Random(1), 400_000)
    texts = ["x y", " ".join(words), None, "y x"]
    blocks = list(word_blocks(texts))
    assert [b.first for b in blocks] == [0, 1, 2]
    alone = np.concatenate([next(iter(word_blocks([" ".join(words[i:i + 50_000])]))).hashes
                            for i in range(0, len(words), 50_000)])
    assert (blocks[1].hashes == alone).all()
    assert blocks[0].hashes[0] == blocks[2].hashes[1]


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(range(61), 0) | dict.fromkeys(range(100, 160), 100)
    assert len(found) == 61 + 60
