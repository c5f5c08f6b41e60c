"""Groups of similar documents against a comparison of all pairs."""

import random

import numpy as np
import pytest

from clickwave.llm import jaccard_join
from clickwave.llm.jaccard_join import similar_documents

SCHEMA = "doc_id bigint, text string, node int, n string, root int"


def brute_force(rows, percent=80, words_each=5):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()  # changes A-Z only
        last = max(1, len(words) - words_each + 1) if words else 0
        sets[doc_id] = {tuple(words[i : i + words_each]) for i in range(last)}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((d, len(s), find(d)) for d, s in sets.items())


def made_up_texts():
    """Texts in families that drift apart word by word, a passage that many share, and odd ones."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(5000)}"
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n ", "one", "ONE", "one two", "a b c d e", "a b c d e f", "x " * 50, "x " * 70, "É b c d e", "é b c d e"]
    for _ in range(40):
        words = [word() for _ in range(rng.choice([6, 12, 60, 150]))]
        for _ in range(rng.choice([1, 2, 9, 25])):
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 1, 2])):
                words[rng.randrange(len(words))] = word()
    for _ in range(60):
        own = [word() for _ in range(rng.choice([3, 8, 15, 60]))]
        texts.append(" ".join(own + passage if rng.random() < 0.5 else passage + own))
    texts.append(" ".join(word() for _ in range(100_000)))
    rng.shuffle(texts)
    return [(i, t, 1, "x", 2) for i, t in enumerate(texts)]


@pytest.mark.parametrize("list_block, held", [(1 << 14, 1 << 18), (5, 3)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, list_block, held):
    monkeypatch.setattr(jaccard_join, "LIST_BLOCK", list_block)
    monkeypatch.setattr(jaccard_join, "HELD_PAIRS", held)
    monkeypatch.setattr(jaccard_join, "FAMILY_BLOCK", max(4, list_block // 32))
    monkeypatch.setattr(jaccard_join, "TOGETHER", max(7, list_block // 4))
    rows = made_up_texts()
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    rows = [(7, "a b"), (7, "a b"), (None, "A b"), (None, "c"), (9, None)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(
        map(repr, [(7, 1, 7), (7, 1, 7), (None, 1, 7), (None, 1, None), (9, 0, 9)])
    )
    assert similar_documents(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_outlines_bound_what_sets_share():
    rng = np.random.default_rng(5)
    for size, other_size, shared in [(1, 1, 0), (1, 1, 1), (40, 90, 7), (900, 1000, 0), (3000, 700, 650)]:
        grams = rng.integers(-(2**63), 2**63 - 1, size + other_size - shared)
        sets = grams[:size], grams[size - shared :]
        most = jaccard_join.most_in_common((size, other_size), tuple(map(jaccard_join.outline, sets)))
        assert shared <= most <= min(size, other_size)
        if size == 900:
            assert most < 500  # sets without anything in common are told apart
