"""Vector codes against a plain product quantiser in whole numbers."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from clickwave.llm.vector_codes import build_tree, compress_vectors, nearest_entries

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, vector int"


def brute_force(rows, parts=8, entries=16, rounds=6):
    good = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    width = len(good[0][1]) // parts
    cut = lambda v: [[math.floor(4096 * float(np.float32(x))) for x in v[i * width : (i + 1) * width]] for i in range(parts)]
    vectors = [(r[0], r[2], cut(r[1])) for r in good]
    first = sorted(vectors, key=lambda v: (v[0], v[2]))[:entries]
    books = [[v[2][i] for v in first] for i in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((apart(part, e), j) for j, e in enumerate(book))
    for _ in range(rounds):
        for i, book in enumerate(books):
            by_entry = {}
            for _, _, v in vectors:
                by_entry.setdefault(nearest(v[i], book)[1], []).append(v[i])
            for j, members in by_entry.items():
                book[j] = [sum(c) // len(members) for c in zip(*members)]
    errors, out = Counter(), []
    for vec_id, label, v in vectors:
        found = [nearest(part, book) for part, book in zip(v, books)]
        error = sum(d for d, _ in found)
        errors[label] += error
        out.append((vec_id, "".join(f"{j:02x}" for _, j in found), error, label))
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, c, e, errors[label], digest) for i, c, e, label in out)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    coarse = lambda: [round(rng.gauss(0, 0.3), 1) for _ in range(16)]  # many ties
    rows = [(i, coarse(), rng.choice([0, 1, None]), "x", 1) for i in range(300)]
    rows += [(3, None, 1, "x", 1), (900, [0.0] * 16, 2, "x", 1), (901, [float("nan")] + [0.0] * 15, 2, "x", 1)]
    rows += [(902, [None] + [0.0] * 15, 2, "x", 1), (903, [float("inf")] * 16, 2, "x", 1), *rows[:12]]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


@pytest.mark.parametrize("count", [0, 1, 5])
def test_fewer_vectors_than_entries(spark, count):
    rows = [(i, [float(i)] * 8, 1, "x", 1) for i in range(count)]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == (brute_force(rows) if rows else [])


@pytest.mark.parametrize("spread", [3, 1000, 1 << 27])
def test_tree_finds_the_nearest_entry_and_the_lower_of_equals(spread):
    rng = np.random.default_rng(7)
    for size in (1, 2, 16, 100):
        entries = rng.integers(-spread, spread, (size, 4), endpoint=True)
        x = np.concatenate([rng.integers(-spread, spread, (500, 4), endpoint=True), entries])
        apart = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
        code, best = nearest_entries(x, entries, build_tree(entries))
        assert (code == apart.argmin(axis=1)).all() and (best == apart.min(axis=1)).all()
