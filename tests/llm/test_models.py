"""Trained models and vector search: held-out accuracy, exact counts and recall."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from clickwave.llm.gru import backward, forward, gru_weights, states_after
from clickwave.llm.language_id import identify_languages, train_language_model
from clickwave.llm.language_model import score_documents
from clickwave.llm.neighbours import nearest_neighbours
from corpus_pipeline import identify_language

# Made-up syllables of two invented languages.
SOUNDS = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "lich", "ber"]}


def sentence(lang, words, rng):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.choice([1, 2]))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(lang := ["aa", "bb"][i % 2], 20, rng), lang) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = train_language_model(table.where("doc_id < 200"), epochs=60)
    found = {r.doc_id: r for r in identify_languages(table.where("doc_id >= 200"), model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[200:]) >= 190
    odd = spark.createDataFrame([(1, None), (2, " 12 %"), (3, "ka" * 50_000), (4, "\u00bd \u00b2 \u2460")], "doc_id bigint, text string")
    assert [r.lang_pred for r in identify_languages(odd, model).orderBy("doc_id").collect()] == ["und", "und", "aa", "und"]
    untrained = train_language_model(table.where("doc_id < 0"))
    assert {r.lang_pred for r in identify_languages(odd, untrained).collect()} == {"und"}


def test_unlabelled_documents_are_kept(spark):
    rows = [(1, "ka to"), (2, None), (3, " 12 %"), (4, "漢字")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("lang", F.lit(None).cast("string"))
    kept = identify_language(spark, table, "")
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_likelihoods(spark):
    rng = random.Random(2)
    texts = [sentence(["aa", "bb"][i % 2], 60, rng).title() for i in range(300)] + ["", None, "unseen words"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = score_documents(table, "doc_id % 3 = 2").collect()
    words = [[*(t or "").lower().split(), ""] for t in texts]
    counts = Counter(w for i, own in enumerate(words) if i % 3 != 2 for w in own)
    total = sum(counts.values())
    for r in found:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
        assert r.train_tokens == total and r.held_out == (r.doc_id % 3 == 2) and r.score < 0
    held = [r for r in found if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_documents(table.where("doc_id < 0"), "true").count() == 0


def test_likelihoods_tell_the_first_thousands_of_words_apart(spark):
    """Words of equal count get scores of their own from the network, far down the list of words."""
    often, less = [f"a{i}" for i in range(1100)], [f"b{i}" for i in range(1000)]
    rows = [(0, " ".join(often * 3 + less * 2)), *enumerate(less, 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    scores = [r.score for r in score_documents(table, "doc_id > 0").where("held_out").collect()]
    assert len(scores) == 1000 and max(scores) - min(scores) > 0.001


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((1500, 16)).astype(np.float32).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(table, "vec_id % 100 = 0").collect()
    hits = 0
    for q in range(0, 1500, 100):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        apart = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        apart[q] = np.inf
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], apart[[r.vec_id for r in own]], rtol=1e-12)
        hits += len({r.vec_id for r in own} & set(np.argsort(apart)[:10].tolist()))
    assert hits >= 0.9 * 150
    twice = nearest_neighbours(table.union(table.where("vec_id = 0")), "vec_id = 0").collect()
    assert len(twice) == len({r.vec_id for r in twice}) == 10
    few = nearest_neighbours(table.where("vec_id < 4 or vec_id >= 2000"), "vec_id = 0")
    assert [r.vec_id for r in few.collect()].count(0) == 0 and few.count() == 3
    assert nearest_neighbours(table.where("vec_id < 0"), "true").count() == 0


def test_recurrent_layer_equals_its_formulas_and_gradients():
    rng = np.random.default_rng(2)
    w = {k: v.astype(np.float64) for k, v in gru_weights(rng, 7, 4).items()}
    symbols, fresh, start = rng.integers(0, 7, (9, 3)), rng.random((9, 3)) < 0.2, rng.standard_normal((3, 4))
    sigmoid = lambda x: 1 / (1 + np.exp(-x))

    def plain():
        out = np.empty((9, 3, 4))
        for lane in range(3):
            h = start[lane]
            for t in range(9):
                h = np.zeros(4) if fresh[t, lane] else h
                x = w["in"][symbols[t, lane]]
                reset, keep = np.split(sigmoid(h @ w["gates"] + x[:8]), 2)
                h = keep * h + (1 - keep) * np.tanh((reset * h) @ w["new"] + x[8:])
                out[t, lane] = h
        return out

    found, seen = forward(w, symbols, start, fresh)
    assert np.allclose(found, plain(), atol=1e-5)
    assert np.allclose(states_after(w, symbols, start, fresh), plain(), atol=1e-5)

    weight = rng.standard_normal((9, 3, 4))
    grads = backward(w, symbols, seen, weight, fresh)
    for name in w:
        at = tuple(rng.integers(0, w[name].shape)) if name != "in" else (symbols[4, 1], 5)
        w[name][at] += 1e-5
        up = (plain() * weight).sum()
        w[name][at] -= 2e-5
        down = (plain() * weight).sum()
        w[name][at] += 1e-5
        assert np.isclose(grads[name][at], (up - down) / 2e-5, rtol=1e-3, atol=1e-3)
