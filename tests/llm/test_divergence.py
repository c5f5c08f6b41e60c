"""Distances between sources against a plain count over every term."""

import re
from collections import Counter, defaultdict

import pytest

from clickwave.llm.divergence import source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, word string, p int"


def brute_force(rows, min_docs, top_terms):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        text, lang, source = text or "", lang or "", source or ""
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        sources[lang].add(source)
        counts[lang, source].update(found)
        docs[lang].update(set(found))
    out = set()
    for lang, names in sources.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= min_docs)
        whole = Counter()
        for s in names:
            whole.update({t: counts[lang, s][t] for t in kept})

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q, p = shares(whole), {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in names - {s}]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                out |= {(lang, s, part, i.decode(), -v, r) for r, (v, i) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: some words in most documents, many in few, three sources of unlike habits.
    out = []
    for i in range(400):
        words = [f"w{chr(97 + (i * k) % 26)}{chr(97 + k % (3 + i % 7))}" for k in range(i % 90)]
        out.append((i, " ".join(words), ["en", "fr", None][i % 3], f"s{i % 5}" if i % 11 else None, "x", 1))
    odd = [None, "", "Été ÉTÉ a_b-C 4x", "WA wa Wa " * 3000]
    out += [(1000 + i, t, "en", "s1", None, None) for i, t in enumerate(odd)]
    out += [(2000, "only one", "de", "a", "x", 1), (2001, None, "de", "b", "x", 1), (2002, None, "en", "silent", "x", 1)]
    return out + out[:20]


@pytest.mark.parametrize("min_docs, top_terms", [(30, 50), (3, 4), (10**6, 50)])
def test_equals_brute_force(spark, rows, min_docs, top_terms):
    found = source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs, top_terms).collect()
    want = brute_force(rows, min_docs, top_terms)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
