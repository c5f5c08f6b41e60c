"""Duplicate operators against brute force on small tables that hold odd rows."""

import re
from collections import defaultdict

import pytest
import xxhash

from clickwave.llm.components import component_of
from clickwave.llm.exact_dedup import drop_duplicates, duplicate_groups
from clickwave.llm.simhash import close_links, drop_near_duplicates, fingerprint, near_duplicates

SCHEMA = "doc_id bigint, text string, keep_id string, fp int"
TEXTS = ["Same Text", "same text", "SAME TEXT ", None, "", "É a", "é a", "one", "a b c d " * 400, "a b c d " * 400]


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts; two columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.mark.parametrize("filter_bits", [2**28, 1])
def test_exact_groups_match_brute_force(docs, filter_bits):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[(text or "").encode().lower()].append(i)
    want = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    found = duplicate_groups(docs, max_filter_bits=filter_bits).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == want


def test_repeated_rows_and_null_ids_are_one_document(spark):
    rows = [(None, "a"), (None, "a"), (5, "A"), (5, "A"), (None, "b")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in duplicate_groups(table).collect()}
    assert found == {(None, 5, 4, False), (5, 5, 4, True), (None, None, 1, True)}
    assert sorted(r.text for r in drop_duplicates(table).collect()) == ["A", "b"]


def test_texts_without_copies_are_not_shuffled(spark):
    rows = [(i, f"text {i % 990}", i) for i in range(1000)]
    stays = drop_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, n int"))
    assert sorted(r.n for r in stays.collect()) == list(range(10, 1000))
    plan = stays._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union" and "Join" not in plan.children().head().toString()


def test_columns_come_through_and_empty_tables_stay_empty(docs):
    assert drop_duplicates(docs).columns == docs.columns == drop_near_duplicates(docs).columns
    none = docs.where("doc_id < 0")
    assert duplicate_groups(none).count() == near_duplicates(none).count() == 0


def test_fingerprint_edges():
    assert fingerprint(b" \n", 3) == 0
    assert fingerprint(b"One  two", 3) == fingerprint(b"one two", 3) != 0


@pytest.mark.parametrize("text", ["one", "One two", "a b c d e f g", "É b\u00a0c d \t B c D " * 30, "x y " * 40])
def test_fingerprint_equals_a_count_bit_by_bit(text):
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(" ".join(run), seed=42) for run in runs]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode(), 3) == want


def test_close_links_join_what_brute_force_joins(spark):
    # Clusters of numbers a few bits apart, some of them linked only through others.
    import random

    random.seed(3)
    values = set()
    for _ in range(150):
        at = random.getrandbits(64)
        for _ in range(random.choice([1, 1, 2, 9])):
            values.add(at)
            for _ in range(random.choice([1, 2, 3, 4])):
                at ^= 1 << random.randrange(64)
    values = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    table = spark.createDataFrame([(v,) for v in values], "fp bigint")
    found = {r.node: r.root for r in component_of(close_links(table)).collect()}
    assert {v: found.get(v, v) for v in values} == {v: find(v) for v in values}


def test_near_duplicates_share_the_smallest_id(docs):
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found[1] == found[2] == 0 and found[4] == 3 and found[9] == 8 and found[7] == 7
