"""How far the sources of a language differ in their use of words.

Every source of a language, and the language itself, gives each frequent term a
smoothed relative frequency in whole billionths.  Two sources are as far apart as
these differ, summed over all terms.

A source's frequency depends only on how often it has the term, so terms are
gathered by count: for each (source, count) a bitset over term ids says which
terms the source has that often.  AND and popcount of two sources' bitsets give
the number of terms with each pair of counts, and each such cell is multiplied by
its difference.  What no bitset holds, counts of zero, follows from the bitsets'
sizes.  Term ids follow frequency, so that rare terms, which have few different
counts, share their 64-bit words with each other.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwave.llm.common import record_batch, saved, whole_groups
from clickwave.session import ship_code

#: Letters A-Z and a-z and all that is not ASCII, as bytes of UTF-8.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCALE = 1_000_000_000
PRIOR = 5
#: Different terms that a task counts before it hands the counts on.
COUNTED_TERMS = 400_000
#: Sums for pairs of sources that a task holds before it hands them on.
HELD_PAIRS = 1 << 22


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of a term in a group and documents with it.

    Every group also has a row with a null term, whether it has terms or not.
    """
    ship_code(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in counts.items():
                terms = [None, *n]
                yield record_batch(
                    lang=[lang] * len(terms),
                    source=[source] * len(terms),
                    term=pa.array(terms, pa.binary()).cast(pa.string()),
                    n=pa.array([0, *n.values()], pa.int64()),
                    docs=pa.array([0, *map(docs.__getitem__, n)], pa.int64()),
                )
            counts.clear()

        held = 0
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            for group, text in zip(groups, texts):
                here = Counter(TERM.findall(text.as_py().lower()))
                n, docs = counts[group]
                held -= len(n)
                n.update(here)
                docs.update(here.keys())
                held += len(n)
                if held > COUNTED_TERMS:
                    yield from counted()
                    held = 0
        yield from counted()

    partial = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed relative frequency in billionths, one at least; exact at any size."""
    top = f"cast({n} + {PRIOR} as decimal(28,0)) * {SCALE}"
    return F.expr(f"1 + ({top}) div cast({total} + {PRIOR} * {terms} as decimal(28,0))")


def joint_cells(levels: DataFrame) -> DataFrame:
    """``a, b, apart``: what the terms that sources ``a`` and ``b`` both have add to their distance.

    ``levels`` has ``word, no, p, p0, bits``: which terms of a 64-bit word source
    ``no`` has equally often, their frequency ``p``, and the frequency ``p0`` of a term
    that it doesn't have.  The sizes of the bitsets count each term as if the other
    source didn't have it, so a joint cell is multiplied by its difference less what
    they count for it.
    """
    ship_code(levels.sparkSession)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}  # of a, by b

        def summed() -> pa.RecordBatch:
            found = [(np.full(len(row), a), np.arange(len(row)), row) for a, row in sums.items()]
            a, b, apart = map(np.concatenate, zip(*found))
            sums.clear()
            some = apart != 0
            return record_batch(a=a[some], b=b[some], apart=apart[some])

        def add(no: np.ndarray, p: np.ndarray, p0: np.ndarray, bits: np.ndarray) -> None:
            starts = np.flatnonzero(np.r_[True, no[1:] != no[:-1]])
            others, zero = no[starts], p0[starts]
            for s, e in zip(starts.tolist(), [*starts[1:].tolist(), len(no)]):
                own, own_zero = p[s:e, None], p0[s]
                cells = np.bitwise_count(bits[s:e, None] & bits).astype(np.int64)
                apart = np.add.reduceat((cells * (np.abs(own - p) - np.abs(own_zero - p))).sum(axis=0), starts)
                cells = np.add.reduceat(cells, starts, axis=1)
                apart += (cells * (np.abs(own_zero - zero) - np.abs(own - zero))).sum(axis=0)
                row = sums.get(int(no[s]), np.zeros(0, np.int64))
                if len(row) <= others[-1]:
                    row = np.r_[row, np.zeros(int(others[-1]) + 1 - len(row), np.int64)]
                row[others] += apart
                sums[int(no[s])] = row

        for table in whole_groups(batches, "word"):
            word, *columns = (table[c].to_numpy() for c in ("word", "no", "p", "p0"))
            columns.append(table["bits"].to_numpy().view(np.uint64))
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]).tolist()
            for s, e in zip(starts, [*starts[1:], len(word)]):
                add(*(c[s:e] for c in columns))
                if sum(map(len, sums.values())) > HELD_PAIRS:
                    yield summed()
        if sums:
            yield summed()

    together = levels.repartition("word").sortWithinPartitions("word", "no")
    return together.mapInArrow(compare, "a long, b long, apart long")


def source_divergence(
    docs: DataFrame,
    min_docs: int = 30,
    top_terms: int = 50,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """For every source of a language, its distance to the others and its most typical terms.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair``, items are
    the other sources of the language and ``value`` is the distance.  In part
    ``term``, items are the ``top_terms`` terms that the source has more often than
    its language, and ``value`` is by how much.  Both are ranked by value, greatest
    first, ties by item.  Terms are runs of letters with A-Z lower-cased; those in
    fewer than ``min_docs`` documents of the language are left out.

    Null texts, languages and sources are empty ones.  Repeated rows are documents
    each.  A source without terms is compared like any other; where a language has
    no terms left, distances are 0.  An empty table gives no rows.
    """
    text = lambda column, name: F.coalesce(F.col(f"`{column}`").cast("string"), F.lit("")).alias(name)
    named = docs.select(text(text_col, "text"), text(lang_col, "lang"), text(source_col, "source"))
    counts = saved(term_counts(named), "term-counts")

    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
    kept = kept.where((F.col("docs") >= min_docs) & F.col("term").isNotNull()).drop("docs")
    by_count = kept.repartitionByRange("lang", "in_lang", "term").sortWithinPartitions("lang", "in_lang", "term")
    terms = saved(by_count.withColumn("id", F.monotonically_increasing_id()), "terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))

    used = counts.join(terms, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left")
    groups = groups.join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    number = F.row_number().over(Window.orderBy("lang", "source")).cast("long")  # one row a source
    p0 = F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(0)
    groups = saved(groups.select("*", number.alias("no"), p0.alias("p0")), "sources")

    shares = [_share("n", "total", "terms").alias("p"), _share("in_lang", "lang_total", "terms").alias("q")]
    used = saved(used.join(groups, ["lang", "source"]).select("lang", "source", "no", "p0", "term", "id", *shares), "used-terms")

    bit = F.expr("shiftleft(1L, cast(id % 64 as int))")
    levels = used.groupBy("lang", F.expr("id div 64").alias("word"), "no", "p", "p0").agg(F.bit_or(bit).alias("bits"))
    joint = joint_cells(levels.drop("lang"))

    # Terms that the other source doesn't have, counted from the sizes of the bitsets.
    sizes = levels.groupBy("lang", F.col("no").alias("a"), "p", F.col("p0").alias("a0"))
    sizes = sizes.agg(F.sum(F.bit_count("bits")).alias("size"))
    other = groups.select("lang", F.col("no").alias("b"), F.col("p0").alias("b0"))
    missing = F.expr("size * (abs(p - b0) - abs(a0 - b0))")
    alone = sizes.join(other, "lang").groupBy("a", "b").agg(F.sum(missing).alias("apart"))
    back = alone.select(F.col("b").alias("a"), F.col("a").alias("b"), "apart")
    apart = joint.unionByName(alone).unionByName(back).groupBy("a", "b").agg(F.sum("apart").alias("apart"))

    one = groups.select("lang", "source", "terms", F.col("no").alias("a"), F.col("p0").alias("a0"))
    other = other.join(groups.select(F.col("source").alias("item"), F.col("no").alias("b")), "b")
    pairs = one.join(other, "lang").where("a != b").join(apart, ["a", "b"], "left")
    distance = F.expr("terms * abs(a0 - b0) + coalesce(apart, 0)")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", distance.alias("value"))

    typical = used.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    typical = typical.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(typical)
