"""Vectors compressed to short codes by product quantisation in whole numbers.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry in a small codebook for its place.  Codebooks are fitted to all
vectors by alternating assignment and averaging.

The nearest entry is found in a geometric near-neighbour access tree (GNAT) over
a codebook.  A node has split points, each with the entries nearest to it, and
stores for every split point the least and greatest distance to the entries of
every child.  The distance from a query to one split point then rules out whole
children: those that lie entirely nearer or farther than an entry as close as the
best one could.  Distances are rounded so that no entry is ruled out wrongly, nor
one that is exactly as close; what remains is compared by squared distance in
whole numbers, and ties go to the entry with the lower number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwave.llm.common import map_batches, record_batch, saved
from clickwave.session import ship_code

SCALE = 4096
SPLITS = 4


def _roots(squared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers just below and above the square roots, on the safe side of rounding."""
    root = np.sqrt(squared.astype(np.float64))
    return np.floor(root * (1 - 2.0**-50)), np.ceil(root * (1 + 2.0**-50))


def squared_distance(x: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``x`` to an entry."""
    apart = x - entry
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Gnat:
    """A node: its split points' numbers, its children, and distance ranges by (split, child)."""

    splits: list[int]
    children: list[Gnat | None]
    nearest: np.ndarray
    farthest: np.ndarray


def build_tree(entries: np.ndarray, among: list[int] | None = None) -> Gnat:
    """A tree over the entries; split points are chosen far from each other."""
    among = list(range(len(entries))) if among is None else among
    splits = among[:1]
    apart = [squared_distance(entries[among], entries[splits[0]])]
    while len(splits) < min(SPLITS, len(among)):
        far = np.min(apart, axis=0)
        far[[among.index(s) for s in splits]] = -1  # equal entries are as near as the split itself
        splits.append(among[int(np.argmax(far))])
        apart.append(squared_distance(entries[among], entries[splits[-1]]))
    owner = np.argmin(apart, axis=0)
    groups = [[e for e, o in zip(among, owner) if o == j and e not in splits] for j in range(len(splits))]
    # A child's range also covers its split point, whose distance can then be skipped too.
    nearest, farthest = np.zeros((len(splits), len(splits))), np.zeros((len(splits), len(splits)))
    for i, split in enumerate(splits):
        for j, group in enumerate(groups):
            low, high = _roots(squared_distance(entries[[splits[j], *group]], entries[split]))
            nearest[i, j], farthest[i, j] = low.min(), high.max()
    return Gnat(splits, [build_tree(entries, g) if g else None for g in groups], nearest, farthest)


def nearest_entries(x: np.ndarray, entries: np.ndarray, tree: Gnat) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest entry for each row of ``x``.

    All rows go down the tree together; each leaves the children ruled out for it.
    """
    best = np.full(len(x), np.iinfo(np.int64).max)
    code = np.full(len(x), len(entries))

    def search(node: Gnat, rows: np.ndarray) -> None:
        open_to = np.ones((len(node.splits), len(rows)), bool)
        for i, split in enumerate(node.splits):
            here = np.flatnonzero(open_to[i])
            asking = rows[here]
            apart = squared_distance(x[asking], entries[split])
            closer = (apart < best[asking]) | ((apart == best[asking]) & (split < code[asking]))
            best[asking[closer]], code[asking[closer]] = apart[closer], split
            low, high = _roots(apart)
            reach = _roots(best[asking])[1]
            for j in range(len(node.splits)):
                if j != i:
                    out = (low - reach > node.farthest[i, j]) | (high + reach < node.nearest[i, j])
                    open_to[j, here[out]] = False
            if node.children[i] is not None:  # entries of its own child may still lie too near or far
                out = (low - reach > node.farthest[i, i]) | (high + reach < node.nearest[i, i])
                open_to[i, here[out]] = False
        for child, still in zip(node.children, open_to):
            if child is not None and still.any():
                search(child, rows[still])

    if len(x):
        search(tree, np.arange(len(x)))
    return code, best


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``vec_id, label, vector``: components times 4,096, rounded down to whole numbers.

    Vectors that are null or empty or hold null or non-finite components are left out.
    """
    rows = table.select(
        F.col(f"`{id_col}`").cast("long").alias("vec_id"),
        F.col(f"`{label_col}`").alias("label"),
        F.col(f"`{vector_col}`").cast("array<double>").alias("vector"),
    )
    usable = rows.where("size(vector) > 0").where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform("vector", lambda x: F.floor(x * SCALE).cast("long"))
    return usable.withColumn("vector", whole)


def _parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The vectors of a batch as an array by vector, part and place in the part."""
    flat = batch.column("vector").flatten().to_numpy()
    if len(flat):
        largest = max(int(flat.max()), -int(flat.min()))
        if (2 * largest) ** 2 * (len(flat) // batch.num_rows) >= 1 << 63:
            raise OverflowError(f"components as large as {largest // SCALE} have distances beyond 64 bits")
    return flat.reshape(batch.num_rows, parts, -1)


def _refit(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the averages, rounded down, of the parts nearest to them."""
    parts, size, width = books.shape
    trees = [build_tree(book) for book in books]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, size, width + 1), np.int64)  # the last place counts
        for batch in batches:
            x = _parts(batch, parts) if batch.num_rows else np.zeros((0, parts, width), np.int64)
            for i in range(parts):
                code, _ = nearest_entries(x[:, i], books[i], trees[i])
                np.add.at(sums[i, :, :width], code, x[:, i])
                sums[i, :, width] += np.bincount(code, minlength=size)
        yield record_batch(cell=np.arange(sums.size), n=sums.ravel())

    totals = vectors.select("vector").mapInArrow(add_up, "cell long, n long").groupBy("cell")
    sums = np.zeros(parts * size * (width + 1), object)
    for cell, n in totals.agg(F.sum(F.col("n").cast("decimal(38,0)"))).collect():  # as many as the codebooks hold
        sums[cell] = int(n)
    sums = sums.reshape(parts, size, width + 1)
    fitted = books.copy()
    for i, j in np.argwhere(sums[:, :, width] > 0):
        fitted[i, j] = [n // sums[i, j, width] for n in sums[i, j, :width]]
    return fitted


def compress_vectors(
    table: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for every vector.

    ``code`` has two hex digits for each part, ``error`` is the squared distance
    between the vector and what its code stands for, in units of 1/4096, and
    ``label_error`` is the error of all vectors with the same label.  Codebooks start
    as the vectors with the smallest ids and are fitted for ``rounds`` rounds.

    Vectors that are null or empty or hold null or non-finite components are left out,
    and so are those of another length than the most frequent one, which must be a multiple
    of ``parts``.  Null ids come last; null labels are one label.  Repeated rows are
    vectors each.  Components so large that squared distances could exceed 64 bits (from
    about 46,000 at 64 components) raise an error.  An empty table gives no rows.
    """
    spark = table.sparkSession
    ship_code(spark)
    vectors = saved(whole_vectors(table, id_col, vector_col, label_col), "whole-vectors")
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = lengths["n"] if lengths else parts
    if length % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    vectors = vectors.where(F.size("vector") == length)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        before, books = books, _refit(vectors, books)
        if (before == books).all():  # further rounds would change nothing
            break
    trees = [build_tree(book) for book in books] if first else []

    def make():
        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            x = _parts(batch, parts)
            found = [nearest_entries(x[:, i], books[i], trees[i]) for i in range(parts)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            return record_batch(
                vec_id=batch.column("vec_id"),
                label=batch.column("label"),
                code=[row.tobytes().hex() for row in codes],
                error=np.sum([apart for _, apart in found], axis=0),
            )

        return encode

    label_type = vectors.schema["label"].dataType.simpleString()
    coded = map_batches(vectors, make, f"vec_id long, label {label_type}, code string, error long")
    coded = saved(coded, "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(errors, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
