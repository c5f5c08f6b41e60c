"""Approximate nearest neighbours by permutations of pivots.

Every vector is represented by its nearest pivots in order.  Inverted files hold,
for each pivot, which vectors have it and at what place.  A query adds up the
Spearman footrule distance between its own order and the vectors' from those
files, and the vectors nearest by it are reranked by true distance.

Queries meet all vectors in blocks, so a task holds one block of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwave.llm.common import saved
from clickwave.session import ship_code

#: Pivots, and how many of its nearest ones represent a vector.
PIVOTS = 256
PREFIX = 64
#: Share of the vectors that is reranked. Recall depends on it, at any table size.
RERANKED = 0.4
BLOCK_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 13

NEAREST = "query_id long, vec_id long, score double"


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector`` without vectors that are null or zero or have null or non-finite parts.

    Vectors of another length than the most frequent one take no part either.
    """
    vectors = table.select(
        F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").alias("vector")
    )
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = vectors.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    sizes = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n")
    most = sizes.first()
    return vectors.where(F.size("vector") == (most.n if most else 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    apart = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(apart, axis=1, kind="stable")[:, :prefix]


def inverted_files(orders: np.ndarray, pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pivot, the vectors that have it among their nearest, and its place in their order."""
    vector, place = np.divmod(np.arange(orders.size), orders.shape[1])
    by_pivot = np.argsort(orders.ravel(), kind="stable")
    ends = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))
    return [(vector[by_pivot[a:b]], place[by_pivot[a:b]]) for a, b in zip(ends, ends[1:])]


def footrule(order: np.ndarray, files: list[tuple[np.ndarray, np.ndarray]], vectors: int) -> np.ndarray:
    """Footrule distance of a query's pivot order to that of every vector of a block.

    A pivot missing in a vector's order counts as standing just after its end.
    """
    end = len(order)
    total = np.full(vectors, end * (end + 1) // 2, np.int32)
    for place, pivot in enumerate(order.tolist()):
        which, places = files[pivot]
        total[which] += np.abs(places - place).astype(np.int32) - (end - place)
    return total


def nearest_neighbours(
    table: DataFrame,
    is_query: str,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    pivots: int = PIVOTS,
    prefix: int = PREFIX,
    reranked: float = RERANKED,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    ``is_query`` is a SQL condition on ``vec_id``.  Returns ``query_id, rank,
    vec_id, score``, nearest first, ties to the smaller id.  A query's own id is
    no candidate.  The pivots are a sample of the vectors, ``pivots`` of them;
    every vector is indexed.

    Null, zero and non-finite vectors and null ids take no part.  Repeated rows
    are candidates each, but one query.  With fewer than ``k`` candidates, all are returned; an
    empty table gives no rows.
    """
    spark = table.sparkSession
    ship_code(spark)
    vectors = usable_vectors(table, id_col, vector_col).where("vec_id is not null")
    vectors = saved(vectors.withColumn("vector", F.col("vector").cast("array<double>")), "vectors")
    queries = vectors.where(is_query).distinct()
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    pivot_vectors = np.array([r.vector for r in sample])

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[pa.Table] = []
        ids, x = block["vec_id"].to_numpy(), _matrix(block["vector"])
        if len(ids) and asked.num_rows:
            files = inverted_files(nearest_pivots(x, pivot_vectors, prefix), len(pivot_vectors))
            wanted = min(len(ids), max(10 * k, int(np.ceil(reranked * len(ids)))) + 1)
            q = _matrix(asked["vector"])
            orders = nearest_pivots(q, pivot_vectors, prefix)
            for query, vector, order in zip(asked["vec_id"].to_pylist(), q, orders):
                near = np.argpartition(footrule(order, files, len(ids)), wanted - 1)[:wanted]
                near = near[ids[near] != query]
                score = np.sqrt(((x[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], score))[:k]
                found.append((np.full(len(best), query), ids[near][best], score[best]))
        columns = zip(*found) if found else ([np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, columns))))

    number = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int"))
    dealt = dealt.withColumn("asked", number(query_blocks))
    asked = queries.withColumn("asked", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
    asked = asked.withColumn("block", number(blocks))
    found = (
        dealt.groupBy("block", "asked").cogroup(asked.groupBy("block", "asked")).applyInArrow(search, NEAREST)
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
