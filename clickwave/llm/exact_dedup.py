"""Exact duplicates by two passes over the texts' hashes with a Bloom filter.

The first pass counts, for every cell of a hashed bit array, whether two or more
texts fall into it.  The second pass asks for each text whether all its cells
were hit repeatedly.  If not, the text is certainly unique and is answered where
it stands.  Only the rest, true repeats and a few false alarms, is shuffled and
compared by its full SHA-256 digest, so the answer is exact whatever the filter
says.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwave.llm.common import id_and_text, map_batches, record_batch, saved, text_bytes

HASHES = 2
CELLS_PER_TEXT = 16
#: Bound of the filter, and so of what is sent to every executor: 2**28 bits are 32 MB.
#: A larger corpus gets more false alarms, never a different answer.
MAX_FILTER_BITS = 2**28
#: Cells per block of Spark's bitmap functions.
BLOCK_CELLS = 32768


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_sha256``: SHA-256 of each text with A-Z lower-cased."""

    def make():
        def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
            # bytes.lower() changes A-Z only, also inside UTF-8
            hashes = [hashlib.sha256(t.lower()).hexdigest() for t in text_bytes(batch)]
            return record_batch(doc_id=batch.column("doc_id"), text_sha256=hashes)

        return digest

    return map_batches(id_and_text(docs, id_col, text_col), make, "doc_id long, text_sha256 string")


def _cells(bits: int) -> list:
    """The cells of a digest: disjoint parts of it, taken modulo the filter's size."""
    return [
        F.pmod(F.conv(F.substring("text_sha256", 1 + 15 * i, 15), 16, 10).cast("long"), F.lit(bits))
        for i in range(HASHES)
    ]


def repeat_filter(digests: DataFrame, rows: int, max_bits: int = MAX_FILTER_BITS) -> np.ndarray:
    """Bit array whose set bits are the cells hit by two or more of ``digests``."""
    return _filter(digests, rows, max_bits, 2)


def _filter(digests: DataFrame, rows: int, max_bits: int, hits: int) -> np.ndarray:
    """Bit array whose set bits are the cells hit by ``hits`` or more of ``digests``."""
    bits = BLOCK_CELLS
    while bits < min(max_bits, rows * CELLS_PER_TEXT):
        bits *= 2
    cells = digests.select(F.explode(F.array(*_cells(bits))).alias("cell")).groupBy("cell").count()
    blocks = cells.where(F.col("count") >= hits).groupBy(F.expr(f"cell div {BLOCK_CELLS}").alias("block")).agg(
        F.bitmap_construct_agg(F.col("cell") % BLOCK_CELLS).alias("bitmap")
    )
    out = np.zeros(bits // 8, np.uint8)
    for row in blocks.toLocalIterator():
        start = row.block * BLOCK_CELLS // 8
        out[start : start + len(row.bitmap)] = np.frombuffer(bytes(row.bitmap), np.uint8)
    return out


def _all_set(digests: list[str], bitmap: np.ndarray) -> np.ndarray:
    """For each digest, whether all its cells are set in the filter."""
    bits, found = len(bitmap) * 8, np.ones(len(digests), bool)
    for i in range(HASHES):
        part = slice(15 * i, 15 * i + 15)
        cell = np.fromiter((int(d[part], 16) % bits for d in digests), np.int64, len(digests))
        found &= (bitmap[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
    return found


def _flag_repeats(digests: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """Add ``maybe``: whether all cells of a digest are set in the filter."""
    shared = digests.sparkSession.sparkContext.broadcast(bitmap)

    def make():
        filter_bits = shared.value

        def flag(batch: pa.RecordBatch) -> pa.RecordBatch:
            maybe = _all_set(batch.column("text_sha256").to_pylist(), filter_bits)
            return record_batch(
                doc_id=batch.column("doc_id"), text_sha256=batch.column("text_sha256"), maybe=maybe
            )

        return flag

    return map_batches(digests, make, "doc_id long, text_sha256 string, maybe boolean")


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """For every document, which document of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z.  The largest id of a
    group stays.  Returns ``doc_id, keep_id, group_size, kept, text_sha256``.

    Null texts count as empty.  Rows equal in id and text are one document: they
    give one row, and each adds to ``group_size``.  A null id never wins against
    another id; a group of null ids alone keeps its one row.  An empty table
    gives no rows.
    """
    digests = saved(text_digests(docs, id_col, text_col), "text-digests")
    bitmap = repeat_filter(digests, digests.count(), max_filter_bits)
    flagged = _flag_repeats(digests, bitmap)

    unique = flagged.where("not maybe").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    members = flagged.where("maybe").groupBy("text_sha256", "doc_id").count()
    groups = members.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.sum("count").alias("group_size")
    )
    repeated = members.join(groups, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
    return unique.unionByName(repeated)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts, the one with the largest id.

    A filter of the repeated texts' digests tells where a text certainly has no copy.
    Such documents stay where they are; only the others are shuffled.
    """
    groups = saved(duplicate_groups(docs, id_col, text_col), "duplicate-groups")
    repeated = groups.where("kept and group_size > 1")
    shared = docs.sparkSession.sparkContext.broadcast(_filter(repeated, repeated.count(), MAX_FILTER_BITS, 1))

    @F.pandas_udf("string")
    def digest_if_repeated(texts):
        digests = texts.map(lambda t: hashlib.sha256(t.encode().lower()).hexdigest())
        return digests.where(_all_set(digests.tolist(), shared.value), None)

    own = digest_if_repeated(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    marked = docs.withColumn("__digest", own).withColumn("__id", F.col(f"`{id_col}`").cast("long"))
    kept = groups.where("kept").select(F.col("doc_id").alias("__kept"), F.col("text_sha256").alias("__text"))
    same = (F.col("__digest") == F.col("__text")) & F.col("__id").eqNullSafe(F.col("__kept"))
    maybe = marked.where("__digest is not null").join(kept, same, "left_semi").dropDuplicates(["__digest", "__id"])
    stays = marked.where("__digest is null").unionByName(maybe)
    return stays.select([F.col(f"`{c}`") for c in docs.columns])
