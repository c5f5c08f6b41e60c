"""Token ids as files of Simple-8b coded blocks.

Simple-8b packs ids into 64-bit words.  The top four bits of a word select how
many ids it holds and how wide each is; a number too large for any width follows
an escape word in full.  A file is a row of blocks.  Each block holds whole
documents, and its header gives their ids, lengths and places in the block, so
that any document can be found and all words of a block decoded at once.

Layout of a block, all numbers little-endian::

    magic b"S8B1" | u32 shard | u32 number of the block in its shard
    u32 documents | u64 token ids | u64 words
    i64 doc_id x documents | u64 first token x documents | u64 words | newline

Documents without an id come first, in blocks of their own: those begin with
b"S8B0", and 0 stands for each id.  The newline lets Spark's text writer, with its atomic commits, write the files.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwave.llm.common import id_and_text, record_batch, saved
from clickwave.llm.tokens import library_encoder
from clickwave.session import ship_code

#: Ids in a word and bits for each, by selector.
PACKINGS = (
    (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8),
    (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60),
)
ESCAPE = len(PACKINGS)
HEADER = struct.Struct("<4sIIIQQ")
MAGIC = b"S8B1"
#: Begins a block of documents without an id.
UNNAMED = b"S8B0"
#: A block is closed when it holds this many ids, and a file after so many blocks.
BLOCK_TOKENS = 1 << 17
FILE_BLOCKS = 64


def pack(ids: np.ndarray) -> np.ndarray:
    """Simple-8b words of unsigned numbers, taking as many into each word as fit."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    selector = np.full(n, ESCAPE, np.uint8)
    # The first packing wide enough for each number.
    packing = np.searchsorted([width for _, width in PACKINGS], np.arange(65)).astype(np.uint8)
    needs = packing[np.frexp(ids.astype(np.float64))[1]]
    for s in range(len(PACKINGS) - 1, -1, -1):
        count = PACKINGS[s][0]
        if count > n:
            continue
        # Where this number and the next ones all fit; later (denser) packings win.
        wide = np.zeros(n + 1, np.int32)
        np.cumsum(needs > s, out=wide[1:])
        selector[: n - count + 1][wide[count:] == wide[:-count]] = s
    step = np.array([c for c, _ in PACKINGS] + [1])[selector].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    first = np.array(starts, np.int64)
    used = selector[first]
    place = np.arange(len(first)) + np.r_[0, np.cumsum(used == ESCAPE)[:-1]] if n else first
    words = np.zeros(len(first) + int((used == ESCAPE).sum()), np.uint64)
    for s, (count, width) in enumerate(PACKINGS):
        if len(own := np.flatnonzero(used == s)):
            word = np.full(len(own), s << 60, np.uint64)
            for k in range(count):
                word |= ids[first[own] + k] << np.uint64(k * width)
            words[place[own]] = word
    own = place[used == ESCAPE]
    words[own] = np.uint64(ESCAPE << 60)
    words[own + 1] = ids[first[used == ESCAPE]]
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The numbers packed in ``words``, decoded for all words of a packing at once."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    # A number in full may look like any word: it is whatever follows an escape.
    plain = np.zeros(len(words), bool)
    for i in np.flatnonzero(selector == ESCAPE).tolist():
        if not plain[i]:
            plain[i + 1] = True
    held = np.array([c for c, _ in PACKINGS] + [0, 0])[selector]
    held[plain] = 1
    at = np.cumsum(held) - held
    out = np.empty(int(held.sum()), np.uint64)
    for s, (count, width) in enumerate(PACKINGS):
        own = np.flatnonzero((selector == s) & ~plain)
        for k in range(count if len(own) else 0):
            out[at[own] + k] = words[own] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    out[at[plain]] = words[plain]
    return out


def write_block(shard: int, number: int, doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """A block of whole documents in the layout above, without its newline; all or none have an id."""
    magic = UNNAMED if doc_ids[0] is None else MAGIC
    flat = np.concatenate(ids)
    lengths = np.array([len(i) for i in ids])
    first = np.cumsum(lengths) - lengths
    words = pack(flat)
    head = HEADER.pack(magic, shard, number, len(ids), len(flat), len(words))
    return b"".join(
        [head, np.array([i or 0 for i in doc_ids], "<i8").tobytes(), first.astype("<u8").tobytes(), words.astype("<u8").tobytes()]
    )


def read_blocks(data: bytes) -> Iterator[tuple[int, int, pa.Array, np.ndarray, np.ndarray]]:
    """Shard, block number, document ids, first tokens and token ids of each block of a file."""
    at = 0
    while at < len(data):
        magic, shard, number, docs, tokens, n = HEADER.unpack_from(data, at)
        if magic not in (MAGIC, UNNAMED):
            raise ValueError(f"no block begins at byte {at}")
        at += HEADER.size
        named = magic == MAGIC
        doc_ids = pa.array(np.frombuffer(data, "<i8", docs, at)) if named else pa.nulls(docs, pa.int64())
        first = np.frombuffer(data, "<u8", docs, at + 8 * docs).astype(np.int64)
        ids = unpack(np.frombuffer(data, "<u8", n, at + 16 * docs))
        if len(ids) != tokens:
            raise ValueError(f"block {shard}/{number} holds {len(ids)} ids instead of {tokens}")
        yield shard, number, doc_ids, first, ids
        at += 16 * docs + 8 * n + 1


def write_token_files(
    docs: DataFrame,
    path: str,
    spec: str,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text, append ``end_id`` and write the ids under ``path`` in ascending id order.

    ``spec`` is the tokenizer's JSON text.  Null texts count as empty and hold the
    end id alone.  Rows with a null id come first, ordered by a hash of their texts.
    Rows with equal ids are all written, next to each other.
    """
    ship_code(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = library_encoder(spec), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4")
        number, size, doc_ids, held = 0, 0, [], []
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for name, ids in zip(names, encoder.ids(batch.column("text").to_pylist()), strict=True):
                if doc_ids and doc_ids[-1] is None and name is not None:
                    block = write_block(shard, number, doc_ids, held)
                    yield record_batch(block=pa.array([block], pa.binary()))
                    number, size, doc_ids, held = number + 1, 0, [], []
                doc_ids.append(name)
                held.append(np.concatenate([np.frombuffer(ids, "<u4"), end]))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    block = write_block(shard, number, doc_ids, held)
                    yield record_batch(block=pa.array([block], pa.binary()))
                    number, size, doc_ids, held = number + 1, 0, [], []
        if held:
            block = write_block(shard, number, doc_ids, held)
            yield record_batch(block=pa.array([block], pa.binary()))

    # The hash deals documents without an id to many tasks.
    order = ["doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))]
    ordered = id_and_text(docs, id_col, text_col).repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = ordered.mapInArrow(encode, "block binary")
    # Text files hold the bytes of a string as they are.
    as_text = blocks.select(F.col("block").cast("string").alias("value"))
    as_text.write.option("maxRecordsPerFile", FILE_BLOCKS).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files under ``path``: where it stands, and its ids' length and CRC-32.

    Returns ``doc_id, start, n_tokens, ids_crc32``; ``start`` counts the ids of
    all documents before it, over all files.
    """
    ship_code(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                for shard, number, doc_ids, first, ids in read_blocks(data.as_buffer()):
                    raw = ids.astype("<u4").tobytes()
                    ends = np.r_[first[1:], len(ids)]
                    crcs = [
                        zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first.tolist(), ends.tolist())
                    ]
                    same = np.ones(len(first), np.int64)
                    yield record_batch(
                        shard=shard * same,
                        number=number * same,
                        doc_id=doc_ids,
                        first=first,
                        n_tokens=ends - first,
                        ids_crc32=np.array(crcs, np.int64),
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    schema = "shard long, number long, doc_id long, first long, n_tokens long, ids_crc32 long"
    found = saved(files.select("content").mapInArrow(decode, schema), "token-index")

    # Ids before each block: within its shard, then in the shards before. One row a shard is left
    # for the last window.
    blocks = found.groupBy("shard", "number").agg(F.sum("n_tokens").alias("n"))
    shards = blocks.groupBy("shard").agg(F.sum("n").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before(Window.orderBy("shard")).alias("base"))
    blocks = blocks.select(
        "shard", "number", before(Window.partitionBy("shard").orderBy("number")).alias("inside")
    )
    places = blocks.join(shards, "shard").select(
        "shard", "number", (F.col("base") + F.col("inside")).alias("base")
    )
    return found.join(places, ["shard", "number"]).select(
        "doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"
    )
