"""Byte-level BPE encoding and decoding.

A word's parts and the ranks of its adjacent pairs are held in two short arrays.
The pair of least rank is merged, which deletes one boundary, and the ranks on
either side are refreshed, until no pair can be merged.  Words longer than
``SHORT`` bytes find the next pair through a heap, so that a text without spaces
takes no quadratic time.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from clickwave.llm.common import id_and_text, map_batches, record_batch
from clickwave.llm.tokens import PieceCache

#: How byte-level tokenizers cut text into words; white space is Unicode's.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d"
    r"| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SHORT = 200
NONE = 1 << 40


def _byte_names() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary given as its JSON text."""

    def __init__(self, spec: str):
        loaded = json.loads(spec)
        vocab, merges = loaded["model"]["vocab"], loaded["model"]["merges"]
        names = _byte_names()
        as_bytes = lambda token: bytes(names[c] for c in token)
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.pieces = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            if token not in self.special:
                self.pieces[i] = as_bytes(token)
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.of_byte = [vocab[name] for name in sorted(names, key=names.get)]
        #: Rank of a pair of ids (the left one shifted by 32 bits), and the id it becomes.
        self.rank: dict[int, int] = {}
        self.merged: list[int] = []
        for pair in merges:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[vocab[left] << 32 | vocab[right]] = len(self.merged)
            self.merged.append(vocab[left + right])
        self._words = regex.compile(WORDS)
        special = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self._special = regex.compile(f"({special})") if special else None
        self._cache = PieceCache(lambda pieces: list(map(self._encode, pieces)), tuple(self.special))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return self._cache.ids(texts)

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 bytes of the text that ``ids`` stand for; broken sequences become U+FFFD."""
        out = b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return out.decode("utf-8", "replace").encode()

    def _encode(self, text: str) -> bytes:
        ids: list[int] = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for word in self._words.findall(part):
                    ids.extend(self._merge([self.of_byte[b] for b in word.encode()]))
        return np.array(ids, "<u4").tobytes()

    def _merge(self, ids: list[int]) -> list[int]:
        if len(ids) > SHORT:
            return self._merge_long(ids)
        rank = self.rank
        ranks = [rank.get(a << 32 | b, NONE) for a, b in zip(ids, ids[1:])]
        while ranks:
            low = min(ranks)
            if low == NONE:
                break
            i = ranks.index(low)
            ids[i] = self.merged[low]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank.get(ids[i - 1] << 32 | ids[i], NONE)
            if i < len(ranks):
                ranks[i] = rank.get(ids[i] << 32 | ids[i + 1], NONE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges in the same order, with the pairs in a heap and the parts linked."""
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < end:
                pair = ids[i] << 32 | ids[after[i]]
                if pair in self.rank:
                    heapq.heappush(heap, (self.rank[pair], i, pair))

        for i in range(end):
            offer(i)
        while heap:
            low, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= end or ids[i] << 32 | ids[j] != pair:
                continue  # one of its parts has been merged meanwhile
            ids[i], ids[j] = self.merged[low], -1
            after[i] = after[j]
            if after[j] < end:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [i for i in ids if i >= 0]


@lru_cache(maxsize=2)
def _codec(spec: str) -> ByteBpe:
    """One codec per worker process, so that its cache lasts from task to task."""
    return ByteBpe(spec)


def encode_texts(
    docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, ids``: the token ids of every text, as little-endian unsigned 32-bit integers.

    ``spec`` is the tokenizer's JSON text.  The string of a special token in a
    text gives that token's id.  Null and empty texts have no ids.  Repeated rows
    are encoded as often as they come; an empty table gives no rows.
    """

    def make():
        codec = _codec(spec)

        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = list(codec.encode(batch.column("text").to_pylist()))
            return record_batch(doc_id=batch.column("doc_id"), ids=pa.array(ids, pa.binary()))

        return encode

    return map_batches(id_and_text(docs, id_col, text_col), make, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, spec: str) -> DataFrame:
    """``doc_id, ids, text``: what ``encode_texts`` returns, with the texts restored.

    Null ids give an empty text.
    """

    def make():
        codec = _codec(spec)

        def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [codec.decode(i or b"") for i in batch.column("ids").to_pylist()]
            return record_batch(
                doc_id=batch.column("doc_id"),
                ids=batch.column("ids"),
                text=pa.array(texts, pa.binary()).cast(pa.string()),
            )

        return decode

    return map_batches(encoded.select("doc_id", "ids"), make, "doc_id long, ids binary, text string")
