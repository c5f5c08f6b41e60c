"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found by the general
pigeonhole principle: the 64 bits are cut into partitions, each with its own
distance threshold, such that any close pair is within the threshold of at least
one partition.  Correlated bits are grouped, and the thresholds come from dynamic
programming on the candidate counts estimated from all fingerprints.  Candidates
are then verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwave.llm.common import id_and_text, map_batches, record_batch, saved, text_bytes
from clickwave.llm.components import component_of
from clickwave.session import ship_code

BITS = 64
SEED = 42
#: Shingles hashed at once, so that a very long text needs no more memory than this.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text: each bit as in the majority of its word shingles' hashes.

    A-Z is lower-cased and words are cut at ASCII white space.  A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(BITS, np.int64)
    for start in range(0, n, BLOCK):
        stop = min(n, start + BLOCK)
        runs = [words[start + i : stop + i] for i in range(min(shingle_words, len(words)))]
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*runs, strict=False))),
            np.dtype("<u8"),
            stop - start,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fp``: the fingerprint of every text, as a signed long."""

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            fps = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch)], np.uint64)
            return record_batch(doc_id=batch.column("doc_id"), fp=fps.view(np.int64))

        return apply

    return map_batches(id_and_text(docs, id_col, text_col), make, "doc_id long, fp long")


def bit_groups(fps: DataFrame, parts: int) -> list[list[int]]:
    """Cut the 64 bits into equal groups, keeping bits that vary together in one group."""

    def make():
        def moments(batch: pa.RecordBatch) -> pa.RecordBatch:
            fp = batch.column("fp").to_numpy().view(np.uint8).reshape(-1, 8)
            x = np.unpackbits(fp, axis=1, bitorder="little").astype(np.float32)
            both = (x.T @ x).astype(np.int64).ravel()
            return record_batch(cell=np.arange(BITS * BITS), n=both)

        return moments

    sums = map_batches(fps.select("fp"), make, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    both = np.zeros(BITS * BITS)
    for cell, n in sums.collect():  # 64 x 64 numbers at any size
        both[cell] = n
    both = both.reshape(BITS, BITS) / max(1, fps.count())
    mean = np.diag(both)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs(both - np.outer(mean, mean)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)

    left, groups = set(range(BITS)), []
    for i in range(parts):
        size = (BITS - sum(map(len, groups))) // (parts - i)
        free = sorted(left)
        group = [free[int(np.argmax(related[np.ix_(free, free)].sum(axis=1)))]]
        while len(group) < size:
            free = sorted(left - set(group))
            group.append(free[int(np.argmax(related[np.ix_(free, group)].sum(axis=1)))])
        left -= set(group)
        groups.append(sorted(group))
    return groups


def _pick(fp: np.ndarray, bits: list[int]) -> np.ndarray:
    """The chosen bits of each fingerprint, packed into a number."""
    out = np.zeros(len(fp), np.int64)
    for i, b in enumerate(bits):
        out |= ((fp >> np.int64(b)) & 1) << np.int64(i)
    return out


def close_shares(fps: DataFrame, groups: list[list[int]], distance: int) -> np.ndarray:
    """Estimated share of pairs within each distance (0 to ``distance``) in each group.

    Each group is cut into pieces of at most 11 bits whose values are counted
    over all fingerprints; the pieces' distances are taken as independent.
    """
    pieces = [(g, bits[i : i + 11]) for g, bits in enumerate(groups) for i in range(0, len(bits), 11)]

    def make():
        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            fp = batch.column("fp").to_numpy()
            cells = [_pick(fp, bits) + (i << 11) for i, (_, bits) in enumerate(pieces)]
            cell, n = np.unique(np.concatenate(cells), return_counts=True)
            return record_batch(cell=cell, n=n.astype(np.int64))

        return count

    counts = np.zeros((len(pieces), 1 << 11))
    sums = map_batches(fps.select("fp"), make, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    for cell, n in sums.collect():  # 2,048 numbers a piece at most
        counts[cell >> 11, cell & 2047] = n
    total = max(1.0, counts[0].sum())
    shares = np.zeros((len(groups), distance + 1))
    shares[:, 0] = 1
    for i, (g, bits) in enumerate(pieces):
        p, at = counts[i] / total, np.arange(1 << 11)
        near = np.zeros(distance + 1)
        for d in range(distance + 1):
            for flip in combinations(range(len(bits)), d):
                near[d] += p @ p[at ^ sum(1 << b for b in flip)]
        shares[g] = np.convolve(shares[g], near)[: distance + 1]
    return shares.cumsum(axis=1)


def thresholds(shares: np.ndarray, groups: list[list[int]], distance: int, rows: int) -> list[int]:
    """A threshold for each group, -1 to leave it out, at the least estimated work.

    If the thresholds add up to ``distance - groups + 1``, a pair within
    ``distance`` is within the threshold of at least one group.  The work of a
    group is the keys it makes plus the candidates it lets through.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for share, bits in zip(shares, groups, strict=True):
        grown: dict[int, tuple[float, list[int]]] = {}
        for used, (work, chosen) in best.items():
            for t in range(-1, distance + 1):
                keys = len(list(combinations(bits, t))) if t >= 0 else 0
                cost = work + (rows * keys + rows * rows / 2 * share[t] if t >= 0 else 0)
                if used + t not in grown or cost < grown[used + t][0]:
                    grown[used + t] = (cost, [*chosen, t])
        best = grown
    return best[distance - len(groups) + 1][1]


def _keys(fps: DataFrame, groups: list[list[int]], limits: list[int]) -> DataFrame:
    """``key, fp``: two fingerprints share a key if a group's threshold lets them through.

    For a threshold t, every choice of t bits is masked out in turn: values that
    differ in t bits at most are equal under one of the masks.
    """
    probes = [
        (g, [b for b in bits if b not in masked])
        for g, (bits, t) in enumerate(zip(groups, limits, strict=True))
        if t >= 0
        for masked in combinations(bits, t)
    ]
    masks = [
        (i, sum(1 << b for b in bits) - (1 << BITS if BITS - 1 in bits else 0))
        for i, (_, bits) in enumerate(probes)
    ]
    keys = [F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(mask))) for i, mask in masks]
    return fps.select(F.explode(F.array(*keys)).alias("key"), "fp")


def _linked(fp: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join what is close among the distinct ``fp``: n close copies give n - 1.

    Goes from each fingerprint to those close to it that weren't reached yet.
    """
    links: list[tuple[int, int]] = []
    while len(fp):
        reached, fp = [fp[0]], fp[1:]
        while reached and len(fp):
            at = reached.pop()
            near = np.bitwise_count((fp ^ at).view(np.uint64)) <= distance
            if near.any():
                found, fp = fp[near], fp[~near]
                links.extend((int(at), f) for f in found.tolist())
                reached.extend(found)
    return links


def close_links(fps: DataFrame, distance: int = 3, parts: int = 3) -> DataFrame:
    """``a, b``: links between distinct fingerprints that differ in ``distance`` bits or fewer.

    Not every close pair is listed, but every close pair is joined by a chain of
    listed links, each of them a close pair itself.
    """
    rows = fps.count()
    groups = bit_groups(fps, parts)
    limits = thresholds(close_shares(fps, groups, distance), groups, distance, rows)
    keyed = _keys(fps, groups, limits)
    ship_code(fps.sparkSession)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; the last key of a batch may go on in the next."""
        key, fp = np.empty(0, np.int64), np.empty(0, np.int64)
        links: list[tuple[int, int]] = []

        def compare(key: np.ndarray, fp: np.ndarray) -> None:
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.diff(np.r_[starts, len(key)])
            two = starts[sizes == 2]
            near = np.bitwise_count((fp[two] ^ fp[two + 1]).view(np.uint64)) <= distance
            links.extend(zip(fp[two][near].tolist(), fp[two + 1][near].tolist(), strict=True))
            for s, n in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                links.extend(_linked(fp[s : s + n], distance))

        for batch in batches:
            key = np.concatenate([key, batch.column("key").to_numpy()])
            fp = np.concatenate([fp, batch.column("fp").to_numpy()])
            ended = np.searchsorted(key, key[-1]) if len(key) else 0
            if ended:
                compare(key[:ended], fp[:ended])
                key, fp = key[ended:], fp[ended:]
            if links:
                yield record_batch(a=[a for a, _ in links], b=[b for _, b in links])
                links.clear()
        if len(key):
            compare(key, fp)
        if links:
            yield record_batch(a=[a for a, _ in links], b=[b for _, b in links])

    together = keyed.repartition("key").sortWithinPartitions("key")
    return together.mapInArrow(verify, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` is 16 hex digits.  Documents whose fingerprints differ in
    ``distance`` bits or fewer are linked, and ``component_id`` is the smallest
    id reachable over links.

    Null texts count as empty; texts without words have fingerprint zero and are
    linked like any other.  Repeated rows are returned as often as they come.  A
    null id is no component's id unless all ids of the component are null.  An
    empty table gives no rows.
    """
    marked = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("low")), "fingerprints")
    roots = component_of(close_links(distinct, distance))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "low", F.coalesce("root", "fp").alias("root")
    )
    ids = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    by_fp = saved(rooted.join(ids, "root").select("fp", "component_id"), "fingerprints")
    return marked.join(by_fp, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Rows with a null id are kept: nothing tells which of them would stay.
    """
    groups = near_duplicates(docs, shingle_words, distance, id_col, text_col)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, F.col(f"`{id_col}`").cast("long") == gone["__gone"], "left_anti")
