"""Best-fit packing of tokenized documents into training sequences.

Bins are filled by minimum bin slack: for each bin, a bitset subset-sum over the
lengths still available finds the fullest feasible combination, which is then
removed.  Only lengths matter for this, and there are no more of them than a
sequence has tokens.  So the corpus is reduced to how often each length occurs,
a combination is taken as many times as the counts allow, and every piece is
dealt to its place by its rank among pieces of its length.  The plan has a few
thousand rows at any corpus size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwave.llm.common import id_and_text, map_batches, record_batch, saved
from clickwave.llm.tokens import library_encoder
from clickwave.session import ship_code

SEQUENCE_TOKENS = 2048
#: Bytes of token ids handed on at once.
TOGETHER = 16_000_000

PIECE = "doc_id long, piece long, start long, length long, ids binary"
RANKED = f"{PIECE}, task long, nth long"


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each used at most as often as it is available, that fill ``room`` best.

    ``counts`` must offer at least one length that fits.  Longer lengths are
    tried first, which leaves the short ones for later bins.
    """
    sums, steps = 1, []  # bit s: the lengths tried so far can fill s
    mask = (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = (sums | sums << length) & mask
            if grown == sums:
                break
            steps.append((length, sums))
            sums = grown
        if sums >> room & 1:
            break
    left, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(length)
            left -= length
    return chosen


def plan_bins(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Bins for ``counts[length]`` pieces of each length.

    Returns ``(length, first rank, sequence, pieces a bin, offset)`` rows: the
    pieces of that length from that rank on go to consecutive sequences from
    that one on, so many in each, from that offset on.
    """
    counts = {length: n for length, n in counts.items() if n}
    given: dict[int, int] = defaultdict(int)
    plan, sequence = [], 0
    while counts:
        # The longest piece left needs a bin anyway: fill what it leaves free.
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        rest = {length: n for length, n in rest.items() if n and length <= room - longest}
        chosen = [longest, *(fullest(rest, room - longest) if rest else [])]
        times = min(counts[length] // chosen.count(length) for length in set(chosen))
        offset = 0
        for length in sorted(set(chosen), reverse=True):
            each = chosen.count(length)
            plan.append((length, given[length], sequence, each, offset))
            given[length] += each * times
            counts[length] -= each * times
            offset += each * length
            if not counts[length]:
                del counts[length]
        sequence += times
    return plan


def token_pieces(
    docs: DataFrame, spec: str, room: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's token ids, cut only where they exceed ``room``, as one row a piece.

    ``nth`` numbers the pieces of a task that have the same length.
    """
    ship_code(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = library_encoder(spec), TaskContext.get().partitionId()
        end, seen = end_id.to_bytes(4, "little"), defaultdict(int)
        rows, size = [], 0

        def found() -> pa.RecordBatch:
            columns = dict(zip((c.split()[0] for c in RANKED.split(", ")), zip(*rows, strict=True), strict=True))
            return record_batch(**{k: pa.array(v, None if k == "ids" else pa.int64()) for k, v in columns.items()})

        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for name, ids in zip(names, encoder.ids(batch.column("text").to_pylist()), strict=True):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, room)):
                    part = ids[4 * start : 4 * (start + room)]
                    length = len(part) // 4
                    rows.append((name, piece, start, length, part, task, seen[length]))
                    seen[length] += 1
                    size += len(part)
                    if size >= TOGETHER:
                        yield found()
                        rows, size = [], 0
            if rows:
                yield found()
                rows, size = [], 0

    return id_and_text(docs, id_col, text_col).mapInArrow(cut, RANKED)


def pack_documents(
    docs: DataFrame,
    spec: str,
    room: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into as few sequences of at most ``room`` tokens as the method finds.

    A document is its token ids and ``end_id``; only longer ones than ``room``
    are cut, into pieces of ``room`` tokens and a last one that may be shorter.
    Returns ``doc_id, piece, start, length, ids, sequence_id, offset``: a sequence
    is the ``ids`` of its pieces, little-endian unsigned 32-bit integers, joined in
    order of ``offset``.

    Null texts count as empty and hold the end id alone.  Null ids and repeated
    rows are packed like any other row.  An empty table gives no rows.
    """
    pieces = saved(token_pieces(docs, spec, room, end_id, id_col, text_col), "token-pieces")

    # Rank among all pieces of a length: those of earlier tasks, then nth in its own task.
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = saved(per_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "lengths")
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(plan_bins(counts, room), np.int64).reshape(-1, 5)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    def make():
        def place(batch: pa.RecordBatch) -> pa.RecordBatch:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            # Plan rows are sorted by length and first rank: find the last one not beyond the piece.
            most = 1 + max(int(rank.max()), int(plan[:, 1].max()))
            row = plan[np.searchsorted(plan[:, 0] * most + plan[:, 1], length * most + rank, "right") - 1]
            bin_, slot = np.divmod(rank - row[:, 1], row[:, 3])
            columns = {c.split()[0]: batch.column(c.split()[0]) for c in PIECE.split(", ")}
            return record_batch(**columns, sequence_id=row[:, 2] + bin_, offset=row[:, 4] + slot * length)

        return place

    ranked = pieces.join(per_task, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    return map_batches(
        ranked.select(*[c.split()[0] for c in PIECE.split(", ")], "rank"),
        make,
        f"{PIECE}, sequence_id long, offset long",
    )
