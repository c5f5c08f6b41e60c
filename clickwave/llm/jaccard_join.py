"""Groups of documents whose sets of word n-grams overlap, by an exact similarity join.

Every set is sorted with rare n-grams first.  Two sets that are similar enough share
an n-gram in their first places, so only those places are put in index lists, one
list for each n-gram.  Relations between sets then save most of the comparing:

* Within a list, entries are sorted by the size of their sets and their place in
  them.  Together these limit how much two sets can still have in common, and
  where an entry's place is too late, the rest of its block, the entries of the
  same size, is skipped with it.
* Each set is first compared with one leader of its list.  Sets that are found
  similar to the same one are in one group already and need no answer of their own.
* Sets that resemble each other at all form a family.  One of them is the hub, and
  the others are described by their differences from it, which are small.  What any
  two of them share follows from these alone, so a family's answers come from the
  hub's and not from comparing whole sets.
* For pairs of different families with a common leader, what each shares with the
  leader limits what they share with each other, and often settles the answer.

Only the pairs that remain are compared, first by outlines of a few bits for each
n-gram, which show most of the unlike ones, and then n-gram by n-gram.  N-grams are
told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwave.llm.common import id_and_text, map_batches, record_batch, saved, text_bytes, whole_groups
from clickwave.llm.components import component_of
from clickwave.session import ship_code

#: Shingles hashed at once, so that a very long text needs no more memory than this.
BLOCK = 1 << 16
#: Cells that n-grams are counted in. Their number only shapes the order of n-grams, not the answer.
CELLS = 1 << 20
SEGMENTS = 64
#: Entries of a list that are compared in one task; longer lists are cut.
LIST_BLOCK = 1 << 14
#: Pairs that a task holds before it hands them on.
HELD_PAIRS = 1 << 18
#: Similarity in percent from which sets are of one family, sets of a family that are
#: compared in one task, twice over, and n-grams that are looked at together.
FAMILY = 50
FAMILY_BLOCK = 512
TOGETHER = 4096


def shingles(text: bytes, words_each: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; A-Z is lower-cased.

    A text with fewer words is one n-gram; one without words has none.
    """
    words = text.lower().split()
    n = max(1, len(words) - words_each + 1) if words else 0
    hashes = np.empty(n, np.uint64)
    for start in range(0, n, BLOCK):
        stop = min(n, start + BLOCK)
        runs = [words[start + i : stop + i] for i in range(min(words_each, len(words)))]
        grams = map(b" ".join, zip(*runs, strict=False))
        hashes[start:stop] = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, stop - start)
    return np.unique(hashes.view(np.int64))


def outline(grams: np.ndarray) -> bytes:
    """A bitmap with two to four bits for each n-gram, one of them set."""
    bits = np.zeros(1 << max(3, (2 * len(grams) - 1).bit_length()), bool)
    bits[grams & (len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def most_in_common(n: tuple[int, int], outlines: tuple[bytes, bytes]) -> int:
    """How many n-grams two sets can share at most: a bit that only one has set stands for one it has alone."""
    one, other = (np.frombuffer(o, np.uint8) for o in outlines)
    length = min(len(one), len(other))
    one, other = (np.bitwise_or.reduce(o.reshape(-1, length)) for o in (one, other))
    return min(n[0] - int(np.bitwise_count(one & ~other).sum()), n[1] - int(np.bitwise_count(other & ~one).sum()))


def shingle_sets(docs: DataFrame, words_each: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n, digest, outline, grams``: the set of each text, its size, and a digest and an outline to compare it by."""

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [shingles(t, words_each) for t in text_bytes(batch)]
            sizes = np.fromiter(map(len, sets), np.int32, len(sets))
            grams = pa.ListArray.from_arrays(np.r_[0, sizes.cumsum()].astype(np.int32), np.concatenate(sets))
            digests = [xxhash.xxh3_128_hexdigest(s.tobytes()) for s in sets]
            outlines = pa.array(map(outline, sets), pa.binary())
            return record_batch(doc_id=batch.column("doc_id"), n=sizes, digest=digests, outline=outlines, grams=grams)

        return apply

    schema = "doc_id long, n int, digest string, outline binary, grams array<long>"
    return map_batches(id_and_text(docs, id_col, text_col), make, schema)


def _cell(grams: np.ndarray) -> np.ndarray:
    return grams & (CELLS - 1)


def frequencies(sets: DataFrame) -> np.ndarray:
    """By cell, how much more often than usual its n-grams occur: common n-grams stand out.

    Every task counts all its n-grams in a table of fixed size, and the tables are
    added up in segments.
    """
    ship_code(sets.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            counts += np.bincount(_cell(batch.column("grams").flatten().to_numpy()), minlength=CELLS)
        parts = [part.tobytes() for part in np.split(counts, SEGMENTS)]
        yield record_batch(segment=np.arange(SEGMENTS), counts=parts)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(batch.column("segment").to_pylist(), batch.column("counts")):
                sums[segment] = sums.get(segment, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        if sums:
            yield record_batch(segment=list(sums), counts=[s.tobytes() for s in sums.values()])

    schema = "segment long, counts binary"
    parts = sets.select("grams").mapInArrow(count, schema).repartition("segment").mapInArrow(add_up, schema)
    counts = np.zeros((SEGMENTS, CELLS // SEGMENTS), np.int64)
    for row in parts.collect():  # one table of fixed size
        counts[row.segment] = np.frombuffer(row.counts, np.int64)
    counts = counts.ravel()
    return np.clip(counts - int(np.median(counts)), 0, 2**31 - 1).astype(np.int32)


def needed_overlap(one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """How much two sets of these sizes must share to be ``percent`` similar."""
    return -(-percent * (one + other) // (100 + percent))


def index_entries(sets: DataFrame, often: np.ndarray, percent: int) -> DataFrame:
    """``list, gram, node, n, place``: the first places of every set, rare n-grams first.

    The lists of very common n-grams are cut; ``list`` is then different from ``gram``.
    """
    shared = sets.sparkSession.sparkContext.broadcast(often)  # one table of fixed size

    def make():
        counts = shared.value

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            grams = batch.column("grams")
            flat, ends = grams.flatten().to_numpy(), grams.offsets.to_numpy() - grams.offsets[0].as_py()
            count = counts[_cell(flat)]
            n = np.diff(ends)
            first = n - -(-percent * n // 100) + 1
            order = [s + np.lexsort((flat[s:e], count[s:e]))[:p] for s, e, p in zip(ends, ends[1:], first)]
            order = np.concatenate(order)
            row = np.repeat(np.arange(len(n)), first)
            place = np.arange(len(row)) - np.repeat(first.cumsum() - first, first)
            gram, node = flat[order], batch.column("node").to_numpy()[row]
            cuts = count[order].astype(np.int64) // LIST_BLOCK + 1
            part = ((node * 0x9E3779B1) ^ (gram >> 7)) % cuts  # other cuts for every n-gram
            return record_batch(
                list=gram ^ (part + (cuts > 1) << 40), gram=gram, node=node, n=n[row].astype(np.int32), place=place.astype(np.int32)
            )

        return apply

    return map_batches(sets.select("node", "grams"), make, "list long, gram long, node long, n int, place int")


def led_entries(entries: DataFrame, percent: int) -> DataFrame:
    """Entries of n-grams that several sets have, each with a ``leader`` from its list to compare with.

    A list is cut into runs of sets whose sizes allow them to be similar.  The set of
    middle size leads its run; it is itself compared with the set before it.
    """
    ship_code(entries.sparkSession)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "list"):
            key, gram, node, n, place = (table[c].to_numpy() for c in ("list", "gram", "node", "n", "place"))
            starts = np.r_[True, key[1:] != key[:-1]]
            at = np.arange(len(key))
            first = np.maximum.accumulate(np.where(starts, at, 0))  # of the run
            rows = at
            while len(rows := rows[100 * n[first[rows]].astype(np.int64) < percent * n[rows].astype(np.int64)]):
                new = np.r_[True, first[rows[1:]] != first[rows[:-1]]]
                first[rows] = np.maximum.accumulate(np.where(new, rows, 0))
            leader = first + np.bincount(first, minlength=len(at))[first] // 2
            leader = np.where((leader == at) & ~starts, at - 1, leader)
            kept = ~(starts & np.r_[starts[1:], True]) | (key != gram)
            yield record_batch(
                gram=gram[kept], node=node[kept], n=n[kept], place=place[kept],
                leader=node[leader][kept], leader_n=n[leader][kept], leader_place=place[leader][kept],
            )

    schema = "gram long, node long, n int, place int, leader long, leader_n int, leader_place int"
    together = entries.repartition("list").sortWithinPartitions("list", "n", "node")
    return together.mapInArrow(lead, schema)


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b, least, most``: how many n-grams the sets of each pair share.

    Both numbers are the same, unless the outlines show that the sets are less than
    ``percent`` similar; then ``most`` is a bound and ``least`` is 0.
    """
    pairs = saved(pairs.distinct(), "pairs")

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            n = [batch.column(c).to_numpy().astype(np.int64) for c in ("a_n", "b_n")]
            outlines = zip(*(batch.column(c).to_pylist() for c in ("a_outline", "b_outline")))
            most = np.fromiter(map(most_in_common, zip(*n), outlines), np.int64, len(n[0]))
            return record_batch(
                a=batch.column("a"), b=batch.column("b"), most=most.astype(np.int32), open=most >= needed_overlap(*n, percent)
            )

        return apply

    def with_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            named = [F.col(c).alias(f"{side}_{c}") for c in columns]
            pairs = pairs.join(sets.select(F.col("node").alias(side), *named), side)
        return pairs

    bounds = map_batches(with_sets(pairs, sets, "n", "outline"), make, "a long, b long, most int, open boolean")
    bounds = saved(bounds, "bounds")
    left = bounds.where("open").select("a", "b")
    nodes = saved(left.select(F.col("a").alias("node")).union(left.select("b")).distinct(), "pairs")
    wanted = saved(sets.select("node", "grams").join(nodes, "node", "left_semi"), "compared-sets")
    common = F.size(F.array_intersect("a_grams", "b_grams"))
    shared = with_sets(left, wanted, "grams").select("a", "b", common.alias("least"), common.alias("most"))
    return saved(shared.union(bounds.where("not open").select("a", "b", F.lit(0), "most")), "compared")


def _similar_pairs(n: np.ndarray, root: np.ndarray, changes: list[np.ndarray], percent: int) -> np.ndarray:
    """Places of similar sets of different groups, one pair for two groups, by their changes to one hub."""
    size = np.fromiter(map(len, changes), np.int64, len(changes))
    gram, column, times = np.unique(np.concatenate(changes), return_inverse=True, return_counts=True)
    used = np.flatnonzero(times > 1)
    place = np.full(len(gram), -1)
    place[used] = np.arange(len(used))
    row, column = np.repeat(np.arange(len(n)), size), place[column]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    shared = np.zeros((len(n), len(n)), np.float32)  # exact for whole numbers of this size
    for start in range(0, len(used), TOGETHER):
        some = slice(*np.searchsorted(column, [start, start + TOGETHER]))
        has = np.zeros((len(n), min(TOGETHER, len(used) - start)), np.float32)
        has[row[some], column[some] - start] = 1
        shared += has @ has.T
    apart = size[:, None] + size - 2 * shared.astype(np.int64)  # n-grams that only one of two sets has
    both = n[:, None] + n
    linked = (100 + percent) * (both - apart) >= 2 * percent * both
    pairs = np.argwhere(np.triu(linked & (root[:, None] != root), 1))
    groups = np.sort(root[pairs], axis=1)
    return pairs[np.unique(groups, axis=0, return_index=True)[1]] if len(pairs) else pairs


def family_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between the groups of each family.

    ``members`` has ``node, root, family``: a set, its group, and its family's hub.
    Large families are compared in blocks, each with each.
    """
    ship_code(sets.sparkSession)
    families = members.groupBy("family").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size")
    )
    families = families.where("low != high").select("family", F.expr(f"(size - 1) div {FAMILY_BLOCK} + 1").alias("blocks"))
    members = saved(members.join(families, "family"), "families")
    wanted = saved(members.select("node").union(members.select("family")).distinct(), "families")
    wanted = saved(sets.join(wanted, "node", "left_semi"), "compared-sets")
    hubs = wanted.select(F.col("node").alias("family"), F.col("grams").alias("hub"))
    changes = F.concat(F.array_except("grams", "hub"), F.array_except("hub", "grams")).alias("changes")
    described = members.join(wanted, "node").join(hubs, "family")
    described = saved(described.select("family", "blocks", "node", "root", "n", changes), "families")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cell, node, root, n = (table[c].to_numpy().astype(np.int64) for c in ("cell", "node", "root", "n"))
            changes = [c.values.to_numpy() for c in table["changes"]]
            starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]).tolist()
            for s, e in zip(starts, [*starts[1:], len(cell)]):
                pairs = _similar_pairs(n[s:e], root[s:e], changes[s:e], percent) + s
                if len(pairs):
                    yield record_batch(a=node[pairs[:, 0]], b=node[pairs[:, 1]])

    block = F.expr("pmod(xxhash64(node), blocks)").alias("block")
    dealt = described.select("*", block, F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
    cell = F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")).alias("cell")
    dealt = dealt.select(cell, "node", "root", "n", "changes")
    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def open_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """``a, b, similar``: pairs of different families that share an index list and may be similar.

    ``similar`` tells whether they are for certain, by what both share with their
    leader.  ``entries`` has ``cell, block, node, n, place, family, leader,
    leader_n, least, most``, the last two being what a set shares with its leader, or
    -1 if they were not compared; entries of a cell are compared, if it has two blocks only
    between them.
    """
    ship_code(entries.sparkSession)

    columns = entries.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        held = 0

        def pairs() -> pa.RecordBatch:
            pairs = np.unique(np.stack([np.concatenate(c) for c in zip(*found)]), axis=1)
            found.clear()
            return record_batch(a=pairs[0], b=pairs[1], similar=pairs[2] == 1)

        for table in whole_groups(batches, "cell"):
            cell, block, node, n, place, family, leader, leader_n, low, high = (
                table[c].to_numpy().astype(np.int64) for c in columns
            )
            starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            lengths = np.diff(np.r_[starts, len(cell)])
            stop = np.repeat(starts + lengths, lengths)
            mixed = np.repeat(np.minimum.reduceat(block, starts) != np.maximum.reduceat(block, starts), lengths)
            sizes = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (n[1:] != n[:-1])])
            next_size = np.repeat(np.r_[sizes[1:], len(cell)], np.diff(np.r_[sizes, len(cell)]))
            one = np.arange(len(cell))
            other = one + 1
            while True:
                inside = other < stop[one]
                one, other = one[inside], other[inside]
                need = needed_overlap(n[one], n[other], percent)
                # Later entries are larger still: once this one is too small or too late, it is done.
                goes_on = (100 * n[one] >= percent * n[other]) & (n[one] - place[one] >= need)
                one, other, need = one[goes_on], other[goes_on], need[goes_on]
                if not len(one):
                    break
                fits = n[other] - place[other] >= need
                asked = fits & (family[one] != family[other]) & ((block[one] != block[other]) | ~mixed[one])
                a, b, need = one[asked], other[asked], need[asked]
                known = (leader[a] == leader[b]) & (low[a] >= 0) & (low[b] >= 0)
                most = np.minimum(high[a], high[b]) + np.minimum(n[a] - low[a], n[b] - low[b])
                least = low[a] + low[b] - leader_n[a]
                # A set and its own leader were compared before, and are in different families.
                apart = ((leader[a] == node[b]) & (low[a] >= 0)) | ((leader[b] == node[a]) & (low[b] >= 0))
                left = ~apart & (~known | (most >= need))
                ends = np.sort([node[a][left], node[b][left]], axis=0)
                found.append((*ends, (known & (least >= need))[left]))
                held += len(ends[0])
                if held > HELD_PAIRS:
                    yield pairs()
                    held = 0
                other = np.where(fits, other + 1, next_size[other])
        if found:
            yield pairs()

    together = entries.repartition("cell").sortWithinPartitions("cell", "n", "place")
    return together.mapInArrow(compare, "a long, b long, similar boolean")


def similar_links(sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between those sets of ``node, n, outline, grams`` that are ``percent`` similar.

    Not every similar pair is listed, but every one is joined by a chain of links.
    """
    entries = saved(led_entries(index_entries(sets, frequencies(sets), percent), percent), "index-lists")
    pair = [F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")]

    # First, every set and its leaders.
    need = f"({percent} * (n + leader_n) + {99 + percent}) div {100 + percent}"
    may_be = f"node != leader and n - place >= {need} and leader_n - leader_place >= {need}"
    led = compared(entries.where(may_be).select(*pair), sets, min(FAMILY, percent))
    sizes = saved(entries.select("node", "n").union(entries.select("leader", "leader_n")).distinct(), "set-sizes")

    def similar(pairs: DataFrame, least: int) -> DataFrame:
        of = lambda side: sizes.select(F.col("node").alias(side), F.col("n").alias(f"{side}_n"))
        enough = f"100L * least >= {least}L * (a_n + b_n - least)"
        return pairs.join(of("a"), "a").join(of("b"), "b").where(enough).select("a", "b")

    links = saved(similar(led, percent), "similar")

    # Then the members of each family, by their differences from its hub.
    groups = component_of(links).withColumnRenamed("root", "group")
    families = component_of(saved(similar(led, min(FAMILY, percent)), "similar")).withColumnRenamed("root", "family")
    families = saved(families.join(groups, "node", "left").select("node", "family", F.coalesce("group", "node").alias("root")), "families")
    links = links.unionByName(family_links(families, sets, percent))

    # At last what is left between families.
    grouped = entries.join(families.select("node", "family"), "node", "left")
    grouped = grouped.withColumn("family", F.coalesce("family", "node"))
    lists = grouped.groupBy("gram").agg(F.min("family").alias("low"), F.max("family").alias("high"), F.count("*").alias("length"))
    lists = lists.where("low != high").select("gram", F.expr(f"(length - 1) div {LIST_BLOCK} + 1").alias("blocks"))
    mixed = grouped.join(lists, "gram").select("*", *pair).join(led, ["a", "b"], "left")
    shared = lambda c: F.when(F.col("node") == F.col("leader"), F.col("n")).otherwise(F.coalesce(c, F.lit(-1)))
    mixed = mixed.withColumns({c: shared(c) for c in ("least", "most")})
    mixed = mixed.withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
    mixed = mixed.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    cell = F.xxhash64("gram", F.least("block", "other"), F.greatest("block", "other")).alias("cell")
    mixed = mixed.select(cell, "block", "node", "n", "place", "family", "leader", "leader_n", "least", "most")
    opened = saved(open_pairs(mixed, percent).groupBy("a", "b").agg(F.max("similar").alias("similar")), "open-pairs")
    found = similar(compared(opened.where("not similar").select("a", "b"), sets, percent), percent)
    return links.unionByName(opened.where("similar").select("a", "b")).unionByName(found)


def similar_documents(
    docs: DataFrame,
    percent: int = 80,
    words_each: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents are linked if their sets of distinct word n-grams have a Jaccard
    similarity of ``percent`` or more.  ``component_id`` is the smallest id
    reachable over links.

    Null texts count as empty; texts without words have no n-grams and are linked
    with nothing, not even with each other.  Repeated rows are returned as often as
    they come.  A null id is no component's id unless all ids of the component are
    null.  An empty table gives no rows.
    """
    sets = shingle_sets(docs, words_each, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    sets = saved(sets, "shingle-sets")
    repeated = sets.where("n > 0").groupBy("digest").agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    repeated = saved(repeated.where("copies > 1").drop("copies"), "repeated-sets")
    members = sets.select("row", "doc_id", "n", "digest").join(repeated, "digest", "left")
    members = saved(members.select("row", "doc_id", "n", F.coalesce("node", "row").alias("node")), "set-members")

    copies = saved(members.where("row != node").select("row"), "copies")
    distinct = sets.where("n > 0").join(copies, "row", "left_anti").select(F.col("row").alias("node"), "n", "outline", "grams")
    roots = component_of(similar_links(distinct, percent))
    members = members.join(roots, "node", "left").select("doc_id", "n", F.coalesce("root", "node").alias("root"))
    groups = members.groupBy("root").agg(F.min("doc_id").alias("low"), F.count("*").alias("size"))
    groups = saved(groups.where("size > 1").drop("size"), "groups")
    return members.join(groups, "root", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("low", "doc_id").alias("component_id")
    )
