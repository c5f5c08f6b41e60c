"""Log-likelihood of whole documents under a word model trained on the corpus.

A gated recurrent network predicts each word from all before it; its state is
carried through a document from the first word to the last.  Its output softmax
is factored into classes: the network gives a class, then a word in it.  It is
trained by truncated backpropagation on every training document: each task
trains a copy on its own documents, and the copies are averaged.

The network knows the most frequent words.  All others share one symbol, whose
probability is divided among them by their counts in the corpus, so that every
text has a probability, whatever words it holds.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwave.llm.common import record_batch, saved
from clickwave.llm.gru import Adam, Weights, backward, forward, gru_weights, states_after
from clickwave.session import ship_code

HIDDEN = 16
#: The output softmax: so many classes of so many words each.
CLASSES = 64
CLASS_WORDS = 64
SYMBOLS = CLASSES * CLASS_WORDS
#: The symbol of all words that the network doesn't know.
RARE = SYMBOLS - 1
#: Most frequent words whose counts every task gets; the others' are joined.
COMMON_WORDS = 60_000
#: Documents the common starting point of all copies is trained on, before all see their own.
WARM_UP = 1_500
#: Documents run side by side, steps between weight updates, and words laid out at once.
LANES = 256
STEPS = 32
LAID_OUT = 1_500_000
#: Words a task counts before it passes the counts on.
COUNTED = 400_000

#: The end of a document, counted as a word. No word holds white space.
END = b" "

SCORED = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_common long, "
    "base double, model double, n_rare long, others array<string>"
)


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all ``texts``, the ends of documents included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array(list(seen), pa.binary()).cast(pa.string())
            return record_batch(word=words, n=np.fromiter(seen.values(), np.int64, len(seen)))

        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                seen.update(text.as_py().lower().split())
                seen[END] += 1
                if len(seen) > COUNTED:
                    yield counted()
                    seen.clear()
        if seen:
            yield counted()

    counts = texts.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _choice(odds: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the wanted column of each row under a softmax, and its gradient.

    States lie within -1 and 1, which keeps the odds small enough for ``exp``.
    """
    rows = np.arange(len(wanted))
    log_odds = odds[rows, wanted]
    np.exp(odds, out=odds)
    total = odds @ np.ones(odds.shape[1], np.float32)
    odds /= total[:, None]
    odds[rows, wanted] -= 1
    return log_odds - np.log(total), odds


@dataclass
class WordModel:
    """Frequent words, best known first, with their counts; and the weights of the network."""

    ids: dict[bytes, int]
    counts: np.ndarray
    words: int
    distinct: int
    layer: Weights
    out: Weights

    def symbols(self, words: list[bytes]) -> np.ndarray:
        """Places in the list of frequent words; -1 for others."""
        return np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))

    def outputs(self, states: np.ndarray, wanted: np.ndarray, learn: bool = False):
        """Log-probability of each wanted symbol given the state before it; gradients if asked for."""
        of_class, in_class = np.divmod(wanted, CLASS_WORDS)
        total, error = _choice(states @ self.out["class"] + self.out["class_bias"], of_class)
        grads, to_states = {}, None
        if learn:
            error /= len(wanted)
            grads = {k: np.zeros_like(v) for k, v in self.out.items()}
            grads["class"], grads["class_bias"] = states.T @ error, error.sum(axis=0)
            to_states = error @ self.out["class"].T
        order = np.argsort(of_class.astype(np.uint8), kind="stable")
        ends = np.searchsorted(of_class[order], np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(ends)).tolist():
            own = order[ends[c] : ends[c + 1]]
            seen = states[own]
            log_p, error = _choice(seen @ self.out["word"][c] + self.out["word_bias"][c], in_class[own])
            total[own] += log_p
            if learn:
                error /= len(wanted)
                grads["word"][c], grads["word_bias"][c] = seen.T @ error, error.sum(axis=0)
                to_states[own] += error @ self.out["word"][c].T
        return total, grads, to_states

    def windows(self, documents: list[np.ndarray]) -> Iterator[tuple]:
        """Documents laid out side by side, cut into windows of ``STEPS`` words.

        Each lane is a row of documents; the longest come first and go to the lane
        that is shortest so far.  Yields the symbols before, the symbols wanted
        (-1 where a lane has ended), where documents begin and whose words they are.
        """
        lanes: list[list[int]] = [[] for _ in range(min(LANES, len(documents)))]
        shortest = [(0, i) for i in range(len(lanes))]
        for d in sorted(range(len(documents)), key=lambda d: -len(documents[d])):
            length, i = heapq.heappop(shortest)
            lanes[i].append(d)
            heapq.heappush(shortest, (length + len(documents[d]), i))
        lanes.sort(key=lambda own: -sum(len(documents[d]) for d in own))
        lengths = [sum(len(documents[d]) for d in own) for own in lanes]
        wanted = np.full((lengths[0], len(lanes)), -1, np.int16)
        owner = np.zeros(wanted.shape, np.int32)
        begins = np.zeros(wanted.shape, bool)
        for i, own in enumerate(lanes):
            sizes = [len(documents[d]) for d in own]
            wanted[: lengths[i], i] = np.concatenate([documents[d] for d in own])
            owner[: lengths[i], i] = np.repeat(own, sizes)
            begins[np.cumsum([0, *sizes[:-1]]), i] = True
        before = np.zeros_like(wanted)
        before[1:] = wanted[:-1]
        before[begins | (before < 0)] = 0  # the end of a document stands before its first word
        for start in range(0, lengths[0], STEPS):
            active = sum(n > start for n in lengths)
            part = np.s_[start : start + STEPS, :active]
            yield before[part], wanted[part].astype(np.int64), begins[part], owner[part]

    def train(self, documents: list[np.ndarray], steps: tuple[Adam, Adam]) -> None:
        """One pass over ``documents``, given as symbols."""
        state = np.zeros((LANES, HIDDEN), np.float32)
        for before, wanted, begins, _ in self.windows(documents):
            states, seen = forward(self.layer, before, state[: before.shape[1]], begins)
            state = states[-1]
            there = wanted >= 0
            _, grads, to_states = self.outputs(states[there], wanted[there], learn=True)
            back = np.zeros_like(states)
            back[there] = to_states
            steps[0].step(backward(self.layer, before, seen, back, begins))
            steps[1].step(grads)

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each document's symbols."""
        total = np.zeros(len(documents))
        state = np.zeros((LANES, HIDDEN), np.float32)
        for before, wanted, begins, owner in self.windows(documents):
            states = states_after(self.layer, before, state[: before.shape[1]], begins)
            state = states[-1]
            there = wanted >= 0
            log_p, *_ = self.outputs(states[there], wanted[there])
            total += np.bincount(owner[there], log_p, len(documents))
        return total

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for part in (self.layer, self.out) for w in part.values()])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for part in (self.layer, self.out):
            for w in part.values():
                w[...] = flat[at : at + w.size].reshape(w.shape)
                at += w.size

    def optimizers(self, rate: float) -> tuple[Adam, Adam]:
        return Adam(self.layer, rate), Adam(self.out, rate)


def _groups(model: WordModel, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list]]:
    """Rows, their words and their places in the list of frequent words, some documents at a time."""
    rows, words, places, size = [], [], [], 0
    for batch in batches:
        others = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "held_out")), strict=True)
        for row, text in zip(others, batch.column("text").cast(pa.binary()), strict=True):
            own = text.as_py().lower().split()
            own.append(END)
            rows.append(row)
            words.append(own)
            places.append(model.symbols(own))
            size += len(own)
            if size >= LAID_OUT:
                yield rows, words, places
                rows, words, places, size = [], [], [], 0
    if rows:
        yield rows, words, places


def _known(places: np.ndarray) -> np.ndarray:
    return np.where((places >= 0) & (places < RARE), places, RARE)


def train_word_model(texts: DataFrame, counts: DataFrame) -> WordModel:
    """Train on all ``texts``, given as ``doc_id, held_out, text``, whose words ``counts`` counts."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    # The least count with which at most so many words occur: only those words come to the driver.
    at_least = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    often = counts.groupBy("n").agg(F.count("*").alias("words"))
    often = often.withColumn("so_far", F.sum("words").over(at_least)).where(F.col("so_far") <= COMMON_WORDS)
    least = often.agg(F.min("n")).first()[0]
    best = counts.where((F.col("n") >= F.lit(least)) | (F.col("word") == END.decode())).collect()
    # The end comes first: it is the symbol that stands before a document.
    best.sort(key=lambda r: (r.word != END.decode(), -r.n, r.word))
    ids = {r.word.encode(): i for i, r in enumerate(best)} or {END: 0}
    rng = np.random.default_rng(1)
    out = {
        "class": rng.standard_normal((HIDDEN, CLASSES)).astype(np.float32) * 0.1,
        "word": rng.standard_normal((CLASSES, HIDDEN, CLASS_WORDS)).astype(np.float32) * 0.1,
    }
    found = np.array([r.n for r in best] or [0], np.float64)
    # The network starts from the words' plain frequencies.
    known = np.zeros(SYMBOLS)
    known[: len(found[:RARE])] = found[:RARE]
    known[RARE] = total.n - known.sum()
    known = np.log(known + 0.01).astype(np.float32).reshape(CLASSES, CLASS_WORDS)
    out["class_bias"] = np.log(np.exp(known).sum(axis=1))
    out["class_bias"] -= out["class_bias"].max()
    out["word_bias"] = known - known.max(axis=1, keepdims=True)
    model = WordModel(ids, found, total.n, total.distinct, gru_weights(rng, SYMBOLS, HIDDEN), out)

    documents = best[0].n if best else 0
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < (1 << 30) * WARM_UP / max(1, documents)
    some = texts.where(chance).limit(2 * WARM_UP).select("text").collect()
    if not some:
        return model
    first = [_known(model.symbols([*r.text.encode().lower().split(), END])) for r in some]
    steps = model.optimizers(0.01)
    for _ in range(3):
        model.train(first, steps)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = shared.value, 0
        own.load(start := own.flat().copy())
        steps = own.optimizers(0.003)
        for _, _, places in _groups(own, batches):
            own.train([_known(p) for p in places], steps)
            seen += sum(map(len, places))
        if seen:
            yield record_batch(weights=pa.array([own.flat().tobytes()], pa.binary()), n=[seen])
        own.load(start)  # the worker may train on another part of the texts

    trained = saved(texts.mapInArrow(train, "weights binary, n long"), "word-model")
    # Added up in a tree, so that no task or driver holds more than a few copies.
    weights, n = (
        trained.rdd.map(lambda r: (np.frombuffer(r.weights, np.float32) * np.float64(r.n), r.n))
        .treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
    )
    model.load((weights / n).astype(np.float32))
    return model


def score_documents(
    docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10-probability of every document under a model trained on those not held out.

    ``held_out`` is a SQL condition on ``doc_id``; where it is null, a document is
    trained on.  A-Z is lower-cased, words are cut at ASCII white space, and the
    end of a document counts as a word.  Returns ``doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score``: ``n_known`` words occur in the
    training documents, which have ``train_tokens`` in all, and ``base_score`` is
    the log10-probability by smoothed word counts alone.

    Null and empty texts hold only their end.  Repeated rows are scored each and
    counted as often.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_code(spark)
    texts = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    ).withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))
    training = texts.where(~F.col("held_out"))
    counts = saved(count_words(training), "word-counts")
    model = train_word_model(training, counts)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        log_count = np.log10(own.counts + 0.5)
        for rows, words, places in _groups(own, batches):
            columns = {c: [] for c in ("n_common", "base", "model", "n_rare", "others")}
            for own_words, place, log_p in zip(
                words, places, own.score([_known(p) for p in places]) / np.log(10), strict=True
            ):
                common = place[place >= 0]
                rare = place[place >= RARE]
                columns["n_common"].append(len(common) if own.words else 0)
                columns["base"].append(log_count[common].sum())
                columns["model"].append(log_p + log_count[rare].sum())
                columns["n_rare"].append(int((_known(place) == RARE).sum()))
                columns["others"].append([own_words[i].decode() for i in np.flatnonzero(place < 0)])
            yield record_batch(
                doc_id=pa.array([r[0] for r in rows], pa.int64()),
                held_out=pa.array([r[1] for r in rows], pa.bool_()),
                n_tokens=np.array([len(w) for w in words], np.int64),
                **{k: pa.array(v, pa.list_(pa.string()) if k == "others" else None) for k, v in columns.items()},
            )

    scored = texts.mapInArrow(score, SCORED.removeprefix("row long, "))
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "word-scores")

    # Words too rare to be sent to every task get their counts by a join.
    log_count = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    others = (
        scored.select("row", F.explode("others").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(log_count).alias("log_count"), F.count("n").alias("found"))
    )
    known = model.counts[:RARE]
    per_word = float(np.log10(model.words + 0.5 * (model.distinct + 1)))
    rare_words = model.words - known.sum() + 0.5 * (max(0, model.distinct - len(known)) + 1)
    found, more = F.coalesce("found", F.lit(0)), F.coalesce("log_count", F.lit(0.0))
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + found).alias("n_known"),
        F.lit(int(model.words)).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * per_word).alias("base_score"),
        (F.col("model") + more - F.col("n_rare") * float(np.log10(rare_words))).alias("score"),
    )
