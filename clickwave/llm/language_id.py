"""Language of a text by a bidirectional gated recurrent network over its bytes.

The network reads every byte of a text from both sides and labels every
position; the document's label is the one with the greatest mean probability.
It is trained on a bounded sample of labelled texts, everything is labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwave.llm.common import id_and_text
from clickwave.llm.gru import Adam, Weights, backward, forward, gru_weights, log_softmax, states_after
from clickwave.session import ship_code

HIDDEN = 12
#: Bytes read in a row from a zero state.
WINDOW = 128
#: Windows run side by side, which bounds the memory a text needs.
LANES = 2048
#: Labelled texts a language that the network is trained on, one window of each.
SAMPLE = 1000
EPOCHS = 8
#: Tasks that a label's texts are first chosen in.
SLOTS = 64
PAD = 256

UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """Labels and weights of a trained network."""

    labels: list[str]
    forth: Weights
    back: Weights
    out: Weights

    def _read(self, windows: np.ndarray):
        start = np.zeros((windows.shape[1], HIDDEN), np.float32)
        forth, back = forward(self.forth, windows, start), forward(self.back, windows[::-1], start)
        both = np.concatenate([forth[0], back[0][::-1]], axis=2)
        return forth[1], back[1], both, log_softmax(both @ self.out["out"] + self.out["bias"])

    def label_positions(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities of the labels at each place of ``windows`` (bytes x windows), 0 at padding."""
        start = np.zeros((windows.shape[1], HIDDEN), np.float32)
        out = self.out["out"]
        odds = states_after(self.forth, windows, start) @ out[:HIDDEN]
        odds += states_after(self.back, windows[::-1], start)[::-1] @ out[HIDDEN:]
        odds += self.out["bias"]
        np.exp(odds, out=odds)  # states are within -1 and 1, so this can't overflow
        odds *= (windows != PAD)[:, :, None] / (odds @ np.ones((len(self.labels), 1), np.float32))
        return odds

    def label(self, texts: list[bytes]) -> np.ndarray:
        """Probabilities of the labels for each text, the mean over all its bytes."""
        total = np.zeros((len(texts), len(self.labels)))
        owner, cut = [], []
        for i, text in enumerate(texts):
            for start in range(0, len(text), WINDOW):
                owner.append(i)
                cut.append(text[start : start + WINDOW])
                if len(cut) == LANES:
                    self._add(total, owner, cut)
                    owner, cut = [], []
        if cut:
            self._add(total, owner, cut)
        return total / np.maximum(1, [len(t) for t in texts])[:, None]

    def _add(self, total: np.ndarray, owner: list[int], cut: list[bytes]) -> None:
        np.add.at(total, owner, self.label_positions(pad(cut)).sum(axis=0))

    def train(self, windows: np.ndarray, label: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
        """Fit to ``windows`` (bytes x windows), whose every position has the window's label."""
        steps = [Adam(w, 0.01) for w in (self.forth, self.back, self.out)]
        for _ in range(epochs):
            for some in np.array_split(rng.permutation(len(label)), max(1, len(label) // 128)):
                x, seen = windows[:, some], windows[:, some] != PAD
                forth, back, both, log_p = self._read(x)
                error = np.exp(log_p)
                error[:, np.arange(len(some)), label[some]] -= 1
                error *= (seen / seen.sum())[:, :, None].astype(np.float32)
                flat = error.reshape(-1, len(self.labels))
                steps[2].step({"out": both.reshape(len(flat), -1).T @ flat, "bias": flat.sum(axis=0)})
                to_both = error @ self.out["out"].T
                steps[0].step(backward(self.forth, x, forth, to_both[:, :, :HIDDEN]))
                steps[1].step(backward(self.back, x[::-1], back, to_both[::-1, :, HIDDEN:]))


def pad(cut: list[bytes]) -> np.ndarray:
    """Byte strings as columns of a matrix, filled up with ``PAD``."""
    out = np.full((len(cut), max(map(len, cut))), PAD, np.int16)
    lengths = np.array([len(c) for c in cut])
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.frombuffer(b"".join(cut), np.uint8)
    return np.ascontiguousarray(out.T)


def train_language_model(
    labelled: DataFrame, text_col: str = "text", label_col: str = "lang", sample: int = SAMPLE, epochs: int = EPOCHS
) -> LanguageModel:
    """Train on up to ``sample`` texts of each label, a window from anywhere in each.

    Rows without a label or a letter are left out.  Without any rows left the
    model has no labels.
    """
    text, label = F.col(f"`{text_col}`"), F.col(f"`{label_col}`")
    chance = F.xxhash64(text, F.lit(7))
    start = F.pmod(chance, F.greatest(F.lit(1), F.char_length(text) - WINDOW)) + 1
    # First in many tasks a label, then among the texts chosen there.
    first = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy("chance"))
    slot = F.pmod("chance", F.lit(SLOTS))
    rows = (
        labelled.where(label.isNotNull() & text.rlike(r"\p{L}"))
        .select(label.alias("label"), chance.alias("chance"), F.substring(text, start, F.lit(WINDOW)).alias("text"))
        .withColumn("nth", first("label", slot))
        .where(F.col("nth") <= sample)
        .withColumn("nth", first("label"))
        .where(F.col("nth") <= sample)
        .collect()
    )
    rows.sort(key=lambda r: (r.label, r.chance))
    labels = sorted({r.label for r in rows})
    rng = np.random.default_rng(1)
    out = {
        "out": (rng.standard_normal((2 * HIDDEN, len(labels))) * 0.1).astype(np.float32),
        "bias": np.zeros(len(labels), np.float32),
    }
    model = LanguageModel(labels, gru_weights(rng, PAD + 1, HIDDEN), gru_weights(rng, PAD + 1, HIDDEN), out)
    if rows:
        windows = pad([r.text.encode()[:WINDOW] for r in rows])
        model.train(windows, np.array([labels.index(r.label) for r in rows]), epochs, rng)
    return model


def language_of(model: LanguageModel, text: Column) -> Column:
    """``lang_pred, score`` of a text: the most probable label and its probability.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything if the model has no labels.
    """

    def identify(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        known = [i for i, t in enumerate(texts) if model.labels and _LETTER.search(t)]
        labels, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        shares = model.label([texts[i].encode() for i in known])
        for i, share in zip(known, shares, strict=True):
            labels[i] = model.labels[int(share.argmax())]
            scores[i] = min(1.0, share.max())
        return pd.DataFrame({"lang_pred": labels, "score": scores})

    return F.pandas_udf(identify, "lang_pred string, score double")(text)


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, as ``language_of`` gives them.

    Repeated rows are labelled each; an empty table gives no rows.
    """
    ship_code(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col)
    return texts.select("doc_id", language_of(model, F.col("text")).alias("found")).select("doc_id", "found.*")


def drop_unidentified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without those in no language: null texts and texts without a letter.

    A model without labels can't name a language, but such texts are found all the same.
    """
    if not model.labels:
        return docs.where(F.col(f"`{text_col}`").rlike(r"\p{L}"))
    ship_code(docs.sparkSession)
    found = docs.withColumn("__found", language_of(model, F.col(f"`{text_col}`")))
    return found.where(F.col("__found.lang_pred") != UNKNOWN).select([F.col(f"`{c}`") for c in docs.columns])
