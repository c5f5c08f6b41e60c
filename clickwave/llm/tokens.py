"""Encoding with the tokenizers library at corpus speed.

A text is cut where the tokenizer would cut it too: at spaces, and between
letters and ASCII punctuation.  The library encodes each distinct piece once.
The ids are exactly those of the whole text.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Pieces remembered by a worker process, about 200 bytes each.
REMEMBERED = 250_000
#: Characters of text whose new pieces are encoded in one call.
TOGETHER = 30_000

#: A space inside or at the end of a run of white space: tokenizers treat such runs as a whole.
_RUN = re.compile(r"\s \s|\s \Z")

#: Latin letters that stay single letters when lower-cased, which leaves out U+0130.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
#: A piece that tokenizers cut wherever letters meet something else.  An apostrophe may begin a
#: contraction, and white space next to white space is read together, so neither may occur.
_PLAIN = re.compile(rf" ?(?:[{_LATIN}0-9!-&(-/:-@\[-`{{-~]|(?<!\s)\n(?!\s))+")
_PARTS = re.compile(rf" ?[{_LATIN}]+| ?[^{_LATIN}]+")
_WORD = re.compile(rf" ?[{_LATIN}]+")


def read_spec(file_name: str, folder: str | None = None) -> str:
    """A tokenizer's JSON text, from ``folder`` or else from ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as f:
        return f.read()


class PieceCache:
    """Ids of whole texts, as little-endian unsigned 32-bit integers, from those of their pieces.

    ``encode`` gives the ids of each of many pieces.  ``whole`` are strings that
    must not be cut apart from what stands around them: a text that holds one is
    encoded in one go.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], whole: tuple[str, ...] = ()):
        self._encode = encode
        self._known: dict[str, bytes] = {}
        self._whole = ("\0", *whole)

    def ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        for some in _by_size(texts):
            pieces = [
                None
                if any(w in text for w in self._whole) or _RUN.search(text)
                # Each piece but the first begins with its space.
                else text.replace(" ", "\0 ").split("\0")
                for text in some
            ]
            if len(self._known) > REMEMBERED:
                self._known.clear()
            yield from self._assemble(some, pieces)

    def _assemble(self, texts: list[str], pieces: list[list[str] | None]) -> Iterator[bytes]:
        """Look up every piece, encode those not known yet in one call, and join."""
        found = [cut and list(map(self._known.get, cut)) for cut in pieces]
        holes = []
        for cut, ids in zip(pieces, found, strict=True):
            i = -1
            for _ in range(ids.count(None) if ids else 0):
                i = ids.index(None, i + 1)
                holes.append((ids, i, cut[i]))
        cuts = {
            piece: _PARTS.findall(piece) if _PLAIN.fullmatch(piece) else [piece]
            for piece in dict.fromkeys(piece for *_, piece in holes)
        }
        parts = dict.fromkeys(part for cut in cuts.values() for part in cut)
        new = [part for part in parts if part not in self._known]
        self._known.update(zip(new, self._encode(new), strict=True))
        for piece, cut in cuts.items():
            if len(cut) > 1:
                self._known[piece] = b"".join(map(self._known.__getitem__, cut))
        for ids, i, piece in holes:
            ids[i] = self._known[piece]
        for text, ids in zip(texts, found, strict=True):
            yield b"".join(ids) if ids else self._encode([text])[0]


def _by_size(texts: Iterable[str]) -> Iterator[list[str]]:
    """Groups of texts of about ``TOGETHER`` characters, which bounds the pieces held at once."""
    some: list[str] = []
    size = 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= TOGETHER:
            yield some
            some, size = [], 0
    if some:
        yield some


def _word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]] | None:
    """Encoder of single Latin words by the library's model alone; none if the tokenizer isn't byte-level.

    Most of the library's time goes into cutting a text into words, which one word doesn't need.
    """
    normalizer, cutter, model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
    spaced = [word for word, _ in cutter.pre_tokenize_str(" \u00e9a")] if cutter else []
    if spaced not in (["\u0120\u00c3\u00a9a"], ["\u00c3\u00a9a"]):
        return None
    alphabet = {ord(" "): "\u0120" if spaced[0][0] == "\u0120" else ""}
    for letter in map(chr, range(0xC0, 0x250)):
        if _WORD.fullmatch(letter):
            ((alphabet[ord(letter)], _),) = cutter.pre_tokenize_str(letter)

    def encode(words: list[str]) -> list[bytes]:
        together = "|".join(words)
        if normalizer:
            together = normalizer.normalize_str(together)
        ids = ([t.id for t in model.tokenize(w)] for w in together.translate(alphabet).split("|"))
        return [struct.pack(f"<{len(i)}I", *i) for i in ids]

    return encode


@lru_cache(maxsize=4)
def library_encoder(spec: str) -> PieceCache:
    """Encoder of a worker process for a tokenizer's JSON text, without special tokens added."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    between, between_id = next(iter(added.items()), ("", None))

    def encode_one(text: str) -> np.ndarray:
        (found,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4")

    encode_words = _word_encoder(tokenizer)

    def encode(pieces: list[str]) -> list[bytes]:
        words = [p for p in pieces if _WORD.fullmatch(p)] if encode_words else []
        if not words:
            return encode_any(pieces)
        found = dict(zip(words, encode_words(words), strict=True))
        others = [p for p in pieces if p not in found]
        found.update(zip(others, encode_any(others), strict=True))
        return [found[p] for p in pieces]

    def encode_any(pieces: list[str]) -> list[bytes]:
        if between_id is None or len(pieces) < 2:
            return [encode_one(p).tobytes() for p in pieces]
        # One call for all: the tokenizer cuts at an added token before anything else.
        ids = encode_one(between.join(pieces))
        ends = [*np.flatnonzero(ids == between_id).tolist(), len(ids)]
        raw = ids.tobytes()
        return [raw[4 * a : 4 * b] for a, b in zip([0, *(e + 1 for e in ends)], ends)]

    return PieceCache(encode, tuple(added))
