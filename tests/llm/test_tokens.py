"""Token operators against the tokenizers library and exact round trips."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickwave.llm.byte_bpe import decode_ids, encode_texts
from clickwave.llm.packing import pack_documents, plan_bins
from clickwave.llm.simple8b import pack, read_token_files, unpack, write_token_files
from clickwave.llm.tokens import library_encoder, read_spec

TEXTS = [
    "", None, " ", "  ", "a  b", "a   b ", " \n a\n\n  b", "it's I'm 's", "x" * 3000 + "ab" * 900, "e ́x",
    "a<|endoftext|>  b", "漢字 かな", "a\0b c", "\x1c a \x1c", "3.14 ½", "word " * 5000, "a   b",
]


def library_ids(name, text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(100 - i, t, b"x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids binary")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    found = library_encoder(read_spec(name)).ids([t or "" for t in TEXTS])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [library_ids(name, t) for t in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cuts_between_letters_and_punctuation_change_no_id(name):
    """Random mixes of letters, marks, quotes, digits and white space."""
    chars = [*"aBéİıßΣ中'.,|$_1² \n\t", "\u0301", "\u00a0", "'s", " a", "<|endoftext|>"]
    rng = random.Random(7)
    texts = ["".join(rng.choices(chars, k=rng.randrange(12))) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    found = library_encoder(read_spec(name)).ids(texts)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == expected


def test_byte_bpe_equals_the_library_and_decodes(docs):
    spec = read_spec("byte_bpe_50k.json")
    found = {r.doc_id: r for r in decode_ids(encode_texts(docs, spec), spec).collect()}
    for i, text in enumerate(TEXTS):
        ids = np.frombuffer(found[100 - i].ids, "<u4").tolist()
        assert ids == library_ids("byte_bpe_50k.json", text)
        assert found[100 - i].text == (text or "")


@pytest.mark.parametrize("numbers", [[], [0], [1] * 500, [2**63 + 5, 3, 2**62, 15 << 60], list(range(3000))])
def test_simple8b_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers


def test_token_files_hold_documents_in_order(spark, docs, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, read_spec("byte_bpe_50k.json"))
    found, start = read_token_files(spark, path).orderBy("doc_id").collect(), 0
    for row, text in zip(found, reversed(TEXTS), strict=True):
        ids = np.array([*library_ids("byte_bpe_50k.json", text), 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_keep_documents_without_an_id(spark, tmp_path):
    path = str(tmp_path / "tokens")
    rows = [(0, "a b"), (None, "c d e"), (-5, "f"), (None, None)]
    write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), path, read_spec("byte_bpe_50k.json"))
    found = read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, -5, 0]
    crc = lambda text: zlib.crc32(np.array([*library_ids("byte_bpe_50k.json", text), 2], "<u4").tobytes())
    assert {r.ids_crc32 for r in found[:2]} == {crc("c d e"), crc("")}
    assert [r.ids_crc32 for r in found[2:]] == [crc("f"), crc("a b")]


def test_packing_fills_sequences_without_gaps(docs):
    found = pack_documents(docs, read_spec("word_bpe_49k.json"), room=64).collect()
    sequences, pieces, texts = defaultdict(list), defaultdict(int), defaultdict(dict)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id] += r.length
        texts[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        assert len(texts[r.doc_id][r.start]) == r.length
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert pieces == {100 - i: len(library_ids("word_bpe_49k.json", t)) + 1 for i, t in enumerate(TEXTS)}
    for i, t in enumerate(TEXTS):
        own = texts[100 - i]
        assert sum((own[start] for start in sorted(own)), []) == [*library_ids("word_bpe_49k.json", t), 0]
    assert pack_documents(docs.where("doc_id < 0"), read_spec("word_bpe_49k.json")).count() == 0


def test_bins_reach_the_least_number_where_sums_fit():
    assert max(s for _, _, s, _, _ in plan_bins({6: 2, 5: 2, 4: 2, 3: 1, 2: 1}, 10)) == 3  # 35 in bins of 10
