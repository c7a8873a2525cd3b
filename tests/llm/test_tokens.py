"""Encoding, decoding and packing, against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from growthlens.llm import bpe, packing

#: Made-up texts with white space, contractions, marks and special strings in awkward places.
ODD_TEXTS = [
    None, "", " ", "  \n\n ", "a", "don't  we'll !!'s ''re 'x", "x\n\n\ny \n z\t\tq   w　　v",
    "café é ÅNGSTRÖM İstanbul ſ 漢字 かな 😀😀 ​", "ab<|endoftext|>'s  <|endoftext|> <|startoftext|>c", "1234,5678.9 a1b2 \x00\x1f",
    "é\né\n é  é\r\n\r\nq", "word " * 3000, "x" * 20000, "!?'ve 's", " a  b \x85c \x85\x85d",
]


def shuffled_texts(n: int) -> list[str]:
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "'", "'s", "'t", "re", "e", "é", "th", "The", "9", "12", ",", ".", "!", " ", "　", "漢", "😀", "<|endoftext|>", "<|", "|>", "ß", "\r", "\x0b"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD_TEXTS + shuffled_texts(1500) + ["same text here"] * 5
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids long")


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_encoding_equals_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = {r.doc_id: r for r in bpe.encode_documents(docs, path).collect()}
    tokenizer = library("byte_bpe_50k.json")
    for row in docs.collect():
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        ids = np.frombuffer(bytes(got[row.doc_id].ids), "<u4").tolist()
        assert ids == expected, row.text
        assert got[row.doc_id].decoded == tokenizer.decode(expected, skip_special_tokens=False)
        assert got[row.doc_id].n_tokens == len(expected)


def test_pieces_hold_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, size=256).collect()
    tokenizer, by_doc, by_sequence = library("word_bpe_49k.json"), {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for row in docs.collect():
        pieces = sorted(by_doc[row.doc_id], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2], row.text
        assert [p.start for p in pieces] == np.cumsum([0] + [p.length for p in pieces])[:-1].tolist()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    padding = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == np.cumsum([0] + [p.length for p in pieces])[:-1].tolist()
        total = sum(p.length for p in pieces)
        assert total <= 256
        padding += 0 if total & (total - 1) == 0 else 256 - total
    assert padding <= 0.04 * sum(r.length for r in rows)


def test_tightest_window_is_found():
    rng, windows = random.Random(3), packing.OpenWindows(64)
    rooms = [rng.randint(0, 64) for _ in range(40)]
    for room in rooms:
        windows.add(room, [])
    for length in range(1, 65):
        assert windows.tightest(length) == min((r for r in rooms if r >= length), default=-1)


def test_best_fit_decreasing_keeps_whole_documents_together():
    sequences = packing.pack([60, 50, 40, 30, 20], 100)
    assert sorted(sorted(p[2] for p in s) for s in sequences) == [[20, 30, 50], [40, 60]]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    assert bpe.encode_documents(empty, os.path.join(folder, "byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(empty, os.path.join(folder, "word_bpe_49k.json")).select(F.count("*")).first()[0] == 0


def test_added_token_split_over_two_texts(spark):
    """Halves of a control token in neighbouring rows are ordinary text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = library("byte_bpe_50k.json")
    token = next(t.content for t in tokenizer.get_added_tokens_decoder().values())
    texts = [f"abc {token[:i]}" if k == 0 else f"{token[i:]} more{token}" for i in range(1, len(token)) for k in (0, 1)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for r in bpe.encode_documents(rows, path).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
