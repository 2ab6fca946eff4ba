"""Packed pieces hold every token once, in gapless full sequences."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from retailscope.llm import packing

# Made-up texts: odd spaces, marks that look like special tokens, long runs.
TEXTS = [None, "", "one two  three\n\nfour\tfive", "It's <|endoftext|> 12 cafe\u0301 \u00c9t\u00e9", "x" * 9000,
         "The cat sat. " * 3000, " \u00a0\u2003 ", "one two  three\n\nfour\tfive", "End<|endoftext|>start, <|startoftext|>.\n<|EndOfText|> <|endoftext|><|endoftext|>", "\u0130stanbul \u03a3\u03a3 \u4e2d\u6587"]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_pieces_cover_all_tokens(spark, tokenizer_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(3, "doc_id")
    pieces = packing.pack(spark, documents, tokenizer_path, length=512).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for i, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == ids
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert all(p.ids_crc32 == zlib.crc32(p.ids) and p.doc_tokens == len(ids) // 4 for p in own)
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert sorted(filled) == list(range(len(filled)))
    assert all(n == 512 for s, n in filled.items() if s != len(filled) - 1)


def test_sequences_are_padded(spark, tokenizer_path):
    documents = spark.createDataFrame([(1, "a b c d"), (2, None)], "doc_id long, text string")
    pieces = packing.pack(spark, documents, tokenizer_path, length=4)
    rows = packing.sequences(pieces, length=4).orderBy("sequence_id").collect()
    assert [(r.n_tokens, len(r.ids)) for r in rows] == [(4, 16), (2, 8)]


def test_empty_table(spark, tokenizer_path):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(spark, documents, tokenizer_path).count() == 0


def test_words_are_remembered_once(tokenizer_path, monkeypatch):
    words = packing.WordEncoder(tokenizer_path)
    words.encode(pa.array(["Word, word. WORD", "\u00c9t\u00e9 \u00e9t\u00e9!"]), b"")
    assert set(words.known) == {"word", "\u00e9t\u00e9", ",", ".", "!", ""}
    monkeypatch.setattr(packing, "CACHED_WORDS", 3)
    assert words.encode(pa.array(["one two"]), b"") == words.encode(pa.array(["ONE two"]), b"")
    assert set(words.known) == {"one", "two", ""}


def test_every_letter_as_the_tokenizer_has_it(tokenizer_path):
    texts = [f"a{c}b. {c}, {c}'s Z{c}\u0301. H\u0331{c}" for c in map(chr, range(1, 0x600))]
    found = packing.WordEncoder(tokenizer_path).encode(pa.array(texts), b"").to_pylist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert found == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
