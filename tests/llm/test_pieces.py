"""SentencePiece ids from marked words against those of the library."""

from __future__ import annotations

import hashlib
import os

import pytest
from sentencepiece import SentencePieceProcessor

from climgrid.llm import pieces
from documents import odd_texts, table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Invented texts around white space, markers, control symbols and missing characters.
TRICKY = ["", " ", "  ", "   ", "a b", " a", "a ", "a  b\n c", "▁", "▁a ▁b", "a▁", "a ▁ ", "</s> <s>x",
          "a\x00b", "\ta  ", "　x y", "\xa0 x", "Å ﬁ 🙂 🙂🙂", "x" * 3000 + " y", "\r\n \r\n"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_ids_equal_the_library(library):
    texts = TRICKY + [t or "" for _, t in odd_texts()]
    coder = pieces.pieces(MODEL)
    assert coder.encode.cut is pieces.marked_words
    # The second pass takes every word from the table.
    for _ in range(2):
        found = [ids.tolist() for ids in coder.encode(texts, coder.end)]
        assert found == library.encode(texts, add_eos=True)


def test_encoded_texts_decode_like_the_library(spark, library):
    rows = [*odd_texts(), *enumerate(TRICKY, 100)]
    found = pieces.decode(pieces.encode(table(spark, rows), MODEL), MODEL).collect()
    expected = [(i, library.decode(library.encode(t or "", add_eos=True))) for i, t in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    nothing = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert pieces.decode(nothing, MODEL).first().text == ""


def test_digests_describe_ids_and_decoded_text(spark, library):
    rows = [*odd_texts(), *enumerate(TRICKY, 100)]
    found = pieces.round_trip_digests(table(spark, rows), MODEL).collect()
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_eos=True)
        expected.append((doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert pieces.round_trip_digests(table(spark, []), MODEL).count() == 0
