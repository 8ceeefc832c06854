"""SentencePiece encoding and decoding over tables of distinct marked words.

SentencePiece writes a marker for every space and one before the text.  If no
piece of a model has a marker after another character, no piece crosses from
one marked word into the next, so the ids of a text are those of its marked
words, one after the other.  A task segments each distinct marked word once,
keeps its ids in a bounded table and joins them back by position.  A model
whose pieces may cross a marker is given whole texts instead.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from climgrid.llm.texts import chunks
from climgrid.llm.tokens import PieceEncoder

MARKER = "▁"

# A space that ends a word; further spaces of a run belong to the word after them.
_WORD_END = re.compile(r"(?<=[^ ]) ")


def marked_words(text: str) -> list[str]:
    """The text's marked words, each without its first marker, spaces for the others.

    An empty string stands for a marker alone: the last space of a text.
    """
    if not text:
        return []
    # The model reads a written marker as a space.
    text = text.replace(MARKER, " ")
    if text[0] != " " and "  " not in text:
        return text.split(" ")
    return _WORD_END.split(text)


class Pieces:
    """Encode texts to ids and ids back to texts by one model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.end = self.model.eos_id()
        self._decimal = [str(i).encode() for i in range(self.model.get_piece_size())]
        self._marker = self.model.encode(" x")[:1]
        self.encode = PieceEncoder(self._segment,
                                   marked_words if self._by_words() else lambda text: [text])

    def _by_words(self) -> bool:
        """Whether marked words can be segmented on their own.

        That takes a model without crossing pieces that adds a marker before
        the text, keeps every space and leaves all other characters alone.
        """
        model = self.model
        crossing = any(MARKER in model.id_to_piece(i).lstrip(MARKER)
                       for i in range(model.get_piece_size()))
        kept = "ÅÅ ﬁ  x\t　 "
        return (not crossing and model.decode(model.encode(kept)) == kept
                and self._marker == [model.piece_to_id(MARKER)]
                and model.encode("x", out_type=str)[0].startswith(MARKER))

    def _segment(self, words: list[str]) -> list[Sequence[int]]:
        ids = self.model.encode(words, num_threads=1)
        if self.encode.cut is marked_words and "" in words:
            ids[words.index("")] = self._marker
        return ids

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.model.decode(ids, num_threads=1) if ids else []

    def decimals(self, ids: Sequence[int]) -> bytes:
        """The ids in decimal, joined by spaces."""
        return b" ".join(map(self._decimal.__getitem__, ids))


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int, the end id last) of every text.

    Null and empty texts have the end id alone.  Repeated rows stay, and other
    columns of ``docs`` are left out.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = pieces(model)
        for frame in chunks(frames):
            yield pd.DataFrame({
                "doc_id": frame["doc_id"],
                "ids": [x.astype(np.int32) for x in coder.encode(frame["text"], coder.end)]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``encoded`` (``doc_id, ids``); null ids give ''."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = pieces(model)
        for frame in frames:
            ids = [[] if x is None else x.tolist() for x in frame["ids"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text": coder.decode(ids)})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInPandas(run, f"doc_id {kind}, text string")


def round_trip_digests(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode every text, keeping only digests of both results.

    ``doc_id, n_tokens`` (the end id counts), ``ids_sha256`` (of the decimal
    ids joined by spaces) and ``decoded_sha256`` (of the decoded text in
    UTF-8).  A null text is empty; an empty table gives no rows.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = pieces(model)
        for frame in chunks(frames):
            ids = [x.tolist() for x in coder.encode(frame["text"], coder.end)]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "n_tokens": [len(x) for x in ids],
                "ids_sha256": [hashlib.sha256(coder.decimals(x)).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(t.encode()).hexdigest()
                                   for t in coder.decode(ids)]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
