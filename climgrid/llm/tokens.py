"""Token ids of many texts at once, by a tokenizer file of the ``tokenizers`` library.

Texts are cut where the tokenizer's own pre-tokenizer always cuts, so the ids
of a text are those of its pieces, one after the other.  Each distinct piece
is encoded once and kept in a bounded cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import repeat

import numpy as np

from climgrid.llm.texts import ragged, words

CACHED_PIECES = 1_000_000

_UNCLEAR = re.compile(r" \s|\s ")
_CLEAR_CUT = re.compile(r"(?<=\S)(?= \S)")


def spaced_pieces(text: str) -> list[str]:
    """Cut before every single space that stands between two visible characters.

    Byte-level tokenizers join such a space to the word after it and let no
    token cross the cut.
    """
    if not text:
        return []
    if text[0].isspace() or text[-1].isspace() or _UNCLEAR.search(text):
        return _CLEAR_CUT.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


class PieceEncoder:
    """Ids of whole texts from the ids of their distinct pieces."""

    def __init__(self, encode: Callable[[list], list[Sequence[int]]],
                 cut: Callable[[str], list], limit: int = CACHED_PIECES):
        self._encode, self.cut, self._limit = encode, cut, limit
        self._reset()

    def _reset(self) -> None:
        self._slots: dict = {}
        self._pool = np.zeros(0, np.uint32)
        self._starts = self._lengths = np.zeros(0, np.int64)

    def _learn(self, new: list) -> None:
        ids = self._encode(new)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        starts = len(self._pool) + np.cumsum(lengths) - lengths
        flat = np.fromiter((i for piece in ids for i in piece), np.uint32, int(lengths.sum()))
        self._slots.update(zip(new, range(len(self._slots), len(self._slots) + len(new)),
                               strict=True))
        self._pool = np.concatenate([self._pool, flat])
        self._starts = np.concatenate([self._starts, starts])
        self._lengths = np.concatenate([self._lengths, lengths])

    def _lookup(self, pieces: list) -> np.ndarray:
        """The slot of every piece, learning those not seen before."""
        slots = np.fromiter(map(self._slots.get, pieces, repeat(-1)), np.int64, len(pieces))
        unseen = np.flatnonzero(slots < 0).tolist()
        if unseen:
            self._learn(list(dict.fromkeys(pieces[i] for i in unseen)))
            slots[unseen] = [self._slots[pieces[i]] for i in unseen]
        return slots

    def __call__(self, texts: Sequence[str], end: int | None = None) -> list[np.ndarray]:
        """One array of unsigned 32-bit ids per text, ``end`` added to each if given."""
        if len(self._slots) > self._limit:
            self._reset()
        cut = [self.cut(text) for text in texts]
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        pieces = [piece for parts in cut for piece in parts]
        slots = self._lookup(pieces)
        lengths = self._lengths[slots]
        ids = self._pool[ragged(self._starts[slots], lengths)]
        edges = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        out = [ids[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        if end is not None:
            out = [np.append(x, np.uint32(end)) for x in out]
        return out


def _library(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def byte_level_encoder(path: str) -> PieceEncoder:
    """Encoder for a byte-level BPE file (white space belongs to tokens)."""
    tokenizer = _library(path)
    return PieceEncoder(
        lambda pieces: [e.ids for e in tokenizer.encode_batch(pieces, add_special_tokens=False)],
        spaced_pieces)


@lru_cache(maxsize=4)
def word_encoder(path: str) -> PieceEncoder:
    """Encoder for a BPE file whose tokens never hold white space."""
    tokenizer = _library(path)
    return PieceEncoder(
        lambda pieces: [e.ids for e in tokenizer.encode_batch([p.decode() for p in pieces],
                                                              add_special_tokens=False)],
        words)
