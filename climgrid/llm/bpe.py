"""Byte-level BPE encoding and decoding from a tokenizer file's merge table.

A pre-token starts as one token per byte.  A segment tree over its adjacent
pairs keeps the smallest ``(merge rank, position)`` at the root, which is the
leftmost pair of the lowest rank.  Merging it changes three leaves at most, so
each merge costs a logarithmic update.  Trees of equally sized pre-tokens are
rows of one array and advance together.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from climgrid.llm.texts import chunks
from climgrid.llm.tokens import PieceEncoder, spaced_pieces

# The byte-level pre-token pattern: contractions, then letters, digits and other
# characters, each with the space before them, then white space.
PRE_TOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
              r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

NONE = np.iinfo(np.int64).max
POSITION_BITS = 32

# Leaves of the trees that advance together.
BATCH_LEAVES = 1 << 17


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(shifted)) for b in range(256)]


class MergeTable:
    """Merge ranks by pair of ids, and the bytes of every id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocabulary = data["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        left, right, self.merged = (np.array([vocabulary[x] for x in side], np.int64) for side in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.size = max([*vocabulary.values(), *self.special.values()]) + 1
        keys = left * self.size + right
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = keys[self._ranks]
        letters = byte_alphabet()
        self.byte_ids = np.array([vocabulary[c] for c in letters], np.int64)
        value = {c: b for b, c in enumerate(letters)}
        self.bytes = [b""] * self.size
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(value[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, or -1 where the pair never merges."""
        wanted = left * self.size + right
        at = np.searchsorted(self._keys, wanted).clip(max=len(self._keys) - 1)
        return np.where(self._keys[at] == wanted, self._ranks[at], -1)


def merge_all(tokens: np.ndarray, lengths: np.ndarray, table: MergeTable) -> list[list[int]]:
    """Merge every row of ``tokens`` (padded to a power of two) as far as it goes."""
    rows, width = tokens.shape
    place = np.arange(width)
    after = np.where(place + 1 < lengths[:, None], place + 1, width)
    # One column more takes the links of pairs that have no right neighbour.
    before = np.tile(np.arange(-1, width), (rows, 1))
    alive = place < lengths[:, None]
    tree = np.full((rows, 2 * width), NONE)

    def leaf(row: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The key of the pair at ``left`` and ``right``; NONE if either is missing."""
        out = np.full(len(row), NONE)
        real = np.flatnonzero((left >= 0) & (right < width))
        rank = table.rank(tokens[row[real], left[real]], tokens[row[real], right[real]])
        out[real] = np.where(rank >= 0, (rank << POSITION_BITS) | left[real], NONE)
        return out

    every = np.repeat(np.arange(rows), width)
    tree[:, width:] = leaf(every, np.tile(place, rows), after.ravel()).reshape(rows, width)
    size = width // 2
    while size:
        tree[:, size:2 * size] = np.minimum(tree[:, 2 * size:4 * size:2],
                                            tree[:, 2 * size + 1:4 * size:2])
        size //= 2

    row = np.arange(rows)
    while True:
        best = tree[row, 1]
        row, best = row[best != NONE], best[best != NONE]
        if not len(row):
            break
        left = best & ((1 << POSITION_BITS) - 1)
        gone = after[row, left]
        right = after[row, gone]
        tokens[row, left] = table.merged[best >> POSITION_BITS]
        alive[row, gone] = False
        after[row, left] = right
        before[row, right] = left
        ahead = before[row, left]
        tree[row, width + gone] = NONE
        tree[row, width + left] = leaf(row, left, right)
        has = ahead >= 0
        tree[row[has], width + ahead[has]] = leaf(row[has], ahead[has], left[has])
        owner = np.concatenate([row, row, row[has]])
        node = width + np.concatenate([gone, left, ahead[has]])
        for _ in range(width.bit_length() - 1):
            node >>= 1
            tree[owner, node] = np.minimum(tree[owner, 2 * node], tree[owner, 2 * node + 1])
    return [t[a].tolist() for t, a in zip(tokens, alive, strict=True)]


def encode_pretokens(pretokens: Sequence[bytes], table: MergeTable) -> list[list[int]]:
    """The ids of each pre-token; those of similar length are merged together."""
    out: list[list[int]] = [[]] * len(pretokens)
    lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
    widths = 1 << np.ceil(np.log2(lengths.clip(2))).astype(np.int64)
    for width in np.unique(widths).tolist():
        group = np.flatnonzero(widths == width)
        step = max(1, BATCH_LEAVES // width)
        for part in (group[i:i + step] for i in range(0, len(group), step)):
            joined = np.frombuffer(b"".join([pretokens[i].ljust(width, b"\0") for i in part]),
                                   np.uint8)
            tokens = table.byte_ids[joined].reshape(len(part), width)
            for i, ids in zip(part, merge_all(tokens, lengths[part], table), strict=True):
                out[i] = ids
    return out


class ByteBpe:
    """Encode texts to ids and ids back to texts by one tokenizer file."""

    def __init__(self, path: str):
        self.table = MergeTable(path)
        self._pattern = regex.compile(PRE_TOKENS)
        special = "|".join(map(regex.escape, sorted(self.table.special, key=len, reverse=True)))
        self._special = regex.compile(f"({special})" if special else r"(?!)()")
        self._decimal = [str(i).encode() for i in range(self.table.size)]
        self.encode = PieceEncoder(self._encode_pieces, spaced_pieces)

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        parts: list[list[int | bytes]] = []
        for piece in pieces:
            # Special tokens stand at the odd places of the split.
            split = self._special.split(piece)
            parts.append([x for i, text in enumerate(split) for x in (
                [self.table.special[text]] if i % 2 else
                [t.encode() for t in self._pattern.findall(text)])])
        new = list(dict.fromkeys(x for part in parts for x in part if isinstance(x, bytes)))
        ids = dict(zip(new, encode_pretokens(new, self.table), strict=True))
        return [[i for x in part for i in (ids[x] if isinstance(x, bytes) else (x,))]
                for part in parts]

    def decode(self, ids: Sequence[int]) -> str:
        return b"".join(map(self.table.bytes.__getitem__, ids)).decode("utf-8", "replace")

    def decimals(self, ids: Sequence[int]) -> bytes:
        """The ids in decimal, joined by commas."""
        return b",".join(map(self._decimal.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every text; a null text gives no ids."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe(tokenizer)
        for frame in chunks(frames):
            yield pd.DataFrame({"doc_id": frame["doc_id"],
                                "ids": [x.astype(np.int32) for x in bpe.encode(frame["text"])]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``encoded`` (``doc_id, ids``)."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe(tokenizer)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"],
                                "text": ["" if x is None else bpe.decode(x.tolist())
                                         for x in frame["ids"]]})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInPandas(run, f"doc_id {kind}, text string")


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text, keeping only digests of both results.

    ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8).  A null text is empty.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe(tokenizer)
        for frame in chunks(frames):
            rows = []
            for doc_id, ids in zip(frame["doc_id"], bpe.encode(frame["text"]), strict=True):
                ids = ids.tolist()
                rows.append((doc_id, len(ids), hashlib.sha256(bpe.decimals(ids)).hexdigest(),
                             hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256",
                                              "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
