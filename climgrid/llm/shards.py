"""Token-id shards: one compressed, searchable file per run of documents.

A shard holds the ids of consecutive documents as a wavelet matrix: one
bit-plane per id bit, the highest first, each followed by a stable sort on
that bit.  Counts of ones at every block of a plane (its rank directory) give
the token at a position, the number of times a token occurs before it, and the
place of its k-th occurrence, without unpacking the shard.

Shards are written through Spark as rows of a Parquet dataset, one file's
bytes per row, so lost tasks leave nothing behind and any store will do.

File format, little-endian: magic ``WMTX``, then as unsigned 32-bit numbers
the planes and the documents, as unsigned 64-bit numbers the tokens and each
document's tokens; then per plane its zeros (64-bit), the length of its
compressed bits (64-bit) and those bits (zlib, first bit highest in its byte).
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from climgrid.llm.texts import chunks
from climgrid.llm.tokens import byte_level_encoder

MAGIC = b"WMTX"
BLOCK = 64  # bytes of a plane between two entries of its rank directory

# A shard is closed once it holds so many tokens; a document is never split.
SHARD_TOKENS = 1 << 20

_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class WaveletMatrix:
    """Ids under rank and select."""

    def __init__(self, size: int, planes: Sequence[np.ndarray], zeros: Sequence[int]):
        self.size, self.planes, self.zeros = size, planes, zeros
        self._directories = [np.concatenate([[0], np.cumsum(
            np.add.reduceat(_ONES[p], np.arange(0, len(p), BLOCK), dtype=np.int64))])
            if len(p) else np.zeros(1, np.int64) for p in planes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes, zeros = [], []
        for bit in reversed(range(width)):
            ones = (ids >> bit & 1).astype(bool)
            planes.append(np.packbits(ones))
            low = ids[~ones]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[ones]])
        return cls(len(ids), planes, zeros)

    def _rank(self, plane: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        bits, byte = self.planes[plane], at // 8
        block = byte // BLOCK
        count = int(self._directories[plane][block]) + int(
            _ONES[bits[block * BLOCK:byte]].sum(dtype=np.int64))
        return count + (int(_ONES[bits[byte] >> (8 - at % 8)]) if at % 8 else 0)

    def _select(self, plane: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) ``bit`` of a plane."""
        ones = self._directories[plane]
        counts = ones if bit else np.minimum(np.arange(len(ones)) * BLOCK * 8, self.size) - ones
        block = int(np.searchsorted(counts, k, side="right")) - 1
        bits = np.unpackbits(self.planes[plane][block * BLOCK:(block + 1) * BLOCK])
        return block * BLOCK * 8 + int(np.flatnonzero(bits == bit)[k - int(counts[block])])

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        found = 0
        for plane, zeros in enumerate(self.zeros):
            ones = self._rank(plane, at)
            bit = self._rank(plane, at + 1) - ones
            at = zeros + ones if bit else at - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, stop: int) -> tuple[int, int]:
        """The last level's range for the occurrences of ``token`` before ``stop``."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        start = 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._rank(plane, start), self._rank(plane, stop)
            one = token >> (len(self.planes) - 1 - plane) & 1
            start, stop = (zeros + a, zeros + b) if one else (start - a, stop - b)
        return start, stop

    def count(self, token: int, stop: int | None = None) -> int:
        """Occurrences of ``token`` before ``stop`` (default: anywhere)."""
        start, end = self._range(token, self.size if stop is None else stop)
        return end - start

    def find(self, token: int, k: int = 0) -> int:
        """Position of the ``k``-th occurrence (from 0) of ``token``; -1 if there is none."""
        start, end = self._range(token, self.size)
        if not 0 <= k < end - start:
            return -1
        at = start + k
        for plane in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - plane) & 1
            at = self._select(plane, one, at - self.zeros[plane] if one else at)
        return at

    def ids(self) -> np.ndarray:
        """All ids in order, undoing one plane's sort after the other."""
        out = np.zeros(self.size, np.uint32)
        for level, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1],
                                                   strict=True)):
            ones = np.unpackbits(plane, count=self.size).astype(bool)
            sorted_ids, out = out, np.empty(self.size, np.uint32)
            out[~ones] = sorted_ids[:zeros]
            out[ones] = sorted_ids[zeros:] | np.uint32(1 << level)
        return out


def dump(documents: Sequence[np.ndarray]) -> bytes:
    """The file of the given documents' ids."""
    ids = np.concatenate([*documents, np.zeros(0, np.uint32)])
    matrix = WaveletMatrix.build(ids)
    parts = [MAGIC, struct.pack("<IIQ", len(matrix.planes), len(documents), len(ids)),
             np.array([len(d) for d in documents], "<u8").tobytes()]
    for plane, zeros in zip(matrix.planes, matrix.zeros, strict=True):
        bits = zlib.compress(plane.tobytes(), 1)
        parts += [struct.pack("<QQ", zeros, len(bits)), bits]
    return b"".join(parts)


def load(content: bytes) -> tuple[WaveletMatrix, np.ndarray]:
    """The wavelet matrix of a file and the number of tokens of each document."""
    if content[:4] != MAGIC:
        raise ValueError("not a token shard")
    n_planes, n_docs, size = struct.unpack_from("<IIQ", content, 4)
    lengths = np.frombuffer(content, "<u8", n_docs, 20).astype(np.int64)
    at, planes, zeros = 20 + 8 * n_docs, [], []
    for _ in range(n_planes):
        low, n = struct.unpack_from("<QQ", content, at)
        planes.append(np.frombuffer(zlib.decompress(content[at + 16:at + 16 + n]), np.uint8))
        zeros.append(low)
        at += 16 + n
    return WaveletMatrix(size, planes, zeros), lengths


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of all ``docs``, each ended by ``end_id``, in ascending ``doc_id`` order.

    ``path`` gets one row per shard: ``part`` and ``shard`` (their order),
    ``doc_ids``, ``n_tokens`` and ``content`` (the file).  Null texts count as
    empty.  Null ids come first; documents of one id follow each other by text.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, shard = byte_level_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        documents: list[np.ndarray] = []
        size = 0

        def row() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "shard": [shard], "doc_ids": [doc_ids],
                                 "n_tokens": [size], "content": [dump(documents)]})

        for frame in chunks(frames):
            keys = [None if pd.isna(i) else int(i) for i in frame["doc_id"]]
            for doc_id, ids in zip(keys, encode(frame["text"], end_id), strict=True):
                doc_ids.append(doc_id)
                documents.append(ids)
                size += len(ids)
                if size >= shard_tokens:
                    yield row()
                    doc_ids, documents, size, shard = [], [], 0, shard + 1
        if documents:
            yield row()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInPandas(run, "part int, shard int, doc_ids array<bigint>, n_tokens bigint, "
                             "content binary").write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards at ``path``, read back from their files.

    ``doc_id, start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (unsigned, of the ids as little-endian unsigned 32-bit numbers).
    """
    shards = spark.read.parquet(path)
    # One row per writing task, then one per shard of a task.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    starts = (shards.select("part", "shard", "n_tokens")
              .join(parts.select("part", before.alias("before")), "part")
              .select("part", "shard", (F.col("before") + inside).alias("start")))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, shard, doc_ids, content in frame.itertuples(index=False):
                matrix, lengths = load(content)
                ids = matrix.ids().astype("<u4")
                ends = np.cumsum(lengths)
                yield pd.DataFrame({
                    "part": part, "shard": shard,
                    "doc_id": pd.array([None if pd.isna(i) else int(i) for i in doc_ids], "Int64"),
                    "inside": ends - lengths, "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(ids[b - n:b].tobytes())
                                  for b, n in zip(ends, lengths, strict=True)]})

    found = shards.select("part", "shard", "doc_ids", "content").mapInPandas(
        run, "part int, shard int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
