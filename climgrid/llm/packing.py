"""Pack documents into as few fixed-length token sequences as possible.

The plan is made on the histogram of piece lengths, which has at most
``capacity`` entries however many documents there are.  Pieces longer than a
third of the capacity fit at most twice into a sequence, so they are matched
greedily: the longest with the longest partner that still fits.  Shorter
pieces, longest first, go to the sequence with the smallest gap that holds
them.  The plan says how many sequences of each pattern to fill; every piece
then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from climgrid.llm.texts import chunks, cut_lineage
from climgrid.llm.tokens import word_encoder

CAPACITY = 4096

# Ranks within one length are counted in so many parts, so that a length which
# very many pieces share isn't numbered by a single task.
RANK_PARTS = 64


class Slots(NamedTuple):
    """Places for runs of equal-length pieces, sorted by length and first rank."""

    length: np.ndarray
    first_rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan(counts: Mapping[int, int], capacity: int = CAPACITY) -> Slots:
    """Fill sequences with ``counts[length]`` pieces of each length (1 to ``capacity``)."""
    left = {int(n): int(c) for n, c in counts.items() if c}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    by_gap: dict[int, list[tuple[int, tuple]]] = defaultdict(list)
    gaps: list[int] = []
    closed: list[tuple[int, tuple]] = []

    def put(number: int, pattern: tuple, gap: int) -> None:
        """``number`` sequences holding ``pattern``, with ``gap`` tokens free."""
        if not number:
            return
        if not gap:
            closed.append((number, pattern))
            return
        if not by_gap[gap]:
            bisect.insort(gaps, gap)
        by_gap[gap].append((number, pattern))

    large = sorted(n for n in left if n > capacity // 3)
    while large:
        longest = large[-1]
        partner = bisect.bisect_right(large, capacity - longest) - 1
        if partner < 0:
            put(left[longest], ((longest, 1),), capacity - longest)
            large.pop()
            continue
        other = large[partner]
        if other == longest:
            put(left[longest] // 2, ((longest, 2),), capacity - 2 * longest)
            left[longest] %= 2
            if left[longest]:
                large.pop(partner)
                # One piece is left over; it pairs with the next shorter one, if any.
                if large:
                    pair = large[-1]
                    put(1, ((longest, 1), (pair, 1)), capacity - longest - pair)
                    left[pair] -= 1
                    if not left[pair]:
                        large.pop()
                else:
                    put(1, ((longest, 1),), capacity - longest)
            else:
                large.pop()
            continue
        number = min(left[longest], left[other])
        put(number, ((longest, 1), (other, 1)), capacity - longest - other)
        for length in (longest, other):
            left[length] -= number
            if not left[length]:
                large.remove(length)

    for length in sorted((n for n in left if n <= capacity // 3), reverse=True):
        rest = left[length]
        while rest:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                gap, number, pattern = capacity, -(-rest // (capacity // length)), ()
            else:
                gap = gaps[at]
                number, pattern = by_gap[gap].pop()
                if not by_gap[gap]:
                    gaps.pop(at)
            each = gap // length
            full = min(number, rest // each)
            put(full, (*pattern, (length, each)), gap - each * length)
            rest -= full * each
            number -= full
            if number and rest:
                put(1, (*pattern, (length, rest)), gap - rest * length)
                number, rest = number - 1, 0
            if pattern:
                put(number, pattern, gap)

    rows, used, base = [], defaultdict(int), 0
    for number, pattern in [*closed, *(group for gap in gaps for group in by_gap[gap])]:
        offset = 0
        for length, each in pattern:
            for _ in range(each):
                rows.append((length, used[length], base, offset))
                used[length] += number
                offset += length
        base += number
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Slots(*table.T)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                 end_id: int = 1) -> DataFrame:
    """The token sequences of ``docs``, each ended by ``end_id`` and cut only if too long.

    Columns ``doc_id, piece, start, length, ids_crc32``.  ``tokenizer`` is the
    path of a file whose tokens hold no white space.  A null text counts as
    empty and gives one piece with the end id alone.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer)
        for frame in chunks(frames):
            rows = []
            for doc_id, ids in zip(frame["doc_id"], encode(frame["text"], end_id), strict=True):
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part),
                                 zlib.crc32(part.astype("<u4").tobytes())))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``doc_id, piece, length``; other columns stay, and columns
    named like the two new ones are replaced.  Offsets of a sequence follow
    each other without gaps from 0.  Repeated rows are packed as often as they
    occur; an empty table gives an empty result.
    """
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int")
    # At most capacity x RANK_PARTS rows reach the driver.
    table = pieces.groupBy("length", part.alias("part")).count().collect()
    counts = np.zeros((capacity + 1, RANK_PARTS), np.int64)
    for length, number, count in table:
        if not 0 < length <= capacity:
            raise ValueError(f"piece of {length} tokens; sequences hold {capacity}")
        counts[length, number] = count
    slots = plan(dict(enumerate(counts.sum(axis=1).tolist())), capacity)
    before = np.cumsum(counts, axis=1) - counts
    sent = pieces.sparkSession.sparkContext.broadcast((slots, before))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slots, before = sent.value
        rank = rank.to_numpy(np.int64) - 1 + before[length, number]
        shift = np.int64(1 << 48)
        at = np.searchsorted(slots.length * shift + slots.first_rank,
                             length.to_numpy(np.int64) * shift + rank, side="right") - 1
        return pd.DataFrame({"sequence_id": slots.sequence[at] + rank - slots.first_rank[at],
                             "offset": slots.offset[at]})

    inside = Window.partitionBy("length", part).orderBy("doc_id", "piece")
    packed = pieces.select(F.struct("*").alias("row"), "length", part.alias("part"),
                           F.row_number().over(inside).alias("rank"))
    placed = packed.select("row", place("length", "part", "rank").alias("place"))
    return placed.select("row.*", "place.*")
