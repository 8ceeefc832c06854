"""Ranked lexical search: the best documents for every query of a stated set.

Tasks turn their documents into shards of posting lists for the terms that the
queries hold.  In a shard, every posting list has a sparse table that gives the
position of its greatest impact within any run of documents.  The answers for a
query's terms, summed, bound what any document of an interval can score.  The
search splits the most promising intervals at a document of greatest impact,
scores small intervals in full and stops when no bound reaches the results
found so far.  So it finds exactly what scoring every document would.

A term is a run of ASCII letters and digits and of any characters beyond ASCII;
only A-Z are lower-cased.  All scores are whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from climgrid.llm.texts import chunks, cut_lineage, ragged

# Characters of query text whose terms are sent to every task at a time; more
# queries than that are answered in blocks, each with a pass over the documents.
BLOCK_CHARS = 4_000_000
# Postings of one shard, and those of an interval that is scored in full.
SHARD_POSTINGS = 2_000_000
LEAF_POSTINGS = 16_384
# Intervals that are split at a time.
SPLITS = 16

# Stands for a null id within shards; ids sort by it, so null ids come first among ties.
NO_ID = -2 ** 63

# Every byte as it stands in a term; those that part terms become spaces.
_FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())

SHARD_SCHEMA = ("n_docs bigint, n_terms bigint, doc_ids array<bigint>, lengths array<bigint>, "
                "terms array<int>, sizes array<int>, docs array<int>, counts array<int>")


def split_terms(text: str) -> list[bytes]:
    """The terms of a text in UTF-8, in order, with repeats."""
    return text.encode().translate(_FOLDED).split()


class Statistics(NamedTuple):
    """What scores need to know about all documents."""

    n_docs: int
    n_terms: int
    weights: np.ndarray


class Best:
    """The ``k`` best documents of one query so far: highest score, then smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        found = scores >= self.least()
        if found.any():
            scores = np.concatenate([self.scores, scores[found]])
            ids = np.concatenate([self.ids, ids[found]])
            best = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[best], ids[best]

    def least(self) -> int:
        """The lowest score that could still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1


class Shard:
    """Posting lists of some documents with their range-maximum tables."""

    def __init__(self, row, stats: Statistics):
        self.ids = np.asarray(row.doc_ids, np.int64)
        terms, sizes = np.asarray(row.terms, np.int64), np.asarray(row.sizes, np.int64)
        docs, counts = np.asarray(row.docs, np.int64), np.asarray(row.counts, np.int64)
        norms = 100 - 50 + 50 * np.asarray(row.lengths, np.int64) * stats.n_docs // stats.n_terms
        saturated = 1_000_000_000 * counts // (1000 * counts + 20 * norms[docs])
        self.impacts = np.repeat(stats.weights[terms], sizes) * saturated
        ends = np.cumsum(sizes)
        self.first = np.zeros(len(stats.weights), np.int64)
        self.last = np.zeros(len(stats.weights), np.int64)
        self.first[terms], self.last[terms] = ends - sizes, ends
        self.docs = docs
        # Ascending over all lists, so that one search finds a document in any of them.
        self.keys = np.repeat(terms, sizes) * len(self.ids) + docs
        self.peaks = self._peaks(int(sizes.max(initial=1)))

    def _peaks(self, longest: int) -> np.ndarray:
        """Row k: where the greatest impact of the 2**k postings from each place on lies."""
        rows = np.empty((longest.bit_length(), len(self.docs)), np.int32)
        rows[0] = np.arange(len(self.docs))
        for k in range(1, len(rows)):
            step = 1 << (k - 1)
            rows[k] = rows[k - 1]
            here, there = rows[k - 1, :-step], rows[k - 1, step:]
            rows[k, :-step] = np.where(self.impacts[there] > self.impacts[here], there, here)
        return rows

    def bound(self, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most that a document of each interval can score, and where to split it.

        ``start`` and ``stop`` hold the interval's part of every posting list.
        """
        size = stop - start
        some = size > 0
        level = np.frexp(size.clip(1))[1] - 1
        last = len(self.docs) - 1
        left = self.peaks[level, start.clip(max=last)]
        right = self.peaks[level, (stop - (1 << level)).clip(0)]
        peak = np.where(self.impacts[right] > self.impacts[left], right, left)
        most = np.where(some, self.impacts[peak], 0)
        split = peak[np.arange(len(peak)), most.argmax(axis=1)]
        return most.sum(axis=1), self.docs[split]

    def score_all(self, start: np.ndarray, stop: np.ndarray, best: Best) -> None:
        """Score every document of the given intervals."""
        at = ragged(start.ravel(), (stop - start).ravel())
        scores = np.zeros(len(self.ids), np.int64)
        np.add.at(scores, self.docs[at], self.impacts[at])
        found = np.flatnonzero(scores >= best.least())
        best.add(scores[found], self.ids[found])

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Add this shard's best documents for a query of distinct ``terms`` to ``best``."""
        terms = terms[self.last[terms] > self.first[terms]]
        if not len(terms):
            return
        start, stop = self.first[terms][None], self.last[terms][None]
        bounds, splits = self.bound(start, stop)
        while len(bounds):
            small = (stop - start).sum(axis=1) <= LEAF_POSTINGS
            order = np.argsort(-bounds, kind="stable")
            now, later = order[:SPLITS], order[SPLITS:]
            leaves, split = now[small[now]], now[~small[now]]
            if len(leaves):
                self.score_all(start[leaves], stop[leaves], best)
            parts = [(start[later], stop[later], bounds[later], splits[later])]
            if len(split):
                wanted = terms * len(self.ids) + splits[split][:, None]
                at = np.searchsorted(self.keys, wanted)
                has = self.keys[at.clip(max=len(self.keys) - 1)] == wanted
                exact = np.where(has, self.impacts[at.clip(max=len(self.keys) - 1)], 0).sum(axis=1)
                best.add(exact, self.ids[splits[split]])
                new_start = np.concatenate([start[split], at + has])
                new_stop = np.concatenate([at, stop[split]])
                parts.append((new_start, new_stop, *self.bound(new_start, new_stop)))
            start, stop, bounds, splits = (np.concatenate(p) for p in zip(*parts, strict=True))
            open_ = bounds >= best.least()
            start, stop, bounds, splits = start[open_], stop[open_], bounds[open_], splits[open_]


def _postings(frame: pd.DataFrame, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """Terms of each text, and ``doc, term, count`` of the terms that queries hold."""
    texts = [split_terms(text) for text in frame["text"]]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    known = np.fromiter((i for terms in texts for i in map(vocabulary.get, terms, repeat(-1))),
                        np.int64, int(lengths.sum()))
    owner = np.repeat(np.arange(len(texts)), lengths)[known >= 0]
    pairs, counts = np.unique(owner * len(vocabulary) + known[known >= 0], return_counts=True)
    return lengths, pairs // len(vocabulary), pairs % len(vocabulary), counts


def _shard(parts: list[tuple[np.ndarray, ...]]) -> dict:
    """One row of ``SHARD_SCHEMA``; documents of similar length stand together."""
    ids, lengths, terms, counts = (np.concatenate([p[i] for p in parts]) for i in (0, 1, 3, 4))
    before = np.cumsum([0, *[len(p[0]) for p in parts[:-1]]])
    docs = np.concatenate([p[2] + n for p, n in zip(parts, before, strict=True)])
    order = np.argsort(lengths, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    docs = place[docs]
    by_term = np.lexsort((docs, terms))
    distinct, sizes = np.unique(terms, return_counts=True)
    return {"n_docs": int((lengths > 0).sum()), "n_terms": int(lengths.sum()),
            "doc_ids": ids[order], "lengths": lengths[order], "terms": distinct, "sizes": sizes,
            "docs": docs[by_term], "counts": counts[by_term]}


def build_shards(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Posting lists of all documents for the terms of ``vocabulary``, in shards."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0
        for frame in chunks(frames):
            part = _postings(frame, vocabulary)
            parts.append((frame["doc_id"].to_numpy(np.int64), *part))
            size += len(part[1]) + len(frame)
            if size >= SHARD_POSTINGS:
                yield pd.DataFrame([_shard(parts)])
                parts, size = [], 0
        if parts:
            yield pd.DataFrame([_shard(parts)])

    ids = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(ids, "text").mapInPandas(run, SHARD_SCHEMA)


def _statistics(shards: DataFrame, n_terms: int) -> Statistics:
    """Totals over all shards and each term's weight by how few documents hold it."""
    total = shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs = total[0] or 0
    holding = np.zeros(n_terms, np.int64)
    per_term = (shards.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t"))
                .groupBy("t.terms").agg(F.sum("t.sizes").alias("n")))
    for row in per_term.collect():
        holding[row.terms] = row.n
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
               for n in holding.tolist()]
    return Statistics(n_docs, total[1] or 0, np.array(weights, np.int64))


def _search_block(docs: DataFrame, queries: list[Row], item_type: str, k: int) -> DataFrame:
    """The best ``k`` documents of every task for each query: ``item_id, doc_id, score``."""
    terms: dict = {}
    for item_id, text in queries:
        terms.setdefault(item_id, []).extend(split_terms(text or ""))
    vocabulary = {term: i for i, term in enumerate(sorted({t for ts in terms.values() for t in ts}))}
    asked = [(item_id, np.array(sorted({vocabulary[t] for t in ts}), np.int64))
             for item_id, ts in terms.items() if ts]
    shards = cut_lineage(build_shards(docs, vocabulary))
    stats = _statistics(shards, len(vocabulary))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(k) for _ in asked]
        for frame in frames:
            for row in frame.itertuples():
                if len(row.docs):
                    shard = Shard(row, stats)
                    for found, (_, wanted) in zip(best, asked, strict=True):
                        shard.search(wanted, found)
        for found, (item_id, _) in zip(best, asked, strict=True):
            if len(found.ids):
                yield pd.DataFrame({"item_id": item_id, "doc_id": found.ids,
                                    "score": found.scores})

    return shards.mapInPandas(run, f"item_id {item_type}, doc_id bigint, score bigint")


def rank(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents above 0 for each query.

    ``docs`` holds ``doc_id, text``, ``queries`` holds ``item_id, text``.
    Returns ``item_id, rank`` (from 1), ``doc_id, score``; equal scores rank by
    ascending ``doc_id``, null ids first.  Null and empty texts have no terms:
    such documents never appear, and such queries have no results.  Rows of
    ``queries`` with one ``item_id`` make one query.  Rows of ``docs`` that
    repeat an id are ranked each on its own.
    """
    item_type = queries.schema["item_id"].dataType.simpleString()
    queries = queries.select("item_id", "text").where("item_id IS NOT NULL")
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    at = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, [
        _search_block(docs, queries.where(at == i).collect(), item_type, k)
        for i in range(blocks)])
    order = (F.desc("score"), F.asc("doc_id"))
    # Groups of tasks rank first, so that no task gets the results of all the others.
    some = found.withColumn("part", F.spark_partition_id() % 64).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order)))
    every = some.where(F.col("rank") <= k).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return every.where(F.col("rank") <= k).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
