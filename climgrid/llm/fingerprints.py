"""SimHash fingerprints of texts, and the search for those within a Hamming radius.

Every word's hash votes on each bit, with the word's length as its weight, so
that short function words don't decide.  The sign of the votes is the bit.
For the search, the bits are cut into blocks.  Two fingerprints that differ in
at most ``radius`` bits agree in some choice of blocks, so a table keyed by
each such choice finds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.llm.texts import broadcast_if_small, chunks, words

BITS = 64
RADIUS = 3
# Blocks that must agree: more make longer keys and fewer candidates, but more tables.
AGREEING = 3

# Words whose bits are spread out at a time.
SPREAD_WORDS = 1 << 14

LOWEST = -(1 << 63)


def fingerprints(texts: Sequence[str]) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text; texts without words get 0."""
    split = [words(t) for t in texts]
    out = np.zeros((len(split), BITS))
    counts = np.fromiter(map(len, split), np.int64, len(split))
    terms = np.array([w for ws in split for w in ws] + [b""], object)[:-1]
    if not len(terms):
        return np.zeros(len(split), np.uint64)
    hashes = pd.util.hash_array(terms, categorize=False)
    weights = np.fromiter(map(len, terms), np.float32, len(terms)).clip(max=16) ** 2
    owner = np.repeat(np.arange(len(split)), counts)
    for at in range(0, len(terms), SPREAD_WORDS):
        part = slice(at, at + SPREAD_WORDS)
        bits = np.unpackbits(hashes[part, None].view(np.uint8), axis=1)
        signed = (bits.astype(np.float32) * 2 - 1) * weights[part, None]
        owners, starts = np.unique(owner[part], return_index=True)
        out[owners] += np.add.reduceat(signed, starts, axis=0)
    return np.packbits(out > 0, axis=1).view(np.uint64).ravel()


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits, from 0 to 1."""
    return 1 - np.bitwise_count(a ^ b) / BITS


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of every text."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in chunks(frames):
            yield pd.DataFrame({"doc_id": frame["doc_id"],
                                "fingerprint": _signed(fingerprints(frame["text"]))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, fingerprint bigint")


def _block_keys(column: str, radius: int) -> Column:
    """One key per choice of blocks: the choice's number and the bits it covers."""
    n = radius + AGREEING
    edges = [BITS * i // n for i in range(n + 1)]
    masks = [sum(((1 << (b - a)) - 1) << a for a, b in chosen)
             for chosen in combinations(list(zip(edges, edges[1:])), AGREEING)]
    return F.array(*[F.struct(F.lit(i).alias("choice"), F.col(column).bitwiseAND(
        F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long")).alias("bits"))
        for i, m in enumerate(masks)])


def count_near(fingerprinted: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """How many rows of ``fingerprinted`` lie within ``radius`` bits of each query.

    Both have a column ``fingerprint``; the result has each distinct query
    fingerprint once, with ``n_near`` (rows equal to it included).  Equal
    fingerprints are counted first, so large groups of copies meet as one row.
    """
    known = (fingerprinted.groupBy("fingerprint").agg(F.count("*").alias("n"))
             .select("fingerprint", "n", F.explode(_block_keys("fingerprint", radius)).alias("key")))
    asked = (queries.select(F.col("fingerprint").alias("query")).distinct()
             .select("query", F.explode(_block_keys("query", radius)).alias("query_key")))
    apart = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    pairs = known.join(broadcast_if_small(asked),
                       (F.col("key") == F.col("query_key")) & (apart <= radius))
    return (pairs.groupBy("query", "fingerprint").agg(F.first("n").alias("n"))
            .groupBy(F.col("query").alias("fingerprint")).agg(F.sum("n").alias("n_near")))


def edit_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited version of it and of the next text.

    The edit replaces a text's last third by the start of the next document's
    text, in descending order of ``doc_id``; the last document is followed by
    the first.  Shows how fingerprints follow a change of known size.  Columns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  Null texts are empty, null ids come last, and
    documents of one id follow each other by text.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), order.alias("order"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.agg(F.percentile_approx(
        "order", [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()[0] or []
    edges = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def part_of(order: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, order.to_numpy(np.int64)))

    # The greatest id of each part: one row per part.
    heads = sorted(rows.groupBy(part_of("order").alias("part")).agg(F.max("order")).collect())
    # A part's last document is followed by the first one of the part below it.
    follows = spark.createDataFrame(
        [(heads[i - 1][1], part) for i, (part, _) in enumerate(heads)], "head long, part int")
    own = rows.select("*", part_of("order").alias("part"), F.lit(False).alias("guest"))
    guests = rows.join(F.broadcast(follows), F.col("order") == F.col("head")).select(
        *rows.columns, "part", F.lit(True).alias("guest"))
    dealt = (own.union(guests).repartitionById(len(edges) + 1, F.col("part"))
             .sortWithinPartitions("guest", F.desc("order"), "text"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, followed = None, False
        for frame in chunks(frames):
            if followed:
                continue
            if frame["guest"].any():  # only the first guest follows
                frame = frame.iloc[:int(frame["guest"].to_numpy().argmax()) + 1]
                followed = True
            if waiting is not None:
                frame = pd.concat([waiting, frame], ignore_index=True)
            waiting = frame.iloc[-1:]
            texts = frame["text"].tolist()
            if len(texts) < 2:
                continue
            edited = [a[:len(a) - len(a) // 3] + b[:len(a) // 3]
                      for a, b in zip(texts, texts[1:], strict=False)]
            plain, changed = fingerprints(texts), fingerprints(edited)
            yield pd.DataFrame({
                "doc_id": frame["doc_id"][:-1], "n_chars": [len(t) for t in texts[:-1]],
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": _signed(plain[:-1]), "edited_fingerprint": _signed(changed),
                "near_edited": likeness(plain[:-1], changed),
                "near_next": likeness(plain[:-1], plain[1:])})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.drop("order", "part").mapInPandas(
        run, f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint bigint, "
             "edited_fingerprint bigint, near_edited double, near_next double")
