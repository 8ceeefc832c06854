"""Near-duplicate documents by weighted shingles and ProbMinHash.

Every shingle of five words is a Poisson process whose rate is its weight.
Its arrivals fall on random registers, and a register keeps the earliest one.
Arrivals later than every register's are never drawn.  Two texts agree in a
register with the probability Jaccard similarity of their weights.  Registers
are joined to bands; texts that share a band are compared by their shingles.

Groups of copies can be huge, so a band's members aren't paired with each
other.  They are first compared with a few pivots, among them the member that
shares most bands with others.  Only where a band's members still belong to
different groups are those outside its largest group compared with the rest.
Links are lost only to the bands (fewer than one pair in 10,000 at the least
similarity), whatever a group's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.llm.components import components
from climgrid.llm.texts import broadcast_if_small, chunks, cut_lineage, ragged, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 5

# Patterns that choose a band's random pivots: the member next to each in binary order.
PIVOTS = (0x1B873593CC9E2D51, 0x52DCE729B38B34E8, 0x38495AB5E6546B64)


# Members of a crowded band that one task compares with as many others.
BLOCK = 2000


def _mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers (the SplitMix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, weights and text numbers of all texts' distinct shingles, text by text.

    A repeated shingle weighs one plus the logarithm of its count.  A text of
    fewer than five words has one shingle of all its words; one without words none.
    """
    split = [words(t) for t in texts]
    split = [w + [b""] * (SHINGLE_WORDS - len(w)) if w else w for w in split]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    terms = np.array([w for ws in split for w in ws] + [b""], object)[:-1]
    if not len(terms):
        return np.zeros(0, np.uint64), np.zeros(0), np.zeros(0, np.int64)
    hashes = pd.util.hash_array(terms, categorize=False)
    owner = np.repeat(np.arange(len(split)), counts)
    size = len(hashes) - SHINGLE_WORDS + 1
    joined = np.zeros(size, np.uint64)
    for i in range(SHINGLE_WORDS):
        joined = _mix(joined + hashes[i:i + size] + np.uint64(i))
    inside = owner[:size] == owner[SHINGLE_WORDS - 1:]
    joined, owner = joined[inside], owner[:size][inside]
    order = np.lexsort((joined, owner))
    joined, owner = joined[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (joined[1:] != joined[:-1])
                                           | (owner[1:] != owner[:-1])]))
    repeats = np.diff(np.append(first, len(joined)))
    return joined[first], 1 + np.log(repeats), owner[first]


def signatures(hashes: np.ndarray, weights: np.ndarray, owner: np.ndarray, n_texts: int,
               registers: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash registers of every text: the hash of the shingle that arrived first."""
    earliest = np.full(n_texts * registers, np.inf)
    holder = np.zeros(n_texts * registers, np.uint64)
    time, state, active = np.zeros(len(hashes)), hashes, np.arange(len(hashes))
    while len(active):
        state = _mix(state + np.uint64(0x9E3779B97F4A7C15))
        uniform = ((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53
        time = time - np.log(uniform) / weights[active]
        place = owner[active] * registers + (_mix(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        won = earliest[place] == time
        holder[place[won]] = hashes[active[won]]
        # A shingle stops once its arrivals come later than all registers of its text.
        latest = earliest.reshape(n_texts, registers).max(axis=1)
        going = time < latest[owner[active]]
        time, state, active = time[going], state[going], active[going]
    return holder.reshape(n_texts, registers)


def _bands(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` and the keys of all ``bands``, null for texts without words."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in chunks(frames):
            found = signatures(*shingles(frame["text"]), len(frame)).reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), found.shape[:2])
            for i in range(ROWS):
                keys = _mix(keys * np.uint64(31) + found[:, :, i])
            worded = frame["text"].str.contains(r"[^\x20\x09-\x0D]").to_numpy(bool)
            yield frame[["doc_id", "node"]].assign(
                bands=[k if w else None for k, w in zip(keys.view(np.int64), worded, strict=True)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(run, f"doc_id {kind}, node bigint, bands array<bigint>")


def _weighed(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``hashes`` and ``weights`` of the shingles of every text among ``nodes``."""
    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in chunks(frames):
            hashes, weights, owner = shingles(frame["text"])
            cuts = np.searchsorted(owner, np.arange(1, len(frame)))
            yield pd.DataFrame({
                "node": frame["node"],
                "hashes": [h.tobytes() for h in np.split(hashes, cuts)],
                "weights": [w.astype(np.float32).tobytes() for w in np.split(weights, cuts)]})

    return cut_lineage(docs.select("node", "text").join(broadcast_if_small(nodes), "node", "left_semi")
                       .dropDuplicates(["node"])
                       .mapInPandas(weigh, "node bigint, hashes binary, weights binary"))


def _sets(frame: pd.DataFrame, suffix: str = "") -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.frombuffer(h, np.uint64), np.frombuffer(w, np.float32).astype(float))
            for h, w in zip(frame[f"hashes{suffix}"], frame[f"weights{suffix}"], strict=True)]


def _verified(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b``) whose weighted shingles are similar enough."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            similar = [probability_jaccard(*x, *y) >= SIMILARITY
                       for x, y in zip(_sets(frame), _sets(frame, "_b"), strict=True)]
            yield frame.loc[np.array(similar, bool), ["a", "b"]]

    other = known.select(*[F.col(c).alias(f"{c}_b") for c in known.columns])
    return (pairs.join(known, F.col("a") == F.col("node"))
            .join(other, F.col("b") == F.col("node_b"))
            .select("a", "b", "hashes", "weights", "hashes_b", "weights_b")
            .mapInPandas(compare, "a bigint, b bigint"))


def _links_across(frame: pd.DataFrame) -> pd.DataFrame:
    """Links between the marked and the other rows of a block, if of different components.

    Postings of the block's shingles count what a text shares with all others
    at once, so no pair is written down unless it is a link.
    """
    marked, others = frame[frame["marked"]], frame[~frame["marked"]]
    known = _sets(others)
    sizes = np.array([len(h) for h, _ in known], np.int64)
    plain = np.array([bool((w == 1).all()) for _, w in known], bool)
    flat = np.concatenate([*(h for h, _ in known), np.zeros(0, np.uint64)])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], np.repeat(np.arange(len(known)), sizes)[order]
    nodes, component = others["node"].to_numpy(), others["component"].to_numpy()
    found = []
    for node, own, (hashes, weights) in zip(marked["node"], marked["component"], _sets(marked),
                                            strict=True):
        low = np.searchsorted(flat, hashes)
        shared = owner[ragged(low, np.searchsorted(flat, hashes, side="right") - low)]
        common = np.bincount(shared, minlength=len(known))
        # Without repeated shingles the similarity is that of plain sets.
        simple = plain & bool((weights == 1).all())
        similar = simple & (common >= SIMILARITY * (len(hashes) + sizes - common))
        for i in np.flatnonzero(~simple & (common > 0) & (component != own)):
            similar[i] = probability_jaccard(hashes, weights, *known[i]) >= SIMILARITY
        found += [(node, other) for other in nodes[similar & (component != own)]]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def probability_jaccard(hashes: np.ndarray, weights: np.ndarray, other: np.ndarray,
                        other_weights: np.ndarray) -> float:
    """Similarity of two weighted sets: the chance that a register of both agrees.

    For a common element it is one over the sum, over all elements, of the
    larger of both weights relative to that element's own.
    """
    _, mine, theirs = np.intersect1d(hashes, other, assume_unique=True, return_indices=True)
    if not len(mine):
        return 0.0
    x, y = weights[mine], other_weights[theirs]
    only_x, only_y = weights.sum() - x.sum(), other_weights.sum() - y.sum()
    # max(u / x, v / y) is u / x where u / v >= x / y, so sorted ratios give all sums at once.
    ratio = x / y
    order = np.argsort(ratio, kind="stable")
    ratio, x, y = ratio[order], x[order], y[order]
    below = np.searchsorted(ratio, ratio, side="left")
    sum_x = np.concatenate([[0.0], np.cumsum(x)])
    sum_y = np.concatenate([[0.0], np.cumsum(y)])
    return float((1 / ((sum_x[-1] - sum_x[below] + only_x) / x
                       + (sum_y[below] + only_y) / y)).sum())


def _placed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (a 64-bit hash of the text) and ``component`` of every row."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "node", F.xxhash64("text"))
    sketched = cut_lineage(_bands(rows))
    members = sketched.select("node", F.explode("bands").alias("band")).distinct()

    # Bands of two texts or more, with the members that all others are compared to.
    nearest = [F.min(F.col("node").bitwiseXOR(F.lit(p))).bitwiseXOR(F.lit(p)).alias(f"p{i}")
               for i, p in enumerate(PIVOTS)]
    shared = cut_lineage(members.groupBy("band").agg(F.count("*").alias("n"), *nearest)
                         .where("n > 1"))
    crowded = cut_lineage(members.join(broadcast_if_small(shared), "band"))
    company = crowded.groupBy("node").agg(F.sum("n").alias("company"))
    hubs = crowded.join(company, "node").groupBy("band").agg(
        F.max(F.struct("company", "node"))["node"].alias("hub"))
    pivots = F.array("hub", *[f"p{i}" for i in range(len(PIVOTS))])
    tried = (crowded.join(broadcast_if_small(hubs), "band")
             .select("node", F.explode(F.array_distinct(pivots)).alias("pivot"))
             .where("node != pivot")
             .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b"))
             .distinct())
    tried = cut_lineage(tried)
    known = _weighed(crowded.select("node").distinct(), rows)
    links = cut_lineage(_verified(tried, known))
    groups = components(links)

    def grouped(groups: DataFrame) -> DataFrame:
        return sketched.select("doc_id", "node").join(groups, "node", "left").select(
            "doc_id", "node", F.coalesce("component", "node").alias("component"))

    # Bands whose members are still apart: each member outside the largest group meets the others.
    placed = cut_lineage(crowded.select("band", "node").join(groups, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component")))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
    split = sizes.groupBy("band").agg(
        F.max(F.struct("size", "component"))["component"].alias("main"),
        F.sum("size").alias("size"), F.count("*").alias("parts")).where("parts > 1")
    apart = cut_lineage(placed.join(split, "band"))
    if apart.isEmpty():
        return grouped(groups)
    # Crowded bands are cut into blocks; every block of marked rows meets every other block.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    each, own = F.sequence(F.lit(0), blocks - 1), F.pmod(F.xxhash64("node"), blocks).cast("int")
    cut = apart.select("band", "node", "component", "main", each.alias("each"), own.alias("own"))
    marked = cut.where("component != main").select(
        "band", "node", "component", F.col("own").alias("i"), F.explode("each").alias("j"),
        F.lit(True).alias("marked"))
    others = cut.select("band", "node", "component", F.explode("each").alias("i"),
                        F.col("own").alias("j"), F.lit(False).alias("marked"))
    missed = (marked.union(others).join(known, "node").groupBy("band", "i", "j")
              .applyInPandas(_links_across, "a bigint, b bigint"))
    return grouped(components(links.union(missed)))


def group_copies(docs: DataFrame) -> DataFrame:
    """The group of near copies that every document belongs to.

    ``docs`` has integer ``doc_id`` and ``text``; the result has one row per row
    of it, with ``doc_id, node`` and ``class_id``, the smallest ``doc_id`` of the
    group.  Texts similar by 0.8 or more are linked and links are followed, so
    equal texts are always together.  Texts without words (or null) are grouped
    only with equal ones.  ``node`` is a 64-bit hash of the text.
    """
    placed = _placed(docs)
    least = placed.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return placed.join(least, "component").select("doc_id", "node", "class_id")


def keep_one(docs: DataFrame) -> DataFrame:
    """Exactly one row of ``docs`` for each group of near copies; all columns stay.

    It is one with the group's smallest ``doc_id``; a null id is kept only where
    the group has no other.  Of rows that repeat both id and text any one stays.
    """
    def place(doc_id: Column, node: Column) -> list[Column]:
        return [doc_id.isNull().alias("unnamed"), F.coalesce(doc_id, F.lit(0)).alias("id"),
                node.alias("node")]

    first = (_placed(docs).groupBy("component")
             .agg(F.min(F.struct(*place(F.col("doc_id"), F.col("node")))).alias("first"))
             .select("first.*"))
    keys = ["unnamed", "id", "node"]
    return (docs.select(F.struct("*").alias("row"), *place(
                F.col("doc_id"), F.xxhash64(F.coalesce("text", F.lit("")))))
            .join(first, keys, "left_semi").dropDuplicates(keys).select("row.*"))
