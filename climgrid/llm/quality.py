"""Quality rules whose thresholds follow each language and source.

Texts are measured once.  Fixed rules reject the hopeless.  For the others,
mergeable quantile sketches of the marks per word and of the word length, per
language and source, set a range that documents of that group may not leave.
Both vary a little in any clean text, so the group's own quartiles tell how
much.  The nearer quartile counts: noise on one side of the median leaves it be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.llm.texts import broadcast_if_small, chunks, cut_lineage, row_identity

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Characters that are neither letters, digits nor beyond ASCII.
MARKS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())

# How many times the usual spread a document may lie from its group's median, and the least
# spread of each measure, for groups whose documents are all alike.
FENCE = 10.0
LEAST_SPREAD = {"marks_per_word": 0.005, "word_length": 0.02}

# A group's fence weighs as many documents as it has, against so many of its language.
PRIOR_DOCUMENTS = 100.0

SKETCH_SIZE = 400

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks")


def repeated_words(codes: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """Marks each word in a ``window``-word run that its text holds twice or more.

    ``codes`` are word numbers, ``owner`` the text of each word, in order.
    Runs get exact numbers by joining the numbers of two shorter runs.
    """
    size, ranks = 1, codes
    while size < window:
        step = min(size, window - size)
        ranks = ranks[:-step] * (int(ranks.max(initial=0)) + 1) + ranks[step:]
        ranks = np.unique(ranks, return_inverse=True)[1].astype(np.int64)
        size += step
    marked = np.zeros(len(codes) + 1, np.int64)
    if len(ranks):
        inside = np.flatnonzero(owner[:len(ranks)] == owner[window - 1:])
        runs = ranks[inside] * (int(owner[-1]) + 1) + owner[inside]
        _, same, counts = np.unique(runs, return_inverse=True, return_counts=True)
        starts = inside[counts[same] > 1]
        np.add.at(marked, starts, 1)
        np.add.at(marked, starts + window, -1)
    return np.cumsum(marked[:-1]) > 0


def measure_texts(texts: pd.Series) -> pd.DataFrame:
    """Word, symbol and repetition counts of whole texts."""
    split = [t.encode().split() for t in texts]
    n_words = np.fromiter(map(len, split), np.int64, len(split))
    codes = pd.factorize(np.array([w for ws in split for w in ws] + [b""], object))[0][:-1]
    owner = np.repeat(np.arange(len(split)), n_words)
    repeated = (repeated_words(codes.astype(np.int64), owner, REPEAT_WINDOW)
                if len(codes) >= REPEAT_WINDOW else np.zeros(len(codes), bool))
    lines = [[x for x in t.split("\n") if x and not _blank(x)] for t in texts]
    encoded = [t.encode() for t in texts]
    return pd.DataFrame({
        "n_words": n_words,
        "word_chars": [len(t) - sum(map(t.count, " \t\n\v\f\r")) for t in texts],
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": np.bincount(owner, repeated, len(split)).astype(np.int64),
        "n_marks": [len(t) - len(t.translate(None, MARKS)) for t in encoded]})


def _blank(line: str) -> bool:
    return line[0] in " \t\n\v\f\r" and not line.encode().split()


def measure(docs: DataFrame) -> DataFrame:
    """``key, doc_id, lang, source`` with counts, their ratios and ``base_failed``.

    A null text has no words.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in chunks(frames):
            yield pd.concat([frame.drop(columns="text"), measure_texts(frame["text"])], axis=1)

    rows = docs.select(row_identity("doc_id", "lang", "source", "text").alias("key"),
                       "doc_id", "lang", "source", "text")
    kept = rows.drop("text").schema
    for name in COUNTS:
        kept = kept.add(name, "long")
    per_word = F.greatest("n_words", F.lit(1))
    return rows.mapInPandas(run, kept).withColumns({
        "marks_per_word": F.col("n_marks") / per_word,
        "word_length": F.col("word_chars") / per_word,
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))})


def ranges(measured: DataFrame) -> DataFrame:
    """The range of each measure for every ``for_lang, for_source``: ``least_*`` and ``most_*``.

    Texts with equal counts make one entry, so copies don't narrow a range.  A
    small group leans on its language.
    """
    names = list(LEAST_SPREAD)
    once = measured.where("NOT base_failed").select(
        "lang", "source", "n_words", "n_marks", "word_chars", *names).distinct()
    groups = cut_lineage(once.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(name, F.lit(SKETCH_SIZE)).alias(name) for name in names]))
    languages = groups.groupBy("lang").agg(
        *[F.kll_merge_agg_double(name).alias(f"all_{name}") for name in names])
    weight = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)

    def quantile(name: str, q: float) -> Column:
        own, all_ = (F.kll_sketch_get_quantile_double(c, F.lit(q)) for c in (name, f"all_{name}"))
        return weight * own + (1 - weight) * all_

    limits = {}
    for name in names:
        low, middle, high = (quantile(name, q) for q in (0.25, 0.5, 0.75))
        spread = F.greatest(F.least(middle - low, high - middle), F.lit(LEAST_SPREAD[name]))
        limits |= {f"least_{name}": middle - FENCE * spread, f"most_{name}": middle + FENCE * spread}
    joined = groups.alias("g").join(languages.alias("l"),
                                    F.col("g.lang").eqNullSafe(F.col("l.lang")))
    return cut_lineage(joined.select(F.col("g.lang").alias("for_lang"),
                                     F.col("source").alias("for_source"),
                                     *[limit.alias(name) for name, limit in limits.items()]))


def assess(docs: DataFrame) -> DataFrame:
    """The measures of every document with ``base_failed`` and the verdict ``kept``.

    ``docs`` has ``doc_id, text, lang, source``.  Null languages and sources
    form groups of their own; documents without words fail.
    """
    measured = cut_lineage(measure(docs))
    within = F.lit(True)
    for name in LEAST_SPREAD:
        within &= F.coalesce(F.col(name).between(F.col(f"least_{name}"), F.col(f"most_{name}")),
                             F.lit(True))
    return (measured.join(broadcast_if_small(ranges(measured)),
                          F.col("lang").eqNullSafe(F.col("for_lang"))
                          & F.col("source").eqNullSafe(F.col("for_source")), "left")
            .select(*measured.columns, (~F.col("base_failed") & within).alias("kept")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose verdict is to keep them, all columns unchanged.

    Null texts go, like all texts without words.
    """
    kept = assess(docs).where("kept").select(F.col("key").alias("kept_key"))
    key = row_identity("doc_id", "lang", "source", "text")
    return (docs.select(F.struct("*").alias("row"), key.alias("key"))
            .join(kept, F.col("key") == F.col("kept_key"), "left_semi").select("row.*"))
