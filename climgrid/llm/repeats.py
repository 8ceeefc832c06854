"""Remove passages of several lines that occurred before, anywhere in the corpus.

Lines of more than 25 words are cut at sentence ends, and after 16 words at the
latest; any other line is one unit.  So a repeat of whole lines with over 50
words has at least three units, even if it is a single line.  Every run of three
consecutive visible units is a window, known by its hash.  A window's first
occurrence, by document id and then position, stays; the units that later
occurrences cover are merged and removed.  Each removed unit still stands in an
earlier place, so none disappears from the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climgrid.llm.texts import cut_lineage, row_identity

WINDOW_UNITS = 3

# One document in so many tells which windows are common: more than this share of
# those seen often.  Each is compared in so many groups.
SAMPLED = 64
COMMON = 1 / 10_000
SPREAD = 64

# A line of more than 25 words, and its units: up to 16 words, the last of which may end a sentence.
LONG_LINE = r"^\s*+(?:\S++\s++){25}\S"
UNIT = r"\s*+(?:\S++(?<![.!?])\s++){0,15}\S++\s*+"


def _units(text: Column) -> Column:
    """Line number and text of each unit, blank lines among them."""
    def cut(line: Column, i: Column) -> Column:
        parts = F.when(line.rlike(LONG_LINE), F.regexp_extract_all(line, F.lit(UNIT), F.lit(0))
                       ).otherwise(F.array(line))
        return F.transform(parts, lambda part: F.struct(i.alias("line"), part.alias("text")))

    return F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), cut))


def _visible(units: Column) -> Column:
    """Number and trimmed text of each unit that isn't blank."""
    numbered = F.transform(units, lambda unit, i: F.struct(
        i.alias("i"), F.btrim(unit["text"], F.lit(" \t\r")).alias("text")))
    return F.filter(numbered, lambda x: x["text"] != "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once even if lambdas inside refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without(text: Column, ranks: Column) -> Column:
    """``text`` without its visible units of these ``ranks``, and ``n_lines`` that lost some."""
    def joined(kept: Column) -> Column:
        # A line without any unit left goes with its line end.
        return F.array_join(F.transform(kept, lambda unit, j: F.concat(
            F.when((j > 0) & (unit["line"] != F.get(kept, j - 1)["line"]), "\n").otherwise(""),
            unit["text"])), "")

    def cut(units: Column, gone: Column) -> Column:
        kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(units) - 1), gone),
                           lambda i: F.get(units, i))
        lines = F.array_distinct(F.transform(gone, lambda i: F.get(units, i)["line"]))
        return F.struct(_once(kept, joined).alias("text"), F.size(lines).alias("n_lines"))

    def removed(units: Column) -> Column:
        gone = _once(_visible(units)["i"], lambda at: F.transform(ranks, lambda k: F.get(at, k)))
        return _once(gone, lambda gone: cut(units, gone))

    return _once(_units(text), removed)


def _windows(rows: DataFrame, window: int) -> DataFrame:
    """``doc_id, key, at`` and the 128-bit hash ``h1, h2`` of every window of units."""
    seen = rows.select("doc_id", "key", F.transform(_visible(_units(F.col("row.text"))),
                                                    lambda unit: unit["text"]).alias("seen"))

    def hashed(i: Column) -> Column:
        units = F.slice("seen", i, window)
        return F.struct(F.xxhash64(units).alias("h1"), F.xxhash64(F.lit(1), units).alias("h2"))

    hashes = F.transform(F.sequence(F.lit(1), F.size("seen") - (window - 1)), hashed)
    return (seen.where(F.size("seen") >= window)
            .select("doc_id", "key", F.posexplode(hashes).alias("at", "h"))
            .select("doc_id", "key", "at", "h.h1", "h.h2"))


def _common(rows: DataFrame, window: int) -> DataFrame:
    """Hashes of windows that are so common that they must be spread over tasks.

    Judged by one document in ``SAMPLED``.  This only decides where windows are
    compared, not what is found.  At most ``1 / COMMON`` hashes can be returned.
    """
    some = _windows(rows.where(F.pmod(F.xxhash64("key"), F.lit(SAMPLED)) == 0), window)
    counts = cut_lineage(some.groupBy("h1", "h2").agg(F.count("*").alias("n")).where("n >= 16"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") > total * COMMON).select("h1", "h2", F.lit(True).alias("common"))


def _later_repeats(rows: DataFrame, window: int) -> DataFrame:
    """``key, at`` of every window that occurred before.

    All windows are shuffled once.  A common window is compared in ``SPREAD``
    groups; only the first of each group meets those of the others.
    """
    group = F.when(F.col("common"), F.pmod(F.xxhash64("key"), F.lit(SPREAD))).otherwise(-1)
    spread = (_windows(rows, window).join(F.broadcast(_common(rows, window)), ["h1", "h2"], "left")
              .withColumn("group", group))
    place = ("doc_id", "key", "at")

    # Repeated rows share a place and so a rank.
    def numbered(found: DataFrame, *by: str) -> DataFrame:
        return found.withColumn("n", F.rank().over(Window.partitionBy(*by).orderBy(*place)))

    marked = cut_lineage(numbered(spread, "h1", "h2", "group").where("n > 1 OR group >= 0"))
    firsts = numbered(marked.where("n = 1"), "h1", "h2")
    return marked.unionByName(firsts).where("n > 1").select("key", "at")


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_UNITS) -> DataFrame:
    """``docs`` without later repeats of ``window`` units, and ``n_removed_lines``.

    Units are compared without the blanks around them; blank lines belong to no
    window and stay.  Texts with fewer visible units, and null texts, stay as
    they are.  A text may become empty.  Rows that repeat both id and text count
    as one document and are treated alike.  ``n_removed_lines`` counts the lines
    that lost all or part of their text; an existing column of that name is
    replaced, and other columns stay.
    """
    rows = docs.drop("n_removed_lines").select(
        F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"),
        row_identity("doc_id", "text").alias("key"))
    covered = _later_repeats(rows, window).groupBy("key").agg(F.collect_set("at").alias("starts"))

    ranks = F.array_distinct(F.flatten(F.transform(
        "starts", lambda at: F.sequence(at, at + (window - 1)))))
    left = rows.join(covered, "key", "left").select("row", F.when(
        F.col("starts").isNotNull(), _without(F.col("row.text"), ranks)).alias("left"))
    text = F.when(F.col("left").isNull(), F.col("row.text")).otherwise(F.col("left.text"))
    return left.select(
        *[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns
          if c != "n_removed_lines"],
        F.coalesce("left.n_lines", F.lit(0)).alias("n_removed_lines"))
