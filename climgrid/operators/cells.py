"""The current cell table and the ways of cutting it by window and point.

Stored cells may be delivered more than once.  The *current* cell of a key
``(uri, variable, day, y, x)`` is the delivery with the latest ``loaded_at``,
ties going to the greatest ``raw`` (NaN ranks above every number).  Every
query that reads values works on current cells.

Deduplication is an aggregation on the cell key, after one shuffle.  Filters that
only touch key columns commute with it, so callers narrow the raw cells first
(by window, point or requested day) and the shuffle only carries what is needed.
When the next step groups by a coarser key, ``cluster_by`` shuffles once on
that key and both the deduplication and the next step reuse the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.functions.values import masked

CELL_KEY = ("uri", "variable", "day", "y", "x")

# Side of the square bins used to turn window containment into an equi-join, and
# that of the bins for windows more than four bins wide or high.
BIN = 32
LARGE_BIN = 512
# Side of the square blocks by which the cells of a file day are dealt to requested windows.
BLOCK = 64

# Largest lookup table (windows, bins or snapped sites) sent whole to every task,
# in bytes of its rows as JSON.
BROADCAST_BYTES = 64_000_000
# Cells that one task sorts at a time on average: about 300 MB.
TASK_CELLS = 1_000_000


def spread(cells: DataFrame, *keys: str) -> DataFrame:
    """``cells`` shuffled by ``keys`` into partitions of about ``TASK_CELLS`` rows at most.

    Cells repeat long file names, which shrink to little in files and shuffles but
    not in memory.  Spark would merge such partitions by their compressed size,
    and aggregate whole input files before a shuffle, so that a task's memory
    follows the table.  With a number given, partitions stay as they are.  It is
    ``spark.sql.shuffle.partitions``, or more if the counted cells need more.
    """
    partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not cells.isStreaming:
        partitions = max(partitions, -(-cells.count() // TASK_CELLS))
    return cells.repartition(partitions, *keys)


def current_cells(cells: DataFrame, cluster_by: Sequence[str] | None = None,
                  keep: Sequence[str] = ("raw", "fill_value", "loaded_at")) -> DataFrame:
    """One row per cell key: the latest delivery, ties by greatest ``raw``.

    ``cluster_by`` hash-partitions the cells on those
    columns before deduplicating, so a following aggregation, window or join on the
    same columns needs no second shuffle.  It may name columns made from the key,
    which are kept.
    """
    latest = F.max(F.struct("loaded_at", "raw", "fill_value")).alias("_c")
    key = dict.fromkeys((*CELL_KEY, *(cluster_by or ())))
    out = spread(cells, *(cluster_by or CELL_KEY)).groupBy(*key).agg(latest)
    return out.select(*key, *[F.col("_c")[c].alias(c) for c in keep])


def with_value(cells: DataFrame) -> DataFrame:
    """Add ``value``: ``raw`` with the cell's own fill value masked."""
    return cells.withColumn("value", masked("raw", "fill_value"))


def window_bins(windows: DataFrame, bin_size: int = BIN) -> DataFrame:
    """Explode each window into the bins ``(side, bx, by)`` it touches, at most 25."""
    widest = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
    side = F.when(widest >= 4 * bin_size, LARGE_BIN).otherwise(bin_size)

    def bins(low: str, high: str) -> Column:
        return F.explode(F.sequence(*[F.floor(F.col(c) / F.col("side")).cast("int")
                                      for c in (low, high)]))

    return (windows.withColumn("side", side).withColumn("bx", bins("x0", "x1"))
            .withColumn("by", bins("y0", "y1")))


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its rows measure at most ``max_bytes``.

    Measuring runs on the small table only.  Above the bound the table is
    joined by shuffle, and adaptive execution splits skewed partitions.
    """
    return F.broadcast(df) if is_small(df, max_bytes) else df


def is_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether the rows of ``df`` measure at most ``max_bytes``."""
    return (df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0) <= max_bytes


def asked_for(cells: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """``cells`` without most of those whose ``on`` columns no row of ``wanted`` has.

    This comes before an exact join and never shuffles the cells.  The lookup
    holds a number per key; if even that is too large, all cells stay.
    """
    key = F.xxhash64(*[F.col(c).cast(cells.schema[c].dataType) for c in on])
    lookup = wanted.select(key.alias("_asked")).distinct()
    if not is_small(lookup):
        return cells
    return cells.join(F.broadcast(lookup), key == F.col("_asked"), "left_semi")


def clip_to_windows(cells: DataFrame, windows: DataFrame, on: Sequence[str] = (),
                    bin_size: int = BIN) -> DataFrame:
    """Cells inside each window, both ends inclusive.

    ``windows`` carries valid ``x0, x1, y0, y1`` plus any id columns; ``on``
    names extra equality keys (such as ``uri`` and ``day``).  A pure range
    predicate would make Spark loop over every pair, so each window is split
    into square bins and cells are equi-joined on their bin.  Large windows use
    large bins, so that even windows of the whole grid make few rows.  A window
    has bins of one size and a cell lies in one of them, so no row is repeated.
    """
    binned = window_bins(windows, bin_size)
    sides = [r.side for r in binned.select("side").distinct().collect()]
    keyed = cells.withColumn("side", F.explode(F.array(*map(F.lit, sides))) if len(sides) > 1
                             else F.lit(sides[0] if sides else bin_size))
    keyed = keyed.withColumns({"bx": F.floor(F.col("x") / F.col("side")).cast("int"),
                               "by": F.floor(F.col("y") / F.col("side")).cast("int")})
    joined = keyed.join(small_side(binned), [*on, "side", "bx", "by"])
    inside = (F.col("x").between(F.col("x0"), F.col("x1"))
              & F.col("y").between(F.col("y0"), F.col("y1")))
    return joined.where(inside).drop("side", "bx", "by")


def cells_on_days(cells: DataFrame, day_windows: DataFrame, current: bool = True) -> DataFrame:
    """Cells of each window's file and day inside it, both ends inclusive.

    ``day_windows`` holds ``uri, day, x0, x1, y0, y1`` and any other columns.  The
    cells are shuffled once, by file, day and square block, for the search of the
    ``current`` ones and for the join, however many windows there are.  A window
    has a row per block it touches, at most 276.
    """
    def block(column: str) -> Column:
        return F.floor(F.col(column) / BLOCK).cast("int")

    on = ["uri", "day", "bx", "by"]
    blocks = (day_windows.withColumn("bx", F.explode(F.sequence(block("x0"), block("x1"))))
              .withColumn("by", F.explode(F.sequence(block("y0"), block("y1")))))
    narrowed = inside_any_window(asked_for(cells, day_windows, ["uri", "day"]), day_windows)
    keyed = narrowed.withColumns({"bx": block("x"), "by": block("y")})
    keyed = current_cells(keyed, cluster_by=on) if current else keyed
    inside = (F.col("x").between(F.col("x0"), F.col("x1"))
              & F.col("y").between(F.col("y0"), F.col("y1")))
    return keyed.join(small_side(blocks), on).where(inside).drop("bx", "by")


def inside_any_window(cells: DataFrame, windows: DataFrame, bin_size: int = BIN) -> DataFrame:
    """Raw cells that lie in at least one window.

    Narrows the cells before they are deduplicated, so the shuffle only carries
    cells some window asks for.  All windows together make one bit per cell of
    the grid: a row of the lookup holds ``bin_size`` (at most 62) neighbouring
    columns of one latitude.  Its size follows the grid, not the windows.
    """
    bins = (windows.select("x0", "x1", "y0", "y1").distinct()
            .withColumn("bx", F.explode(F.sequence(F.floor(F.col("x0") / bin_size).cast("int"),
                                                   F.floor(F.col("x1") / bin_size).cast("int")))))
    left = F.greatest(F.col("x0") - F.col("bx") * bin_size, F.lit(0))
    right = F.least(F.col("x1") - F.col("bx") * bin_size, F.lit(bin_size - 1))
    columns = F.expr("shiftleft(1L, right + 1) - shiftleft(1L, left)")
    masks = (bins.withColumns({"left": left, "right": right})
             .select("bx", F.explode(F.sequence("y0", "y1")).alias("y"), columns.alias("columns"))
             .groupBy("bx", "y").agg(F.bit_or("columns").alias("columns")))
    wanted = small_side(masks).select(F.col("bx").alias("_bx"), F.col("y").alias("_y"), "columns")
    bit = F.expr(f"shiftright(columns, pmod(x, {int(bin_size)})) & 1L")
    return cells.join(wanted, (F.floor(F.col("x") / bin_size) == F.col("_bx"))
                      & (F.col("y") == F.col("_y")) & (bit == 1), "left_semi")


def at_any_point(cells: DataFrame, points: DataFrame) -> DataFrame:
    """Raw cells under at least one snapped point (broadcast semi-join on ``x, y``)."""
    return cells.join(small_side(points.select("x", "y").distinct()), ["x", "y"], "left_semi")
