"""Dense rasters built from cells: tiles, matrices and display resampling.

A tile is a flat row-major ``array<float>`` with ``n_cols`` and ``n_rows``.
North-up tiles start with the northernmost row (``y1``); south-up tiles with
``y0``.  Columns always run west to east.  Absent cells are NULL.

Gathering a tile is one aggregation: the present cells are collected as
``(idx, value)`` pairs, the absent positions are found with ``array_except``
(a hash set, linear in the tile size) and the union is sorted by position.
No per-pixel map lookups are made, so a whole-grid tile of a million pixels
costs ``n log n``, not ``n * n``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def north_up_index() -> Column:
    """Position of cell ``(y, x)`` in a north-up tile of window ``x0..x1, y0..y1``."""
    return (F.col("y1") - F.col("y")) * F.col("n_cols") + (F.col("x") - F.col("x0"))


def south_up_index() -> Column:
    """Position of cell ``(y, x)`` in a south-up tile."""
    return (F.col("y") - F.col("y0")) * F.col("n_cols") + (F.col("x") - F.col("x0"))


def gather_tiles(cells: DataFrame, group_cols: Sequence[str], index: Column,
                 value: Column | str = "value", size: Column | None = None,
                 dtype: str = "float") -> DataFrame:
    """One dense tile per group: ``pixels`` and ``n_missing``.

    ``group_cols`` must include ``n_cols`` and ``n_rows`` (or ``size`` gives
    the pixel count); ``index`` places each cell.  Cell keys within a group
    must be unique, which the current cell table guarantees.
    """
    value = F.col(value) if isinstance(value, str) else value
    size = F.col("n_cols") * F.col("n_rows") if size is None else size
    present = F.collect_list(F.struct(index.cast("int").alias("idx"),
                                      value.cast(dtype).alias("value"))).alias("_present")
    grouped = cells.groupBy(*group_cols).agg(present)
    return finish_tiles(grouped, size, dtype)


def finish_tiles(grouped: DataFrame, size: Column, dtype: str = "float") -> DataFrame:
    """Turn a column ``_present`` of ``(idx, value)`` pairs into a dense tile."""
    n = size.cast("int")
    taken = F.transform("_present", lambda c: c["idx"])
    holes = F.array_except(F.sequence(F.lit(0), n - 1), taken)
    blanks = F.transform(holes, lambda i: F.struct(i.alias("idx"),
                                                   F.lit(None).cast(dtype).alias("value")))
    dense = F.sort_array(F.concat("_present", blanks))
    return (grouped
            .withColumn("pixels", F.transform(dense, lambda c: c["value"]))
            .withColumn("n_missing", (n - F.size("_present")).cast("int"))
            .drop("_present"))


def flip_rows(pixels="pixels", n_cols="n_cols", n_rows="n_rows") -> Column:
    """Reverse the row order of a flat tile: north-up to south-up and back."""
    return F.expr(
        f"transform(sequence(0, {n_rows} * {n_cols} - 1), "
        f"i -> {pixels}[({n_rows} - 1 - div(i, {n_cols})) * {n_cols} + i % {n_cols}])")


def to_matrix(pixels="pixels", n_cols="n_cols", n_rows="n_rows") -> Column:
    """Reshape a flat tile into ``n_rows`` arrays of ``n_cols`` values.

    The outer function names the tile, so that it is gathered once and not for every row.
    """
    return F.expr(
        f"transform(array({pixels}), tile -> transform(sequence(0, {n_rows} - 1), "
        f"r -> slice(tile, r * {n_cols} + 1, {n_cols})))[0]")


def pow2_side(n="n") -> Column:
    """Smallest power of two that is at least ``n`` (for ``n >= 1``)."""
    return F.expr(f"cast(shiftleft(1, cast(ceil(log2({n})) as int)) as int)")


def with_pow2_size(df: DataFrame) -> DataFrame:
    """Add ``width`` and ``height``, the power-of-two sides that hold the tile."""
    return df.withColumns({"width": pow2_side("n_cols"), "height": pow2_side("n_rows")})


def resample_pow2(pixels="pixels") -> Column:
    """Nearest-neighbour resample of a north-up tile to ``width x height``.

    Target pixel ``(i, j)`` takes source row ``floor((2i+1) n_rows / 2 height)``
    and column ``floor((2j+1) n_cols / 2 width)``; target centres never fall
    on a source edge, so there are no ties.
    """
    return F.expr(
        f"transform(sequence(0, width * height - 1), k -> {pixels}["
        "div((2 * div(k, width) + 1) * n_rows, 2 * height) * n_cols"
        " + div((2 * (k % width) + 1) * n_cols, 2 * width)])")
