"""Whole file days as rasters: tiles, matrices, display sizes, pyramids, regions.

A file day is every current on-grid cell of one ``(uri, variable, day)``.
Its raster spans the bounding box of those cells, so it is bounded by the
grid (1440 x 720 pixels); that bound is what lets a file day be gathered
into one row.  Deduplication and gathering share one shuffle on the file
day, which is spread by the day as well as the file.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.functions.grid import GRID, GridSpec, on_grid
from climgrid.functions.values import is_valid
from climgrid.operators.cells import current_cells, with_value
from climgrid.operators.tiles import finish_tiles, resample_pow2, to_matrix, with_pow2_size
from climgrid.session import require_checkpoint_dir

FILE_DAY = ("uri", "variable", "day")

# Hottest days: a valid daily maximum above 35 degrees Celsius, in kelvin.
EXTREME_HEAT_K = 308.15


def file_day_cells(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Current on-grid cells with ``value``, clustered by file day."""
    return with_value(current_cells(cells.where(on_grid(grid)), cluster_by=FILE_DAY))


def file_day_tiles(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """One masked north-up raster per file day over the bounding box of its cells."""
    present = F.collect_list(F.struct(
        (F.col("y").cast("long") * F.lit(grid.nx) + F.col("x")).alias("k"),
        F.col("value").alias("value"))).alias("_cells")
    grouped = (file_day_cells(cells, grid).groupBy(*FILE_DAY)
               .agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                    F.min("y").alias("y0"), F.max("y").alias("y1"), present))
    sized = grouped.withColumns({"n_cols": F.col("x1") - F.col("x0") + 1,
                                 "n_rows": F.col("y1") - F.col("y0") + 1})
    # Place each cell once the bounding box is known: north-up position.
    placed = sized.withColumn("_present", F.transform("_cells", lambda c: F.struct(
        ((F.col("y1") - F.floor(c["k"] / grid.nx)) * F.col("n_cols")
         + (c["k"] % grid.nx - F.col("x0"))).cast("int").alias("idx"),
        c["value"].alias("value")))).drop("_cells")
    return finish_tiles(placed, F.col("n_cols") * F.col("n_rows")).select(
        *FILE_DAY, "x0", "x1", "y0", "y1", "n_cols", "n_rows", "pixels", "n_missing")


def file_day_matrices(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Every file day's masked raster as a matrix, northernmost row first."""
    return file_day_tiles(cells, grid).select(*FILE_DAY, "x0", "x1", "y0", "y1",
                                              to_matrix().alias("matrix"))


def pow2_file_day_tiles(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Every file day's raster grown to power-of-two sides by nearest neighbour."""
    tiles = with_pow2_size(file_day_tiles(cells, grid))
    return tiles.select(*FILE_DAY, "n_cols", "n_rows", "width", "height",
                        resample_pow2().alias("pixels"))


def pyramid_base(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Level 0 of the pyramid: valid values as double, ``n_base`` 1."""
    return (file_day_cells(cells, grid).where(is_valid("value"))
            .select(*FILE_DAY, "y", "x", F.col("value").cast("double").alias("value"),
                    F.lit(1).cast("long").alias("n_base")))


def coarsen(level: DataFrame) -> DataFrame:
    """The next pyramid level: unweighted mean of up to four children per parent."""
    return (level.groupBy(*FILE_DAY, F.floor(F.col("y") / 2).cast("int").alias("y"),
                          F.floor(F.col("x") / 2).cast("int").alias("x"))
            .agg(F.avg("value").alias("value"), F.sum("n_base").alias("n_base")))


def pyramid_levels(grid: GridSpec = GRID) -> int:
    """Halvings until the grid is one cell: 11 for 1440 x 720."""
    n, side = 0, max(grid.nx, grid.ny)
    while side > 1:
        side = (side + 1) // 2
        n += 1
    return n


def tile_pyramid(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Levels 1 and up of every file day, each cell the mean of its two-by-two block.

    Each level is checkpointed before the next is built, so no level is
    recomputed and the lineage stays one level deep; a level is at most a
    quarter of the one below it, so all levels together cost about a third
    more than the first.
    """
    require_checkpoint_dir(cells.sparkSession)
    level = pyramid_base(cells, grid)
    out = []
    for k in range(1, pyramid_levels(grid) + 1):
        level = coarsen(level).checkpoint(eager=True)
        out.append(level.withColumn("level", F.lit(k)))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result.select(*FILE_DAY, "level", "y", "x", "value", "n_base")


def _label_regions(pdf: pd.DataFrame, nx: int) -> pd.DataFrame:
    """Connected regions (4-neighbour) of the hot cells of one file day.

    Cells are numbered by ``y * nx + x``; every cell points at a parent and
    parents are repeatedly hooked to the smaller parent across each edge and
    then shortcut, until nothing changes.  Every cell ends pointing at the
    smallest number in its region.
    """
    key = np.sort((pdf["y"].to_numpy(np.int64) * nx + pdf["x"].to_numpy(np.int64)))
    n = len(key)
    parent = np.arange(n)
    east = np.searchsorted(key, key + 1)
    east_ok = (east < n) & (key % nx != nx - 1)
    east_ok[east_ok] &= key[east[east_ok]] == key[east_ok] + 1
    north = np.searchsorted(key, key + nx)
    north_ok = north < n
    north_ok[north_ok] &= key[north[north_ok]] == key[north_ok] + nx
    src = np.concatenate([np.nonzero(east_ok)[0], np.nonzero(north_ok)[0]])
    dst = np.concatenate([east[east_ok], north[north_ok]])
    while True:
        pa, pb = parent[src], parent[dst]
        lo, hi = np.minimum(pa, pb), np.maximum(pa, pb)
        before = parent.copy()
        np.minimum.at(parent, hi, lo)
        while True:
            jumped = parent[parent]
            if np.array_equal(jumped, parent):
                break
            parent = jumped
        if np.array_equal(parent, before):
            break
    sizes = np.bincount(parent, minlength=n)
    return pd.DataFrame({
        "uri": pdf["uri"].iloc[0] if n else pd.Series(dtype=str),
        "day": pdf["day"].iloc[0] if n else pd.Series(dtype="int32"),
        "y": (key // nx).astype(np.int32), "x": (key % nx).astype(np.int32),
        "region_id": key[parent].astype(np.int64),
        "region_size": sizes[parent].astype(np.int32)})


def hot_regions(cells: DataFrame, threshold: float = EXTREME_HEAT_K,
                grid: GridSpec = GRID) -> DataFrame:
    """Connected regions of extreme heat on each tasmax file day.

    Finding the hot cells, deduplicating and grouping are Spark work; the
    labelling of one file day's hot cells runs in a grouped pandas function.
    A group is bounded by the grid (at most 1440 x 720 cells), whatever the
    size of the archive.
    """
    current = with_value(current_cells(
        cells.where(on_grid(grid) & (F.col("variable") == "tasmax")), cluster_by=("uri", "day")))
    hot = current.where(is_valid("value") & (F.col("value").cast("double") > threshold))
    nx = grid.nx
    return (hot.select("uri", "day", "y", "x")
            .groupBy("uri", "day")
            .applyInPandas(lambda pdf: _label_regions(pdf, nx),
                           "uri string, day int, y int, x int, region_id long, region_size int"))
