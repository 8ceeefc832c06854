"""Request extraction: box tiles, point series, day slices and display tiles.

Each function takes whole tables (requests, boxes or sites, and cells) and
serves every request in one plan: requests are expanded to one row per
requested day, joined to the current cells of their file on that day, and
the cells are gathered into tiles or series.  Boxes and sites with unusable
coordinates drop out here; ``run_requests`` says why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.functions.grid import GRID, GridSpec, snapped_extent_columns, with_wrapped_window
from climgrid.functions.timekeys import with_time_key
from climgrid.functions.values import is_valid, masked
from climgrid.operators.catalog import select_variable
from climgrid.operators.cells import asked_for, at_any_point, current_cells, small_side
from climgrid.operators.requests import (box_requests, first_day, point_requests,
                                         request_cells, request_days)
from climgrid.operators.tiles import (finish_tiles, gather_tiles, north_up_index, resample_pow2, to_matrix,
                                      with_pow2_size)

WINDOW = ("x0", "x1", "y0", "y1", "n_cols", "n_rows")


def _box_day_cells(requests, boxes, cells, kind, one_day, grid):
    reqs = box_requests(requests, boxes, kinds=(kind,), grid=grid).where("valid")
    days = first_day(reqs) if one_day else request_days(reqs)
    days = days.select("request_id", "box_id", "uri", "seq", "day", *WINDOW)
    return request_cells(cells, days).withColumn("value", masked("raw", "fill_value"))


def box_request_days(requests: DataFrame, boxes: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """One row per box request and requested day, with the box's window."""
    reqs = box_requests(requests, boxes, kinds=("box",), grid=grid).where("valid")
    return request_days(reqs).select("request_id", "box_id", "uri", "seq", "day", *WINDOW)


def tiles_of_days(days: DataFrame, cells: DataFrame) -> DataFrame:
    """Masked north-up, time-keyed tiles for rows of :func:`box_request_days`."""
    picked = request_cells(cells, days).withColumn("value", masked("raw", "fill_value"))
    keys = ("request_id", "box_id", "uri", "variable", "seq", "day", *WINDOW)
    tiles = (picked.groupBy(*keys)
             .agg(F.collect_list(F.struct(north_up_index().cast("int").alias("idx"),
                                          F.col("value").alias("value"))).alias("_present"),
                  F.max("fill_value").alias("fill_value")))
    tiles = finish_tiles(tiles, F.col("n_cols") * F.col("n_rows"))
    return with_time_key(tiles).select(
        *keys, "instant", "ts", "fill_value", "pixels", "n_missing")


def box_tiles(requests: DataFrame, boxes: DataFrame, cells: DataFrame,
              grid: GridSpec = GRID) -> DataFrame:
    """One masked, north-up, time-keyed tile per box request, variable and day."""
    return tiles_of_days(box_request_days(requests, boxes, grid), cells)


def point_request_days(requests: DataFrame, sites: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """One row per point request and requested day, with the site's snapped cell."""
    reqs = point_requests(requests, sites, grid).where("valid")
    return request_days(reqs).select("request_id", "point_id", "uri", "seq", "day", "x", "y")


def series_of_days(days: DataFrame, cells: DataFrame) -> DataFrame:
    """Raw and masked values with time keys for rows of :func:`point_request_days`."""
    keys = ["uri", "day", "x", "y"]
    narrowed = at_any_point(asked_for(cells, days, keys), days)
    series = current_cells(narrowed, cluster_by=keys).join(small_side(days), keys)
    series = with_time_key(series).withColumn("value", masked("raw", "fill_value"))
    return series.select("request_id", "point_id", "uri", "variable", "seq", "day", "x", "y",
                         "instant", "ts", "raw", "value")


def point_series(requests: DataFrame, sites: DataFrame, cells: DataFrame,
                 grid: GridSpec = GRID) -> DataFrame:
    """The nearest cell's value per point request, variable and requested day."""
    return series_of_days(point_request_days(requests, sites, grid), cells)


def day_slices(requests: DataFrame, boxes: DataFrame, cells: DataFrame,
               grid: GridSpec = GRID) -> DataFrame:
    """One north-up matrix of unmasked values per slice request and variable."""
    picked = _box_day_cells(requests, boxes, cells, "slice", True, grid)
    keys = ("request_id", "box_id", "uri", "variable", "day", *WINDOW)
    tiles = gather_tiles(picked, keys, north_up_index(), "raw")
    return tiles.select("request_id", "box_id", "uri", "variable", "day", "n_cols", "n_rows",
                        to_matrix().alias("matrix"))


def display_tiles(requests: DataFrame, boxes: DataFrame, cells: DataFrame,
                  grid: GridSpec = GRID) -> DataFrame:
    """One masked north-up tile per display request, grown to power-of-two sides."""
    picked = _box_day_cells(requests, boxes, cells, "display", True, grid)
    keys = ("request_id", "box_id", "uri", "variable", "day", *WINDOW)
    tiles = with_pow2_size(gather_tiles(picked, keys, north_up_index(), "value"))
    return tiles.select("request_id", "box_id", "uri", "variable", "day", "n_cols", "n_rows",
                        "width", "height", resample_pow2().alias("pixels"))


def wrapped_windows(requests: DataFrame, boxes: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Box requests with an eastward window split into at most two grid ranges.

    ``first_col`` and ``n_cols`` describe the window; each output row is one
    unbroken column range ``x0..x1`` of it, so the usual binned join applies.
    """
    full = boxes.where(F.col("xmin").isNotNull() & F.col("ymin").isNotNull()
                       & F.col("xmax").isNotNull() & F.col("ymax").isNotNull())
    wins = (with_wrapped_window(full, grid=grid).where("valid")
            .select("box_id", "first_col", "n_cols", "y0", "y1", "n_rows"))
    reqs = requests.where(F.col("kind") == "box").join(wins, "box_id")
    last = F.col("first_col") + F.col("n_cols") - 1
    pieces = F.array(
        F.struct(F.col("first_col").alias("x0"), F.least(last, F.lit(grid.nx - 1)).alias("x1")),
        F.struct(F.lit(0).alias("x0"), (last - grid.nx).alias("x1")))
    return (reqs.withColumn("_piece", F.explode(pieces))
            .select("*", "_piece.x0", "_piece.x1").drop("_piece")
            .where(F.col("x0") <= F.col("x1")))


def wrapped_box_tiles(requests: DataFrame, boxes: DataFrame, cells: DataFrame,
                      grid: GridSpec = GRID) -> DataFrame:
    """Box tiles whose windows run eastward from ``xmin`` across the grid edge."""
    wins = wrapped_windows(requests, boxes, grid)
    days = request_days(wins).select("request_id", "uri", "seq", "day", "first_col", "n_cols",
                                     "y0", "y1", "n_rows", "x0", "x1")
    picked = request_cells(cells, days).withColumn("value", masked("raw", "fill_value"))
    index = ((F.col("y1") - F.col("y")) * F.col("n_cols")
             + F.pmod(F.col("x") - F.col("first_col"), F.lit(grid.nx)))
    keys = ("request_id", "variable", "seq", "day", "first_col", "n_cols", "y0", "y1", "n_rows")
    return gather_tiles(picked, keys, index, "value").select(*keys, "pixels")


def _instant_bounds(reqs: DataFrame) -> DataFrame:
    days = with_time_key(request_days(reqs).select("request_id", "uri", "seq", "day"))
    return days.groupBy("request_id").agg(
        F.min_by("instant", "seq").alias("first_instant"),
        F.max_by("instant", "seq").alias("last_instant"),
        F.min("instant").alias("min_instant"),
        F.max("instant").alias("max_instant"))


def _layer_base(requests, boxes, variables, kind, grid):
    reqs = (box_requests(requests, boxes, kinds=(kind,), grid=grid).where("valid")
            .where(F.size("days") > 0))
    fills = select_variable(variables).select("uri", "fill_value")
    return reqs.join(fills, "uri").withColumns({
        "cell_type": F.lit("float32"), "crs": F.lit("EPSG:4326"),
        "layout_cols": F.lit(1), "layout_rows": F.lit(1)})


def box_layer_metadata(requests: DataFrame, boxes: DataFrame, variables: DataFrame,
                       grid: GridSpec = GRID) -> DataFrame:
    """Layer metadata of every box request; no cells are read."""
    base = _layer_base(requests, boxes, variables, "box", grid)
    base = base.withColumns(snapped_extent_columns(grid))
    return base.join(_instant_bounds(base), "request_id").select(
        "request_id", "box_id", "uri", "cell_type", "fill_value", "crs",
        "layout_cols", "layout_rows",
        F.col("n_cols").alias("tile_cols"), F.col("n_rows").alias("tile_rows"),
        "xmin", "ymin", "xmax", "ymax",
        "snapped_xmin", "snapped_ymin", "snapped_xmax", "snapped_ymax",
        "first_instant", "last_instant", "min_instant", "max_instant")


def display_layer_metadata(requests: DataFrame, boxes: DataFrame, variables: DataFrame,
                           grid: GridSpec = GRID) -> DataFrame:
    """Layer metadata of every display request: power-of-two tile, spatial key."""
    base = with_pow2_size(_layer_base(requests, boxes, variables, "display", grid))
    zero = F.lit(0)
    return base.select(
        "request_id", "box_id", "uri", "cell_type", "fill_value", "crs",
        "layout_cols", "layout_rows",
        F.col("width").alias("tile_cols"), F.col("height").alias("tile_rows"),
        "xmin", "ymin", "xmax", "ymax",
        zero.alias("min_key_col"), zero.alias("min_key_row"),
        zero.alias("max_key_col"), zero.alias("max_key_row"))


def box_mean_series(requests: DataFrame, boxes: DataFrame, cells: DataFrame,
                    grid: GridSpec = GRID) -> DataFrame:
    """Unweighted regional mean per box request, variable and requested day."""
    picked = _box_day_cells(requests, boxes, cells, "box", False, grid)
    good = F.when(is_valid("value"), F.col("value").cast("double"))
    series = (picked.groupBy("request_id", "uri", "variable", "seq", "day")
              .agg(F.count(good).cast("int").alias("n_values"), F.avg(good).alias("mean_value")))
    return with_time_key(series).select("request_id", "variable", "seq", "day", "instant", "ts",
                                        "n_values", "mean_value")


def box_mean_tiles(requests: DataFrame, boxes: DataFrame, cells: DataFrame,
                   grid: GridSpec = GRID) -> DataFrame:
    """Per box request and variable, a north-up tile of each pixel's period mean."""
    picked = _box_day_cells(requests, boxes, cells, "box", False, grid)
    good = F.when(is_valid("value"), F.col("value").cast("double"))
    per_pixel = (picked.groupBy("request_id", "variable", "y", "x", *WINDOW)
                 .agg(F.avg(good).alias("mean")))
    n_days = (requests.where(F.col("kind") == "box")
              .select("request_id", F.size("days").cast("int").alias("n_days")))
    tiles = gather_tiles(per_pixel, ("request_id", "variable", *WINDOW), north_up_index(),
                         "mean", dtype="double")
    return tiles.join(n_days, "request_id").select(
        "request_id", "variable", "n_cols", "n_rows", "n_days", "pixels")
