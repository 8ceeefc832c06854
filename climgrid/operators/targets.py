"""Boxes and sites: normalised longitudes, windows, snapped cells, errors.

A box becomes an inclusive window of grid indices and a site the index of its
nearest cell.  Everything is a projection of the input rows except the two
groupings at the end, which let one read serve every box or site that maps
to the same window or cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.functions.grid import (GRID, GridSpec, normalize_lon, snap_error_reason,
                                     snapped_extent_columns, window_error_reason,
                                     with_snap, with_window, with_wrapped_window)

WINDOW_COLUMNS = ("x0", "x1", "y0", "y1", "n_cols", "n_rows")


def normalized_longitudes(boxes: DataFrame, sites: DataFrame) -> DataFrame:
    """Every stored longitude beside its value in the grid's convention."""
    def fields(df, source, id_col, names):
        rows = F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("lon"))
                                   for n in names]))
        return (df.select(F.lit(source).alias("source"), F.col(id_col).alias("id"),
                          rows.alias("f"))
                .select("source", "id", "f.field", "f.lon"))
    both = fields(boxes, "box", "box_id", ("xmin", "xmax")).unionByName(
        fields(sites, "site", "point_id", ("lon",)))
    return both.withColumn("lon_norm", normalize_lon("lon"))


def box_windows(boxes: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Every box with its outward-snapped window and a validity flag."""
    return with_window(boxes, grid=grid)


def valid_box_windows(boxes: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Only boxes whose window lies wholly on the grid."""
    return box_windows(boxes, grid).where("valid")


def box_window_errors(boxes: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Boxes whose window cannot be read, with the first reason."""
    return (box_windows(boxes, grid).where(~F.col("valid"))
            .select("box_id", window_error_reason(grid).alias("reason"),
                    "x0", "x1", "y0", "y1"))


def box_windows_wrapped(boxes: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Windows that run eastward from ``xmin`` to ``xmax`` across the grid edge."""
    full = boxes.where(F.col("xmin").isNotNull() & F.col("ymin").isNotNull()
                       & F.col("xmax").isNotNull() & F.col("ymax").isNotNull())
    return with_wrapped_window(full, grid=grid)


def snapped_extents(boxes: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """The cell-edge extent the pixels of each valid box cover."""
    return valid_box_windows(boxes, grid).select(
        "box_id", *[c.alias(n) for n, c in snapped_extent_columns(grid).items()])


def shared_windows(boxes: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Valid boxes grouped by identical window."""
    return (valid_box_windows(boxes, grid)
            .groupBy("x0", "x1", "y0", "y1")
            .agg(F.count("*").cast("int").alias("n_boxes"),
                 F.sort_array(F.collect_list("box_id")).alias("box_ids")))


def snap_points(sites: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Every site with its nearest cell and a validity flag."""
    return with_snap(sites, grid=grid)


def valid_points(sites: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    return snap_points(sites, grid).where("valid")


def point_errors(sites: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Sites that cannot be sampled, with the first reason."""
    return (snap_points(sites, grid).where(~F.col("valid"))
            .select("point_id", snap_error_reason(grid).alias("reason"), "x", "y"))


def sites_by_cell(sites: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Valid sites grouped by the cell they snap to."""
    return (valid_points(sites, grid)
            .groupBy("x", "y")
            .agg(F.count("*").cast("int").alias("n_sites"),
                 F.sort_array(F.collect_list("point_id")).alias("point_ids")))
