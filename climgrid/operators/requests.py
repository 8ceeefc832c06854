"""Extraction requests: day lists, targets, validation and the cells to read.

A request names a file, a kind and a target: a box for ``box``, ``slice``
and ``display`` requests, a site for ``point`` requests.  Its day list is
kept in request order with repeats; ``seq`` tells repeats apart and a day is
its list entry truncated toward zero.  ``slice`` and ``display`` use only
the first entry.

Requests are joined to their targets and to the stored cells with ordinary
joins, so every request in a table is served by the same few shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.functions.grid import GRID, GridSpec
from climgrid.operators.catalog import select_variable
from climgrid.operators.cells import cells_on_days, current_cells, small_side
from climgrid.operators.targets import box_windows, snap_points

BOX_KINDS = ("box", "slice", "display")
ONE_DAY_KINDS = ("slice", "display")


def request_days(requests: DataFrame) -> DataFrame:
    """One row per request and list entry: ``seq``, ``requested`` and ``day``.

    NULL and empty lists give no rows.
    """
    return (requests.select("*", F.posexplode("days").alias("seq", "requested"))
            .withColumn("seq", F.col("seq").cast("int"))
            .withColumn("day", F.col("requested").try_cast("int")))


def first_day(requests: DataFrame) -> DataFrame:
    """Requests with ``day``: their first entry, for one-day kinds."""
    return (requests.withColumn("requested", F.try_element_at("days", F.lit(1)))
            .where(F.col("requested").isNotNull())
            .withColumn("seq", F.lit(0))
            .withColumn("day", F.col("requested").try_cast("int")))


def box_requests(requests: DataFrame, boxes: DataFrame, kinds=BOX_KINDS,
                 grid: GridSpec = GRID) -> DataFrame:
    """Requests of the given kinds joined to their box, with its window."""
    windows = box_windows(boxes, grid).select(
        "box_id", "xmin", "ymin", "xmax", "ymax",
        "x0", "x1", "y0", "y1", "n_cols", "n_rows", "valid")
    return requests.where(F.col("kind").isin(*kinds)).join(windows, "box_id")


def point_requests(requests: DataFrame, sites: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Point requests joined to their site, with its snapped cell."""
    snapped = snap_points(sites, grid).select("point_id", "lon", "lat", "x", "y", "valid")
    return requests.where(F.col("kind") == "point").join(snapped, "point_id")


def request_windows(requests: DataFrame, boxes: DataFrame, sites: DataFrame,
                    grid: GridSpec = GRID) -> DataFrame:
    """Every runnable request with ``x0, x1, y0, y1``; a point is a 1 x 1 window."""
    cols = ("request_id", "kind", "uri", "days", "x0", "x1", "y0", "y1")
    by_box = box_requests(requests, boxes, grid=grid).where("valid").select(*cols)
    by_point = (point_requests(requests, sites, grid).where("valid")
                .withColumns({"x0": F.col("x"), "x1": F.col("x"),
                              "y0": F.col("y"), "y1": F.col("y")})
                .select(*cols))
    return by_box.unionByName(by_point)


def request_cell_counts(requests: DataFrame, boxes: DataFrame, sites: DataFrame,
                        grid: GridSpec = GRID) -> DataFrame:
    """Planned size of every runnable request."""
    n_list = F.coalesce(F.size("days"), F.lit(0))
    n_list = F.when(F.size("days") < 0, F.lit(0)).otherwise(n_list)
    n_days = F.when(F.col("kind").isin(*ONE_DAY_KINDS), F.least(n_list, F.lit(1))).otherwise(n_list)
    windows = request_windows(requests, boxes, sites, grid)
    return (windows
            .withColumns({"n_days": n_days.cast("int"),
                          "n_cols": F.col("x1") - F.col("x0") + 1,
                          "n_rows": F.col("y1") - F.col("y0") + 1})
            .select("request_id", "kind", "uri", "n_days", "n_cols", "n_rows",
                    (F.col("n_days").cast("long") * F.col("n_cols") * F.col("n_rows"))
                    .alias("planned_cells")))


def requested_days(requests: DataFrame) -> DataFrame:
    """Day rows to read: every entry for box and point kinds, seq 0 otherwise."""
    return request_days(requests).where(
        ~F.col("kind").isin(*ONE_DAY_KINDS) | (F.col("seq") == 0))


def request_cells(cells: DataFrame, day_windows: DataFrame) -> DataFrame:
    """Current cells of each request's file inside its window on each of its days.

    ``day_windows`` holds ``uri, day, x0, x1, y0, y1`` and request columns.
    Raw cells are first cut to the requested days and windows; that filter
    touches key columns only, so it commutes with deduplication and keeps the
    deduplication shuffle to the cells requests can use.
    """
    return cells_on_days(cells, day_windows)


def read_cells(requests: DataFrame, boxes: DataFrame, sites: DataFrame, cells: DataFrame,
               grid: GridSpec = GRID) -> DataFrame:
    """Stored cells for every request, window and requested day."""
    windows = request_windows(requests, boxes, sites, grid)
    day_windows = requested_days(windows).select(
        "request_id", "seq", "uri", "day", "x0", "x1", "y0", "y1")
    return request_cells(cells, day_windows).select(
        "request_id", "seq", "uri", "variable", "day", "y", "x", "raw", "fill_value")


def request_day_cells(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Each request's file cut to its listed days, over the whole grid.

    Many requests may list the same large file day.  The lists go to the cells,
    which lie spread over all tasks, so no task makes a day's rows alone.
    """
    days = request_days(requests).select("request_id", "seq", "uri", "day")
    wanted = small_side(days.select("uri", "day").distinct())
    current = current_cells(cells.join(wanted, ["uri", "day"], "left_semi"))
    return (current.join(small_side(days), ["uri", "day"])
            .select("request_id", "seq", "day", "variable", "y", "x", "raw"))


def run_requests(requests: DataFrame, files: DataFrame, variables: DataFrame,
                 boxes: DataFrame, sites: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Every request with status ``ok`` or ``rejected`` and the first reason.

    Reasons, in order: ``unknown_file``, ``no_variable``, ``missing_target``,
    ``null_coordinate``, ``out_of_grid``, ``bad_days``.
    """
    listed = files.select("uri").distinct().withColumn("_listed", F.lit(True))
    chosen = select_variable(variables).select("uri", F.col("n_days").alias("_n_days"),
                                               F.lit(True).alias("_known"))
    windows = box_windows(boxes, grid).select(
        "box_id", F.col("valid").alias("_box_valid"), F.col("x0").isNull().alias("_box_null"),
        F.lit(True).alias("_box_found"))
    snaps = snap_points(sites, grid).select(
        "point_id", F.col("valid").alias("_pt_valid"), F.col("x").isNull().alias("_pt_null"),
        F.lit(True).alias("_pt_found"))
    is_box = F.col("kind").isin(*BOX_KINDS)
    is_point = F.col("kind") == "point"
    found = F.when(is_box, F.col("_box_found")).when(is_point, F.col("_pt_found"))
    null_coord = F.when(is_box, F.col("_box_null")).otherwise(F.col("_pt_null"))
    valid = F.when(is_box, F.col("_box_valid")).otherwise(F.col("_pt_valid"))
    entries = F.filter("days", lambda d: (d.try_cast("int") < 0)
                       | (d.try_cast("int") >= F.col("_n_days"))
                       | d.try_cast("int").isNull())
    bad_days = (F.col("days").isNull() | (F.size("days") == 0)
                | (F.size(entries) > 0))
    reason = (F.when(F.col("_listed").isNull(), F.lit("unknown_file"))
              .when(F.col("_known").isNull(), F.lit("no_variable"))
              .when(found.isNull(), F.lit("missing_target"))
              .when(null_coord, F.lit("null_coordinate"))
              .when(~valid, F.lit("out_of_grid"))
              .when(bad_days, F.lit("bad_days")))
    joined = (requests.join(listed, "uri", "left").join(chosen, "uri", "left")
              .join(windows, "box_id", "left").join(snaps, "point_id", "left"))
    return joined.select(
        "request_id", "kind",
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"))
