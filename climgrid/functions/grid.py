"""Column expressions for the global quarter-degree grid.

The grid has 1440 columns and 720 rows, four cells per degree.  Column ``x``
has its centre at longitude ``x/4 - 359.875`` (the same meridians as
``0.125 + x/4`` east), row ``y`` at latitude ``y/4 - 89.875``; row 0 is the
southern edge.  Longitudes are handled in the ``[-360, 0)`` convention, so both
the +-180 and the 0-360 conventions map onto the same columns.

Every function here returns a ``Column`` built from built-in expressions, so it
stays inside whole-stage code generation and folds to a constant for literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GridSpec:
    """Geometry of a regular lon/lat grid: first centre, spacing and size."""

    lon0: float = -359.875
    lat0: float = -89.875
    cells_per_degree: int = 4
    nx: int = 1440
    ny: int = 720


GRID = GridSpec()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_lon(lon) -> Column:
    """Longitude in ``[-360, 0)``: subtract 360 from non-negative values.

    NULL stays NULL; 360 gives 0, which lies one column past the grid.
    """
    lon = _col(lon)
    return F.when(lon >= 0, lon - F.lit(360.0)).otherwise(lon)


def _offset(v: Column, origin: float, grid: GridSpec) -> Column:
    return F.lit(float(grid.cells_per_degree)) * (v - F.lit(origin))


def window_columns(xmin, ymin, xmax, ymax, grid: GridSpec = GRID) -> dict[str, Column]:
    """Snap an extent outward to cell centres.

    Both longitudes are normalised and then ordered, so boxes across the
    antimeridian get the right columns, while a box spanning -10..10 selects
    the other side of the globe.  Latitudes are not reordered.  Bounds are
    inclusive.  Any NULL coordinate gives NULL indices and ``valid = false``;
    otherwise indices are returned even when they leave the grid.
    """
    xmin, ymin, xmax, ymax = map(_col, (xmin, ymin, xmax, ymax))
    a, b = normalize_lon(xmin), normalize_lon(xmax)
    any_null = xmin.isNull() | ymin.isNull() | xmax.isNull() | ymax.isNull()

    def guard(c: Column) -> Column:
        return F.when(~any_null, c.cast("int"))

    x0 = guard(F.floor(_offset(F.least(a, b), grid.lon0, grid)))
    x1 = guard(F.ceil(_offset(F.greatest(a, b), grid.lon0, grid)))
    y0 = guard(F.floor(_offset(ymin, grid.lat0, grid)))
    y1 = guard(F.ceil(_offset(ymax, grid.lat0, grid)))
    return {"x0": x0, "x1": x1, "y0": y0, "y1": y1}


def with_window(df, xmin="xmin", ymin="ymin", xmax="xmax", ymax="ymax",
                grid: GridSpec = GRID):
    """Add ``x0, x1, y0, y1, n_cols, n_rows, valid`` for a box per row."""
    cols = window_columns(xmin, ymin, xmax, ymax, grid)
    df = df.withColumns(cols)
    return df.withColumns({
        "n_cols": F.col("x1") - F.col("x0") + 1,
        "n_rows": F.col("y1") - F.col("y0") + 1,
        "valid": F.coalesce(
            (F.col("x0") >= 0) & (F.col("x1") <= grid.nx - 1)
            & (F.col("y0") >= 0) & (F.col("y0") <= F.col("y1"))
            & (F.col("y1") <= grid.ny - 1),
            F.lit(False)),
    })


def window_error_reason(grid: GridSpec = GRID) -> Column:
    """First reason a window from :func:`with_window` cannot be read."""
    x0, x1, y0, y1 = (F.col(c) for c in ("x0", "x1", "y0", "y1"))
    return (F.when(x0.isNull(), F.lit("null_coordinate"))
            .when(y0 > y1, F.lit("lat_reversed"))
            .when((x0 < 0) | (x1 > grid.nx - 1), F.lit("column_out_of_grid"))
            .when((y0 < 0) | (y1 > grid.ny - 1), F.lit("row_out_of_grid")))


def with_wrapped_window(df, xmin="xmin", ymin="ymin", xmax="xmax", ymax="ymax",
                        grid: GridSpec = GRID):
    """Add a window that runs eastward from ``xmin`` to ``xmax``.

    The longitudes are not reordered: when the normalised ``xmax`` lies west
    of ``xmin`` (or equals it for a box of non-zero width) it is moved one turn
    east.  The width is capped at the grid width and column ``k`` of the window
    is grid column ``pmod(x0 + k, nx)``.
    """
    xmin_c, ymin_c, xmax_c, ymax_c = map(_col, (xmin, ymin, xmax, ymax))
    a, b = normalize_lon(xmin_c), normalize_lon(xmax_c)
    b = F.when((b < a) | ((b == a) & (xmin_c != xmax_c)), b + F.lit(360.0)).otherwise(b)
    x0 = F.floor(_offset(a, grid.lon0, grid)).cast("int")
    x1 = F.ceil(_offset(b, grid.lon0, grid)).cast("int")
    df = df.withColumns({
        "x0": x0,
        "n_cols": F.least(x1 - x0 + 1, F.lit(grid.nx)),
        "y0": F.floor(_offset(ymin_c, grid.lat0, grid)).cast("int"),
        "y1": F.ceil(_offset(ymax_c, grid.lat0, grid)).cast("int"),
    })
    return df.withColumns({
        "first_col": F.pmod(F.col("x0"), F.lit(grid.nx)),
        "last_col": F.pmod(F.col("x0") + F.col("n_cols") - 1, F.lit(grid.nx)),
        "n_rows": F.col("y1") - F.col("y0") + 1,
        "valid": F.coalesce(
            (F.col("y0") >= 0) & (F.col("y0") <= F.col("y1"))
            & (F.col("y1") <= grid.ny - 1),
            F.lit(False)),
    })


def with_snap(df, lon="lon", lat="lat", grid: GridSpec = GRID):
    """Add ``lon_norm, x, y, valid``: the nearest cell to a point.

    Halfway cases go east and north (``floor(v + 0.5)``, not banker's or
    half-away rounding).  No interpolation.  A NULL coordinate gives NULL
    indices; otherwise indices are returned even when they leave the grid.
    """
    lon_c, lat_c = _col(lon), _col(lat)
    any_null = lon_c.isNull() | lat_c.isNull()
    a = normalize_lon(lon_c)
    df = df.withColumns({
        "lon_norm": a,
        "x": F.when(~any_null, F.floor(_offset(a, grid.lon0, grid) + 0.5).cast("int")),
        "y": F.when(~any_null, F.floor(_offset(lat_c, grid.lat0, grid) + 0.5).cast("int")),
    })
    return df.withColumn("valid", F.coalesce(
        (F.col("x") >= 0) & (F.col("x") <= grid.nx - 1)
        & (F.col("y") >= 0) & (F.col("y") <= grid.ny - 1), F.lit(False)))


def snap_error_reason(grid: GridSpec = GRID) -> Column:
    """First reason a snapped point from :func:`with_snap` cannot be sampled."""
    x, y = F.col("x"), F.col("y")
    return (F.when(x.isNull() | y.isNull(), F.lit("null_coordinate"))
            .when((x < 0) | (x > grid.nx - 1), F.lit("column_out_of_grid"))
            .when((y < 0) | (y > grid.ny - 1), F.lit("row_out_of_grid")))


def snapped_extent_columns(grid: GridSpec = GRID) -> dict[str, Column]:
    """Cell-edge extent that the pixels of a window cover."""
    step = 1.0 / grid.cells_per_degree
    lon_edge = grid.lon0 - step / 2
    lat_edge = grid.lat0 - step / 2
    return {
        "snapped_xmin": F.col("x0") * step + lon_edge,
        "snapped_ymin": F.col("y0") * step + lat_edge,
        "snapped_xmax": (F.col("x1") + 1) * step + lon_edge,
        "snapped_ymax": (F.col("y1") + 1) * step + lat_edge,
    }


def on_grid(grid: GridSpec = GRID) -> Column:
    """True for cells whose indices lie on the grid."""
    return (F.col("x").between(0, grid.nx - 1) & F.col("y").between(0, grid.ny - 1))


def cell_latitude(y="y", grid: GridSpec = GRID) -> Column:
    """Centre latitude of row ``y`` in degrees."""
    return _col(y) / F.lit(float(grid.cells_per_degree)) + F.lit(grid.lat0)


def area_weight(y="y", grid: GridSpec = GRID) -> Column:
    """Cosine of the centre latitude: the relative area of a cell in row ``y``."""
    return F.cos(F.radians(cell_latitude(y, grid)))
