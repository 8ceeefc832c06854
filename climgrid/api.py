"""One file, one box or point, a day list: the four extraction calls.

Each call builds a one-row request over the given file and runs the same
table-wide job as a whole request table would, so a single extraction and
a batch of thousands share one code path.  ``cells`` is the stored cell
table; days may be fractional and are truncated toward zero, repeats stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.operators import extraction
from climgrid.operators.targets import box_windows, snap_points

REQUEST_SCHEMA = ("request_id long, kind string, uri string, box_id long, point_id long, "
                  "days array<double>")


def _check_uri(uri) -> str:
    if not isinstance(uri, str):
        raise TypeError(f"uri must be a string, got {type(uri).__name__}")
    return uri


def _request(cells: DataFrame, kind: str, uri, days: Sequence[float], box=None, point=None):
    spark = cells.sparkSession
    days = [float(d) for d in days]
    return spark.createDataFrame([(0, kind, _check_uri(uri), 0 if box is not None else None,
                                   0 if point is not None else None, days)], REQUEST_SCHEMA)


def _box(cells: DataFrame, extent: Sequence[float]) -> DataFrame:
    xmin, ymin, xmax, ymax = (float(v) for v in extent)
    return cells.sparkSession.createDataFrame(
        [(0, xmin, ymin, xmax, ymax)], "box_id long, xmin double, ymin double, xmax double, ymax double")


def _site(cells: DataFrame, point: Sequence[float]) -> DataFrame:
    lon, lat = (float(v) for v in point)
    return cells.sparkSession.createDataFrame([(0, lon, lat)],
                                              "point_id long, lon double, lat double")


def _narrowed(cells: DataFrame, uri: str, days: Sequence[float], place: DataFrame,
              what: Sequence[float]) -> DataFrame:
    """The file's cells on the requested days, by filters that reach the scan.

    Raises for a place off the grid and for a file without stored cells.
    """
    if not place.first()["valid"]:
        raise ValueError(f"not on the grid: {tuple(what)}")
    stored = cells.where(F.col("uri") == _check_uri(uri))
    if stored.isEmpty():
        raise LookupError(f"no stored cells of {uri}")
    return stored.where(F.col("day").isin([int(d) for d in days]))


def rasters(cells: DataFrame, uri: str, extent: Sequence[float], days: Sequence[float]) -> DataFrame:
    """Masked north-up tiles of a box on each listed day, with time keys."""
    box = _box(cells, extent)
    cells = _narrowed(cells, uri, days, box_windows(box), extent)
    return extraction.box_tiles(_request(cells, "box", uri, days, box=True),
                                box, cells)


def samples(cells: DataFrame, uri: str, point: Sequence[float], days: Sequence[float]) -> DataFrame:
    """The nearest cell's value on each listed day, raw and masked."""
    site = _site(cells, point)
    cells = _narrowed(cells, uri, days, snap_points(site), point)
    return extraction.point_series(_request(cells, "point", uri, days, point=True),
                                   site, cells)


def raster(cells: DataFrame, uri: str, extent: Sequence[float], day: float) -> DataFrame:
    """One matrix of unmasked values of a box on one day, north row first."""
    box = _box(cells, extent)
    cells = _narrowed(cells, uri, [day], box_windows(box), extent)
    return extraction.day_slices(_request(cells, "slice", uri, [day], box=True),
                                 box, cells)


def display_raster(cells: DataFrame, uri: str, extent: Sequence[float], day: float) -> DataFrame:
    """One masked north-up tile of a box on one day, grown to power-of-two sides."""
    box = _box(cells, extent)
    cells = _narrowed(cells, uri, [day], box_windows(box), extent)
    return extraction.display_tiles(_request(cells, "display", uri, [day], box=True),
                                    box, cells)
