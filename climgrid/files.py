"""One NetCDF file by its URI: a box on some days, a point on some days, a box on one day.

Each call reads the header first and raises an error that names the file,
place or day it can't read.  What it returns is an ordinary DataFrame; tasks
read the data, and only the rows that are asked for.  Days are zero-based
positions on the file's time axis; fractions are cut off and repeats stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.operators.tiles import to_matrix
from climgrid.sources import netcdf_reads

REQUEST_SCHEMA = ("read_id long, uri string, kind string, xmin double, ymin double, xmax double, "
                  "ymax double, days array<int>")


def _fail(reason: str, uri: str, place: Sequence[float], day: int | None) -> None:
    raise {
        "unknown_file": FileNotFoundError(f"no such file: {uri}"),
        "not_netcdf": ValueError(f"not a NetCDF classic file: {uri}"),
        "damaged": ValueError(f"damaged or cut short: {uri}"),
        "no_variable": LookupError(f"no variable tasmin, tasmax or pr on the grid: {uri}"),
        "out_of_grid": ValueError(f"not on the grid: {tuple(place)}"),
        "day_out_of_range": IndexError(f"day {day} is not on the time axis of {uri}"),
    }[reason]


def _reads(spark: SparkSession, uri: str, kind: str, place: Sequence[float],
           days: Sequence[float], num_partitions: int | None = None) -> DataFrame:
    if not isinstance(uri, str):
        raise TypeError(f"uri must be a string, got {type(uri).__name__}")
    size = {"box": 4, "point": 2}[kind]
    if len(place) != size:
        raise ValueError(f"a {kind} takes {size} numbers, got {tuple(place)}")
    place = [float(v) for v in place]
    request = spark.createDataFrame(
        [(0, uri, kind, *place, *[None] * (4 - size), [int(d) for d in days])], REQUEST_SCHEMA)
    problem = netcdf_reads.read_files(request, with_values=False).where(
        "reason != 'no_days'").orderBy("seq").first()
    if problem:
        _fail(problem.reason, uri, place, problem.day)
    return netcdf_reads.read_files(request, num_partitions=num_partitions)


def box_tiles(spark: SparkSession, uri: str, extent: Sequence[float], days: Sequence[float],
              num_partitions: int | None = None) -> DataFrame:
    """One north-up tile of a box per listed day, masked and as stored, with its time key.

    ``extent`` is ``xmin, ymin, xmax, ymax`` in degrees.  The days are spread
    over ``num_partitions`` tasks.  No days give no tiles.
    """
    return netcdf_reads.tiles(_reads(spark, uri, "box", extent, days, num_partitions)).drop("read_id")


def point_series(spark: SparkSession, uri: str, point: Sequence[float],
                 days: Sequence[float]) -> DataFrame:
    """The value of the cell nearest to ``point`` (``lon, lat``) on each listed day."""
    return netcdf_reads.series(_reads(spark, uri, "point", point, days)).drop("read_id")


def day_slice(spark: SparkSession, uri: str, extent: Sequence[float], day: float) -> DataFrame:
    """The stored numbers of a box on one day: a row with a ``matrix``, north row first."""
    found = netcdf_reads.tiles(_reads(spark, uri, "box", extent, [day])).withColumns(
        {"n_cols": F.col("x1") - F.col("x0") + 1, "n_rows": F.col("y1") - F.col("y0") + 1})
    return found.select("uri", "variable", "day", "n_cols", "n_rows",
                        to_matrix("raw_pixels").alias("matrix"))


def display_tile(spark: SparkSession, uri: str, extent: Sequence[float], day: float) -> DataFrame:
    """One masked north-up tile of a box on one day, grown to power-of-two sides."""
    return netcdf_reads.display_tiles(_reads(spark, uri, "box", extent, [day])).drop(
        "read_id", "seq")
