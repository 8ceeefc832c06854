"""Reads of places and days from NetCDF files against the arrays written to them.

All files and requests are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import netcdf_writer as w
from climgrid import files

REQUESTS = ("read_id long, uri string, kind string, xmin double, ymin double, xmax double, "
            "ymax double, days array<int>")
KINDS = {"tasmax_x_2050.nc": {"record": True},
         "pr_x_2051.nc": {"record": False, "with_time": False, "fill": -9999.0},
         "tasmin_x.nc": {"record": True, "dtype": "double"},
         "tasmin_x_2052.nc": {"record": True, "dtype": "short", "fill": None}}


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    """A folder of files, each with the values written to it."""
    folder, draw, values = tmp_path_factory.mktemp("archive"), np.random.default_rng(3), {}
    for name, kw in KINDS.items():
        spec = w.layout(name.split("_")[0], 3, **kw)
        grid = draw.integers(-50, 50, (3, 720, 1440)).astype(spec["np_dtype"])
        if kw.get("fill", 1e20) is not None:
            grid[draw.random(grid.shape) < 0.1] = kw.get("fill", 1e20)
        path = str(folder / name)
        w.create(path, spec)
        w.write_days(path, spec, grid)
        values[path] = grid, kw.get("fill", 1e20)
    (folder / "README.nc").write_text("not a grid")
    whole = (folder / "tasmax_x_2050.nc").read_bytes()
    (folder / "cut_x_2050.nc").write_bytes(whole[:-1])
    (folder / "header_x.nc").write_bytes(whole[:50])
    w.create(str(folder / "tas_x.nc"), w.layout("tas", 1))
    return folder, values


def window(kind, xmin, ymin, xmax, ymax):
    """A place's inclusive window, worked out on its own."""
    a = xmin - 360 if xmin >= 0 else xmin
    if kind == "point":
        x, y = math.floor(4 * (a + 359.875) + 0.5), math.floor(4 * (ymin + 89.875) + 0.5)
        return x, x, y, y
    b = xmax - 360 if xmax >= 0 else xmax
    return (math.floor(4 * (min(a, b) + 359.875)), math.ceil(4 * (max(a, b) + 359.875)),
            math.floor(4 * (ymin + 89.875)), math.ceil(4 * (ymax + 89.875)))


def places(values):
    """Readable requests: boxes near, far from and over each other, points, repeated days."""
    draw, rows = np.random.default_rng(8), []
    for uri in values:
        for i in range(12):
            lon, lat = draw.uniform(-170, 170), draw.uniform(-85, 80)
            days = draw.integers(0, 3, draw.integers(1, 5)).tolist()
            if i % 3:
                lon = abs(lon)
                rows.append([uri, "box", lon, lat, lon + draw.uniform(0, 5), lat + draw.uniform(0, 4),
                             days])
            else:
                rows.append([uri, "point", lon, lat, None, None, days])
        rows.append([uri, "box", -30.0, -10.0, -1.0, 10.0, [2]])
    return [(i, *row) for i, row in enumerate(rows)]


def expected(values, requests):
    """``(read_id, seq)`` to day, window and the stored numbers, northern row first."""
    out = {}
    for read_id, uri, kind, *place, days in requests:
        x0, x1, y0, y1 = window(kind, *place)
        for seq, day in enumerate(days):
            stored = values[uri][0][day, y0:y1 + 1, x0:x1 + 1][::-1].astype(np.float32)
            out[read_id, seq] = day, (x0, x1, y0, y1), stored
    return out


def objects_of(spark, folder):
    found = spark.read.format("binaryFile").load(str(folder))
    return found.select(F.regexp_replace("path", "^file:", "").alias("uri"), "content")


class Counting:
    """An endless file of zeros that counts what is read from it."""

    def __init__(self):
        self.bytes = self.calls = 0

    def read_at(self, size, start):
        self.bytes, self.calls = self.bytes + size, self.calls + 1
        return bytes(size)
ROW = 1440 * 4


def test_partition_count_spreads_the_days_of_a_box(spark, archive):
    uri = str(archive[0] / "tasmax_x_2050.nc")
    tiles = files.box_tiles(spark, uri, [10, 10, 12, 12], [0, 1, 2], num_partitions=3)
    tasks = tiles.select(F.spark_partition_id().alias("p"), "day").collect()
    assert len({t.p for t in tasks}) == 3 and sorted(t.day for t in tasks) == [0, 1, 2]


def test_single_calls_on_a_file_equal_its_array(spark, archive):
    uri = str(archive[0] / "tasmax_x_2050.nc")
    grid, fill = archive[1][uri]
    extent, day = [-75.9, 39.1, -74.2, 40.3], 1.9
    x0, x1, y0, y1 = window("box", *extent)
    stored = grid[1, y0:y1 + 1, x0:x1 + 1][::-1].astype(np.float32)
    found = files.day_slice(spark, uri, extent, day).first()
    assert np.array_equal(found.matrix, stored) and found.day == 1
    tile = files.box_tiles(spark, "file:" + uri, extent, [day]).first()
    assert np.array_equal(tile.raw_pixels, stored.ravel()) and str(tile.ts).startswith("2050-01-02")
    shown = files.display_tile(spark, uri, extent, day).first()
    height, width = shown.height, shown.width
    assert (height, width) == (8, 16)
    rows = (2 * np.arange(height) + 1) * len(stored) // (2 * height)
    columns = (2 * np.arange(width) + 1) * stored.shape[1] // (2 * width)
    picked = stored[np.ix_(rows, columns)].ravel().tolist()
    assert shown.pixels == [None if v == np.float32(fill) else v for v in picked]
    x, _, y, _ = window("point", -75.16, 39.95, None, None)
    series = files.point_series(spark, uri, [-75.16, 39.95], [2, 0, 2]).orderBy("seq").collect()
    assert [(r.day, r.raw) for r in series] == [(d, float(grid[d, y, x])) for d in (2, 0, 2)]
    assert files.point_series(spark, uri, [0.5, 0.5], []).count() == 0


@pytest.mark.parametrize(("name", "place", "day", "error", "named"), [
    ("nowhere.nc", [1, 1, 2, 2], 0, FileNotFoundError, "nowhere.nc"),
    ("README.nc", [1, 1, 2, 2], 0, ValueError, "README.nc"),
    ("cut_x_2050.nc", [1, 1, 2, 2], 0, ValueError, "cut_x_2050.nc"),
    ("tas_x.nc", [1, 1, 2, 2], 0, LookupError, "variable.*tas_x.nc"),
    ("tasmin_x.nc", [1, 1, 2, 90], 0, ValueError, r"1\.0, 1\.0, 2\.0, 90\.0"),
    ("tasmin_x.nc", [1, 1, 2, 2], 3, IndexError, "day 3 .*tasmin_x.nc"),
])
def test_single_calls_name_what_they_cannot_read(spark, archive, name, place, day, error, named):
    with pytest.raises(error, match=named):
        files.day_slice(spark, str(archive[0] / name), place, day)


def test_single_calls_check_their_arguments(spark):
    with pytest.raises(TypeError, match="uri"):
        files.point_series(spark, 5, [1, 1], [0])
    with pytest.raises(ValueError, match="numbers"):
        files.box_tiles(spark, "f", [1, 1], [0])
