"""The NetCDF classic format: headers, damaged content and catalogs of files.

Files are made up for the tests on the global 1440 x 720 grid; only the
cells written take disk space.
"""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest

import netcdf_writer as w
from climgrid.sources import netcdf_catalog


@pytest.fixture()
def archive(tmp_path):
    for name, kw in {"tasmax_day_2050.nc": {"record": True},
                     "pr_day_2051.nc": {"record": False, "with_time": False, "fill": -9999.0},
                     "tasmin_day_double.nc": {"record": True, "dtype": "double"}}.items():
        w.create(str(tmp_path / name), w.layout(name.split("_")[0], 4, **kw))
    (tmp_path / "README.txt").write_text("made-up archive for the reader tests\n")
    return tmp_path


def test_headers_list_variables_in_file_order(spark, archive):
    uris = sorted(str(p) for p in archive.iterdir())
    listing = spark.createDataFrame([(u,) for u in uris], "uri string")
    rows = netcdf_catalog.read_headers(listing, 2).collect()
    errors = [r for r in rows if r["error"]]
    assert [r["uri"] for r in errors] == [str(archive / "README.txt")]
    tasmax = sorted((r for r in rows if r["uri"].endswith("tasmax_day_2050.nc")),
                    key=lambda r: r["ordinal"])
    assert [r["name"] for r in tasmax] == ["time", "tasmax"]
    assert tasmax[1]["shape"] == [4, 720, 1440] and tasmax[1]["units"] == "K"
    assert dict((a["name"], a["value"]) for a in tasmax[1]["attrs"])["_FillValue"] == "1e+20"
    pr = [r for r in rows if r["uri"].endswith("pr_day_2051.nc")][0]
    assert pr["shape"] == [4, 720, 1440] and pr["fill_value"] == -9999.0
    assert pr["attrs"][0]["value"] == "-9999.0"
    assert all(r["complete"] for r in rows if not r["error"])


def tiny_file() -> bytes:
    """A CDF-1 file assembled byte by byte: time(2) lat(1) lon(3) and one float variable."""
    def name(s):
        b = s.encode()
        return struct.pack(">i", len(b)) + b + b"\0" * (-len(b) % 4)
    head = b"CDF\x01" + struct.pack(">i", 0)
    head += struct.pack(">ii", 10, 3) + name("time") + struct.pack(">i", 2)
    head += name("lat") + struct.pack(">i", 1) + name("lon") + struct.pack(">i", 3)
    head += struct.pack(">ii", 0, 0) + struct.pack(">ii", 11, 1) + name("pr")
    head += struct.pack(">iiii", 3, 0, 1, 2)
    head += struct.pack(">ii", 12, 1) + name("_FillValue") + struct.pack(">ii", 5, 1)
    head += struct.pack(">f", -9999.0)
    head += struct.pack(">iii", 5, 12, len(head) + 12)
    return head + np.arange(6, dtype=">f4").tobytes()


def test_a_catalog_reads_only_new_and_changed_files(spark, archive, tmp_path_factory):
    table = str(tmp_path_factory.mktemp("catalog") / "headers")

    def update():
        return netcdf_catalog.update_catalog(netcdf_catalog.list_files(spark, str(archive)), table)

    assert (update(), update()) == (4, 0)
    assert netcdf_catalog.read_catalog(spark, table).count() == 5
    changed = archive / "pr_day_2051.nc"
    w.create(str(changed), w.layout("pr", 9))
    os.utime(changed, (2_000_000_000, 2_000_000_000))
    w.create(str(archive / "pr_day_2052.nc"), w.layout("pr", 2))
    assert (update(), update()) == (2, 0)
    lengths = {(r.uri.rsplit("/", 1)[1], r.name): r.shape[0]
               for r in netcdf_catalog.read_catalog(spark, table).collect()}
    assert len(lengths) == 8
    assert lengths["pr_day_2051.nc", "pr"] == 9 and lengths["pr_day_2052.nc", "pr"] == 2
