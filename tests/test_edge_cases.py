"""Grid, time-key, masking and tile rules on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from climgrid import api, sinks
from climgrid.functions.grid import with_snap, with_window, with_wrapped_window
from climgrid.functions.timekeys import with_time_key
from climgrid.functions.values import masked
from climgrid.operators.cells import inside_any_window
from climgrid.operators.indices import consecutive_dry_days
from climgrid.operators.tiles import flip_rows, resample_pow2, with_pow2_size
from climgrid.sources import tables as t

CELLS = "uri string, variable string, day int, y int, x int, raw float, fill_value float, loaded_at timestamp"
T0 = dt.datetime(2026, 1, 1)


def snap(spark, lon, lat):
    df = spark.createDataFrame([(1, lon, lat)], "point_id long, lon double, lat double")
    r = with_snap(df).first()
    return r["x"], r["y"], r["valid"]


def window(spark, box, wrapped=False):
    df = spark.createDataFrame([(1, *box)], "box_id long, xmin double, ymin double, xmax double, ymax double")
    return (with_wrapped_window(df) if wrapped else with_window(df)).first()


def test_points_snap_to_the_nearest_cell_ties_east_and_north(spark):
    assert snap(spark, -75.16, 39.95) == (1139, 519, True)
    assert snap(spark, 284.84, 39.95) == (1139, 519, True)
    assert snap(spark, -359.75, -89.75)[:2] == (1, 1)
    assert snap(spark, 0.0, 0.0)[:2] == (0, 360)
    assert snap(spark, 180.0, 10.0)[0] == snap(spark, -180.0, 10.0)[0] == 720
    assert snap(spark, 360.0, 0.0) == (1440, 360, False)
    assert snap(spark, 10.0, 90.0) == (40, 720, False)
    assert snap(spark, None, 10.0) == (None, None, False)


def test_boxes_snap_outward_and_keep_their_quirks(spark):
    w = window(spark, (-10.0, 0.0, 10.0, 1.0))
    assert (w["x0"], w["x1"]) == (39, 1400)
    w = window(spark, (-180.0, 0.0, 180.0, 1.0))
    assert w["n_cols"] == 2
    w = window(spark, (0.0, 10.0, 5.0, 11.0))
    assert w["x0"] == -1 and not w["valid"]
    w = window(spark, (10.0, 80.0, 11.0, 90.0))
    assert w["y1"] == 720 and not w["valid"]
    w = window(spark, (10.0, 5.0, 11.0, 4.0))
    assert w["y0"] > w["y1"] and not w["valid"]


def test_wrapped_boxes_run_east(spark):
    w = window(spark, (-10.0, 0.0, 10.0, 1.0), wrapped=True)
    assert (w["first_col"], w["n_cols"]) == (1399, 82)
    w = window(spark, (-180.0, 0.0, 180.0, 1.0), wrapped=True)
    assert (w["first_col"], w["n_cols"]) == (719, 1440)


def test_years_and_time_keys(spark):
    rows = [("s3://a/run_2017/pr_2050.nc", 0), ("tasmax_1999.nc", 3), ("tasmax_2052.nc", 59),
            ("tasmin_2050", 1), ("pr_2099-x", 400)]
    df = with_time_key(spark.createDataFrame(rows, "uri string, day int")).collect()
    got = {r["uri"]: r for r in df}
    assert got["s3://a/run_2017/pr_2050.nc"]["year"] == 2017
    assert got["tasmax_1999.nc"]["year"] is None
    assert got["tasmax_1999.nc"]["instant"] == 3 and got["tasmax_1999.nc"]["ts"] is None
    assert got["tasmax_2052.nc"]["ts"] == dt.datetime(2052, 2, 29)
    assert got["tasmin_2050"]["year"] is None
    assert got["pr_2099-x"]["ts"] == dt.datetime(2100, 2, 5)


def test_masking_compares_as_float32(spark):
    rows = [(1e20, 1e20), (float("nan"), 1e20), (1e20, None), (-9999.0, -9999.0), (5.0, -9999.0)]
    df = spark.createDataFrame(rows, "raw float, fill_value float")
    got = [r[0] for r in df.select(masked()).collect()]
    assert got[0] is None and math.isnan(got[1]) and got[2] == pytest.approx(1e20)
    assert got[3] is None and got[4] == 5.0


def made_up_cells(spark):
    # A made-up 3 x 2 patch (x 1000-1002, y 500-501) on two days, one cell absent.
    rows = [("f_2050.nc", "tasmax", d, y, x, float(100 * d + 10 * (y - 500) + (x - 1000)), 1e20, T0)
            for d in (0, 1) for y in (500, 501) for x in (1000, 1001, 1002)
            if not (d == 1 and y == 501 and x == 1002)]
    rows.append(("f_2050.nc", "tasmax", 0, 500, 1000, 7.0, 1e20, T0 - dt.timedelta(hours=1)))
    return spark.createDataFrame(rows, CELLS)


def test_single_extraction_calls(spark):
    cells = made_up_cells(spark)
    extent = (-109.8, 35.2, -109.4, 35.3)
    tiles = api.rasters(cells, "f_2050.nc", extent, [1.9, 0, 0]).orderBy("seq").collect()
    assert [r["seq"] for r in tiles] == [0, 1, 2] and [r["day"] for r in tiles] == [1, 0, 0]
    t0 = tiles[1]
    assert (t0["x0"], t0["x1"], t0["y0"], t0["y1"]) == (1000, 1002, 500, 501)
    assert t0["pixels"] == [10.0, 11.0, 12.0, 0.0, 1.0, 2.0]
    assert tiles[0]["pixels"][2] is None and tiles[0]["n_missing"] == 1
    s = api.samples(cells, "f_2050.nc", (-109.625, 35.125), [0, 1]).collect()
    assert sorted(r["raw"] for r in s) == [1.0, 101.0]
    m = api.raster(cells, "f_2050.nc", extent, 0).first()
    assert m["matrix"] == [[10.0, 11.0, 12.0], [0.0, 1.0, 2.0]]
    d = api.display_raster(cells, "f_2050.nc", extent, 0).first()
    assert (d["width"], d["height"]) == (4, 2)
    with pytest.raises(TypeError):
        api.samples(cells, 7, (0.0, 0.0), [0])


def test_flip_and_resample(spark):
    df = spark.createDataFrame([(3, 3, [float(i) for i in range(9)]),
                                (4, 4, [float(i) for i in range(16)])],
                               "n_cols int, n_rows int, pixels array<float>")
    once = df.select(flip_rows().alias("p"), "*")
    back = once.select(flip_rows("p").alias("q"), "pixels").collect()
    assert all(r["q"] == r["pixels"] for r in back)
    grown = with_pow2_size(df).select("n_cols", "width", "height", "pixels",
                                      resample_pow2().alias("big")).collect()
    three = grown[0]
    src = np.arange(9).reshape(3, 3)
    rows = [(2 * i + 1) * 3 // 8 for i in range(4)]
    want = src[np.ix_(rows, rows)].ravel().tolist()
    assert three["big"] == [float(v) for v in want]
    assert grown[1]["big"] == grown[1]["pixels"]


def test_appending_twice_changes_nothing(spark, tmp_path, small_folder):
    path = str(tmp_path / "files")
    files = t.nc_files(spark, small_folder)
    sinks.append_new_rows(files, path, ["uri"])
    sinks.append_new_rows(files, path, ["uri"])
    assert spark.read.parquet(path).count() == files.count()


def test_merge_in_batches_equals_upsert_and_replays_add_nothing(spark, tmp_path, small_folder):
    from climgrid.operators.quality import upsert_cells
    from rows import rows_of_spark

    cells = t.cell_values(spark, small_folder)
    table = str(tmp_path / "cells")
    parts = cells.randomSplit([0.5, 0.5], seed=3)
    for part in (parts[1], parts[0], parts[1]):
        sinks.merge_cells(part, table)
    got = sinks.read_merged_cells(spark, table)
    want = upsert_cells(cells)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_ingest_rerun_gives_the_same_tables(spark, tmp_path, small_folder):
    cells, variables = t.cell_values(spark, small_folder), t.nc_variables(spark, small_folder)
    table, bad = str(tmp_path / "ingested"), str(tmp_path / "rejected")
    sinks.ingest_into(cells, variables, table, bad)
    n, m = spark.read.parquet(table).count(), spark.read.parquet(bad).count()
    sinks.ingest_into(cells, variables, table, bad)
    assert (spark.read.parquet(table).count(), spark.read.parquet(bad).count()) == (n, m)
    assert n > 0 and m > 0


def test_redelivered_cells_replace_what_was_ingested(spark, tmp_path):
    uri = "/made/up/tasmax_2050.nc"
    variables = spark.createDataFrame(
        [(1, uri, 0, "tasmax", "float", ["time", "lat", "lon"], [365, 720, 1440], [])],
        "var_id long, uri string, ordinal int, name string, dtype string, dims array<string>, "
        "shape array<int>, attrs array<struct<name: string, value: string>>")

    def delivered(hours, *rows):
        at = T0 + dt.timedelta(hours=hours)
        return spark.createDataFrame(
            [(uri, "tasmax", 0, 5, x, float(raw), 1e20, at) for x, raw in rows], CELLS)

    first = delivered(0, (1, 280), (2, 281), (3, 282))
    second = first.union(delivered(0, (2, 299))).union(delivered(1, (1, 290), (3, -5)))
    table, bad = str(tmp_path / "ingested"), str(tmp_path / "rejected")
    sinks.ingest_into(first, variables, table, bad)
    sinks.ingest_into(second, variables, table, bad)
    found = {r["x"]: r["raw"] for r in sinks.read_ingested(spark, table, bad).collect()}
    rejected = {r["x"] for r in spark.read.parquet(bad).collect()}
    assert found == {x: raw for x, raw in ((1, 290.0), (2, 299.0), (3, -5.0)) if x not in rejected}


def test_longest_dry_run_is_the_first_of_equals(spark):
    wet, dry = 1e-3, 1e-7  # kg per square metre and second
    days = {0: dry, 1: dry, 2: wet, 3: dry, 4: dry, 5: 1e20, 6: dry}
    rows = [("pr_2050.nc", "pr", d, 1, 1, v, 1e20, T0) for d, v in days.items()]
    rows += [("pr_2050.nc", "pr", d, 1, 2, wet, 1e20, T0) for d in (0, 1)]
    found = consecutive_dry_days(spark.createDataFrame(rows, CELLS)).collect()
    assert {(r["x"], r["max_dry_run"], r["start_day"], r["n_dry"]) for r in found} == {
        (1, 2, 0, 5), (2, 0, None, 0)}


def test_window_masks_admit_exactly_the_cells_of_some_window(spark):
    windows = [(0, 0, 0, 0), (30, 33, 2, 3), (64, 127, 4, 4), (95, 95, 1, 5)]
    cells = spark.range(160).selectExpr("CAST(id AS INT) AS x", "explode(sequence(0, 6)) AS y")
    found = inside_any_window(cells, spark.createDataFrame(
        windows, "x0 int, x1 int, y0 int, y1 int")).collect()
    assert sorted((r["x"], r["y"]) for r in found) == sorted(
        (x, y) for x in range(160) for y in range(7)
        if any(a <= x <= b and c <= y <= d for a, b, c, d in windows))


def test_a_much_requested_day_is_not_joined_in_one_task(spark, capsys):
    from climgrid.operators.requests import request_day_cells

    requests = spark.range(50).selectExpr("id AS request_id", "if(id < 0, 'b', 'a') AS uri",
                                          "array(3D, 3D) AS days")
    cells = spark.range(40).selectExpr(
        "if(id < 0, 'b', 'a') AS uri", "'pr' AS variable", "int(3 + id % 1) AS day", "0 AS y",
        "int(id) AS x", "1F AS raw", "2F AS fill_value", "timestamp_seconds(0) AS loaded_at")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = request_day_cells(requests, cells)
        found.explain()
        assert found.count() == 50 * 2 * 40
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
