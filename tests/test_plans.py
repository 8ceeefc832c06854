"""Physical plans: filters reach the Parquet scan and Python runs only where needed."""

from __future__ import annotations

import pytest

from climgrid.operators.requests import request_cells
from climgrid.plans import job


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_projections_prune_columns(spark, small_folder):
    plan = plan_of(job("file_day_keys")(spark, small_folder))
    assert "ReadSchema: struct<uri:string,day:int>" in plan


@pytest.mark.parametrize("name", ["box_tiles", "point_series", "day_slices", "display_tiles",
                                   "tile_pyramid",
                                   "ingest_cells"])
def test_no_python_in_the_plan(spark, small_folder, name):
    plan = plan_of(job(name)(spark, small_folder))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_whole_globe_requests_for_a_year_are_still_broadcast(spark):
    days = spark.range(10).crossJoin(spark.range(365).withColumnRenamed("id", "day")).selectExpr(
        "id AS request_id", "concat('s3://archive/tasmax_', id, '.nc') AS uri",
        "cast(day AS int) AS day", "0 AS x0", "1439 AS x1", "0 AS y0", "719 AS y1")
    cells = spark.createDataFrame(
        [("s3://archive/tasmax_3.nc", "tasmax", 364, 700, 1400, 1.0, None, None),
         ("s3://archive/tasmax_3.nc", "tasmax", 365, 700, 1400, 1.0, None, None)],
        "uri string, variable string, day int, y int, x int, raw float, fill_value float, "
        "loaded_at timestamp")
    found = request_cells(cells, days)
    plan = plan_of(found)
    assert plan.count("BroadcastHashJoin") >= 3 and "SortMergeJoin" not in plan
    assert [(r.request_id, r.day) for r in found.collect()] == [(3, 364)]
