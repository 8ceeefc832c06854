"""Cases that the generated tables don't hold, on small invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from climgrid import api
from climgrid.operators.runs import growing_degree_days

URI = "/a/tasmax_2050.nc"


def cells(spark, rows):
    table = spark.createDataFrame(rows, "uri string, variable string, day int, y int, x int, "
                                        "raw double, fill_value double, at int")
    return table.withColumn("loaded_at", F.timestamp_seconds("at")).drop("at").select(
        "*", F.col("raw").cast("float").alias("r"), F.col("fill_value").cast("float").alias("f")
    ).drop("raw", "fill_value").withColumnsRenamed({"r": "raw", "f": "fill_value"})


def test_single_calls_name_what_is_wrong(spark):
    stored = cells(spark, [(URI, "tasmax", 0, 360, 720, 280.0, 1e20, 1)])
    with pytest.raises(LookupError, match="missing.nc"):
        api.samples(stored, "missing.nc", (0.1, 0.1), [0])
    with pytest.raises(ValueError, match="grid"):
        api.rasters(stored, URI, (0.0, 80.0, 10.0, 95.0), [0])


def test_degree_days_need_both_temperatures(spark):
    rows = [("m", "rcp45", "r", 2050, v, d, 1, 1, float(t), 1e20, d)
            for v, d, t in (("tasmin", 0, 283.15), ("tasmax", 0, 293.15), ("tasmin", 1, 263.15),
                            ("tasmax", 1, 273.15), ("tasmin", 2, 290.0), ("tasmax", 2, 1e20))]
    table = spark.createDataFrame(rows, "model string, scenario string, run string, year int, "
                                        "variable string, day int, y int, x int, raw double, "
                                        "fill_value double, loaded_at int")
    found = growing_degree_days(table).collect()
    assert [(r.n_days, round(r.degree_days, 3)) for r in found] == [(2, 5.0)]
