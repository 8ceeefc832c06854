"""Jobs turning whole stored file days into rasters, pyramids and heat regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climgrid.operators import rasters
from climgrid.sources import tables as t


def file_day_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return rasters.file_day_tiles(t.cell_values(spark, folder))


def file_day_matrices(spark: SparkSession, folder: str) -> DataFrame:
    return rasters.file_day_matrices(t.cell_values(spark, folder))


def pow2_file_day_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return rasters.pow2_file_day_tiles(t.cell_values(spark, folder))


def tile_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    return rasters.tile_pyramid(t.cell_values(spark, folder))


def hot_regions(spark: SparkSession, folder: str) -> DataFrame:
    return rasters.hot_regions(t.cell_values(spark, folder))
