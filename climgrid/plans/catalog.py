"""Jobs over the archive catalog: the listing and the header entries of its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climgrid.operators import catalog
from climgrid.sources import tables as t


def list_variables(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.list_variables(t.nc_files(spark, folder), t.nc_variables(spark, folder))


def select_variable(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.select_variable(t.nc_variables(spark, folder))


def unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.unreadable_files(t.nc_files(spark, folder), t.nc_variables(spark, folder))


def file_years(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.file_years(t.nc_files(spark, folder))
