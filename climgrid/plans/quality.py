"""Jobs that clean the stored cells and report their quality per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climgrid.operators import quality
from climgrid.sources import tables as t


def ingest_cells(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ingest_cells(t.cell_values(spark, folder), t.nc_variables(spark, folder))


def upsert_cells(spark: SparkSession, folder: str) -> DataFrame:
    return quality.upsert_cells(t.cell_values(spark, folder))


def cell_errors(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cell_errors(t.cell_values(spark, folder), t.nc_variables(spark, folder))


def orphan_cells(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_cells(t.cell_values(spark, folder), t.nc_files(spark, folder))


def masked_cells(spark: SparkSession, folder: str) -> DataFrame:
    return quality.masked_cells(t.cell_values(spark, folder), t.nc_variables(spark, folder))


def fill_value_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fill_value_mismatch(t.cell_values(spark, folder), t.nc_variables(spark, folder))


def duplicate_cells(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_cells(t.cell_values(spark, folder))


def conflicting_cells(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_cells(t.cell_values(spark, folder))


def file_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_day_coverage(t.cell_values(spark, folder))


def fill_fraction_by_file_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fill_fraction_by_file_day(t.cell_values(spark, folder))


def late_cells(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_cells(t.cell_values(spark, folder))


def file_day_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_day_keys(t.cell_values(spark, folder))
