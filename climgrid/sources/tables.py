"""Load the archive's Parquet tables from a folder.

Every table is one Parquet dataset named ``<name>.parquet`` inside the
folder.  Reading goes through ``spark.read.parquet`` so that filters and
column selections made later reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("nc_files", "nc_variables", "cell_values", "area_boxes", "sites",
          "extract_requests", "run_cells", "nc_objects", "file_requests", "zone_cells")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the archive as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def cell_values(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_values")


def area_boxes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "area_boxes")


def sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sites")


def extract_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_requests")


def nc_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "nc_files")


def nc_variables(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "nc_variables")
