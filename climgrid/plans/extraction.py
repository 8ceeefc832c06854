"""Jobs that validate and serve extraction requests over a whole archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climgrid.operators import extraction, requests, targets
from climgrid.sources import tables as t


def normalized_longitudes(spark: SparkSession, folder: str) -> DataFrame:
    return targets.normalized_longitudes(t.area_boxes(spark, folder), t.sites(spark, folder))


def box_windows(spark: SparkSession, folder: str) -> DataFrame:
    return targets.box_windows(t.area_boxes(spark, folder)).select(
        "box_id", "x0", "x1", "y0", "y1", "n_cols", "n_rows", "valid")


def box_windows_wrapped(spark: SparkSession, folder: str) -> DataFrame:
    return targets.box_windows_wrapped(t.area_boxes(spark, folder)).select(
        "box_id", "first_col", "last_col", "n_cols", "y0", "y1", "n_rows", "valid")


def box_window_errors(spark: SparkSession, folder: str) -> DataFrame:
    return targets.box_window_errors(t.area_boxes(spark, folder))


def snapped_extents(spark: SparkSession, folder: str) -> DataFrame:
    return targets.snapped_extents(t.area_boxes(spark, folder))


def shared_windows(spark: SparkSession, folder: str) -> DataFrame:
    return targets.shared_windows(t.area_boxes(spark, folder))


def snap_points(spark: SparkSession, folder: str) -> DataFrame:
    return targets.snap_points(t.sites(spark, folder)).select(
        "point_id", "lon_norm", "x", "y", "valid")


def point_errors(spark: SparkSession, folder: str) -> DataFrame:
    return targets.point_errors(t.sites(spark, folder))


def sites_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    return targets.sites_by_cell(t.sites(spark, folder))


def request_days(spark: SparkSession, folder: str) -> DataFrame:
    return requests.request_days(t.extract_requests(spark, folder)).select(
        "request_id", "seq", "requested", "day")


def request_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    return requests.request_cell_counts(t.extract_requests(spark, folder),
                                        t.area_boxes(spark, folder), t.sites(spark, folder))


def run_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.run_requests(t.extract_requests(spark, folder), t.nc_files(spark, folder),
                                 t.nc_variables(spark, folder), t.area_boxes(spark, folder),
                                 t.sites(spark, folder))


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    return requests.read_cells(t.extract_requests(spark, folder), t.area_boxes(spark, folder),
                               t.sites(spark, folder), t.cell_values(spark, folder))


def request_day_cells(spark: SparkSession, folder: str) -> DataFrame:
    return requests.request_day_cells(t.extract_requests(spark, folder),
                                      t.cell_values(spark, folder))


def box_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.box_tiles(t.extract_requests(spark, folder), t.area_boxes(spark, folder),
                                t.cell_values(spark, folder))


def point_series(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.point_series(t.extract_requests(spark, folder), t.sites(spark, folder),
                                   t.cell_values(spark, folder))


def day_slices(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.day_slices(t.extract_requests(spark, folder), t.area_boxes(spark, folder),
                                 t.cell_values(spark, folder))


def display_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.display_tiles(t.extract_requests(spark, folder),
                                    t.area_boxes(spark, folder), t.cell_values(spark, folder))


def wrapped_box_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.wrapped_box_tiles(t.extract_requests(spark, folder),
                                        t.area_boxes(spark, folder), t.cell_values(spark, folder))


def box_layer_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.box_layer_metadata(t.extract_requests(spark, folder),
                                         t.area_boxes(spark, folder),
                                         t.nc_variables(spark, folder))


def display_layer_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.display_layer_metadata(t.extract_requests(spark, folder),
                                             t.area_boxes(spark, folder),
                                             t.nc_variables(spark, folder))


def box_mean_series(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.box_mean_series(t.extract_requests(spark, folder),
                                      t.area_boxes(spark, folder), t.cell_values(spark, folder))


def box_mean_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.box_mean_tiles(t.extract_requests(spark, folder),
                                     t.area_boxes(spark, folder), t.cell_values(spark, folder))
