"""The archive catalog: files, their header entries and the variable read.

Header entries come one row per variable with attributes as an ordered list
of ``(name, value)`` text pairs.  Extraction reads, per file, the first entry
in file order named exactly ``tasmin``, ``tasmax`` or ``pr``; its
``_FillValue`` marks no-data cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.functions.timekeys import uri_year, year_start_millis
from climgrid.functions.values import KNOWN_VARIABLES, first_attribute, parse_fill

NETCDF_SUFFIX = ".nc"


def is_netcdf_name(uri="uri"):
    return F.col(uri).endswith(NETCDF_SUFFIX)


def list_variables(files: DataFrame, variables: DataFrame) -> DataFrame:
    """Every header entry of every listed ``.nc`` file, with its parsed fill."""
    listed = files.where(is_netcdf_name()).select("uri").distinct()
    fill_text = first_attribute("attrs")
    return (variables.join(listed, "uri", "left_semi")
            .select("uri", "ordinal", "name", "dtype", "dims", "shape",
                    F.size("attrs").alias("n_attrs"),
                    fill_text.alias("fill_text"),
                    parse_fill(fill_text).alias("fill_value")))


def known_entries(variables: DataFrame) -> DataFrame:
    """Header entries named exactly as a known data variable."""
    return variables.where(F.col("name").isin(*KNOWN_VARIABLES))


def select_variable(variables: DataFrame) -> DataFrame:
    """Per file, the first known data variable in file order and its fill.

    A per-file ``min`` over ``(ordinal, ...)`` structs: a partial aggregation
    that needs no sort and no window.
    """
    picked = (known_entries(variables)
              .groupBy("uri")
              .agg(F.min(F.struct("ordinal", "name", "dtype", "shape", "attrs")).alias("v")))
    fill_text = first_attribute(F.col("v.attrs"))
    return picked.select(
        "uri",
        F.col("v.ordinal").alias("ordinal"),
        F.col("v.name").alias("variable"),
        F.col("v.dtype").alias("dtype"),
        F.try_element_at(F.col("v.shape"), F.lit(1)).alias("n_days"),
        parse_fill(fill_text).alias("fill_value"))


def header_fill(variables: DataFrame) -> DataFrame:
    """``uri, header_fill``: the fill value of the variable each file is read by."""
    return select_variable(variables).select("uri", F.col("fill_value").alias("header_fill"))


def unreadable_files(files: DataFrame, variables: DataFrame) -> DataFrame:
    """Listed objects no extraction can read, with the first reason."""
    entries = variables.groupBy("uri").agg(
        F.max(F.col("name").isin(*KNOWN_VARIABLES)).alias("has_known"))
    reason = (F.when(~is_netcdf_name(), F.lit("not_netcdf"))
              .when(F.col("has_known").isNull(), F.lit("no_header"))
              .when(~F.col("has_known"), F.lit("no_known_variable")))
    return (files.join(entries, "uri", "left")
            .select("uri", "size_bytes", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def file_years(files: DataFrame) -> DataFrame:
    """The year each listed file starts in, and 1 January of it in UTC."""
    year = uri_year("uri")
    return files.select("uri", year.alias("year"),
                        F.timestamp_millis(year_start_millis(year)).alias("year_start"))


def file_lengths(variables: DataFrame) -> DataFrame:
    """``uri, variable, n_days``: time-axis length of each named entry.

    The lowest-ordinal entry wins when a file names a variable twice.
    """
    return (variables.groupBy("uri", F.col("name").alias("variable"))
            .agg(F.min(F.struct("ordinal", F.try_element_at("shape", F.lit(1)).alias("n")))
                 .alias("e"))
            .select("uri", "variable", F.col("e.n").alias("n_days")))


def variable_fills(variables: DataFrame) -> DataFrame:
    """``uri, variable, header_fill`` for each named entry, lowest ordinal first."""
    return (variables.groupBy("uri", F.col("name").alias("variable"))
            .agg(F.min(F.struct("ordinal", "attrs")).alias("e"))
            .select("uri", "variable",
                    parse_fill(first_attribute(F.col("e.attrs"))).alias("header_fill")))


__all__ = ["list_variables", "select_variable", "header_fill", "unreadable_files",
           "file_years", "file_lengths", "variable_fills", "known_entries"]
