"""Data quality of the stored cells: ingestion, errors, repeats and coverage.

Stored cells arrive with exact repeats, re-deliveries carrying a new value
and a later ``loaded_at``, late rows and rows that cannot be grid values.
These operators clean the table into current cells, quarantine what cannot
be used and report what is wrong per file, so it can be repaired upstream.
Every check is a column expression or a grouped aggregation on the cell key;
the header tables they consult are small lookups joined by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.functions.grid import GRID, GridSpec, on_grid
from climgrid.functions.timekeys import uri_year, with_time_key
from climgrid.functions.values import is_fill, masked
from climgrid.operators.catalog import file_lengths, header_fill, variable_fills
from climgrid.operators.cells import CELL_KEY, current_cells, small_side, spread

CELL_COLS = ("uri", "variable", "day", "y", "x", "raw", "fill_value", "loaded_at")
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def with_file_length(cells: DataFrame, variables: DataFrame) -> DataFrame:
    """Add ``n_file_days``: the header length of the cell's variable, else the year's."""
    year = uri_year("uri")
    by_year = F.when(year.isNull() | _is_leap(year), F.lit(366)).otherwise(F.lit(365))
    lengths = file_lengths(variables)
    return (cells.join(lengths, ["uri", "variable"], "left")
            .withColumn("n_file_days", F.coalesce(F.col("n_days"), by_year))
            .drop("n_days"))


def cell_reject_reason(grid: GridSpec = GRID) -> Column:
    """First reason a cell row cannot be a grid value, or NULL."""
    return (F.when(~on_grid(grid), F.lit("off_grid"))
            .when((F.col("day") < 0) | (F.col("day") >= F.col("n_file_days")),
                  F.lit("day_out_of_range"))
            .when(F.isnan("raw"), F.lit("nan_value")))


def cell_errors(cells: DataFrame, variables: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Every stored row (repeats kept) that fails a check, with the first reason."""
    checked = with_file_length(cells, variables).withColumn("reason", cell_reject_reason(grid))
    return (checked.where(F.col("reason").isNotNull())
            .select("uri", "variable", "day", "y", "x", "raw", "loaded_at", "reason"))


def checked_current_cells(cells: DataFrame, variables: DataFrame,
                          grid: GridSpec = GRID) -> DataFrame:
    """Current cells with ``reason`` (NULL when accepted), ``value`` and ``year``."""
    current = current_cells(cells)
    checked = with_file_length(current, variables).withColumn("reason", cell_reject_reason(grid))
    return checked.withColumns({"value": masked("raw", "fill_value"),
                                "year": uri_year("uri")})


def ingest_cells(cells: DataFrame, variables: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """The clean cell table: current, accepted cells with masked value and year."""
    return (checked_current_cells(cells, variables, grid).where(F.col("reason").isNull())
            .select("uri", "variable", "day", "y", "x", "raw", "fill_value", "value", "year",
                    "loaded_at"))


def cell_versions(cells: DataFrame) -> DataFrame:
    """Distinct deliveries of each cell key: one row per ``(key, loaded_at, raw)``.

    Grouping on a float normalises NaN, so every NaN delivery is one version.
    """
    return (cells.groupBy(*CELL_KEY, "loaded_at", "raw")
            .agg(F.max("fill_value").alias("fill_value")))


def resolve_versions(versions: DataFrame) -> DataFrame:
    """Current row and version count per key from a table of distinct deliveries."""
    latest = F.max(F.struct("loaded_at", "raw", "fill_value")).alias("_c")
    return (versions.groupBy(*CELL_KEY)
            .agg(latest, F.count("*").cast("int").alias("n_versions"))
            .select(*CELL_KEY, F.col("_c.raw").alias("raw"),
                    F.col("_c.fill_value").alias("fill_value"),
                    F.col("_c.loaded_at").alias("loaded_at"), "n_versions"))


def upsert_cells(cells: DataFrame) -> DataFrame:
    """Every delivery merged by key: the current row and the number of versions seen.

    Merging is a set union of versions followed by a max per key, so it does
    not depend on how deliveries are split into batches or on their order,
    and applying a batch twice changes nothing.
    """
    return resolve_versions(cell_versions(cells))


def new_versions(batch: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Versions of ``batch`` not yet stored in ``existing`` (NaN equal to NaN)."""
    fresh = cell_versions(batch)
    if existing is None:
        return fresh
    return fresh.join(existing.select(*CELL_KEY, "loaded_at", "raw"),
                      [*CELL_KEY, "loaded_at", "raw"], "left_anti")


def orphan_cells(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Per file and variable, stored cells whose file is missing from the listing."""
    listed = files.select("uri").distinct()
    return (cells.join(listed, "uri", "left_anti")
            .groupBy("uri", "variable")
            .agg(F.count("*").alias("n_rows"), F.count_distinct("day").cast("int").alias("n_days"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at")))


def masked_cells(cells: DataFrame, variables: DataFrame) -> DataFrame:
    """Current cells masked by their file header's fill value."""
    fills = header_fill(variables)
    current = current_cells(cells.join(fills.select("uri"), "uri", "left_semi"))
    return (current.join(fills, "uri")
            .select("uri", "variable", "day", "y", "x", "raw", "header_fill",
                    masked("raw", "header_fill").alias("value")))


def fill_value_mismatch(cells: DataFrame, variables: DataFrame) -> DataFrame:
    """Files whose stored cells carry another fill value than their header."""
    fills = variable_fills(variables)
    counted = (cells.groupBy("uri", "variable", F.col("fill_value").alias("cell_fill"))
               .agg(F.count("*").alias("n_rows")))
    same = F.col("cell_fill").cast("float").eqNullSafe(F.col("header_fill").cast("float"))
    return (counted.join(fills, ["uri", "variable"])
            .where(~same)
            .select("uri", "variable", "cell_fill", "header_fill", "n_rows"))


def duplicate_cells(cells: DataFrame) -> DataFrame:
    """Rows delivered more than once with identical content, with copy counts."""
    return (spread(cells, *CELL_KEY).groupBy(*CELL_COLS)
            .agg(F.count("*").cast("int").alias("n_copies"))
            .where(F.col("n_copies") >= 2))


def conflicting_cells(cells: DataFrame) -> DataFrame:
    """Cells delivered with different values: first and current value and arrival."""
    first = F.min(F.struct("loaded_at", "raw")).alias("_first")
    last = F.max(F.struct("loaded_at", "raw")).alias("_last")
    return (cells.groupBy(*CELL_KEY)
            .agg(F.count("*").cast("int").alias("n_rows"),
                 F.count_distinct("raw").cast("int").alias("n_values"), first, last)
            .where(F.col("n_values") >= 2)
            .select(*CELL_KEY, "n_rows", "n_values",
                    F.col("_first.raw").alias("first_raw"),
                    F.col("_first.loaded_at").alias("first_loaded_at"),
                    F.col("_last.raw").alias("last_raw"),
                    F.col("_last.loaded_at").alias("last_loaded_at")))


def file_day_coverage(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Per file and variable: day span, missing days and cells per day."""
    keys = cells.where(on_grid(grid)).select(*CELL_KEY).distinct()
    per_day = keys.groupBy("uri", "variable", "day").agg(F.count("*").alias("n"))
    return (per_day.groupBy("uri", "variable")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count("*").cast("int").alias("n_days"), F.sum("n").alias("n_cells"),
                 F.min("n").alias("min_cells_per_day"), F.max("n").alias("max_cells_per_day"))
            .withColumn("missing_days",
                        F.col("last_day") - F.col("first_day") + 1 - F.col("n_days"))
            .select("uri", "variable", "first_day", "last_day", "n_days", "missing_days",
                    "n_cells", "min_cells_per_day", "max_cells_per_day"))


def fill_fraction_by_file_day(cells: DataFrame) -> DataFrame:
    """Share of fill and NaN cells per file, variable and day."""
    current = current_cells(cells, cluster_by=("uri", "variable", "day"))
    return (current.groupBy("uri", "variable", "day")
            .agg(F.count("*").alias("n_cells"),
                 F.count(F.when(is_fill("raw", "fill_value"), 1)).alias("n_fill"),
                 F.count(F.when(F.isnan("raw"), 1)).alias("n_nan"))
            .withColumn("fill_fraction", F.col("n_fill") / F.col("n_cells")))


def late_cells(cells: DataFrame) -> DataFrame:
    """Rows that arrived more than a day after their file's first row."""
    first = cells.groupBy("uri").agg(F.min("loaded_at").alias("first_load"))
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("first_load")
    return (cells.join(small_side(first), "uri")
            .where(delay_us > F.lit(MICROS_PER_DAY))
            .withColumn("delay_hours", delay_us / F.lit(float(MICROS_PER_HOUR)))
            .select("uri", "variable", "day", "y", "x", "loaded_at", "delay_hours"))


def file_day_keys(cells: DataFrame) -> DataFrame:
    """Year, instant and UTC timestamp of every stored file day."""
    days = cells.select("uri", "day").distinct()
    return with_time_key(days).select("uri", "day", "year", "instant", "ts")
