"""Climate indices, climatologies, percentiles and rankings per grid cell.

All of them read current on-grid cells with a valid value (not NULL, not
NaN, not the fill value).  Per-file indices shuffle once on ``(uri, y, x)``:
the deduplication of deliveries and the per-cell aggregation or window share
that partitioning, and hashing on the cell as well as the file spreads even
one very large file over every task.  Variable filters are on a stored
column, so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climgrid.functions.grid import GRID, GridSpec, on_grid
from climgrid.functions.timekeys import uri_year
from climgrid.functions.values import is_valid
from climgrid.operators.cells import current_cells, with_value

# Thresholds in the units the files store: kelvin, and kg m-2 s-1 for precipitation.
FREEZING_K = 273.15
SUMMER_DAY_K = 298.15
HOT_DAY_K = 303.15
SECONDS_PER_DAY = 86400.0
WET_DAY_MM = 1.0
# Shortest run of hot days that counts as a heat wave.
HEAT_WAVE_DAYS = 3

PER_FILE_CELL = ("uri", "y", "x")


def valid_cells(cells: DataFrame, variable: str | None = None, cluster_by=None,
                grid: GridSpec = GRID) -> DataFrame:
    """Current on-grid cells of ``variable`` (all when None) with their masked ``value``."""
    narrowed = cells.where(on_grid(grid))
    if variable is not None:
        narrowed = narrowed.where(F.col("variable") == variable)
    return with_value(current_cells(narrowed, cluster_by=cluster_by))


def _good() -> Column:
    return F.when(is_valid("value"), F.col("value").cast("double"))


def _count_int(c: Column) -> Column:
    return F.count(c).cast("int")


def frost_days(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Per tasmin file and cell: valid days and days below freezing."""
    good = _good()
    return (valid_cells(cells, "tasmin", PER_FILE_CELL, grid).groupBy(*PER_FILE_CELL)
            .agg(_count_int(good).alias("n_values"),
                 _count_int(F.when(good < FREEZING_K, 1)).alias("frost_days")))


def summer_days(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Per tasmax file and cell: valid days and days above 25 degrees Celsius."""
    good = _good()
    return (valid_cells(cells, "tasmax", PER_FILE_CELL, grid).groupBy(*PER_FILE_CELL)
            .agg(_count_int(good).alias("n_values"),
                 _count_int(F.when(good > SUMMER_DAY_K, 1)).alias("summer_days")))


def precip_indices(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Per precipitation file and cell: total, wet days and wettest day in mm."""
    mm = _good() * F.lit(SECONDS_PER_DAY)
    return (valid_cells(cells, "pr", PER_FILE_CELL, grid).groupBy(*PER_FILE_CELL)
            .agg(_count_int(mm).alias("n_values"),
                 F.coalesce(F.sum(mm), F.lit(0.0)).alias("total_mm"),
                 _count_int(F.when(mm >= WET_DAY_MM, 1)).alias("wet_days"),
                 F.max(mm).alias("rx1day_mm")))


def day_runs(current: DataFrame, condition: Column) -> DataFrame:
    """Maximal runs of consecutive days meeting ``condition`` per file and cell.

    Gaps and islands: among the days that qualify, ordered by day,
    ``day - row_number`` is constant exactly within a run of consecutive
    days.  The window is partitioned by file and cell, so a partition holds
    one cell's days.  Gives ``_run, n, start, peak`` per run.
    """
    order = Window.partitionBy(*PER_FILE_CELL).orderBy("day")
    return (current.where(condition)
            .withColumn("_run", F.col("day") - F.row_number().over(order))
            .groupBy(*PER_FILE_CELL, "_run")
            .agg(F.count("*").cast("int").alias("n"), F.min("day").alias("start"),
                 F.max(F.col("value")).alias("peak")))


def _longest_run(current: DataFrame, condition: Column, names: tuple[str, str, str]) -> DataFrame:
    """Every cell with its longest run of days meeting ``condition``, the earliest if tied.

    Days that don't qualify are numbered apart and make groups without days, so
    a cell without any run keeps its row and the cells are read only once.
    """
    hit = F.coalesce(condition, F.lit(False))
    order = Window.partitionBy(*PER_FILE_CELL, "_hit").orderBy("day")
    runs = (current.withColumn("_hit", hit)
            .withColumn("_run", F.when(F.col("_hit"), F.col("day") - F.row_number().over(order)))
            .groupBy(*PER_FILE_CELL, "_run")
            .agg(F.count(F.when(F.col("_hit"), 1)).cast("int").alias("n"),
                 F.min(F.when(F.col("_hit"), F.col("day"))).alias("start")))
    longest, start, total = names
    return (runs.groupBy(*PER_FILE_CELL)
            .agg(F.max(F.struct("n", (-F.col("start")).alias("neg_start"))).alias("b"),
                 F.sum("n").cast("int").alias(total))
            .select(*PER_FILE_CELL, F.col("b.n").alias(longest),
                    (-F.col("b.neg_start")).alias(start), total))


def longest_hot_spell(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Per tasmax file and cell: longest run of consecutive hot days and its start."""
    current = valid_cells(cells, "tasmax", PER_FILE_CELL, grid)
    return _longest_run(current, _good() > HOT_DAY_K, ("max_run", "start_day", "n_hot"))


def consecutive_dry_days(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Per precipitation file and cell: longest run of days under 1 mm and its start.

    A day without a cell, or with a fill, NULL or NaN value, breaks a run.
    """
    current = valid_cells(cells, "pr", PER_FILE_CELL, grid)
    dry = (_good() * F.lit(SECONDS_PER_DAY)) < WET_DAY_MM
    return _longest_run(current, dry, ("max_dry_run", "start_day", "n_dry"))


def heat_wave_events(cells: DataFrame, min_days: int = HEAT_WAVE_DAYS,
                     grid: GridSpec = GRID) -> DataFrame:
    """Every run of at least ``min_days`` consecutive hot days per tasmax file and cell."""
    current = valid_cells(cells, "tasmax", PER_FILE_CELL, grid)
    return (day_runs(current, _good() > HOT_DAY_K).where(F.col("n") >= min_days)
            .select(*PER_FILE_CELL, F.col("start").alias("start_day"),
                    F.col("n").alias("n_days"), F.col("peak").alias("peak_value")))


def annual_mean_trend(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Per variable and cell, the least-squares slope of annual mean on year."""
    dated = cells.where(uri_year("uri").isNotNull())
    current = valid_cells(dated, None, None, grid).withColumn("year", uri_year("uri"))
    annual = (current.where(is_valid("value"))
              .groupBy("variable", "year", "y", "x")
              .agg(F.avg(F.col("value").cast("double")).alias("annual_mean")))
    year = F.col("year").cast("double")
    return (annual.groupBy("variable", "y", "x")
            .agg(F.count("*").cast("int").alias("n_years"),
                 F.regr_slope(F.col("annual_mean"), year).alias("slope"))
            .where(F.col("n_years") >= 2))


def daily_climatology(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Per variable, cell and day of the file: mean, min and max over files."""
    current = valid_cells(cells, None, None, grid).where(is_valid("value"))
    return (current.groupBy("variable", "day", "y", "x")
            .agg(F.count_distinct("uri").cast("int").alias("n_files"),
                 F.avg(F.col("value").cast("double")).alias("mean_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def daily_anomalies(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Every valid value minus the climatological mean of its variable, cell and day."""
    current = valid_cells(cells, None, ("variable", "day", "y", "x"), grid).where(
        is_valid("value"))
    clim = Window.partitionBy("variable", "day", "y", "x")
    return (current.withColumn("clim_mean", F.avg(F.col("value").cast("double")).over(clim))
            .select("uri", "variable", "day", "y", "x", F.col("value").cast("float").alias("value"),
                    "clim_mean",
                    (F.col("value").cast("double") - F.col("clim_mean")).alias("anomaly")))


def cell_p90(cells: DataFrame, grid: GridSpec = GRID) -> DataFrame:
    """Exact nearest-rank 90th percentile of each cell's valid values per variable."""
    current = valid_cells(cells, None, ("variable", "y", "x"), grid).where(is_valid("value"))
    order = Window.partitionBy("variable", "y", "x").orderBy("value")
    counts = Window.partitionBy("variable", "y", "x")
    ranked = current.select("variable", "y", "x", "value",
                            F.row_number().over(order).alias("_r"),
                            F.count("*").over(counts).alias("n_values"))
    k = F.ceil(F.col("n_values") * F.lit(9) / F.lit(10))
    return (ranked.where(F.col("_r") == k)
            .select("variable", "y", "x", "n_values", F.col("value").alias("p90")))


def approx_cell_p90(cells: DataFrame, accuracy: int = 10_000, grid: GridSpec = GRID) -> DataFrame:
    """Approximate 90th percentile per variable and cell, rank error about n/accuracy."""
    current = valid_cells(cells, None, None, grid).where(is_valid("value"))
    return (current.groupBy("variable", "y", "x")
            .agg(F.count("*").alias("n_values"),
                 F.percentile_approx("value", 0.9, accuracy).cast("float").alias("p90")))


def approx_value_quantiles(cells: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 2nd, 50th and 98th percentiles of each file's valid values."""
    current = with_value(current_cells(cells)).where(is_valid("value"))
    q = F.percentile_approx("value", [0.02, 0.5, 0.98], accuracy)
    return (current.groupBy("uri", "variable")
            .agg(F.count("*").alias("n_values"), q.alias("_q"))
            .select("uri", "variable", "n_values",
                    F.col("_q")[0].cast("float").alias("q02"),
                    F.col("_q")[1].cast("float").alias("q50"),
                    F.col("_q")[2].cast("float").alias("q98")))


def approx_distinct_cells(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows, and sketched counts of distinct cells and days, per file and variable."""
    cell_id = (F.col("day").cast("long") * F.lit(1 << 32)
               + F.col("y").cast("long") * F.lit(1 << 16) + F.col("x").cast("long"))
    return (cells.groupBy("uri", "variable")
            .agg(F.count("*").alias("n_rows"),
                 F.approx_count_distinct(cell_id, rsd).alias("approx_cells"),
                 F.approx_count_distinct("day", rsd).alias("approx_days")))


def hottest_cells_per_day(cells: DataFrame, top: int = 10, grid: GridSpec = GRID) -> DataFrame:
    """The ``top`` cells with the highest valid value on each file day, ranked.

    A filter on ``row_number`` lets Spark keep only the top rows of each group
    in every task before the shuffle, so a file day never moves whole.
    """
    current = valid_cells(cells, None, None, grid).where(is_valid("value"))
    order = Window.partitionBy("uri", "variable", "day").orderBy(
        F.col("value").desc(), (F.col("y") * F.lit(grid.nx) + F.col("x")).asc())
    return (current.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("uri", "variable", "day", F.col("rank").cast("int").alias("rank"), "y", "x",
                    "value"))
