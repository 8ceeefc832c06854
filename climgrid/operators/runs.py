"""Comparisons within a climate model run: across its variables and its scenarios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_CELL = ("model", "run", "variable", "y", "x")
BASE_CELSIUS = 10.0
ZERO_CELSIUS = 273.15


def _latest(when: Column | None = None) -> Column:
    """The latest delivery, ties by greatest ``raw`` and then ``fill_value``."""
    delivery = F.struct("loaded_at", "raw", "fill_value")
    return F.max(delivery if when is None else F.when(when, delivery))


def _valid(delivery: str) -> Column:
    """The delivered number as double; NULL if it is NaN or the fill value."""
    raw = F.col(delivery)["raw"]
    return F.when(~F.isnan(raw) & (raw != F.col(delivery)["fill_value"]), raw.cast("double"))


def growing_degree_days(run_cells: DataFrame, base: float = BASE_CELSIUS) -> DataFrame:
    """Warmth above ``base`` degrees Celsius summed over each cell's year.

    A day counts when the run has both a lowest and a highest temperature for
    it.  Both are picked in one aggregation, so the pairs need no join.
    """
    keys = ("model", "scenario", "run", "year", "y", "x")
    days = (run_cells.where(F.col("variable").isin("tasmin", "tasmax")).groupBy(*keys, "day")
            .agg(_latest(F.col("variable") == "tasmin").alias("low"),
                 _latest(F.col("variable") == "tasmax").alias("high")))
    mean = (_valid("low") + _valid("high")) / 2 - ZERO_CELSIUS
    return (days.withColumn("mean", mean).where("mean IS NOT NULL").groupBy(*keys)
            .agg(F.count("*").cast("int").alias("n_days"),
                 F.sum(F.greatest(F.col("mean") - base, F.lit(0.0))).alias("degree_days")))


def climate_change_signal(run_cells: DataFrame) -> DataFrame:
    """How far each scenario's mean departs from the same run's historical mean, per cell."""
    current = run_cells.groupBy(*RUN_CELL, "scenario", "year", "day").agg(_latest().alias("cell"))
    means = (current.withColumn("value", _valid("cell")).where("value IS NOT NULL")
             .groupBy(*RUN_CELL, "scenario")
             .agg(F.count("*").alias("n"), F.avg("value").alias("mean")))
    past = means.where("scenario = 'historical'").select(
        *RUN_CELL, F.col("n").alias("n_historical"), F.col("mean").alias("historical_mean"))
    return (means.where("scenario != 'historical'").join(past, list(RUN_CELL))
            .select("model", "scenario", "run", "variable", "y", "x", "n_historical",
                    F.col("n").alias("n_scenario"), "historical_mean",
                    F.col("mean").alias("scenario_mean"),
                    (F.col("mean") - F.col("historical_mean")).alias("change")))
