"""Writing results as Parquet tables that reruns leave unchanged.

Results are appended, never rewritten: before appending, rows already in
the table under the same key are dropped from the new rows, so running a
job twice on the same input adds nothing and a re-delivered batch does not
double.  Nothing already written is removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.operators.cells import CELL_KEY


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the session's file systems hold anything at ``path``."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hpath)


def append_new_rows(df: DataFrame, path: str, key: Sequence[str],
                    partition_by: Sequence[str] = ()) -> None:
    """Append the rows of ``df`` whose ``key`` the table at ``path`` lacks."""
    fresh = df
    if path_exists(df.sparkSession, path):
        stored = df.sparkSession.read.parquet(path).select(*key)
        fresh = df.join(stored, list(key), "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ingest_into(cells: DataFrame, variables: DataFrame, table: str, quarantine: str) -> None:
    """Ingest stored cells: accepted current cells to ``table``, rejects to ``quarantine``.

    The table is partitioned by variable and year; the quarantine keeps each
    rejected current cell with its reason.  Rerunning on the same input adds
    no rows to either.
    """
    from climgrid.operators.quality import checked_current_cells

    checked = checked_current_cells(cells, variables).cache()
    key = ("uri", "variable", "day", "y", "x", "loaded_at", "raw")
    accepted = checked.where("reason IS NULL").select(
        "uri", "variable", "day", "y", "x", "raw", "fill_value", "value", "year", "loaded_at")
    append_new_rows(accepted, table, key, ("variable", "year"))
    rejected = checked.where("reason IS NOT NULL").select(
        "uri", "variable", "day", "y", "x", "raw", "fill_value", "loaded_at", "reason")
    append_new_rows(rejected, quarantine, key)
    checked.unpersist()


def read_ingested(spark, table: str, quarantine: str) -> DataFrame:
    """One row per cell whose latest delivery was accepted.

    Both tables keep every delivery they were given.  A newer one replaces an
    older one here, and a cell that is later rejected disappears.
    """
    accepted = spark.read.parquet(table).withColumn("reason", F.lit(None).cast("string"))
    every = accepted.unionByName(spark.read.parquet(quarantine), allowMissingColumns=True)
    values = [c for c in accepted.columns if c not in CELL_KEY]
    first = ("loaded_at", "raw", "fill_value")
    latest = F.max(F.struct(*first, *[c for c in values if c not in first])).alias("latest")
    return (every.groupBy(*CELL_KEY).agg(latest).where("latest.reason IS NULL")
            .select(*CELL_KEY, *[F.col("latest")[c].alias(c) for c in values if c != "reason"]))


def merge_cells(batch: DataFrame, table: str) -> None:
    """Merge delivered cells into the versioned cell table at ``table``, in place.

    Only versions the table lacks are appended, so a batch applied twice
    changes nothing; :func:`read_merged_cells` gives one row per key.
    """
    from climgrid.operators.quality import new_versions

    existing = batch.sparkSession.read.parquet(table) if path_exists(batch.sparkSession, table) else None
    new_versions(batch, existing).write.mode("append").partitionBy("variable").parquet(table)


def read_merged_cells(spark, table: str) -> DataFrame:
    """The current row and version count of every key of a merged cell table."""
    from climgrid.operators.quality import resolve_versions

    return resolve_versions(spark.read.parquet(table))
