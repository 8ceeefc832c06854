"""Incremental runs of submitted requests, batch after batch, each request once.

Requests are taken in ``submitted_at`` order, a batch of whole
``submitted_at`` values at a time, so requests submitted together are
never split.  A run validates its batch with ``run_requests``, quarantines
the rejected requests with their reason, appends the outputs of the
accepted ones by kind and only then commits.  The next run resumes after the
latest committed ``submitted_at``, so a stop at any point takes no request
twice and skips none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.operators import extraction
from climgrid.operators.requests import run_requests
from climgrid.streaming.store import append_batch, commit, read_table

STATUS = "status"
QUARANTINE = "quarantine"

# A batch reads the archive's cells once per kind of request, however few it
# holds.  So a long backlog is taken in this many batches, not in ever more.
BATCHES = 4
LEAST_BATCH = 1000


def _next_batch(requests: DataFrame, done: DataFrame | None, after, batch_size: int):
    """Requests not taken yet, up to ``batch_size`` submission times; None if there are none.

    A request may arrive with the time of the last run's newest one, so that
    time is looked at again, without the requests already taken.
    """
    pending = requests
    if after is not None:
        taken = done.where(F.col("submitted_at") == F.lit(after)).select("request_id")
        pending = requests.where(F.col("submitted_at") >= F.lit(after)).join(
            taken, "request_id", "left_anti")
    bound = (pending.select("submitted_at").distinct().orderBy("submitted_at").limit(batch_size)
             .agg(F.max("submitted_at")).first()[0])
    return None if bound is None else pending.where(F.col("submitted_at") <= F.lit(bound))


def _outputs(accepted: DataFrame, boxes: DataFrame, sites: DataFrame,
             cells: DataFrame) -> dict[str, DataFrame]:
    return {
        "box": extraction.box_tiles(accepted, boxes, cells),
        "point": extraction.point_series(accepted, sites, cells),
        "slice": extraction.day_slices(accepted, boxes, cells),
        "display": extraction.display_tiles(accepted, boxes, cells),
    }


def run_request_batches(spark: SparkSession, store: str, requests: DataFrame,
                        files: DataFrame, variables: DataFrame, boxes: DataFrame,
                        sites: DataFrame, cells: DataFrame, batch_size: int | None = None,
                        max_batches: int | None = None) -> int:
    """Run pending requests batch by batch; returns the number of batches run.

    A batch holds ``batch_size`` submission times; without it ``LEAST_BATCH``,
    or a share of all of them that takes the whole table in ``BATCHES``.
    """
    if batch_size is None:
        times = requests.select("submitted_at").distinct().count()
        batch_size = max(LEAST_BATCH, -(-times // BATCHES))
    runs = 0
    while max_batches is None or runs < max_batches:
        done = read_table(spark, store, STATUS)
        after, last = None, -1
        if done is not None:
            top = done.agg(F.max("submitted_at"), F.max("batch")).first()
            after, last = top[0], top[1]
        batch = _next_batch(requests, done, after, batch_size)
        if batch is None:
            break
        batch_id, attempt = last + 1, "a" + uuid.uuid4().hex
        batch = batch.cache()
        status = (run_requests(batch, files, variables, boxes, sites)
                  .join(batch.select("request_id", "submitted_at"), "request_id")).cache()
        append_batch(status, store, STATUS, batch_id, attempt)
        append_batch(status.where(F.col("status") == "rejected")
                     .join(batch.drop("kind"), ["request_id", "submitted_at"]),
                     store, QUARANTINE, batch_id, attempt)
        accepted = batch.join(status.where(F.col("status") == "ok").select("request_id"),
                              "request_id", "left_semi")
        for kind, out in _outputs(accepted, boxes, sites, cells).items():
            append_batch(out, store, f"output_{kind}", batch_id, attempt)
        commit(spark, store, batch_id, attempt)
        status.unpersist()
        batch.unpersist()
        runs += 1
    return runs


def request_status(spark: SparkSession, store: str) -> DataFrame:
    """Every request taken so far with its status and first reason."""
    done = read_table(spark, store, STATUS)
    if done is None:
        return spark.createDataFrame(
            [], "request_id long, kind string, status string, reason string")
    return done.select("request_id", "kind", "status", "reason")


def request_outputs(spark: SparkSession, store: str, kind: str) -> DataFrame | None:
    """The appended outputs of accepted requests of one kind."""
    return read_table(spark, store, f"output_{kind}")
