"""Session settings the jobs rely on.

Jobs that cut lineage (checkpointed pyramid levels, streaming state and the
tables streams merge into) write under ``spark.checkpoint.dir``, a folder
shared by the cluster.  The cluster names it in its configuration; only a
session that names none (a local run) gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_KEY, None)
    if found:
        return found
    try:
        return spark.conf.get(CHECKPOINT_KEY)
    except Exception:
        return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the context.

    A session without one must be local (a cluster would lose state kept on
    one machine); it gets a fresh folder, and asking a cluster session
    without a setting raises.  Spark extends the folder it is given by a name
    of its own, so a context that has one keeps it.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    found = checkpoint_dir(spark)
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        found = tempfile.mkdtemp(prefix="climgrid-checkpoints-")
    spark.sparkContext.setCheckpointDir(found)
    return spark.sparkContext.getCheckpointDir()
