"""Jobs over an archive folder: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds the archive's Parquet tables (see ``climgrid.sources``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from climgrid.plans import (catalog, extraction, quality, rasters
                            )

MODULES = (catalog, extraction, quality, rasters,)


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job called ``name`` in any of the plan modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
