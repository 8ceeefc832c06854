"""Small NetCDF files cut out of large ones: a box and some days of each request."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.functions.grid import GRID, GridSpec
from climgrid.operators.targets import valid_box_windows
from climgrid.sources.netcdf import Variable, file_of, read_rows
from climgrid.sources.netcdf_reads import UNIT_BYTES, WINDOW, opened, run_units, with_files

SUBSET_SCHEMA = ("read_id bigint, uri string, variable string, n_days int, n_rows int, "
                 "n_cols int, subset binary")


def coordinate(handle, variable: Variable, at: np.ndarray) -> np.ndarray:
    """The stored values of a one-dimensional variable at the given positions."""
    size = variable.dtype.itemsize
    data = b"".join(handle.read_at(size, variable.begin + i * variable.stride)
                    for i in at.tolist())
    return np.frombuffer(data, variable.dtype)


def subset(handle, variables: Sequence[Variable], variable: Variable, window: Sequence[int],
           days: np.ndarray) -> bytes:
    """A file of ``variable`` and its coordinate variables, cut to a window and days."""
    x0, x1, y0, y1 = window
    at = dict(zip(variable.dims, (days, np.arange(y0, y1 + 1), np.arange(x0, x1 + 1)), strict=True))
    parts = []
    for v in variables:
        if v is variable:
            parts.append((v, np.stack([read_rows(handle, v, d, y0, y1)[:, x0:x1 + 1]
                                       for d in days.tolist()])))
        elif v.dims == (v.name,) and v.name in at:
            parts.append((v, coordinate(handle, v, at[v.name])))
    return file_of(parts)


def cut_subsets(requests: DataFrame, objects: DataFrame | None = None, grid: GridSpec = GRID,
                num_partitions: int | None = None) -> DataFrame:
    """One NetCDF file, as bytes, for every box request with a day to read.

    Requests and files are those of ``netcdf_reads.read_files``.  A subset
    holds each requested day of the time axis once, in order, with the names,
    types, attributes and numbers of its source.  Unreadable requests have no
    row.  A subset must fit one value of a table (2 GB).
    """
    windows = valid_box_windows(requests.where("kind = 'box'"), grid)
    size = F.col("n_rows").cast("bigint") * F.col("n_cols") * F.greatest(F.size("days"), F.lit(1)) * 4
    loads = windows.groupBy("uri").agg(F.ceil(F.sum(size) / UNIT_BYTES).alias("pieces"))
    names = ("read_id", *WINDOW, "days")
    days = F.filter("days", lambda d: d.isNotNull()).alias("days")
    units = (windows.join(loads, "uri").where(F.size("days") > 0)
             .withColumn("piece", F.pmod(F.xxhash64("read_id"), F.col("pieces")))
             .groupBy("uri", F.lit(0).alias("part"), "piece")
             .agg(F.collect_list(F.struct("read_id", *WINDOW, days)).alias("reads")))

    def work(uri: str, handle, reads: pd.DataFrame) -> Iterator[pd.DataFrame]:
        variable, variables, reason = opened(handle, grid) if handle else (None, [], "unknown_file")
        for read in () if reason else reads.itertuples():
            wanted = np.unique(np.asarray(read.days, np.int64))
            wanted = wanted[(wanted >= 0) & (wanted < variable.shape[0])]
            if len(wanted):
                window = (read.x0, read.x1, read.y0, read.y1)
                yield pd.DataFrame([{
                    "read_id": read.read_id, "uri": uri, "variable": variable.name,
                    "n_days": len(wanted), "n_rows": read.y1 - read.y0 + 1,
                    "n_cols": read.x1 - read.x0 + 1,
                    "subset": subset(handle, variables, variable, window, wanted)}])

    if objects is None:
        num_partitions = num_partitions or requests.sparkSession.sparkContext.defaultParallelism
    return run_units(with_files(units, objects, num_partitions), work, SUBSET_SCHEMA, names)


def write_subsets(subsets: DataFrame, folder: str) -> DataFrame:
    """Write every subset as ``<read_id>.nc`` into ``folder``: ``read_id, path``.

    The files are written when the result is computed; writing one again
    replaces it by the same content.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base = folder if "://" in folder else "file://" + folder.removeprefix("file:")
        filesystem, root = pafs.FileSystem.from_uri(base)
        filesystem.create_dir(root, recursive=True)
        for frame in frames:
            paths = [f"{root}/{read_id}.nc" for read_id in frame["read_id"]]
            for path, content in zip(paths, frame["subset"], strict=True):
                with filesystem.open_output_stream(path) as out:
                    out.write(content)
            yield pd.DataFrame({"read_id": frame["read_id"], "path": paths})

    return subsets.select("read_id", "subset").mapInPandas(run, "read_id bigint, path string")
