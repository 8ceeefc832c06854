"""Catalogs of the variables in NetCDF files, from the files' own headers.

Files come as bytes in a table or by URI from storage; of the latter only the
header is fetched.  A catalog kept as a table grows by what is new: a file is
read again only when its modification time has changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.sinks import path_exists
from climgrid.sources.netcdf import NC_CHAR, FileBytes, is_complete, open_file, parse_header

SCHEMA = ("uri string, ordinal int, name string, dtype string, dims array<string>, "
          "shape array<int>, attrs array<struct<name:string,value:string>>, units string, "
          "fill_value float, complete boolean, error string")

ARROW = pa.schema([
    ("uri", pa.string()), ("ordinal", pa.int32()), ("name", pa.string()), ("dtype", pa.string()),
    ("dims", pa.list_(pa.string())), ("shape", pa.list_(pa.int32())),
    ("attrs", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))),
    ("units", pa.string()), ("fill_value", pa.float32()), ("complete", pa.bool_()),
    ("error", pa.string())])


def _entries(handle) -> list[dict]:
    """A header's entries; one row with ``error`` if there is none to read."""
    try:
        variables = parse_header(handle)
    except ValueError as error:
        return [{"error": f"{type(error).__name__}: {error}"}]
    complete = is_complete(variables, handle)
    out = []
    for v in variables:
        units = v.attribute("units")
        out.append({
            "ordinal": v.ordinal, "name": v.name, "dtype": v.type_name, "dims": v.dims,
            "shape": v.shape, "attrs": [{"name": a.name, "value": a.text} for a in v.attributes],
            "units": units.text if units and units.kind == NC_CHAR else None,
            "fill_value": v.fill_value, "complete": complete})
    return out or [{}]


def _batch(uri: str, entries: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"uri": uri, **e} for e in entries], schema=ARROW)


def object_headers(objects: DataFrame) -> DataFrame:
    """Header entries of files held as bytes (``uri, content``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, content in zip(*batch.columns, strict=True):
                yield _batch(uri.as_py(), _entries(FileBytes(content.as_py())))

    return objects.select("uri", "content").mapInArrow(run, SCHEMA)


def read_headers(files: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Header entries of every listed file (``uri``), fetched from storage.

    Other content, damaged headers and files that can't be opened give one row
    with ``error``.  The listing is spread over ``num_partitions`` tasks
    (default: the session's parallelism).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("uri").to_pylist():
                try:
                    with open_file(uri) as handle:
                        entries = _entries(handle)
                except OSError as error:
                    entries = [{"error": f"{type(error).__name__}: {error}"}]
                yield _batch(uri, entries)

    n = num_partitions or files.sparkSession.sparkContext.defaultParallelism
    return files.select("uri").distinct().repartition(n, "uri").mapInArrow(run, SCHEMA)


def header_catalog(headers: DataFrame) -> DataFrame:
    """The variables of all readable headers, without the rows that tell of errors."""
    return headers.where(F.col("error").isNull() & F.col("ordinal").isNotNull()).select(
        "uri", "ordinal", "name", "dtype", "dims", "shape", "units", "fill_value", "complete")


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``uri, modified_at, size_bytes`` of all files under a path or pattern; none is opened."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(pattern)
    return found.select(F.col("path").alias("uri"), F.col("modificationTime").alias("modified_at"),
                        F.col("length").alias("size_bytes"))


def update_catalog(files: DataFrame, table: str, num_partitions: int | None = None) -> int:
    """Add the headers of new and changed files to the catalog at ``table``.

    ``files`` lists ``uri, modified_at``.  Files that the catalog has read at
    that time are left alone, unreadable ones included.  Returns how many
    files were read.
    """
    files = files.select("uri", "modified_at").distinct()
    if path_exists(files.sparkSession, table):
        known = files.sparkSession.read.parquet(table).select("uri", "modified_at")
        files = files.join(known, ["uri", "modified_at"], "left_anti")
    fresh = files.groupBy("uri").agg(F.max("modified_at").alias("modified_at")).cache()
    n = fresh.count()
    if n:
        read_headers(fresh, num_partitions).join(fresh, "uri").write.mode("append").parquet(table)
    fresh.unpersist()
    return n


def read_catalog(spark: SparkSession, table: str) -> DataFrame:
    """The current entries of a catalog kept by :func:`update_catalog`."""
    stored = spark.read.parquet(table)
    latest = stored.groupBy("uri").agg(F.max("modified_at").alias("modified_at"))
    return header_catalog(stored.join(latest, ["uri", "modified_at"]))
