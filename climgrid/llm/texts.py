"""Helpers the text operators share: chunked batches, row identity, checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.session import require_checkpoint_dir

# Characters of text that one task turns into Python objects at a time.
CHUNK_CHARS = 1_000_000

# Largest table, in bytes of its rows as JSON, that is sent whole to every task.
BROADCAST_BYTES = 32_000_000


def chunks(frames: Iterator[pd.DataFrame], column: str = "text",
           max_chars: int = CHUNK_CHARS) -> Iterator[pd.DataFrame]:
    """Cut batches into runs of rows with about ``max_chars`` characters each.

    A longer single text makes a run of its own; nulls become empty texts.
    """
    for frame in frames:
        if frame.empty:
            continue
        frame = frame.assign(**{column: frame[column].fillna("")}).reset_index(drop=True)
        ends = np.cumsum(frame[column].str.len().to_numpy(np.int64))
        run = (ends - 1).clip(0) // max_chars
        for start, stop in _runs(run):
            yield frame.iloc[start:stop].reset_index(drop=True)


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = np.flatnonzero(np.diff(values)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)], strict=True)


def words(text: str) -> list[bytes]:
    """The words of a text in UTF-8: runs of anything but ASCII white space."""
    return text.encode().split()


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``start .. start + length - 1`` of every row, one after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def row_identity(*columns: str | Column) -> Column:
    """A 128-bit key of a row's values, nulls told apart from empty texts.

    Rows with equal values share it, so repeated rows get the same result.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in columns]
    text = F.concat_ws("\x01", *[F.coalesce(F.concat(F.lit("="), p.cast("string")), F.lit("-"))
                                 for p in parts])
    return F.unhex(F.md5(text))


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder."""
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast if its rows measure at most ``max_bytes``.

    Beyond that it is joined by shuffle.  Measuring reads ``df`` once, so pass
    a checkpointed or otherwise cheap table.
    """
    size = df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def summed_rows(parts: DataFrame) -> np.ndarray:
    """The sum of the matrices that tasks give row by row (``row int, sums array``).

    Rows are added up on the executors, so the driver gets a single matrix.
    """
    schema = parts.schema
    dtype = np.int64 if "bigint" in schema["sums"].dataType.simpleString() else np.float64

    def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for row, sums in zip(frame["row"], frame["sums"], strict=True):
                total[row] = total[row] + sums if row in total else np.array(sums, dtype)
        if total:
            yield pd.DataFrame({"row": list(total), "sums": list(total.values())})

    found = parts.repartition("row").mapInPandas(combine, schema).collect()
    return np.array([r.sums for r in sorted(found, key=lambda r: r.row)], dtype)
