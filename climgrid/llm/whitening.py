"""Whitening of embeddings by shifted Cholesky QR over distributed Gram matrices.

Vectors are quantised to whole numbers, so that sums are exact.  The model is
fitted to every distinct vector once.  Its centred rows X are orthogonalised
again and again: a pass over the table gives the Gram matrix of X R^-1, whose
Cholesky factor extends R; a small shift keeps the first factors well defined
for dependent dimensions.  The singular values and vectors of R are then those
of X, found without ever squaring the condition of X.  Only matrices of one
row and column per dimension pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.llm.texts import cut_lineage, summed_rows

STEP = 64
OFFSET = 1_000_000
COMPONENTS = 16
# Most passes that extend R, and how near the identity the Gram matrix ends them.
PASSES = 4
TOLERANCE = 1e-12
# Directions whose spread is below this share of the widest one count as constant.
LEAST_SPREAD = 1e-9


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``scale`` projects centred rows on components of unit variance."""

    n: int
    sums: np.ndarray
    scale: np.ndarray
    explained: np.ndarray

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums) @ self.scale


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n`` as doubles, without losing digits to the common offset."""
    whole, rest = np.divmod(sums, n)
    return (x - whole).astype(np.float64) - rest / n


def quantised(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``: floor(64 c) + 1,000,000 for every entry c of a vector.

    Rows whose vector is null, empty or holds a null, NaN or infinite entry are
    left out, and so are entries too large for a 32-bit number.
    """
    limit = F.lit(float(2 ** 31 - 1 - OFFSET) / STEP)
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < limit))
    x = F.transform(vector, lambda c: (F.floor(c.cast("double") * STEP) + OFFSET).cast("int"))
    return embeddings.where((F.size(vector) > 0) & usable).select("vec_id", x.alias("x"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the matrix ``of`` gives for each batch of vectors.

    Every task adds up its own rows first.
    """
    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                part = of(_matrix(frame["x"]))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"row": np.arange(len(total), dtype=np.int32), "sums": list(total)})

    return summed_rows(rows.select("x").mapInPandas(partial, f"row int, sums array<{kind}>"))


def _factor(gram: np.ndarray) -> np.ndarray:
    """Upper Cholesky factor of ``gram``, shifted just enough to exist."""
    shift = 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * np.finfo(float).eps * np.trace(gram))


def fit(rows: DataFrame, components: int = COMPONENTS) -> tuple[Whitening, float] | None:
    """The transform fitted to the distinct vectors of ``rows`` and its identity error.

    The error is the largest entry by which the covariance of the whitened
    vectors departs from the identity, measured over the table.  Returns None
    for an empty table.  Vectors must have one length.
    """
    distinct = cut_lineage(rows.select("x").distinct())
    if distinct.select(F.size("x").alias("n")).distinct().count() > 1:
        raise ValueError("vectors differ in length")
    totals = _summed(distinct, lambda x: np.vstack([x.sum(axis=0), np.full(x.shape[1], len(x))]),
                     "bigint")
    if not len(totals):
        return None
    sums, n = totals[0], int(totals[1, 0])

    def gram(transform: np.ndarray) -> np.ndarray:
        def of(x: np.ndarray) -> np.ndarray:
            q = _centred(x, n, sums) @ transform
            return q.T @ q
        return _summed(distinct, of, "double")

    unit = r = np.eye(len(sums))
    g = gram(r)
    trace = np.trace(g)
    if not trace:
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0)), 0.0
    for _ in range(PASSES):
        r = _factor(g) @ r
        g = gram(np.linalg.inv(r))
        if np.abs(g - unit).max() < TOLERANCE:
            break
    # X^T X = R^T G R, where G still differs from the identity for dependent dimensions.
    values, vectors = np.linalg.eigh(g)
    _, spread, axes = np.linalg.svd(np.sqrt(values.clip(0))[:, None] * vectors.T @ r)
    kept = int((spread[:components] > LEAST_SPREAD * spread[0]).sum())
    scale = axes[:kept].T * (np.sqrt(n) / spread[:kept])
    error = float(np.abs(gram(scale) / n - np.eye(kept)).max())
    return Whitening(n, sums, scale, spread[:kept] ** 2 / trace), error


def _deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Exact sums of (n x - S)^2; None where one exceeds 64 bits."""
    away = model.n * x - model.sums
    exact = (away ** 2).sum(axis=1)
    fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63
    return [d if f else None for d, f in zip(exact.tolist(), fits.tolist(), strict=True)]


def whiten(embeddings: DataFrame, vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable vector, one row per component.

    ``vec_id, component`` (from 1, widest spread first), ``n`` (distinct vectors
    the model was fitted to), ``deviation`` (exact; null beyond 64 bits),
    ``whitened, explained`` (the component's share of all variance) and
    ``identity_error``.  Repeated rows and ids keep a result each.  Vectors that
    :func:`quantised` leaves out have no rows, directions without spread no
    component, and an empty table gives an empty result.
    """
    rows = quantised(embeddings, vector)
    fitted = fit(rows, components)
    model, error = fitted or (Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0)),
                              0.0)

    @F.pandas_udf("deviation bigint, whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        if not len(x):
            return pd.DataFrame({"deviation": [], "whitened": []})
        values = _matrix(x)
        return pd.DataFrame({"deviation": pd.array(_deviations(values, model), "Int64"),
                             "whitened": list(model.whiten(values))})

    placed = rows.select("vec_id", project("x").alias("found")).select(
        "vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(v)) for v in model.explained]).cast("array<double>")
    return placed.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
        "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))
