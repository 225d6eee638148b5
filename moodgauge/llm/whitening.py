"""Whitening of embeddings by shifted CholeskyQR."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.session import stored

COMPONENTS = 16
# Steps per unit to which entries are rounded down, so that their sums are exact.
STEPS = 64
# Passes over the vectors, at most, and how far from orthogonal the last may leave them.
PASSES = 8
TOLERANCE = 1e-10
ROUNDING = np.finfo(float).eps
# Smallest standard deviation, as a part of the largest, that isn't taken for rounding.
RANK = 1e-10


def whiten(vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """Project vectors on their principal components, each scaled to variance 1.

    Returns a row per row of ``vectors`` (``vec_id``, ``embedding``; other
    columns are ignored) and component, numbered from 1 by falling variance:
    ``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``,
    ``explained`` and ``identity_error``.  Entries are first rounded down to
    whole ``steps``.  The components are those of the ``n`` distinct vectors,
    so copies don't weigh more.  ``deviation`` is the exact squared distance
    from n times a vector to the sum of all; ``explained`` is the component's
    share of the variance; ``identity_error`` tells how far the covariance of
    the whitened distinct vectors is from the identity.

    Vectors that are null, empty, or hold nulls, NaN or infinities give no row,
    nor do those of another length than most (the longer on a tie).  Repeated
    rows give repeated results, and a null vec_id stays null.  Directions
    without variance are no components, so a single distinct vector gives none.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
        .where(finite & (F.size("embedding") > 0))
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x * steps)).alias("x")),
        "rounded-vectors",
    )
    length = F.size("x")
    common = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(length == (common["length"] if common else 0))
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    # A row per dimension.
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("total")).orderBy("pos").collect()
    n, total = (sums[0]["n"] if sums else 1), np.array([r["total"] for r in sums], np.int64)
    axes, variance = _principal_axes(fit, n, total)
    used = min(components, len(axes))
    projection = axes[:used].T / np.sqrt(variance[:used])
    explained = variance[:used] / variance.sum() if used else variance
    identity_error = float(np.abs(_gram(fit, lambda x: _centred(x, n, total) @ projection, used) / n - np.eye(used)).max(initial=0))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), len(total))
            deviation = [Decimal(d) for d in ((n * x - total).astype(object) ** 2).sum(axis=1)] if len(x) else []
            repeat = np.repeat(np.arange(len(x)), used)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(repeat)), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))),
                 pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(repeat)),
                 pa.array((_centred(x, n, total) @ projection).ravel()), pa.array(np.tile(explained, len(x)))],
                ["vec_id", "component", "deviation", "whitened", "explained"],
            )

    found = rows.mapInArrow(apply, "vec_id long, component int, deviation decimal(38,0), whitened double, explained double")
    return found.select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(identity_error).alias("identity_error"),
    )


def _principal_axes(fit: DataFrame, n: int, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit principal axes of the centred vectors, a row each, and their variances, largest first.

    Each pass sums up the Gram matrix of the vectors as the factors so far
    leave them, and its Cholesky factor brings them closer to orthogonal.  The
    first matrix is shifted, which keeps it positive when rounding does not.
    The product of all factors is the R of the vectors' QR decomposition, so
    its singular values and vectors are theirs.
    """
    size = len(total)
    factors: list[np.ndarray] = []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        rows = _centred(x, n, total).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows.T

    gram = _gram(fit, orthogonalised, size)
    if not gram.any():
        return np.zeros((0, size)), np.zeros(0)
    while True:
        spread = np.linalg.eigvalsh(gram)
        # Directions without any variance stay at zero in every pass.
        open_ends = np.minimum(np.abs(spread - 1), np.abs(spread)).max()
        if factors and open_ends < TOLERANCE or len(factors) == PASSES:
            break
        factors.append(_triangle(gram, n, shifted=not factors))
        gram = _gram(fit, orthogonalised, size)
    values, vectors = np.linalg.eigh(gram)
    whole = (vectors * np.sqrt(values.clip(0))) @ vectors.T
    for factor in reversed(factors):
        whole = whole @ factor
    _, lengths, axes = np.linalg.svd(whole)
    real = lengths > lengths[0] * RANK
    return axes[real], lengths[real] ** 2 / n


def _triangle(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor, with a shift where it is asked for or needed."""
    size = len(gram)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    shift = 11 * (n * size + size * (size + 1)) * ROUNDING * np.linalg.norm(gram, 2)
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def _gram(fit: DataFrame, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of the outer products of all changed vectors; each task passes on one matrix."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            changed = change(_matrix(batch.column(0)))
            gram += changed.T @ changed
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(gram.ravel())], ["place", "value"])

    gram = np.zeros(size * size)
    for place, value in fit.mapInArrow(apply, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        gram[place] = value
    return gram.reshape(size, size)


def _matrix(column: pa.ListArray, width: int | None = None) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1 if len(column) else width or 0)


def _centred(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """Each vector less the mean, divided only after the exact difference."""
    return (n * x - total) / n
