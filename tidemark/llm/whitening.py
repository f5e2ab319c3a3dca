"""Whitening of embedding vectors: uncorrelated components of unit variance.

Vectors are whole numbers (embeddings on a grid), so equal ones are equal exactly
and sums have no rounding.  Equal vectors form a group.  Each group counts once in
the fit, or as often as it occurs, and is whitened once; rows take their group's
result.  Every task sums the products of its own centred vectors, one matrix product
for each batch, and the sums are added up row by row of the matrix.  The driver holds
one matrix of a vector's length squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import join_groups
from tidemark.session import stored

GROUP = ["_low", "_high"]
FLAT = 1e-12             # share of all variance below which a component is rounding noise
LARGEST = float(2**63)


@dataclass
class Whitening:
    """``n`` vectors with sums ``sums``; unit ``directions`` in columns with their
    ``variances``, falling; ``total`` is the variance over all directions."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float


def whiten(rows: DataFrame, keys: list[str], vector: str = "vector", components: int = 16,
           weighted: bool = False) -> tuple[DataFrame, Whitening | None, float]:
    """Whiten the column ``vector`` (an array of longs) of ``rows``.

    Returns ``keys``, ``deviation`` and ``whitened`` for each row, the fit, and the
    largest entry by which the covariance of the whitened vectors differs from the
    identity.  ``deviation`` is the squared distance from the mean times the square
    of the number of vectors, exactly, or null if that exceeds a long.

    Each distinct vector counts once in the fit, or as often as it occurs if
    ``weighted``.  Rows are left out if their vector is null, empty or holds a null,
    or is not as long as most (of equally many, the longer ones stay).  Components
    without variance are left out too; without any, ``whitened`` is empty.  Without rows
    there is no fit, and the result is empty.  Keys may be null or repeated.
    """
    usable = rows.select(*keys, rows[vector].alias("_vector")) \
        .where("size(_vector) > 0 and not exists(_vector, x -> x is null)")
    digests = [F.xxhash64("_vector").alias(GROUP[0]), F.xxhash64(F.lit(1), "_vector").alias(GROUP[1])]
    groups = stored(usable.groupBy(*digests).agg(F.first("_vector").alias("vector"),
                                                 F.count("*").alias("copies")), "vectors")
    sizes = groups.groupBy(F.size("vector").alias("size")).agg(F.sum("copies").alias("n")) \
        .orderBy(F.desc("n"), F.desc("size")).first()
    if sizes is None:
        return _result(usable.select(*keys, *digests), keys, groups.select(
            *GROUP, "copies", F.lit(None).cast("long").alias("deviation"),
            F.array().cast("array<double>").alias("whitened"))), None, 0.0
    groups = groups.where(F.size("vector") == sizes["size"])
    fit = fit_whitening(groups, sizes["size"], components, weighted)
    done = stored(groups.mapInArrow(_apply(fit), "_low long, _high long, copies long, deviation long, "
                                                 "whitened array<double>"), "whitened")
    error = _identity_error(done, fit, weighted)
    return _result(usable.select(*keys, *digests), keys, done), fit, error


def _result(rows: DataFrame, keys: list[str], groups: DataFrame) -> DataFrame:
    return join_groups(rows, groups, GROUP, "copies").select(*keys, "deviation", "whitened")


def fit_whitening(groups: DataFrame, size: int, components: int = 16, weighted: bool = False) -> Whitening:
    """Fit to ``groups (vector, copies)``, whose vectors all have ``size`` entries."""
    def sums(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return np.append(weight @ x, weight.sum())[None, :]

    total = _added(groups, "vector", weighted, sums, np.int64)[0]
    n, total = int(total[-1]), total[:-1]
    covariance = _covariance(groups, "vector", weighted, *_centre(n, total), n)
    variances, directions = np.linalg.eigh(covariance)
    kept = np.flatnonzero(variances > FLAT * max(variances.sum(), 0))[::-1][:components]
    return Whitening(n, total, directions[:, kept], variances[kept], float(np.trace(covariance)))


def _centre(n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean as a whole number and the rest, so that taking it away keeps all digits."""
    whole = np.floor_divide(sums, n)
    return whole, (sums - whole * n) / n


def _covariance(groups: DataFrame, column: str, weighted: bool, whole: np.ndarray, rest: np.ndarray,
                n: int) -> np.ndarray:
    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = (x - whole) - rest
        return (centred * weight[:, None]).T @ centred

    return _added(groups, column, weighted, products, np.float64) / n


def _identity_error(done: DataFrame, fit: Whitening, weighted: bool) -> float:
    """Measured on the whitened vectors themselves."""
    size = len(fit.variances)
    if not size:
        return 0.0
    mean = _added(done, "whitened", weighted, lambda x, weight: (weight @ x)[None, :], np.float64)[0] / fit.n
    spread = _covariance(done, "whitened", weighted, mean, np.zeros(size), fit.n)
    return float(np.abs(spread - np.eye(size)).max())


def _vectors(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _added(groups: DataFrame, column: str, weighted: bool,
           part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum over all batches of the matrix ``part(vectors, weights)``.

    A task sends one row for each row of its matrix; equal rows of all tasks meet.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                copies = batch.column(1).to_numpy()
                found = part(_vectors(batch.column(0), batch.num_rows),
                             copies if weighted else np.ones_like(copies))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()),
                 pa.array([row.astype(kind).tobytes() for row in total], pa.binary())], ["i", "row"])

    def add(table: pa.Table) -> pa.Table:
        row = sum(np.frombuffer(r.as_buffer(), kind) for r in table.column("row"))
        return pa.table({"i": table.column("i")[:1], "row": pa.array([row.tobytes()], pa.binary())})

    schema = "i int, row binary"
    rows = groups.select(column, "copies").mapInArrow(partial, schema) \
        .groupBy("i").applyInArrow(add, schema).collect()
    return np.stack([np.frombuffer(r["row"], kind) for r in sorted(rows)])


def _apply(fit: Whitening):
    whole, rest = _centre(fit.n, fit.sums)
    scaled = fit.directions / np.sqrt(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            steps = _vectors(batch.column(2), rows) - whole
            apart = fit.n * steps - (fit.sums - fit.n * whole)
            size = ((fit.n * steps.astype(float)) ** 2).sum(axis=1)
            white = (steps - rest) @ scaled
            offsets = np.arange(rows + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3),
                 pa.array((apart ** 2).sum(axis=1), mask=size >= LARGEST / 2),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))],
                ["_low", "_high", "copies", "deviation", "whitened"])
    return run
