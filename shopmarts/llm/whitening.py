"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Whitened vectors have mean zero, variance one in every direction and no
correlation.  The directions are the right singular vectors of the table of
centred vectors X.  Starting from one direction v, products Xv and X'u
alternate, each result made orthogonal to all before it; in the two bases
that grow this way X is a small matrix with two diagonals, and the singular
values and vectors of that matrix give the components and their deviations.

Both products of a step take one pass over the table.  A left vector u has one
entry per embedding and is never stored: it is kept as the direction w with
u = Xw, so all that leaves a task is one number per dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.sources.workspace import cut_lineage, discard

#: Tasks per pass; each sends one small array to the driver.
MOST_TASKS = 10_000
#: Singular values are roots of sums of squares; below this share of the largest one they are rounding.
ROUNDING = 1e-7
#: Centring leaves this share of the mean in every entry.
CENTRING = 1e-14


@dataclass(frozen=True)
class Whitening:
    """``components``: unit directions, one per row, by falling variance;
    ``error``: the largest difference between the whitened vectors'
    covariance and the identity."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self.sums / max(1, self.count)
        return centred @ self.components.T / np.sqrt(self.variances)


def usable(column: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    whole = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & (F.size(column) > 0), F.lit(False))


def _blocks(vectors: DataFrame, column: str) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"block": [np.stack(batch["vector"]).astype(np.float64).tobytes()]})

    return vectors.select(F.col(column).cast("array<double>").alias("vector")).mapInPandas(run, "block binary")


def _summed(blocks: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``work`` over all blocks, which are tables of ``width`` columns."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for block in batch["block"]:
                part = work(np.frombuffer(block).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"total": [total]})

    return np.sum(np.stack(blocks.coalesce(MOST_TASKS).mapInPandas(run, "total array<double>").toPandas()["total"]), axis=0)


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):  # once more removes what rounding left
        vector = vector - basis.T @ (basis @ vector)
    return vector


def bidiagonalize(square: Callable[[np.ndarray], np.ndarray], width: int, steps: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(right basis, bidiagonal matrix) of a table X after ``steps`` steps.

    ``square`` takes a direction c to X'(Xc).  Where the products stay in the
    space already spanned, a new random direction goes on.
    """
    rng = np.random.default_rng(seed)
    rights, lefts, images = np.zeros((steps, width)), np.zeros((steps, width)), np.zeros((steps, width))
    small, scale = np.zeros((steps, steps)), 0.0
    right, link = rng.standard_normal(width), 0.0
    right /= np.linalg.norm(right)
    for k in range(steps):
        rights[k] = right
        left = right - link * lefts[k - 1] if k else right
        image = square(left)
        for _ in range(2):  # orthogonal to all left vectors before, by their images
            along = lefts[:k] @ image
            left, image = left - along @ lefts[:k], image - along @ images[:k]
        length = np.sqrt(max(0.0, left @ image))
        scale = max(scale, length)
        if length > ROUNDING * scale:
            small[k, k], lefts[k], images[k] = length, left / length, image / length
        if k + 1 == steps:
            break
        right = _orthogonal(images[k] - small[k, k] * right, rights[: k + 1])
        link = np.linalg.norm(right)
        if link <= ROUNDING * scale:
            right, link = _orthogonal(rng.standard_normal(width), rights[: k + 1]), 0.0
        right = right / np.linalg.norm(right)
        small[k, k + 1] = link
    return rights, small


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32, steps: int | None = None) -> Whitening:
    """Find up to ``components`` directions of the usable vectors in ``column``.

    Vectors that are null, empty or hold a null or non-finite entry are left
    out, as are those of another length than most (of the longest such length
    on a tie).  Directions without variance are no components, so equal
    vectors, or none, give none.  ``steps`` is the number of passes over the
    vectors; by default one per dimension, which makes the result exact to
    rounding.  Fewer, at least twice ``components``, approximate the
    leading directions of very wide vectors.
    """
    good = vectors.filter(usable(column))
    widths = good.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    width, count = widths
    blocks = cut_lineage(_blocks(good.filter(F.size(column) == width), column))
    sums = _summed(blocks, width, lambda x: x.sum(axis=0))
    mean = sums / count

    def square(c: np.ndarray) -> np.ndarray:
        def both_products(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred @ c) @ centred

        return _summed(blocks, width, both_products)

    spread = float(_summed(blocks, width, lambda x: np.array([((x - mean) ** 2).sum()]))[0])
    rights, small = bidiagonalize(square, width, min(width, steps or width))
    _, deviations, turned = np.linalg.svd(small)
    kept = (deviations > max(ROUNDING * deviations[0], CENTRING * np.abs(mean).max() * np.sqrt(count)))[:components]
    axes, variances = (turned @ rights)[:components][kept], deviations[:components][kept] ** 2 / count
    found = Whitening(count, sums, axes, variances, spread / count, 0.0)

    def moments(x: np.ndarray) -> np.ndarray:
        white = found.apply(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    error = 0.0
    if len(axes):
        total = _summed(blocks, width, moments) / count
        first, second = total[: len(axes)], total[len(axes) :].reshape(len(axes), -1)
        error = float(np.abs(second - np.outer(first, first) - np.eye(len(axes))).max())
    discard(blocks)
    return Whitening(count, sums, axes, variances, spread / count, error)


def whiten(vectors: DataFrame, found: Whitening, column: str = "embedding") -> DataFrame:
    """``vectors`` with whitened coordinates in ``column``, one per component; all
    other columns stay.  Vectors that the fit leaves out become null."""
    width = len(found.sums)

    @F.pandas_udf("array<double>")
    def coordinates(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            result = pd.Series([None] * len(batch), dtype=object)
            there = np.flatnonzero(batch.notna().to_numpy())
            if len(there):
                for row, white in zip(there, found.apply(np.stack(batch.iloc[there]))):
                    result.iat[row] = white
            yield result

    good = usable(column) & (F.size(column) == width)
    return vectors.withColumn(column, coordinates(F.when(good, F.col(column).cast("array<double>"))))
