"""Whitening of embeddings: leading components with unit variance and no correlation.

The leading eigenvalues of the covariance are found by slicing its spectrum. In an LDL^T
factorisation of the covariance less a shift, the positive pivots count the eigenvalues above
the shift. Halving an interval by these counts isolates each leading eigenvalue, Rayleigh
quotient iteration then converges to it within a few steps, and counts on either side certify
that it has the number it should.

Vectors are rounded to multiples of a step first, so that the sums behind the covariance are
sums of whole numbers, which come out the same in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import documents, store

COMPONENTS = 4
# Steps in one unit of an embedding's entries.
SCALE = 256


def positive_pivots(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are positive, by its LDL^T factorisation.

    A pivot is one entry of the diagonal or, where none near is large enough to keep the rest
    from growing, two rows at once. Such a pair has one eigenvalue of either sign.
    """
    a, count, bound = matrix.copy(), 0, (1 + 17**0.5) / 8

    def swap(i: int, j: int) -> None:
        a[[i, j]] = a[[j, i]]
        a[:, [i, j]] = a[:, [j, i]]

    while len(a):
        width, beside = 1, np.abs(a[1:, 0])
        if beside.any():
            r = int(beside.argmax()) + 1
            most = beside[r - 1]
            others = max(np.abs(a[r, :r]).max(), np.abs(a[r, r + 1 :]).max(initial=0))
            if abs(a[0, 0]) < bound * most and abs(a[0, 0]) * others < bound * most**2:
                if abs(a[r, r]) >= bound * others:
                    swap(0, r)
                else:
                    swap(1, r)
                    width = 2
        if width == 2:
            count += 1
            a = a[2:, 2:] - a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
        else:
            count += int(a[0, 0] > 0)
            a = a[1:, 1:] - np.outer(a[1:, 0], a[0, 1:] / a[0, 0]) if a[0, 0] else a[1:, 1:]
    return count


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues within rounding errors of zero are left out. Equal eigenvalues get orthogonal
    eigenvectors.
    """
    size = len(matrix)
    # No eigenvalue is above the largest sum of a row.
    top = float(np.abs(matrix).sum(1).max()) if size else 0.0
    smallest = 1e-14 * size * top
    values, vectors = np.empty(0), np.empty((size, 0))

    def above(shift: float) -> int:
        return positive_pivots(matrix - shift * np.eye(size))

    positive = above(smallest) if top else 0
    draw = np.random.default_rng(7)
    high, over_high = top * (1 + 1e-9), 0
    for k in range(min(count, positive)):
        low, over_low = smallest, positive
        while True:
            close = high - low <= 1e-13 * top
            if close or (over_high == k and over_low == k + 1 and high - low < 0.01 * high):
                value, vector = refine(matrix, (low + high) / 2, vectors, draw.standard_normal(size))
                margin = 1e-12 * top
                if close or (above(value + margin) <= k < above(value - margin)):
                    break
            middle = (low + high) / 2
            if (over := above(middle)) > k:
                low, over_low = middle, over
            else:
                high, over_high = middle, over
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
        if over_low == k + 1:  # the next one is below
            high, over_high = low, over_low
    return values, vectors


def refine(matrix: np.ndarray, value: float, others: np.ndarray, vector: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from an approximate eigenvalue, at right angles to the `others`."""

    def step(shift: float, v: np.ndarray) -> np.ndarray:
        try:
            v = np.linalg.solve(matrix - shift * np.eye(len(v)), v)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            v = np.linalg.solve(matrix - (shift + 1e-15 * np.linalg.norm(matrix)) * np.eye(len(v)), v)
        for _ in range(2):
            v = v - others @ (others.T @ v)
            v = v / np.linalg.norm(v)
        return v

    for _ in range(3):  # with a fixed shift first, so that the nearest eigenvalue is the one that is found
        vector = step(value, vector)
    for _ in range(10):
        before, value = value, float(vector @ matrix @ vector)
        if abs(value - before) <= 1e-15 * abs(value):
            break
        vector = step(value, vector)
    return float(vector @ matrix @ vector), vector


def whole_numbers(embeddings: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """`id` and `x`, the vector in whole steps, of each row whose vector has only finite entries."""
    entry = F.col(vector_col)
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(entry, lambda c: F.floor(c.cast("double") * scale))
    return embeddings.where(entry.isNotNull() & finite).select(F.col(id_col).alias("id"), steps.alias("x"))


def summed(rows: DataFrame, width: int, measure) -> np.ndarray:
    """The sum over all vectors of `measure`, which turns a matrix of vectors into `width` numbers.

    Each task sends one number per place, and the places are summed apart from each other.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width)
        for batch in batches:
            if len(batch):
                total += measure(np.stack(batch["x"]).astype(float))
        yield pd.DataFrame({"place": np.arange(width), "value": total})

    result = np.zeros(width)
    for place, value in rows.select("x").mapInPandas(partial, "place INT, value DOUBLE").groupBy("place").sum("value").collect():
        result[place] = value
    return result


def whiten(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS, scale: float = SCALE
) -> DataFrame:
    """One row per vector: its id, `x`, `whitened` and what the components were fitted on.

    Entries are rounded down to whole steps of 1 / `scale` (`x`), and components are fitted on
    the distinct vectors. `whitened` has up to `components` values, in the order of falling
    variance; together they have the identity as covariance. The same on every row: `n` (distinct
    vectors), `sums` (of their entries), `explained` (each component's share of the variance) and
    `identity_error` (by how much the covariance of the whitened values misses the identity).

    Rows whose vector is null or has an entry that is null or not finite are left out. Vectors of
    unequal length are an error. A component without variance is left out, so equal vectors alone
    have no whitened values. Repeated rows each get a row. Other columns are not read. An empty
    table gives an empty result. One covariance, of the square of the vectors' length, comes to
    the driver.
    """
    rows = store(whole_numbers(embeddings, id_col, vector_col, scale), "whole-vectors")
    distinct = store(rows.select("x").distinct(), "distinct-vectors")
    n, shortest, longest = distinct.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    size = longest or 0
    if n and shortest != longest:
        raise ValueError(f"vectors have from {shortest} to {longest} entries; all must have the same number")

    added = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect() if size else []
    sums = np.zeros(size, np.int64)
    for place, value in added:
        sums[place] = value
    mean = sums / max(n, 1)
    # Whole numbers near the mean are taken off before multiplying, what they miss of it afterwards.
    centre = np.rint(mean)
    products = summed(distinct, size * size, lambda x: ((x - centre).T @ (x - centre)).ravel()).reshape(size, size)
    covariance = products / max(n, 1) - np.outer(mean - centre, mean - centre)
    values, vectors = leading_eigenpairs(covariance, components)
    found = len(values)
    project = vectors / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ project
        return np.concatenate([(white.T @ white).ravel(), white.sum(0)])

    checked = summed(distinct, found * found + found, moments) / max(n, 1)
    means = checked[found * found :]
    error = np.abs(checked[: found * found].reshape(found, found) - np.outer(means, means) - np.eye(found)).max(initial=0.0)

    @F.pandas_udf("array<double>")
    def whitened(x: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(x).astype(float) - mean) @ project) if len(x) else [], dtype=object)

    return rows.select(
        F.col("id").alias(id_col), "x", whitened("x").alias("whitened"), F.lit(n).cast("long").alias("n"),
        F.array(*[F.lit(int(s)) for s in sums]).cast("array<long>").alias("sums"),
        F.array(*[F.lit(float(v)) for v in values / covariance.trace()] if found else []).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding by its leading components, one row each, with its distance from the mean.

    `deviation` is the squared distance from the mean times the square of `n`, a whole number; it
    is null where it passes 64 bits.
    """
    found = whiten(documents(spark, data_dir, "embeddings"))
    away = F.zip_with("x", "sums", lambda x, s: F.try_subtract(F.try_multiply("n", x), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    rows = found.withColumn("deviation", deviation)
    return rows.select(
        "vec_id", "n", "deviation", "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "found")
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation",
        F.col("found.whitened").alias("whitened"), F.col("found.explained").alias("explained"), "identity_error")
