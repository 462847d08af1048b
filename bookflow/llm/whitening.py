"""Whitening of embeddings: principal components scaled to variance one.

Equal vectors are grouped first, so that the fit sees each of them once, with a weight, and each is
projected once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookflow.config import checkpoint_root

# A vector that more than one in so many rows hold is frequent, so there are fewer of them than this.
FREQUENT = 1000
# Parts that the rows of a frequent vector are spread over when results are joined back.
SPREAD = 64


class Model(NamedTuple):
    """A fit on vectors of one length: total weight, weighted sums, mean, scaled axes, explained shares."""

    n: int
    sums: list[int]
    mean: np.ndarray
    axes: np.ndarray
    explained: list[float | None]


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """A numeric array times ``scale``, rounded down to whole numbers.

    Null for a null array and for one with null, NaN or infinite entries.
    """
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda v: F.floor(v.cast("double") * scale)))


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Matrix, weights and rows for the vectors of each length in each batch."""
    for batch in batches:
        vectors = batch.column("vector")
        lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
            yield (rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length),
                   rows.column("weight").to_numpy(), rows)


def _summed(distinct: DataFrame, parts: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> dict[int, list]:
    """For each vector length, the sum over all batches of the flat arrays ``parts(matrix, weights)``.

    A task adds its batches up; the driver gets one array for each length.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for matrix, weights, _ in _by_length(batches):
            part = parts(matrix, weights)
            length = matrix.shape[1]
            totals[length] = totals[length] + part if length in totals else part
        for length, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([length] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32()),
                                              pa.array(total.tolist(), arrow)], names=["length", "at", "part"])

    arrow = pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64()
    rows = (distinct.mapInArrow(add, f"length int, at int, part {kind}").groupBy("length", "at")
            .agg(F.sum("part").cast(kind).alias("total")).orderBy("length", "at").collect())
    found = {}
    for row in rows:
        found.setdefault(row["length"], []).append(row["total"])
    return found


def _exact_sums(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Total weight and weighted sums of the columns, as Python integers."""
    # Halves of 32 bits leave room for the sums of a batch, unless its weights are huge.
    high, low = matrix >> 32, matrix & 0xFFFFFFFF
    if weights.sum() >= 1 << 31:
        high, low = high.astype(object), low.astype(object)
    sums = [(int(h) << 32) + int(l) for h, l in zip(weights @ high, weights @ low)]
    return np.array([int(weights.sum()), *sums], dtype=object)


def fit(distinct: DataFrame, components: int) -> dict[int, Model]:
    """Models of ``distinct (vector array<bigint>, weight bigint)``, one for each vector length.

    The driver holds a covariance matrix for each length, whatever the number of rows.
    """
    sums = _summed(distinct, _exact_sums, "decimal(38,0)")
    totals = {length: (int(values[0]), [int(v) for v in values[1:]]) for length, values in sums.items()}
    means = {length: np.array([s / n for s in column_sums]) for length, (n, column_sums) in totals.items()}

    def products(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = matrix - means[matrix.shape[1]]
        return ((centred * weights[:, None]).T @ centred)[np.triu_indices(matrix.shape[1])]

    models = {}
    for length, upper in _summed(distinct, products, "double").items():
        n, column_sums = totals[length]
        covariance = np.zeros((length, length))
        covariance[np.triu_indices(length)] = np.array(upper) / n
        values, vectors = np.linalg.eigh(covariance, UPLO="U")
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        trace = float(np.trace(covariance))
        # Components without variance, up to rounding, have no scale.
        varied = values > length * np.finfo(float).eps * trace
        axes = vectors / np.sqrt(np.where(varied, values, np.nan))
        models[length] = Model(n, column_sums, means[length], axes, [v / trace if trace > 0 else None for v in values.tolist()])
    return models


def _project(models: dict[int, Model]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix, _, rows in _by_length(batches):
            model = models[matrix.shape[1]]
            # Wraps around where the result does not fit, which the same sum in doubles shows.
            wrapped = np.array([s & 0xFFFFFFFFFFFFFFFF for s in model.sums], np.uint64).astype(np.int64)
            deviation = ((matrix * np.int64(model.n) - wrapped) ** 2).sum(axis=1)
            centred = matrix - model.mean
            fits = ((centred * model.n) ** 2).sum(axis=1) < 2.0**63
            whitened = centred @ model.axes
            yield pa.RecordBatch.from_arrays(
                [rows.column("digest"), rows.column("copies"), pa.array(np.full(len(matrix), matrix.shape[1], np.int32)),
                 pa.array(deviation, mask=~fits),
                 pa.array([[None if np.isnan(v) else v for v in row] for row in whitened.tolist()], pa.list_(pa.float64()))],
                names=["digest", "copies", "length", "deviation", "whitened"])

    return project


def _identity_errors(projected: DataFrame, components: int, by_copies: bool) -> DataFrame:
    """``(length, identity_error)``: how far the covariance of the whitened vectors is from the identity."""
    weight = F.col("copies") if by_copies else F.lit(1)
    axes = [F.get("whitened", F.lit(i)) for i in range(components)]
    means = projected.groupBy(F.col("length").alias("_length")).agg(
        F.sum(weight).alias("n"), *[(F.sum(a * weight) / F.sum(weight)).alias(f"m{i}") for i, a in enumerate(axes)])
    centred = [a - F.col(f"m{i}") for i, a in enumerate(axes)]
    errors = [F.abs(F.sum(centred[i] * centred[j] * weight) / F.first("n") - float(i == j)) for i in range(components) for j in range(i + 1)]
    error = F.array_max(F.array(*errors))
    return projected.join(means, F.col("length") == F.col("_length")).groupBy("length").agg(error.alias("identity_error"))


def whitened(vectors: DataFrame, components: int = 4, by_copies: bool = False) -> DataFrame:
    """``vectors (vec_id, vector array<bigint>)`` on their first principal components.

    Returns a row per input row and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (weight of the fit), ``deviation`` (sum over the dimensions of ``(n * x - S) ** 2``,
    ``S`` being the weighted sums), ``whitened`` (the centred vector on the component, over the
    component's standard deviation), ``explained`` (share of the variance) and ``identity_error``
    (largest entry of the whitened covariance minus the identity).

    Equal vectors count once in the fit, or as often as they occur with ``by_copies``. Vectors
    of different lengths are fitted apart. Null and empty vectors have no rows; entries must not be
    null (see ``fixed_point``). Components without variance have a null ``whitened``, and a
    ``deviation`` beyond 64 bits is null. Repeated rows each get their result; other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.where(F.size("vector") > 0).select("vec_id", "vector", F.md5(F.to_json("vector")).alias("digest"))
    distinct = vectors.groupBy("vector", "digest").agg(F.count("*").alias("copies"))
    distinct = distinct.withColumn("weight", F.col("copies") if by_copies else F.lit(1).cast("bigint")).checkpoint()
    models = fit(distinct, components)
    projected = distinct.mapInArrow(
        _project(models), "digest string, copies bigint, length int, deviation bigint, whitened array<double>").checkpoint()
    errors = {r["length"]: r["identity_error"] for r in _identity_errors(projected, components, by_copies).collect()}
    fits = vectors.sparkSession.createDataFrame(
        [(length, m.n, m.explained, errors.get(length)) for length, m in models.items()],
        "length int, n bigint, explained array<double>, identity_error double")

    # Rows of frequent vectors are spread over parts, each with its own copy of the result.
    limit = max(1, distinct.agg(F.sum("copies")).first()[0] or 0) / FREQUENT
    frequent = projected.where(F.col("copies") > limit).select("digest", F.lit(SPREAD).alias("parts"))
    spread = (vectors.select("vec_id", "digest").join(F.broadcast(frequent), "digest", "left")
              .withColumn("part", F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("vec_id"), F.lit(SPREAD))).otherwise(0)))
    parts = F.sequence(F.lit(0), F.when(F.col("copies") > limit, SPREAD - 1).otherwise(0)).cast("array<bigint>")
    axes = F.transform("whitened", lambda value, i: F.struct((i + 1).alias("component"), value.alias("whitened"), F.get("explained", i).alias("explained")))
    return (spread.select("vec_id", "digest", "part")
            .join(projected.withColumn("part", F.explode(parts)), ["digest", "part"])
            .join(F.broadcast(fits), "length")
            .select("vec_id", "n", "deviation", "identity_error", F.inline(axes))
            .select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"))
