"""Whitening of embeddings: uncorrelated components of equal variance, the strongest first.

The covariance matrix is never formed, since squaring the data would lose half the digits.
Every task reduces its centred rows, block by block, to one small triangular factor (QR);
the factors are merged in a tree, and the singular values and right vectors of the last one
are the components' spreads and directions.

Entries are put on a grid of 1/64 first, so that sums and deviations are exact integers and
don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.bidiagonal import right_singular

#: Grid steps in one unit, and the step that zero lies on.
GRID = 64
ZERO = 1_000_000
#: Rows of a block that is reduced at once.
_ROWS = 2048
#: Larger entries count as not finite: on the grid they would outgrow 64-bit integers.
_LARGEST = float(1 << 40)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, v)`` of rows whose vector holds finite numbers only."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    return rows.where("size(v) > 0").where(F.forall("v", lambda c: F.coalesce(F.abs(c) < _LARGEST, F.lit(False))))


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and grid positions of at most ``_ROWS`` rows at a time."""
    for batch in batches:
        for first in range(0, len(batch), _ROWS):
            part = batch.slice(first, _ROWS)
            values = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            yield part.column(0), np.floor(GRID * values).astype(np.int64) + ZERO


@dataclass(frozen=True)
class Whitening:
    """``rows`` vectors with per-dimension ``sums`` on the grid, and one column of ``directions`` per component."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    @property
    def size(self) -> int:
        return len(self.sums)

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``rows`` times the difference of grid positions from their mean, exactly."""
        whole, rest = np.divmod(self.sums, self.rows)
        return self.rows * (x - whole) - rest

    def whitened(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.rows) @ (self.directions / np.sqrt(self.variances))


def _squared_lengths(deviations: np.ndarray) -> list[int | None]:
    """Exact sums of squares; null if one doesn't fit in 64 bits."""
    if np.square(deviations, dtype=float).sum(axis=1).max(initial=0) < 2.0**62:
        return np.square(deviations).sum(axis=1).tolist()
    exact = np.square(deviations.astype(object)).sum(axis=1).tolist()
    return [x if x < 1 << 63 else None for x in exact]


def _merged_factor(factor: np.ndarray | None, rows: np.ndarray) -> np.ndarray:
    """Triangular factor of the rows of ``factor`` and ``rows`` together."""
    return np.linalg.qr(rows if factor is None else np.vstack([factor, rows]), mode="r")


def _triangular_factor(rows: DataFrame, mean: Whitening) -> np.ndarray:
    """Triangular factor of all centred rows."""
    size = mean.size

    def written(factor: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if factor is not None:
            yield pa.RecordBatch.from_arrays([pa.array([factor.tobytes()], pa.binary())], ["factor"])

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = None
        for _, x in _blocks(batches, size):
            factor = _merged_factor(factor, mean.deviations(x) / mean.rows)
        yield from written(factor)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = None
        for batch in batches:
            for part in batch.column(0).to_pylist():
                factor = _merged_factor(factor, np.frombuffer(part).reshape(-1, size))
        yield from written(factor)

    parts = rows.mapInArrow(reduced, "factor binary")
    for tasks in (int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1):
        parts = parts.repartition(tasks).mapInArrow(merged, "factor binary")
    factor = np.frombuffer(parts.first()["factor"]).reshape(-1, size)
    return np.vstack([factor, np.zeros((size - len(factor), size))])


def fit(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 32) -> Whitening | None:
    """Learn up to ``most`` components from all vectors.

    Vectors that are null or empty or hold a null or non-finite entry are left out, and so
    are those that are not as long as most vectors are (the longer ones in a tie).
    Components without variance are left out too.  None if no vector remains.
    """
    rows = _usable(vectors, id_col, vector_col)
    common = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size, count = common["size"], common["count"]
    rows = rows.where(F.size("v") == size)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for _, x in _blocks(batches, size):
            total += x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["dimension", "total"])

    sums = rows.mapInArrow(summed, "dimension long, total long").groupBy("dimension").agg(F.sum("total").alias("total"))
    sums = np.array([r["total"] for r in sums.orderBy("dimension").collect()], np.int64)
    mean = Whitening(count, sums, np.ones(0), np.ones((size, 0)), 0.0)
    factor = _triangular_factor(rows, mean)
    squares, directions = right_singular(factor, most)
    # Of the two signs take the one that makes a direction's largest entry positive.
    largest = np.take_along_axis(directions, np.abs(directions).argmax(axis=0)[None], 0)
    return Whitening(count, sums, squares / count, directions * np.sign(largest), float(np.square(factor).sum() / count))


def identity_error(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> float:
    """Largest difference of the whitened vectors' measured covariance from the identity."""
    kept = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept, kept))
        for _, x in _blocks(batches, model.size):
            white = model.whitened(model.deviations(x))
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(kept**2)), pa.array(total.ravel())], ["cell", "total"])

    rows = _usable(vectors, id_col, vector_col).where(F.size("v") == model.size)
    sums = rows.mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    on_diagonal = F.when(F.col("cell") % (kept + 1) == 0, 1.0).otherwise(0.0)
    return sums.agg(F.max(F.abs(F.col("total") / model.rows - on_diagonal))).first()[0]


_RESULT = "id long, component int, deviation long, distance double, whitened double, explained double"


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, component, deviation, distance, whitened, explained)`` per usable vector and component.

    Components count from 1.  ``whitened`` is the vector's coordinate, ``explained`` the
    component's part of all variance.  ``deviation`` is the exact squared length of the
    vector's difference from the mean, in grid steps and times the squared number of
    vectors, null where that outgrows 64 bits; ``distance`` is that difference's length in
    grid steps.  Repeated rows each keep theirs.
    """
    if model is None:
        return vectors.sparkSession.createDataFrame([], _RESULT)
    kept = len(model.variances)
    explained = model.variances / model.total_variance

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _blocks(batches, model.size):
            away = model.deviations(x)
            row = pa.array(np.repeat(np.arange(len(ids)), kept))
            distance = np.linalg.norm(away / model.rows, axis=1)
            columns = [
                ids.take(row),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(ids))),
                pa.array(_squared_lengths(away), pa.int64()).take(row),
                pa.array(distance).take(row),
                pa.array(model.whitened(away).ravel()),
                pa.array(np.tile(explained, len(ids))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "deviation", "distance", "whitened", "explained"])

    return _usable(vectors, id_col, vector_col).where(F.size("v") == model.size).mapInArrow(of, _RESULT)
