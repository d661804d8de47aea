"""Whiten embeddings: uncorrelated components of variance one.

Equal vectors are grouped first. Each distinct vector enters the covariance once
with its number of copies as weight (or one), as one row of a centred matrix
product per block; it is whitened once, and its copies get the result by a join.
Only sums per dimension and the covariance matrix reach the driver, whose size
follows from the number of dimensions and not from the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.session import written
from gambit.sources.tables import read_table

#: Vectors are kept as whole numbers: this many steps for one unit, counted from OFFSET.
STEPS, OFFSET = 64, 1_000_000
#: Entries from this size on count as infinite.
LARGEST = 1e12
#: Distinct vectors in one matrix product.
BLOCK_ROWS = 8192

_WHITE = "x array<long>, deviation decimal(38,0), white array<double>, w long"
_RESULT = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, BLOCK_ROWS) for b in batches for at in range(0, len(b), BLOCK_ROWS))


def _total(rows: DataFrame, column: str, kind: str, per_block: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all blocks of an array that each works out from its vectors and their weights ``w``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in _blocks(batches):
            found = per_block(_matrix(part.column(0)), part.column(1).to_numpy()).ravel()
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    sums = rows.select(column, "w").mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.orderBy("place").toPandas()["value"].to_numpy()


def weighted_covariance(rows: DataFrame, column: str, kind: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums per dimension, and covariance with divisor ``n``, of vectors of ``kind`` whose weights ``w`` add up to ``n``."""
    sums = _total(rows, column, kind, lambda x, w: w @ x)

    def product(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n  # whole numbers stay exact up to the division
        return (centred * w[:, None]).T @ centred

    return sums, _total(rows, column, "double", product).reshape(len(sums), -1) / n


def _whiten(n: int, sums: np.ndarray, axes: np.ndarray):
    """Exact deviation from the mean, and whitened components, of each distinct vector."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _blocks(batches):
            away = n * _matrix(part.column(0)) - sums
            deviation = (away.astype(object) ** 2).sum(1)  # Python's integers do not overflow
            white = (away / n) @ axes
            cuts = pa.array(np.arange(len(part) + 1) * axes.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(deviation.tolist(), pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(cuts, pa.array(white.ravel())), part.column(1)], names=["x", "deviation", "white", "w"])
    return run


def whiten_vectors(vectors: DataFrame, components: int = 32, weigh_copies: bool = True) -> DataFrame:
    """Up to ``components`` whitened components of every vector, strongest first.

    ``vectors`` needs ``vec_id`` and ``embedding``. Vectors that are null or
    empty, or hold a null or non-finite entry, are left out; so are vectors
    without the most common number of dimensions, which no covariance covers.
    Entries become whole steps of 1/64. ``weigh_copies`` counts equal vectors
    as often as they occur, else once. Components without variance are left
    out, so a table of equal vectors gives no rows. Repeated rows stay.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (vectors fitted on),
    ``deviation`` (sum over dimensions of the squares of n x minus the total),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest difference between the covariance of the
    whitened vectors and the identity matrix).
    """
    spark = vectors.sparkSession
    entries = F.col("embedding").cast("array<double>")
    sound = (F.size("embedding") > 0) & F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(sound, F.transform(
        entries, lambda c: F.floor(c * STEPS).cast("long") + OFFSET)).alias("x")).where("x is not null")
    size = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    rows = rows.where(F.size("x") == (size["d"] if size else 0))
    distinct = written(rows.groupBy("x").agg(F.count("*").alias("copies")).withColumn("w", F.col("copies") if weigh_copies else F.lit(1).cast("long")))
    n = distinct.agg(F.sum("w")).first()[0]
    share, axes = np.zeros(0), np.zeros((0, 0))
    if n:
        sums, covariance = weighted_covariance(distinct, "x", "long", n)
        variance, directions = np.linalg.eigh(covariance)
        strongest = np.argsort(-variance)[:components]
        strongest = strongest[variance[strongest] > variance.max() * len(variance) * np.finfo(float).eps]
        share, axes = variance[strongest] / np.trace(covariance), directions[:, strongest] / np.sqrt(variance[strongest])
    if not len(share):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    white = written(distinct.select("x", "w").mapInArrow(_whiten(n, sums, axes), _WHITE))
    _, identity = weighted_covariance(white, "white", "double", n)
    error = float(np.abs(identity - np.eye(len(share))).max())
    return (rows.join(white, "x").select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened"))
            .withColumns({"component": F.col("place") + 1, "n": F.lit(n).cast("long"), "identity_error": F.lit(error),
                          "explained": F.get(F.array(*map(F.lit, share.tolist())), F.col("place"))}).select(*_RESULT))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding."""
    found = whiten_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
