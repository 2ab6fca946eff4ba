"""Whitening of embeddings with MLlib's distributed block matrices.

Entries become whole numbers on a fixed grid, so that counts, sums and distances
to the mean are exact. The whitening is fitted on the distinct vectors: their
centred rows go into a ``BlockMatrix``, whose transpose times itself gives the
scatter. Its eigenvectors are found on the driver, where the matrix has one row
and column a dimension. A second block product projects every row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.components import written
from retailscope.operators.ordering import with_position
from retailscope.sources.tables import read_table

COMPONENTS = 16
# Steps of the grid per unit, and the number that 0 becomes.
GRID, ORIGIN = 64, 1_000_000
ROWS_PER_BLOCK = 1024
# Partial products of a scatter that are added up at a time, at most.
PARTS = 64


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector on the grid, of all usable rows.

    Rows are left out whose vector is null, empty, of another length than most
    (of equally many, the longest count), or holds a null or non-finite entry.
    """
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: (F.abs(c) < float("inf")).eqNullSafe(True)) & (F.size(entries) > 0)
    rows = embeddings.where(usable).select(
        F.col("vec_id").cast("long"), F.transform(entries, lambda c: F.floor(c * GRID) + ORIGIN).alias("x"))
    usual = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == (usual.length if usual else 0))


def block_matrix(rows: DataFrame, values: Column, size: int, width: int) -> BlockMatrix:
    """Blocks of the array column ``values`` of ``size`` rows, in order of ``position`` from 1."""
    vectors = rows.select((F.col("position") - 1).alias("index"), array_to_vector(values).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), size, width)
    return matrix.toBlockMatrix(ROWS_PER_BLOCK, max(width, 1))


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """Transpose of ``matrix`` times ``matrix``; blocks are multiplied in parallel
    and their small products added up."""
    parts = int(min(PARTS, -(-matrix.numRows() // ROWS_PER_BLOCK)))
    java = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(java, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


class Whitening(NamedTuple):
    """Mean ``sums / n`` and projection, one column a component, of ``n`` vectors."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self) -> Column:
        """``x`` less the mean; the numerators are exact."""
        return F.transform(self._numerators(), lambda v: v.cast("double") / self.n)

    def deviation(self) -> Column:
        """Exact squared distance of ``x`` to the mean, times ``n`` squared."""
        square = lambda v: v.cast("decimal(19,0)") * v.cast("decimal(19,0)")
        return F.aggregate(self._numerators(), F.lit(0).cast("decimal(38,0)"),
                           lambda total, v: (total + square(v)).cast("decimal(38,0)"))

    def _numerators(self) -> Column:
        return F.zip_with("x", F.array(*map(F.lit, self.sums)), lambda x, s: x * F.lit(self.n) - s)


def _project(matrix: BlockMatrix, projection: np.ndarray) -> BlockMatrix:
    height, width = projection.shape
    block = DenseMatrix(height, width, projection.ravel(order="F"))
    blocks = SparkSession.active().sparkContext.parallelize([((0, 0), block)], 1)
    return matrix.multiply(BlockMatrix(blocks, height, width, height, width))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the distinct vectors ``x`` of ``vectors``; None without rows.

    Components are numbered by falling variance, each with its largest loading
    positive. Those without variance are left out.
    """
    distinct = with_position(vectors.select("x").distinct(), ["x"])
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")) \
        .orderBy("pos").collect()
    if not sums:
        return None
    n, width = sums[0].n, len(sums)
    empty = Whitening(n, [r["sum"] for r in sums], np.zeros((width, 0)), np.zeros(0), 0.0)
    matrix = block_matrix(distinct, empty.centred(), n, width)
    covariance = scatter(matrix) / n
    variance, vectors_ = np.linalg.eigh((covariance + covariance.T) / 2)
    variance, vectors_ = variance[::-1][:components], vectors_[:, ::-1][:, :components]
    used = variance > width * np.finfo(float).eps * max(variance[0], 0)
    if not used.any():
        return empty
    variance, vectors_ = variance[used], vectors_[:, used]
    vectors_ = vectors_ * np.sign(vectors_[abs(vectors_).argmax(axis=0), np.arange(len(variance))])
    projection = vectors_ / np.sqrt(variance)
    error = abs(scatter(_project(matrix, projection)) / n - np.eye(len(variance))).max()
    return empty._replace(projection=projection, explained=variance / np.trace(covariance), identity_error=float(error))


def whiten(spark: SparkSession, embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable row of ``embeddings`` (``vec_id``, ``embedding``) on each component.

    See ``grid_vectors`` for the rows left out. Repeated rows give repeated
    results, ids may be null or repeated, other columns are not read. An empty
    table, or one whose vectors are all equal, gives no rows.
    """
    rows = written(spark, grid_vectors(embeddings), "grid_vectors")
    model = fit(rows, components)
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if model is None or not len(model.explained):
        return spark.createDataFrame([], schema)
    placed = with_position(rows, ["vec_id"])
    projected = _project(block_matrix(placed, model.centred(), placed.count(), len(model.sums)), model.projection)
    values = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model) \
        .select((F.col("index") + 1).alias("position"), vector_to_array("vector").alias("values"))
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return placed.select("position", "vec_id", model.deviation().alias("deviation")).join(values, "position") \
        .select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened")) \
        .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                "whitened", F.get(explained, F.col("at")).alias("explained"),
                F.lit(model.identity_error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their first components. A deviation that no long holds is null."""
    return whiten(spark, read_table(spark, root, "embeddings")) \
        .withColumn("deviation", F.col("deviation").try_cast("long"))
