"""K-Means segmentation, its quality scores and per-cluster profiles.

Single fits use MLlib's distributed K-Means over standardised vectors; each
iteration broadcasts k centres and reduces sums, so memory never grows with
the data (many starts at once: :mod:`retailscope.operators.multistart`).
Cluster numbers are renumbered by sorted centre, so they carry no meaning.

Silhouettes:

* squared Euclidean: MLlib's ``ClusteringEvaluator``, linear in the rows;
* plain Euclidean: not decomposable, so points are packed into blocks and the
  distances of every pair of blocks are summed per label in tasks with NumPy
  (quadratic, as the exact value is; each pair of points is measured once). A fixed-size sample of scored points makes
  it linear in the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.contract import FEATURES
from retailscope.functions.columns import finite_mean, long_mean
from retailscope.session import work_path

# Points per block of the plain-Euclidean silhouette.
_BLOCK = 2048
# Distances are computed in square tiles of so many points a side, which stay in a core's cache.
_TILE = 256
# Ranges that the blocks are dealt into, and most blocks in a range. A task's sums of
# distances cover two ranges.
_RANGES = 16
_RANGE_BLOCKS = 128
# Points per partition of the vectors that iterative fits run over.
POINTS_PER_PARTITION = 25_000


def vectors(df: DataFrame, cols: Sequence[str], output: str = "v") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=output).transform(df)


def stable_layout(df: DataFrame, partitions: int, key_cols: Sequence[str]) -> DataFrame:
    """Hash-partition into a fixed count and sort within partitions, so fits
    see the same layout whatever the input's partitioning was."""
    return df.repartition(partitions, *key_cols).sortWithinPartitions(*df.columns)


@dataclass
class Fit:
    model: KMeansModel
    seed: int
    cost: float


# Rounds of k-means|| seeding. Five rounds (MLlib's default is two) give
# starts good enough for a 20-iteration fit to settle.
INIT_STEPS = 5


def fit_kmeans(vecs: DataFrame, k: int, seed: int, max_iter: int = 20, tol: float = 1e-4,
               features_col: str = "v", init_steps: int = INIT_STEPS) -> Fit:
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=features_col,
                predictionCol="_raw_cluster", initMode="k-means||", initSteps=init_steps)
    model = km.fit(vecs)
    return Fit(model, seed, float(model.summary.trainingCost))


def assign(fit: Fit, vecs: DataFrame, label: str = "cluster") -> DataFrame:
    """Label each row, numbering clusters by the sorted order of their centres."""
    centres = [tuple(float(x) for x in c) for c in fit.model.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    mapping = F.create_map(*[x for new, old in enumerate(order)
                             for x in (F.lit(old), F.lit(new))])
    out = fit.model.transform(vecs)
    return out.withColumn(label, mapping[F.col("_raw_cluster")].cast("int")).drop("_raw_cluster")


def wcss(labelled: DataFrame, cols: Sequence[str], label: str = "cluster") -> float:
    """Within-cluster sum of squared distances to each cluster's mean."""
    sq = sum(F.col(c) * F.col(c) for c in cols)
    per = labelled.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), F.sum(sq).alias("ss"),
        *[F.sum(c).alias(f"s_{i}") for i, c in enumerate(cols)])
    norm = sum(F.col(f"s_{i}") * F.col(f"s_{i}") for i in range(len(cols)))
    row = per.agg(F.sum(F.col("ss") - norm / F.col("n")).alias("w")).first()
    return float(row["w"] or 0.0)


def silhouette_squared(df: DataFrame, cols: Sequence[str], label: str) -> tuple[int, float | None]:
    """(points, mean silhouette) with squared Euclidean distance; rows with a
    null label are left out; None with fewer than two labels."""
    rows, n_labels = _label_index(df, label)
    n = rows.count()
    if n_labels < 2:
        return n, None
    ev = ClusteringEvaluator(featuresCol="v", predictionCol="_label_idx",
                             metricName="silhouette", distanceMeasure="squaredEuclidean")
    scored = rows.select(*cols, F.col("_label_idx").cast("double").alias("_label_idx"))
    return n, float(ev.evaluate(vectors(scored, cols)))


def _point_blocks(rows: DataFrame, cols: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Rows packed into blocks of at most ``_BLOCK`` points: coordinates and label indices.

    Points of equal labels lie together, so that most tiles of distances need plain sums.
    Ranges of blocks are dealt over partitions, whose pairs are the tasks to come.
    """

    def run(batches):
        part, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                table = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.slice(at, _BLOCK).columns])
                yield pa.RecordBatch.from_pydict({
                    "block": [(part << 33) + made], "points": [table[:, :len(cols)].astype(np.float64).tobytes()],
                    "labels": [table[:, len(cols):].astype(np.int64).tobytes()]})
                made += 1

    path = work_path(rows.sparkSession, "point-blocks")
    schema = "block long, points binary, labels binary"
    rows.select(*cols, *labels).sortWithinPartitions(*labels).mapInArrow(run, schema).write.parquet(path)
    blocks = rows.sparkSession.read.schema(schema).parquet(path)
    n = blocks.count()
    return blocks.repartitionByRange(max(1, min(n, _RANGES), -(-n // _RANGE_BLOCKS)), "block")


class _Block:
    """Points of a block, laid out for distances and for sums per label.

    ``left @ right`` of two blocks gives squared distances. They are lessened by a few
    rounding errors, so that equal points are at distance 0.
    """

    def __init__(self, points: bytes, labels: bytes, width: int, sizes: Sequence[np.ndarray]):
        x, own = np.frombuffer(points, np.float64).reshape(-1, width), np.frombuffer(labels, np.int64)
        own = own.reshape(len(x), -1)
        norm, one = (x * x).sum(axis=1)[:, None] * (1 - 1e-14), np.ones((len(x), 1))
        self.left, self.right = np.hstack([-2.0 * x, norm, one]), np.hstack([x, one, norm]).T
        new = np.append(True, (own[1:] != own[:-1]).any(axis=1))
        # Per tile: its rows, where runs of equal labels start in it, and the labels of each run.
        self.tiles = []
        for at in range(0, len(x), _TILE):
            starts = np.flatnonzero(np.append(True, new[at + 1:at + _TILE]))
            runs = own[at + starts]
            member = np.hstack([runs[:, [i]] == np.arange(len(n)) for i, n in enumerate(sizes)])
            self.tiles.append((slice(at, at + _TILE), starts, member.astype(np.float64)))


def _add_distances(x: _Block, y: _Block, to_x: np.ndarray, to_y: np.ndarray | None) -> None:
    """Add to ``to_x`` each point's distances to the points of ``y``, summed per label,
    and to ``to_y`` the same the other way round."""
    room = np.empty(_TILE * _TILE)
    for rows, row_runs, row_labels in x.tiles:
        left = x.left[rows]
        for columns, column_runs, column_labels in y.tiles:
            right = y.right[:, columns]
            tile = room[:len(left) * right.shape[1]].reshape(len(left), -1)
            np.matmul(left, right, out=tile)
            np.sqrt(np.maximum(tile, 0.0, out=tile), out=tile)
            to_x[rows] += _run_sums(tile, column_runs, 1) @ column_labels
            if to_y is not None:
                to_y[columns] += _run_sums(tile, row_runs, 0).T @ row_labels


def _run_sums(tile: np.ndarray, starts: np.ndarray, axis: int) -> np.ndarray:
    return tile.sum(axis=axis, keepdims=True) if len(starts) == 1 else np.add.reduceat(tile, starts, axis=axis)


def _mean_silhouettes(scored: DataFrame | None, rows: DataFrame, cols: Sequence[str],
                      labels: Sequence[str]) -> list[float | None]:
    """Mean plain-Euclidean silhouette of ``scored`` (None: all rows) against ``rows``, per labelling.

    ``labels`` hold indices from 0. Distances between two blocks of points are
    computed once for all labellings, and for both blocks if all rows are scored. Each
    point's sums per label are added up over the blocks, first within each task. None for
    a labelling with fewer than two labels.
    """
    sizes = []
    for label in labels:
        counts = dict(rows.groupBy(label).count().collect())
        sizes.append(np.array([counts.get(i, 0) for i in range(max(counts, default=0) + 1)], np.float64))
    width, mutual = len(cols), scored is None

    def distances(batches):
        # Sums of a task's blocks leave it once, those of one side as soon as its pairs end.
        sums: dict = {}

        def of(block, own):
            return sums.setdefault(block, (own, np.zeros((len(own) // 8 // len(sizes), sum(map(len, sizes))))))[1]

        for batch in batches:
            for block, points, own, other, other_points, other_own in zip(*(c.to_pylist() for c in batch.columns)):
                if not mutual and block not in sums:
                    yield from _sums_batches(sums)
                    sums.clear()
                x, y = _Block(points, own, width, sizes), _Block(other_points, other_own, width, sizes)
                both = mutual and block != other
                _add_distances(x, y, of(block, own), of(other, other_own) if both else None)
        yield from _sums_batches(sums)

    def scores(batches):
        total: dict = {}
        for batch in batches:
            for block, own, sums in zip(*(c.to_pylist() for c in batch.columns)):
                sums = np.frombuffer(sums, np.float64)
                total[block] = (own, total[block][1] + sums if block in total else sums)
        for own, sums in total.values():
            own, at = np.frombuffer(own, np.int64).reshape(-1, len(labels)), 0
            sums = sums.reshape(len(own), -1)
            for i, n in enumerate(sizes):
                mine, to, rows_ = own[:, i], sums[:, at:at + len(n)], np.arange(len(own))
                at += len(n)
                within = to[rows_, mine] / np.maximum(n[mine] - 1, 1)
                others = np.where(n > 0, to / np.maximum(n, 1), np.inf)
                others[rows_, mine] = np.inf
                near = others.min(axis=1)
                most = np.maximum(within, near)
                score = np.where((n[mine] > 1) & (most > 0), (near - within) / np.where(most > 0, most, 1.0), 0.0)
                yield pa.RecordBatch.from_pydict({"labelling": [i], "score": [float(score.sum())], "n": [len(own)]})

    right = _point_blocks(rows, cols, labels)
    left = right if mutual else _point_blocks(scored, cols, labels)
    # The hint makes each pair of partitions a task, also where one side is small.
    pairs = left.hint("shuffle_replicate_nl").crossJoin(right.select(*[F.col(c).alias(f"other_{c}") for c in right.columns]))
    if mutual:
        pairs = pairs.where(F.col("block") <= F.col("other_block"))
    found = (pairs.mapInArrow(distances, "block long, labels binary, sums binary").repartition("block")
             .mapInArrow(scores, "labelling long, score double, n long")
             .groupBy("labelling").agg(F.sum("score") / F.sum("n")).collect())
    means = dict(found)
    return [means.get(i) if (n > 0).sum() > 1 else None for i, n in enumerate(sizes)]


def _sums_batches(sums: dict) -> Iterator[pa.RecordBatch]:
    for block, (own, total) in sums.items():
        yield pa.RecordBatch.from_pydict({"block": [block], "labels": [own], "sums": [total.tobytes()]})


def _label_index(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    labelled = df.where(F.col(label).isNotNull())
    idx = StringIndexer(inputCol="_label_str", outputCol="_label_idx", stringOrderType="alphabetAsc")
    with_str = labelled.withColumn("_label_str", F.col(label).cast("string"))
    model = idx.fit(with_str)
    out = model.transform(with_str).withColumn("_label_idx", F.col("_label_idx").cast("long"))
    return out.drop("_label_str"), len(model.labels)


def silhouette_euclidean(df: DataFrame, cols: Sequence[str], label: str,
                         sample: int | None = None, seed: int = 42) -> tuple[int, int, float | None]:
    """(points, scored, mean silhouette) with plain Euclidean distance.

    ``sample=None`` scores every point; otherwise ``min(points, sample)`` points,
    chosen by a seeded hash of their values, are each scored against every point.
    Points of equal values are interchangeable, so the same table gives the same
    sample however it is stored. A point at distance 0 from its own and the
    nearest other label scores 0.
    """
    rows, n_labels = _label_index(df, label)
    rows = rows.select(*cols, "_label_idx").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = rows.count()
        if n_labels < 2 or n == 0:
            return n, n, None
        order = F.xxhash64(F.lit(seed), *cols, "_label_idx")
        scored = None if sample is None else rows.orderBy(order, *cols, "_label_idx").limit(sample)
        return n, n if sample is None else min(n, sample), _mean_silhouettes(scored, rows, cols, ["_label_idx"])[0]
    finally:
        rows.unpersist()


def silhouettes_of_labellings(df: DataFrame, cols: Sequence[str], labels: Sequence[str]) -> list[float | None]:
    """Exact plain-Euclidean mean silhouette of several labellings (indices from 0)
    of the same points, from one set of distances."""
    return _mean_silhouettes(None, df, cols, labels)


def cluster_profile(df: DataFrame, label: str = "cluster") -> DataFrame:
    """Per label: size and business means in original units."""
    return df.groupBy(label).agg(
        F.count(F.lit(1)).alias("customers"),
        finite_mean("engagement_score").alias("avg_engagement"),
        long_mean("purchase_frequency_30d").alias("avg_purchase_frequency"),
        finite_mean("avg_order_value").alias("avg_order_value"),
        long_mean("support_calls_90d").alias("avg_support_calls"),
        long_mean("churned").alias("churn_rate"))


def cluster_feature_means(df: DataFrame, label: str = "cluster",
                          features: Sequence[str] = FEATURES, digits: int = 2) -> DataFrame:
    """Per label: mean of every unscaled feature and of churn, rounded."""
    types = {f.name: f.dataType for f in df.schema.fields}

    def mean(c: str):
        return long_mean(c) if isinstance(types[c], T.LongType) else finite_mean(c)
    return df.groupBy(label).agg(*[F.round(mean(c), digits).alias(c) for c in [*features, "churned"]])
