"""Customer segmentation jobs: features, K-Means, model selection, PCA.

Two standardisations are in use: the clustering job scales with the sample
standard deviation (n - 1), the analysis with the population one (n).
"""

from __future__ import annotations

import argparse
import json
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.contract import FEATURES, PROFILE_COLUMNS, PROFILES_SCHEMA
from retailscope.functions.columns import sql_finite_mean, sql_long_mean
from retailscope.operators import clustering as cl
from retailscope.operators import features as ft
from retailscope.operators import multistart as ms
from retailscope.operators import pca
from retailscope.session import work_path
from retailscope.sources import tables
from retailscope.sources.files import read_profiles

log = logging.getLogger(__name__)

Z = [f"z_{f}" for f in FEATURES]
# Points that the sampled silhouette scores.
SAMPLE_POINTS = 10_000


def _points(spark: SparkSession, root: str, label: str | None = None) -> DataFrame:
    p = ft.points(tables.profiles(spark, root))
    return p.where(F.col(label).isNotNull()) if label else p


def _z(pts: DataFrame, ddof: int, keep=("customer_id",)) -> DataFrame:
    return ft.standardize(pts, FEATURES, ddof, keep=keep)


def _vectors(z: DataFrame, keep=("customer_id",)) -> DataFrame:
    """Vectors in a fixed layout (the same labels for the same input).

    The partition count follows the number of points, so iterative fits on
    small tables do not pay for many near-empty tasks per iteration.
    """
    n = max(1, -(-z.count() // cl.POINTS_PER_PARTITION))
    return cl.vectors(cl.stable_layout(z, n, [*keep, *Z]), Z)


def _stable(z: DataFrame, keep=("customer_id",)) -> DataFrame:
    """Standardised points in a fixed layout, sized by their number."""
    n = max(1, -(-z.count() // cl.POINTS_PER_PARTITION))
    return cl.stable_layout(z, n, [*keep, *Z])


def assemble_customer_features(spark: SparkSession, root: str) -> DataFrame:
    """The eight behaviour features of every usable profile as one array."""
    return _points(spark, root).select("customer_id", ft.feature_array().alias("features"))


def standardize_customer_features(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of the features (sample deviation) per usable profile."""
    return _z(_points(spark, root), ddof=1)


def kmeans_assign_clusters(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    """K-Means labels (k=4, seed 42, 20 iterations) of the standardised profiles."""
    vecs = _vectors(_z(_points(spark, root), ddof=1))
    fit = cl.fit_kmeans(vecs, k, seed, max_iter=20)
    return cl.assign(fit, vecs).select("customer_id", "cluster")


def kmeans_best_of_starts(spark: SparkSession, root: str, k: int = 4, n_init: int = 20,
                          seed: int = 42) -> DataFrame:
    """The lowest-WCSS labelling of 20 seeded K-Means starts, with that WCSS."""
    z = _stable(_z(_points(spark, root), ddof=0))
    best = ms.best_runs(ms.fit_many(z, Z, [k], n_init, seed))[k]
    labelled = ms.label_points(z, Z, best.centers)
    w = cl.wcss(labelled, Z)
    return labelled.select("customer_id", "cluster", F.lit(w).alias("wcss"))


def silhouette_squared(spark: SparkSession, root: str, label: str = "seed_segment") -> DataFrame:
    """Squared-Euclidean mean silhouette of the seed segments."""
    z = _z(_points(spark, root, label), ddof=1, keep=("customer_id", label))
    n, s = cl.silhouette_squared(z, Z, label)
    return spark.createDataFrame([(n, s)], "points bigint, silhouette double")


def silhouette_euclidean(spark: SparkSession, root: str, label: str = "seed_segment") -> DataFrame:
    """Exact plain-Euclidean mean silhouette of the seed segments."""
    z = _z(_points(spark, root, label), ddof=0, keep=("customer_id", label))
    n, _, s = cl.silhouette_euclidean(z, Z, label)
    return spark.createDataFrame([(n, s)], "points bigint, silhouette double")


def silhouette_euclidean_sampled(spark: SparkSession, root: str, label: str = "seed_segment",
                                 sample: int = SAMPLE_POINTS) -> DataFrame:
    """Plain-Euclidean mean silhouette of the seed segments from a fixed-size sample."""
    z = _z(_points(spark, root, label), ddof=0, keep=("customer_id", label))
    n, m, s = cl.silhouette_euclidean(z, Z, label, sample=sample)
    return spark.createDataFrame([(n, m, s)], "points bigint, sampled bigint, silhouette double")


def model_selection(z: DataFrame, ks=range(2, 7), n_init: int = 15,
                    seed: int = 42) -> tuple[list, dict]:
    """Fit every k from ``n_init`` starts in one set of passes, keep the best
    start per k, and score its labels on all points by plain-Euclidean silhouette.

    Returns ([(k, silhouette, scored points)], {k: best run}).
    """
    kept = z.is_cached
    z = z.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = z.count()
        best = ms.best_runs(ms.fit_many(z, Z, list(ks), n_init, seed))
        labelled = z.select(*Z)
        for k in ks:
            labelled = ms.label_points(labelled, Z, best[k].centers, f"cluster_{k}")
        scores = cl.silhouettes_of_labellings(labelled, Z, [f"cluster_{k}" for k in ks])
        out = [(k, s, n) for k, s in zip(ks, scores)]
    finally:
        if not kept:
            z.unpersist()
    return out, best


def _selection_frame(spark: SparkSession, scores) -> DataFrame:
    best = max(scores, key=lambda t: (t[1] if t[1] is not None else float("-inf"), -t[0]))[0]
    return spark.createDataFrame([(k, s, k == best) for k, s, _ in scores],
                                 "k int, silhouette_score double, selected boolean")


def select_cluster_count(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette of the best 15-start fit for k = 2..6, with the chosen k flagged."""
    scores, _ = model_selection(_stable(_z(_points(spark, root), ddof=0)))
    return _selection_frame(spark, scores)


def cluster_profile(spark: SparkSession, root: str, label: str = "seed_segment") -> DataFrame:
    """Size and business means per seed segment (null segment its own group)."""
    return cl.cluster_profile(_points(spark, root), label)


def cluster_feature_means(spark: SparkSession, root: str, label: str = "seed_segment") -> DataFrame:
    """Rounded means of the features and churn per seed segment."""
    return cl.cluster_feature_means(_points(spark, root, label), label)


def _pca(spark: SparkSession, root: str):
    pts = _points(spark, root)
    z = _z(pts, ddof=0, keep=("customer_id", "seed_segment"))
    return z, pca.fit_pca(z, Z, 2)


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every usable profile projected on the first two principal components."""
    z, comps = _pca(spark, root)
    return pca.project(z, comps, keep=("customer_id", "seed_segment"))


def pca_explained_variance(spark: SparkSession, root: str) -> DataFrame:
    """Variance shares of the first two principal components."""
    _, comps = _pca(spark, root)
    return spark.createDataFrame([(i + 1, r) for i, r in enumerate(comps.explained_variance_ratio)],
                                 "component int, explained_variance_ratio double")


# --- the clustering job ----------------------------------------------------

def run_segment_customers(spark: SparkSession, input_location: str, output_location: str,
                          k: int = 4, seed: int = 42) -> float | None:
    """Segment the profiles at ``input_location`` (Parquet or CSV) with K-Means.

    Writes assignments (all profile columns plus ``cluster``, no vectors) as
    Parquet to ``output_location``, per-cluster profiles as JSON Lines to
    ``<output>_profiles`` and the squared-Euclidean silhouette to
    ``<output>_silhouette``; returns the silhouette. Without usable profiles only an
    empty table of assignments is written.
    """
    if not input_location or not output_location:
        raise ValueError("input and output locations must be set")
    profiles = read_profiles(spark, input_location)
    pts = ft.points(profiles)
    if pts.isEmpty():
        pts.select(*PROFILE_COLUMNS, F.lit(None).cast("int").alias("cluster")) \
            .write.mode("overwrite").parquet(output_location)
        return None
    scaler = ft.fit_scaler(pts, FEATURES, ddof=1)
    z = pts.select(*PROFILE_COLUMNS, *[scaler.z(f).alias(f"z_{f}") for f in FEATURES])
    vecs = _vectors(z, keep=PROFILE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labelled = cl.assign(cl.fit_kmeans(vecs, k, seed, max_iter=20), vecs)
        labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
        _, silhouette = cl.silhouette_squared(labelled, Z, "cluster")
        log.info("silhouette (squared Euclidean) = %s", silhouette)
        labelled.select(*PROFILE_COLUMNS, "cluster").write.mode("overwrite").parquet(output_location)
        (cl.cluster_profile(labelled, "cluster").coalesce(1).write.mode("overwrite")
         .json(f"{output_location}_profiles"))
        spark.createDataFrame([(k, silhouette)], "k int, silhouette double") \
            .coalesce(1).write.mode("overwrite").json(f"{output_location}_silhouette")
        labelled.unpersist()
        return silhouette
    finally:
        vecs.unpersist()


def segment_customers(spark: SparkSession, root: str) -> DataFrame:
    """The clustering job's assignments (all profile columns plus cluster), read back."""
    out = work_path(spark, "segments")
    run_segment_customers(spark, tables.table_path(root, "customer_profiles"), out)
    return spark.read.parquet(out).select(*PROFILE_COLUMNS, F.col("cluster").cast("int"))


def run_segment_customers_auto_k(spark: SparkSession, root: str, report_location: str,
                                 ks=range(2, 7), n_init: int = 15, refit_n_init: int = 20,
                                 seed: int = 42) -> DataFrame:
    """The analysis segmentation: choose k by silhouette, refit, label, report.

    Reports (JSON Lines under ``report_location``): silhouette per k, cluster
    feature means rounded to 2 places, PCA coordinates per customer, the mean
    coordinates per cluster and the components' variance shares.
    """
    pts = _points(spark, root)
    scaler = ft.fit_scaler(pts, FEATURES, ddof=0)
    keep = PROFILE_COLUMNS
    z = _stable(pts.select(*keep, *[scaler.z(f).alias(f"z_{f}") for f in FEATURES]), keep) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    scores, best = model_selection(z, ks, n_init, seed)
    chosen = _selection_frame(spark, scores)
    best_k = [r.k for r in chosen.where("selected").collect()][0]
    # The refit's first n_init starts (same seeds) are the runs already fitted;
    # only the remaining starts are new.
    extra = ms.fit_many(z, Z, [best_k], refit_n_init - n_init, seed + n_init) \
        if refit_n_init > n_init else []
    refit = ms.best_runs([best[best_k], *extra])[best_k]
    labelled = ms.label_points(z, Z, refit.centers)
    chosen.coalesce(1).write.mode("overwrite").json(f"{report_location}/silhouette_by_k")
    (cl.cluster_feature_means(labelled, "cluster").coalesce(1).write.mode("overwrite")
     .json(f"{report_location}/cluster_feature_means"))
    comps = pca.fit_pca(labelled, Z, 2)
    (pca.project(labelled, comps, keep=("customer_id", "cluster")).write.mode("overwrite")
     .parquet(f"{report_location}/pca_projection"))
    (component_map(labelled, comps).coalesce(1).write.mode("overwrite")
     .json(f"{report_location}/cluster_component_map"))
    spark.createDataFrame([(i + 1, r) for i, r in enumerate(comps.explained_variance_ratio)],
                          "component int, explained_variance_ratio double") \
        .coalesce(1).write.mode("overwrite").json(f"{report_location}/pca_variance")
    labelled.select("customer_id", F.lit(best_k).cast("int").alias("k"), "cluster") \
        .write.mode("overwrite").parquet(f"{report_location}/assignments")
    z.unpersist()
    return spark.read.parquet(f"{report_location}/assignments")


def component_map(labelled: DataFrame, comps: pca.Components) -> DataFrame:
    """Per cluster: customers, mean coordinates on two components, and their variance shares."""
    shares = [F.lit(r).alias(f"pc{i + 1}_share") for i, r in enumerate(comps.explained_variance_ratio)]
    return pca.project(labelled, comps, keep=("cluster",)).groupBy("cluster") \
        .agg(F.count("*").alias("customers"), F.avg("pc1").alias("pc1"), F.avg("pc2").alias("pc2")).select("*", *shares)


def cluster_component_map(spark: SparkSession, root: str) -> DataFrame:
    """Each cluster of the analysis segmentation on the two-component map."""
    out = work_path(spark, "auto_k")
    run_segment_customers_auto_k(spark, root, out)
    return spark.read.schema("cluster int, customers long, pc1 double, pc2 double, pc1_share double, pc2_share double") \
        .json(f"{out}/cluster_component_map")


def segment_customers_auto_k(spark: SparkSession, root: str) -> DataFrame:
    """The analysis segmentation's assignments: chosen k and cluster per profile."""
    return run_segment_customers_auto_k(spark, root, work_path(spark, "auto_k"))


_POINTS = ("SELECT * FROM customer_profiles WHERE "
           + " AND ".join(f"{f} IS NOT NULL AND NOT isnan(CAST({f} AS DOUBLE))" for f in FEATURES))

# Usable points and their feature vectors.
ASSEMBLE_CUSTOMER_FEATURES_SQL = (
    "SELECT customer_id, [" + ", ".join(f"CAST({f} AS DOUBLE)" for f in FEATURES)
    + f"] AS features FROM ({_POINTS})")

# Business profile per seed segment (null its own group).
CLUSTER_PROFILE_SQL = f"""
SELECT seed_segment, count(*) AS customers,
       {sql_finite_mean("engagement_score")} AS avg_engagement,
       {sql_long_mean("purchase_frequency_30d")} AS avg_purchase_frequency,
       {sql_finite_mean("avg_order_value")} AS avg_order_value,
       {sql_long_mean("support_calls_90d")} AS avg_support_calls,
       {sql_long_mean("churned")} AS churn_rate
FROM ({_POINTS}) GROUP BY seed_segment
"""

_INT_FEATURES = {f.name for f in PROFILES_SCHEMA.fields if isinstance(f.dataType, T.LongType)}

# Rounded feature and churn means per non-null seed segment.
CLUSTER_FEATURE_MEANS_SQL = (
    "SELECT seed_segment, "
    + ", ".join(f"round({sql_long_mean(f) if f in _INT_FEATURES else sql_finite_mean(f)}, 2) AS {f}"
                for f in [*FEATURES, "churned"])
    + f" FROM ({_POINTS}) WHERE seed_segment IS NOT NULL GROUP BY seed_segment")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Segment customers with K-Means.")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--k", type=int, default=4)
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("retailscope-segment-customers").getOrCreate()
    s = run_segment_customers(spark, a.input, a.output, a.k)
    print(json.dumps({"k": a.k, "silhouette": s}))


if __name__ == "__main__":
    main()
