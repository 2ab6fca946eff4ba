from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_checks import check_against_sql

from retailscope.contract import FEATURES
from retailscope.operators import clustering as cl
from retailscope.operators.features import points
from retailscope.plans import segmentation as s

CASES = [
    (s.assemble_customer_features, s.ASSEMBLE_CUSTOMER_FEATURES_SQL),
    (s.cluster_profile, s.CLUSTER_PROFILE_SQL),
    (s.cluster_feature_means, s.CLUSTER_FEATURE_MEANS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, odd, query, sql):
    check_against_sql(query(spark, odd), odd, sql)


def test_standardized_columns_have_unit_sample_deviation(spark, sf001):
    pdf = s.standardize_customer_features(spark, sf001).toPandas()
    z = pdf[[f"z_{f}" for f in FEATURES]]
    assert np.allclose(z.mean().to_numpy(), 0.0, atol=1e-9)
    assert np.allclose(z.std(ddof=1).to_numpy(), 1.0, atol=1e-9)


def test_silhouettes_on_four_points(spark):
    # One feature with values 0, 1, 4, 5 and labels a, a, b, b.
    df = spark.createDataFrame([(0.0, "a"), (1.0, "a"), (4.0, "b"), (5.0, "b")], "x double, lab string")
    n, sq = cl.silhouette_squared(df, ["x"], "lab")
    assert n == 4 and sq == pytest.approx(0.935610, abs=1e-6)
    n, m, eu = cl.silhouette_euclidean(df, ["x"], "lab")
    assert (n, m) == (4, 4) and eu == pytest.approx(0.746032, abs=1e-6)
    n, m, eu2 = cl.silhouette_euclidean(df, ["x"], "lab", sample=2)
    assert (n, m) == (4, 2)


def _silhouette(x, labels):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    to = np.array([d[:, labels == k].sum(axis=1) for k in range(labels.max() + 1)]).T
    n, rows = np.bincount(labels), np.arange(len(x))
    within = to[rows, labels] / (n[labels] - 1)
    others = to / n
    others[rows, labels] = np.inf
    return float(((others.min(axis=1) - within) / np.maximum(others.min(axis=1), within)).mean())


def test_euclidean_silhouettes_are_exact_over_many_blocks(spark):
    rng = np.random.default_rng(0)
    x = np.repeat(rng.standard_normal((350, 3)) + 5, 2, axis=0)  # every point twice, made up for the test
    labels = np.array([rng.integers(0, k, len(x)) for k in (2, 3)]).T
    df = spark.createDataFrame([(*map(float, p), *map(int, q)) for p, q in zip(x, labels)],
                               "x double, y double, z double, a int, b int").repartition(5)
    found = cl.silhouettes_of_labellings(df, ["x", "y", "z"], ["a", "b"])
    assert found == pytest.approx([_silhouette(x, labels[:, i]) for i in (0, 1)], rel=1e-11)
    assert cl.silhouette_euclidean(df, ["x", "y", "z"], "b")[2] == pytest.approx(found[1], rel=1e-11)
    sampled = cl.silhouette_euclidean(df, ["x", "y", "z"], "b", sample=len(x))
    assert sampled[2] == pytest.approx(found[1], rel=1e-11)


def test_iterative_fits_are_spread_over_tasks(spark):
    z = spark.range(60_000).select(F.col("id").alias("customer_id"), *[F.rand(i).alias(c) for i, c in enumerate(s.Z)])
    assert s._stable(z).rdd.getNumPartitions() > 1


def test_singleton_label_scores_zero(spark):
    df = spark.createDataFrame([(0.0, "a"), (1.0, "a"), (9.0, "b")], "x double, lab string")
    _, _, eu = cl.silhouette_euclidean(df, ["x"], "lab")
    # a: (8-1)/8 and (9-1)/9 for the two points of a; the singleton scores 0.
    assert eu == pytest.approx(((9 - 1) / 9 + (8 - 1) / 8 + 0.0) / 3, abs=1e-9)


def _nearest_mean_share(pdf, k):
    z = pdf[[c for c in pdf.columns if c.startswith("z_")]].to_numpy()
    lab = pdf["cluster"].to_numpy()
    means = np.stack([z[lab == c].mean(axis=0) for c in range(k)])
    d = ((z[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    return float((d[np.arange(len(z)), lab] <= d.min(axis=1) + 1e-12).mean())


def test_kmeans_laws(spark, sf01):
    labels = s.kmeans_assign_clusters(spark, sf01)
    rows = [tuple(r) for r in labels.collect()]
    assert sorted({r[1] for r in rows}) == [0, 1, 2, 3]
    assert len(rows) == s.standardize_customer_features(spark, sf01).count()
    again = [tuple(r) for r in s.kmeans_assign_clusters(spark, sf01).collect()]
    assert sorted(again, key=str) == sorted(rows, key=str)
    # At least 99% of points are nearest to their own cluster's mean.
    vecs = s._vectors(s._z(s._points(spark, sf01), ddof=1))
    labelled = cl.assign(cl.fit_kmeans(vecs, 4, 42, max_iter=20), vecs)
    pdf = labelled.select(*s.Z, "cluster").toPandas()
    assert _nearest_mean_share(pdf, 4) >= 0.99


def test_best_of_starts_is_consistent(spark, sf001):
    out = s.kmeans_best_of_starts(spark, sf001, k=3, n_init=3)
    pdf = out.toPandas()
    assert pdf["wcss"].nunique() == 1
    assert sorted(pdf["cluster"].unique()) == [0, 1, 2]


def test_pca_matches_eigh(spark, sf001):
    from retailscope.operators import features as ft
    pts = points(spark.read.parquet(f"{sf001}/customer_profiles.parquet")).toPandas()
    x = pts[list(FEATURES)].to_numpy(dtype=float)
    z = (x - x.mean(0)) / x.std(0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    ratio = vals[order][:2] / vals.sum()
    got = [r.explained_variance_ratio for r in
           s.pca_explained_variance(spark, sf001).orderBy("component").collect()]
    assert np.allclose(got, ratio, atol=1e-9)
    proj = s.pca_projection(spark, sf001).toPandas()
    assert abs(proj["pc1"].mean()) < 1e-9 and abs(np.corrcoef(proj["pc1"], proj["pc2"])[0, 1]) < 1e-6
    v1 = vecs[:, order[0]]
    v1 = v1 if v1[np.argmax(np.abs(v1))] > 0 else -v1
    assert np.allclose(np.sort(proj["pc1"].to_numpy()), np.sort(z @ v1), atol=1e-8)


def _slow_silhouette(x, label):
    import numpy as np
    d, total = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2)), 0.0
    for i, own in enumerate(label):
        mine = label == own
        within = d[i, mine].sum() / max(1, mine.sum() - 1)
        near = min(d[i, label == other].mean() for other in set(label) - {own})
        if mine.sum() > 1 and max(within, near) > 0:
            total += (near - within) / max(within, near)
    return total / len(x)


def test_silhouettes_over_many_blocks_match_brute_force(spark, monkeypatch):
    import numpy as np
    monkeypatch.setattr(cl, "_BLOCK", 37)
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(300, 2)), 1)
    a, b = (x[:, 0] > 0).astype(int), rng.integers(0, 4, 300)
    rows = [(float(p), float(q), int(i), int(j)) for (p, q), i, j in zip(x, a, b)]
    df = spark.createDataFrame(rows, "x double, y double, a long, b long").repartition(5)
    found = cl.silhouettes_of_labellings(df, ["x", "y"], ["a", "b"])
    assert np.allclose(found, [_slow_silhouette(x, a), _slow_silhouette(x, b)])
    sampled = {cl.silhouette_euclidean(df.repartition(n), ["x", "y"], "a", sample=50)[2] for n in (1, 4, 9)}
    assert max(sampled) - min(sampled) < 1e-9


def test_coincident_points_score_zero(spark):
    df = spark.createDataFrame([(1.0, "a"), (1.0, "a"), (1.0, "b"), (1.0, "b")], "x double, lab string")
    assert cl.silhouette_euclidean(df, ["x"], "lab") == (4, 4, 0.0)


def test_selection_picks_the_highest_score(spark, sf001):
    rows = s.select_cluster_count(spark, sf001).collect()
    assert [r.k for r in rows] == [2, 3, 4, 5, 6] and sum(r.selected for r in rows) == 1
    assert max(rows, key=lambda r: r.silhouette_score).selected


def test_component_map_places_every_point(spark, sf001, tmp_path):
    """Laws of the analysis segmentation: all points are labelled, the map sums to
    them, and the weighted coordinates average 0."""
    out = str(tmp_path / "auto_k")
    assigned = s.run_segment_customers_auto_k(spark, sf001, out, ks=range(2, 4), n_init=2, refit_n_init=3)
    usable = points(spark.read.parquet(f"{sf001}/customer_profiles.parquet")).count()
    found = spark.read.json(f"{out}/cluster_component_map").collect()
    sizes = {r["cluster"]: r["count"] for r in assigned.groupBy("cluster").count().collect()}
    assert {r.cluster: r.customers for r in found} == sizes and sum(sizes.values()) == usable
    for c in ("pc1", "pc2"):
        assert abs(sum(r.customers * r[c] for r in found)) < 1e-6 * usable
    assert 0 < found[0].pc2_share <= found[0].pc1_share < 1
