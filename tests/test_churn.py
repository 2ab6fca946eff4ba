"""Churn risk against a plain solver, its law, odd labels and the CSV input."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from retailscope.contract import FEATURES, PROFILES_SCHEMA
from retailscope.operators import churn
from retailscope.operators.features import points
from retailscope.plans.churn import run_score_churn_risk, score_churn_risk
from retailscope.sources.files import read_csv, write_csv


def plain_fit(z: np.ndarray, y: np.ndarray, penalty: float = 0.005) -> np.ndarray:
    """The same optimum by gradient descent on all points at once."""
    x, w = np.column_stack([np.ones(len(z)), z]), np.zeros(z.shape[1] + 1)
    step = 1 / (np.linalg.eigvalsh(x.T @ x / len(x))[-1] / 4 + 2 * penalty)
    ahead, last = w, w
    for i in range(20_000):
        p = 1 / (1 + np.exp(-(x @ ahead)))
        last, w = w, ahead - step * (x.T @ (p - y) / len(y) + 2 * penalty * np.r_[0, ahead[1:]])
        ahead = w + i / (i + 3) * (w - last)
    return w


def test_risk_is_the_optimum(spark, sf001):
    found = score_churn_risk(spark, sf001)
    usable = points(spark.read.parquet(f"{sf001}/customer_profiles.parquet")).toPandas()
    x = usable[list(FEATURES)].to_numpy(float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    known = usable.churned.isin([0, 1]).to_numpy()
    w = plain_fit(z[known], usable.churned[known].to_numpy(float))
    want = np.sort(1 / (1 + np.exp(-(w[0] + z @ w[1:]))))
    rows = found.collect()
    assert found.columns == ["customer_id", "churned", "churn_risk"] and len(rows) == len(usable)
    assert np.allclose(np.sort([r.churn_risk for r in rows]), want, atol=1e-6)
    learned = [r for r in rows if r.churned in (0, 1)]
    assert abs(np.mean([r.churn_risk - r.churned for r in learned])) < 1e-9


def made_up(spark, labels):
    rows = [(i, "South", "Core", 5000.0 + i, i % 7, 3, i % 3, 20.0, 1, 0, 50.0 - i, y) for i, y in enumerate(labels)]
    return spark.createDataFrame(rows, PROFILES_SCHEMA)


def test_one_class_and_no_labels(spark):
    for labels, want in (([1, 1, None, 2], 1.0), ([0, 0, 2], 0.0), ([None, 2], None), ([], None)):
        table = made_up(spark, labels)
        model = churn.fit_churn(table)
        scored = table.select("churned", model.risk().alias("churn_risk"))
        assert {r.churn_risk for r in scored.collect()} <= {want}
        assert churn.separation(scored).first().auc is None


def test_separation_counts_pairs(spark):
    rows = [(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1), (0, 0.5), (2, 0.99), (None, 0.0)]
    found = churn.separation(spark.createDataFrame(rows, "churned long, churn_risk double")).first()
    assert found.customers == 5 and abs(found.auc - (3 + 1.5) / 6) < 1e-12


def test_csv_profiles_give_the_same_scores(spark, odd, tmp_path):
    source = f"{odd}/customer_profiles.parquet"
    table = spark.read.schema(PROFILES_SCHEMA).parquet(source)
    write_csv(table, str(tmp_path / "profiles.csv"))
    assert read_csv(spark, str(tmp_path / "profiles.csv"), PROFILES_SCHEMA).exceptAll(table).isEmpty()
    models = [run_score_churn_risk(spark, x, str(tmp_path / "out")) for x in (source, str(tmp_path / "profiles.csv"))]
    assert np.allclose(models[0].weights, models[1].weights, atol=1e-9)
    assert spark.read.json(str(tmp_path / "out/separation")).where(F.col("customers") > 0).count() == 1


def test_csv_keeps_every_value(spark, tmp_path):
    texts = [None, "", " ", "a,b", 'q"x', '""', "l1\nl2", "c\rd", "e\r\nf", "\\", "\\N", " lead ", "null", "\n", "é"]
    table = spark.createDataFrame([(i, t, float("nan") if i % 2 else None) for i, t in enumerate(texts)],
                                  "i long, t string, x double")
    write_csv(table, str(tmp_path / "t.csv"))
    found = sorted(read_csv(spark, str(tmp_path / "t.csv"), table.schema).collect())
    assert [r.t for r in found] == texts and [str(r.x) for r in found][:2] == ["None", "nan"]
