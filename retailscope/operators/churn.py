"""Churn risk: penalised logistic regression on standardised behaviour features.

The fit minimises the mean log loss plus a penalty on the squared weights. It has
one optimum, found by Newton's method: each step is one aggregation over the points,
whose result is a few sums however many points there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.contract import FEATURES
from retailscope.operators.features import Scaler, fit_scaler

PENALTY = 0.005


def is_labelled(label: str = "churned") -> Column:
    """Whether the row can be learned from."""
    return F.coalesce(F.col(label).isin(0, 1), F.lit(False))


@dataclass(frozen=True)
class ChurnModel:
    """Intercept, then a weight per feature. Without weights, ``constant`` is every
    customer's risk (None if nothing was learned)."""

    scaler: Scaler
    weights: tuple[float, ...] = ()
    constant: float | None = None

    def risk(self) -> Column:
        if not self.weights:
            return F.lit(self.constant).cast("double")
        return _logistic(_linear(self.weights, [F.lit(1.0), *map(self.scaler.z, self.scaler.features)]))


def _linear(weights: Sequence[float], x: Sequence[Column]) -> Column:
    return sum((F.lit(float(w)) * c for w, c in zip(weights, x)), F.lit(0.0))


def _logistic(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def _sums(points: DataFrame, names: Sequence[str], weights: np.ndarray, penalty: float):
    """Loss, gradient and second derivatives of the penalised mean log loss at ``weights``."""
    x = [F.col(c) for c in names]
    size = len(names)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    at = points.select("*", _linear(weights, x).alias("_x")).select("*", _logistic(F.col("_x")).alias("_p"))
    # log(1 + e^x) - y x, without overflow
    loss = F.greatest("_x", F.lit(0.0)) + F.log1p(F.exp(-F.abs("_x"))) - F.col("_y") * F.col("_x")
    spread = F.col("_p") * (1 - F.col("_p"))
    row = at.agg(F.avg(loss), *[F.avg((F.col("_p") - F.col("_y")) * c) for c in x],
                 *[F.avg(spread * x[i] * x[j]) for i, j in upper]).first()
    free = np.r_[0.0, weights[1:]]
    second = np.zeros((size, size))
    for (i, j), value in zip(upper, row[1 + size:]):
        second[i, j] = second[j, i] = value
    second += 2 * penalty * np.diag(np.r_[0.0, np.ones(size - 1)])
    return row[0] + penalty * free @ free, np.array(row[1:1 + size]) + 2 * penalty * free, second


def fit_churn(points: DataFrame, features: Sequence[str] = FEATURES, label: str = "churned",
              penalty: float = PENALTY, tolerance: float = 1e-12, max_steps: int = 50) -> ChurnModel:
    """Learn ``label`` from the rows of ``points`` where it is 0 or 1.

    Features are standardised over all points. If all labels are equal, the risk is
    that label; without labels it is null.
    """
    scaler = fit_scaler(points, features, ddof=1)
    names = [f"_z{i}" for i in range(len(features) + 1)]
    columns = [F.lit(1.0), *map(scaler.z, features)]
    learned = points.where(is_labelled(label)).select(
        F.col(label).cast("double").alias("_y"), *[c.alias(n) for c, n in zip(columns, names)])
    learned = learned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rate = learned.agg(F.avg("_y")).first()[0]
        if rate is None or rate in (0.0, 1.0):
            return ChurnModel(scaler, constant=rate)
        weights = np.r_[np.log(rate / (1 - rate)), np.zeros(len(features))]
        loss, slope, second = _sums(learned, names, weights, penalty)
        for _ in range(max_steps):
            step, part = np.linalg.solve(second, slope), 1.0
            if slope @ step < tolerance:
                break
            while True:  # a full step can overshoot far from the optimum
                tried = weights - part * step
                found = _sums(learned, names, tried, penalty)
                if found[0] <= loss or part < 1e-6:
                    break
                part /= 2
            weights, (loss, slope, second) = tried, found
        # One last step costs no pass and squares the remaining error.
        return ChurnModel(scaler, tuple((weights - np.linalg.solve(second, slope)).tolist()))
    finally:
        learned.unpersist()


def separation(scored: DataFrame, label: str = "churned", risk: str = "churn_risk") -> DataFrame:
    """How well the scores tell churned from retained customers, over labelled rows.

    One row: customers, churn rate, mean risk of either group, and ``auc``, the
    chance that a churned customer scores above a retained one (null unless both
    groups occur).
    """
    known = scored.where(is_labelled(label) & F.col(risk).isNotNull())
    figures = known.agg(
        F.count("*").alias("customers"), F.avg(label).alias("churn_rate"),
        F.avg(F.when(F.col(label) == 1, F.col(risk))).alias("mean_risk_churned"),
        F.avg(F.when(F.col(label) == 0, F.col(risk))).alias("mean_risk_retained"))
    auc = None
    if known.select(label).distinct().count() == 2:
        pairs = known.select(F.col(risk), F.col(label).cast("double").alias("_label"))
        auc = BinaryClassificationEvaluator(rawPredictionCol=risk, labelCol="_label", numBins=0).evaluate(pairs)
    return figures.withColumn("auc", F.lit(auc).cast("double"))
