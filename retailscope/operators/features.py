"""Behaviour features of customers: usable points, vectors and z-scores.

A point is a profile row whose features are all present and not NaN;
repeated rows are separate points. Standardisation statistics (a mean and a
deviation per feature) come from one aggregation; they are the fitted
parameters of the scaler, a few numbers, and are applied back as column
expressions so scoring stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.contract import FEATURES


def usable(features: Sequence[str] = FEATURES) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    return cond


def points(profiles: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Profile rows whose features are all present and not NaN."""
    return profiles.where(usable(features))


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """The features as one ordered ``array<double>``."""
    return F.array(*[F.col(f).cast("double") for f in features])


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES,
                      output: str = "features") -> DataFrame:
    """Pack the features into an MLlib vector; a null feature is an error."""
    return VectorAssembler(inputCols=list(features), outputCol=output,
                           handleInvalid="error").transform(df)


@dataclass(frozen=True)
class Scaler:
    """Fitted z-score parameters: per-feature mean and deviation."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float | None, ...]

    def z(self, f: str) -> Column:
        i = self.features.index(f)
        std = self.stds[i]
        if std is None or std == 0.0 or std != std:
            return F.lit(0.0)
        return (F.col(f).cast("double") - F.lit(self.means[i])) / F.lit(std)

    def transform(self, df: DataFrame, prefix: str = "z_", keep: Sequence[str] = ()) -> DataFrame:
        return df.select(*keep, *[self.z(f).alias(prefix + f) for f in self.features])


def fit_scaler(pts: DataFrame, features: Sequence[str] = FEATURES, ddof: int = 1) -> Scaler:
    """Means and deviations over ``pts`` (``ddof=1`` sample, ``ddof=0`` population)."""
    dev = F.stddev_samp if ddof == 1 else F.stddev_pop
    aggs = []
    for f in features:
        c = F.col(f).cast("double")
        aggs += [F.avg(c).alias(f"m_{f}"), dev(c).alias(f"s_{f}")]
    row = pts.agg(*aggs).first()
    means = tuple(float(row[f"m_{f}"]) if row[f"m_{f}"] is not None else 0.0 for f in features)
    stds = tuple(row[f"s_{f}"] for f in features)
    return Scaler(tuple(features), means, stds)


def standardize(pts: DataFrame, features: Sequence[str] = FEATURES, ddof: int = 1,
                keep: Sequence[str] = ("customer_id",), prefix: str = "z_") -> DataFrame:
    """Z-scores of ``features`` over ``pts``; 0 where the deviation is 0 or undefined."""
    return fit_scaler(pts, features, ddof).transform(pts, prefix, keep)
