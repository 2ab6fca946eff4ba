"""Churn scoring job: a risk for every customer and a report on its quality."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from retailscope.operators import churn
from retailscope.operators.features import points
from retailscope.session import work_path
from retailscope.sources import tables
from retailscope.sources.files import read_profiles


def run_score_churn_risk(spark: SparkSession, input_location: str, output_location: str) -> churn.ChurnModel:
    """Learn churn from the profiles at ``input_location`` (Parquet or CSV) and score them.

    Writes ``customer_id``, ``churned`` and ``churn_risk`` of every usable profile to
    ``<output>/scores`` and the separation report to ``<output>/separation``.
    """
    if not input_location or not output_location:
        raise ValueError("input and output locations must be set")
    usable = points(read_profiles(spark, input_location))
    model = churn.fit_churn(usable)
    scores = f"{output_location}/scores"
    usable.select("customer_id", "churned", model.risk().alias("churn_risk")).write.mode("overwrite").parquet(scores)
    churn.separation(spark.read.parquet(scores)).write.mode("overwrite").json(f"{output_location}/separation")
    return model


def score_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    """Churn risk of every usable profile under ``root``."""
    out = work_path(spark, "churn_risk")
    run_score_churn_risk(spark, tables.table_path(root, "customer_profiles"), out)
    return spark.read.parquet(f"{out}/scores")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Score every customer's churn risk.")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("retailscope-churn-risk").getOrCreate()
    run_score_churn_risk(spark, a.input, a.output)
    spark.read.json(f"{a.output}/separation").show(truncate=False)


if __name__ == "__main__":
    main()
