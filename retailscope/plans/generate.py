"""Generate synthetic events for the customers of a profile table."""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retailscope.contract import DEFAULT_CONTRACT, EVENTS, PROFILES_SCHEMA
from retailscope.operators.synthetic import generate_events
from retailscope.session import work_path
from retailscope.sources import tables

GENERATED_SCHEMA: T.StructType = DEFAULT_CONTRACT.schema(EVENTS)


def run_generate_customer_events(spark: SparkSession, profiles_location: str, output_location: str,
                                 start: dt.datetime = dt.datetime(2026, 1, 1), days: int = 90,
                                 seed: int = 42) -> str:
    """Generate events for the profiles at ``profiles_location``; write CSV with a header."""
    if not profiles_location or not output_location:
        raise ValueError("input and output locations must be set")
    profiles = spark.read.schema(PROFILES_SCHEMA).parquet(profiles_location)
    events = generate_events(profiles, start, days, seed)
    (events.write.mode("overwrite").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(output_location))
    return output_location


def read_generated(spark: SparkSession, location: str) -> DataFrame:
    return (spark.read.schema(GENERATED_SCHEMA).option("header", "true")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(location))


def generate_customer_events(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic events for the dataset's customers, written as CSV and read back."""
    out = work_path(spark, "generated_events")
    run_generate_customer_events(spark, tables.table_path(root, "customer_profiles"), out)
    return read_generated(spark, out)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Generate synthetic customer events.")
    p.add_argument("--profiles", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--start", default="2026-01-01")
    p.add_argument("--days", type=int, default=90)
    p.add_argument("--seed", type=int, default=42)
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("retailscope-generate-events").getOrCreate()
    run_generate_customer_events(spark, a.profiles, a.output,
                                 dt.datetime.fromisoformat(a.start), a.days, a.seed)


if __name__ == "__main__":
    main()
