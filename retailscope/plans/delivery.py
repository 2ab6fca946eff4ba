"""One delivery of raw CSV files, end to end.

Profiles and events arrive as CSV. The job checks the contract's rules, curates the
events, rolls them up, segments customers and writes the reports. All datasets of a
delivery lie in one new version of the lake, which is published when the last one is
complete: readers see the whole previous delivery until then, also after a failed run.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.contract import DEFAULT_CONTRACT, EVENTS, PARTITION_COLUMNS, PROFILES, Contract
from retailscope.operators import events as ev
from retailscope.operators import insights, quality
from retailscope.operators.quality import DataQualityError
from retailscope.plans.segmentation import run_segment_customers
from retailscope.sources import lake
from retailscope.sources.files import read_csv

# Datasets of a delivery, by zone.
ZONES = {"curated": (EVENTS, "daily_event_rollup"),
         "analytics": ("event_type_counts", "segment_revenue", "regional_burden", "customer_segments")}


def _location(base: str, zone: str, dataset: str) -> str:
    return f"{base}/{zone}/{dataset}"


def run_process_csv_delivery(spark: SparkSession, profiles_location: str, events_location: str, lake_location: str,
                             contract: Contract = DEFAULT_CONTRACT, strict: bool = False) -> int:
    """Process the CSV files at the two locations into the lake; returns the version.

    Fields that don't fit their declared type fail the run. Violations of the contract's
    rules are written to ``reports/contract_rules``; with ``strict`` they end the run
    there. The parsed files are kept in zone ``raw``.
    """
    if not (profiles_location and events_location and lake_location):
        raise ValueError("input and output locations must be set")
    version = (lake.latest_version(spark, lake_location) or 0) + 1
    base = lake.version_path(lake_location, version)

    def parsed(location: str, name: str) -> DataFrame:
        schema, raw = contract.schema(name), _location(base, "raw", name)
        read_csv(spark, location, schema).write.mode("overwrite").parquet(raw)
        return spark.read.schema(schema).parquet(raw)

    profiles, events = parsed(profiles_location, PROFILES), parsed(events_location, EVENTS)
    rules = _location(base, "reports", "contract_rules")
    quality.validate_dataset(profiles, events).write.mode("overwrite").parquet(rules)
    if strict and not quality.dataset_is_valid(spark.read.parquet(rules)):
        raise DataQualityError(f"data quality rules failed, see {rules}")

    lake.write_partitions(ev.with_event_date(events), _location(base, "curated", EVENTS), PARTITION_COLUMNS)
    lake.write_partitions(ev.daily_revenue(events), _location(base, "curated", "daily_event_rollup"), ["event_date"])
    for name, report in (("event_type_counts", ev.count_by_event_type(events)),
                         ("segment_revenue", insights.segment_revenue(profiles, events)),
                         ("regional_burden", insights.regional_burden(profiles, events))):
        report.write.mode("overwrite").parquet(_location(base, "analytics", name))
    run_segment_customers(spark, _location(base, "raw", PROFILES), _location(base, "analytics", "customer_segments"))
    lake.publish(spark, lake_location, version)
    return version


def read_delivered(spark: SparkSession, lake_location: str, zone: str, dataset: str) -> DataFrame:
    """A dataset of the latest complete delivery; events as delivered, with ``event_date``."""
    version = lake.latest_version(spark, lake_location)
    if version is None:
        raise FileNotFoundError(f"no published delivery in {lake_location}")
    location = _location(lake.version_path(lake_location, version), zone, dataset)
    if dataset == EVENTS and zone == "curated":
        return lake.read_partitions(spark, location, DEFAULT_CONTRACT.schema(EVENTS).add("event_date", "date"))
    if dataset == "daily_event_rollup":
        return lake.read_partitions(spark, location, T.StructType().add("region", "string").add("event_type", "string")
                                    .add("event_count", "long").add("revenue", "double").add("event_date", "date"))
    return spark.read.parquet(location)


def delivery_report(spark: SparkSession, lake_location: str) -> DataFrame:
    """Zone, dataset and stored rows of every dataset of the latest delivery."""
    counts = [read_delivered(spark, lake_location, zone, name).agg(F.count("*").alias("row_count"))
              .select(F.lit(zone).alias("zone"), F.lit(name).alias("dataset"), "row_count")
              for zone, names in ZONES.items() for name in names]
    report = counts[0]
    for count in counts[1:]:
        report = report.union(count)
    return report


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Process one delivery of raw CSV files.")
    p.add_argument("--profiles", required=True)
    p.add_argument("--events", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--strict", action="store_true")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("retailscope-csv-delivery").getOrCreate()
    run_process_csv_delivery(spark, a.profiles, a.events, a.lake, strict=a.strict)
    delivery_report(spark, a.lake).show(truncate=False)


if __name__ == "__main__":
    main()
