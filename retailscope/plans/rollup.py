"""Curated daily rollups of the event table.

``run_daily_event_rollup`` is the curation job: raw events in, a rollup of
event counts and purchase revenue per date, region and event type out, written
as Parquet partitioned by date. The rollup output is small (dates x regions x
types), so it is written with one file per date.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retailscope.contract import RAW_EVENTS_SCHEMA
from retailscope.operators.events import daily_revenue
from retailscope.session import work_path
from retailscope.sources import tables

ROLLUP_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType(), True),
    T.StructField("region", T.StringType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("event_count", T.LongType(), True),
    T.StructField("revenue", T.DoubleType(), True),
])
ROLLUP_COLUMNS = [f.name for f in ROLLUP_SCHEMA.fields]

# Daily rollup over the raw event table: counts per date, region and type,
# purchase revenue summed as decimals (NaN or infinities propagate).
DAILY_EVENT_ROLLUP_SQL = """
SELECT CAST(event_ts AS DATE) AS event_date, region, event_type,
       count(*) AS event_count,
       CASE WHEN event_type = 'purchase' THEN
            CASE WHEN count(*) FILTER (WHERE NOT isfinite(amount)) > 0
                 THEN sum(amount) FILTER (WHERE NOT isfinite(amount))
                 ELSE CAST(sum(CAST(CASE WHEN isfinite(amount) THEN amount END AS DECIMAL(38,6))) AS DOUBLE)
            END
       ELSE CAST(0.0 AS DOUBLE) END AS revenue
FROM customer_events
GROUP BY 1, 2, 3
"""


def read_raw_events(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Raw events with the declared schema (Parquet, or CSV with a header)."""
    if not location:
        raise ValueError("the input location is not set")
    reader = spark.read.schema(RAW_EVENTS_SCHEMA)
    if fmt == "csv":
        return reader.option("header", "true").csv(location)
    return reader.parquet(location)


def write_rollup(rollup: DataFrame, output: str) -> None:
    """Replace the whole output with the rollup, one folder per event date."""
    (rollup.repartition("event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy("event_date").parquet(output))


def read_rollup(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(ROLLUP_SCHEMA).parquet(location).select(*ROLLUP_COLUMNS)


def run_daily_event_rollup(spark: SparkSession, input_location: str, output_location: str,
                           fmt: str = "parquet") -> str:
    """The curation job: read raw events, roll up per day, write partitioned Parquet."""
    if not output_location:
        raise ValueError("the output location is not set")
    events = read_raw_events(spark, input_location, fmt)
    write_rollup(daily_revenue(events).select(*ROLLUP_COLUMNS), output_location)
    return output_location


def daily_event_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup of the dataset's events, written to working storage and read back."""
    out = work_path(spark, "daily_event_rollup")
    run_daily_event_rollup(spark, tables.table_path(root, "customer_events"), out)
    return read_rollup(spark, out)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Curate raw events into a daily rollup.")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("daily_event_rollup").getOrCreate()
    run_daily_event_rollup(spark, args.input, args.output, args.format)


if __name__ == "__main__":
    main()
