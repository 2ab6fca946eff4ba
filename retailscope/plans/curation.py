"""Event curation jobs: row-level transforms, counts, catalog tables and the lake.

Each public function taking ``(spark, root)`` reads the raw tables under
``root`` and returns its result as a DataFrame; jobs that write take explicit
locations and can be run on their own.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.contract import PARTITION_COLUMNS, RAW_EVENTS_SCHEMA
from retailscope.operators import events as ev
from retailscope.session import work_path
from retailscope.sources import lake, tables

LAKE_SCHEMA = T.StructType(
    RAW_EVENTS_SCHEMA.fields + [T.StructField("event_date", T.DateType(), True)])
LAKE_COLUMNS = [f.name for f in LAKE_SCHEMA.fields]

# Every event with its calendar date.
EVENT_DATES_SQL = """
SELECT *, CAST(event_ts AS DATE) AS event_date FROM customer_events
"""

# Every event with its purchase revenue (amount for exact 'purchase', else 0).
EVENT_REVENUE_SQL = """
SELECT *, CASE WHEN event_type = 'purchase' THEN amount ELSE CAST(0.0 AS DOUBLE) END AS revenue
FROM customer_events
"""

# Events that carry an event id.
DROP_NULL_EVENT_KEYS_SQL = """
SELECT * FROM customer_events WHERE event_id IS NOT NULL
"""

# Exact purchase events.
PURCHASE_EVENTS_SQL = """
SELECT * FROM customer_events WHERE event_type = 'purchase'
"""

# One row per distinct six-column event, with its earliest landing time.
DEDUPLICATE_CUSTOMER_EVENTS_SQL = """
SELECT event_id, customer_id, region, event_type, amount, event_ts, min(ingest_ts) AS ingest_ts
FROM customer_events
GROUP BY event_id, customer_id, region, event_type, amount, event_ts
"""

# Event counts per funnel stage, zero-filled, in funnel order.
EVENT_FUNNEL_SQL = """
WITH stages(stage, stage_order) AS (
  VALUES ('view', 1), ('search', 2), ('cart', 3), ('purchase', 4), ('support', 5), ('return', 6))
SELECT s.stage, CAST(s.stage_order AS INTEGER) AS stage_order,
       CAST(count(e.event_type) AS BIGINT) AS events
FROM stages s LEFT JOIN customer_events e ON e.event_type = s.stage
GROUP BY s.stage, s.stage_order
"""

# Event counts per event type as stored.
EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, count(*) AS event_count FROM customer_events GROUP BY event_type
"""

# Daily summary of counts and amounts of every type.
DAILY_EVENT_SUMMARY_TABLE_SQL = """
SELECT CAST(event_ts AS DATE) AS event_date, region, event_type,
       count(*) AS event_count,
       CASE WHEN count(*) FILTER (WHERE NOT isfinite(amount)) > 0
            THEN sum(amount) FILTER (WHERE NOT isfinite(amount))
            ELSE CAST(sum(CAST(CASE WHEN isfinite(amount) THEN amount END AS DECIMAL(38,6))) AS DOUBLE)
       END AS total_amount
FROM customer_events
GROUP BY 1, 2, 3
"""

# The lake holds every event once per delivered row, with its date.
EVENT_LAKE_SQL = EVENT_DATES_SQL


def event_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its calendar date ``event_date`` (null time, null date)."""
    return ev.with_event_date(tables.events(spark, root))


def event_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Every event with ``revenue``: the amount for exact ``purchase`` rows, else 0.0."""
    return ev.with_revenue(tables.events(spark, root))


def drop_null_event_keys(spark: SparkSession, root: str) -> DataFrame:
    """Events that carry an event id, repeated rows kept."""
    return ev.drop_null_keys(tables.events(spark, root), "event_id")


def purchase_events(spark: SparkSession, root: str) -> DataFrame:
    """Events whose type is exactly ``purchase`` (no trimming or case folding)."""
    return ev.filter_event_type(tables.events(spark, root))


def deduplicate_customer_events(spark: SparkSession, root: str) -> DataFrame:
    """Re-delivered copies collapsed: one row per distinct six-column event, earliest landing time."""
    return ev.deduplicate_events(tables.events(spark, root))


def event_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Event counts per funnel stage, zero-filled, with the stage's position."""
    return ev.event_funnel(tables.events(spark, root))


# --- word-count style job: tab-separated key and count lines -----------------

def run_event_type_counts(spark: SparkSession, input_location: str, output_location: str) -> str:
    """Count events per type and write ``type<TAB>count`` lines sorted by key.

    The global sort range-partitions the (small) count table, so part files
    are in key order and each is sorted. A null type is written as ``\\N``;
    spaces are kept, and a type holding a tab or quote is quoted.
    """
    if not input_location or not output_location:
        raise ValueError("input and output locations must be set")
    counts = ev.count_by_event_type(spark.read.schema(RAW_EVENTS_SCHEMA).parquet(input_location))
    (counts.orderBy(F.col("event_type").asc_nulls_first())
     .write.mode("overwrite").option("sep", "\t").option("header", "false")
     .option("nullValue", "\\N").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(output_location))
    return output_location


def read_type_counts(spark: SparkSession, location: str) -> DataFrame:
    schema = T.StructType([T.StructField("event_type", T.StringType(), True),
                           T.StructField("event_count", T.LongType(), True)])
    return (spark.read.schema(schema).option("sep", "\t").option("nullValue", "\\N")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(location))


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Event counts per type, written as sorted tab-separated lines and read back."""
    out = work_path(spark, "event_type_counts")
    run_event_type_counts(spark, tables.table_path(root, "customer_events"), out)
    return read_type_counts(spark, out)


# --- catalog tables ---------------------------------------------------------

def register_external_events(spark: SparkSession, name: str, location: str,
                             fmt: str = "parquet") -> None:
    """Expose raw event files to SQL without copying; a no-op if ``name`` exists."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_EVENTS_SCHEMA.fields)
    options = "OPTIONS (header 'true')" if fmt == "csv" else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt} {options} "
              f"LOCATION '{location}'")


def create_daily_summary_table(spark: SparkSession, name: str, source_table: str) -> None:
    """Materialise the daily summary as a managed Parquet table, only if absent.

    An existing table is never refreshed.
    """
    if spark.catalog.tableExists(name):
        return
    summary = ev.daily_event_summary(spark.table(source_table))
    summary.createOrReplaceTempView(f"{name.replace('.', '_')}_source")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet AS "
              f"SELECT event_date, region, event_type, event_count, total_amount "
              f"FROM {name.replace('.', '_')}_source")


def run_daily_event_summary_table(spark: SparkSession, events_location: str, database: str,
                                  database_location: str | None = None) -> str:
    """Register raw events as ``<database>.raw_customer_events`` and build
    ``<database>.daily_event_summary`` from it. Returns the summary table name."""
    loc = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    raw = f"{database}.raw_customer_events"
    summary = f"{database}.daily_event_summary"
    register_external_events(spark, raw, events_location)
    create_daily_summary_table(spark, summary, raw)
    return summary


def daily_event_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """The managed daily summary table built over the external raw-event table."""
    database = f"retailscope_{uuid.uuid4().hex[:12]}"
    name = run_daily_event_summary_table(
        spark, tables.table_path(root, "customer_events"), database,
        work_path(spark, "warehouse"))
    return spark.table(name)


# --- partitioned lake -------------------------------------------------------

def run_convert_events_to_lake(spark: SparkSession, input_location: str, lake_location: str,
                               partition_by=PARTITION_COLUMNS) -> int:
    """Curate raw events into the lake partitioned by date then region.

    Writes a new published version, which replaces the previous output for
    every reader. Returns the version number.
    """
    events = spark.read.schema(RAW_EVENTS_SCHEMA).parquet(input_location)
    return lake.write_version(ev.with_event_date(events).select(*LAKE_COLUMNS),
                              lake_location, partition_by)


def run_compact_lake(spark: SparkSession, lake_location: str,
                     partition_by=PARTITION_COLUMNS) -> int:
    """Rewrite the latest lake version into fewer, larger files per partition.

    The compacted copy is a new version, published only once complete.
    """
    current = lake.read_version(spark, lake_location, LAKE_SCHEMA)
    return lake.write_version(current, lake_location, partition_by)


def read_lake_dates(spark: SparkSession, lake_location: str, start, end,
                    regions=None) -> DataFrame:
    """Events of the latest lake version with ``start <= event_date <= end``
    (and, optionally, in ``regions``). The predicates are on partition
    columns, so only the matching folders are listed and read."""
    folders = F.col("event_date").between(F.lit(start), F.lit(end))
    if regions is not None:
        folders = folders & F.col("region").isin(list(regions))
    return lake.read_version(spark, lake_location, LAKE_SCHEMA, where=folders)


def convert_events_to_partitioned_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Raw events written to the date- and region-partitioned lake and read back."""
    out = work_path(spark, "event_lake")
    run_convert_events_to_lake(spark, tables.table_path(root, "customer_events"), out)
    return lake.read_version(spark, out, LAKE_SCHEMA)


def compact_event_partitions(spark: SparkSession, root: str) -> DataFrame:
    """The lake after compaction into fewer files per partition (same rows)."""
    out = work_path(spark, "event_lake")
    run_convert_events_to_lake(spark, tables.table_path(root, "customer_events"), out)
    run_compact_lake(spark, out)
    return lake.read_version(spark, out, LAKE_SCHEMA)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Event curation jobs.")
    p.add_argument("job", choices=["event-type-counts", "convert", "compact"])
    p.add_argument("--input")
    p.add_argument("--output", required=True)
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"retailscope-{a.job}").getOrCreate()
    if a.job == "event-type-counts":
        run_event_type_counts(spark, a.input, a.output)
    elif a.job == "convert":
        run_convert_events_to_lake(spark, a.input, a.output)
    else:
        run_compact_lake(spark, a.output)


if __name__ == "__main__":
    main()
