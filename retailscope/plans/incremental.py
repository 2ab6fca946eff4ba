"""Incremental daily rollup: each landing day's own share, merged when read.

The store is partitioned by ``event_date``, then by ``batch``, the landing day. A
folder holds the mergeable state of that day's rows per region and type: row count,
amount sum and count of non-null amounts. Landing days can be applied in any order
and again: applying one replaces only its own folders under the event dates it
touches. A day is due when its number of landed rows differs from what its folders
count, so rows that land late, on an old or an already applied day, are never lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.contract import RAW_EVENTS_SCHEMA
from retailscope.functions.columns import event_date, is_purchase
from retailscope.plans.rollup import ROLLUP_COLUMNS
from retailscope.session import work_path
from retailscope.sources import tables

KEYS = ["event_date", "region", "event_type"]

STATE_SCHEMA = T.StructType([
    T.StructField("region", T.StringType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("event_count", T.LongType(), True),
    T.StructField("amount_sum", T.DoubleType(), True),
    T.StructField("amount_count", T.LongType(), True),
    T.StructField("event_date", T.DateType(), True),
    T.StructField("batch", T.DateType(), True),
])
STATE_COLUMNS = [f.name for f in STATE_SCHEMA.fields]


def batch_states(events: DataFrame) -> DataFrame:
    """Mergeable rollup state of every landing day's rows, keyed by ``batch``
    (the calendar date of ``ingest_ts``). One pass over the events; the result
    is small (landing days x event dates x regions x types)."""
    return (events.withColumn("event_date", event_date("event_ts"))
            .withColumn("batch", F.to_date("ingest_ts"))
            .groupBy("batch", *KEYS).agg(
                F.count(F.lit(1)).alias("event_count"),
                F.sum("amount").alias("amount_sum"), F.count("amount").alias("amount_count"))
            .select(*STATE_COLUMNS))


def merge_states(states: DataFrame) -> DataFrame:
    """One state per event date, region and type from those of all landing days."""
    return states.groupBy(*KEYS).agg(
        F.sum("event_count").alias("event_count"), F.sum("amount_sum").alias("amount_sum"),
        F.sum("amount_count").alias("amount_count")).where("event_count > 0")


def rollup_from_state(state: DataFrame) -> DataFrame:
    """The daily rollup (counts and purchase revenue) from stored state."""
    revenue = F.when(F.col("amount_count") > 0, F.col("amount_sum"))
    return state.select(*KEYS, "event_count",
                        F.when(is_purchase("event_type"), revenue).otherwise(F.lit(0.0))
                        .alias("revenue")).select(*ROLLUP_COLUMNS)


def due_batches(spark: SparkSession, events: DataFrame, store: str) -> list[dt.date | None]:
    """Landing days whose number of rows differs from what the store counts; None
    stands for rows without a landing time. Reads only the landing time of the events."""
    landed = events.groupBy(F.to_date("ingest_ts").alias("batch")).count().collect()
    exists = _has_files(spark, store)
    stored = {} if not exists else {r[0]: r[1] for r in _stored(spark, store).groupBy("batch")
                                    .agg(F.sum("event_count")).collect()}
    return sorted((b for b, n in landed if stored.get(b) != n), key=lambda b: (b is None, b or dt.date.max))


def _landed_on(day: Column, days: list[dt.date | None]) -> Column:
    known = day.isin([d for d in days if d is not None])
    return F.coalesce(known, F.lit(False)) | (F.lit(None in days) & day.isNull())


def _has_files(spark: SparkSession, store: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(store)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def _stored(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(store)


def run_incremental_rollup(spark: SparkSession, events_location: str, store: str,
                           batches: list[dt.date | None] | None = None) -> list[dt.date | None]:
    """Apply every landing day that is due, or those of ``batches`` that are;
    returns the days applied. Only their events are aggregated."""
    events = spark.read.schema(RAW_EVENTS_SCHEMA).parquet(events_location)
    due = due_batches(spark, events, store)
    if batches is not None:
        due = [b for b in due if b in set(batches)]
    if due:
        states = batch_states(events.where(_landed_on(F.to_date("ingest_ts"), due))).persist()
        if _has_files(spark, store):
            # Folders that a day no longer fills get an empty state, which replaces their rows.
            folders = _stored(spark, store).where(_landed_on(F.col("batch"), due)).select("event_date", "batch")
            empty = folders.exceptAll(states.select("event_date", "batch")).distinct()
            states = states.unionByName(empty.withColumn("event_count", F.lit(0).cast("long")), allowMissingColumns=True)
        (states.repartition("event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch").parquet(store))
        states.unpersist()
    return due


def read_incremental_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The daily rollup of all rows applied so far."""
    return rollup_from_state(merge_states(_stored(spark, store)))


def incremental_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The daily rollup built from the landing days' own shares."""
    store = work_path(spark, "incremental_rollup")
    run_incremental_rollup(spark, tables.table_path(root, "customer_events"), store)
    return read_incremental_rollup(spark, store)
