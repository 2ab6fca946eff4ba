"""Structured Streaming jobs over the landing zone.

Each ``start_*`` function reads a folder of landing files as a stream and
returns the running :class:`StreamingQuery`. Progress and aggregation state
live in ``checkpoint`` (a shared, fault-tolerant location), so a stopped job
restarts where it left off: files already committed are not read again and
nothing is lost. ``trigger`` may be ``{"availableNow": True}`` to process
what has landed and stop, or ``{"processingTime": "1 minute"}`` to run on.

Aggregations that must include arbitrarily late rows (the daily rollup, the
event-type counts and the quality monitor) keep one state row per group and
no watermark: their group counts are bounded by dates x regions x types, not
by rows, so state stays small while no late row is ever dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailscope.contract import RAW_EVENTS_SCHEMA
from retailscope.functions.columns import is_bad_amount
from retailscope.operators import cells as cl
from retailscope.operators import events as ev
from retailscope.operators.skew import HOT_KEY_MIN_ROWS, flag_member_split, hot_keys
from retailscope.plans.curation import LAKE_COLUMNS, LAKE_SCHEMA
from retailscope.plans.rollup import ROLLUP_COLUMNS, ROLLUP_SCHEMA
from retailscope.sources.tables import CELL_PUTS_SCHEMA
from retailscope.streaming.snapshots import (log_writer, read_log, read_snapshot,
                                             snapshot_writer)

TYPE_COUNTS_SCHEMA = T.StructType([
    T.StructField("event_type", T.StringType(), True),
    T.StructField("event_count", T.LongType(), True)])

MONITOR_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType(), True),
    T.StructField("column_name", T.StringType(), True),
    T.StructField("violations", T.LongType(), True)])

CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType(), True),
    T.StructField("family", T.StringType(), True),
    T.StructField("qualifier", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("version", T.TimestampNTZType(), True)])


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing files of raw events (Parquet) under ``source`` as a stream."""
    reader = spark.readStream.schema(RAW_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


# State on local disk with a bounded cache, instead of in the executors' heap.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk; restarted ones keep the store they began with."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _DISK_STATE)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, output_mode: str,
           batch_fn) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(batch_fn))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --- running aggregations ---------------------------------------------------

def start_daily_rollup(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None
                       ) -> StreamingQuery:
    """Keep the daily rollup of counts and purchase revenue up to date.

    Late rows update earlier dates; each trigger publishes the full rollup as
    a new snapshot of ``sink``.
    """
    rollup = ev.daily_revenue(event_stream(spark, source, max_files_per_trigger))
    return _start(rollup.select(*ROLLUP_COLUMNS), checkpoint, trigger, "complete",
                  snapshot_writer(sink))


def read_daily_rollup(spark: SparkSession, sink: str) -> DataFrame:
    return read_snapshot(spark, sink, ROLLUP_SCHEMA)


def start_event_type_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None
                            ) -> StreamingQuery:
    counts = ev.count_by_event_type(event_stream(spark, source, max_files_per_trigger))
    return _start(counts, checkpoint, trigger, "complete", snapshot_writer(sink))


def read_event_type_counts(spark: SparkSession, sink: str) -> DataFrame:
    return read_snapshot(spark, sink, TYPE_COUNTS_SCHEMA)


def start_quality_monitor(spark: SparkSession, source: str, profiles: DataFrame, sink: str,
                          checkpoint: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None,
                          hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> StreamingQuery:
    """Running violation counts of the event rules.

    One query, so every count covers the same arrived rows: all rows feed the
    row count and the foreign-key and minimum rules, and the first row of each
    event id (streaming de-duplication; a null id is one value) feeds the
    distinct count. Counts only grow. Customers that already hold at least
    ``hot_key_min_rows`` landed rows when the query starts are checked against
    a broadcast of their (few) profile ids, so they never pile into one task.
    The state holds every event id, so it is kept on disk.
    """
    stream = event_stream(spark, source, max_files_per_trigger)
    known = (profiles.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
             .withColumn("_known", F.lit(True)))
    # Accounts already hot in the landed files are looked up by broadcast.
    hot = hot_keys(spark.read.schema(RAW_EVENTS_SCHEMA).parquet(source), "customer_id",
                   hot_key_min_rows)
    rows = (flag_member_split(stream, "customer_id", known, "_known", hot)
            .select(F.lit(1).alias("rows"), F.lit(0).alias("distinct_ids"),
                    F.when(~F.col("_known"), 1).otherwise(0).alias("orphans"),
                    F.when(is_bad_amount("amount"), 1).otherwise(0).alias("bad_amounts")))
    firsts = (stream.select("event_id").dropDuplicates(["event_id"])
              .select(F.lit(0).alias("rows"), F.lit(1).alias("distinct_ids"),
                      F.lit(0).alias("orphans"), F.lit(0).alias("bad_amounts")))
    totals = rows.unionByName(firsts).agg(*[F.sum(c).alias(c) for c in
                                            ("rows", "distinct_ids", "orphans", "bad_amounts")])
    def rule(name: str, column: str, violations) -> F.Column:
        return F.struct(F.lit(name).alias("rule"), F.lit(column).alias("column_name"),
                        violations.cast("bigint").alias("violations"))

    def total(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0))

    monitor = totals.select(F.explode(F.array(
        rule("unique", "event_id", total("rows") - total("distinct_ids")),
        rule("foreign_key", "customer_id", total("orphans")),
        rule("minimum", "amount", total("bad_amounts")))).alias("m")).select("m.*")
    with _state_on_disk(spark):
        return _start(monitor, checkpoint, trigger, "complete", snapshot_writer(sink))


def read_quality_monitor(spark: SparkSession, sink: str) -> DataFrame:
    return read_snapshot(spark, sink, MONITOR_SCHEMA)


# --- appends -----------------------------------------------------------------

def start_event_lake_append(spark: SparkSession, source: str, lake: str, checkpoint: str,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None
                            ) -> StreamingQuery:
    """Land every delivered row once into date-partitioned Parquet.

    The file sink commits each batch in its own log, so a restarted job
    neither loses nor duplicates rows, and readers see only committed files.
    """
    rows = ev.with_event_date(event_stream(spark, source, max_files_per_trigger)).select(*LAKE_COLUMNS)
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).partitionBy("event_date")
            .trigger(**(trigger or {"availableNow": True})).start(lake))


def read_event_lake(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.schema(LAKE_SCHEMA).parquet(lake).select(*LAKE_COLUMNS)


def start_cell_upserts(spark: SparkSession, source: str, declared: list[str], store: str,
                       checkpoint: str, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Apply arriving puts to the keyed store.

    Each batch appends its accepted puts to the store's put log and its
    rejected puts (undeclared families) to the side output, both keyed by the
    batch id. The current value of a cell is the latest version in the log,
    so a put arriving after a newer version changes nothing.
    """
    reader = spark.readStream.schema(CELL_PUTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    puts = reader.parquet(source)
    accepted_log = log_writer(f"{store.rstrip('/')}/puts")
    rejected_log = log_writer(f"{store.rstrip('/')}/rejected")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        accepted, rejected = cl.split_puts(batch, declared)
        accepted_log(accepted, batch_id)
        rejected_log(rejected, batch_id)
        batch.unpersist()

    return _start(puts, checkpoint, trigger, "append", apply)


def read_current_cells(spark: SparkSession, store: str) -> DataFrame:
    """One row per cell: the latest put (ties to the greatest value)."""
    log = read_log(spark, f"{store.rstrip('/')}/puts", CELL_PUTS_SCHEMA)
    return cl.latest_cells(log.withColumnRenamed("put_ts", "version")).select(*cl.CELL_COLUMNS)


def read_rejected_puts(spark: SparkSession, store: str) -> DataFrame:
    return read_log(spark, f"{store.rstrip('/')}/rejected", CELL_PUTS_SCHEMA)



# Final result of the running quality monitor over all arrived rows.
QUALITY_MONITOR_SQL = """
SELECT 'unique' AS rule, 'event_id' AS column_name,
       count(*) - count(DISTINCT event_id)
         - (CASE WHEN count(*) FILTER (WHERE event_id IS NULL) > 0 THEN 1 ELSE 0 END) AS violations
FROM customer_events
UNION ALL
SELECT 'foreign_key', 'customer_id', count(*) FROM customer_events e
WHERE e.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_profiles p WHERE p.customer_id = e.customer_id)
UNION ALL
SELECT 'minimum', 'amount', count(*) FROM customer_events
WHERE amount IS NULL OR isnan(amount) OR amount < 0
"""

# Current cells after every put of a declared family has arrived.
CELL_UPSERTS_SQL = """
SELECT row_key, family, qualifier, value, put_ts AS version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY put_ts DESC, value DESC) AS rn
  FROM cell_puts
  WHERE family IN (SELECT family FROM cell_families WHERE table_name = 'customer_events'))
WHERE rn = 1
"""
