"""Exactly-once snapshot and log sinks for ``foreachBatch``.

A micro-batch may be re-run after a failure with the same batch id, so every
write here is keyed by the batch id and replaces what an earlier attempt of
that batch left behind:

* snapshots: the full result of a complete-mode aggregation goes to
  ``<sink>/_v<batch>``, then the batch id is published; readers take the
  highest published snapshot, never a half-written one;
* logs: rows of a batch go to ``<sink>/batch_id=<batch>``; re-running the
  batch replaces that folder, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retailscope.sources import lake


def snapshot_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each batch's full result as a snapshot."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(lake.version_path(sink, batch_id + 1))
        lake.publish(batch.sparkSession, sink, batch_id + 1)
    return write


def read_snapshot(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The latest published snapshot."""
    return lake.read_version(spark, sink, schema)


def log_writer(sink: str, partition_by: tuple[str, ...] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")
    return write


def read_log(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All logged rows (the batch id folders are read as one table)."""
    cols = [f.name for f in schema.fields]
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType(), True)])
    return spark.read.schema(full).parquet(sink).select(*cols)
