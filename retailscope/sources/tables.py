"""Reading the raw tables of a dataset root.

A root is any Hadoop-compatible folder (local path, ``s3a://``, ``abfss://``,
``hdfs://``...) holding one Parquet dataset per table, ``<root>/<name>.parquet``.
Tables with a declared schema are read with it, so no inference scan runs and
types are fixed by the contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retailscope.contract import (EVENTS, PROFILES, PROFILES_SCHEMA,
                                  RAW_EVENTS_SCHEMA)

EVENT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

CELL_PUTS_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType(), True),
    T.StructField("family", T.StringType(), True),
    T.StructField("qualifier", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("put_ts", T.TimestampNTZType(), True),
])

CELL_FAMILIES_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), True),
    T.StructField("family", T.StringType(), True),
])

SCHEMAS = {
    EVENTS: RAW_EVENTS_SCHEMA,
    PROFILES: PROFILES_SCHEMA,
    "event_lines": EVENT_LINES_SCHEMA,
    "cell_puts": CELL_PUTS_SCHEMA,
    "cell_families": CELL_FAMILIES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    if not root:
        raise ValueError("the dataset location is not set")
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema, if any."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EVENTS)


def profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PROFILES)
