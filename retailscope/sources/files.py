"""Plain file sources and sinks: CSV, delimited text, Parquet and JSON Lines.

Readers take any Hadoop-compatible location. Writers replace their output.

``write_csv`` and ``read_csv`` keep every value: null and empty text stay apart, and
text may hold spaces, commas, quotes and line breaks. A file with line breaks inside
fields is read by one task, so large datasets should come as many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retailscope.contract import PROFILES_SCHEMA


# Shared by reading and writing CSV without loss.
_CSV = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
# What an unquoted empty field reads as; no text is equal to it.
_NULL = "\0null\0"


def write_csv(df: DataFrame, location: str) -> None:
    """Replace ``location`` with CSV files with a header."""
    df.write.mode("overwrite").options(**_CSV).csv(location)


def read_csv(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header and a declared schema.

    Fails on other column names and on values that don't fit their type, instead of
    reading them as null.
    """
    return (spark.read.schema(schema).options(**_CSV, multiLine="true", nullValue=_NULL, enforceSchema="false",
                                              mode="FAILFAST").csv(location))


def read_declared(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """A dataset with a declared schema: CSV if ``location`` ends in ``.csv``, else Parquet."""
    if location.rstrip("/").endswith(".csv"):
        return read_csv(spark, location, schema)
    return spark.read.schema(schema).parquet(location)


def read_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Customer profiles from Parquet or CSV files."""
    return read_declared(spark, location, PROFILES_SCHEMA)


def read_csv_inferred(spark: SparkSession, location: str) -> DataFrame:
    """CSV files with a header; the reader infers each column's type.

    Inference costs an extra pass over the data; prefer a declared schema for
    production reads (see :func:`read_delimited_typed`).
    """
    if not location:
        raise ValueError("the input location is not set")
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("recursiveFileLookup", "true").csv(location))


def read_delimited_typed(spark: SparkSession, location: str, schema: T.StructType,
                         sep: str = ",") -> DataFrame:
    """Fields by position with a fixed schema, no header and no quote handling;
    a field that does not parse, or is missing, becomes null."""
    return (spark.read.schema(schema).option("sep", sep).option("quote", "")
            .option("header", "false").option("mode", "PERMISSIVE").csv(location))


def write_parquet(df: DataFrame, location: str, drop: Sequence[str] = ()) -> None:
    """Drop working columns and replace ``location`` with unpartitioned Parquet."""
    df.drop(*drop).write.mode("overwrite").parquet(location)


def write_json(df: DataFrame, location: str) -> None:
    """Replace ``location`` with JSON Lines."""
    df.write.mode("overwrite").json(location)


def write_delimited(df: DataFrame, location: str, sep: str = ",", header: bool = False) -> None:
    """Replace ``location`` with delimited text, keeping spaces as they are."""
    (df.write.mode("overwrite").option("sep", sep).option("header", str(header).lower())
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(location))


def write_partitioned_parquet(df: DataFrame, location: str, by: Sequence[str] = ("event_date",)) -> None:
    """Replace ``location`` with Parquet partitioned by ``by``.

    The ``rebalance`` hint lets adaptive execution split a large partition
    value over several files and merge small ones.
    """
    (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*by).parquet(location))


def create_table_as(spark: SparkSession, name: str, df: DataFrame) -> bool:
    """Materialise ``df`` as a managed Parquet table unless ``name`` exists.

    An existing table is not refreshed. Returns whether the table was created.
    """
    if spark.catalog.tableExists(name):
        return False
    df.write.format("parquet").saveAsTable(name)
    return True
