"""A versioned, partitioned Parquet lake.

Each write lands in a new hidden version folder ``<lake>/_v<NNNNN>``; only
after that write has committed is the version published by appending a
marker row to ``<lake>/_published``. Readers resolve the highest published
version, so they never see a version (or a partition) half written, and a
failed or retried write leaves the published state untouched.

Partition folders can't tell empty text from null. Rows whose partition column is
empty carry that in a column of their files, so they read back as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER_SCHEMA = T.StructType([T.StructField("version", T.IntegerType(), False)])


def _markers(lake: str) -> str:
    return f"{lake.rstrip('/')}/_published"


def version_path(lake: str, version: int) -> str:
    return f"{lake.rstrip('/')}/_v{version:05d}"


def latest_version(spark: SparkSession, lake: str) -> int | None:
    """Highest published version, or None when nothing is published yet."""
    try:
        row = (spark.read.schema(_MARKER_SCHEMA).json(_markers(lake))
               .agg(F.max("version").alias("v")).first())
    except Exception as exc:  # no marker folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None else row["v"]


def publish(spark: SparkSession, lake: str, version: int) -> None:
    (spark.createDataFrame([(version,)], _MARKER_SCHEMA).coalesce(1)
     .write.mode("append").json(_markers(lake)))


def _empty_mark(column: str) -> str:
    return f"_{column}_empty"


def write_partitions(df: DataFrame, location: str, partition_by: Sequence[str]) -> None:
    """Replace ``location`` with ``df``, partitioned and with empty text kept."""
    texts = [c for c, kind in df.dtypes if kind == "string" and c in partition_by]
    marked = df.select("*", *[F.when(F.col(c) == "", True).alias(_empty_mark(c)) for c in texts])
    (marked.hint("rebalance", *partition_by).write.mode("overwrite")
     .partitionBy(*partition_by).parquet(location))


def read_partitions(spark: SparkSession, location: str, schema: T.StructType,
                    where: Column | None = None) -> DataFrame:
    """Read what ``write_partitions`` wrote. ``where`` is applied to the partition
    folders, so only matching ones are read."""
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    marks = [T.StructField(_empty_mark(c), T.BooleanType()) for c in texts]
    df = spark.read.schema(T.StructType([*schema.fields, *marks])).parquet(location)
    if where is not None:
        df = df.where(where)
    text = lambda c: F.when(F.col(_empty_mark(c)), F.lit("")).otherwise(F.col(c)).alias(c)
    return df.select(*[text(f.name) if f.name in texts else f.name for f in schema.fields])


def write_version(df: DataFrame, lake: str, partition_by: Sequence[str]) -> int:
    """Write ``df`` as the next version of ``lake`` and publish it.

    The ``rebalance`` hint lets adaptive execution split a hot partition over
    several tasks and merge small ones, so each lake partition gets a few
    files of the advisory size instead of one file per task.
    """
    spark = df.sparkSession
    current = latest_version(spark, lake)
    version = 1 if current is None else current + 1
    write_partitions(df, version_path(lake, version), partition_by)
    publish(spark, lake, version)
    return version


def read_version(spark: SparkSession, lake: str, schema: T.StructType,
                 version: int | None = None, where: Column | None = None) -> DataFrame:
    """Read a published version (the latest by default) with ``schema``."""
    if version is None:
        version = latest_version(spark, lake)
        if version is None:
            raise FileNotFoundError(f"no published version in {lake}")
    return read_partitions(spark, version_path(lake, version), schema, where)
