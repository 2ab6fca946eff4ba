"""Landing files of the raw event feed, as a DataFrame of text lines.

The feed lands CSV text files under a raw-zone prefix. They are read into
``(file_name, line_no, line)`` rows: ``file_name`` relative to the location,
``line_no`` from 1, ``line`` without its newline. Any Hadoop-compatible store
works (local, ``s3a://``, ``abfss://``, ``gs://``, ``hdfs://``); the scheme of
the location picks it.

Each landing file is read whole by one task (landing files are bounded, a few
thousand lines each), which is what gives exact line numbers; many files give
many tasks. A location ending in ``.parquet`` is taken to be such a lines
table already.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.sources.tables import EVENT_LINES_SCHEMA


def read_landing_lines(spark: SparkSession, location: str | None,
                       pattern: str = "*.csv") -> DataFrame:
    """Lines of every landing file under ``location`` (recursively)."""
    if not location:
        raise ValueError("the input location is not set")
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.schema(EVENT_LINES_SCHEMA).parquet(location)
    files = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).text(location)
             .select(F.col("_metadata.file_path").alias("path"), F.col("value")))
    base = location.rstrip("/") + "/"
    # Drop the empty piece after a final newline; keep every other line.
    body = F.when(F.col("value").endswith("\n"),
                  F.col("value").substr(F.lit(1), F.length("value") - 1)).otherwise(F.col("value"))
    rel = F.regexp_replace(F.col("path"), "^.*?" + _tail(base), "")
    return (files.select(rel.alias("file_name"),
                         F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))


def _tail(base: str) -> str:
    """Regex for the location's path part (the scheme may be normalised)."""
    path = base.split("://", 1)[-1]
    return re.escape(path.lstrip("/"))
