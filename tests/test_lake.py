"""Partitioned lake: empty text and null stay apart, filters prune folders."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.sources import lake


def test_empty_and_null_text_read_back_as_written(spark, tmp_path):
    rows = [(1, "South"), (2, ""), (3, None), (4, " "), (5, "")]
    schema = T.StructType().add("id", "long").add("region", "string")
    lake.write_version(spark.createDataFrame(rows, schema), str(tmp_path), ["region"])
    assert sorted(map(tuple, lake.read_version(spark, str(tmp_path), schema).collect())) == rows
    south = lake.read_version(spark, str(tmp_path), schema, where=F.col("region") == "South")
    assert "PartitionFilters: [isnotnull(region" in south._jdf.queryExecution().executedPlan().toString()
    assert [r.id for r in south.collect()] == [1]
