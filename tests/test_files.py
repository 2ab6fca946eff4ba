from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import types as T

from retailscope.contract import RAW_EVENTS_SCHEMA
from retailscope.sources import files

SCHEMA = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("event_type", T.StringType()),
                       T.StructField("amount", T.DoubleType())])


def test_delimited_round_trip_and_positional_read(spark, tmp_path):
    df = spark.createDataFrame([Row(1, "purchase", 10.5), Row(2, " view ", None)], SCHEMA)
    out = str(tmp_path / "tsv")
    files.write_delimited(df, out, sep="\t")
    back = files.read_delimited_typed(spark, out, SCHEMA, sep="\t")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    # A field that does not parse becomes null.
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.csv").write_text("event_id,event_type,amount\n3,view,abc\n")
    rows = files.read_delimited_typed(spark, str(tmp_path / "raw"), SCHEMA).collect()
    assert [tuple(r) for r in rows] == [(None, "event_type", None), (3, "view", None)]


def test_inferred_csv_json_and_parquet(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "e.csv").write_text("event_id,amount,event_ts\n1,2.5,2026-01-01 10:00:00\n")
    df = files.read_csv_inferred(spark, str(tmp_path / "in"))
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types["event_id"] == "int" and types["amount"] == "double"
    files.write_json(df, str(tmp_path / "json"))
    assert spark.read.json(str(tmp_path / "json")).count() == 1
    files.write_parquet(df, str(tmp_path / "pq"), drop=["event_ts"])
    assert spark.read.parquet(str(tmp_path / "pq")).columns == ["event_id", "amount"]


def test_partitioned_write_and_table_created_once(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    ev = spark.createDataFrame([Row(1, 1, "South", "view", 0.0, t, t)], RAW_EVENTS_SCHEMA) \
        .selectExpr("*", "CAST(event_ts AS DATE) AS event_date")
    files.write_partitioned_parquet(ev, str(tmp_path / "lake"))
    back = spark.read.parquet(str(tmp_path / "lake"))
    assert back.where("event_date = DATE'2026-01-01'").count() == 1
    assert files.create_table_as(spark, "files_test_table", ev)
    assert not files.create_table_as(spark, "files_test_table", ev.union(ev))
    assert spark.table("files_test_table").count() == 1
