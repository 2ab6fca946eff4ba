from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from table_checks import duck
from pyspark.sql import Row

from retailscope.contract import PROFILES_SCHEMA, RAW_EVENTS_SCHEMA
from retailscope.operators import quality
from retailscope.plans import validation as v


def test_quarantine_and_clean_partition_the_input(spark, odd):
    q = v.quarantine_invalid_events(spark, odd)
    c = v.clean_customer_events(spark, odd)
    n_in = spark.read.parquet(f"{odd}/customer_events.parquet").count()
    assert q.count() + c.count() == n_in
    assert c.groupBy("event_id").count().where("count > 1").count() == 0
    assert c.where("event_id IS NULL").count() == 0
    got = {r.reason: r["count"] for r in q.groupBy("reason").count().collect()}
    con = duck(odd)
    missing = con.execute("SELECT count(*) FROM customer_events WHERE event_id IS NULL").fetchall()[0][0]
    dups = con.execute("SELECT count(*) - count(DISTINCT event_id) FROM customer_events "
                       "WHERE event_id IS NOT NULL").fetchall()[0][0]
    assert got["missing_event_id"] == missing
    assert got["duplicate_event_id"] == dups


def _ev(spark, rows):
    return spark.createDataFrame([Row(*r) for r in rows], RAW_EVENTS_SCHEMA)


def test_first_reason_wins(spark):
    t = dt.datetime(2026, 1, 1)
    later = dt.datetime(2026, 1, 2)
    profiles = spark.createDataFrame(
        [Row(101, "South", "Core", 1.0, 1, 1, 1, 1.0, 1, 1, 1.0, 0)], PROFILES_SCHEMA)
    events = _ev(spark, [
        (None, 101, "South", "view", 0.0, t, t),          # missing id
        (1, 101, "South", "view", -1.0, t, t),            # stays, bad amount
        (1, 101, "South", "view", 0.0, t, later),         # later copy: duplicate
        (2, 999, "South", "view", 0.0, t, t),             # unknown customer
        (3, None, "South", "view", 0.0, t, t),            # null customer
        (4, 101, "South", "purchase", float("nan"), t, t),
        (5, 101, "South", "purchase", None, t, t),
        (6, 101, "South", "purchase", 12.5, t, t),        # clean
    ])
    for kwargs in ({}, {"min_rows": 1, "max_keys": 2}):
        got = sorted(((r.event_id, r.reason) for r in
                      quality.classify_events(events, profiles, **kwargs).collect()), key=str)
        assert got == sorted([
            (None, "missing_event_id"), (1, "bad_amount"), (1, "duplicate_event_id"),
            (2, "unknown_customer"), (3, "unknown_customer"), (4, "bad_amount"),
            (5, "bad_amount"), (6, None)], key=str)


def test_no_bad_event_gives_an_empty_quarantine(spark, tmp_path):
    from retailscope.contract import RAW_EVENTS_SCHEMA
    from retailscope.plans import validation

    events = spark.createDataFrame([], RAW_EVENTS_SCHEMA)
    events.withColumn("reason", F.lit(None).cast("string")).withColumn("zone", F.lit("clean")) \
        .write.partitionBy("zone").parquet(str(tmp_path / "zones"))
    assert validation.read_zone(spark, str(tmp_path / "zones"), "quarantine").count() == 0
