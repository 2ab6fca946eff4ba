"""The rollup restated after corrections in the event store."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from table_checks import check_against_sql

from retailscope.contract import RAW_EVENTS_SCHEMA
from retailscope.plans import restatement
from retailscope.sources import tables


def test_restated_rollup_matches_sql(spark, odd, sf001):
    for root in (odd, sf001):
        restated = restatement.restate_daily_rollup(spark, root)
        check_against_sql(restated, root, restatement.RESTATE_DAILY_ROLLUP_SQL)
        n = tables.events(spark, root).count()
        assert restated.agg(F.sum("event_count"), F.sum("old_event_count")).first()[:] == (n, n)


def test_which_corrections_count(spark):
    day = lambda d: dt.datetime(2026, 1, d)
    events = spark.createDataFrame(
        [(1, 7, "South", "purchase", 5.0, day(1), day(2)), (1, 7, "South", "purchase", None, day(1), day(9)),
         (2, 7, "West", "view", 0.0, day(1), day(2)), (3, 7, None, "purchase", float("nan"), day(1), day(9)),
         (None, 7, "West", "view", 0.0, day(1), day(2))], RAW_EVENTS_SCHEMA)
    puts = spark.createDataFrame(
        [("1", "metrics", "amount", "8.50", day(3)), ("1", "metrics", "amount", "9,9", day(5)),  # not a number
         ("1", "event", "region", "East", day(3)),  # a later row has a region
         ("2", "event", "type", "cart", day(3)), ("2", "event", "type", "search", day(3)),  # the greater value
         ("02", "event", "region", "East", day(20)), ("2", "Event", "region", "East", day(20)),
         ("3", "event", "region", "", day(3)), ("3", "metrics", "amount", "-1", day(3))], tables.CELL_PUTS_SCHEMA)
    rows = restatement.correct_events(events, puts).select("event_id", "new_event_type", "new_region", "new_amount").collect()
    assert sorted((tuple(r) for r in rows), key=str) == sorted(
        [(1, "purchase", "South", 8.5), (1, "purchase", "South", 8.5), (2, "search", "West", 0.0),
         (3, "purchase", "", -1.0), (None, "view", "West", 0.0)], key=str)


def test_output_is_partitioned_by_date(spark, odd, tmp_path):
    out = str(tmp_path / "rollup")
    restatement.run_restate_daily_rollup(spark, f"{odd}/customer_events.parquet", f"{odd}/cell_puts.parquet", out)
    assert all(name.startswith("event_date=") for name in os.listdir(out) if name[0] not in "._")
