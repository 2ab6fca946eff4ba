from __future__ import annotations

import datetime as dt

from table_checks import check_against_sql
from pyspark.sql import Row

from retailscope.contract import RAW_EVENTS_SCHEMA
from retailscope.operators.events import daily_revenue
from retailscope.plans import rollup


def test_daily_event_rollup_matches_sql(spark, sf01):
    df = rollup.daily_event_rollup(spark, sf01)
    check_against_sql(df, sf01, rollup.DAILY_EVENT_ROLLUP_SQL)


def test_daily_event_rollup_on_odd_rows(spark, odd):
    df = rollup.daily_event_rollup(spark, odd)
    check_against_sql(df, odd, rollup.DAILY_EVENT_ROLLUP_SQL)


def _events(spark, rows):
    return spark.createDataFrame([Row(*r) for r in rows], RAW_EVENTS_SCHEMA)


def test_daily_revenue_small_case(spark):
    ts = dt.datetime
    ev = _events(spark, [
        (1, 101, "South", "purchase", 10.0, ts(2026, 1, 1, 9), ts(2026, 1, 1, 9)),
        (2, 102, "West", "view", 0.0, ts(2026, 1, 1, 10), ts(2026, 1, 1, 10)),
        (3, 103, "South", "purchase", 20.0, ts(2026, 1, 1, 23, 59, 59), ts(2026, 1, 2)),
        (4, 101, "West", "purchase", 5.0, ts(2026, 1, 2), ts(2026, 1, 2)),
        (5, 102, "West", "return", 7.0, ts(2026, 1, 2, 8), ts(2026, 1, 2, 8)),
        (6, 102, "West", "purchase", float("nan"), ts(2026, 1, 3), ts(2026, 1, 3)),
        (7, 102, "West", "purchase", None, ts(2026, 1, 4), ts(2026, 1, 4)),
        (8, 102, None, None, 3.0, None, ts(2026, 1, 4)),
    ])
    got = {(r.event_date, r.region, r.event_type): (r.event_count, r.revenue)
           for r in daily_revenue(ev).collect()}
    d = dt.date
    assert got[(d(2026, 1, 1), "South", "purchase")] == (2, 30.0)
    assert got[(d(2026, 1, 1), "West", "view")] == (1, 0.0)
    assert got[(d(2026, 1, 2), "West", "purchase")] == (1, 5.0)
    assert got[(d(2026, 1, 2), "West", "return")] == (1, 0.0)
    nan_count, nan_rev = got[(d(2026, 1, 3), "West", "purchase")]
    assert nan_count == 1 and nan_rev != nan_rev
    assert got[(d(2026, 1, 4), "West", "purchase")] == (1, None)
    assert got[(None, None, None)] == (1, 0.0)
    assert sum(c for c, _ in got.values()) == 8
