"""Retention of weekly cohorts."""

from __future__ import annotations

import datetime as dt

from table_checks import check_against_sql

from retailscope.contract import RAW_EVENTS_SCHEMA
from retailscope.plans import retention
from retailscope.sources import tables


def test_cohorts_match_sql(spark, odd, sf001):
    for root in (odd, sf001):
        check_against_sql(retention.customer_retention_cohorts(spark, root), root, retention.CUSTOMER_RETENTION_COHORTS_SQL)


def test_repeated_deliveries_change_nothing(spark, sf001):
    events = tables.events(spark, sf001)
    again = events.withColumn("ingest_ts", events.ingest_ts + dt.timedelta(days=1))
    sizes = lambda df: {(r.cohort_week, r.week): r[2:4] for r in retention.retention_cohorts(df).collect()}
    once = sizes(events)
    assert sizes(events.union(again)) == once
    assert all(customers == active for (cohort, week), (customers, active) in once.items() if cohort == week)


def test_weeks_without_activity_and_edges_of_the_period(spark):
    at = lambda day, second=0: dt.datetime(2026, 1, 1) + dt.timedelta(days=day, seconds=second)
    nan = float("nan")
    rows = [(1, 7, "South", "view", 0.0, at(0), at(0)), (2, 7, "South", "purchase", 5.0, at(13, 86399), at(0)),
            (3, 7, "South", "purchase", nan, at(14), at(0)), (4, 7, "South", "Purchase", 9.0, at(14), at(0)),
            (5, 8, "South", "view", 0.0, at(0, -1), at(0)), (6, 8, "South", "view", 0.0, at(90), at(0)),
            (7, None, "South", "view", 0.0, at(1), at(0)), (8, 9, None, "purchase", 2.0, at(89), at(0))]
    found = sorted(tuple(r) for r in retention.retention_cohorts(spark.createDataFrame(rows, RAW_EVENTS_SCHEMA)).collect())
    assert found == [(0, w, 1, int(w < 3), 5.0 if w == 1 else 0.0) for w in range(13)] + [(12, 12, 1, 1, 2.0)]
    assert retention.retention_cohorts(spark.createDataFrame([], RAW_EVENTS_SCHEMA)).isEmpty()
