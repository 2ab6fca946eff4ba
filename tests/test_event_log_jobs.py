"""Merged feeds, refreshed behaviour measures and the exported event store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from table_checks import check_against_sql

from retailscope.contract import PROFILES_SCHEMA, RAW_EVENTS_SCHEMA
from retailscope.operators import cells
from retailscope.plans import behaviour, feeds, keyed
from retailscope.sources import lake, tables


def test_merged_feeds_match_sql_and_count_every_delivery(spark, odd, sf001, tmp_path):
    for root in (odd, sf001):
        merged = feeds.merge_event_feeds(spark, root)
        check_against_sql(merged, root, feeds.MERGE_EVENT_FEEDS_SQL)
    out = str(tmp_path)
    feeds.run_merge_event_feeds(spark, f"{odd}/customer_events.parquet", f"{odd}/event_lines.parquet", out)
    rejected = spark.read.parquet(f"{out}/rejected_lines")
    assert {"file_name", "line_no", "reason"} <= set(rejected.columns)
    data = tables.read_table(spark, odd, "event_lines").where("line_no > 1 AND rtrim('\r', line) != ''").count()
    delivered = feeds.read_merged_events(spark, out).agg(F.sum("deliveries")).first()[0]
    assert delivered == tables.events(spark, odd).count() + data - rejected.count()
    folder = lake.version_path(f"{out}/events", lake.latest_version(spark, f"{out}/events"))
    paths = spark.read.parquet(folder).select(F.input_file_name()).distinct().limit(1).collect()
    assert "event_date=" in paths[0][0] and "region=" in paths[0][0]


def test_refreshed_behaviour_matches_sql(spark, odd, sf001):
    for root in (odd, sf001):
        check_against_sql(behaviour.refresh_customer_behaviour(spark, root), root, behaviour.REFRESH_CUSTOMER_BEHAVIOUR_SQL)


def test_behaviour_windows_and_repeated_deliveries(spark):
    as_of = behaviour.AS_OF
    second = dt.timedelta(seconds=1)
    rows = []
    for kind, days in (("purchase", 30), ("support", 90), ("return", 90)):
        start = as_of - dt.timedelta(days=days)
        for at in (start - second, start, as_of - second, as_of):
            rows.append((len(rows), 1, "South", kind, 10.0 * (len(rows) + 1), at, as_of))
    rows += [(90, 1, "South", "purchase", float("nan"), as_of - second, as_of), (91, 1, "South", "Purchase", 5.0, as_of - second, as_of),
             (92, None, "South", "purchase", 5.0, as_of - second, as_of), (93, 1, "South", "purchase", 5.0, None, as_of)]
    people = [(i, "South", "Core", 1.0, 1, 1, 77, 88.0, 77, 77, 1.0, 0) for i in (1, 1, 2, None)]
    profiles = spark.createDataFrame(people, PROFILES_SCHEMA)
    want = {1: (3, 20.0, 2, 2), 2: (0, 88.0, 0, 0), None: (77, 88.0, 77, 77)}
    again = [(*r[:-1], as_of + second) for r in rows]
    for log in (rows, rows + again):
        found = behaviour.refresh_profiles(profiles, spark.createDataFrame(log, RAW_EVENTS_SCHEMA)).collect()
        assert len(found) == 4
        for r in found:
            assert (r.purchase_frequency_30d, r.avg_order_value, r.support_calls_90d, r.returns_90d) == want[r.customer_id]


def test_exported_store_matches_sql_in_any_order(spark, odd, sf001):
    for root in (odd, sf001):
        check_against_sql(keyed.export_event_store(spark, root), root, keyed.EXPORT_EVENT_STORE_SQL)
    events, puts = tables.events(spark, odd), tables.read_table(spark, odd, "cell_puts")
    one = cells.export_events(events, puts, ["event", "metrics"])
    other = cells.export_events(events, puts.orderBy(F.desc("value")), ["event", "metrics"])
    assert one.exceptAll(other).isEmpty() and one.count() == one.select("row_key").distinct().count()


def test_store_is_a_catalog_table(spark, odd, tmp_path):
    keyed.run_export_event_store(spark, odd, str(tmp_path / "store"), "exported_events_test")
    assert spark.sql("SELECT count(*) FROM exported_events_test WHERE amount > 0").first()[0] > 0
    spark.sql("DROP TABLE exported_events_test")
