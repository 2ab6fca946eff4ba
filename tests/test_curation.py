from __future__ import annotations

import pytest
from table_checks import check_against_sql, rows_equal

from retailscope.plans import curation as c

CASES = [
    (c.event_dates, c.EVENT_DATES_SQL),
    (c.event_revenue, c.EVENT_REVENUE_SQL),
    (c.drop_null_event_keys, c.DROP_NULL_EVENT_KEYS_SQL),
    (c.purchase_events, c.PURCHASE_EVENTS_SQL),
    (c.deduplicate_customer_events, c.DEDUPLICATE_CUSTOMER_EVENTS_SQL),
    (c.event_funnel, c.EVENT_FUNNEL_SQL),
    (c.event_type_counts, c.EVENT_TYPE_COUNTS_SQL),
    (c.daily_event_summary_table, c.DAILY_EVENT_SUMMARY_TABLE_SQL),
    (c.convert_events_to_partitioned_parquet, c.EVENT_LAKE_SQL),
    (c.compact_event_partitions, c.EVENT_LAKE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    check_against_sql(query(spark, odd), odd, sql)


def test_funnel_order(spark, sf001):
    rows = c.event_funnel(spark, sf001).orderBy("stage_order").collect()
    assert [r.stage for r in rows] == ["view", "search", "cart", "purchase", "support", "return"]


def test_summary_table_is_not_refreshed(spark, sf001, odd, tmp_path):
    db = "summary_refresh_test"
    name = c.run_daily_event_summary_table(spark, f"{sf001}/customer_events.parquet", db,
                                           str(tmp_path / "wh"))
    first = spark.table(name).count()
    # A second run against other events leaves the existing summary unchanged.
    c.create_daily_summary_table(spark, name, f"{db}.raw_customer_events")
    c.register_external_events(spark, f"{db}.other_events", f"{odd}/customer_events.parquet")
    c.create_daily_summary_table(spark, name, f"{db}.other_events")
    assert spark.table(name).count() == first


def test_compaction_reduces_files(spark, sf01, tmp_path):
    from retailscope.sources import lake
    root = str(tmp_path / "lake")
    events = spark.read.parquet(f"{sf01}/customer_events.parquet").repartition(16)
    # Many tasks write many small files per partition.
    (c.ev.with_event_date(events).select(*c.LAKE_COLUMNS).write
     .partitionBy("event_date", "region").parquet(lake.version_path(root, 1)))
    lake.publish(spark, root, 1)
    before = lake.read_version(spark, root, c.LAKE_SCHEMA)
    n_before = len(before.inputFiles())
    v = c.run_compact_lake(spark, root)
    after = lake.read_version(spark, root, c.LAKE_SCHEMA)
    assert v == 2
    assert len(after.inputFiles()) < n_before
    rows_equal([tuple(r) for r in after.collect()], [tuple(r) for r in before.collect()])


def test_lake_date_range_read_prunes_partitions(spark, odd, tmp_path):
    import datetime as dt
    root = str(tmp_path / "lake")
    c.run_convert_events_to_lake(spark, f"{odd}/customer_events.parquet", root)
    day = dt.date(2026, 1, 15)
    part = c.read_lake_dates(spark, root, day, day, ["South"])
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan.split("PartitionFilters")[1][:300]
    con_rows = spark.read.parquet(f"{odd}/customer_events.parquet").where(
        "CAST(event_ts AS DATE) = DATE'2026-01-15' AND region = 'South'").count()
    assert part.count() == con_rows
