"""Plan shape checks: pruning, pushdown and map-side aggregation."""

from __future__ import annotations

from retailscope.operators import events as ev
from retailscope.operators import quality
from retailscope.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_reads_four_columns_and_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(ev.daily_revenue(tables.events(spark, sf001)))
    read = plan[plan.index("ReadSchema"):].split(">")[0]
    assert "customer_id" not in read and "ingest_ts" not in read and "event_id" not in read
    assert plan.count("HashAggregate") >= 2


def test_purchase_filter_reaches_the_scan(spark, sf001):
    plan = _plan(ev.filter_event_type(tables.events(spark, sf001)))
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "EqualTo(event_type,purchase)" in pushed


def test_foreign_key_check_counts_per_key_before_joining(spark, sf001):
    df = quality.check_foreign_key(tables.events(spark, sf001), "customer_id",
                                   tables.profiles(spark, sf001), "customer_id", "customer_events")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The anti join sits above the per-customer aggregate of events.
    assert plan.index("LeftAnti") < plan.rindex("Aggregate [customer_id")
