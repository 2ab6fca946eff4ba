from __future__ import annotations

import datetime as dt

import pytest
from table_checks import check_against_sql
from pyspark.sql import Row

from retailscope.operators import cells as cl
from retailscope.plans import keyed as k
from retailscope.sources.tables import CELL_PUTS_SCHEMA

CASES = [
    (k.build_event_cells, k.BUILD_EVENT_CELLS_SQL),
    (k.put_event_cells, k.PUT_EVENT_CELLS_SQL),
    (k.scan_event_cells, k.SCAN_EVENT_CELLS_SQL),
    (k.get_event_rows, k.GET_EVENT_ROWS_SQL),
    (k.rejected_cell_puts, k.REJECTED_CELL_PUTS_SQL),
    (k.build_customer_cells, k.BUILD_CUSTOMER_CELLS_SQL),
    (k.get_customer_rows, k.GET_CUSTOMER_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, odd, query, sql):
    check_against_sql(query(spark, odd), odd, sql)


def test_events_are_merged_before_they_become_cells(spark, odd):
    plan = k.build_event_cells(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")  # the last step stands first


def test_wide_row_upsert_scan_and_get(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    puts = spark.createDataFrame([Row(*r) for r in [
        ("1", "event", "region", "South", t0),
        ("1", "event", "type", "purchase", t0),
        ("1", "metrics", "amount", "120.50", t0),
        ("2", "event", "type", "view", t0),
        ("10", "event", "type", "view", t0),
        ("1", "event", "region", "West", t1),
        ("1", "meta", "note", "x", t1),
    ]], CELL_PUTS_SCHEMA)
    empty = spark.createDataFrame([], "row_key string, family string, qualifier string, "
                                      "value string, version timestamp_ntz")
    current, rejected = cl.put_cells(empty, puts, ["event", "metrics"])
    assert [r.family for r in rejected.collect()] == ["meta"]
    scan = cl.scan_cells(current, "pos").orderBy("pos").collect()
    assert [(r.row_key, r.family, r.qualifier) for r in scan] == [
        ("1", "event", "region"), ("1", "event", "type"), ("1", "metrics", "amount"),
        ("10", "event", "type"), ("2", "event", "type")]
    assert [r.pos for r in scan] == [1, 2, 3, 4, 5]
    assert scan[0].value == "West" and scan[2].value == "120.50"
    assert cl.get_rows(current, ["9"]).count() == 0
    assert cl.get_rows(current, ["1"]).count() == 3


def test_stored_lookup_pushes_the_key_filter(spark, odd, tmp_path):
    out, _ = k.run_put_event_cells(spark, odd, str(tmp_path / "cells"), str(tmp_path / "rej"))
    some = [r.row_key for r in k.read_cells(spark, out).select("row_key").distinct().limit(3).collect()]
    found = k.lookup_cells(spark, out, some)
    plan = found._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "row_key" in pushed
    assert {r.row_key for r in found.collect()} == set(some)
    assert k.lookup_cells(spark, out, ["no-such-key"]).count() == 0
