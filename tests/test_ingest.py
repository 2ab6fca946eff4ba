from __future__ import annotations

import pytest
from table_checks import check_against_sql
from pyspark.sql import Row

from retailscope.operators import lines as ln
from retailscope.plans import ingest as g
from retailscope.sources.tables import EVENT_LINES_SCHEMA

CASES = [
    (g.read_event_lines_positional, g.READ_EVENT_LINES_POSITIONAL_SQL),
    (g.load_customer_events, g.LOAD_CUSTOMER_EVENTS_SQL),
    (g.quarantine_malformed_event_lines, g.QUARANTINE_MALFORMED_EVENT_LINES_SQL),
    (g.region_type_event_summary, g.REGION_TYPE_EVENT_SUMMARY_SQL),
    (g.check_declared_schema, g.CHECK_DECLARED_SCHEMA_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf01, query, sql):
    check_against_sql(query(spark, sf01), sf01, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    check_against_sql(query(spark, odd), odd, sql)


def _lines(spark, rows):
    return spark.createDataFrame([Row("f.csv", i + 1, t) for i, t in enumerate(rows)],
                                 EVENT_LINES_SCHEMA)


def test_quoted_and_positional_readings(spark):
    rows = [
        "﻿event_id,customer_id,region,event_type,amount,event_ts\r",
        '7,101,"South, Coastal",view,0,2026-01-01 10:00:00',
        '8,101,"South",purchase,12.5,2026-01-02T10:00:00\r',
        "9,101,South,purchase,abc,2026-01-02",
        "",
        "10,101,South,view,0",
        'x"y,1,2,3,4,5',
    ]
    df = _lines(spark, rows)
    typed = {r.line_no: r for r in ln.parse_event_lines(df).collect()}
    assert set(typed) == {2, 3, 4}
    assert typed[2].region == "South, Coastal" and typed[2].amount == 0.0
    assert typed[3].region == "South" and typed[3].amount == 12.5
    assert typed[4].amount is None and str(typed[4].event_ts) == "2026-01-02 00:00:00"
    bad = {r.line_no: r.reason for r in ln.malformed_lines(df).collect()}
    assert bad == {4: "bad_value", 6: "field_count", 7: "field_count"}
    pos = {r.line_no: r for r in ln.positional_fields(df).collect()}
    assert len(pos) == 7
    assert pos[2].region == '"South' and pos[2].event_type == ' Coastal"'
    assert pos[3].event_ts == "2026-01-02T10:00:00"
    assert pos[1].event_id is None and pos[5].event_id is None
    checks = {r.column_name: (r.header_mismatches, r.type_violations)
              for r in ln.check_declared_schema(df).collect()}
    assert checks["event_id"] == (0, 0)
    assert checks["amount"] == (0, 1)
