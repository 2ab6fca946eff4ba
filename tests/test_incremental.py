from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from table_checks import check_against_sql, rows_equal

from retailscope.operators.events import daily_revenue
from retailscope.plans import incremental as inc
from retailscope.plans import rollup


def test_incremental_equals_batch_rollup_and_reapply_is_noop(spark, odd, tmp_path):
    src, store = f"{odd}/customer_events.parquet", str(tmp_path / "store")
    days = sorted(r["d"] for r in spark.read.parquet(src)
                  .selectExpr("to_date(ingest_ts) AS d").distinct().collect())
    late = [d for d in days if d >= dt.date(2026, 2, 1)]
    assert inc.run_incremental_rollup(spark, src, store, late) == late
    sql = rollup.DAILY_EVENT_ROLLUP_SQL.replace(
        "FROM customer_events", "FROM customer_events WHERE ingest_ts >= TIMESTAMP '2026-02-01'")
    check_against_sql(inc.read_incremental_rollup(spark, store), odd, sql)
    # Older days that arrive late are merged like any other.
    assert inc.run_incremental_rollup(spark, src, store) == [d for d in days if d not in late]
    check_against_sql(inc.read_incremental_rollup(spark, store), odd, rollup.DAILY_EVENT_ROLLUP_SQL)
    assert inc.run_incremental_rollup(spark, src, store) == []


def test_more_rows_on_an_applied_day(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/customer_events.parquet")
    src, store = str(tmp_path / "events"), str(tmp_path / "store")
    part = F.pmod(F.xxhash64("event_id", "ingest_ts"), F.lit(3)) == 0
    events.where(~part).write.parquet(src)
    inc.run_incremental_rollup(spark, src, store)
    events.where(part).write.mode("append").parquet(src)
    assert inc.run_incremental_rollup(spark, src, store)
    found = inc.read_incremental_rollup(spark, store).collect()
    expected = daily_revenue(spark.read.parquet(src)).select(*rollup.ROLLUP_COLUMNS).collect()
    rows_equal([tuple(r) for r in found], [tuple(r) for r in expected])
