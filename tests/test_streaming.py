from __future__ import annotations

import os
import shutil
from contextlib import nullcontext

from table_checks import check_against_sql, duck
from pyspark.sql import functions as F

from retailscope.plans import curation, rollup
from retailscope.streaming import jobs


def _land(spark, root, table, order_col, folder, files=4):
    df = spark.read.parquet(f"{root}/{table}.parquet")
    df.repartitionByRange(files, order_col).sortWithinPartitions(order_col) \
        .write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _stage(folder, names, dest):
    os.makedirs(dest, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(folder, n), os.path.join(dest, n))


def test_rollup_survives_restart_and_counts_late_rows(spark, odd, tmp_path):
    files = _land(spark, odd, "customer_events", "ingest_ts", str(tmp_path / "all"))
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _stage(str(tmp_path / "all"), files[:2], src)
    jobs.start_daily_rollup(spark, src, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    first = {tuple(r[:3]): r.event_count for r in jobs.read_daily_rollup(spark, sink).collect()}
    # The job stops; more files land; it restarts from its checkpoint.
    _stage(str(tmp_path / "all"), files[2:], src)
    jobs.start_daily_rollup(spark, src, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    final = jobs.read_daily_rollup(spark, sink)
    check_against_sql(final, odd, rollup.DAILY_EVENT_ROLLUP_SQL)
    after = {tuple(r[:3]): r.event_count for r in final.collect()}
    assert all(after[k] >= v for k, v in first.items())


def test_type_counts_and_monitor(spark, odd, tmp_path):
    files = _land(spark, odd, "customer_events", "ingest_ts", str(tmp_path / "all"))
    src = str(tmp_path / "src")
    _stage(str(tmp_path / "all"), files, src)
    jobs.start_event_type_counts(spark, src, str(tmp_path / "tc"), str(tmp_path / "c1"),
                                 max_files_per_trigger=2).awaitTermination()
    check_against_sql(jobs.read_event_type_counts(spark, str(tmp_path / "tc")), odd,
                      curation.EVENT_TYPE_COUNTS_SQL)
    profiles = spark.read.parquet(f"{odd}/customer_profiles.parquet")
    # A low threshold makes the busiest accounts take the broadcast path.
    jobs.start_quality_monitor(spark, src, profiles, str(tmp_path / "qm"), str(tmp_path / "c2"),
                               max_files_per_trigger=1, hot_key_min_rows=200).awaitTermination()
    check_against_sql(jobs.read_quality_monitor(spark, str(tmp_path / "qm")), odd,
                      jobs.QUALITY_MONITOR_SQL)


def test_lake_append_is_exactly_once_across_restarts(spark, odd, tmp_path):
    files = _land(spark, odd, "customer_events", "ingest_ts", str(tmp_path / "all"))
    src, lake, ckpt = str(tmp_path / "src"), str(tmp_path / "lake"), str(tmp_path / "ckpt")
    _stage(str(tmp_path / "all"), files[:1], src)
    jobs.start_event_lake_append(spark, src, lake, ckpt).awaitTermination()
    # Restart twice: once with nothing new, once with the rest.
    jobs.start_event_lake_append(spark, src, lake, ckpt).awaitTermination()
    _stage(str(tmp_path / "all"), files[1:], src)
    jobs.start_event_lake_append(spark, src, lake, ckpt).awaitTermination()
    check_against_sql(jobs.read_event_lake(spark, lake), odd, curation.EVENT_LAKE_SQL)


def test_cell_upserts_ignore_stale_puts(spark, odd, tmp_path):
    puts = spark.read.parquet(f"{odd}/cell_puts.parquet")
    # Newest puts land first, so older versions arrive after newer ones.
    puts.orderBy(F.desc("put_ts")).repartitionByRange(3, F.desc("put_ts")) \
        .write.parquet(str(tmp_path / "src"))
    store = str(tmp_path / "store")
    jobs.start_cell_upserts(spark, str(tmp_path / "src"), ["event", "metrics"], store,
                            str(tmp_path / "ckpt"), max_files_per_trigger=1).awaitTermination()
    check_against_sql(jobs.read_current_cells(spark, store), odd, jobs.CELL_UPSERTS_SQL)
    rejected = jobs.read_rejected_puts(spark, store)
    con = duck(odd)
    n = con.execute("SELECT count(*) FROM cell_puts WHERE family NOT IN ('event', 'metrics')"
                    ).fetchall()[0][0]
    assert rejected.count() == n


def test_monitor_keeps_event_ids_on_disk(spark, tmp_path, monkeypatch):
    source, profiles = str(tmp_path / "src"), spark.createDataFrame([(1,)], "customer_id long")

    def run(name, ids):
        rows = spark.createDataFrame([(i, 1, 5.0) for i in ids], "event_id long, customer_id long, amount double")
        rows.coalesce(1).write.mode("append").parquet(source)
        query = jobs.start_quality_monitor(spark, source, profiles, str(tmp_path / name), str(tmp_path / f"{name}-state"))
        query.awaitTermination()
        found = {r.rule: r.violations for r in jobs.read_quality_monitor(spark, str(tmp_path / name)).collect()}
        return found["unique"], "rocksdb" in str(query.recentProgress[0]["stateOperators"]).lower()

    assert run("new", [1, 2, 2]) == (1, True)
    # A monitor that began with its state in memory goes on with it.
    with monkeypatch.context() as m:
        m.setattr(jobs, "_state_on_disk", lambda spark: nullcontext())
        assert run("old", [3]) == (1, False)
    assert run("old", [3, 4]) == (2, False)
