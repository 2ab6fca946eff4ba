"""A whole CSV delivery, and what readers see when one fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailscope.contract import PROFILES_SCHEMA
from retailscope.operators.quality import DataQualityError
from retailscope.plans import delivery, reports
from retailscope.sources import tables
from retailscope.sources.files import write_csv


def test_delivery_replaces_the_previous_one_only_when_complete(spark, odd, tmp_path):
    profiles, events, lake = (str(tmp_path / x) for x in ("profiles.csv", "events.csv", "lake"))
    people, log = tables.profiles(spark, odd), tables.events(spark, odd).drop("ingest_ts")
    write_csv(people, profiles)
    write_csv(log, events)
    assert delivery.run_process_csv_delivery(spark, profiles, events, lake) == 1
    read = lambda zone, name: delivery.read_delivered(spark, lake, zone, name)
    stored = read("curated", "customer_events").drop("event_date")
    assert stored.exceptAll(log).isEmpty() and stored.count() == log.count()
    want = reports.segment_revenue(spark, odd).select("seed_segment", "customers")
    assert read("analytics", "segment_revenue").select("seed_segment", "customers").exceptAll(want).isEmpty()
    assert read("reports", "contract_rules").count() == 7
    before = {(r.zone, r.dataset): r.row_count for r in delivery.delivery_report(spark, lake).collect()}
    assert len(before) == 6 and before["curated", "customer_events"] == log.count()

    # Made up: a profile whose income is no number.
    broken = people.limit(3).select([F.lit("much").alias(c) if c == "monthly_income" else F.col(c) for c in people.columns])
    write_csv(broken, profiles)
    with pytest.raises(Exception, match="MALFORMED"):
        delivery.run_process_csv_delivery(spark, profiles, events, lake)
    write_csv(people, profiles)
    with pytest.raises(DataQualityError):
        delivery.run_process_csv_delivery(spark, profiles, events, lake, strict=True)
    assert {(r.zone, r.dataset): r.row_count for r in delivery.delivery_report(spark, lake).collect()} == before

    write_csv(spark.createDataFrame([], PROFILES_SCHEMA), profiles)
    write_csv(log.limit(0), events)
    assert delivery.run_process_csv_delivery(spark, profiles, events, lake) == 2
    assert {r.row_count for r in delivery.delivery_report(spark, lake).collect()} == {0}
