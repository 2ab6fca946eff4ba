from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retailscope.contract import FUNNEL_STAGES
from retailscope.operators.synthetic import generate_events
from retailscope.plans import generate


def test_generated_events_follow_the_rules(spark, sf01):
    ev = generate.generate_customer_events(spark, sf01)
    pdf = ev.toPandas()
    n = len(pdf)
    assert sorted(pdf["event_id"]) == list(range(1, n + 1))
    prof = spark.read.parquet(f"{sf01}/customer_profiles.parquet")
    ids = prof.where("customer_id IS NOT NULL").select("customer_id").distinct().count()
    per = pdf.groupby("customer_id").size()
    assert len(per) == ids and per.min() >= 2
    # Ids ascend with the customer id.
    first = pdf.groupby("customer_id")["event_id"].min().sort_index()
    assert first.is_monotonic_increasing
    assert set(pdf["event_type"]) <= set(FUNNEL_STAGES)
    buy = pdf[pdf["event_type"] == "purchase"]["amount"]
    assert buy.between(5, 2000).all() and (buy.round(2) == buy).all()
    assert (pdf[pdf["event_type"] != "purchase"]["amount"] == 0.0).all()
    lo, hi = dt.datetime(2026, 1, 1), dt.datetime(2026, 4, 1)
    assert pdf["event_ts"].min() >= lo and pdf["event_ts"].max() < hi


def test_same_rows_on_any_layout(spark, sf001):
    prof = spark.read.parquet(f"{sf001}/customer_profiles.parquet")
    a = generate_events(prof.repartition(1)).collect()
    b = generate_events(prof.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_type_shares_and_volume_at_scale(spark, sf01):
    # Many customers: duplicate the profiles under new ids.
    prof = spark.read.parquet(f"{sf01}/customer_profiles.parquet").where("customer_id IS NOT NULL")
    big = prof.withColumn("rep", F.explode(F.sequence(F.lit(0), F.lit(7)))) \
        .withColumn("customer_id", F.col("customer_id") * 100 + F.col("rep")).drop("rep")
    ev = generate_events(big)
    n = ev.count()
    assert n >= 100_000
    shares = {r.event_type: r["count"] / n for r in ev.groupBy("event_type").count().collect()}
    target = {"view": 0.34, "search": 0.18, "cart": 0.16, "purchase": 0.18, "support": 0.08,
              "return": 0.06}
    assert all(abs(shares[k] - v) < 0.01 for k, v in target.items())
    cust = big.dropDuplicates(["customer_id"])
    expect = cust.select(F.avg(16 + F.coalesce("digital_logins_30d", F.lit(0)) / 4)).first()[0]
    assert abs(n / cust.count() - expect) / expect < 0.02


def test_regions_are_copied_as_they_are(spark, sf01):
    made = generate.generate_customer_events(spark, sf01).select("customer_id", "region").distinct()
    profiles = spark.read.parquet(f"{sf01}/customer_profiles.parquet").select("region").distinct()
    known = {r.region for r in profiles.collect()}
    found = {r.region for r in made.collect()}
    assert found <= known and any(r and r.startswith(" ") for r in found)
