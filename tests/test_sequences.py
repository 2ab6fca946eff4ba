from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from retailscope.operators.sequences import with_neighbours


def _brute(df):
    w = Window.partitionBy("customer_id").orderBy("event_ts", "event_id")
    return df.select("event_id", F.lag("t", 1).over(w).alias("prev_1"),
                     F.lag("t", 2).over(w).alias("prev_2"), F.lead("t", 1).over(w).alias("next_1"))


def test_neighbours_match_a_whole_key_window(spark, odd):
    ev = (spark.read.parquet(f"{odd}/customer_events.parquet")
          .where("event_id IS NOT NULL AND customer_id IS NOT NULL AND event_ts IS NOT NULL "
                 "AND event_type IS NOT NULL")
          .dropDuplicates(["event_id"]).withColumn("t", F.col("event_type")))
    # Small buckets put many boundaries inside each customer's timeline.
    got = with_neighbours(ev, "customer_id", "event_ts", ["event_id"], "t", lags=2,
                          bucket_seconds=6 * 3600)
    a = sorted(tuple(r) for r in got.select("event_id", "prev_1", "prev_2", "next_1").collect())
    b = sorted(tuple(r) for r in _brute(ev).collect())
    assert a == b


def test_sparse_buckets_reach_back_far_enough(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(1, 7, t0, "a"), (2, 7, t0 + dt.timedelta(days=3), "b"),
            (3, 7, t0 + dt.timedelta(days=9), "c"), (4, 7, t0 + dt.timedelta(days=9, hours=1), "d")]
    df = spark.createDataFrame(rows, "event_id long, customer_id long, event_ts timestamp_ntz, t string")
    got = {r.event_id: (r.prev_1, r.prev_2, r.next_1) for r in
           with_neighbours(df, "customer_id", "event_ts", ["event_id"], "t", lags=2).collect()}
    assert got == {1: (None, None, "b"), 2: ("a", None, "c"), 3: ("b", "a", "d"), 4: ("c", "b", None)}
