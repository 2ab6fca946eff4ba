"""Refreshing the profiles' behaviour measures from the event log.

All windows end at one moment, ``as_of``, and are measured in one pass over the
events: purchases of the last 30 days, support calls and returns of the last 90,
and the mean value of all orders so far.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.contract import PROFILE_COLUMNS, RAW_EVENTS_SCHEMA
from retailscope.functions.columns import finite_mean
from retailscope.operators.events import DEDUP_COLUMNS
from retailscope.operators.skew import left_join_keyed
from retailscope.sources import tables
from retailscope.sources.files import read_declared, read_profiles

# End of the event log.
AS_OF = dt.datetime(2026, 4, 1)
# Counted measures: event type and days before ``as_of``, the first moment included.
COUNTED = {"purchase_frequency_30d": ("purchase", 30), "support_calls_90d": ("support", 90),
           "returns_90d": ("return", 90)}


def _moment(at: dt.datetime) -> Column:
    return F.lit(str(at)).cast("timestamp_ntz")


def measure_behaviour(events: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Measures per customer with any event that counts.

    Repeated deliveries of an event count once. Only rows that reach a window leave
    the scan.
    """
    in_window = {name: (F.col("event_type") == kind) & (F.col("event_ts") >= _moment(as_of - dt.timedelta(days)))
                 for name, (kind, days) in COUNTED.items()}
    bought = F.col("event_type") == "purchase"
    counts = bought
    for window in in_window.values():
        counts = counts | window
    used = events.where((F.col("event_ts") < _moment(as_of)) & F.col("customer_id").isNotNull() & counts)
    return used.select(*DEDUP_COLUMNS).distinct().groupBy("customer_id").agg(
        *[F.count_if(window).alias(name) for name, window in in_window.items()],
        finite_mean(F.when(bought, F.col("amount"))).alias("avg_order_value"))


def refresh_profiles(profiles: DataFrame, events: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every profile row with its four measures as of ``as_of``.

    Customers without events have none; their stored order value stays, as does every
    measure of a row without customer id.
    """
    measured = measure_behaviour(events, as_of)
    names = [c for c in measured.columns if c != "customer_id"]
    joined = left_join_keyed(profiles, measured.select("customer_id", *[F.col(c).alias(f"_{c}") for c in names]),
                             "customer_id")
    fresh = {c: F.when(F.col("customer_id").isNull(), F.col(c)).otherwise(F.coalesce(f"_{c}", F.lit(0))) for c in COUNTED}
    fresh["avg_order_value"] = F.coalesce("_avg_order_value", "avg_order_value")
    return joined.select(*[fresh[c].alias(c) if c in fresh else c for c in PROFILE_COLUMNS])


def run_refresh_customer_behaviour(spark: SparkSession, profiles_location: str, events_location: str,
                                   output_location: str, as_of: dt.datetime = AS_OF) -> None:
    """Write the refreshed profiles as Parquet, ready for segmentation and churn scoring."""
    refresh_profiles(read_profiles(spark, profiles_location), read_declared(spark, events_location, RAW_EVENTS_SCHEMA),
                     as_of).write.mode("overwrite").parquet(output_location)


def refresh_customer_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """The profiles under ``root`` with current behaviour measures."""
    return refresh_profiles(tables.profiles(spark, root), tables.events(spark, root))


# Profiles with measures recomputed from the events.
REFRESH_CUSTOMER_BEHAVIOUR_SQL = f"""
WITH e AS (SELECT DISTINCT {", ".join(DEDUP_COLUMNS)} FROM customer_events WHERE event_ts < TIMESTAMP '{AS_OF}'),
m AS (SELECT customer_id,
             {", ".join(f"count(*) FILTER (WHERE event_type = '{kind}' AND event_ts >= TIMESTAMP "
                        f"'{AS_OF - dt.timedelta(days)}') AS {name}" for name, (kind, days) in COUNTED.items())},
             avg(amount) FILTER (WHERE event_type = 'purchase' AND NOT isnan(amount)) AS avg_order_value
      FROM e GROUP BY customer_id)
SELECT {", ".join(f"CASE WHEN p.customer_id IS NULL THEN p.{c} ELSE coalesce(m.{c}, 0) END AS {c}" if c in COUNTED
                  else f"coalesce(m.{c}, p.{c}) AS {c}" if c == "avg_order_value" else f"p.{c}"
                  for c in PROFILE_COLUMNS)}
FROM customer_profiles p LEFT JOIN m ON p.customer_id = m.customer_id
"""


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Refresh the profiles' behaviour measures from the event log.")
    p.add_argument("--profiles", required=True)
    p.add_argument("--events", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--as-of", type=dt.datetime.fromisoformat, default=AS_OF)
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("retailscope-refresh-behaviour").getOrCreate()
    run_refresh_customer_behaviour(spark, a.profiles, a.events, a.output, a.as_of)


if __name__ == "__main__":
    main()
