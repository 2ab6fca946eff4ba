"""Weekly cohorts of new customers and how many of them come back.

A customer belongs to the week of their first event. Each cohort is followed to
the end of the period, with the customers still active and their revenue.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.contract import PURCHASE, RAW_EVENTS_SCHEMA
from retailscope.functions.columns import finite_sum, is_purchase
from retailscope.operators.events import DEDUP_COLUMNS
from retailscope.sources import tables
from retailscope.sources.files import read_declared

# The period followed: first day, and the day after the last.
START, END = dt.date(2026, 1, 1), dt.date(2026, 4, 1)


def retention_cohorts(events: DataFrame, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """One row per cohort and week from the cohort's own to the last, also where
    nobody is active.

    Repeated deliveries of an event count once. Events are summed up per customer
    and week first, so a busy account is at most one row a week afterwards.
    """
    moment = lambda day: F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    inside = events.where(F.col("customer_id").isNotNull() & (F.col("event_ts") >= moment(start))
                          & (F.col("event_ts") < moment(end)))
    week = F.floor(F.datediff(F.col("event_ts").cast("date"), F.lit(start)) / 7).cast("int")
    weekly = inside.select(*DEDUP_COLUMNS).distinct().groupBy("customer_id", week.alias("week")) \
        .agg(finite_sum(F.when(is_purchase(), F.col("amount"))).alias("revenue"))
    cohorts = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id"))) \
        .groupBy("cohort_week", "week").agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue")) \
        .groupBy("cohort_week").agg(F.map_from_entries(F.collect_list(
            F.struct("week", F.struct("active", "revenue")))).alias("weeks"))
    last = ((end - start).days - 1) // 7
    return cohorts.select("cohort_week", "weeks", F.explode(F.sequence("cohort_week", F.lit(last))).alias("week")).select(
        "cohort_week", "week", F.col("weeks")[F.col("cohort_week")]["active"].alias("cohort_customers"),
        F.coalesce(F.col("weeks")[F.col("week")]["active"], F.lit(0)).alias("active_customers"),
        F.coalesce(F.col("weeks")[F.col("week")]["revenue"], F.lit(0.0)).alias("revenue"))


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Retention of the customers under ``root``."""
    return retention_cohorts(tables.events(spark, root))


# Weekly cohorts with active customers and revenue.
CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH e AS (SELECT DISTINCT {", ".join(DEDUP_COLUMNS)} FROM customer_events
           WHERE customer_id IS NOT NULL AND event_ts >= TIMESTAMP '{START}' AND event_ts < TIMESTAMP '{END}'),
w AS (SELECT *, CAST(date_diff('day', DATE '{START}', CAST(event_ts AS DATE)) // 7 AS INT) AS week FROM e),
c AS (SELECT customer_id, min(week) AS cohort_week FROM w GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_customers FROM c GROUP BY cohort_week),
active AS (SELECT cohort_week, week, count(DISTINCT w.customer_id) AS n,
                  sum(amount) FILTER (WHERE event_type = '{PURCHASE}' AND NOT isnan(amount)) AS revenue
           FROM w JOIN c ON w.customer_id = c.customer_id GROUP BY cohort_week, week)
SELECT s.cohort_week, CAST(g.week AS INT) AS week, s.cohort_customers, coalesce(a.n, 0) AS active_customers,
       coalesce(a.revenue, 0.0) AS revenue
FROM sizes s JOIN range({((END - START).days - 1) // 7 + 1}) g(week) ON g.week >= s.cohort_week
LEFT JOIN active a ON a.cohort_week = s.cohort_week AND a.week = g.week
"""


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Follow weekly cohorts of new customers.")
    p.add_argument("--events", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--start", type=dt.date.fromisoformat, default=START)
    p.add_argument("--end", type=dt.date.fromisoformat, default=END)
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("retailscope-retention").getOrCreate()
    retention_cohorts(read_declared(spark, a.events, RAW_EVENTS_SCHEMA), a.start, a.end) \
        .write.mode("overwrite").parquet(a.output)


if __name__ == "__main__":
    main()
