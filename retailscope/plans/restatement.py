"""Restating the daily rollup after corrections in the keyed event store.

Operators correct single events by writing cells. The newest valid cell of an
event replaces the value in all its raw rows, unless a raw row with a value
landed later still. The rollup shows each group's figures before and after.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.contract import PURCHASE, RAW_EVENTS_SCHEMA
from retailscope.functions.columns import DECIMAL_PATTERN, event_date, is_purchase
from retailscope.operators.skew import left_join_keyed
from retailscope.plans.rollup import ROLLUP_SCHEMA, write_rollup
from retailscope.session import work_path
from retailscope.sources import tables
from retailscope.sources.files import read_declared

# Corrected event columns and the cell (family, qualifier) that corrects each.
CORRECTED = {"event_type": ("event", "type"), "region": ("event", "region"), "amount": ("metrics", "amount")}
RESTATED_SCHEMA = "event_date date, region string, event_type string, event_count long, revenue double, " \
                  "old_event_count long, old_revenue double"


def latest_corrections(puts: DataFrame) -> DataFrame:
    """Per ``event_id``, the newest correction of each column as (put_ts, value).

    Cells without a value, amounts that are no number and keys that are no event
    id correct nothing. Of equal times the greatest value counts.
    """
    event_id = F.col("row_key").try_cast("bigint")
    newest = []
    for column, (family, qualifier) in CORRECTED.items():
        counts = (F.col("family") == family) & (F.col("qualifier") == qualifier) & F.col("value").isNotNull()
        if column == "amount":
            counts = counts & F.col("value").rlike(DECIMAL_PATTERN)
        newest.append(F.max(F.when(counts, F.struct("put_ts", "value"))).alias(f"_{column}"))
    return puts.where(event_id.cast("string") == F.col("row_key")).groupBy(event_id.alias("event_id")).agg(*newest)


def correct_events(events: DataFrame, puts: DataFrame) -> DataFrame:
    """``events`` with columns ``new_event_type``, ``new_region`` and ``new_amount``."""
    has_value = {c: F.col(c).isNotNull() for c in CORRECTED} | {"amount": F.col("amount").isNotNull() & ~F.isnan("amount")}
    landed = events.where("event_id IS NOT NULL").groupBy("event_id").agg(
        *[F.max(F.when(has_value[c], F.col("ingest_ts"))).alias(f"_{c}_landed") for c in CORRECTED])
    stands = lambda c: F.coalesce(F.col(f"_{c}_landed") <= F.col(f"_{c}.put_ts"), F.col(f"_{c}_landed").isNull())
    standing = latest_corrections(puts).join(landed, "event_id").select(
        "event_id", *[F.when(stands(c), F.col(f"_{c}.value")).alias(f"_{c}") for c in CORRECTED])
    return left_join_keyed(events, standing, "event_id").select(
        *events.columns, *[F.coalesce(F.col(f"_{c}").cast(events.schema[c].dataType), F.col(c)).alias(f"new_{c}")
                           for c in CORRECTED])


def restated_rollup(events: DataFrame, puts: DataFrame) -> DataFrame:
    """Count and revenue per date, region and type after and before correction.

    A group that exists on one side only has 0 on the other. Every row enters once
    with its old and once with its new values, and both are summed in one pass.
    """
    version = lambda new, prefix: F.struct(F.lit(new).alias("new"), *[F.col(f"{prefix}{c}").alias(c) for c in CORRECTED])
    both = correct_events(events, puts).select(event_date().alias("event_date"), F.explode(F.array(
        version(True, "new_"), version(False, ""))).alias("v")).select("event_date", "v.*")
    sides = {"": F.col("new"), "old_": ~F.col("new")}
    sums = both.groupBy("event_date", "region", "event_type").agg(
        *[F.count_if(side).alias(f"{name}event_count") for name, side in sides.items()],
        *[F.sum(F.when(side, F.col("amount"))).alias(f"{name}amount") for name, side in sides.items()])
    revenue = lambda name: F.when(is_purchase() & (F.col(f"{name}event_count") > 0), F.col(f"{name}amount")) \
        .otherwise(F.lit(0.0)).alias(f"{name}revenue")
    return sums.select("event_date", "region", "event_type", "event_count", revenue(""), "old_event_count", revenue("old_"))


def run_restate_daily_rollup(spark: SparkSession, events_location: str, puts_location: str, output_location: str) -> None:
    """Write the restated rollup as Parquet, one folder per event date."""
    if not output_location:
        raise ValueError("the output location is not set")
    write_rollup(restated_rollup(read_declared(spark, events_location, RAW_EVENTS_SCHEMA),
                                 read_declared(spark, puts_location, tables.CELL_PUTS_SCHEMA)), output_location)


def restate_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The restated rollup of the events under ``root``, written and read back."""
    out = work_path(spark, "restated_rollup")
    run_restate_daily_rollup(spark, tables.table_path(root, "customer_events"), tables.table_path(root, "cell_puts"), out)
    columns = [c.split()[0] for c in RESTATED_SCHEMA.split(", ")]
    return spark.read.schema(RESTATED_SCHEMA).parquet(out).select(*columns)


def _newest_sql(column: str) -> str:
    family, qualifier = CORRECTED[column]
    number = " AND regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')" if column == "amount" else ""
    present = "amount IS NOT NULL AND NOT isnan(amount)" if column == "amount" else f"{column} IS NOT NULL"
    return f"""
{column}_fix AS (
  SELECT row_key, value FROM (
    SELECT row_key, value, put_ts,
           row_number() OVER (PARTITION BY row_key ORDER BY put_ts DESC NULLS LAST, value DESC) AS place
    FROM cell_puts WHERE family = '{family}' AND qualifier = '{qualifier}' AND value IS NOT NULL{number}) p
  WHERE place = 1 AND NOT EXISTS (
    SELECT 1 FROM customer_events e
    WHERE CAST(e.event_id AS VARCHAR) = p.row_key AND {present} AND (p.put_ts IS NULL OR e.ingest_ts > p.put_ts)))"""


# Rollup groups with figures after and before the store's corrections.
RESTATE_DAILY_ROLLUP_SQL = f"""
WITH {", ".join(_newest_sql(c) for c in CORRECTED)},
both_versions AS (
  SELECT CAST(event_ts AS DATE) AS event_date, region, event_type, amount, false AS new FROM customer_events
  UNION ALL
  SELECT CAST(event_ts AS DATE), coalesce(r.value, e.region), coalesce(t.value, e.event_type),
         coalesce(CAST(a.value AS DOUBLE), e.amount), true
  FROM customer_events e
  LEFT JOIN event_type_fix t ON t.row_key = CAST(e.event_id AS VARCHAR)
  LEFT JOIN region_fix r ON r.row_key = CAST(e.event_id AS VARCHAR)
  LEFT JOIN amount_fix a ON a.row_key = CAST(e.event_id AS VARCHAR))
SELECT event_date, region, event_type,
       count(*) FILTER (WHERE new) AS event_count,
       CASE WHEN event_type = '{PURCHASE}' AND count(*) FILTER (WHERE new) > 0
            THEN sum(amount) FILTER (WHERE new) ELSE 0.0 END AS revenue,
       count(*) FILTER (WHERE NOT new) AS old_event_count,
       CASE WHEN event_type = '{PURCHASE}' AND count(*) FILTER (WHERE NOT new) > 0
            THEN sum(amount) FILTER (WHERE NOT new) ELSE 0.0 END AS old_revenue
FROM both_versions GROUP BY event_date, region, event_type
"""


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Restate the daily rollup after corrections in the event store.")
    p.add_argument("--events", required=True)
    p.add_argument("--puts", required=True)
    p.add_argument("--output", required=True)
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("retailscope-restate-rollup").getOrCreate()
    run_restate_daily_rollup(spark, a.events, a.puts, a.output)


if __name__ == "__main__":
    main()
