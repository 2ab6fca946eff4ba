"""Event transforms and rollups.

All are declarative DataFrame plans: filters and projections reach the Parquet
scan, and aggregations run as partial (map-side) plus final hash aggregates,
so a hot key such as a shared walk-in account collapses before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.contract import EVENT_COLUMNS, FUNNEL_STAGES, PURCHASE
from retailscope.functions.columns import event_date, is_purchase, revenue

DEDUP_COLUMNS = ("event_id", "customer_id", "region", "event_type", "amount", "event_ts")


def with_event_date(events: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Add ``event_date``, the calendar date of ``ts`` (null when ``ts`` is null)."""
    return events.withColumn("event_date", event_date(ts))


def with_revenue(events: DataFrame, kind: str = PURCHASE) -> DataFrame:
    """Add ``revenue``: the amount for purchases, 0.0 otherwise."""
    return events.withColumn("revenue", revenue("amount", "event_type", kind))


def drop_null_keys(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Keep rows that carry a key."""
    return df.where(F.col(key).isNotNull())


def filter_event_type(events: DataFrame, kind: str = PURCHASE) -> DataFrame:
    """Case-sensitive, untrimmed equality filter on ``event_type``."""
    return events.where(F.col("event_type") == F.lit(kind))


def daily_revenue(events: DataFrame, dims: Sequence[str] = ("region", "event_type"),
                  kind: str = PURCHASE) -> DataFrame:
    """Per event date and ``dims``: ``event_count`` and purchase ``revenue``.

    Null keys form their own groups. Revenue is the sum of amounts in purchase
    groups (nulls skipped, NaN propagates) and 0.0 in every other group.
    """
    keys = ["event_date", *dims]
    rev = F.sum("amount")
    if "event_type" in dims:
        rev = F.when(is_purchase("event_type", kind), rev).otherwise(F.lit(0.0))
        src = with_event_date(events).select(*keys, "amount")
    else:
        src = with_event_date(events).select(
            *keys, F.when(is_purchase("event_type", kind), F.col("amount"))
            .otherwise(F.lit(0.0)).alias("amount"))
    return src.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("event_count"), rev.alias("revenue"))


def daily_event_summary(events: DataFrame,
                        dims: Sequence[str] = ("region", "event_type")) -> DataFrame:
    """Per event date and ``dims``: ``event_count`` and ``total_amount`` over every type."""
    keys = ["event_date", *dims]
    return (with_event_date(events).select(*keys, "amount").groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.sum("amount").alias("total_amount")))


def region_type_summary(events: DataFrame) -> DataFrame:
    """After dropping rows without an event id: counts and amount totals per
    ``region`` and ``event_type``."""
    return (drop_null_keys(events).groupBy("region", "event_type")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.sum("amount").alias("total_amount")))


def count_by_event_type(events: DataFrame, by: str = "event_type") -> DataFrame:
    """``event_count`` per distinct value of ``by``; repeated rows count each time."""
    return events.groupBy(by).agg(F.count(F.lit(1)).alias("event_count"))


def event_funnel(events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Event counts per funnel stage, in the given order, zero-filled.

    Types outside ``stages`` are dropped before the shuffle; the stage list is
    a fixed literal, so the final join is against a handful of rows.
    """
    stage_rows = events.sparkSession.range(1).select(
        F.posexplode(F.array(*[F.lit(s) for s in stages])).alias("pos", "stage"))
    counts = (events.where(F.col("event_type").isin(list(stages)))
              .groupBy(F.col("event_type").alias("stage"))
              .agg(F.count(F.lit(1)).alias("events")))
    return (stage_rows.join(F.broadcast(counts), "stage", "left")
            .select("stage", (F.col("pos") + 1).cast("int").alias("stage_order"),
                    F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events")))


def deduplicate_events(events: DataFrame, columns: Sequence[str] = DEDUP_COLUMNS) -> DataFrame:
    """Collapse rows equal in ``columns`` (null equals null, NaN equals NaN),
    keeping the earliest ``ingest_ts``."""
    return (events.groupBy(*columns).agg(F.min("ingest_ts").alias("ingest_ts"))
            .select(*columns, "ingest_ts"))


def select_event_columns(df: DataFrame) -> DataFrame:
    return df.select(*EVENT_COLUMNS)
