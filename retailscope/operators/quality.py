"""Data-quality rules of the dataset contract, as distributed checks.

Each check returns one row per (table_name, rule, column_name) with the
violation count and whether it passed. Row rules are conditional counts in a
single aggregation; key rules use map-side-combined groupings, so no check
gathers a table, a key group or a row set on one task or on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.contract import CHURN_FLAGS, EVENTS, PROFILES, REGIONS
from retailscope.functions.columns import is_bad_amount
from retailscope.operators.skew import flag_member, left_join_keyed

CHECK_COLUMNS = ["table_name", "rule", "column_name", "violations", "passed"]


def _result(df: DataFrame, table: str, rule: str, column: str, violations: Column) -> DataFrame:
    return df.agg(violations.cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
        (F.coalesce(F.col("violations"), F.lit(0)) == 0).alias("passed"))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def check_not_null(df: DataFrame, column: str, table: str) -> DataFrame:
    return _result(df, table, "not_null", column, count_if(F.col(column).isNull()))


def check_unique(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Surplus rows: row count minus distinct key values, null counting as a value."""
    keyed = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return _result(keyed, table, "unique", ",".join(columns), F.sum(F.col("_n") - 1))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, key: str,
                      table: str) -> DataFrame:
    """Child rows whose ``column`` is null or matches no non-null parent ``key``.

    Child rows are first counted per key (a hot key collapses map-side), so
    the anti join runs over distinct keys only.
    """
    per_key = child.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    parent_keys = parent.select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()
    orphans = per_key.join(parent_keys, column, "left_anti")
    return _result(orphans, table, "foreign_key", column, F.sum("_n"))


def check_minimum(df: DataFrame, column: str, table: str, minimum: float = 0.0) -> DataFrame:
    """Values that are null, NaN or below ``minimum``."""
    return _result(df, table, "minimum", column, count_if(is_bad_amount(column, minimum)))


def not_accepted(column: str, values: Sequence) -> Column:
    c = F.col(column)
    return ~F.coalesce(c.isin(list(values)), F.lit(False))


def check_accepted_values(df: DataFrame, column: str, values: Sequence, table: str) -> DataFrame:
    """Values that are null or outside ``values`` (exact comparison)."""
    return _result(df, table, "accepted_values", column, count_if(not_accepted(column, values)))


def churn_flag_values() -> list[int]:
    return [int(v) for v in CHURN_FLAGS]


def validate_dataset(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """All seven contract rules, every one evaluated, in a fixed order.

    Row rules on each table are fused into one aggregation per table.
    """
    p = profiles.agg(
        count_if(F.col("customer_id").isNull()).alias("not_null"),
        count_if(not_accepted("churned", churn_flag_values())).alias("churned"),
        count_if(not_accepted("region", REGIONS)).alias("region"))
    def rule(name: str, column: str, measure: str) -> Column:
        return F.struct(F.lit(name).alias("rule"), F.lit(column).alias("column_name"),
                        F.col(measure).alias("violations"))

    p_rows = p.select(F.posexplode(F.array(
        rule("not_null", "customer_id", "not_null"),
        rule("accepted_values", "churned", "churned"),
        rule("accepted_values", "region", "region"))).alias("pos", "r"))
    p_rows = p_rows.select(
        F.lit(PROFILES).alias("table_name"), F.col("r.rule").alias("rule"),
        F.col("r.column_name").alias("column_name"),
        F.col("r.violations").cast("bigint").alias("violations"),
        (F.col("r.violations") == 0).alias("passed"))
    results = [
        p_rows,
        check_unique(profiles, ["customer_id"], PROFILES),
        check_unique(events, ["event_id"], EVENTS),
        check_foreign_key(events, "customer_id", profiles, "customer_id", EVENTS),
        check_minimum(events, "amount", EVENTS),
    ]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(*CHECK_COLUMNS)


def dataset_is_valid(results: DataFrame) -> bool:
    """True when every rule passed (the result has one row per rule)."""
    return results.where(~F.col("passed")).limit(1).count() == 0


class DataQualityError(RuntimeError):
    pass


# --- row-level quarantine ---------------------------------------------------

def classify_events(events: DataFrame, profiles: DataFrame, **skew) -> DataFrame:
    """Add ``reason``: the first contract rule each event breaks, or null.

    Order: missing_event_id, duplicate_event_id (one row with the earliest
    ingest_ts stays per event id), unknown_customer, bad_amount.

    The staying row of each event id is chosen by an aggregation (partial
    aggregation first, so a re-delivered hot id is no hot task) over a row
    identity fixed at the scan; profile membership goes through the
    skew-aware lookup.
    """
    cols = events.columns
    rows = events.withColumn("_rid", F.monotonically_increasing_id())
    stay = (rows.where(F.col("event_id").isNotNull()).groupBy("event_id")
            .agg(F.min(F.struct("ingest_ts", "_rid")).alias("_stay")))
    rows = left_join_keyed(rows, stay, "event_id")
    rows = flag_member(rows, "customer_id", profiles, "_known", **skew)
    is_stayer = F.col("_stay") == F.struct("ingest_ts", "_rid")
    reason = (F.when(F.col("event_id").isNull(), F.lit("missing_event_id"))
              .when(~is_stayer, F.lit("duplicate_event_id"))
              .when(~F.col("_known"), F.lit("unknown_customer"))
              .when(is_bad_amount("amount"), F.lit("bad_amount")))
    return rows.select(*cols, reason.alias("reason"))


def quarantined_events(events: DataFrame, profiles: DataFrame, **skew) -> DataFrame:
    return classify_events(events, profiles, **skew).where(F.col("reason").isNotNull())


def clean_events(events: DataFrame, profiles: DataFrame, **skew) -> DataFrame:
    return (classify_events(events, profiles, **skew).where(F.col("reason").isNull())
            .drop("reason"))
