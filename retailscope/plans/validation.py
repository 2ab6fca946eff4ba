"""Contract checks and the validation gate, plus event quarantine.

``run_validation`` evaluates every rule before deciding and raises
:class:`DataQualityError` when ``strict`` and any rule failed.
``run_quarantine`` splits raw events into clean and quarantined rows in one
pass, writing each to its own location.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.contract import EVENTS, PROFILES, REGIONS, RAW_EVENTS_SCHEMA
from retailscope.operators import insights, quality
from retailscope.operators.quality import DataQualityError
from retailscope.session import work_path
from retailscope.sources import tables


def check_profile_id_not_null(spark: SparkSession, root: str) -> DataFrame:
    """The not-null rule on profile ids."""
    return quality.check_not_null(tables.profiles(spark, root), "customer_id", PROFILES)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """The uniqueness rules on both primary keys."""
    return quality.check_unique(tables.profiles(spark, root), ["customer_id"], PROFILES) \
        .unionByName(quality.check_unique(tables.events(spark, root), ["event_id"], EVENTS))


def check_event_customer_exists(spark: SparkSession, root: str) -> DataFrame:
    """The foreign-key rule from events to profiles."""
    return quality.check_foreign_key(tables.events(spark, root), "customer_id",
                                     tables.profiles(spark, root), "customer_id", EVENTS)


def check_amount_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """The minimum rule on event amounts."""
    return quality.check_minimum(tables.events(spark, root), "amount", EVENTS, 0.0)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """The accepted-values rules on churn flags and home regions."""
    p = tables.profiles(spark, root)
    return quality.check_accepted_values(p, "churned", quality.churn_flag_values(), PROFILES) \
        .unionByName(quality.check_accepted_values(p, "region", REGIONS, PROFILES))


def run_validation(spark: SparkSession, root: str, strict: bool = False,
                   report_location: str | None = None) -> DataFrame:
    """Evaluate all seven rules; optionally write the report; fail if strict.

    The result is a handful of rows, materialised once so the gate decision
    and the report agree.
    """
    profiles, events = tables.profiles(spark, root), tables.events(spark, root)
    results = quality.validate_dataset(profiles, events).cache()
    summary = insights.dataset_summary(profiles, events)
    if report_location:
        results.coalesce(1).write.mode("overwrite").json(f"{report_location}/rules")
        summary.coalesce(1).write.mode("overwrite").json(f"{report_location}/summary")
    if strict and not quality.dataset_is_valid(results):
        failed = [r.asDict() for r in results.where(~F.col("passed")).collect()]
        raise DataQualityError("data quality rules failed: " + json.dumps(failed))
    return results


def validate_customer_dataset(spark: SparkSession, root: str) -> DataFrame:
    """All seven contract rules (with the report written to working storage)."""
    return run_validation(spark, root, strict=False,
                          report_location=work_path(spark, "validation_report"))


def quarantine_invalid_events(spark: SparkSession, root: str) -> DataFrame:
    """Events failing a contract rule, with the first rule broken, read back from quarantine."""
    out = work_path(spark, "quarantine")
    run_quarantine(spark, root, out)
    return read_zone(spark, out, "quarantine")


def clean_customer_events(spark: SparkSession, root: str) -> DataFrame:
    """Events passing every contract rule, one per event id."""
    return quality.clean_events(tables.events(spark, root), tables.profiles(spark, root))


def run_quarantine(spark: SparkSession, root: str, output_location: str) -> str:
    """Classify raw events once and write ``zone=clean`` and ``zone=quarantine``.

    Quarantined rows keep their reason; clean rows are ready for curation.
    """
    classified = quality.classify_events(tables.events(spark, root), tables.profiles(spark, root))
    zoned = classified.withColumn(
        "zone", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    zoned.write.mode("overwrite").partitionBy("zone").parquet(output_location)
    return output_location


def read_zone(spark: SparkSession, location: str, zone: str) -> DataFrame:
    """The events of one zone; none if no event went there."""
    cols = [f.name for f in RAW_EVENTS_SCHEMA.fields]
    schema = T.StructType([*RAW_EVENTS_SCHEMA.fields, T.StructField("reason", T.StringType()),
                           T.StructField("zone", T.StringType())])
    df = spark.read.schema(schema).parquet(location).where(F.col("zone") == zone)
    return df.select(*cols, "reason") if zone == "quarantine" else df.select(*cols)


def _rule(table: str, rule: str, column: str, violations_sql: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
            f"CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM ({violations_sql}) t(v)")


_NOT_NULL = _rule(PROFILES, "not_null", "customer_id",
                  "SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM customer_profiles")
_UNIQUE_P = _rule(PROFILES, "unique", "customer_id",
                  "SELECT count(*) - count(DISTINCT customer_id) "
                  "- (CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) > 0 THEN 1 ELSE 0 END) "
                  "FROM customer_profiles")
_UNIQUE_E = _rule(EVENTS, "unique", "event_id",
                  "SELECT count(*) - count(DISTINCT event_id) "
                  "- (CASE WHEN count(*) FILTER (WHERE event_id IS NULL) > 0 THEN 1 ELSE 0 END) "
                  "FROM customer_events")
_FK = _rule(EVENTS, "foreign_key", "customer_id",
            "SELECT count(*) FROM customer_events e WHERE e.customer_id IS NULL OR NOT EXISTS "
            "(SELECT 1 FROM customer_profiles p WHERE p.customer_id = e.customer_id)")
_MIN = _rule(EVENTS, "minimum", "amount",
             "SELECT count(*) FILTER (WHERE amount IS NULL OR isnan(amount) OR amount < 0) "
             "FROM customer_events")
_CHURN = _rule(PROFILES, "accepted_values", "churned",
               "SELECT count(*) FILTER (WHERE churned IS NULL OR churned NOT IN (0, 1)) "
               "FROM customer_profiles")
_REGION = _rule(PROFILES, "accepted_values", "region",
                "SELECT count(*) FILTER (WHERE region IS NULL OR region NOT IN "
                "('Northeast', 'South', 'Midwest', 'West')) FROM customer_profiles")

# Null profile ids.
CHECK_PROFILE_ID_NOT_NULL_SQL = _NOT_NULL
# Surplus rows per primary key, null counting as one value.
CHECK_UNIQUE_KEYS_SQL = f"{_UNIQUE_P} UNION ALL {_UNIQUE_E}"
# Events with a null or unknown customer.
CHECK_EVENT_CUSTOMER_EXISTS_SQL = _FK
# Amounts that are null, NaN or negative.
CHECK_AMOUNT_NON_NEGATIVE_SQL = _MIN
# Churn flags and regions outside their accepted values.
CHECK_ACCEPTED_VALUES_SQL = f"{_CHURN} UNION ALL {_REGION}"
# All seven rules.
VALIDATE_CUSTOMER_DATASET_SQL = " UNION ALL ".join(
    [_NOT_NULL, _UNIQUE_P, _UNIQUE_E, _FK, _MIN, _CHURN, _REGION])


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Validate the customer dataset against its contract.")
    p.add_argument("--root", required=True)
    p.add_argument("--report")
    p.add_argument("--strict", action="store_true")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("retailscope-validate").getOrCreate()
    run_validation(spark, a.root, a.strict, a.report).show(truncate=False)


if __name__ == "__main__":
    main()
