"""Merging the typed event feed with the raw CSV landing files.

An event is its six contract columns: however often and by whichever feed it was
delivered, it becomes one row that counts its deliveries.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.contract import DEFAULT_CONTRACT, EVENTS, PARTITION_COLUMNS, Contract
from retailscope.operators import lines as ln
from retailscope.operators.events import DEDUP_COLUMNS, with_event_date
from retailscope.plans.ingest import (LOAD_CUSTOMER_EVENTS_SQL, QUARANTINE_MALFORMED_EVENT_LINES_SQL,
                                      contract_at)
from retailscope.session import work_path
from retailscope.sources import lake, tables
from retailscope.sources.files import read_declared
from retailscope.sources.landing import read_landing_lines


def merge_feeds(events: DataFrame, lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Events of both feeds, each once, with the number of their ``deliveries``.

    Null equals null and NaN equals NaN; text compares exactly. Unusable lines are left out.
    """
    both = events.select(*DEDUP_COLUMNS).union(ln.accepted_events(lines, contract).select(*DEDUP_COLUMNS))
    return both.groupBy(*DEDUP_COLUMNS).agg(F.count("*").alias("deliveries"))


def run_merge_event_feeds(spark: SparkSession, events_location: str, lines_location: str, output_location: str,
                          contract: Contract = DEFAULT_CONTRACT) -> int:
    """Merge the feeds into the lake ``<output>/events``, by date and region.

    Unusable lines go to ``<output>/rejected_lines`` with file, line number and
    reason. Returns the published version of the lake.
    """
    if not output_location:
        raise ValueError("the output location is not set")
    events = read_declared(spark, events_location, contract.schema(EVENTS))
    lines = read_landing_lines(spark, lines_location)
    ln.malformed_lines(lines, contract).write.mode("overwrite").parquet(f"{output_location}/rejected_lines")
    return lake.write_version(with_event_date(merge_feeds(events, lines, contract)),
                              f"{output_location}/events", PARTITION_COLUMNS)


def read_merged_events(spark: SparkSession, output_location: str, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """The latest merged events."""
    schema = contract.schema(EVENTS).add("deliveries", "long").add("event_date", "date")
    return lake.read_version(spark, f"{output_location}/events", schema).drop("event_date")


def merge_event_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds under ``root`` merged, written to the lake and read back."""
    out, contract = work_path(spark, "merged_feeds"), contract_at(spark, root)
    run_merge_event_feeds(spark, tables.table_path(root, EVENTS), tables.table_path(root, "event_lines"), out, contract)
    return read_merged_events(spark, out, contract)


_COLUMNS = ", ".join(DEDUP_COLUMNS)

# Events of both feeds with their deliveries.
MERGE_EVENT_FEEDS_SQL = f"""
SELECT {_COLUMNS}, count(*) AS deliveries
FROM (SELECT {_COLUMNS} FROM customer_events
      UNION ALL
      SELECT {_COLUMNS} FROM ({LOAD_CUSTOMER_EVENTS_SQL}) l
      WHERE NOT EXISTS (SELECT 1 FROM ({QUARANTINE_MALFORMED_EVENT_LINES_SQL}) q
                        WHERE q.file_name = l.file_name AND q.line_no = l.line_no))
GROUP BY {_COLUMNS}
"""


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Merge the typed event feed with raw landing files.")
    p.add_argument("--events", required=True)
    p.add_argument("--lines", required=True)
    p.add_argument("--output", required=True)
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("retailscope-merge-feeds").getOrCreate()
    run_merge_event_feeds(spark, a.events, a.lines, a.output)


if __name__ == "__main__":
    main()
