"""Ingestion of the raw event feed: landing text files to typed events.

Jobs take input and output locations; the ``(spark, root)`` functions read the
feed's lines table ``event_lines`` under ``root`` (the landing files as read
from storage) and return their result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retailscope.contract import DEFAULT_CONTRACT, Contract, contract_from_table
from retailscope.functions.columns import (DECIMAL_PATTERN, INTEGER_PATTERN,
                                           TIMESTAMP_PATTERN)
from retailscope.operators import events as ev
from retailscope.operators import lines as ln
from retailscope.session import work_path
from retailscope.sources import tables
from retailscope.sources.landing import read_landing_lines


def contract_at(spark: SparkSession, root: str) -> Contract:
    """The dataset contract stored as ``contract_fields`` under ``root``."""
    return contract_from_table(spark.read.parquet(tables.table_path(root, "contract_fields")))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_landing_lines(spark, tables.table_path(root, "event_lines"))


# --- positional reading -----------------------------------------------------

def read_event_lines_positional(spark: SparkSession, root: str) -> DataFrame:
    return ln.positional_fields(_lines(spark, root))


SUMMARY_SCHEMA = T.StructType([
    T.StructField("region", T.StringType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("event_count", T.LongType(), True),
    T.StructField("total_amount", T.DoubleType(), True),
])

_TEXT_OPTIONS = {"header": "false", "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false"}


def run_region_type_summary(spark: SparkSession, input_location: str, output_location: str) -> str:
    """Positional load, drop lines without an event id, summarise per region
    and type, and write comma-separated text without a header."""
    if not output_location:
        raise ValueError("the output location is not set")
    fields = ln.positional_fields(read_landing_lines(spark, input_location))
    summary = ev.region_type_summary(fields)
    # The summary is aggregated in parallel; only its result goes into one file.
    summary.repartition(1).write.mode("overwrite").options(**_TEXT_OPTIONS).csv(output_location)
    return output_location


def region_type_event_summary(spark: SparkSession, root: str) -> DataFrame:
    """Positional load of the landing lines, summarised per region and type, as comma text read back."""
    out = work_path(spark, "region_type_summary")
    run_region_type_summary(spark, tables.table_path(root, "event_lines"), out)
    return spark.read.schema(SUMMARY_SCHEMA).options(**_TEXT_OPTIONS).csv(out)


# --- quoted reading ---------------------------------------------------------

def run_load_customer_events(spark: SparkSession, location: str | None,
                             contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Typed event rows from the landing files at ``location`` (local or object
    store), with the contract's declared schema. Fails when unset."""
    return ln.parse_event_lines(read_landing_lines(spark, location), contract)


def load_customer_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed events parsed from the landing lines with the stored contract's schema."""
    return run_load_customer_events(spark, tables.table_path(root, "event_lines"),
                                    contract_at(spark, root))


def run_quarantine_malformed(spark: SparkSession, input_location: str, output_location: str,
                             contract: Contract = DEFAULT_CONTRACT) -> str:
    """Write malformed data lines with their reason to ``output_location``."""
    if not output_location:
        raise ValueError("the output location is not set")
    bad = ln.malformed_lines(read_landing_lines(spark, input_location), contract)
    bad.write.mode("overwrite").parquet(output_location)
    return output_location


def quarantine_malformed_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landing lines set aside as malformed, with the reason, read back from their location."""
    out = work_path(spark, "malformed_lines")
    run_quarantine_malformed(spark, tables.table_path(root, "event_lines"), out,
                             contract_at(spark, root))
    return spark.read.parquet(out)


def check_declared_schema(spark: SparkSession, root: str) -> DataFrame:
    """Header mismatches and type violations of the landing files per declared column."""
    return ln.check_declared_schema(_lines(spark, root), contract_at(spark, root))


# --- SQL statements of the same results --------------------------------------

def _re(p: str) -> str:
    """A Java pattern of :mod:`functions.columns` as an RE2 full-match pattern."""
    return p.lstrip("^").replace(r"\z", "").rstrip("$")


_INT = _re(INTEGER_PATTERN)
_DEC = _re(DECIMAL_PATTERN)
_TS = _re(TIMESTAMP_PATTERN)
_WF = _re(ln.WELL_FORMED)


def _sql_int(f: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, '{_INT}') THEN TRY_CAST({f} AS BIGINT) END"


def _sql_dec(f: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, '{_DEC}') THEN TRY_CAST({f} AS DOUBLE) END"


def _sql_ts(f: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, '{_TS}') THEN TRY_CAST({f} AS TIMESTAMP) END"


def _sql_field(i: int) -> str:
    raw = f"regexp_extract(text, '^{_WF}$', {i})"
    unq = (f"CASE WHEN regexp_full_match({raw}, '\".*\"') AND length({raw}) >= 2 "
           f"THEN substring({raw}, 2, length({raw}) - 2) ELSE {raw} END")
    return f"NULLIF({unq}, '')"


# Fields split at every comma, typed where they parse.
READ_EVENT_LINES_POSITIONAL_SQL = f"""
WITH l AS (SELECT file_name, line_no,
                  string_split(regexp_replace(line, '\\r$', ''), ',') AS f
           FROM event_lines),
g AS (SELECT file_name, line_no, NULLIF(f[1], '') AS f1, NULLIF(f[2], '') AS f2,
             NULLIF(f[3], '') AS f3, NULLIF(f[4], '') AS f4, NULLIF(f[5], '') AS f5,
             NULLIF(f[6], '') AS f6 FROM l)
SELECT file_name, line_no, {_sql_int("f1")} AS event_id, {_sql_int("f2")} AS customer_id,
       f3 AS region, f4 AS event_type, {_sql_dec("f5")} AS amount, f6 AS event_ts
FROM g
"""

_DATA_LINES = """
SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text
FROM event_lines WHERE line_no <> 1 AND regexp_replace(line, '\\r$', '') <> ''
"""

_TYPED = f"""
SELECT file_name, line_no, line, text, regexp_full_match(text, '{_WF}') AS ok,
       {_sql_field(1)} AS f1, {_sql_field(2)} AS f2, {_sql_field(3)} AS f3,
       {_sql_field(4)} AS f4, {_sql_field(5)} AS f5, {_sql_field(6)} AS f6
FROM ({_DATA_LINES})
"""

# Typed events from well-formed data lines of the landing files.
LOAD_CUSTOMER_EVENTS_SQL = f"""
SELECT file_name, line_no, {_sql_int("f1")} AS event_id, {_sql_int("f2")} AS customer_id,
       f3 AS region, f4 AS event_type, {_sql_dec("f5")} AS amount, {_sql_ts("f6")} AS event_ts
FROM ({_TYPED}) WHERE ok
"""

_BAD = " OR ".join([
    f"(f1 IS NOT NULL AND ({_sql_int('f1')}) IS NULL)",
    f"(f2 IS NOT NULL AND ({_sql_int('f2')}) IS NULL)",
    f"(f5 IS NOT NULL AND ({_sql_dec('f5')}) IS NULL)",
    f"(f6 IS NOT NULL AND ({_sql_ts('f6')}) IS NULL)",
])

# Data lines that are malformed or hold a value of the wrong type.
QUARANTINE_MALFORMED_EVENT_LINES_SQL = f"""
SELECT file_name, line_no, line,
       CASE WHEN NOT ok THEN 'field_count' WHEN {_BAD} THEN 'bad_value' END AS reason
FROM ({_TYPED})
WHERE NOT ok OR ({_BAD})
"""

# Comma-split loading, lines without an event id dropped, per region and type.
REGION_TYPE_EVENT_SUMMARY_SQL = f"""
SELECT region, event_type, count(*) AS event_count,
       CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_amount
FROM ({READ_EVENT_LINES_POSITIONAL_SQL}) WHERE event_id IS NOT NULL
GROUP BY region, event_type
"""

# Header mismatches and type violations per declared event column.
CHECK_DECLARED_SCHEMA_SQL = f"""
WITH decl AS (SELECT DISTINCT field, declared_type, ordinal FROM contract_fields
              WHERE source = 'customer_events'),
hdr AS (SELECT list_transform(
                 string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), ''), ','),
                 lambda x: CASE WHEN regexp_full_match(x, '".*"') AND length(x) >= 2
                                THEN substring(x, 2, length(x) - 2) ELSE x END) AS names
        FROM event_lines WHERE line_no = 1),
t AS (SELECT * FROM ({_TYPED}) WHERE ok),
v AS (SELECT 1 AS ordinal, f1 AS v FROM t UNION ALL SELECT 2, f2 FROM t
      UNION ALL SELECT 3, f3 FROM t UNION ALL SELECT 4, f4 FROM t
      UNION ALL SELECT 5, f5 FROM t UNION ALL SELECT 6, f6 FROM t),
tv AS (SELECT d.ordinal, count(v.v) FILTER (WHERE
          (d.declared_type = 'integer' AND ({_sql_int('v.v')}) IS NULL) OR
          (d.declared_type = 'float' AND ({_sql_dec('v.v')}) IS NULL) OR
          (d.declared_type = 'timestamp' AND ({_sql_ts('v.v')}) IS NULL)) AS n
       FROM decl d LEFT JOIN v ON v.ordinal = d.ordinal AND v.v IS NOT NULL
       GROUP BY d.ordinal),
hm AS (SELECT d.ordinal, count(h.names) FILTER (WHERE h.names[d.ordinal] IS DISTINCT FROM d.field) AS n
       FROM decl d, hdr h GROUP BY d.ordinal)
SELECT d.field AS column_name, d.declared_type, d.ordinal,
       coalesce(hm.n, 0) AS header_mismatches, coalesce(tv.n, 0) AS type_violations,
       coalesce(hm.n, 0) = 0 AND coalesce(tv.n, 0) = 0 AS passed
FROM decl d LEFT JOIN hm ON hm.ordinal = d.ordinal LEFT JOIN tv ON tv.ordinal = d.ordinal
"""


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Event feed ingestion jobs.")
    p.add_argument("job", choices=["region-type-summary", "quarantine-malformed"])
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"retailscope-{a.job}").getOrCreate()
    if a.job == "region-type-summary":
        run_region_type_summary(spark, a.input, a.output)
    else:
        run_quarantine_malformed(spark, a.input, a.output)


if __name__ == "__main__":
    main()

