"""Keyed event and customer records: build, upsert, scan and look up cells.

The cell table is stored as Parquet range-partitioned and sorted by row key,
so a lookup by key reads only the row groups whose key range matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.contract import EVENTS
from retailscope.operators import cells as cl
from retailscope.session import work_path
from retailscope.sources import tables


def _event_cells_and_puts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    built = cl.build_event_cells(tables.events(spark, root))
    declared = cl.declared_family_list(tables.read_table(spark, root, "cell_families"), EVENTS)
    return cl.put_cells(built, tables.read_table(spark, root, "cell_puts"), declared)


def write_cells(cells: DataFrame, location: str) -> None:
    """Store cells range-partitioned and sorted by key, for pruned lookups."""
    (cells.repartitionByRange(*cl.CELL_KEY).sortWithinPartitions(*cl.CELL_KEY)
     .write.mode("overwrite").parquet(location))


def read_cells(spark: SparkSession, location: str) -> DataFrame:
    """A stored cell table."""
    return spark.read.parquet(location).select(*cl.CELL_COLUMNS)


def lookup_cells(spark: SparkSession, location: str, keys) -> DataFrame:
    """Cells of ``keys`` from a stored cell table: a list of keys becomes an
    ``IN`` filter pushed to the Parquet scan, so only row groups whose key
    range can match are read; a DataFrame of keys is a semi join."""
    return cl.get_rows(read_cells(spark, location), keys)


def run_put_event_cells(spark: SparkSession, root: str, output_location: str,
                        rejected_location: str) -> tuple[str, str]:
    """Upsert the put log into the event cells; rejected puts go to a side output."""
    current, rejected = _event_cells_and_puts(spark, root)
    write_cells(current, output_location)
    rejected.write.mode("overwrite").parquet(rejected_location)
    return output_location, rejected_location


def build_event_cells(spark: SparkSession, root: str) -> DataFrame:
    """Event rows laid out as cells keyed by event id."""
    return cl.build_event_cells(tables.events(spark, root))


def put_event_cells(spark: SparkSession, root: str) -> DataFrame:
    """Event cells after the put log is applied (stored, then read back)."""
    base = work_path(spark, "event_cells")
    out, _ = run_put_event_cells(spark, root, f"{base}/cells", f"{base}/rejected")
    return spark.read.parquet(out).select(*cl.CELL_COLUMNS)


def scan_event_cells(spark: SparkSession, root: str) -> DataFrame:
    """All current event cells with their position in byte order of the cell key."""
    current, _ = _event_cells_and_puts(spark, root)
    return cl.scan_cells(current)


def get_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current cells of every event that received a status update."""
    current, _ = _event_cells_and_puts(spark, root)
    puts = tables.read_table(spark, root, "cell_puts")
    keys = (puts.where((F.col("family") == "event") & (F.col("qualifier") == "status"))
            .select("row_key"))
    return cl.get_rows(current, keys)


def rejected_cell_puts(spark: SparkSession, root: str) -> DataFrame:
    """Puts to column families the event store does not declare."""
    declared = cl.declared_family_list(tables.read_table(spark, root, "cell_families"), EVENTS)
    return cl.split_puts(tables.read_table(spark, root, "cell_puts"), declared)[1]


def run_export_event_store(spark: SparkSession, root: str, output_location: str, table: str | None = None) -> None:
    """Write the event store as Parquet, one typed row per event, sorted by key.

    With ``table``, the files are also registered under that name in the catalog.
    """
    declared = cl.declared_family_list(tables.read_table(spark, root, "cell_families"), EVENTS)
    rows = cl.export_events(tables.events(spark, root), tables.read_table(spark, root, "cell_puts"), declared)
    rows.repartitionByRange("row_key").sortWithinPartitions("row_key").write.mode("overwrite").parquet(output_location)
    if table:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{output_location}'")
        spark.catalog.refreshTable(table)


def export_event_store(spark: SparkSession, root: str) -> DataFrame:
    """The exported event store, queried with SQL."""
    out = work_path(spark, "event_store")
    run_export_event_store(spark, root, out)
    return spark.sql(f"SELECT * FROM parquet.`{out}`")


def build_customer_cells(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows laid out as cells keyed by customer id."""
    return cl.build_profile_cells(tables.profiles(spark, root))


def get_customer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Profile cells of every customer who raised a support event."""
    events = tables.events(spark, root)
    keys = (events.where((F.col("event_type") == "support") & F.col("customer_id").isNotNull())
            .select(F.col("customer_id").cast("string").alias("row_key")))
    return cl.get_rows(cl.build_profile_cells(tables.profiles(spark, root)), keys)


_EVENT_CELLS = """
SELECT CAST(event_id AS VARCHAR) AS row_key, 'event' AS family, 'type' AS qualifier,
       event_type AS value, ingest_ts AS version
FROM customer_events WHERE event_id IS NOT NULL AND event_type IS NOT NULL
UNION ALL
SELECT CAST(event_id AS VARCHAR), 'event', 'region', region, ingest_ts
FROM customer_events WHERE event_id IS NOT NULL AND region IS NOT NULL
UNION ALL
SELECT CAST(event_id AS VARCHAR), 'metrics', 'amount',
       CAST(CAST(amount AS DECIMAL(38,2)) AS VARCHAR), ingest_ts
FROM customer_events WHERE event_id IS NOT NULL AND isfinite(amount)
"""

# Event cells: per cell the latest landing, then the greatest value.
BUILD_EVENT_CELLS_SQL = f"""
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, value DESC) AS rn
  FROM ({_EVENT_CELLS})) WHERE rn = 1
"""

_CURRENT = f"""
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, is_put DESC, value DESC) AS rn
  FROM (SELECT *, 0 AS is_put FROM ({_EVENT_CELLS})
        UNION ALL
        SELECT row_key, family, qualifier, value, put_ts, 1 FROM cell_puts
        WHERE family IN (SELECT family FROM cell_families WHERE table_name = 'customer_events')))
WHERE rn = 1
"""

# Current event cells after applying the put log.
PUT_EVENT_CELLS_SQL = _CURRENT

# Current event cells in byte order of row key, family and qualifier.
SCAN_EVENT_CELLS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY row_key, family, qualifier) AS scan_position
FROM ({_CURRENT})
"""

# Current cells of the events that received a status put.
GET_EVENT_ROWS_SQL = f"""
SELECT * FROM ({_CURRENT})
WHERE row_key IN (SELECT row_key FROM cell_puts WHERE family = 'event' AND qualifier = 'status')
"""

# Puts to families not declared for the event store.
REJECTED_CELL_PUTS_SQL = """
SELECT * FROM cell_puts
WHERE family NOT IN (SELECT family FROM cell_families WHERE table_name = 'customer_events')
"""

_PROFILE_TEXT = [("region", "region"), ("seed_segment", "seed_segment")]
_PROFILE_INT = ["tenure_months", "digital_logins_30d", "purchase_frequency_30d",
                "support_calls_90d", "returns_90d", "churned"]
_PROFILE_DOUBLE = ["monthly_income", "avg_order_value", "engagement_score"]

_PROFILE_CELLS = " UNION ALL ".join(
    [f"SELECT CAST(customer_id AS VARCHAR) AS row_key, 'profile' AS family, '{c}' AS qualifier, "
     f"{c} AS value FROM customer_profiles WHERE customer_id IS NOT NULL AND {c} IS NOT NULL"
     for c, _ in _PROFILE_TEXT]
    + [f"SELECT CAST(customer_id AS VARCHAR), 'profile', '{c}', CAST({c} AS VARCHAR) "
       f"FROM customer_profiles WHERE customer_id IS NOT NULL AND {c} IS NOT NULL"
       for c in _PROFILE_INT]
    + [f"SELECT CAST(customer_id AS VARCHAR), 'profile', '{c}', "
       f"CAST(CAST({c} AS DECIMAL(38,2)) AS VARCHAR) "
       f"FROM customer_profiles WHERE customer_id IS NOT NULL AND isfinite({c})"
       for c in _PROFILE_DOUBLE])

# Profile cells; the greatest value per cell for differing repeated rows.
BUILD_CUSTOMER_CELLS_SQL = f"""
SELECT row_key, family, qualifier, max(value) AS value FROM ({_PROFILE_CELLS})
GROUP BY row_key, family, qualifier
"""

# Profile cells of customers with a support event.
GET_CUSTOMER_ROWS_SQL = f"""
SELECT * FROM ({BUILD_CUSTOMER_CELLS_SQL})
WHERE row_key IN (SELECT CAST(customer_id AS VARCHAR) FROM customer_events
                  WHERE event_type = 'support' AND customer_id IS NOT NULL)
"""

_SHOWN = ", ".join(f"max(value) FILTER (WHERE family = '{f}' AND qualifier = '{q}') AS {c}"
                   for c, (f, q) in cl.EXPORTED_CELLS.items())

# One typed row per key of the event store.
EXPORT_EVENT_STORE_SQL = f"""
SELECT row_key, event_type, region,
       CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(amount AS DOUBLE) END AS amount,
       status, note, changed_at
FROM (SELECT row_key, {_SHOWN}, max(version) AS changed_at FROM ({PUT_EVENT_CELLS_SQL}) GROUP BY row_key)
"""
