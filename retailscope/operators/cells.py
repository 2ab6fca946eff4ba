"""A keyed wide-column store kept as a cell table.

Rows are laid out as cells ``(row_key, family, qualifier, value, version)``
with values as text. Bulk upserts are a union plus one aggregation per cell
key that keeps the latest version; scans and lookups are sorts and semi
joins. Partial aggregation means a key with many puts never gathers all of
them on one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.contract import EVENTS
from retailscope.functions.columns import is_finite, parse_decimal, two_decimals
from retailscope.operators.ordering import with_position

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = [*CELL_KEY, "value", "version"]

# Cells of an event row: (family, qualifier, source column).
EVENT_CELL_LAYOUT = (("event", "type", "event_type"),
                     ("event", "region", "region"),
                     ("metrics", "amount", "amount"))


def cell_text(c: Column, dtype: T.DataType) -> Column:
    """A value as cell text: integers plain, doubles with two decimals (finite
    only), text as stored; null where there is no cell."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(is_finite(c), two_decimals(c))
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


# Columns of an exported event row: the cell that each shows.
EXPORTED_CELLS = {**{source: (family, qualifier) for family, qualifier, source in EVENT_CELL_LAYOUT},
                  "status": ("event", "status"), "note": ("event", "note")}


def export_events(events: DataFrame, puts: DataFrame, declared: Sequence[str]) -> DataFrame:
    """One typed row per event key with a current cell, all puts applied.

    ``changed_at`` is the latest version among the key's current cells, also those
    that are not columns here. Cells compete as in :func:`put_cells`, but by one
    aggregation per key over whole rows, without laying events out as cells first.
    """
    types = {f.name: f.dataType for f in events.schema.fields}
    built = {c: cell_text(F.col(c), types[c]) for _, _, c in EVENT_CELL_LAYOUT}

    def cells(values: dict[str, Column], version: str, is_put: int) -> list[Column]:
        none = F.lit(None).cast("string")
        return [F.when(values.get(c, none).isNotNull(), F.struct(
            F.col(version).alias("version"), F.lit(is_put).alias("is_put"), values.get(c, none).alias("value"))).alias(c)
            for c in EXPORTED_CELLS]

    put = {c: F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.col("value"))
           for c, (family, qualifier) in EXPORTED_CELLS.items()}
    rows = events.where(F.col("event_id").isNotNull() & F.coalesce(*built.values()).isNotNull()) \
        .select(F.col("event_id").cast("string").alias("row_key"), F.col("ingest_ts").alias("changed_at"),
                *cells(built, "ingest_ts", 0)) \
        .union(split_puts(puts, declared)[0].select("row_key", F.col("put_ts").alias("changed_at"), *cells(put, "put_ts", 1)))
    current = rows.groupBy("row_key").agg(*[F.max(c)["value"].alias(c) for c in EXPORTED_CELLS],
                                          F.max("changed_at").alias("changed_at"))
    return current.select("row_key", "event_type", "region", parse_decimal(F.col("amount")).alias("amount"),
                          "status", "note", "changed_at")


def to_cells(df: DataFrame, key: str, layout: Iterable[tuple[str, str, str]],
             version: Column | None = None) -> DataFrame:
    """Unpivot ``df`` into cells; no cell for a null (or non-finite) value."""
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = [F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"),
                        cell_text(F.col(src), types[src]).alias("value"))
               for fam, q, src in layout]
    v = version if version is not None else F.lit(None).cast("timestamp_ntz")
    return (df.where(F.col(key).isNotNull())
            .select(F.col(key).cast("string").alias("row_key"), v.alias("version"),
                    F.explode(F.array(*structs)).alias("c"))
            .select("row_key", "c.family", "c.qualifier", "c.value", "version")
            .where(F.col("value").isNotNull()))


def latest_cells(cells: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """One row per cell key: the latest version, then ``tie_breakers`` (larger
    wins), then the greatest value in byte order."""
    best = F.max(F.struct("version", *tie_breakers, "value")).alias("b")
    return (cells.groupBy(*CELL_KEY).agg(best)
            .select(*CELL_KEY, F.col("b.value").alias("value"), F.col("b.version").alias("version")))


def build_event_cells(events: DataFrame) -> DataFrame:
    """Event rows as cells keyed by event id; version is the landing time.

    Rows of an event are merged before they are laid out as cells, so a third as many
    rows, without the cells' names, are sorted and shuffled. Each cell takes its latest
    version, then the greatest value in byte order, as in :func:`latest_cells`.
    """
    types = {f.name: f.dataType for f in events.schema.fields}
    built = {c: cell_text(F.col(c), types[c]) for _, _, c in EVENT_CELL_LAYOUT}
    latest = [F.max(F.when(v.isNotNull(), F.struct(F.col("ingest_ts").alias("version"), v.alias("value")))).alias(c)
              for c, v in built.items()]
    rows = events.where(F.col("event_id").isNotNull()).groupBy(F.col("event_id").cast("string").alias("row_key")).agg(*latest)
    cells = [F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
                      F.col(c)["value"].alias("value"), F.col(c)["version"].alias("version"))
             for family, qualifier, c in EVENT_CELL_LAYOUT]
    return (rows.select("row_key", F.explode(F.array(*cells)).alias("c")).select("row_key", "c.*")
            .where(F.col("value").isNotNull()))


def build_profile_cells(profiles: DataFrame, key: str = "customer_id",
                        family: str = "profile") -> DataFrame:
    """Profile rows as cells keyed by customer id; for differing repeated rows
    each cell takes the greatest value in byte order."""
    layout = [(family, c, c) for c in profiles.columns if c != key]
    cells = to_cells(profiles, key, layout)
    return (cells.groupBy(*CELL_KEY).agg(F.max("value").alias("value"))
            .select(*CELL_KEY, "value"))


def declared_family_list(families: DataFrame, table: str = EVENTS) -> list[str]:
    """Families declared for ``table`` (store configuration, a handful of rows)."""
    return sorted({r["family"] for r in
                   families.where(F.col("table_name") == F.lit(table)).select("family").collect()})


def split_puts(puts: DataFrame, declared: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): puts to a declared family (exact match) and the rest."""
    ok = F.coalesce(F.col("family").isin(list(declared)), F.lit(False))
    return puts.where(ok), puts.where(~ok)


def put_cells(cells: DataFrame, puts: DataFrame, declared: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Upsert ``puts`` into ``cells``: (current cells, rejected puts).

    The latest version of each cell wins; on a tie a put beats an existing
    cell, then the greatest value wins. Cells without a put survive.
    """
    accepted, rejected = split_puts(puts, declared)
    merged = (cells.select(*CELL_COLUMNS, F.lit(0).alias("is_put"))
              .unionByName(accepted.select(*CELL_KEY, "value", F.col("put_ts").alias("version"),
                                           F.lit(1).alias("is_put"))))
    return latest_cells(merged, ["is_put"]), rejected


def scan_cells(cells: DataFrame, name: str = "scan_position") -> DataFrame:
    """Every cell with its position in byte order of row key, family, qualifier."""
    return with_position(cells, CELL_KEY, name)


def get_rows(cells: DataFrame, keys: DataFrame | Sequence[str], key: str = "row_key") -> DataFrame:
    """All cells of the given row keys; an unknown key gives nothing.

    A short key list becomes a pushed-down ``IN`` filter; a key DataFrame is
    a semi join (the planner broadcasts it when it is small at run time).
    """
    if isinstance(keys, DataFrame):
        return cells.join(keys.select(F.col(keys.columns[0]).alias(key)).distinct(), key, "left_semi")
    return cells.where(F.col(key).isin(list(keys)))
