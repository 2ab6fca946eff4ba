"""Parsing raw event lines of the landing feed.

Input is a DataFrame of text lines ``(file_name, line_no, line)`` as read from
storage (see :mod:`retailscope.sources.landing`). Everything here is a column
expression over one line, so parsing runs inside whole-stage code generation
with no Python in the data path, and each line is parsed where it is read.

Two readings exist:

* positional: split at every comma, no quote or header handling, a bad field
  becomes null (the behaviour of a typed positional loader);
* quoted: a field wholly enclosed in double quotes loses them and may hold
  commas; a line must give exactly six fields and hold no other quote, else it
  is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.contract import DEFAULT_CONTRACT, EVENTS, Contract
from retailscope.functions.columns import (fits_type, parse_decimal, parse_integer,
                                           parse_typed)

FIELD = r'("[^"]*"|[^",]*)'
N_FIELDS = 6
# A well-formed data line: six fields, each quoted-whole or quote-free.
WELL_FORMED = "^" + ",".join([FIELD] * N_FIELDS) + r"\z"
BOM = "\ufeff"  # byte-order mark that may precede a header


def strip_cr(line: str | Column = "line") -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r\\z", "")


def _empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def positional_fields(lines: DataFrame) -> DataFrame:
    """One row per line with fields 1-6 split at every comma.

    Missing fields are null, extra ones ignored, empty ones null. Ids and the
    amount are typed (null unless they parse); text fields stay as split.
    """
    parts = F.split(strip_cr("line"), ",", -1)
    field = [_empty_to_null(F.get(parts, i)) for i in range(N_FIELDS)]
    return lines.select(
        "file_name", "line_no",
        parse_integer(field[0]).alias("event_id"),
        parse_integer(field[1]).alias("customer_id"),
        field[2].alias("region"),
        field[3].alias("event_type"),
        parse_decimal(field[4]).alias("amount"),
        field[5].alias("event_ts"))


def is_header(line_no: str = "line_no") -> Column:
    return F.col(line_no) == F.lit(1)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's header that are not empty once the CR is dropped,
    with the CR-free text as ``text``."""
    return (lines.withColumn("text", strip_cr("line"))
            .where(~is_header() & (F.col("text") != F.lit(""))))


def unquote(c: Column) -> Column:
    """Remove the double quotes around a field wholly enclosed in them."""
    return F.when(c.rlike(r'^".*"\z') & (F.length(c) >= 2),
                  c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def has_quote(text: Column) -> Column:
    return F.instr(text, '"') > F.lit(0)


def quoted_field(text: Column, i: int) -> Column:
    """Field ``i`` (1-based) of a well-formed line, quotes removed, empty as null.

    Most lines hold no quote at all: they are split at commas, and only lines
    with a quote go through the quote-aware pattern.
    """
    plain = F.get(F.split(text, ",", -1), i - 1)
    quoted = unquote(F.regexp_extract(text, WELL_FORMED, i))
    return _empty_to_null(F.when(has_quote(text), quoted).otherwise(plain))


def well_formed(text: Column) -> Column:
    """Exactly six fields, each wholly quoted or quote-free."""
    return F.when(has_quote(text), text.rlike(WELL_FORMED)) \
        .otherwise(F.size(F.split(text, ",", -1)) == F.lit(N_FIELDS))


def typed_fields(df: DataFrame, contract: Contract = DEFAULT_CONTRACT,
                 text: str = "text") -> list[Column]:
    """Typed columns for each declared event field of a well-formed line."""
    cols = []
    for i, f in enumerate(contract.fields(EVENTS), start=1):
        raw = quoted_field(F.col(text), i)
        cols.append(parse_typed(raw, f.declared_type).cast(f.spark_type).alias(f.name))
    return cols


def bad_value(contract: Contract = DEFAULT_CONTRACT, text: str = "text") -> Column:
    """Some non-empty field fails its declared type."""
    conds = []
    for i, f in enumerate(contract.fields(EVENTS), start=1):
        raw = quoted_field(F.col(text), i)
        conds.append(raw.isNotNull() & ~fits_type(raw, f.declared_type))
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def parse_event_lines(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Typed event rows from well-formed data lines; a field that does not
    parse is null. Headers, empty and malformed lines yield nothing."""
    d = data_lines(lines)
    return d.where(well_formed(F.col("text"))).select("file_name", "line_no", *typed_fields(d, contract))


def accepted_events(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Typed rows of all data lines that :func:`malformed_lines` does not set aside."""
    d = data_lines(lines)
    return d.where(well_formed(F.col("text")) & ~F.coalesce(bad_value(contract), F.lit(False))) \
        .select(*typed_fields(d, contract))


def malformed_lines(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Data lines that cannot become valid typed rows, with the reason."""
    d = data_lines(lines)
    reason = (F.when(~well_formed(F.col("text")), F.lit("field_count"))
              .when(bad_value(contract), F.lit("bad_value")))
    return (d.select("file_name", "line_no", "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def header_fields(line: Column) -> Column:
    """Header names: BOM and CR dropped, split at commas, whole quotes removed."""
    text = F.regexp_replace(strip_cr(line), "^" + BOM, "")
    return F.transform(F.split(text, ",", -1), unquote)


def check_declared_schema(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Per declared event column: header mismatches and type violations.

    One aggregation over all lines computes every count.
    """
    fields = contract.fields(EVENTS)
    hdr = F.when(is_header(), header_fields(F.col("line")))
    text = strip_cr("line")
    six = ~is_header() & (text != F.lit("")) & well_formed(text)
    aggs = []
    for i, f in enumerate(fields, start=1):
        name = F.get(hdr, i - 1)
        aggs.append(F.count(F.when(is_header() & ~F.coalesce(name == F.lit(f.name), F.lit(False)),
                                   F.lit(1))).alias(f"h{i}"))
        raw = quoted_field(text, i)
        aggs.append(F.count(F.when(six & raw.isNotNull() & ~fits_type(raw, f.declared_type),
                                   F.lit(1))).alias(f"t{i}"))
    counts = lines.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.declared_type).alias("declared_type"),
                 F.lit(i).cast("bigint").alias("ordinal"),
                 F.col(f"h{i}").cast("bigint").alias("header_mismatches"),
                 F.col(f"t{i}").cast("bigint").alias("type_violations"))
        for i, f in enumerate(fields, start=1)])
    return (counts.select(F.explode(rows).alias("r")).select("r.*")
            .withColumn("passed", (F.col("header_mismatches") == 0) & (F.col("type_violations") == 0)))
