"""Column expressions shared by the operators.

Money and scores are doubles in the tables and are summed as doubles, so no size
of amount overflows or rounds away.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailscope.contract import PURCHASE


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(ts: str | Column = "event_ts") -> Column:
    """Calendar date of a zone-less timestamp; null stays null."""
    return col(ts).cast("date")


def is_purchase(event_type: str | Column = "event_type", kind: str = PURCHASE) -> Column:
    """Exact, case-sensitive match of the event type; null is not a purchase."""
    return F.coalesce(col(event_type) == F.lit(kind), F.lit(False))


def revenue(amount: str | Column = "amount", event_type: str | Column = "event_type",
            kind: str = PURCHASE) -> Column:
    """The amount for purchases (null, NaN and negatives kept), else 0.0."""
    return F.when(is_purchase(event_type, kind), col(amount)).otherwise(F.lit(0.0))


def is_finite(c: str | Column) -> Column:
    c = col(c)
    return ~(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))


def is_bad_amount(c: str | Column, minimum: float = 0.0) -> Column:
    """Null, NaN or below the minimum."""
    c = col(c)
    return c.isNull() | F.isnan(c) | (c < F.lit(minimum))


def finite_sum(c: str | Column) -> Column:
    """Sum skipping null and NaN; null when nothing is left."""
    c = col(c)
    return F.sum(F.when(~F.isnan(c), c))


def finite_mean(c: str | Column) -> Column:
    """Mean over non-null, non-NaN values; null when there are none."""
    c = col(c)
    return F.avg(F.when(~F.isnan(c), c))


def long_mean(c: str | Column) -> Column:
    """Mean of an integer column over non-null values (exact sum, one division)."""
    c = col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def sql_finite_sum(x: str) -> str:
    """SQL text of :func:`finite_sum` for an expression ``x`` (for SQL checks)."""
    return f"sum(CASE WHEN NOT isnan({x}) THEN {x} END)"


def sql_finite_mean(x: str) -> str:
    """SQL text of :func:`finite_mean`."""
    return f"avg(CASE WHEN NOT isnan({x}) THEN {x} END)"


def sql_long_mean(x: str) -> str:
    """SQL text of :func:`long_mean`."""
    return f"CAST(sum({x}) AS DOUBLE) / NULLIF(count({x}), 0)"


def two_decimals(c: str | Column) -> Column:
    """Money as text with exactly two decimals, halves away from zero ('120.50')."""
    return col(c).cast("decimal(38,2)").cast("string")


# Text forms accepted for typed fields of raw files.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_integer(text: Column) -> Column:
    """Whole decimal integer with optional minus, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Decimal number with optional minus, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DDTHH:MM:SS' or 'YYYY-MM-DD' (midnight)."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_typed(text: Column, declared_type: str) -> Column:
    if declared_type == "integer":
        return parse_integer(text)
    if declared_type == "float":
        return parse_decimal(text)
    if declared_type == "timestamp":
        return parse_timestamp(text)
    return text


def fits_type(text: Column, declared_type: str) -> Column:
    """Whether a non-empty text field fits its declared type."""
    if declared_type == "string":
        return F.lit(True)
    return parse_typed(text, declared_type).isNotNull()
