"""The dataset contract: table schemas, keys, partition columns and rules.

The contract is the single source of schemas. It can be taken from the
defaults below or read from a ``contract_fields`` table (one row per declared
column: source, ordinal, field, declared_type, primary_key, foreign_key_to,
accepted_values, min_value).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

PROFILES = "customer_profiles"
EVENTS = "customer_events"

# Home regions accepted by the contract.
REGIONS = ("Northeast", "South", "Midwest", "West")

# Accepted churn flags, as text in the contract.
CHURN_FLAGS = ("0", "1")

# The eight behaviour features used for segmentation, in model order.
FEATURES = (
    "monthly_income",
    "tenure_months",
    "digital_logins_30d",
    "purchase_frequency_30d",
    "avg_order_value",
    "support_calls_90d",
    "returns_90d",
    "engagement_score",
)

# Funnel stages of the event taxonomy, in funnel order.
FUNNEL_STAGES = ("view", "search", "cart", "purchase", "support", "return")

# Event types and their target shares in generated data.
EVENT_TYPE_SHARES = (
    ("view", 0.34),
    ("search", 0.18),
    ("cart", 0.16),
    ("purchase", 0.18),
    ("support", 0.08),
    ("return", 0.06),
)

PURCHASE = "purchase"

# Lake partition columns named by the contract.
PARTITION_COLUMNS = ("event_date", "region")

# Column families declared for the keyed store, per table.
DECLARED_FAMILIES = {EVENTS: ("event", "metrics"), PROFILES: ("profile",)}

_SPARK_TYPES = {
    "integer": T.LongType(),
    "float": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    declared_type: str
    primary_key: bool = False
    foreign_key_to: str | None = None
    accepted_values: tuple[str, ...] | None = None
    min_value: float | None = None

    @property
    def spark_type(self) -> T.DataType:
        return _SPARK_TYPES[self.declared_type]


@dataclass(frozen=True)
class Contract:
    """Declared columns per source table, in ordinal order."""

    sources: dict[str, tuple[Field, ...]] = field(default_factory=dict)

    def fields(self, source: str) -> tuple[Field, ...]:
        return self.sources[source]

    def schema(self, source: str) -> T.StructType:
        return T.StructType(
            [T.StructField(f.name, f.spark_type, True) for f in self.fields(source)])

    def names(self, source: str) -> list[str]:
        return [f.name for f in self.fields(source)]

    def primary_key(self, source: str) -> list[str]:
        return [f.name for f in self.fields(source) if f.primary_key]


def _default_contract() -> Contract:
    profiles = (
        Field("customer_id", "integer", primary_key=True),
        Field("region", "string", accepted_values=REGIONS),
        Field("seed_segment", "string"),
        Field("monthly_income", "float"),
        Field("tenure_months", "integer"),
        Field("digital_logins_30d", "integer"),
        Field("purchase_frequency_30d", "integer"),
        Field("avg_order_value", "float"),
        Field("support_calls_90d", "integer"),
        Field("returns_90d", "integer"),
        Field("engagement_score", "float"),
        Field("churned", "integer", accepted_values=CHURN_FLAGS),
    )
    events = (
        Field("event_id", "integer", primary_key=True),
        Field("customer_id", "integer", foreign_key_to="customer_profiles.customer_id"),
        Field("region", "string"),
        Field("event_type", "string"),
        Field("amount", "float", min_value=0.0),
        Field("event_ts", "timestamp"),
    )
    return Contract({PROFILES: profiles, EVENTS: events})


DEFAULT_CONTRACT = _default_contract()

# Events as they land in the raw zone: the declared columns plus landing time.
RAW_EVENTS_SCHEMA = T.StructType(
    DEFAULT_CONTRACT.schema(EVENTS).fields
    + [T.StructField("ingest_ts", T.TimestampNTZType(), True)])
PROFILES_SCHEMA = DEFAULT_CONTRACT.schema(PROFILES)
EVENT_COLUMNS = [f.name for f in RAW_EVENTS_SCHEMA.fields]
PROFILE_COLUMNS = [f.name for f in PROFILES_SCHEMA.fields]


def contract_from_table(contract_fields: DataFrame) -> Contract:
    """Build a :class:`Contract` from a ``contract_fields`` table.

    The table is the contract itself (a few rows per declared column), so it is
    brought to the driver to build schemas, like any job configuration.
    """
    rows = contract_fields.select(
        "source", "ordinal", "field", "declared_type", "primary_key",
        "foreign_key_to", "accepted_values", "min_value").distinct().collect()
    by_source: dict[str, list] = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    sources = {}
    for source, rs in by_source.items():
        rs.sort(key=lambda r: r["ordinal"])
        sources[source] = tuple(
            Field(r["field"], r["declared_type"], bool(r["primary_key"]),
                  r["foreign_key_to"],
                  tuple(r["accepted_values"]) if r["accepted_values"] is not None else None,
                  r["min_value"])
            for r in rs)
    return Contract(sources)
