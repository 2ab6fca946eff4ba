"""Synthetic interaction events for given customers, generated on Spark.

Every random draw is a hash of (seed, draw name, customer, event index), so
the same inputs and seed give the same rows whatever the partitioning or
the number of tasks. Events are produced per customer by exploding an index
range; a customer with very many events is split into chunks that are spread
over tasks before they are exploded. Event ids run 1..N in customer order,
from per-bucket counts and their prefix sums, with no global window.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.contract import EVENT_TYPE_SHARES, PURCHASE
from retailscope.operators.ordering import with_position

_MANTISSA = float(2 ** 53)
# Events generated per exploded chunk of one customer.
CHUNK = 10_000
# Customers per bucket of consecutive ranks when numbering events.
BUCKET_IDS = 10_000
# Above this mean the Poisson draw uses its normal approximation.
POISSON_EXACT_MAX = 500.0


def uniform(seed: int, name: str, *keys: Column) -> Column:
    """A uniform draw in [0, 1) from a hash of the seed, a draw name and keys."""
    h = F.xxhash64(F.lit(seed), F.lit(name), *keys)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_MANTISSA)


def normal(seed: int, name: str, *keys: Column) -> Column:
    """A standard normal draw (Box-Muller on two hashed uniforms)."""
    u1 = F.lit(1.0) - uniform(seed, name + ":1", *keys)  # in (0, 1]
    u2 = uniform(seed, name + ":2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def poisson(lam: Column, u: Column, z: Column) -> Column:
    """A Poisson draw with mean ``lam`` by inverting its CDF at ``u``.

    The CDF is accumulated over a bounded range (mean + 12 standard
    deviations + 20); large means use the normal approximation ``z``.
    """
    upper = F.ceil(lam + F.lit(12.0) * F.sqrt(lam) + F.lit(20.0)).cast("int")
    init = F.struct(F.exp(-lam).alias("p"), F.exp(-lam).alias("c"), F.lit(0).alias("k"))

    def step(acc, i):
        p = acc["p"] * lam / i.cast("double")
        done = acc["c"] >= u
        return F.struct(F.when(done, acc["p"]).otherwise(p).alias("p"),
                        F.when(done, acc["c"]).otherwise(acc["c"] + p).alias("c"),
                        F.when(done, acc["k"]).otherwise(i).alias("k"))

    exact = F.aggregate(F.sequence(F.lit(1), upper), init, step)["k"]
    approx = F.greatest(F.lit(0), F.round(lam + F.sqrt(lam) * z).cast("int"))
    return F.when(lam <= F.lit(POISSON_EXACT_MAX), exact).otherwise(approx)


def weighted_choice(u: Column, shares=EVENT_TYPE_SHARES) -> Column:
    """The name whose cumulative share first exceeds ``u``."""
    expr = None
    total = 0.0
    for name, share in shares:
        total += share
        cond = u < F.lit(total)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(shares[-1][0]))


def customers(profiles: DataFrame) -> DataFrame:
    """One row per non-null customer id (any one of its rows), logins null as 0."""
    pick = F.min(F.struct("region", "digital_logins_30d", "avg_order_value")).alias("p")
    return (profiles.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(pick)
            .select("customer_id", F.col("p.region").alias("region"),
                    F.coalesce(F.col("p.digital_logins_30d"), F.lit(0)).alias("logins"),
                    F.col("p.avg_order_value").alias("aov")))


def with_event_counts(cust: DataFrame, seed: int, min_events: int = 2,
                      base_rate: float = 16.0, logins_divisor: float = 4.0) -> DataFrame:
    """Add ``n_events``: at least ``min_events``, Poisson(base + logins / divisor)."""
    key = F.col("customer_id")
    lam = F.lit(base_rate) + F.col("logins").cast("double") / F.lit(logins_divisor)
    n = poisson(lam, uniform(seed, "n_events", key), normal(seed, "n_events_z", key))
    return cust.withColumn("n_events", F.greatest(F.lit(min_events), n).cast("long"))


def with_first_event_id(cust: DataFrame) -> DataFrame:
    """Add ``first_id``: ids run 1..N in ascending customer order.

    Customers are ranked by id (range partitioning, no global window), cut
    into buckets of ``BUCKET_IDS`` consecutive ranks, and counts are summed per
    bucket; the bucket totals (customers / ``BUCKET_IDS`` rows) get a running
    sum, and a window within each bucket finishes the numbering.
    """
    ranked = with_position(cust, ["customer_id"], "_rank")
    b = ranked.withColumn("_bucket", F.floor((F.col("_rank") - 1) / F.lit(BUCKET_IDS))).drop("_rank")
    totals = b.groupBy("_bucket").agg(F.sum("n_events").alias("_t"))
    offsets = totals.select("_bucket", F.coalesce(F.sum("_t").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    within = F.sum("n_events").over(
        Window.partitionBy("_bucket").orderBy("customer_id")
        .rowsBetween(Window.unboundedPreceding, -1))
    return (b.join(offsets, "_bucket")
            .withColumn("first_id", F.col("_offset") + F.coalesce(within, F.lit(0)) + F.lit(1))
            .drop("_bucket", "_offset"))


def generate_events(profiles: DataFrame, start: dt.datetime = dt.datetime(2026, 1, 1),
                    days: int = 90, seed: int = 42, kind: str = PURCHASE) -> DataFrame:
    """Events for the customers of ``profiles``.

    Types follow the target shares; purchases carry LogNormal(ln max(order
    value, 10), 0.4) amounts clipped to 5..2000 with 2 decimals, others 0.0;
    times are ``start`` plus whole seconds within ``days``.
    """
    cust = with_first_event_id(with_event_counts(customers(profiles), seed))
    chunks = (cust.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0), ((F.col("n_events") - 1) / F.lit(CHUNK)).cast("long"))))
        .repartition("customer_id", "_chunk"))
    j = F.col("_chunk") * F.lit(CHUNK) + F.col("_j")
    ev = chunks.withColumn("_j", F.explode(F.sequence(
        F.lit(0).cast("long"),
        F.least(F.lit(CHUNK), F.col("n_events") - F.col("_chunk") * F.lit(CHUNK)) - 1)))
    key = [F.col("customer_id"), j]
    etype = weighted_choice(uniform(seed, "type", *key))
    aov = F.when(F.col("aov").isNull() | F.isnan("aov"), F.lit(10.0)) \
        .otherwise(F.greatest(F.col("aov"), F.lit(10.0)))
    raw = F.exp(F.log(aov) + F.lit(0.4) * normal(seed, "amount", *key))
    amount = F.when(etype == F.lit(kind),
                    F.round(F.least(F.greatest(raw, F.lit(5.0)), F.lit(2000.0)), 2)) \
        .otherwise(F.lit(0.0))
    seconds = F.floor(uniform(seed, "ts", *key) * F.lit(days * 86400)).cast("int")
    ts = F.timestamp_add("SECOND", seconds,
                         F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
    return ev.select(
        (F.col("first_id") + j).alias("event_id"), "customer_id", "region",
        etype.alias("event_type"), amount.alias("amount"), ts.alias("event_ts"))
