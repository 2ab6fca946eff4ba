"""Previous and next values along each key's timeline, without hot tasks.

``lag``/``lead`` over a window partitioned by the key put all rows of a key
in one task; a shared account holding a third of all events would make that
task a third of the job. Here each key's timeline is cut into time buckets
and the window runs per (key, bucket). Rows near a bucket's start take their
missing predecessors from a small per-(key, bucket) summary (the last few
values of each bucket, gathered over the preceding non-empty buckets), and
rows at a bucket's end take their successor from the next bucket's first
value. The summary has one row per (key, bucket), so even its per-key window
is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, key: str, ts: str, tiebreak: Sequence[str], value: str,
                    lags: int = 2, bucket_seconds: int = 3600,
                    prefix: str = "") -> DataFrame:
    """Add ``{prefix}prev_1..prev_<lags>`` and ``{prefix}next_1``: the values of
    the previous and next rows of the same key in (ts, *tiebreak) order."""
    order = [ts, *tiebreak]
    b = df.withColumn("_bucket", F.floor(F.unix_seconds(F.col(ts).cast("timestamp"))
                                         / F.lit(bucket_seconds)))
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    b = b.withColumn("_pos", F.row_number().over(w))
    for i in range(1, lags + 1):
        b = b.withColumn(f"_in_prev_{i}", F.lag(value, i).over(w))
    b = b.withColumn("_in_next", F.lead(value, 1).over(w))
    b = b.withColumn("_from_end", F.row_number().over(
        Window.partitionBy(key, "_bucket").orderBy(*[F.desc(c) for c in order])))

    ordered = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    summary = (b.groupBy(key, "_bucket").agg(
        F.sort_array(F.collect_list(F.when(F.col("_from_end") <= lags, ordered))).alias("_tail"),
        F.min_by(F.col(value), F.struct(*order)).alias("_head")))
    sw = Window.partitionBy(key).orderBy("_bucket")
    earlier = F.flatten(F.collect_list(F.col("_tail")).over(sw.rowsBetween(-lags, -1)))
    values = F.transform(earlier, lambda s: s["_v"])
    ctx = F.slice(values, F.greatest(F.size(values) - F.lit(lags) + 1, F.lit(1)), lags)
    summary = summary.select(key, "_bucket", ctx.alias("_ctx"),
                             F.lead("_head", 1).over(sw).alias("_next_head"))

    out = b.join(summary, [key, "_bucket"], "left")

    def from_ctx(i: int) -> Column:
        back = F.lit(i) - F.col("_pos") + F.lit(1)  # how far before the bucket start
        return F.when(back <= F.size("_ctx"), F.element_at("_ctx", -back))

    cols = [F.coalesce(F.col(f"_in_prev_{i}"), from_ctx(i)).alias(f"{prefix}prev_{i}")
            for i in range(1, lags + 1)]
    cols.append(F.coalesce(F.col("_in_next"), F.col("_next_head")).alias(f"{prefix}next_1"))
    return out.select(*df.columns, *cols)
