"""Global positions in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Here the rows are range-partitioned on the order keys and sorted within each
range; the sorted ranges are checkpointed (so positions cannot shift if a
task is recomputed), each range is counted, and a row's position is the
count of all earlier ranges plus its index within its own range. The only
table brought together is one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, keys: Sequence[str], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..N in ascending order of ``keys`` (strings compare as bytes).

    ``keys`` should identify rows; ties get adjacent positions in an arbitrary
    but fixed order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .checkpoint(eager=True))
    indexed = ranged.select("*", F.spark_partition_id().alias("_range"),
                            F.monotonically_increasing_id().alias("_mid"))
    sizes = indexed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: the running total is a tiny, bounded window.
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_range").cast("bigint"), _ROW_BITS)
    return (indexed.join(F.broadcast(offsets), "_range")
            .select(*df.columns, (F.col("_offset") + local + 1).alias(name)))
