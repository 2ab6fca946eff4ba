"""Intermediate tables, and connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.session import work_path


# Spark's setting to free a job's shuffle files when it ends, not at some later garbage collection.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared working storage and read back: lineage ends
    there, and a lost executor costs no recomputation of earlier steps.
    The shuffle files behind it are freed at once."""
    return _written(spark, df, work_path(spark, name))


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one job, which are dropped when no later step reads them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Like :func:`written`; ``name`` is free again after :meth:`drop`."""
        if name in self._paths:
            raise ValueError(f"{name} is in use")
        path = work_path(self.spark, name)
        table = _written(self.spark, df, path)
        self._paths[name] = path
        return table

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote; all of them if none is named."""
        for name in names or list(self._paths):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least node of its neighbourhood.

    ``edges`` holds (u, v) with u > v. The large star works on neighbours
    above the node, the small star on those below it.
    """
    if larger_only:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        pairs = edges.select(F.col("v").alias("u"), F.col("u").alias("w"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        pairs = edges.select("u", F.col("v").alias("w"))
    moved = pairs.join(least, "u").select(F.greatest("w", "m").alias("u"), F.least("w", "m").alias("v"))
    if larger_only:
        own = least.where("u > m").select("u", F.col("m").alias("v"))
    else:
        own = least.select("u", F.col("m").alias("v"))
    return moved.where("u > v").union(own).distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Rows (u, v): every linked node ``u`` with the least node ``v`` of its component.

    ``edges`` has long columns u and v in any order, repeats and loops allowed.
    The least node of a component gets no row. Each round is two joins and two
    aggregates; rounds grow with the logarithm of the longest chain.
    """
    edges = written(spark, edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                    .where("u > v").distinct(), "edges")
    before = None
    while True:
        edges = written(spark, _star(_star(edges, larger_only=True), larger_only=False), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
