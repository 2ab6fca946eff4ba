"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint bit is set when it is set in more than half of the XXH64 values
of the document's word shingles. Equal fingerprints are collapsed first, so a
document copied a million times is one entry. For the rest, each fingerprint is
cut into segments, and for each segment the table holds the fingerprint under
every value of the Hamming ball of radius one in that segment, the other
segments unchanged. Two fingerprints within two bits share at least one entry,
and an entry has at most 65 members, so no bucket grows with a group of near
copies. Matches are verified by their complete distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailscope.llm.components import components, written
from retailscope.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SEGMENTS = 4
# Shingle hashes held at once while one text is summed up.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text; 0 when it has no word.

    A-Z are lower-cased; a text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + BLOCK], ends[at:at + BLOCK])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fp`` of every document (``doc_id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fp"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, fp long")


def links(prints: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Edges (u, v) that connect all distinct ``fp`` values within two bits.

    The members of a table entry are chained in order instead of paired, so
    the edges stay linear in the table; every edge is within two bits.
    """
    width = 64 // segments
    balls = [F.transform(F.array(*[F.lit(1 << b if b < 63 else -2**63).cast("long")
                                   for b in range(s * width, (s + 1) * width)]),
                         lambda flip: F.col("fp").bitwiseXOR(flip)) for s in range(segments)]
    table = prints.select("fp", F.explode(F.concat(F.array("fp"), *balls)).alias("entry"))
    before = F.lag("fp").over(Window.partitionBy("entry").orderBy("fp"))
    return (table.select(F.col("fp").alias("u"), before.alias("v"))
            .where(F.col("v").isNotNull() & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= MAX_BITS)))


def near_duplicates(spark: SparkSession, documents: DataFrame,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document with its ``fingerprint`` (16 hex digits) and ``component_id``,
    the least ``doc_id`` reachable over links of at most two differing bits.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows give repeated results; other columns are ignored; an empty
    table gives no row.
    """
    prints = written(spark, fingerprints(documents, shingle_words), "fingerprints")
    nodes = written(spark, prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "prints")
    roots = components(spark, links(nodes.select("fp")))
    rooted = nodes.join(roots.select(F.col("u").alias("fp"), F.col("v").alias("root")), "fp", "left") \
        .withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    labels = rooted.join(least, "root").select("fp", "component_id")
    return prints.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame,
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The document with the least ``doc_id`` of every component, columns unchanged.

    Of repeated rows one stays. Different texts under one ``doc_id`` all stay if
    one of them does, so that no text is lost; rows without an id stay too.
    """
    ids = near_duplicates(spark, documents, shingle_words).groupBy("doc_id").agg(
        (F.max("component_id") == F.col("doc_id")).alias("stays"), F.count("*").alias("n"))
    special = written(spark, ids.where("doc_id IS NOT NULL AND (NOT stays OR n > 1)"), "copies")
    single = documents.join(special.select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
    repeated = documents.join(special.where("stays").select("doc_id"), "doc_id", "left_semi") \
        .select(*documents.columns).dropDuplicates(["doc_id", "text"])
    return single.union(repeated)


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(spark, read_table(spark, root, "documents"))
