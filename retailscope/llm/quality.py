"""Document quality: plain text rules, then a hashed n-gram likelihood ratio.

Every word and word pair falls into one of ``BUCKETS`` buckets, the same number for
any corpus. Two multinomials over them are counted: one from all trusted target
documents, one from the whole raw corpus. A document's score is the mean
log-likelihood ratio of its n-grams, so long and short texts compare. Every fifth
trusted document is left out of the counts; a document is kept when it scores at
least as high as all but the lowest ``TRUSTED_LOSS`` of those.
All work is done by Spark's own expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.components import written
from retailscope.sources.tables import read_table

BUCKETS = 1 << 16
# So many trusted ids at most are sent to all executors; more are joined by a shuffle.
BROADCAST_IDS = 1 << 20
TRUSTED_LOSS = 0.01
# Added to every bucket's count, as a share of the mean count.
SMOOTHING = 0.1
# Ratios are whole multiples of this, which also bounds the number of distinct thresholds.
UNIT = 1e-3

MIN_WORDS = 50
MAX_REPEATED = 0.5
_SPACES = "\t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _text(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Words of a text in order: runs of characters other than ASCII white space."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), _SPACES, text)
    return F.array_remove(F.split(spaced, " "), "")


def word_hashes(tokens: Column) -> Column:
    """64-bit hash of every word."""
    return F.transform(tokens, lambda w: F.xxhash64(w))


def pair_hashes(hashes: Column) -> Column:
    """64-bit hash of every word with the next one; the last word stands alone."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a three-word window occurring twice or more."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _with(ordered, lambda s: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(s, lambda w, k: (w["h"] == F.get(s, k - 1)["h"]).eqNullSafe(True)
                     | (w["h"] == F.get(s, k + 1)["h"]).eqNullSafe(True)),
            lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))))

    windows = F.transform(F.slice(hashes, 1, F.size(hashes) - 2),
                          lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    return F.when(F.size(hashes) < 4, F.lit(0)).otherwise(_with(
        windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w))))


def rule_counts(documents: DataFrame, *kept: Column) -> DataFrame:
    """Per document (``doc_id``, ``text``): words, characters in words, symbols,
    repeated lines, words in repeated windows, and whether these fail.

    A null text counts as empty. Of other columns, only ``kept`` are in the result.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    plain = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), _SYMBOLS, F.col("text"))
    of_words = lambda tokens: _with(word_hashes(tokens), lambda h: F.struct(
        F.size(h).alias("n_words"), F.length(F.array_join(tokens, "")).alias("word_chars"),
        _repeated_words(h).alias("n_repeat_words"), h.alias("hashes")))
    counted = documents.select(F.col("doc_id").cast("long"), _text().alias("text")).select(
        "doc_id", _with(words(F.col("text")), of_words).alias("w"),
        (F.length("text") - F.length(plain)).alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    long = lambda name: F.col(name).cast("long").alias(name.removeprefix("w."))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return counted.select("doc_id", long("w.n_words"), long("w.word_chars"), long("n_symbols"), long("n_dup_lines"),
                          long("w.n_repeat_words"), *kept).withColumn("base_failed", failed)


def _grams(hashes: Column) -> Column:
    """Hashes of all words and word pairs."""
    return F.concat(hashes, pair_hashes(hashes))


def _bucket(gram: Column, buckets: int) -> Column:
    return F.pmod(gram, F.lit(buckets)).cast("int")


class QualityModel(NamedTuple):
    """Log-likelihood ratio of every bucket in ``UNIT``, and the least score kept.
    Without trusted documents all ratios are 0 and nothing is rejected."""

    ratios: list[int]
    threshold: float

    def score(self, hashes: Column) -> Column:
        """Mean log-likelihood ratio of the n-grams of word hashes; 0 without words.

        The ratios are a constant of the plan, so no n-gram leaves its row.
        """
        ratios = F.split(F.lit(",".join(map(str, self.ratios))), ",").cast("array<int>")
        of = lambda gram: F.get(ratios, _bucket(gram, len(self.ratios))).cast("long")
        total = F.aggregate(_grams(hashes), F.lit(0).cast("long"), lambda total, gram: total + of(gram))
        return total * UNIT / F.greatest(2 * F.size(hashes), F.lit(1))


def _least_kept(scores: DataFrame) -> float:
    """The score, in steps of ``UNIT``, below which at most ``TRUSTED_LOSS`` of ``scores`` lie."""
    steps = sorted(scores.groupBy(F.floor(F.col("score") / UNIT).alias("step")).count().collect())
    allowed = TRUSTED_LOSS * sum(n for _, n in steps)
    for step, n in steps:
        allowed -= n
        if allowed < 0:
            return step * UNIT
    return -math.inf


def fit(documents: DataFrame, trusted: DataFrame, buckets: int = BUCKETS,
        broadcast_ids: int = BROADCAST_IDS) -> QualityModel:
    """Count both multinomials over ``documents`` (``doc_id``, ``text``).

    ``trusted`` has the ``doc_id`` of good documents; all of them are used.
    Without any, every document scores 0 and is kept.
    """
    rows = documents.select("doc_id", _text().alias("text"))
    ids = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct() \
        .withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0)
    if ids.count() <= broadcast_ids:
        ids = F.broadcast(ids)
    grams = _with(word_hashes(words(F.col("text"))), _grams)
    counted = rows.join(ids, "doc_id", "left").select("held", F.explode(grams).alias("gram")) \
        .groupBy(_bucket(F.col("gram"), buckets)).agg(F.count("*"), F.count_if(~F.col("held"))).collect()
    raw, target = [0] * buckets, [0] * buckets
    for bucket, n, n_trusted in counted:
        raw[bucket], target[bucket] = n, n_trusted
    if not sum(target):
        return QualityModel([0] * buckets, -math.inf)
    share = lambda n, total: (n + SMOOTHING * total / buckets) / total
    ratios = [round(math.log(share(t, sum_target) / share(r, sum_raw)) / UNIT)
              for sum_target, sum_raw in [(sum(target), sum(raw))] for t, r in zip(target, raw)]
    model = QualityModel(ratios, -math.inf)
    held = rows.join(ids.where("held"), "doc_id").select(
        _with(word_hashes(words(F.col("text"))), model.score).alias("score"))
    return model._replace(threshold=_least_kept(held))


def judge(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Rule counts, ``score`` and ``kept`` for every document.

    A document that fails the rules is not kept; any other is kept when its
    score reaches the threshold. Repeated rows give repeated results.
    """
    scored = rule_counts(documents, model.score(F.col("w.hashes")).alias("score"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score",
                         "base_failed", (~F.col("base_failed") & (F.col("score") >= model.threshold)).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict of every document. Documents labelled good and
    not toxic are the trusted target."""
    documents = read_table(spark, root, "documents")
    trusted = read_table(spark, root, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0")
    return judge(documents, fit(documents, trusted))
