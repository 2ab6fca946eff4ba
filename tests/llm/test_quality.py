"""Text rule counts against brute force, and the likelihood-ratio verdict."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from retailscope.llm import quality


def slow_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def test_counts_match_brute_force(spark):
    rng = random.Random(4)
    parts = ["a", "b", "c", "caf\u00e9", "\U0001f600x", "#$", "|", "\u00a0", "\n", "\n\n", "\t", " ", "\x0b", "\x1c", "line one\n"]
    texts = [None, "", " ", "a", "a a a", "a a a a", "x y z x y z", "\n\na\n a\na"]
    texts += [" ".join(rng.choice(parts) for _ in range(rng.randrange(150))) for _ in range(200)]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, at int")
    for r in quality.rule_counts(documents).collect():
        assert (*r[1:6], r.base_failed) == slow_counts(texts[r.doc_id]), repr(texts[r.doc_id])


def test_verdict_prefers_the_trusted_kind(spark):
    rng = random.Random(1)
    good, bad = [f"good{i}" for i in range(200)], [f"bad{i}" for i in range(200)]
    rows = [(i, " ".join(rng.choice(good if i % 2 else bad) for _ in range(120))) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.fit(documents, documents.where("doc_id % 4 = 1").select("doc_id"))
    kept = {r.doc_id: r.kept for r in quality.judge(documents, model).collect()}
    assert not any(kept[i] for i in range(0, 200, 2))
    assert sum(kept[i] for i in range(1, 200, 2)) >= 90


def test_without_trusted_documents_only_the_rules_decide(spark):
    documents = spark.createDataFrame([(1, " ".join(map(str, range(60)))), (2, None)], "doc_id long, text string")
    model = quality.fit(documents, documents.limit(0))
    assert {r.doc_id: r.kept for r in quality.judge(documents, model).collect()} == {1: True, 2: False}
    assert quality.judge(documents.limit(0), model).count() == 0


def test_every_trusted_document_counts(spark):
    """The last of 24,000 trusted documents, by the hash of their id, have words of their own."""
    ids = spark.range(48_000).withColumnRenamed("id", "doc_id").withColumn("at", F.xxhash64("doc_id"))
    trusted = ids.where("doc_id % 2 = 0")
    last = [r.at for r in trusted.orderBy("at").select("at").collect()][21_000]
    kind = F.when(F.col("doc_id") % 2 == 1, "bad").when(F.col("at") > last, "late").otherwise("early")
    word = lambda k: F.concat(kind, F.pmod(F.xxhash64("doc_id", k), F.lit(200)).cast("string"))
    documents = ids.select("doc_id", kind.alias("kind"),
                           F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), word), " ").alias("text"))
    judged = quality.judge(documents, quality.fit(documents, trusted)).join(documents.drop("text"), "doc_id")
    kept = {r.kind: r.share for r in judged.groupBy("kind").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept["bad"] == 0 and kept["early"] > 0.9 and kept["late"] > 0.9


def test_scores_match_brute_force_on_any_join(spark):
    """Scores are recomputed from the n-gram hashes alone, for ids sent to all
    executors and for shuffled ones."""
    rng = random.Random(2)
    rows = [(i // 2, " ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(90)))) for i in range(300)]
    documents = spark.createDataFrame(rows + [(None, None), (5, "")], "doc_id long, text string")
    trusted = documents.where("doc_id % 3 = 1").select("doc_id")
    buckets = 64
    hashed = documents.select("doc_id", "text", quality._with(quality.word_hashes(quality.words(quality._text())),
                                                              quality._grams).alias("grams")).collect()
    held = {r.doc_id for r in trusted.where(F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).collect()}
    raw, target = Counter(), Counter()
    for r in hashed:
        raw.update(g % buckets for g in r.grams)
        if r.doc_id is not None and r.doc_id % 3 == 1 and r.doc_id not in held:
            target.update(g % buckets for g in r.grams)
    share = lambda counts, b: (counts[b] + 0.1 * counts.total() / buckets) / counts.total()
    ratio = {b: round(math.log(share(target, b) / share(raw, b)), 3) for b in range(buckets)}
    want = sorted(sum(ratio[g % buckets] for g in r.grams) / max(1, len(r.grams)) for r in hashed)
    for ids in (0, 1000):
        model = quality.fit(documents, trusted, buckets, broadcast_ids=ids)
        found = quality.judge(documents, model)
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(sorted(r.score for r in found.collect()), want, strict=True))
        kept = [r.score >= model.threshold for r in found.collect() if r.doc_id in held]
        assert 0 < len(kept) - sum(kept) <= 1 + 0.01 * len(kept) or all(kept)


def test_very_long_text(spark):
    text = "one two three four five six seven " * 60_000
    row = quality.rule_counts(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.n_words == row.n_repeat_words == 420_000 and row.base_failed
