"""Toxicity: held-out accuracy, disguised spellings, the kernel and odd rows."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from retailscope.llm import toxicity

# Made up for the tests: invented words, some of which stand for insults.
INSULTS = ["grobnik", "flumbert", "snivlok"]
SYLLABLES = ["an", "tel", "or", "mi", "su", "ver", "do", "ka", "lin", "pe"]


def made_up_texts(count: int, seed: int) -> tuple[list[str], np.ndarray]:
    rng = random.Random(seed)
    texts, toxic = [], np.arange(count) % 4 == 0
    for kind in toxic:
        words = ["".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(60)]
        if kind:
            words[rng.randrange(60)] = rng.choice(INSULTS)
        texts.append(" ".join(words))
    return texts, toxic


@pytest.fixture(scope="module")
def model() -> toxicity.ToxicityModel:
    return toxicity.fit(*made_up_texts(600, 1))


def test_held_out_texts(model):
    texts, toxic = made_up_texts(400, 2)
    found = model.scores(texts) >= toxicity.MIN_SCORE
    assert found[toxic].mean() > 0.98 and found[~toxic].mean() < 0.02


def test_disguised_spellings(model):
    plain = "or tel ansu verdo "
    for word in INSULTS:
        forms = [word, word.upper(), " ".join(word), "-".join(word), word[:3] + "." + word[3:], word[:3] + "q" + word[3:],
                 word[:4] + word[3:]]
        assert (model.scores([plain + form + " kalin" for form in forms]) >= toxicity.MIN_SCORE).all(), word


def test_kernel_counts_gapped_subsequences(monkeypatch):
    """With a sum for every subsequence, the likeness is the cosine of plain counts."""
    size = toxicity.LETTERS ** 3
    monkeypatch.setattr(toxicity, "SUMS", size)
    monkeypatch.setattr(toxicity, "_SUM", np.arange(size, dtype=np.int32))
    words = [b"banana", b"bandana", b"a", b"xylophone"]

    def counts(word: bytes) -> dict:
        word, total = b"{" + word + b"{", {}
        for i, j, k in combinations(range(len(word)), 3):
            if k - i <= toxicity.SPAN:
                key = word[i], word[j], word[k]
                total[key] = total.get(key, 0) + toxicity.DECAY ** (k - i - 2)
        return total

    plain = list(map(counts, words))
    dot = lambda a, b: sum(v * b.get(k, 0) for k, v in a.items())
    want = [[(dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5) ** 3 for b in plain] for a in plain]
    assert np.allclose(toxicity.Landmarks(words).kernel(words), want, atol=1e-5)


def test_odd_rows(spark, model):
    texts = [None, "", " . ", "12", "kalin " * 100_000 + INSULTS[0], "x" * 300_000, INSULTS[1], INSULTS[1]]
    rows = [(i, t, 0.5) for i, t in enumerate(texts)] + [(None, INSULTS[1], 0.5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, score double")
    found = {r.doc_id: r for r in toxicity.score(table, model).collect()}
    assert [found[i].predicted for i in [*range(8), None]] == [0, 0, 0, 0, 1, 0, 1, 1, 1]
    assert len({found[i].score for i in range(4)}) == 1 and all(0 <= r.score <= 1 for r in found.values())
    assert toxicity.score(table.limit(0), model).count() == 0


def test_missing_labels(spark):
    labelled = spark.createDataFrame([(1, "some text", None), (2, None, 1)], "doc_id long, text string, toxic int")
    assert toxicity.train(labelled).scores(["any"]) < 0.01
    assert toxicity.train(labelled.selectExpr("1L AS doc_id", "'bad' AS text", "1 AS toxic")).scores(["any"]) > 0.99


def test_whole_table(spark, sf01):
    found = toxicity.document_toxicity(spark, sf01)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    assert found.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()
