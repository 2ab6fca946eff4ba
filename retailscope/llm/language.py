"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed byte trigrams and
4-grams, followed by a linear softmax. Embeddings and softmax are trained by
stochastic gradient descent in NumPy on a bounded sample of labelled texts.
A temperature fitted on held-back texts of the sample calibrates the scores;
a text whose best score is under ``MIN_SCORE`` is more likely labelled wrong
than right, or in no learned language, and is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.words import text_bytes
from retailscope.sources.tables import read_table

BUCKETS = 1 << 13
DIMENSIONS = 16
# Most labelled texts a model is trained on, taken by a hash of their id.
TRAIN_TEXTS = 3000
MIN_SCORE = 0.5
UNKNOWN = "und"
# Bytes whose subwords are looked up at once.
BLOCK = 1 << 18

_GRAMS = ((3, np.uint32(0x9E3779B1)), (4, np.uint32(0x85EBCA77)))
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32
_FOLD[48:58] = 48


def subwords(data: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of each byte n-gram, by its first byte; case, digits and kinds of
    space are folded."""
    folded = _FOLD[data]
    for n, base in _GRAMS:
        value = np.zeros(max(0, len(data) - n + 1), np.uint32)
        for k in range(n):
            value = value * base + folded[k:k + len(value)] + np.uint32(1)
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x2C1B3C6D)
        yield (value >> np.uint32(19)).astype(np.int32)


def average_rows(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Per text, the mean of ``table``'s rows over all its subwords (0 if none)."""
    sums = np.zeros((len(offsets) - 1, table.shape[1]))
    counts = np.zeros(len(offsets) - 1)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        for at in range(a, b, BLOCK):
            for (n, _), rows in zip(_GRAMS, subwords(data[at:min(b, at + BLOCK + 3)])):
                rows = rows[:BLOCK]
                if len(rows):
                    sums[i] += np.bincount(rows, minlength=BUCKETS) @ table if len(rows) > BUCKETS \
                        else table[rows].sum(axis=0)
                    counts[i] += len(rows)
    return sums / np.maximum(counts, 1)[:, None]


@dataclass
class LanguageModel:
    """``logits`` has each bucket's share in every language's logit."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Calibrated probability of every language for each text."""
        return _softmax((average_rows(data, offsets, self.logits) + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(bags: np.ndarray, labels: list[str], epochs: int = 12, batch: int = 32,
        rate: float = 0.3, seed: int = 1) -> LanguageModel:
    """Train on subword frequencies (one row per text, each summing to 1).

    Every fifth text is held back to fit the temperature.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1)), np.zeros(1))
    rng = np.random.default_rng(seed)
    target = np.eye(len(languages), dtype=np.float32)[[languages.index(x) for x in labels]]
    held = np.arange(len(labels)) % 5 == 4
    x, y = bags[~held], target[~held]
    scale = np.float32(np.sqrt(BUCKETS))  # frequencies are small; keeps gradients near 1
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weight = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs) / batch
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            rows, truth = x[order[at:at + batch]].astype(np.float32) * scale, y[order[at:at + batch]]
            hidden = rows @ embed
            error = _softmax(hidden @ weight + bias) - truth
            embed_step = rows.T @ (error @ weight.T)
            weight -= step * (hidden.T @ error)
            bias -= step * error.sum(axis=0)
            embed -= step * embed_step
    model = LanguageModel(languages, (scale * embed @ weight).astype(np.float64), bias.astype(np.float64))
    if held.any():
        raw = bags[held].astype(np.float64) @ model.logits + model.bias
        loss = lambda t: -np.log((_softmax(raw / t) * target[held]).sum(axis=1) + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.1, 10, 81), key=loss))
    return model


def train(labelled: DataFrame, max_texts: int = TRAIN_TEXTS) -> LanguageModel:
    """Fit on at most ``max_texts`` rows of ``labelled`` (``doc_id``, ``text``,
    ``lang``); rows without a language or text are not used."""
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)

    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            rows = []
            for a, b in zip(offsets[:-1], offsets[1:]):
                counts = np.zeros(BUCKETS)
                for at in range(a, b, BLOCK):
                    for grams in subwords(data[at:min(b, at + BLOCK + 3)]):
                        counts += np.bincount(grams[:BLOCK], minlength=BUCKETS)
                rows.append((counts / max(1, counts.sum())).astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(rows, pa.binary())], names=["doc_id", "lang", "bag"])

    rows = usable.join(F.broadcast(chosen), "doc_id", "left_semi") \
        .mapInArrow(bag, "doc_id long, lang string, bag binary").toArrow()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    labels = rows["lang"].to_numpy()[order].tolist()
    bags, place, at = np.empty((len(order), BUCKETS), np.float16), np.argsort(order), 0
    for chunk in rows["bag"].chunks:
        bags[place[at:at + len(chunk)]] = text_bytes(chunk)[0].view(np.float16).reshape(-1, BUCKETS)
        at += len(chunk)
    rows = chunk = None
    pa.default_memory_pool().release_unused()
    return fit(bags, labels)


def _lettered() -> Column:
    return F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))


def keep_accepted(documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language is accepted, columns unchanged. An empty table stays empty."""
    lettered = "_lettered"
    while lettered in documents.columns:
        lettered += "_"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(*text_bytes(batch.column("text")))
            good = (scores.max(axis=1) >= min_score) & (len(model.languages) > 0)
            good &= batch.column(lettered).to_numpy(zero_copy_only=False)
            yield batch.drop_columns([lettered]).filter(pa.array(good))

    return documents.select("*", _lettered().alias(lettered)).mapInArrow(run, documents.schema)


def predict(documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for every whole text.

    A null text, or one without a letter, is ``und`` with score 0. ``und`` and
    low-scoring texts are not accepted. Only ``doc_id`` and ``text`` are read;
    repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            scores = model.scores(data, offsets)
            best = scores.argmax(axis=1)
            lettered = batch.column(2).to_numpy(zero_copy_only=False)
            known = lettered & (len(model.languages) > 0)
            score = np.where(known, scores.max(axis=1), 0.0)
            names = [model.languages[i] if k else UNKNOWN for i, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(known & (score >= min_score))],
                names=["doc_id", "lang_pred", "score", "accepted"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _lettered()) \
        .mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def held_out() -> Column:
    """Whether a document is kept out of training: a fifth, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_on_documents(spark: SparkSession, root: str) -> LanguageModel:
    """The model of a dataset root's labelled documents that are not held out."""
    return train(read_table(spark, root, "documents").where(~held_out()))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with the held-out ones marked."""
    model = train_on_documents(spark, root)
    return predict(read_table(spark, root, "documents"), model) \
        .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
