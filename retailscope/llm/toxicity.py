"""Toxicity: a support vector machine on gapped letter subsequences.

Two words are alike in this kernel as far as they share three letters in the same
order, however many others lie between them, up to ``SPAN``; every letter between
costs a factor. So an insult with inserted letters stays close to its plain
spelling. Marks inside a word are dropped, and letters that stand alone in a row
are read as one word.

The kernel is approximated by its values on landmark words (Nystroem's method), on
which a linear machine is trained. Labels stand for whole texts, but a text is
toxic through a few words, so a text scores as its most toxic word. Training takes
turns: find each labelled text's highest-scoring word, then fit the machine on
those and on the words that tell toxic texts from clean ones.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.sources.tables import read_table

# Most labelled texts of each kind, and characters of a text, that a model is trained on.
TRAIN_TOXIC, TRAIN_CLEAN, TRAIN_LENGTH = 800, 1600, 20_000
# Landmarks: words of toxic texts, for each the clean word most like it, and frequent words.
TOXIC_LANDMARKS, USUAL_LANDMARKS = 80, 16
# A word tells of toxic texts if this share of them holds it (four at least), and so many times the share of clean ones.
LEAST_SHARE, LEAST_EXCESS = 0.02, 20
ROUNDS = 4
MIN_SCORE = 0.7
# Places from a subsequence's first letter to its last, and what each letter between costs.
SPAN, DECAY = 6, 0.8
# Longer words are scored in overlapping parts of this length.
WORD = 24
# Words compared at once, and words whose scores a task remembers.
BLOCK, REMEMBERED = 1 << 8, 1 << 18
# Sums that hold the weights of all subsequences of a word.
SUMS = 1 << 9

_INSIDE = "-_.*'~+^`"


def _letter(code: int) -> int:
    """Lower case; letters with the same base but other accents count as one more letter."""
    base = unicodedata.normalize("NFD", chr(code))[0].lower()
    if not "a" <= base <= "z":
        return ord(" ")
    return ord(base) if code < 128 else ord("|") + "aeioucny".index(base)


_FOLD = bytes(map(_letter, range(256)))
_APART = re.compile(rb"(?<!\S)\S(?: +\S){2,}(?!\S)")
_GAPS = [(a, b) for a in range(1, SPAN) for b in range(1, SPAN + 1 - a)]
LETTERS = 36
_SUM = np.random.default_rng(5).integers(0, SUMS, LETTERS ** 3, dtype=np.int32)
_SIGN = np.random.default_rng(6).choice([-1.0, 1.0], (LETTERS,) * 3)
_SIGN[0] = _SIGN[:, 0] = _SIGN[:, :, 0] = 0  # beyond the end of a word
_SIGN = _SIGN.ravel()


def words(text: str | None) -> set[bytes]:
    """Distinct words of a text without case, long words in parts."""
    folded = (text or "").encode("latin-1", "replace").translate(_FOLD, _INSIDE.encode())
    found = set(folded.split())
    found.update(run.replace(b" ", b"") for run in _APART.findall(folded))
    for word in [w for w in found if len(w) > WORD]:
        found.remove(word)
        found.update(word[i:i + WORD] for i in range(0, len(word) - WORD // 2, WORD // 2))
    return found


def profiles(block: list[bytes]) -> np.ndarray:
    """Weights of each word's three-letter subsequences, ends of words included.

    Every subsequence adds to one of ``SUMS`` sums with a fixed sign; each word's
    sums have length 1.
    """
    letters = np.array([b"{" + w + b"{" for w in block])
    codes = np.maximum(letters.view(np.uint8).reshape(len(block), -1).astype(np.int32) - 96, 0)
    width = codes.shape[1]
    codes = np.pad(codes, ((0, 0), (0, SPAN)))
    row = np.arange(len(block), dtype=np.int32)[:, None] * SUMS
    place = np.empty((len(_GAPS), len(block), width), np.int32)
    weight = np.empty(place.shape)
    for i, (a, b) in enumerate(_GAPS):
        found = (codes[:, :width] * LETTERS + codes[:, a:a + width]) * LETTERS + codes[:, a + b:a + b + width]
        np.add(_SUM[found], row, out=place[i])
        np.multiply(_SIGN[found], DECAY ** (a + b - 2), out=weight[i])
    sums = np.bincount(place.ravel(), weight.ravel(), len(block) * SUMS)
    sums = sums.reshape(len(block), SUMS).astype(np.float32)
    return sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-6)[:, None]


class Landmarks:
    """Words that others are compared with. The third power of the cosine tells
    similar words apart more sharply than the cosine itself."""

    def __init__(self, words: list[bytes]):
        self.profiles = profiles(words).T.copy()

    def kernel(self, words: list[bytes]) -> np.ndarray:
        """Likeness of every word to every landmark, at most 1."""
        if not words:
            return np.zeros((0, self.profiles.shape[1]), np.float32)
        alike = np.concatenate([profiles(words[i:i + BLOCK]) @ self.profiles for i in range(0, len(words), BLOCK)])
        return alike * alike * alike


@dataclass
class ToxicityModel:
    """Landmarks with their weights, the score of a text without words, and the calibration of scores."""

    landmarks: Landmarks
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    known: dict[bytes, float] = field(default_factory=dict)

    def best_words(self, texts: Iterable[set[bytes]]) -> list[tuple[float, bytes]]:
        """Highest score of a text's words, 0 without any, and that word."""
        texts = list(texts)
        new = [w for w in set().union(*texts) if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set().union(*texts))
        new.sort(key=len)  # words of a block are padded to its longest
        self.known.update(zip(new, (self.landmarks.kernel(new) @ self.weights).tolist()))
        return [max(((self.known[w], w) for w in text), default=(0.0, b"")) for text in texts]

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        raw: list[float] = []
        group: list[set[bytes]] = []
        size = 0
        for text in texts:
            group.append(words(text))
            size += len(group[-1])
            if size > 16 * BLOCK:
                raw += [score for score, _ in self.best_words(group)]
                group, size = [], 0
        raw = np.array(raw + [score for score, _ in self.best_words(group)])
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.offset, -30, 30)))


def _telling(texts: list[set[bytes]], toxic: np.ndarray) -> tuple[Counter[bytes], list[bytes]]:
    """Words found mostly in toxic texts, with the number of those, and the most frequent other words."""
    found = [Counter(), Counter()]
    for text, kind in zip(texts, toxic):
        found[int(kind)].update(text)
    ones, zeros = toxic.sum(), (~toxic).sum()
    excess = {w: n * zeros / ((found[0][w] + 0.5) * ones) for w, n in found[1].items() if n >= max(4, LEAST_SHARE * ones)}
    telling = sorted((w for w in excess if excess[w] > LEAST_EXCESS), key=lambda w: (-excess[w], w))[:TOXIC_LANDMARKS]
    usual = [w for w, _ in sorted(found[0].items(), key=lambda x: (-x[1], x[0])) if len(w) > 2 and w not in telling]
    return Counter({w: found[1][w] for w in telling}), usual[:USUAL_LANDMARKS]


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights, the last one constant, of a linear machine with squared hinge loss, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        on = y * (x @ w) < 1
        weighted = x[on] * cost[on, None]
        new = np.linalg.solve(ridge + weighted.T @ x[on], weighted.T @ y[on])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def _calibrated(raw: np.ndarray, toxic: np.ndarray, share: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through weighted scores, with smoothed targets."""
    ones, zeros = share[toxic].sum(), share[~toxic].sum()
    target = np.where(toxic, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x = np.column_stack([raw, np.ones(len(raw))])
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2),
                               x.T @ (share * (target - p)) - 1e-6 * w)
        w += step / max(1, abs(step).max())
    return float(w[0]), float(w[1])


def _stretch_features(codes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Sum of ``features`` over the subsequences of one stretch."""
    return sum(weight * features[found].sum(axis=0) for found, weight in _triples(codes, min(WINDOW, len(codes))))


def _disguised(word: bytes) -> list[bytes]:
    """The word with one more letter at each inner place: a foreign one or a repeat."""
    return [word[:i] + c + word[i:] for i in range(1, len(word)) for c in (b"x", word[i - 1:i])]


def fit(texts: list[str], toxic: np.ndarray, cost: float = 10_000.0) -> ToxicityModel:
    """Train on labelled texts; every fifth one only calibrates the scores.

    Without both kinds of labels, every text scores the known label, or 0 without any.
    """
    toxic = np.asarray(toxic, bool)
    if not len(toxic) or toxic.all() or not toxic.any():
        return ToxicityModel(Landmarks([b"a"]), np.zeros(1), 0.0, 30.0 if len(toxic) and toxic.all() else -30.0)
    found = list(map(words, texts))
    held = np.arange(len(texts)) % 5 == 4
    if len(set(toxic[held])) < 2 or len(set(toxic[~held])) < 2:
        held = np.zeros(len(texts), bool)
    used, kind = [t for t, h in zip(found, held) if not h], toxic[~held]
    telling, usual = _telling(used, kind)
    clean_words = sorted(set().union(*(t for t, k in zip(used, kind) if not k)))
    marks = [*telling, *usual] or [b"a"]
    first = Landmarks(marks)
    if telling and clean_words:
        nearest = [(0.0, b"")] * len(telling)
        for i in range(0, len(clean_words), 8 * BLOCK):
            alike = first.kernel(clean_words[i:i + 8 * BLOCK])[:, :len(telling)]
            best = zip(alike.max(axis=0).tolist(), alike.argmax(axis=0).tolist())
            nearest = [max(old, (value, clean_words[i + at])) for old, (value, at) in zip(nearest, best)]
        marks += sorted({word for _, word in nearest} - {b"", *marks})
    landmarks = Landmarks(marks)
    value, vector = np.linalg.eigh(landmarks.kernel(marks).astype(float))
    usable = value > 1e-6 * value[-1]
    spread = vector[:, usable] / np.sqrt(value[usable])
    features = lambda words: landmarks.kernel(words) @ spread
    # Telling words count as often as they occur, so that none hides behind another in the same texts.
    spelt = [(form, n / len(forms)) for w, n in telling.items() for forms in ([w], _disguised(w)) for form in forms]
    model = ToxicityModel(landmarks, np.isin(np.arange(len(marks)), np.arange(len(telling))).astype(float))
    clean: Counter[bytes] = Counter()
    for _ in range(ROUNDS):
        best = [word for _, word in model.best_words(used)]
        # Toxic words are found anew each turn; clean ones stay, being clean wherever they stand.
        clean |= Counter(w for w, k in zip(best, kind) if w and not k)
        positive = [(w, 1.0) for w, k in zip(best, kind) if w and k and w not in clean] + spelt
        share = np.array([n for _, n in positive])
        x = features([w for w, _ in positive] + list(clean))
        y = np.where(np.arange(len(x)) < len(share), 1.0, -1.0)
        against = np.array(list(clean.values())) / max(1, clean.total())
        weights = _machine(x, y, cost * np.concatenate([share / max(1, share.sum()), against]))
        model = ToxicityModel(landmarks, spread @ weights[:-1])
    told = held if held.any() else ~held
    # Disguised words weigh as much as all toxic texts, so that the curve rises before them.
    tested = [t for t, h in zip(found, told) if h] + [{form} for form, _ in spelt]
    raw = np.array([score for score, _ in model.best_words(tested)])
    kinds = np.append(toxic[told], np.ones(len(spelt), bool))
    share = np.append(np.ones(told.sum()), np.full(len(spelt), toxic[told].sum() / max(1, len(spelt))))
    return ToxicityModel(landmarks, model.weights, *_calibrated(raw, kinds, share))


def held_out() -> Column:
    """Whether a document is kept out of training: a third, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1),
    taken by a hash of the id; rows without text or label are not used."""
    usable = labelled.where(F.col("toxic").isin(0, 1) & (F.length("text") <= TRAIN_LENGTH)) \
        .select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("toxic").cast("int"))
    order = F.xxhash64("doc_id"), "doc_id"
    chosen = [usable.where(F.col("toxic") == kind).select("doc_id").distinct().orderBy(*order).limit(most)
              for kind, most in ((1, TRAIN_TOXIC), (0, TRAIN_CLEAN))]
    rows = usable.join(F.broadcast(chosen[0].union(chosen[1]).distinct()), "doc_id", "left_semi") \
        .dropDuplicates(["doc_id", "toxic"]).orderBy(*order, "toxic").toArrow()
    return fit(rows["text"].to_pylist(), rows["toxic"].to_numpy() == 1)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (0 or 1) for every whole text.

    A null text scores as an empty one, repeated rows give repeated results, and
    only ``doc_id`` and ``text`` are read. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(text.as_py() for text in batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array((scores >= MIN_SCORE).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the held-out ones marked."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = train(documents.where(~held_out()).select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id"))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
