"""Spelling variants: frequent words one edit apart, each led to its usual form.

Two words are near when one inserted, deleted or replaced character turns one
into the other. Near words share the first or the last half of their letters, so
words are gathered by both halves. Inside these groups they are compared in
tiles: blocks of words as matrices of code points, padded to equal width. A pair
is near when its common prefix and suffix together reach the longer word's
length less one.

Word characters all lie below U+0100, so a word takes one byte a letter in the
matrices.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.components import written
from retailscope.sources.tables import read_table

MIN_LENGTH = 6
MIN_COUNT = 5
# A usual form is at least so many times as frequent as its variant.
FORM_RATIO = 5
# One of so many words of a document loses a letter, chosen by checksum.
SLIP_EVERY = 199
# Words that a task counts before it passes them on.
COUNTED = 1 << 17
# Larger groups of words are compared in several tasks.
GROUP = 1 << 12
# Words in a block, and bytes of a block's matrix at most (or one word).
BLOCK, BLOCK_BYTES = 256, 1 << 20

# A-Z lower-cased; every character but letters up to U+00FF becomes a space.
_FOLD = bytes(b if 97 <= b <= 122 or b >= 0xC0 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def document_words(doc_id: int | None, text: str | None) -> Counter[bytes]:
    """Count of every word of a text that can reach ``MIN_LENGTH``, as Latin-1 bytes.

    Where the checksum of document and word asks for it, the word loses a letter.
    """
    found: Counter[bytes] = Counter()
    before = zlib.crc32(b"%s:" % (b"" if doc_id is None else str(doc_id).encode()))
    for word, n in Counter((text or "").encode("latin-1", "replace").translate(_FOLD).split()).items():
        if len(word) >= MIN_LENGTH:
            check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), before)
            if check % SLIP_EVERY == 0:
                at = check % len(word)
                word = word[:at] + word[at + 1:]
            found[word] += n
    return found


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n`` in the whole texts of ``documents``
    (``doc_id``, ``text``), for words long and frequent enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in total], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(total.values(), pa.int64())], names=["word", "n"])

        total: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                total.update(document_words(doc_id, text.as_py()))
                if len(total) > COUNTED:
                    yield rows()
                    total.clear()
        yield rows()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")) \
        .where((F.length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT))


def _matrix(words: list[bytes]) -> np.ndarray:
    return np.array(words).view(np.uint8).reshape(len(words), -1)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Equal leading columns of every row of ``a`` with every row of ``b``."""
    equal = np.ones((len(a), len(b)), bool)
    length = np.zeros(equal.shape, np.int32)
    for x, y in zip(a.T, b.T):
        equal &= x[:, None] == y
        if not equal.any():
            break
        length += equal
    return length


class _Block:
    """Words that follow each other in group order."""

    def __init__(self, words: list[bytes], group: np.ndarray, half: np.ndarray, order: np.ndarray):
        self.forward, self.backward = _matrix(words), _matrix([w[::-1] for w in words])
        self.size = np.array([len(w) for w in words])
        self.group, self.half, self.order = group, half, order

    def near(self, other: _Block) -> np.ndarray:
        """Which words of this block are near which of the other, each pair in one group only.

        ``half`` is the number of letters a group shares, negative for last letters.
        """
        longer = np.maximum(self.size[:, None], other.size)
        shared = self.half[:, None]
        found = (self.group[:, None] == other.group) & (longer // 2 == abs(shared))
        found &= abs(self.size[:, None] - other.size) <= 1
        if not found.any():
            return found
        prefix, suffix = _common(self.forward, other.forward), _common(self.backward, other.backward)
        found &= (prefix + suffix >= longer - 1) & (prefix < longer)
        return found & np.where(shared > 0, prefix >= shared, (prefix < -shared) & (suffix >= -shared))


def _compare(rows: pa.Table) -> pa.RecordBatch:
    """Near words in whole groups: for every own word that has any, their number
    and the most frequent of them."""
    words = rows["letters"].to_pylist()
    group, half, n = (rows[c].to_numpy() for c in ("group", "half", "n"))
    rank = np.empty(len(words), np.int64)
    best_first = np.lexsort((np.array(words), -n))
    rank[best_first] = np.arange(len(words))
    width = max(map(len, words))
    step = max(1, min(BLOCK, BLOCK_BYTES // width))
    blocks = [_Block(words[i:i + step], group[i:i + step], half[i:i + step], rank[i:i + step])
              for i in range(0, len(words), step)]
    count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for i, a in enumerate(blocks):
        for j in range(i, len(blocks)):
            b = blocks[j]
            if j > i and b.group[0] != a.group[-1]:
                break
            near = a.near(b)
            for at, other, found in ((i, b, near), (j, a, near.T))[:1 + (j > i)]:
                place = slice(at * step, at * step + len(found))
                count[place] += found.sum(axis=1)
                best[place] = np.minimum(best[place], np.where(found, other.order, len(words)).min(axis=1))
    own = np.flatnonzero(rows["own"].to_numpy(zero_copy_only=False) & (count > 0))
    form = best_first[best[own]]
    text = lambda at: pa.array([words[k].decode("latin-1") for k in at], pa.string())
    return pa.RecordBatch.from_arrays([text(own), pa.array(count[own]), text(form), pa.array(n[form])],
                                      names=["word", "n_near", "near", "near_n"])


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_compare`` on rows sorted by group, some whole groups at a time."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        group = batch.column(0).to_numpy()
        last = int(np.flatnonzero(group != group[-1])[-1]) + 1 if len(group) and group[0] != group[-1] else 0
        if rest and len(group) and rest[-1].column(0)[-1].as_py() != group[0]:
            yield _compare(pa.Table.from_batches(rest))
            rest = []
        if last:
            yield _compare(pa.Table.from_batches([*rest, batch.slice(0, last)]))
            rest = []
        if last < len(group):
            rest.append(batch.slice(last))
    if rest:
        yield _compare(pa.Table.from_batches(rest))


def near_words(words: DataFrame, group_size: int = GROUP) -> DataFrame:
    """For every word of ``words`` (``word``, ``n``, distinct) with near words:
    their number ``n_near`` and the most frequent one, ``near`` with ``near_n``.

    Of equally frequent words the first in code-point order counts. A group of
    over ``group_size`` words is dealt over several tasks: each compares its own
    share with the whole group.
    """
    size = F.length("word").cast("int")
    halves = F.array_distinct(F.array(F.floor(size / 2), F.floor((size + 1) / 2))).cast("array<int>")
    rows = words.select("word", "n", F.explode(halves).alias("half")) \
        .select("word", "n", F.explode(F.array("half", -F.col("half"))).alias("half")) \
        .withColumn("group", F.xxhash64("half", F.when(F.col("half") > 0, F.left("word", "half"))
                                        .otherwise(F.right("word", -F.col("half")))))
    large = rows.groupBy("group").count().where(F.col("count") > group_size) \
        .select("group", F.ceil(F.col("count") / group_size).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    rows = rows.join(large, "group", "left").select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    rows = rows.select(F.when(parts == 1, F.col("group")).otherwise(F.xxhash64("group", "part")).alias("group"),
                       "half", "n", (F.pmod(F.xxhash64("word"), parts) == F.col("part")).alias("own"),
                       F.encode("word", "ISO-8859-1").alias("letters"))
    found = rows.repartition("group").sortWithinPartitions("group") \
        .mapInArrow(_compare_groups, "word string, n_near long, near string, near_n long")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")) \
        .select("word", "n_near", "best.near", "best.near_n")


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last; each round doubles the steps."""
    roots = written(spark, forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(spark, roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def group_variants(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Every frequent word of ``documents`` with its usual form and the root of its group.

    Null and empty texts have no words, a null ``doc_id`` counts as empty text,
    repeated rows count again, and other columns are not read. Without frequent
    words the result is empty. ``n_near`` is the number of near words, ``form``
    the most frequent of them if it is ``FORM_RATIO`` times as frequent.
    """
    words = written(spark, count_words(documents), "spelling_words")
    usual = F.col("near_n") >= FORM_RATIO * F.col("n")
    found = written(spark, words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")), "spelling_forms")
    roots = _roots(spark, found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(spark, read_table(spark, root, "documents"))
