"""Concatenate-and-cut packing of tokenised documents into fixed-length sequences.

Pass one tokenises every document once and writes its ids with the running
token total of its partition. The partition totals (one row per partition) give
each partition's global offset by a prefix sum; pass two adds it to every
document's start and cuts the stream into windows of ``length`` tokens. Each
piece of a document in a window is one boundary record. Only the last sequence
of the whole corpus is shorter than ``length``.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.session import work_path
from retailscope.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
LENGTH = 4096
# Words remembered per Python worker (about 250 bytes each).
CACHED_WORDS = 300_000
# Bytes of text worked on at once.
BLOCK = 1 << 22
# Letters whose lower case and composed form are one letter again. The split pattern always
# cuts them from punctuation after them, except from an apostrophe.
_LETTERS = "[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u02AF\u0400-\u0481]+"
_MARKS = "".join(c for c in string.punctuation if c != "'")

TOKENS = "part int, part_start long, doc_id long, n_tokens long, ids binary"
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


class WordEncoder:
    """Token ids of whole texts, as one plain tokenizer call gives them, with every
    distinct word encoded once.

    The vocabulary's split pattern never crosses a space or a newline, so a
    text's ids are the ids of its space-separated parts in order. Most parts are a
    plain word, whose case does not matter, and marks after it.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        # Plain words in lower case need no normalising and are split at spaces only.
        self.plain = Tokenizer.from_file(tokenizer_path)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix, tokens = self.plain.model.end_of_word_suffix, self.plain.get_vocab()
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[i for token, i in tokens.items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end: bytes) -> pa.Array:
        """Little-endian unsigned 32-bit ids of every text, followed by ``end``."""
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        parts = split.flatten().dictionary_encode()
        ids = pa.concat_arrays([self._part_ids(parts.dictionary), pa.array([end], pa.binary())])
        stops = np.cumsum(split.value_lengths().to_numpy())
        joined = ids.take(pa.array(np.insert(parts.indices.to_numpy(), stops, len(ids) - 1)))
        _, offsets, data = joined.buffers()
        own = np.frombuffer(offsets, np.int32)[np.append(0, stops + np.arange(1, len(texts) + 1))]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(own), data])

    def _part_ids(self, parts: pa.Array) -> pa.Array:
        word = pc.utf8_rtrim(parts, characters=_MARKS)
        plain = pc.match_substring_regex(word, f"^{_LETTERS}$")
        word = pc.if_else(plain, pc.utf8_lower(word), parts)
        marks = pc.if_else(plain, pc.replace_substring_regex(parts, f"^{_LETTERS}", ""), "")
        both = pa.concat_arrays([word, marks]).dictionary_encode()
        names = both.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([w for w in names if w not in self.known])
        found = [self.known[w] for w in names]
        if len(self.known) > CACHED_WORDS:  # frequent words are among the latest
            self.known = dict(zip(names, found))
        ids = pa.array(found, pa.binary()).take(both.indices)
        return pc.binary_join_element_wise(ids[:len(parts)], ids[len(parts):], b"")

    def _learn(self, words: list[str]) -> None:
        is_plain = re.compile(_LETTERS).fullmatch
        plain, other = [w for w in words if is_plain(w)], [w for w in words if not is_plain(w)]
        for at in range(0, len(plain), 10_000):
            some = plain[at:at + 10_000]
            ids = np.array(self.plain.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            data, cuts = ids.tobytes(), [0, *(4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()]
            self.known.update(zip(some, (data[a:b] for a, b in pairwise(cuts)), strict=True))
        for at in range(0, len(other), 10_000):
            some = other[at:at + 10_000]
            for word, e in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[word] = np.array(e.ids, "<u4").tobytes()


@lru_cache(1)
def encoder(tokenizer_path: str) -> WordEncoder:
    """The worker's encoder, which keeps its known words from task to task."""
    return WordEncoder(tokenizer_path)


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """One row per document: its ids followed by ``end_id``, its partition, and
    the partition's token total before it. A null text has only ``end_id``."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, total = encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            ends, at = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy()), 0
            while at < batch.num_rows:
                before = ends[at - 1] if at else 0
                some = batch.slice(at, max(1, int(np.searchsorted(ends, before + BLOCK, "right")) - at))
                at += some.num_rows
                ids = words.encode(some.column(1), end)
                counts = pc.binary_length(ids).to_numpy().astype(np.int64) // 4
                starts = total + np.cumsum(counts) - counts
                total += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part, np.int32)), pa.array(starts),
                     some.column(0), pa.array(counts), ids],
                    names=["part", "part_start", "doc_id", "n_tokens", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, TOKENS)


def pack(spark: SparkSession, documents: DataFrame, tokenizer_path: str,
         length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Boundary records of all documents (``doc_id``, ``text``) packed to ``length`` tokens.

    Each record is one piece: its document and start there, its sequence and
    offset there, its length, ids and their CRC-32. Every token lies in exactly
    one piece. An empty table gives no piece; repeated documents are packed as
    often as they occur; other columns are ignored.
    """
    path = work_path(spark, "packing-tokens")
    tokenize(documents, tokenizer_path, end_id).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.schema(TOKENS).parquet(path)
    totals = sorted(tokens.groupBy("part").agg(F.sum("n_tokens")).collect())
    offsets, at = {}, 0
    for part, n in totals:
        offsets[part], at = at, at + n

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # all texts are tokenised; later stages need the memory
        names = [f.split()[0] for f in PIECES.split(", ")]
        for batch in batches:
            rows: list[tuple] = []
            for part, before, doc, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                first, start = offsets[part] + before, 0
                while start < n:
                    sequence, offset = divmod(first + start, length)
                    size = min(length - offset, n - start)
                    piece = ids[4 * start:4 * (start + size)]
                    rows.append((doc, start, size, zlib.crc32(piece), n, sequence, offset, piece))
                    start += size
                    if len(rows) >= 2000:
                        yield _batch(rows, names)
                        rows = []
            if rows:
                yield _batch(rows, names)

    return tokens.mapInArrow(cut, PIECES)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.binary())],
        names=names)


def sequences(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Whole sequences from boundary records: the pieces' ids joined in order.
    The last sequence is padded with id 0 to ``length``, unless its size is
    already a power of two."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    size = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(length)
    return (pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
            .withColumn("ids", F.rpad("ids", (4 * size).cast("int"), F.lit(b"\0"))))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed with the tokenizer in ``TOKENIZER_DIR``; one row per piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(spark, read_table(spark, root, "documents"), path).drop("ids")
