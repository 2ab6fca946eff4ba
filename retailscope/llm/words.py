"""Words of Arrow text columns as byte spans and 64-bit hashes.

Works on the column's UTF-8 buffer with NumPy, so no Python string is made per
word. A word is a run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at once; bounds the working memory whatever the text's length.
BLOCK = 1 << 18

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: tuple[np.ndarray, np.ndarray] | None = None


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column and each row's offsets in them; nulls are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    width = np.int64 if large else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word; words never cross a position in ``cuts``."""
    outside = (data == 32) | (data - np.uint8(9) < 5)
    inside = ~outside
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= outside[:-1]
    first[cuts] = inside[cuts]
    last[:-1] &= outside[1:]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span: a polynomial in its bytes, from running sums."""
    global _powers
    if _powers is None:
        up = np.full(BLOCK, _BASE, np.uint64)
        down = np.full(BLOCK, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    power, inverse = _powers
    out = np.empty(len(starts), np.uint64)
    sums, values = np.zeros(BLOCK + 1, np.uint64), np.empty(BLOCK, np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(ends, low + BLOCK, "right"))
        if j <= i:  # one word longer than a block
            digest = hashlib.blake2b(data[low:ends[i]].tobytes(), digest_size=8).digest()
            out[i] = np.frombuffer(digest, np.uint64)[0]
            i += 1
            continue
        n = int(ends[j - 1] - low)
        np.take(_BYTE_VALUES, data[low:low + n], out=values[:n], mode="clip")  # other modes copy
        values[:n] *= power[:n]
        np.cumsum(values[:n], out=sums[1:n + 1])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * inverse[a]
        i = j
    return mix(out)
