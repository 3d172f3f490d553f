"""Words of whole columns of text, cut and hashed with numpy, one Arrow batch at a time.

Texts are handled as UTF-8 bytes. A word is a run of bytes of one class, so the
classes below (white space apart; letters and digits apart) give the same words
as a regular expression over the characters. A word's 64-bit hash stands for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.ones(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = False
"""Bytes of words parted by white space."""

ALNUM = np.ones(256, bool)
ALNUM[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False
"""Bytes of words of digits, lower-case letters and all characters beyond ASCII."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_C1, _C2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(31))) * _C1
    h = (h ^ (h >> np.uint64(29))) * _C2
    return h ^ (h >> np.uint64(32))


def slices(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column's bytes in runs of whole texts: (first row, bytes, offsets). Null texts are empty.

    A run ends at ``most_bytes`` or after one text, so memory is bounded by the longest text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the number of words before it (one entry more than texts)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind[data]
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    first = offsets[1:-1]
    first = first[(first > 0) & (first < len(data))]
    starts[first] = inside[first]
    ends[first - 1] = inside[first - 1]
    at = np.flatnonzero(starts)
    return at, np.flatnonzero(ends) + 1, np.searchsorted(at, offsets)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, eight bytes a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) + _C1)
    out = mix(out ^ (eights[starts] & _MASKS[np.minimum(left, 8)]))
    rest = np.flatnonzero(left > 8)
    at, left = starts[rest] + 8, left[rest] - 8
    while len(rest):
        out[rest] = mix(out[rest] ^ (eights[at] & _MASKS[np.minimum(left, 8)]))
        more = left > 8
        rest, at, left = rest[more], at[more] + 8, left[more] - 8
    return out


def hashed_words(texts: pa.Array, kind: np.ndarray = SPACES, most_bytes: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per run of texts: (first row, the hash of each lower-case word, words before each text)."""
    for row, data, offsets in slices(texts, most_bytes):
        data = LOWER[data]
        starts, ends, before = spans(data, offsets, kind)
        yield row, hashes(data, starts, ends), before


def word_hash(word: str) -> int:
    """The hash of one word, as ``hashed_words`` gives it."""
    data = LOWER[np.frombuffer(word.encode(), np.uint8)]
    return int(hashes(data, np.array([0]), np.array([len(data)]))[0])
