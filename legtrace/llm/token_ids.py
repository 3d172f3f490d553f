"""Token ids of whole columns of text: each distinct word is tokenized once.

A pair-merging tokenizer first splits a text into words and never merges across
their borders. The words are therefore cut here, a batch at a time, and only
those not seen before by this worker go through the tokenizer. Cuts are made
only where the split pattern surely has a border: next to characters beyond
Latin-1, and after an apostrophe, texts stay in one piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from legtrace.llm import words as W

MOST_CACHED = 400_000
"""Words a worker keeps with their ids, about 70 MB; beyond that it starts afresh."""

OTHER, LETTER, DIGIT, SIGN, SPACE = range(5)
_KIND = np.full(256, OTHER, np.uint8)
_KIND[:128] = SIGN
_KIND[[*range(65, 91), *range(97, 123), 0xC3]] = LETTER
_KIND[48:58] = DIGIT
_KIND[[32, *range(9, 14)]] = SPACE
_KIND[[*range(0, 9), *range(14, 32), 127]] = OTHER


def borders(data: np.ndarray, offsets: np.ndarray, keeps_space: bool) -> np.ndarray:
    """Where a new piece surely begins, starts of texts included. ``keeps_space``: a space belongs to the word after it."""
    kind = _KIND[data]
    after_c3 = np.zeros(len(data), bool)
    after_c3[1:] = data[:-1] == 0xC3
    sign = after_c3 & ((data == 0x97) | (data == 0xB7))  # multiplication and division signs
    kind[after_c3 & ~sign] = LETTER
    kind[:-1][sign[1:]] = OTHER
    one, two = kind[:-1], kind[1:]
    known = (one != OTHER) & (two != OTHER)
    cut = known & (one != two) & (data[:-1] != 0x27)
    if keeps_space:
        cut &= ~((one == SPACE) & (data[:-1] == 0x20))
        last = np.zeros(len(cut), bool)
        last[:-1] = (kind[2:] != SPACE) & (kind[2:] != OTHER)
        last[offsets[(offsets > 1) & (offsets < len(data))] - 2] = False  # what follows is another text
        cut |= (one == SPACE) & (two == SPACE) & last
    begins = np.concatenate([[False], cut])
    begins[offsets[offsets < len(data)]] = True
    return np.flatnonzero(begins)


class Encoder:
    """Token ids by one tokenizer file. Strings of special tokens in a text are ordinary text."""

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.encode_special_tokens = True
        self.keeps_space = self.tokenizer.normalizer is None
        self.known: dict[int, bytes] = {}

    def _pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and how many each has."""
        code, distinct = pd.factorize(W.hashes(data, starts, ends))
        first = np.empty(len(distinct), np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]
        if len(self.known) > MOST_CACHED:
            self.known.clear()
        distinct = distinct.tolist()
        new = [i for i, h in enumerate(distinct) if h not in self.known]
        text = data.tobytes()
        cut = [text[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
        for i, e in zip(new, self.tokenizer.encode_batch_fast(cut, add_special_tokens=False)):
            self.known[distinct[i]] = np.array(e.ids, "<u4").tobytes()
        ids = [self.known[h] for h in distinct]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begin = np.cumsum(size) - size
        n = size[code]
        at = np.repeat(begin[code] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.frombuffer(b"".join(ids), "<u4")[at], n

    def encode(self, texts: pa.Array, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per run of texts: (first row, all ids with ``end`` after each text, ids before each text). Null texts are empty."""
        for row, data, offsets in W.slices(texts):
            if not self.keeps_space:
                data = W.LOWER[data]
            starts = borders(data, offsets, self.keeps_space) if len(data) else np.zeros(0, np.int64)
            ids, n = self._pieces(data, starts, np.append(starts[1:], len(data))) if len(starts) else (np.zeros(0, "<u4"), np.zeros(0, np.int64))
            before = np.r_[0, np.cumsum(n)][np.searchsorted(starts, offsets)]
            yield row, np.insert(ids, before[1:], end), before + np.arange(len(before))


@lru_cache(maxsize=2)
def encoder(content: bytes) -> Encoder:
    """One encoder a worker process, whose known words serve all its tasks."""
    return Encoder(content)
