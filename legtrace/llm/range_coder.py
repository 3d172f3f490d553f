"""An adaptive range coder for token ids that mixes order-0 to order-2 predictions.

A block's ids are laid out in lanes, each a contiguous stretch with a coder
state of its own. All lanes take one step at a time, so every step is a handful
of array operations, and they share one model that learns after each step:

* order 2 and order 1 each name the id that last followed the context, with a
  weight learnt from how often such a prediction has come true;
* order 0 holds the counts of all ids so far.

Each id narrows the lane's range once, by its share of the mixed prediction.
"""

from __future__ import annotations

import numpy as np

LANES = 4096
MIX = 1024
MOST_COUNT = 1 << 21
REFRESH = 8
"""Steps after which the order-0 table is rebuilt."""

_32 = np.uint64(32)
_WORD = np.uint64(0xFFFFFFFF)
_HASH = np.uint64(0x9E3779B97F4A7C15)


class Model:
    """What encoder and decoder both know after the same steps."""

    def __init__(self, vocabulary: int, lanes: int):
        self.counts = np.ones(vocabulary, np.int64)
        self.recent: list[np.ndarray] = []
        self.step = 0
        self.after1, self.trust1 = np.zeros(vocabulary, np.int32), np.zeros(vocabulary, np.int8)
        self.after2, self.trust2 = np.zeros(1 << 18, np.int32), np.zeros(1 << 18, np.int8)
        self.seen, self.right = np.full((2, 4), 64, np.int64), np.tile([1, 16, 32, 48], (2, 1))
        self.last = self.before = np.zeros(lanes, np.int64)
        self._rebuild()

    def _rebuild(self) -> None:
        if self.recent:
            self.counts += 4 * np.bincount(np.concatenate(self.recent), minlength=len(self.counts))
            self.recent = []
            while self.counts.sum() > MOST_COUNT:
                self.counts -= self.counts >> 1
        self.below = np.concatenate([[0], np.cumsum(self.counts)])
        self.total = int(self.below[-1])

    def predict(self) -> None:
        """Set the two predicted ids of each lane and the shares of order 2, order 1 and order 0 in MIX parts."""
        self.at2 = (((self.before.astype(np.uint64) << _32 | self.last.astype(np.uint64)) * _HASH) >> np.uint64(46)).astype(np.int64)
        self.guess2, self.guess1 = self.after2[self.at2], self.after1[self.last]
        self.level2, self.level1 = self.trust2[self.at2], self.trust1[self.last]
        share = 1 + self.right * (MIX - 66) // self.seen
        self.share2 = share[0][self.level2]
        self.share1 = 1 + share[1][self.level1] * (MIX - 1 - self.share2) // MIX
        self.share0 = MIX - self.share2 - self.share1

    def learn(self, ids: np.ndarray) -> None:
        hit2, hit1 = ids == self.guess2, ids == self.guess1
        miss2 = ~hit2
        self.seen[0] += np.bincount(self.level2, minlength=4)
        self.right[0] += np.bincount(self.level2[hit2], minlength=4)
        self.seen[1] += np.bincount(self.level1[miss2], minlength=4)
        self.right[1] += np.bincount(self.level1[miss2 & hit1], minlength=4)
        if self.seen.max() > 1 << 24:
            self.seen, self.right = (self.seen >> 1) + 1, self.right >> 1
        self.after2[self.at2], self.after1[self.last] = ids, ids
        self.trust2[self.at2] = np.where(hit2, np.minimum(self.level2 + 1, 3), 0)
        self.trust1[self.last] = np.where(hit1, np.minimum(self.level1 + 1, 3), 0)
        self.before, self.last = self.last, ids
        self.recent.append(ids)
        self.step += 1
        if self.step < REFRESH or self.step % REFRESH == 0:
            self._rebuild()


def _settle(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Lanes whose upper word leaves the state now; their span is cut where the word isn't settled yet."""
    settled = ((low ^ (low + span)) >> _32) == 0
    short = ~settled & (span <= _WORD)
    span[short] = (np.uint64(0) - low[short]) & _WORD
    return np.flatnonzero(settled | short)


def encode(ids: np.ndarray, vocabulary: int) -> tuple[int, bytes]:
    """(lanes, payload) of a block of ids below ``vocabulary``."""
    lanes = max(1, min(LANES, len(ids) // 1024))
    steps = -(-len(ids) // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = Model(vocabulary, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    who, words = [], []
    for now in table:
        model.predict()
        total = model.total
        two = now == model.guess2
        one = ~two & (now == model.guess1)
        start = (model.share2 + model.share1) * total + model.below[now] * model.share0
        size = model.counts[now] * model.share0
        start = np.where(two, 0, np.where(one, model.share2 * total, start))
        size = np.where(two, model.share2 * total, np.where(one, model.share1 * total, size))
        span //= np.uint64(total * MIX)
        low += start.astype(np.uint64) * span
        span *= size.astype(np.uint64)
        out = _settle(low, span)
        who.append(out)
        words.append((low[out] >> _32).astype("<u4"))
        low[out] <<= _32
        span[out] <<= _32
        model.learn(now)
    every = np.arange(lanes)
    who += [every, every]
    words += [(low >> _32).astype("<u4"), (low & _WORD).astype("<u4")]
    who, words = np.concatenate(who), np.concatenate(words)
    lengths = np.bincount(who, minlength=lanes).astype("<u4")
    return lanes, lengths.tobytes() + words[np.argsort(who, kind="stable")].tobytes()


def decode(payload: bytes, lanes: int, n: int, vocabulary: int) -> np.ndarray:
    """The ``n`` ids that ``encode`` was given."""
    raw = np.frombuffer(payload, "<u4")
    lengths, words = raw[:lanes].astype(np.int64), raw[lanes:].astype(np.uint64)
    at = np.cumsum(lengths) - lengths
    code = words[at] << _32 | words[at + 1]
    at += 2
    steps = -(-n // lanes)
    table = np.empty((steps, lanes), np.int64)
    model = Model(vocabulary, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    for t in range(steps):
        model.predict()
        total = model.total
        span //= np.uint64(total * MIX)
        value = np.minimum((code - low) // span, np.uint64(total * MIX - 1)).astype(np.int64)
        end2 = model.share2 * total
        end1 = end2 + model.share1 * total
        two, one = value < end2, (value >= end2) & (value < end1)
        now = np.searchsorted(model.below, np.maximum(value - end1, 0) // model.share0, "right") - 1
        start = np.where(two, 0, np.where(one, end2, end1 + model.below[now] * model.share0))
        size = np.where(two, end2, np.where(one, end1 - end2, model.counts[now] * model.share0))
        now = np.where(two, model.guess2, np.where(one, model.guess1, now))
        low += start.astype(np.uint64) * span
        span *= size.astype(np.uint64)
        out = _settle(low, span)
        low[out] <<= _32
        span[out] <<= _32
        code[out] = code[out] << _32 | words[at[out]]
        at[out] += 1
        table[t] = now
        model.learn(now)
    return table.T.reshape(-1)[:n].astype("<u4")
