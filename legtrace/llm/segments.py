"""A semi-Markov conditional random field that finds personal data written in unusual ways.

A text's tokens are divided into segments: single tokens that mean nothing, and
entities of up to ``LONGEST`` tokens, each with a type. An entity is scored as a
whole, by the number and grouping of its digits, its separators, check digits and
what stands next to it; everything else scores 0. The best division is found by
dynamic programming over the places where an entity may end, which chooses borders
and types together.

Only stretches with enough digits or a written-out ``at`` can hold an entity, so the
rest of a text, which scores 0, needn't be looked at.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

LONGEST = 24
"""Tokens of an entity at most."""

DIGITS = {"ip": (4, 12), "card": (12, 19), "phone": (7, 15)}
"""Fewest and most digits of a number of each type. The four parts of an ip are below 256."""

FEWEST, MOST = 4, 19

TOKEN = re.compile(r"[0-9]+|[^\x00-\x40\x5B-\x60\x7B-\x7F]+|\s+|.", re.S)
NUMBERS = re.compile(r"[+(]{0,2}[0-9]++(?:(?:[ .()/+\[\]-]{1,3}|[ (\[]{1,2}dot[ )\]]{1,2})[0-9]++)*+")
AT = re.compile(r" ?(?:@|[(\[{]at[)\]}]) ?| at ")
DOT = r"(?: ?(?:\.|[(\[{](?:dot|\.)[)\]}]) ?| dot )"
HOST = re.compile(rf"[A-Za-z0-9-]+(?:{DOT}[A-Za-z0-9-]+)+")
LABEL = re.compile(rf"{DOT}([A-Za-z0-9-]+)")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")

Candidate = tuple[int, int, str, tuple[str, ...]]
"""Start, end, type and features of a possible entity."""


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text that may hold entities, without overlap."""
    found = []
    for m in NUMBERS.finditer(text):
        if m.end() - m.start() >= FEWEST and sum(map(m[0].count, "0123456789")) >= FEWEST:
            found.append(m.span())
    for m in AT.finditer(text):
        host = HOST.match(text, m.end())
        local = host and LOCAL.search(text[max(0, m.start() - 64):m.start()])
        if local:
            found.append((m.start() - len(local[0]), host.end()))
    last = None
    for start, end in sorted(found):
        if last and start < last[1]:
            last = last[0], max(end, last[1])
            continue
        if last:
            yield last
        last = start, end
    if last:
        yield last


@lru_cache(maxsize=100_000)
def _shape(shape: str) -> tuple[str, ...]:
    """Features of a number whose digits are all written as 9."""
    groups = [len(g) for g in re.findall("9+", shape)]
    between = {re.sub(" +", " ", s) for s in re.findall("(?<=9)[^9]+(?=9)", shape)}
    size = "-".join(map(str, groups)) if len(groups) < 7 else "many"
    out = ["number", shape, f"digits {sum(groups)}", f"groups {size}", f"{min(len(groups), 7)} groups", "between " + "|".join(sorted(between))]
    return (*out, "begins " + re.match("[^9]*", shape)[0], "one kind" if len(between) == 1 else "kinds")


_NINES = str.maketrans("012345678", "999999999")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    double = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (double + sum(map(int, digits[-1::-2]))) % 10 == 0


def _beside(text: str, start: int, end: int) -> tuple[str, str]:
    """What joins an entity to the text before and after it."""
    kind = lambda near: "digit" if re.search("[0-9]", near) else "letter" if near.strip(" ")[:1].isalpha() and " " not in near else "free"
    return "before " + kind(text[max(0, start - 2):start]), "after " + kind(text[end:end + 2])


def candidates(text: str, start: int, end: int) -> Iterator[Candidate]:
    """Every possible entity of a stretch. A number may be of three types."""
    tokens = [(m.start(), m.end()) for m in TOKEN.finditer(text, start, end)]
    for i, (a, z) in enumerate(tokens):
        head = text[a:z]
        if not (head[0] in "0123456789" or head == "+" or (head == "(" and i + 1 < len(tokens) and text[tokens[i + 1][0]] in "+0123456789")):
            continue
        count = 0
        for b, y in tokens[i:i + LONGEST]:
            if not "0" <= text[b] <= "9":
                if text[b] not in " .()/+[]-" and text[b:y] != "dot":
                    break
                continue
            count += y - b
            if count > MOST:
                break
            if count >= FEWEST:
                own = text[a:y]
                digits = re.sub("[^0-9]", "", own)
                parts = re.findall("[0-9]+", own)
                kinds = [k for k, (least, most) in DIGITS.items() if least <= count <= most]
                if len(parts) != 4 or any(len(p) > 3 or int(p) > 255 for p in parts):
                    kinds = [k for k in kinds if k != "ip"]
                if not kinds:
                    continue
                check = ("check digit" if luhn(digits) else "no check digit",) if "card" in kinds else ()
                features = (*_shape(own.translate(_NINES)), *check, *_beside(text, a, y))
                for kind in kinds:
                    yield a, y, kind, features
    for m in AT.finditer(text, start, end):
        host = HOST.match(text, m.end(), end)
        local = host and LOCAL.search(text[max(start, m.start() - 64):m.start()])
        if not local:
            continue
        a = m.start() - len(local[0])
        for label in LABEL.finditer(text, m.end(), host.end()):
            dot = re.sub(r"[A-Za-z0-9-]+\Z", "", label[0]).strip()
            top = "top letters" if re.fullmatch("[A-Za-z]{2,6}", label[1]) else "top other"
            yield a, label.end(), "email", ("email", "at " + m[0].strip(), "dot " + dot, f"at {m[0].strip()} dot {dot}", top, *_beside(text, a, label.end()))


class SegmentModel:
    """Weights of (type, feature), learnt from texts whose entities are known."""

    def __init__(self, weights: dict[tuple[str, str], float]):
        self.weights = weights

    def score(self, kind: str, features: tuple[str, ...]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def find(self, text: str, start: int, end: int) -> list[tuple[str, int, int]]:
        """The entities of a stretch's best division, as (type, start, end)."""
        good = [(y, a, kind, s) for a, y, kind, f in candidates(text, start, end) if (s := self.score(kind, f)) > 0]
        good.sort()
        ends, best, last = [start], [0.0], [None]
        for y, a, kind, s in good:
            before = bisect_right(ends, a) - 1
            if best[before] + s > best[-1]:
                ends.append(y)
                best.append(best[before] + s)
                last.append((before, kind, a, y))
        found, at = [], len(last) - 1
        while last[at]:
            before, kind, a, y = last[at]
            found.append((kind, a, y))
            at = before
        return found[::-1]


def train(examples: list[tuple[str, list[tuple[str, int, int]]]], steps: int = 60, decay: float = 0.02) -> SegmentModel:
    """The model under which the known entities of short texts are likeliest, kept small by ``decay``.

    ``examples`` are texts with all their entities; those with one that is no candidate are left out. Without any entity nothing is learnt, and nothing will be found.
    """
    names: dict[tuple[str, str], int] = {}
    texts, feature, owner = [], [], []
    for text, known in examples:
        own = []
        possible = [c for part in stretches(text) for c in candidates(text, *part)]
        if {(kind, a, y) for a, y, kind, _ in possible}.issuperset(known):
            for a, y, kind, features in possible:
                own.append((y, a, len(texts), (kind, a, y) in known, len(owner) and owner[-1] + 1))
                feature += [names.setdefault((kind, f), len(names)) for f in features]
                owner += [own[-1][4]] * len(features)
        if own:
            texts.append(sorted(own))
    if not names or not any(c[3] for t in texts for c in t):
        return SegmentModel({})
    feature, owner = np.array(feature), np.array(owner)
    size = int(owner[-1]) + 1
    known = np.zeros(size)
    for t in texts:
        for c in t:
            known[c[4]] = c[3]
    target = np.bincount(feature, known[owner], len(names))
    weights, pace, before = np.zeros(len(names)), np.full(len(names), 0.1), np.zeros(len(names))
    for _ in range(steps):
        score = np.bincount(owner, weights[feature], size)
        likely = np.zeros(size)
        for t in texts:
            _expect(t, score, likely)
        slope = target - np.bincount(feature, likely[owner], len(names)) - decay * weights
        pace = np.clip(np.where(slope * before > 0, pace * 1.2, pace * 0.5), 1e-4, 1.0)
        weights += np.sign(slope) * pace
        before = slope
    return SegmentModel({n: float(weights[i]) for n, i in names.items() if abs(weights[i]) > 1e-3})


def _expect(entities: list[tuple], score: np.ndarray, likely: np.ndarray) -> None:
    """Set the probability of each of a text's candidates: all divisions with it, by all divisions."""
    places = sorted({p for y, a, *_ in entities for p in (a, y)})
    at = {p: i for i, p in enumerate(places)}
    n = len(places)
    weight = [(at[a], at[y], math.exp(min(50.0, score[c])), c) for y, a, _, _, c in entities]
    ahead, behind = [1.0] + [0.0] * (n - 1), [0.0] * (n - 1) + [1.0]
    k = 0
    for i in range(1, n):  # candidates are in order of their ends
        ahead[i] = ahead[i - 1]
        while k < len(weight) and weight[k][1] <= i:
            a, _, w, _ = weight[k]
            ahead[i] += ahead[a] * w
            k += 1
    by_start = sorted(weight, reverse=True)
    k = 0
    for i in range(n - 2, -1, -1):
        behind[i] = behind[i + 1]
        while k < len(by_start) and by_start[k][0] >= i:
            _, y, w, _ = by_start[k]
            behind[i] += behind[y] * w
            k += 1
    for a, y, w, c in weight:
        likely[c] = ahead[a] * w * behind[y] / ahead[-1]
