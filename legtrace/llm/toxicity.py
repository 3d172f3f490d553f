"""Toxicity from the nearest labelled examples by TF-IDF cosine, with the examples as evidence.

Vectors have all words of a text. Document frequencies of the examples' words are
counted over all documents; any other word, which can match none, weighs as one of a
single document. Words that toxic examples prefer weigh more, since a text is
toxic by few of its words. Examples with the same vector form one profile, which
votes with all of them. A text is compared with every profile: frequent words by
a matrix product, the others through an inverted index. The largest cosine of
each block of profiles then shows which blocks can hold a neighbour, so the
neighbours are exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legtrace.llm import words as W
from legtrace.llm.ball_tree import ranges
from legtrace.plans.storage import StageStore

MOST_EXAMPLES = 20_000
"""Labelled texts learnt from at most, chosen by a hash of doc_id."""

NEIGHBOURS = 16
"""Nearest profiles that vote."""

BLOCK = 32
"""Profiles in a block of the index."""

PLAIN = 0.1
"""Weight of a word that toxic examples don't prefer; the logarithm of its lift in toxic examples is added for others."""

FREQUENT = 0.04
"""Share of profiles from which a word is compared by matrix product."""

TEXTS = 64
"""Texts compared at once."""

POSTINGS = 1 << 18
"""Postings worked on at once, whatever the length of the texts and the size of the index: 2 MB for each array of numbers."""

TEXT_BYTES = 1 << 20
"""Bytes of text whose words are held at once beside the index."""

PART = 16 << 20
"""Bytes of a stored part of the index."""

PRIOR_VOTES = 0.5
"""Votes of no similarity that the overall share of toxic examples adds to each judgement."""


def distinct_terms(h: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, times) of each distinct term of each text."""
    doc = np.repeat(np.arange(len(before) - 1), np.diff(before))
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (h[1:] != h[:-1])]) if len(h) else np.zeros(0, np.int64)
    return doc[first], h[first], np.diff(np.r_[first, len(h)])


def example_terms(documents: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> DataFrame:
    """doc_id, label, terms and times of at most ``most`` labelled documents, whole texts."""
    chosen = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "label")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, h, before in W.hashed_words(b.column("text"), W.ALNUM):
                doc, term, times = distinct_terms(h, before)
                at = pa.array(np.searchsorted(doc, np.arange(len(before))), pa.int32())
                n = len(before) - 1
                yield pa.RecordBatch.from_arrays([
                    b.column("doc_id").slice(row, n), b.column("label").slice(row, n).cast(pa.int32()),
                    pa.ListArray.from_arrays(at, pa.array(term.view(np.int64))), pa.ListArray.from_arrays(at, pa.array(times.astype(np.int32))),
                ], ["doc_id", "label", "terms", "times"])

    return rows.mapInArrow(run, "doc_id long, label int, terms array<long>, times array<int>")


def document_frequencies(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """For each of the sorted ``terms`` that a document has, its place and n, the number of documents that have it."""
    sent = documents.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        n = np.zeros(len(known), np.int64)
        for b in batches:
            for _, h, before in W.hashed_words(b.column("text"), W.ALNUM):
                h = h.view(np.int64)
                place = np.minimum(np.searchsorted(known, h), len(known) - 1)
                own = known[place] == h
                n += np.bincount(distinct_terms(place[own], np.r_[0, np.cumsum(own)][before])[1], minlength=len(known))
        place = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(n[place])], ["place", "n"])

    return documents.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))


class BlockMaxIndex:
    """Profiles of labelled examples, searched by exact cosine."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, other: float, examples: list[tuple[int, int, np.ndarray, np.ndarray]]):
        """``weights`` of the sorted ``terms``, and of any ``other``; examples are (doc_id, label, terms, times), equal sets of terms in the same order."""
        self.terms, self.weights = terms, np.append(weights, other)
        votes: dict[bytes, list] = {}
        for doc_id, label, own, times in sorted(examples, key=lambda e: e[:2]):
            key = blake2b(own.tobytes() + times.tobytes()).digest() if len(own) else b""
            v = votes.setdefault(key, [0, 0, doc_id, own, times])
            v[0] += 1
            v[1] += label
        self.share = (sum(v[1] for v in votes.values()) + 1) / (sum(v[0] for v in votes.values()) + 2)
        none = votes.pop(b"", [0, 0])
        self.without = (none[1] + self.share) / (none[0] + 1)
        profiles = list(votes.values())
        self.votes = np.array([v[:2] for v in profiles], float).reshape(-1, 2)
        self.doc_ids = [v[2] for v in profiles]
        self.size = -(-len(profiles) // BLOCK) * BLOCK
        of = np.repeat(np.arange(len(profiles), dtype=np.int32), [len(v[3]) for v in profiles])
        own, times = (np.concatenate([v[k] for v in profiles]) if profiles else np.zeros(0, np.int64) for k in (3, 4))
        del votes, profiles
        slot = self.slots(own).astype(np.int32)
        del own
        order = np.argsort(slot, kind="stable")
        self.profile, self.times = of[order], times[order].astype(np.int32)
        self.starts = np.searchsorted(slot[order], np.arange(len(terms) + 2)).astype(np.int32)

    def __getstate__(self) -> dict:
        """What is sent to tasks; they work out the weights themselves, which are larger."""
        return {k: v for k, v in self.__dict__.items() if k not in ("weight", "frequent")}

    @cached_property
    def weight(self) -> np.ndarray:
        """Weight of each posting, worked out piece by piece, since each worker process has an index of its own."""
        weight, squares = np.empty(len(self.profile)), np.zeros(self.size)
        pieces = [slice(a, a + POSTINGS) for a in range(0, len(weight), POSTINGS)]
        for at in pieces:
            slot = np.searchsorted(self.starts, np.arange(at.start, min(at.stop, len(weight))), "right") - 1
            weight[at] = (1 + np.log(self.times[at])) * self.weights[slot]
            np.add.at(squares, self.profile[at], weight[at] ** 2)
        for at in pieces:
            weight[at] /= np.sqrt(squares[self.profile[at]])
        return weight

    @cached_property
    def frequent(self) -> tuple[np.ndarray, np.ndarray]:
        """Row of each frequent term (-1 for others) and, by row, its weight in each profile."""
        count = np.diff(self.starts)
        terms = np.flatnonzero(count > FREQUENT * len(self.votes))
        row, weights = np.full(len(count), -1), np.zeros((len(terms), self.size))
        row[terms] = np.arange(len(terms))
        for r, t in enumerate(terms):
            at = slice(self.starts[t], self.starts[t + 1])
            weights[r, self.profile[at]] = self.weight[at]
        return row, weights

    def slots(self, terms: np.ndarray) -> np.ndarray:
        """Slot of each term. Terms without a weight of their own share the last one."""
        slot = np.searchsorted(self.terms, terms)
        if len(self.terms):
            slot[self.terms[np.minimum(slot, len(self.terms) - 1)] != terms] = len(self.terms)
        return slot

    def unit(self, text: np.ndarray, slot: np.ndarray, times: np.ndarray, n: int) -> np.ndarray:
        """Weight of each term of ``n`` texts, whose vectors have unit length."""
        weight = (1 + np.log(times)) * self.weights[slot]
        return weight / np.sqrt(np.bincount(text, weight ** 2, n))[text]

    def cosines(self, text: np.ndarray, slot: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
        """Cosine of each of ``n`` texts with each profile."""
        row, dense = self.frequent
        row = row[slot]
        own = row >= 0
        frequent = np.zeros((n, len(dense)))
        frequent[text[own], row[own]] = weight[own]
        rare = ~own & (slot < len(self.terms))
        text, slot, weight = text[rare], slot[rare], weight[rare]
        first = self.starts[slot].astype(np.int64)
        length = self.starts[slot + 1] - first
        sums = frequent @ dense
        flat = sums.reshape(-1)
        ends = np.cumsum(length)
        cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(POSTINGS, ends[-1] if len(ends) else 0, POSTINGS), "right"), len(length)])
        for a, z in zip(cuts, cuts[1:]):
            size = length[a:z]
            at = ranges(first[a:z], size)
            flat += np.bincount(np.repeat(text[a:z] * self.size, size) + self.profile[at], np.repeat(weight[a:z], size) * self.weight[at], n * self.size)
        return sums

    def nearest(self, text: np.ndarray, terms: np.ndarray, times: np.ndarray, n: int, k: int = NEIGHBOURS) -> list[list[tuple[float, int]]]:
        """For each of ``n`` texts, (cosine, profile) of the ``k`` nearest profiles that share a term, nearest first."""
        if not self.size:
            return [[] for _ in range(n)]
        slot = self.slots(terms)
        cosine = self.cosines(text, slot, self.unit(text, slot, times, n), n)
        best = cosine.reshape(n, -1, BLOCK).max(2)
        least = np.partition(best, -k, 1)[:, -k] if best.shape[1] >= k else np.zeros(n)
        found = []
        for c, top, low in zip(cosine, best, np.maximum(least - 1e-9, 1e-12)):
            blocks = np.flatnonzero(top >= low)
            at = (blocks[:, None] * BLOCK + np.arange(BLOCK)).reshape(-1)
            at = at[c[at] >= low]
            near = np.round(c[at], 9)
            order = np.lexsort((at, -near))[:k]
            found.append(list(zip(near[order].tolist(), at[order].tolist())))
        return found

    def judge(self, text: np.ndarray, terms: np.ndarray, times: np.ndarray, n: int) -> list[tuple[float, list[int]]]:
        """For each text, the share of toxic votes, nearer examples counting more, and the smallest doc_id of each of the three nearest profiles."""
        out = []
        for near, words in zip(self.nearest(text, terms, times, n), np.bincount(text, minlength=n).tolist()):
            if not words:
                out.append((self.without, []))
                continue
            at = [i for _, i in near]
            weight = 1 / (1.02 - np.array([c for c, _ in near])) ** 2
            votes, toxic = weight @ self.votes[at] if near else (0.0, 0.0)
            out.append((float((toxic + PRIOR_VOTES * self.share) / (votes + PRIOR_VOTES)), [self.doc_ids[i] for i in at[:3]]))
        return out


class StoredIndex:
    """An index as bytes, opened once by each worker process, which then keeps no bytes."""

    def __init__(self, content: bytes):
        self.content = content

    def __getstate__(self) -> dict:
        return {"content": pickle.dumps(self.opened, protocol=5) if self.content is None else self.content}

    @cached_property
    def opened(self) -> BlockMaxIndex:
        index, self.content = pickle.loads(self.content), None
        return index


def _build(terms: np.ndarray, idf: np.ndarray, other: float, rows: pa.Table) -> BlockMaxIndex:
    """The index of examples (doc_id, label, terms, times), whose distinct terms are ``terms``."""
    label = rows["label"].to_numpy()
    own, times = (rows[c].combine_chunks().flatten().to_numpy() for c in ("terms", "times"))
    ends = np.concatenate([[0], np.cumsum(rows["terms"].combine_chunks().value_lengths().to_numpy())]).astype(np.int64)
    toxic, clean = int(label.sum()), int((label == 0).sum())
    prior = (toxic + 0.5) / (toxic + clean + 1)
    slot = np.searchsorted(terms, own).astype(np.int32)
    in_toxic = np.bincount(slot[np.repeat(label == 1, np.diff(ends))], minlength=len(terms))
    in_clean = np.bincount(slot, minlength=len(terms)) - in_toxic
    del slot
    lift = ((in_toxic + prior) / (toxic + 1)) / ((in_clean + 1 - prior) / (clean + 1))
    examples = [(doc_id, v, own[a:b], times[a:b]) for doc_id, v, a, b in zip(rows["doc_id"].to_pylist(), label.tolist(), ends, ends[1:])]
    return BlockMaxIndex(terms, idf * (PLAIN + np.maximum(np.log(lift), 0)), other, examples)


def fit(spark: SparkSession, documents: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> StoredIndex:
    """Learn from ``labels`` (doc_id, label 0 or 1).

    One task builds the index, whose size ``most`` examples bound, and stores it in parts;
    only its bytes and the examples' words with their frequencies reach the driver.
    Rows with a null doc_id or another label are ignored. Without toxic examples every
    text gets a low score.
    """
    store = StageStore(spark)
    found = store.write(example_terms(documents, labels, most), "examples")
    terms = np.sort(found.select(F.explode("terms").alias("term")).distinct().toArrow()["term"].to_numpy())
    total, n = documents.count(), np.zeros(len(terms), np.int64)
    if len(terms):
        counted = document_frequencies(documents, terms).toArrow()
        n[counted["place"].to_numpy()] = counted["n"].to_numpy()
    sent = spark.sparkContext.broadcast((terms, np.log((total + 1) / (n + 1)) + 1, float(np.log((total + 1) / 2) + 1) * PLAIN))
    schema = pa.schema([("doc_id", pa.int64()), ("label", pa.int32()), ("terms", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([pa.RecordBatch.from_arrays([b.column(f.name).cast(f.type) for f in schema], schema=schema) for b in batches], schema)
        content = pickle.dumps(_build(*sent.value, rows.combine_chunks()), protocol=5)
        for part, first in enumerate(range(0, len(content), PART)):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([content[first:first + PART]], pa.binary())], ["part", "content"])

    parts = store.write(found.repartition(1).mapInArrow(run, "part int, content binary"), "index")
    return StoredIndex(b"".join(r.content for r in parts.orderBy("part").toLocalIterator()) or pickle.dumps(_build(*sent.value, schema.empty_table())))


def score(documents: DataFrame, index: StoredIndex) -> DataFrame:
    """doc_id, score (0 to 1) and evidence (doc_ids of near examples) of each document, from its whole text.

    Null and empty texts, and texts without any word, get the share of toxic ones
    among such examples and no evidence. Repeated rows give a row each; other
    columns are ignored.
    """
    sent = documents.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value.opened
        for b in batches:
            for row, h, before in W.hashed_words(b.column("text"), W.ALNUM, TEXT_BYTES):
                n = len(before) - 1
                doc, term, times = distinct_terms(h, before)
                term, out = term.view(np.int64), []
                for first in range(0, n, TEXTS):
                    last = min(first + TEXTS, n)
                    a, z = np.searchsorted(doc, [first, last])
                    out += index.judge(doc[a:z] - first, term[a:z], times[a:z], last - first)
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").slice(row, n), pa.array([s for s, _ in out]), pa.array([e for _, e in out], pa.list_(pa.int64()))],
                    ["doc_id", "score", "evidence"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, evidence array<long>")
