"""A word-pair language model in an Elias-Fano trie, trained on and applied to a whole corpus at once.

The trie has two levels: words, and the words that followed each of them. Its
first level leads to the second by monotone pointers; the second stores each
successor relative to its context, so looking one up is a successor search
within the context's range. Smoothed probabilities are kept as one byte each.

The model grows with the corpus, so no machine holds all of it:

1. Runs of texts become chunks: their distinct words, and the texts as numbers
   of these words.
2. Each chunk sends every distinct word pair it holds, with how often it occurs
   in training texts, to the shard of the pair's first word. Very frequent first
   words are split over several shards by their second word.
3. Each shard adds up the counts, builds its part of the trie in a memory-mapped
   file and answers every chunk's pairs from it.
4. Each chunk scores its texts with the answers.

Probabilities are interpolated by absolute discounting:
P(w | v) = max(c(v w) - D, 0) / c(v) + D * successors(v) / c(v) * P(w), where
P(w) is the discounted share of w among all training tokens, and one further
outcome stands for all unknown words.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legtrace.llm import words as W
from legtrace.llm.elias_fano import EliasFano
from legtrace.plans.storage import StageStore

DISCOUNT = 0.75
HOT_SHARE = 0.001
"""A first word with at least this share of a corpus's tokens is split; there are at most a thousand."""

SHARD_TOKENS = 2 << 20
"""Tokens of the corpus for each shard of the trie."""

DIGITS_A_CODE = 10.0 / 254
"""Stored probabilities are 1 to 10^-10 in 255 steps; code 0 is no entry."""

_END = np.uint64(0xE703)
_V_BITS = np.uint64(40)
_V_MASK = np.uint64((1 << 40) - 1)

CHUNKS = "chunk long, doc_ids array<long>, train array<boolean>, before binary, words binary, ids binary, tokens long, train_tokens long, hot_words array<long>, hot_counts array<long>"
PAIRS = "shard int, chunk long, words binary, children binary, successors binary, counts binary"
ANSWERS = "shard int, chunk long, counts binary, successors binary, codes binary"


def _numbers(x: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(x, kind).tobytes()


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows as dicts, of which only one at a time is copied: each holds megabytes."""
    for b in batches:
        for i in range(b.num_rows):
            yield b.slice(i, 1).to_pylist()[0]


def make_chunks(documents: DataFrame, train: Column) -> DataFrame:
    """One row per run of texts, words numbered in the order of their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for b in batches:
            for row, data, offsets in W.slices(b.column("text"), 4 << 20):
                data = W.LOWER[data]
                starts, ends, before = W.spans(data, offsets, W.SPACES)
                code, words = pd.factorize(W.hashes(data, starts, ends))
                order = np.argsort(words)
                rank = np.empty(len(words), np.uint32)
                rank[order] = np.arange(len(words))
                n = len(before) - 1
                train = b.column("train").slice(row, n)
                own = np.bincount(code[np.repeat(train.to_numpy(zero_copy_only=False), np.diff(before))], minlength=len(words))
                hot = np.flatnonzero(own >= max(HOT_SHARE * own.sum() / 2, 1)) if len(own) else own
                hot = hot[np.argsort(-own[hot], kind="stable")][:int(2 / HOT_SHARE)]
                yield pa.RecordBatch.from_pylist([{
                    "chunk": chunk, "doc_ids": b.column("doc_id").slice(row, n).to_pylist(), "train": train.to_pylist(), "before": _numbers(before, "<i8"),
                    "words": words[order].tobytes(), "ids": rank[code].tobytes(), "tokens": len(code) + n, "train_tokens": int(own.sum()) + sum(train.to_pylist()),
                    "hot_words": words[hot].view(np.int64).tolist(), "hot_counts": own[hot].tolist(),
                }], CHUNKS_ARROW)
                chunk += 1

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    return rows.mapInArrow(run, CHUNKS)


CHUNKS_ARROW = pa.schema([
    ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())), ("before", pa.binary()), ("words", pa.binary()), ("ids", pa.binary()),
    ("tokens", pa.int64()), ("train_tokens", pa.int64()), ("hot_words", pa.list_(pa.int64())), ("hot_counts", pa.list_(pa.int64())),
])


@dataclass
class Split:
    """How word pairs are spread: the number of shards, and of parts for each frequent first word."""

    shards: int
    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    parts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    def part(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place of each first word among the frequent ones or -1, part of its successors)."""
        if not len(self.words):
            return np.full(len(first), -1), np.zeros(len(first), np.uint64)
        at = np.minimum(np.searchsorted(self.words, first), len(self.words) - 1)
        hot = self.words[at] == first
        return np.where(hot, at, -1), np.where(hot, second % self.parts[at], np.uint64(0))


class Chunk:
    """A chunk's texts and its distinct word pairs, in the order in which they are sent and answered."""

    def __init__(self, r: dict, split: Split):
        self.doc_ids, self.train = r["doc_ids"], np.array(r["train"], bool)
        self.before = np.frombuffer(r["before"], "<i8")
        self.words, self.ids = np.frombuffer(r["words"], "<u8"), np.frombuffer(r["ids"], "<u4").astype(np.int64)
        n = len(self.words)
        ends = self.before[1:][np.diff(self.before) > 0] - 1
        follows = np.append(self.ids[1:], n) if len(self.ids) else self.ids
        follows[ends] = n
        key = self.ids * (n + 1) + follows
        self.of, distinct = pd.factorize(key)
        first, second = distinct // (n + 1), np.append(self.words, _END)[distinct % (n + 1)] & _V_MASK
        self.hot, part = split.part(self.words[first], second)
        shard = (W.mix(self.words[first] + part * np.uint64(0x9E37)) % np.uint64(split.shards)).astype(np.int64)
        order = np.lexsort((second, part, first, shard))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.first, self.second, self.shard, self.part, self.hot = first[order], second[order], shard[order], part[order], self.hot[order]

    def sent(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per shard: (shard, first words, successors of each, the successors, training counts)."""
        counts = np.bincount(self.place[self.of[np.repeat(self.train, np.diff(self.before))]], minlength=len(self.first))
        edges = np.flatnonzero(np.r_[True, self.shard[1:] != self.shard[:-1], True]) if len(self.shard) else []
        for a, b in zip(edges[:-1], edges[1:]):
            group = self.groups(a, b)
            yield int(self.shard[a]), self.words[self.first[group]], np.diff(np.append(group, b)), self.second[a:b], counts[a:b]

    def groups(self, a: int, b: int) -> np.ndarray:
        """Where a new first word or a new part of one starts, from ``a`` to ``b``."""
        f, p = self.first[a:b], self.part[a:b]
        return a + np.flatnonzero(np.r_[True, (f[1:] != f[:-1]) | (p[1:] != p[:-1])])


def send_pairs(chunks: DataFrame, split: Split) -> DataFrame:
    sent = chunks.sparkSession.sparkContext.broadcast(split)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in _one_by_one(batches):
            for shard, words, children, second, counts in Chunk(r, sent.value).sent():
                low = second.view(np.uint8).reshape(-1, 8)[:, :5]
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard], pa.int32()), pa.array([r["chunk"]]), pa.array([words.tobytes()]), pa.array([_numbers(children, "<u4")]),
                    pa.array([_numbers(low, "u1")]), pa.array([_numbers(counts, "<u4")]),
                ], ["shard", "chunk", "words", "children", "successors", "counts"])

    return chunks.select("chunk", "doc_ids", "train", "before", "words", "ids").mapInArrow(run, PAIRS)


class Trie:
    """The pairs of one shard with training counts, in a memory-mapped file."""

    def __init__(self, first: np.ndarray, second: np.ndarray, counts: np.ndarray, file):
        """Repeated pairs are added up. ``first`` holds one entry a pair."""
        seen = counts > 0
        words, parent = np.unique(first[seen], return_inverse=True)
        keys, at = np.unique(parent.astype(np.uint64) << _V_BITS | second[seen], return_inverse=True)
        count = np.bincount(at, counts[seen], len(keys)).astype(np.int64)
        parent = (keys >> _V_BITS).astype(np.int64)
        starts = np.searchsorted(parent, np.arange(len(words) + 1))
        self.total = np.bincount(parent, count, len(words)).astype(np.int64)
        p = np.maximum(count - DISCOUNT, 0.01) / self.total[parent] if len(keys) else np.zeros(0)
        self.words, self.pointers, self.successors = EliasFano(words, file), EliasFano(starts.astype(np.uint64), file), EliasFano(keys, file)
        self.codes = np.clip(np.round(255 + np.log10(p) / DIGITS_A_CODE), 1, 255).astype(np.uint8)

    def look_up(self, words: np.ndarray, children: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(training count of each word, its number of successors, the code of each asked successor)."""
        at, known = self.words.successor(words)
        count, successors = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        own = at[known]
        count[known] = self.total[own]
        successors[known] = (self.pointers.get(own + 1) - self.pointers.get(own)).astype(np.int64)
        of, known = np.repeat(at, children), np.repeat(known, children)
        codes = np.zeros(len(second), np.uint8)
        place, found = self.successors.successor(of[known].astype(np.uint64) << _V_BITS | second[known])
        codes[np.flatnonzero(known)[found]] = self.codes[place[found]]
        return count, successors, codes


def answer_pairs(pairs: DataFrame, split: Split) -> DataFrame:
    """Per chunk and shard the answers to its pairs, and per shard a row for chunk -1 with its totals.

    That row's ``counts`` are the shard's distinct words and those seen once,
    frequent words left out, and then each frequent word's count; its
    ``successors`` are those of the frequent words.
    """
    sent = pairs.sparkSession.sparkContext.broadcast(split)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        asked = []
        for r in table.to_pylist():
            second = np.zeros((len(r["successors"]) // 5, 8), np.uint8)
            second[:, :5] = np.frombuffer(r["successors"], np.uint8).reshape(-1, 5)
            asked.append((np.frombuffer(r["words"], "<u8"), np.frombuffer(r["children"], "<u4"), second.view("<u8")[:, 0], np.frombuffer(r["counts"], "<u4")))
        with tempfile.TemporaryFile() as file:
            trie = Trie(np.concatenate([np.repeat(w, c) for w, c, _, _ in asked]), np.concatenate([a[2] for a in asked]), np.concatenate([a[3] for a in asked]), file)
            found = [trie.look_up(w, c, s) for w, c, s, _ in asked]
            hot = sent.value.words
            hot_counts, hot_successors, _ = trie.look_up(hot, np.zeros(len(hot), np.int64), hot[:0])
        shard = table.column("shard")[0].as_py()
        rows = [{"shard": shard, "chunk": k, "counts": _numbers(c, "<i8"), "successors": _numbers(s, "<i8"), "codes": x.tobytes()} for k, (c, s, x) in zip(table.column("chunk").to_pylist(), found)]
        rows.append({"shard": shard, "chunk": -1, "counts": _numbers(np.r_[len(trie.total) - (hot_counts > 0).sum(), (trie.total == 1).sum() - (hot_counts == 1).sum(), hot_counts], "<i8"), "successors": _numbers(hot_successors, "<i8"), "codes": b""})
        return pa.Table.from_pylist(rows, ANSWERS_ARROW)

    return pairs.groupBy("shard").applyInArrow(run, ANSWERS)


ANSWERS_ARROW = pa.schema([("shard", pa.int32()), ("chunk", pa.int64()), ("counts", pa.binary()), ("successors", pa.binary()), ("codes", pa.binary())])


@dataclass
class Totals:
    """What all texts share: training tokens and texts, distinct words and those seen once, and each frequent word's count and successors."""

    tokens: int
    texts: int
    distinct: int
    once: int
    hot_counts: np.ndarray
    hot_successors: np.ndarray

    def word(self, count: np.ndarray) -> np.ndarray:
        """P(w) of a word with this training count; 0 is the outcome of all unknown words."""
        if not self.tokens:
            return np.ones(len(count))
        discount = min(max(self.once / self.distinct, 0.1), 0.9)
        return np.where(count > 0, count - discount, discount * self.distinct) / self.tokens


def _totals(answers: DataFrame, split: Split, tokens: int, texts: int) -> Totals:
    """Add up the shards' totals; each has two numbers and at most a thousand frequent words."""
    counts, successors = np.zeros(2 + len(split.words), np.int64), np.zeros(len(split.words), np.int64)
    for r in answers.where("chunk = -1").select("counts", "successors").toLocalIterator():
        counts += np.frombuffer(r.counts, "<i8")
        successors += np.frombuffer(r.successors, "<i8")
    hot = counts[2:]
    return Totals(tokens, texts, int(counts[0] + (hot > 0).sum() + (texts > 0)), int(counts[1] + (hot == 1).sum() + (texts == 1)), hot, successors)


def _score_chunk(c: Chunk, answers: list[dict], split: Split, t: Totals) -> list[np.ndarray]:
    """n_tokens, n_known, base_score and score of each text of a chunk."""
    n = len(c.words)
    answers = sorted(answers, key=lambda a: a["shard"])
    join = lambda k, kind: np.frombuffer(b"".join(a[k] for a in answers), kind)
    counts, successors, codes = join("counts", "<i8"), join("successors", "<i8"), join("codes", np.uint8)
    edges = np.flatnonzero(np.r_[True, c.shard[1:] != c.shard[:-1], True]) if len(c.shard) else np.zeros(1, int)
    group = np.concatenate([c.groups(a, b) for a, b in zip(edges[:-1], edges[1:])] or [np.zeros(0, np.int64)])
    of_group = np.repeat(np.arange(len(group)), np.diff(np.append(group, len(c.first))))
    word, hot = c.first[group], c.hot[group]
    whole = np.where(hot >= 0, np.append(t.hot_counts, 0)[hot], counts)
    after = np.where(hot >= 0, np.append(t.hot_successors, 0)[hot], successors)
    count_of = np.zeros(n + 1, np.int64)
    count_of[word], count_of[n] = whole, t.texts
    p_word = t.word(count_of)
    known = np.maximum(whole, 1)
    seen = np.where(codes > 0, 10.0 ** ((codes.astype(float) - 255) * DIGITS_A_CODE), 0.0) * (counts / known)[of_group]
    back = np.where(whole > 0, DISCOUNT * after / known, 1.0)[of_group]
    pair, back = seen[c.place][c.of], back[c.place][c.of]  # for each word, of what follows it
    size = np.diff(c.before)
    texts = len(size)
    doc = np.repeat(np.arange(texts), size)
    follows = np.append(c.ids[1:], n) if len(c.ids) else c.ids
    follows[c.before[1:][size > 0] - 1] = n
    begin = np.full(texts, p_word[n])
    begin[size > 0] = p_word[c.ids[c.before[:-1][size > 0]]]
    score = np.bincount(doc, np.log10(pair + back * p_word[follows]), texts) + np.log10(begin)
    base = np.log10((count_of + 1) / (t.tokens + t.distinct + 1))
    return [size + 1, np.bincount(doc, count_of[c.ids] > 0, texts).astype(np.int64) + (t.texts > 0), np.bincount(doc, base[c.ids], texts) + base[n], score]


def score_corpus(spark: SparkSession, documents: DataFrame, train: Column) -> DataFrame:
    """Train on the rows where ``train`` holds and score every whole text, each row for itself.

    Columns: doc_id, n_tokens (words and one end), n_known (those seen in
    training), train_tokens, base_score (log10 probability by add-one counts of
    single tokens), and score (log10 probability by the model).

    Null and empty texts are the end token alone. A null in ``train`` is false. If
    nothing is trained on, every score is 0 where a token is certain to be
    unknown. Repeated rows count and score each for itself. Other columns are
    ignored.
    """
    store = StageStore(spark)
    chunks = store.write(make_chunks(documents, train), "chunks")
    size = chunks.agg(F.sum("tokens"), F.sum("train_tokens"), F.sum(F.size(F.filter("train", lambda x: x)))).first()
    tokens, trained, texts = (x or 0 for x in size)
    often = chunks.select(F.explode(F.arrays_zip("hot_words", "hot_counts")).alias("h")).groupBy("h.hot_words").agg(F.sum("h.hot_counts").alias("n"))
    often = sorted((r.hot_words % (1 << 64), r.n) for r in often.where(F.col("n") >= max(HOT_SHARE * trained, 1)).collect())
    split = Split(max(1, -(-tokens // SHARD_TOKENS)), np.array([w for w, _ in often], np.uint64), np.array([int(n / (HOT_SHARE * trained)) + 1 for _, n in often], np.uint64))
    answers = store.write(answer_pairs(send_pairs(chunks, split), split), "answers")
    totals = _totals(answers, split, trained, texts)
    sent = spark.sparkContext.broadcast((split, totals))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, totals = sent.value
        for r in _one_by_one(batches):
            c = Chunk(r, split)
            columns = _score_chunk(c, r["answers"] or [], split, totals)
            yield pa.RecordBatch.from_arrays([pa.array(c.doc_ids, pa.int64()), *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    own = answers.where("chunk >= 0").groupBy("chunk").agg(F.collect_list(F.struct("shard", "counts", "successors", "codes")).alias("answers"))
    joined = chunks.select("chunk", "doc_ids", "train", "before", "words", "ids").join(own, "chunk", "left")
    scored = joined.mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(trained).cast("long"))
