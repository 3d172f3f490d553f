"""Benchmark passages in training text, found with a positional inverted index.

The training texts are indexed in segments: each holds, for a run of whole
texts, the sorted positions of every term that the benchmark uses. A benchmark
window (ten consecutive words of an item, or the whole item if it is shorter)
is looked up from its rarest term: the other terms' lists, shifted by their
place in the window, are intersected with it one after the other. Segments are
spread over the cluster, so a frequent term never meets in one task.

The benchmark is looked up in blocks of bounded size; each block is one pass
over the stored index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legtrace.llm import words as W
from legtrace.plans.storage import StageStore

WINDOW = 10
"""Words of one benchmark window."""

SLACK = 20
"""Words on either side of the rarest term within which a proximity match has all other terms."""

BLOCK_WORDS = 1 << 18
"""Benchmark words looked up in one pass: about 20 MB of windows."""

MOST_TERMS = 1 << 22
"""Largest benchmark vocabulary sent to the tasks (32 MB). Beyond it, all terms are indexed."""

INDEX = ("segment long, doc_ids array<long>, before binary, terms binary, starts binary, positions binary")
FOUND = "segment long, row int, doc_id long, n_words long, hits array<int>, items array<string>, near_items array<string>"


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """item_id (as text), words (hashes) of each item that has words; repeated rows count once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, h, before in W.hashed_words(b.column("text"), W.ALNUM):
                words = pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(h.view(np.int64)))
                yield pa.RecordBatch.from_arrays([b.column("item_id").slice(row, len(words)), words], ["item_id", "words"])

    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string").alias("text"))
    cut_items = items.mapInArrow(cut, "item_id string, words array<long>")
    return cut_items.where((F.size("words") > 0) & F.col("item_id").isNotNull()).distinct()


def build_index(documents: DataFrame, terms: np.ndarray | None) -> DataFrame:
    """One row per run of texts: the positions of each of the ``terms`` (sorted hashes), or of all terms if None."""
    sent = None if terms is None else documents.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        wanted = None if sent is None else sent.value
        for b in batches:
            for row, h, before in W.hashed_words(b.column("text"), W.ALNUM):
                at = np.arange(len(h), dtype=np.int32)
                if wanted is not None:
                    slot = np.searchsorted(wanted, h)
                    slot[slot == len(wanted)] = 0
                    at = np.flatnonzero(wanted[slot] == h).astype(np.int32) if len(wanted) else at[:0]
                    h = h[at]
                order = np.argsort(h, kind="stable")
                h = h[order]
                first = np.flatnonzero(np.r_[True, h[1:] != h[:-1]]) if len(h) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_pylist([{
                    "segment": segment, "doc_ids": b.column("doc_id").slice(row, len(before) - 1).to_pylist(), "before": before.astype(np.int64).tobytes(),
                    "terms": h[first].tobytes(), "starts": np.r_[first, len(h)].astype(np.int64).tobytes(), "positions": at[order].tobytes(),
                }], INDEX_ARROW)
                segment += 1

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(index, INDEX)


INDEX_ARROW = pa.schema([("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64()))] + [(n, pa.binary()) for n in ("before", "terms", "starts", "positions")])


class Windows:
    """The windows of a block of items: one row of ``terms`` each, ``length`` of them used."""

    def __init__(self, items: list[tuple[str, list[int]]], width: int = WINDOW):
        self.items = [i for i, _ in items]
        terms, self.length, self.item = [], [], []
        for k, (_, words) in enumerate(items):
            h = np.array(words, np.int64).view(np.uint64)
            own = np.lib.stride_tricks.sliding_window_view(h, width) if len(h) >= width else np.pad(h, (0, width - len(h)))[None]
            terms.append(own)
            self.length += [min(len(h), width)] * len(own)
            self.item += [k] * len(own)
        self.terms = np.concatenate(terms) if terms else np.zeros((0, width), np.uint64)
        self.length, self.item = np.array(self.length, np.int64), np.array(self.item, np.int64)


def look_up(w: Windows, before: np.ndarray, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray, slack: int = SLACK) -> tuple[np.ndarray, ...]:
    """(window, first position) of each exact match, then (window, text) of each proximity match, in one segment."""
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(w.terms):
        return none, none, none, none
    slot = np.minimum(np.searchsorted(terms, w.terms), len(terms) - 1)
    used = np.arange(w.terms.shape[1]) < w.length[:, None]
    here = np.flatnonzero(((terms[slot] == w.terms) | ~used).all(axis=1))
    counts = np.where(used[here], np.diff(starts)[slot[here]], np.iinfo(np.int64).max)
    by_rarity = np.argsort(counts, axis=1, kind="stable")
    rarest = np.take_along_axis(counts, by_rarity[:, :1], 1)[:, 0]
    keys = np.repeat(np.arange(len(terms), dtype=np.int64) << 32, np.diff(starts)) | positions
    found = [[], [], [], []]
    ends = np.cumsum(rarest)
    at = 0
    while at < len(here):  # some windows at a time, by how often their rarest terms occur
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + (1 << 21), "right")))
        n = rarest[at:stop]
        win = np.repeat(np.arange(at, stop), n)
        first = slot[here[win], by_rarity[win, 0]]
        anchor = positions[starts[first] + np.arange(len(win)) - np.repeat(np.cumsum(n) - n, n)].astype(np.int64)
        text = np.searchsorted(before, anchor, "right") - 1
        for j in range(1, w.terms.shape[1]):  # keep anchors that have every other term near
            col = by_rarity[win, j]
            term = slot[here[win], col].astype(np.int64) << 32
            k = np.searchsorted(keys, term | np.maximum(anchor - slack, before[text]))
            near = keys[np.minimum(k, len(keys) - 1)] <= (term | np.minimum(anchor + slack, before[text + 1] - 1))
            keep = (near & (k < len(keys))) | (j >= w.length[here[win]])
            win, anchor, text = win[keep], anchor[keep], text[keep]
        found[2].append(here[win])
        found[3].append(text)
        begin = anchor - by_rarity[win, 0]
        keep = (begin >= before[text]) & (begin + w.length[here[win]] <= before[text + 1])
        win, begin = win[keep], begin[keep]
        for j in range(1, w.terms.shape[1]):  # of those, the ones with each term in its place
            col = by_rarity[win, j]
            want = (slot[here[win], col].astype(np.int64) << 32) | (begin + col)
            k = np.minimum(np.searchsorted(keys, want), len(keys) - 1)
            keep = (keys[k] == want) | (j >= w.length[here[win]])
            win, begin = win[keep], begin[keep]
        found[0].append(here[win])
        found[1].append(begin)
        at = stop
    return tuple(np.concatenate(x) if x else none for x in found)


def search(index: DataFrame, items: list[tuple[str, list[int]]]) -> DataFrame:
    """Every indexed text with its matches with one block of items."""
    sent = index.sparkSession.sparkContext.broadcast(Windows(items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = sent.value
        for b in batches:
            for r in b.to_pylist():
                before = np.frombuffer(r["before"], np.int64)
                win, begin, near_win, near_text = look_up(
                    w, before, np.frombuffer(r["terms"], np.uint64), np.frombuffer(r["starts"], np.int64), np.frombuffer(r["positions"], np.int32),
                )
                n = len(before) - 1
                hits, items_of, near_of = [[] for _ in range(n)], [set() for _ in range(n)], [set() for _ in range(n)]
                if len(win):
                    length = w.length[win]
                    at = np.unique(np.repeat(begin, length) + np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length))
                    of = np.searchsorted(before, at, "right") - 1
                    for text in np.unique(of):
                        hits[text] = at[of == text] - before[text]
                    for text, k in zip(np.searchsorted(before, begin, "right") - 1, w.item[win]):
                        items_of[text].add(w.items[k])
                for text, k in set(zip(near_text.tolist(), w.item[near_win].tolist())):
                    near_of[text].add(w.items[k])
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["segment"]] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(r["doc_ids"], pa.int64()), pa.array(np.diff(before)),
                    pa.array(hits, pa.list_(pa.int32())), pa.array([sorted(x) for x in items_of], pa.list_(pa.string())), pa.array([sorted(x) for x in near_of], pa.list_(pa.string())),
                ], ["segment", "row", "doc_id", "n_words", "hits", "items", "near_items"])

    return index.mapInArrow(run, FOUND)


def find_contamination(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document with the benchmark passages in it.

    Columns: doc_id, n_words, hits (positions of words inside any occurrence of
    a benchmark window), items (ids of items with an occurring window), and
    near_items (ids of items of which all terms of some window lie close
    together, in any order).

    Null and empty texts have no words and no hits. Repeated document rows give
    a row each. Repeated benchmark rows count once; items without words or
    without an id are never found. Other columns are ignored.
    """
    store = StageStore(spark)
    items = store.write(benchmark_words(benchmark), "benchmark")
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    terms = None
    if total <= MOST_TERMS:
        found = items.select(F.explode("words").alias("w")).distinct().toPandas()["w"].to_numpy(np.int64)
        terms = np.sort(found.view(np.uint64))
    index = store.write(build_index(documents, terms), "index")
    blocks = -(-total // BLOCK_WORDS) or 1
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == k)
        part = search(index, [(r.item_id, r.words) for r in block.toLocalIterator()])
        found = part if found is None else found.unionByName(part)
    every = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    found = found.groupBy("segment", "row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), every("hits"), every("items"), every("near_items"))
    return found.drop("segment", "row")
