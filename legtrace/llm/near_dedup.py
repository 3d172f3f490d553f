"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidates.

1. Each whole text becomes a set of word shingles. One hash of each shingle
   picks a bin and competes for its minimum; empty bins borrow from others by a
   fixed random walk (optimal densification).
2. Bins are joined in bands. Texts that agree on a band share a bucket.
3. Texts with the same set are one node from here on, however many copies exist.
4. In each bucket, one node is compared with all others, so a bucket of n nodes
   gives n - 1 pairs. Links are confirmed on the full sets. Where nodes of a
   bucket are not in one component yet, other nodes take the centre in turn until
   they are, or until every pair across components was compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legtrace.llm import words as W
from legtrace.operators.components import connected_components
from legtrace.plans.storage import StageStore

BANDS, ROWS = 32, 4
"""At a similarity of 0.8, a pair shares none of the bands once in 20 million times."""

_STEP = np.uint64(0xD6E8FEB86659FD93)
_NONE = ~np.uint64(0)
SIGNED = "doc_id long, n_shingles long, set_key binary, bands array<long>"


def shingles(h: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles of each text, in text order. A text of fewer words is one shingle."""
    n = np.diff(before)
    doc = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(h))
    at = at[(at + width <= before[1:][doc]) | ((at == before[:-1][doc]) & (n[doc] < width))]
    doc = doc[at]
    end = before[1:][doc]
    out = np.full(len(at), np.uint64(width))
    padded = np.concatenate([h, np.zeros(width, np.uint64)])
    for j in range(width):
        out = W.mix(out * _STEP + np.where(at + j < end, padded[at + j], np.uint64(j)))
    first = ~pd.Series(out ^ W.mix(doc.astype(np.uint64) + np.uint64(1))).duplicated().to_numpy()
    return doc[first], out[first]


def signatures(doc: np.ndarray, shingle: np.ndarray, texts: int, bins: int = BANDS * ROWS) -> np.ndarray:
    """The densified minima of each text, one row of ``bins``; texts without shingles have no meaningful row."""
    flat = np.full(texts * bins, _NONE)
    slot = (shingle >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    np.minimum.at(flat, doc * bins + slot.astype(np.int64), W.mix(shingle))
    table = flat.reshape(texts, bins)
    row, col = np.nonzero((table == _NONE) & np.isin(np.arange(texts), doc)[:, None])
    known, turn = table.copy(), 0
    while len(row):
        turn += 1
        other = (W.mix(col.astype(np.uint64) * _STEP + np.uint64(turn)) % np.uint64(bins)).astype(np.int64)
        value = known[row, other]
        table[row, col] = value
        left = value == _NONE
        row, col = row[left], col[left]
    return table


def set_keys(doc: np.ndarray, shingle: np.ndarray, texts: int) -> tuple[np.ndarray, list[bytes]]:
    """The number of shingles of each text, and a 128-bit key that equal sets share."""
    ends = np.searchsorted(doc, np.arange(texts + 1))
    sums = np.zeros((len(shingle) + 1, 2), np.uint64)
    for k in range(2):  # sums don't depend on the shingles' order
        np.cumsum(W.mix(shingle + np.uint64(k) * _STEP), out=sums[1:, k])
    return np.diff(ends), [k.tobytes() for k in sums[ends[1:]] - sums[ends[:-1]]]


def sign(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a key of the set and the bucket of each band, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, h, before in W.hashed_words(b.column("text")):
                n = len(before) - 1
                doc, s = shingles(h, before, width)
                size, keys = set_keys(doc, s, n)
                table = signatures(doc, s, n)
                bands = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for r in range(ROWS):
                    bands = W.mix(bands * _STEP + table[:, r::ROWS])
                yield pa.RecordBatch.from_arrays([
                    b.column("doc_id").slice(row, n), pa.array(size.astype(np.int64)), pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS), pa.int32()), pa.array(bands.view(np.int64).reshape(-1))),
                ], ["doc_id", "n_shingles", "set_key", "bands"])

    return _rows(documents).mapInArrow(run, SIGNED)


def full_sets(documents: DataFrame, width: int) -> DataFrame:
    """set_key and all shingles of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, h, before in W.hashed_words(b.column("text")):
                n = len(before) - 1
                doc, s = shingles(h, before, width)
                at = pa.array(np.searchsorted(doc, np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(set_keys(doc, s, n)[1], pa.binary()), pa.ListArray.from_arrays(at, pa.array(s.view(np.int64)))], ["set_key", "shingles"])

    return documents.mapInArrow(run, "set_key binary, shingles array<long>")


def _rows(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def near_duplicates(spark: SparkSession, documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document row: doc_id, n_shingles, component_id, kept.

    Documents are linked if their shingle sets' intersection is at least
    ``percent`` per cent of their union. component_id is the smallest doc_id that
    links lead to, its own included, and kept marks the row that has it.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Repeated rows are linked with each other and have the same result. A null
    doc_id is never a component_id unless the component has no other, and is
    kept only then. Other columns are ignored.
    """
    store = StageStore(spark)
    signed = store.write(sign(documents, width), "signed")
    nodes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    placed = nodes.select(F.struct(F.col("set_key").alias("key"), "size").alias("node"), "doc_id", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = store.write(placed.join(shared, "bucket").withColumn("label", F.col("node.key")), "members")
    chosen = members.select(F.col("doc_id").alias("chosen")).distinct()
    texts = _rows(documents).join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi")
    sets = store.write(full_sets(texts.select("text"), width).join(members.select(F.col("node.key").alias("set_key")).distinct(), "set_key").dropDuplicates(["set_key"]), "sets")
    labels = _link(store, members.drop("doc_id"), sets, percent)

    grouped = signed.drop("bands").join(labels, "set_key", "left")
    grouped = grouped.withColumn("label", F.when(F.col("n_shingles") > 0, F.coalesce("label", "set_key")))
    smallest = grouped.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    found = grouped.join(smallest, "label", "left").withColumn("component_id", F.coalesce("smallest", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _link(store: StageStore, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """set_key and label of each node that has a link. ``members``: bucket, node (key, size) and label, at first its key."""
    links, labels, turn = None, None, 0
    while True:
        centres = members.groupBy("bucket", F.pmod(F.hash("node", F.lit(turn)), F.lit(1 << turn)).alias("part")).agg(F.min(F.struct("node", "label")).alias("centre")).drop("part")
        small, large = F.least("node.size", "centre.node.size"), F.greatest("node.size", "centre.node.size")
        pairs = members.join(centres, "bucket").where((F.col("label") != F.col("centre.label")) & (100 * small >= percent * large))
        pairs = pairs.select(F.least("node.key", "centre.node.key").alias("a"), F.greatest("node.key", "centre.node.key").alias("b")).distinct()
        one, two = (sets.select(F.col("set_key").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
        both = pairs.join(one, "a").join(two, "b").withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
        close = both.where(100 * F.col("common") >= percent * (F.size("of_a") + F.size("of_b") - F.col("common"))).select("a", "b")
        close = store.write(close, f"close-{turn}")
        links = close if links is None else links.unionByName(close)
        labels = connected_components(links, store, f"components-{turn}").select(F.col("node").alias("set_key"), "label")
        rest = members.drop("label").join(centres.select("bucket", "centre.node"), ["bucket", "node"], "left_anti")
        rest = rest.withColumn("set_key", F.col("node.key")).join(labels, "set_key", "left").withColumn("label", F.coalesce("label", "set_key")).drop("set_key")
        apart = rest.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x != y").select("bucket")
        members = store.write(rest.join(apart, "bucket"), f"members-{turn}")
        if members.isEmpty():
            return labels
        turn += 1
