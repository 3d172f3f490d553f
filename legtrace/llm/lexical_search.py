"""Ranked search of all documents for a set of query texts, by whole-number term weights.

1. Documents are reduced to the terms that some query has, with their counts.
   This also gives the figures that weights depend on, counted over all documents.
2. A bounded number of documents is searched first. Each query's lowest score among
   its best there is a lower limit of what it can return at all.
3. Each task builds ball trees over its documents and searches them for every query,
   skipping the groups that can't reach the query's limit. Its best are merged.

Queries are handled in blocks of bounded size, so a large set of them never has to
fit into one task. Documents are never moved between tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legtrace.llm import words as W
from legtrace.llm.ball_tree import BallTree
from legtrace.llm.toxicity import distinct_terms
from legtrace.plans.storage import StageStore

BLOCK_TERMS = 1 << 20
"""Terms of the queries searched at once, about 16 MB in each task."""

TREE_TEXTS, TREE_TERMS = 8192, 1 << 22
"""A tree is built once it has so many documents, or so many terms in all."""


def query_terms(queries: DataFrame) -> DataFrame:
    """item_id, distinct terms and their counts of each query. A repeated row is one query."""
    kind = queries.schema["item_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, h, before in W.hashed_words(b.column("text"), W.ALNUM):
                n = len(before) - 1
                of, term, times = distinct_terms(h, before)
                at = pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [b.column("item_id").slice(row, n), pa.ListArray.from_arrays(at, pa.array(term.view(np.int64))), pa.ListArray.from_arrays(at, pa.array(times))], ["item_id", "terms", "times"]
                )

    return queries.select("item_id", F.col("text").cast("string").alias("text")).distinct().mapInArrow(run, f"item_id {kind}, terms array<long>, times array<long>")


def term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n_terms (all terms with repeats) and, for the terms of ``vocabulary``, their places in it and counts."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for b in batches:
            for row, h, before in W.hashed_words(b.column("text"), W.ALNUM):
                n = len(before) - 1
                place = np.minimum(np.searchsorted(known, h), len(known) - 1)
                own = known[place] == h
                of, term, times = distinct_terms(place[own], np.r_[0, np.cumsum(own)][before])
                at = pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    b.column("doc_id").slice(row, n), pa.array(np.diff(before)),
                    pa.ListArray.from_arrays(at, pa.array(term.astype(np.int32))), pa.ListArray.from_arrays(at, pa.array(times.astype(np.int32))),
                ], ["doc_id", "n_terms", "terms", "times"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, times array<int>")


def document_counts(counted: DataFrame, size: int) -> DataFrame:
    """term and n, the number of documents that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(size, np.int64)
        for b in batches:
            n += np.bincount(b.column("terms").flatten().to_numpy(zero_copy_only=False), minlength=size)
        term = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(term.astype(np.int32)), pa.array(n[term])], ["term", "n"])

    return counted.select("terms").mapInArrow(run, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))


def saturation(times: np.ndarray, n_terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What a term adds before its weight: more for repeats, but ever less, and less in documents longer than average."""
    length = 75 + 25 * n_terms * documents // all_terms
    return 1_000_000_000 * times // (1000 * times + 12 * length)


def search(counted: DataFrame, queries: list, figures: tuple[int, int], k: int, least: np.ndarray) -> DataFrame:
    """item (place in ``queries``), doc_id and score of each task's best documents of each query."""
    sent = counted.sparkSession.sparkContext.broadcast((queries, figures, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, figures, least = sent.value
        least = least.copy()
        shared = np.zeros(max((int(t.max()) + 1 for t, _ in queries if len(t)), default=1), np.int64)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

        def look(parts: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(parts).combine_chunks()
            ids, n_terms = rows["doc_id"].fill_null(-1 << 63).to_numpy(), rows["n_terms"].to_numpy()
            text = np.repeat(np.arange(len(rows)), rows["terms"].combine_chunks().value_lengths().to_numpy())
            term, times = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            tree = BallTree(len(rows), text, term, saturation(times, n_terms[text], *figures))
            for q, (terms, weights) in enumerate(queries):
                found, score = tree.search(terms, weights, k, int(least[q]), shared)
                doc, score = np.r_[best[q][0], ids[found]], np.r_[best[q][1], score]
                order = np.lexsort((doc, -score))[:k]
                best[q] = doc[order], score[order]
                if len(order) == k:
                    least[q] = max(least[q], score[order[-1]])

        parts, texts, terms = [], 0, 0
        for b in batches:
            for row in range(0, len(b), TREE_TEXTS):
                part = b.slice(row, TREE_TEXTS)
                parts.append(part)
                texts, terms = texts + len(part), terms + len(part.column("terms").flatten())
                if texts >= TREE_TEXTS or terms >= TREE_TERMS:
                    look(parts)
                    parts, texts, terms = [], 0, 0
        if parts:
            look(parts)
        item = np.repeat(np.arange(len(queries), dtype=np.int32), [len(d) for d, _ in best])
        doc, score = (np.concatenate([b[j] for b in best]) if best else np.zeros(0, np.int64) for j in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc, mask=doc == -1 << 63), pa.array(score)], ["item", "doc_id", "score"])

    return counted.mapInArrow(run, "item int, doc_id long, score long")


def rank_documents(spark: SparkSession, documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: item_id, rank, doc_id and score.

    ``queries`` has item_id and text. Terms are runs of digits, letters and characters
    beyond ASCII, in lower case for A-Z. Equal scores are ranked by ascending doc_id,
    nulls first. Null and empty texts have no terms: such a query finds nothing, such a
    document is never found. Repeated documents are ranked one by one; a repeated query
    row counts once. Other columns are ignored.
    """
    store = StageStore(spark)
    items = store.write(query_terms(queries), "queries")
    blocks = -(-(items.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    found = spark.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, doc_id long, score long")
    for block in range(blocks):
        of = F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == block
        found = found.unionByName(_rank_block(store, documents, items.where(of & (F.size("terms") > 0)), k, f"block-{block}"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return found.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score")


def _rank_block(store: StageStore, documents: DataFrame, items: DataFrame, k: int, name: str) -> DataFrame:
    """item_id, doc_id and score of the best documents of each of ``items``, whose terms fit into a task."""
    spark, rows = store.spark, items.toArrow().combine_chunks()
    terms, times = (rows[c].combine_chunks().flatten().to_numpy() for c in ("terms", "times"))
    vocabulary, place = np.unique(terms.view(np.uint64), return_inverse=True)
    counted = store.write(term_counts(documents, vocabulary), f"{name}-counts")
    n, total = counted.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.sum("n_terms")).first()
    having = np.zeros(len(vocabulary), np.int64)
    for term, df in document_counts(counted, len(vocabulary)).collect():
        having[term] = df
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in having.tolist()], np.int64)
    ends = np.cumsum(rows["terms"].combine_chunks().value_lengths().to_numpy())
    cut = lambda a: np.split(a, ends[:-1])
    queries = list(zip(cut(place), cut(weight[place] * times)))
    one = np.ones(len(queries), np.int64)
    lowest = search(counted.where(F.size("terms") > 0).limit(TREE_TEXTS), queries, (n, total), k, one).groupBy("item").agg(F.count("*").alias("n"), F.min("score").alias("low")).where(F.col("n") == k)
    for item, _, low in lowest.collect():
        one[item] = low
    best = search(counted.where(F.size("terms") > 0), queries, (n, total), k, one)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    best = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    ids = spark.createDataFrame(pa.table({"item": pa.array(range(len(rows)), pa.int32()), "item_id": rows["item_id"]}))
    return store.write(best.join(F.broadcast(ids), "item").select("item_id", "doc_id", "score"), name)
