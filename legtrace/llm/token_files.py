"""Token files: all documents' ids in one global order, range-coded in independent, checksummed blocks.

A token file is a Parquet dataset with one row per block. A block holds whole
documents, starts from an empty model and carries a checksum of its ids, so any
block can be decoded, checked or rewritten alone, on any machine.

Columns: part and block (their order is the order of the documents); doc_ids
and lengths of the documents; n_ids; vocabulary; lanes; checksum (crc32 of the
ids as little-endian 32-bit numbers); payload (see ``range_coder``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legtrace.llm import range_coder
from legtrace.llm.token_ids import encoder

BLOCK_IDS = 4 << 20
"""Ids after which a block ends: 16 MB uncompressed."""

BLOCKS = "part int, block int, doc_ids array<long>, lengths array<long>, n_ids long, vocabulary long, lanes int, checksum long, payload binary"
BLOCKS_ARROW = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()),
    ("vocabulary", pa.int64()), ("lanes", pa.int32()), ("checksum", pa.int64()), ("payload", pa.binary()),
])
DOCUMENTS = "part int, block int, place long, doc_id long, n_tokens long, ids_crc32 long"


class DamagedBlock(ValueError):
    """A block's ids don't have its checksum."""


def write_token_file(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of all documents to a new token file at ``path``.

    Documents are in ascending doc_id order, nulls first; rows with the same
    doc_id follow each other by text. A null or empty text is the end id alone.
    Other columns are ignored.
    """
    sent = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        docs, lengths, held, n = [], [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal block, docs, lengths, held, n
            ids = np.concatenate(held)
            vocabulary = int(ids.max()) + 1
            lanes, payload = range_coder.encode(ids, vocabulary)
            row = dict(part=part, block=block, doc_ids=docs, lengths=lengths, n_ids=n, vocabulary=vocabulary, lanes=lanes, checksum=zlib.crc32(ids), payload=payload)
            block, docs, lengths, held, n = block + 1, [], [], [], 0
            return pa.RecordBatch.from_pylist([row], BLOCKS_ARROW)

        for b in batches:
            ids_of = b.column("doc_id").to_pylist()
            for row, ids, before in encoder(sent.value).encode(b.column("text"), end_id):
                at = 0
                while at < len(before) - 1:
                    stop = min(len(before) - 1, max(at + 1, int(np.searchsorted(before, before[at] + block_ids - n))))
                    docs += ids_of[row + at:row + stop]
                    lengths += np.diff(before[at:stop + 1]).tolist()
                    held.append(ids[before[at]:before[stop]])
                    n += len(held[-1])
                    at = stop
                    if n >= block_ids:
                        yield flush()
        if held:
            yield flush()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(path)


def decode_block(payload: bytes, lanes: int, n_ids: int, vocabulary: int, checksum: int) -> np.ndarray:
    """A block's ids; raises ``DamagedBlock`` if they aren't the ones written."""
    ids = range_coder.decode(payload, lanes, n_ids, vocabulary)
    if zlib.crc32(ids) != checksum:
        raise DamagedBlock(f"checksum {zlib.crc32(ids)} instead of {checksum}")
    return ids


def read_documents(blocks: DataFrame) -> DataFrame:
    """One row per document of a token file, from its decoded ids: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it in the file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                ids = decode_block(r["payload"], r["lanes"], r["n_ids"], r["vocabulary"], r["checksum"])
                ends = np.cumsum(r["lengths"])
                places = ends - r["lengths"]
                crc = [zlib.crc32(ids[a:e]) for a, e in zip(places, ends)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["part"]] * n, pa.int32()), pa.array([r["block"]] * n, pa.int32()), pa.array(places, pa.int64()), pa.array(r["doc_ids"], pa.int64()), pa.array(r["lengths"], pa.int64()), pa.array(crc, pa.int64())],
                    ["part", "block", "place", "doc_id", "n_tokens", "ids_crc32"],
                )

    sizes = blocks.select("part", "block", "n_ids")
    earlier = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", earlier(Window.orderBy("part")).alias("part_start"))
    starts = sizes.select("part", "block", earlier(Window.partitionBy("part").orderBy("block")).alias("block_start")).join(parts, "part")
    found = blocks.mapInArrow(run, DOCUMENTS).join(starts, ["part", "block"])
    return found.select("doc_id", (F.col("part_start") + F.col("block_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
