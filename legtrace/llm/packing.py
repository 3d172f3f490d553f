"""Packing of tokenized documents into training sequences of balanced attention cost.

A sequence's cost is estimated as linear plus quadratic in the length of each
piece it holds, since attention stays within a piece. Pieces are assigned in
descending length to the sequence of lowest cost that has room; one that fits
nowhere is cut. Each task packs the documents it reads, a bounded number of
tokens at a time, so no documents move between machines.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legtrace.llm.token_ids import encoder

SEQUENCE = 4096
GROUP_TOKENS = 8 << 20
"""Tokens packed together: about 2,000 sequences, 32 MB of ids."""

LINEAR, QUADRATIC = 1.0, 1.0 / 2048
"""Cost of a piece of n tokens: LINEAR * n + QUADRATIC * n * n."""

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def capacities(total: int, size: int = SEQUENCE) -> list[int]:
    """Lengths of the sequences for ``total`` tokens: full ones, then powers of two for the rest, so that none is padded."""
    rest = total % size
    return [size] * (total // size) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(lengths: list[int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of each piece; together the pieces fill all sequences exactly."""
    room = capacities(sum(lengths), size)
    used, cost = [0] * len(room), [0.0] * len(room)
    pieces, out = [], []
    for doc, n in enumerate(lengths):
        pieces += [(size, doc, s) for s in range(0, n - size + 1, size)]
        if n % size:
            pieces.append((n % size, doc, n - n % size))
    pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
    by_cost = [(0.0, s) for s in range(len(room))]
    by_room: list[tuple[int, int]] = []  # sequences without room for the present length; lengths only fall
    for n, doc, start in pieces:
        while by_room and -by_room[0][0] >= n:
            s = heapq.heappop(by_room)[1]
            heapq.heappush(by_cost, (cost[s], s))
        while by_cost and room[by_cost[0][1]] - used[by_cost[0][1]] < n:
            s = heapq.heappop(by_cost)[1]
            heapq.heappush(by_room, (used[s] - room[s], s))
        while n:  # once, unless no sequence has room for all of it: then the roomiest ones are filled
            s = heapq.heappop(by_cost or by_room)[1]
            part = min(n, room[s] - used[s])
            out.append((doc, start, part, s, used[s]))
            used[s] += part
            cost[s] += LINEAR * part + QUADRATIC * part * part
            if used[s] < room[s]:
                heapq.heappush(by_room, (used[s] - room[s], s))
            n, start = n - part, start + part
    return out


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: doc_id; start (ids of the document before the piece); length;
    ids_crc32 (of the piece's ids as little-endian 32-bit numbers); doc_tokens
    (ids of the whole document, end included); sequence_id; offset (in the
    sequence). Sequences hold 4096 tokens or a smaller power of two, and none
    has padding.

    A null or empty text is a document of the end token alone. Repeated rows
    are packed each for itself; a null doc_id stays null. Other columns are
    ignored. ``tokenizer_file`` is read on the driver and sent to the tasks.
    """
    sent = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        docs, held, tokens = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence, docs, held, tokens
            lengths = [len(x) for x in held]
            rows = pack(lengths)
            doc, start, length, seq, offset = np.array(rows, np.int64).reshape(-1, 5).T
            crc = [zlib.crc32(held[d][a:a + n]) for d, a, n, _, _ in rows]
            out = pa.RecordBatch.from_arrays(
                [pa.array([docs[d] for d in doc], pa.int64()), *map(pa.array, (start, length, np.array(crc, np.int64), np.array(lengths, np.int64)[doc], sequence + seq, offset))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += int(seq.max()) + 1
            docs, held, tokens = [], [], 0
            return out

        for b in batches:
            ids_of = b.column("doc_id").to_pylist()
            for row, ids, before in encoder(sent.value).encode(b.column("text"), end_id):
                for k in range(len(before) - 1):
                    docs.append(ids_of[row + k])
                    held.append(ids[before[k]:before[k + 1]])
                    tokens += len(held[-1])
                    if tokens >= group_tokens:
                        yield flush()
        if held:
            yield flush()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, PIECES)
