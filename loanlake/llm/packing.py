"""Packing documents into training windows of a fixed number of tokens.

Every document becomes its token ids and an end id.  Full windows are cut from the front of long
documents; what is left of each document is dealt to windows by Karmarkar-Karp differencing, which
keeps the windows nearly equal.  The number of windows is the least that holds all ids and rises
whenever they exceed its capacity, so the few windows that come out above capacity hand their
surplus to those below it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.wordids import vocabulary_path, worker_encoder
from loanlake.session import table_path

WINDOW_TOKENS = 2048
END_ID = 1
# Leftover pieces balanced together; more only lowers the padding of the last window of a group.
GROUP_PIECES = 2048

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, `offset` long"
)


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece by multiway Karmarkar-Karp differencing.

    A partial partition holds the sums of its non-empty windows in falling order.  The two with
    the widest spread merge again and again, the largest sums of one with the smallest of the other.
    """
    n = len(sizes)
    parent = np.full(2 * n, -1)  # pieces, then merged windows
    made = n
    heap = [(-int(size), i, np.array([size], np.int64), np.array([i])) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, sums, nodes = heapq.heappop(heap)
        _, _, others, other_nodes = heapq.heappop(heap)
        shared = max(0, len(sums) + len(others) - windows)
        if shared:
            # With empty windows counted as zero, only the smallest sums of either side meet.
            left, right = len(sums) - shared, len(others) - shared
            merged = np.arange(made, made + shared)
            if made + shared > len(parent):
                parent = np.concatenate([parent, np.full(max(len(parent), shared), -1)])
            made += shared
            parent[nodes[left:]] = merged
            parent[other_nodes[right:][::-1]] = merged
            both = sums[left:] + others[right:][::-1]
            sums = np.concatenate([sums[:left], both, others[:right]])
            nodes = np.concatenate([nodes[:left], merged, other_nodes[:right]])
        else:
            sums, nodes = np.concatenate([sums, others]), np.concatenate([nodes, other_nodes])
        order = np.argsort(-sums, kind="stable")
        sums, nodes = sums[order], nodes[order]
        spread = int(sums[0] - (sums[-1] if len(sums) == windows else 0))
        heapq.heappush(heap, (-spread, i, sums, nodes))
    root = np.arange(made)
    for node in range(made - 1, -1, -1):  # a merged window is always newer than its parts
        if parent[node] >= 0:
            root[node] = root[parent[node]]
    return np.unique(root[:n], return_inverse=True)[1]


def fill_windows(sizes: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places pieces of at most ``capacity``: (piece, from, length, window, offset in the window)."""
    windows = -(-int(sizes.sum()) // capacity)
    window = balance(sizes, windows)
    filled, placed, surplus = np.zeros(windows, np.int64), [], []
    for piece, (size, w) in enumerate(zip(sizes.tolist(), window.tolist())):
        fits = min(size, capacity - int(filled[w]))
        if fits:
            placed.append((piece, 0, fits, w, int(filled[w])))
            filled[w] += fits
        if fits < size:
            surplus.append((piece, fits, size - fits))
    free = iter(np.flatnonzero(filled < capacity).tolist())
    w = next(free, None)
    for piece, start, length in surplus:
        while length:
            if filled[w] == capacity:
                w = next(free)
            fits = min(length, capacity - int(filled[w]))
            placed.append((piece, start, fits, w, int(filled[w])))
            filled[w] += fits
            start, length = start + fits, length - fits
    return placed


def pack_partition(batches: Iterable[pa.RecordBatch], vocabulary: str, capacity: int, part: int) -> Iterator[pa.RecordBatch]:
    encoder, end = worker_encoder(vocabulary), np.array([END_ID], "<u4").tobytes()
    sequence = part << 33
    rows: list[tuple] = []
    rest: list[tuple] = []  # (doc_id, start, ids, tokens of the document)
    held = 0

    def flush() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 7
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        rows.clear()
        return out

    def level() -> None:
        nonlocal sequence
        placed = fill_windows(np.array([len(r[2]) // 4 for r in rest], np.int64), capacity)
        for piece, start, length, window, offset in placed:
            doc_id, first, ids, tokens = rest[piece]
            rows.append((doc_id, first + start, length, ids[4 * start:4 * (start + length)], tokens, sequence + window, offset))
        sequence += 1 + max(p[3] for p in placed)
        rest.clear()

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.encode(text.as_py()) + end
            tokens = len(ids) // 4
            full = tokens - tokens % capacity
            for start in range(0, full, capacity):
                rows.append((doc_id, start, capacity, ids[4 * start:4 * (start + capacity)], tokens, sequence, 0))
                sequence += 1
                held += 1
                if len(rows) >= GROUP_PIECES:
                    yield flush()
            if full < tokens:
                rest.append((doc_id, full, ids[4 * full:], tokens))
            if len(rest) >= GROUP_PIECES:
                level()
                yield flush()
    if rest:
        level()
    yield flush()


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = WINDOW_TOKENS) -> DataFrame:
    """One row per piece of a document: its ids (little-endian unsigned 32-bit) and its place in a window.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text is its
    end id alone, a null ``doc_id`` stays null and repeated rows are packed each on their own.  An
    empty table gives no rows.  Windows never span tasks, so nothing is shuffled, and a task that
    runs again numbers its windows the same.
    """
    path = vocabulary or vocabulary_path()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack_partition(batches, path, capacity, TaskContext.get().partitionId())

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs the documents table and gives a checksum of each piece's ids in place of the ids."""
    pieces = pack_documents(spark.read.parquet(table_path(tables_dir, "documents")))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
