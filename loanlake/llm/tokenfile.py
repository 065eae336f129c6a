"""Token-id files: one concatenated array of ids with Elias-Fano coded document boundaries.

A corpus is written as blocks in ascending document order.  A block holds the ids of its documents
end to end (16 bits each where the vocabulary allows) and their boundaries as an Elias-Fano code:
about two bits a document plus the low bits, with a sample of positions for direct access.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.wordids import vocabulary_path, worker_encoder
from loanlake.session import table_path, work_dir

END_ID = 1
BLOCK_IDS = 2_000_000
# Every so many boundaries the position of one is stored.
SAMPLE = 64

BLOCKS = (
    "part int, first_id long, n_ids long, n_docs int, width int, doc_ids array<long>, ids binary,"
    " low_bits int, low binary, high binary, samples array<int>"
)


class EliasFano:
    """A rising sequence of integers: low bits packed, high bits as unary gaps."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits)
        low = np.packbits((values[:, None] >> shifts & 1).astype(np.uint8), bitorder="little")
        ones = (values >> low_bits) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, low.tobytes(), np.packbits(bits, bitorder="little").tobytes(), ones[::SAMPLE])

    def select(self, i: int) -> int:
        """The i-th value, reading only the bits from the nearest sampled position on."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(self.samples[i // SAMPLE])
        left, byte = i % SAMPLE, at // 8
        word = self.high[byte] >> at % 8 << at % 8
        while (ones := word.bit_count()) <= left:
            left, byte = left - ones, byte + 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        position = 8 * byte + (word & -word).bit_length() - 1
        first = i * self.low_bits
        part = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8], "little") >> first % 8
        return (position - i << self.low_bits) | part & (1 << self.low_bits) - 1

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[: self.n]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.n * self.low_bits]
        low = bits.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (ones - np.arange(self.n) << self.low_bits) | low


def write_token_file(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Writes the ids of every document, an end id after each, in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text is its
    end id alone, null document ids come first and rows with equal ids stay side by side.
    """
    words = vocabulary or vocabulary_path()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, part = worker_encoder(words), np.array([END_ID], "<u4").tobytes(), TaskContext.get().partitionId()
        width = 2 if len(encoder.ends_word) <= 1 << 16 else 4
        first = held = 0
        doc_ids, texts = [], []

        def block() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum([len(t) // 4 for t in texts]))
            ids = np.frombuffer(b"".join(texts), "<u4").astype(f"<u{width}").tobytes()
            row = (part, first, held, len(texts), width, doc_ids, ids, ends.low_bits, ends.low, ends.high, ends.samples.tolist())
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32())]
            names = [c.split()[0] for c in BLOCKS.split(",")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                doc_ids.append(doc_id)
                texts.append(ids)
                held += len(ids) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    first, held, doc_ids, texts = first + held, 0, [], []
        if texts:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: its place in the corpus and its ids, little-endian 32-bit.

    Only the number of ids of each written part, one figure a task, passes through the driver.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    starts = dict(zip([r.part for r in totals], np.cumsum([0] + [r.n for r in totals]).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in range(batch.num_rows):
                row = {name: batch.column(name)[b].as_py() for name in batch.schema.names}
                ends = EliasFano(row["n_docs"], row["low_bits"], row["low"], row["high"], row["samples"]).decode()
                bounds = np.concatenate([[0], ends])
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                base = starts[row["part"]] + row["first_id"]
                data = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)]) \
                    if 4 * bounds[-1] < 1 << 31 else pa.array([ids[s:e].tobytes() for s, e in zip(bounds, ends)], pa.large_binary())
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(base + bounds[:-1]), pa.array(np.diff(bounds)), data]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def look_up_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The ids of single documents of a token file: ``doc_id`` and ``ids``, one row per stored document.

    Only blocks that hold a wanted document are opened, and of those only the boundaries asked for are
    decoded.  Ids that the file doesn't hold give no row.
    """
    wanted = set(doc_ids)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(row["n_docs"], row["low_bits"], row["low"], row["high"], row["samples"])
                places = [i for i, doc_id in enumerate(row["doc_ids"]) if doc_id in wanted]
                spans = [(ends.select(i - 1) if i else 0, ends.select(i)) for i in places]
                ids = np.frombuffer(row["ids"], f"<u{row['width']}")
                found = [ids[start:end].astype("<u4").tobytes() for start, end in spans]
                columns = [pa.array([row["doc_ids"][i] for i in places], pa.int64()), pa.array(found, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    holding = blocks.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, wanted)).cast("array<long>")))
    return holding.mapInArrow(documents, "doc_id long, ids binary")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the documents table as a token file and lists what the file holds for each document."""
    path = f"{work_dir(spark, 'token-file')}/ids"
    write_token_file(spark.read.parquet(table_path(tables_dir, "documents")), path)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
