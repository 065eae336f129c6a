"""Fill-in-the-middle training texts from piece tables.

A document is a list of descriptors (buffer, start, end) over two byte buffers that never change:
its own text and the sentinels.  Cutting splits descriptors, an arrangement permutes them, and the
inverse permutation restores the text.  Bytes are copied once, when the finished text is written;
checksums stream over the descriptors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.session import table_path

SENTINELS = (b"<P>", b"<S>", b"<M>")
# Order of the parts in each form, as places in (prefix, suffix, middle); each follows its sentinel.
ARRANGEMENTS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}
# Percentage of documents that are cut, and of those the percentage with the suffix first.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
# A result batch ends once its texts hold this many bytes.
BATCH_BYTES = 32 << 20

FILLED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"


class Piece(NamedTuple):
    buffer: bytes
    start: int
    end: int


class PieceTable:
    """A text as pieces of buffers that never change."""

    def __init__(self, pieces: list[Piece]):
        self.pieces = pieces

    def cut(self, places: list[int]) -> list[PieceTable]:
        """Splits the table at rising byte places into one table more than there are places."""
        parts, part, at = [], [], 0
        places = list(places)
        for piece in self.pieces:
            while places and places[0] <= at + piece.end - piece.start:
                middle = piece.start + places.pop(0) - at
                part.append(piece._replace(end=middle))
                parts.append(PieceTable(part))
                at, piece, part = at + middle - piece.start, piece._replace(start=middle), []
            part.append(piece)
            at += piece.end - piece.start
        return [*parts, PieceTable(part)]

    def views(self) -> Iterator[memoryview]:
        return (memoryview(p.buffer)[p.start:p.end] for p in self.pieces)

    def sha256(self) -> str:
        digest = sha256()
        for view in self.views():
            digest.update(view)
        return digest.hexdigest()

    def join(self) -> bytes:
        return b"".join(self.views())


def whole(buffer: bytes) -> PieceTable:
    return PieceTable([Piece(buffer, 0, len(buffer))])


def arrange(parts: list[PieceTable], form: str) -> PieceTable:
    """Puts prefix, suffix and middle in the order of the form, each behind its sentinel."""
    return PieceTable([p for i in ARRANGEMENTS[form] for p in (Piece(SENTINELS[i], 0, len(SENTINELS[i])), *parts[i].pieces)])


def restore(output: bytes, form: str) -> PieceTable:
    """The original text as pieces of an arranged one."""
    if form == "plain":
        return whole(output)
    places, at = [], 0
    for i in ARRANGEMENTS[form]:
        at = output.index(SENTINELS[i], at)
        places += [at, at := at + len(SENTINELS[i])]
    behind = whole(output).cut(places)[2::2]
    prefix, suffix, middle = (behind[ARRANGEMENTS[form].index(i)] for i in range(3))
    return PieceTable([*prefix.pieces, *middle.pieces, *suffix.pieces])


def fill(doc_id: int | None, text: str, seed: int) -> tuple[str, int | None, int | None, PieceTable]:
    """Form, prefix and middle length in code points, and the arranged pieces of one document."""
    draw = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, cut, order = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
    data = text.encode()
    if not data or cut % 100 >= CUT_PERCENT or any(s in data for s in SENTINELS):
        return "plain", None, None, whole(data)
    low, high = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    ascii_only = len(data) == len(text)
    place = low if ascii_only else len(text[:low].encode())
    prefix, middle, suffix = whole(data).cut([place, place + (high - low if ascii_only else len(text[low:high].encode()))])
    form = "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm"
    return form, low, high - low, arrange([prefix, suffix, middle], form)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= BATCH_BYTES or len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Per document its fill-in-the-middle text ``output``, with the form and lengths of its parts.

    A checksum of ``seed`` and ``doc_id`` decides where a text is cut and how its parts are ordered,
    so every run gives the same.  Null texts count as empty; empty texts, texts that hold a sentinel
    and a tenth of the others stay as they are (form ``plain``, lengths null).  Null ids draw alike,
    repeated rows give equal results and other columns are ignored.  An empty table gives no rows.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()), ("output", pa.string()), ("output_sha256", pa.string()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                    text = value.as_py() or ""
                    form, prefix, middle, pieces = fill(doc_id, text, seed)
                    yield doc_id, len(text), form, prefix, middle, pieces.join().decode(), pieces.sha256()

        yield from _in_batches(rows(), schema, lambda row: len(row[5]))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, FILLED)


def restore_texts(filled: DataFrame) -> DataFrame:
    """Rebuilds each original text from ``output`` and ``form`` alone: ``restored`` and its checksum.

    The columns of :func:`fill_in_middle` other than ``output`` are kept.
    """
    kept = [c for c in filled.columns if c != "output"]
    schema = filled.select(*kept, F.lit("").alias("restored"), F.lit("").alias("restored_sha256")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            texts, digests, held = [], [], 0
            for i, (output, form) in enumerate(zip(batch.column("output"), batch.column("form").to_pylist()), 1):
                pieces = restore((output.as_py() or "").encode(), form)
                texts.append(pieces.join().decode())
                digests.append(pieces.sha256())
                held += len(texts[-1])
                if held >= BATCH_BYTES or i == batch.num_rows:
                    columns = [batch.column(c).slice(at, i - at) for c in kept]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array(digests, pa.string())], [*kept, "restored", "restored_sha256"])
                    at, texts, digests, held = i, [], [], 0

    return filled.mapInArrow(run, schema)


def document_infill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turns the documents table into fill-in-the-middle texts and back; gives checksums of both."""
    filled = fill_in_middle(spark.read.parquet(table_path(tables_dir, "documents")))
    return restore_texts(filled).drop("restored")
