"""Removes passages that repeat, byte by byte, anywhere earlier in a corpus.

A passage is a string of PASSAGE bytes.  Each document is cut into segments by the smallest hash of
short byte sequences within a passage's length; equal passages have the same smallest hash, so they
meet in the shard of that hash.  Segments that are equal as a whole settle all their passages at
once.  What is left are segments that share a hash and differ somewhere, at the edges of copied
text: they are compared suffix by suffix.  Where very many segments share a hash, as around boilerplate,
they are first cut into single passages, which are dealt by their own hashes.  Each shard's Burrows-Wheeler transform is built apart, and
the transforms are merged by refining their interleaving one character at a time.  After PASSAGE
steps the suffixes that share a prefix of that length stand side by side, without a common sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.session import BROADCAST_MAX_BYTES, table_path, work_dir

PASSAGE = 100
GRAM = 32  # bytes hashed together, a multiple of 8; few unrelated texts share so many
SPAN = PASSAGE - GRAM + 1  # such sequences in a passage
TEXT_PART = 1 << 20  # bytes of a long document cut at a time
SHARD_BYTES = 1 << 19  # text under one Burrows-Wheeler transform
COMPARED_BYTES = 1 << 20  # text compared at a time, on average
MARK_BYTES = 1 << 17  # differing text under one mark that is compared whole
DEALT_ROWS = 1_000_000  # segments settled at a time

# A segment: hash it shares with others, hash of its bytes, document, text checksum, first passage,
# number of passages, and whether passages may repeat within it.
SEGMENT = np.dtype([("mark", "<u8"), ("bytes", "<u8"), ("doc", "<i8"), ("text", "<i4"), ("start", "<u4"), ("count", "<u4"), ("again", "?")])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, TEXT_PART + PASSAGE), _powers(_INVERSE, TEXT_PART + PASSAGE)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on."""
    eights = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view("<u8").ravel()
    grams = np.zeros(len(data) - GRAM + 1, np.uint64)
    for i in range(0, GRAM, 8):
        grams = (grams ^ eights[i:i + len(grams)]) * np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(31)
    grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return grams ^ grams >> np.uint64(32)


def run_hashes(grams: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of all passages that begin from ``starts`` up to ``ends``."""
    up, down = (_UP, _DOWN) if len(grams) <= len(_UP) else (_powers(_BASE, len(grams)), _powers(_INVERSE, len(grams)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(grams * up[:len(grams)], dtype=np.uint64)])
    return (sums[ends + SPAN - 1] - sums[starts]) * down[starts]


def segments_of(data: bytes, doc: int, text: int) -> np.ndarray:
    """The segments of one document; none if it is shorter than a passage."""
    found = []
    for at in range(0, max(0, len(data) - PASSAGE + 1), TEXT_PART):
        part = np.frombuffer(data, np.uint8, min(len(data) - at, TEXT_PART + PASSAGE - 1), at)
        grams = gram_hashes(part)
        least, width = grams, 1
        while 2 * width <= SPAN:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        passages = len(part) - PASSAGE + 1
        least = np.minimum(least[:passages], least[SPAN - width:SPAN - width + passages])
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        ends = np.append(starts[1:], passages)
        rows = np.zeros(len(starts), SEGMENT)
        rows["mark"], rows["bytes"] = least[starts], run_hashes(grams, starts, ends)
        rows["doc"], rows["text"], rows["start"], rows["count"] = doc, text, starts + at, ends - starts
        spans = np.lib.stride_tricks.sliding_window_view(grams, SPAN)
        # The smallest hash moves within the segment only if it occurs in it more than once.
        rows["again"] = spans[starts].argmin(axis=1) + starts != spans[ends - 1].argmin(axis=1) + ends - 1
        found.append(rows)
    return np.concatenate(found) if found else np.zeros(0, SEGMENT)


def passages_of(data: bytes, doc: int, text: int, start: int) -> np.ndarray:
    """Every passage of a piece of a document as a segment of its own, marked by a hash of all its bytes."""
    grams = gram_hashes(np.frombuffer(data, np.uint8))
    at = np.arange(len(data) - PASSAGE + 1)
    rows = np.zeros(len(at), SEGMENT)
    rows["mark"], rows["bytes"] = run_hashes(grams, at, at + 1), grams[at] * np.uint64(_BASE) ^ grams[at + SPAN - 1]
    rows["doc"], rows["text"], rows["start"], rows["count"] = doc, text, start + at, 1
    return rows


def split_copies(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of each set of equal segments, and all later ones."""
    rows = rows[np.lexsort((rows["start"], rows["text"], rows["doc"], rows["bytes"], rows["mark"]))]
    first = np.ones(len(rows), bool)
    first[1:] = (rows["mark"][1:] != rows["mark"][:-1]) | (rows["bytes"][1:] != rows["bytes"][:-1])
    earliest = rows[np.flatnonzero(first)][np.cumsum(first) - 1]
    # A repeated row of the table is the same document, not a copy.
    same = (rows["doc"] == earliest["doc"]) & (rows["text"] == earliest["text"]) & (rows["start"] == earliest["start"])
    return rows[first], rows[~same]


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and Burrows-Wheeler transform of strings that each end with a 0."""
    n, ends = len(text), np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    while True:
        order = np.argsort(rank, kind="stable")
        new = np.concatenate([[0], rank[order][1:] != rank[order][:-1]]).cumsum()
        if new[-1] == n - 1:
            return order, np.where(order > 0, text[order - 1], 0)
        rank[order] = new
        rank, step = rank * n + np.concatenate([rank[step:], np.zeros(min(step, n), np.int64)])[:n], 2 * step


def merge_transforms(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleaves the transforms of ``shards`` until their suffixes are in order of ``depth`` characters.

    Gives the suffixes' positions in the concatenated shards, and a number that suffixes share if
    their first ``depth`` characters are equal.  Ends of strings differ from each other.
    """
    places, before, steps, heads, base = [], [], [], [], 0
    for text in shards:
        order, previous = transform(text)
        step = np.empty(len(text), np.int64)
        # Rows in the order of the character before them are the rows of the suffixes one longer.
        ends = int((text == 0).sum())
        longer = np.argsort(previous, kind="stable")[ends:]
        step[longer] = np.arange(ends, len(text))
        places.append(order + base)
        before.append(previous)
        steps.append(step + base)
        heads.append(np.arange(ends) + base)
        base += len(text)
    place, previous, step, head = (np.concatenate(x) for x in (places, before, steps, heads))
    rows, group = np.arange(base), np.zeros(base, np.int64)
    for _ in range(depth):
        character = previous[rows]
        order = np.argsort(character, kind="stable")[len(head):]
        character, old = character[order], group[order]
        rows = np.concatenate([head, step[rows[order]]])
        new = np.ones(base, np.int32)
        new[len(head) + 1:] = (character[1:] != character[:-1]) | (old[1:] != old[:-1])
        group = np.cumsum(new)
    return place[rows], group


def found_twice(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    out = np.zeros(len(hashes), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def repeated_starts(texts: list[bytes]) -> np.ndarray:
    """Marks each position of the 0-ended concatenation of ``texts`` whose passage also starts earlier.

    Passages whose first and last GRAM bytes stand together nowhere else can't repeat.  The others form
    runs; a run equal to an earlier one repeats as a whole, and only runs that share some passages with
    a different run, or within themselves, are left to the merged transforms.
    """
    sizes = np.array([len(text) + 1 for text in texts])
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    out = np.zeros(len(data), bool)
    inside = np.zeros(len(data) + 1, np.int64)
    begins = np.cumsum(sizes) - sizes
    whole = sizes > PASSAGE
    np.add.at(inside, begins[whole], 1)
    np.add.at(inside, (begins + sizes - PASSAGE)[whole], -1)
    at = np.flatnonzero(np.cumsum(inside)[:-1])
    if not len(at):
        return out
    grams = gram_hashes(data)
    ends = grams * np.uint64(_BASE)
    ends = ends[at] ^ grams[at + SPAN - 1]
    twice = found_twice(ends)
    at, ends = at[twice], ends[twice]
    if not len(at):
        return out
    # The bytes between two texts keep their runs apart: no passage starts there.
    new = np.concatenate([[True], at[1:] != at[:-1] + 1])
    first = np.flatnonzero(new)
    start, stop = at[first], at[np.append(first[1:], len(at)) - 1] + 1
    hashes = run_hashes(grams, start, stop) ^ (stop - start).astype(np.uint64) * np.uint64(_BASE)
    _, earliest = np.unique(hashes, return_index=True)
    copy = np.ones(len(start), bool)
    copy[earliest] = False
    run = np.cumsum(new) - 1
    out[at[copy[run]]] = True
    kept = ~copy[run]
    shared = np.zeros(len(start), bool)
    shared[run[kept][found_twice(ends[kept])]] = True
    left = np.flatnonzero(shared)
    if len(left):
        merged = merged_starts([data[start[i]:stop[i] + PASSAGE - 1] for i in left])
        lengths = (stop - start)[left] + PASSAGE
        moved = np.repeat(start[left] - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(merged))
        out[moved[merged]] = True
    return out


def merged_starts(texts: list[np.ndarray]) -> np.ndarray:
    """What :func:`repeated_starts` marks, by merged transforms alone."""
    shards, held, size = [], [], 0
    for text in texts:
        held += [text.astype(np.uint16) + 1, np.zeros(1, np.uint16)]
        size += len(text) + 1
        if size >= SHARD_BYTES:
            shards.append(np.concatenate(held))
            held, size = [], 0
    if held:
        shards.append(np.concatenate(held))
    place, group = merge_transforms(shards, PASSAGE)
    new = np.concatenate([[True], group[1:] != group[:-1]])
    earliest = np.minimum.reduceat(place, np.flatnonzero(new))[np.cumsum(new) - 1]
    out = np.zeros(len(place), bool)
    out[place] = place != earliest
    return out


def _identity() -> list[Column]:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.hash(text).alias("text_sum"), text.cast("binary").alias("data")]


# Kinds of ranges: passages that start earlier too, segments to compare, and segments under a crowded mark.
REPEATED, DIFFERING, CROWDED = 0, 1, 2
RANGES = "kind int, mark long, doc long, text_sum int, start long, count long"


def _ranges(rows: np.ndarray, kind: int) -> pa.RecordBatch:
    columns = [np.full(len(rows), kind, np.int32), rows["mark"].view(np.int64) if len(rows) else np.zeros(0, np.int64), rows["doc"], rows["text"], rows["start"].astype(np.int64), rows["count"].astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], [c.split()[0] for c in RANGES.split(", ")])


def join_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins sorted ranges (doc, text_sum, start, count) whose bytes touch or overlap."""
    names, last = ["doc", "text_sum", "start", "count"], np.zeros((4, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([last, [batch.column(i).to_numpy().astype(np.int64) for i in range(4)]], axis=1)
        if not rows.shape[1]:
            continue
        doc, text, start, count = rows
        new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (text[1:] != text[:-1])])
        # The furthest end so far within the document: texts are shorter than 2**32 bytes.
        base = np.cumsum(new) << 32
        end = np.maximum.accumulate(start + count + base) - base
        new[1:] |= start[1:] > end[:-1] + PASSAGE - 1
        first = np.flatnonzero(new)
        rows = np.stack([doc[first], text[first], start[first], end[np.append(first[1:], len(new)) - 1] - start[first]])
        rows, last = rows[:, :-1], rows[:, -1:]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "text_sum" else pa.int64()) for n, c in zip(names, rows)], names)
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "text_sum" else pa.int64()) for n, c in zip(names, last)], names)


def _broadcast_if_light(side: DataFrame, ranges: str) -> DataFrame:
    """Has a side joined by broadcast if the measured size of its lists allows it, else by shuffle."""
    size = side.agg(F.sum(F.size(ranges) * 40 + 64)).first()[0] or 0
    return F.broadcast(side) if size <= BROADCAST_MAX_BYTES else side.hint("merge")


def deal(segments: Iterator[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """Packs segments by the part their mark belongs to; part -1 holds those that repeat.

    Copies that are at hand together are settled here, so a common passage is sent once from each batch.
    """
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        first, later = split_copies(np.concatenate(held))
        part = first["mark"] % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        first, part = first[order], part[order]
        bounds = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
        data = [first[s:e].tobytes() for s, e in zip(bounds, bounds[1:])] + [later.tobytes()]
        keys = part[bounds[:-1]].astype(np.int32).tolist() + [-1]
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(data, pa.binary())], ["part", "data"])

    for rows in segments:
        if len(rows):
            held.append(rows)
            size += len(rows)
        if size > DEALT_ROWS:
            yield packed()
            held, size = [], 0
    if held:
        yield packed()


def settle(chunks: Iterator[np.ndarray], mark_bytes: int) -> Iterator[pa.RecordBatch]:
    """Ranges of one part's segments: copies, those that share a mark and differ, and those under a crowded mark.

    Segments under a crowded mark are passed on as they come, so no mark can fill the memory.
    """
    held, size, most, crowded = [], 0, DEALT_ROWS, np.zeros(0, np.uint64)

    def reduced() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        first, later = split_copies(np.concatenate(held))
        mark = np.cumsum(np.concatenate([[True], first["mark"][1:] != first["mark"][:-1]])) - 1
        text = np.bincount(mark, first["count"] + float(PASSAGE - 1))[mark]
        crowd = (text > mark_bytes) | np.isin(first["mark"], crowded)
        return first[~crowd], first[crowd], later, (np.bincount(mark)[mark] > 1)[~crowd]

    for rows in chunks:
        held.append(rows)
        size += len(rows)
        if size > most:
            first, crowd, later, _ = reduced()
            yield _ranges(later, REPEATED)
            yield _ranges(crowd, CROWDED)
            crowded = np.union1d(crowded, crowd["mark"])
            held, size, most = [first], len(first), max(DEALT_ROWS, 2 * len(first))
    if size:
        first, crowd, later, shared = reduced()
        yield _ranges(later, REPEATED)
        yield _ranges(crowd, CROWDED)
        yield _ranges(first[shared | first["again"]], DIFFERING)


def repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document (``doc``, ``text_sum``) the sorted ``ranges`` (start, count) of passages that start earlier too.

    Ranges whose bytes touch are one, so a copied document has a single range.
    """
    path = work_dir(spark, "repeats")
    parts = 4 * max(docs.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)))
        yield from deal((segments_of(data.as_py(), doc, text) for doc, text, data in rows), parts)

    def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(4))))
        yield from deal((passages_of(data, doc, text, start) for doc, text, start, data in rows), parts)

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1)))
        for part, chunks in groupby(rows, key=lambda row: row[0]):
            chunks = (np.frombuffer(data.as_py(), SEGMENT) for _, data in chunks)
            if part == -1:
                yield from (_ranges(rows, REPEATED) for rows in chunks)
            else:
                yield from settle(chunks, MARK_BYTES)

    def write_settled(dealt: DataFrame, name: str) -> DataFrame:
        spread = F.when(F.col("part") >= 0, F.col("part")).otherwise(F.xxhash64("data"))
        dealt = dealt.repartition(parts, spread).sortWithinPartitions("part")
        dealt.mapInArrow(settled, RANGES).write.partitionBy("kind").parquet(f"{path}/{name}")
        return spark.read.schema(RANGES).parquet(f"{path}/{name}")

    def cut_out(chosen: DataFrame, name: str) -> DataFrame:
        """The text of the chosen segments."""
        cuts = chosen.groupBy("doc", "text_sum").agg(F.collect_list(F.struct("mark", "start", "count")).alias("cuts"))
        cuts.write.parquet(f"{path}/{name}")
        found = known.join(_broadcast_if_light(spark.read.parquet(f"{path}/{name}"), "cuts"), ["doc", "text_sum"])
        found = found.select("doc", "text_sum", "data", F.explode("cuts").alias("cut"))
        piece = F.expr(f"substring(data, CAST(cut.start + 1 AS int), CAST(cut.count + {PASSAGE - 1} AS int))")
        return found.select("cut.mark", "doc", "text_sum", "cut.start", piece.alias("data"))

    known = docs.select(*_identity())
    segments = write_settled(known.mapInArrow(cut, "part int, data binary"), "segments")
    crowded = segments.where(F.col("kind") == CROWDED)
    if not crowded.isEmpty():
        passages = cut_out(crowded, "crowded").drop("mark").mapInArrow(cut_passages, "part int, data binary")
        segments = segments.union(write_settled(passages, "passages"))

    differing = segments.where(F.col("kind") == DIFFERING)
    size = differing.agg(F.sum(F.col("count") + PASSAGE)).first()[0] or 0
    groups = 1 + int(size) // COMPARED_BYTES
    pieces = cut_out(differing, "differing").withColumn("mark", F.pmod("mark", F.lit(groups))).withColumnRenamed("mark", "group")
    pieces = pieces.repartition(max(parts // 4, groups // 16), "group").sortWithinPartitions("group")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key = [], None
        for batch in batches:
            groups = batch.column(0).to_numpy()
            bounds = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]])) if len(groups) else []
            for start, end in zip(bounds, bounds[1:]):
                if held and groups[start] != key:
                    yield compare_pieces(pa.Table.from_batches(held))
                    held = []
                key = groups[start]
                held.append(batch.slice(start, end - start))
        if held:
            yield compare_pieces(pa.Table.from_batches(held))

    def compare_pieces(table: pa.Table) -> pa.RecordBatch:
        doc, text, start = (table.column(i).to_numpy() for i in (1, 2, 3))
        data = table.column(4).to_pylist()
        order = np.lexsort((start, text, doc))
        places = np.stack([doc, text, start])[:, order]
        order = order[np.concatenate([[True], (places[:, 1:] != places[:, :-1]).any(axis=0)])]
        texts = [data[i] for i in order]
        found = np.concatenate([[0], repeated_starts(texts).astype(np.int8), [0]])
        edges = np.flatnonzero(np.diff(found)).reshape(-1, 2)  # never across texts
        begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        at = np.searchsorted(begins, edges[:, 0], "right") - 1
        rows = np.zeros(len(edges), SEGMENT)
        rows["doc"], rows["text"] = doc[order][at], text[order][at]
        rows["start"], rows["count"] = start[order][at] + edges[:, 0] - begins[at], edges[:, 1] - edges[:, 0]
        return _ranges(rows, REPEATED)

    pieces.mapInArrow(merge, RANGES).write.parquet(f"{path}/merged")
    every = segments.where(F.col("kind") == REPEATED).select("doc", "text_sum", "start", "count").union(
        spark.read.schema(RANGES).parquet(f"{path}/merged").select("doc", "text_sum", "start", "count")
    )
    every = every.repartition("doc", "text_sum").sortWithinPartitions("doc", "text_sum", "start")
    every = every.mapInArrow(join_ranges, "doc long, text_sum int, start long, count long")
    every.groupBy("doc", "text_sum").agg(F.sort_array(F.collect_list(F.struct("start", "count"))).alias("ranges")).write.parquet(f"{path}/ranges")
    return spark.read.parquet(f"{path}/ranges")


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, the ``removed`` runs (start, end) and the ``kept`` bytes.

    A byte goes if any PASSAGE bytes that cover it also start earlier: in a document with a smaller id,
    or before in the same one.  Null and empty texts have no bytes; null ids come first; different
    texts under one id follow a checksum, and equal rows count as one document and give equal
    results.  Other columns are ignored and an empty table gives no rows.
    """
    ranges = repeated_passages(spark, docs)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *_identity()).join(_broadcast_if_light(ranges, "ranges"), ["doc", "text_sum"], "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for data, ranges in zip(batch.column(1), batch.column(2)):
                data, runs, at, left = data.as_py(), [], 0, []
                for r in ranges.as_py() or ():
                    start, end = r["start"], r["start"] + r["count"] + PASSAGE - 1
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(end, runs[-1]["end"])
                    else:
                        runs.append({"start": start, "end": end})
                for run in runs:
                    left.append(data[at:run["start"]])
                    at = run["end"]
                removed.append(runs)
                kept.append(b"".join(left) + data[at:])
                sizes.append(len(data))
            runs = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), runs, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return rows.select("doc_id", "data", "ranges").mapInArrow(remove, schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier."""
    found = remove_repeats(spark, spark.read.parquet(table_path(tables_dir, "documents")))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
