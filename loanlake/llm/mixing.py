"""Mixes sources to target weights by dealing exact quotas of word blocks to output shards.

Each source's documents, end to end, are cut into blocks of equally many words.  How many blocks a
source gives follows from its target.  A tree splits these quotas among the shards: at every fork
the left side draws its blocks from what is left, as cards from a shuffled pack (a multivariate
hypergeometric draw), so the shards' counts differ as chance has it and still add up exactly.  A keyed
permutation puts each source's blocks in random order, every shard takes the next ones of that
order, and inside a shard the blocks are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.session import broadcast_if_few, table_path

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in the order of their names, repeating; what the mix holds of all words; how
# often a source may be repeated.
WEIGHTS, SHARE, MOST_COPIES = (5, 2, 1), 1.5, 2
# Words of a block; more where a corpus would have over MAX_BLOCKS of them, which numpy's draws can't take.
BLOCK_WORDS, MAX_BLOCKS = 1024, 500_000_000
# Words of an output shard, on average.
SHARD_WORDS = 50_000_000

PIECES = "array<struct<copy:int,first_word:long,words:long,shard:int,place:long>>"


def share_out(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Targets by weight that add up to ``total``; none exceeds ``most`` times its size."""
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        offered = (total - targets[~open_].sum()) * weights / weights[open_].sum()
        full = open_ & (offered > most * sizes)
        if not full.any():
            targets[open_] = offered[open_]
            break
        targets[full], open_ = most * sizes[full], open_ & ~full
    return targets


def permute(block: np.ndarray, blocks: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A random-looking permutation of each range 0 to ``blocks`` - 1, computed place by place.

    A Feistel network permutes the next larger square power of two; places that fall outside the range
    go through it again until they are inside.
    """
    half = np.array([max(1, (int(b - 1).bit_length() + 1) // 2) for b in np.unique(blocks)], np.uint64)[np.unique(blocks, return_inverse=True)[1]]
    mask, at, todo = (np.uint64(1) << half) - np.uint64(1), block.astype(np.uint64), np.arange(len(block))
    while len(todo):
        h, m, x = half[todo], mask[todo], at[todo]
        left, right = x >> h, x & m
        for turn in range(4):
            mixed = (right + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15) ^ key[todo]
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed ^ mixed >> np.uint64(32)) & m
        at[todo] = left << h | right
        todo = todo[at[todo] >= blocks[todo].astype(np.uint64)]
    return at.astype(np.int64)


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); shards differ by one block at most."""
    dealt = np.zeros((shards, len(quotas)), np.int64)
    forks = [(0, shards, quotas.astype(np.int64))]
    while forks:
        first, count, left = forks.pop()
        if count == 1:
            dealt[first] = left
            continue
        half = count // 2
        drawn = rng.multivariate_hypergeometric(left, int(left.sum()) * half // count, method="marginals")
        forks += [(first, half, drawn), (first + half, count - half, left - drawn)]
    return dealt


@dataclass
class Mix:
    """What each source gives, and which shard takes which of its permuted blocks."""

    places: dict[str | None, int]
    sizes: np.ndarray
    targets: np.ndarray
    block_words: int
    blocks: np.ndarray
    keys: np.ndarray
    quotas: np.ndarray  # blocks drawn, the last of which gives only ``last_words``
    last_words: np.ndarray
    ends: np.ndarray  # per shard and source, the permuted blocks drawn up to there

    @classmethod
    def plan(cls, sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float, shard_words: int, seed: int) -> Mix:
        names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
        words = np.array([sizes[s] for s in names], np.int64)
        cycle = np.resize(np.array(weights, float), len(names))
        targets = share_out(words, cycle, share * float(words.sum()), most)
        size = max(BLOCK_WORDS, -(-int(targets.sum()) // MAX_BLOCKS))
        blocks, rng = -(-words // size), np.random.default_rng(seed)
        keys = rng.integers(0, 1 << 63, len(names)).astype(np.uint64)
        wanted, quotas, last = np.rint(targets).astype(np.int64), np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
        for s in np.flatnonzero(wanted):
            # The source's last block is short.  Words drawn before the permuted place p:
            short = size * blocks[s] - words[s]
            at = permute(blocks[s:s + 1] - 1, blocks[s:s + 1], keys[s:s + 1])[0]
            before = lambda p: p * size - short * (p // blocks[s] + (p % blocks[s] > at))
            quota = -(-wanted[s] // size)
            while before(quota) < wanted[s]:
                quota += 1
            quotas[s], last[s] = quota, wanted[s] - before(quota - 1)
        shards = max(1, -(-int(wanted.sum()) // shard_words))
        ends = np.cumsum(split_quotas(quotas, shards, rng), axis=0)
        return cls({s: i for i, s in enumerate(names)}, words, targets, size, blocks, keys, quotas, last, ends)

    def draw(self, source: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """The drawn pieces of documents, given each one's source, place in it and words.

        Row numbers, copy, first word, words, shard and the piece's random place in the shard.
        """
        first, last = start // self.block_words, (start + np.maximum(size, 1) - 1) // self.block_words
        count = np.where(size > 0, last - first + 1, 0)
        row = np.repeat(np.arange(len(size)), count)
        block = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        s = source[row]
        at = permute(block, self.blocks[s], self.keys[s])
        copies = np.maximum(0, -(-(self.quotas[s] - at) // np.maximum(self.blocks[s], 1)))
        again = np.repeat(np.arange(len(row)), copies)
        copy = np.arange(len(again)) - np.repeat(np.cumsum(copies) - copies, copies)
        row, block, s, at = row[again], block[again], s[again], at[again] + copy * self.blocks[s[again]]
        begin = np.maximum(start[row], block * self.block_words)
        given = np.where(at == self.quotas[s] - 1, self.last_words[s], self.block_words)
        words = np.minimum(start[row] + size[row], block * self.block_words + given) - begin
        shard = np.zeros(len(row), np.int64)
        for i in np.unique(s):
            shard[s == i] = np.searchsorted(self.ends[:, i], at[s == i], side="right")
        place = permute(at, np.full(len(at), 1 << 62), self.keys[s])
        kept = words > 0
        return tuple(v[kept] for v in (row, copy, begin - start[row], words, shard, place))


def mix_sources(
    spark: SparkSession, docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
    most_copies: float = MOST_COPIES, shard_words: int = SHARD_WORDS, seed: int = 13,
) -> DataFrame:
    """Per document (``doc_id``, ``source``, ``text``) the ``pieces`` of it that the mix takes.

    The mix holds ``share`` times the words of all documents.  Sources, by name and null last, share it
    by ``weights``; none gives more than ``most_copies`` times its words, and what it can't give goes to
    the others by weight.  ``size`` counts a document's words, ``source_size`` its source's, ``target``
    says what its source is to give; the words in ``pieces`` add up to it, rounded.  A piece names its
    copy, first word, words, output shard and random place there.

    Null and empty texts have no words and give no pieces.  Null ids and repeated rows count like any
    other, extra columns are ignored and an empty table gives no rows.  The same rows give the same mix
    however they are spread.  The driver gets one figure per source.
    """
    # Places in a source are summed up within groups of documents, then over the groups: as many as a group has rows.
    groups = 1 + isqrt(docs.count())
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), text.alias("text")).withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "group": F.pmod(F.xxhash64("doc_id"), F.lit(groups)),
    })
    totals = rows.groupBy("source", "group").agg(F.sum("size").alias("words")).checkpoint()
    by_source = dict(map(tuple, totals.groupBy("source").agg(F.sum("words")).collect()))
    mix = Mix.plan(by_source, weights, share, most_copies, shard_words, seed)

    earlier = Window.partitionBy("source").orderBy("group")
    base = totals.select(F.col("source").alias("of"), F.col("group").alias("in"), (F.sum("words").over(earlier) - F.col("words")).alias("base"))
    # Equal rows may swap places: their pieces then swap too, and the result is the same.
    running = Window.partitionBy("source", "group").orderBy("doc_id", "size", F.xxhash64("text")).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("end", F.sum("size").over(running))
    placed = placed.join(broadcast_if_few(base), F.col("source").eqNullSafe(F.col("of")) & (F.col("group") == F.col("in")))

    @F.pandas_udf(f"struct<source_size:long,target:double,pieces:{PIECES}>")
    def taken(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for source, start, size in parts:
            s = np.array([mix.places[None if pd.isna(v) else v] for v in source], np.int64)
            row, *columns = mix.draw(s, start.to_numpy(np.int64), size.to_numpy(np.int64))
            found = np.empty(len(size), object)
            ends = np.searchsorted(row, np.arange(len(size) + 1))
            names = ("copy", "first_word", "words", "shard", "place")
            each = [dict(zip(names, piece)) for piece in zip(*(c.tolist() for c in columns))]
            for i, (a, b) in enumerate(zip(ends, ends[1:])):
                found[i] = each[a:b]
            yield pd.DataFrame({"source_size": mix.sizes[s], "target": mix.targets[s], "pieces": found})

    drawn = placed.withColumn("drawn", taken("source", F.col("base") + F.col("end") - F.col("size"), "size"))
    return drawn.select("doc_id", "source", "text", "size", "drawn.source_size", "drawn.target", "drawn.pieces")


def write_mix(mixed: DataFrame, path: str) -> None:
    """Writes the texts of a mix as Parquet, one folder per shard, in their random order.

    ``mixed`` comes from :func:`mix_sources`.  A piece keeps the white space up to its next word.
    """
    word = re.compile(WORD.encode())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for text, size, first, words in zip(batch.column("text"), *(batch.column(c).to_pylist() for c in ("size", "first_word", "words"))):
                data = text.as_py().encode()
                if words < size:
                    starts = [m.start() for m in word.finditer(data)] + [len(data)]
                    data = data[starts[first] if first else 0:starts[first + words]]
                pieces.append(data.decode())
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(pieces, pa.string()))

    pieces = mixed.select("doc_id", "source", "size", "text", F.inline("pieces")).repartition("shard")
    ordered = pieces.sortWithinPartitions("shard", "place", "doc_id", "first_word")
    ordered.mapInArrow(cut, ordered.schema).drop("size").write.partitionBy("shard").parquet(path)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = mix_sources(spark, spark.read.parquet(table_path(tables_dir, "documents")))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece.words)
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
