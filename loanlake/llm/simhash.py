"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has a bit set where over half of its word shingles' hashes have it set.
Fingerprints that differ in few bits agree wholly on some choice of bit blocks, so distinct
fingerprints are dealt to shards by those blocks.  Each shard is searched with a BK-tree, in which
the children of a node are keyed by their Hamming distance to it, so a search only follows the
edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.operators.components import link_components
from loanlake.session import broadcast_if_few, table_path, work_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints that a shard holds on average, and the most that form one tree; larger shards have several.
SHARD_NODES = 1_000
TREE_NODES = 20_000
# Subtrees of at most this size are compared at once instead of being split further.
LEAF_NODES = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned 64-bit integer; 0 for a text without words.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.  Repeated shingles
    count each time; a text of fewer words is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at:at + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, column: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds the fingerprint of ``text`` as a signed 64-bit column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(column, fingerprints(F.col("text").cast("string")))


def tree_links(nodes: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Searches a BK-tree of distinct ``nodes`` for all ``queries`` at once.

    Gives for each node that has any the positions of the queries within the radius.  The tree
    takes nodes in their order: the first is the root, and those at distance k from it form its
    k-th subtree.
    """
    stack = [(np.arange(len(nodes)), np.arange(len(queries)))]
    while stack:
        members, active = stack.pop()
        if len(members) <= LEAF_NODES:
            close = np.bitwise_count(nodes[members][:, None] ^ queries[active]) <= radius
            for i in np.flatnonzero(close.any(axis=1)):
                yield int(members[i]), active[close[i]]
            continue
        root, rest = members[0], members[1:]
        distance = np.bitwise_count(queries[active] ^ nodes[root]).astype(np.int16)
        near = active[distance <= radius]
        if len(near):
            yield int(root), near
        if len(rest):
            edges = np.bitwise_count(nodes[rest] ^ nodes[root]).astype(np.int16)
            for k in np.unique(edges):
                follow = active[np.abs(distance - k) <= radius]
                if len(follow):
                    stack.append((rest[edges == k], follow))


def shard_links(nodes: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links enough to join all queries and nodes of a shard that the radius connects."""
    values = np.unique(np.concatenate([nodes, queries]))
    parent = list(range(len(values)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    node_at, query_at = np.searchsorted(values, nodes), np.searchsorted(values, queries)
    roots = np.arange(len(values))  # shortcut for what is joined already
    for node, near in tree_links(nodes, queries, radius):
        if len(near) == 1 and query_at[near[0]] == node_at[node]:
            continue
        root = find(int(node_at[node]))
        for other in np.unique(roots[query_at[near]]).tolist():
            other = find(other)
            if other != root:
                parent[max(root, other)] = min(root, other)
                root = min(root, other)
        roots[query_at[near]] = root
    ends = np.array([find(i) for i in range(len(values))])
    linked = ends != np.arange(len(values))
    return values[linked], values[ends[linked]]


def shard_masks(fingerprints: int, max_bits: int) -> list[int]:
    """Bit masks for which two fingerprints within ``max_bits`` bits agree under at least one.

    The 64 bits are cut into more than ``max_bits`` blocks, of which such fingerprints share all but
    ``max_bits``.  Each mask covers so many bits of one choice of blocks that evenly spread fingerprints
    give shards of SHARD_NODES; blocks are added only when the fewest have too few bits for that.
    """
    wanted = max(0, int(np.ceil(np.log2(max(fingerprints, 1) / SHARD_NODES))))
    for blocks in range(max_bits + 1, 65):
        bounds = np.linspace(0, 64, blocks + 1).astype(int).tolist()
        bits = [list(range(*ends)) for ends in zip(bounds, bounds[1:])]
        choices = [sum(chosen, []) for chosen in combinations(bits, blocks - max_bits)]
        if min(map(len, choices)) >= wanted:
            break
    return sorted({sum(1 << bit for bit in choice[:wanted]) for choice in choices})


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``print`` within ``max_bits`` bits.

    The bits under each of :func:`shard_masks` are a shard key.  A key of more than TREE_NODES
    fingerprints is dealt to several trees, each searched with all fingerprints of the key.
    """
    masks = [np.uint64(mask).astype(np.int64).item() for mask in shard_masks(prints.count(), max_bits)]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    rows = prints.select("print", F.explode(keys).alias("key")).select("print", "key.mask", "key.bits")
    large = rows.groupBy("mask", "bits").count().where(F.col("count") > TREE_NODES)
    large = large.select("mask", "bits", F.ceil(F.col("count") / TREE_NODES).cast("int").alias("trees"))
    own = F.pmod(F.xxhash64("print"), F.col("trees"))
    dealt = (
        rows.join(broadcast_if_few(large), ["mask", "bits"], "left")
        .withColumn("trees", F.coalesce("trees", F.lit(1)))
        .select("mask", "bits", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"))
        .select("mask", "bits", "tree", "print", (F.col("own") == F.col("tree")).alias("node"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
            if held is not None:
                columns = [np.concatenate(pair) for pair in zip(held, columns)]
            mask, bits, tree = columns[:3]
            last = (mask == mask[-1]) & (bits == bits[-1]) & (tree == tree[-1]) if len(mask) else np.zeros(0, bool)
            held = [c[last] for c in columns]
            yield links_of([c[~last] for c in columns])
        if held is not None:
            yield links_of(held)

    def links_of(columns: list[np.ndarray]) -> pa.RecordBatch:
        mask, bits, tree, prints_, node = columns
        new = np.ones(len(mask), bool)
        new[1:] = (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1]) | (tree[1:] != tree[:-1])
        starts = np.append(np.flatnonzero(new), len(mask))
        found = [(np.zeros(0, np.uint64),) * 2]
        for i in np.flatnonzero(np.diff(starts) > 1):
            values, nodes = prints_[starts[i]:starts[i + 1]].view(np.uint64), node[starts[i]:starts[i + 1]]
            if nodes.any():
                found.append(shard_links(values[nodes], values, max_bits))
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    sharded = dealt.repartition("mask", "bits", "tree").sortWithinPartitions("mask", "bits", "tree")
    return sharded.mapInArrow(search, "a long, b long")


def fingerprint_groups(spark: SparkSession, prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Per distinct ``print`` of rows (``doc_id``, ``print``): ``root``, the same for all fingerprints
    it reaches by links of at most ``max_bits`` bits, and ``component_id``, their smallest document id."""
    path = work_dir(spark, "simhash")
    prints.groupBy("print").agg(F.min("doc_id").alias("first")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    linked = link_components(spark, fingerprint_links(distinct.select("print"), max_bits))
    rooted = distinct.join(linked.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("root")
    )
    rooted.write.parquet(f"{path}/rooted")
    rooted = spark.read.parquet(f"{path}/rooted")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    smallest.write.parquet(f"{path}/smallest")
    rooted.join(spark.read.parquet(f"{path}/smallest"), "root").select("print", "root", "component_id").write.parquet(f"{path}/groups")
    return spark.read.parquet(f"{path}/groups")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Only ``doc_id`` and ``text`` are read.  Null, empty and blank texts have fingerprint zero and
    form one group with whatever is close to zero.  Null ids stay null and never name a group,
    unless it has no other; repeated rows give repeated rows; an empty table gives none.
    """
    path = f"{work_dir(spark, 'fingerprints')}/prints"
    with_fingerprint(docs.select(F.col("doc_id").cast("long"), "text"), "print", shingle_words).drop("text").write.parquet(path)
    prints = spark.read.parquet(path)
    groups = fingerprint_groups(spark, prints, max_bits)
    return prints.join(groups, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` less near-duplicates: of each group the row with the smallest id stays.

    All columns are kept.  Rows that share that smallest id are told apart by their text's hash,
    and equal rows by keeping one of them; rows without an id lose to rows with one.
    """
    identity = [F.xxhash64("doc_id", "text"), F.xxhash64("text", F.lit("row"), "doc_id")]
    path = f"{work_dir(spark, 'fingerprints')}/prints"
    keyed = with_fingerprint(docs.select("doc_id", "text", F.array(*identity).alias("row")), "print", shingle_words)
    keyed.select(F.col("doc_id").cast("long"), "row", "print").write.parquet(path)
    prints = spark.read.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    groups = fingerprint_groups(spark, prints, max_bits).withColumnRenamed("component_id", "group_id")
    # Fingerprint groups are told apart by their root, as groups without any id share a null one.
    kept = prints.join(groups, "print").groupBy("root").agg(first.alias("first")).select(F.col("first.row").alias("__row"))
    marked = docs.withColumn("__row", F.array(*identity)).join(kept, "__row")
    one = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
    return marked.withColumn("__copy", one).where("__copy = 1").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(spark, spark.read.parquet(table_path(tables_dir, "documents")))
