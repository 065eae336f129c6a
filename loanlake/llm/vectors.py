"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Equal vectors are collapsed first.  Each distinct vector belongs to the cell of its nearest centre
and is also shown to cells whose centre is almost as near.  Of two close vectors on either side of a
border at least one is shown to the other's cell.  Within a cell the cosines of its own vectors with
all it is shown are computed block by block, and each pair counts in one cell only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators.components import link_components
from loanlake.session import table_path, work_dir

MIN_COSINE = 0.95
# How many distinct vectors a centre stands for, and how many of them the centres are fitted on.
CELL_VECTORS = 1_000
FITTED_PER_CENTRE = 50
FITTED_LEAST = 20_000
# Centres are sent to every task: at most 32 MB for 64 dimensions.  Above 65 million distinct
# vectors the cells grow instead.
MAX_CENTRES = 65_536
# Two vectors x, y with nearest centres c, d differ in their leanings towards c and d by (x - y)(c - d).
# The nearer of the two to the border is at most half of that away from it.  The product's deviation is
# |x - y||c - d| / sqrt(dimensions) where differences have no common direction; it never exceeds
# |x - y||c - d|.  Borders are this many deviations wide, so up to 16 dimensions no pair is missed.
BORDER = 4.0
# A cell's own vectors that one task compares at once; larger cells are split.
OWN_VECTORS = 20_000


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centres(vectors: DataFrame, total: int, centres: int, rounds: int = 5) -> np.ndarray:
    """Spherical k-means over a sample of ``vectors`` (``node``, ``embedding``): unit centres.

    The sample grows with the number of centres; tasks assign and sum it, only centres reach the driver.
    """
    share = min(1.0, max(FITTED_LEAST, FITTED_PER_CENTRE * centres) / total)
    sample = vectors.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(np.ceil(share * 1_000_000)))
    first = (sample if centres > 1 else vectors).orderBy(F.xxhash64("node")).limit(centres).toPandas()
    means = unit(np.array([np.asarray(v, np.float64) for v in first.embedding]))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in row_blocks(unit(rows_of(batch.column(0))), len(means)):
                yield pa.RecordBatch.from_arrays([pa.array(np.argmax(x @ means.T, axis=1)), packed(x)], ["cell", "vector"])

    def add(cell: pa.Table) -> pa.Table:
        total = np.frombuffer(b"".join(cell["vector"].to_pylist())).reshape(cell.num_rows, -1).sum(axis=0)
        return pa.table({"cell": cell["cell"][:1], "vector": packed(total[None])})

    for _ in range(rounds if centres > 1 else 0):
        near = sample.select("embedding").mapInArrow(assign, "cell long, vector binary")
        sums = near.groupBy("cell").applyInArrow(add, "cell long, vector binary").toPandas()
        moved = np.frombuffer(b"".join(map(bytes, sums.vector))).reshape(len(sums), -1)
        length = np.linalg.norm(moved, axis=1)
        means = means.copy()
        means[sums.cell[length > 0]] = moved[length > 0] / length[length > 0, None]
    return means


def rows_of(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def packed(x: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    return pa.array([row.tobytes() for row in x], pa.binary())


def row_blocks(x: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Rows of ``x`` in blocks whose products with ``width`` centres stay within 32 MB."""
    step = max(1, 4_000_000 // width)
    return (x[at:at + step] for at in range(0, len(x), step))


def block_links(own: np.ndarray, shown: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (own, shown) of all pairs of unit vectors with a cosine of at least ``least``.

    Products in single precision pick the candidates, products in double precision decide.
    """
    narrow, wide = own.astype(np.float32), shown.astype(np.float32)
    for i in range(0, len(own), 2048):
        for j in range(0, len(shown), 2048):
            a, b = np.nonzero(narrow[i:i + 2048] @ wide[j:j + 2048].T >= least - 1e-4)
            a, b = a + i, b + j
            for at in range(0, len(a), 100_000):
                x, y = a[at:at + 100_000], b[at:at + 100_000]
                sure = np.einsum("ij,ij->i", own[x], shown[y]) >= least
                yield x[sure], y[sure]


class Cell:
    """One part of a cell: its own vectors, their links and the groups these form."""

    def __init__(self, number: int, least: float):
        self.number, self.least = number, least
        self.blocks: list[tuple] = []
        self.nodes = None
        self.elsewhere: list[tuple[np.ndarray, np.ndarray]] = []
        self.parent: dict[int, int] = {}

    def add(self, *rows: np.ndarray) -> None:
        self.blocks.append(rows)

    def close(self) -> None:
        """Compares the own vectors with each other, once all are known."""
        if self.nodes is not None:
            return
        if not self.blocks:
            self.nodes = np.zeros(0, np.int64)
            return
        self.nodes, self.copies, also, self.vectors = (np.concatenate(c) for c in zip(*self.blocks))
        self.links = np.zeros(len(self.nodes), np.int64)
        at = np.repeat(np.arange(len(also)), [len(cells) for cells in also])
        self.also = at * MAX_CENTRES + np.concatenate(also).astype(np.int64)
        for a, b in block_links(self.vectors, self.vectors, self.least):
            a, b = a[a != b], b[a != b]
            np.add.at(self.links, a, self.copies[b])
            self.join(a, self.nodes[b])

    def show(self, homes: np.ndarray, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> None:
        """Compares the own vectors with others.

        Where both vectors are shown to each other's cell, the cell with the smaller number counts the
        pair, for both of them.  Vectors of another part of this cell count their links there.
        """
        self.close()
        if not len(self.nodes):
            return
        gained = np.zeros(len(nodes), np.int64)
        for a, b in block_links(self.vectors, vectors, self.least):
            counted = (homes[b] >= self.number) | ~np.isin(a * MAX_CENTRES + homes[b], self.also)
            a, b = a[counted], b[counted]
            np.add.at(self.links, a, copies[b])
            np.add.at(gained, b, np.where(homes[b] == self.number, 0, self.copies[a]))
            self.join(a, nodes[b])
        self.elsewhere.append((nodes[gained > 0], gained[gained > 0]))

    def find(self, node: int) -> int:
        parent = self.parent
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    def join(self, own: np.ndarray, nodes: np.ndarray) -> None:
        for x, y in {(self.find(x), y) for x, y in zip(self.nodes[own].tolist(), nodes.tolist())}:
            x, y = self.find(x), self.find(y)
            self.parent[max(x, y)] = min(x, y)

    def result(self) -> pa.RecordBatch:
        self.close()
        own = [(self.nodes, self.links)] if len(self.nodes) else []
        nodes, links = (np.concatenate([np.zeros(0, np.int64), *c]) for c in (zip(*own, *self.elsewhere) if own else ([], [])))
        # Vectors of another part of this cell gain no links here, but may connect groups.
        silent = np.array(sorted(self.parent.keys() - set(nodes.tolist())), np.int64)
        nodes, links = np.concatenate([nodes, silent]), np.concatenate([links, np.zeros(len(silent), np.int64)])
        near = np.array([self.find(n) for n in nodes.tolist()], np.int64)
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), pa.array(near)], ["node", "links", "near"])


def compare_cells(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Compares sorted rows (cell, part, shown, home, node, copies, also, vector); own vectors come first.

    Gives ``node``, its ``links`` found here and a ``near`` node that connects all vectors linked here.
    """
    at, cell = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        cells, parts, shown, homes, nodes, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(6))
        also = batch.column(6).to_numpy(zero_copy_only=False)
        vectors = np.frombuffer(b"".join(batch.column(7).to_pylist()), np.float64).reshape(batch.num_rows, -1)
        change = (cells[1:] != cells[:-1]) | (parts[1:] != parts[:-1]) | (shown[1:] != shown[:-1])
        bounds = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            if at != (cells[start], parts[start]):
                if cell:
                    yield cell.result()
                at, cell = (cells[start], parts[start]), Cell(int(cells[start]), least)
            rows = slice(start, end)
            if shown[start]:
                cell.show(homes[rows].astype(np.int64), nodes[rows], copies[rows], vectors[rows])
            else:
                cell.add(nodes[rows], copies[rows], also[rows], vectors[rows])
    if cell:
        yield cell.result()


def near_duplicate_vectors(spark: SparkSession, table: DataFrame, min_cosine: float = MIN_COSINE, border: float = BORDER) -> DataFrame:
    """Per row of ``table`` (``vec_id``, ``embedding``): ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows at a cosine of at least ``min_cosine``; ``component_id`` is the
    smallest id reached by such links; the row that bears it is kept.  Vectors that are null, empty,
    zero or hold a null, infinite or undefined component link with nothing and are kept, and so are
    vectors of different lengths among each other.  Repeated rows link like any equal vectors; null
    ids count as links but name no group.  Other columns are ignored; an empty table gives no rows.
    """
    path = work_dir(spark, "vectors")
    numbers = F.col("embedding").cast("array<double>")
    sound = (F.size("embedding") > 0) & ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = table.select(F.col("vec_id").cast("long"), "embedding", F.when(sound, F.xxhash64("embedding")).alias("node"))
    rows.write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    rows.where("node IS NOT NULL").groupBy("node").agg(
        F.count("node").alias("copies"), F.min("vec_id").alias("first"), F.first("embedding").alias("embedding")
    ).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct").withColumn("size", F.size("embedding"))

    compared = None
    for size, count in sorted(map(tuple, distinct.groupBy("size").count().collect())):
        vectors = distinct.where(F.col("size") == size)
        centres = fit_centres(vectors.select("node", "embedding"), count, max(1, min(MAX_CENTRES, count // CELL_VECTORS)))
        found = _compare(vectors, centres, min_cosine, border, f"{path}/cells-{size}", f"{path}/links-{size}")
        compared = found if compared is None else compared.union(found)
    if compared is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    linked = link_components(spark, compared, "node", "near")
    counts = compared.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = distinct.select("node", "copies", "first").join(linked, "node", "left").withColumn("root", F.coalesce("component", "node"))
    rooted = rooted.join(counts, "node").select("node", "first", "root", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    rooted.write.parquet(f"{path}/rooted")
    rooted = spark.read.parquet(f"{path}/rooted")
    rooted.groupBy("root").agg(F.min("first").alias("component_id")).write.parquet(f"{path}/smallest")
    rooted.join(spark.read.parquet(f"{path}/smallest"), "root").select("node", "n_links", "component_id").write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    alone = rows.where("node IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = rows.where("node IS NOT NULL").join(groups, "node").select("vec_id", "n_links", "component_id").union(alone)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _compare(vectors: DataFrame, centres: np.ndarray, min_cosine: float, border: float, cells: str, links: str) -> DataFrame:
    spark = vectors.sparkSession

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = np.sqrt(2 - 2 * min_cosine) * min(1, border / np.sqrt(centres.shape[1])) / 2
        for batch in batches:
            start = 0
            for x in row_blocks(unit(rows_of(batch.column(2))), len(centres)):
                near = x @ centres.T
                home = np.argmax(near, axis=1)
                short = near[np.arange(len(x)), home][:, None] - near
                apart = np.sqrt(np.maximum(0, 2 - 2 * centres[home] @ centres.T))
                among = short <= reach * apart + 1e-9
                among[np.arange(len(x)), home] = True
                row, cell = np.nonzero(among)
                also = np.split(cell.astype(np.int32), np.cumsum(among.sum(axis=1))[:-1])
                at = pa.array(row)
                columns = [
                    pa.array(cell.astype(np.int32)), pa.array(home[row] != cell), pa.array(home[row].astype(np.int32)),
                    batch.column(0).slice(start, len(x)).take(at), batch.column(1).slice(start, len(x)).take(at),
                    pa.array([a if c == h else [] for a, c, h in zip((also[r] for r in row), cell, home[row])], pa.list_(pa.int32())),
                    packed(x).take(at),
                ]
                start += len(x)
                yield pa.RecordBatch.from_arrays(columns, ["cell", "shown", "home", "node", "copies", "also", "vector"])

    schema = "cell int, shown boolean, home int, node long, copies long, also array<int>, vector binary"
    vectors.select("node", "copies", "embedding").mapInArrow(assign, schema).write.parquet(cells)
    assigned = spark.read.parquet(cells)
    # At most MAX_CENTRES figures; a cell's own vectors are dealt to parts, and each part is shown the rest.
    sizes = dict(map(tuple, assigned.where("NOT shown").groupBy("cell").count().collect()))
    parts = F.lit(1)
    if large := {c: -(-n // OWN_VECTORS) for c, n in sizes.items() if n > OWN_VECTORS}:
        parts = F.coalesce(F.create_map(*[F.lit(v) for pair in large.items() for v in pair])[F.col("cell")], F.lit(1))
    dealt = assigned.withColumn("own_part", F.pmod(F.hash("node"), parts)).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    elsewhere = F.col("shown") | (F.col("own_part") != F.col("part"))
    dealt = dealt.select("cell", "part", elsewhere.alias("shown"), "home", "node", "copies", "also", "vector")
    ordered = dealt.repartition("cell", "part").sortWithinPartitions("cell", "part", "shown")
    ordered.mapInArrow(lambda batches: compare_cells(batches, min_cosine), "node long, links long, near long").write.parquet(links)
    return spark.read.parquet(links)


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return near_duplicate_vectors(spark, spark.read.parquet(table_path(tables_dir, "embeddings")))
