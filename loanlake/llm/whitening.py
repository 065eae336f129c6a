"""Whitening of embeddings from exact integer statistics.

Components are rounded down to integers.  Their cross-products are counted bit by bit: each
dimension's values are shifted to start at zero and sliced into bit planes, the planes are packed
over the rows into 64-bit words, and the population count of two planes' AND, weighted by their
place values, is exact in any order of rows and tasks.  The scatter is centred as integers, so
large means cost no digits, and only then turned into eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.session import table_path, work_dir

# Integer steps per unit of an embedding's components.
STEPS = 256
# Rows that are packed into words at once.
PACKED_ROWS = 1 << 15
# Sums travel as two decimals, split at this bit, so that no value outgrows its column.
SPLIT_BITS = 60
# Components with less than this share of the variance are rounding noise.
LEAST_SHARE = 1e-14

WHITENED = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact matrix of sums of products of the columns of an int64 array, as Python integers."""
    rows, columns = x.shape
    least = x.min(axis=0)
    shifted = np.ascontiguousarray((x.astype(np.uint64) - least.astype(np.uint64)).T)
    top = int(shifted.max()).bit_length()
    planes, places, dims = [], [], []
    for bit in range(top):
        packed = np.packbits((shifted >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1)
        packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
        used = np.flatnonzero(packed.any(axis=1))
        planes.append(packed[used])
        places += [bit] * len(used)
        dims += used.tolist()
    sums, products = np.zeros(columns, object), np.zeros((columns, columns), object)
    if dims:
        planes, places, dims = np.concatenate(planes), np.array(places), np.array(dims)
        # Counts of rows by the sum of two places and by both dimensions; pairs of planes once.
        counts = np.zeros((2 * top - 1, columns, columns), np.int64)
        for p in range(len(planes)):
            both = np.bitwise_count(planes[p] & planes[p:]).sum(axis=1, dtype=np.int64)
            sums[dims[p]] += int(both[0]) << int(places[p])
            products[dims[p], dims[p]] += int(both[0]) << 2 * int(places[p])
            counts[places[p] + places[p + 1:], dims[p], dims[p + 1:]] += both[1:]
        for place, count in enumerate(counts):
            if count.any():
                products += (count + count.T).astype(object) * (1 << place)
    least = least.astype(object)
    return products + np.outer(least, sums) + np.outer(sums, least) + rows * np.outer(least, least)


@dataclass
class Whitening:
    """Mean, directions and scales of one length of vectors."""

    n: int
    sums: np.ndarray  # Python integers
    axes: np.ndarray  # one column per component: unit eigenvector over the root of its eigenvalue
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact: int64 where that can hold its squares' sum, else Python integers."""
        bound = self.n * int(max(abs(int(x.min())), abs(int(x.max())))) + max(abs(s) for s in self.sums)
        if bound * bound * x.shape[1] < 1 << 63:
            return self.n * x - self.sums.astype(np.int64)
        return self.n * x.astype(object) - self.sums

    def project(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(np.float64) @ self.axes


def fit_axes(scatter: np.ndarray, components: int | None) -> Whitening:
    """Eigenvectors by falling eigenvalue from the cross-products of rows that start with a 1."""
    n, sums = int(scatter[0, 0]), scatter[0, 1:]
    centred = n * scatter[1:, 1:] - np.outer(sums, sums)
    total = sum(int(v) for v in np.diag(centred))
    if not total:
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0))
    # In units of the mean variance; text keeps all digits that an extended float can hold.
    v = np.array([[np.longdouble(str(c)) for c in row] for row in centred]) / np.longdouble(str(total))
    q = np.linalg.eigh(v.astype(np.float64))[1][:, ::-1].astype(np.longdouble)
    for _ in range(2):  # refines the directions beyond the precision of eigh
        slack, turned = np.eye(len(q)) - q.T @ q, q.T @ v @ q
        values = np.diag(turned) / (1 - np.diag(slack))
        apart = values[None, :] - values[:, None]
        near = np.abs(apart) <= 1e-12 * np.abs(values).max()
        q = q + q @ np.where(near, slack / 2, (turned + values[None, :] * slack) / np.where(near, 1, apart))
    q /= np.sqrt((q * q).sum(axis=0))
    values = np.einsum("ij,ij->j", q, v @ q)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > LEAST_SHARE][:components]
    scale = np.sqrt(values[order] * np.longdouble(str(total))) / n
    return Whitening(n, sums, (q[:, order] / scale).astype(np.float64), values[order].astype(np.float64))


def vectors_by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the integer vectors of each length in an Arrow list column."""
    ends = column.offsets.to_numpy()
    lengths, values = np.diff(ends), column.flatten().to_numpy(zero_copy_only=False)
    starts = ends[:-1] - ends[0]
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[starts[rows][:, None] + np.arange(length)]


def _sum_matrices(rows: DataFrame, partial, schema: str) -> dict[int, dict[tuple[int, int], tuple]]:
    """Adds up the matrix entries that ``partial`` gives per task, in Spark; by vector length."""
    values = [c.split()[0] for c in schema.split(", ")[3:]]
    summed = rows.mapInArrow(partial, schema).groupBy("size", "i", "j").agg(*[F.sum(c).alias(c) for c in values])
    found: dict[int, dict[tuple[int, int], tuple]] = {}
    for size, i, j, *entry in summed.collect():
        found.setdefault(size, {})[i, j] = tuple(entry)
    return found


def _scatter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: dict[int, list[np.ndarray]] = {}
    totals: dict[int, np.ndarray] = {}

    def settle(size: int) -> None:
        x = np.concatenate(waiting.pop(size))
        products = cross_products(np.column_stack([np.ones(len(x), np.int64), x]))
        totals[size] = totals[size] + products if size in totals else products

    for batch in batches:
        for rows, x in vectors_by_length(batch.column(0)):
            held = waiting.setdefault(x.shape[1], [])
            held.append(x)
            if sum(map(len, held)) >= PACKED_ROWS:
                settle(x.shape[1])
    for size in list(waiting):
        settle(size)
    for size, total in totals.items():
        i, j = np.triu_indices(len(total))
        entries = [int(v) for v in total[i, j]]
        high = [Decimal(v >> SPLIT_BITS) for v in entries]
        low = [Decimal(v & (1 << SPLIT_BITS) - 1) for v in entries]
        columns = [pa.array([size] * len(i), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(high, pa.decimal128(28, 0)), pa.array(low, pa.decimal128(28, 0))]
        yield pa.RecordBatch.from_arrays(columns, ["size", "i", "j", "high", "low"])


def fit_whitening(codes: DataFrame, components: int | None) -> dict[int, Whitening]:
    """Fits each length of the integer vectors in column ``x`` and measures what is left of covariance.

    One matrix of sums per length reaches the driver, however many rows there are.
    """
    fitted = {}
    for size, entries in _sum_matrices(codes, _scatter_entries, "size int, i int, j int, high decimal(28,0), low decimal(28,0)").items():
        scatter = np.zeros((size + 1, size + 1), object)
        for (i, j), (high, low) in entries.items():
            scatter[i, j] = scatter[j, i] = (int(high) << SPLIT_BITS) + int(low)
        fitted[size] = fit_axes(scatter, components)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in vectors_by_length(batch.column(0)):
                w = fitted[x.shape[1]].project(fitted[x.shape[1]].centred(x))
                w = np.column_stack([np.ones(len(w)), w])
                sums[x.shape[1]] = sums.get(x.shape[1], 0) + w.T @ w
        for size, total in sums.items():
            i, j = np.triu_indices(len(total))
            columns = [pa.array([size] * len(i), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])]
            yield pa.RecordBatch.from_arrays(columns, ["size", "i", "j", "value"])

    for size, entries in _sum_matrices(codes, moments, "size int, i int, j int, value double").items():
        n = entries[0, 0][0]
        covariance = {(i, j): v / n - entries[0, i][0] * entries[0, j][0] / n / n for (i, j), (v,) in entries.items() if i}
        fitted[size].identity_error = max((abs(v - (i == j)) for (i, j), v in covariance.items()), default=0.0)
    return fitted


def whiten_vectors(spark: SparkSession, table: DataFrame, components: int | None = None) -> DataFrame:
    """Per row of ``table`` (``vec_id``, ``embedding``) its place along the main directions of all vectors.

    ``whitened`` holds, by falling variance, the row's distance from the mean along each direction in
    standard deviations; ``explained`` the directions' shares of the variance; ``deviation`` the exact
    sum of squares of ``n * x - sum of x`` (null above 38 digits) and ``identity_error`` how far the
    covariance of ``whitened`` is from the identity.  Mean and directions come from the ``n`` distinct
    vectors, so copies weigh nothing.

    Rows whose vector is null or holds a null, infinite or undefined component are left out.  Vectors of
    different lengths are fitted apart.  Directions without variance are left out, so equal vectors
    alone have none.  Null ids and repeated rows stay, other columns are ignored, and an empty table
    gives no rows.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = F.col("embedding").isNotNull() & ~F.exists(numbers, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = table.where(sound & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"), F.transform(numbers, lambda c: F.floor(c * STEPS)).alias("x")
    )
    path = f"{work_dir(spark, 'whitening')}/distinct"
    rows.select("x").distinct().write.parquet(path)
    fitted = fit_whitening(spark.read.parquet(path), components)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in vectors_by_length(batch.column(1)):
                model = fitted[x.shape[1]]
                centred = model.centred(x)
                squares = (centred * centred).sum(axis=1)
                if squares.dtype == object:
                    squares = pa.array([Decimal(s) if s < 10**38 else None for s in squares], pa.decimal128(38, 0))
                else:
                    squares = pa.array(squares).cast(pa.decimal128(38, 0))
                places, kept = model.project(centred), len(model.explained)
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * kept)
                columns = [
                    batch.column(0).take(pa.array(at)), pa.array(np.full(len(x), model.n)), squares,
                    pa.ListArray.from_arrays(ends, pa.array(places.ravel())),
                    pa.ListArray.from_arrays(ends, pa.array(np.tile(model.explained, len(x)))),
                    pa.array(np.full(len(x), model.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in WHITENED.split(", ")])

    return rows.mapInArrow(whiten, WHITENED)


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table along its four main directions, one row per vector and direction.

    ``deviation`` is null where it doesn't fit 64 bits, which takes about ten million distinct vectors.
    """
    whitened = whiten_vectors(spark, spark.read.parquet(table_path(tables_dir, "embeddings")), components=4)
    shown = whitened.select(
        "vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of"),
    )
    return shown.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error")
