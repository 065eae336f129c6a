"""Reading Parquet trees whose partitions drifted in column types or column sets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.sources.files import list_children

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def optional_scan(spark: SparkSession, path: str | None, schema: str) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` when it does not exist."""
    if path is None:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def widen(a: T.DataType, b: T.DataType) -> T.DataType:
    """Common type of two column types: equal stays, mixed numbers become double, else string."""
    if a == b:
        return a
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(a, integral) and isinstance(b, integral):
        return T.LongType()
    if isinstance(a, NUMERIC_TYPES) and isinstance(b, NUMERIC_TYPES):
        return T.DoubleType()
    return T.StringType()


@dataclass
class ParquetFolder:
    """A folder that holds Parquet files itself."""

    files: list[str]
    paths: list[str]  # what to read for just this folder: itself, or its files if more folders lie below
    base: str | None  # the folder above its first ``key=value`` folder
    keys: tuple[str, ...]


def _hidden(name: str) -> bool:
    return name.startswith(".") or name.startswith("_") and "=" not in name


def _parquet_folders(spark: SparkSession, root: str) -> list[ParquetFolder]:
    """All folders with Parquet files from ``root`` down, partitions and plain subfolders alike."""
    found: list[ParquetFolder] = []
    stack: list[tuple[str, str | None, tuple[str, ...]]] = [(root, None, ())]
    while stack:
        folder, base, keys = stack.pop()
        shown = [child for child in list_children(spark, folder) if not _hidden(child[1])]
        below = [(path, name) for path, name, is_dir in shown if is_dir]
        files = sorted(path for path, name, is_dir in shown if not is_dir and name.endswith(".parquet"))
        if files:
            found.append(ParquetFolder(files, files if below else [folder], base, keys))
        for path, name in below:
            if "=" in name:
                stack.append((path, base or folder, (*keys, name.split("=")[0])))
            else:
                stack.append((path, base, keys))
    return sorted(found, key=lambda f: f.files)


def _stored_schemas(spark: SparkSession, folders: list[ParquetFolder]) -> list[tuple[list[str], T.StructType]]:
    """Paths to read together and their merged schema.

    Spark merges the footers of all folders in one job.  Only where types conflict is each folder asked for
    its own schema, then each file of the folders that conflict in themselves.
    """
    paths, base = [path for folder in folders for path in folder.paths], folders[0].base
    try:
        reader = spark.read.option("mergeSchema", True)
        return [(paths, (reader.option("basePath", base) if base else reader).parquet(*paths).schema)]
    except (PySparkException, Py4JJavaError) as err:
        if "CANNOT_MERGE" not in str(err):
            raise
    parts = folders if len(folders) > 1 else [ParquetFolder([f], [f], base, folders[0].keys) for f in folders[0].files]
    with ThreadPoolExecutor(max_workers=16) as pool:
        found = [kind for kinds in pool.map(lambda part: _stored_schemas(spark, [part]), parts) for kind in kinds]
    alike: dict[str, tuple[list[str], T.StructType]] = {}
    for paths, schema in found:
        alike.setdefault(schema.json(), ([], schema))[0].extend(paths)
    return list(alike.values())


def read_parquet_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every Parquet file below ``root`` as one table, aligned by column name.

    Folders with the same partition keys are read together as far as their
    types agree, cast to the widened common schema, then unioned by name.
    Partition columns come from the folder names and are null for files
    outside such folders.  Finding no Parquet file is an error.
    """
    folders = _parquet_folders(spark, root)
    if not folders:
        raise FileNotFoundError(f"no Parquet files below {root}")
    alike: dict[tuple, list[ParquetFolder]] = {}
    for folder in folders:
        alike.setdefault((folder.base, folder.keys), []).append(folder)
    frames = []
    for (base, _), group in alike.items():
        for paths, schema in _stored_schemas(spark, group):
            reader = spark.read.schema(schema)
            frames.append((reader.option("basePath", base) if base else reader).parquet(*paths))
    types: dict[str, T.DataType] = {}
    for field in [f for df in frames for f in df.schema]:
        types[field.name] = widen(types[field.name], field.dataType) if field.name in types else field.dataType
    aligned = [
        df.select(*[(F.col(f"`{c}`") if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])
        for df in frames
    ]
    return reduce(DataFrame.unionByName, aligned)
