"""File listing through the cluster's Hadoop file system (works for local, HDFS and object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, folder: str) -> list[tuple[str, str, bool]]:
    """(full path, base name, is_directory) of the direct children of a folder."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        raise FileNotFoundError(f"folder does not exist: {folder}")
    return [
        (s.getPath().toString(), s.getPath().getName(), bool(s.isDirectory()))
        for s in fs.listStatus(p)
    ]


def _matching(spark: SparkSession, folder: str, pattern: str):
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        raise FileNotFoundError(f"folder does not exist: {folder}")
    return fs.listStatus(p, spark.sparkContext._jvm.org.apache.hadoop.fs.GlobFilter(pattern))


def has_files(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Whether a file directly in ``folder`` has a name like ``pattern``."""
    return any(s.isFile() for s in _matching(spark, folder, pattern))


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Names like ``pattern`` directly in ``folder``, of files and folders."""
    return [s.getPath().getName() for s in _matching(spark, folder, pattern)]


def has_in_subfolders(spark: SparkSession, folder: str, subfolders: str, pattern: str) -> bool:
    """Whether a subfolder named like ``subfolders`` holds a name like ``pattern``; one call lists them all."""
    fs, hadoop = _fs(spark, folder)[1], spark.sparkContext._jvm.org.apache.hadoop.fs
    inner = hadoop.FileUtil.stat2Paths(_matching(spark, folder, subfolders))
    return len(fs.listStatus(inner, hadoop.GlobFilter(pattern))) > 0


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Files directly in ``folder`` whose names end with ``suffix`` (sub-folders ignored)."""
    return sorted(path for path, name, is_dir in list_children(spark, folder) if not is_dir and name.endswith(suffix))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself in the same run; never pass any other."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)
