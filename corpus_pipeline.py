"""From raw documents to packed training windows.

Each stage works on all rows the one before it kept and returns the columns of the documents table,
except for the last, which returns packed pieces.  Results are written as Parquet between stages, so
a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.llm import decontamination, packing, secrets, simhash, toxicity
from loanlake.session import table_path, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out the documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(spark, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out the documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(spark, docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets inside texts; no document is dropped."""
    return secrets.redact_secrets(docs, secrets.train_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in windows of equal length."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_overlap", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs all stages over the documents table."""
    path = work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
