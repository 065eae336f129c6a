"""Landing CSV files into Bronze as they arrive, each file exactly once.

The stream carries file names, not lines: the checkpoint records which files were taken, and each
micro-batch reads its files with the batch reader.  Headers therefore follow one set of rules,
columns need no declaration, and large files are split among tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators.lineage import run_time_literal
from loanlake.schema import BATCH_COLUMN
from loanlake.session import prepare
from loanlake.sources.landing import read_landing_files, stamp_landing
from loanlake.sources.sinks import store_batch


# A micro-batch costs some seconds however little it reads, and landing files are small.  The driver
# handles only their names.
FILES_PER_BATCH = 10_000


def landing_files(spark: SparkSession, landing_folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A streaming DataFrame with the ``path`` of each new landing file, oldest first; no content is read.

    ``taken_at`` is the time of the micro-batch, which stays the same when a stopped batch runs again.
    """
    prepare(spark)
    files = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    files = files.option("pathGlobFilter", "*.csv").option("maxFilesPerTrigger", max_files_per_trigger).load(landing_folder)
    return files.select("path", F.current_timestamp().cast("timestamp_ntz").alias("taken_at"))


class BronzeWriter:
    """foreachBatch writer that reads a micro-batch of landing files into a Bronze table.

    The table is partitioned by ingest date and micro-batch, so a batch that runs again replaces its own
    files.  Columns outside ``columns`` are kept; read the table with :func:`loanlake.plans.bronze.read_bronze`,
    which aligns files of different columns.  Returns the batch's rows, or None if it has no file.
    """

    def __init__(
        self, bronze_path: str, source_system: str, ingest_type: str,
        columns: Sequence[str] | None = None, line_breaks_in_fields: bool = False,
    ):
        self.bronze_path, self.columns, self.line_breaks_in_fields = bronze_path, columns, line_breaks_in_fields
        self.source = (source_system, ingest_type)

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        taken = batch.collect()  # no more than the files per trigger
        if not taken:
            return None
        cells = read_landing_files(batch.sparkSession, [r.path for r in taken], self.columns, self.line_breaks_in_fields)
        rows = stamp_landing(cells, *self.source, run_time_literal(taken[0].taken_at))
        return store_batch(rows, self.bronze_path, batch_id, BATCH_COLUMN)


def run_landing_to_bronze(
    spark: SparkSession,
    landing_folder: str,
    bronze_path: str,
    checkpoint: str,
    columns: Sequence[str] | None,
    source_system: str,
    ingest_type: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    line_breaks_in_fields: bool = False,
) -> None:
    """Process every landing file not yet in the checkpoint, then stop (available-now trigger)."""
    writer = BronzeWriter(bronze_path, source_system, ingest_type, columns, line_breaks_in_fields)

    def take(batch: DataFrame, batch_id: int) -> None:
        writer(batch, batch_id)

    query = (
        landing_files(spark, landing_folder, max_files_per_trigger)
        .writeStream.foreachBatch(take)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
