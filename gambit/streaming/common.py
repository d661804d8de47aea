"""Shared pieces of the streaming jobs: sources, sinks and run control."""

from __future__ import annotations

import glob as _glob

from pyspark.sql import DataFrame, SparkSession

from gambit.sources.tables import table_path


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for a folder or a single file.

    A single Parquet file is given as a one-file glob, which the file source
    lists like a folder of landing files.
    """
    if _glob.has_magic(path) or not path.endswith(".parquet"):
        return path
    return path[:-1] + "[" + path[-1] + "]"


#: Bytes of files that one micro-batch takes in. Each batch has fixed costs for its state and its
#: files, so they must not be many; its rows are spread over all tasks.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A table read as a stream of its files, with the schema fixed up front.

    Without ``files_per_batch``, micro-batches are cut by ``BATCH_BYTES``.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    return reader.parquet(stream_source_path(path))


def run_available(writer, timeout_s: float | None = None):
    """Process everything available now, then stop; returns the finished query."""
    q = writer.trigger(availableNow=True).start()
    if timeout_s is None:
        q.awaitTermination()
    else:
        q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    return q


def append_changes(updates: DataFrame, log: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows as folder ``batch_id=<id>`` of a change log.

    The write touches only the rows of this batch, however large the table
    the log describes. A replayed batch overwrites its own folder with the
    same rows, so the log is idempotent under restarts.
    """
    updates.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")


def latest_changes(spark: SparkSession, log: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The current table behind a change log: per key, the row of the latest batch.

    One aggregation on ``keys``, combined map-side before the shuffle, so a key
    changed in many batches costs one partial row per task.
    """
    from pyspark.sql import functions as F

    rest = [c for c in columns if c not in keys]
    per = (spark.read.parquet(log).groupBy(*keys)
           .agg(F.max(F.struct("batch_id", *rest)).alias("w")))
    return per.select(*keys, *[F.col(f"w.{c}").alias(c) for c in rest])
