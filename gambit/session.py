"""Where jobs keep files they write: checkpoints, saved models and result tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.gambit.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    ``SparkContext.setCheckpointDir`` and the ``spark.checkpoint.dir`` setting are
    both honoured; without either, a folder under ``spark.sql.warehouse.dir``
    is used. Jobs never invent a machine-local temporary folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found:
            # Unset: use a folder under the session's warehouse, the shared
            # location the cluster names for tables.
            found = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir()
    return found


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job output: ``spark.gambit.outputDir`` or one under the checkpoint folder."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/gambit-output"
    return "/".join([root.rstrip("/"), *parts])


def run_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of a job, so results of earlier runs stay readable."""
    return output_dir(spark, job, uuid.uuid4().hex)


def source_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder where a job keeps its progress over one source, whatever lands there later."""
    return output_dir(spark, job, hashlib.sha1(source.encode()).hexdigest()[:12])


def written(rows: DataFrame) -> DataFrame:
    """The same rows, read from a compressed table in the shared checkpoint folder.

    This cuts the lineage in a way that survives lost executors, and tells
    Spark the table's size, from which it picks the joins.
    """
    path = f"{checkpoint_dir(rows.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def input_tag(spark: SparkSession, *paths: str) -> str:
    """A short tag that changes when an input path or its contents change.

    Used to name saved models and stream folders so that state built from
    one table is never reused for another. The contents are summarised with
    Hadoop's file system API (total bytes, file and folder counts, and the
    path's modification time), so the same code works on local disks, HDFS
    and object stores, with two calls per path however many files it holds.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1()
    for p in paths:
        h.update(p.encode())
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            mtime = fs.getFileStatus(path).getModificationTime()
            h.update(f"{summary.getLength()}:{summary.getFileCount()}:"
                     f"{summary.getDirectoryCount()}:{mtime}".encode())
    return h.hexdigest()[:12]
