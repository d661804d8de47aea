"""Continuous ingest of landed position CSV files.

Landed files arrive as rows of (file_name, line_no, line). Each micro-batch
is parsed with the same expressions as the batch ingest. A line seen before,
known by its file and number, adds nothing. A file's lines may come in several
batches: its header is kept for later ones, and lines that come before their
header wait for it. The
outputs of a batch are written into partitions named by the batch id with
partition overwrite, so replaying a batch after a failure rewrites the same
files: no loss and no duplicates on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.session import source_dir
from gambit.sources.tables import CSV_LINES_SCHEMA, table_path
from gambit.sources import landed_csv
from gambit.streaming.common import read_stream, run_available


#: Fixed, as the first batches may hold no complete line yet.
ROWS_SCHEMA = "file_name string, line_no bigint, Ply int, GamePly int, HasCastled int, Eval string, Result double"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def ingest_batch(spark: SparkSession, lines: DataFrame, batch_id: int, out: str) -> None:
    """Parse one micro-batch of new lines into the output tables.

    Besides its own lines a batch reads the headers so far, one line for each
    file, and the lines that waited for a header.
    """
    _write_batch(lines, f"{out}/lines", batch_id)
    new = _kept(spark, f"{out}/lines").where(F.col("batch_id") == batch_id).drop("batch_id")
    is_header = F.col("line_no") == 1
    _write_batch(new.where(is_header), f"{out}/headers", batch_id)
    headers = _kept(spark, f"{out}/headers").where(F.col("batch_id") <= batch_id).drop("batch_id")
    body = new.where(~is_header)
    _write_batch(body.join(headers, "file_name", "left_anti"), f"{out}/waiting", batch_id)
    waited = (_kept(spark, f"{out}/waiting").where(F.col("batch_id") < batch_id).drop("batch_id")
              .join(new.where(is_header), "file_name", "left_semi"))
    ready = body.join(headers, "file_name", "left_semi").unionByName(waited)
    classified = landed_csv.classified_lines(ready.unionByName(headers))
    _write_batch(landed_csv.typed_rows(classified), f"{out}/rows", batch_id)
    _write_batch(landed_csv.quarantined(classified), f"{out}/quarantine", batch_id)


def _kept(spark: SparkSession, path: str) -> DataFrame:
    """Lines that batches have kept, with their batch; a filter on it skips the folders of others."""
    return spark.read.schema(f"{CSV_LINES_SCHEMA}, batch_id int").parquet(path)


def stream_landed_csv(spark: SparkSession, tables_dir: str, out: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Run the landed lines through the stream until caught up; returns all parsed rows."""
    out = out or source_dir(spark, "stream_csv_landing", table_path(tables_dir, "csv_lines"))
    lines = read_stream(spark, tables_dir, "csv_lines", files_per_batch).dropDuplicates(["file_name", "line_no"])
    run_available(lines.writeStream.foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, out))
                  .option("checkpointLocation", f"{out}/_checkpoint"))
    return parsed_rows(spark, out)


def parsed_rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ROWS_SCHEMA).parquet(f"{out}/rows").drop("batch_id")
