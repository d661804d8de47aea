"""Engine analyses per engine and event-time hour, counted from the feed as
a stream.

A message is on time when it arrives at most six hours after its event
time; later messages go to a side table. On-time messages are de-duplicated on
update_id and counted in one-hour windows. Files may land in any order, so no
watermark drops messages: each micro-batch logs the windows it changed, and the
latest logged row of a window is its current count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.chess import as_instant, as_wall_clock, epoch_micros
from gambit.session import source_dir
from gambit.sources.tables import table_path
from gambit.streaming.common import append_changes, latest_changes, read_stream, run_available

LATE_AFTER_US = 6 * 3600 * 1_000_000
WINDOW = "1 hour"
OUTPUT_COLUMNS = ["engine", "window_start", "n_analyses", "n_deletes", "max_depth"]


def on_time(feed: DataFrame):
    return (epoch_micros("received_at") - epoch_micros("event_time")) <= F.lit(LATE_AFTER_US)


def windowed_counts(feed: DataFrame) -> DataFrame:
    msgs = feed.where(on_time(feed)).dropDuplicates(["update_id"])
    window = F.window(as_instant("event_time"), WINDOW)
    return msgs.groupBy("engine", window.alias("window")).agg(
        F.count(F.lit(1)).alias("n_analyses"),
        F.sum(F.when(F.col("op") == "delete", 1).otherwise(0)).alias("n_deletes"),
        F.max("depth").alias("max_depth"))


def stream_engine_activity(spark: SparkSession, tables_dir: str, out: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Run the feed through the stream until caught up; returns all windows."""
    out = out or source_dir(spark, "engine_activity_stream", table_path(tables_dir, "eval_updates"))
    feed = read_stream(spark, tables_dir, "eval_updates", files_per_batch)
    late = feed.where(~on_time(feed))
    run_available(late.writeStream.format("parquet").option("path", f"{out}/late")
                  .option("checkpointLocation", f"{out}/_checkpoint_late"))
    counts = windowed_counts(feed).select(
        "engine", as_wall_clock(F.col("window.start")).alias("window_start"),
        "n_analyses", F.col("n_deletes").cast("bigint").alias("n_deletes"), "max_depth")
    run_available(counts.writeStream.outputMode("update")
                  .foreachBatch(lambda batch, batch_id: append_changes(batch, f"{out}/windows", batch_id))
                  .option("checkpointLocation", f"{out}/_checkpoint_windows"))
    return latest_changes(spark, f"{out}/windows", ["engine", "window_start"], OUTPUT_COLUMNS)


# Reference SQL (DuckDB, tables as views) for the final result of the stream.
ENGINE_ACTIVITY_SQL = (
    "WITH m AS (SELECT * FROM eval_updates WHERE epoch_us(received_at) - epoch_us(event_time) "
    "<= 21600000000 QUALIFY row_number() OVER (PARTITION BY update_id) = 1) "
    "SELECT engine, date_trunc('hour', event_time) AS window_start, "
    "count(*)::BIGINT AS n_analyses, (count(*) FILTER (WHERE op = 'delete'))::BIGINT "
    "AS n_deletes, max(depth)::INT AS max_depth FROM m GROUP BY ALL")
