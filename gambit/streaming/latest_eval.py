"""Latest engine score per position, kept current from the re-analysis feed.

A streaming aggregation holds, per position, the maximum of (event_time,
update_id, message fields) and the count of distinct messages, after a
streaming de-duplication on update_id. Both live in Spark's checkpointed
state store, so a stop and restart resumes exactly, re-sent copies count
once, and late messages still count however late they are. Each
micro-batch appends only its changed rows to a change log; the current table
is the latest logged row per position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.session import source_dir
from gambit.sources.tables import table_path
from gambit.streaming.common import append_changes, latest_changes, read_stream, run_available

STATE_COLUMNS = ["position_id", "op", "Eval", "depth", "engine", "event_time", "n_messages"]


def latest_eval_state(feed: DataFrame) -> DataFrame:
    """Streaming (or batch) state: the winning message and message count per position."""
    msgs = feed.dropDuplicates(["update_id"])
    per = msgs.groupBy("position_id").agg(
        F.max(F.struct("event_time", "update_id", "op", "Eval", "depth", "engine")).alias("w"),
        F.count(F.lit(1)).alias("n_messages"))
    return per.select("position_id", "w.op", "w.Eval", "w.depth", "w.engine", "w.event_time",
                      "n_messages")


def start_latest_evals(spark: SparkSession, feed: DataFrame, log: str, checkpoint: str):
    """Start the stream; returns the writer, for a trigger of the caller's choice."""
    def log_changes(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, log, batch_id)

    return (latest_eval_state(feed).writeStream.outputMode("update")
            .foreachBatch(log_changes).option("checkpointLocation", checkpoint))


def stream_latest_evals(spark: SparkSession, tables_dir: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run the feed through the stream until caught up; returns the state table."""
    out = out or source_dir(spark, "stream_eval_updates", table_path(tables_dir, "eval_updates"))
    feed = read_stream(spark, tables_dir, "eval_updates", files_per_batch)
    run_available(start_latest_evals(spark, feed, f"{out}/changes", f"{out}/_checkpoint"))
    return latest_changes(spark, f"{out}/changes", ["position_id"], STATE_COLUMNS)
