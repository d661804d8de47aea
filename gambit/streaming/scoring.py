"""Scoring positions with the saved outcome forest as they are analysed.

The forest is trained once in batch and saved; the stream only loads it.
Positions are de-duplicated on position_id in the stream's state, so a
position scored once is never emitted again, and scores are appended to a
Parquet table through a checkpointed file sink (exactly once).
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.chess import FEATURES
from gambit.operators import prepare
from gambit.plans.outcome_models import published_model
from gambit.session import source_dir
from gambit.sources.tables import table_path
from gambit.streaming.common import read_stream, run_available

OUTPUT_COLUMNS = ["position_id", "prediction", "p_loss", "p_draw", "p_win"]


def features_for_scoring(df: DataFrame) -> DataFrame:
    """Features as in the modelling table, for every row whatever its result."""
    d = prepare.cast_double(df.select("position_id", *FEATURES), FEATURES)
    return prepare.fill_missing(d, 0, FEATURES)


def score_stream(model, positions_stream: DataFrame) -> DataFrame:
    rows = features_for_scoring(positions_stream.dropDuplicates(["position_id"]))
    scored = model.transform(rows)
    p = vector_to_array("probability")
    return scored.select("position_id", F.col("prediction").cast("int").alias("prediction"),
                         p[0].alias("p_loss"), p[1].alias("p_draw"), p[2].alias("p_win"))


def stream_position_scores(spark: SparkSession, tables_dir: str, out: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Score the position stream with the saved forest; returns the score table."""
    out = out or source_dir(spark, "score_positions_stream", table_path(tables_dir, "positions"))
    model = published_model(spark, tables_dir, "random_forest")
    stream = read_stream(spark, tables_dir, "positions", files_per_batch)
    run_available(score_stream(model, stream).writeStream.format("parquet")
                  .option("path", f"{out}/scores")
                  .option("checkpointLocation", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/scores").select(*OUTPUT_COLUMNS)
