"""From landed CSV files to scored outcome models, with the five CSV columns alone."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.chess import FEATURES, TARGET
from gambit.operators import evaluation, models, prepare, profile, sampling
from gambit.session import run_dir
from gambit.sources import landed_csv
from gambit.sources.tables import csv_lines, write_csv

log = logging.getLogger(__name__)

SEED = 1234


def csv_to_model_scores(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Parse, clean, profile, train and compare in one job.

    Rows are known by their file and line only, which also decide whether a
    row trains or tests. The output folder gets the parsed ``rows``, the
    malformed lines (``quarantine``), CSV folders with the column ``summary``,
    ``missing`` values and ``correlations``, the fitted ``models``, their
    ``confusion`` counts, the forest's ``importances`` and the ``scores``. Every
    step reads what the one before has written, so a failure repeats one step.
    """
    out = out or run_dir(spark, "csv_to_model_scores")
    classified = landed_csv.classified_lines(csv_lines(spark, tables_dir))
    landed_csv.quarantined(classified).write.mode("overwrite").parquet(f"{out}/quarantine")
    landed_csv.typed_rows(classified).write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")

    columns = [*FEATURES, TARGET]
    summary = profile.missing_profile(rows, columns)
    write_csv(summary.drop("n_missing"), f"{out}/summary")
    write_csv(summary.select("column_name", "n_missing"), f"{out}/missing")
    write_csv(profile.pairwise_corr(rows, FEATURES), f"{out}/correlations")

    keyed = rows.withColumn("place", F.concat_ws(":", "file_name", "line_no"))
    sampling.keyed_split(prepare.labelled_examples(keyed), "place", 0.8, SEED).write.mode("overwrite").parquet(f"{out}/examples")
    examples = spark.read.parquet(f"{out}/examples")
    train, test = (examples.where(F.col("side") == side) for side in ("train", "test"))
    sizes = examples.agg(*[F.count_if(F.col("side") == side).alias(f"n_{side}") for side in ("train", "test")]).first()
    if not sizes["n_train"] or not sizes["n_test"]:
        log.warning("no models: %s training and %s test rows", *sizes)
        return spark.createDataFrame([], "model string, metric string, value double, n_train bigint, n_test bigint")

    fitted = {kind: models.fit_classifier(train, kind, FEATURES, "label", SEED) for kind in models.MODEL_KINDS}
    for kind, model in fitted.items():
        models.save_model(model, f"{out}/models/{kind}")
    importances = models.feature_importances(fitted["random_forest"], FEATURES)
    write_csv(spark.createDataFrame(importances, "feature_index int, feature string, importance double"), f"{out}/importances")
    counts = evaluation.confusion_matrix(models.predict_each(fitted, test, ["label"]), by=["model"], classes=[0, 1, 2])
    write_csv(counts, f"{out}/confusion")
    counts = spark.read.schema(counts.schema).option("header", True).csv(f"{out}/confusion")
    scores = evaluation.metrics_from_counts(counts, by=["model"]).select(
        "model", "metric", "value", F.lit(sizes["n_train"]).alias("n_train"), F.lit(sizes["n_test"]).alias("n_test"))
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")
