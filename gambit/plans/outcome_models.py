"""Outcome models: predict the game result class from a position.

The modelling table is cleaned once and written, with each row's side of the
hashed split, to a folder named after the input's fingerprint. Each model is
fitted once on the training side and saved next to it; every job that needs
a model loads the saved one, so the three fits happen once however many
reports use them.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.chess import FEATURES
from gambit.operators import evaluation, models, prepare, sampling
from gambit.session import input_tag, output_dir, run_dir, source_dir
from gambit.sources.tables import positions, table_path, write_csv

log = logging.getLogger(__name__)

SEED = 1234
CLASSES = [0, 1, 2]
SPLIT_KEYS = {"by_position": "position_id", "by_game": "game_id"}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _model_root(spark: SparkSession, tables_dir: str) -> str:
    return output_dir(spark, "outcome_models",
                      input_tag(spark, table_path(tables_dir, "positions")))


def modelling_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean positions with their side under both splits, written once."""
    path = f"{_model_root(spark, tables_dir)}/modelling_table"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        clean = prepare.clean_positions_frame(positions(spark, tables_dir), FEATURES)
        clean = sampling.keyed_split(clean, "position_id", 0.8, SEED, out="by_position")
        clean = sampling.keyed_split(clean, "game_id", 0.8, SEED, out="by_game")
        clean.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def split_rows(spark: SparkSession, tables_dir: str, split: str = "by_position"):
    table = modelling_table(spark, tables_dir)
    return (table.where(F.col(split) == "train"), table.where(F.col(split) == "test"))


def fitted_model(spark: SparkSession, tables_dir: str, kind: str,
                 split: str = "by_position") -> PipelineModel:
    """The saved model of ``kind`` trained on the ``split`` training side,
    fitted and saved on first use."""
    path = f"{_model_root(spark, tables_dir)}/{split}/{kind}"
    if path_exists(spark, f"{path}/metadata/_SUCCESS"):
        return models.load_model(path)
    train, _ = split_rows(spark, tables_dir, split)
    model = models.fit_classifier(train, kind, FEATURES, "label", SEED)
    models.save_model(model, path)
    log.info("saved %s model to %s", kind, path)
    return model


def published_model(spark: SparkSession, tables_dir: str, kind: str) -> PipelineModel:
    """The model that serves new positions: fitted and published once, then loaded whatever has landed since."""
    path = f"{source_dir(spark, 'published_models', table_path(tables_dir, 'positions'))}/{kind}"
    if not path_exists(spark, f"{path}/metadata/_SUCCESS"):
        models.save_model(fitted_model(spark, tables_dir, kind), path)
    return models.load_model(path)


def test_predictions(spark: SparkSession, tables_dir: str, kind: str,
                     split: str = "by_position") -> DataFrame:
    model = fitted_model(spark, tables_dir, kind, split)
    _, test = split_rows(spark, tables_dir, split)
    return models.predict(model, test, keep=["position_id", "label"])


def _confusion(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    scored = test_predictions(spark, tables_dir, kind)
    return evaluation.confusion_matrix(scored, classes=CLASSES)


def logistic_regression_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test confusion counts of the multinomial logistic regression."""
    return _confusion(spark, tables_dir, "logistic_regression")


def decision_tree_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test confusion counts of the classification tree."""
    return _confusion(spark, tables_dir, "decision_tree")


def random_forest_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test confusion counts of the 20-tree random forest."""
    return _confusion(spark, tables_dir, "random_forest")


def forest_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity-based importance of each feature in the random forest."""
    model = fitted_model(spark, tables_dir, "random_forest")
    return spark.createDataFrame(models.feature_importances(model, FEATURES),
                                 "feature_index int, feature string, importance double")


def predict_outcomes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Score every clean position with the random forest and write the scores."""
    out = out or run_dir(spark, "predict_outcomes")
    model = fitted_model(spark, tables_dir, "random_forest")
    scored = models.predict(model, modelling_table(spark, tables_dir), keep=["position_id"])
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _all_test_predictions(spark: SparkSession, tables_dir: str, split: str = "by_position") -> DataFrame:
    """Predictions of all three models for the held-out rows, which are read once."""
    fitted = {kind: fitted_model(spark, tables_dir, kind, split) for kind in models.MODEL_KINDS}
    _, test = split_rows(spark, tables_dir, split)
    return models.predict_each(fitted, test, ["label"])


def train_compare_outcome_models(spark: SparkSession, tables_dir: str,
                                 out: str | None = None) -> DataFrame:
    """Four test metrics of the three models on the same held-out rows.

    All twelve scores come from one grouped count over the three scored test
    sets. The table is saved as a CSV folder with a header, together with
    the training and test row counts.
    """
    out = out or run_dir(spark, "train_compare_outcome_models")
    scores = evaluation.evaluate(_all_test_predictions(spark, tables_dir), by=["model"])
    scores = scores.select("model", "metric", "value")
    scores.write.mode("overwrite").parquet(f"{out}/scores_table")
    scores = spark.read.parquet(f"{out}/scores_table")
    write_csv(scores, f"{out}/scores")
    sizes = (modelling_table(spark, tables_dir).groupBy("by_position")
             .agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("by_position", "side"))
    write_csv(sizes, f"{out}/row_counts")
    log.info("train/test rows: %s", {r["side"]: r["n"] for r in sizes.collect()})
    return scores


def model_diagnostics_report(spark: SparkSession, tables_dir: str,
                             out: str | None = None) -> DataFrame:
    """Test confusion counts of each model, and the forest's importances,
    saved as CSV folders."""
    out = out or run_dir(spark, "model_diagnostics_report")
    counts = evaluation.confusion_matrix(_all_test_predictions(spark, tables_dir),
                                         by=["model"], classes=CLASSES)
    counts.write.mode("overwrite").parquet(f"{out}/confusion_table")
    counts = spark.read.parquet(f"{out}/confusion_table")
    write_csv(counts, f"{out}/confusion")
    write_csv(forest_importances(spark, tables_dir), f"{out}/importances")
    return counts


def model_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and result class: support, predicted count, precision, recall
    and F1 on the held-out rows.

    The weighted metrics of the model comparison hide which results a model
    gets wrong; a draw class with near-zero recall, say, barely moves them.
    One grouped count over the three scored test sets feeds every cell.
    """
    counts = evaluation.confusion_matrix(_all_test_predictions(spark, tables_dir),
                                         by=["model"], classes=CLASSES)
    return evaluation.per_class_metrics(counts, by=["model"])


def split_leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest test scores under a split by position and a split by game.

    Positions of one game share their game's length and drift, so a row-level
    split lets the model see the test games during training.
    """
    table = modelling_table(spark, tables_dir)
    parts = []
    for split in SPLIT_KEYS:
        scored = test_predictions(spark, tables_dir, "random_forest", split)
        metrics = evaluation.evaluate(scored, metrics=["accuracy", "weighted_f1"])
        wide = metrics.groupBy().pivot("metric", ["accuracy", "weighted_f1"]).agg(F.first("value"))
        sizes = table.agg(F.count_if(F.col(split) == "train").alias("n_train"),
                          F.count_if(F.col(split) == "test").alias("n_test"))
        row = wide.first()
        size = sizes.first()
        parts.append((split, size["n_train"], size["n_test"], row["accuracy"], row["weighted_f1"]))
    return spark.createDataFrame(
        parts, "split string, n_train bigint, n_test bigint, accuracy double, weighted_f1 double")
