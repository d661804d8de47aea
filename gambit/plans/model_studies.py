"""Studies of the outcome model: how deep its trees should be, how it does on
next year's games, whether it sees draws, what each feature adds, and whether
its probabilities can be taken at face value.

All of them start from the saved modelling table. A study returns a few rows
per fitted model; rows are scored and counted by Spark.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.chess import FEATURES
from gambit.operators import evaluation, models
from gambit.plans.outcome_models import CLASSES, SEED, fitted_model, modelling_table, split_rows
from gambit.session import run_dir, written
from gambit.sources.tables import games, write_csv

log = logging.getLogger(__name__)

FOREST_DEPTHS = [3, 5, 10]
FOLDS = 3


def fold_of_game(folds: int = FOLDS):
    """Fold of a position, the same for all positions of a game."""
    digest = F.md5(F.concat(F.lit("fold:"), F.col("game_id").cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % folds).cast("int")


def _fit_forest(train: DataFrame, features: list[str] = FEATURES, **settings) -> PipelineModel:
    return models.fit_classifier(train, "random_forest", features, "label", SEED, **settings)


def _accuracies(fitted: dict[str, PipelineModel], rows: DataFrame) -> dict[str, tuple[int, float]]:
    """Rows scored and share predicted correctly by each model, in one scan."""
    right = F.sum(F.when(F.col("prediction") == F.col("label"), F.col("n")).otherwise(0)) / F.sum("n")
    scored = models.predict_each(*models.count_alike(fitted, rows), ["label", "n"])
    found = scored.groupBy("model").agg(F.sum("n").alias("n"), right.alias("accuracy"))
    return {r["model"]: (r["n"], r["accuracy"]) for r in found.collect()}


def tune_outcome_forest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Accuracy of the forest at several depths, cross-validated over whole games.

    The depth with the best mean accuracy is fitted again on all training games
    and saved, with its accuracy on the test games in a CSV folder.
    """
    out = out or run_dir(spark, "tune_outcome_forest")
    train, test = split_rows(spark, tables_dir, "by_game")
    folded = written(train.withColumn("fold", fold_of_game()))
    sizes = {r["fold"]: r["count"] for r in folded.groupBy("fold").count().collect()}
    found = []
    for fold in sorted(sizes) if len(sizes) > 1 else ():
        others = folded.where(F.col("fold") != fold)
        forests = models.fit_forests(others, [{"maxDepth": d} for d in FOREST_DEPTHS], seed=SEED)
        fitted = {str(d): forest for d, forest in zip(FOREST_DEPTHS, forests)}
        scores = _accuracies(fitted, folded.where(F.col("fold") == fold))
        found += [(d, fold, sum(sizes.values()) - sizes[fold], sizes[fold], scores[str(d)][1]) for d in FOREST_DEPTHS]
    mean = {d: sum(r[4] for r in found if r[0] == d) for d in FOREST_DEPTHS}
    best = max(FOREST_DEPTHS, key=lambda d: (mean[d], -d))
    if found:
        chosen, = models.fit_forests(folded, [{"maxDepth": best}], seed=SEED)
        models.save_model(chosen, f"{out}/model")
        scored = [(best, *x) for x in _accuracies({"chosen": chosen}, test).values()]
        write_csv(spark.createDataFrame(scored, "max_depth int, n_test bigint, accuracy double"), f"{out}/test_accuracy")
        log.info("forest depth %s chosen, on the test games: %s", best, scored)
    return spark.createDataFrame([(*r, r[0] == best) for r in found],
                                 "max_depth int, fold int, n_train bigint, n_valid bigint, accuracy double, chosen boolean")


def yearly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the forest on each year's positions when it knows earlier years only."""
    years = games(spark, tables_dir).select("game_id", F.year("played_at").alias("year"))
    rows = written(modelling_table(spark, tables_dir).join(years, "game_id"))
    counts: dict[int, list[int]] = {}
    for r in rows.groupBy("year", "label").count().orderBy("year").collect():
        counts.setdefault(r["year"], []).append(r["count"])
    found, n_train = [], 0
    for year, by_label in counts.items():
        if n_train:
            model = _fit_forest(rows.where(F.col("year") < year))
            n, accuracy = _accuracies({"forest": model}, rows.where(F.col("year") == year))["forest"]
            found.append((year, n_train, n, max(by_label) / n, accuracy))
        n_train += sum(by_label)
    return spark.createDataFrame(found, "test_year int, n_train bigint, n_test bigint, majority_share double, accuracy double")


def balanced_outcome_model(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Recall and precision per result of a forest whose classes weigh the same, beside the plain one.

    Draws are rare, so the plain forest hardly ever predicts one. The balanced
    model is saved.
    """
    out = out or run_dir(spark, "balanced_outcome_model")
    train, test = split_rows(spark, tables_dir)
    sizes = written(train.groupBy("label").agg(F.count("*").alias("n")))
    total = sizes.agg(F.sum("n")).first()[0]
    weighted = train.join(F.broadcast(sizes), "label").withColumn("weight", F.lit(total) / (F.lit(len(CLASSES)) * F.col("n")))
    balanced = _fit_forest(weighted, weightCol="weight")
    models.save_model(balanced, f"{out}/model")
    fitted = {"none": fitted_model(spark, tables_dir, "random_forest"), "balanced": balanced}
    scored = models.predict_each(fitted, test, ["label"]).withColumnRenamed("model", "weighting")
    counts = evaluation.confusion_matrix(scored, by=["weighting"], classes=CLASSES)
    return evaluation.per_class_metrics(counts, by=["weighting"]).select(
        "weighting", F.col("class").alias("label"), "support", F.col("predicted").alias("n_predicted"), "recall", "precision")


def feature_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy on unseen games when the forest does without one feature."""
    train, test = split_rows(spark, tables_dir, "by_game")
    fitted = {left_out: _fit_forest(train, [f for f in FEATURES if f != left_out]) for left_out in ["none", *FEATURES]}
    scores = _accuracies(fitted, test)
    return spark.createDataFrame([(k, n, a, a - scores["none"][1]) for k, (n, a) in scores.items()],
                                 "left_out string, n_test bigint, accuracy double, accuracy_change double")


def outcome_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each result came true, by the probability the forest gave it (in tenths)."""
    _, test = split_rows(spark, tables_dir)
    scored = models.predict(fitted_model(spark, tables_dir, "random_forest"), test, keep=["label"])
    each = scored.select(F.col("label").alias("actual"), F.posexplode("probability").alias("label", "p"))
    return each.groupBy("label", F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int").alias("bin")).agg(
        F.count("*").alias("n"), F.avg("p").alias("mean_probability"),
        F.avg((F.col("actual") == F.col("label")).cast("int")).alias("actual_share"))
