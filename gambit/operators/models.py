"""Outcome classifiers on MLlib: fitting, saving, loading and scoring.

The three model kinds keep MLlib's default settings; only the label and
feature columns and a fixed seed are set, so fits are repeatable.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.functions.chess import FEATURES
from gambit.session import written

#: Training rows that one task holds in memory, at most.
TASK_ROWS = 500_000
#: Up to so many training rows, each is an example of its own; of more, equal ones are put together.
SINGLE_ROWS = 1_000_000
#: Examples put together that one task works on.
TASK_EXAMPLES = 50_000
#: Values that a tree tells apart per feature, as in MLlib.
BINS = 32

MODEL_KINDS = ["logistic_regression", "decision_tree", "random_forest"]


def classifier(kind: str, seed: int = 1234, label: str = "label", features: str = "features",
               **params):
    if kind == "logistic_regression":
        return LogisticRegression(labelCol=label, featuresCol=features, **params)
    if kind == "decision_tree":
        return DecisionTreeClassifier(labelCol=label, featuresCol=features, seed=seed, **params)
    if kind == "random_forest":
        return RandomForestClassifier(labelCol=label, featuresCol=features, seed=seed, **params)
    raise ValueError(f"unknown model kind {kind!r}; choose one of {MODEL_KINDS}")


def spread_rows(rows: DataFrame) -> DataFrame:
    """The same rows, dealt to tasks of about ``TASK_ROWS`` each if there are more.

    A compressed file of a few megabytes may hold millions of rows, which a fit
    would keep in the memory of one task and read again for every tree level.
    """
    tasks = math.ceil(rows.count() / TASK_ROWS)
    return rows.repartition(tasks) if tasks > 1 else rows


def fit_classifier(train: DataFrame, kind: str, feature_cols: list[str] = FEATURES,
                   label: str = "label", seed: int = 1234, **params) -> PipelineModel:
    """Fit feature assembly plus one classifier as a single pipeline model,
    so the saved model scores raw feature columns directly."""
    stages = [VectorAssembler(inputCols=feature_cols, outputCol="features", handleInvalid="error"),
              classifier(kind, seed=seed, label=label, **params)]
    used = [*feature_cols, *([params["weightCol"]] if "weightCol" in params else [])]
    return Pipeline(stages=stages).fit(spread_rows(train.select(*used, F.col(label).cast("double").alias(label))))


def _binning(rows: DataFrame, feature_cols: list[str]) -> Bucketizer:
    """Bins of about equal size per feature; a feature with few values has a bin for each."""
    found = {c: sorted(r[0] for r in rows.select(c).distinct().limit(BINS + 1).collect()) for c in feature_cols}
    many = [c for c in feature_cols if len(found[c]) > BINS]
    quantiles = dict(zip(many, rows.approxQuantile(many, [i / BINS for i in range(1, BINS)], 0.001) if many else []))
    inner = [sorted(set(quantiles[c])) if c in quantiles else found[c][1:] or found[c] for c in feature_cols]
    return Bucketizer(splitsArray=[[-math.inf, *x, math.inf] for x in inner], inputCols=feature_cols,
                      outputCols=[f"{c}_bin" for c in feature_cols], handleInvalid="error")


def joint_examples(binned: DataFrame, cols: list[str], n_rows: int) -> DataFrame:
    """Rows that are equal in ``cols`` put together to examples with a ``weight``, the number of rows in each.

    An example stands for at most ``n_rows / SINGLE_ROWS`` rows (rounded up), so a
    frequent combination still gives many examples for the bootstrap to draw from.
    """
    most = math.ceil(n_rows / SINGLE_ROWS)
    pieces = F.ceil(F.col("n") / F.lit(most)).cast("int")
    return (binned.groupBy(*cols).agg(F.count("*").alias("n"))
            .select(*cols, (F.col("n") / pieces).alias("weight"), F.explode(F.sequence(F.lit(1), pieces)).alias("piece"))
            .repartition(math.ceil(min(n_rows, SINGLE_ROWS) / TASK_EXAMPLES), *cols, "piece").drop("piece"))


def fit_forests(train: DataFrame, settings: list[dict], feature_cols: list[str] = FEATURES,
                label: str = "label", seed: int = 1234) -> list[PipelineModel]:
    """One random forest per entry of ``settings``, all fitted on the same rows.

    Trees look at the bins of the features only. Of more than ``SINGLE_ROWS``
    rows, those with the same bins and label are therefore counted once and
    become weighted examples, so a forest takes about the same time for any
    number of rows. Every row counts. The models score raw feature columns.
    """
    n_rows = train.count()
    if n_rows <= SINGLE_ROWS:
        return [fit_classifier(train, "random_forest", feature_cols, label, seed, **s) for s in settings]
    binning = _binning(train, feature_cols)
    bins = binning.getOutputCols()
    binned = binning.transform(train.select(*feature_cols, F.col(label).cast("double").alias(label))).select(*bins, label)
    examples = written(joint_examples(binned, [*bins, label], n_rows))
    fitted = []
    for s in settings:
        stages = [VectorAssembler(inputCols=bins, outputCol="features", handleInvalid="error"),
                  classifier("random_forest", seed=seed, label=label, weightCol="weight", maxBins=BINS, **s)]
        fitted.append(PipelineModel([binning, *Pipeline(stages=stages).fit(examples).stages]))
    return fitted


def count_alike(fitted: dict[str, PipelineModel], rows: DataFrame, label: str = "label") -> tuple[dict[str, PipelineModel], DataFrame]:
    """Models and the rows for them to score, with the number ``n`` of rows that each stands for.

    Models of one ``fit_forests`` see the same bins of the features, so rows with
    equal bins and label are counted first and scored once.
    """
    binnings = [m.stages[0] for m in fitted.values()]
    if not all(isinstance(b, Bucketizer) and b.uid == binnings[0].uid for b in binnings):
        return fitted, rows.withColumn("n", F.lit(1))
    bins = binnings[0].getOutputCols()
    counted = binnings[0].transform(rows).groupBy(*bins, label).agg(F.count("*").alias("n"))
    tasks = max(SINGLE_ROWS // TASK_EXAMPLES, 1)
    return {k: PipelineModel(m.stages[1:]) for k, m in fitted.items()}, counted.repartition(tasks, *bins, label)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Score rows: ``keep..., prediction int, probability array<double>``."""
    keep = keep if keep is not None else df.columns
    scored = model.transform(df)
    return scored.select(*keep, F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability").alias("probability"))


def predict_each(fitted: dict[str, PipelineModel], df: DataFrame, keep: list[str]) -> DataFrame:
    """Score rows with several named models in one scan: ``model, keep..., prediction int``."""
    scored = df
    for i, model in enumerate(fitted.values()):
        scored = model.transform(scored).select(*scored.columns, F.col("prediction").alias(f"__predicted_{i}"))
    each = [F.struct(F.lit(name).alias("model"), F.col(f"__predicted_{i}").cast("int").alias("prediction"))
            for i, name in enumerate(fitted)]
    return scored.select(*keep, F.inline(F.array(*each))).select("model", *keep, "prediction")


def feature_importances(model: PipelineModel, feature_cols: list[str] = FEATURES):
    """``(feature_index, feature, importance)`` tuples of a tree model."""
    tree = model.stages[-1]
    imp = tree.featureImportances.toArray()
    return [(i, name, float(imp[i])) for i, name in enumerate(feature_cols)]
