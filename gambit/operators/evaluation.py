"""Classifier evaluation from confusion counts.

Every metric derives from one grouped count of (label, prediction) per
model, so scoring several models on four metrics is a single pass over the
scored rows and the metric arithmetic runs on a table of at most
models x classes x classes rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gambit.operators.common import join_keys

METRICS = ["accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     by: list[str] | None = None) -> DataFrame:
    """Rows per (true, predicted) class, occupied cells only."""
    by = by or []
    return (scored.groupBy(*by, F.col(label).cast("int").alias("label"),
                           F.col(prediction).cast("int").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     by: list[str] | None = None, classes: list[int] | None = None) -> DataFrame:
    """Counts per (true, predicted) class, zero cells included.

    The classes are ``classes`` when given, else the union of the true and
    predicted classes seen (per ``by`` group). Output: ``by..., label,
    prediction, n``.
    """
    by = by or []
    counts = confusion_counts(scored, label, prediction, by)
    if classes is not None:
        cs = F.array(*[F.lit(int(c)) for c in classes])
        per_group = (counts.select(*by).distinct() if by
                     else counts.sparkSession.range(1).select())
        per_group = per_group.select(*by, cs.alias("cs"))
    else:
        per_group = counts.groupBy(*by).agg(
            F.array_sort(F.array_distinct(F.array_compact(F.concat(
                F.collect_set("label"), F.collect_set("prediction"))))).alias("cs"))
    grid = (per_group.select(*by, "cs", F.explode("cs").alias("label"))
            .select(*by, "label", F.explode("cs").alias("prediction")))
    return (join_keys(grid, counts, by + ["label", "prediction"], "left")
            .select(*by, "label", "prediction",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def class_totals(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per class: tp, actual and predicted row counts, from confusion counts."""
    by = by or []
    parts = F.array(
        F.struct(F.col("label").alias("c"), F.col("n").alias("actual"),
                 F.lit(0).cast("bigint").alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n"))
                 .otherwise(F.lit(0)).cast("bigint").alias("tp")),
        F.struct(F.col("prediction").alias("c"), F.lit(0).cast("bigint").alias("actual"),
                 F.col("n").alias("predicted"), F.lit(0).cast("bigint").alias("tp")))
    return (counts.select(*by, F.inline(parts))
            .groupBy(*by, "c")
            .agg(F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted"),
                 F.sum("tp").alias("tp")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def metrics_from_counts(counts: DataFrame, by: list[str] | None = None,
                        metrics: list[str] | None = None) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1.

    For class c, ``w = actual / N``; any 0/0 term counts as 0. Output:
    ``by..., metric, value``; a value is null when there are no rows.
    """
    by = by or []
    metrics = METRICS if metrics is None else metrics
    t = class_totals(counts, by)
    total = F.sum("actual").over(Window.partitionBy(*by))
    t = t.withColumn("N", total)
    w = F.col("actual") / F.col("N")
    per = t.groupBy(*by).agg(
        F.max("N").alias("N"),
        F.sum("tp").alias("tp"),
        F.sum(w * _ratio(F.col("tp"), F.col("predicted"))).alias("weighted_precision"),
        F.sum(w * _ratio(F.col("tp"), F.col("actual"))).alias("weighted_recall"),
        F.sum(w * _ratio(2 * F.col("tp"), F.col("actual") + F.col("predicted"))).alias("weighted_f1"),
    )
    per = per.withColumn("accuracy", F.when(F.col("N") > 0, F.col("tp") / F.col("N")))
    structs = [F.struct(F.lit(m).alias("metric"),
                        F.when(F.col("N") > 0, F.col(m)).cast("double").alias("value"))
               for m in metrics]
    return per.select(*by, F.inline(F.array(*structs)))


def per_class_metrics(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Precision, recall, F1 and support of each class, from confusion counts.

    ``counts`` should include zero cells (``confusion_matrix`` with fixed
    classes) so that a class never predicted still gets a row. Any 0/0 term
    is 0, as in the weighted metrics; weighting these rows by support gives
    back the weighted precision, recall and F1. Output: ``by..., class,
    support, predicted, precision, recall, f1``.
    """
    by = by or []
    t = class_totals(counts, by)
    return t.select(*by, F.col("c").cast("int").alias("class"),
                    F.col("actual").cast("bigint").alias("support"),
                    F.col("predicted").cast("bigint").alias("predicted"),
                    _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
                    _ratio(F.col("tp"), F.col("actual")).alias("recall"),
                    _ratio(2 * F.col("tp"), F.col("actual") + F.col("predicted")).alias("f1"))


def evaluate(scored: DataFrame, label: str = "label", prediction: str = "prediction",
             by: list[str] | None = None, metrics: list[str] | None = None) -> DataFrame:
    """Metrics of scored rows, one row per (by..., metric)."""
    return metrics_from_counts(confusion_counts(scored, label, prediction, by), by, metrics)
