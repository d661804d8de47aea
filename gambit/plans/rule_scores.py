"""Metric checks on rule-based predictions.

A fixed rule on the engine score stands in for a model: predict a White loss
below ``-t`` centipawns, a White win above ``t`` and a draw between. Its
scores have exact expected values, which makes these jobs a check of the
metric code that the fitted models also use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.chess import TARGET, eval_number, has_valid_result, is_number_text
from gambit.operators import evaluation
from gambit.session import run_dir
from gambit.sources.tables import distinct_positions, positions, write_csv

RULE_THRESHOLDS = {"rule_10": 10, "rule_25": 25, "rule_100": 100}


def rule_prediction(t: float, col: str = "eval_value"):
    return (F.when(F.col(col) < -t, F.lit(0)).when(F.col(col) > t, F.lit(2))
            .otherwise(F.lit(1)))


def scorable_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per position with a valid result and a numeric engine score."""
    df = distinct_positions(positions(spark, tables_dir).select("position_id", "Eval", TARGET))
    return (df.where(has_valid_result(TARGET) & is_number_text("Eval"))
            .select("position_id", (F.col(TARGET) * 2).cast("int").alias("label"),
                    eval_number("Eval").alias("eval_value")))


def rule_scores(spark: SparkSession, tables_dir: str, threshold: float = 25) -> DataFrame:
    return scorable_positions(spark, tables_dir).withColumn("prediction",
                                                            rule_prediction(threshold))


def _metric(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    return evaluation.evaluate(rule_scores(spark, tables_dir), metrics=[metric])


def rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct rule predictions."""
    return _metric(spark, tables_dir, "accuracy")


def rule_weighted_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision weighted by each class's true share."""
    return _metric(spark, tables_dir, "weighted_precision")


def rule_weighted_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class recall weighted by each class's true share; equals accuracy."""
    return _metric(spark, tables_dir, "weighted_recall")


def rule_weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class F1 weighted by each class's true share."""
    return _metric(spark, tables_dir, "weighted_f1")


def rule_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule predictions per true and predicted class, zero cells included."""
    return evaluation.confusion_matrix(rule_scores(spark, tables_dir))


def rule_model_comparison(spark: SparkSession, tables_dir: str,
                          out: str | None = None) -> DataFrame:
    """Four metrics for three thresholds over the same rows, saved as CSV.

    The thresholds are applied to one scan of the scored rows: each row
    carries one prediction per rule, and one grouped count per rule and
    class pair feeds all twelve metrics.
    """
    out = out or run_dir(spark, "model_comparison")
    base = scorable_positions(spark, tables_dir)
    preds = F.array(*[F.struct(F.lit(name).alias("model"), rule_prediction(t).alias("prediction"))
                      for name, t in RULE_THRESHOLDS.items()])
    tagged = base.select("label", F.inline(preds))
    scores = evaluation.evaluate(tagged, by=["model"]).select("model", "metric", "value")
    scores.write.mode("overwrite").parquet(f"{out}/table")
    scores = spark.read.parquet(f"{out}/table")
    write_csv(scores, f"{out}/csv")
    return scores


# Reference SQL (DuckDB, tables as views) for the jobs above.
_EVAL_SQL = ("TRY_CAST(CASE WHEN regexp_full_match(trim(Eval), '[+-]?[0-9]+(\\.[0-9]+)?') "
             "THEN trim(Eval) END AS DOUBLE)")


def _scored_sql(thresholds: dict[str, float]) -> str:
    rules = " UNION ALL ".join(
        f"SELECT '{name}' AS model, label, CASE WHEN e < -{t} THEN 0 WHEN e > {t} THEN 2 "
        f"ELSE 1 END AS prediction FROM b" for name, t in thresholds.items())
    return (
        f"WITH b AS (SELECT (Result * 2)::INT AS label, {_EVAL_SQL} AS e FROM (SELECT * FROM "
        f"positions QUALIFY row_number() OVER (PARTITION BY position_id) = 1) "
        f"WHERE Result IN (0.0, 0.5, 1.0) AND {_EVAL_SQL} IS NOT NULL), s AS ({rules}), "
        f"c AS (SELECT model, label, prediction, count(*) AS n FROM s GROUP BY ALL), "
        f"cls AS (SELECT model, label AS k FROM c UNION SELECT model, prediction FROM c), "
        f"t AS (SELECT cls.model, k, coalesce(sum(n) FILTER (WHERE label = k), 0) AS actual, "
        f"coalesce(sum(n) FILTER (WHERE prediction = k), 0) AS predicted, "
        f"coalesce(sum(n) FILTER (WHERE label = k AND prediction = k), 0) AS tp "
        f"FROM cls JOIN c USING (model) GROUP BY cls.model, k), "
        f"m AS (SELECT model, sum(tp) / sum(actual) AS accuracy, "
        f"sum(actual / (SELECT sum(n) FROM c WHERE c.model = t.model) * CASE WHEN predicted = 0 "
        f"THEN 0 ELSE tp / predicted END) AS weighted_precision, "
        f"sum(actual / (SELECT sum(n) FROM c WHERE c.model = t.model) * CASE WHEN actual = 0 "
        f"THEN 0 ELSE tp / actual END) AS weighted_recall, "
        f"sum(actual / (SELECT sum(n) FROM c WHERE c.model = t.model) * CASE WHEN actual + "
        f"predicted = 0 THEN 0 ELSE 2 * tp / (actual + predicted) END) AS weighted_f1 "
        f"FROM t GROUP BY model)")


def _one_metric_sql(metric: str) -> str:
    return (f"{_scored_sql({'rule_25': 25})} SELECT '{metric}' AS metric, "
            f"{metric}::DOUBLE AS value FROM m")


RULE_ACCURACY_SQL = _one_metric_sql("accuracy")
RULE_WEIGHTED_PRECISION_SQL = _one_metric_sql("weighted_precision")
RULE_WEIGHTED_RECALL_SQL = _one_metric_sql("weighted_recall")
RULE_WEIGHTED_F1_SQL = _one_metric_sql("weighted_f1")

RULE_MODEL_COMPARISON_SQL = (
    f"{_scored_sql(RULE_THRESHOLDS)} SELECT model, metric, value::DOUBLE AS value FROM m "
    f"UNPIVOT (value FOR metric IN (accuracy, weighted_precision, weighted_recall, weighted_f1))")

RULE_CONFUSION_MATRIX_SQL = (
    f"{_scored_sql({'rule_25': 25})} SELECT a.k AS label, p.k AS prediction, "
    f"coalesce(c.n, 0)::BIGINT AS n FROM cls a JOIN cls p USING (model) LEFT JOIN c "
    f"ON c.label = a.k AND c.prediction = p.k")
