"""Jobs without a fixed answer: models against quality bars, samples against
their size bounds, and approximations against exact values."""
import math
import os
from collections import Counter
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from gambit.operators import models, sampling
from gambit.plans import outcome_models, position_analysis, profiling
from gambit.streaming import scoring
from tests.conftest import duck, tables

SF = "sf0.01"


@pytest.fixture(scope="module")
def compare(spark):
    return outcome_models.train_compare_outcome_models(spark, tables(SF)).collect()


def test_each_model_beats_the_majority_class(spark, compare):
    test = outcome_models.split_rows(spark, tables(SF))[1]
    shares = [r["count"] for r in test.groupBy("label").count().collect()]
    majority = max(shares) / sum(shares)
    scores = {(r.model, r.metric): r.value for r in compare}
    for model in ("logistic_regression", "decision_tree", "random_forest"):
        assert scores[(model, "accuracy")] > majority
        assert scores[(model, "weighted_recall")] == pytest.approx(scores[(model, "accuracy")])
        for metric in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1"):
            assert 0.0 <= scores[(model, metric)] <= 1.0


def test_confusion_counts_cover_the_test_rows(spark, compare):
    report = outcome_models.model_diagnostics_report(spark, tables(SF))
    n_test = outcome_models.split_rows(spark, tables(SF))[1].count()
    per_model = {r.model: (r.cells, r.n) for r in report.groupBy("model").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("n").alias("n")).collect()}
    assert per_model == {m: (9, n_test) for m in
                         ("logistic_regression", "decision_tree", "random_forest")}


def test_forest_importances_sum_to_one_with_eval_first(spark, compare):
    rows = outcome_models.forest_importances(spark, tables(SF)).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert max(rows, key=lambda r: r.importance).feature == "Eval"


def test_predictions_are_probable_classes(spark, compare):
    scored = outcome_models.predict_outcomes(spark, tables(SF))
    for r in scored.limit(500).collect():
        assert sum(r.probability) == pytest.approx(1.0, abs=1e-9)
        assert r.prediction == max(range(3), key=lambda k: r.probability[k])


def test_scoring_stream_matches_batch_predictions(spark, compare, scratch):
    streamed = scoring.stream_position_scores(spark, tables(SF), out=f"{scratch}/scores", files_per_batch=1)
    batch = outcome_models.predict_outcomes(spark, tables(SF)).select(
        "position_id", F.col("prediction").alias("batch_prediction"))
    joined = streamed.join(batch, "position_id")
    assert joined.count() == batch.count()
    assert joined.where(F.col("prediction") != F.col("batch_prediction")).count() == 0
    assert streamed.count() == streamed.select("position_id").distinct().count()


def test_leakage_check_reports_both_splits(spark, compare):
    rows = {r.split: r for r in outcome_models.split_leakage_check(spark, tables(SF)).collect()}
    assert set(rows) == {"by_position", "by_game"}
    for r in rows.values():
        assert 0.0 < r.accuracy <= 1.0 and r.n_train > r.n_test > 0


def test_sample_size_within_bounds_and_repeatable(spark):
    df = profiling.sample_positions(spark, tables(SF))
    n = spark.read.parquet(f"{tables(SF)}/positions.parquet").count()
    p = min(1.0, 10_000 / n)
    k = df.count()
    assert abs(k - 10_000) <= 5 * math.sqrt(n * p * (1 - p))
    again = profiling.sample_positions(spark, tables(SF))
    assert sorted(r.position_id for r in df.collect()) == \
        sorted(r.position_id for r in again.collect())


def test_samples_do_not_depend_on_how_the_table_is_split(spark):
    rows = spark.range(5000).selectExpr("id % 4000 AS position_id", "id % 4000 % 3 AS side")  # a fifth of the rows come twice
    drawn = []
    for parts, shuffles in ((3, "5"), (11, "8")):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
        df = rows.repartition(parts)
        drawn.append([sorted(r.position_id for r in sample.collect()) for sample in (
            sampling.sample_to_size(df, 1000), sampling.stratified_sample(df, "side", "position_id", 300))])
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert drawn[0] == drawn[1]
    copies = Counter(drawn[0][0])
    assert abs(sum(copies.values()) - 1000) < 150
    assert {1, 2} == {copies[i] for i in range(1000) if i in copies}  # copies are drawn one by one


def test_a_row_repeated_very_often_is_sampled_like_others(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES", 100)  # the copies are numbered in 200 stretches
    rows = spark.range(60_000).selectExpr("if(id < 20000, -1, id) AS position_id", "null AS other")
    for parts in (2, 9):
        got = Counter(r.position_id for r in sampling.sample_to_size(rows.repartition(parts), 6000).collect())
        assert abs(got[-1] - 2000) < 200 and abs(sum(got.values()) - 6000) < 350
        assert max(n for i, n in got.items() if i != -1) == 1
        drawn = got if parts == 2 else drawn
    assert got == drawn


def test_results_of_earlier_runs_stay_readable(spark):
    first = profiling.clean_positions(spark, tables("sf0.001"))
    n = first.count()
    profiling.clean_positions(spark, tables("odd") if os.path.isdir(tables("odd")) else tables("sf0.01"))
    assert first.count() == n


def test_stratified_sample_per_class(spark):
    got = {r.Result: r["count"] for r in
           profiling.sample_per_result(spark, tables(SF)).groupBy("Result").count().collect()}
    sizes = duck(tables(SF)).execute(
        "SELECT Result, count(DISTINCT position_id) FROM positions "
        "WHERE Result IN (0.0, 0.5, 1.0) GROUP BY Result").fetchall()
    for result, n in sizes:
        if n <= 1000:
            assert got[result] == n
        else:
            p = 1000 / n
            assert abs(got[result] - 1000) <= 5 * math.sqrt(n * p * (1 - p))


def test_approximate_quantiles_rank_error(spark):
    rows = position_analysis.approx_eval_quantiles(spark, tables(SF)).collect()
    values = [v for (v,) in duck(tables(SF)).execute(
        "SELECT TRY_CAST(trim(Eval) AS DOUBLE) FROM (SELECT * FROM positions QUALIFY "
        "row_number() OVER (PARTITION BY position_id) = 1) WHERE regexp_full_match(trim(Eval), "
        "'[+-]?[0-9]+(\\.[0-9]+)?')").fetchall()]
    n = len(values)
    for r in rows:
        at_most = sum(v <= r.value for v in values) / n
        below = sum(v < r.value for v in values) / n
        assert below - 0.01 <= r.q <= at_most + 0.01


def test_approximate_distinct_fens_within_five_percent(spark):
    got = {r.tournament_id: r.n_fens for r in
           position_analysis.approx_distinct_fens(spark, tables(SF)).collect()}
    exact = dict(duck(tables(SF)).execute(
        "SELECT tournament_id, count(DISTINCT fen) FROM positions GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_forest_accuracy_on_test_rows_beats_majority(spark, compare):
    scored = outcome_models.predict_outcomes(spark, tables(SF))
    test = outcome_models.split_rows(spark, tables(SF))[1].select("position_id", "label")
    j = scored.join(test, "position_id")
    acc = j.where(F.col("prediction") == F.col("label")).count() / j.count()
    shares = [r["count"] for r in test.groupBy("label").count().collect()]
    assert acc > max(shares) / sum(shares)


def test_each_split_beats_its_majority_class(spark, compare):
    rows = outcome_models.split_leakage_check(spark, tables(SF)).collect()
    table = outcome_models.modelling_table(spark, tables(SF))
    for r in rows:
        test = table.where(F.col(r.split) == "test")
        shares = [x["count"] for x in test.groupBy("label").count().collect()]
        assert r.n_test == sum(shares)
        assert r.accuracy > max(shares) / sum(shares)


def test_distribution_report_writes_every_figure_table(spark):
    from gambit.plans import figures

    index = {r.figure: r for r in figures.distribution_report(spark, tables("sf0.001")).collect()}
    assert set(index) == {"histogram", "kde", "scatter_density", "pair_grid", "box_stats",
                          "violin_density", "class_counts"}
    hist = spark.read.parquet(index["histogram"].path)
    direct = figures.feature_histograms(spark, tables("sf0.001"))
    assert sorted(map(tuple, hist.collect())) == sorted(map(tuple, direct.collect()))
    assert index["histogram"].n_rows == 200


def test_training_rows_are_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(models, "TASK_ROWS", 100)
    rows = spark.range(0, 1000, 1, 1)
    dealt = models.spread_rows(rows)
    assert max(r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()) <= 120
    assert sorted(r.id for r in dealt.collect()) == list(range(1000))
    assert models.spread_rows(rows.limit(100)).groupBy(F.spark_partition_id()).count().count() == 1
