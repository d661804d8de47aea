"""Model jobs against their laws and quality bars, and what they write."""
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gambit.operators import models
from gambit.plans import csv_models, model_studies, outcome_models
from tests.conftest import tables

SF = "sf0.01"


def test_from_csv_lines_to_model_scores(spark, scratch):
    rows = csv_models.csv_to_model_scores(spark, tables(SF), out=scratch).collect()
    examples = spark.read.parquet(f"{scratch}/examples")
    shares = [r["count"] for r in examples.where("side = 'test'").groupBy("label").count().collect()]
    scores = {(r.model, r.metric): r.value for r in rows}
    assert len(rows) == 12 and {r.n_test for r in rows} == {sum(shares)}
    assert {r.n_train for r in rows} == {examples.count() - sum(shares)}
    for kind in models.MODEL_KINDS:
        assert scores[kind, "accuracy"] > max(shares) / sum(shares)
        assert scores[kind, "weighted_recall"] == pytest.approx(scores[kind, "accuracy"])
        assert PipelineModel.load(f"{scratch}/models/{kind}").stages
    read = lambda name: spark.read.option("header", True).csv(f"{scratch}/{name}")
    assert read("confusion").agg(F.sum("n")).first()[0] == 3 * sum(shares)
    assert read("summary").count() == read("missing").count() == 5 and read("correlations").count() == 12
    assert read("importances").agg(F.sum("importance")).first()[0] == pytest.approx(1)
    assert spark.read.parquet(f"{scratch}/quarantine").where("line is not null").count() > 0


def test_csv_lines_without_examples_give_no_scores(spark, scratch):
    # Made-up landed file with a header and one malformed line.
    lines = [("a.csv", 1, "Ply,GamePly,HasCastled,Eval,Result"), ("a.csv", 2, "1,2")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{scratch}/csv_lines.parquet")
    assert csv_models.csv_to_model_scores(spark, scratch, out=f"{scratch}/out").count() == 0


def test_forest_depth_is_chosen_over_whole_games(spark, scratch):
    rows = model_studies.tune_outcome_forest(spark, tables(SF), out=scratch).collect()
    train, _ = outcome_models.split_rows(spark, tables(SF), "by_game")
    folds = train.select("game_id", model_studies.fold_of_game().alias("fold")).distinct()
    assert folds.count() == folds.select("game_id").distinct().count()
    assert len(rows) == 9 and all(r.n_train + r.n_valid == train.count() for r in rows)
    mean = {d: sum(r.accuracy for r in rows if r.max_depth == d) for d in model_studies.FOREST_DEPTHS}
    assert {r.max_depth for r in rows if r.chosen} == {max(mean, key=lambda d: (mean[d], -d))}
    assert PipelineModel.load(f"{scratch}/model").stages
    assert spark.read.option("header", True).csv(f"{scratch}/test_accuracy").count() == 1


def test_forests_of_many_rows_are_fitted_on_weighted_examples(spark, scratch, monkeypatch):
    monkeypatch.setattr(models, "SINGLE_ROWS", 2000)
    seen = []
    monkeypatch.setattr(models, "written", lambda rows: seen.append(rows.cache()) or rows)
    # Made-up rows: one feature of two values, the second rare, one constant and one of many values.
    rows = spark.range(60_000).selectExpr("cast(id % 100 = 7 as double) a", "5D b", "cast(hash(id) as double) c").selectExpr(
        "*", "if(a = 1, 2, cast(c > 0 as int)) label")
    forests = models.fit_forests(rows, [{"maxDepth": 3}, {"maxDepth": 5}], ["a", "b", "c"])
    assert seen[0].agg(F.sum("weight")).first()[0] == pytest.approx(60_000)
    assert seen[0].count() <= 2000 + 3 * models.BINS and len(seen) == 1
    models.save_model(forests[1], f"{scratch}/model")
    named = {"shallow": forests[0], "deep": forests[1], "loaded": models.load_model(f"{scratch}/model")}
    right = models.predict_each(named, rows, ["label"]).groupBy("model").agg(F.avg((F.col("prediction") == F.col("label")).cast("int")))
    shares = dict(right.collect())
    assert len(shares) == 3 and min(shares.values()) > 0.97
    # Counted rows score the same, but there are few of them.
    assert models.count_alike(named, rows)[1].count() <= 3 * models.BINS
    counted = model_studies._accuracies(named, rows)
    assert {k: n for k, (n, _) in counted.items()} == dict.fromkeys(named, 60_000)
    assert {k: a for k, (_, a) in counted.items()} == pytest.approx(shares)


def test_backtest_trains_on_earlier_years_only(spark, monkeypatch):
    seen = []
    fit = model_studies._fit_forest
    monkeypatch.setattr(model_studies, "_fit_forest", lambda train, *a, **b: seen.append(train.agg(F.max("year")).first()[0]) or fit(train, *a, **b))
    rows = model_studies.yearly_backtest(spark, tables(SF)).collect()
    assert rows and all(last < r.test_year for last, r in zip(seen, rows))
    assert all(r.accuracy > r.majority_share for r in rows if r.n_train > 7000)
    for a, b in zip(rows, rows[1:]):
        assert b.n_train == a.n_train + a.n_test


def test_balanced_forest_finds_more_draws(spark, scratch):
    rows = {(r.weighting, r.label): r for r in model_studies.balanced_outcome_model(spark, tables(SF), out=scratch).collect()}
    assert rows["balanced", 1].recall > rows["none", 1].recall
    for label in (0, 1, 2):
        assert rows["balanced", label].support == rows["none", label].support
    assert PipelineModel.load(f"{scratch}/model").stages


def test_engine_scores_matter_and_probabilities_hold(spark):
    change = {r.left_out: r.accuracy_change for r in model_studies.feature_ablation(spark, tables(SF)).collect()}
    assert change["none"] == 0 and change["Eval"] < 0 and len(change) == 5
    bins = model_studies.outcome_calibration(spark, tables(SF)).collect()
    n_test = outcome_models.split_rows(spark, tables(SF))[1].count()
    for label in (0, 1, 2):
        own = [r for r in bins if r.label == label]
        assert sum(r.n for r in own) == n_test
        assert sum(r.n * abs(r.mean_probability - r.actual_share) for r in own) / n_test <= 0.1
        assert all(r.bin / 10 <= r.mean_probability <= (r.bin + 1) / 10 for r in own)
