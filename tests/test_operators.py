"""Operators on small inputs built here, with hand-checked expected values."""
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gambit.plans import games
from gambit.operators import distributions as dist
from gambit.operators import evaluation, prepare, profile, sampling
from gambit.operators.common import rank_by_value, top_k_per_group


def test_fill_and_cast_keep_text_and_boolean_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "7", True), (None, float("nan"), None, None), (5, None, "#3", False)],
        "i int, x double, s string, b boolean")
    filled = prepare.fill_missing(df, 0).collect()
    assert [r.i for r in filled] == [1, 0, 5]
    assert [r.x for r in filled] == [1.0, 0.0, 0.0]
    assert [r.s for r in filled] == ["7", None, "#3"]
    assert [r.b for r in filled] == [True, None, False]
    cast = prepare.cast_double(df, ["s"]).collect()
    assert [r.s for r in cast] == [7.0, None, None]


def test_fill_twice_equals_once(spark):
    df = spark.createDataFrame([(None, float("nan"), "a")], "i int, x double, s string")
    once = prepare.fill_missing(df).collect()
    assert prepare.fill_missing(prepare.fill_missing(df)).collect() == once


def test_label_mapping_is_exact_equality(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (0.25,), (2.0,), (None,)], "Result double")
    assert [r.label for r in prepare.encode_label(df).collect()] == [0, 1, 2, None, None, None]


def test_correlation_drops_incomplete_pairs_and_never_raises(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0),
                                (4.0, None, 5.0)], "a double, b double, k double")
    got = {(r.column1, r.column2): r.correlation
           for r in profile.pairwise_corr(df, ["a", "b", "k"]).collect()}
    assert got[("a", "b")] == pytest.approx(1.0)
    assert got[("b", "a")] == pytest.approx(1.0)
    assert got[("a", "k")] is None and got[("k", "b")] is None
    assert len(got) == 6


def test_histogram_edges_and_counts(spark):
    df = spark.createDataFrame([(float(v),) for v in range(11)], "x double")
    rows = dist.histogram(df, ["x"], bins=5).orderBy("bin").collect()
    assert [r.n for r in rows] == [2, 2, 2, 2, 3]
    const = spark.createDataFrame([(3.0,), (3.0,), (3.0,)], "x double")
    rows = dist.histogram(const, ["x"], bins=2).orderBy("bin").collect()
    assert [(r.lo, r.hi, r.n) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 3)]


def test_box_whiskers_and_outliers(spark):
    df = spark.createDataFrame([(1, float(v)) for v in list(range(1, 10)) + [100]], "g int, x double")
    r = dist.box_stats(df, ["x"], "g").first()
    assert (r.q1, r.median, r.q3) == (3.25, 5.5, 7.75)
    assert (r.whisker_lo, r.whisker_hi, r.n_outliers) == (1.0, 9.0, 1)
    df = spark.createDataFrame([(1, 0.0), (1, 0.0), (1, 0.0), (1, 100.0)], "g int, x double")
    r = dist.box_stats(df, ["x"], "g").first()
    assert (r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi, r.n_outliers) == \
        (0.0, 0.0, 25.0, 0.0, 25.0, 1)


def test_null_group_is_its_own_box(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), (1.0, 10.0)], "g double, x double")
    rows = {r.g: r.median for r in dist.box_stats(df, ["x"], "g").collect()}
    assert rows == {None: 2.0, 1.0: 10.0}


def test_density_bandwidth_and_value(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,)], "x double")
    rows = dist.kde(df, ["x"], points=3).orderBy("point").collect()
    assert rows[1].x == pytest.approx(0.0)
    assert rows[1].density == pytest.approx(0.318156, abs=1e-6)


def test_density_integrates_to_one_on_wide_grid(spark):
    rnd = random.Random(7)
    df = spark.createDataFrame([(rnd.gauss(0, 3),) for _ in range(500)], "x double")
    rows = dist.kde(df, ["x"], points=400, cut=6).orderBy("point").collect()
    step = rows[1].x - rows[0].x
    assert sum(r.density for r in rows) * step == pytest.approx(1.0, abs=1e-3)


def test_exact_quantiles_match_numpy_with_many_fine_bins(spark):
    rnd = random.Random(3)
    data = [(g, rnd.lognormvariate(0, 2)) for g in range(5) for _ in range(rnd.randint(1, 300))]
    long = spark.createDataFrame(data, "g int, x double")
    vc = dist.value_counts(long, ["g"])
    got = {(r.g, r.q): r.value for r in dist.exact_quantiles(vc, ["g"], [0.1, 0.5, 0.9],
                                                             fine_bins=8).collect()}
    for g in range(5):
        xs = np.array([x for k, x in data if k == g])
        for q in (0.1, 0.5, 0.9):
            assert got[(g, q)] == pytest.approx(np.quantile(xs, q, method="linear"), rel=1e-12)


def test_pair_grid_cells_sum_to_pair_counts(spark):
    rnd = random.Random(5)
    rows = [(rnd.random(), None if rnd.random() < 0.2 else rnd.random() * 9, rnd.choice([0.0, 1.0]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    cells = dist.pair_grid(df, ["a", "b", "c"], bins=4)
    sums = {(r.x_column, r.y_column): r.n for r in
            cells.groupBy("x_column", "y_column").agg(F.sum("n").alias("n")).collect()}
    assert sums[("a", "a")] == 300
    assert sums[("a", "b")] == sums[("b", "a")] == sum(1 for r in rows if r[1] is not None)
    diag = cells.where("x_column = y_column and x_bin != y_bin").count()
    assert diag == 0


def test_metrics_with_a_class_never_predicted(spark):
    counts = {(0, 0): 3, (0, 2): 1, (1, 0): 1, (1, 2): 1, (2, 0): 2, (2, 2): 2}
    rows = [(float(k[0]), float(k[1])) for k, n in counts.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    got = {r.metric: r.value for r in evaluation.evaluate(df).collect()}
    assert got["accuracy"] == pytest.approx(0.5)
    assert got["weighted_precision"] == pytest.approx(0.4)
    assert got["weighted_recall"] == pytest.approx(0.5)
    assert got["weighted_f1"] == pytest.approx(0.44)
    cm = evaluation.confusion_matrix(df)
    assert cm.count() == 9 and cm.agg(F.sum("n")).first()[0] == 10


def test_per_class_metrics_match_brute_force_and_weighted_metrics(spark):
    # Made-up scores of two models over three classes; model b never predicts class 1.
    rng = random.Random(7)
    rows = [("a", float(rng.randrange(3)), float(rng.randrange(3))) for _ in range(200)]
    rows += [("b", float(rng.randrange(3)), float(rng.choice([0, 2]))) for _ in range(150)]
    df = spark.createDataFrame(rows, "model string, label double, prediction double")
    counts = evaluation.confusion_matrix(df, by=["model"], classes=[0, 1, 2])
    got = {(r.model, r["class"]): r for r in
           evaluation.per_class_metrics(counts, by=["model"]).collect()}
    assert len(got) == 6
    for (m, c), r in got.items():
        mine = [(lab, pred) for mm, lab, pred in rows if mm == m]
        tp = sum(1 for lab, pred in mine if lab == c and pred == c)
        actual = sum(1 for lab, _ in mine if lab == c)
        predicted = sum(1 for _, pred in mine if pred == c)
        assert (r.support, r.predicted) == (actual, predicted)
        assert r.precision == pytest.approx(tp / predicted if predicted else 0.0)
        assert r.recall == pytest.approx(tp / actual if actual else 0.0)
        assert r.f1 == pytest.approx(2 * tp / (actual + predicted) if actual + predicted else 0.0)
    weighted = {(r.model, r.metric): r.value
                for r in evaluation.evaluate(df, by=["model"]).collect()}
    for m in ["a", "b"]:
        n = sum(r.support for (mm, _), r in got.items() if mm == m)
        for col, metric in [("precision", "weighted_precision"), ("recall", "weighted_recall"),
                            ("f1", "weighted_f1")]:
            back = sum(r.support * r[col] for (mm, _), r in got.items() if mm == m) / n
            assert back == pytest.approx(weighted[(m, metric)])


def test_metrics_of_no_rows_are_null(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    assert all(r.value is None for r in evaluation.evaluate(df).collect())


def test_rank_shares_ties_and_skips(spark):
    df = spark.createDataFrame([(1, "a", 3.0), (1, "b", 3.0), (1, "c", 1.0), (2, "d", 0.5)],
                               "t int, p string, points double")
    got = {r.p: r.rank for r in rank_by_value(df, ["t"], "points").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 1}


def test_top_k_with_salting_equals_plain_sort(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice("XY"), i, rnd.randint(0, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 10, salts=16,
                          salt_key="id")
    got = sorted((r.g, r.pos, r.id) for r in got.collect())
    want = []
    for g in "XY":
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = sampling.keyed_split(df, "k").collect()
    b = sampling.keyed_split(df.repartition(7), "k").collect()
    assert sorted(a) == sorted(b)
    share = sum(r.side == "train" for r in a) / len(a)
    assert 0.75 < share < 0.85


def test_lower_case_maps_one_character_to_one(spark):
    df = spark.createDataFrame([("\u039d\u0399\u039a\u039f\u03a3",), ("\u0130a",)], "h string")
    assert [r.n for r in df.select(games.lower_each(F.col("h")).alias("n")).collect()] == ["\u03bd\u03b9\u03ba\u03bf\u03c3", "ia"]
