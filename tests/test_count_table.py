"""The count table holds all that the figures need, and grows by addition."""
import math
import random

from pyspark.sql import functions as F

from gambit.functions.chess import FEATURES, TARGET
from gambit.operators import count_table
from gambit.operators.distributions import kde
from gambit.plans import figures, game_context
from gambit.sources.tables import positions
from tests.conftest import duck, tables
from tests.rows import assert_same_rows, duck_rows, spark_rows

DIRECT = {"histogram": figures.feature_histograms, "kde": figures.feature_densities, "scatter_density": figures.ply_eval_scatter,
          "pair_grid": figures.feature_pair_grid, "box_stats": figures.box_stats_by_result, "violin_density": figures.violins_by_result}


def test_figures_from_counts_equal_figures_from_rows(spark):
    index = {r.figure: r.path for r in figures.distribution_report(spark, tables("sf0.001")).collect()}
    for name, job in DIRECT.items():
        want = job(spark, tables("sf0.001"))
        assert_same_rows(spark_rows(spark.read.parquet(index[name]).select(*want.columns)), spark_rows(want))


def test_new_rows_only_add_to_the_table(spark, scratch):
    rows = positions(spark, tables("sf0.001"))
    old, new = rows.where("Ply % 3 = 0"), rows.where("Ply % 3 <> 0 or Ply is null")
    for batch, part in (("old", old), ("new", new), ("new", new)):  # the last one is sent twice
        count_table.add_counts(count_table.count_pairs(part, FEATURES, TARGET), scratch, batch)
    got = count_table.read_counts(spark, scratch, TARGET)
    assert_same_rows(spark_rows(got), spark_rows(count_table.count_pairs(rows, FEATURES, TARGET).select(*got.columns)))


def test_shared_out_values_keep_the_density_within_its_bound(spark):
    rng = random.Random(4)
    values = [rng.gauss(0, 1) for _ in range(300)] + [rng.gauss(9, 0.1) for _ in range(100)] + [60.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (math.nan,)], "v double")
    exact = {r.point: r.density for r in kde(df, ["v"]).collect()}
    for steps in (1, 4, 16):
        near = {r.point: r.density for r in kde(df, ["v"], steps=steps).collect()}
        assert near.keys() == exact.keys()
        assert max(abs(near[p] - exact[p]) for p in exact) <= 0.55 / steps ** 2 * max(exact.values())


def test_one_repeated_value_has_no_density(spark):
    df = spark.range(3).select(F.lit(0.1).alias("v"))
    assert kde(df, ["v"]).count() == 0 and kde(df.limit(0), ["v"], steps=4).count() == 0


def test_move_quality_curves_are_near_the_exact_ones(spark):
    df = game_context.move_quality_density(spark, tables("sf0.001"))
    want = {(o, p): (x, d) for o, p, x, d in duck_rows(duck(tables("sf0.001")), game_context.MOVE_QUALITY_DENSITY_SQL, df.columns)}
    got = {(o, p): (x, d) for o, p, x, d in spark_rows(df)}
    assert got.keys() == want.keys() and len({o for o, _ in got}) == 3
    for (outcome, p), (x, d) in want.items():
        peak = max(v[1] for k, v in want.items() if k[0] == outcome)
        assert math.isclose(got[outcome, p][0], x, rel_tol=1e-9, abs_tol=1e-9) and abs(got[outcome, p][1] - d) <= 0.01 * peak
