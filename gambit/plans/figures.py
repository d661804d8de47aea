"""Jobs that build the tables behind the project's figures, over the whole
position table: histograms, densities, joint counts, boxes and violins."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.chess import FEATURES, TARGET
from gambit.operators import distributions as dist
from gambit.operators.count_table import add_counts, column_counts, count_pairs, read_counts
from gambit.operators.profile import class_counts
from gambit.session import run_dir, written
from gambit.sources.tables import positions

BOX_COLUMNS = ["Ply", "Eval"]


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positions(spark, tables_dir).select("position_id", *FEATURES, TARGET)


def feature_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty equal-width bins of each feature, empty bins included."""
    return dist.histogram(_features(spark, tables_dir), FEATURES, bins=50)


def feature_densities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian density of each feature on 200 points from its min to its max."""
    return dist.kde(_features(spark, tables_dir), FEATURES, points=200, cut=0.0)


def ply_eval_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ply against engine score per game result, on a shared 50 by 50 grid."""
    return dist.scatter_density(_features(spark, tables_dir), "Ply", "Eval", TARGET, bins=50)


def feature_pair_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint counts of every ordered pair of the four features on 20 bins."""
    return dist.pair_grid(_features(spark, tables_dir), FEATURES, bins=20)


def box_stats_by_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of Ply and Eval per game result."""
    return dist.box_stats(_features(spark, tables_dir), BOX_COLUMNS, TARGET)


def box_outliers_by_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions whose Ply or Eval lies outside the whiskers of their result."""
    return dist.box_outliers(_features(spark, tables_dir), BOX_COLUMNS, TARGET)


def violins_by_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density of Eval and Ply per game result, reaching two bandwidths past the data."""
    return dist.violin_density(_features(spark, tables_dir), ["Eval", "Ply"], TARGET,
                               points=100, cut=2.0)


def figure_count_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Counts of positions per pair of features, result and values, written as a table.

    Any figure can be drawn from it at any bin width. Counts of new positions
    are added with ``count_table.add_counts``, which reads the new ones only.
    """
    path = path or run_dir(spark, "figure_count_table")
    add_counts(count_pairs(positions(spark, tables_dir), FEATURES, TARGET), path, "first")
    return read_counts(spark, path, TARGET)


def figures_from_counts(table: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """How to draw every figure of the position features from their count table alone."""
    by_result = written(column_counts(table, FEATURES, TARGET))
    overall = written(by_result.groupBy("column_name", "x").agg(F.sum("cnt").alias("cnt")))
    boxed = by_result.where(F.col("column_name").isin(BOX_COLUMNS))
    ply_eval = table.where("x_column = 'Ply' and y_column = 'Eval'")
    return {
        "histogram": lambda: dist.histogram_of_counts(overall, bins=50),
        "kde": lambda: dist.density_of_counts(overall, ["column_name"], points=200, cut=0.0),
        "scatter_density": lambda: dist.scatter_of_counts(
            ply_eval.select(TARGET, F.col("x").alias("vx"), F.col("y").alias("vy"), F.col("n").alias("cnt")), TARGET, bins=50),
        "pair_grid": lambda: dist.pair_grid_of_counts(overall, table.withColumnRenamed("n", "cnt"), FEATURES, bins=20),
        "box_stats": lambda: dist.box_stats_of_counts(boxed, TARGET),
        "violin_density": lambda: dist.density_of_counts(boxed, [TARGET, "column_name"], points=100, cut=2.0),
    }


def distribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure table in one job, written under the output folder.

    Positions are scanned once, into one row per position with its number of
    copies. From these come the class counts, in which a position counts once,
    and the count table, in which every row counts; the other figures are drawn
    from the count table. Returns an index: one row per figure with its row
    count and folder.
    """
    base = run_dir(spark, "distribution_report")
    feats = _features(spark, tables_dir)
    once = written(feats.groupBy(*feats.columns).agg(F.count("*").alias("copies")))
    add_counts(count_pairs(once, FEATURES, TARGET, F.col("copies")), f"{base}/counts", "first")
    builders = figures_from_counts(read_counts(spark, f"{base}/counts", TARGET)) | {"class_counts": lambda: class_counts(once)}

    def write(item):
        name, build = item
        path = f"{base}/{name}"
        build().write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), path

    # The figure tables are independent; submitting them from a few threads
    # lets their small jobs share the cluster instead of queueing.
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(write, builders.items()))
    return spark.createDataFrame(rows, "figure string, n_rows bigint, path string")


# Reference SQL (DuckDB, tables as views) for the jobs above.
_EVAL_SQL = ("TRY_CAST(CASE WHEN regexp_full_match(trim(Eval), '[+-]?[0-9]+(\\.[0-9]+)?') "
             "THEN trim(Eval) END AS DOUBLE)")
_FEATURE_VALUES_SQL = (
    f"d AS (SELECT position_id, Result, Ply::DOUBLE AS Ply, GamePly::DOUBLE AS GamePly, "
    f"HasCastled::DOUBLE AS HasCastled, {_EVAL_SQL} AS Eval FROM positions)")


def _long_sql(cols: list[str], by: bool = False) -> str:
    key = "position_id, Result, " if by else ""
    parts = " UNION ALL ".join(f"SELECT {key}'{c}' AS c, {c} AS x FROM d" for c in cols)
    return (f"{_FEATURE_VALUES_SQL}, l AS ({parts}), "
            f"f AS (SELECT * FROM l WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))")


FEATURE_HISTOGRAMS_SQL = (
    f"WITH {_long_sql(FEATURES)}, "
    "s AS (SELECT c, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0, "
    "CASE WHEN min(x) = max(x) THEN min(x) + 0.5 ELSE max(x) END AS hi0 FROM f GROUP BY c), "
    "b AS (SELECT f.c, least(floor((x - lo0) * 50 / (hi0 - lo0)), 49)::INT AS bin, "
    "count(*) AS n FROM f JOIN s USING (c) GROUP BY ALL), "
    "g AS (SELECT c, lo0, hi0, unnest(range(50))::INT AS bin FROM s) "
    "SELECT g.c AS column_name, g.bin, lo0 + bin * (hi0 - lo0) / 50 AS lo, "
    "lo0 + (bin + 1) * (hi0 - lo0) / 50 AS hi, coalesce(n, 0)::BIGINT AS n "
    "FROM g LEFT JOIN b USING (c, bin)")

FEATURE_DENSITIES_SQL = (
    f"WITH {_long_sql(FEATURES)}, "
    "s AS (SELECT c, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx FROM f "
    "GROUP BY c HAVING count(*) >= 2 AND stddev_samp(x) > 0), "
    "g AS (SELECT c, n, sd * pow(n, -0.2) AS h, mn, mx, unnest(range(200)) AS point FROM s), "
    "g2 AS (SELECT *, mn + point * (mx - mn) / 199 AS gx FROM g) "
    "SELECT g2.c AS column_name, point::INT AS point, gx AS x, "
    "sum(exp(-0.5 * ((gx - x) / h) ^ 2)) / (n * h * sqrt(2 * pi())) AS density "
    "FROM g2 JOIN f USING (c) GROUP BY g2.c, point, gx, n, h")

VIOLINS_BY_RESULT_SQL = (
    f"WITH {_long_sql(['Eval', 'Ply'], by=True)}, "
    "s AS (SELECT Result, c, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx "
    "FROM f GROUP BY Result, c HAVING count(*) >= 2 AND stddev_samp(x) > 0), "
    "g AS (SELECT Result, c, n, sd * pow(n, -0.2) AS h, mn, mx, unnest(range(100)) AS point "
    "FROM s), "
    "g2 AS (SELECT *, (mn - 2 * h) + point * ((mx + 2 * h) - (mn - 2 * h)) / 99 AS gx FROM g) "
    "SELECT g2.Result, g2.c AS column_name, point::INT AS point, gx AS x, "
    "sum(exp(-0.5 * ((gx - x) / h) ^ 2)) / (n * h * sqrt(2 * pi())) AS density "
    "FROM g2 JOIN f ON f.c = g2.c AND f.Result IS NOT DISTINCT FROM g2.Result "
    "GROUP BY g2.Result, g2.c, point, gx, n, h")

PLY_EVAL_SCATTER_SQL = (
    f"WITH {_FEATURE_VALUES_SQL}, t AS (SELECT Result, Ply AS x, Eval AS y FROM d "
    "WHERE Ply IS NOT NULL AND Eval IS NOT NULL), "
    "s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xlo, "
    "CASE WHEN min(x) = max(x) THEN min(x) + 0.5 ELSE max(x) END AS xhi, "
    "CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS ylo, "
    "CASE WHEN min(y) = max(y) THEN min(y) + 0.5 ELSE max(y) END AS yhi FROM t), "
    "b AS (SELECT Result, least(floor((x - xlo) * 50 / (xhi - xlo)), 49)::INT AS x_bin, "
    "least(floor((y - ylo) * 50 / (yhi - ylo)), 49)::INT AS y_bin, xlo, xhi, ylo, yhi "
    "FROM t, s) "
    "SELECT Result, x_bin, y_bin, xlo + (x_bin + 0.5) * (xhi - xlo) / 50 AS x_mid, "
    "ylo + (y_bin + 0.5) * (yhi - ylo) / 50 AS y_mid, count(*)::BIGINT AS n FROM b GROUP BY ALL")


def _pair_grid_sql(cols: list[str], bins: int = 20) -> str:
    ranges = ", ".join(
        f"CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS {c}_lo, "
        f"CASE WHEN min({c}) = max({c}) THEN min({c}) + 0.5 ELSE max({c}) END AS {c}_hi"
        for c in cols)
    binned = ", ".join(
        f"CASE WHEN {c} IS NOT NULL THEN least(floor(({c} - {c}_lo) * {bins} / "
        f"({c}_hi - {c}_lo)), {bins - 1}) END::INT AS {c}_b, "
        f"{c}_lo, {c}_hi" for c in cols)
    pairs = " UNION ALL ".join(
        f"SELECT '{a}' AS x_column, '{b}' AS y_column, {a}_b AS x_bin, {b}_b AS y_bin, "
        f"{a}_lo + ({a}_b + 0.5) * ({a}_hi - {a}_lo) / {bins} AS x_mid, "
        f"{b}_lo + ({b}_b + 0.5) * ({b}_hi - {b}_lo) / {bins} AS y_mid FROM b "
        f"WHERE {a}_b IS NOT NULL AND {b}_b IS NOT NULL" for a in cols for b in cols)
    return (f"WITH {_FEATURE_VALUES_SQL}, s AS (SELECT {ranges} FROM d), "
            f"b AS (SELECT {binned} FROM d, s), p AS ({pairs}) "
            f"SELECT x_column, y_column, x_bin, y_bin, x_mid, y_mid, count(*)::BIGINT AS n "
            f"FROM p GROUP BY ALL")


FEATURE_PAIR_GRID_SQL = _pair_grid_sql(FEATURES)

_BOX_SQL = (
    f"WITH {_long_sql(BOX_COLUMNS, by=True)}, "
    "q AS (SELECT Result, c, count(*) AS n, quantile_cont(x, 0.25) AS q1, "
    "quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM f GROUP BY Result, c), "
    "w AS (SELECT q.Result, q.c, n, q1, median, q3, "
    "least(min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_lo, "
    "greatest(max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_hi "
    "FROM q JOIN f ON f.c = q.c AND f.Result IS NOT DISTINCT FROM q.Result "
    "GROUP BY q.Result, q.c, n, q1, median, q3)")

BOX_STATS_BY_RESULT_SQL = (
    f"{_BOX_SQL} SELECT w.Result, w.c AS column_name, n::BIGINT AS n, q1, median, q3, "
    "whisker_lo, whisker_hi, "
    "(count(*) FILTER (WHERE x < whisker_lo OR x > whisker_hi))::BIGINT AS n_outliers "
    "FROM w JOIN f ON f.c = w.c AND f.Result IS NOT DISTINCT FROM w.Result "
    "GROUP BY w.Result, w.c, n, q1, median, q3, whisker_lo, whisker_hi")

BOX_OUTLIERS_BY_RESULT_SQL = (
    f"{_BOX_SQL} SELECT f.Result, f.c AS column_name, position_id, x AS value "
    "FROM w JOIN f ON f.c = w.c AND f.Result IS NOT DISTINCT FROM w.Result "
    "WHERE x < whisker_lo OR x > whisker_hi")

FIGURE_COUNT_TABLE_SQL = (
    f"WITH {_FEATURE_VALUES_SQL}, p AS (" + " UNION ALL ".join(
        f"SELECT '{a}' AS x_column, '{b}' AS y_column, Result, {a} AS x, {b} AS y FROM d" for a, b in combinations(FEATURES, 2))
    + ") SELECT *, count(*)::BIGINT AS n FROM p GROUP BY ALL")
