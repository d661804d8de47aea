"""Jobs that clean and profile the position table, and split or sample it."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gambit.functions.chess import FEATURES, TARGET
from gambit.operators import prepare, profile, sampling
from gambit.session import run_dir, written
from gambit.sources.tables import distinct_positions, positions, write_csv

log = logging.getLogger(__name__)

PROFILE_COLUMNS = ["Ply", "GamePly", "HasCastled", "Eval", "Result"]
SUMMARY_COLUMNS = PROFILE_COLUMNS + ["engine_depth"]
TEXT_COLUMNS = ["Eval", "fen", "side_to_move"]


def positions_as_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five position columns as doubles; text that is not a number becomes null."""
    df = positions(spark, tables_dir)
    return prepare.cast_double(df.select("position_id", *PROFILE_COLUMNS), PROFILE_COLUMNS)


def positions_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every numeric column with null and NaN replaced by 0; text stays as is."""
    return prepare.fill_missing(positions(spark, tables_dir), 0)


def positions_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position row with its class label (null for an unknown result)."""
    df = positions(spark, tables_dir).select("position_id", TARGET)
    return prepare.encode_label(df, TARGET)


def position_feature_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per position with its four features as a list, missing as 0."""
    df = distinct_positions(positions(spark, tables_dir).select("position_id", *FEATURES))
    df = prepare.cast_double(df, FEATURES)
    return df.select("position_id", prepare.feature_array(FEATURES).alias("features"))


def position_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct positions in the table."""
    return profile.row_count(positions(spark, tables_dir))


def position_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each position column as a double."""
    return profile.summary_stats(positions(spark, tables_dir), SUMMARY_COLUMNS)


def position_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in every column of the raw table."""
    return profile.null_counts(positions(spark, tables_dir))


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the four features."""
    return profile.pairwise_corr(positions(spark, tables_dir), FEATURES)


def result_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw result with its encoded label and row count."""
    return profile.distinct_labels(positions(spark, tables_dir), TARGET)


def result_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions per game result and their share."""
    df = distinct_positions(positions(spark, tables_dir).select("position_id", TARGET))
    return profile.class_counts(df, TARGET)


def profile_positions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Profile the five position columns before and after filling, and save the
    summary, missing-value counts and feature correlations as CSV folders."""
    out = out or run_dir(spark, "profile_positions")
    raw = positions(spark, tables_dir).select("position_id", *PROFILE_COLUMNS)
    summary = profile.missing_profile(raw, PROFILE_COLUMNS)
    summary.write.mode("overwrite").parquet(f"{out}/summary_table")
    summary = spark.read.parquet(f"{out}/summary_table")
    write_csv(summary.select("column_name", "n", "mean", "stddev", "min", "max"),
              f"{out}/summary")
    write_csv(summary.select("column_name", "n_missing"), f"{out}/missing")
    write_csv(profile.pairwise_corr(raw, FEATURES), f"{out}/correlations")
    return summary


def profile_after_filling(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Profile the five position columns after missing values were filled with 0,
    and save the summary and the correlations as CSV folders."""
    out = out or run_dir(spark, "profile_after_filling")
    found = written(profile.filled_profile(positions(spark, tables_dir).select(*PROFILE_COLUMNS), PROFILE_COLUMNS, FEATURES))
    write_csv(found.where("other_column is null").drop("other_column"), f"{out}/summary")
    write_csv(found.where("other_column is not null").drop("statistic"), f"{out}/correlations")
    return found


def text_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of the raw text columns of the positions, before any cast."""
    return profile.text_summary(positions(spark, tables_dir), TEXT_COLUMNS)


def clean_positions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the modelling table and report dropped and filled counts.

    The counts are collected with an ``Observation`` while the table is
    written, so the report costs no extra pass. The report is saved as JSON
    next to the table.
    """
    out = out or run_dir(spark, "clean_positions")
    obs = Observation("clean_positions")
    clean = prepare.clean_positions_frame(positions(spark, tables_dir), FEATURES, obs)
    clean.write.mode("overwrite").parquet(f"{out}/table")
    stats = obs.get
    report = {"rows_in": stats["rows_in"], "dropped_result": stats["dropped_result"],
              "filled_values": stats["filled_values"]}
    with open_text(spark, f"{out}/report.json") as fh:
        fh.write(json.dumps(report))
    log.info("clean_positions: %s", report)
    return spark.read.parquet(f"{out}/table")


def open_text(spark: SparkSession, path: str):
    """Open a small text file for writing through Hadoop's file system, so any
    shared file system the cluster uses works."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return _HadoopText(fs.create(jpath, True))


class _HadoopText:
    def __init__(self, stream):
        self.stream = stream

    def write(self, text: str) -> None:
        self.stream.write(bytearray(text.encode("utf-8")))

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self.stream.close()


def sample_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 10,000 position rows drawn uniformly without replacement, seed 1234."""
    df = positions(spark, tables_dir).select("position_id", "game_id", "Ply", "GamePly",
                                             "HasCastled", "Eval", TARGET)
    return sampling.sample_to_size(df, 10_000, 1234)


def split_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or test side of each position from a hash of its id."""
    df = distinct_positions(positions(spark, tables_dir).select("position_id"))
    return sampling.keyed_split(df, "position_id", 0.8, 1234)


def split_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or test side of each position from a hash of its game id, so
    a game never has positions on both sides."""
    df = distinct_positions(positions(spark, tables_dir).select("position_id", "game_id"))
    return sampling.keyed_split(df, "game_id", 0.8, 1234)


def sample_per_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 1,000 positions of each game result."""
    df = distinct_positions(positions(spark, tables_dir).select("position_id", TARGET))
    df = df.where(F.col(TARGET).isin(0.0, 0.5, 1.0))
    return sampling.stratified_sample(df, TARGET, "position_id", 1000, 1234)


# Reference SQL (DuckDB, tables as views) for the jobs above.
EVAL_AS_DOUBLE_SQL = ("TRY_CAST(CASE WHEN regexp_full_match(trim(Eval), '[+-]?[0-9]+(\\.[0-9]+)?') "
                      "THEN trim(Eval) END AS DOUBLE)")
DISTINCT_POSITIONS_SQL = ("(SELECT * FROM positions "
                          "QUALIFY row_number() OVER (PARTITION BY position_id) = 1)")
_DOUBLES_SQL = (f"SELECT Ply::DOUBLE AS Ply, GamePly::DOUBLE AS GamePly, "
                f"HasCastled::DOUBLE AS HasCastled, {EVAL_AS_DOUBLE_SQL} AS Eval, Result, "
                f"engine_depth::DOUBLE AS engine_depth FROM positions")

ROW_COUNT_SQL = ("SELECT count(*)::BIGINT AS n_rows, count(DISTINCT position_id)::BIGINT "
                 "AS n_positions FROM positions")

POSITION_SUMMARY_SQL = f"WITH d AS ({_DOUBLES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max FROM d"
    for c in SUMMARY_COLUMNS)

POSITION_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS n_null "
    f"FROM positions"
    for c in ["position_id", "game_id", "tournament_id", "Ply", "GamePly", "HasCastled", "Eval",
              "Result", "fen", "side_to_move", "engine_depth", "analysed_at"])

FEATURE_CORRELATIONS_SQL = f"WITH d AS ({_DOUBLES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{a}' AS column1, '{b}' AS column2, "
    f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS correlation FROM d"
    for a in FEATURES for b in FEATURES if a != b)

RESULT_LABEL_AUDIT_SQL = ("SELECT Result, CASE WHEN Result = 0.0 THEN 0 WHEN Result = 0.5 THEN 1 "
                          "WHEN Result = 1.0 THEN 2 END::INT AS label, count(*)::BIGINT AS n "
                          "FROM positions GROUP BY Result")

RESULT_COUNTS_SQL = (f"SELECT Result, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () "
                     f"AS share FROM {DISTINCT_POSITIONS_SQL} GROUP BY Result")

POSITIONS_AS_DOUBLE_SQL = (f"SELECT position_id, Ply::DOUBLE AS Ply, GamePly::DOUBLE AS GamePly, "
                           f"HasCastled::DOUBLE AS HasCastled, {EVAL_AS_DOUBLE_SQL} AS Eval, "
                           f"Result FROM positions")

POSITIONS_LABELLED_SQL = ("SELECT position_id, Result, CASE WHEN Result = 0.0 THEN 0 "
                          "WHEN Result = 0.5 THEN 1 WHEN Result = 1.0 THEN 2 END::INT AS label "
                          "FROM positions")

POSITIONS_FILLED_SQL = (
    "SELECT position_id, coalesce(game_id, 0) AS game_id, "
    "coalesce(tournament_id, 0) AS tournament_id, coalesce(Ply, 0) AS Ply, "
    "coalesce(GamePly, 0) AS GamePly, coalesce(HasCastled, 0) AS HasCastled, Eval, "
    "CASE WHEN Result IS NULL OR isnan(Result) THEN 0.0 ELSE Result END AS Result, fen, "
    "side_to_move, coalesce(engine_depth, 0) AS engine_depth, analysed_at FROM positions")

POSITION_FEATURE_LISTS_SQL = (
    f"SELECT position_id, [coalesce(Ply::DOUBLE, 0), coalesce(GamePly::DOUBLE, 0), "
    f"coalesce(HasCastled::DOUBLE, 0), coalesce({EVAL_AS_DOUBLE_SQL}, 0)] AS features "
    f"FROM {DISTINCT_POSITIONS_SQL}")

CLEAN_POSITIONS_SQL = (
    f"SELECT position_id, game_id, coalesce(Ply::DOUBLE, 0) AS Ply, "
    f"coalesce(GamePly::DOUBLE, 0) AS GamePly, coalesce(HasCastled::DOUBLE, 0) AS HasCastled, "
    f"coalesce({EVAL_AS_DOUBLE_SQL}, 0) AS Eval, Result, (Result * 2)::INT AS label "
    f"FROM {DISTINCT_POSITIONS_SQL} WHERE Result IN (0.0, 0.5, 1.0)")

SPLIT_BY_POSITION_SQL = (
    f"SELECT position_id, CASE WHEN substr(md5('1234:' || position_id::VARCHAR), 1, 8) "
    f"< 'cccccccc' THEN 'train' ELSE 'test' END AS side FROM {DISTINCT_POSITIONS_SQL}")

SPLIT_BY_GAME_SQL = (
    f"SELECT position_id, game_id, CASE WHEN game_id IS NOT NULL AND "
    f"substr(md5('1234:' || game_id::VARCHAR), 1, 8) < 'cccccccc' THEN 'train' ELSE 'test' END "
    f"AS side FROM {DISTINCT_POSITIONS_SQL}")

PROFILE_POSITIONS_SQL = (
    f"WITH d AS ({_DOUBLES_SQL}) " + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}) AS mean, "
        f"stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max, "
        f"(count(*) - count({c}))::BIGINT AS n_missing, count(*)::BIGINT AS n_after_fill, "
        f"avg(coalesce({c}, 0)) AS mean_after_fill FROM d" for c in PROFILE_COLUMNS))

PROFILE_AFTER_FILLING_SQL = (
    "WITH d AS (SELECT " + ", ".join(
        f"CASE WHEN {x} IS NULL OR isnan({x}) THEN 0 ELSE {x} END AS {c}" for c, x in
        ((c, EVAL_AS_DOUBLE_SQL if c == "Eval" else f"{c}::DOUBLE") for c in PROFILE_COLUMNS)) + " FROM positions) "
    + " UNION ALL ".join(
        f"SELECT '{label}' AS statistic, '{c}' AS column_name, NULL AS other_column, {f}({c})::DOUBLE AS value FROM d"
        for c in PROFILE_COLUMNS
        for label, f in (("count", "count"), ("mean", "avg"), ("stddev", "stddev_samp"), ("min", "min"), ("max", "max")))
    + " UNION ALL " + " UNION ALL ".join(
        f"SELECT 'correlation', '{a}', '{b}', CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END FROM d"
        for a in FEATURES for b in FEATURES if a != b))

TEXT_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, min({c}) AS min_text, max({c}) AS max_text, "
    f"count({x})::BIGINT AS n_numeric, avg({x}) AS mean, stddev_samp({x}) AS stddev FROM positions"
    for c, x in ((c, EVAL_AS_DOUBLE_SQL.replace("Eval", c)) for c in TEXT_COLUMNS))


def feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position id and the four raw feature columns (a pruned scan)."""
    return positions(spark, tables_dir).select("position_id", *FEATURES)


PROFILE_CSV_SCHEMA = "column_name string, n_null bigint"


def save_profile_csv(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Save the summary, null-count and correlation tables as CSV folders with
    a header; returns the null counts read back with an explicit schema."""
    from gambit.sources.tables import read_csv

    out = out or run_dir(spark, "profile_csv")
    raw = positions(spark, tables_dir)
    write_csv(profile.summary_stats(raw, SUMMARY_COLUMNS), f"{out}/summary")
    write_csv(profile.null_counts(raw), f"{out}/null_counts")
    write_csv(profile.pairwise_corr(raw, FEATURES), f"{out}/correlations")
    return read_csv(spark, f"{out}/null_counts", PROFILE_CSV_SCHEMA)

FEATURE_COLUMNS_SQL = "SELECT position_id, Ply, GamePly, HasCastled, Eval FROM positions"
