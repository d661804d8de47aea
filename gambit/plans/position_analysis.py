"""Analyses of positions: engine-score forms, curves, material, duplicates,
joins with game headers and tournament skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gambit.functions.chess import (TARGET, encode_label, eval_form, eval_number,
                                    epoch_micros, has_valid_result, is_number_text, mate_in,
                                    month_start)
from gambit.operators.common import copies_by_key
from gambit.operators.profile import with_share
from gambit.sources.tables import (distinct_positions, games, one_row_per_key, positions,
                                   tournaments)


def _distinct(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return distinct_positions(positions(spark, tables_dir).select("position_id", *cols))


def eval_outcome_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White's mean score per 50-centipawn engine-score bucket, capped at +/-1000."""
    p = _distinct(spark, tables_dir, "Eval", TARGET)
    p = p.where(is_number_text("Eval") & has_valid_result(TARGET))
    bucket = F.least(F.greatest(F.floor(eval_number("Eval") / 50) * 50, F.lit(-1000)),
                     F.lit(1000)).cast("int")
    return p.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(TARGET).alias("mean_result"),
        F.avg((F.col(TARGET) == 0.5).cast("double")).alias("draw_share"))


def eval_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions per form of their engine-score text, with shares."""
    p = _distinct(spark, tables_dir, "Eval")
    return with_share(p.groupBy(eval_form("Eval").alias("form"))
                      .agg(F.count(F.lit(1)).alias("n")))


def mate_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions scored as a forced mate, with the signed moves to mate."""
    p = _distinct(spark, tables_dir, "game_id", "Ply", "Eval", TARGET)
    return p.select("position_id", "game_id", "Ply", mate_in("Eval").alias("mate_in"), TARGET) \
        .where(F.col("mate_in").isNotNull())


def eval_by_ply_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of the engine score per ten-ply stage and game result."""
    p = _distinct(spark, tables_dir, "Ply", "Eval", TARGET)
    p = p.where(F.col("Ply").isNotNull() & is_number_text("Eval") & has_valid_result(TARGET))
    bucket = (F.floor((F.col("Ply") - 1) / 10) * 10 + 1).cast("int")
    e = eval_number("Eval")
    return p.groupBy(TARGET, bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e).alias("mean_eval"),
        F.stddev_samp(e).alias("stddev_eval"))


def castling_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result shares of positions with and without castling."""
    p = _distinct(spark, tables_dir, "HasCastled", TARGET).where(has_valid_result(TARGET))
    return p.groupBy("HasCastled").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(TARGET) == 1.0).cast("double")).alias("white_win_share"),
        F.avg((F.col(TARGET) == 0.5).cast("double")).alias("draw_share"),
        F.avg(TARGET).alias("mean_result"))


def game_length_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions whose game is unknown or whose lengths disagree with the game header."""
    p = _distinct(spark, tables_dir, "game_id", "Ply", "GamePly")
    g = games(spark, tables_dir).select("game_id", "n_plies", F.lit(True).alias("known"))
    # Positions without a game id cannot match; keeping them out of the join
    # keeps their shared null key from piling into one shuffle partition.
    unknown = p.where(F.col("game_id").isNull()).select(
        "*", F.lit(None).cast("int").alias("n_plies"), F.lit(None).cast("boolean").alias("known"))
    j = p.where(F.col("game_id").isNotNull()).join(g, "game_id", "left").unionByName(unknown)
    issue = (F.when(F.col("known").isNull(), F.lit("no_game"))
             .when(F.col("GamePly").isNotNull() & (F.col("GamePly") != F.col("n_plies")),
                   F.lit("length_mismatch"))
             .when(F.col("Ply") > F.col("n_plies"), F.lit("ply_beyond_end")))
    return (j.select("position_id", "game_id", issue.alias("issue"), "GamePly", "n_plies")
            .where(F.col("issue").isNotNull()))


EVAL_SWING = 300


def eval_swings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves after which the engine score jumps by at least 300 centipawns.

    The window is per game, whose size is bounded by the game's length.
    """
    p = _distinct(spark, tables_dir, "game_id", "Ply", "Eval")
    p = p.where(F.col("game_id").isNotNull() & F.col("Ply").isNotNull() & is_number_text("Eval"))
    p = p.withColumn("eval", eval_number("Eval"))
    w = Window.partitionBy("game_id").orderBy("Ply", "position_id")
    p = p.withColumn("prev_eval", F.lag("eval").over(w))
    return (p.where(F.abs(F.col("eval") - F.col("prev_eval")) >= EVAL_SWING)
            .select("game_id", "position_id", "Ply", "prev_eval", "eval",
                    (F.col("eval") - F.col("prev_eval")).alias("swing")))


LATE_DAYS = 30


def late_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions analysed more than 30 days after their game, per month of play."""
    p = _distinct(spark, tables_dir, "game_id", "analysed_at")
    g = games(spark, tables_dir).select("game_id", "played_at")
    j = p.join(g, "game_id")
    delay_us = epoch_micros("analysed_at") - epoch_micros("played_at")
    day_us = 86_400 * 1_000_000
    return j.groupBy(month_start("played_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.count_if(delay_us > LATE_DAYS * day_us).alias("n_late"),
        F.max(F.floor(delay_us / day_us)).cast("int").alias("max_delay_days"))


def duplicate_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions stored more than once, with copy counts and whether the copies
    agree in every column (null equal to null)."""
    return copies_by_key(positions(spark, tables_dir), "position_id").select(
        "position_id", "copies", "identical")


def game_eval_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: positions, scored positions, mean and final engine score, result."""
    p = _distinct(spark, tables_dir, "game_id", "Ply", "Eval")
    e = eval_number("Eval")
    per = p.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_positions"), F.count(e).alias("n_scored"),
        F.avg(e).alias("mean_eval"),
        F.max(F.when(e.isNotNull(), F.struct(F.col("Ply"), F.col("position_id"), e.alias("e"))))
        .alias("last"))
    g = games(spark, tables_dir).select("game_id", "result")
    return (g.join(per, "game_id", "left")
            .select("game_id", F.coalesce(F.col("n_positions"), F.lit(0)).cast("bigint")
                    .alias("n_positions"),
                    F.coalesce(F.col("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"),
                    "mean_eval", F.col("last.e").alias("final_eval"), "result"))


def positions_per_tournament(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position rows per tournament (casual games as null) and their share."""
    p = positions(spark, tables_dir)
    per = with_share(p.groupBy("tournament_id").agg(F.count(F.lit(1)).alias("n")))
    t = tournaments(spark, tables_dir).select("tournament_id", "name")
    return per.join(t, "tournament_id", "left").select("tournament_id", "name", "n", "share")


# Piece letters and their material values (White upper case, Black lower case).
PIECE_VALUES = {"P": 1, "N": 3, "B": 3, "R": 5, "Q": 9, "K": 0}


def fen_material(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material of each side counted from the board part of the board string."""
    p = _distinct(spark, tables_dir, "fen").where(F.col("fen").isNotNull())
    board = F.substring_index(F.col("fen"), " ", 1)

    def count(letter: str):
        return F.length(board) - F.length(F.replace(board, F.lit(letter), F.lit("")))

    white = sum((count(k) * v for k, v in PIECE_VALUES.items()), F.lit(0))
    black = sum((count(k.lower()) * v for k, v in PIECE_VALUES.items()), F.lit(0))
    pieces = sum((count(k) + count(k.lower()) for k in PIECE_VALUES), F.lit(0))
    return p.select("position_id", white.cast("int").alias("white_material"),
                    black.cast("int").alias("black_material"),
                    (white - black).cast("int").alias("balance"),
                    pieces.cast("int").alias("n_pieces"))


def frequent_fens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty board strings found in the most positions.

    The final ordering is a global top-k (per-partition top 20, then a merge),
    not a full sort.
    """
    p = _distinct(spark, tables_dir, "fen", "game_id").where(F.col("fen").isNotNull())
    per = p.groupBy("fen").agg(F.count(F.lit(1)).alias("n"),
                               F.count_distinct("game_id").alias("n_games"))
    top = per.orderBy(F.col("n").desc(), F.col("fen").asc()).limit(20)
    w = Window.orderBy(F.col("n").desc(), F.col("fen").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "fen", "n", "n_games")


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_eval_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of the engine score (rank error at most 1e-4)."""
    p = _distinct(spark, tables_dir, "Eval").where(is_number_text("Eval"))
    qs = p.agg(F.percentile_approx(eval_number("Eval"), QUANTILES, 10_000).alias("v"))
    return qs.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"),
                                           F.col("v").alias("value"))))


def approx_distinct_fens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct board strings per tournament (HyperLogLog++, 1% rsd)."""
    p = positions(spark, tables_dir)
    return p.groupBy("tournament_id").agg(
        F.approx_count_distinct("fen", 0.01).cast("bigint").alias("n_fens"))


def label_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class shares of the label per calendar month of analysis."""
    p = _distinct(spark, tables_dir, "analysed_at", TARGET).where(has_valid_result(TARGET))
    per = p.groupBy(month_start("analysed_at").alias("month"),
                    encode_label(TARGET).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("month")))


def opening_eval_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine score per opening family (the letter of the ECO code) and
    ten-ply stage: positions, games, mean and spread of the score, the share
    of positions where White stands better, and White's mean result.

    Copies are whole rows, so keeping distinct projected rows is exact; the
    de-duplication combines copies map-side before its shuffle, and only the
    distinct rows, a few hundred per game at most, move on to the join with
    the game headers.
    """
    e = eval_number("Eval")
    p = (positions(spark, tables_dir)
         .where(F.col("game_id").isNotNull() & F.col("Ply").isNotNull() & e.isNotNull())
         .select("position_id", "game_id", "Ply", e.alias("e"), TARGET)
         .distinct())
    g = one_row_per_key(games(spark, tables_dir).select(
        "game_id", F.substring("eco", 1, 1).alias("opening_family")), "game_id")
    j = p.join(g, "game_id")
    stage = (F.floor((F.col("Ply") - 1) / 10) * 10 + 1).cast("int")
    valid = F.when(has_valid_result(TARGET), F.col(TARGET))
    return j.groupBy("opening_family", stage.alias("ply_bucket")).agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.countDistinct("game_id").alias("n_games"),
        F.avg("e").alias("mean_eval"), F.stddev_samp("e").alias("stddev_eval"),
        F.avg((F.col("e") > 0).cast("double")).alias("white_better_share"),
        F.avg(valid).alias("mean_result"))


# Reference SQL (DuckDB, tables as views) for the jobs above.
_EVAL_SQL = ("TRY_CAST(CASE WHEN regexp_full_match(trim(Eval), '[+-]?[0-9]+(\\.[0-9]+)?') "
             "THEN trim(Eval) END AS DOUBLE)")
_DISTINCT_SQL = ("(SELECT * FROM positions "
                 "QUALIFY row_number() OVER (PARTITION BY position_id) = 1)")
_VALID_SQL = "Result IN (0.0, 0.5, 1.0)"

EVAL_OUTCOME_CURVE_SQL = (
    f"SELECT least(greatest(floor({_EVAL_SQL} / 50) * 50, -1000), 1000)::INT AS bucket, "
    f"count(*)::BIGINT AS n, avg(Result) AS mean_result, avg((Result = 0.5)::INT) AS draw_share "
    f"FROM {_DISTINCT_SQL} WHERE {_EVAL_SQL} IS NOT NULL AND {_VALID_SQL} GROUP BY 1")

EVAL_PARSE_AUDIT_SQL = (
    f"SELECT CASE WHEN Eval IS NULL THEN 'null' WHEN trim(Eval) = '' THEN 'empty' "
    f"WHEN regexp_full_match(trim(Eval), '[+-]?[0-9]+(\\.[0-9]+)?') THEN 'number' "
    f"WHEN regexp_full_match(trim(Eval), '#-?[0-9]+') THEN 'mate' ELSE 'junk' END AS form, "
    f"count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share FROM {_DISTINCT_SQL} "
    f"GROUP BY 1")

MATE_POSITIONS_SQL = (
    f"SELECT position_id, game_id, Ply, substr(trim(Eval), 2)::INT AS mate_in, Result "
    f"FROM {_DISTINCT_SQL} WHERE regexp_full_match(trim(Eval), '#-?[0-9]+')")

EVAL_BY_PLY_CURVE_SQL = (
    f"SELECT Result, (floor((Ply - 1) / 10) * 10 + 1)::INT AS bucket, count(*)::BIGINT AS n, "
    f"avg({_EVAL_SQL}) AS mean_eval, stddev_samp({_EVAL_SQL}) AS stddev_eval "
    f"FROM {_DISTINCT_SQL} WHERE Ply IS NOT NULL AND {_EVAL_SQL} IS NOT NULL AND {_VALID_SQL} "
    f"GROUP BY 1, 2")

CASTLING_OUTCOMES_SQL = (
    f"SELECT HasCastled, count(*)::BIGINT AS n, avg((Result = 1.0)::INT) AS white_win_share, "
    f"avg((Result = 0.5)::INT) AS draw_share, avg(Result) AS mean_result "
    f"FROM {_DISTINCT_SQL} WHERE {_VALID_SQL} GROUP BY HasCastled")

GAME_LENGTH_CONSISTENCY_SQL = (
    f"SELECT * FROM (SELECT p.position_id, p.game_id, CASE WHEN g.game_id IS NULL THEN 'no_game' "
    f"WHEN p.GamePly IS NOT NULL AND p.GamePly <> g.n_plies THEN 'length_mismatch' "
    f"WHEN p.Ply > g.n_plies THEN 'ply_beyond_end' END AS issue, p.GamePly, g.n_plies "
    f"FROM {_DISTINCT_SQL} p LEFT JOIN games g ON p.game_id = g.game_id) "
    f"WHERE issue IS NOT NULL")

EVAL_SWINGS_SQL = (
    f"SELECT game_id, position_id, Ply, prev_eval, eval, eval - prev_eval AS swing FROM "
    f"(SELECT game_id, position_id, Ply, {_EVAL_SQL} AS eval, lag({_EVAL_SQL}) OVER "
    f"(PARTITION BY game_id ORDER BY Ply, position_id) AS prev_eval FROM {_DISTINCT_SQL} "
    f"WHERE game_id IS NOT NULL AND Ply IS NOT NULL AND {_EVAL_SQL} IS NOT NULL) "
    f"WHERE abs(eval - prev_eval) >= 300")

LATE_ANALYSIS_SQL = (
    f"SELECT date_trunc('month', g.played_at)::DATE AS month, count(*)::BIGINT AS n_positions, "
    f"count(*) FILTER (WHERE epoch_us(p.analysed_at) - epoch_us(g.played_at) > "
    f"30 * 86400000000)::BIGINT AS n_late, max(floor((epoch_us(p.analysed_at) - "
    f"epoch_us(g.played_at)) / 86400000000))::INT AS max_delay_days "
    f"FROM {_DISTINCT_SQL} p JOIN games g USING (game_id) GROUP BY 1")

DUPLICATE_POSITIONS_SQL = (
    "SELECT position_id, count(*)::BIGINT AS copies, count(DISTINCT "
    "(position_id, game_id, tournament_id, Ply, GamePly, HasCastled, Eval, Result, fen, "
    "side_to_move, engine_depth, analysed_at)) = 1 AS identical FROM positions "
    "GROUP BY position_id HAVING count(*) > 1")

GAME_EVAL_SUMMARY_SQL = (
    f"WITH p AS (SELECT game_id, Ply, position_id, {_EVAL_SQL} AS e FROM {_DISTINCT_SQL}), "
    "a AS (SELECT game_id, count(*) AS n_positions, count(e) AS n_scored, avg(e) AS mean_eval "
    "FROM p GROUP BY game_id), "
    "l AS (SELECT game_id, e AS final_eval, row_number() OVER (PARTITION BY game_id "
    "ORDER BY Ply DESC, position_id DESC) AS k FROM p WHERE e IS NOT NULL) "
    "SELECT g.game_id, coalesce(n_positions, 0)::BIGINT AS n_positions, "
    "coalesce(n_scored, 0)::BIGINT AS n_scored, mean_eval, final_eval, g.result "
    "FROM games g LEFT JOIN a USING (game_id) LEFT JOIN l ON l.game_id = g.game_id AND k = 1")

POSITIONS_PER_TOURNAMENT_SQL = (
    "SELECT p.tournament_id, t.name, p.n, p.share FROM (SELECT tournament_id, "
    "count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share FROM positions "
    "GROUP BY tournament_id) p LEFT JOIN tournaments t USING (tournament_id)")


def _piece_count_sql(letter: str) -> str:
    return f"(length(b) - length(replace(b, '{letter}', '')))"


FEN_MATERIAL_SQL = (
    "WITH d AS (SELECT position_id, split_part(fen, ' ', 1) AS b FROM "
    f"{_DISTINCT_SQL} WHERE fen IS NOT NULL) SELECT position_id, ("
    + " + ".join(f"{v} * {_piece_count_sql(k)}" for k, v in PIECE_VALUES.items())
    + ")::INT AS white_material, ("
    + " + ".join(f"{v} * {_piece_count_sql(k.lower())}" for k, v in PIECE_VALUES.items())
    + ")::INT AS black_material, ("
    + " + ".join(f"{v} * ({_piece_count_sql(k)} - {_piece_count_sql(k.lower())})"
                 for k, v in PIECE_VALUES.items())
    + ")::INT AS balance, ("
    + " + ".join(f"{_piece_count_sql(k)} + {_piece_count_sql(k.lower())}" for k in PIECE_VALUES)
    + ")::INT AS n_pieces FROM d")

FREQUENT_FENS_SQL = (
    f"SELECT (row_number() OVER (ORDER BY n DESC, fen))::INT AS rank, fen, n, n_games FROM "
    f"(SELECT fen, count(*)::BIGINT AS n, count(DISTINCT game_id)::BIGINT AS n_games "
    f"FROM {_DISTINCT_SQL} WHERE fen IS NOT NULL GROUP BY fen) ORDER BY n DESC, fen LIMIT 20")

LABEL_DRIFT_BY_MONTH_SQL = (
    f"SELECT date_trunc('month', analysed_at)::DATE AS month, (Result * 2)::INT AS label, "
    f"count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER (PARTITION BY "
    f"date_trunc('month', analysed_at)::DATE) AS share FROM {_DISTINCT_SQL} "
    f"WHERE {_VALID_SQL} GROUP BY 1, 2")

OPENING_EVAL_PROFILE_SQL = (
    f"SELECT substr(g.eco, 1, 1) AS opening_family, (floor((p.Ply - 1) / 10) * 10 + 1)::INT "
    f"AS ply_bucket, count(*)::BIGINT AS n_positions, "
    f"count(DISTINCT p.game_id)::BIGINT AS n_games, avg(p.e) AS mean_eval, stddev_samp(p.e) AS stddev_eval, avg((p.e > 0)::INT) "
    f"AS white_better_share, avg(CASE WHEN p.Result IN (0.0, 0.5, 1.0) THEN p.Result END) "
    f"AS mean_result FROM (SELECT *, {_EVAL_SQL} AS e FROM {_DISTINCT_SQL}) p "
    f"JOIN games g USING (game_id) WHERE p.Ply IS NOT NULL AND p.e IS NOT NULL GROUP BY 1, 2")
