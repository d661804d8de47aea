"""Move-level views of the games' move text.

The move text is split and filtered with array functions inside each row, so
parsing needs no shuffle; only the token counts aggregate across games.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.chess import WHITE_SPACE
from gambit.sources.tables import games

MOVE_NUMBER = r"^[0-9]+\.+$"
RESULT_TOKENS = ["1-0", "0-1", "1/2-1/2", "*"]
# A result token standing alone at the very end of the text.
FINAL_RESULT = r"(^|\s+)(1-0|0-1|1/2-1/2|\*)$"


def half_moves(moves: Column) -> Column:
    """The half-moves of a move text, in order.

    The text is trimmed, a final result token ('1-0', '0-1', '1/2-1/2', '*')
    is cut off, the rest is split on runs of white space, and move numbers
    ('12.', '12...') are dropped. Each step reads the row once.
    """
    text = F.trim(moves, F.lit(WHITE_SPACE))
    text = F.regexp_replace(text, FINAL_RESULT, "")
    parts = F.split(text, r"\s+")
    return F.filter(parts, lambda t: (t != F.lit("")) & ~F.regexp_like(t, F.lit(MOVE_NUMBER)))


def _with_half_moves(g: DataFrame, *keep: str) -> DataFrame:
    return g.select("game_id", *keep, half_moves(F.col("moves")).alias("hm"))


def parse_game_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per half-move: ``game_id, ply, side, san``."""
    g = _with_half_moves(games(spark, tables_dir))
    out = g.select("game_id", F.posexplode("hm").alias("i", "san"))
    ply = (F.col("i") + 1).cast("int")
    return out.select("game_id", ply.alias("ply"),
                      F.when(ply % 2 == 1, F.lit("w")).otherwise(F.lit("b")).alias("side"), "san")


def move_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each half-move is played by each side, and in how many games."""
    mv = parse_game_moves(spark, tables_dir)
    per_game = mv.groupBy("side", "san", "game_id").agg(F.count(F.lit(1)).alias("k"))
    return per_game.groupBy("side", "san").agg(
        F.sum("k").alias("n"), F.count(F.lit(1)).alias("n_games")).select(
        "side", "san", "n", "n_games", F.col("san").contains("x").alias("is_capture"),
        (F.col("san").endswith("+") | F.col("san").endswith("#")).alias("is_check"))


def moves_length_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games whose written half-moves differ in number from their recorded length."""
    g = _with_half_moves(games(spark, tables_dir), "n_plies").select(
        "game_id", "n_plies", F.size("hm").cast("int").alias("n_written"))
    return g.where(~F.col("n_written").eqNullSafe(F.col("n_plies")))


# Reference SQL (DuckDB, tables as views) for the jobs above.
HALF_MOVES_SQL = (
    "WITH t AS (SELECT game_id, n_plies, list_filter(string_split_regex(trim(moves), '\\s+'), "
    "lambda x: x <> '') AS tok FROM games), "
    "k AS (SELECT game_id, n_plies, list_filter(tok, lambda x, i: NOT regexp_full_match(x, "
    "'[0-9]+\\.+') AND NOT (i = len(tok) AND x IN ('1-0', '0-1', '1/2-1/2', '*'))) AS hm "
    "FROM t)")

PARSE_GAME_MOVES_SQL = (
    f"{HALF_MOVES_SQL} SELECT game_id, ply::INT AS ply, CASE WHEN ply % 2 = 1 THEN 'w' ELSE 'b' END "
    f"AS side, san FROM (SELECT game_id, unnest(hm) AS san, "
    f"unnest(range(1, len(hm) + 1)) AS ply FROM k)")

MOVE_TOKEN_COUNTS_SQL = (
    f"{HALF_MOVES_SQL}, m AS (SELECT game_id, CASE WHEN ply % 2 = 1 THEN 'w' ELSE 'b' END AS side, "
    f"san FROM (SELECT game_id, unnest(hm) AS san, unnest(range(1, len(hm) + 1)) AS ply "
    f"FROM k)) SELECT side, san, count(*)::BIGINT AS n, count(DISTINCT game_id)::BIGINT AS "
    f"n_games, contains(san, 'x') AS is_capture, (suffix(san, '+') OR suffix(san, '#')) "
    f"AS is_check FROM m GROUP BY side, san")

MOVES_LENGTH_CHECK_SQL = (
    f"{HALF_MOVES_SQL} SELECT game_id, n_plies, len(hm)::INT AS n_written FROM k "
    f"WHERE n_plies IS DISTINCT FROM len(hm)")
