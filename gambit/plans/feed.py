"""Jobs over the engine re-analysis feed: merging it into positions, drift,
recommended moves, re-sent messages and reference checks.

The latest message of a position is found with a ``max`` over a struct led
by (event_time, update_id): an ordinary aggregate that combines map-side, so
a position re-scored millions of times costs no more than any other.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.chess import eval_number, is_number_text
from gambit.operators.common import copies_by_key
from gambit.session import run_dir
from gambit.sources.tables import (distinct_positions, eval_updates, games, one_row_per_key,
                                   players, positions, tournaments)

log = logging.getLogger(__name__)

WINNER_FIELDS = ["op", "Eval", "depth", "engine"]


def unique_messages(feed: DataFrame) -> DataFrame:
    """One row per update id; re-sent copies are whole-row copies. Project
    the feed to the columns a job needs first, to keep the shuffle narrow."""
    return one_row_per_key(feed, "update_id")


def latest_messages(feed: DataFrame, fields: list[str] = WINNER_FIELDS) -> DataFrame:
    """Per position, the message with the latest event time (ties: larger
    update id) and the number of distinct messages: ``position_id,
    update_id, event_time, fields..., n_messages``."""
    msgs = unique_messages(feed.select("update_id", "position_id", "event_time", *fields))
    best = F.max(F.struct("event_time", "update_id", *fields)).alias("w")
    per = msgs.groupBy("position_id").agg(best, F.count(F.lit(1)).alias("n_messages"))
    return per.select("position_id", "w.update_id", "w.event_time",
                      *[F.col(f"w.{f}").alias(f) for f in fields], "n_messages")


def merge_eval_updates(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Apply the feed to positions: the latest message per position updates
    its score, depth and analysis time, or deletes it.

    The merged table is rebuilt from the source tables and overwritten, so a
    rerun with the same feed gives the same table.
    """
    out = out or run_dir(spark, "merge_eval_updates")
    base = distinct_positions(positions(spark, tables_dir).select(
        "position_id", "game_id", "Eval", "engine_depth", "analysed_at", "Result"))
    win = latest_messages(eval_updates(spark, tables_dir)).select(
        "position_id", F.col("op").alias("w_op"), F.col("Eval").alias("w_eval"),
        F.col("depth").alias("w_depth"), F.col("event_time").alias("w_time"))
    j = base.join(win, "position_id", "left").where(
        F.col("w_op").isNull() | (F.col("w_op") != "delete"))
    upd = F.col("w_op") == "upsert"
    merged = j.select(
        "position_id", "game_id",
        F.when(upd, F.col("w_eval")).otherwise(F.col("Eval")).alias("Eval"),
        F.when(upd, F.col("w_depth")).otherwise(F.col("engine_depth")).alias("engine_depth"),
        F.when(upd, F.col("w_time")).otherwise(F.col("analysed_at")).alias("analysed_at"),
        "Result", F.coalesce(upd, F.lit(False)).alias("updated"))
    merged.write.mode("overwrite").parquet(f"{out}/table")
    unknown = (unique_messages(eval_updates(spark, tables_dir).select("update_id", "position_id"))
               .join(base.select("position_id"), "position_id", "left_anti").count())
    log.info("merge_eval_updates: %d messages name unknown positions", unknown)
    spark.createDataFrame([(unknown,)], "unknown_position_messages bigint") \
        .write.mode("overwrite").json(f"{out}/report")
    return spark.read.parquet(f"{out}/table")


def _crosses_zero(a: Column, b: Column) -> Column:
    return ((a > 0) & (b < 0)) | ((a < 0) & (b > 0))


def eval_revision_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per engine of the winning re-analysis: mean absolute score change and
    side flips against the stored score."""
    base = distinct_positions(positions(spark, tables_dir).select("position_id", "Eval"))
    base = base.where(is_number_text("Eval")).select("position_id",
                                                     eval_number("Eval").alias("old"))
    win = latest_messages(eval_updates(spark, tables_dir))
    win = win.where((F.col("op") == "upsert") & is_number_text("Eval")).select(
        "position_id", "engine", eval_number("Eval").alias("new"))
    j = win.join(base, "position_id")
    return j.groupBy("engine").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.avg(F.abs(F.col("new") - F.col("old"))).alias("mean_abs_change"),
        F.count_if(_crosses_zero(F.col("new"), F.col("old"))).alias("n_sign_flips"))


def pv_first_move_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First recommended move per engine: messages, mean depth and positions."""
    msgs = unique_messages(eval_updates(spark, tables_dir).select(
        "update_id", "position_id", "engine", "depth", "pv"))
    msgs = msgs.where(F.col("pv").isNotNull() & (F.size("pv") > 0))
    msgs = msgs.withColumn("first_move", F.element_at("pv", 1))
    per_pos = msgs.groupBy("engine", "first_move", "position_id").agg(
        F.count(F.lit(1)).alias("k"), F.sum("depth").alias("d"))
    return per_pos.groupBy("engine", "first_move").agg(
        F.sum("k").alias("n"), (F.sum("d") / F.sum("k")).alias("avg_depth"),
        F.count(F.lit(1)).alias("n_positions"))


def resent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update ids delivered more than once, how far apart, and whether the
    copies agree in every column."""
    out = copies_by_key(eval_updates(spark, tables_dir), "update_id",
                        F.min("received_at").alias("first_received"),
                        F.max("received_at").alias("last_received"))
    return out.select("update_id", "copies", "first_received", "last_received", "identical")


def referential_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that point nowhere across the five tables, one row per check.

    References are counted per key before they are looked up, so a player or
    game that is named very often is one row in the join. Checks that look up
    the same table share a scan and a join.
    """
    g = games(spark, tables_dir)
    anything, unknown = F.lit(True), F.col("known").isNull()

    def look_up(keys: DataFrame, table: DataFrame, key: str, checks: dict) -> DataFrame:
        """Per check, the references it is about and those among them that fail."""
        known = table.select(F.col(key).alias("key")).distinct().withColumn("known", F.lit(True))
        total = lambda c: F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).cast("bigint")
        rows = [F.struct(F.lit(name).alias("check"), total(about).alias("n_checked"), total(about & fails).alias("n_missing"))
                for name, (about, fails) in checks.items()]
        return keys.join(known, "key", "left").agg(F.array(*rows).alias("rows")).select(F.inline("rows"))

    white = F.col("white")
    seats = g.select(F.inline(F.array(F.struct(F.col("white_id").alias("key"), F.lit(True).alias("white")),
                                      F.struct(F.col("black_id").alias("key"), F.lit(False).alias("white")))))
    count = F.count("*").alias("n")
    of_players = look_up(seats.groupBy("key", "white").agg(count), players(spark, tables_dir), "player_id",
                         {"game_white_player": (white, unknown), "game_black_player": (~white, unknown)})
    of_tournaments = look_up(g.where("tournament_id is not null").groupBy(F.col("tournament_id").alias("key")).agg(count),
                             tournaments(spark, tables_dir), "tournament_id", {"game_tournament": (anything, unknown)})
    named = distinct_positions(positions(spark, tables_dir).select("position_id", "game_id"))
    no_game = F.col("key").isNull()
    of_games = look_up(named.groupBy(F.col("game_id").alias("key")).agg(count), g, "game_id",
                       {"position_game": (~no_game, unknown), "position_null_game": (anything, no_game)})
    messages = unique_messages(eval_updates(spark, tables_dir).select("update_id", "position_id"))
    of_positions = look_up(messages.groupBy(F.col("position_id").alias("key")).agg(count), positions(spark, tables_dir), "position_id",
                           {"update_position": (anything, unknown)})
    return of_players.unionByName(of_tournaments).unionByName(of_games).unionByName(of_positions)


def engine_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far engines that re-scored the same position agree, by the number
    of engines: positions, positions where every engine favours the same side
    (or all call it level), and the mean and largest spread between the
    highest and lowest score. The last row (null ``n_engines``) covers all.

    An engine's score of a position is its latest message there; a latest
    message that deletes or carries no numeric score leaves that engine out.
    Re-sent copies do not change a maximum, so the feed needs no
    de-duplication; both aggregations combine map-side, so a position
    re-scored millions of times is folded before it is shuffled, and the
    comparison never pairs engines, it only takes the extremes per position.
    """
    feed = eval_updates(spark, tables_dir)
    e = eval_number("Eval")
    latest = feed.groupBy("position_id", "engine").agg(
        F.max(F.struct("event_time", "update_id", "op", e.alias("e"))).alias("w"))
    scored = latest.where((F.col("w.op") == "upsert") & F.col("w.e").isNotNull()) \
        .select("position_id", F.col("w.e").alias("e"))
    per = scored.groupBy("position_id").agg(
        F.count(F.lit(1)).alias("n_engines"),
        (F.max(F.signum("e")) == F.min(F.signum("e"))).alias("same_side"),
        (F.max("e") - F.min("e")).alias("spread")).where(F.col("n_engines") >= 2)
    return per.rollup("n_engines").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.count_if("same_side").alias("n_same_side"),
        F.avg(F.col("same_side").cast("double")).alias("same_side_share"),
        F.avg("spread").alias("mean_spread"), F.max("spread").alias("max_spread"))


# Reference SQL (DuckDB, tables as views) for the jobs above.
_EVAL_SQL = ("TRY_CAST(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
             "THEN trim({c}) END AS DOUBLE)")
_UNIQUE_MESSAGES_SQL = ("(SELECT * FROM eval_updates "
                        "QUALIFY row_number() OVER (PARTITION BY update_id) = 1)")
_WINNERS_SQL = (
    f"(SELECT *, count(*) OVER (PARTITION BY position_id) AS n_messages FROM "
    f"{_UNIQUE_MESSAGES_SQL} QUALIFY row_number() OVER (PARTITION BY position_id "
    f"ORDER BY event_time DESC, update_id DESC) = 1)")
_DISTINCT_POSITIONS_SQL = ("(SELECT * FROM positions "
                           "QUALIFY row_number() OVER (PARTITION BY position_id) = 1)")

MERGE_EVAL_UPDATES_SQL = (
    f"SELECT p.position_id, p.game_id, CASE WHEN w.op = 'upsert' THEN w.Eval ELSE p.Eval END "
    f"AS Eval, CASE WHEN w.op = 'upsert' THEN w.depth ELSE p.engine_depth END AS engine_depth, "
    f"CASE WHEN w.op = 'upsert' THEN w.event_time ELSE p.analysed_at END AS analysed_at, "
    f"p.Result, coalesce(w.op = 'upsert', false) AS updated FROM {_DISTINCT_POSITIONS_SQL} p "
    f"LEFT JOIN {_WINNERS_SQL} w USING (position_id) WHERE w.op IS NULL OR w.op <> 'delete'")

LATEST_EVALS_SQL = (
    f"SELECT position_id, op, Eval, depth, engine, event_time, n_messages::BIGINT AS n_messages "
    f"FROM {_WINNERS_SQL}")

EVAL_REVISION_DRIFT_SQL = (
    f"SELECT w.engine, count(*)::BIGINT AS n_compared, avg(abs(new - old)) AS mean_abs_change, "
    f"(count(*) FILTER (WHERE (new > 0 AND old < 0) OR (new < 0 AND old > 0)))::BIGINT "
    f"AS n_sign_flips FROM (SELECT engine, position_id, {_EVAL_SQL.format(c='Eval')} AS new "
    f"FROM {_WINNERS_SQL} WHERE op = 'upsert') w JOIN (SELECT position_id, "
    f"{_EVAL_SQL.format(c='Eval')} AS old FROM {_DISTINCT_POSITIONS_SQL}) p USING (position_id) "
    f"WHERE new IS NOT NULL AND old IS NOT NULL GROUP BY w.engine")

PV_FIRST_MOVE_STATS_SQL = (
    f"SELECT engine, pv[1] AS first_move, count(*)::BIGINT AS n, avg(depth) AS avg_depth, "
    f"count(DISTINCT position_id)::BIGINT AS n_positions FROM {_UNIQUE_MESSAGES_SQL} "
    f"WHERE pv IS NOT NULL AND len(pv) > 0 GROUP BY engine, pv[1]")

RESENT_MESSAGES_SQL = (
    "SELECT update_id, count(*)::BIGINT AS copies, min(received_at) AS first_received, "
    "max(received_at) AS last_received, count(DISTINCT (update_id, position_id, op, engine, "
    "depth, Eval, pv, event_time, received_at)) = 1 AS identical FROM eval_updates "
    "GROUP BY update_id HAVING count(*) > 1")

REFERENTIAL_AUDIT_SQL = (
    "SELECT 'game_white_player' AS \"check\", count(*)::BIGINT AS n_checked, "
    "(count(*) FILTER (WHERE white_id NOT IN (SELECT player_id FROM players "
    "WHERE player_id IS NOT NULL)))::BIGINT AS n_missing FROM games UNION ALL "
    "SELECT 'game_black_player', count(*), count(*) FILTER (WHERE black_id NOT IN "
    "(SELECT player_id FROM players WHERE player_id IS NOT NULL)) FROM games UNION ALL "
    "SELECT 'game_tournament', count(*), count(*) FILTER (WHERE tournament_id NOT IN "
    "(SELECT tournament_id FROM tournaments WHERE tournament_id IS NOT NULL)) FROM games "
    "WHERE tournament_id IS NOT NULL UNION ALL "
    f"SELECT 'position_game', count(*), count(*) FILTER (WHERE game_id NOT IN "
    f"(SELECT game_id FROM games WHERE game_id IS NOT NULL)) FROM {_DISTINCT_POSITIONS_SQL} "
    f"WHERE game_id IS NOT NULL UNION ALL "
    f"SELECT 'position_null_game', count(*), count(*) FILTER (WHERE game_id IS NULL) "
    f"FROM {_DISTINCT_POSITIONS_SQL} UNION ALL "
    f"SELECT 'update_position', count(*), count(*) FILTER (WHERE position_id NOT IN "
    f"(SELECT position_id FROM positions WHERE position_id IS NOT NULL)) "
    f"FROM {_UNIQUE_MESSAGES_SQL}")

ENGINE_AGREEMENT_SQL = (
    f"WITH latest AS (SELECT position_id, engine, op, {_EVAL_SQL.format(c='Eval')} AS e "
    f"FROM eval_updates QUALIFY row_number() OVER (PARTITION BY position_id, engine "
    f"ORDER BY event_time DESC, update_id DESC) = 1), "
    f"per AS (SELECT position_id, count(*) AS n_engines, max(sign(e)) = min(sign(e)) AS same_side, "
    f"max(e) - min(e) AS spread FROM latest WHERE op = 'upsert' AND e IS NOT NULL "
    f"GROUP BY position_id HAVING count(*) >= 2) "
    f"SELECT n_engines::BIGINT AS n_engines, count(*)::BIGINT AS n_positions, "
    f"(count(*) FILTER (WHERE same_side))::BIGINT AS n_same_side, "
    f"avg(same_side::INT) AS same_side_share, avg(spread) AS mean_spread, "
    f"max(spread) AS max_spread FROM per GROUP BY ROLLUP (n_engines)")
