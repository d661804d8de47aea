"""Positions seen in the context of their game: who played, what was played next, and how well."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gambit.functions.chess import eval_number, has_valid_result, is_finished, trim_ws, white_points
from gambit.operators.distributions import density_of_counts
from gambit.plans.games import player_sides
from gambit.plans.moves import HALF_MOVES_SQL, half_moves
from gambit.plans.profiling import DISTINCT_POSITIONS_SQL, EVAL_AS_DOUBLE_SQL
from gambit.session import run_dir, written
from gambit.sources.tables import distinct_positions, eval_updates, games, players, positions, tournaments

#: Loss of engine score from which a half-move counts as a blunder.
BLUNDER = 300
#: Lead that a forced mate counts as.
MATE_LEAD = 10000.0


def enriched_positions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every position with its game, both players and its tournament; what is unknown stays null.

    Players are joined to the games, which are far fewer than the positions, so
    the busiest players weigh on the small join only. Hot keys on the left of
    an outer join are split by Spark's adaptive execution.
    """
    out = out or run_dir(spark, "enriched_positions")
    country = players(spark, tables_dir).select("player_id", "country")
    played = games(spark, tables_dir).select("game_id", "eco", "time_control", "played_at", "white_id", "white_elo", "black_id", "black_elo")
    for side in ("white", "black"):
        played = played.join(country.select(F.col("player_id").alias(f"{side}_id"), F.col("country").alias(f"{side}_country")), f"{side}_id", "left")
    kinds = tournaments(spark, tables_dir).select("tournament_id", F.col("kind").alias("tournament_kind"))
    rows = distinct_positions(positions(spark, tables_dir).select("position_id", "game_id", "tournament_id", "Ply", "Eval", "Result"))
    (rows.join(played, "game_id", "left").join(kinds, "tournament_id", "left")
     .select("position_id", "game_id", "Ply", "Eval", "Result", "eco", "time_control", "played_at", "white_id", "white_elo",
             "white_country", "black_id", "black_elo", "black_country", "tournament_kind")
     .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


def engine_move_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each player played the move that the latest engine analysis put first.

    The move after a position is looked up by its place in the game's list of
    half-moves, so the moves are never spread over rows.
    """
    first = F.get("pv", F.lit(0))
    choice = (eval_updates(spark, tables_dir).where((F.col("op") == "upsert") & first.isNotNull())
              .groupBy("position_id").agg(F.max(F.struct("event_time", "update_id", first.alias("move"))).alias("latest")))
    places = distinct_positions(positions(spark, tables_dir).select("position_id", "game_id", "Ply").where("game_id is not null and Ply >= 0"))
    listed = games(spark, tables_dir).select("game_id", "white_id", "black_id", half_moves(F.col("moves")).alias("played"))
    mover = F.when(F.col("Ply") % 2 == 0, F.col("white_id")).otherwise(F.col("black_id"))
    compared = (places.join(choice, "position_id").join(listed, "game_id")
                .select(mover.alias("player_id"), F.col("latest.move").alias("choice"), F.get("played", F.col("Ply")).alias("move"))
                .where("move is not null"))
    return compared.groupBy("player_id").agg(
        F.count("*").alias("n_compared"), F.count_if(F.col("choice") == F.col("move")).alias("n_matched")).withColumn(
        "match_share", F.col("n_matched") / F.col("n_compared"))


def rated_half_moves(spark: SparkSession, tables_dir: str, *about: str) -> DataFrame:
    """Half-moves with a score before and after them: ``game_id, white, loss`` and columns ``about`` their game.

    The loss is what the engine score fell by from the mover's side, 0 at least.
    """
    scored = positions(spark, tables_dir).select("game_id", "Ply", "position_id", eval_number("Eval").alias("score")).where(
        "game_id is not null and Ply is not null and score is not null")
    one = scored.groupBy("game_id", "Ply").agg(F.max(F.struct("position_id", "score")).alias("p")).select("game_id", "Ply", "p.score")
    before = Window.partitionBy("game_id").orderBy("Ply")
    fell = F.lag("score").over(before) - F.col("score")
    rated = one.select("game_id", "Ply", fell.alias("fell"), F.lag("Ply").over(before).alias("previous")).where("previous = Ply - 1")
    white = F.col("Ply") % 2 != 0
    return rated.join(games(spark, tables_dir).select("game_id", *about), "game_id").select(
        "game_id", white.alias("white"), F.greatest(F.lit(0.0), F.when(white, F.col("fell")).otherwise(-F.col("fell"))).alias("loss"), *about)


def player_move_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average engine score that each player's half-moves lost, and how many were blunders."""
    lost = rated_half_moves(spark, tables_dir, "white_id", "black_id")
    player = F.when(F.col("white"), F.col("white_id")).otherwise(F.col("black_id")).alias("player_id")
    return lost.groupBy(player).agg(
        F.count("*").alias("n_moves"), F.avg("loss").alias("mean_loss"), F.count_if(F.col("loss") >= BLUNDER).alias("n_blunders"))


def move_quality_density(spark: SparkSession, tables_dir: str, steps: int = 16) -> DataFrame:
    """How winners, losers and drawing players differ in the score they lose per half-move in a game.

    One density curve per outcome. The averages hardly ever repeat, so they are
    shared out to a grid of ``steps`` steps per bandwidth (see ``density_of_counts``).
    """
    lost = rated_half_moves(spark, tables_dir, "result").where(is_finished())
    sides = lost.groupBy("game_id", "white", white_points().alias("points")).agg(F.avg("loss").alias("x"))
    won = F.when(F.col("points") == 0.5, "draw").when((F.col("points") == 1) == F.col("white"), "win").otherwise("loss")
    values = written(sides.select(won.alias("outcome"), "x", F.lit(1).alias("cnt")))
    return density_of_counts(values, ["outcome"], points=200, cut=0.0, steps=steps).select("outcome", "point", "x", "density")


def turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each won game was decided: from which half-move on the winner stayed ahead, and how far behind they had been.

    A forced mate counts as a lead of MATE_LEAD.
    """
    text = trim_ws("Eval")
    mate = F.when(text.rlike(r"^#-[0-9]+$"), -MATE_LEAD).when(text.rlike("^#[0-9]+$"), MATE_LEAD)
    scored = positions(spark, tables_dir).select("game_id", "Ply", "position_id", F.coalesce(eval_number("Eval"), mate).alias("score")).where(
        "game_id is not null and Ply is not null and score is not null")
    won = games(spark, tables_dir).where("result in ('1-0', '0-1')").select("game_id", "result")
    one = scored.groupBy("game_id", "Ply").agg(F.max(F.struct("position_id", "score")).alias("p")).join(won, "game_id")
    lead = F.when(F.col("result") == "1-0", F.col("p.score")).otherwise(-F.col("p.score"))
    behind = F.max(F.when(F.col("lead") <= 0, F.col("Ply"))).over(Window.partitionBy("game_id"))
    return (one.select("game_id", "result", "Ply", lead.alias("lead")).withColumn("behind", behind)
            .groupBy("game_id", F.when(F.col("result") == "1-0", "w").otherwise("b").alias("winner"))
            .agg(F.min(F.when(F.col("behind").isNull() | (F.col("Ply") > F.col("behind")), F.col("Ply"))).alias("turning_ply"),
                 F.min("lead").alias("worst_lead")))


def position_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each board was reached, in how many games, and with what result and engine score.

    The move counters at the end of a board string make no difference.
    """
    rows = distinct_positions(positions(spark, tables_dir).select("position_id", "game_id", "fen", "Eval", "Result").where("fen is not null"))
    return rows.groupBy(F.substring_index("fen", " ", 4).alias("book_key")).agg(
        F.count("*").alias("n_positions"), F.count_distinct("game_id").alias("n_games"),
        F.avg(F.when(has_valid_result("Result"), F.col("Result"))).alias("mean_result"), F.avg(eval_number("Eval")).alias("mean_eval"))


def player_profiles(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The table behind every player's page: record, favourite opening, best win, rating trend and quality of moves.

    Games are first summed up per player and opening, from which all figures of a player follow.
    """
    out = out or run_dir(spark, "player_profiles")
    sides = player_sides(games(spark, tables_dir).where(is_finished()), ["eco", "played_at"], elo=True).where("player_id <> opponent_id")
    rated = F.when(F.col("player_elo").isNotNull(), F.struct("played_at", "game_id", "player_elo"))
    by_opening = sides.groupBy("player_id", "eco").agg(
        F.count("*").alias("n"), F.sum("points").alias("points"), F.max(F.when(F.col("points") == 1, F.col("opponent_elo"))).alias("best"),
        F.min(rated).alias("first"), F.max(rated).alias("last"))
    played = by_opening.groupBy("player_id").agg(
        F.sum("n").alias("games"), (F.sum("points") / F.sum("n")).alias("score_rate"),
        F.min(F.when(F.col("eco").isNotNull(), F.struct(-F.col("n"), "eco"))).getField("eco").alias("favourite_eco"),
        F.max("best").alias("best_win_elo"),
        (F.max("last").getField("player_elo") - F.min("first").getField("player_elo")).alias("rating_change"))
    quality = player_move_quality(spark, tables_dir).select("player_id", "mean_loss")
    (players(spark, tables_dir).select("player_id", "handle").join(played, "player_id", "left").join(quality, "player_id", "left")
     .withColumn("games", F.coalesce("games", F.lit(0).cast("bigint"))).write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


def opening_explorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every beginning that at least two finished games share, with how White scored.

    The tree grows in rounds, each twice as deep as all before it. Only games
    whose line is still shared at the end of a round enter the next, so what a
    game has to itself is hardly ever counted, and there is no limit on depth.
    """
    left = written(games(spark, tables_dir).where(is_finished()).select(
        half_moves(F.col("moves")).alias("played"), white_points().alias("points")))
    found, first = None, 1
    while True:
        line = lambda ply: F.array_join(F.slice("played", F.lit(1), ply), " ")
        begun = left.where(F.size("played") >= first).select(
            "points", "played", F.explode(F.sequence(F.lit(first), F.least(F.lit(2 * first - 1), F.size("played")))).alias("ply"))
        shared = written(begun.select(line(F.col("ply")).alias("line"), "ply", "points").groupBy("line", "ply").agg(
            F.count("*").alias("games"), F.avg("points").alias("white_score"),
            F.avg((F.col("points") == 0.5).cast("int")).alias("draw_share")).where("games > 1"))
        found = shared if found is None else found.unionByName(shared)
        deepest = shared.where(F.col("ply") == 2 * first - 1).select("line")
        if deepest.isEmpty():
            return found
        left = written(left.where(F.size("played") >= 2 * first).withColumn("line", line(F.lit(2 * first - 1)))
                       .join(deepest, "line", "left_semi").drop("line"))
        first *= 2


# Reference SQL (DuckDB, tables as views) for the jobs above.
ENRICHED_POSITIONS_SQL = (
    "SELECT p.position_id, p.game_id, p.Ply, p.Eval, p.Result, g.eco, g.time_control, g.played_at, g.white_id, g.white_elo, "
    "w.country AS white_country, g.black_id, g.black_elo, b.country AS black_country, t.kind AS tournament_kind "
    f"FROM {DISTINCT_POSITIONS_SQL} p LEFT JOIN games g USING (game_id) LEFT JOIN players w ON w.player_id = g.white_id "
    "LEFT JOIN players b ON b.player_id = g.black_id LEFT JOIN tournaments t ON t.tournament_id = p.tournament_id")

ENGINE_MOVE_MATCH_SQL = (
    f"{HALF_MOVES_SQL}, c AS (SELECT position_id, pv[1] AS choice FROM eval_updates WHERE op = 'upsert' AND pv[1] IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY event_time DESC, update_id DESC) = 1), "
    "m AS (SELECT CASE WHEN Ply % 2 = 0 THEN white_id ELSE black_id END AS player_id, choice, hm[Ply + 1] AS move "
    f"FROM {DISTINCT_POSITIONS_SQL} p JOIN c USING (position_id) JOIN k USING (game_id) JOIN games USING (game_id) WHERE Ply >= 0) "
    "SELECT player_id, count(*)::BIGINT AS n_compared, (count(*) FILTER (WHERE choice = move))::BIGINT AS n_matched, "
    "n_matched / n_compared AS match_share FROM m WHERE move IS NOT NULL GROUP BY player_id")

_RATED_HALF_MOVES_SQL = (
    f"s AS (SELECT game_id, Ply, {EVAL_AS_DOUBLE_SQL} AS score FROM {DISTINCT_POSITIONS_SQL} "
    f"WHERE game_id IS NOT NULL AND Ply IS NOT NULL AND {EVAL_AS_DOUBLE_SQL} IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY game_id, Ply ORDER BY position_id DESC) = 1), "
    "l AS (SELECT g.*, b.Ply % 2 <> 0 AS white, "
    "greatest(0, CASE WHEN b.Ply % 2 <> 0 THEN a.score - b.score ELSE b.score - a.score END) AS loss "
    "FROM s a JOIN s b ON a.game_id = b.game_id AND a.Ply = b.Ply - 1 JOIN games g ON g.game_id = b.game_id)")

PLAYER_MOVE_QUALITY_SQL = (
    f"WITH {_RATED_HALF_MOVES_SQL} SELECT CASE WHEN white THEN white_id ELSE black_id END AS player_id, "
    "count(*)::BIGINT AS n_moves, avg(loss) AS mean_loss, "
    f"(count(*) FILTER (WHERE loss >= {BLUNDER}))::BIGINT AS n_blunders FROM l GROUP BY 1")

MOVE_QUALITY_DENSITY_SQL = (
    f"WITH {_RATED_HALF_MOVES_SQL}, v AS (SELECT CASE WHEN result = '1/2-1/2' THEN 'draw' WHEN (result = '1-0') = white THEN 'win' "
    "ELSE 'loss' END AS outcome, avg(loss) AS v FROM l WHERE result IN ('1-0', '0-1', '1/2-1/2') GROUP BY game_id, white, outcome), "
    "w AS (SELECT outcome, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi FROM v "
    "GROUP BY outcome HAVING min(v) < max(v)), "
    "g AS (SELECT *, unnest(range(200))::INT AS point, lo + point * (hi - lo) / 199 AS x FROM w) "
    "SELECT outcome, point, x, sum(exp(-0.5 * ((x - v) / h) ^ 2)) / (n * h * sqrt(2 * pi())) AS density "
    "FROM g JOIN v USING (outcome) GROUP BY outcome, point, x, n, h")

OPENING_EXPLORER_SQL = (
    f"{HALF_MOVES_SQL}, b AS (SELECT hm, unnest(range(1, len(hm) + 1)) AS ply, CASE result WHEN '1-0' THEN 1 WHEN '0-1' THEN 0 ELSE 0.5 END "
    "AS points FROM k JOIN games USING (game_id) WHERE result IN ('1-0', '0-1', '1/2-1/2')) "
    "SELECT array_to_string(hm[1:ply], ' ') AS line, ply::INT AS ply, count(*)::BIGINT AS games, avg(points) AS white_score, "
    "avg((points = 0.5)::INT) AS draw_share FROM b GROUP BY ALL HAVING count(*) > 1")

TURNING_POINTS_SQL = (
    f"WITH e AS (SELECT game_id, Ply, position_id, coalesce({EVAL_AS_DOUBLE_SQL}, CASE WHEN regexp_full_match(trim(Eval), '#[0-9]+') "
    f"THEN {MATE_LEAD} WHEN regexp_full_match(trim(Eval), '#-[0-9]+') THEN -{MATE_LEAD} END) AS score FROM {DISTINCT_POSITIONS_SQL}), "
    "s AS (SELECT game_id, result, Ply, CASE result WHEN '1-0' THEN score ELSE -score END AS lead FROM e JOIN games USING (game_id) "
    "WHERE Ply IS NOT NULL AND score IS NOT NULL AND result IN ('1-0', '0-1') "
    "QUALIFY row_number() OVER (PARTITION BY game_id, Ply ORDER BY position_id DESC) = 1) "
    "SELECT game_id, CASE result WHEN '1-0' THEN 'w' ELSE 'b' END AS winner, min(Ply) FILTER (WHERE NOT EXISTS ("
    "SELECT 1 FROM s later WHERE later.game_id = s.game_id AND later.Ply >= s.Ply AND later.lead <= 0)) AS turning_ply, "
    "min(lead) AS worst_lead FROM s GROUP BY game_id, result")

POSITION_BOOK_SQL = (
    "SELECT array_to_string(string_split(fen, ' ')[1:4], ' ') AS book_key, count(*)::BIGINT AS n_positions, "
    "count(DISTINCT game_id)::BIGINT AS n_games, avg(Result) FILTER (WHERE Result IN (0, 0.5, 1)) AS mean_result, "
    f"avg({EVAL_AS_DOUBLE_SQL}) AS mean_eval FROM {DISTINCT_POSITIONS_SQL} WHERE fen IS NOT NULL GROUP BY 1")

PLAYER_PROFILES_SQL = (
    f"WITH {_RATED_HALF_MOVES_SQL}, q AS (SELECT CASE WHEN white THEN white_id ELSE black_id END AS player_id, avg(loss) AS mean_loss "
    "FROM l GROUP BY 1), f AS (SELECT *, CASE result WHEN '1-0' THEN 1 WHEN '0-1' THEN 0 ELSE 0.5 END::DOUBLE AS won FROM games "
    "WHERE result IN ('1-0', '0-1', '1/2-1/2') AND white_id <> black_id), "
    "p AS (SELECT white_id AS player_id, white_elo AS own, black_elo AS other, won, eco, played_at, game_id FROM f UNION ALL "
    "SELECT black_id, black_elo, white_elo, 1 - won, eco, played_at, game_id FROM f), "
    "e AS (SELECT player_id, eco AS favourite_eco FROM p WHERE eco IS NOT NULL GROUP BY player_id, eco "
    "QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, eco) = 1), "
    "r AS (SELECT DISTINCT player_id, last_value(own) OVER w - first_value(own) OVER w AS rating_change FROM p WHERE own IS NOT NULL "
    "WINDOW w AS (PARTITION BY player_id ORDER BY played_at, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)), "
    "t AS (SELECT player_id, count(*) AS games, avg(won) AS score_rate, max(other) FILTER (WHERE won = 1) AS best_win_elo FROM p GROUP BY 1) "
    "SELECT player_id, handle, coalesce(games, 0)::BIGINT AS games, score_rate, favourite_eco, best_win_elo, rating_change, mean_loss "
    "FROM players LEFT JOIN t USING (player_id) LEFT JOIN e USING (player_id) LEFT JOIN r USING (player_id) LEFT JOIN q USING (player_id)")
