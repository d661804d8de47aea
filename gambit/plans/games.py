"""Jobs over games, players and tournaments: records, standings, ratings and
activity.

Per-player results come from one narrow "player side" view in which each
game yields two rows, one per colour, so every per-player figure is a plain
grouped aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gambit.functions.chess import epoch_micros, is_finished, month_start, trim_ws, white_points
from gambit.operators.common import rank_by_value, top_k_per_group
from gambit.operators.sequences import DEFAULT_BLOCK, block_running_sum, ordered_rank, with_halo
from gambit.sources.tables import games, players, tournaments


def player_sides(g: DataFrame, extra: list[str] | None = None, elo: bool = False) -> DataFrame:
    """Two rows per game, one per player: ``player_id, opponent_id, is_white,
    points`` (null when unfinished), with ``player_elo, opponent_elo`` when
    ``elo`` is set, and ``extra`` columns. Ratings are left out unless asked
    for, so the scan reads only the columns a job uses."""
    extra = extra or []
    wp = white_points("result")

    def side(me: str, other: str, white: bool, pts):
        fields = [F.col(me).alias("player_id"), F.col(other).alias("opponent_id"),
                  F.lit(white).alias("is_white"), pts.alias("points")]
        if elo:
            fields += [F.col(me.replace("_id", "_elo")).alias("player_elo"),
                       F.col(other.replace("_id", "_elo")).alias("opponent_elo")]
        return F.struct(*fields)

    sides = F.array(side("white_id", "black_id", True, wp),
                    side("black_id", "white_id", False, F.lit(1.0) - wp))
    return g.select("game_id", "result", *extra, F.inline(sides))


def _wdl() -> list[Column]:
    points = F.col("points")
    return [F.count_if(points == 1.0).alias("wins"), F.count_if(points == 0.5).alias("draws"),
            F.count_if(points == 0.0).alias("losses")]


def player_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished games, wins, draws, losses and points of every player, both colours."""
    sides = player_sides(games(spark, tables_dir).where(is_finished("result")))
    rec = sides.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"), *_wdl(), F.sum("points").alias("points"),
        F.count_if(F.col("is_white")).alias("as_white"))
    rec = rec.withColumn("score_rate", F.col("points") / F.col("games"))
    handles = players(spark, tables_dir).select("player_id", "handle")
    return (rec.join(handles, "player_id", "left")
            .select("player_id", "handle", "games", "wins", "draws", "losses", "points",
                    "score_rate", "as_white"))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record of each unordered pair of players over their finished games."""
    g = games(spark, tables_dir).where(is_finished("result"))
    a = F.least("white_id", "black_id")
    wp = white_points("result")
    a_pts = F.when(F.col("white_id") == a, wp).otherwise(F.lit(1.0) - wp)
    return (g.groupBy(a.alias("player_a"), F.greatest("white_id", "black_id").alias("player_b"))
            .agg(F.count(F.lit(1)).alias("games"), F.sum(a_pts).alias("a_points"),
                 F.sum(F.lit(1.0) - a_pts).alias("b_points"),
                 F.max("played_at").alias("last_played")))


def opening_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, White's win rate, draw rate and mean length per opening code."""
    g = games(spark, tables_dir).where(is_finished("result"))
    return g.groupBy("eco").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg((F.col("result") == "1-0").cast("double")).alias("white_win_rate"),
        F.avg((F.col("result") == "1/2-1/2").cast("double")).alias("draw_rate"),
        F.avg("n_plies").alias("avg_plies"))


def expected_score(gap: Column) -> Column:
    """White's expected score from the rating gap (logistic, 400-point scale)."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), -gap / F.lit(400.0)))


def rating_gap_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against expected White score in 100-point rating-gap buckets."""
    g = games(spark, tables_dir).where(
        is_finished("result") & F.col("white_elo").isNotNull() & F.col("black_elo").isNotNull())
    gap = (F.col("white_elo") - F.col("black_elo")).cast("double")
    return g.groupBy((F.floor(gap / 100) * 100).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("games"), F.avg(white_points("result")).alias("actual"),
        F.avg(expected_score(gap)).alias("expected_mean"),
        F.avg((F.col("result") == "1/2-1/2").cast("double")).alias("draw_rate"))


def tournament_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points, games and competition rank of each player in each tournament."""
    g = games(spark, tables_dir).where(F.col("tournament_id").isNotNull() & is_finished("result"))
    sides = player_sides(g, extra=["tournament_id"])
    table = sides.groupBy("tournament_id", "player_id").agg(
        F.sum("points").alias("points"), F.count(F.lit(1)).alias("games"))
    table = rank_by_value(table, ["tournament_id"], "points", "rank")
    names = tournaments(spark, tables_dir).select("tournament_id", "name")
    return (table.join(names, "tournament_id", "left")
            .select("tournament_id", "name", "player_id", "points", "games", "rank"))


def tournament_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, players, span and decisive share of every tournament."""
    g = games(spark, tables_dir).where(F.col("tournament_id").isNotNull())
    per = g.groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("n_games"), F.min("played_at").alias("first_game"),
        F.max("played_at").alias("last_game"),
        F.count_if(F.col("result").isin("1-0", "0-1")).alias("decisive"),
        F.count_if(is_finished("result")).alias("finished"))
    people = (player_sides(g, extra=["tournament_id"]).select("tournament_id", "player_id")
              .distinct().groupBy("tournament_id").agg(F.count(F.lit(1)).alias("n_players")))
    t = tournaments(spark, tables_dir).select("tournament_id", "name", "kind")
    out = t.join(per, "tournament_id", "left").join(people, "tournament_id", "left")
    return out.select(
        "tournament_id", "name", "kind",
        F.coalesce(F.col("n_games"), F.lit(0)).cast("bigint").alias("n_games"),
        F.coalesce(F.col("n_players"), F.lit(0)).cast("bigint").alias("n_players"),
        "first_game", "last_game",
        F.when(F.col("finished") > 0, F.col("decisive") / F.col("finished")).alias("decisive_share"))


def monthly_activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games and mean length per month and time control, with month subtotals
    and a grand total (a ROLLUP)."""
    g = games(spark, tables_dir).withColumn("month", month_start("played_at"))
    return g.rollup("month", "time_control").agg(
        F.count(F.lit(1)).alias("games"), F.avg("n_plies").alias("avg_plies"))


def country_top_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-rated human players of each country."""
    p = players(spark, tables_dir).where(
        F.col("rating").isNotNull() & F.col("country").isNotNull() & ~F.col("is_bot"))
    p = p.withColumn("country", F.upper(trim_ws("country")))
    top = top_k_per_group(p, ["country"], [F.col("rating").desc(), F.col("player_id").asc()],
                          10, pos="pos")  # Spark cuts each country to ten in every task before the shuffle
    return top.select("country", F.col("pos").cast("int").alias("pos"), "player_id", "handle",
                      "rating")


def lower_each(text: Column) -> Column:
    """Lower case character by character: a final sigma is a sigma, and a dotted I one letter."""
    return F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i"))


def duplicate_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose handle matches another's once case and surrounding white
    space are ignored."""
    p = players(spark, tables_dir).select("player_id", lower_each(trim_ws("handle")).alias("norm"))
    shared = (p.groupBy("norm").agg(F.min("player_id").alias("keeper_id"),
                                    F.count(F.lit(1)).alias("n_accounts"))
              .where(F.col("n_accounts") > 1))
    return p.join(shared, "norm").select("player_id", "norm", "keeper_id", "n_accounts")


def game_length_by_termination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, range and median length of games per way they ended.

    The exact median uses Spark's ``percentile``, which keeps one counter per
    distinct value; game lengths take a few hundred values, so memory stays
    small however many games a termination has.
    """
    g = games(spark, tables_dir)
    per = g.groupBy("termination").agg(
        F.count(F.lit(1)).alias("games"), F.min("n_plies").alias("min_plies"),
        F.max("n_plies").alias("max_plies"),
        F.percentile(F.col("n_plies"), F.lit(0.5)).alias("median_plies"))
    return per.withColumn("share", F.col("games") / F.sum("games").over(Window.partitionBy()))


def tournament_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performance rating of each player in each tournament: mean opponent
    rating plus 400 times the win-loss margin per game."""
    g = games(spark, tables_dir).where(F.col("tournament_id").isNotNull() & is_finished("result"))
    sides = player_sides(g, extra=["tournament_id"], elo=True).where(
        F.col("opponent_elo").isNotNull())
    per = sides.groupBy("tournament_id", "player_id").agg(
        F.count(F.lit(1)).alias("games"), *_wdl(),
        F.avg("opponent_elo").alias("avg_opponent_elo"))
    per = per.withColumn("performance", F.col("avg_opponent_elo")
                         + F.lit(400.0) * (F.col("wins") - F.col("losses")) / F.col("games"))
    return per.select("tournament_id", "player_id", "games", "wins", "draws", "losses",
                      "avg_opponent_elo", "performance")


def player_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active players per sign-up cohort and months since sign-up."""
    p = players(spark, tables_dir).select("player_id", month_start("created_at").alias("cohort"))
    sizes = p.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (player_sides(games(spark, tables_dir), extra=["played_at"])
              .select("player_id", month_start("played_at").alias("month")).distinct())
    a = active.join(p, "player_id")
    months = F.months_between(F.col("month"), F.col("cohort")).cast("int")
    a = a.withColumn("months_since", months).where(F.col("months_since") >= 0)
    per = a.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("n_active"))
    return (per.join(sizes, "cohort")
            .select("cohort", "months_since", "n_active", "cohort_size",
                    (F.col("n_active") / F.col("cohort_size")).alias("share")))


SESSION_GAP_SECONDS = 30 * 60
FORM_GAMES = 10
HOUR_US = 3_600_000_000


def _player_games(spark: SparkSession, tables_dir: str, finished_only: bool) -> DataFrame:
    g = games(spark, tables_dir)
    if finished_only:
        g = g.where(is_finished("result"))
    return player_sides(g, extra=["played_at"])


def _ranked_player_games(spark: SparkSession, tables_dir: str, finished_only: bool) -> DataFrame:
    """Each player's games with their exact 0-based rank in (played_at,
    game_id) order, computed without a per-player window."""
    s = _player_games(spark, tables_dir, finished_only).select(
        "player_id", "game_id", "played_at", "is_white", "points",
        epoch_micros("played_at").alias("t"))
    return ordered_rank(s, "player_id", ["t", "game_id", F.col("is_white").desc()],
                        F.floor(F.col("t") / F.lit(HOUR_US)))


def player_sessions(spark: SparkSession, tables_dir: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Playing sessions: runs of a player's games with gaps of at most 30 minutes.

    Each game looks back one game (a one-row halo across blocks) to decide
    whether it starts a session; session numbers are a running count of
    starts across blocks.
    """
    rows = with_halo(_ranked_player_games(spark, tables_dir, False), 1, block)
    w = Window.partitionBy("player_id", "__block").orderBy("rank")
    gap = F.col("t") - F.lag("t").over(w)
    rows = rows.withColumn(
        "new", F.when(gap.isNull() | (gap > SESSION_GAP_SECONDS * 1_000_000), 1).otherwise(0))
    rows = block_running_sum(rows.where(~F.col("__halo")), "player_id", "new", "session_no")
    return rows.groupBy("player_id", F.col("session_no").cast("int").alias("session_no")).agg(
        F.min("played_at").alias("session_start"), F.max("played_at").alias("session_end"),
        F.count(F.lit(1)).alias("games"),
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("points"))


def win_streaks(spark: SparkSession, tables_dir: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Longest run of consecutive wins of each player and when it ended.

    A run is identified by the running count of non-wins before it, summed
    across blocks; runs are then plain grouped counts.
    """
    rows = with_halo(_ranked_player_games(spark, tables_dir, True), 0, block)
    rows = rows.withColumn("nonwin", F.when(F.col("points") < 1.0, 1).otherwise(0))
    rows = block_running_sum(rows, "player_id", "nonwin", "breaks")
    runs = (rows.where(F.col("points") == 1.0)
            .groupBy("player_id", "breaks")
            .agg(F.count(F.lit(1)).alias("length"),
                 F.max(F.struct("t", "game_id", "played_at")).alias("end")))
    best = runs.groupBy("player_id").agg(
        F.max(F.struct(F.col("length"), (-F.col("end.t")).alias("neg_t"),
                       (-F.col("end.game_id")).alias("neg_id"),
                       F.col("end.played_at").alias("end_at"))).alias("best"))
    everyone = rows.select("player_id").distinct()
    return (everyone.join(best, "player_id", "left")
            .select("player_id",
                    F.coalesce(F.col("best.length"), F.lit(0)).cast("int").alias("longest_streak"),
                    F.col("best.end_at").alias("streak_end")))


def rolling_player_form(spark: SparkSession, tables_dir: str,
                        block: int = DEFAULT_BLOCK) -> DataFrame:
    """Points per game over each player's last ten finished games, after every game.

    Windows run per (player, block of ranks) with the nine games before each
    block copied in front of it, so the frame is exact at block edges.
    """
    rows = with_halo(_ranked_player_games(spark, tables_dir, True), FORM_GAMES - 1, block)
    w = (Window.partitionBy("player_id", "__block").orderBy("rank")
         .rowsBetween(-(FORM_GAMES - 1), 0))
    n = F.count(F.lit(1)).over(w)
    return (rows.select("player_id", "game_id", "played_at", "__halo",
                        n.cast("int").alias("n_in_window"),
                        (F.sum("points").over(w) / n).alias("form"))
            .where(~F.col("__halo")).drop("__halo"))


def speed_class(time_control: Column) -> Column:
    """Speed class from 'base+increment' seconds, estimated as base + 40 * increment."""
    t = trim_ws(time_control)
    ok = F.regexp_like(t, F.lit(r"^[0-9]+\+[0-9]+$"))
    est = (F.split(t, r"\+").getItem(0).try_cast("double")
           + F.lit(40.0) * F.split(t, r"\+").getItem(1).try_cast("double"))
    return (F.when(~ok | time_control.isNull(), F.lit("unknown"))
            .when(est < 30, "ultrabullet").when(est < 180, "bullet").when(est < 480, "blitz")
            .when(est < 1500, "rapid").otherwise("classical"))


def speed_class_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, finished games, result shares and mean length per speed class."""
    g = games(spark, tables_dir).withColumn("speed", speed_class(F.col("time_control")))
    fin = is_finished("result")
    return g.groupBy("speed").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(fin).alias("finished"),
        F.try_divide(F.count_if(F.col("result") == "1-0"), F.count_if(fin)).cast("double")
        .alias("white_win_rate"),
        F.try_divide(F.count_if(F.col("result") == "1/2-1/2"), F.count_if(fin)).cast("double")
        .alias("draw_rate"),
        F.avg("n_plies").alias("avg_plies"))


def opening_rating_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White's score by opening family and rating band with all subtotals (a CUBE)."""
    g = games(spark, tables_dir).where(is_finished("result") & F.col("white_elo").isNotNull())
    family = F.when(F.col("eco").isNull() | (F.col("eco") == ""), F.lit("unknown")) \
        .otherwise(F.substring("eco", 1, 1))
    g = g.select(family.alias("family"),
                 (F.floor(F.col("white_elo") / 200) * 200).cast("int").alias("band"),
                 white_points("result").alias("score"))
    c = g.cube("family", "band").agg(F.grouping_id().alias("gid"),
                                     F.count(F.lit(1)).alias("games"),
                                     F.avg("score").alias("white_score"))
    level = (F.when(F.col("gid") == 0, "family_band").when(F.col("gid") == 1, "family")
             .when(F.col("gid") == 2, "band").otherwise("all"))
    return c.select(level.alias("level"), "family", "band", "games", "white_score")



# Reference SQL (DuckDB, tables as views) for the jobs above.
_WHITE_POINTS_SQL = ("CASE result WHEN '1-0' THEN 1.0 WHEN '0-1' THEN 0.0 "
                     "WHEN '1/2-1/2' THEN 0.5 END")
_FINISHED_SQL = "result IN ('1-0', '0-1', '1/2-1/2')"
_SIDES_SQL = (
    f"(SELECT game_id, result, tournament_id, played_at, white_id AS player_id, "
    f"black_id AS opponent_id, true AS is_white, {_WHITE_POINTS_SQL} AS points, "
    f"white_elo AS player_elo, black_elo AS opponent_elo FROM games "
    f"UNION ALL SELECT game_id, result, tournament_id, played_at, black_id, white_id, false, "
    f"1.0 - {_WHITE_POINTS_SQL}, black_elo, white_elo FROM games)")

PLAYER_RECORDS_SQL = (
    f"WITH s AS (SELECT * FROM {_SIDES_SQL} WHERE {_FINISHED_SQL}), "
    "r AS (SELECT player_id, count(*)::BIGINT AS games, "
    "count(*) FILTER (WHERE points = 1)::BIGINT AS wins, "
    "count(*) FILTER (WHERE points = 0.5)::BIGINT AS draws, "
    "count(*) FILTER (WHERE points = 0)::BIGINT AS losses, sum(points)::DOUBLE AS points, "
    "count(*) FILTER (WHERE is_white)::BIGINT AS as_white FROM s GROUP BY player_id) "
    "SELECT r.player_id, p.handle, games, wins, draws, losses, points, points / games "
    "AS score_rate, as_white FROM r LEFT JOIN players p USING (player_id)")

HEAD_TO_HEAD_SQL = (
    f"SELECT least(white_id, black_id) AS player_a, greatest(white_id, black_id) AS player_b, "
    f"count(*)::BIGINT AS games, sum(CASE WHEN white_id < black_id THEN {_WHITE_POINTS_SQL} "
    f"ELSE 1 - {_WHITE_POINTS_SQL} END)::DOUBLE AS a_points, "
    f"sum(CASE WHEN white_id < black_id THEN 1 - {_WHITE_POINTS_SQL} "
    f"ELSE {_WHITE_POINTS_SQL} END)::DOUBLE AS b_points, max(played_at) AS last_played "
    f"FROM games WHERE {_FINISHED_SQL} GROUP BY ALL")

OPENING_STATS_SQL = (
    f"SELECT eco, count(*)::BIGINT AS games, avg((result = '1-0')::INT) AS white_win_rate, "
    f"avg((result = '1/2-1/2')::INT) AS draw_rate, avg(n_plies) AS avg_plies FROM games "
    f"WHERE {_FINISHED_SQL} GROUP BY eco")

RATING_GAP_CALIBRATION_SQL = (
    f"SELECT (floor((white_elo - black_elo) / 100) * 100)::INT AS bucket, "
    f"count(*)::BIGINT AS games, avg({_WHITE_POINTS_SQL}) AS actual, "
    f"avg(1 / (1 + pow(10, -(white_elo - black_elo) / 400))) AS expected_mean, "
    f"avg((result = '1/2-1/2')::INT) AS draw_rate FROM games WHERE {_FINISHED_SQL} "
    f"AND white_elo IS NOT NULL AND black_elo IS NOT NULL GROUP BY 1")

TOURNAMENT_STANDINGS_SQL = (
    f"WITH s AS (SELECT tournament_id, player_id, sum(points)::DOUBLE AS points, "
    f"count(*)::BIGINT AS games FROM {_SIDES_SQL} WHERE tournament_id IS NOT NULL AND "
    f"{_FINISHED_SQL} GROUP BY ALL) "
    "SELECT s.tournament_id, t.name, player_id, points, games, "
    "(rank() OVER (PARTITION BY s.tournament_id ORDER BY points DESC))::INT AS rank "
    "FROM s LEFT JOIN tournaments t USING (tournament_id)")

TOURNAMENT_SUMMARY_SQL = (
    f"WITH g AS (SELECT tournament_id, count(*) AS n_games, min(played_at) AS first_game, "
    f"max(played_at) AS last_game, count(*) FILTER (WHERE result IN ('1-0', '0-1')) AS dec, "
    f"count(*) FILTER (WHERE {_FINISHED_SQL}) AS fin FROM games GROUP BY tournament_id), "
    f"p AS (SELECT tournament_id, count(DISTINCT player_id) AS n_players FROM {_SIDES_SQL} "
    f"GROUP BY tournament_id) "
    "SELECT t.tournament_id, t.name, t.kind, coalesce(n_games, 0)::BIGINT AS n_games, "
    "coalesce(n_players, 0)::BIGINT AS n_players, first_game, last_game, "
    "CASE WHEN fin > 0 THEN dec / fin END AS decisive_share FROM tournaments t "
    "LEFT JOIN g USING (tournament_id) LEFT JOIN p USING (tournament_id)")

MONTHLY_ACTIVITY_ROLLUP_SQL = (
    "SELECT date_trunc('month', played_at)::DATE AS month, time_control, "
    "count(*)::BIGINT AS games, avg(n_plies) AS avg_plies FROM games "
    "GROUP BY ROLLUP (date_trunc('month', played_at)::DATE, time_control)")

COUNTRY_TOP_PLAYERS_SQL = (
    "SELECT * FROM (SELECT upper(trim(country)) AS country, (row_number() OVER "
    "(PARTITION BY upper(trim(country)) ORDER BY rating DESC, player_id))::INT AS pos, "
    "player_id, handle, rating FROM players WHERE rating IS NOT NULL AND country IS NOT NULL "
    "AND NOT is_bot) WHERE pos <= 10")

DUPLICATE_HANDLES_SQL = (
    "WITH p AS (SELECT player_id, lower(trim(handle)) AS norm FROM players), "
    "s AS (SELECT norm, min(player_id) AS keeper_id, count(*)::BIGINT AS n_accounts FROM p "
    "GROUP BY norm HAVING count(*) > 1) "
    "SELECT player_id, norm, keeper_id, n_accounts FROM p JOIN s USING (norm)")

GAME_LENGTH_BY_TERMINATION_SQL = (
    "SELECT termination, count(*)::BIGINT AS games, min(n_plies) AS min_plies, "
    "max(n_plies) AS max_plies, quantile_cont(n_plies, 0.5) AS median_plies, "
    "count(*) / sum(count(*)) OVER () AS share FROM games GROUP BY termination")

TOURNAMENT_PERFORMANCE_SQL = (
    f"SELECT tournament_id, player_id, count(*)::BIGINT AS games, "
    f"count(*) FILTER (WHERE points = 1)::BIGINT AS wins, "
    f"count(*) FILTER (WHERE points = 0.5)::BIGINT AS draws, "
    f"count(*) FILTER (WHERE points = 0)::BIGINT AS losses, "
    f"avg(opponent_elo) AS avg_opponent_elo, avg(opponent_elo) + 400 * "
    f"(count(*) FILTER (WHERE points = 1) - count(*) FILTER (WHERE points = 0)) / count(*) "
    f"AS performance FROM {_SIDES_SQL} WHERE tournament_id IS NOT NULL AND {_FINISHED_SQL} "
    f"AND opponent_elo IS NOT NULL GROUP BY ALL")

PLAYER_RETENTION_COHORTS_SQL = (
    f"WITH p AS (SELECT player_id, date_trunc('month', created_at)::DATE AS cohort "
    f"FROM players), sz AS (SELECT cohort, count(*) AS cohort_size FROM p GROUP BY cohort), "
    f"a AS (SELECT DISTINCT player_id, date_trunc('month', played_at)::DATE AS month "
    f"FROM {_SIDES_SQL}), "
    f"j AS (SELECT cohort, datediff('month', cohort, month) AS months_since, player_id "
    f"FROM a JOIN p USING (player_id)) "
    "SELECT cohort, months_since::INT AS months_since, count(*)::BIGINT AS n_active, "
    "cohort_size::BIGINT AS cohort_size, count(*) / cohort_size AS share FROM j "
    "JOIN sz USING (cohort) WHERE months_since >= 0 GROUP BY cohort, months_since, cohort_size")

PLAYER_SESSIONS_SQL = (
    f"WITH s AS (SELECT player_id, game_id, played_at, points, "
    f"lag(played_at) OVER (PARTITION BY player_id ORDER BY played_at, game_id) AS prev "
    f"FROM {_SIDES_SQL}), "
    "n AS (SELECT *, sum(CASE WHEN prev IS NULL OR played_at - prev > INTERVAL 30 MINUTE "
    "THEN 1 ELSE 0 END) OVER (PARTITION BY player_id ORDER BY played_at, game_id "
    "ROWS UNBOUNDED PRECEDING) AS session_no FROM s) "
    "SELECT player_id, session_no::INT AS session_no, min(played_at) AS session_start, "
    "max(played_at) AS session_end, count(*)::BIGINT AS games, "
    "sum(coalesce(points, 0))::DOUBLE AS points FROM n GROUP BY player_id, session_no")

WIN_STREAKS_SQL = (
    f"WITH s AS (SELECT player_id, game_id, played_at, points, sum(CASE WHEN points < 1 "
    f"THEN 1 ELSE 0 END) OVER (PARTITION BY player_id ORDER BY played_at, game_id "
    f"ROWS UNBOUNDED PRECEDING) AS brk FROM {_SIDES_SQL} WHERE {_FINISHED_SQL}), "
    "r AS (SELECT player_id, brk, count(*) AS len, max(played_at) AS end_at FROM s "
    "WHERE points = 1 GROUP BY player_id, brk), "
    "b AS (SELECT player_id, len, end_at, row_number() OVER (PARTITION BY player_id "
    "ORDER BY len DESC, end_at) AS k FROM r) "
    "SELECT p.player_id, coalesce(len, 0)::INT AS longest_streak, end_at AS streak_end "
    "FROM (SELECT DISTINCT player_id FROM s) p LEFT JOIN b ON b.player_id = p.player_id "
    "AND k = 1")

ROLLING_PLAYER_FORM_SQL = (
    f"SELECT player_id, game_id, played_at, (count(*) OVER w)::INT AS n_in_window, "
    f"sum(points) OVER w / count(*) OVER w AS form FROM {_SIDES_SQL} WHERE {_FINISHED_SQL} "
    f"WINDOW w AS (PARTITION BY player_id ORDER BY played_at, game_id "
    f"ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)")

SPEED_CLASS_SUMMARY_SQL = (
    "WITH g AS (SELECT *, CASE WHEN NOT regexp_full_match(coalesce(trim(time_control), ''), "
    "'[0-9]+\\+[0-9]+') THEN 'unknown' ELSE (SELECT CASE WHEN e < 30 THEN 'ultrabullet' "
    "WHEN e < 180 THEN 'bullet' WHEN e < 480 THEN 'blitz' WHEN e < 1500 THEN 'rapid' "
    "ELSE 'classical' END FROM (SELECT split_part(trim(time_control), '+', 1)::DOUBLE + "
    "40 * split_part(trim(time_control), '+', 2)::DOUBLE AS e)) END AS speed FROM games) "
    f"SELECT speed, count(*)::BIGINT AS games, count(*) FILTER (WHERE {_FINISHED_SQL})::BIGINT "
    f"AS finished, (count(*) FILTER (WHERE result = '1-0'))::DOUBLE / nullif(count(*) "
    f"FILTER (WHERE {_FINISHED_SQL}), 0) AS white_win_rate, (count(*) FILTER (WHERE "
    f"result = '1/2-1/2'))::DOUBLE / nullif(count(*) FILTER (WHERE {_FINISHED_SQL}), 0) "
    f"AS draw_rate, avg(n_plies) AS avg_plies FROM g GROUP BY speed")

OPENING_RATING_CUBE_SQL = (
    f"WITH g AS (SELECT CASE WHEN eco IS NULL OR eco = '' THEN 'unknown' ELSE eco[1] END "
    f"AS family, (floor(white_elo / 200) * 200)::INT AS band, {_WHITE_POINTS_SQL} AS score "
    f"FROM games WHERE {_FINISHED_SQL} AND white_elo IS NOT NULL) "
    "SELECT CASE grouping(family, band) WHEN 0 THEN 'family_band' WHEN 1 THEN 'family' "
    "WHEN 2 THEN 'band' ELSE 'all' END AS level, family, band, count(*)::BIGINT AS games, "
    "avg(score) AS white_score FROM g GROUP BY CUBE (family, band)")

