"""Models fitted by repeated passes over grouped counts: player ratings and winning chances."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.chess import eval_number, has_valid_result, is_finished
from gambit.plans.games import player_sides
from gambit.session import written
from gambit.sources.tables import distinct_positions, games, positions

#: Rating points per unit of log odds, and the rating of the fixed opponent.
SCALE, MIDDLE = 400 / math.log(10), 1500.0
#: A fit ends with the step that moves no rating by more than this, in log odds (about one rating point).
LAST_STEP = 0.005
#: Share of the gradient that may be left when the equations of a step are solved.
LEFT_OVER = 0.02
#: Step lengths that are tried at once for the winning chances, and the change of the loss at which they are final.
STEP_LENGTHS, LAST_GAIN = (1.0, 0.5, 0.25, 0.1, 0.03, 0.01), 1e-9


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fitted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings at which every player's expected points equal their points, fitted over all finished games."""
    sides = player_sides(games(spark, tables_dir).where(is_finished() & F.col("white_id").isNotNull() & F.col("black_id").isNotNull()))
    return fit_ratings(sides.groupBy("player_id", "opponent_id").agg(F.count("*").alias("games"), F.sum("points").alias("points")))


def fit_ratings(results: DataFrame) -> DataFrame:
    """Ratings from ``player_id, opponent_id, games, points``, with a row for either side of each pair.

    Everybody also has one win and one loss against an opponent rated MIDDLE, so
    the ratings are unique. Newton's method finds them; as the players' ratings
    hang together, the equations of each step are solved by conjugate gradients,
    in which a pass is a join and a sum over the pairs. Only sums over all
    players reach the driver. Games against oneself say nothing and are ignored.
    """
    results = written(results)
    other = F.col("player_id") != F.col("opponent_id")
    totals = results.groupBy("player_id").agg(F.sum(F.when(other, F.col("games")).otherwise(0)).alias("games"),
                                              F.sum(F.when(other, F.col("points")).otherwise(0.0)).alias("points"))
    # The start: each player's rating if all opponents were rated MIDDLE.
    rated = written(totals.select("player_id", "points", F.log((F.col("points") + 1) / (F.col("games") - F.col("points") + 1)).alias("rating")))
    while True:
        step = _newton_step(results.where(other), rated)
        low, high = step.agg(F.min("step"), F.max("step")).first()
        if low is None:
            break
        # No pair moves apart by more than this; the shortened step never overshoots.
        apart = max(high, 0.0) - min(low, 0.0)
        length = math.log1p(apart) / apart if apart > 0.1 else 1.0
        rated = step.select("player_id", "points", (F.col("rating") + F.col("step") * length).alias("rating"))
        if max(high, -low) <= LAST_STEP:
            break
        rated = written(rated)
    return rated.select("player_id", (F.col("rating") * SCALE + MIDDLE).alias("rating"))


def _newton_step(results: DataFrame, rated: DataFrame) -> DataFrame:
    """``player_id, points, rating, step``: the step towards the ratings that explain the points."""
    mine, theirs = rated.select("player_id", F.col("rating").alias("own")), rated.select(F.col("player_id").alias("opponent_id"), F.col("rating").alias("theirs"))
    chance = _chance(F.col("own") - F.col("theirs"))
    pairs = written(results.join(mine, "player_id").join(theirs, "opponent_id").select(
        "player_id", "opponent_id", (F.col("games") * chance).alias("expected"), (F.col("games") * chance * (1 - chance)).alias("weight")))
    sums = pairs.groupBy("player_id").agg(F.sum("expected").alias("expected"), F.sum("weight").alias("weight"))
    fixed = _chance(F.col("rating"))
    state = rated.join(sums, "player_id", "left").select(
        "player_id", "points", "rating", F.lit(0.0).alias("step"),
        (F.col("points") + 1 - F.coalesce("expected", F.lit(0.0)) - 2 * fixed).alias("left"),
        (F.coalesce("weight", F.lit(0.0)) + 2 * fixed * (1 - fixed)).alias("own_weight"))
    state = state.withColumn("way", F.col("left") / F.col("own_weight"))
    first = None
    while True:
        pull = (pairs.join(state.select(F.col("player_id").alias("opponent_id"), "way"), "opponent_id")
                .groupBy("player_id").agg(F.sum(F.col("weight") * F.col("way")).alias("pull")))
        state = written(state.join(pull, "player_id", "left").withColumn(
            "push", F.col("own_weight") * F.col("way") - F.coalesce("pull", F.lit(0.0))).drop("pull"))
        size, curve, across, pushed = state.agg(*[F.sum(F.col(a) * F.col(b) / (F.lit(1.0) if a == "way" else F.col("own_weight"))) for a, b in (
            ("left", "left"), ("way", "push"), ("left", "push"), ("push", "push"))]).first()
        if not size:  # no players, or nothing left to explain
            return state
        first = first or size
        length = size / curve
        remains = max(size - 2 * length * across + length * length * pushed, 0.0)
        left = F.col("left") - length * F.col("push")
        state = state.select("player_id", "points", "rating", (F.col("step") + length * F.col("way")).alias("step"), left.alias("left"),
                             "own_weight", (left / F.col("own_weight") + remains / size * F.col("way")).alias("way"))
        if remains <= LEFT_OVER ** 2 * first:
            return state


def win_chance_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White's expected result at a level score and a pawn up, per ten-ply stage of the game."""
    rows = distinct_positions(positions(spark, tables_dir).select("position_id", "Ply", "Eval", "Result"))
    stage = (F.floor((F.col("Ply") - 1) / 10) * 10 + 1).cast("int")
    counted = (rows.where(has_valid_result("Result")).select(stage.alias("bucket"), (eval_number("Eval") / 100).alias("score"), "Result")
               .where("bucket is not null and score is not null")
               .groupBy("bucket", "score").agg(F.count("*").alias("n"), F.sum("Result").alias("points")))
    fitted = fit_chances(counted)
    return fitted.select("bucket", "n", _chance(F.col("a")).alias("at_0"), _chance(F.col("a") + F.col("b")).alias("at_100"))


def fit_chances(counted: DataFrame) -> DataFrame:
    """Logistic curves ``a + b * score`` of ``bucket, score, n, points``, one per bucket, all fitted together.

    Half the squares of a and b are added to the loss, which makes them unique.
    Newton's method works on sums per bucket; each step then tries several
    lengths in one pass and keeps the best. Output: ``bucket, n, a, b``.
    """
    counted = written(counted)
    curves = written(counted.groupBy("bucket").agg(F.sum("n").alias("n"), F.lit(0.0).alias("a"), F.lit(0.0).alias("b")))
    while True:
        chance = _chance(F.col("a") + F.col("b") * F.col("score"))
        off, weight, x = F.col("points") - F.col("count") * chance, F.col("count") * chance * (1 - chance), F.col("score")
        rows = counted.withColumnRenamed("n", "count").join(curves, "bucket")
        sums = rows.groupBy("bucket", "n", "a", "b").agg(
            (F.sum(off) - F.col("a")).alias("ga"), (F.sum(off * x) - F.col("b")).alias("gb"),
            (F.sum(weight) + 1).alias("aa"), F.sum(weight * x).alias("ab"), (F.sum(weight * x * x) + 1).alias("bb"))
        det = F.col("aa") * F.col("bb") - F.col("ab") * F.col("ab")
        steps = written(sums.select("bucket", "n", "a", "b", ((F.col("bb") * F.col("ga") - F.col("ab") * F.col("gb")) / det).alias("da"),
                                    ((F.col("aa") * F.col("gb") - F.col("ab") * F.col("ga")) / det).alias("db")))

        def loss(length: float) -> Column:
            a, b = F.col("a") + length * F.col("da"), F.col("b") + length * F.col("db")
            odds = a + b * x
            # ln(1 + exp(odds)), without running over for large odds
            soft = F.greatest(odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(odds)))
            return F.sum(F.col("count") * soft - F.col("points") * odds) + F.first((a * a + b * b) / 2)

        tried = counted.withColumnRenamed("n", "count").join(steps, "bucket").groupBy("bucket", "n", "a", "b", "da", "db").agg(
            loss(0.0).alias("before"), F.array_min(F.array(*[F.struct(loss(t).alias("loss"), F.lit(t).alias("length")) for t in STEP_LENGTHS])).alias("best"))
        gain = F.col("before") - F.col("best.loss")
        length = F.when(gain > 0, F.col("best.length")).otherwise(0.0)
        curves = written(tried.select("bucket", "n", (F.col("a") + length * F.col("da")).alias("a"), (F.col("b") + length * F.col("db")).alias("b"),
                                      (gain > LAST_GAIN * (1 + F.col("before"))).alias("moves")))
        if curves.where("moves").isEmpty():
            return curves.select("bucket", "n", "a", "b")
        curves = curves.drop("moves")
