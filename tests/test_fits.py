"""Fits over grouped counts equal solutions worked out row by row."""
import random

import numpy as np
import pytest

from gambit.plans import fits
from tests.conftest import duck, tables


def exact_ratings(games):
    """Newton's method on the full matrix of players."""
    ids = sorted({p for g in games for p in g[:2]})
    at = {p: i for i, p in enumerate(ids)}
    games = [(at[w], at[b], s) for w, b, s in games if w != b]
    r = np.zeros(len(ids))
    for _ in range(200):
        p = 1 / (1 + np.exp(-r))
        g, h = 1 - 2 * p, np.diag(2 * p * (1 - p))
        for w, b, s in games:
            e = 1 / (1 + np.exp(r[b] - r[w]))
            g[w] += s - e
            g[b] -= s - e
            v = e * (1 - e)
            h[w, w] += v
            h[b, b] += v
            h[w, b] -= v
            h[b, w] -= v
        r += np.clip(np.linalg.solve(h, g), -0.5, 0.5)
    return {p: 1500 + 400 / np.log(10) * r[i] for p, i in at.items()}


def rate(spark, games):
    """Ratings fitted to made-up games (white, black, White's points)."""
    both = {}
    for w, b, s in games:
        for key, points in (((w, b), s), ((b, w), 1 - s)):
            n, total = both.get(key, (0, 0.0))
            both[key] = n + 1, total + points
    rows = [(*k, *v) for k, v in both.items()]
    df = spark.createDataFrame(rows, "player_id long, opponent_id long, games long, points double")
    return {r.player_id: r.rating for r in fits.fit_ratings(df).collect()}


def test_ratings_of_all_games_equal_the_exact_solution(spark):
    got = {r.player_id: r.rating for r in fits.fitted_ratings(spark, tables("sf0.01")).collect()}
    rows = duck(tables("sf0.01")).execute(
        "SELECT white_id, black_id, CASE result WHEN '1-0' THEN 1 WHEN '0-1' THEN 0 ELSE 0.5 END::DOUBLE FROM games "
        "WHERE result IN ('1-0', '0-1', '1/2-1/2')").fetchall()
    want = exact_ratings(rows)
    assert got.keys() == want.keys()
    assert max(abs(got[p] / want[p] - 1) for p in want) < 0.0005
    assert abs(np.mean([1 / (1 + 10 ** ((1500 - r) / 400)) for r in got.values()]) - 0.5) < 1e-4


def test_ratings_of_a_chain_and_of_one_sided_results(spark):
    # A long chain passes strength on from player to player; one player wins everything.
    rng = random.Random(3)
    games = [(i, i + 1, float(rng.random() < 0.7)) for i in range(25) for _ in range(20)] + [(99, 1, 1.0)] * 300 + [(50, 50, 1.0)]
    got, want = rate(spark, games), exact_ratings(games)
    assert got.keys() == want.keys() and abs(got[50] - 1500) < 1e-6
    assert max(abs(got[p] / want[p] - 1) for p in want) < 0.001


def test_no_games_and_only_draws(spark):
    assert rate(spark, [(1, 2, 0.5)] * 3) == pytest.approx({1: 1500, 2: 1500})
    empty = spark.createDataFrame([], "player_id long, opponent_id long, games long, points double")
    assert fits.fit_ratings(empty).count() == 0


def exact_chances(rows):
    a = b = 0.0
    x, y = np.array(rows, float).T
    for _ in range(500):
        p = 1 / (1 + np.exp(-(a + b * x)))
        w = p * (1 - p)
        h = np.array([[w.sum() + 1, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 1]])
        da, db = np.linalg.solve(h, [(y - p).sum() - a, ((y - p) * x).sum() - b])
        a, b = a + 0.2 * da, b + 0.2 * db
    return 1 / (1 + np.exp(-a)), 1 / (1 + np.exp(-a - b))


def test_winning_chances_equal_a_fit_to_single_rows(spark):
    got = {r.bucket: r for r in fits.win_chance_curve(spark, tables("sf0.001")).collect()}
    rows = duck(tables("sf0.001")).execute(
        "SELECT (floor((Ply - 1) / 10) * 10 + 1)::INT, Eval::DOUBLE / 100, Result FROM (SELECT DISTINCT position_id, Ply, trim(Eval) AS Eval, Result "
        "FROM positions) WHERE Ply IS NOT NULL AND Result IN (0, 0.5, 1) AND regexp_full_match(Eval, '[+-]?[0-9]+([.][0-9]+)?')").fetchall()
    want = {k: [r[1:] for r in rows if r[0] == k] for k in {r[0] for r in rows}}
    assert got.keys() == want.keys()
    for k, part in want.items():
        assert got[k].n == len(part)
        assert (got[k].at_0, got[k].at_100) == pytest.approx(exact_chances(part), rel=5e-4)


def test_winning_chances_with_extreme_scores(spark):
    rows = [(1, s, 1, float(s > 0)) for s in (-100.0, -3.0, -1.0, 1.0, 3.0, 100.0)] + [(2, 5.0, 7, 7.0)]
    df = spark.createDataFrame(rows, "bucket int, score double, n long, points double")
    got = {r.bucket: r for r in fits.fit_chances(df).collect()}
    assert got[1].a == pytest.approx(0, abs=1e-6) and got[1].b > 0.5 and got[2].a > 0
    assert fits.fit_chances(df.limit(0)).count() == 0
