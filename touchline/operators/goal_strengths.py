"""Attack and defence of every team, from all goals of its league at once.

A host is expected to score base * home * attack(host) * defence(visitor) goals, a
visitor base * attack(visitor) * defence(host).  Older results count less.  The
logarithms of all factors are pulled towards 0, which makes the best values unique and
keeps teams with few results near the average.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_LIFE_DAYS = 365.0


def pair_goals(res: DataFrame, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Weighted results and goals of each host and visitor in a league.

    Weights double every ``half_life`` days from 2000 on, so that they add up before a
    league's newest result is known; dividing by that result's weight comes last.
    """
    weight = F.pow(F.lit(2.0), F.datediff("match_date", F.lit("2000-01-01").cast("date")) / F.lit(half_life))
    return res.withColumn("weight", weight).groupBy("league_id", "home_id", "away_id").agg(
        F.count(F.lit(1)).alias("matches"), F.max("weight").alias("newest"), F.sum("weight").alias("weight"),
        F.sum(F.col("weight") * F.col("home_goals")).alias("home_goals"),
        F.sum(F.col("weight") * F.col("away_goals")).alias("away_goals"))


def fit_log_rates(factors: np.ndarray, weight: np.ndarray, goals: np.ndarray, size: int, tolerance: float = 1e-9) -> np.ndarray:
    """The logarithms x that maximise sum(goals * eta - weight * exp(eta)) - |x|^2 / 2.

    Each row of ``factors`` names the factors that eta sums up.  Newton steps; their
    equations are solved by conjugate gradients, so memory grows with the rows only.
    """
    spread = lambda rows: np.bincount(factors.ravel(), np.repeat(rows, factors.shape[1]), size + 1)[:size]
    total = lambda x: np.append(x, 0.0)[factors].sum(1)
    value = lambda x: goals @ total(x) - weight @ np.exp(total(x)) - x @ x / 2
    x = np.zeros(size)
    for _ in range(100):
        expected = weight * np.exp(total(x))
        slope = spread(goals - expected) - x
        if np.abs(slope).max() <= tolerance * max(1.0, goals.sum()):
            break
        step, left = np.zeros(size), slope.copy()
        along, norm = left.copy(), left @ left
        for _ in range(10 * size):
            bent = spread(expected * total(along)) + along
            ahead = norm / (along @ bent)
            step, left = step + ahead * along, left - ahead * bent
            norm, before = left @ left, norm
            if norm <= 1e-24 * (slope @ slope):
                break
            along = left + norm / before * along
        length, here = 1.0, value(x)
        while length > 1e-9 and not value(x + length * step) >= here + 1e-4 * length * (slope @ step) - 1e-12 * abs(here):
            length /= 2
        x = x + length * step
    return x


def _league_strengths(pairs: pd.DataFrame) -> pd.DataFrame:
    pairs = pairs.sort_values(["home_id", "away_id"])
    teams, ids = np.unique(pairs[["home_id", "away_id"]].to_numpy(), return_inverse=True)
    home, away = ids.reshape(-1, 2).T
    n, newest = len(teams), pairs.newest.max()
    # Places of the factors: base, home, attacks, defences; the last place stands for no factor.
    base, none = np.zeros(len(home), int), np.full(len(home), 2 * n + 2)
    factors = np.concatenate([np.stack([base, base + 1, 2 + home, 2 + n + away], 1), np.stack([base, none, 2 + away, 2 + n + home], 1)])
    goals = np.concatenate([pairs.home_goals, pairs.away_goals]) / newest
    x = np.exp(fit_log_rates(factors, np.tile(pairs.weight / newest, 2), goals, 2 * n + 2))
    return pd.DataFrame({
        "league_id": pairs.league_id.iloc[0], "team_id": teams,
        "matches": np.bincount(ids.ravel(), np.repeat(pairs.matches.to_numpy(), 2), n).astype(np.int64),
        "base": x[0], "home": x[1], "attack": x[2:2 + n], "defence": x[2 + n:]})


def team_goal_strengths(res: DataFrame, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """One row per league and team.  A league is fitted from one row for each pair of its
    teams, however many results it has."""
    return pair_goals(res, half_life).groupBy("league_id").applyInPandas(
        _league_strengths, "league_id long, team_id long, matches long, base double, home double, attack double, defence double")
