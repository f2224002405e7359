"""Random seasons: how often each team ends in each position.

Seasons are drawn in blocks, each with a seed of its own, so Spark spreads them over
tasks and a repeated task draws the same seasons again.  Only the counts of
positions leave a task.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: With so many seasons, 0.02 is over five standard errors of any chance.
SEASONS = 20_000
BLOCK_SEASONS = 1_000
#: Blocks of a league that one call draws, so that its fixtures are sent and sorted less often.
BLOCKS_AT_ONCE = 5
#: Results drawn at once in one task.
DRAWS_AT_ONCE = 2_000_000
#: One point outweighs any goal difference.
POINT = 1_000_000


def goal_shares(mean: float, least: int, most: int) -> np.ndarray:
    """Chances of ``least`` to ``most`` goals: a normal draw (deviation 1), cut to a whole number and clamped."""
    below = [0.5 * (1 + math.erf((goals + 1 - mean) / math.sqrt(2))) for goals in range(least, most)]
    return np.diff([0.0, *below, 1.0])


def lead_shares() -> np.ndarray:
    """Chances that a winner leads by 1, 2, 3 or 4 goals.

    Winners score 1 to 4 goals around 2, losers fewer than that around 1.
    """
    leads = np.zeros(5)
    for goals, share in enumerate(goal_shares(2, 1, 4), 1):
        leads[goals - np.arange(goals)] += share * goal_shares(1, 0, goals - 1)
    return leads[1:]


def position_counts(home: np.ndarray, away: np.ndarray, chances: np.ndarray, seasons: int,
                    rng: np.random.Generator) -> np.ndarray:
    """How often team t (row) ends in position p (column) over ``seasons`` random seasons.

    ``chances`` has the home win, draw and away win of each fixture between team
    numbers ``home`` and ``away``; every team has a fixture.
    """
    leads = lead_shares()
    limits = np.cumsum(np.hstack([chances[:, :1] * leads, chances[:, 1:2], chances[:, 2:] * leads]), 1)
    limits = np.ascontiguousarray((limits / limits[:, -1:])[:, :8].T)
    lead = np.array([1, 2, 3, 4, 0, -1, -2, -3, -4])
    host, guest = (POINT * np.array(p) + lead * sign for p, sign in (([3] * 4 + [1] + [0] * 4, 1), ([0] * 4 + [1] + [3] * 4, -1)))
    teams = max(home.max(), away.max()) + 1
    counts = np.zeros(teams * teams, np.int64)
    step = max(1, DRAWS_AT_ONCE // (2 * len(home)))
    for start in range(0, seasons, step):
        draws = rng.random((min(step, seasons - start), len(home)))
        outcome = np.zeros(draws.shape, np.int8)
        for limit in limits:
            outcome += draws > limit
        total = np.zeros((teams, len(draws)))
        for results, h, a in zip(np.ascontiguousarray(outcome.T), home, away):  # all seasons of one fixture
            total[h] += host[results]
            total[a] += guest[results]
        order = np.argsort(-(total.T + rng.random(total.T.shape) / 2), axis=1)  # less than a goal: only level teams swap
        counts += np.bincount((order * teams + np.arange(teams)).ravel(), minlength=len(counts))
    return counts.reshape(teams, teams)


def season_position_odds(fixtures: DataFrame, seasons: int = SEASONS, seed: int = 42) -> DataFrame:
    """Chance of each team of a league to end in each position.

    ``fixtures`` has fixture_id, league_key, home_team, away_team and the chances home_win,
    draw and away_win.  Names that differ in case or outer spaces are one team, and
    fixtures of a team with itself are left out.  Teams rank by points, then goal
    difference, then at random.
    """
    name = lambda side: F.lower(F.trim(f"{side}_team")).alias(side)
    played = fixtures.select("fixture_id", "league_key", name("home"), name("away"),
                             "home_win", "draw", "away_win").filter(F.col("home") != F.col("away"))
    blocks = -(-seasons // BLOCK_SEASONS)
    dealt = played.withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1), F.lit(BLOCKS_AT_ONCE))))

    def simulate(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        league, first = key
        rows = rows.sort_values("fixture_id")
        teams, number = np.unique(np.concatenate([rows.home, rows.away]), return_inverse=True)
        home, away = number.reshape(2, -1)
        chances = rows[["home_win", "draw", "away_win"]].to_numpy()
        counts = sum(position_counts(home, away, chances, min(BLOCK_SEASONS, seasons - block * BLOCK_SEASONS),
                                     np.random.default_rng([seed, zlib.crc32(league.encode()), block]))
                     for block in range(int(first), min(int(first) + BLOCKS_AT_ONCE, blocks)))
        team, position = np.indices(counts.shape)
        return pd.DataFrame({"league_key": league, "team": teams[team.ravel()], "position": position.ravel() + 1,
                             "times": counts.ravel()})

    counted = dealt.groupBy("league_key", "first").applyInPandas(
        simulate, "league_key string, team string, position int, times long")
    return counted.groupBy("league_key", "team", "position").agg((F.sum("times") / seasons).alias("probability"))
