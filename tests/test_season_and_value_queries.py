"""Tables before each match, season odds, transfer fees against values, and value forecasts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.operators import league_tables as LT
from touchline.operators import matches as M
from touchline.operators import simulation as SIM
from touchline.operators import valuations as V
from touchline.plans import feature_jobs as FJ
from touchline.plans import value_jobs as VJ
from touchline.sources.tables import read_table

from oracle import check

CASES = [(FJ.pre_match_table_features, FJ.PRE_MATCH_TABLE_FEATURES_SQL),
         (VJ.transfer_fee_premium, VJ.TRANSFER_FEE_PREMIUM_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    check(spark, fn, sql, request.getfixturevalue(which), label=fn.__name__)


def test_a_changed_score_changes_later_days_only(spark, sf001):
    res, teams = M.results(read_table(spark, sf001, "matches")).cache(), read_table(spark, sf001, "teams")
    one = res.orderBy("season", "match_date", "match_id").limit(200).orderBy(F.desc("match_date"), "match_id").first()
    changed = res.withColumn("home_goals", F.when(F.col("match_id") == one.match_id, F.col("home_goals") + 7).otherwise(F.col("home_goals")))
    before, after = (LT.pre_match_table_features(r, teams) for r in (res, changed))
    days = before.exceptAll(after).join(res, "match_id").select("match_date", "league_id", "season").distinct().collect()
    assert days and all(d.match_date > one.match_date and (d.league_id, d.season) == (one.league_id, one.season) for d in days)


def _season(rng, fixtures):
    """One season by the rules as they are told: draw the outcome, then the goals."""
    points, lead = Counter(), Counter()
    whole = lambda mean, least, most: min(max(math.trunc(rng.gauss(mean, 1)), least), most)
    for home, away, win, draw, _ in fixtures:
        u, goals = rng.random(), whole(2, 1, 4)
        if win <= u < win + draw:
            points[home] += 1
            points[away] += 1
            continue
        winner, loser = (home, away) if u < win else (away, home)
        points[winner] += 3
        lead[winner] += (by := goals - whole(1, 0, goals - 1))
        lead[loser] -= by
    teams = {t for f in fixtures for t in f[:2]}
    return sorted(teams, key=lambda t: (-points[t], -lead[t], rng.random()))


def test_season_odds_match_seasons_played_one_by_one(spark):
    rng = random.Random(3)
    names = [" Ayr", "BEE ", "cob", "Dun"]
    fixtures = []
    for home in names:
        for away in names:
            win, loss = rng.uniform(0.1, 0.6), rng.uniform(0.1, 0.3)
            fixtures.append((home, away.upper(), win, 1 - win - loss, loss))
    rows = [(i, league, *f) for league in ("x", "y") for i, f in enumerate(fixtures)]
    frame = spark.createDataFrame(rows, "fixture_id long, league_key string, home_team string, away_team string, home_win double, draw double, away_win double")
    got = {(r.league_key, r.team, r.position): r.probability for r in SIM.season_position_odds(frame).collect()}
    assert len(got) == 2 * 4 * 4
    clean = [(h.strip().lower(), a.strip().lower(), *p) for h, a, *p in fixtures if h.strip().lower() != a.strip().lower()]
    want = Counter((t, p) for _ in range(20_000) for p, t in enumerate(_season(rng, clean), 1))
    for league in ("x", "y"):
        assert max(abs(got[league, t, p] - want[t, p] / 20_000) for t in ("ayr", "bee", "cob", "dun") for p in range(1, 5)) < 0.02


def test_values_around_a_hot_players_transfers(spark):
    """Many valuations on the same days give one candidate for each day."""
    valuations = spark.range(40_000).select(
        F.lit(7).cast("long").alias("player_id"), F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 400).cast("int")).alias("date"),
        (F.col("id") * 25).alias("market_value_in_eur"))
    assert V.day_values(valuations).count() == 400
    asked = spark.sql("SELECT 7L AS player_id, DATE'2020-01-10' AS date UNION ALL SELECT 7L, DATE'2019-12-31' UNION ALL SELECT 8L, DATE'2020-01-01'")
    got = {(r.player_id, str(r.date)): (r.before and r.before.value, r.after and r.after.value) for r in V.values_around(asked, valuations, 365).collect()}
    value = lambda day: 25 * (39_600 + day)
    assert got == {(7, "2020-01-10"): (value(9), value(374)), (7, "2019-12-31"): (None, value(364)), (8, "2020-01-01"): (None, None)}


def test_value_forecast_beats_unchanged_values(spark, scratch):
    data = os.path.join(os.environ.get("TEST_DATA_DIR", ""), "sf0.1")
    if not os.path.isdir(data):
        pytest.skip("no sf0.1 folder")
    got = VJ.player_value_forecast(spark, data, scratch + "/values").toPandas()
    error = lambda c: np.abs(np.log1p(got[c]) - np.log1p(got.value)).mean()
    assert len(got) >= 100 and got.player_id.is_unique and (got.predicted_value >= 0).all()
    assert error("predicted_value") <= 0.8 * error("previous_value")
    assert spark.read.parquet(scratch + "/values/next_year").count() > 4 * len(got)


def test_value_features_know_nothing_of_the_last_year(spark, sf001):
    valuations, players, transfers = (read_table(spark, sf001, t) for t in ("player_valuations", "players", "transfers"))
    newest = V.newest_values(valuations).cache()
    until = newest.select("player_id", F.col("date").alias("__until"))
    late = valuations.join(until, "player_id").withColumn("market_value_in_eur", F.when(
        F.datediff("__until", "date") < 365, F.col("market_value_in_eur") * 9 + 5).otherwise(F.col("market_value_in_eur"))).drop("__until")
    a, b = (V.value_features(newest, v, players, transfers) for v in (valuations, late))
    assert a.exceptAll(b).isEmpty() and not a.isEmpty()


def test_blocks_of_seasons_are_drawn_together(spark, monkeypatch):
    """A league's fixtures are sent once for several blocks, which gives the same odds."""
    rows = [(i, "x", h, a, 0.5, 0.2, 0.3) for i, (h, a) in enumerate((h, a) for h in "abc" for a in "abc")]
    frame = spark.createDataFrame(rows, "fixture_id long, league_key string, home_team string, away_team string, home_win double, draw double, away_win double")
    odds = []
    for blocks in (1, SIM.BLOCKS_AT_ONCE, 50):
        monkeypatch.setattr(SIM, "BLOCKS_AT_ONCE", blocks)
        odds.append({tuple(r) for r in SIM.season_position_odds(frame, 6_500).collect()})
    assert SIM.BLOCKS_AT_ONCE > 1 and len(odds[0]) == 9 and odds[0] == odds[1] == odds[2]


def test_value_features_of_several_dates_come_at_once(spark, sf001):
    sources = [read_table(spark, sf001, t) for t in ("player_valuations", "players", "transfers")]
    newest = V.newest_values(sources[0]).cache()
    ahead = newest.withColumn("date", F.date_add("date", 365))
    both = V.value_features(newest.unionByName(ahead), *sources)
    apart = V.value_features(newest, *sources).unionByName(V.value_features(ahead, *sources))
    assert both.count() == apart.count() > newest.count() and both.exceptAll(apart).isEmpty()
