"""Club spells, ageing curves, file checks, similar players, goal strengths and tuned weights."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.operators import goal_strengths as GS
from touchline.operators import matches as M
from touchline.operators import similar_players as SP
from touchline.operators.backtest import known_before
from touchline.operators.ml import assign_split
from touchline.plans import backtest_jobs as BJ
from touchline.plans import match_jobs as MJ
from touchline.plans import player_jobs as PJ
from touchline.plans import value_jobs as VJ
from touchline.schemas import table_schema
from touchline.sources.tables import read_table

from oracle import check

CASES = [(VJ.player_club_spells, VJ.PLAYER_CLUB_SPELLS_SQL), (VJ.value_ageing_curves, VJ.VALUE_AGEING_CURVES_SQL),
         (PJ.player_file_validation, PJ.PLAYER_FILE_VALIDATION_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    check(spark, fn, sql, request.getfixturevalue(which), label=fn.__name__)


def _save(spark, folder, **tables):
    """Rows made up for the test; columns that a table's rows don't name are null."""
    for name, rows in tables.items():
        schema = table_schema(name)
        known = [tuple(row.get(c) for c in schema.names) for row in rows]
        spark.createDataFrame(known, schema).write.parquet(f"{folder}/{name}.parquet")


def test_every_rule_of_the_player_files(spark, scratch):
    from datetime import date, datetime
    born = datetime(2000, 5, 1, 12)
    _save(spark, scratch, competitions=[{"competition_id": "GB1"}], players=[
        {"player_id": 1, "date_of_birth": born, "height_in_cm": float("nan"), "current_club_domestic_competition_id": "GB1"},
        {"player_id": 1, "date_of_birth": born, "current_club_domestic_competition_id": "GB1"},
        {"player_id": 2, "market_value_in_eur": 5, "highest_market_value_in_eur": 4},
        {"player_id": 2, "market_value_in_eur": -5, "current_club_domestic_competition_id": "gb1"},
        {"player_id": None, "highest_market_value_in_eur": -1}],
        player_valuations=[
        {"player_id": None, "market_value_in_eur": -1}, {"player_id": 9, "date": date(1900, 1, 1)}, {"player_id": 9},
        {"player_id": 1, "date": date(2000, 4, 30)}, {"player_id": 1, "date": date(2000, 5, 1)},
        {"player_id": 1, "player_club_domestic_competition_id": "GB1 "}],
        transfers=[
        {"player_id": 1, "from_club_id": 3, "to_club_id": 3, "transfer_fee": float("nan"), "market_value_in_eur": -2.0},
        {"player_id": 8, "from_club_id": 3, "transfer_date": date(1990, 1, 1)}])
    got = {tuple(r) for r in PJ.player_file_validation(spark, scratch, scratch + "/out").collect()}
    values, moves = "player_valuations", "transfers"
    assert got == {
        ("players", "conflicting_player", 2, 2), ("players", "above_highest", 2, 1), ("players", "negative_amount", 2, 1),
        ("players", "unknown_competition", 2, 1), ("players", "negative_amount", None, 1),
        (values, "missing_player", None, 1), (values, "negative_amount", None, 1), (values, "unknown_player", 9, 2),
        (values, "before_birth", 1, 1), (values, "unknown_competition", 1, 1),
        (moves, "same_club", 1, 1), (moves, "negative_amount", 1, 1), (moves, "unknown_player", 8, 1)}
    kept = spark.read.parquet(scratch + "/out/transfers").filter("player_id = 1").first()
    assert np.isnan(kept.transfer_fee) and sorted(kept.reasons) == ["negative_amount", "same_club"]


@pytest.mark.parametrize("cell_players", [20, 1_000])
def test_similar_players_are_the_nearest_of_all(spark, sf001, scratch, cell_players):
    got = PJ.similar_players(spark, sf001, scratch + "/out", cell_players=cell_players).toPandas().sort_values(["player_id", "rank"])
    people = SP.comparable_players(read_table(spark, sf001, "players")).toPandas()
    found = {player: rows for player, rows in got.groupby("player_id")}
    for _, rows in people.groupby("position"):
        at = rows[SP.TRAITS].to_numpy()
        apart = np.sqrt(((at[:, None] - at) ** 2).sum(2))
        places = {player: row for row, player in enumerate(rows.player_id)}
        for player, row in places.items():
            want = np.sort(np.delete(apart[row], row))[:10]
            if len(want):
                mine = found.pop(player)
                assert list(mine["rank"]) == list(range(1, len(want) + 1)) and np.allclose(mine.distance, want)
                assert mine.similar_id.is_unique and player not in set(mine.similar_id)
                assert np.allclose(apart[row, [places[p] for p in mine.similar_id]], mine.distance)
    assert not found


def test_many_equal_players_share_cells_of_bounded_size(spark):
    alike = spark.range(3_000).selectExpr("'back' AS position", "id AS player_id", "0D AS age", "0D AS height", "0D AS value",
                                          "cast(xxhash64(id) AS double) AS spread")
    placed, trees = SP.in_cells(alike, cell_players=100)
    assert placed.groupBy("cell").count().agg(F.max("count")).first()[0] <= 100 and placed.count() == 3_000
    near = SP.similar_players(SP.within_cells(placed, 10).persist(), trees, 10)
    assert near.count() == 30_000 and near.filter("distance > 0 OR player_id = similar_id").isEmpty()


def test_goal_strengths_are_the_best_ones(spark, odd):
    """At the best values the slope of the penalised likelihood is 0 for every factor."""
    res = M.results(read_table(spark, odd, "matches"))
    got = MJ.team_goal_strengths(spark, odd).toPandas()
    rows = res.toPandas()
    assert len(got) == len({(league, team) for side in ("home_id", "away_id") for league, team in zip(rows.league_id, rows[side])})
    for league, some in rows.groupby("league_id"):
        rated = got[got.league_id == league].set_index("team_id")
        days = np.array([(max(some.match_date) - day).days for day in some.match_date])
        weight = 0.5 ** (days / 365)
        base, home = rated.base.iloc[0], rated.home.iloc[0]
        at = lambda side, c: rated[c].loc[some[side]].to_numpy()
        host = weight * (some.home_goals - base * home * at("home_id", "attack") * at("away_id", "defence"))
        visitor = weight * (some.away_goals - base * at("away_id", "attack") * at("home_id", "defence"))
        assert abs(sum(host) + sum(visitor) - np.log(base)) < 1e-5 and abs(sum(host) - np.log(home)) < 1e-5
        for team, r in rated.iterrows():
            hosts, visits = (some.home_id == team).to_numpy(), (some.away_id == team).to_numpy()
            assert abs(host[hosts].sum() + visitor[visits].sum() - np.log(r.attack)) < 1e-5
            assert abs(host[visits].sum() + visitor[hosts].sum() - np.log(r.defence)) < 1e-5
            assert r.matches == hosts.sum() + visits.sum()


def test_goal_strengths_of_a_league_depend_on_it_alone(spark, odd):
    res = M.results(read_table(spark, odd, "matches"))
    one = res.select(F.min("league_id")).first()[0]
    alone, among = (GS.team_goal_strengths(r).filter(F.col("league_id") == one).orderBy("team_id").toPandas()
                    for r in (res.filter(F.col("league_id") == one), res))
    assert np.allclose(alone, among, rtol=1e-9)


def test_tuned_weights_beat_every_other_choice(spark, sf001):
    got = {r.setting: r for r in BJ.forecast_weight_tuning(spark, sf001).collect()}
    scores = assign_split(BJ.forecast_backtest(spark, sf001)).groupBy("is_test").agg(F.avg("brier")).collect()
    assert {s[0]: pytest.approx(s[1]) for s in scores} == {False: got["reference"].train_brier, True: got["reference"].test_brier}
    known = assign_split(known_before(M.results(read_table(spark, sf001, "matches")))).filter("not is_test").toPandas()
    goals = np.sign(known.home_goals - known.away_goals).to_numpy()

    def score(history, form, home_advantage):
        home = history * known.h2h_home + form * known.form_home + home_advantage * 0.45
        away = history * known.h2h_away + form * known.form_away
        miss = lambda p, prior, happened: (0.7 * p + 0.3 * prior - happened) ** 2
        return (miss(home, 0.45, goals > 0) + miss(1 - home - away, 0.25, goals == 0) + miss(away, 0.3, goals < 0)).mean()

    best = got["fitted"]
    assert score(*best[1:4]) == pytest.approx(best.train_brier) and sum(best[1:4]) == pytest.approx(1) and min(best[1:4]) >= 0
    assert all(score(a / 25, b / 25, (25 - a - b) / 25) >= best.train_brier - 1e-12 for a in range(26) for b in range(26 - a))
