"""Match-history queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from touchline.plans import match_jobs as MJ

from oracle import check

CASES = [
    (MJ.current_match_results_table, MJ.CURRENT_MATCHES_SQL),
    (MJ.match_outcome_labels, MJ.MATCH_OUTCOME_LABELS_SQL),
    (MJ.match_row_flags, MJ.MATCH_ROW_VALIDATION_SQL),
    (MJ.team_matches, MJ.TEAM_MATCHES_SQL),
    (MJ.head_to_head_probabilities, MJ.HEAD_TO_HEAD_PROBABILITIES_SQL),
    (MJ.pair_score_rate, MJ.PAIR_SCORE_RATE_SQL),
    (MJ.season_standings, MJ.SEASON_STANDINGS_SQL),
    (MJ.ranked_season_standings, MJ.RANKED_SEASON_STANDINGS_SQL),
    (MJ.distinct_team_names, MJ.DISTINCT_TEAM_NAMES_SQL),
    (MJ.team_weighted_form, MJ.TEAM_WEIGHTED_FORM_SQL),
    (MJ.teams_in_league, MJ.TEAMS_IN_LEAGUE_SQL),
    (MJ.encoded_outcome_labels, MJ.ENCODED_OUTCOME_LABELS_SQL),
    (MJ.home_advantage_by_league, MJ.HOME_ADVANTAGE_BY_LEAGUE_SQL),
    (MJ.named_team_matches, MJ.NAMED_TEAM_MATCHES_SQL),
    (MJ.train_test_assignment, MJ.TRAIN_TEST_ASSIGNMENT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    check(spark, fn, sql, request.getfixturevalue(which), label=fn.__name__)


def test_standings_laws(spark, sf001):
    from pyspark.sql import functions as F
    table = MJ.season_standings(spark, sf001)
    bad = table.filter(F.col("played") != F.col("wins") + F.col("draws") + F.col("losses"))
    assert bad.count() == 0
    sums = (table.groupBy("league_id", "season")
            .agg(F.sum("goals_for").alias("gf"), F.sum("goals_against").alias("ga"))
            .filter(F.col("gf") != F.col("ga")))
    assert sums.count() == 0


def test_weighted_form_worked_value(spark):
    """Points 3, 3, 0, 1, 3 (newest first) give 5.35 / 6.85."""
    from touchline.operators import matches as M
    rows = [(i, 1, "2015/2016", 1, f"2015-08-{10 + i:02d}", 1 if i % 2 else 2,
             2 if i % 2 else 1, g_for if i % 2 else g_against, g_against if i % 2 else g_for,
             "2016-01-01 00:00:00")
            for i, (g_for, g_against) in zip(range(5, 0, -1),
                                             [(2, 0), (1, 0), (0, 1), (1, 1), (3, 2)])]
    schema = ("match_id long, league_id long, season string, stage int, match_date string, "
              "home_id long, away_id long, home_goals long, away_goals long, loaded_at string")
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, schema).withColumn(
        "match_date", F.to_date("match_date")).withColumn(
        "loaded_at", F.to_timestamp("loaded_at"))
    teams = spark.createDataFrame([(1,), (2,), (3,)], "team_id long")
    form = {r.team_id: r for r in M.team_weighted_form(M.results(df), teams).collect()}
    assert form[1].matches_used == 5
    assert abs(form[1].form - 5.35 / 6.85) < 1e-12
    assert form[3].matches_used == 0 and form[3].form == 0.0


def test_matches_for_names_and_pairs(spark, sf001):
    from pyspark.sql import functions as F
    from touchline.operators import matches as M
    from touchline.sources.tables import read_table
    res = M.results(read_table(spark, sf001, "matches"))
    teams = read_table(spark, sf001, "teams")
    two = teams.orderBy("team_id").limit(2).select("team_name", "team_id").collect()
    names = spark.createDataFrame([(two[0].team_name,)], "team_name string")
    ids = [r.team_id for r in teams.filter(F.col("team_name") == two[0].team_name).collect()]
    got = M.matches_for(res, names, teams)
    want = res.filter(F.col("home_id").isin(ids) | F.col("away_id").isin(ids))
    assert got.count() == want.count() == got.select("match_id").distinct().count()
    pairs = spark.createDataFrame([(two[0].team_name, two[1].team_name)],
                                  "home_team string, away_team string")
    pm = M.pair_matches(res, pairs, teams)
    assert pm.count() == res.filter(F.col("home_id").isin(ids)
                                    & (F.col("away_id") == two[1].team_id)).count()
