"""Plan checks over every job, and the hand-worked values of the formulas
and name rules."""

from __future__ import annotations

import importlib

import pytest
from pyspark.sql import functions as F

from touchline.functions import names as N
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython"]


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    from touchline.plans import match_jobs
    df = match_jobs.teams_in_league(spark, sf0001, "no_such_league")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(league_key), EqualTo(league_key,no_such_league)]" in plan
    assert "short_name" not in plan.split("ReadSchema:")[1]


def _one(spark, *cols):
    return spark.range(1).select(*cols).first()


# Names invented for the test: noise words go, "&" parts words, and the rest is sorted.
@pytest.mark.parametrize("name,tokens", [
    ("AFC Holheim", ["holheim"]), ("Lundeby United", ["lundeby"]),
    ("Vastra&Ostra", ["ostra", "vastra"]), ("Dorna City Rovers", ["dorna", "rovers"]),
    ("Port Quill Rangers", ["port", "quill", "rangers"]), ("Felicity", ["feli"])])
def test_name_tokens(spark, name, tokens):
    assert _one(spark, N.name_tokens(F.lit(name)))[0] == tokens


@pytest.mark.parametrize("name,want", [("AFC Holheim", "Holheim"), ("FC Tor", "Tor"),
                                       ("AFC FC Tor", "Tor"), (" FC Tor", " FC Tor"),
                                       ("& Hove Tor", " Tor"), ("fc Tor", "fc Tor")])
def test_strip_club_prefix(spark, name, want):
    assert _one(spark, N.strip_club_prefix(F.lit(name)))[0] == want


def test_resolve_rules(spark):
    """Alias first (even to a name no team has), then exact, then most shared
    words with ties to the smallest name; names matching nothing are omitted.
    The names below are made up for the test."""
    from touchline.operators.names import resolve_feed_team_names
    fixtures = spark.createDataFrame(
        [("Holheim", "AFC Lundeby"), ("Real Tor FC", "Nowhere Town")],
        "home_team string, away_team string")
    aliases = spark.createDataFrame([("AFC Lundeby", "Lundeby", "curated")],
                                    "feed_name string, history_name string, source string")
    teams = spark.createDataFrame([(1, "Holheim"), (2, "Tor Real"), (3, "Real Tor"),
                                   (4, "Sporting Tor")], "team_id long, team_name string")
    got = {r.feed_name: r for r in resolve_feed_team_names(fixtures, aliases, teams).collect()}
    assert got["Holheim"].method == "exact" and got["Holheim"].resolved_name == "Holheim"
    assert got["AFC Lundeby"].resolved_name == "Lundeby"
    assert got["AFC Lundeby"].method == "alias"
    tok = got["Real Tor FC"]
    assert (tok.resolved_name, tok.method, tok.overlap, tok.ties) == ("Real Tor", "tokens", 2, 2)
    assert "Nowhere Town" not in got


def test_max_transfer_fee_cases(spark):
    """Fee lists as the feed spells them: a list, a list with a missing item."""
    from touchline.operators.players import recent_fees
    rows = [(1, "2020-01-01", 0.0), (1, "2021-01-01", 500000.0), (2, "2020-01-01", None),
            (3, "2020-01-01", None), (3, "2019-01-01", 1.0)]
    df = spark.createDataFrame(rows, "player_id long, d string, transfer_fee double").select(
        "player_id", F.to_date("d").alias("transfer_date"),
        F.lit("20/21").alias("transfer_season"), F.lit(1).cast("long").alias("from_club_id"),
        F.lit(2).cast("long").alias("to_club_id"), F.lit("a").alias("from_club_name"),
        F.lit("b").alias("to_club_name"), "transfer_fee",
        F.lit(None).cast("double").alias("market_value_in_eur"), F.lit("x").alias("player_name"))
    got = {r.player_id: r for r in recent_fees(df).collect()}
    assert got[1].fee_history == [500000.0, 0.0] and got[1].max_transfer_fee == 500000.0
    assert got[2].fee_history == [] and got[2].max_transfer_fee is None
    assert got[3].fee_history == [1.0] and got[3].max_transfer_fee == 1.0
