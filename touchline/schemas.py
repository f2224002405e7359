"""Declared schemas of the input tables and of the standings response body."""

from __future__ import annotations

from pyspark.sql import types as T

# Schemas are kept as DDL text and parsed on first use: parsing needs a live
# Spark session, and Python workers import this module without one.
_DDL: dict[str, str] = {}
_CACHE: dict[str, T.StructType] = {}

_DDL["COMPETITIONS"] = (
    "competition_id string, competition_code string, name string, sub_type string, "
    "type string, country_id bigint, country_name string, domestic_league_code string, "
    "confederation string, url string, is_major_national_league boolean")

_DDL["TEAMS"] = (
    "team_id bigint, team_name string, short_name string, league_id bigint, "
    "league_name string, league_key string, country_name string")

_DDL["TEAM_ALIASES"] = ("feed_name string, history_name string, source string")

_DDL["TEAM_ATTRIBUTES"] = (
    "snapshot_id bigint, team_id bigint, snapshot_date date, build_up_speed int, "
    "build_up_passing int, chance_passing int, chance_shooting int, defence_pressure int")

_DDL["MATCHES"] = (
    "match_id bigint, league_id bigint, season string, stage int, match_date date, "
    "home_id bigint, away_id bigint, home_goals bigint, away_goals bigint, "
    "loaded_at timestamp")

_DDL["PLAYERS"] = (
    "player_id bigint, first_name string, last_name string, name string, "
    "last_season bigint, current_club_id bigint, player_code string, "
    "country_of_birth string, city_of_birth string, country_of_citizenship string, "
    "date_of_birth timestamp, sub_position string, position string, foot string, "
    "height_in_cm double, contract_expiration_date timestamp, agent_name string, "
    "image_url string, url string, current_club_domestic_competition_id string, "
    "current_club_name string, market_value_in_eur bigint, "
    "highest_market_value_in_eur bigint")

_DDL["PLAYER_VALUATIONS"] = (
    "player_id bigint, date date, market_value_in_eur bigint, current_club_id bigint, "
    "player_club_domestic_competition_id string")

_DDL["TRANSFERS"] = (
    "player_id bigint, transfer_date date, transfer_season string, from_club_id bigint, "
    "to_club_id bigint, from_club_name string, to_club_name string, transfer_fee double, "
    "market_value_in_eur double, player_name string")

_DDL["STANDINGS_RESPONSES"] = (
    "response_id bigint, league_key string, league_name string, season int, "
    "requested_at timestamp, status_code int, body string")

_DDL["FIXTURES"] = (
    "fixture_id bigint, league_key string, season int, round int, kickoff timestamp, "
    "home_team string, away_team string")

_DDL["INGESTION_RUNS"] = (
    "last_update timestamp_ntz, status string, leagues_updated array<string>")

# The part of a standings response body that the jobs read.  Fields absent
# from an entry parse as null.
_DDL["STANDINGS_ENTRY"] = (
    "rank int, team struct<id: bigint, name: string>, points int, goalsDiff int, "
    "form string, update string, "
    "all struct<played: int, win: int, draw: int, lose: int, "
    "goals: struct<for: int, against: int>>")



def _standings_body() -> T.StructType:
    league = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("standings", T.ArrayType(T.ArrayType(_get("STANDINGS_ENTRY")))),
    ])
    element = T.StructType([T.StructField("league", league)])
    return T.StructType([T.StructField("response", T.ArrayType(element))])


# A flattened league table row.
_DDL["LEAGUE_TABLE"] = (
    "league_key string, league string, rank int, team_name string, points int, "
    "played int, win int, draw int, lose int, goals_diff int, form string, "
    "last_update timestamp")

RATINGS = ["build_up_speed", "build_up_passing", "chance_passing",
           "chance_shooting", "defence_pressure"]

TABLE_NAMES = {
    "competitions": "COMPETITIONS",
    "teams": "TEAMS",
    "team_aliases": "TEAM_ALIASES",
    "team_attributes": "TEAM_ATTRIBUTES",
    "matches": "MATCHES",
    "players": "PLAYERS",
    "player_valuations": "PLAYER_VALUATIONS",
    "transfers": "TRANSFERS",
    "standings_responses": "STANDINGS_RESPONSES",
    "fixtures": "FIXTURES",
    "ingestion_runs": "INGESTION_RUNS",
}


def _get(name: str) -> T.StructType:
    if name not in _CACHE:
        if name == "STANDINGS_BODY":
            _CACHE[name] = _standings_body()
        else:
            _CACHE[name] = T.StructType.fromDDL(_DDL[name])
    return _CACHE[name]


def table_schema(table: str) -> T.StructType | None:
    """Declared schema of a known table, or None."""
    key = TABLE_NAMES.get(table)
    return _get(key) if key else None


def ddl(name: str) -> str:
    return _DDL[name]


def __getattr__(name: str) -> T.StructType:
    if name in _DDL or name == "STANDINGS_BODY":
        return _get(name)
    raise AttributeError(name)
