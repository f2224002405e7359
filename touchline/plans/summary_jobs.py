"""Summary jobs for monitoring: club transfer balances and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import clubs
from touchline.operators import features as FT
from touchline.operators import matches as M
from touchline.operators import players as PL
from touchline.plans.feature_jobs import MATCH_FEATURE_BUILD_SQL
from touchline.plans.match_jobs import RESULTS_SQL, SEASON_STANDINGS_SQL
from touchline.plans.player_jobs import DEDUPE_PLAYERS_BY_KEY_SQL
from touchline.sources.tables import Tables


def transfer_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return clubs.transfer_network_summary(Tables(spark, data_dir).transfers).select(
        "club_id", "transfer_season", "club_name", "transfers_in", "transfers_out",
        "fees_paid", "fees_received", "net_spend")


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team, league and season: results, goals, points and final
    position, with the team's name."""
    t = Tables(spark, data_dir)
    return M.team_season_summary(M.results(t.matches), t.teams).select(
        "league_id", "season", "team_id", "team_name", "position", "played", "wins", "draws",
        "losses", "goals_for", "goals_against", "goal_difference", "points")


def player_value_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valued player's market value now and a year before its newest
    valuation, with the change."""
    t = Tables(spark, data_dir)
    return PL.value_trajectory(t.player_valuations, t.players)


def club_squad_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed newest-of-year market value of each club's players, year by year."""
    return clubs.club_squad_value_trend(Tables(spark, data_dir).player_valuations).select(
        "club_id", "year", "players", "squad_value", "previous_year", "change")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the historical match features per season."""
    t = Tables(spark, data_dir)
    res = M.results(t.matches)
    feats = FT.match_features(res, t.teams, t.team_attributes)
    return FT.feature_drift(feats, res).select("season", "feature", "rows", "null_share",
                                               "mean", "stddev")


# --- reference SQL (DuckDB, over views named like the tables) -------------

TRANSFER_NETWORK_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
sides AS (
  SELECT to_club_id AS club_id, to_club_name AS club_name, 'in' AS direction,
         transfer_season, transfer_date, transfer_fee FROM t
  UNION ALL
  SELECT from_club_id, from_club_name, 'out', transfer_season, transfer_date, transfer_fee
  FROM t)
SELECT club_id, transfer_season,
       arg_max(club_name, (transfer_date, club_name)) AS club_name,
       count(*) FILTER (WHERE direction = 'in') AS transfers_in,
       count(*) FILTER (WHERE direction = 'out') AS transfers_out,
       coalesce(sum(transfer_fee) FILTER (WHERE direction = 'in'), 0.0) AS fees_paid,
       coalesce(sum(transfer_fee) FILTER (WHERE direction = 'out'), 0.0) AS fees_received,
       coalesce(sum(transfer_fee) FILTER (WHERE direction = 'in'), 0.0)
         - coalesce(sum(transfer_fee) FILTER (WHERE direction = 'out'), 0.0) AS net_spend
FROM sides GROUP BY club_id, transfer_season
"""

_FEATURES = ["home_goals_rolling_mean", "away_goals_rolling_mean", "home_team_form",
             "away_team_form", "build_up_speed", "build_up_passing", "chance_passing",
             "chance_shooting", "defence_pressure", "build_up_speed_away",
             "build_up_passing_away", "chance_passing_away", "chance_shooting_away",
             "defence_pressure_away", "head_to_head_wins", "head_to_head_draws",
             "home_goals_per_game", "home_conceded_per_game", "home_win_ratio"]

FEATURE_DRIFT_REPORT_SQL = f"""
WITH f AS ({MATCH_FEATURE_BUILD_SQL}), r AS ({RESULTS_SQL}),
long AS (
  {" UNION ALL ".join(
      f"SELECT r.season, '{c}' AS feature, CAST(f.{c} AS DOUBLE) AS value "
      f"FROM f JOIN r USING (match_id)" for c in _FEATURES)})
SELECT season, feature, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) / count(*) AS null_share,
       avg(value) AS mean, stddev_pop(value) AS stddev
FROM long GROUP BY season, feature
"""

TEAM_SEASON_SUMMARY_SQL = f"""
SELECT s.league_id, s.season, s.team_id, t.team_name,
       CAST(row_number() OVER (PARTITION BY s.league_id, s.season
                               ORDER BY s.points DESC, s.goals_for - s.goals_against DESC,
                                        s.team_id) AS INTEGER) AS position,
       s.played, s.wins, s.draws, s.losses, s.goals_for, s.goals_against,
       CAST(s.goals_for - s.goals_against AS INTEGER) AS goal_difference, s.points
FROM ({SEASON_STANDINGS_SQL}) s LEFT JOIN teams t ON t.team_id = s.team_id
"""

PLAYER_VALUE_TRAJECTORY_SQL = f"""
WITH v AS (SELECT * FROM player_valuations WHERE player_id IS NOT NULL),
latest AS (
  SELECT player_id, max(date) AS latest_date,
         arg_max(market_value_in_eur, (date, market_value_in_eur)) AS latest_value
  FROM v GROUP BY player_id),
earlier AS (
  SELECT v.player_id, max(v.date) AS earlier_date,
         arg_max(v.market_value_in_eur, (v.date, v.market_value_in_eur)) AS earlier_value
  FROM v JOIN latest l ON l.player_id = v.player_id
  WHERE v.date <= l.latest_date - INTERVAL 365 DAY
  GROUP BY v.player_id),
p AS (SELECT player_id, sub_position AS position FROM ({DEDUPE_PLAYERS_BY_KEY_SQL}) d)
SELECT l.player_id, p.position, l.latest_date, l.latest_value, e.earlier_date, e.earlier_value,
       l.latest_value - e.earlier_value AS value_change,
       CASE WHEN e.earlier_value <> 0
            THEN (l.latest_value - e.earlier_value)::DOUBLE / e.earlier_value END
         AS relative_change
FROM latest l LEFT JOIN earlier e ON e.player_id = l.player_id
LEFT JOIN p ON p.player_id = l.player_id
"""

CLUB_SQUAD_VALUE_TREND_SQL = """
WITH v AS (SELECT *, year(date) AS year FROM player_valuations WHERE player_id IS NOT NULL),
newest AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY player_id, year
                             ORDER BY date DESC, market_value_in_eur DESC,
                                      current_club_id DESC) = 1),
per_club AS (
  SELECT current_club_id AS club_id, year, count(*) AS players,
         CAST(sum(market_value_in_eur) AS BIGINT) AS squad_value
  FROM newest GROUP BY 1, 2)
SELECT club_id, CAST(year AS INTEGER) AS year, players, squad_value,
       CAST(lag(year) OVER (PARTITION BY club_id ORDER BY year) AS INTEGER) AS previous_year,
       squad_value - lag(squad_value) OVER (PARTITION BY club_id ORDER BY year) AS change
FROM per_club
"""
