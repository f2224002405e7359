"""Jobs that build match features, one table or the full feature build."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import features as FT
from touchline.operators import league_tables as LT
from touchline.operators import matches as M
from touchline.plans.match_jobs import CURRENT_MATCHES_SQL, RESULTS_SQL
from touchline.schemas import RATINGS
from touchline.session import job_dir, source_tag
from touchline.sources import files
from touchline.sources.tables import Tables

log = logging.getLogger(__name__)


def _results(spark, data_dir):
    return M.results(Tables(spark, data_dir).matches)


def rolling_venue_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.with_venue_rolling(_results(spark, data_dir)).select(
        "match_id", "home_id", "away_id", "home_goals_rolling_mean", "away_goals_rolling_mean")


def rolling_venue_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.with_venue_rolling(_results(spark, data_dir)).select(
        "match_id", "home_id", "away_id", "home_team_form", "away_team_form")


def point_in_time_venue_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.with_venue_rolling(_results(spark, data_dir), point_in_time=True).select(
        "match_id", "home_goals_rolling_mean", "home_team_form",
        "away_goals_rolling_mean", "away_team_form")


def rolling_all_venue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.with_all_venue_stats(_results(spark, data_dir)).select(
        "match_id", "home_id", "home_goals_per_game", "home_conceded_per_game",
        "home_win_ratio")


def point_in_time_all_venue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.with_all_venue_stats(_results(spark, data_dir), point_in_time=True).select(
        "match_id", "home_id", "home_goals_per_game", "home_conceded_per_game",
        "home_win_ratio")


def head_to_head_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.with_head_to_head(_results(spark, data_dir)).select(
        "match_id", "home_id", "away_id", "head_to_head_wins", "head_to_head_draws")


def point_in_time_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.with_head_to_head(_results(spark, data_dir), point_in_time=True).select(
        "match_id", "home_id", "away_id", "head_to_head_wins", "head_to_head_draws")


def pre_match_table_features(spark: SparkSession, data_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Both teams' league position, points and title hopes before every match,
    written as a feature table."""
    out = output_dir or job_dir(spark, "pre_match_table_features", source_tag(data_dir))
    files.write_parquet(LT.pre_match_table_features(_results(spark, data_dir), Tables(spark, data_dir).teams), out)
    return spark.read.parquet(out)


def latest_team_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.latest_team_attributes(Tables(spark, data_dir).team_attributes)


def matches_with_latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    res = M.results(t.matches).select("match_id", "home_id", "away_id")
    return FT.with_latest_attributes(res, t.team_attributes).select(
        "match_id", "home_id", "away_id", *RATINGS, *[c + "_away" for c in RATINGS])


def point_in_time_team_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FT.point_in_time_attributes(M.results(t.matches), t.team_attributes).select(
        "match_id", *RATINGS, *[c + "_away" for c in RATINGS])


def matches_with_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    cur = M.current_matches(t.matches).select("match_id", "match_date", "home_id", "away_id")
    return FT.with_team_names(cur, t.teams).select(
        "match_id", "match_date", "home_id", "away_id", "team_name_home", "team_name_away")


def match_feature_table(spark: SparkSession, data_dir: str,
                        point_in_time: bool = False) -> DataFrame:
    """The feature rows, not yet stored."""
    t = Tables(spark, data_dir)
    return FT.match_features(M.results(t.matches), t.teams, t.team_attributes,
                             point_in_time)


def match_feature_build(spark: SparkSession, data_dir: str, point_in_time: bool = False,
                        output_dir: str | None = None) -> DataFrame:
    """The batch entry point: report feed freshness, build the 19 features of
    every result from tables read with declared schemas, replace the stored
    feature table and return it as stored."""
    from touchline.operators.ingest import data_freshness
    from touchline.session import job_dir
    from touchline.sources import files
    fresh = data_freshness(Tables(spark, data_dir).ingestion_runs).first()
    if fresh is not None:
        log.info("feed last updated %s (%s days %s hours ago)",
                 fresh.last_update, fresh.age_days, fresh.age_hours)
    out = output_dir or job_dir(spark, "match_feature_build",
                                "point_in_time" if point_in_time else "historical")
    files.write_parquet(match_feature_table(spark, data_dir, point_in_time), out)
    return spark.read.parquet(out)


# --- reference SQL (DuckDB, over views named like the tables) -------------

_VENUE_WINDOWS = """
  WINDOW wh AS (PARTITION BY home_id ORDER BY match_date, match_id
                ROWS BETWEEN {lo} AND {hi}),
         wa AS (PARTITION BY away_id ORDER BY match_date, match_id
                ROWS BETWEEN {lo} AND {hi})
"""

_VENUE_SELECT = f"""
SELECT match_id, home_id, away_id,
       avg(home_goals) OVER wh AS home_goals_rolling_mean,
       avg(CASE WHEN home_goals > away_goals THEN 1.0 WHEN home_goals = away_goals
                THEN 0.5 ELSE 0.0 END) OVER wh AS home_team_form,
       avg(away_goals) OVER wa AS away_goals_rolling_mean,
       avg(CASE WHEN away_goals > home_goals THEN 1.0 WHEN away_goals = home_goals
                THEN 0.5 ELSE 0.0 END) OVER wa AS away_team_form
FROM ({RESULTS_SQL}) r
"""

ROLLING_VENUE_SQL = _VENUE_SELECT + _VENUE_WINDOWS.format(lo="4 PRECEDING", hi="CURRENT ROW")
POINT_IN_TIME_VENUE_SQL = _VENUE_SELECT + _VENUE_WINDOWS.format(lo="5 PRECEDING",
                                                                 hi="1 PRECEDING")

ROLLING_VENUE_GOALS_SQL = f"""
SELECT match_id, home_id, away_id, home_goals_rolling_mean, away_goals_rolling_mean
FROM ({ROLLING_VENUE_SQL}) v
"""

ROLLING_VENUE_FORM_SQL = f"""
SELECT match_id, home_id, away_id, home_team_form::DOUBLE AS home_team_form,
       away_team_form::DOUBLE AS away_team_form
FROM ({ROLLING_VENUE_SQL}) v
"""

POINT_IN_TIME_VENUE_FEATURES_SQL = f"""
SELECT match_id, home_goals_rolling_mean, home_team_form::DOUBLE AS home_team_form,
       away_goals_rolling_mean, away_team_form::DOUBLE AS away_team_form
FROM ({POINT_IN_TIME_VENUE_SQL}) v
"""

_SIDES_SQL = f"""
WITH r AS ({RESULTS_SQL})
SELECT match_id, match_date, home_id AS team_id, true AS is_home, home_id, home_goals,
       away_goals, home_goals AS gf, away_goals AS ga FROM r
UNION ALL
SELECT match_id, match_date, away_id, false, home_id, home_goals, away_goals,
       away_goals, home_goals FROM r
"""

ROLLING_ALL_VENUE_STATS_SQL = f"""
SELECT match_id, home_id, home_goals_per_game, home_conceded_per_game, home_win_ratio
FROM (
  SELECT *, avg(home_goals) OVER w AS home_goals_per_game,
         avg(away_goals) OVER w AS home_conceded_per_game,
         avg(CASE WHEN home_goals > away_goals THEN 3 WHEN home_goals = away_goals THEN 1
                  ELSE 0 END) OVER w / 3.0 AS home_win_ratio
  FROM ({_SIDES_SQL}) s
  WINDOW w AS (PARTITION BY team_id ORDER BY match_date, match_id
               ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)) x
WHERE is_home
"""

POINT_IN_TIME_ALL_VENUE_STATS_SQL = f"""
SELECT match_id, home_id, home_goals_per_game, home_conceded_per_game, home_win_ratio
FROM (
  SELECT *, avg(gf) OVER w AS home_goals_per_game, avg(ga) OVER w AS home_conceded_per_game,
         avg(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) OVER w / 3.0
           AS home_win_ratio
  FROM ({_SIDES_SQL}) s
  WINDOW w AS (PARTITION BY team_id ORDER BY match_date, match_id
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) x
WHERE is_home
"""

HEAD_TO_HEAD_COUNTS_SQL = f"""
WITH r AS ({RESULTS_SQL}),
pairs AS (
  SELECT least(home_id, away_id) AS a, greatest(home_id, away_id) AS b,
         sum(CASE WHEN home_goals > away_goals THEN 1 ELSE 0 END) AS w,
         sum(CASE WHEN home_goals = away_goals THEN 1 ELSE 0 END) AS d
  FROM r GROUP BY 1, 2)
SELECT match_id, home_id, away_id, CAST(w AS BIGINT) AS head_to_head_wins,
       CAST(d AS BIGINT) AS head_to_head_draws
FROM r JOIN pairs ON least(home_id, away_id) = a AND greatest(home_id, away_id) = b
"""

POINT_IN_TIME_HEAD_TO_HEAD_SQL = f"""
WITH r AS ({RESULTS_SQL})
SELECT x.match_id, x.home_id, x.away_id,
       CAST(count(y.match_id) FILTER (WHERE y.home_goals > y.away_goals) AS BIGINT)
         AS head_to_head_wins,
       CAST(count(y.match_id) FILTER (WHERE y.home_goals = y.away_goals) AS BIGINT)
         AS head_to_head_draws
FROM r x LEFT JOIN r y
  ON least(x.home_id, x.away_id) = least(y.home_id, y.away_id)
 AND greatest(x.home_id, x.away_id) = greatest(y.home_id, y.away_id)
 AND (y.match_date < x.match_date OR (y.match_date = x.match_date AND y.match_id < x.match_id))
GROUP BY x.match_id, x.home_id, x.away_id
"""

_RATINGS_SQL = ["build_up_speed", "build_up_passing", "chance_passing", "chance_shooting",
                "defence_pressure"]

LATEST_TEAM_ATTRIBUTES_SQL = "SELECT team_id, " + ", ".join(
    f"arg_max({c}, (snapshot_date, snapshot_id)) FILTER (WHERE {c} IS NOT NULL) AS {c}"
    for c in _RATINGS_SQL) + " FROM team_attributes GROUP BY team_id"

MATCHES_WITH_LATEST_ATTRIBUTES_SQL = f"""
WITH r AS ({RESULTS_SQL}), l AS ({LATEST_TEAM_ATTRIBUTES_SQL})
SELECT r.match_id, r.home_id, r.away_id,
       {", ".join(f"h.{c}" for c in _RATINGS_SQL)},
       {", ".join(f"a.{c} AS {c}_away" for c in _RATINGS_SQL)}
FROM r LEFT JOIN l h ON h.team_id = r.home_id LEFT JOIN l a ON a.team_id = r.away_id
"""

POINT_IN_TIME_TEAM_ATTRIBUTES_SQL = f"""
WITH r AS ({RESULTS_SQL}),
h AS (
  SELECT r.match_id, {", ".join(
      f"arg_max(t.{c}, (t.snapshot_date, t.snapshot_id)) FILTER (WHERE t.{c} IS NOT NULL) AS {c}"
      for c in _RATINGS_SQL)}
  FROM r LEFT JOIN team_attributes t ON t.team_id = r.home_id
                                     AND t.snapshot_date <= r.match_date
  GROUP BY r.match_id),
a AS (
  SELECT r.match_id, {", ".join(
      f"arg_max(t.{c}, (t.snapshot_date, t.snapshot_id)) FILTER (WHERE t.{c} IS NOT NULL) AS {c}"
      for c in _RATINGS_SQL)}
  FROM r LEFT JOIN team_attributes t ON t.team_id = r.away_id
                                     AND t.snapshot_date <= r.match_date
  GROUP BY r.match_id)
SELECT h.match_id, {", ".join(f"h.{c}" for c in _RATINGS_SQL)},
       {", ".join(f"a.{c} AS {c}_away" for c in _RATINGS_SQL)}
FROM h JOIN a USING (match_id)
"""

MATCHES_WITH_TEAM_NAMES_SQL = f"""
SELECT c.match_id, c.match_date, c.home_id, c.away_id, h.team_name AS team_name_home,
       a.team_name AS team_name_away
FROM ({CURRENT_MATCHES_SQL}) c
LEFT JOIN teams h ON h.team_id = c.home_id LEFT JOIN teams a ON a.team_id = c.away_id
"""

MATCH_FEATURE_BUILD_SQL = f"""
WITH r AS ({RESULTS_SQL}),
v AS ({ROLLING_VENUE_SQL}), s AS ({ROLLING_ALL_VENUE_STATS_SQL}),
h AS ({HEAD_TO_HEAD_COUNTS_SQL}), l AS ({MATCHES_WITH_LATEST_ATTRIBUTES_SQL}),
n AS ({MATCHES_WITH_TEAM_NAMES_SQL})
SELECT r.match_id, r.match_date, r.home_id, r.away_id, n.team_name_home, n.team_name_away,
       CASE WHEN r.home_goals > r.away_goals THEN 'win'
            WHEN r.home_goals = r.away_goals THEN 'draw' ELSE 'loss' END AS label,
       v.home_goals_rolling_mean, v.away_goals_rolling_mean,
       v.home_team_form::DOUBLE AS home_team_form, v.away_team_form::DOUBLE AS away_team_form,
       {", ".join(f"l.{c}" for c in _RATINGS_SQL)},
       {", ".join(f"l.{c}_away" for c in _RATINGS_SQL)},
       h.head_to_head_wins, h.head_to_head_draws, s.home_goals_per_game,
       s.home_conceded_per_game, s.home_win_ratio
FROM r JOIN v USING (match_id) JOIN s USING (match_id) JOIN h USING (match_id)
JOIN l USING (match_id) JOIN n USING (match_id)
"""

PRE_MATCH_TABLE_FEATURES_SQL = f"""
WITH m AS ({RESULTS_SQL}),
s AS (
  SELECT league_id, season, match_date, home_id AS team_id, home_goals - away_goals AS gd,
         CASE WHEN home_goals > away_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END AS pts FROM m
  UNION ALL
  SELECT league_id, season, match_date, away_id, away_goals - home_goals,
         CASE WHEN home_goals < away_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END FROM m),
d AS (SELECT DISTINCT league_id, season, match_date FROM m),
x AS (SELECT league_id, season, team_id FROM s
      UNION SELECT d.league_id, d.season, t.team_id FROM d JOIN teams t ON t.league_id = d.league_id),
tab AS (
  SELECT d.league_id, d.season, d.match_date, x.team_id,
         coalesce(sum(s.pts) FILTER (WHERE s.match_date < d.match_date), 0) AS points,
         coalesce(sum(s.gd) FILTER (WHERE s.match_date < d.match_date), 0) AS gd,
         count(s.pts) FILTER (WHERE s.match_date >= d.match_date) AS open
  FROM d JOIN x ON x.league_id = d.league_id AND x.season = d.season
  LEFT JOIN s ON s.league_id = x.league_id AND s.season = x.season AND s.team_id = x.team_id
  GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, season, match_date
                               ORDER BY points DESC, gd DESC, team_id) AS position,
         points + 3 * open >= max(points) OVER (PARTITION BY league_id, season, match_date) AS race FROM tab)
SELECT m.match_id, h.position::INTEGER AS home_position, h.points::INTEGER AS home_points,
       a.position::INTEGER AS away_position, a.points::INTEGER AS away_points,
       h.race AS home_in_title_race, a.race AS away_in_title_race
FROM m JOIN r h ON (h.league_id, h.season, h.match_date, h.team_id) = (m.league_id, m.season, m.match_date, m.home_id)
JOIN r a ON (a.league_id, a.season, a.match_date, a.team_id) = (m.league_id, m.season, m.match_date, m.away_id)
"""
