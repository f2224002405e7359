"""Jobs that evaluate the fixture forecast on matches already played."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import backtest as BT
from touchline.operators import matches as M
from touchline.plans.match_jobs import RESULTS_SQL
from touchline.sources.tables import Tables


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per played match: the smoothed forecast from information before
    kick-off, the outcome and the Brier score."""
    return BT.point_in_time_forecast(M.results(Tables(spark, data_dir).matches)).select(
        "match_id", "home_id", "away_id", "form_home", "form_away", "home_win", "draw",
        "away_win", "label", "brier")


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted versus observed outcome shares per probability decile."""
    backtest = BT.point_in_time_forecast(M.results(Tables(spark, data_dir).matches))
    return BT.calibration(backtest).select("outcome", "bin", "matches", "mean_predicted",
                                           "observed_rate")


def forecast_weight_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast's set weights beside weights learned from history, judged on held-out matches."""
    return BT.tuned_weights(M.results(Tables(spark, data_dir).matches))


# --- reference SQL (DuckDB, over views named like the tables) -------------

_WEIGHTED = """
CASE WHEN len(l) > 0 THEN
  list_sum(list_transform(list_reverse(l), lambda x, i: x / i))
  / (3 * list_sum(list_transform(list_reverse(l), lambda x, i: 1.0 / i)))
ELSE 0.0 END
"""

FORECAST_BACKTEST_SQL = f"""
WITH r AS ({RESULTS_SQL}),
sides AS (
  SELECT match_id, match_date, home_id AS team_id, true AS is_home,
         CASE WHEN home_goals > away_goals THEN 3.0 WHEN home_goals = away_goals THEN 1.0
              ELSE 0.0 END AS pts FROM r
  UNION ALL
  SELECT match_id, match_date, away_id, false,
         CASE WHEN away_goals > home_goals THEN 3.0 WHEN home_goals = away_goals THEN 1.0
              ELSE 0.0 END FROM r),
lists AS (
  SELECT match_id, is_home, team_id, match_date,
         coalesce(list(pts) OVER (PARTITION BY team_id ORDER BY match_date, match_id
                                  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), []) AS l
  FROM sides),
forms AS (
  SELECT match_id, max(CASE WHEN is_home THEN f END) AS form_home,
         max(CASE WHEN NOT is_home THEN f END) AS form_away
  FROM (SELECT match_id, is_home, first_value({_WEIGHTED}) OVER (
          PARTITION BY team_id, match_date ORDER BY match_id) AS f FROM lists) x GROUP BY match_id),
met AS (
  SELECT *,
    count(*) OVER w AS n,
    sum(CASE WHEN home_goals > away_goals THEN 1 ELSE 0 END) OVER w AS hw,
    sum(CASE WHEN home_goals < away_goals THEN 1 ELSE 0 END) OVER w AS aw
  FROM r
  WINDOW w AS (PARTITION BY home_id, away_id ORDER BY match_date, match_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
prior AS (
  SELECT * REPLACE (first_value(n) OVER d AS n, first_value(hw) OVER d AS hw,
                    first_value(aw) OVER d AS aw)
  FROM met WINDOW d AS (PARTITION BY home_id, away_id, match_date ORDER BY match_id)),
raw AS (
  SELECT p.match_id, p.home_id, p.away_id, f.form_home, f.form_away,
         CASE WHEN home_goals > away_goals THEN 'win'
              WHEN home_goals = away_goals THEN 'draw' ELSE 'loss' END AS label,
         0.2 * CASE WHEN n > 0 THEN hw / n ELSE 0.45 END + 0.65 * f.form_home + 0.0675 AS rh,
         0.2 * CASE WHEN n > 0 THEN aw / n ELSE 0.30 END + 0.65 * f.form_away AS ra
  FROM prior p JOIN forms f USING (match_id)),
s AS (
  SELECT *, 0.7 * rh + 0.3 * 0.45 AS h, 0.7 * (1 - rh - ra) + 0.3 * 0.25 AS d,
         0.7 * ra + 0.3 * 0.30 AS a FROM raw),
p AS (
  SELECT match_id, home_id, away_id, form_home, form_away, label,
         h / (h + d + a) AS home_win, d / (h + d + a) AS draw, a / (h + d + a) AS away_win
  FROM s)
SELECT match_id, home_id, away_id, form_home, form_away, home_win, draw, away_win, label,
       (home_win - CASE WHEN label = 'win' THEN 1 ELSE 0 END) ** 2
       + (draw - CASE WHEN label = 'draw' THEN 1 ELSE 0 END) ** 2
       + (away_win - CASE WHEN label = 'loss' THEN 1 ELSE 0 END) ** 2 AS brier
FROM p
"""

FORECAST_CALIBRATION_SQL = f"""
WITH b AS ({FORECAST_BACKTEST_SQL}),
long AS (
  SELECT 'home_win' AS outcome, home_win AS p, CASE WHEN label = 'win' THEN 1.0 ELSE 0.0 END
         AS hit FROM b
  UNION ALL SELECT 'draw', draw, CASE WHEN label = 'draw' THEN 1.0 ELSE 0.0 END FROM b
  UNION ALL SELECT 'away_win', away_win, CASE WHEN label = 'loss' THEN 1.0 ELSE 0.0 END FROM b)
SELECT outcome, CAST(least(9, greatest(0, floor(p * 10))) AS INTEGER) AS bin,
       count(*) AS matches, avg(p) AS mean_predicted, avg(hit) AS observed_rate
FROM long GROUP BY 1, 2
"""
