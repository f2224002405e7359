"""Jobs over the match history: current results, labels, validation, team
views, head-to-head tables and league standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import outcomes as O
from touchline.operators import goal_strengths as GS
from touchline.operators import matches as M
from touchline.sources.tables import Tables


def current_match_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per match, the newest-loaded version winning."""
    return M.current_matches(Tables(spark, data_dir).matches)


def match_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.match_outcome_labels(Tables(spark, data_dir).matches)


def match_row_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.validate_matches(t.matches, t.teams)


def team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.team_matches(M.results(Tables(spark, data_dir).matches))


def head_to_head_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.head_to_head_probabilities(M.results(Tables(spark, data_dir).matches))


def pair_score_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pair_score_rate(M.results(Tables(spark, data_dir).matches))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.season_standings(M.results(t.matches), t.teams)


def ranked_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.ranked_season_standings(M.results(t.matches), t.teams)


def distinct_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.distinct_team_names(Tables(spark, data_dir).teams)


def team_weighted_form(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.team_weighted_form(M.results(t.matches), t.teams)


def teams_in_league(spark: SparkSession, data_dir: str,
                    league_key: str | None = None) -> DataFrame:
    """Teams of one feed league.  Without a key, the league of the first
    team id is used, so the job always selects a real league."""
    teams = Tables(spark, data_dir).teams
    if league_key is None:
        league_key = (teams.orderBy("team_id").select("league_key").first() or [None])[0]
    return M.teams_in_league(teams, league_key)


def encoded_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    res = M.results(Tables(spark, data_dir).matches)
    label = O.label_outcome()
    return res.select("match_id", label.alias("label"), O.label_code(label).alias("label_code"))


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    from touchline.operators import ml
    res = M.results(Tables(spark, data_dir).matches)
    return ml.assign_split(res).select("match_id", "is_test")


def team_goal_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack and defence of every team, allowing for its opponents' strength."""
    return GS.team_goal_strengths(M.results(Tables(spark, data_dir).matches))


# --- reference SQL (DuckDB, over views named like the tables) -------------

CURRENT_MATCHES_SQL = """
SELECT match_id, league_id, season, stage, match_date, home_id, away_id,
       home_goals, away_goals, loaded_at
FROM matches
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
"""

RESULTS_SQL = f"""
SELECT * FROM ({CURRENT_MATCHES_SQL}) cur
WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
  AND home_goals >= 0 AND away_goals >= 0 AND home_id <> away_id
"""

MATCH_OUTCOME_LABELS_SQL = f"""
SELECT match_id, home_id, away_id, home_goals, away_goals,
       CASE WHEN home_goals IS NULL OR away_goals IS NULL OR home_goals < 0
                 OR away_goals < 0 THEN NULL
            WHEN home_goals > away_goals THEN 'win'
            WHEN home_goals = away_goals THEN 'draw' ELSE 'loss' END AS home_label,
       CASE WHEN home_goals IS NULL OR away_goals IS NULL OR home_goals < 0
                 OR away_goals < 0 THEN NULL
            WHEN home_goals < away_goals THEN 'win'
            WHEN home_goals = away_goals THEN 'draw' ELSE 'loss' END AS away_label
FROM ({CURRENT_MATCHES_SQL}) cur
"""

MATCH_ROW_VALIDATION_SQL = f"""
WITH cur AS ({CURRENT_MATCHES_SQL}),
flags AS (
  SELECT c.*, 'self_match' AS reason FROM cur c WHERE home_id = away_id
  UNION ALL
  SELECT c.*, 'unknown_home' FROM cur c
  WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = c.home_id)
  UNION ALL
  SELECT c.*, 'unknown_away' FROM cur c
  WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = c.away_id)
  UNION ALL
  SELECT c.*, 'negative_goals' FROM cur c WHERE home_goals < 0 OR away_goals < 0
  UNION ALL
  SELECT c.*, 'unplayed' FROM cur c WHERE home_goals IS NULL OR away_goals IS NULL)
SELECT match_id, reason, home_id, away_id, home_goals, away_goals, loaded_at FROM flags
"""

TEAM_MATCHES_SQL = f"""
WITH r AS ({RESULTS_SQL}),
sides AS (
  SELECT match_id, home_id AS team_id, true AS is_home, away_id AS opponent_id, league_id,
         season, match_date, home_goals AS goals_for, away_goals AS goals_against FROM r
  UNION ALL
  SELECT match_id, away_id, false, home_id, league_id, season, match_date,
         away_goals, home_goals FROM r)
SELECT *,
       CASE WHEN goals_for > goals_against THEN 'win'
            WHEN goals_for = goals_against THEN 'draw' ELSE 'loss' END AS outcome,
       CAST(CASE WHEN goals_for > goals_against THEN 3
                 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS INTEGER) AS points,
       CASE WHEN goals_for > goals_against THEN 1.0
            WHEN goals_for = goals_against THEN 0.5 ELSE 0.0 END::DOUBLE AS score
FROM sides
"""

HEAD_TO_HEAD_PROBABILITIES_SQL = f"""
SELECT home_id, away_id, count(*) AS matches,
       avg(CASE WHEN home_goals > away_goals THEN 1.0 ELSE 0.0 END)::DOUBLE AS home_win,
       avg(CASE WHEN home_goals = away_goals THEN 1.0 ELSE 0.0 END)::DOUBLE AS draw,
       avg(CASE WHEN home_goals < away_goals THEN 1.0 ELSE 0.0 END)::DOUBLE AS away_win
FROM ({RESULTS_SQL}) r GROUP BY home_id, away_id
"""

PAIR_SCORE_RATE_SQL = f"""
SELECT least(home_id, away_id) AS team_a, greatest(home_id, away_id) AS team_b,
       count(*) AS matches,
       avg(CASE WHEN home_goals > away_goals THEN 1.0
                WHEN home_goals = away_goals THEN 0.5 ELSE 0.0 END)::DOUBLE AS host_score_rate
FROM ({RESULTS_SQL}) r GROUP BY 1, 2
"""

SEASON_STANDINGS_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL}),
agg AS (
  SELECT league_id, season, team_id, count(*) AS played,
         sum(CASE WHEN outcome = 'win' THEN 1 ELSE 0 END) AS wins,
         sum(CASE WHEN outcome = 'draw' THEN 1 ELSE 0 END) AS draws,
         sum(CASE WHEN outcome = 'loss' THEN 1 ELSE 0 END) AS losses,
         sum(goals_for) AS goals_for, sum(goals_against) AS goals_against
  FROM tm GROUP BY 1, 2, 3),
ls AS (SELECT DISTINCT league_id, season FROM ({RESULTS_SQL}) r),
members AS (
  SELECT ls.league_id, ls.season, t.team_id FROM ls JOIN teams t USING (league_id)
  UNION
  SELECT league_id, season, team_id FROM agg)
SELECT m.league_id, m.season, m.team_id,
       CAST(coalesce(played, 0) AS INTEGER) AS played,
       CAST(coalesce(wins, 0) AS INTEGER) AS wins,
       CAST(coalesce(draws, 0) AS INTEGER) AS draws,
       CAST(coalesce(losses, 0) AS INTEGER) AS losses,
       CAST(coalesce(goals_for, 0) AS INTEGER) AS goals_for,
       CAST(coalesce(goals_against, 0) AS INTEGER) AS goals_against,
       CAST(3 * coalesce(wins, 0) + coalesce(draws, 0) AS INTEGER) AS points
FROM members m LEFT JOIN agg USING (league_id, season, team_id)
"""

RANKED_SEASON_STANDINGS_SQL = f"""
SELECT league_id, season,
       CAST(row_number() OVER (PARTITION BY league_id, season
                               ORDER BY points DESC, goals_for - goals_against DESC,
                                        team_id) AS INTEGER) AS position,
       team_id, played, points, CAST(goals_for - goals_against AS INTEGER) AS goal_difference
FROM ({SEASON_STANDINGS_SQL}) s
"""

DISTINCT_TEAM_NAMES_SQL = """
SELECT team_name, count(*) AS team_ids,
       CAST(row_number() OVER (ORDER BY team_name COLLATE "binary") AS INTEGER) AS sort_order
FROM teams WHERE team_name IS NOT NULL GROUP BY team_name
"""

TEAM_WEIGHTED_FORM_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL}),
ranked AS (
  SELECT team_id, points,
         row_number() OVER (PARTITION BY team_id ORDER BY match_date DESC, match_id DESC) AS i
  FROM tm),
f AS (
  SELECT team_id, count(*) AS n, sum(points / i) / (3 * sum(1.0 / i)) AS form
  FROM ranked WHERE i <= 5 GROUP BY team_id)
SELECT t.team_id, CAST(coalesce(n, 0) AS INTEGER) AS matches_used,
       coalesce(form, 0.0)::DOUBLE AS form
FROM teams t LEFT JOIN f USING (team_id)
"""

TEAMS_IN_LEAGUE_SQL = """
SELECT team_id, team_name, league_id, league_name FROM teams
WHERE league_key = (SELECT league_key FROM teams ORDER BY team_id LIMIT 1)
"""

ENCODED_OUTCOME_LABELS_SQL = f"""
SELECT match_id, label,
       CAST(CASE label WHEN 'draw' THEN 0 WHEN 'loss' THEN 1 ELSE 2 END AS INTEGER) AS label_code
FROM (SELECT match_id, CASE WHEN home_goals > away_goals THEN 'win'
                            WHEN home_goals = away_goals THEN 'draw' ELSE 'loss' END AS label
      FROM ({RESULTS_SQL}) r) x
"""

TRAIN_TEST_ASSIGNMENT_SQL = f"""
SELECT match_id,
       ('0x' || substr(md5('42:' || CAST(match_id AS VARCHAR)), 1, 8))::BIGINT < 858993459
         AS is_test
FROM ({RESULTS_SQL}) r
"""


def home_advantage_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured shares of home wins, draws and away wins per league and season."""
    res = M.results(Tables(spark, data_dir).matches)
    margin = F.col("home_goals") - F.col("away_goals")
    share = lambda test: F.avg(F.when(test, 1.0).otherwise(0.0))
    return res.groupBy("league_id", "season").agg(
        F.count("*").alias("matches"), share(margin > 0).alias("home_win"),
        share(margin == 0).alias("draw"), share(margin < 0).alias("away_win"))


HOME_ADVANTAGE_BY_LEAGUE_SQL = f"""
WITH r AS ({RESULTS_SQL})
SELECT league_id, season, count(*) AS matches,
       avg(CASE WHEN home_goals > away_goals THEN 1.0 ELSE 0.0 END) AS home_win,
       avg(CASE WHEN home_goals = away_goals THEN 1.0 ELSE 0.0 END) AS draw,
       avg(CASE WHEN home_goals < away_goals THEN 1.0 ELSE 0.0 END) AS away_win
FROM r GROUP BY league_id, season
"""


def named_team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All played matches of every team that the fixtures name, from its side.

    A name goes through the alias table once and covers every team of the
    resulting name.
    """
    t = Tables(spark, data_dir)
    aliases = t.team_aliases.groupBy("feed_name").agg(F.min("history_name").alias("history_name"))
    names = t.fixtures.select(F.explode(F.array("home_team", "away_team")).alias("feed_name")).distinct()
    covered = (names.where("feed_name is not null").join(aliases, "feed_name", "left")
               .withColumn("team_name", F.coalesce("history_name", "feed_name"))
               .join(t.teams.select("team_id", "team_name"), "team_name").select("feed_name", "team_id"))
    opponents = t.teams.select(F.col("team_id").alias("opponent_id"), F.col("team_name").alias("opponent_name"))
    return (M.team_matches(M.results(t.matches)).join(covered, "team_id").join(opponents, "opponent_id", "left")
            .select("feed_name", "match_id", "is_home", "match_date", "opponent_id", "opponent_name",
                    "goals_for", "goals_against", "outcome"))


NAMED_TEAM_MATCHES_SQL = f"""
WITH r AS ({RESULTS_SQL}),
names AS (SELECT home_team AS feed_name FROM fixtures UNION SELECT away_team FROM fixtures),
alias AS (SELECT feed_name, min(history_name) AS history_name FROM team_aliases GROUP BY feed_name),
covered AS (
  SELECT n.feed_name, t.team_id FROM names n LEFT JOIN alias a USING (feed_name)
  JOIN teams t ON t.team_name = coalesce(a.history_name, n.feed_name)),
sides AS (
  SELECT match_id, match_date, home_id AS team_id, true AS is_home, away_id AS opponent_id,
         home_goals AS goals_for, away_goals AS goals_against FROM r
  UNION ALL SELECT match_id, match_date, away_id, false, home_id, away_goals, home_goals FROM r)
SELECT c.feed_name, s.match_id, s.is_home, s.match_date, s.opponent_id, o.team_name AS opponent_name,
       s.goals_for, s.goals_against,
       CASE WHEN goals_for > goals_against THEN 'win' WHEN goals_for = goals_against THEN 'draw'
            ELSE 'loss' END AS outcome
FROM sides s JOIN covered c USING (team_id) LEFT JOIN teams o ON o.team_id = s.opponent_id
"""
