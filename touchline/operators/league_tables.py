"""League tables as they stood before each match day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import matches as M

SEASON = ["league_id", "season"]


def tables_before_days(res: DataFrame, teams: DataFrame) -> DataFrame:
    """The table of every league and season before each of its match days.

    Running totals per team give points and goal difference; only the days of a
    season meet its teams, so the work grows with match days, not with pairs of
    matches.  ``in_title_race`` says whether the team can still reach the points that
    the leader has.
    """
    sides = M.team_matches(res)
    days = sides.groupBy(*SEASON, "team_id", "match_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("points").alias("won"),
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("lead"))
    listed = res.select(*SEASON).distinct().join(teams.select("league_id", "team_id"), "league_id")
    members = days.select(*SEASON, "team_id").unionByName(listed).distinct()
    grid = (res.select(*SEASON, "match_date").distinct().join(members, SEASON)
            .join(days, [*SEASON, "team_id", "match_date"], "left"))
    season = Window.partitionBy(*SEASON, "team_id")
    before = season.orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    standing = grid.select(*SEASON, "team_id", "match_date", so_far("won").alias("points"),
                           so_far("lead").alias("goal_difference"),
                           (F.coalesce(F.sum("n").over(season), F.lit(0)) - so_far("n")).alias("to_play"))
    day = Window.partitionBy(*SEASON, "match_date")
    return standing.select(
        *SEASON, "match_date", "team_id", F.col("points").cast("int").alias("points"),
        F.row_number().over(day.orderBy(F.desc("points"), F.desc("goal_difference"), "team_id")).alias("position"),
        (F.col("points") + 3 * F.col("to_play") >= F.max("points").over(day)).alias("in_title_race"))


def pre_match_table_features(res: DataFrame, teams: DataFrame) -> DataFrame:
    """Both teams' entries in the table before each result."""
    tables = tables_before_days(res, teams)
    out = res.select("match_id", *SEASON, "match_date", "home_id", "away_id")
    for side in ("home", "away"):
        entry = tables.select(*SEASON, "match_date", F.col("team_id").alias(f"{side}_id"),
                              *[F.col(c).alias(f"{side}_{c}") for c in ("position", "points", "in_title_race")])
        out = out.join(entry, [*SEASON, "match_date", f"{side}_id"])
    return out.select("match_id", "home_position", "home_points", "away_position", "away_points",
                      "home_in_title_race", "away_in_title_race")
