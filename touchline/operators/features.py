"""Match features: rolling goals and form, all-venue statistics, head-to-head
counts and team style ratings, in the history's definitions and in a
leak-free point-in-time variant.

Every feature is a window over a per-team or per-pair time series
(``partitionBy(team).orderBy(match_date, match_id)``), so the whole match
table is processed in a few shuffles instead of one mask per team.  The
leak-free variant uses frames that end before the current match and an
as-of attachment of ratings known on the match date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import FEATURES
from touchline.functions import outcomes as O
from touchline.operators import matches as M
from touchline.schemas import RATINGS

ORDER = ["match_date", "match_id"]


def _frame(point_in_time: bool, n: int) -> tuple[int, int]:
    return (-n, -1) if point_in_time else (-(n - 1), 0)


def with_venue_rolling(res: DataFrame, point_in_time: bool = False,
                       n: int = FEATURES.rolling_window) -> DataFrame:
    """Adds the host's rolling goals and form over its home matches and the
    visitor's over its away matches."""
    lo, hi = _frame(point_in_time, n)
    wh = Window.partitionBy("home_id").orderBy(*ORDER).rowsBetween(lo, hi)
    wa = Window.partitionBy("away_id").orderBy(*ORDER).rowsBetween(lo, hi)
    return (res
            .withColumn("home_goals_rolling_mean", F.avg("home_goals").over(wh))
            .withColumn("home_team_form",
                        F.avg(O.result_score("home_goals", "away_goals")).over(wh))
            .withColumn("away_goals_rolling_mean", F.avg("away_goals").over(wa))
            .withColumn("away_team_form",
                        F.avg(O.result_score("away_goals", "home_goals")).over(wa)))


def with_all_venue_stats(res: DataFrame, point_in_time: bool = False,
                         n: int = FEATURES.rolling_window) -> DataFrame:
    """Adds the host's goals, concessions and win ratio over its recent
    matches at any venue.

    Without ``point_in_time`` the history's definition is kept: the frame
    includes the current match and averages the *host's* numbers of each
    match, whichever side the team was on.  With it, the team's own side of
    its five previous matches is used.
    """
    extra = [c for c in res.columns
             if c not in ("match_id", "league_id", "season", "match_date")]
    tm = M.team_matches(res, extra)
    lo, hi = _frame(point_in_time, n)
    w = Window.partitionBy("team_id").orderBy(*ORDER).rowsBetween(lo, hi)
    if point_in_time:
        gf, ga = F.avg("goals_for"), F.avg("goals_against")
        pts = F.avg("points")
    else:
        gf, ga = F.avg("home_goals"), F.avg("away_goals")
        pts = F.avg(O.result_points("home_goals", "away_goals"))
    stats = (tm.withColumn("home_goals_per_game", gf.over(w))
             .withColumn("home_conceded_per_game", ga.over(w))
             .withColumn("home_win_ratio", pts.over(w) / 3.0)
             .filter(F.col("is_home")))
    return stats.select(*res.columns, "home_goals_per_game", "home_conceded_per_game",
                        "home_win_ratio")


def with_head_to_head(res: DataFrame, point_in_time: bool = False) -> DataFrame:
    """Adds host wins and draws over the meetings of the unordered pair:
    all of them, or only earlier ones with ``point_in_time``."""
    pair = Window.partitionBy(F.least("home_id", "away_id"), F.greatest("home_id", "away_id"))
    if point_in_time:
        pair = pair.orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    host_win = F.when(F.col("home_goals") > F.col("away_goals"), 1).otherwise(0)
    draw = F.when(F.col("home_goals") == F.col("away_goals"), 1).otherwise(0)
    return (res
            .withColumn("head_to_head_wins",
                        F.coalesce(F.sum(host_win).over(pair), F.lit(0)).cast("bigint"))
            .withColumn("head_to_head_draws",
                        F.coalesce(F.sum(draw).over(pair), F.lit(0)).cast("bigint")))


def latest_team_attributes(attrs: DataFrame) -> DataFrame:
    """Per team, each rating from its own newest snapshot where it is non-null
    (latest snapshot_date, ties to the larger snapshot_id).  One aggregate;
    ``max_by`` skips rows whose ordering key is null."""
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(),
                                      F.struct("snapshot_date", "snapshot_id"))).alias(c)
            for c in RATINGS]
    return attrs.groupBy("team_id").agg(*aggs)


def _side_ratings(latest: DataFrame, suffix: str, key: str) -> DataFrame:
    return latest.select(F.col("team_id").alias(key),
                         *[F.col(c).alias(c + suffix) for c in RATINGS])


def with_latest_attributes(res: DataFrame, attrs: DataFrame) -> DataFrame:
    """Adds both teams' newest ratings, whatever the match date.  The
    per-team table has one row per team; AQE broadcasts it when small."""
    latest = latest_team_attributes(attrs)
    return (res.join(_side_ratings(latest, "", "home_id"), "home_id", "left")
            .join(_side_ratings(latest, "_away", "away_id"), "away_id", "left"))


def point_in_time_attributes(res: DataFrame, attrs: DataFrame) -> DataFrame:
    """Both teams' ratings as known on the match date, one row per result.

    An as-of join written as one window: snapshot rows and team-match rows
    are unioned per team and ordered by date (snapshots of a date before its
    matches, larger snapshot ids later); each rating is the last non-null
    value seen so far.
    """
    snaps = attrs.select(
        "team_id", F.col("snapshot_date").alias("d"), F.lit(0).alias("kind"),
        F.col("snapshot_id").alias("seq"), F.lit(None).cast("bigint").alias("match_id"),
        F.lit(None).cast("boolean").alias("is_home"), *RATINGS)
    sides = res.select("match_id", "match_date", F.inline(F.array(
        F.struct(F.col("home_id").alias("team_id"), F.lit(True).alias("is_home")),
        F.struct(F.col("away_id").alias("team_id"), F.lit(False).alias("is_home")))))
    games = sides.select(
        "team_id", F.col("match_date").alias("d"), F.lit(1).alias("kind"),
        F.col("match_id").alias("seq"), "match_id", "is_home",
        *[F.lit(None).cast("int").alias(c) for c in RATINGS])
    w = (Window.partitionBy("team_id").orderBy("d", "kind", "seq")
         .rowsBetween(Window.unboundedPreceding, 0))
    carried = snaps.unionByName(games).select(
        "kind", "match_id", "is_home",
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in RATINGS])
    per_side = carried.filter(F.col("kind") == 1)
    return per_side.groupBy("match_id").agg(
        *[F.max(F.when(F.col("is_home"), F.col(c))).alias(c) for c in RATINGS],
        *[F.max(F.when(~F.col("is_home"), F.col(c))).alias(c + "_away") for c in RATINGS])


def with_team_names(df: DataFrame, teams: DataFrame) -> DataFrame:
    names = teams.select("team_id", "team_name")
    home = names.select(F.col("team_id").alias("home_id"),
                        F.col("team_name").alias("team_name_home"))
    away = names.select(F.col("team_id").alias("away_id"),
                        F.col("team_name").alias("team_name_away"))
    return df.join(home, "home_id", "left").join(away, "away_id", "left")


FEATURE_COLUMNS = (["home_goals_rolling_mean", "away_goals_rolling_mean",
                    "home_team_form", "away_team_form"]
                   + RATINGS + [c + "_away" for c in RATINGS]
                   + ["head_to_head_wins", "head_to_head_draws", "home_goals_per_game",
                      "home_conceded_per_game", "home_win_ratio"])


def match_features(res: DataFrame, teams: DataFrame, attrs: DataFrame,
                   point_in_time: bool = False) -> DataFrame:
    """One row per result: label, team names and the 19 features.

    The windows are chained on one frame (per team, per host, per visitor,
    per pair), so the features need no join back to the matches; only the
    per-team ratings and names are joined.
    """
    base = res.select("match_id", "league_id", "season", "match_date", "home_id",
                      "away_id", "home_goals", "away_goals")
    feats = with_all_venue_stats(base, point_in_time)
    feats = with_venue_rolling(feats, point_in_time)
    feats = with_head_to_head(feats, point_in_time)
    if point_in_time:
        feats = feats.join(point_in_time_attributes(base, attrs), "match_id", "left")
    else:
        feats = with_latest_attributes(feats, attrs)
    feats = with_team_names(feats, teams)
    return feats.select("match_id", "match_date", "home_id", "away_id", "team_name_home",
                        "team_name_away", O.label_outcome().alias("label"),
                        *FEATURE_COLUMNS)


def feature_drift(features: DataFrame, seasons: DataFrame,
                  columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per season and feature: rows, share of nulls, mean and population
    deviation of the non-null values.

    The feature columns are unpivoted to (feature, value) rows and
    aggregated once per (season, feature), so adding a feature adds rows,
    not passes.
    """
    tagged = features.join(seasons.select("match_id", "season"), "match_id")
    long = tagged.select("season", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in columns])))
    return long.groupBy("season", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("value").isNull()) / F.count(F.lit(1))).alias("null_share"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev"))
