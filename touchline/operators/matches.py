"""Match history operators: current versions, results, team views and tables.

Landed match rows can repeat, arrive late or be corrected.  ``current_matches``
keeps the newest-loaded version of each match with one aggregate (partial
aggregation runs before the shuffle, so a match landed many times costs one
row per map partition).  ``results`` are the current versions that were
actually played between two different teams; every table, feature and
forecast builds on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import outcomes as O

MATCH_COLUMNS = ["match_id", "league_id", "season", "stage", "match_date",
                 "home_id", "away_id", "home_goals", "away_goals", "loaded_at"]


def newest_per_key(df: DataFrame, key: list[str], order: list[str | Column],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Written as ``max(struct(order..., columns...))`` so the choice is
    deterministic even when order values tie, and so that Spark combines
    map-side before shuffling (a hot key does not reach one task whole).
    """
    columns = columns or [c for c in df.columns if c not in key]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order_cols)]
    fields += [F.col(c).alias(c) for c in columns]
    picked = df.groupBy(*key).agg(F.max(F.struct(*fields)).alias("__row"))
    return picked.select(*key, *[F.col(f"__row.{c}").alias(c) for c in columns])


def current_matches(matches: DataFrame) -> DataFrame:
    """One row per match_id: its version with the newest loaded_at.

    Rows equal in (match_id, loaded_at) are copies, so repeats collapse.
    Null, negative and unknown-team versions are kept as they are.
    """
    cur = newest_per_key(matches, ["match_id"], ["loaded_at"],
                         [c for c in MATCH_COLUMNS if c != "match_id"])
    return cur.select(*MATCH_COLUMNS)


def results(matches: DataFrame) -> DataFrame:
    """Current versions with both goals known and non-negative and two teams."""
    return current_matches(matches).filter(O.is_result())


def match_outcome_labels(matches: DataFrame) -> DataFrame:
    """Each current match labelled from the host's side and mirrored."""
    cur = current_matches(matches)
    home = O.label_outcome("home_goals", "away_goals")
    return cur.select("match_id", "home_id", "away_id", "home_goals", "away_goals",
                      home.alias("home_label"),
                      O.label_outcome("away_goals", "home_goals").alias("away_label"))


def validate_matches(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per (current match, broken rule).

    Rules: self_match, unknown_home, unknown_away, negative_goals, unplayed.
    The team-id lookup is a left join against the distinct team ids; AQE
    turns it into a broadcast when the id list is small.
    """
    cur = current_matches(matches)
    ids = teams.select(F.col("team_id")).distinct()
    home_ids = ids.select(F.col("team_id").alias("__home_known"))
    away_ids = ids.select(F.col("team_id").alias("__away_known"))
    flagged = (cur.join(home_ids, cur.home_id == home_ids.__home_known, "left")
               .join(away_ids, cur.away_id == away_ids.__away_known, "left"))
    reasons = F.array(
        F.when(F.col("home_id") == F.col("away_id"), F.lit("self_match")),
        F.when(F.col("__home_known").isNull(), F.lit("unknown_home")),
        F.when(F.col("__away_known").isNull(), F.lit("unknown_away")),
        F.when((F.col("home_goals") < 0) | (F.col("away_goals") < 0),
               F.lit("negative_goals")),
        F.when(F.col("home_goals").isNull() | F.col("away_goals").isNull(),
               F.lit("unplayed")),
    )
    return (flagged
            .select("match_id", F.explode(F.filter(reasons, lambda r: r.isNotNull()))
                    .alias("reason"),
                    "home_id", "away_id", "home_goals", "away_goals", "loaded_at"))


def team_matches(results_df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Two rows per result, one from each team's side, in a single scan.

    ``inline(array(host_struct, visitor_struct))`` emits both sides of a
    match from one input row, so no union re-reads the input.
    """
    extra = extra or []
    def side(is_home: bool) -> Column:
        me, other = ("home", "away") if is_home else ("away", "home")
        gf, ga = F.col(f"{me}_goals"), F.col(f"{other}_goals")
        return F.struct(
            F.col(f"{me}_id").alias("team_id"),
            F.lit(is_home).alias("is_home"),
            F.col(f"{other}_id").alias("opponent_id"),
            gf.alias("goals_for"), ga.alias("goals_against"),
            O.label_outcome(gf, ga).alias("outcome"),
            O.result_points(gf, ga).alias("points"),
            O.result_score(gf, ga).alias("score"))
    base = ["match_id", "league_id", "season", "match_date"] + extra
    exploded = results_df.select(*base, F.inline(F.array(side(True), side(False))))
    return exploded.select("match_id", "team_id", "is_home", "opponent_id",
                           "league_id", "season", "match_date", "goals_for",
                           "goals_against", "outcome", "points", "score", *extra)


def matches_for(results_df: DataFrame, names: DataFrame, teams: DataFrame,
                name_col: str = "team_name") -> DataFrame:
    """Results involving any team whose name is in ``names`` (a name may be
    carried by several team ids).  A semi join, so each result appears once
    however many requested names cover it."""
    ids = (teams.select("team_id", "team_name")
           .join(names.select(F.col(name_col).alias("team_name")).distinct(), "team_name")
           .select("team_id"))
    home = results_df.join(ids.withColumnRenamed("team_id", "home_id"), "home_id", "left_semi")
    away = results_df.join(ids.withColumnRenamed("team_id", "away_id"), "away_id", "left_semi")
    return home.unionByName(away).dropDuplicates(["match_id"])


def pair_matches(results_df: DataFrame, pairs: DataFrame, teams: DataFrame) -> DataFrame:
    """Results whose host carries ``home_team`` and whose visitor carries
    ``away_team`` of some row of ``pairs``, tagged with that pair."""
    ids = teams.select("team_id", "team_name")
    hc = ids.select(F.col("team_name").alias("home_team"), F.col("team_id").alias("home_id"))
    ac = ids.select(F.col("team_name").alias("away_team"), F.col("team_id").alias("away_id"))
    keyed = pairs.select("home_team", "away_team").distinct().join(hc, "home_team").join(
        ac, "away_team")
    return results_df.join(keyed, ["home_id", "away_id"])


def head_to_head_probabilities(results_df: DataFrame) -> DataFrame:
    """Shares of home wins, draws and away wins per ordered (host, visitor)."""
    hw = F.sum(F.when(F.col("home_goals") > F.col("away_goals"), 1).otherwise(0))
    dr = F.sum(F.when(F.col("home_goals") == F.col("away_goals"), 1).otherwise(0))
    aw = F.sum(F.when(F.col("home_goals") < F.col("away_goals"), 1).otherwise(0))
    agg = results_df.groupBy("home_id", "away_id").agg(
        F.count(F.lit(1)).alias("matches"), hw.alias("hw"), dr.alias("dr"),
        aw.alias("aw"))
    n = F.col("matches").cast("double")
    return agg.select("home_id", "away_id", "matches",
                      (F.col("hw") / n).alias("home_win"),
                      (F.col("dr") / n).alias("draw"),
                      (F.col("aw") / n).alias("away_win"))


def pair_score_rate(results_df: DataFrame) -> DataFrame:
    """Meetings and mean host result score per unordered pair of teams."""
    return (results_df
            .groupBy(F.least("home_id", "away_id").alias("team_a"),
                     F.greatest("home_id", "away_id").alias("team_b"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.avg(O.result_score()).alias("host_score_rate")))


def season_standings(results_df: DataFrame, teams: DataFrame) -> DataFrame:
    """League table per (league_id, season) over its results.

    Teams of the league without results appear with zeros, as do teams that
    played in the league but belong elsewhere.  One aggregation over the
    two-sided match view, then an outer join with the league roster.
    """
    tm = team_matches(results_df)
    agg = tm.groupBy("league_id", "season", "team_id").agg(
        F.count(F.lit(1)).cast("int").alias("played"),
        F.sum(F.when(F.col("outcome") == "win", 1).otherwise(0)).cast("int").alias("wins"),
        F.sum(F.when(F.col("outcome") == "draw", 1).otherwise(0)).cast("int").alias("draws"),
        F.sum(F.when(F.col("outcome") == "loss", 1).otherwise(0)).cast("int").alias("losses"),
        F.sum("goals_for").cast("int").alias("goals_for"),
        F.sum("goals_against").cast("int").alias("goals_against"))
    league_seasons = results_df.select("league_id", "season").distinct()
    roster = league_seasons.join(teams.select("team_id", "league_id"), "league_id")
    table = roster.join(agg, ["league_id", "season", "team_id"], "full")
    counts = ["played", "wins", "draws", "losses", "goals_for", "goals_against"]
    table = table.select("league_id", "season", "team_id",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
                           for c in counts])
    return table.withColumn("points", (3 * F.col("wins") + F.col("draws")).cast("int"))


def rank_standings(table: DataFrame, partition: list[str],
                   order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n per partition in the given order."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return table.withColumn(name, F.row_number().over(w))


def ranked_season_standings(results_df: DataFrame, teams: DataFrame) -> DataFrame:
    """Positions by points, then goal difference, then team id."""
    table = season_standings(results_df, teams).withColumn(
        "goal_difference", (F.col("goals_for") - F.col("goals_against")).cast("int"))
    ranked = rank_standings(table, ["league_id", "season"],
                            [F.desc("points"), F.desc("goal_difference"),
                             F.asc("team_id")])
    return ranked.select("league_id", "season", "position", "team_id", "played",
                         "points", "goal_difference")


def newest_team_results(results_df: DataFrame, n: int) -> DataFrame:
    """Each team's ``n`` newest results at either venue, numbered 1..n.

    ``row_number() <= n`` lets Spark insert a partial per-group limit before
    the shuffle, so a team with a long history sends at most ``n`` rows per
    map partition.
    """
    tm = team_matches(results_df)
    w = Window.partitionBy("team_id").orderBy(F.desc("match_date"), F.desc("match_id"))
    return tm.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)


def weighted_form_expr(points: Column, rank: Column) -> Column:
    """sum(points_i / i) / (3 * sum(1 / i)) as an aggregate expression."""
    return F.sum(points / rank) / (3.0 * F.sum(1.0 / rank))


def team_weighted_form(results_df: DataFrame, teams: DataFrame, n: int = 5) -> DataFrame:
    """Recency-weighted points of each teams row, scaled to 0..1."""
    recent = newest_team_results(results_df, n)
    form = recent.groupBy("team_id").agg(
        F.count(F.lit(1)).cast("int").alias("matches_used"),
        weighted_form_expr(F.col("points").cast("double"),
                           F.col("rn").cast("double")).alias("form"))
    out = teams.select("team_id").join(form, "team_id", "left")
    return out.select("team_id",
                      F.coalesce("matches_used", F.lit(0)).cast("int").alias("matches_used"),
                      F.coalesce("form", F.lit(0.0)).alias("form"))


def distinct_team_names(teams: DataFrame) -> DataFrame:
    """Distinct team names, the number of ids carrying each, sorted by code point
    (Spark compares strings by their UTF-8 bytes, which is code-point order)."""
    from touchline.operators.ordering import numbered
    names = (teams.filter(F.col("team_name").isNotNull())
             .groupBy("team_name").agg(F.count(F.lit(1)).alias("team_ids")))
    return numbered(names, [F.col("team_name")], "sort_order").select(
        "team_name", "team_ids", "sort_order")


def teams_in_league(teams: DataFrame, league_key: str) -> DataFrame:
    """The teams rows whose feed league key equals ``league_key`` exactly."""
    return (teams.filter(F.col("league_key") == F.lit(league_key))
            .select("team_id", "team_name", "league_id", "league_name"))


def team_season_summary(results_df: DataFrame, teams: DataFrame) -> DataFrame:
    """The full table of every league and season with team names and final
    positions (points, then goal difference, then team id): one aggregation
    and one ranking window per league and season."""
    table = season_standings(results_df, teams).withColumn(
        "goal_difference", (F.col("goals_for") - F.col("goals_against")).cast("int"))
    ranked = rank_standings(table, ["league_id", "season"],
                            [F.desc("points"), F.desc("goal_difference"), F.asc("team_id")])
    names = teams.select("team_id", "team_name")
    return ranked.join(names, "team_id", "left")
