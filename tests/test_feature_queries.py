"""Match-feature queries against their DuckDB reference SQL, and the
leak-free property of the point-in-time variant."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.plans import feature_jobs as FJ

from oracle import check

CASES = [
    (FJ.rolling_venue_goals, FJ.ROLLING_VENUE_GOALS_SQL),
    (FJ.rolling_venue_form, FJ.ROLLING_VENUE_FORM_SQL),
    (FJ.point_in_time_venue_features, FJ.POINT_IN_TIME_VENUE_FEATURES_SQL),
    (FJ.rolling_all_venue_stats, FJ.ROLLING_ALL_VENUE_STATS_SQL),
    (FJ.point_in_time_all_venue_stats, FJ.POINT_IN_TIME_ALL_VENUE_STATS_SQL),
    (FJ.head_to_head_counts, FJ.HEAD_TO_HEAD_COUNTS_SQL),
    (FJ.point_in_time_head_to_head, FJ.POINT_IN_TIME_HEAD_TO_HEAD_SQL),
    (FJ.latest_team_attributes, FJ.LATEST_TEAM_ATTRIBUTES_SQL),
    (FJ.matches_with_latest_attributes, FJ.MATCHES_WITH_LATEST_ATTRIBUTES_SQL),
    (FJ.point_in_time_team_attributes, FJ.POINT_IN_TIME_TEAM_ATTRIBUTES_SQL),
    (FJ.matches_with_team_names, FJ.MATCHES_WITH_TEAM_NAMES_SQL),
    (FJ.match_feature_table, FJ.MATCH_FEATURE_BUILD_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_features_sql(spark, request, which, fn, sql):
    check(spark, fn, sql, request.getfixturevalue(which), label=fn.__name__)


def test_point_in_time_ignores_the_match_and_later(spark, sf001, scratch):
    """Changing a score leaves the leak-free features of that match and of
    every earlier match unchanged."""
    from touchline.operators import features as FT
    from touchline.operators import matches as M
    from touchline.sources.tables import read_table
    matches = read_table(spark, sf001, "matches")
    teams = read_table(spark, sf001, "teams")
    attrs = read_table(spark, sf001, "team_attributes")
    res = M.results(matches)
    pivot = res.orderBy("match_date", "match_id").limit(4000).orderBy(
        F.desc("match_date"), F.desc("match_id")).first()
    changed = res.withColumn(
        "home_goals", F.when(F.col("match_id") == pivot.match_id, F.col("home_goals") + 3)
        .otherwise(F.col("home_goals")))
    cols = ["match_id"] + FT.FEATURE_COLUMNS
    before = FT.match_features(res, teams, attrs, point_in_time=True).select(*cols)
    after = FT.match_features(changed, teams, attrs, point_in_time=True).select(*cols)
    cut = ((F.col("match_date") < pivot.match_date)
           | ((F.col("match_date") == pivot.match_date) & (F.col("match_id") <= pivot.match_id)))
    keep = res.filter(cut).select("match_id")
    b = before.join(keep, "match_id").exceptAll(after.join(keep, "match_id"))
    assert b.count() == 0
    # The reference definition does see the changed score in its own row.
    ref_b = FT.match_features(res, teams, attrs).filter(F.col("match_id") == pivot.match_id)
    ref_a = FT.match_features(changed, teams, attrs).filter(F.col("match_id") == pivot.match_id)
    assert ref_b.select(*cols).exceptAll(ref_a.select(*cols)).count() == 1
