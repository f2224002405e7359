"""The outcome classifier: leak-free inputs, held-out quality above the
majority class, and predictions that do not depend on input partitioning."""

from __future__ import annotations

import collections
import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.operators import matches as M
from touchline.operators import ml
from touchline.plans import model_jobs as MD
from touchline.sources.tables import read_table


def _rows(spark, data, partitions=None):
    matches = read_table(spark, data, "matches")
    if partitions:
        matches = matches.repartition(partitions)
    rows = ml.leak_free_features(M.results(matches), read_table(spark, data, "teams"),
                                 read_table(spark, data, "team_attributes"))
    return ml.assign_split(rows)


def test_held_out_accuracy_beats_majority(spark, scratch):
    root = os.environ.get("TEST_DATA_DIR", "")
    data = os.path.join(root, "sf0.1")
    if not os.path.isdir(data):
        pytest.skip("no sf0.1 folder")
    pred = MD.outcome_model_training(spark, data, os.path.join(scratch, "model")).collect()
    assert len(pred) >= 5000
    acc = sum(r.label == r.prediction for r in pred) / len(pred)
    majority = max(collections.Counter(r.label for r in pred).values()) / len(pred)
    assert acc >= majority + 0.02
    assert os.path.isdir(os.path.join(scratch, "model", "model"))


@pytest.fixture(scope="module")
def large():
    path = os.path.join(os.environ.get("TEST_DATA_DIR", ""), "sf0.1")
    if not os.path.isdir(path):
        pytest.skip("no sf0.1 folder")
    return path


def test_both_outcome_models_beat_the_most_common_label(spark, large, scratch):
    pred = MD.outcome_model_comparison(spark, large, scratch + "/models").toPandas()
    held_out = None
    for name, rows in pred.groupby("model"):
        assert (rows.label == rows.prediction).mean() >= rows.label.value_counts(normalize=True).iloc[0] + 0.02, name
        assert held_out is None or held_out == set(rows.match_id)
        held_out = set(rows.match_id)
        assert os.path.isdir(f"{scratch}/models/models/{name}")
    assert set(pred.model) == {"boosted_trees", "logistic_regression"} and len(held_out) * 2 == len(pred)


def test_trained_forecast_knows_more_than_label_shares(spark, large, scratch):
    got = MD.trained_fixture_forecast(spark, large, scratch + "/forecast").toPandas()
    chances = got[["home_win", "draw", "away_win"]].to_numpy()
    assert np.allclose(chances.sum(1), 1) and (chances >= 0).all()
    results = got.kind == "result"
    place = got.label[results].map({"win": 0, "draw": 1, "loss": 2}).to_numpy()
    shares = np.bincount(place) / len(place)
    assert -np.log(chances[results][np.arange(len(place)), place]).mean() <= -np.log(shares[place]).mean() - 0.02
    fixtures = read_table(spark, large, "fixtures").select("fixture_id").distinct().count()
    assert (~results).sum() == fixtures == got.id[~results].nunique()


def test_upcoming_features_continue_the_history(spark, sf001):
    """A pairing's features equal those of its next match, had it been played after all others."""
    res = M.results(read_table(spark, sf001, "matches"))
    teams, attrs = read_table(spark, sf001, "teams"), read_table(spark, sf001, "team_attributes")
    pair = ml._between_known_teams(res, teams).orderBy("match_id").select("home_id", "away_id").first()
    later = res.limit(1).withColumns({"match_id": F.lit(-1).cast("long"), "match_date": F.lit("2099-01-01").cast("date"),
                                      "home_id": F.lit(pair.home_id), "away_id": F.lit(pair.away_id)})
    want = ml.leak_free_features(res.unionByName(later), teams, attrs).filter("match_id = -1").select(*ml.MODEL_FEATURES).first()
    asked = spark.createDataFrame([tuple(pair), (pair.home_id, None), (-5, -6)], "home_id long, away_id long")
    got = {(r.home_id, r.away_id): r for r in ml.upcoming_features(asked, res, teams, attrs).collect()}
    assert len(got) == 3 and tuple(got[tuple(pair)])[2:] == pytest.approx(tuple(want), nan_ok=True)
    assert got[-5, -6].home_career_ppg is None and got[pair.home_id, None].home_career_ppg is not None


def test_predictions_do_not_depend_on_partitioning(spark, sf001):
    preds = []
    for parts in (None, 7):
        rows = _rows(spark, sf001, parts)
        model = ml.fit_outcome_model(rows.filter(~F.col("is_test")), ml.feature_names(rows))
        out = ml.predict_outcomes(model, rows.filter(F.col("is_test")))
        preds.append(sorted(tuple(r) for r in out.collect()))
    assert preds[0] == preds[1]


def test_features_use_only_earlier_dates(spark, sf001):
    """Changing every score on one date leaves that date's features unchanged."""
    res = M.results(read_table(spark, sf001, "matches"))
    day = res.groupBy("match_date").count().orderBy(F.desc("count"), "match_date").first()[0]
    changed = res.withColumn("home_goals", F.when(F.col("match_date") >= day,
                                                  F.col("home_goals") + 2)
                             .otherwise(F.col("home_goals")))
    teams = read_table(spark, sf001, "teams")
    attrs = read_table(spark, sf001, "team_attributes")
    cols = [c for c in ml.leak_free_features(res, teams, attrs).columns if c != "label"]
    a = ml.leak_free_features(res, teams, attrs).select(*cols)
    b = ml.leak_free_features(changed, teams, attrs).select(*cols)
    on_day = res.filter(F.col("match_date") == day).select("match_id")
    assert a.join(on_day, "match_id").exceptAll(b.join(on_day, "match_id")).count() == 0


def test_each_team_is_one_series(spark):
    """One shuffle each brings a match to its pair, its teams and back together; forms count match days, not snapshots."""
    day = lambda k: datetime.date(2020, 1, 1) + datetime.timedelta(days=k)
    # Team 1 scores k goals on day k, in two matches on day 3.
    played = [(10 * k + away, 9, "2020", day(k), 1, away, k, 0) for k, away in ((1, 2), (2, 2), (3, 2), (3, 3), (4, 2), (5, 2), (6, 2), (7, 2))]
    res = spark.createDataFrame(played, "match_id long, league_id long, season string, match_date date, "
                                "home_id long, away_id long, home_goals int, away_goals int")
    teams = spark.createDataFrame([(1,), (2,), (3,)], "team_id long")
    attrs = spark.createDataFrame([(k, 1, day(k), *[50 + k] * 5) for k in (4, 6, 8)],
                                  "snapshot_id long, team_id long, snapshot_date date, " + ", ".join(f"{c} int" for c in ml.RATINGS))
    rows = ml.leak_free_features(res, teams, attrs)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # Two more for each side's look-up among the known teams, and one to list these.
    assert plan.count("Exchange hashpartitioning") <= 3 + 2 * 3
    got = {r.match_id: r for r in rows.collect()}
    assert len(got) == len(played) and got[12].home_career_n == 0 and got[12].home_recent_gf is None
    assert got[32].home_career_n == got[33].home_career_n == 2
    last = got[72]
    assert (last.home_recent_gf, last.home_career_gf, last.home_career_n) == pytest.approx((23 / 6, 24 / 7, 7))
    assert (last.h2h_n, last.h2h_home_share, last.build_up_speed, last.build_up_speed_away) == (6, 1, 56, None)
    assert got[42].build_up_speed == got[52].build_up_speed == 54 and got[33].build_up_speed is None


@pytest.mark.parametrize("fit", [ml.fit_outcome_model, ml.fit_boosted_trees])
def test_a_fit_lays_out_its_rows_once(spark, fit):
    """However many stages and classes read the training rows, each is made once."""
    made = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def feature(k):
        made.add(1)
        return float(k * 7919 % 101)

    rows = spark.range(300).select(F.col("id").alias("match_id"), F.element_at(F.array(*map(F.lit, ml.CLASSES)), (F.col("id") % 3 + 1).cast("int")).alias("label"),
                                   feature("id").alias("form"))
    fit(rows, ["form"], 2)
    assert made.value == 300


def test_trees_take_a_task_for_each_partition_of_their_rows(spark):
    """Trees take hundreds of short steps, so needless tasks add up."""
    rows = spark.range(0, 300, 1, 2).select(
        F.col("id").alias("match_id"), F.element_at(F.array(*map(F.lit, ml.CLASSES)), (F.col("id") % 3 + 1).cast("int")).alias("label"),
        (F.col("id") * 7919 % 101).cast("double").alias("form"))
    context = spark.sparkContext
    context.setJobGroup("trees", "fit of boosted trees")
    try:
        ml.fit_boosted_trees(rows, ["form"], 2)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("trees") for s in tracker.getJobInfo(j).stageIds]
    assert len(stages) > 10 and max(s.numTasks for s in stages if s) == 2
