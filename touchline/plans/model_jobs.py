"""Jobs that prepare model inputs, train the outcome classifier and report
classification quality."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import forecast as FC
from touchline.operators import matches as M
from touchline.operators import ml
from touchline.plans.match_jobs import RESULTS_SQL
from touchline.schemas import RATINGS
from touchline.session import job_dir, source_tag
from touchline.sources import files
from touchline.sources.tables import Tables

log = logging.getLogger(__name__)


def impute_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    attrs = Tables(spark, data_dir).team_attributes
    return ml.impute_means(attrs, RATINGS).select("snapshot_id", "team_id", *RATINGS)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    attrs = Tables(spark, data_dir).team_attributes
    filled = ml.impute_means(attrs, RATINGS)
    return ml.standardize(filled, RATINGS).select("snapshot_id", *RATINGS)


def outcome_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the previous-meeting rule over all results."""
    res = M.results(Tables(spark, data_dir).matches)
    return ml.classification_report(ml.previous_meeting_prediction(res))


def _model_rows(spark: SparkSession, data_dir: str, out: str, results: DataFrame | None = None) -> DataFrame:
    """Leak-free features with the split, stored once so that fitting and
    scoring read the same rows."""
    t = Tables(spark, data_dir)
    rows = ml.leak_free_features(M.results(t.matches) if results is None else results, t.teams, t.team_attributes)
    files.write_parquet(ml.assign_split(rows), out + "/rows")
    return spark.read.parquet(out + "/rows")


def _log_quality(name: str, held_out: DataFrame) -> None:
    for r in ml.classification_report(held_out).collect():
        log.info("%s: %s precision=%s recall=%s f1=%s support=%s", name, r["class"], r.precision,
                 r.recall, r.f1, r.support)


def outcome_model_training(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None, max_iter: int = 100) -> DataFrame:
    """Train on leak-free features of the training split, store the fitted
    pipeline, report held-out quality and return the held-out predictions."""
    out = output_dir or job_dir(spark, "outcome_model_training", source_tag(data_dir))
    rows = _model_rows(spark, data_dir, out)
    model = ml.fit_outcome_model(rows.filter(~F.col("is_test")), ml.feature_names(rows), max_iter)
    model.write().overwrite().save(out + "/model")
    files.write_parquet(ml.predict_outcomes(model, rows.filter(F.col("is_test"))), out + "/predictions")
    held_out = spark.read.parquet(out + "/predictions")
    _log_quality("logistic_regression", held_out)
    return held_out


OUTCOME_MODELS = {"boosted_trees": ml.fit_boosted_trees, "logistic_regression": ml.fit_outcome_model}


def outcome_model_comparison(spark: SparkSession, data_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Train boosted trees and a linear classifier on the same matches, store
    both, report their held-out quality and return all held-out predictions."""
    out = output_dir or job_dir(spark, "outcome_model_comparison", source_tag(data_dir))
    rows = _model_rows(spark, data_dir, out)
    train, held_out = rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))
    for name, fit in OUTCOME_MODELS.items():
        model = fit(train, ml.feature_names(rows))
        model.write().overwrite().save(f"{out}/models/{name}")
        files.write_parquet(ml.predict_outcomes(model, held_out), f"{out}/predictions/model={name}")
        _log_quality(name, spark.read.parquet(f"{out}/predictions/model={name}"))
    return (spark.read.parquet(f"{out}/predictions")
            .select("model", "match_id", "label", "prediction"))


def trained_fixture_forecast(spark: SparkSession, data_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Outcome probabilities of every fixture, and of the held-out results that
    show what they are worth, from one stored model.

    A fixture name can stand for several teams; the fixture then gets the mean over
    its pairings.  Fixtures of unknown teams are scored from mean features.
    """
    t = Tables(spark, data_dir)
    out = output_dir or job_dir(spark, "trained_fixture_forecast", source_tag(data_dir))
    # Both the model's rows and the fixtures' features need the results.
    files.write_parquet(M.results(t.matches).select("match_id", "match_date", "home_id", "away_id", "home_goals",
                                                    "away_goals"), out + "/results")
    results = spark.read.parquet(out + "/results")
    rows = _model_rows(spark, data_dir, out, results)
    model = ml.fit_outcome_model(rows.filter(~F.col("is_test")), ml.feature_names(rows))
    model.write().overwrite().save(out + "/model")
    cover = FC.name_coverage(FC.projection_resolution(t.fixtures, t.team_aliases, t.teams), t.teams)
    side = lambda name: cover.select(F.col("feed_name").alias(f"{name}_team"), F.col("team_id").alias(f"{name}_id"))
    files.write_parquet(FC.distinct_fixtures(t.fixtures).join(side("home"), "home_team", "left")
                        .join(side("away"), "away_team", "left")
                        .select("fixture_id", "home_id", "away_id"), out + "/pairings")
    pairings = spark.read.parquet(out + "/pairings")
    features = ml.upcoming_features(pairings, results, t.teams, t.team_attributes)
    same = (pairings.home_id.eqNullSafe(features.home_id)) & (pairings.away_id.eqNullSafe(features.away_id))
    chances = ["home_win", "draw", "away_win"]
    fixtures = (ml.outcome_probabilities(model, pairings.join(features, same).select("fixture_id", *ml.MODEL_FEATURES))
                .groupBy("fixture_id").agg(*[F.avg(c).alias(c) for c in chances]))
    held_out = ml.outcome_probabilities(model, rows.filter(F.col("is_test")))
    forecast = (held_out.select(F.lit("result").alias("kind"), F.col("match_id").alias("id"), "label", *chances)
                .unionByName(fixtures.select(F.lit("fixture").alias("kind"), F.col("fixture_id").alias("id"),
                                             F.lit(None).cast("string").alias("label"), *chances)))
    files.write_parquet(forecast, out + "/forecast")
    return spark.read.parquet(out + "/forecast")


# --- reference SQL (DuckDB, over views named like the tables) -------------

IMPUTE_FEATURE_MEANS_SQL = "SELECT snapshot_id, team_id, " + ", ".join(
    f"coalesce({c}::DOUBLE, avg({c}) OVER ()) AS {c}" for c in RATINGS) + " FROM team_attributes"

STANDARDIZED_FEATURES_SQL = "WITH f AS (" + IMPUTE_FEATURE_MEANS_SQL + ") SELECT snapshot_id, " + \
    ", ".join(f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE "
              f"({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
              for c in RATINGS) + " FROM f"

OUTCOME_CLASSIFICATION_REPORT_SQL = f"""
WITH r AS (
  SELECT match_id, home_id, away_id, match_date,
         CASE WHEN home_goals > away_goals THEN 'win'
              WHEN home_goals = away_goals THEN 'draw' ELSE 'loss' END AS label
  FROM ({RESULTS_SQL}) x),
p AS (SELECT label, coalesce(lag(label) OVER (PARTITION BY home_id, away_id
                                              ORDER BY match_date, match_id), 'win') AS pred
      FROM r),
k AS (SELECT * FROM (VALUES ('draw'), ('loss'), ('win')) v(class)),
c AS (
  SELECT k.class,
         count(*) FILTER (WHERE p.label = k.class AND p.pred = k.class) AS tp,
         count(*) FILTER (WHERE p.pred = k.class) AS np,
         count(*) FILTER (WHERE p.label = k.class) AS support
  FROM k CROSS JOIN p GROUP BY k.class),
m AS (
  SELECT class, CASE WHEN np > 0 THEN tp / np ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall, support FROM c),
f AS (SELECT *, CASE WHEN precision + recall > 0
                     THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
      FROM m),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = pred) AS ok FROM p)
SELECT class, precision::DOUBLE AS precision, recall::DOUBLE AS recall, f1::DOUBLE AS f1,
       support FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL, (ok / n)::DOUBLE, n FROM tot
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM tot) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / (SELECT n FROM tot),
       sum(recall * support) / (SELECT n FROM tot), sum(f1 * support) / (SELECT n FROM tot),
       (SELECT n FROM tot) FROM f
"""
