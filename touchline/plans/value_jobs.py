"""Jobs on players' market values over time: transfer fees against values, stays
at clubs, growth by age, and value forecasts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import valuations as V
from touchline.plans.player_jobs import DEDUPE_PLAYERS_BY_KEY_SQL
from touchline.session import job_dir, source_tag
from touchline.sources import files
from touchline.sources.tables import Tables

log = logging.getLogger(__name__)


def transfer_fee_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer's fee against the player's value before it and a year on."""
    t = Tables(spark, data_dir)
    return V.transfer_fee_premium(t.transfers, t.player_valuations)


def player_club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's stays at clubs, with the values at their start, end and height."""
    return V.club_spells(Tables(spark, data_dir).player_valuations)


def value_ageing_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How values change from one year of age to the next, per position."""
    t = Tables(spark, data_dir)
    return V.value_ageing_curves(t.player_valuations, t.players)


def player_value_forecast(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Learn to forecast market values a year ahead and return the forecasts of held-out players.

    The fitted model is stored, and so is a forecast for every player one year after
    its newest valuation (table ``next_year``).
    """
    t = Tables(spark, data_dir)
    out = output_dir or job_dir(spark, "player_value_forecast", source_tag(data_dir))
    sources = (t.player_valuations, t.players, t.transfers)
    files.write_parquet(V.newest_values(t.player_valuations), out + "/newest")
    newest = spark.read.parquet(out + "/newest")
    # One pass over all valuations gives the features of both dates.
    ahead = newest.select("player_id", F.date_add("date", V.HORIZON_DAYS).alias("date"), F.lit(None).cast("long").alias("value"))
    files.write_parquet(V.value_features(newest.unionByName(ahead), *sources).withColumn("is_test", V.is_held_out()), out + "/rows")
    features = spark.read.parquet(out + "/rows")
    rows, upcoming = features.filter("value is not null"), features.filter("value is null")
    model = V.fit_value_model(rows.filter(~F.col("is_test")))
    model.write().overwrite().save(out + "/model")
    files.write_parquet(V.forecast_values(model, upcoming)
                        .select("player_id", "date", F.col("previous_value").alias("value"), "predicted_value"), out + "/next_year")
    files.write_parquet(V.forecast_values(model, rows.filter(F.col("is_test")))
                        .select("player_id", "date", "value", "previous_value", "predicted_value"), out + "/held_out")
    held_out = spark.read.parquet(out + "/held_out")
    error = lambda c: F.avg(F.abs(F.log1p(c) - F.log1p("value")))
    quality = held_out.agg(error("predicted_value").alias("model"), error("previous_value").alias("unchanged")).first()
    log.info("mean error of log values: %s; if values stayed as they were: %s", quality.model, quality.unchanged)
    return held_out


# --- reference SQL (DuckDB, over views named like the tables) -------------

TRANSFER_FEE_PREMIUM_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
v AS (SELECT player_id, date, max(market_value_in_eur) AS value FROM player_valuations
      WHERE player_id IS NOT NULL GROUP BY player_id, date)
SELECT t.player_id, t.transfer_date, t.from_club_id, t.to_club_id, t.transfer_fee,
       b.date AS value_date, b.value AS value_before,
       CASE WHEN NOT isnan(t.transfer_fee) AND b.value > 0 THEN t.transfer_fee / b.value END AS fee_ratio,
       CASE WHEN a.date > t.transfer_date THEN a.value END AS value_after
FROM t ASOF LEFT JOIN v b ON t.player_id = b.player_id AND t.transfer_date >= b.date
ASOF LEFT JOIN v a ON t.player_id = a.player_id AND t.transfer_date + 365 >= a.date
"""

PLAYER_CLUB_SPELLS_SQL = """
WITH daily AS (
  SELECT player_id, date, market_value_in_eur AS value, current_club_id AS club
  FROM player_valuations WHERE player_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_id, date
                             ORDER BY market_value_in_eur DESC NULLS LAST, current_club_id DESC NULLS LAST) = 1),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY date)
            - row_number() OVER (PARTITION BY player_id, club ORDER BY date) AS run
  FROM daily),
spells AS (
  SELECT player_id, club, min(date) AS first_date, max(date) AS last_date, arg_min(value, date) AS first_value,
         arg_max(value, date) AS last_value, max(value) AS highest_value, count(*) AS valuations
  FROM runs GROUP BY player_id, club, run)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY first_date)::INTEGER AS spell, club AS club_id,
       first_date, last_date, first_value, last_value, highest_value, valuations
FROM spells
"""

VALUE_AGEING_CURVES_SQL = f"""
WITH p AS ({DEDUPE_PLAYERS_BY_KEY_SQL}),
aged AS (
  SELECT v.player_id, p.position, v.date, v.market_value_in_eur AS value,
         round_even((epoch_us(v.date::TIMESTAMP) - epoch_us(p.date_of_birth)) / 31557600e6, 0)::INTEGER AS age
  FROM player_valuations v JOIN p USING (player_id)
  WHERE v.date >= p.date_of_birth::DATE AND v.market_value_in_eur IS NOT NULL),
yearly AS (SELECT player_id, position, age, arg_max(value, (date, value)) AS value FROM aged GROUP BY ALL),
growth AS (
  SELECT a.position, a.age, b.value / a.value AS growth
  FROM yearly a JOIN yearly b ON a.player_id = b.player_id AND b.age = a.age + 1 WHERE a.value > 0)
SELECT position, age, count(*) AS players, median(growth) AS median_growth,
       avg(CASE WHEN growth > 1 THEN 1.0 ELSE 0.0 END) AS rising_share
FROM growth GROUP BY position, age
"""
