"""Market values over time: what a player was worth around a transfer, its stays
at clubs, growth by age, and what a value a year ahead can be forecast from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import PLAYERS
from touchline.operators import players as PL
from touchline.operators.ml import split_hash


def day_values(valuations: DataFrame) -> DataFrame:
    """One row per player and date with the largest value of that day.

    Summed up before the shuffle, so even a player with a large share of all rows
    has one row for each day at most afterwards.
    """
    return (valuations.filter(F.col("player_id").isNotNull()).groupBy("player_id", "date")
            .agg(F.max("market_value_in_eur").alias("value")).filter(F.col("value").isNotNull()))


def values_around(asked: DataFrame, valuations: DataFrame, days: int) -> DataFrame:
    """For each distinct (player_id, date) asked for: ``before``, the newest value up to that date,
    and ``after``, the newest one of the ``days`` after it, each as a struct of date and value.

    Both come from one window over a player's days, without pairing dates.
    """
    known = day_values(valuations).select("player_id", "date", F.struct("date", "value").alias("known"))
    wanted = asked.select("player_id", "date").distinct().withColumn("asked", F.lit(True))
    both = known.withColumn("asked", F.lit(False)).unionByName(wanted, allowMissingColumns=True)
    by_day = Window.partitionBy("player_id").orderBy(F.unix_date("date"))
    newest = lambda start, end: F.last("known", ignorenulls=True).over(by_day.rangeBetween(start, end))
    return (both.select("player_id", "date", "asked", newest(Window.unboundedPreceding, 0).alias("before"),
                        newest(1, days).alias("after")).filter("asked").drop("asked"))


def transfer_fee_premium(transfers: DataFrame, valuations: DataFrame, days: int = 365) -> DataFrame:
    """Each distinct transfer with the player's value before it and within ``days`` after it."""
    moves = transfers.distinct()
    around = values_around(moves.select("player_id", F.col("transfer_date").alias("date")), valuations, days)
    around = around.withColumnsRenamed({"player_id": "__player", "date": "__date"})
    fee, before = F.col("transfer_fee"), F.col("before.value")
    return (moves.join(around, (F.col("player_id") == F.col("__player")) & (F.col("transfer_date") == F.col("__date")), "left")
            .select("player_id", "transfer_date", "from_club_id", "to_club_id", "transfer_fee",
                    F.col("before.date").alias("value_date"), before.alias("value_before"),
                    F.when(~F.isnan(fee) & (before > 0), fee / before).alias("fee_ratio"),
                    F.col("after.value").alias("value_after")))


def club_spells(valuations: DataFrame) -> DataFrame:
    """Each player's stays at clubs: runs of valuations in date order that name the same club.

    One valuation counts a day, the one with the largest value (ties: larger club id).  They are
    picked before the shuffle, so a player's window holds its distinct days at most.
    Rows without a player are dropped; repeated rows change nothing.
    """
    daily = (valuations.filter(F.col("player_id").isNotNull()).groupBy("player_id", "date")
             .agg(F.max(F.struct(F.col("market_value_in_eur").alias("value"), F.col("current_club_id").alias("club"))).alias("v")))
    by_date = Window.partitionBy("player_id").orderBy("date")
    moved = F.when(F.lag("v.club").over(by_date).eqNullSafe(F.col("v.club")) & (F.row_number().over(by_date) > 1), 0).otherwise(1)
    runs = (daily.withColumn("moved", moved)
            .withColumn("spell", F.sum("moved").over(by_date.rowsBetween(Window.unboundedPreceding, 0)).cast("int")))
    return runs.groupBy("player_id", "spell").agg(
        F.first("v.club").alias("club_id"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min_by("v.value", "date").alias("first_value"), F.max_by("v.value", "date").alias("last_value"),
        F.max("v.value").alias("highest_value"), F.count(F.lit(1)).alias("valuations"))


def value_ageing_curves(valuations: DataFrame, players: DataFrame) -> DataFrame:
    """Per position and year of age, how players' values change until the next year of age.

    A player's value at an age is its newest one of that age.  Players without a birth
    date and valuations from before it are left out, and so is growth from a value of 0.
    The median holds one number for each player of a position and age.
    """
    born = PL.greatest_rows(players).filter(F.col("date_of_birth").isNotNull()).select("player_id", "position", "date_of_birth")
    midnight = F.unix_date("date").cast("long") * 86_400_000_000
    age = F.bround((midnight - F.unix_micros("date_of_birth")) / F.lit(1e6 * PLAYERS.seconds_per_year), 0).cast("int")
    yearly = (day_values(valuations).join(born, "player_id").filter(F.col("date") >= F.to_date("date_of_birth"))
              .groupBy("player_id", "position", age.alias("age")).agg(F.max(F.struct("date", "value")).alias("newest")))
    by_age = Window.partitionBy("player_id").orderBy("age")
    following = F.lead(F.struct("age", "newest.value")).over(by_age)
    growth = (yearly.withColumn("following", following)
              .filter((F.col("following.age") == F.col("age") + 1) & (F.col("newest.value") > 0))
              .select("position", "age", (F.col("following.value") / F.col("newest.value")).alias("growth")))
    return growth.groupBy("position", "age").agg(
        F.count(F.lit(1)).alias("players"), F.median("growth").alias("median_growth"),
        F.avg((F.col("growth") > 1).cast("double")).alias("rising_share"))


HORIZON_DAYS = 365
VALUE_FEATURES = ["log_previous", "log_growth", "log_below_best", "previous_age_days", "history_years",
                  "age", "height", "log_last_fee", "moves"]
VALUE_CATEGORIES = ["position", "sub_position", "foot"]


def newest_values(valuations: DataFrame) -> DataFrame:
    """Each player's newest valuation of 0 or more: player_id, date and value."""
    usable = valuations.filter(F.col("market_value_in_eur") >= 0)
    newest = (usable.filter(F.col("player_id").isNotNull()).groupBy("player_id")
              .agg(F.max(F.struct("date", F.col("market_value_in_eur").alias("value"))).alias("newest")))
    return newest.select("player_id", "newest.date", "newest.value")


def value_features(asked: DataFrame, valuations: DataFrame, players: DataFrame, transfers: DataFrame) -> DataFrame:
    """``asked`` (player_id, date, ...; one row for each player and date) with ``previous_value`` and features for a forecast of that date.

    Only valuations and transfers at least HORIZON_DAYS older than the date are used, and what
    is known about the player for good.  Players that are unknown or had no
    value by then are left out.
    """
    cutoff = F.date_sub("until", HORIZON_DAYS)
    until = asked.select("player_id", F.col("date").alias("until"))
    log = lambda value: F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))
    at, value = F.col("date"), F.col("value")
    history = (day_values(valuations.filter(F.col("market_value_in_eur") >= 0)).join(until, "player_id").filter(at <= cutoff)
               .groupBy("player_id", "until").agg(
                   F.max(F.struct("date", "value")).alias("previous"), F.max("value").alias("best"), F.min("date").alias("first"),
                   F.max(F.when(at <= F.date_sub(cutoff, HORIZON_DAYS), F.struct("date", "value"))).alias("earlier")))
    fee = F.when(~F.isnan("transfer_fee"), F.col("transfer_fee"))
    moved = (transfers.join(until, "player_id").filter(F.col("transfer_date") <= cutoff).groupBy("player_id", "until").agg(
        F.max(F.when(fee > 0, F.struct("transfer_date", fee.alias("fee")))).alias("last"),
        F.count_distinct("transfer_date").alias("moves")))
    person = PL.nan_as_null(PL.greatest_rows(players)).select(
        "player_id", "date_of_birth", "height_in_cm",
        *[F.coalesce(F.lower(F.trim(c)), F.lit("")).alias(c) for c in VALUE_CATEGORIES])
    asked_on = lambda known: known.withColumnRenamed("until", "date")
    rows = (asked.join(person, "player_id").join(asked_on(history), ["player_id", "date"])
            .join(asked_on(moved), ["player_id", "date"], "left"))
    previous = F.col("previous.value")
    return rows.select(
        *asked.columns, previous.alias("previous_value"), *VALUE_CATEGORIES, log(previous).alias("log_previous"),
        (log(previous) - log(F.coalesce("earlier.value", "previous.value"))).alias("log_growth"),
        (log(F.col("best")) - log(previous)).alias("log_below_best"),
        F.datediff("date", "previous.date").cast("double").alias("previous_age_days"),
        (F.datediff("date", "first") / 365.25).alias("history_years"),
        (F.datediff("date", "date_of_birth") / 365.25).alias("age"), F.col("height_in_cm").alias("height"),
        log(F.coalesce("last.fee", F.lit(0.0))).alias("log_last_fee"), F.coalesce("moves", F.lit(0)).cast("double").alias("moves"))


def is_held_out(share: float = 0.2, seed: int = 42):
    """Whether a player's id falls into the held-out share."""
    return split_hash(F.col("player_id"), seed) < F.lit(int(share * 2 ** 32))


def fit_value_model(train: DataFrame, rounds: int = 30, depth: int = 4, seed: int = 42):
    """Boosted regression trees for the change of a value's logarithm since the previous value.

    They fit absolute errors, so that a few leaps in value don't lead them.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor
    numbers, codes = [f"{c}__n" for c in VALUE_FEATURES], [f"{c}__c" for c in VALUE_CATEGORIES]
    partitions = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = (train.withColumn("change", F.log1p("value") - F.col("log_previous"))
            .repartition(partitions, "player_id").sortWithinPartitions("player_id"))
    return Pipeline(stages=[
        Imputer(strategy="median", inputCols=VALUE_FEATURES, outputCols=numbers),
        StringIndexer(inputCols=VALUE_CATEGORIES, outputCols=codes, handleInvalid="keep", stringOrderType="frequencyDesc"),
        VectorAssembler(inputCols=numbers + codes, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="change", lossType="absolute", maxIter=rounds,
                     maxDepth=depth, maxBins=64, seed=seed)]).fit(data)


def forecast_values(model, rows: DataFrame) -> DataFrame:
    """``rows`` of features with ``predicted_value``."""
    forecast = F.greatest(F.expm1(F.col("log_previous") + F.col("prediction")), F.lit(0.0))
    return model.transform(rows).withColumn("predicted_value", forecast)
