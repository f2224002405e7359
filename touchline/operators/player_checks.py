"""Rules that rows of the player files must keep before reports are built from them.

Each function returns the rows of its table that break a rule, unchanged, with the
list of ``reasons``.  A null breaks no rule, unless a rule is about the null itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.players import nan_as_null


def _broken(rows: DataFrame, columns: list[str], rules: dict[str, Column]) -> DataFrame:
    """Rows for which at least one rule's condition is true, with the names of those rules."""
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return rows.select(*columns, reasons.alias("reasons")).filter(F.size("reasons") > 0)


def _negative(*amounts: str) -> Column:
    """Any of the amounts is below 0; NaN sorts above every number, so it isn't."""
    return F.exists(F.array(*[F.col(c).cast("double") for c in amounts]), lambda amount: F.coalesce(amount < 0, F.lit(False)))


def _with_birth(rows: DataFrame, players: DataFrame) -> DataFrame:
    """``rows`` with __known (the player exists) and __born (its earliest birth day)."""
    people = (players.filter(F.col("player_id").isNotNull()).groupBy(F.col("player_id").alias("__id"))
              .agg(F.to_date(F.min("date_of_birth")).alias("__born")))
    return rows.join(people, F.col("player_id") == F.col("__id"), "left")


def _with_competition(rows: DataFrame, code: str, competitions: DataFrame) -> DataFrame:
    """``rows`` with __competition, which is null where ``code`` names no competition."""
    ids = competitions.select(F.col("competition_id").alias("__competition")).distinct()
    return rows.join(ids, F.col(code) == F.col("__competition"), "left")


def _unknown_player() -> Column:
    return F.col("player_id").isNotNull() & F.col("__id").isNull()


def _unknown_competition(code: str) -> Column:
    return F.col(code).isNotNull() & F.col("__competition").isNull()


def broken_valuations(valuations: DataFrame, players: DataFrame, competitions: DataFrame) -> DataFrame:
    code = "player_club_domestic_competition_id"
    rows = _with_competition(_with_birth(valuations, players), code, competitions)
    return _broken(rows, valuations.columns, {
        "missing_player": F.col("player_id").isNull(),
        "unknown_player": _unknown_player(),
        "before_birth": F.col("date") < F.col("__born"),
        "unknown_competition": _unknown_competition(code),
        "negative_amount": _negative("market_value_in_eur")})


def broken_transfers(transfers: DataFrame, players: DataFrame) -> DataFrame:
    return _broken(_with_birth(transfers, players), transfers.columns, {
        "unknown_player": _unknown_player(),
        "before_birth": F.col("transfer_date") < F.col("__born"),
        "same_club": F.col("from_club_id") == F.col("to_club_id"),
        "negative_amount": _negative("transfer_fee", "market_value_in_eur")})


def broken_players(players: DataFrame, competitions: DataFrame) -> DataFrame:
    """Rows of one player conflict if any column differs; equal repeats don't."""
    code = "current_club_domestic_competition_id"
    row = F.struct(*players.columns)
    conflicting = (nan_as_null(players.filter(F.col("player_id").isNotNull())).groupBy(F.col("player_id").alias("__conflicting"))
                   .agg(F.min(row).alias("low"), F.max(row).alias("high"))
                   .filter(~F.col("low").eqNullSafe(F.col("high"))).select("__conflicting"))
    rows = (_with_competition(players, code, competitions)
            .join(conflicting, F.col("player_id") == F.col("__conflicting"), "left"))
    return _broken(rows, players.columns, {
        "conflicting_player": F.col("__conflicting").isNotNull(),
        "above_highest": F.col("market_value_in_eur") > F.col("highest_market_value_in_eur"),
        "unknown_competition": _unknown_competition(code),
        "negative_amount": _negative("market_value_in_eur", "highest_market_value_in_eur")})


def findings(source: str, broken: DataFrame) -> DataFrame:
    """Rows concerned per reason and player; those without a player form one group."""
    return (broken.select(F.lit(source).alias("source"), F.explode("reasons").alias("reason"), "player_id")
            .groupBy("source", "reason", "player_id").agg(F.count(F.lit(1)).alias("bad_rows")))
