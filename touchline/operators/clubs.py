"""Club-level views of the transfer market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.matches import newest_per_key


def transfer_network_summary(transfers: DataFrame) -> DataFrame:
    """Per club and transfer season: transfers in and out, fees paid and
    received (known fees only), net spend, and the club's name as spelled
    on its latest transfer of the season.

    Exact repeats count once.  Each transfer yields its buying and selling
    side from one scan (``inline`` of two structs), then one aggregation.
    """
    t = transfers.dropDuplicates()
    side = lambda club, name, direction: F.struct(
        F.col(club).alias("club_id"), F.col(name).alias("club_name"),
        F.lit(direction).alias("direction"))
    sides = t.select("transfer_season", "transfer_date", "transfer_fee", F.inline(F.array(
        side("to_club_id", "to_club_name", "in"), side("from_club_id", "from_club_name", "out"))))
    is_in = F.col("direction") == "in"
    fee = F.col("transfer_fee")
    paid = F.sum(F.when(is_in, fee))
    received = F.sum(F.when(~is_in, fee))
    return sides.groupBy("club_id", "transfer_season").agg(
        F.max_by("club_name", F.struct("transfer_date", "club_name")).alias("club_name"),
        F.count_if(is_in).alias("transfers_in"),
        F.count_if(~is_in).alias("transfers_out"),
        F.coalesce(paid, F.lit(0.0)).alias("fees_paid"),
        F.coalesce(received, F.lit(0.0)).alias("fees_received"),
    ).withColumn("net_spend", F.col("fees_paid") - F.col("fees_received"))


def club_squad_value_trend(valuations: DataFrame) -> DataFrame:
    """Per club and calendar year: the players whose newest valuation of the
    year lists the club, their summed value, and the change from the club's
    previous year with valuations.

    Each player's newest valuation per year is an aggregate that combines
    map-side (ties: larger value, then larger club id), so a player with a
    very long history is reduced before the shuffle; the year-over-year
    change is a window per club, bounded by the number of years.
    """
    v = (valuations.filter(F.col("player_id").isNotNull())
         .withColumn("year", F.year("date")))
    newest = newest_per_key(v, ["player_id", "year"],
                            ["date", "market_value_in_eur", "current_club_id"],
                            ["market_value_in_eur", "current_club_id"])
    per_club = newest.groupBy(F.col("current_club_id").alias("club_id"), "year").agg(
        F.count(F.lit(1)).alias("players"), F.sum("market_value_in_eur").alias("squad_value"))
    w = Window.partitionBy("club_id").orderBy("year")
    return (per_club
            .withColumn("previous_year", F.lag("year").over(w))
            .withColumn("change", F.col("squad_value") - F.lag("squad_value").over(w)))
