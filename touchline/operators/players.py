"""Player consolidation: one row per player from valuations, profiles and
transfers, recent histories, ages and the largest recent fee.

The valuation history is the largest table and one player can hold a large
share of it.  Everything here reduces each source per player *before* any
join: "newest row" is a max-of-struct aggregate (combined map-side), and
"five newest rows" is a rank filter that Spark executes with a partial
per-group limit ahead of the shuffle, so a hot player sends at most five
rows per map partition.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.config import PLAYERS
from touchline.operators.matches import newest_per_key

VALUATION_ORDER = ["date", "market_value_in_eur", "current_club_id",
                   "player_club_domestic_competition_id"]
TRANSFER_ORDER = ["transfer_date", "transfer_fee", "to_club_id", "from_club_id",
                  "transfer_season", "from_club_name", "to_club_name",
                  "market_value_in_eur", "player_name"]

# Renamed columns of the players and transfers tables when joined after the
# valuations: the prefixes mark which table a shared column name came from.
MERGE_PREFIXES = {"players": "stats_", "transfers": "transfers_"}


def nan_as_null(df: DataFrame) -> DataFrame:
    """Double columns with NaN replaced by null."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(f.name), F.lit(None).cast(f.dataType))
                        .otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def greatest_rows(df: DataFrame, key: str = "player_id") -> DataFrame:
    """Drop null keys; per key keep the greatest row comparing columns left
    to right with null lowest (NaN counts as null).  Exact repeats collapse."""
    clean = nan_as_null(df.filter(F.col(key).isNotNull()))
    others = [c for c in clean.columns if c != key]
    picked = clean.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in clean.columns]))
                                    .alias("__row"))
    return picked.select(*[F.col(f"__row.{c}").alias(c) for c in [key] + others]).select(
        *df.columns)


def latest_valuations(valuations: DataFrame) -> DataFrame:
    """Each player's newest valuation row (ties: larger value, club, code)."""
    v = valuations.filter(F.col("player_id").isNotNull())
    return newest_per_key(v, ["player_id"], VALUATION_ORDER,
                          VALUATION_ORDER).select(*valuations.columns)


def newest_distinct_rows(df: DataFrame, key: str, order: list[str], n: int) -> DataFrame:
    """The ``n`` newest distinct rows per key, numbered 1..n in ``rk``.

    ``order`` must list every non-key column, so equal rows share a dense
    rank and distinct rows do not; ``dense_rank() <= n`` runs with a partial
    per-group limit before the shuffle, and the few surviving rows are
    de-duplicated afterwards.
    """
    w = Window.partitionBy(key).orderBy(*[F.desc_nulls_last(c) for c in order])
    top = df.withColumn("rk", F.dense_rank().over(w)).filter(F.col("rk") <= n)
    return top.dropDuplicates([key, "rk"])


def recent_club_history(valuations: DataFrame, n: int = PLAYERS.history_entries) -> DataFrame:
    """Clubs and values of each player's ``n`` newest distinct valuations."""
    return valuation_summary(valuations, n).select(
        "player_id",
        F.transform("recent", lambda x: x["current_club_id"]).alias("club_history"),
        F.transform("recent", lambda x: x["market_value_in_eur"]).alias("value_history"))


def recent_fees(transfers: DataFrame, n: int = PLAYERS.history_entries) -> DataFrame:
    """Non-null fees of each player's ``n`` newest distinct transfers, newest
    first, and the largest of them."""
    return transfer_summary(transfers, n).select("player_id", "fee_history",
                                                 "max_transfer_fee")


def age_years(birth: Column, as_of: str = PLAYERS.as_of) -> tuple[Column, Column]:
    """(exact age in 365.25-day years at ``as_of`` UTC, age rounded half to even)."""
    instant = datetime.fromisoformat(as_of).replace(tzinfo=timezone.utc)
    as_of_us = int(instant.timestamp()) * 1_000_000
    exact = (F.lit(as_of_us) - F.unix_micros(birth)) / F.lit(1e6 * PLAYERS.seconds_per_year)
    return exact, F.bround(exact, 0).cast("bigint")


def player_ages(players: DataFrame, as_of: str = PLAYERS.as_of) -> DataFrame:
    rows = greatest_rows(players)
    exact, age = age_years(F.col("date_of_birth"), as_of)
    return rows.select("player_id", "date_of_birth", exact.alias("age_exact"), age.alias("age"))


def _renamed(df: DataFrame, taken: set[str], prefix: str, key: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) if (c != key and c in taken) else F.col(c)
                       for c in df.columns])


def merge_on_key(tables: list[tuple[str, DataFrame]], key: str = "player_id") -> DataFrame:
    """Full outer join of per-key deduplicated tables on ``key``.

    A non-key column whose name an earlier table already has is prefixed
    (``stats_`` for players, ``transfers_`` for transfers, else the table
    name), so every output name is unique.  Each side has one row per key,
    so the joins cannot fan out.
    """
    merged, taken = None, {key}
    for name, df in tables:
        side = _renamed(greatest_rows(df, key), taken, MERGE_PREFIXES.get(name, f"{name}_"), key)
        taken |= set(side.columns)
        merged = side if merged is None else merged.join(side, key, "full")
    return merged


def combine_player_tables(valuations: DataFrame, players: DataFrame,
                          transfers: DataFrame) -> DataFrame:
    """Every (valuation, player row, transfer) triple of the same player.

    The per-player product is the requested output.  Players and transfers
    are joined first; the valuations join last.  A player whose product is a
    large share of the output is cut on both sides, so its rows come from
    several tasks whichever table they are many in.
    """
    from touchline.operators.skew import product_join
    v = valuations.filter(F.col("player_id").isNotNull())
    p = _renamed(nan_as_null(players), set(v.columns), "stats_", "player_id")
    t = _renamed(transfers, set(v.columns) | set(p.columns), "transfers_", "player_id")
    pt = p.join(t, "player_id")
    out = product_join(v, pt, "player_id")
    return out.select(*v.columns, *[c for c in p.columns if c != "player_id"],
                      *[c for c in t.columns if c != "player_id"])


def profile_members(valuations: DataFrame, players: DataFrame,
                    transfers: DataFrame) -> DataFrame:
    """player_ids present (non-null) in all three tables."""
    ids = lambda df: df.select("player_id").filter(F.col("player_id").isNotNull()).distinct()
    return ids(players).join(ids(valuations), "player_id").join(ids(transfers), "player_id")


def valuation_summary(valuations: DataFrame, n: int = PLAYERS.history_entries) -> DataFrame:
    """Per player: the newest valuation and the ``n`` newest distinct ones.

    One ranked pass with a partial per-group limit, then one aggregate on
    the already player-partitioned rows: ``latest`` is the newest row and
    ``recent`` the list of at most ``n`` rows, newest first.
    """
    v = valuations.filter(F.col("player_id").isNotNull())
    top = newest_distinct_rows(v, "player_id", VALUATION_ORDER, n)
    packed = top.groupBy("player_id").agg(F.array_sort(F.collect_list(
        F.struct("rk", *VALUATION_ORDER))).alias("recent"))
    return packed.select("player_id", F.col("recent")[0].alias("latest"), "recent")


def transfer_summary(transfers: DataFrame, n: int = PLAYERS.history_entries) -> DataFrame:
    """Per player: the newest transfer, the non-null fees of the ``n`` newest
    distinct transfers (newest first) and the largest of them."""
    t = transfers.filter(F.col("player_id").isNotNull())
    top = newest_distinct_rows(t, "player_id", TRANSFER_ORDER, n)
    packed = top.groupBy("player_id").agg(F.array_sort(F.collect_list(
        F.struct("rk", *TRANSFER_ORDER))).alias("recent"))
    fees = F.filter(F.transform("recent", lambda x: x["transfer_fee"]), lambda f: f.isNotNull())
    return packed.select("player_id", F.col("recent")[0].alias("latest"),
                         fees.alias("fee_history"),
                         F.array_max(fees).alias("max_transfer_fee"))


def player_summary(players: DataFrame) -> DataFrame:
    """Per player: the greatest players row (NaN heights as null) and the
    sorted distinct sub-positions of all its rows, in one aggregate."""
    clean = nan_as_null(players.filter(F.col("player_id").isNotNull()))
    return clean.groupBy("player_id").agg(
        F.max(F.struct(*[F.col(c) for c in clean.columns])).alias("row"),
        F.array_sort(F.collect_set("sub_position")).alias("position_history"))


def market_profiles(valuations: DataFrame, players: DataFrame, transfers: DataFrame,
                    as_of: str = PLAYERS.as_of) -> DataFrame:
    """The per-player facts the market report uses, one row per player in
    all three tables: newest value, position, club, name, citizenship,
    height, age and the largest of the five newest distinct fees."""
    value = newest_per_key(valuations.filter(F.col("player_id").isNotNull()),
                           ["player_id"], ["date", "market_value_in_eur"],
                           ["market_value_in_eur"]).withColumnRenamed("market_value_in_eur",
                                                                      "value")
    prow = greatest_rows(players).select(
        "player_id", F.col("sub_position").alias("position"),
        F.col("current_club_name").alias("club"), "name",
        F.col("country_of_citizenship").alias("country"), "date_of_birth", "height_in_cm")
    fees = transfer_summary(transfers).select("player_id", "max_transfer_fee")
    exact, age = age_years(F.col("date_of_birth"), as_of)
    return (prow.join(value, "player_id").join(fees, "player_id")
            .withColumn("age", age))


def player_profiles(valuations: DataFrame, players: DataFrame, transfers: DataFrame,
                    n: int = PLAYERS.history_entries, as_of: str = PLAYERS.as_of) -> DataFrame:
    """One full profile per player present in all three tables.

    Newest valuation, greatest players row (renamed stats_*), newest
    transfer (renamed transfers_market_value_in_eur), histories of clubs,
    positions and fees, age and largest recent fee.  Each table is reduced
    to one row per player by a single shuffle on player_id, and the three
    summaries are joined on that same partitioning.
    """
    vs = valuation_summary(valuations, n)
    ps = player_summary(players)
    ts = transfer_summary(transfers, n)
    joined = vs.join(ps, "player_id").join(ts.withColumnRenamed("latest", "newest_t")
                                             .withColumnRenamed("recent", "recent_t"),
                                             "player_id")
    v_cols = [F.col(f"latest.{c}").alias(c) for c in VALUATION_ORDER]
    p_cols = [F.col(f"row.{c}").alias(f"stats_{c}" if c in ("current_club_id",
                                                           "market_value_in_eur") else c)
              for c in players.columns if c != "player_id"]
    t_cols = [F.col(f"newest_t.{c}").alias("transfers_market_value_in_eur"
                                           if c == "market_value_in_eur" else c)
              for c in transfers.columns if c != "player_id"]
    exact, age = age_years(F.col("row.date_of_birth"), as_of)
    return joined.select(
        "player_id", *v_cols, *p_cols, *t_cols,
        F.transform("recent", lambda x: x["current_club_id"]).alias("current_club_id_history"),
        "position_history", F.col("fee_history").alias("transfer_fee_history"),
        age.alias("age"), "max_transfer_fee")


def value_trajectory(valuations: DataFrame, players: DataFrame, days: int = 365) -> DataFrame:
    """Per valued player: the newest value, the value ``days`` earlier (the
    newest valuation dated on or before the newest date minus ``days``), the
    change and the relative change, with the player's position.

    Both lookups are aggregates that combine map-side (newest row per
    player, then newest earlier row per player), so a player with a very
    long history is reduced before any shuffle; no per-player window is
    used, and the join of valuations to their cutoff splits hot players.
    """
    v = valuations.filter(F.col("player_id").isNotNull())
    latest = newest_per_key(v, ["player_id"], ["date", "market_value_in_eur"],
                            ["date", "market_value_in_eur"]).select(
        "player_id", F.col("date").alias("latest_date"),
        F.col("market_value_in_eur").alias("latest_value"))
    cutoff = latest.select("player_id", F.date_sub("latest_date", days).alias("cutoff"))
    from touchline.operators.skew import salted_join
    # Every valuation meets its player's cutoff; hot players are split.
    before = salted_join(v, cutoff, "player_id").filter(F.col("date") <= F.col("cutoff"))
    earlier = newest_per_key(
        before,
        ["player_id"], ["date", "market_value_in_eur"], ["date", "market_value_in_eur"]).select(
        "player_id", F.col("date").alias("earlier_date"),
        F.col("market_value_in_eur").alias("earlier_value"))
    position = greatest_rows(players).select("player_id", F.col("sub_position").alias("position"))
    out = latest.join(earlier, "player_id", "left").join(position, "player_id", "left")
    change = F.col("latest_value") - F.col("earlier_value")
    return out.select(
        "player_id", "position", "latest_date", "latest_value", "earlier_date",
        "earlier_value", change.alias("value_change"),
        F.try_divide(change.cast("double"), F.col("earlier_value")).alias("relative_change"))
