"""The most alike players of the same position, without comparing all pairs.

Players are points (age, height, value).  Splits at medians cut every position's points
into cells.  A player first looks in its own cell.  Its farthest find there bounds how
far a better one can be, so it then visits only the cells within that reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.ml import standardize
from touchline.operators.players import greatest_rows

TRAITS = ["age", "height", "value"]
#: Splits are chosen on about this many players at most; every player is put into a cell.
SAMPLE_PLAYERS = 1_000_000
CELL_PLAYERS = 1_000
_POINT = "position string, cell int, player_id long, age double, height double, value double, spread double"
_FOUND = "similar_ids array<long>, distances array<double>"


def comparable_players(players: DataFrame) -> DataFrame:
    """One row per player that has all traits, as z-scores over all these players.

    ``spread`` is a number from the id, which tells players with equal traits apart.
    """
    rows = greatest_rows(players).filter("market_value_in_eur > 0").select(
        F.lower(F.regexp_replace("sub_position", r"^\s+|\s+$", "")).alias("position"), "player_id",
        (F.unix_micros("date_of_birth") / F.lit(1e6)).alias("age"), F.col("height_in_cm").alias("height"),
        F.log("market_value_in_eur").alias("value")).dropna()
    return standardize(rows, TRAITS).withColumn("spread", F.xxhash64("player_id").cast("double"))


def split_cells(points: np.ndarray, most: float, numbers: Iterator[int]):
    """Nested (axis, cut, low side, high side) down to numbers of cells with at most ``most`` points.

    The widest trait is cut at its median; points that are all equal are cut by their last column.
    """
    widths = np.ptp(points, 0)
    axis = int(np.argmax(widths[:-1])) if widths[:-1].any() else points.shape[1] - 1
    if len(points) <= most or not widths[axis]:
        return next(numbers)
    at = points[:, axis]
    cut = float(min(np.median(at), at[at < at.max()].max()))
    return axis, cut, split_cells(points[at <= cut], most, numbers), split_cells(points[at > cut], most, numbers)


def cells_within(tree, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the cells that their reach touches; a reach of 0 gives the row's own cell."""
    rows, cells, left = [], [], [(tree, np.arange(len(points)))]
    while left:
        node, some = left.pop()
        if isinstance(node, int):
            rows.append(some)
            cells.append(np.full(len(some), node))
        elif len(some):
            axis, cut, low, high = node
            far = reach[some] if axis < len(TRAITS) else np.where(reach[some] > 0, np.inf, 0)
            at = points[some, axis]
            left += [(low, some[at - far <= cut]), (high, some[at + far > cut])]
    return np.concatenate(rows), np.concatenate(cells)


def _visits(batches: Iterator[pd.DataFrame], trees: dict) -> Iterator[pd.DataFrame]:
    """Each player once for every cell in its reach, its own cell only where ``reach`` is 0."""
    for batch in batches:
        for position, rows in batch.groupby("position"):
            reach = rows.reach.to_numpy()
            row, cell = cells_within(trees.get(position, 0), rows[[*TRAITS, "spread"]].to_numpy(), reach)
            found = rows.iloc[row].assign(cell=cell)
            yield found[(reach[row] == 0) | (cell != rows.cell.to_numpy()[row])]


def _nearest(asking: pd.DataFrame, members: pd.DataFrame, most: int, block: int = 256) -> pd.DataFrame:
    """``asking`` with the ids and distances of its nearest members, nearest first, itself left out."""
    ids, points = members.player_id.to_numpy(), members[TRAITS].to_numpy()
    own, at = asking.player_id.to_numpy(), asking[TRAITS].to_numpy()
    similar, distances = [], []
    for start in range(0, len(own), block):
        part = slice(start, start + block)
        apart = np.sqrt(((at[part, None] - points) ** 2).sum(2))
        apart[own[part, None] == ids] = np.inf
        near = np.argpartition(apart, most - 1, 1)[:, :most] if most < len(ids) else np.tile(np.arange(len(ids)), (len(apart), 1))
        for row, some in zip(apart, near):
            some = some[np.isfinite(row[some])]
            some = some[np.argsort(row[some], kind="stable")]
            similar.append(ids[some])
            distances.append(row[some])
    lists = lambda values: pd.Series(values, asking.index, dtype=object)
    return asking.assign(similar_ids=lists(similar), distances=lists(distances))


def in_cells(people: DataFrame, cell_players: int = CELL_PLAYERS, sample: int = SAMPLE_PLAYERS) -> tuple[DataFrame, dict]:
    """``people`` with their ``cell``, and each position's splits."""
    share = min(1.0, sample / max(1, people.count()))
    chosen = people.filter(F.pmod(F.xxhash64("player_id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20)).toPandas()
    trees = {position: split_cells(rows[[*TRAITS, "spread"]].to_numpy(), max(16, cell_players * share), count())
             for position, rows in chosen.groupby("position")}
    placed = people.withColumns({"cell": F.lit(0), "reach": F.lit(0.0)}).select("position", "cell", "player_id", *TRAITS, "spread", "reach")
    return placed.mapInPandas(lambda b: _visits(b, trees), f"{_POINT}, reach double").drop("reach"), trees


def within_cells(placed: DataFrame, most: int) -> DataFrame:
    """Each player's nearest ones of its own cell, and the ``reach`` within which others can be nearer."""
    def own(rows: pd.DataFrame) -> pd.DataFrame:
        found = _nearest(rows, rows, most)
        return found.assign(reach=[d[-1] if len(d) == most else np.inf for d in found.distances])
    return placed.groupBy("position", "cell").applyInPandas(own, f"{_POINT}, {_FOUND}, reach double")


def similar_players(found: DataFrame, trees: dict, most: int) -> DataFrame:
    """The ``most`` nearest players of each, from ``found`` in its own cell and visits to others."""
    points = found.drop("similar_ids", "distances")
    # A reach of 0 can't be bettered.
    visits = points.filter("reach > 0").mapInPandas(lambda b: _visits(b, trees), f"{_POINT}, reach double")
    visited = (visits.groupBy("position", "cell").cogroup(points.groupBy("position", "cell"))
               .applyInPandas(lambda asking, members: _nearest(asking, members, most)[["player_id", "similar_ids", "distances"]],
                              f"player_id long, {_FOUND}"))
    every = found.select("player_id", "similar_ids", "distances").unionByName(visited)
    pairs = every.select("player_id", F.inline(F.arrays_zip("similar_ids", "distances"))).toDF("player_id", "similar_id", "distance")
    nearest = Window.partitionBy("player_id").orderBy("distance", "similar_id")
    return (pairs.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= most)
            .select("player_id", "rank", "similar_id", "distance"))
