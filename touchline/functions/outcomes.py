"""Column expressions for match outcomes and result scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_played(home_goals="home_goals", away_goals="away_goals") -> Column:
    """Both goal counts are known and non-negative."""
    h, a = _c(home_goals), _c(away_goals)
    return h.isNotNull() & a.isNotNull() & (h >= 0) & (a >= 0)


def is_result(home_goals="home_goals", away_goals="away_goals",
              home_id="home_id", away_id="away_id") -> Column:
    """A played match between two different teams."""
    return is_played(home_goals, away_goals) & (_c(home_id) != _c(away_id))


def label_outcome(goals_for="home_goals", goals_against="away_goals") -> Column:
    """win, draw or loss from the side whose goals come first; null if unplayed."""
    f, a = _c(goals_for), _c(goals_against)
    played = is_played(f, a)
    return (F.when(played & (f > a), F.lit("win"))
            .when(played & (f == a), F.lit("draw"))
            .when(played & (f < a), F.lit("loss")))


def result_points(goals_for="home_goals", goals_against="away_goals") -> Column:
    """3 for a win, 1 for a draw, 0 for a loss (int)."""
    f, a = _c(goals_for), _c(goals_against)
    return (F.when(f > a, F.lit(3)).when(f == a, F.lit(1))
            .when(f < a, F.lit(0)).cast("int"))


def result_score(goals_for="home_goals", goals_against="away_goals") -> Column:
    """1.0 for a win, 0.5 for a draw, 0.0 for a loss (double)."""
    f, a = _c(goals_for), _c(goals_against)
    return (F.when(f > a, F.lit(1.0)).when(f == a, F.lit(0.5))
            .when(f < a, F.lit(0.0)).cast("double"))


def label_code(label="label") -> Column:
    """Alphabetical class code of an outcome label: draw 0, loss 1, win 2."""
    lab = _c(label)
    return (F.when(lab == "draw", F.lit(0)).when(lab == "loss", F.lit(1))
            .when(lab == "win", F.lit(2)).cast("int"))


def mirror_label(label) -> Column:
    lab = _c(label)
    return (F.when(lab == "win", F.lit("loss")).when(lab == "loss", F.lit("win"))
            .when(lab == "draw", F.lit("draw")))
