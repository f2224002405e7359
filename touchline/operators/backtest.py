"""Backtesting the fixture forecast on matches already played.

For every result, the forecast is recomputed from what was known before
kick-off: each team's recency-weighted form over its five previous results
(at either venue) and the head-to-head shares of earlier meetings of the same
host and visitor.  The smoothed probabilities are then scored against the
actual outcome (Brier score) and summarised per probability bin
(calibration).

Both inputs are windows over per-team and per-pair time series whose frames
end before the match, so the backtest is one pass with two shuffles and no
per-match lookups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import FORECAST, ForecastConfig
from touchline.functions import outcomes as O
from touchline.functions import probabilities as P
from touchline.operators.matches import team_matches
from touchline.operators.ml import assign_split


def _weighted_form(recent: Column) -> Column:
    """sum(points_i / i) / (3 * sum(1 / i)) over a list ordered oldest to
    newest (i = 1 for the newest); 0 for an empty list."""
    newest_first = F.reverse(recent)
    num = F.aggregate(F.transform(newest_first, lambda p, i: p / (i + 1)),
                      F.lit(0.0), lambda acc, x: acc + x)
    den = F.aggregate(F.transform(newest_first, lambda p, i: 1.0 / (i + 1)),
                      F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(recent) > 0, num / (3.0 * den)).otherwise(F.lit(0.0))


def known_before(res: DataFrame, cfg: ForecastConfig = FORECAST) -> DataFrame:
    """Per result: both forms and the head-to-head shares, from results of earlier days only."""
    n = cfg.form_matches
    w_team = (Window.partitionBy("team_id").orderBy("match_date", "match_id")
              .rowsBetween(-n, -1))
    # Every match of a day sees what its first match saw: results of earlier days.
    w_team_day = Window.partitionBy("team_id", "match_date").orderBy("match_id")
    sides = team_matches(res).withColumn(
        "form", _weighted_form(F.collect_list(F.col("points").cast("double")).over(w_team))
    ).select("match_id", "is_home", F.first("form").over(w_team_day).alias("form"))
    forms = sides.groupBy("match_id").agg(
        F.max(F.when(F.col("is_home"), F.col("form"))).alias("form_home"),
        F.max(F.when(~F.col("is_home"), F.col("form"))).alias("form_away"))
    w_pair = (Window.partitionBy("home_id", "away_id").orderBy("match_date", "match_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    host_win = F.when(F.col("home_goals") > F.col("away_goals"), 1).otherwise(0)
    away_win = F.when(F.col("home_goals") < F.col("away_goals"), 1).otherwise(0)
    prior = (res.select("match_id", "match_date", "home_id", "away_id", "home_goals",
                        "away_goals")
             .withColumn("h2h_n", F.count(F.lit(1)).over(w_pair))
             .withColumn("h2h_hw", F.sum(host_win).over(w_pair))
             .withColumn("h2h_aw", F.sum(away_win).over(w_pair)))
    w_pair_day = Window.partitionBy("home_id", "away_id", "match_date").orderBy("match_id")
    prior = prior.withColumns({c: F.first(c).over(w_pair_day) for c in ("h2h_n", "h2h_hw", "h2h_aw")})
    scored = prior.join(forms, "match_id")
    has = F.col("h2h_n") > 0
    h2h_home = F.when(has, F.col("h2h_hw") / F.col("h2h_n")).otherwise(F.lit(cfg.prior_home))
    h2h_away = F.when(has, F.col("h2h_aw") / F.col("h2h_n")).otherwise(F.lit(cfg.prior_away))
    return scored.withColumns({"h2h_home": h2h_home, "h2h_away": h2h_away})


def point_in_time_forecast(res: DataFrame, cfg: ForecastConfig = FORECAST) -> DataFrame:
    """Per result: forms and smoothed probabilities from earlier results
    only, with the outcome and its Brier score."""
    scored = known_before(res, cfg)
    raw = P.blend("h2h_home", "h2h_away", "form_home", "form_away", cfg)
    home, draw, away = P.smooth(*raw, cfg=cfg)
    label = O.label_outcome()
    out = scored.select("match_id", "match_date", "home_id", "away_id", "form_home",
                        "form_away", home.alias("home_win"), draw.alias("draw"),
                        away.alias("away_win"), label.alias("label"))
    y = {c: F.when(F.col("label") == lab, 1.0).otherwise(0.0)
         for c, lab in (("home_win", "win"), ("draw", "draw"), ("away_win", "loss"))}
    brier = sum(((F.col(c) - y[c]) ** 2 for c in y), F.lit(0.0))
    return out.withColumn("brier", brier)


def calibration(backtest: DataFrame, bins: int = 10) -> DataFrame:
    """Per outcome class and probability bin: matches, mean predicted
    probability and observed share.  Bin b covers [b / bins, (b + 1) / bins);
    probabilities outside [0, 1] fall into the first or last bin."""
    def side(name: str, outcome: str) -> Column:
        return F.struct(F.lit(name).alias("outcome"), F.col(name).alias("p"),
                        (F.col("label") == outcome).cast("double").alias("hit"))
    long = backtest.select(F.inline(F.array(side("home_win", "win"), side("draw", "draw"),
                                            side("away_win", "loss"))))
    b = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor(F.col("p") * bins))).cast("int")
    return (long.groupBy("outcome", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("matches"), F.avg("p").alias("mean_predicted"),
                 F.avg("hit").alias("observed_rate")))


WEIGHTS = ["history", "form", "home_advantage"]


def score_products(res: DataFrame, cfg: ForecastConfig = FORECAST) -> DataFrame:
    """Per side of the training split: results and the sums that give the Brier score of any weights.

    The forecast is linear in its weights.  As these sum to 1, so are its misses: each
    weight adds its own part's miss.  The summed score is then a quadratic form, whose
    six coefficients (columns named by two weights) one aggregate yields.
    """
    parts = {"history": (F.col("h2h_home"), F.col("h2h_away")), "form": (F.col("form_home"), F.col("form_away")),
             "home_advantage": (F.lit(cfg.prior_home), F.lit(0.0))}
    label = O.label_outcome()
    happened = [(label == name).cast("double") for name in ("win", "draw", "loss")]
    misses = {}
    for name, (home, away) in parts.items():
        smoothed = P.smooth(home, 1.0 - home - away, away, cfg=cfg)
        misses[name] = F.array(*[p - y for p, y in zip(smoothed, happened)])
    rows = assign_split(known_before(res, cfg)).select("is_test", *[m.alias(name) for name, m in misses.items()])
    return rows.groupBy("is_test").agg(F.count(F.lit(1)).alias("results"), *[
        F.sum(sum((F.col(a)[k] * F.col(b)[k] for k in range(3)), F.lit(0.0))).alias(f"{a} {b}")
        for i, a in enumerate(WEIGHTS) for b in WEIGHTS[i:]])


def best_weights(products: np.ndarray) -> np.ndarray:
    """The weights of at least 0, summing to 1, with the least score w' products w.

    Some weights are 0 at the best point and the others solve linear equations, so
    trying every choice of zeros finds it.
    """
    size, found = len(products), []
    for used in (list(u) for n in range(1, size + 1) for u in combinations(range(size), n)):
        n = len(used)
        equations = np.ones((n + 1, n + 1))
        equations[:n, :n], equations[n, n] = products[np.ix_(used, used)], 0
        weights = np.zeros(size)
        weights[used] = np.linalg.lstsq(equations, np.append(np.zeros(n), 1.0), rcond=None)[0][:n]
        if weights.min() >= 0 and np.isclose(weights.sum(), 1):
            found.append((weights @ products @ weights, n, weights))
    return min(found, key=lambda f: f[:2])[2]


def tuned_weights(res: DataFrame, cfg: ForecastConfig = FORECAST) -> DataFrame:
    """The forecast's set weights and those that fit the training results best, with
    the mean Brier score of both on training and held-out results.

    Without training results the set weights stay.
    """
    sums = {}
    for row in score_products(res, cfg).collect():
        products = np.array([[row[f"{a} {b}"] if f"{a} {b}" in row else row[f"{b} {a}"] for b in WEIGHTS] for a in WEIGHTS])
        sums[row.is_test] = products / row.results
    set_weights = np.array([cfg.weight_history, cfg.weight_current_form + cfg.weight_recent_matches, cfg.weight_home_advantage])
    fitted = best_weights(sums[False]) if False in sums else set_weights
    score = lambda w, is_test: float(w @ sums[is_test] @ w) if is_test in sums else None
    return res.sparkSession.createDataFrame(
        [(name, *map(float, w), score(w, False), score(w, True)) for name, w in (("reference", set_weights), ("fitted", fitted))],
        "setting string, history double, form double, home_advantage double, train_brier double, test_brier double")
