"""The forecast backtest and its calibration against DuckDB reference SQL,
and the backtest's use of earlier results only."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.plans import backtest_jobs as BJ

from oracle import check

CASES = [(BJ.forecast_backtest, BJ.FORECAST_BACKTEST_SQL),
         (BJ.forecast_calibration, BJ.FORECAST_CALIBRATION_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backtest_sql(spark, request, which, fn, sql):
    check(spark, fn, sql, request.getfixturevalue(which), label=fn.__name__)


def test_backtest_is_point_in_time(spark, sf001):
    from touchline.operators import backtest as BT
    from touchline.operators import matches as M
    from touchline.sources.tables import read_table
    res = M.results(read_table(spark, sf001, "matches"))
    last = res.orderBy(F.desc("match_date"), F.desc("match_id")).first()
    changed = res.withColumn("home_goals", F.when(F.col("match_id") == last.match_id, 9)
                             .otherwise(F.col("home_goals")))
    cols = ["match_id", "home_win", "draw", "away_win"]
    a = BT.point_in_time_forecast(res).select(*cols)
    b = BT.point_in_time_forecast(changed).select(*cols)
    assert a.exceptAll(b).count() == 0


def test_probabilities_sum_to_one(spark, sf001):
    bt = BJ.forecast_backtest(spark, sf001)
    worst = bt.select(F.max(F.abs(F.col("home_win") + F.col("draw") + F.col("away_win") - 1)))
    assert worst.first()[0] < 1e-9
