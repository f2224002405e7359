"""Monitoring summaries against their DuckDB reference SQL, and the
transfer balance law: fees paid equal fees received over all clubs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.plans import summary_jobs as SJ

from oracle import check

CASES = [(SJ.transfer_network_summary, SJ.TRANSFER_NETWORK_SUMMARY_SQL),
         (SJ.team_season_summary, SJ.TEAM_SEASON_SUMMARY_SQL),
         (SJ.player_value_trajectory, SJ.PLAYER_VALUE_TRAJECTORY_SQL),
         (SJ.club_squad_value_trend, SJ.CLUB_SQUAD_VALUE_TREND_SQL),
         (SJ.feature_drift_report, SJ.FEATURE_DRIFT_REPORT_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_summary_sql(spark, request, which, fn, sql):
    check(spark, fn, sql, request.getfixturevalue(which), label=fn.__name__)


def test_transfer_balance_law(spark, sf001):
    s = SJ.transfer_network_summary(spark, sf001).agg(
        F.sum("fees_paid").alias("p"), F.sum("fees_received").alias("r"),
        F.sum("transfers_in").alias("i"), F.sum("transfers_out").alias("o")).first()
    assert s.p == pytest.approx(s.r) and s.i == s.o
