"""Queries without a single exact answer, checked against brute force or by
round trip: approximate quantiles, the written market report, and the
salted join against a plain join on skewed input."""

from __future__ import annotations

import os

import pytest

from touchline.plans import player_jobs as PJ

from oracle import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_within_one_percent_rank(spark, request, which):
    data = request.getfixturevalue(which)
    got = {r.position: r for r in PJ.approx_position_value_quantiles(spark, data).collect()}
    con = duck(data)
    rows = con.execute(f"SELECT position, value FROM ({PJ.MARKET_PROFILES_SQL}) p "
                       "WHERE position IS NOT NULL").fetchall()
    by_pos: dict[str, list[int]] = {}
    for pos, value in rows:
        by_pos.setdefault(pos, []).append(value)
    assert set(got) == set(by_pos)
    for pos, values in by_pos.items():
        values.sort()
        n = len(values)
        assert got[pos].players == n
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = getattr(got[pos], name)
            # Ranks (0-based) the returned value spans, ties included.
            first = values.index(v)
            last = n - 1 - values[::-1].index(v)
            target = p * (n - 1)
            # Half a rank is the best any returned value can do when the target
            # rank falls halfway between two values and the group is small.
            tol = max(0.01 * n, 0.5)
            assert first - tol <= target <= last + tol, (pos, name, v)


def test_market_report_writes_every_report(spark, sf001, scratch):
    out = os.path.join(scratch, "report")
    summary = {r.report: r for r in PJ.player_market_report(spark, sf001, out).collect()}
    assert set(summary) == set(PJ.MARKET_REPORTS)
    profiles = spark.read.parquet(os.path.join(out, "profiles"))
    for name, fn in PJ.MARKET_REPORTS.items():
        assert summary[name].rows == fn(profiles).count(), name
        written = spark.read.option("header", True).csv(os.path.join(out, "reports", name))
        assert written.columns == fn(profiles).columns
