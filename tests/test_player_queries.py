"""Player and market-report queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from touchline.plans import player_jobs as PJ

from oracle import check

CASES = [
    (PJ.dedupe_players_by_key, PJ.DEDUPE_PLAYERS_BY_KEY_SQL),
    (PJ.latest_player_valuation, PJ.LATEST_PLAYER_VALUATION_SQL),
    (PJ.recent_club_history, PJ.RECENT_CLUB_HISTORY_SQL),
    (PJ.player_max_transfer_fee, PJ.PLAYER_MAX_TRANSFER_FEE_SQL),
    (PJ.player_ages, PJ.PLAYER_AGES_SQL),
    (PJ.missing_value_report, PJ.MISSING_VALUE_REPORT_SQL),
    (PJ.table_profile, PJ.TABLE_PROFILE_SQL),
    (PJ.export_fill_missing, PJ.EXPORT_FILL_MISSING_SQL),
    (PJ.player_consolidation, PJ.PLAYER_CONSOLIDATION_SQL),
    (PJ.combined_player_table, PJ.COMBINED_PLAYER_EXPORT_SQL),
    (PJ.player_profile_table, PJ.PLAYER_PROFILE_BUILD_SQL),
    (PJ.player_basic_stats, PJ.PLAYER_BASIC_STATS_SQL),
    (PJ.position_counts, PJ.POSITION_COUNTS_SQL),
    (PJ.position_value_stats, PJ.POSITION_VALUE_STATS_SQL),
    (PJ.value_by_age, PJ.VALUE_BY_AGE_SQL),
    (PJ.club_value_stats, PJ.CLUB_VALUE_STATS_SQL),
    (PJ.value_histogram, PJ.VALUE_HISTOGRAM_SQL),
    (PJ.value_box_stats, PJ.VALUE_BOX_STATS_SQL),
    (PJ.value_correlation_matrix, PJ.VALUE_CORRELATION_MATRIX_SQL),
    (PJ.top_valuable_players, PJ.TOP_VALUABLE_PLAYERS_SQL),
    (PJ.top_clubs_by_value, PJ.TOP_CLUBS_BY_VALUE_SQL),
    (PJ.top_nationalities, PJ.TOP_NATIONALITIES_SQL),
    (PJ.top_transfer_fees, PJ.TOP_TRANSFER_FEES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_players_sql(spark, request, which, fn, sql):
    check(spark, fn, sql, request.getfixturevalue(which), label=fn.__name__)
