"""Ingestion, model-preparation and streaming queries against their DuckDB
reference SQL, and the restart and batching properties of the stored
tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from touchline.plans import ingest_jobs as IJ
from touchline.plans import match_jobs as MJ
from touchline.plans import model_jobs as MD
from touchline.streaming import results_stream as RS
from touchline.streaming import standings_stream as SS

from oracle import assert_same_rows, check, duck, rows_of_spark, rows_of_sql

CASES = [
    (IJ.flatten_standings_responses, IJ.FLATTEN_STANDINGS_RESPONSES_SQL),
    (IJ.data_freshness_check, IJ.DATA_FRESHNESS_CHECK_SQL),
    (MD.impute_feature_means, MD.IMPUTE_FEATURE_MEANS_SQL),
    (MD.standardized_features, MD.STANDARDIZED_FEATURES_SQL),
    (MD.outcome_classification_report, MD.OUTCOME_CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_sql(spark, request, which, fn, sql):
    check(spark, fn, sql, request.getfixturevalue(which), label=fn.__name__)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_standings_ingest_writes_folders_and_logs_once(spark, request, which, scratch):
    data = request.getfixturevalue(which)
    out = os.path.join(scratch, "ingest")
    first = rows_of_spark(IJ.standings_ingest(spark, data, out))
    assert_same_rows(first, rows_of_sql(duck(data), IJ.STANDINGS_INGEST_SQL),
                     label="standings_ingest")
    again = rows_of_spark(IJ.standings_ingest(spark, data, out))
    assert_same_rows(again, first, label="rerun")
    log = spark.read.parquet(os.path.join(out, "ingestion_log"))
    assert log.count() == 1
    leagues = log.first().leagues_updated
    assert leagues == sorted(leagues)
    assert set(leagues) == {r[0] for r in first}


def test_current_match_results_any_batching(spark, sf001, scratch):
    """Batches in any split and order, applied twice, give the same table."""
    from touchline.sources import store
    from touchline.sources.tables import read_table
    matches = read_table(spark, sf001, "matches")
    want = rows_of_sql(duck(sf001), MJ.CURRENT_MATCHES_SQL)
    whole = IJ.current_match_results(spark, sf001, os.path.join(scratch, "whole"))
    assert_same_rows(rows_of_spark(whole), want, label="one batch")
    parts = matches.randomSplit([0.3, 0.3, 0.4], seed=7)
    partitioned = os.path.join(scratch, "bys")
    for part in [parts[2], parts[0], parts[1], parts[0]]:
        by_season = store.upsert_partitioned(spark, partitioned, part, ["match_id"],
                                             ["loaded_at"], ["season"])
    assert_same_rows(rows_of_spark(by_season.select(*whole.columns)), want, label="by season")


def test_partitioned_upsert_follows_a_key_that_moves(spark, scratch):
    """A newer version in another partition replaces the old one there too."""
    from touchline.sources import store
    schema = "k long, part string, v long, t long"
    table = os.path.join(scratch, "moves")
    store.upsert_partitioned(spark, table, spark.createDataFrame(
        [(1, "a", 10, 1), (2, "a", 20, 1)], schema), ["k"], ["t"], ["part"])
    out = store.upsert_partitioned(spark, table, spark.createDataFrame(
        [(1, "b", 11, 2)], schema), ["k"], ["t"], ["part"])
    assert sorted(tuple(r) for r in out.select("k", "part", "v", "t").collect()) == [
        (1, "b", 11, 2), (2, "a", 20, 1)]


def test_upsert_clears_a_partition_whose_only_key_moves(spark, scratch):
    from touchline.sources import store
    schema, table = "k long, part string, v long, t long", os.path.join(scratch, "moves")
    first, second = [(1, "a", 10, 1)], [(1, "b", 11, 2)]
    for batch in (first, second, first, second):
        out = store.upsert_partitioned(spark, table, spark.createDataFrame(batch, schema),
                                       ["k"], ["t"], ["part"])
    assert [tuple(r) for r in out.select("k", "part", "v", "t").collect()] == second
    out = store.upsert_partitioned(spark, table, spark.createDataFrame([(2, "a", 5, 1), (1, None, 12, 3)], schema),
                                   ["k"], ["t"], ["part"])
    assert sorted(tuple(r) for r in out.select("k", "part", "v", "t").collect()) == [(1, None, 12, 3), (2, "a", 5, 1)]


def test_match_row_validation_quarantine(spark, sf001, scratch):
    out = os.path.join(scratch, "quarantine")
    got = rows_of_spark(IJ.match_row_validation(spark, sf001, out))
    assert_same_rows(got, rows_of_sql(duck(sf001), MJ.MATCH_ROW_VALIDATION_SQL),
                     label="quarantine")
    assert spark.read.parquet(out).count() == len(got)


def _split_copy(spark, data_dir, table, target, parts, seed):
    """The table's rows spread over several files, in a shuffled order."""
    from touchline.sources.tables import read_table
    df = read_table(spark, data_dir, table)
    df.orderBy(F.rand(seed)).repartition(parts).write.mode("overwrite").parquet(target)
    return target


def test_standings_stream_matches_batch_and_survives_restart(spark, odd, scratch):
    src = _split_copy(spark, odd, "standings_responses", os.path.join(scratch, "src"), 6, 3)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    q = SS.run_standings_stream(spark, src, sink, ckpt, max_files_per_trigger=2)
    q.awaitTermination()
    got = rows_of_spark(SS.read_standings_sink(spark, sink))
    assert_same_rows(got, rows_of_sql(duck(odd), IJ.STANDINGS_STREAM_LATEST_SQL),
                     label="stream")
    # A restart on the same checkpoint finds nothing new and keeps the table.
    q = SS.run_standings_stream(spark, src, sink, ckpt, max_files_per_trigger=2)
    q.awaitTermination()
    assert_same_rows(rows_of_spark(SS.read_standings_sink(spark, sink)), got, label="restart")


def test_results_stream_matches_batch_standings(spark, odd, scratch):
    from touchline.sources.tables import read_table
    src = _split_copy(spark, odd, "matches", os.path.join(scratch, "src"), 5, 11)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    teams = read_table(spark, odd, "teams")
    q = RS.run_results_stream(spark, src, teams, sink, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = rows_of_spark(RS.read_results_sink(spark, sink))
    assert_same_rows(got, rows_of_sql(duck(odd), MJ.SEASON_STANDINGS_SQL), label="stream")
    q = RS.run_results_stream(spark, src, teams, sink, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    assert_same_rows(rows_of_spark(RS.read_results_sink(spark, sink)), got, label="restart")


def test_live_standings_follow_a_match_to_another_season(spark, scratch):
    """Matches made up for the test; a second call resumes with the new file alone."""
    import datetime
    from touchline import schemas
    day, data = datetime.datetime(2020, 1, 1), os.path.join(scratch, "data")
    spark.createDataFrame([(1, 7), (2, 7)], "team_id long, league_id long").write.parquet(f"{data}/teams.parquet")

    def land(season, hour):
        row = (1, 7, season, 1, day.date(), 1, 2, 3, 0, day.replace(hour=hour))
        spark.createDataFrame([row], schemas.MATCHES).write.mode("append").parquet(f"{data}/matches.parquet")

    def played():
        rows = RS.live_results_standings_stream(spark, data).collect()
        return sorted((r.season, r.team_id, r.played, r.points) for r in rows)

    land("a", 1)
    assert played() == [("a", 1, 1, 3), ("a", 2, 1, 0)]
    land("b", 2)
    assert played() == played() == [("b", 1, 1, 3), ("b", 2, 1, 0)]
    assert [r.season for r in IJ.current_match_results(spark, data).collect()] == ["b"]


def test_an_empty_newer_table_replaces_the_streamed_one(spark, scratch):
    """Responses made up for the test."""
    import datetime
    from touchline import schemas
    data = os.path.join(scratch, "data")
    names = spark.createDataFrame([], schemas.STANDINGS_RESPONSES).columns

    def land(number, group):
        body = '{"response": [{"league": {"standings": [%s]}}]}' % group
        row = {"response_id": number, "league_key": "x", "league_name": "X", "status_code": 200, "body": body,
               "requested_at": datetime.datetime(2024, 1, number)}
        spark.createDataFrame([tuple(row.get(n) for n in names)], schemas.STANDINGS_RESPONSES).write.mode("append").parquet(f"{data}/standings_responses.parquet")

    land(1, '[{"rank": 1, "team": {"name": "Oakmere"}, "points": 3}]')
    assert [r.team_name for r in SS.standings_stream_latest(spark, data).collect()] == ["Oakmere"]
    land(2, "[]")
    assert SS.standings_stream_latest(spark, data).count() == 0


def test_combined_league_tables_stack_the_current_ones(spark, sf0001, scratch):
    path = os.path.join(scratch, "tables.csv")
    got = IJ.combined_league_tables(spark, sf0001, path)
    want = IJ.standings_ingest(spark, sf0001, os.path.join(scratch, "ingest")).drop("league_key")
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), label="stacked")
    assert spark.read.option("header", True).csv(path).count() == got.count()


def test_every_failed_run_is_logged_once(spark, sf0001, scratch):
    from datetime import datetime
    from touchline.sources.tables import read_table
    responses = read_table(spark, sf0001, "standings_responses").filter("status_code <> 200")
    responses.write.parquet(f"{scratch}/in/standings_responses.parquet")
    for day in (1, 2, 2):  # the last one is a restart
        try:
            IJ.standings_ingest(spark, f"{scratch}/in", f"{scratch}/out", datetime(2025, 1, day))
        except Exception as error:
            assert "tables" in str(error)  # no league has ever had a table
    log = spark.read.parquet(f"{scratch}/out/ingestion_log").collect()
    assert sorted((r.last_update.day, r.status) for r in log) == [(1, "failed"), (2, "failed")]


def test_streams_notice_rewritten_files(spark, sf0001, odd, scratch):
    from touchline.sources.tables import read_table
    for name in ("matches", "teams"):
        read_table(spark, sf0001, name).write.parquet(f"{scratch}/in/{name}.parquet")
    run = lambda: rows_of_spark(RS.live_results_standings_stream(spark, f"{scratch}/in", f"{scratch}/work"))
    first = run()
    assert_same_rows(run(), first, label="resumed")
    for name in ("matches", "teams"):
        read_table(spark, odd, name).write.mode("overwrite").parquet(f"{scratch}/in/{name}.parquet")
    assert_same_rows(run(), rows_of_sql(duck(odd), MJ.SEASON_STANDINGS_SQL), label="rewritten")
