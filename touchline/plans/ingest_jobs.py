"""Ingestion jobs: standings responses to league tables, the feed's run log
and freshness, the current-match table and the match quarantine."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import matches as M
from touchline.operators.ingest import data_freshness
from touchline.session import job_dir, source_tag
from touchline.sources import files, store
from touchline.sources import standings as S
from touchline.sources.tables import Tables

log = logging.getLogger(__name__)


def flatten_standings_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.flatten_standings_responses(Tables(spark, data_dir).standings_responses).select(
        "response_id", "league_key", "requested_at", "league", "rank", "team_name", "points",
        "played", "win", "draw", "lose", "goals_diff", "form", "last_update")


def data_freshness_check(spark: SparkSession, data_dir: str,
                         as_of: str | None = None) -> DataFrame:
    runs = Tables(spark, data_dir).ingestion_runs
    return data_freshness(runs) if as_of is None else data_freshness(runs, as_of)


TABLE_COLUMNS = ["league_key", "league", "rank", "team_name", "points", "played", "win",
                 "draw", "lose", "goals_diff", "form", "last_update"]


def standings_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     run_at: datetime | None = None) -> DataFrame:
    """Latest good response per league, flattened and written one folder per
    league; a league without a good response keeps its earlier folder.  The
    run is appended to the run log once: the run id is derived from the
    responses used, or from the run's time if there were none, so a restart
    rewrites the same folders and is not logged twice."""
    out = output_dir or job_dir(spark, "standings_ingest", source_tag(data_dir))
    responses = Tables(spark, data_dir).standings_responses
    latest = S.latest_good_responses(responses)
    # Stored once, bodies parsed: the tables, the log row and the run id read the same choice.
    files.write_parquet(latest, f"{out}/_chosen")
    chosen = spark.read.parquet(f"{out}/_chosen")
    table = S.flatten_entries(chosen, ["league_key"]).select(*TABLE_COLUMNS)
    files.write_by_league(table, f"{out}/tables", "league_key")
    run_at = run_at or datetime.now(timezone.utc).replace(tzinfo=None)
    used = (chosen.agg(F.count(F.lit(1)).alias("leagues"), F.sha2(F.concat_ws(",", F.sort_array(F.collect_list(
        F.concat_ws(":", "league_key", F.col("response_id").cast("string"))))), 256).alias("id")).first())
    files.append_ingestion_log(spark, f"{out}/ingestion_log", used.id if used.leagues else f"none-{run_at.isoformat()}",
                               run_at, "success" if used.leagues else "failed", chosen.select("league_key"))
    # Folders of leagues without rows in this run stay on disk but are not its result.
    stored = spark.read.schema(schemas.LEAGUE_TABLE).parquet(f"{out}/tables")
    return (stored.join(table.select("league_key").distinct(), "league_key", "left_semi")
            .select(*TABLE_COLUMNS))


def combined_league_tables(spark: SparkSession, data_dir: str,
                           output_file: str | None = None) -> DataFrame:
    """The current tables of all leagues in one table, also written as one CSV
    file with a header row."""
    latest = S.latest_good_responses(Tables(spark, data_dir).standings_responses)
    out = output_file or job_dir(spark, "combined_league_tables", source_tag(data_dir))
    stored = f"{out}.rows" if output_file else f"{out}/rows"
    files.write_parquet(S.flatten_entries(latest, ["league_key"]).select(*TABLE_COLUMNS[1:]), stored)
    table = spark.read.parquet(stored)
    files.write_single_csv(table, output_file or f"{out}/league_tables.csv")
    return table


def current_match_results(spark: SparkSession, data_dir: str,
                          table_dir: str | None = None) -> DataFrame:
    """Upsert the landed match rows into the stored match table (newest
    loaded_at wins per match_id) and return the current table.  The table is
    partitioned by season, so a batch rewrites only the seasons it touches;
    each input folder has a table of its own by default."""
    matches = Tables(spark, data_dir).matches
    target = table_dir or job_dir(spark, "current_match_results", source_tag(data_dir))
    return store.upsert_partitioned(spark, target, matches, ["match_id"], ["loaded_at"],
                                    ["season"]).select(*M.MATCH_COLUMNS)


def match_row_validation(spark: SparkSession, data_dir: str,
                         quarantine_dir: str | None = None) -> DataFrame:
    """Flag current match versions that break a rule and write them to the
    quarantine table."""
    t = Tables(spark, data_dir)
    flagged = M.validate_matches(t.matches, t.teams)
    out = quarantine_dir or job_dir(spark, "match_quarantine", source_tag(data_dir))
    files.write_parquet(flagged, out)
    return spark.read.parquet(out)


# --- reference SQL (DuckDB, over views named like the tables) -------------

_GOOD_RESPONSES_SQL = """
SELECT DISTINCT response_id, league_key, league_name, requested_at,
       (body::JSON)->'$.response[0].league.standings' AS groups
FROM standings_responses WHERE status_code = 200 AND json_valid(body)
"""

_ENTRY_FIELDS_SQL = """
       e->>'rank' AS rank_text, e->'team'->>'name' AS team_name,
       (e->>'points')::INTEGER AS points, (e->'all'->>'played')::INTEGER AS played,
       (e->'all'->>'win')::INTEGER AS win, (e->'all'->>'draw')::INTEGER AS draw,
       (e->'all'->>'lose')::INTEGER AS lose, (e->>'goalsDiff')::INTEGER AS goals_diff,
       e->>'form' AS form, try_cast(e->>'update' AS TIMESTAMPTZ) AS last_update
"""

FLATTEN_STANDINGS_RESPONSES_SQL = f"""
WITH g AS (SELECT * FROM ({_GOOD_RESPONSES_SQL}) x WHERE json_array_length(groups) > 0),
e AS (SELECT response_id, league_key, requested_at, league_name AS league,
             unnest(from_json(groups->0, '["JSON"]')) AS e FROM g)
SELECT response_id, league_key, requested_at, league, CAST(rank_text AS INTEGER) AS rank,
       team_name, points, played, win, draw, lose, goals_diff, form, last_update
FROM (SELECT response_id, league_key, requested_at, league, {_ENTRY_FIELDS_SQL} FROM e) y
"""

STANDINGS_INGEST_SQL = f"""
WITH g AS (SELECT * FROM ({_GOOD_RESPONSES_SQL}) x WHERE json_array_length(groups) > 0),
latest AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY league_key
                                                      ORDER BY requested_at DESC,
                                                               response_id DESC) = 1),
e AS (SELECT league_key, response_id, league_name AS league,
             unnest(from_json(groups->0, '["JSON"]')) AS e FROM latest)
SELECT league_key, league, CAST(rank_text AS INTEGER) AS rank, team_name, points, played, win,
       draw, lose, goals_diff, form, last_update
FROM (SELECT league_key, league, {_ENTRY_FIELDS_SQL} FROM e) y
"""

STANDINGS_STREAM_LATEST_SQL = f"""
WITH g AS (SELECT * FROM ({_GOOD_RESPONSES_SQL}) x WHERE json_array_length(groups) > 0),
latest AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY league_key
                                                      ORDER BY requested_at DESC,
                                                               response_id DESC) = 1),
e AS (SELECT league_key, response_id, league_name AS league,
             unnest(from_json(groups->0, '["JSON"]')) AS e FROM latest)
SELECT league_key, response_id, league, CAST(rank_text AS INTEGER) AS rank, team_name, points,
       played, win, draw, lose, goals_diff, form, last_update
FROM (SELECT league_key, response_id, league, {_ENTRY_FIELDS_SQL} FROM e) y
"""

DATA_FRESHNESS_CHECK_SQL = """
WITH l AS (SELECT max(last_update) AS last_update FROM ingestion_runs),
e AS (SELECT last_update,
             epoch_us(TIMESTAMP '2025-06-01 00:00:00') - epoch_us(last_update) AS us FROM l)
SELECT last_update, CAST(floor(us / 86400e6) AS BIGINT) AS age_days,
       CAST(floor((us - 86400e6 * floor(us / 86400e6)) / 3600e6) AS BIGINT) AS age_hours
FROM e
"""
