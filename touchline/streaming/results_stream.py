"""Maintain league standings per season from match rows as they land.

Rows arrive in any order, repeated, late or corrected.  The stream keeps the
newest-loaded version of each match in Spark's state store (a streaming
``max`` per match_id).  Each micro-batch merges the versions that changed
into a stored match table and recomputes the standings of the seasons that
those matches are in or have left.  Both steps leave the same tables when a
batch is repeated, so a restart never counts a match twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import outcomes as O
from touchline.operators import matches as M
from touchline.sources import files, store
from touchline.sources.tables import read_table, stream_folder, stream_source

TABLE_SCHEMA = ("league_id bigint, season string, team_id bigint, played int, wins int, "
                "draws int, losses int, goals_for int, goals_against int, points int")
COUNTS = ["played", "wins", "draws", "losses", "goals_for", "goals_against", "points"]


def _write_batch(spark: SparkSession, sink_dir: str, teams: DataFrame):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Several jobs read the batch; it is stored so that the state is updated once.
        files.write_parquet(batch, f"{sink_dir}/changes")
        batch = spark.read.schema(batch.schema).parquet(f"{sink_dir}/changes")
        matches_dir = f"{sink_dir}/matches"
        current = store.upsert_partitioned(spark, matches_dir, batch, ["match_id"],
                                           ["loaded_at"], ["season"])
        touched = store.homes(spark, matches_dir, batch, ["match_id"], ["season"])
        played = current.filter(store.in_partitions(touched) & O.is_result())
        # One row without a team stands for each season, so that one left
        # without a counted match is replaced too.
        seasons = spark.createDataFrame(touched, "season string")
        tables = M.season_standings(played, teams).unionByName(seasons, allowMissingColumns=True)
        files.write_partitioned(tables, f"{sink_dir}/tables", ["season"])
    return write


def run_results_stream(spark: SparkSession, source: str, teams: DataFrame, sink_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None, file_filter: str | None = None,
                       available_now: bool = True):
    reader = spark.readStream.schema(schemas.MATCHES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    writer = (M.current_matches(reader.parquet(source)).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_write_batch(spark, sink_dir, teams)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_results_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    table = spark.read.schema(TABLE_SCHEMA).parquet(f"{sink_dir}/tables")
    return table.filter(F.col("league_id").isNotNull() | F.col("team_id").isNotNull()).select(
        "league_id", "season", "team_id", *COUNTS)


def live_results_standings_stream(spark: SparkSession, data_dir: str,
                                  work_dir: str | None = None) -> DataFrame:
    """Run the stream over the match rows that landed since the last call and
    return the standings.  Tables and checkpoint stay in ``work_dir``, by
    default one folder for each input folder; a rewritten input file starts the
    stream over."""
    from touchline.session import job_dir, source_tag
    base = stream_folder(spark, work_dir or job_dir(spark, "live_results_standings_stream", source_tag(data_dir)),
                         data_dir, "matches")
    teams = read_table(spark, data_dir, "teams")
    source, file_filter = stream_source(spark, data_dir, "matches")
    query = run_results_stream(spark, source, teams, base, f"{base}/checkpoint",
                               file_filter=file_filter)
    query.awaitTermination()
    return read_results_sink(spark, base)
