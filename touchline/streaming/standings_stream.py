"""Keep each league's current table from standings responses as they arrive.

The stream keeps, per league_key, the latest good response seen so far in
Spark's state store (a streaming ``max`` of (requested_at, response_id)),
so a late, older response never replaces a newer one and the state
survives restarts through the checkpoint.  Each micro-batch rewrites the
folders of the leagues it touched; rewriting is deterministic per batch,
so a replayed batch leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.sources import files
from touchline.sources import standings as S
from touchline.sources.tables import stream_folder, stream_source

OUTPUT_COLUMNS = ["league_key", "response_id", "league", "rank", "team_name", "points",
                  "played", "win", "draw", "lose", "goals_diff", "form", "last_update"]

OUTPUT_SCHEMA = "league_key string, response_id bigint, league string, rank int, " \
    "team_name string, points int, played int, win int, draw int, lose int, " \
    "goals_diff int, form string, last_update timestamp"


def latest_responses_stream(responses: DataFrame) -> DataFrame:
    """Streaming state: newest good response per league."""
    good = (responses.filter(F.col("status_code") == 200)
            .withColumn("groups", S.parsed_groups(F.col("body")))
            .filter(F.col("groups").isNotNull() & (F.size("groups") > 0)))
    latest = good.groupBy("league_key").agg(F.max(F.struct(
        "requested_at", "response_id", "league_name", "groups")).alias("latest"))
    return latest.select("league_key", "latest.*")


def _write_batch(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # An empty new table leaves one row without a response, which replaces the old table.
        filled = F.size(F.get("groups", F.lit(0))) > 0
        rows = S.flatten_entries(batch.withColumn("response_id", F.when(filled, F.col("response_id"))),
                                 ["league_key", "response_id"], keep_empty=True)
        files.write_by_league(rows.select(*OUTPUT_COLUMNS), sink_dir, "league_key")
    return write


def run_standings_stream(spark: SparkSession, source: str, sink_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None, file_filter: str | None = None,
                         available_now: bool = True):
    """Start the stream over the Parquet files at ``source``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running until stopped.  Returns the query handle.
    """
    reader = spark.readStream.schema(schemas.STANDINGS_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    stream = latest_responses_stream(reader.parquet(source))
    writer = (stream.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_write_batch(sink_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_standings_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    table = spark.read.schema(OUTPUT_SCHEMA).parquet(sink_dir)
    return table.filter(F.col("response_id").isNotNull()).select(*OUTPUT_COLUMNS)


def standings_stream_latest(spark: SparkSession, data_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """Run the stream over the responses saved since the last call and return
    the resulting current tables.  Tables and checkpoint stay in ``work_dir``,
    by default one folder for each input folder; a rewritten input file starts the
    stream over."""
    from touchline.session import job_dir, source_tag
    base = stream_folder(spark, work_dir or job_dir(spark, "standings_stream_latest", source_tag(data_dir)),
                         data_dir, "standings_responses")
    source, file_filter = stream_source(spark, data_dir, "standings_responses")
    query = run_standings_stream(spark, source, f"{base}/tables", f"{base}/checkpoint",
                                 file_filter=file_filter)
    query.awaitTermination()
    return read_standings_sink(spark, f"{base}/tables")
