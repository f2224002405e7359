"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, AQE for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast conversion of small
# sides), and no web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "touchline",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs expect on an existing session."""
    for key in ("spark.sql.session.timeZone",
                "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, SESSION_DEFAULTS[key])


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor and the Spark driver can reach.

    It is the one named by ``spark.checkpoint.dir``, or the session's warehouse
    folder where that is unset.  Jobs write their stored tables and streaming
    checkpoints below it.  On a cluster, a warehouse folder on a local disk would
    scatter them over the machines, so that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
        if path.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's output below the shared folder."""
    base = f"{shared_dir(spark)}/touchline/{job}"
    return f"{base}/{run_id}" if run_id else base


def source_tag(data_dir: str) -> str:
    """A stable folder name for outputs derived from one input folder."""
    return hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
