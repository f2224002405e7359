"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import shared_dir

#: A table up to this many rows times bytes a row may be broadcast; beyond it, joins shuffle.
BROADCAST_BYTES = 32 << 20

#: Bytes that Spark hands to Python at once; long texts would fill memory if rows alone were counted.
BATCH_BYTES = 2 << 20


def bound_batches(spark: SparkSession) -> None:
    """Bound the bytes, not only the rows, of each batch between Spark and Python."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet to the shared folder and read it back.

    The result no longer depends on shuffle files of lost executors, and every
    later use sees the same rows.
    """
    spark = frame.sparkSession
    bound_batches(spark)
    path = f"{shared_dir(spark)}/touchline/llm/{name}-{uuid.uuid4().hex[:12]}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def small_side(frame: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a stored frame for broadcast if its counted size is below BROADCAST_BYTES."""
    return F.broadcast(frame) if frame.count() * row_bytes <= BROADCAST_BYTES else frame


def input_partitions(frame: DataFrame) -> int:
    """Partitions of the scan: a measure of the input's size that costs no job."""
    return frame.rdd.getNumPartitions()
