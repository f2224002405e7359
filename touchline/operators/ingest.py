"""Feed freshness and the run log of the standings ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT_FRESHNESS_AS_OF

_DAY_US = 86_400 * 1_000_000
_HOUR_US = 3_600 * 1_000_000


def data_freshness(runs: DataFrame, as_of: str = DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    """The newest last_update of the run log and its age at ``as_of`` in whole
    days and remaining hours (floor division, so hours are 0..23 even when
    the update lies after ``as_of``)."""
    latest = runs.agg(F.max("last_update").alias("last_update"))
    # Naive timestamps are compared as wall-clock values in the session zone.
    to_us = lambda c: F.unix_micros(c.cast("timestamp"))
    e = to_us(F.lit(as_of).cast("timestamp_ntz")) - to_us(F.col("last_update"))
    days = F.floor(e / F.lit(_DAY_US)).cast("bigint")
    hours = F.floor((e - days * F.lit(_DAY_US)) / F.lit(_HOUR_US)).cast("bigint")
    return latest.select("last_update", days.alias("age_days"), hours.alias("age_hours"))
