"""Readers for the tables of a log-triage deployment, stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift import schemas
from crashsift.functions.events import COLLECTED_CHANNELS

_SCHEMAS = {
    "raw_events": schemas.RAW_EVENTS,
    "staged_lines": schemas.STAGED_LINES,
    "payloads": schemas.PAYLOADS,
    "stored_logs": schemas.STORED_LOGS,
    "anomaly_runs": schemas.ANOMALY_RECORDS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(path)


def event_channel_scan(raw_events: DataFrame, channel: str) -> DataFrame:
    """One channel's events, compared case-sensitively; the filter reaches the Parquet scan."""
    return raw_events.where(F.col("channel") == F.lit(channel))


def channel_union(raw_events: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """The System and Application events as one set, duplicates kept.

    Both channels live in one table, so this is a single scan with an ``IN``
    filter rather than a union of two scans.
    """
    return raw_events.where(F.col("channel").isin(channels or COLLECTED_CHANNELS))
