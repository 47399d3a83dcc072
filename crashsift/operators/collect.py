"""Selecting the events that led up to each host's last shutdown.

For every (host, channel) the anchor is the latest shutdown or crash event, or
one hour before ``as_of`` when the channel has none. The events in the window
``[anchor - window, anchor]`` are collected, at most ``max_events`` per host
with System before Application and newest first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashsift.functions.events import (
    COLLECTED_CHANNELS,
    event_level,
    event_message,
    is_shutdown,
)
from crashsift.session import utc_instant
from crashsift.sources.tables import channel_union

# Length of the collection window before the anchor, in minutes.
WINDOW_MINUTES = 30
# Most records collected per host.
MAX_EVENTS = 5000
# How far before "now" the window ends when a channel has no shutdown event.
FALLBACK_HOURS = 1


def shutdown_filter(raw_events: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Events whose ID marks a shutdown or crash, compared without masking qualifier bits."""
    return raw_events.where(is_shutdown("event_id", ids))


def last_shutdown(
    raw_events: DataFrame,
    as_of,
    channels: list[str] | None = None,
    shutdown_ids: list[int] | None = None,
) -> DataFrame:
    """Anchor of each (host, channel): its latest shutdown time, else ``as_of`` minus one hour.

    A grouped ``max`` with map-side partial aggregation: a host holding a third
    of all events still sends one partial row per map task.
    """
    events = channel_union(raw_events, channels)
    latest = events.groupBy("host", "channel").agg(
        F.max(F.when(is_shutdown("event_id", shutdown_ids), F.col("time_generated"))).alias(
            "_latest"
        )
    )
    fallback = utc_instant(as_of) - F.expr(f"INTERVAL {FALLBACK_HOURS} HOURS")
    return latest.select(
        "host",
        "channel",
        F.coalesce(F.col("_latest"), fallback).alias("anchor_ts"),
        F.col("_latest").isNull().alias("is_fallback"),
    )


def pre_shutdown_window(
    raw_events: DataFrame,
    anchors: DataFrame,
    window_minutes: int = WINDOW_MINUTES,
    channels: list[str] | None = None,
) -> DataFrame:
    """Events within ``[anchor - window, anchor]`` of their own (host, channel), both ends inclusive.

    A range join expressed as an equi-join on (host, channel) with a ``between``
    residual. The anchor table has one row per (host, channel); adaptive
    execution broadcasts it when its measured size is small and otherwise
    splits skewed hosts.
    """
    events = channel_union(raw_events, channels)
    start = F.col("anchor_ts") - F.expr(f"INTERVAL {int(window_minutes)} MINUTES")
    joined = events.join(anchors.select("host", "channel", "anchor_ts"), ["host", "channel"])
    return joined.where(F.col("time_generated").between(start, F.col("anchor_ts"))).select(
        *raw_events.columns
    )


def collection_order() -> list[Column]:
    """Collection order within a host: System first, newest first, then record number."""
    channel_rank = F.when(F.col("channel") == "System", F.lit(0)).otherwise(F.lit(1))
    return [
        channel_rank,
        F.col("time_generated").desc(),
        F.col("record_no").desc(),
        F.col("event_id").asc(),
    ]


def collection_cap(windowed: DataFrame, max_events: int = MAX_EVENTS) -> DataFrame:
    """The first ``max_events`` windowed events of each host, with their 1-based ``position``.

    Planned as a per-group limit: each map task keeps its own top rows per host
    before the shuffle, so a dominant host ships at most ``max_events`` rows per task.
    """
    w = Window.partitionBy("host").orderBy(*collection_order())
    return windowed.withColumn("position", F.row_number().over(w)).where(
        F.col("position") <= max_events
    )


def event_to_log(events: DataFrame) -> DataFrame:
    """Shape events into staged log records: host, channel, record_no, ts, level, source, event_id, message."""
    return events.select(
        F.coalesce(F.col("host"), F.lit("unknown")).alias("host"),
        "channel",
        "record_no",
        F.col("time_generated").alias("ts"),
        event_level("event_type", "event_id").alias("level"),
        F.concat(F.lit("windows/"), F.col("channel")).alias("source"),
        "event_id",
        event_message("formatted_message", "string_inserts", "event_id").alias("message"),
    )


def collect_crash_logs(
    raw_events: DataFrame,
    as_of,
    window_minutes: int = WINDOW_MINUTES,
    max_events: int = MAX_EVENTS,
    channels: list[str] | None = None,
) -> DataFrame:
    """The staged log records of every host's pre-shutdown window, capped per host."""
    channels = channels or COLLECTED_CHANNELS
    anchors = last_shutdown(raw_events, as_of, channels)
    windowed = pre_shutdown_window(raw_events, anchors, window_minutes, channels)
    return event_to_log(collection_cap(windowed, max_events))


def shutdown_window_counts(
    raw_events: DataFrame,
    as_of,
    window_minutes: int = WINDOW_MINUTES,
    channels: list[str] | None = None,
) -> DataFrame:
    """Per (host, channel): anchor, fallback flag, events and error events in its window."""
    anchors = last_shutdown(raw_events, as_of, channels)
    windowed = pre_shutdown_window(raw_events, anchors, window_minutes, channels)
    is_error = event_level("event_type", "event_id").isin("ERROR", "CRITICAL")
    counts = windowed.groupBy("host", "channel").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(is_error).alias("n_errors"),
    )
    return anchors.join(counts, ["host", "channel"], "left").select(
        "host",
        "channel",
        "anchor_ts",
        "is_fallback",
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        F.coalesce("n_errors", F.lit(0)).cast("bigint").alias("n_errors"),
    )
