"""Boot sessions: every event of a host between two of its shutdowns.

Time is cut into minutes, so that a host has few shutdowns in each, however busy it is. A minute's shutdowns, how many
came before it and which comes next are one small row for each host and minute, found by running totals. Events
meet the row of their own minute, so no task sees all events of a host, however long its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashsift.functions.events import event_level, is_shutdown
from crashsift.operators.history import CRASH_IDS
from crashsift.session import spread
from crashsift.sources.tables import channel_union

# Events that tell when a system came up: event log started, operating system started.
BOOT_IDS = [6005, 12]


def event_sessions(raw_events: DataFrame, channels: list[str] | None = None, shutdown_ids: list[int] | None = None) -> DataFrame:
    """Add ``session_no`` (from 1 for each host), ``ended_at`` and ``ending`` (crash, clean or open) to every collected event.

    An event belongs to the session that its host's first shutdown at or after it ends; what comes after the last
    shutdown is the open session.
    """
    events = spread(channel_union(raw_events, channels)).withColumn("_minute", F.floor(F.unix_micros("time_generated") / 60_000_000))
    crash = F.max(F.col("event_id").isin(CRASH_IDS)).alias("crash")
    stops = events.where(is_shutdown("event_id", shutdown_ids)).groupBy("host", "_minute", F.col("time_generated").alias("at")).agg(crash)
    stops = stops.groupBy("host", "_minute").agg(F.sort_array(F.collect_list(F.struct("at", "crash"))).alias("_stops"))
    # both look back, as Spark adds up frames that look ahead anew for every row
    earlier = Window.partitionBy("host").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("host").orderBy(F.desc("_minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = (
        events.select("host", "_minute").distinct().join(stops, ["host", "_minute"], "left")
        .withColumn("_stops", F.coalesce("_stops", F.array().cast("array<struct<at: timestamp, crash: boolean>>")))
        .withColumn("_before", F.coalesce(F.sum(F.size("_stops")).over(earlier), F.lit(0)))
        .withColumn("_later", F.min(F.get("_stops", F.lit(0))).over(later))
    )
    ahead = F.filter("_stops", lambda stop: stop["at"] >= F.col("time_generated"))
    end = F.coalesce(F.get("_ahead", F.lit(0)), F.col("_later"))
    ending = F.when(F.col("_end").isNull(), "open").when(F.col("_end.crash"), "crash").otherwise("clean")
    return (
        events.join(minutes, ["host", "_minute"])
        .withColumn("_ahead", ahead)
        .withColumn("_end", end)
        .select(
            *raw_events.columns, (F.col("_before") + F.size("_stops") - F.size("_ahead") + 1).cast("int").alias("session_no"),
            F.col("_end.at").alias("ended_at"), ending.alias("ending"),
        )
    )


def boot_sessions(events: DataFrame) -> DataFrame:
    """One row for each session of events that carry ``session_no``, ``ended_at`` and ``ending``."""
    return events.groupBy("host", "session_no").agg(
        F.min("time_generated").alias("first_ts"),
        F.min(F.when(F.col("event_id").isin(BOOT_IDS), F.col("time_generated"))).alias("booted_at"),
        F.max("ended_at").alias("ended_at"),
        F.max("ending").alias("ending"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(event_level("event_type", "event_id").isin("ERROR", "CRITICAL")).alias("n_errors"),
    )
