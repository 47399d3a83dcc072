"""What past crashes and past analysis runs have in common.

``crash_precursors`` tells which message templates announce a crash, and
``recurring_root_causes`` which anomalous templates keep coming back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.functions.events import event_message, is_shutdown
from crashsift.functions.text import normalize_message
from crashsift.operators.collect import WINDOW_MINUTES
from crashsift.session import checkpoint_root, spread
from crashsift.sources.tables import channel_union

# Events that mark an unclean stop; orderly shutdowns announce nothing.
CRASH_IDS = [41, 6008]
NOISE = -1


def crash_precursors(
    raw_events: DataFrame,
    window_minutes: int = WINDOW_MINUTES,
    crash_ids: list[int] | None = None,
    channels: list[str] | None = None,
) -> DataFrame:
    """(clean_message, n_events, n_before, n_crashes, lift) for every template of the events that are no crash.

    ``lift`` compares the template's share of the events up to ``window_minutes`` before a crash of
    their host with its share of all events; it is null if nothing precedes a crash.

    Time is cut into spans as long as the window, so a crash concerns two spans of its host. Events
    meet the crashes of their own span by an equi-join, one row each, however long a host's history.
    """
    checkpoint_root(raw_events.sparkSession)
    width = window_minutes * 60_000_000
    rows = spread(channel_union(raw_events, channels)).withColumn("_at", F.unix_micros("time_generated"))
    is_crash = is_shutdown("event_id", crash_ids or CRASH_IDS)
    span = F.floor(F.col("_at") / width)
    crashes = rows.where(is_crash).select("host", "_at", span.alias("_span")).distinct()
    message = event_message("formatted_message", "string_inserts", "event_id")
    events = rows.where(~is_crash).select("host", "_at", span.alias("_span"), normalize_message(message).alias("clean_message"))
    # a span's first and last crashes overlap if together they are more than it has
    n_crashes = F.least(F.col("first") + F.col("last"), "crashes")
    counts = (
        crashes_ahead(events, crashes, width)
        .groupBy("clean_message", "crash_span")
        .agg(*[F.sum(c).alias(c) for c in ("n", "before")], *[F.max(c).alias(c) for c in ("first", "last", "crashes")])
        .groupBy("clean_message")
        .agg(F.sum("n").alias("n_events"), F.sum("before").alias("n_before"), F.sum(n_crashes).alias("n_crashes"))
        .checkpoint(eager=True)
    )
    n_events, n_before = counts.agg(F.sum("n_events"), F.sum("n_before")).first()
    lift = (F.col("n_before") / F.lit(n_before or None)) / (F.col("n_events") / F.lit(n_events))
    return counts.withColumn("lift", lift.cast("double"))


def crashes_ahead(events: DataFrame, crashes: DataFrame, width: int) -> DataFrame:
    """(clean_message, n, before, crash_span, first, last, crashes): each event, and how far it reaches into spans with crashes.

    An event precedes the ``last`` crashes of its own span and the ``first`` ones of the next, out of all ``crashes`` of
    that span. Counting them by span instead of naming each keeps to two rows an event, however often a host crashes.
    Events that precede no crash of their span have no ``crash_span``, so those of a template add up to one row.
    """
    own, following = F.col("_in") == F.col("_span"), F.col("_in") > F.col("_span")
    near = (
        crashes.select("host", F.col("_at").alias("_crash"), F.col("_span").alias("_in"), F.explode(F.array(F.col("_span") - 1, "_span")).alias("_span"))
        .groupBy("host", "_span")
        .agg(F.collect_list(F.when(own, F.col("_crash"))).alias("_own"), F.collect_list(F.when(following, F.col("_crash"))).alias("_next"))
    )
    ahead = lambda found: F.size(F.filter(F.coalesce(found, F.array().cast("array<bigint>")), lambda crash: crash.between(F.col("_at"), F.col("_at") + width)))
    none, last, first = F.lit(0), F.col("_last"), F.col("_first")
    entry = lambda **fields: F.struct(*[value.alias(name) for name, value in fields.items()])
    itself = entry(
        n=F.lit(1), before=(first + last > 0).cast("int"), crash_span=F.when(last > 0, F.struct("host", "_span")),
        first=none, last=last, crashes=F.when(last > 0, F.size("_own")).otherwise(0),
    )
    beyond = entry(
        n=none, before=none, crash_span=F.struct("host", (F.col("_span") + 1).alias("_span")),
        first=first, last=none, crashes=F.size("_next"),
    )
    return (
        events.join(near, ["host", "_span"], "left")
        .withColumns({"_first": ahead("_next"), "_last": ahead("_own")})
        .select("clean_message", F.inline(F.when(first > 0, F.array(itself, beyond)).otherwise(F.array(itself))))
    )


def recurring_root_causes(anomalies: DataFrame) -> DataFrame:
    """Per template of the current anomaly records: the runs that flagged it and its reach.

    A run's root cause is its largest cluster, the lowest id winning ties; noise is none. Output:
    clean_message, n_runs, n_root_runs, n_logs, n_hosts, first_ts, last_ts, worst_score.
    """
    sizes = anomalies.where(F.col("cluster_id") != NOISE).groupBy("run_id", "cluster_id").count()
    roots = sizes.groupBy("run_id").agg(F.max_by("cluster_id", F.struct("count", -F.col("cluster_id"))).alias("_root"))
    flagged = anomalies.join(roots, "run_id", "left").withColumn("clean_message", normalize_message("message"))
    return flagged.groupBy("clean_message").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count_distinct(F.when(F.col("cluster_id") == F.col("_root"), F.col("run_id"))).alias("n_root_runs"),
        F.count_distinct("log_id").alias("n_logs"),
        F.count_distinct("host").alias("n_hosts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("anomaly_score").alias("worst_score"),
    )
