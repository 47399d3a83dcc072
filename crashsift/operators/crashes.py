"""Comparing crashes by the troubles logged just before them.

A trouble is an event that is no crash and neither information nor debugging. It belongs to its host's next
crash, if that came within the window. ``similar_crashes`` finds for each crash the one before it, on any
host, that began most alike; ``failure_origins`` ranks message templates by how much of the troubles leads back to them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashsift.functions.events import event_level, event_message, is_shutdown
from crashsift.functions.text import normalize_message
from crashsift.operators.collect import WINDOW_MINUTES
from crashsift.operators.history import CRASH_IDS
from crashsift.operators.ordering import with_global_index
from crashsift.session import checkpoint_root, spread
from crashsift.sources.tables import channel_union

QUIET_LEVELS = ["INFO", "DEBUG"]
#: Crashes that one task compares with as many others, and the pairs that it compares at a time.
BLOCK_CRASHES, CELLS = 16_384, 1_000_000
#: Share of a message's weight that it passes on, and steps between two looks at what has changed.
DAMPING, STEPS, TOLERANCE = 0.85, 12, 1e-10


def crashes_and_troubles(raw_events: DataFrame, window_minutes: int = WINDOW_MINUTES, channels: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(host, crash_ts) of every crash, and (host, crash_ts, clean_message, start_ts) with the first time of each trouble before it.

    Time is cut into spans as long as the window, so a crash is ahead of events in two spans only.
    """
    checkpoint_root(raw_events.sparkSession)
    width = window_minutes * 60_000_000
    rows = spread(channel_union(raw_events, channels)).withColumn("at", F.unix_micros("time_generated"))
    crash, span = is_shutdown("event_id", CRASH_IDS), F.floor(F.col("at") / width)
    crashes = rows.where(crash).select("host", F.col("time_generated").alias("crash_ts"), "at").distinct()
    ahead = crashes.select("host", F.col("at").alias("crash_at"), F.explode(F.array(span - 1, span)).alias("span")).groupBy("host", "span").agg(F.sort_array(F.collect_list("crash_at")).alias("crashes"))
    message = normalize_message(event_message("formatted_message", "string_inserts", "event_id"))
    troubles = rows.where(~crash & ~event_level("event_type", "event_id").isin(QUIET_LEVELS)).select("host", "at", span.alias("span"), message.alias("clean_message"))
    following = F.get(F.filter("crashes", lambda c: c >= F.col("at")), F.lit(0))
    before = (
        troubles.join(ahead, ["host", "span"]).withColumn("crash_at", following).where(F.col("crash_at") - F.col("at") <= width)
        .groupBy("host", F.timestamp_micros("crash_at").alias("crash_ts"), "clean_message").agg(F.timestamp_micros(F.min("at")).alias("start_ts"))
    )
    return crashes.select("host", "crash_ts"), before


def _most_alike(table: pa.Table) -> pa.Table:
    """For each asking crash the one most like it among the earlier ones of a block, if any shares a message.

    Known crashes are sorted by time, latest first, then by host, so the first maximum wins a tie.
    """
    asking = table.filter(table["asks"])
    known = table.filter(pc.invert(table["asks"])).sort_by([("at", "descending"), ("host", "ascending")])
    sizes, known_sizes = (pc.list_value_length(t["messages"]).to_numpy().astype(np.int64) for t in (asking, known))
    words, known_words = (pc.list_flatten(t["messages"]).to_numpy() for t in (asking, known))
    at, known_at = asking["at"].to_numpy(), known["at"].to_numpy()
    vocabulary, codes = np.unique(known_words, return_inverse=True)
    # the crashes with message m are holders[starts[m]:starts[m + 1]]
    holders = np.repeat(np.arange(len(known)), known_sizes)[np.argsort(codes, kind="stable")]
    starts = np.append(0, np.cumsum(np.bincount(codes, minlength=len(vocabulary))))
    row = np.repeat(np.arange(len(asking)), sizes)
    place = np.searchsorted(vocabulary, words)
    there = np.append(vocabulary, 0)[place] == words if len(vocabulary) else np.zeros(len(words), bool)
    there &= place < len(vocabulary)
    row, place = row[there], place[there]
    best, similarity = np.zeros(len(asking), np.int64), np.zeros(len(asking))
    step = max(1, CELLS // max(len(known), 1))
    for first in range(0, len(asking) if len(known) else 0, step):
        here = slice(*np.searchsorted(row, [first, first + step]))
        n = starts[place[here] + 1] - starts[place[here]]
        holder = holders[np.arange(n.sum()) + np.repeat(starts[place[here]] - np.cumsum(n) + n, n)]
        asked = slice(first, min(first + step, len(asking)))
        cells = (asked.stop - first, len(known))
        shared = np.bincount(np.repeat(row[here] - first, n) * len(known) + holder, minlength=cells[0] * cells[1]).reshape(cells)
        alike = shared / (sizes[asked, None] + known_sizes - shared)
        alike[known_at >= at[asked, None]] = 0
        best[asked] = alike.argmax(axis=1)
        similarity[asked] = alike[np.arange(cells[0]), best[asked]]
    found = np.flatnonzero(similarity > 0)
    match = known.take(best[found])
    return pa.table({"place": asking["place"].take(found), "similarity": similarity[found], "at": match["at"], "host": match["host"]})


def _closest_earlier(moments: DataFrame) -> DataFrame:
    """(place, similarity, similar_ts, similar_host): for each of the ``moments`` that asks, the earlier one with the most alike messages.

    ``moments`` (place, crash_ts, host, messages, asks) are numbered in order of time and cut into blocks. Each
    block meets itself and all earlier ones, and each meeting yields one answer a crash. So the rows that are moved
    and stored don't grow with the number of pairs that share a message.
    """
    block = F.floor(F.col("place") / BLOCK_CRASHES).cast("int")
    last = F.lit((moments.count() - 1) // BLOCK_CRASHES)
    columns = ["place", F.unix_micros("crash_ts").alias("at"), "host", "messages"]
    asking = moments.where("asks").select(*columns, "asks", block.alias("late"), F.explode(F.sequence(F.lit(0), block)).alias("early"))
    known = moments.select(*columns, F.lit(False).alias("asks"), block.alias("early"), F.explode(F.sequence(block, last.cast("int"))).alias("late"))
    found = asking.unionByName(known).groupBy("late", "early").applyInArrow(_most_alike, "place bigint, similarity double, at bigint, host string")
    best = found.groupBy("place").agg(F.min(F.struct((-F.col("similarity")).alias("s"), (-F.col("at")).alias("t"), "host")).alias("best"))
    return best.select("place", (-F.col("best.s")).alias("similarity"), F.timestamp_micros(-F.col("best.t")).alias("similar_ts"), F.col("best.host").alias("similar_host"))


def similar_crashes(raw_events: DataFrame, window_minutes: int = WINDOW_MINUTES, channels: list[str] | None = None) -> DataFrame:
    """(host, crash_ts, n_messages, similar_host, similar_ts, n_shared, similarity) for every crash.

    Crashes with equal messages are looked up once: all but the first have the one before them, and only the
    first of each set is compared with other sets. Equal similarities go to the latest time, then to the smallest host.
    """
    crashes, troubles = crashes_and_troubles(raw_events, window_minutes, channels)
    sets = troubles.groupBy("host", "crash_ts").agg(F.sort_array(F.collect_set(F.xxhash64("clean_message"))).alias("messages"))
    described = crashes.join(sets, ["host", "crash_ts"], "left").withColumn("profile", F.sha2(F.array_join(F.col("messages").cast("array<string>"), " "), 256)).checkpoint(eager=True)
    moments = described.where("profile is not null").groupBy("profile", "crash_ts").agg(F.min("host").alias("host"), F.any_value("messages").alias("messages"))
    earlier = Window.partitionBy("profile").orderBy("crash_ts")
    moments = moments.withColumn("same", F.lag(F.struct("crash_ts", "host")).over(earlier)).withColumn("asks", F.col("same").isNull())
    moments = with_global_index(moments, [F.col("crash_ts"), F.col("profile")], "place").checkpoint(eager=True)
    matched = (
        moments.join(_closest_earlier(moments), "place", "left")
        .select(
            "profile", "crash_ts",
            F.when(F.col("same").isNotNull(), F.col("same.host")).otherwise(F.col("similar_host")).alias("similar_host"),
            F.when(F.col("same").isNotNull(), F.col("same.crash_ts")).otherwise(F.col("similar_ts")).alias("similar_ts"),
            F.when(F.col("same").isNotNull(), 1.0).otherwise(F.col("similarity")).alias("similarity"),
        )
    )
    n_messages = F.coalesce(F.size("messages"), F.lit(0))
    # shared / (mine + theirs - shared) = similarity, and the other crash's own set tells theirs
    theirs = described.select(F.col("host").alias("similar_host"), F.col("crash_ts").alias("similar_ts"), F.col("messages").alias("others"))
    return (
        described.join(matched, ["profile", "crash_ts"], "left").join(theirs, ["similar_host", "similar_ts"], "left")
        .select(
            "host", "crash_ts", n_messages.cast("bigint").alias("n_messages"), "similar_host", "similar_ts",
            F.coalesce(F.size(F.array_intersect("messages", "others")), F.lit(0)).cast("bigint").alias("n_shared"), "similarity",
        )
    )


def failure_origins(raw_events: DataFrame, window_minutes: int = WINDOW_MINUTES, channels: list[str] | None = None) -> DataFrame:
    """(clean_message, n_crashes, n_first, origin_score) for every trouble before a crash.

    Within a crash, a message points to those that started last before it. The score is the share of time that a
    walk spends at a message if it follows these pointers and starts anew now and then.
    """
    _, troubles = crashes_and_troubles(raw_events, window_minutes, channels)
    starts = troubles.groupBy("host", "crash_ts", "start_ts").agg(F.collect_list("clean_message").alias("here"))
    starts = starts.withColumn("there", F.lag("here").over(Window.partitionBy("host", "crash_ts").orderBy("start_ts"))).checkpoint(eager=True)
    messages = starts.select(F.explode("here").alias("clean_message"), F.col("there").isNull().alias("first")).groupBy("clean_message").agg(
        F.count(F.lit(1)).alias("n_crashes"), F.count_if("first").alias("n_first")
    ).checkpoint(eager=True)
    pointers = starts.where("there is not null").select(F.explode("here").alias("b"), "there").select("b", F.explode("there").alias("a")).groupBy("b", "a").agg(F.count(F.lit(1)).alias("w"))
    total = pointers.groupBy("b").agg(F.sum("w").alias("all"))
    shares = pointers.join(total, "b").select("b", "a", (DAMPING * F.col("w") / F.col("all")).alias("share")).checkpoint(eager=True)
    # what starts anew is spread evenly, so scores are in proportion to x = 1 + what x passes on
    current = afresh = messages.select(F.col("clean_message").alias("b"), F.lit(1.0).alias("x"))
    while True:
        step = current
        for _ in range(STEPS):
            passed = shares.join(step, "b").select(F.col("a").alias("b"), (F.col("share") * F.col("x")).alias("x"))
            step = afresh.unionByName(passed).groupBy("b").agg(F.sum("x").alias("x"))
        step = step.checkpoint(eager=True)
        changed, whole = step.join(current.withColumnRenamed("x", "old"), "b").agg(F.sum(F.abs(F.col("x") - F.col("old"))), F.sum("x")).first()
        current = step
        if not whole or changed <= TOLERANCE * whole:
            break
    scores = current.select(F.col("b").alias("clean_message"), (F.col("x") / F.lit(whole).cast("double")).alias("origin_score"))
    return messages.join(scores, "clean_message").select("clean_message", "n_crashes", "n_first", "origin_score")
