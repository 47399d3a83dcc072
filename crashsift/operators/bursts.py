"""When a message flared up: the stretch of hours in which a series of events came far more often than usual.

Each stretch is scored by the likelihood ratio of two rates, inside and outside, to one rate
throughout (a scan statistic; Kulldorff, 1997). Events are counted by hour first, so a series has one
entry for each of its hours, however many events it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR = 3600
MIN_SCORE = 12.0
# Stretches scored in one step, which bounds the memory that a search takes.
STRETCHES_AT_ONCE = 50_000


def best_stretches(hours: np.ndarray, counts: np.ndarray, total_hours: int) -> pd.DataFrame:
    """(first hour, last hour, events, expected events, score) of the stretch that scores most, for each row of ``hours`` and ``counts``.

    It begins and ends in hours with events: an empty hour at its edge only adds to what is expected.
    """
    series, n_hours = np.arange(len(hours)), hours.shape[1]
    every = counts.sum(axis=1)
    upto = np.cumsum(counts, axis=1)
    start, end, best = np.zeros_like(series), np.zeros_like(series), np.zeros(len(series))
    starts_at_once = max(1, STRETCHES_AT_ONCE // max(1, hours.size))
    for i in range(0, n_hours, starts_at_once):
        # by series, first hour and last hour; what would end before it starts has nothing expected
        begin = np.s_[:, i : i + starts_at_once, None]
        inside = (upto[:, None] - upto[begin] + counts[begin]).astype(float)
        expected = every[:, None, None] * (hours[:, None] - hours[begin] + 1) / total_hours
        outside = every[:, None, None] - inside
        with np.errstate(divide="ignore", invalid="ignore"):
            score = inside * np.log(inside / expected) + np.where(outside > 0, outside * np.log(outside / (every[:, None, None] - expected)), 0.0)
        score = np.where((expected > 0) & (inside > expected), score, 0.0).reshape(len(series), -1)
        top = np.argmax(score, axis=1)
        better = score[series, top] > best
        start, end = np.where(better, i + top // n_hours, start), np.where(better, top % n_hours, end)
        best = np.where(better, score[series, top], best)
    first, last, found = hours[series, start], hours[series, end], best > 0
    n_events = upto[series, end] - upto[series, start] + counts[series, start]
    n_expected = every * (last - first + 1) / total_hours
    return pd.DataFrame({"first": first, "last": last, "n_events": np.where(found, n_events, 0), "n_expected": np.where(found, n_expected, 0.0), "score": best})


def event_bursts(events: DataFrame, series: list[str], ts: str = "ts", min_score: float = MIN_SCORE) -> DataFrame:
    """(series columns, start_ts, end_ts, n_events, n_expected, score) for every series with a stretch of ``min_score`` at least."""
    hour = F.floor(F.unix_seconds(ts) / HOUR)
    counts = events.groupBy(*series, hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    first, last = counts.agg(F.min("hour"), F.max("hour")).first()
    total_hours = 1 if first is None else last - first + 1
    # no stretch can score more than all events in one hour
    promising = counts.groupBy(*series).agg(F.sort_array(F.collect_list(F.struct("hour", "n"))).alias("hours"), F.sum("n").alias("every")).where(
        F.col("every") * F.log(F.lit(float(total_hours))) >= min_score
    )
    keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in promising.select(*series).schema)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            # series with events in equally many hours are searched together
            for _, alike in frame.groupby(frame["hour"].map(len)):
                found = best_stretches(np.stack(alike["hour"]), np.stack(alike["n"]), total_hours)
                yield pd.concat([alike[series].reset_index(drop=True), found], axis=1)

    found = promising.select(*series, F.col("hours.hour").alias("hour"), F.col("hours.n").alias("n")).mapInPandas(
        search, f"{keys}, first bigint, last bigint, n_events bigint, n_expected double, score double"
    )
    return found.where(F.col("score") >= min_score).select(
        *series, F.timestamp_seconds(F.col("first") * HOUR).alias("start_ts"), F.timestamp_seconds((F.col("last") + 1) * HOUR).alias("end_ts"), "n_events", "n_expected", "score"
    )
