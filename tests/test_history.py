"""Crash precursors, recurring root causes and scores of later logs."""

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict

from compare import assert_same, rows_of
from pyspark.sql import functions as F

from crashsift import schemas
from crashsift.functions.text import normalize_message
from crashsift.operators import history
from crashsift.operators.collect import event_to_log
from crashsift.plans import queries as q
from crashsift.plans import scoring
from crashsift.session import utc_instant


def _precursors(rows):
    """(template, events, those before a crash, crashes, lift) from (host, time, event_id, template), pair by pair."""
    window = dt.timedelta(minutes=30)
    crashes = {(host, at) for host, at, event_id, _ in rows if event_id in (41, 6008)}
    of_host = defaultdict(list)
    for host, at in crashes:
        of_host[host].append(at)
    events, before, announced = Counter(), Counter(), defaultdict(set)
    for host, at, event_id, template in rows:
        if event_id in (41, 6008):
            continue
        ahead = {(host, c) for c in of_host[host] if at <= c <= at + window}
        events[template] += 1
        before[template] += bool(ahead)
        announced[template] |= ahead
    total = before.total()
    lift = lambda t: (before[t] / total) / (events[t] / events.total()) if total else None
    return Counter((t, n, before[t], len(announced[t]), lift(t) and round(lift(t), 9)) for t, n in events.items())


def test_precursors_match_every_pair(spark, small_dir, data_root):
    for folder in (small_dir, os.path.join(data_root, "odd")):
        raw = spark.read.parquet(f"{folder}/raw_events.parquet").where("channel in ('System', 'Application')")
        rows = event_to_log(raw).select("host", "ts", "event_id", normalize_message("message")).collect()
        assert_same(rows_of(q.crash_precursors(spark, folder)), _precursors(rows))


def test_window_ends_belong_to_it(spark):
    # made-up events: one crash at noon, another a minute later, on one of two hosts
    at = lambda minutes, seconds=0: dt.datetime(2026, 2, 3, 12) + dt.timedelta(minutes=minutes, seconds=seconds)
    events = [("a", 0, 41), ("a", 1, 6008), ("a", 0, 7), ("a", -30, 7), ("a", -31, 7), ("a", 2, 7), ("b", -5, 7), ("b", -5, 9)]
    raw = spark.createDataFrame(
        [(i, h, "System", at(m), e, 1, f"event {'x' * e}", None) for i, (h, m, e) in enumerate(events)], schemas.RAW_EVENTS
    )
    got = {r.clean_message: tuple(r)[1:] for r in history.crash_precursors(raw).collect()}
    assert got == {"event " + "x" * 7: (5, 2, 2, 1.2), "event " + "x" * 9: (1, 0, 0, 0.0)}
    calm = history.crash_precursors(raw.where("event_id > 6 and event_id < 10")).collect()
    assert [r.lift for r in calm] == [None, None]
    assert history.crash_precursors(raw.where("false")).count() == 0


def test_crashes_in_quick_succession_count_once(spark):
    # made-up events: a host that crashes every minute for two hours, each event in reach of some 30 crashes, and rows without host or time
    noon = dt.datetime(2026, 2, 3, 12)
    events = [("a", m, 41) for m in range(120)] + [("a", m, 7 + m % 3) for m in range(-45, 130, 7)] + [("a", 20, 7), ("b", 20, 7), (None, 20, 7), (None, 21, 41), ("a", None, 8)]
    rows = [(i, h, "System", m if m is None else noon + dt.timedelta(minutes=m), e, 1, f"event {'x' * e}", None) for i, (h, m, e) in enumerate(events)]
    raw = spark.createDataFrame(rows, schemas.RAW_EVENTS)
    found = history.crash_precursors(raw)
    placed = [(h, at, e, text) for _, h, _, at, e, _, text, _ in rows if h and at]
    want = {t: (n, before, crashes) for t, n, before, crashes, _ in _precursors(placed)}
    unplaced = Counter(text for _, h, _, at, e, _, text, _ in rows if not (h and at) and e != 41)
    assert {r.clean_message: (r.n_events - unplaced[r.clean_message], r.n_before, r.n_crashes) for r in found.collect()} == want


def test_rows_do_not_grow_with_the_crashes_ahead(spark):
    # an event before 3 crashes of its own span of 100 microseconds and 2 of the 3 of the next; one before none
    events = spark.createDataFrame([("a", 5, 0, "near"), ("b", 5, 0, "far")], "host string, _at bigint, _span bigint, clean_message string")
    crashes = spark.createDataFrame([("a", at, at // 100) for at in (1, 10, 20, 30, 101, 105, 106)], "host string, _at bigint, _span bigint")
    found = history.crashes_ahead(events, crashes, 100).collect()
    assert {(r.clean_message, r.n, r.before, r.crash_span and tuple(r.crash_span), r.first, r.last, r.crashes) for r in found} == {
        ("near", 1, 1, ("a", 0), 0, 3, 4), ("near", 0, 0, ("a", 1), 2, 0, 3), ("far", 1, 0, None, 0, 0, 0)
    } and len(found) == 3


def test_stored_model_scores_later_logs_alike(spark, small_dir):
    logs = spark.read.parquet(f"{small_dir}/stored_logs.parquet")
    split = utc_instant("2026-02-09T00:00:00")
    past, new = logs.where(F.col("ts") < split), logs.where(F.col("ts") >= split)
    model = scoring.fit_model(past)
    folder = os.path.join(tempfile.mkdtemp(prefix="model-"), "model")
    scoring.save_model(spark, model, folder)
    loaded = scoring.load_model(spark, folder)
    whole = {tuple(r) for r in scoring.score_logs(new, loaded).collect()}
    assert len(whole) == new.count()
    # neither storing the model nor the batch that a log arrives in changes a score
    part = new.where("level = 'ERROR'")
    assert {tuple(r) for r in scoring.score_logs(part, model).collect()} <= whole
    # on the logs that it was fitted on, the model flags at most the lowest fifth of scores
    flagged = [r.is_anomaly for r in scoring.score_logs(past, loaded).collect()]
    assert 0 < sum(flagged) <= 0.2 * len(flagged)


def test_model_of_no_logs_flags_nothing(spark, small_dir):
    logs = spark.read.parquet(f"{small_dir}/stored_logs.parquet")
    folder = os.path.join(tempfile.mkdtemp(prefix="model-"), "model")
    scoring.save_model(spark, scoring.fit_model(logs.where("false")), folder)
    scored = scoring.score_logs(logs, scoring.load_model(spark, folder))
    assert scored.where("is_anomaly or anomaly_score is not null or known_terms > 0").count() == 0
    assert scored.count() == logs.count()
