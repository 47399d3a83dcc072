"""Sessions, crash comparisons, bursts, learnt templates, explanations and thresholds against plain-Python versions over whole tables."""

import datetime as dt
import math
import os
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from compare import assert_same, norm, rows_of
from pyspark.sql import functions as F

from crashsift.functions.text import normalize_message
from crashsift.operators import bursts, crashes, mining, sessions
from crashsift.operators.batch import analysis_batch
from crashsift.operators.collect import event_to_log
from crashsift.plans import queries as q
from crashsift.schemas import RAW_EVENTS
from crashsift.session import checkpoint_root

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def events(request, spark, data_root):
    """(folder, host, ts, event_id, level, clean_message) of every collected event."""
    folder = os.path.join(data_root, request.param)
    raw = spark.read.parquet(f"{folder}/raw_events.parquet").where("channel in ('System', 'Application')")
    return folder, event_to_log(raw).select("host", "ts", "event_id", "level", normalize_message("message").alias("text")).collect()


def test_sessions(spark, events):
    folder, rows = events
    stops = defaultdict(set)
    for r in rows:
        if r.event_id in (41, 6008, 1074, 6006):
            stops[r.host].add(r.ts)
    crashed = {(r.host, r.ts) for r in rows if r.event_id in (41, 6008)}
    sessions = defaultdict(list)
    for r in rows:
        sessions[r.host, sum(s < r.ts for s in stops[r.host]) + 1].append(r)
    want = Counter()
    for (host, number), own in sessions.items():
        end = min((s for s in stops[host] if s >= own[0].ts), default=None)
        booted = min((r.ts for r in own if r.event_id in (6005, 12)), default=None)
        ending = "open" if end is None else "crash" if (host, end) in crashed else "clean"
        want[norm((host, number, min(r.ts for r in own), booted, end, ending, len(own), sum(r.level in ("ERROR", "CRITICAL") for r in own)))] += 1
    assert_same(rows_of(q.boot_sessions(spark, folder)), want)


def test_sessions_of_a_host_that_restarts_all_day(spark):
    """Made-up events: a shutdown every second of a day, which must not be searched whole for each event."""
    day = spark.range(86_400).selectExpr(
        "'System' channel", "'h' host", "bigint(1074) event_id", "'info' event_type", "timestamp_seconds(1770076800 + id) time_generated"
    )
    start = time.monotonic()
    found = sessions.event_sessions(day).agg(
        F.count_distinct("session_no"), F.max("session_no"), F.count_if(F.col("ended_at") == F.col("time_generated"))
    ).first()
    assert tuple(found) == (86_400, 86_400, 86_400)
    assert time.monotonic() - start < 60


def troubles_before_crashes(rows):
    """{(time, host) of each crash: {message: first time}}."""
    found = {(r.ts, r.host): {} for r in rows if r.event_id in (41, 6008)}
    for r in rows:
        if r.event_id not in (41, 6008) and r.level not in ("INFO", "DEBUG"):
            crash = min((c for c in found if c[1] == r.host and c[0] >= r.ts), default=None)
            if crash and crash[0] - r.ts <= HOUR / 2:
                found[crash][r.text] = min(r.ts, found[crash].get(r.text, r.ts))
    return found


def test_similar_crashes(spark, events):
    folder, rows = events
    sets = {crash: set(found) for crash, found in troubles_before_crashes(rows).items()}
    want = Counter()
    for (at, host), own in sets.items():
        best = None
        for (t, h), other in sets.items():
            if t < at and own & other:
                rank = (len(own & other) / len(own | other), t, [-ord(c) for c in h])
                if best is None or rank > best[0]:
                    best = (rank, h, t, len(own & other), rank[0])
        want[norm((host, at, len(own), *(best[1:] if best else (None, None, 0, None))))] += 1
    assert_same(rows_of(q.similar_crashes(spark, folder)), want)


def test_crashes_that_share_one_message_are_not_stored_in_pairs(spark, monkeypatch):
    """Made-up events: every crash follows a message that all share and one of its own, so all earlier ones are equally alike."""
    monkeypatch.setattr(crashes, "BLOCK_CRASHES", 300, raising=False)
    n, start = 1000, dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        at = start + i * HOUR
        for event, text in ((7000, "disk is slow"), (7000, f"service {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}x stopped"), (41, "power lost")):
            rows.append((i, "H", "System", at, event, 1, text, None))
    folder = spark.sparkContext.getCheckpointDir() or checkpoint_root(spark)
    stored = lambda: sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).rglob("*") if f.is_file())
    before = stored()
    found = crashes.similar_crashes(spark.createDataFrame(rows, RAW_EVENTS)).orderBy("crash_ts").collect()
    assert stored() - before < 5_000_000
    assert [(r.similar_ts, r.n_shared, r.similarity) for r in found] == [(None, 0, None)] + [(r.crash_ts, 1, 1 / 3) for r in found[:-1]]


def test_failure_origins(spark, events):
    folder, rows = events
    seen, first, weight = Counter(), Counter(), defaultdict(Counter)
    for found in troubles_before_crashes(rows).values():
        for b, start in found.items():
            before = [t for t in found.values() if t < start]
            seen[b] += 1
            first[b] += not before
            weight[b].update(a for a, t in found.items() if before and t == max(before))
    scores = dict.fromkeys(seen, 1 / max(len(seen), 1))
    for _ in range(300):
        lost = sum(s for b, s in scores.items() if not weight[b])
        new = dict.fromkeys(seen, (0.15 + 0.85 * lost) / len(seen))
        for b, s in scores.items():
            for a, w in weight[b].items():
                new[a] += 0.85 * s * w / weight[b].total()
        scores = new
    found = {r.clean_message: r for r in q.failure_origins(spark, folder).collect()}
    assert {m: (r.n_crashes, r.n_first) for m, r in found.items()} == {m: (seen[m], first[m]) for m in seen}
    assert all(r.origin_score == pytest.approx(scores[m], rel=1e-7) for m, r in found.items())


def test_the_origin_of_a_cascade_ranks_first(spark):
    """Made-up events: on every host a disk fault, then a full queue, then many time-outs, then a crash."""
    at = lambda host, minute: dt.datetime(2026, 2, 3, host, minute)
    steps = [(5, "disk fault"), (10, "queue full"), *[(15, f"time-out of service {c}") for c in "abcdef"], (15, "time-out of service a")]
    rows = [(i, f"h{h}", "System", at(h, minute), 7, 1, text, None) for h in range(8) for i, (minute, text) in enumerate(steps)]
    rows += [(99, f"h{h}", "System", at(h, 20), 41, 1, "stopped", None) for h in range(8)]
    found = crashes.failure_origins(spark.createDataFrame(rows, RAW_EVENTS)).orderBy(F.desc("origin_score")).collect()
    assert [r.clean_message for r in found[:2]] == ["disk fault", "queue full"] and sum(r.origin_score for r in found) == pytest.approx(1)


def test_bursts(spark, events):
    folder, rows = events
    series = defaultdict(Counter)
    hour = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp() // 3600)
    for r in rows:
        series[r.host, r.text][hour(r.ts)] += 1
    every = [h for hours in series.values() for h in hours]
    total = max(every) - min(every) + 1
    want = {}
    for key, hours in series.items():
        n, found = hours.total(), []
        for a in hours:
            for b in (b for b in hours if b >= a):
                k, e = sum(c for h, c in hours.items() if a <= h <= b), n * (b - a + 1) / total
                found.append((-(k * math.log(k / e) + ((n - k) * math.log((n - k) / (n - e)) if k < n else 0)) if k > e else 0, a, b, k, e))
        score, a, b, k, e = min(found)
        if -score >= 12:
            want[key] = (a, b + 1, k, e, -score)
    found = {(r.host, r.clean_message): (hour(r.start_ts), hour(r.end_ts), r.n_events, r.n_expected, r.score) for r in q.event_bursts(spark, folder).collect()}
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)


def test_series_searched_together_or_in_steps_give_the_same(monkeypatch):
    # made-up hourly counts, the second series with two equal bursts: the earlier one counts
    hours, counts = np.array([[0, 1, 2, 50], [3, 40, 70, 99], [5, 6, 60, 61]]), np.array([[1, 9, 8, 1], [1, 20, 20, 1], [1, 1, 1, 1]])
    together = bursts.best_stretches(hours, counts, 100)
    assert [*zip(together["first"], together["last"], together["n_events"])] == [(1, 2, 17), (40, 40, 20), (5, 6, 2)]
    monkeypatch.setattr(bursts, "STRETCHES_AT_ONCE", 1)
    alone = [bursts.best_stretches(hours[i : i + 1], counts[i : i + 1], 100).iloc[0] for i in range(3)]
    assert [tuple(r) for r in alone] == [tuple(r) for _, r in together.iterrows()]


def test_learnt_templates(spark, events):
    folder = events[0]
    logs = analysis_batch(spark.read.parquet(f"{folder}/stored_logs.parquet")).collect()
    groups = defaultdict(set)
    for words in {tuple(r.clean_message.split(" ")) for r in logs}:
        groups[len(words), words[:1]].add(words)
    for place in (1, 2):
        deeper = defaultdict(set)
        for (n, head), own in groups.items():
            few = len({w[place] for w in own if place < n}) <= 5
            for w in own:
                deeper[n, head + ((w[place] if few else "*",) if place < n else ())].add(w)
        groups = deeper
    template = {}
    for (n, head), own in groups.items():
        tail = [next(iter(column)) if len(column) == 1 else "*" for column in map(set, zip(*own))][3:]
        template |= {" ".join(w): " ".join([*head, *tail]) for w in own}
    members = defaultdict(list)
    for r in logs:
        members[template[r.clean_message]].append(r)
    want = Counter(norm((t, len(own), len({r.clean_message for r in own}), len({r.host for r in own}), min(r.ts for r in own), max(r.ts for r in own))) for t, own in members.items())
    assert_same(rows_of(q.learnt_templates(spark, folder)), want)


def test_names_fall_out_of_learnt_templates(spark):
    """Made-up messages in which users and services vary."""
    texts = [f"user {u} logged in to {s}" for u in "ann bob cat dan eve fay".split() for s in ("mail", "shop")] + ["disk failed", "disk failed again"]
    found = mining.learn_templates(spark.createDataFrame([(t,) for t in texts], "clean_message string").repartition(5))
    assert {r.template for r in found.collect()} == {"user * logged in to *", "disk failed", "disk failed again"}
