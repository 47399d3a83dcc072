"""Collection jobs: SQL oracles over whole tables, hand-worked window and message cases."""

import datetime as dt

import pytest
from compare import assert_same, duckdb_rows, rows_of

from crashsift import schemas
from crashsift.functions import events as ev
from crashsift.operators import collect
from crashsift.plans import queries as q
from crashsift.plans import sql

SQL_CHECKED = [
    (q.shutdown_events, sql.SHUTDOWN_EVENTS_SQL),
    (q.event_levels, sql.EVENT_LEVELS_SQL),
    (q.event_descriptions, sql.EVENT_DESCRIPTIONS_SQL),
    (q.shutdown_anchors, sql.SHUTDOWN_ANCHORS_SQL),
    (q.pre_shutdown_events, sql.PRE_SHUTDOWN_EVENTS_SQL),
    (q.capped_collection, sql.CAPPED_COLLECTION_SQL),
    (q.window_counts, sql.WINDOW_COUNTS_SQL),
    (q.system_channel_events, sql.SYSTEM_CHANNEL_SQL),
    (q.collected_channel_events, sql.COLLECTED_CHANNELS_SQL),
    (q.newest_logs, sql.NEWEST_LOGS_SQL),
    (q.analysis_rows, sql.ANALYSIS_ROWS_SQL),
]


@pytest.mark.parametrize("job,query", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
def test_jobs_match_sql(spark, tables_dir, job, query):
    assert_same(rows_of(job(spark, tables_dir)), duckdb_rows(tables_dir, query))


def test_event_messages(spark):
    cases = [
        (" disk\nfull ", ["a"], 41, "disk full"),
        (None, ["svc", "stopped"], 41, "svc | stopped"),
        (" ", None, 999, "Windows Event ID 999"),
        (None, [], 41, ev.EVENT_DESCRIPTIONS[41]),
    ]
    df = spark.createDataFrame(cases, "formatted_message string, string_inserts array<string>, event_id bigint, want string")
    got = df.select("want", ev.event_message().alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def _events(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def test_window_cases(spark):
    def t(hms):
        return dt.datetime(2024, 1, 1, *hms)

    # made-up events of one host for the test
    rows = [
        (1, "h", "System", t((9, 0, 0)), 41, 4, "older shutdown", None),
        (2, "h", "System", t((11, 29, 59)), 2000, 4, "one second early", None),
        (3, "h", "System", t((11, 30, 0)), 2000, 4, "window start", None),
        (4, "h", "System", t((12, 0, 0)), 6006, 4, "anchor", None),
        (5, "h", "System", t((12, 0, 1)), 6005, 4, "after anchor", None),
        (6, "h", "Application", t((11, 45, 0)), 2000, 4, "system anchor does not apply", None),
        (7, "h", "Application", t((12, 45, 0)), 2000, 4, "fallback window", None),
        (8, "h", "Application", t((13, 30, 0)), 2000, 4, "after fallback anchor", None),
        (9, "h", "Security", t((12, 0, 0)), 2000, 4, "ignored channel", None),
    ]
    raw = _events(spark, rows)
    anchors = collect.last_shutdown(raw, "2024-01-01T14:00:00")
    kept = collect.pre_shutdown_window(raw, anchors).select("record_no").collect()
    assert sorted(r.record_no for r in kept) == [3, 4, 7]
    by_channel = {r.channel: (r.anchor_ts, r.is_fallback) for r in anchors.collect()}
    assert by_channel["System"] == (t((12, 0, 0)), False)
    assert by_channel["Application"] == (t((13, 0, 0)), True)


def test_level_and_message_cases(spark):
    # made-up events for the test
    rows = [
        (1, "h", "System", dt.datetime(2024, 1, 1), 41, 4, " a\r\nb ", ["x"]),
        (2, "h", "System", dt.datetime(2024, 1, 1), 6006, 1, "  ", ["x", "y"]),
        (3, "h", "System", dt.datetime(2024, 1, 1), 29, 4, None, []),
        (4, "h", "System", dt.datetime(2024, 1, 1), 2000, 16, None, None),
        (5, "h", "System", dt.datetime(2024, 1, 1), 2000, 8, None, [""]),
        (6, "h", "System", dt.datetime(2024, 1, 1), 2000, 0, "ok", None),
        (7, "h", "System", dt.datetime(2024, 1, 1), 2000, 4, None, ["a", None]),
    ]
    got = collect.event_to_log(_events(spark, rows)).orderBy("record_no").collect()
    assert [(r.level, r.message) for r in got] == [
        ("ERROR", "a\r b"),
        ("WARN", "x | y"),
        ("ERROR", "Driver error detected"),
        ("CRITICAL", "Windows Event ID 2000"),
        ("DEBUG", ""),
        ("INFO", "ok"),
        ("INFO", "a | None"),
    ]
    assert {r.source for r in got} == {"windows/System"}


def test_cap_keeps_system_first(spark):
    base = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [(i, "h", "System", base - dt.timedelta(seconds=i), 6006 if i == 0 else 2000, 4, "s", None)
            for i in range(5)]
    rows += [(100 + i, "h", "Application", base - dt.timedelta(seconds=i), 2000, 4, "a", None)
             for i in range(5)]
    raw = _events(spark, rows)
    windowed = collect.pre_shutdown_window(raw, collect.last_shutdown(raw, "2024-01-02T00:00:00"))
    capped = collect.collection_cap(windowed, max_events=3).orderBy("position").collect()
    assert [r.record_no for r in capped] == [0, 1, 2]


def test_collection_plan_has_no_cartesian_product(spark, small_dir):
    plan = q.pre_shutdown_events(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
