"""Ingest: decoding staged lines and payloads, timestamps, enrichment, batch and stream."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import brute
from compare import assert_same, rows_of
from pyspark.sql import functions as F
from crashsift.plans import queries as q
from crashsift.sources import jsonl

AS_OF = dt.datetime(2026, 2, 16)
FIELDS = ["ts_text", "level", "source", "event_id", "message", "host", "malformed"]


def _distinct_lines(spark, folder):
    rows = spark.read.parquet(f"{folder}/staged_lines.parquet").collect()
    seen = {}
    for r in rows:
        if r.line is not None and r.line.strip():
            seen[(r.file_path, r.line_no)] = r.line
    return seen


def test_staged_lines_match_python(spark, tables_dir):
    lines = _distinct_lines(spark, tables_dir)
    want = Counter(
        (fp, no, *[brute.decode_line(line)[f] for f in FIELDS]) for (fp, no), line in lines.items()
    )
    got = q.staged_records(spark, tables_dir).select("file_path", "line_no", *FIELDS)
    assert_same(rows_of(got), want)


def test_strictness_of_json_lines(spark):
    # made-up lines for the test, one per kind of damage
    cases = [
        ('{"message": "x"}', False),
        ('  {"message": "x"}  ', False),
        ('{"message": "x"} trailing', True),
        ('{"message": "x"}}', True),
        ('{"message": "x"}, "k": 1', True),
        ('{"message": "x"}] x', True),
        ('{"message": "x"}{"message": "y"}', True),
        ('{"message": "x"', True),
        ("42", True),
        ("null", True),
        ('"text"', True),
        ("[1, 2]", True),
        ("{'message': 'x'}", True),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "line string")
    got = jsonl.decode_lines(df).select("malformed").collect()
    assert [r.malformed for r in got] == [bad for _, bad in cases]
    assert [brute.decode_line(c)["malformed"] for c, _ in cases] == [bad for _, bad in cases]


def _python_payload_rows(body):
    if body is None:
        return []
    try:
        value = json.loads(body)
    except ValueError:
        value = None
        ok = False
    else:
        ok = True
    if ok and isinstance(value, dict):
        return [{**brute.decode_object(value), "malformed": False}]
    if ok and isinstance(value, list):
        out = []
        for element in value:
            if isinstance(element, dict):
                out.append({**brute.decode_object(element), "malformed": False})
            else:
                text = "null" if element is None else (element if isinstance(element, str) else json.dumps(element))
                out.append({"ts_text": None, "level": None, "source": None, "event_id": None,
                            "message": text, "host": None, "malformed": True})
        return out
    return [{"ts_text": None, "level": None, "source": None, "event_id": None,
             "message": body, "host": None, "malformed": True}]


def test_payloads_match_python(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/payloads.parquet").collect()
    want = Counter()
    for r in rows:
        for i, rec in enumerate(_python_payload_rows(r.body)):
            want[(r.payload_id, i, *[rec[f] for f in FIELDS])] += 1
    got = q.payload_records(spark, tables_dir).select("payload_id", "element_no", *FIELDS)
    assert_same(rows_of(got), want)


def test_staging_round_trip_keeps_records(spark, tables_dir):
    records = q.crash_log_collection(spark, tables_dir).select(
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss").alias("ts_text"),
        "level", "source", "event_id", "message", "host",
    )
    back = q.staging_round_trip(spark, tables_dir).drop("line")
    assert_same(rows_of(back), rows_of(records))
