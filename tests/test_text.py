"""Template extraction against hand-worked cases and a Python version over whole tables."""

import json

import brute
from pyspark.sql import functions as F

from crashsift.functions import text as tx
from crashsift.plans import queries as q

# Message -> expected template.
TEMPLATE_CASES = json.loads(
    r"""[
  ["Connection from 10.0.0.12 failed after 3 retries", "connection from failed after retries"],
  ["CLSID {D63B10C5-BB46-4990-A94F-E40B9D520160} denied", "clsid denied"],
  ["open /var/log/app-1.log failed", "open failed"],
  ["Disk I/O error", "disk i error"],
  ["C:\\Windows\\System32\\svc.exe", "c:\\windows\\system32\\svc.exe"],
  ["id deadbeef01 lost", "id lost"],
  ["id DEADBEEF01 lost", "id deadbeef01 lost"],
  ["code 0x80070005", "code 0x80070005"],
  ["took 3.14 s or 250ms", "took . s or 250ms"],
  ["blk_123 blk_-456 src: /10.0.0.1:50010", "blk_123 blk_- src: / :"],
  ["999.999.999.999", "empty message"],
  ["", "empty message"],
  [null, "empty message"],
  ["\tA\r\n B ", "a b"],
  ["open /tmp/café now", "open now"],
  ["a\u00a0b \u0663", "a b"]
]"""
)


def test_template_cases(spark):
    df = spark.createDataFrame(TEMPLATE_CASES, "message string, want string")
    rows = df.select("want", tx.normalize_message("message").alias("got")).collect()
    assert [r.got for r in rows] == [r.want for r in rows]


def test_every_kind_of_space_collapses_and_trims(spark):
    # made-up texts: each space character of Python alone, doubled, beside a plain space, and at both ends
    spaces = [c for c in map(chr, range(0x11000)) if c.isspace()]
    texts = ["a" + run + "b" for c in spaces for run in (c, c + c, c + " ", " " + c, f" {c} ")]
    texts += [c + "a  b" + c + " " for c in spaces] + ["".join(spaces), " ", "", None, "a\u200bb", "\u180ea"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", tx.canonical_text("t").alias("one"), tx.strip_blank_ends("t").alias("ends"))
    for r in rows.collect():
        assert r.one == (" ".join((r.t or "").split()) or "empty message") and r.ends == (r.t and r.t.strip())


def test_single_spaces_are_left_alone(spark):
    # they are most of a message's whitespace, and replacing each by a space would only cost time
    found = spark.createDataFrame([("a b c",), ("a b  c",), ("a\tb c",)], "t string").select(F.col("t").rlike(tx.UNEVEN_SPACE)).collect()
    assert [r[0] for r in found] == [False, True, True]


def test_keyword_tags(spark):
    cases = [
        ("Kernel PANIC", True, True),
        ("connection refused", True, False),
        ("meeting room", False, True),
        ("no errors", True, False),
        ("failure", False, False),
        ("timed out", False, False),
        (None, False, False),
    ]
    df = spark.createDataFrame(cases, "m string, s boolean, c boolean")
    got = df.select(tx.is_suspicious("m").alias("s"), tx.is_critical_event("m").alias("c")).collect()
    assert [(r.s, r.c) for r in got] == [(s, c) for _, s, c in cases]


def _compare(spark, tables_dir, job, python_fn):
    got = {r.log_id: r[1] for r in job(spark, tables_dir).collect()}
    messages = spark.read.parquet(f"{tables_dir}/stored_logs.parquet").select("log_id", "message").collect()
    want = {r.log_id: python_fn(r.message) for r in messages}
    diff = [(k, want[k], got.get(k)) for k in want if want[k] != got.get(k)]
    assert len(got) == len(want)
    assert diff == []


def test_strip_steps_match_python(spark, tables_dir):
    _compare(spark, tables_dir, q.messages_without_guids, lambda m: brute.strip(brute.GUID, m))
    _compare(spark, tables_dir, q.messages_without_ipv4, lambda m: brute.strip(brute.IPV4, m))
    _compare(spark, tables_dir, q.messages_without_paths, lambda m: brute.strip(brute.PATH, m))
    _compare(spark, tables_dir, q.messages_without_hex_ids, lambda m: brute.strip(brute.HEX_ID, m))
    _compare(spark, tables_dir, q.messages_without_numbers, lambda m: brute.strip(brute.NUMBER, m))


def test_canonical_messages_match_python(spark, tables_dir):
    _compare(spark, tables_dir, q.canonical_messages, brute.canonical)


def test_templates_stay_in_codegen(spark, small_dir):
    plan = q.message_templates(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan
