"""What the anomaly store and the staging folder replace."""

import datetime as dt
import os
import tempfile

from crashsift import schemas
from crashsift.sources import jsonl


def _records(spark, rows):
    return spark.createDataFrame(rows, schemas.ANOMALY_RECORDS)


def _row(run, log, at, score=-0.1):
    return (run, log, dt.datetime(2026, 2, 1), "ERROR", "m", "s", "h", score, 0, True, at)


def _stored(spark, target):
    """What a plain reader of the folder finds."""
    return sorted((r.run_id, r.log_id, r.cluster_id) for r in spark.read.parquet(target).collect())


def test_a_collection_replaces_the_one_before(spark):
    staging = tempfile.mkdtemp(prefix="staging-")
    # made-up events for the test
    schema = "host string, channel string, record_no bigint, ts timestamp, level string, source string, event_id bigint, message string"
    event = lambda message: spark.createDataFrame([("h", "System", 1, dt.datetime(2026, 2, 1, 10, 0), "ERROR", "windows/System", 41, message)], schema)
    seen = []
    for message in ("first", "café é"):
        folder = jsonl.jsonl_write(event(message), staging)
        assert [r.message for r in spark.read.option("recursiveFileLookup", "true").json(staging).collect()] == [message]
        stream = spark.readStream.option("recursiveFileLookup", "true").text(staging)
        query = stream.writeStream.foreachBatch(lambda batch, _: seen.extend(r.value for r in batch.collect()))
        query.option("checkpointLocation", f"{staging}-checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert len(seen) == 2 and "café é" in seen[1]
    back = jsonl.read_jsonl_lines(spark, folder).collect()
    assert [(r.ts_text, r.message, r.event_id) for r in back] == [("2026-02-01T10:00:00", "café é", 41)]
    assert jsonl.jsonl_write(event("").where("false"), staging) is None
    assert spark.read.option("recursiveFileLookup", "true").json(staging).count() == 1
