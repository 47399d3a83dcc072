"""Explicit schemas of every table the jobs read or write.

Reading with a fixed schema keeps a job's plan stable whatever the files hold
and lets Spark skip schema inference over the whole input.
"""

from pyspark.sql import types as T

RAW_EVENTS = T.StructType(
    [
        T.StructField("record_no", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("time_generated", T.TimestampType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.IntegerType()),
        T.StructField("formatted_message", T.StringType()),
        T.StructField("string_inserts", T.ArrayType(T.StringType())),
    ]
)

STAGED_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

STORED_LOGS = T.StructType(
    [
        T.StructField("log_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("level", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("host", T.StringType()),
    ]
)

ANOMALY_RECORDS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("log_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("level", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("cluster_id", T.LongType()),
        T.StructField("is_root_cause", T.BooleanType()),
        T.StructField("analysed_at", T.TimestampType()),
    ]
)

# The fields of one staged log record; the JSON key of `ts_text` is "@timestamp".
LOG_RECORD_JSON = T.StructType(
    [
        T.StructField("@timestamp", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("host", T.StringType()),
    ]
)

# Rows of a staging file or payload after decoding, before enrichment.
PARSED_FIELDS = ["ts_text", "level", "source", "event_id", "message", "host"]

ENRICHED_FIELDS = [
    "ts",
    "level",
    "source",
    "event_id",
    "message",
    "host",
    "severity",
    "tags",
]

STORE_COLUMNS = ["log_id", "ts", "level", "source", "event_id", "message", "host"]

SUMMARY = T.StructType(
    [
        T.StructField("root_cause_cluster", T.LongType()),
        T.StructField("anomaly_count", T.LongType()),
        T.StructField("cluster_size", T.LongType()),
        T.StructField("sample_messages", T.ArrayType(T.StringType())),
        T.StructField("log_levels", T.MapType(T.StringType(), T.LongType())),
    ]
)
