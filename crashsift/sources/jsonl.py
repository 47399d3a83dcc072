"""JSON-lines staging files: decoding lines into log fields, and writing them.

A staged line is well-formed when it is exactly one JSON object. Spark's JSON
reader stops after the first value and ignores what follows, so a line is
also parsed wrapped as ``[line]`` and as ``{"v": line}``: both parse only when
nothing but one value is present (a tail that closes the array breaks the
object form and vice versa). Malformed lines are kept and marked.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashsift import schemas
from crashsift.functions.text import has_visible_text
from crashsift.session import publish, spread

# Strict JSON: no single-quoted strings.
JSON_OPTIONS = {"allowSingleQuotes": "false"}
_WRAPPED = T.StructType([T.StructField("v", T.StringType())])
_JSON_SPACE = r"^[ \t\r\n]*"


def single_json_value(text: Column) -> Column:
    """The raw JSON text of ``text`` when it holds exactly one JSON value, else null.

    JSON null yields null too, as does an empty string.
    """
    as_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", JSON_OPTIONS)
    as_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), _WRAPPED, JSON_OPTIONS)
    return F.when(F.size(as_array) == 1, as_object.getField("v"))


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object (surrounding JSON blanks allowed)."""
    return F.coalesce(
        text.rlike(_JSON_SPACE + r"\{") & single_json_value(text).isNotNull(), F.lit(False)
    )


def is_json_array(text: Column) -> Column:
    """True when the text is exactly one JSON array."""
    return F.coalesce(
        text.rlike(_JSON_SPACE + r"\[") & single_json_value(text).isNotNull(), F.lit(False)
    )


def log_record(json_text: Column) -> Column:
    """A JSON object as a struct with the keys of a log record."""
    return F.from_json(json_text, schemas.LOG_RECORD_JSON, JSON_OPTIONS)


def record_fields(rec: Column) -> dict[str, Column]:
    """The six fields of a ``log_record``: ts_text, level, source, event_id, message, host.

    Missing keys and JSON null give null; a non-string message keeps its JSON text.
    """
    json_keys = ["@timestamp", "level", "source", "event_id", "message", "host"]
    return {name: rec.getField(key) for name, key in zip(schemas.PARSED_FIELDS, json_keys)}


def decode_lines(lines: DataFrame, text_col: str = "line", keys: list[str] | None = None) -> DataFrame:
    """Decode one JSON-lines record per row; malformed rows keep the text as message.

    Output: ``keys`` + ts_text, level, source, event_id, message, host, malformed.
    """
    keys = keys or []
    text = F.col(text_col)
    # a step of its own, so that each line is parsed once and not once a field
    parsed = lines.select(
        *[F.col(k) for k in keys], text.alias("_text"), is_json_object(text).alias("_ok"), log_record(text).alias("_record")
    )
    out = [F.col(k) for k in keys]
    for name, field in record_fields(F.col("_record")).items():
        fallback = F.col("_text") if name == "message" else None
        out.append(F.when(F.col("_ok"), field).otherwise(fallback).alias(name))
    return parsed.select(*out, (~F.col("_ok")).alias("malformed"))


def jsonl_scan(staged_lines: DataFrame) -> DataFrame:
    """Decode staged lines into log fields, one row per distinct (file_path, line_no).

    Exact repeated rows (overlapping deliveries of the same line) count once;
    empty or all-blank lines are skipped. Malformed lines stay as rows with
    ``malformed`` true and the whole line as message.
    """
    lines = spread(staged_lines.select("file_path", "line_no", "line"))
    decoded = decode_lines(lines.where(has_visible_text(F.col("line"))), "line", ["file_path", "line_no"])
    return decoded.dropDuplicates(["file_path", "line_no"])


def log_record_json(records: DataFrame) -> DataFrame:
    """Shape collected records into the six JSON keys; ``@timestamp`` is naive UTC ISO text."""
    return records.select(
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss").alias("@timestamp"),
        "level",
        "source",
        "event_id",
        "message",
        "host",
    )


# Records per staging file: one host's collection is capped at this many.
RECORDS_PER_FILE = 5000


def jsonl_write(records: DataFrame, folder: str) -> str | None:
    """Replace the collection in ``folder`` with the records, as UTF-8 JSON lines.

    The lines lie in a new subfolder, ``collection-<time>-<id>``, one JSON object per line and at
    most ``RECORDS_PER_FILE`` lines per file. So a plain read of ``folder`` finds these records only,
    and a stream that watches it sees new files. Nothing is written, and nothing
    replaced, when there are no records. Returns the new subfolder, or None.
    """
    shaped = log_record_json(records)
    if shaped.isEmpty():
        return None
    name = f"collection-{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    written = f"{folder.rstrip('/')}/_written/{uuid.uuid4().hex}"
    (
        shaped.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .json(f"{written}/{name}")
    )
    publish(records.sparkSession, written, folder, lambda earlier: earlier.startswith("collection-"))
    return f"{folder.rstrip('/')}/{name}"


def read_jsonl_lines(spark, folder: str) -> DataFrame:
    """Read back a folder of JSON lines as text plus decoded fields."""
    lines = spark.read.text(folder).withColumnRenamed("value", "line")
    return decode_lines(lines, "line", ["line"])
