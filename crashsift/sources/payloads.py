"""JSON bodies pushed over HTTP, decoded into log rows.

A body holding one JSON object gives one row; a JSON array gives one row per
element. Anything else (truncated text, a scalar, JSON null, an element that
is not an object) gives a row marked malformed that keeps the text as message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.session import spread
from crashsift.sources.jsonl import JSON_OPTIONS, is_json_array, is_json_object, log_record, record_fields


def json_payload_decode(payloads: DataFrame) -> DataFrame:
    """Decode bodies into (payload_id, element_no, parsed fields, malformed).

    An empty array or a null body gives no row. Each body is parsed
    independently, so the work is a narrow, per-row projection plus an explode.
    """
    body = F.col("body")
    elements = F.from_json(body, "array<string>", JSON_OPTIONS)

    # as text, a string element that holds JSON looks like an object
    kinds = F.transform(F.from_json(body, "array<variant>", JSON_OPTIONS), lambda v: F.schema_of_variant(v))

    def item(text, bad):
        return F.struct(text.alias("text"), bad.alias("bad"))

    def is_text(i):
        return F.coalesce(F.get(kinds, i) == "STRING", F.lit(False))

    items = (
        F.when(is_json_array(body), F.transform(elements, lambda e, i: item(e, is_text(i))))
        .when(is_json_object(body), F.array(item(body, F.lit(False))))
        .otherwise(F.array(item(body, F.lit(True))))
    )
    exploded = spread(payloads).where(body.isNotNull()).select(
        "payload_id", F.posexplode(items).alias("element_no", "item")
    )
    text = F.col("item.text")
    element_ok = ~F.col("item.bad") & text.isNotNull() & is_json_object(text)
    out = [F.col("payload_id"), F.col("element_no").cast("int").alias("element_no")]
    for name, field in record_fields(log_record(text)).items():
        # a JSON null element has no text of its own
        fallback = F.coalesce(text, F.lit("null")) if name == "message" else None
        out.append(F.when(element_ok, field).otherwise(fallback).alias(name))
    out.append((~element_ok).alias("malformed"))
    return exploded.select(*out)
