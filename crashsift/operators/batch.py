"""The analysis batch: stored logs shaped for analysis and reduced to weighted templates.

Everything after template extraction depends only on ``clean_message``, and
logs repeat heavily, so model steps run once per distinct template with its
row count as a weight, and results are joined back to rows at the end.

Row order, wherever "first" is used, is ``ts`` descending then ``log_id`` ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashsift.functions.text import normalize_message
from crashsift.operators.ordering import with_global_index
from crashsift.session import spread

# Logs per analysis in the original polling job; pass limit=None for the whole store.
BATCH_SIZE = 1000


def row_order() -> list[Column]:
    """Newest first; equal times by log_id ascending."""
    return [F.col("ts").desc(), F.col("log_id").asc()]


def latest_logs(stored_logs: DataFrame, limit: int | None = BATCH_SIZE) -> DataFrame:
    """The newest ``limit`` logs with their 1-based ``rank`` in row order; all logs for ``None``.

    A bounded limit is a top-k (each task keeps its own top ``limit`` rows); the
    whole-store ranking is numbered without funnelling rows through one task.
    """
    if limit is not None:
        top = stored_logs.orderBy(*row_order()).limit(int(limit))
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*row_order())))
    else:
        ranked = with_global_index(stored_logs, row_order(), "rank").withColumn(
            "rank", (F.col("rank") + 1).cast("int")
        )
    cols = [c for c in stored_logs.columns if c != "log_id"]
    return ranked.select("log_id", F.col("rank").cast("int").alias("rank"), *cols)


def log_defaults(stored_logs: DataFrame) -> DataFrame:
    """Analysis columns with defaults: level upper-cased or INFO, message '', source and host 'unknown'."""
    return stored_logs.select(
        "log_id",
        "ts",
        F.coalesce(F.upper("level"), F.lit("INFO")).alias("level"),
        F.coalesce(F.col("message"), F.lit("")).alias("message"),
        F.coalesce(F.col("source"), F.lit("unknown")).alias("source"),
        F.coalesce(F.col("host"), F.lit("unknown")).alias("host"),
    )


def with_templates(batch: DataFrame, message: str = "message") -> DataFrame:
    """Add ``clean_message``, the template of each row's message."""
    return batch.withColumn("clean_message", normalize_message(F.col(message)))


def analysis_batch(stored_logs: DataFrame, limit: int | None = None) -> DataFrame:
    """Stored logs as analysis rows with templates: the newest ``limit`` or, for ``None``, all."""
    source = stored_logs if limit is None else latest_logs(stored_logs, limit).drop("rank")
    return with_templates(log_defaults(spread(source)))


def template_weights(batch: DataFrame) -> DataFrame:
    """One row per template: its row count ``weight`` and its first row's ``log_id`` and ``ts``.

    The first row is the one with the greatest ``ts``, then the smallest
    ``log_id``; ``min_by`` over that ordering key aggregates partially on the
    map side, so a template holding a third of all rows is cheap.
    """
    first_key = F.struct((-F.unix_micros("ts")).alias("t"), F.col("log_id").alias("id"))
    return batch.groupBy("clean_message").agg(
        F.count(F.lit(1)).alias("weight"),
        F.min_by(F.struct("log_id", "ts"), first_key).alias("_first"),
    ).select(
        "clean_message",
        "weight",
        F.col("_first.log_id").alias("first_log_id"),
        F.col("_first.ts").alias("first_ts"),
    )


def attach_results(batch: DataFrame, per_template: DataFrame, on: str = "clean_message") -> DataFrame:
    """Attach per-template results to every batch row; equal templates get equal results.

    An inner equi-join against one row per template, so rows are neither lost
    nor multiplied. Adaptive execution broadcasts the template side when small
    and splits a dominant template's partition otherwise.
    """
    return batch.join(per_template, on, "inner")
