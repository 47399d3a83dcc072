"""Ready-to-run jobs over a folder of tables, one function per job.

Each function takes a session and the folder holding ``raw_events``,
``staged_lines``, ``payloads``, ``stored_logs`` and ``anomaly_runs`` as
Parquet, runs one job over the whole tables and returns its result. Jobs that
write (staging files, the log store, the anomaly store) write into a new
folder under the session's shared checkpoint folder and return what they read
back.

``RUN_TIME`` is the "now" of a run when none is given: the end of the period
the tables cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashsift import schemas
from crashsift.functions import events as ev
from crashsift.functions import text as tx
from crashsift.operators import batch as batch_ops
from crashsift.operators import bursts, collect, crashes, features, history, mining, sessions, thresholds
from crashsift.plans import analysis, scoring
from crashsift.session import checkpoint_root, fresh_folder, spread, use_utc, utc_instant
from crashsift.sources import jsonl, payloads, tables

RUN_TIME = "2026-02-16T00:00:00"
# Period read by the date-bounded store scan.
RANGE_FROM = "2026-02-10"
RANGE_TO = "2026-02-12"
# Logs from this time on are scored by a model of the earlier ones.
NEW_LOGS_FROM = "2026-02-09T00:00:00"


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, folder, name)


# ---------------------------------------------------------------- collection


def shutdown_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of any channel that mark a shutdown or crash."""
    return collect.shutdown_filter(_read(spark, folder, "raw_events"))


def event_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The level of each distinct (event_id, event_type) pair present."""
    raw = _read(spark, folder, "raw_events")
    pairs = raw.select("event_id", "event_type").distinct()
    return pairs.select("event_id", "event_type", ev.event_level().alias("level"))


def event_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message chosen for every event."""
    raw = _read(spark, folder, "raw_events")
    return raw.select(
        "host", "channel", "record_no", "time_generated", "event_id",
        ev.event_message().alias("message"),
    )


def event_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue description of each distinct event ID present (null when unknown)."""
    raw = _read(spark, folder, "raw_events")
    ids = raw.select("event_id").distinct()
    return ids.select("event_id", ev.event_description().alias("description"))


def event_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every System and Application event shaped as a staged log record."""
    raw = _read(spark, folder, "raw_events")
    return collect.event_to_log(tables.channel_union(raw))


def shutdown_anchors(spark: SparkSession, folder: str, as_of=RUN_TIME) -> DataFrame:
    """The collection anchor of every (host, channel)."""
    return collect.last_shutdown(_read(spark, folder, "raw_events"), as_of)


def pre_shutdown_events(spark: SparkSession, folder: str, as_of=RUN_TIME) -> DataFrame:
    """Events in the 30 minutes up to their own channel's anchor."""
    raw = _read(spark, folder, "raw_events")
    return collect.pre_shutdown_window(raw, collect.last_shutdown(raw, as_of))


def capped_collection(spark: SparkSession, folder: str, as_of=RUN_TIME) -> DataFrame:
    """Windowed events kept by the per-host cap, with their position."""
    raw = _read(spark, folder, "raw_events")
    windowed = collect.pre_shutdown_window(raw, collect.last_shutdown(raw, as_of))
    return collect.collection_cap(windowed).withColumn("position", F.col("position").cast("int"))


def window_counts(spark: SparkSession, folder: str, as_of=RUN_TIME) -> DataFrame:
    """Anchor, fallback flag and event / error counts of each (host, channel) window."""
    return collect.shutdown_window_counts(_read(spark, folder, "raw_events"), as_of)


def _collected(spark: SparkSession, folder: str, as_of) -> DataFrame:
    """The collected records, computed once for all who read them."""
    checkpoint_root(spark)
    return collect.collect_crash_logs(_read(spark, folder, "raw_events"), as_of).checkpoint(eager=True)


def crash_log_collection(spark: SparkSession, folder: str, as_of=RUN_TIME) -> DataFrame:
    """Collect pre-shutdown records of every host and replace a staging folder with them."""
    records = _collected(spark, folder, as_of)
    jsonl.jsonl_write(records, fresh_folder(spark, "staging"))
    return records


def staging_round_trip(spark: SparkSession, folder: str, as_of=RUN_TIME) -> DataFrame:
    """Write the collected records as JSON lines and read the lines back."""
    records = _collected(spark, folder, as_of)
    staging = fresh_folder(spark, "staging")
    if jsonl.jsonl_write(records, staging) is None:
        return spark.createDataFrame(
            [], "line string, ts_text string, level string, source string, event_id bigint, "
            "message string, host string"
        )
    return jsonl.read_jsonl_lines(spark, f"{staging}/*").drop("malformed")


def pre_shutdown_template_counts(spark: SparkSession, folder: str, as_of=RUN_TIME) -> DataFrame:
    """Most common message templates in each host's collected pre-shutdown window."""
    records = collect.collect_crash_logs(_read(spark, folder, "raw_events"), as_of)
    counts = (
        records.select("host", tx.normalize_message("message").alias("clean_message"))
        .groupBy("host", "clean_message")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
    w = Window.partitionBy("host").orderBy(F.col("n").desc(), F.col("clean_message").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def system_channel_events(spark: SparkSession, folder: str, channel: str = "System") -> DataFrame:
    """One channel's exported events."""
    return tables.event_channel_scan(_read(spark, folder, "raw_events"), channel)


def collected_channel_events(spark: SparkSession, folder: str) -> DataFrame:
    """The System and Application events together, duplicates kept."""
    return tables.channel_union(_read(spark, folder, "raw_events"))


# ------------------------------------------------------------------- ingest


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return jsonl.jsonl_scan(_read(spark, folder, "staged_lines"))


def staged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded staged lines, malformed ones marked."""
    return _staged(spark, folder)


def suspicious_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each staged line's message mentions a trouble keyword."""
    return _staged(spark, folder).select(
        "file_path", "line_no", tx.is_suspicious("message").alias("suspicious")
    )


def critical_event_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each staged line's message mentions a critical-failure keyword."""
    return _staged(spark, folder).select(
        "file_path", "line_no", tx.is_critical_event("message").alias("critical_event")
    )


def payload_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded pushed payloads, one row per object."""
    return payloads.json_payload_decode(_read(spark, folder, "payloads"))


# --------------------------------------------------------------- log store


# ---------------------------------------------------------------- analysis


def _batch(spark: SparkSession, folder: str) -> DataFrame:
    return batch_ops.analysis_batch(_read(spark, folder, "stored_logs"), None)


def newest_logs(spark: SparkSession, folder: str, limit: int = batch_ops.BATCH_SIZE) -> DataFrame:
    """The newest stored logs of one analysis, ranked."""
    return batch_ops.latest_logs(_read(spark, folder, "stored_logs"), limit)


def analysis_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored logs with analysis defaults applied."""
    return batch_ops.log_defaults(_read(spark, folder, "stored_logs"))


def _message_step(spark, folder, step, name="text"):
    rows = _read(spark, folder, "stored_logs")
    return rows.select("log_id", step(F.col("message")).alias(name))


def messages_without_guids(spark: SparkSession, folder: str) -> DataFrame:
    return _message_step(spark, folder, tx.strip_guids)


def messages_without_ipv4(spark: SparkSession, folder: str) -> DataFrame:
    return _message_step(spark, folder, tx.strip_ipv4)


def messages_without_paths(spark: SparkSession, folder: str) -> DataFrame:
    return _message_step(spark, folder, tx.strip_paths)


def messages_without_hex_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _message_step(spark, folder, tx.strip_hex_ids)


def messages_without_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return _message_step(spark, folder, tx.strip_numbers)


def canonical_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _message_step(spark, folder, tx.canonical_text)


def message_templates(spark: SparkSession, folder: str) -> DataFrame:
    """The template of every stored log's message (after analysis defaults)."""
    return _batch(spark, folder).select("log_id", "clean_message")


def batch_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct templates of the whole store with weights and first rows."""
    return batch_ops.template_weights(_batch(spark, folder))


def rows_with_template_results(spark: SparkSession, folder: str) -> DataFrame:
    """Template weights attached back to every batch row."""
    batch = analysis.persisted_batch(_read(spark, folder, "stored_logs"), None)
    per_template = batch_ops.template_weights(batch).select("clean_message", "weight", "first_log_id")
    return batch_ops.attach_results(batch.select("log_id", "clean_message"), per_template).select(
        "log_id", "clean_message", "weight", "first_log_id"
    )


def template_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every batch row's template."""
    return _batch(spark, folder).select("log_id", features.tokenize("clean_message").alias("tokens"))


def row_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram and bigram counts of every batch row."""
    return features.term_counts(features.with_terms(_batch(spark, folder).select("log_id", "clean_message")), "log_id")


def _vectors(spark: SparkSession, folder: str):
    batch = analysis.persisted_batch(_read(spark, folder, "stored_logs"), None)
    return batch, analysis.vectorize(batch)


def batch_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent terms of the store, indexed alphabetically."""
    _, vectors = _vectors(spark, folder)
    return vectors.vocabulary.select("term", "idx", "total")


def vocabulary_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and smoothed IDF of each vocabulary term."""
    _, vectors = _vectors(spark, folder)
    return vectors.vocabulary.select("term", "df", "idf")


def row_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The TF-IDF vector of every batch row."""
    batch, vectors = _vectors(spark, folder)
    return batch_ops.attach_results(
        batch.select("log_id", "clean_message"), vectors.templates.select("clean_message", "features")
    ).select("log_id", "features")


def detected_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch row with its shifted score and anomaly flag."""
    batch, vectors = _vectors(spark, folder)
    detection = analysis.detect(batch, vectors)
    per_template = detection.templates.select("clean_message", "raw_score", "anomaly_score", "anomaly")
    return batch_ops.attach_results(batch.select("log_id", "clean_message"), per_template)


def store_root_cause(spark: SparkSession, folder: str, as_of=RUN_TIME) -> DataFrame:
    """The one-row root-cause summary of an analysis of the whole store."""
    result = analysis.analyze_logs(_read(spark, folder, "stored_logs"), as_of, "store-analysis", limit=None)
    result.release()  # the summary comes from checkpointed clusters
    return result.summary


# ------------------------------------------------------------------ history


def crash_precursors(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often each message template appears before crashes than otherwise."""
    return history.crash_precursors(_read(spark, folder, "raw_events"))


def new_log_scores(spark: SparkSession, folder: str, since=NEW_LOGS_FROM) -> DataFrame:
    """Fit and store an anomaly model on the logs before ``since``, and score all later ones with it."""
    logs, model = _read(spark, folder, "stored_logs"), fresh_folder(spark, "anomaly-model")
    is_new = F.col("ts") >= utc_instant(since)
    scoring.save_model(spark, scoring.fit_model(logs.where(~is_new)), model)
    return scoring.score_logs(logs.where(is_new), scoring.load_model(spark, model))


def boot_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Store every event with the boot session it belongs to, and sum up each session."""
    target = fresh_folder(spark, "event-sessions")
    sessions.event_sessions(_read(spark, folder, "raw_events")).write.parquet(target)
    return sessions.boot_sessions(spark.read.parquet(target))


def similar_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """For every crash the earlier one, on any host, that had the most alike troubles before it."""
    return crashes.similar_crashes(_read(spark, folder, "raw_events"))


def failure_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Message templates by how much of the troubles before crashes leads back to them."""
    return crashes.failure_origins(_read(spark, folder, "raw_events"))


def event_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """For every host and message template the hours in which it flared up, if it did."""
    checkpoint_root(spark)
    events = spread(tables.channel_union(_read(spark, folder, "raw_events")))
    message = ev.event_message("formatted_message", "string_inserts", "event_id")
    return bursts.event_bursts(events.select("host", tx.normalize_message(message).alias("clean_message"), F.col("time_generated").alias("ts")), ["host", "clean_message"])


def learnt_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Templates learnt from the stored logs, with their reach."""
    return mining.mine_templates(_batch(spark, folder))
