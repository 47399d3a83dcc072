"""The same results as some jobs in ``queries``, stated as DuckDB SQL.

Each constant computes what the job of the same subject returns, over the
tables registered as views under their names, with the run time fixed at
``RUN_TIME`` of ``queries``. They serve as independent checks of the Spark jobs.
"""

_SHUTDOWN_IDS = "(41, 6008, 1074, 6006)"
_AS_OF = "TIMESTAMPTZ '2026-02-16 00:00:00+00'"

_LEVEL = """CASE WHEN event_id IN (41, 6008, 1001, 7034, 7031, 55, 29) THEN 'ERROR'
         WHEN event_id IN (6006, 1014, 10010, 10016) THEN 'WARN'
         WHEN event_type = 1 THEN 'ERROR'
         WHEN event_type = 2 THEN 'WARN'
         WHEN event_type = 4 THEN 'INFO'
         WHEN event_type = 8 THEN 'DEBUG'
         WHEN event_type = 16 THEN 'CRITICAL'
         ELSE 'INFO' END"""

SHUTDOWN_EVENTS_SQL = f"SELECT * FROM raw_events WHERE event_id IN {_SHUTDOWN_IDS}"

EVENT_LEVELS_SQL = f"""
SELECT event_id, event_type, {_LEVEL} AS level
FROM (SELECT DISTINCT event_id, event_type FROM raw_events) AS pairs
"""

EVENT_DESCRIPTIONS_SQL = """
SELECT event_id,
       CASE event_id
         WHEN 41 THEN 'Kernel-Power: System rebooted without clean shutdown (crash/power loss)'
         WHEN 6008 THEN 'EventLog: Previous shutdown was unexpected'
         WHEN 6006 THEN 'EventLog: Clean system shutdown'
         WHEN 1074 THEN 'User or application initiated shutdown or restart'
         WHEN 6005 THEN 'EventLog service started - system boot'
         WHEN 7034 THEN 'Service crashed unexpectedly'
         WHEN 7031 THEN 'Service terminated unexpectedly'
         WHEN 1001 THEN 'BugCheck: Windows stop error (BSOD)'
         WHEN 55 THEN 'NTFS: File system corruption detected'
         WHEN 29 THEN 'Driver error detected'
         WHEN 98 THEN 'Windows Update session started'
         WHEN 12 THEN 'Operating system started'
         WHEN 13 THEN 'Operating system shutdown'
       END AS description
FROM (SELECT DISTINCT event_id FROM raw_events) AS ids
"""

_ANCHORS = f"""
anchors AS (
  SELECT host, channel,
         coalesce(max(CASE WHEN event_id IN {_SHUTDOWN_IDS} THEN time_generated END),
                  {_AS_OF} - INTERVAL 1 HOUR) AS anchor_ts,
         max(CASE WHEN event_id IN {_SHUTDOWN_IDS} THEN time_generated END) IS NULL AS is_fallback
  FROM raw_events
  WHERE channel IN ('System', 'Application')
  GROUP BY host, channel
)"""

_WINDOWED = f"""{_ANCHORS},
windowed AS (
  SELECT e.*
  FROM raw_events AS e
  JOIN anchors AS a ON e.host = a.host AND e.channel = a.channel
  WHERE e.time_generated BETWEEN a.anchor_ts - INTERVAL 30 MINUTE AND a.anchor_ts
)"""

SHUTDOWN_ANCHORS_SQL = f"WITH {_ANCHORS} SELECT * FROM anchors"

PRE_SHUTDOWN_EVENTS_SQL = f"WITH {_WINDOWED} SELECT * FROM windowed"

CAPPED_COLLECTION_SQL = f"""
WITH {_WINDOWED},
ranked AS (
  SELECT *, CAST(row_number() OVER (
           PARTITION BY host
           ORDER BY CASE WHEN channel = 'System' THEN 0 ELSE 1 END,
                    time_generated DESC, record_no DESC, event_id ASC) AS INTEGER) AS position
  FROM windowed
)
SELECT * FROM ranked WHERE position <= 5000
"""

WINDOW_COUNTS_SQL = f"""
WITH {_WINDOWED},
counts AS (
  SELECT host, channel,
         count(*) AS n_events,
         count(*) FILTER (WHERE {_LEVEL} IN ('ERROR', 'CRITICAL')) AS n_errors
  FROM windowed
  GROUP BY host, channel
)
SELECT a.host, a.channel, a.anchor_ts, a.is_fallback,
       CAST(coalesce(c.n_events, 0) AS BIGINT) AS n_events,
       CAST(coalesce(c.n_errors, 0) AS BIGINT) AS n_errors
FROM anchors AS a LEFT JOIN counts AS c ON a.host = c.host AND a.channel = c.channel
"""

SYSTEM_CHANNEL_SQL = "SELECT * FROM raw_events WHERE channel = 'System'"

COLLECTED_CHANNELS_SQL = "SELECT * FROM raw_events WHERE channel IN ('System', 'Application')"

STORE_SCAN_SQL = """
SELECT log_id, ts, level, source, event_id, message, host,
       CAST(timezone('UTC', ts) AS DATE) AS log_date
FROM stored_logs
"""

STORE_RANGE_SQL = f"""
SELECT * FROM ({STORE_SCAN_SQL}) AS s
WHERE log_date BETWEEN DATE '2026-02-10' AND DATE '2026-02-12'
"""

ANOMALY_UPSERT_SQL = """
SELECT r.run_id, r.log_id, r.ts, r.level, r.message, r.source, r.host,
       r.anomaly_score, r.cluster_id, r.is_root_cause, r.analysed_at
FROM anomaly_runs AS r
JOIN (SELECT run_id, max(analysed_at) AS latest FROM anomaly_runs GROUP BY run_id) AS l
  ON r.run_id = l.run_id AND r.analysed_at = l.latest
"""

NEWEST_LOGS_SQL = """
SELECT log_id, CAST(rank AS INTEGER) AS rank, ts, level, source, event_id, message, host
FROM (
  SELECT *, row_number() OVER (ORDER BY ts DESC, log_id ASC) AS rank FROM stored_logs
) AS ranked
WHERE rank <= 1000
"""

ANALYSIS_ROWS_SQL = """
SELECT log_id, ts,
       coalesce(upper(level), 'INFO') AS level,
       coalesce(message, '') AS message,
       coalesce(source, 'unknown') AS source,
       coalesce(host, 'unknown') AS host
FROM stored_logs
"""
