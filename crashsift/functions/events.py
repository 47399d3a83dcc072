"""Column functions over exported OS events: shutdown codes, levels and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashsift.functions.text import has_visible_text, strip_blank_ends

# Event IDs that mark a shutdown or crash and anchor the collection window:
# 41 unexpected shutdown, 6008 dirty shutdown, 1074 initiated shutdown, 6006 clean shutdown.
SHUTDOWN_EVENT_IDS = [41, 6008, 1074, 6006]

# Event IDs read as errors whatever their event type.
ERROR_EVENT_IDS = [41, 6008, 1001, 7034, 7031, 55, 29]
# Event IDs read as warnings whatever their event type.
WARN_EVENT_IDS = [6006, 1014, 10010, 10016]
# Level of each event type: 1 error, 2 warning, 4 information, 8 audit success, 16 audit failure.
EVENT_TYPE_LEVELS = {1: "ERROR", 2: "WARN", 4: "INFO", 8: "DEBUG", 16: "CRITICAL"}

# Descriptions of well-known event IDs, used when an event has no text.
EVENT_DESCRIPTIONS = {
    41: "Kernel-Power: System rebooted without clean shutdown (crash/power loss)",
    6008: "EventLog: Previous shutdown was unexpected",
    6006: "EventLog: Clean system shutdown",
    1074: "User or application initiated shutdown or restart",
    6005: "EventLog service started - system boot",
    7034: "Service crashed unexpectedly",
    7031: "Service terminated unexpectedly",
    1001: "BugCheck: Windows stop error (BSOD)",
    55: "NTFS: File system corruption detected",
    29: "Driver error detected",
    98: "Windows Update session started",
    12: "Operating system started",
    13: "Operating system shutdown",
}

# Channels the collector reads; others, such as Security, are ignored.
COLLECTED_CHANNELS = ["System", "Application"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_shutdown(event_id="event_id", ids: list[int] | None = None) -> Column:
    """True for shutdown or crash codes, compared as given (qualifier bits are not masked)."""
    return _col(event_id).isin(ids or SHUTDOWN_EVENT_IDS)


def event_level(event_type="event_type", event_id="event_id") -> Column:
    """Level of an event: from its ID when the ID is known, else from its type, else INFO."""
    eid, etype = _col(event_id), _col(event_type)
    level = F.when(eid.isin(ERROR_EVENT_IDS), F.lit("ERROR")).when(
        eid.isin(WARN_EVENT_IDS), F.lit("WARN")
    )
    for code, name in EVENT_TYPE_LEVELS.items():
        level = level.when(etype == F.lit(code), F.lit(name))
    return level.otherwise(F.lit("INFO"))


def event_description(event_id="event_id") -> Column:
    """The catalogue description of an event ID, or null for an unknown ID."""
    eid = _col(event_id)
    expr = None
    for code, text in EVENT_DESCRIPTIONS.items():
        expr = (F.when if expr is None else expr.when)(eid == F.lit(code), F.lit(text))
    return expr


def event_message(
    formatted_message="formatted_message",
    string_inserts="string_inserts",
    event_id="event_id",
) -> Column:
    """The message of an event; the first usable value wins.

    1. Formatted text with any visible character: blanks stripped from both
       ends, each line feed turned into a space (carriage returns stay).
    2. A non-empty insert list joined with `` | ``; a null element prints as ``None``.
    3. The catalogue description of the event ID.
    4. ``Windows Event ID <id>``.
    """
    text = _col(formatted_message)
    inserts = _col(string_inserts)
    eid = _col(event_id)
    from_text = F.replace(strip_blank_ends(text), F.lit("\n"), F.lit(" "))
    return (
        F.when(has_visible_text(text), from_text)
        .when(F.size(inserts) > 0, F.array_join(inserts, " | ", "None"))
        .otherwise(
            F.coalesce(
                event_description(eid),
                F.concat(F.lit("Windows Event ID "), eid.cast("string")),
            )
        )
    )


def severity(level="level") -> Column:
    """Numeric severity of an upper-cased level: CRITICAL 5, ERROR 4, WARN/WARNING 3, INFO 2, else 1."""
    lv = _col(level)
    return (
        F.when(lv == "CRITICAL", F.lit(5))
        .when(lv == "ERROR", F.lit(4))
        .when(lv.isin("WARN", "WARNING"), F.lit(3))
        .when(lv == "INFO", F.lit(2))
        .otherwise(F.lit(1))
    )
