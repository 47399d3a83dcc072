"""Message text functions: template extraction and keyword tags.

Every function maps a string Column to a Column and compiles to JVM regular
expressions, so it stays inside whole-stage code generation.

Templates follow Python's Unicode regular-expression semantics: a word
character is a letter, a number or an underscore of any script, a digit is a
decimal digit of any script, and whitespace is the set ``str.isspace`` accepts.
Java's ``\\w``, ``\\d``, ``\\s`` and ``\\b`` differ from those (ASCII only by
default, marks and connectors included with ``(?U)``), so the classes are
spelled out below and word boundaries are written as look-arounds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: letters, numbers and underscore of any script.
WORD_CHARS = r"\p{L}\p{N}_"
# Decimal digits of any script.
DIGIT = r"\p{Nd}"
# The characters Python's str.isspace() accepts.
SPACE_CHARS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}"
)
# The same characters as plain text.
BLANKS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

_START = f"(?<![{WORD_CHARS}])"  # word boundary before a word character
_END = f"(?![{WORD_CHARS}])"  # word boundary after a word character
_HEX = "[0-9a-fA-F]"
_DIGIT_NEXT = f"(?={DIGIT})"  # looked for first, as looking behind every character costs far more

# The five variable parts blanked from a message, applied in this order:
# GUIDs (8-4-4-4-12 hex groups, either case, optional braces), IPv4-like
# addresses (no range check), slash paths, whole words of 8+ lower-case hex
# digits, and whole words made of digits.
GUID_PATTERN = rf"\{{?{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}\}}?"
IPV4_PATTERN = rf"{_DIGIT_NEXT}{_START}{DIGIT}{{1,3}}(?:\.{DIGIT}{{1,3}}){{3}}{_END}"
PATH_PATTERN = rf"/[{WORD_CHARS}/\-.]+"
HEX_ID_PATTERN = rf"{_START}[a-f0-9]{{8,}}{_END}"
NUMBER_PATTERN = rf"{_DIGIT_NEXT}{_START}{DIGIT}+{_END}"
# Whitespace that is not one plain space already. Most characters of a message are visible ASCII, which
# the first class of each pair rules out before the many ranges of the second are tried.
_SPACE = f"[[^!-~]&&[{SPACE_CHARS}]]"
UNEVEN_SPACE = f"[[^ -~]&&[{SPACE_CHARS}]]{_SPACE}*| {_SPACE}+"

# Text standing in for a message that is missing or reduces to nothing.
EMPTY_MESSAGE = "empty message"

# Keywords that mark a log as suspicious or as a critical event; matched as
# case-insensitive substrings with no word boundaries.
SUSPICIOUS_KEYWORDS = [
    "shutdown",
    "crash",
    "panic",
    "timeout",
    "connection refused",
    "failed",
    "error",
    "killed",
]
CRITICAL_EVENT_KEYWORDS = ["kernel panic", "out of memory", "oom", "segfault", "stack trace"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_guids(message) -> Column:
    """Replace each GUID by one space."""
    return F.regexp_replace(_col(message), GUID_PATTERN, " ")


def strip_ipv4(message) -> Column:
    """Replace each IPv4-like address by one space."""
    return F.regexp_replace(_col(message), IPV4_PATTERN, " ")


def strip_paths(message) -> Column:
    """Replace each slash path by one space; backslash paths are kept."""
    return F.regexp_replace(_col(message), PATH_PATTERN, " ")


def strip_hex_ids(message) -> Column:
    """Replace each whole word of eight or more lower-case hex digits by one space."""
    return F.regexp_replace(_col(message), HEX_ID_PATTERN, " ")


def strip_numbers(message) -> Column:
    """Replace each whole word made only of digits by one space."""
    return F.regexp_replace(_col(message), NUMBER_PATTERN, " ")


def canonical_text(message) -> Column:
    """Lower-case, collapse whitespace runs to one space and trim.

    A null message, or one that is empty afterwards, becomes ``empty message``.
    """
    collapsed = F.regexp_replace(F.lower(_col(message)), UNEVEN_SPACE, " ")
    trimmed = F.btrim(collapsed, F.lit(" "))
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit(EMPTY_MESSAGE))


def normalize_message(message) -> Column:
    """The template of a message: variable parts blanked, then canonical text.

    The order matters: hex removal runs before lower-casing, so upper-case hex
    survives as lower-case text, and the function is not idempotent.
    """
    text = _col(message)
    for step in (strip_guids, strip_ipv4, strip_paths, strip_hex_ids, strip_numbers):
        text = step(text)
    return canonical_text(text)


def keyword_pattern(keywords: list[str]) -> str:
    """A case-insensitive regular expression matching any keyword as a substring."""
    return "(?i)(?:" + "|".join(re.escape(k) for k in keywords) + ")"


def mentions_any(message, keywords: list[str]) -> Column:
    """True when the message contains any keyword, ignoring case; false for null."""
    return F.coalesce(_col(message).rlike(keyword_pattern(keywords)), F.lit(False))


def is_suspicious(message, keywords: list[str] | None = None) -> Column:
    return mentions_any(message, keywords or SUSPICIOUS_KEYWORDS)


def is_critical_event(message, keywords: list[str] | None = None) -> Column:
    return mentions_any(message, keywords or CRITICAL_EVENT_KEYWORDS)


def strip_blank_ends(text) -> Column:
    """Remove whitespace (Python's definition) from both ends of the text."""
    return F.btrim(_col(text), F.lit(BLANKS))


def has_visible_text(text) -> Column:
    """True when the text holds any character that is not whitespace."""
    return F.coalesce(_col(text).rlike(f"[^{SPACE_CHARS}]"), F.lit(False))
