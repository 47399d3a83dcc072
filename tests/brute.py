"""Small, slow, obviously-correct Python versions of the jobs, used to check the Spark ones."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from datetime import datetime, timezone

import numpy as np

GUID = re.compile(r"\{?[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\}?", re.IGNORECASE)
IPV4 = re.compile(r"\b\d{1,3}(\.\d{1,3}){3}\b")
PATH = re.compile(r"/[\w/\-.]+")
HEX_ID = re.compile(r"\b[a-f0-9]{8,}\b")
NUMBER = re.compile(r"\b\d+\b")
TOKEN = re.compile(r"\b\w\w+\b")


def strip(pattern, message):
    return None if message is None else pattern.sub(" ", message)


def canonical(message):
    if message is None:
        return "empty message"
    text = re.sub(r"\s+", " ", message.lower()).strip()
    return text or "empty message"


def tokens(clean, stop_words):
    return [t for t in TOKEN.findall(clean) if t not in stop_words]


def terms(toks):
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def tfidf(cleans, stop_words, max_features=100):
    """(vocabulary terms in index order, idf list, one vector per input row)."""
    row_terms = [Counter(terms(tokens(c, stop_words))) for c in cleans]
    total = Counter()
    df = Counter()
    for tc in row_terms:
        total.update(tc)
        df.update(tc.keys())
    kept = sorted(total, key=lambda t: (-total[t], t))[:max_features]
    vocab = sorted(kept)
    n = len(cleans)
    idf = [math.log((1 + n) / (1 + df[t])) + 1 for t in vocab]
    vectors = []
    for tc in row_terms:
        v = np.array([tc.get(t, 0) * w for t, w in zip(vocab, idf)], dtype=float)
        norm = np.sqrt((v * v).sum())
        vectors.append(v / norm if norm > 0 else v)
    return vocab, idf, vectors


def standardize(x: np.ndarray) -> np.ndarray:
    mean = x.mean(axis=0)
    sd = x.std(axis=0)
    const = x.min(axis=0) == x.max(axis=0)
    scale = np.where(const | (sd == 0), 1.0, sd)
    out = (x - mean) / scale
    out[:, const] = 0.0
    return out


def dbscan(x: np.ndarray, eps: float, min_samples: int) -> list[int]:
    """Labels in row order; clusters numbered by their first core row."""
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)) if n else np.zeros((0, 0))
    near = d <= eps
    core = near.sum(axis=1) >= min_samples
    labels = [-1] * n
    cluster = 0
    for i in range(n):
        if not core[i] or labels[i] != -1:
            continue
        labels[i] = cluster
        stack = [i]
        while stack:
            p = stack.pop()
            for q in np.flatnonzero(near[p]):
                if labels[q] == -1:
                    labels[q] = cluster
                    if core[q]:
                        stack.append(q)
        cluster += 1
    return labels


# ------------------------------------------------------------------ staging

RECORD_KEYS = ["@timestamp", "level", "source", "event_id", "message", "host"]


def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def decode_object(obj):
    event_id = obj.get("event_id")
    if not isinstance(event_id, int) or isinstance(event_id, bool):
        event_id = None
    return {
        "ts_text": _text(obj.get("@timestamp")),
        "level": _text(obj.get("level")),
        "source": _text(obj.get("source")),
        "event_id": event_id,
        "message": _text(obj.get("message")),
        "host": _text(obj.get("host")),
    }


def decode_line(line):
    try:
        obj = json.loads(line)
    except ValueError:
        obj = None
    if isinstance(obj, dict):
        return {**decode_object(obj), "malformed": False}
    return {"ts_text": None, "level": None, "source": None, "event_id": None,
            "message": line, "host": None, "malformed": True}


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\Z", re.ASCII)


def parse_time(text, as_of: datetime):
    """(ts, failed) with ts a naive UTC datetime."""
    if text is None:
        return as_of, False
    if not ISO.match(text):
        return as_of, True
    t = text
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    frac = re.search(r"\.(\d+)", t)
    if frac and len(frac.group(1)) > 6:
        t = t.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        parsed = datetime.fromisoformat(t)
    except ValueError:
        return as_of, True
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(timezone.utc).replace(tzinfo=None)
    return parsed, False


def utc_naive(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        return ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts

