"""Passages that an earlier document already has, found by seed and extension.

A passage counts from ``WINDOW`` words on. Every window of that many words has a seed: the
smallest hash among the short word sequences in it. Two documents that share a window share its
seed, so only seeds that occur in several documents are followed up. From such a seed
the match is extended both ways: all windows around it are compared with those of the other documents, by
hash, and windows in a row make up one repeat, as long as it goes.

A window is removed from a document if a document with a smaller id has it too. For this the
smallest id of each window is enough, so documents are never paired. Each task settles what its
own rows share and passes on one document for each seed or window, so a passage that
a third of all documents have is no burden to a single task.

Defined results: null and empty texts have no words; documents that repeat an id don't remove each
other's words, and each loses only its own repeats (they are told apart by 32 bits of a hash of the text); a row without an id keeps all its words and removes none; words are compared as they are. Window hashes
have 64 bits, so a false match is expected once in about 10 ** 19 comparisons.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashsift.llm.texts import distinct_words, split_words, text_slices
from crashsift.session import spread

WINDOW = 13
SEED_WORDS = 7
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _rolling(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values."""
    count = max(len(words) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * FACTOR + words[i : i + count]
    total ^= total >> np.uint64(32)
    return total * FACTOR


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, place of the first word, hash, seed) of every window of ``WINDOW`` words."""
    starts, words = split_words(texts)
    codes, vocabulary = distinct_words(words)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in vocabulary], np.uint64)[codes] if len(codes) else np.zeros(0, np.uint64)
    short, whole = _rolling(hashes, SEED_WORDS), _rolling(hashes, WINDOW)
    seeds = short[: len(whole)].copy()
    for i in range(1, WINDOW - SEED_WORDS + 1):
        np.minimum(seeds, short[i : i + len(whole)], out=seeds)
    text = np.searchsorted(starts, np.arange(len(whole)), "right") - 1
    inside = np.arange(len(whole)) + WINDOW <= starts[text + 1]
    return text[inside], (np.arange(len(whole)) - starts[text])[inside], whole[inside].view(np.int64), seeds[inside].view(np.int64)


def _shared_in_batch(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the smallest and the largest document with the same key in the batch."""
    order = np.lexsort((doc, key))
    first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)) if len(key) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(key)))
    low, high = np.empty_like(doc), np.empty_like(doc)
    low[order] = np.repeat(doc[order][first], sizes)
    high[order] = np.repeat(doc[order][first + sizes - 1], sizes)
    return low, high


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, doc, settled): documents with a seed; settled if another one of the batch has it, else one for each seed."""
    for batch in batches:
        keys, docs, names = [], [], batch.column("doc_id").to_numpy()
        for start, n in text_slices(batch.column("text")):
            text, _, _, seed = windows_of(batch.column("text").slice(start, n))
            new = np.append(True, (np.diff(seed) != 0) | (np.diff(text) != 0)) if len(seed) else np.zeros(0, bool)
            keys.append(seed[new])
            docs.append(names[start + text[new]])
        key, doc = np.concatenate([*keys, np.zeros(0, np.int64)]), np.concatenate([*docs, np.zeros(0, np.int64)])
        low, high = _shared_in_batch(key, doc)
        for settled, rows in ((True, low < high), (False, doc == low)):
            yield pa.RecordBatch.from_arrays([pa.array(key[rows]), pa.array(doc[rows]), pa.array(np.full(rows.sum(), settled))], ["key", "doc", "settled"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, doc, start, settled) of windows with a shared seed; settled if a smaller document of the batch has it.

    The upper half of ``start`` tells texts apart that share an id.
    """
    for batch in batches:
        parts, names, own = [], batch.column("doc_id").to_numpy(), batch.column("own").to_numpy()
        for start, n in text_slices(batch.column("text")):
            text, place, key, seed = windows_of(batch.column("text").slice(start, n))
            shared = np.isin(seed, batch.column("seeds").slice(start, n).flatten().to_numpy())
            parts.append((key[shared], names[start + text[shared]], (own[start + text[shared]] << 32) | place[shared]))
        key, doc, place = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (zip(*parts, strict=True) if parts else ([], [], [])))
        low, _ = _shared_in_batch(key, doc)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc), pa.array(place), pa.array(doc > low)], ["key", "doc", "start", "settled"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, digest of the kept words, and the removed repeats (first word, number of words) of each text."""
    for batch in batches:
        rows = []
        for name, text, own, starts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "own", "starts")), strict=True):
            starts = np.array(starts or [], np.int64)
            starts = starts[starts >> 32 == own] & 0xFFFFFFFF
            words = (text or "").encode().split()
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + WINDOW, -1)
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).reshape(-1, 2)
            kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g) if len(starts) else b" ".join(words)
            rows.append((name, len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), [{"start": int(a), "length": int(b - a)} for a, b in edges]))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), CUT_TYPES, strict=True)], CUT_NAMES) if rows else pa.RecordBatch.from_arrays([pa.array([], t) for t in CUT_TYPES], CUT_NAMES)


CUT_NAMES = ["doc_id", "n_words", "n_removed", "kept_sha256", "repeats"]
CUT_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))]
CUT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, repeats array<struct<start: bigint, length: bigint>>"


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, repeats) for every row of ``docs``."""
    every = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    own = F.shiftright(F.xxhash64("text"), 32).alias("own")
    texts, group = every.where("doc_id is not null"), Window.partitionBy("key")
    seeds = spread(texts).mapInArrow(_seeds, "key bigint, doc bigint, settled boolean")
    alone = seeds.where("not settled").drop("settled")
    shared = (
        alone.withColumn("low", F.min("doc").over(group)).withColumn("high", F.max("doc").over(group)).where("low < high").select("doc", "key")
        .unionByName(seeds.where("settled").select("doc", "key"))
        .groupBy("doc").agg(F.collect_set("key").alias("seeds"))
    )
    # this join and the last one read the same texts, so these are shuffled once
    windows = (
        texts.join(shared, F.col("doc_id") == F.col("doc")).select("doc_id", "text", own, "seeds")
        .mapInArrow(_windows, "key bigint, doc bigint, start bigint, settled boolean")
    )
    removed = (
        windows.where("not settled").drop("settled").withColumn("low", F.min("doc").over(group)).where("low < doc").select("doc", "start")
        .unionByName(windows.where("settled").select("doc", "start"))
        .groupBy("doc").agg(F.collect_set("start").alias("starts"))
    )
    marked = texts.join(removed, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", own, "starts")
    nameless = every.where("doc_id is null").select("doc_id", "text", own, F.lit(None).cast("array<bigint>").alias("starts"))
    return marked.mapInArrow(_cut, CUT_SCHEMA).unionByName(nameless.mapInArrow(_cut, CUT_SCHEMA))
