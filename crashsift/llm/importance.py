"""Resampling documents so that what is drawn reads like a target collection.

Every document gets the log-likelihood ratio of its words and short word sequences under the
target and under the corpus, both as bags of hashed features. Random noise drawn from the
Gumbel distribution is added, so the highest scores are a sample without replacement in
which a document's chance follows its ratio.

A feature's bucket comes from the CRC-32 of its bytes. CRC is linear: it is the exclusive or
of one value for each byte, which depends on the byte and its distance from the end, and of a constant for
the length. So the checksums of all features of many texts come from one table look-up for each
byte and one reduction over the feature spans. Spans longer than the table are folded block by block.

The corpus is read twice, for its counts and for the ratios. Only counts per bucket reach the driver.

Defined results: null and empty texts have no features and weight 0; documents with fewer than
``MIN_WORDS`` words are scored but never drawn; equal scores go to the smaller id, null ids last;
repeated rows are ranked each by itself; a row without an id draws its noise by its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from crashsift.llm.texts import map_texts, row_key, sum_by_text, text_slices
from crashsift.operators.ordering import with_global_index
from crashsift.session import checkpoint_root, spread

BUCKETS = 10_000
MAX_WORDS = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
#: Bytes that one look-up table covers, and bytes looked up at a time.
TABLE_BYTES = 256
PIECE = 1 << 18

#: Words are runs of digits, lower-case letters and everything beyond ASCII.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
IN_WORD = np.array([b >= 128 or chr(LOWER[b]).isalnum() for b in range(256)])


def _position_table() -> np.ndarray:
    """table[d, b]: what byte b adds to the checksum when d bytes follow it."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    table = [step]
    for _ in range(TABLE_BYTES - 1):
        table.append(step[table[-1] & 0xFF] ^ (table[-1] >> 8))
    return np.stack(table)


POSITIONS = _position_table()
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(TABLE_BYTES + 1)], np.uint32)


def _moved(state: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Checksum states after the zero bytes that ``table`` (one row for each byte of a state) stands for."""
    return table[0][state & 0xFF] ^ table[1][state >> 8 & 0xFF] ^ table[2][state >> 16 & 0xFF] ^ table[3][state >> 24]


def _long_checksum(span: np.ndarray) -> int:
    """Checksum of a span beyond the table: blocks are looked up alone, then folded in pairs."""
    count = 1 << (-(-len(span) // TABLE_BYTES) - 1).bit_length()
    state = np.zeros(count, np.uint32)
    padded = np.zeros(-(-len(span) // TABLE_BYTES) * TABLE_BYTES, np.uint8)  # zeros in front add nothing
    padded[len(padded) - len(span) :] = span
    blocks = padded.reshape(-1, TABLE_BYTES)
    far = np.arange(TABLE_BYTES)[::-1]
    for first in range(0, len(blocks), PIECE // TABLE_BYTES):
        found = np.bitwise_xor.reduce(POSITIONS[far, blocks[first : first + PIECE // TABLE_BYTES]], axis=1)
        state[count - len(blocks) + first :][: len(found)] = found
    table = POSITIONS[TABLE_BYTES - 4 :][::-1]
    while len(state) > 1:
        state = _moved(state[::2], table) ^ state[1::2]
        table = _moved(table, table)
    return int(state[0]) ^ zlib.crc32(bytes(len(span)))


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of data[starts[i]:ends[i]] for every i; no span may be empty."""
    sizes, out = ends - starts, np.zeros(len(starts), np.uint32)
    short = np.flatnonzero(sizes <= TABLE_BYTES)
    upto = np.cumsum(sizes[short])
    first = 0
    while first < len(short):
        last = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + PIECE, "right")))
        part = short[first:last]
        size = sizes[part]
        begin = np.cumsum(size) - size
        at = np.arange(begin[-1] + size[-1]) + np.repeat(starts[part] - begin, size)
        left = np.repeat(ends[part], size) - 1 - at
        out[part] = np.bitwise_xor.reduceat(POSITIONS.ravel()[left * 256 + data[at]], begin) ^ LENGTHS[size]
        first = last
    for i in np.flatnonzero(sizes > TABLE_BYTES):
        out[i] = _long_checksum(data[starts[i] : ends[i]])
    return out


def hashed_features(texts: pa.Array, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """(words of each text, for 1 to ``max_words`` words: bounds and buckets of the features of each text)."""
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = IN_WORD[raw]
    edge = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    cut = offsets[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(raw))])
    cut = cut[inside[cut] & inside[cut - 1]]  # a word that ends a text right before one that begins the next
    begins = np.sort(np.concatenate([np.flatnonzero(edge == 1), cut]))
    sizes = np.sort(np.concatenate([np.flatnonzero(edge == -1), cut])) - begins
    # all words in a row, a blank after each
    joined = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
    joined[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = LOWER[raw[inside]]
    starts = np.cumsum(sizes + 1) - sizes - 1
    first = np.searchsorted(begins, offsets)
    n_words, found = np.diff(first), []
    for n in range(1, max_words + 1):
        count = np.maximum(n_words - n + 1, 0)
        bounds = np.append(0, np.cumsum(count))
        word = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], count)
        last = word + n - 1
        found.append((bounds, span_checksums(joined, starts[word], starts[last] + sizes[last]) % buckets))
    return n_words, found


def bucket_counts(texts: DataFrame, text_col: str, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """Features in each bucket over all texts; every task sends its ``buckets`` sums."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for start, n in text_slices(batch.column(0)):
                for _, bucket in hashed_features(batch.column(0).slice(start, n), max_words, buckets)[1]:
                    total += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = spread(texts.select(text_col)).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target to its share of the corpus, smoothed by one."""
    size = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(size)) / ((corpus + 1.0) * (target.sum() + float(size)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gumbel_noise(doc_id: Column, text: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel variable drawn by a document's id, or by its text if it has none."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.sha2(text, 256), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text"
) -> DataFrame:
    """(doc_id, row, n_features, weight, score, rank) for every document; ``rank`` is null for those not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn. ``row`` is the ``row_key`` of a document.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_col))

    def weigh(texts: pa.Array) -> list[pa.Array]:
        n_words, found = hashed_features(texts)
        weight = sum(sum_by_text(gains[bucket], bounds) for bounds, bucket in found)
        return [pa.array(n_words), pa.array(sum(np.diff(bounds) for bounds, _ in found)), pa.array(weight)]

    ids, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    rows = docs.select(ids.alias("doc_id"), row_key(id_col, text_col).alias("row"), gumbel_noise(ids, text, seed).alias("noise"), text.alias("text"))
    found = StructType().add("n_words", LongType()).add("n_features", LongType()).add("weight", LongType())
    scored = (
        map_texts(rows, "text", found, weigh)
        .select("row.doc_id", "row.row", "found.*", (F.col("found.weight") + F.col("row.noise")).alias("score"))
        .checkpoint(eager=True)
    )
    can_be_drawn = F.col("n_words") >= min_words
    drawn = scored.where(can_be_drawn).count() * percent // 100
    order = [can_be_drawn.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row").asc()]
    placed = with_global_index(scored, order, "place")
    return placed.select("doc_id", "row", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents drawn, in the columns of ``docs``; rows with equal id and text are drawn together."""
    ranks = importance_ranks(docs, target, percent, id_col=id_col, text_col=text_col)
    drawn = ranks.where("rank is not null").select(F.col("row").alias("drawn_row"))
    return docs.join(drawn, row_key(id_col, text_col) == F.col("drawn_row"), "left_semi")
