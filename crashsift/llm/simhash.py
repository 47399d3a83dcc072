"""Near-duplicate documents by SimHash, compared many at a time on vertical bit planes.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all word
shingles. Documents whose fingerprints differ in ``radius`` bits at most are linked, and
linked documents form one group however long the chain.

Equal fingerprints are merged first. The others are cut into ``radius + 2`` bands; two
within the radius agree in two bands at least, so only fingerprints that share a pair of
bands meet. Those that meet are stored as bit planes: one operation compares 64 of them,
distances are counted in carry-save counters, and a block is given up as soon as all of
it lies outside the radius. A large crowd is split into blocks that meet in pairs, and a
block returns one link for each member instead of all its pairs.

Defined results: null and empty texts have fingerprint 0 and are linked like others;
fewer words than a shingle count as one shingle; repeated rows get equal results.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from crashsift.llm.texts import map_texts, sum_by_text
from crashsift.operators.cluster import connected_components
from crashsift.session import checkpoint_root

SHINGLE_WORDS = 3
RADIUS = 2
#: Fingerprints that one task compares with each other at a time.
BLOCK = 4096
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: A-Z in lower case, words between ASCII blanks, XXH64 with seed 42."""
    hashes = []
    for text in pc.fill_null(texts, "").cast(pa.large_binary()).to_pylist():
        words = text.lower().split()
        shingles = zip(*[words[i:] for i in range(shingle_words)]) if len(words) > shingle_words else [words] * bool(words)
        hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64))
    return majority_bits(hashes)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """For each list of hashes, the word whose bits are set in over half of them.

    Bits are added in runs of up to 255 hashes, with eight one-byte sums to a machine word.
    """
    sizes = np.array([len(h) for h in hashes], dtype=np.int64)
    runs = -(-sizes // 255)
    first_run = np.append(0, np.cumsum(runs))
    first_hash = np.cumsum(sizes) - sizes
    starts = np.repeat(first_hash, runs) + 255 * (np.arange(first_run[-1]) - np.repeat(first_run[:-1], runs))
    if not len(starts):
        return np.zeros(len(hashes), np.uint64)
    every, lowest = np.concatenate(hashes), np.uint64(0x0101010101010101)
    sums = np.stack([np.add.reduceat((every >> np.uint64(k)) & lowest, starts) for k in range(8)], axis=1)
    by_bit = sums.view(np.uint8).reshape(-1, 8, 8).transpose(0, 2, 1).reshape(-1, 64).astype(np.int64)
    majority = 2 * sum_by_text(by_bit, first_run) > sizes[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64)[:, 0]


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every fingerprint, 64 fingerprints a word."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((-(-len(prints) // 64) * 64, 64), np.uint8)
    padded[: len(prints)] = bits
    return np.ascontiguousarray(np.packbits(padded.T, axis=1, bitorder="little")).view(np.uint64)


def within_radius(planes: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """For each query, a bit for every stored fingerprint that differs from it in ``radius`` bits at most.

    The counters start so high that the bit after ``radius`` overflows them.
    """
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius
    shape = (len(queries), planes.shape[1])
    counters = [np.full(shape, ONES if start >> i & 1 else 0, np.uint64) for i in range(width)]
    beyond = np.zeros(shape, np.uint64)
    flips = np.where((queries[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1), ONES, np.uint64(0))
    for b in range(0, 64, 2):
        one, two = (planes[b + i][None, :] ^ flips[:, b + i, None] for i in (0, 1))
        mixed = counters[0] ^ one
        carry = (counters[0] & one) | (mixed & two)
        counters[0] = mixed ^ two
        for i in range(1, width):
            carry, counters[i] = counters[i] & carry, counters[i] ^ carry
        beyond |= carry
        if b % 8 == 6 and (beyond == ONES).all():
            break
    return ~beyond


def link_block(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first position of its group among those given."""
    n, group = len(prints), np.arange(len(prints))
    planes = bit_planes(prints)
    for first in range(0, n, 256):
        near = within_radius(planes, prints[first : first + 256], radius)
        for i, found in enumerate(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, :n], first):
            groups = group[found.astype(bool)]
            if (groups != groups[0]).any():
                group[np.isin(group, groups)] = groups.min()
    return group


def _band_pairs(prints: Column, radius: int) -> Column:
    """An array of (which two bands, their bits) for a fingerprint."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    mask = lambda i: ((1 << edges[i + 1]) - 1) & ~((1 << edges[i]) - 1)
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(*[
        F.struct(F.lit(k).alias("bands"), prints.bitwiseAND(F.lit(signed(mask(i) | mask(j))).cast("bigint")).alias("bits"))
        for k, (i, j) in enumerate(combinations(range(radius + 2), 2))
    ])


def near_links(nodes: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """(a, b): links that join all of ``nodes`` (node, print: distinct) that lie within the radius, by any chain."""
    cells = nodes.select("node", "print", F.inline(_band_pairs(F.col("print"), radius)))
    crowds = cells.groupBy("bands", "bits").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    met = (
        cells.join(crowds, ["bands", "bits"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "print", "bands", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def link(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        group = link_block(table.column("print").to_numpy().view(np.uint64), radius)
        joined = group != np.arange(len(group))
        return pa.table({"a": node[joined], "b": node[group[joined]]})

    return met.groupBy("bands", "bits", "low", "high").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """(doc_id, print, component_id) for every row: its fingerprint and the smallest id of its group."""
    checkpoint_root(docs.sparkSession)
    found = StructType().add("print", LongType())
    work = lambda texts: [pa.array(fingerprints(texts, shingle_words).view(np.int64))]
    prints = (
        map_texts(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")), "text", found, work)
        .select("row.doc_id", "found.print")
        .checkpoint(eager=True)
    )
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    components = connected_components(near_links(nodes.where("node is not null"), radius))
    groups = nodes.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "print").select("doc_id", "print", "component_id")
