"""Near-duplicate documents by the overlap of their word shingles, found with MinHash.

A document is the set of its four-word shingles, and two documents are linked if they share at least
80 per cent of the shingles that either has. Linked documents form one group, however long the chain.

1. Documents with equal sets are merged. Each other set gets the minima of ``HASHES`` universal
   hash functions. Four minima make a band, and sets that agree in a band meet. At 80 per cent, a link
   meets in none of the 32 bands once in twenty million cases.
2. Sets that met are compared by their signatures, a byte of each minimum. Pairs far below the
   threshold go, which leaves small clusters.
3. Within a cluster, links are confirmed on the full sets.
4. Connected components turn links into groups, by large-star and small-star in turn.

A crowd is never paired with itself. Its members are dealt into blocks, and each block gets a copy of the
crowd's first member. Whatever is linked to that one is settled; only what isn't is compared with
all other blocks. So a crowd of near copies costs about as much as its size.

Defined results: texts without words have an empty set, which is linked with nothing; texts with one to three
words are one shingle; repeated rows and ids get equal groups; rows without an id take part, and a
group made up of such rows only has no id. Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from crashsift.llm.texts import distinct_words, map_texts, row_key, split_words, sum_by_text
from crashsift.session import checkpoint_root

SHINGLE_WORDS = 4
PERCENT = 80
HASHES, BAND = 128, 4
#: Signature bytes that must agree: six standard deviations below what two sets at the threshold have.
LIKELY = 75
#: Members and shingles of a crowd that one task compares at a time.
BLOCK_MEMBERS, BLOCK_SHINGLES = 1024, 2_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
draws = np.random.default_rng(80)
#: Universal hashing: x -> (a * x + b) mod 2 ** 64 with odd a, of which the upper half counts.
A = draws.integers(0, 2**64, HASHES, np.uint64) | np.uint64(1)
B = draws.integers(0, 2**64, HASHES, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * FACTOR
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, hashes): the distinct shingles of text i are hashes[bounds[i]:bounds[i + 1]], in order."""
    lower = [text.lower() for text in pc.fill_null(texts, "").cast(pa.large_binary()).to_pylist()]  # bytes: A-Z only
    starts, words = split_words(pa.array(lower, pa.large_binary()).cast(pa.large_string()))
    codes, vocabulary = distinct_words(words)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in vocabulary], np.uint64)[codes] if len(codes) else np.zeros(0, np.uint64)
    n_words = np.diff(starts)
    count = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), count)
    first = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + starts[text]
    total = np.zeros(len(text), np.uint64)
    for i in range(shingle_words):
        there = first + i < starts[text + 1]
        total[there] = _mixed(total[there] * FACTOR + hashes[(first + i)[there]])
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    new = np.append(True, (np.diff(text) != 0) | (np.diff(total) != 0)) if len(text) else np.zeros(0, bool)
    return np.append(0, np.cumsum(np.bincount(text[new], minlength=len(count)))), total[new]


def signatures(bounds: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """The minima of all hash functions over each set; sets without shingles have zeros."""
    full = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, HASHES), np.uint64)
    for i in range(HASHES if len(full) else 0):
        out[full, i] = np.minimum.reduceat(shingles * A[i] + B[i], bounds[full]) >> np.uint64(32)
    return out


def _described(texts: pa.Array) -> list[pa.Array]:
    """Size, hash, signature bytes and bands of each text's set."""
    bounds, shingles = shingle_sets(texts)
    minima = signatures(bounds, shingles)
    bands = minima.reshape(-1, HASHES // BAND, BAND)
    key = np.broadcast_to(np.arange(HASHES // BAND, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND):
        key = _mixed(key * FACTOR + bands[:, :, i])
    ends = np.arange(len(texts) + 1, dtype=np.int32) * (HASHES // BAND)
    name = sum_by_text(_mixed(shingles), bounds)
    marks = pa.array([row.tobytes() for row in (minima & np.uint64(0xFF)).astype(np.uint8)], pa.binary())
    return [pa.array(np.diff(bounds)), pa.array(name.view(np.int64)), marks, pa.ListArray.from_arrays(ends, key.ravel().view(np.int64))]


def _sets(texts: pa.Array) -> list[pa.Array]:
    bounds, shingles = shingle_sets(texts)
    return [pa.array([shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())]


def similar_signatures(data: list[bytes]) -> Callable[[int], np.ndarray]:
    """Tells which signatures agree with the i-th in ``LIKELY`` places at least."""
    marks = np.frombuffer(b"".join(data), np.uint8).reshape(len(data), -1)
    return lambda i: (marks == marks[i]).sum(axis=1) >= LIKELY


def similar_sets(data: list[bytes], percent: int = PERCENT) -> Callable[[int], np.ndarray]:
    """Tells which sets share ``percent`` of all shingles with the i-th at least."""
    sizes = np.array([len(d) // 8 for d in data])
    bounds = np.append(0, np.cumsum(sizes))
    codes = np.unique(np.frombuffer(b"".join(data), np.uint64), return_inverse=True)[1]
    own = np.zeros(codes.max(initial=0) + 1, np.int64)

    def near(i: int) -> np.ndarray:
        mine = codes[bounds[i] : bounds[i + 1]]
        own[mine] = 1
        both = sum_by_text(own[codes], bounds)
        own[mine] = 0
        return 100 * both >= percent * (sizes + sizes[i] - both)

    return near


def join_alike(asked: np.ndarray, near: Callable[[int], np.ndarray]) -> np.ndarray:
    """For each member the first of its group, by links that have an end in ``asked``.

    The first member is asked first. Members that are in its group by then need not be asked if all
    others are, as these find them. Otherwise they may be the only link to a member that isn't asked.
    """
    group, every = np.arange(len(asked)), asked.all()
    for i in np.flatnonzero(asked):
        if i and group[i] == group[0] and (every or (group == group[0]).all()):
            continue
        groups = np.unique(group[near(i)])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    return group


def dealt(crowds: DataFrame) -> DataFrame:
    """Add to (crowd, node, size) the crowd's first member and the number of blocks it takes."""
    sizes = crowds.groupBy("crowd").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first"), F.sum("size").alias("total")).where("n > 1")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_MEMBERS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    return crowds.join(sizes.select("crowd", "first", blocks.alias("blocks")), "crowd")


def links(members: DataFrame, near: Callable[[list[bytes]], Callable[[int], np.ndarray]]) -> DataFrame:
    """(a, b): links that join all members of a crowd that ``near`` finds alike, by any chain.

    ``members`` has (crowd, node, data, first, blocks).
    """
    # read by several steps, each of which would otherwise find the members anew
    members = members.checkpoint(eager=True)
    own = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    every = lambda n: F.sequence(F.lit(0), n - 1)
    crowd_links = "crowd bigint, a bigint, b bigint, loose boolean"

    def settle(table: pa.Table) -> pa.Table:
        node, ask, first = (table.column(c).to_numpy() for c in ("node", "ask", "first"))
        order = np.lexsort((~ask, node != first))
        order = order[np.sort(np.unique(node[order], return_index=True)[1])]
        group = join_alike(ask[order], near(table.column("data").take(order).to_pylist()))
        node = node[order]
        # links within a crowd of one block are complete
        loose = (group != group[0]) & (node[0] == first[0]) & (table.column("blocks")[0].as_py() > 1)
        out = loose | (group != np.arange(len(node)))
        return pa.table({"crowd": np.full(out.sum(), table.column("crowd")[0].as_py()), "a": node[out], "b": node[group[out]], "loose": loose[out]})

    block = F.when(F.col("node") == F.col("first"), every(F.col("blocks"))).otherwise(F.array(own(F.col("blocks"))))
    found = (
        members.select("crowd", "node", "data", "first", F.lit(True).alias("ask"), "blocks", F.explode(block).alias("block"))
        .groupBy("crowd", "block").applyInArrow(settle, crowd_links)
    )
    found = found.checkpoint(eager=True)
    loose = found.where("loose").select("crowd", F.col("a").alias("node")).distinct()
    if loose.isEmpty():
        return found.select("a", "b")
    # what the first member doesn't reach meets all blocks of its crowd
    columns = loose.groupBy("crowd").agg(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).cast("int").alias("columns"))
    wide = members.join(columns, "crowd").join(loose.withColumn("ask", F.lit(True)), ["crowd", "node"], "left")
    row = wide.select("crowd", "node", "data", F.lit(None).cast("bigint").alias("first"), F.lit(False).alias("ask"), "blocks", own(F.col("blocks")).alias("row"), F.explode(every(F.col("columns"))).alias("column"))
    column = wide.where("ask").select("crowd", "node", "data", F.lit(None).cast("bigint").alias("first"), "ask", "blocks", F.explode(every(F.col("blocks"))).alias("row"), own(F.col("columns")).alias("column"))
    across = row.unionByName(column).groupBy("crowd", "row", "column").applyInArrow(settle, crowd_links)
    return found.unionByName(across).select("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): every node of (a, b) with the smallest node that it is linked to, by any chain.

    Large-star ties the larger neighbours of each node to its smallest one, small-star ties the smaller
    ones and the node itself. In turn they end in a star around the smallest node of each component.
    """

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both = both if larger else both.where("b < a")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        tied = both.join(least, "a")
        ends = tied.where("b > a").select("b", "least") if larger else tied.select("b", "least").unionByName(least.select(F.col("a").alias("b"), "least"))
        return ends.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()

    state, current = None, edges.where("a != b").distinct().checkpoint(eager=True)
    while True:
        found = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if found == state:
            stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
        state, current = found, star(star(current, True), False).checkpoint(eager=True)


def likely_clusters(sets: DataFrame) -> DataFrame:
    """(node, component) of the sets (node, data, bands) whose signatures are alike, by any chain."""
    met = sets.select(F.explode("bands").alias("band"), "node")
    crowds = met.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("node").alias("who")).where("n > 1")
    # many bands bring the same sets together; these meet once
    chosen = crowds.groupBy("n", "who").agg(F.min("band").alias("band")).select("band")
    together = met.join(chosen, "band").select(F.col("band").alias("crowd"), "node", F.lit(0).alias("size")).checkpoint(eager=True)
    return connected_components(links(dealt(together).join(sets.select("node", "data"), "node"), similar_signatures))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row; one document of each group is kept, that with the smallest id."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), row_key(id_col, text_col).alias("row"), F.col(f"`{text_col}`").alias("text"))
    found = StructType().add("n_shingles", LongType()).add("node", LongType()).add("marks", BinaryType()).add("bands", ArrayType(LongType()))
    described = map_texts(rows, "text", found, _described).select("row.doc_id", "row.row", "found.*").checkpoint(eager=True)
    sets = described.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.first("n_shingles").alias("size"), F.first("marks").alias("data"), F.first("bands").alias("bands")
    ).checkpoint(eager=True)
    likely = likely_clusters(sets)
    clusters = dealt(likely.join(sets.select("node", "row", "size"), "node").select(F.col("component").alias("crowd"), "node", "size", "row")).checkpoint(eager=True)
    texts = rows.select("row", "text").join(clusters, "row").dropDuplicates(["node"])
    members = map_texts(texts, "text", StructType().add("data", BinaryType()), _sets, shuffled=True).select("row.crowd", "row.node", "row.first", "row.blocks", "found.data")
    groups = connected_components(links(members, similar_sets))
    named = sets.select("node", "doc_id").join(groups, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = named.join(smallest, "component").select("node", "component_id")
    alone = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    result = described.where("n_shingles > 0").join(ids, "node").select("doc_id", "n_shingles", "component_id").unionByName(alone)
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
