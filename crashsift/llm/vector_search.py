"""Exact search for the largest inner products, with an index of distances to pivots.

Vectors get one more component that gives all of them the same length. The vector with the
largest inner product is then the nearest one, so distances can rule vectors out. Each vector
is kept under its nearest pivot, sorted by the distance to it. A query starts at the annulus
that may hold the nearest vectors and goes on outwards. It stops when the triangle inequality
leaves every remaining annulus further away than the k-th best vector found.

Pivots come from a sample of ``SAMPLE`` vectors. The sample also gives every query a first
bound, which all tasks start from. The index is cut into parts of about ``INDEX_ROWS`` vectors.
Every part meets the queries as a stream of rows, ``QUERY_BLOCK`` at a time, so neither the driver nor a
task ever holds all of them. Scores are exact integers; rounding only widens the bounds.

Defined results: a vector that is null or has a null or non-finite component takes no part;
vectors of unequal length are filled up with zeros; equal scores go to the smaller id; rows that repeat an id are
candidates each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashsift.session import checkpoint_root, spread

SCALE = 1024
PIVOTS = 64
SAMPLE = 4096
QUERY_BLOCK = 2048
ANNULUS = 512
INDEX_ROWS = 20_000
RESULT = "query_id bigint, vec_id bigint, score bigint"


def integer_vector(vector: Column) -> Column:
    """floor(1024 * x) of each component; null if the vector can't take part."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("bigint")))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; as floating-point numbers, which multiply faster, where those are exact too."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _distances(vectors: np.ndarray, pivots: np.ndarray, top: float) -> np.ndarray:
    """From each vector to each pivot, with the added component sqrt(top - length ** 2) on the vectors' side."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    added = np.sqrt(np.maximum(top - squares, 0))
    own, theirs = np.column_stack([vectors, added]), pivots
    return np.sqrt(np.maximum((own**2).sum(1)[:, None] + (theirs**2).sum(1) - 2 * own @ theirs.T, 0))


def _merge(best: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of each row, by score and then by smaller id."""
    every = np.concatenate([best[0], scores], axis=1)
    names = np.concatenate([best[1], np.broadcast_to(ids, scores.shape)], axis=1)
    order = np.lexsort((names, -every), axis=1)[:, :k]
    return np.take_along_axis(every, order, 1), np.take_along_axis(names, order, 1)


NONE = np.iinfo(np.int64).min + 1


def reached_by_sample(ids: np.ndarray, vectors: np.ndarray, sample: tuple[np.ndarray, np.ndarray], k: int) -> np.ndarray:
    """For each query, a score that k vectors of the sample reach; ``NONE`` if there are too few."""
    scores = _scores(vectors, sample[1])
    scores[ids[:, None] == sample[0]] = NONE
    return np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), NONE)


class QueryBlock:
    """Some queries with their distances to the pivots and, for each, a score that k vectors reach."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, reached: np.ndarray, pivots: np.ndarray, top: float, k: int):
        self.ids, self.vectors, self.reached, self.k = ids, vectors, reached, k
        self.squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.top = top
        plain = np.column_stack([vectors, np.zeros(len(vectors))])
        self.to_pivots = np.sqrt(np.maximum(self.squares[:, None] + (pivots**2).sum(1) - 2 * plain @ pivots.T, 0))

    def radius(self, reached: np.ndarray) -> np.ndarray:
        """How far a vector of that score lies from its query."""
        return np.where(reached == NONE, np.inf, np.sqrt(np.maximum(self.squares + self.top - 2.0 * reached, 0)) + 1e-3 * (1 + np.sqrt(self.top)))

    def search(self, cells: np.ndarray, distances: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of each query's k best among index rows sorted by cell and distance."""
        best = np.full((len(self.ids), self.k), NONE), np.full((len(self.ids), self.k), np.iinfo(np.int64).max)
        edges = np.unique(np.concatenate([np.arange(0, len(ids), ANNULUS), np.flatnonzero(np.diff(cells)) + 1, [len(ids)]]))
        low, high, cell = distances[edges[:-1]], distances[edges[1:] - 1], cells[edges[:-1]]
        away = self.to_pivots[:, cell]
        away = np.maximum(np.maximum(away - high, low - away), 0)
        order, reached = away.argsort(axis=1, kind="stable"), self.reached.copy()
        for step in range(len(cell)):
            annulus = order[:, step]
            going = away[np.arange(len(annulus)), annulus] <= self.radius(reached)
            if not going.any():
                break
            for a in np.unique(annulus[going]):
                asking, rows = np.flatnonzero(going & (annulus == a)), slice(edges[a], edges[a + 1])
                scores = _scores(self.vectors[asking], vectors[rows])
                scores[(scores < reached[asking, None]) | (self.ids[asking, None] == ids[rows])] = NONE
                useful = (scores > NONE).any(axis=1)
                asking = asking[useful]
                best[0][asking], best[1][asking] = _merge((best[0][asking], best[1][asking]), scores[useful], ids[rows], self.k)
                reached[asking] = np.maximum(reached[asking], best[0][asking, -1])
        return best


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, QUERY_BLOCK) for start in range(0, batch.num_rows, QUERY_BLOCK))


def choose_pivots(sample: np.ndarray, count: int, top: float) -> np.ndarray:
    """Sampled vectors far from each other: each next one is the furthest from those chosen."""
    squares = (sample.astype(np.float64) ** 2).sum(axis=1)
    points = np.column_stack([sample, np.sqrt(np.maximum(top - squares, 0))])
    chosen, nearest = [0], np.full(len(points), np.inf)
    while len(chosen) < min(count, len(points)):
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return points[chosen]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows for every row that ``is_query`` picks."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = (
        spread(vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), integer_vector(F.col(vector_col)).alias("v"), is_query.alias("asks")))
        .where("v is not null and vec_id is not null")
    )
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    count, width, top = rows.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(square)).first()
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    if not count:
        return spark.createDataFrame([], RESULT).withColumn("rank", F.row_number().over(ranked)).select("query_id", "rank", "vec_id", "score")
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "v").toArrow().combine_chunks()
    sample = drawn.column("vec_id").to_numpy(), _matrix(drawn.column("v").chunk(0), width)
    pivots = choose_pivots(sample[1], PIVOTS, top)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_matrix(batch.column("v"), width), pivots, top)
            cell = away.argmin(axis=1) if len(away) else np.zeros(0, np.int64)
            yield batch.append_column("cell", pa.array(cell, pa.int32())).append_column("away", pa.array(away[np.arange(len(cell)), cell]))

    index = (
        rows.mapInArrow(place, "vec_id bigint, v array<bigint>, asks boolean, cell int, away double")
        .repartitionByRange(max(spark.sparkContext.defaultParallelism, -(-count // INDEX_ROWS)), "cell", "away", "vec_id")
        .withColumn("part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    parts = index.agg(F.max("part")).first()[0] + 1

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                reached = reached_by_sample(block.column("vec_id").to_numpy(), _matrix(block.column("v"), width), sample, k)
                yield block.append_column("reached", pa.array(reached, pa.int64()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One part of the index, whose rows come first, against all queries."""
        kept, part = [], None
        for batch in batches:
            own = batch.column("reached").null_count
            if own:
                kept.append((*(batch.column(c).slice(0, own).to_numpy() for c in ("cell", "away", "vec_id")), _matrix(batch.column("v").slice(0, own), width)))
            for block in _blocks(batch.slice(own)) if kept else ():
                part = part or tuple(np.concatenate(c) for c in zip(*kept, strict=True))
                queries = QueryBlock(block.column("vec_id").to_numpy(), _matrix(block.column("v"), width), block.column("reached").to_numpy(), pivots, top, k)
                scores, ids = queries.search(*part)
                real = scores > NONE
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(queries.ids, real.sum(axis=1))), pa.array(ids[real]), pa.array(scores[real])], ["query_id", "vec_id", "score"])

    asked = index.where("asks").select("vec_id", "v").distinct().mapInArrow(bound, "vec_id bigint, v array<bigint>, reached bigint")
    sent = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    met = (
        index.drop("asks").unionByName(sent, allowMissingColumns=True)
        .repartitionById(parts, "part")
        .sortWithinPartitions(F.col("reached").isNotNull(), "cell", "away", "vec_id")
    )
    every = met.select("cell", "away", "vec_id", "v", "reached").mapInArrow(search, RESULT)
    return every.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
