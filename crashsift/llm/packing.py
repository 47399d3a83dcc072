"""Packing documents into training sequences of several permitted lengths.

Longest pieces go first. Each goes where it leaves the least room among the sequences
already open. If it fits in none, a new one is opened in the length that will waste the
smallest part of itself, judged by how well the pieces still to come would fill it. In the end
every sequence shrinks to the smallest permitted length that holds its contents.

Every task packs the rows it reads, ``CHUNK`` pieces at a time, so nothing is shuffled and memory
is bounded; sequences don't span chunks.

Defined results: a document longer than the largest length is cut into full pieces and a rest;
an empty one takes no room but is listed in a sequence; repeated rows are packed each.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_LENGTHS = (256, 512, 1024, 2048, 4096)
#: Pieces packed together, fewer if what they carry takes more than so many bytes.
CHUNK, CHUNK_BYTES = 50_000, 128 << 20


def best_fit(lengths: list[int], permitted: tuple[int, ...]) -> tuple[list[int], list[int], list[int]]:
    """(sequence of each piece, its offset there, length of each sequence)."""
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    rising = [lengths[i] for i in reversed(order)]
    sizes = sorted(permitted)
    rooms: list[int] = []  # distinct amounts of room left, in order
    by_room: dict[int, list[int]] = {}
    capacity: list[int] = []
    used: list[int] = []
    sequence, offset = [0] * len(lengths), [0] * len(lengths)

    def waste(room: int, coming: int) -> int:
        """What is left of the room after taking the largest coming piece that fits, again and again."""
        while room and coming:
            coming = bisect_right(rising, room, 0, coming) - 1
            if coming < 0 or not rising[coming]:
                break
            room -= rising[coming]
        return room

    for done, i in enumerate(order, 1):
        n = lengths[i]
        at = bisect_right(rooms, n - 1)
        if at < len(rooms):
            room = rooms[at]
            chosen = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        else:
            room = min((c for c in sizes if c >= n), key=lambda c: (waste(c - n, len(order) - done) / c, -c))
            chosen = len(capacity)
            capacity.append(room)
            used.append(0)
        sequence[i], offset[i] = chosen, used[chosen]
        used[chosen] += n
        if room - n not in by_room:
            insort(rooms, room - n)
            by_room[room - n] = []
        by_room[room - n].append(chosen)
    return sequence, offset, [next(c for c in sizes if c >= u) for u in used]


def pack_sequences(docs: DataFrame, length_col: str, id_col: str = "doc_id", permitted: tuple[int, ...] = SEQUENCE_LENGTHS) -> DataFrame:
    """(doc_id, start, length, sequence_id, sequence_length, offset), a row for each piece of each document.

    ``id_col`` may be a struct of all that its rows should carry along. ``start`` is the piece's place in its document and ``offset`` that in its sequence, in the unit of ``length_col``.
    """
    largest, total = F.lit(max(permitted)), F.coalesce(F.col(length_col), F.lit(0)).cast("bigint")
    pieces = docs.select(F.col(id_col).alias("doc_id"), total.alias("_total")).select(
        "doc_id", "_total", F.explode(F.sequence(F.lit(0), F.greatest(F.col("_total") - 1, F.lit(0)), largest)).alias("start")
    ).select("doc_id", "start", F.least(largest, F.col("_total") - F.col("start")).alias("length"))
    schema = pieces.select("*", *[F.lit(0).cast("bigint").alias(c) for c in ("sequence_id", "sequence_length", "offset")]).schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held = TaskContext.get().partitionId() << 32, []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first, held
            table, held = pa.Table.from_batches(held), []
            sequence, offset, sizes = best_fit(table.column("length").to_pylist(), permitted)
            columns = [np.array(sequence) + first, np.array(sizes)[sequence], np.array(offset)]
            first += len(sizes)
            for name, values in zip(("sequence_id", "sequence_length", "offset"), columns, strict=True):
                table = table.append_column(name, pa.array(values, pa.int64()))
            yield from table.to_batches()

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK or sum(b.nbytes for b in held) >= CHUNK_BYTES:
                yield from packed()
        if held:
            yield from packed()

    return pieces.mapInArrow(pack, schema)
