"""Columnar helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crashsift.session import spread

#: Texts are worked on in slices of about this many bytes; a longer text gets a slice of its own.
SLICE_BYTES = 2 << 20


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A key for each row, with or without an id; only rows with equal id and text share one."""
    return F.xxhash64(F.col(id_col).isNull(), F.col(id_col), F.col(text_col))


def text_slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive rows whose texts make up about ``SLICE_BYTES``."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield start, end - start
        start = end


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(starts, words): all words of the texts in a row, text i having words[starts[i]:starts[i + 1]].

    Words are runs of anything but ASCII blanks; a null text has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    words, bounds = lists.flatten(), lists.offsets.to_numpy()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(real)])
    return before[bounds - bounds[0]], words.filter(pa.array(real))


def distinct_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(codes, vocabulary): words[i] is vocabulary[codes[i]]."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_numpy(zero_copy_only=False)


def sum_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the consecutive rows starts[i]:starts[i + 1] of ``values``; zeros where there are none."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]), values.dtype)
    full = starts[1:] > starts[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, starts[:-1][full], axis=0)
    return out


def map_texts(docs: DataFrame, text_col: str, found: StructType, work: Callable[[pa.Array], list[pa.Array]], shuffled: bool = False) -> DataFrame:
    """(row, found): every row of ``docs`` as a struct, beside what ``work`` finds in its text.

    ``work`` gets a slice of texts and returns an array for each field of ``found``.
    As input columns stay within ``row``, their names can't clash with those found. Say if ``docs`` come ``shuffled``, from
    a join for example: they are spread over tasks already, and counting their partitions would run that shuffle twice.
    """
    packed = (docs if shuffled else spread(docs)).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    schema = StructType().add("row", packed.schema["row"].dataType).add("found", found)
    types = [to_arrow_type(f.dataType) for f in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            texts = rows.field(text_col)
            for start, n in text_slices(texts):
                columns = [a.cast(t) for a, t in zip(work(texts.slice(start, n)), types, strict=True)]
                result = pa.StructArray.from_arrays(columns, names=found.names)
                yield pa.RecordBatch.from_arrays([rows.slice(start, n), result], names=["row", "found"])

    return packed.mapInArrow(run, schema)
