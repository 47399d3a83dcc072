"""Languages of a text as a mixture, for texts written in one language or in several.

Every word gets a likelihood under each known language from the three-letter sequences in
it. Expectation-maximisation then finds the shares of the languages that explain the
text's words best. A further language is accepted only if it raises the likelihood by more
than a penalty that grows with the text, so a few foreign words don't make a mixture.

The likelihoods come from a sample of labelled texts whose expected size is a parameter;
every text is then judged whole.

Defined results: a null text, a text without letters and every text under a model without
languages is ``und`` with score 0; repeated rows are judged each; labelled rows with null
text teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from crashsift.llm.texts import distinct_words, map_texts, split_words, sum_by_text, text_slices
from crashsift.session import checkpoint_root

SAMPLE_PER_LANGUAGE = 500
#: Up to so many languages their sizes are broadcast; more are joined by a shuffle.
BROADCAST_LANGUAGES = 10_000
#: Log-likelihood that each further language must gain, times the logarithm of the number of words.
PENALTY = 6.0
ROUNDS = 8
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_sequences(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word number, code) of every three-letter sequence; a word's edge counts as a letter."""
    points = np.frombuffer(f" {' '.join(words)} ".lower().encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
    points = points[_letters()[points] | (points == 32)]
    inner = np.flatnonzero(points[1:-1] != 32) + 1
    codes = (points[inner - 1] << 42) | (points[inner] << 21) | points[inner + 1]
    return np.cumsum(points == 32)[inner] - 1, codes


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each known letter sequence (in order of its code) in each language."""

    languages: list[str]
    codes: np.ndarray
    log_p: np.ndarray  # one row more than codes, for sequences not seen in the sample

    def word_likelihoods(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log-likelihood of each word in each language, whether it has a letter)."""
        word, code = letter_sequences(words)
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        rows = self.log_p[np.where(self.codes[at] == code, at, len(self.codes))]
        starts = np.searchsorted(word, np.arange(len(words) + 1))
        return sum_by_text(rows, starts), np.diff(starts) > 0

    def mixtures(self, texts: pa.Array) -> np.ndarray:
        """Share of each language in each text; a row of zeros where there is no letter."""
        starts, words = split_words(texts)
        shares = np.zeros((len(texts), len(self.languages)))
        if not len(words) or not self.languages:
            return shares
        codes, vocabulary = distinct_words(words)
        each, real = self.word_likelihoods(vocabulary)
        starts, codes = np.concatenate([[0], np.cumsum(real[codes])])[starts], codes[real[codes]]
        texts_with = np.flatnonzero(np.diff(starts))
        if not len(texts_with):
            return shares
        best = each.max(axis=1, keepdims=True)
        likely = np.ascontiguousarray(np.exp(each - best).T)[:, codes]
        starts = np.append(starts[texts_with], starts[-1])
        shares[texts_with] = self._select(likely, sum_by_text(each[codes], starts), sum_by_text(best[codes, 0], starts), starts)
        return shares

    def _select(self, likely: np.ndarray, alone: np.ndarray, best: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Shares under the language set with the best penalised likelihood, for each text.

        The sets tried hold the single most likely language, then the languages in order of
        their share in the full mixture, for as long as another one pays.
        """
        count, rows = len(self.languages), np.arange(len(alone))
        shares = np.eye(count)[alone.argmax(axis=1)]
        reached = alone.max(axis=1)
        price = PENALTY * np.log(np.diff(starts) + 1)
        open_, item = best - reached > price, np.repeat(rows, np.diff(starts))
        for size in range(2, count + 1):
            if not open_.any():
                break
            rows = np.flatnonzero(open_)
            some = open_[item]
            p, bounds = likely[:, some], np.append(0, np.cumsum(np.diff(starts)[rows]))
            if size == 2:
                full = np.zeros_like(shares)
                full[rows], _ = _expect(p, bounds, np.full((len(rows), count), 1 / count))
                rank = (-full).argsort(axis=1, kind="stable").argsort(axis=1)
            begin = np.where(rank[rows] < size, np.maximum(full[rows], 1e-3), 0)
            found, gain = _expect(p, bounds, begin / begin.sum(axis=1, keepdims=True))
            better = gain + best[rows] > reached[rows] + price[rows]
            shares[rows[better]] = found[better]
            reached[rows[better]] = (gain + best[rows])[better]
            open_[rows[~better]] = False
        return shares

    def judge(self, texts: pa.Array) -> list[pa.Array]:
        """Main language, its share, and all languages found with their shares."""
        shares = self.mixtures(texts)
        names = np.array([*self.languages, UNKNOWN], dtype=object)
        score = shares.max(axis=1, initial=0)
        main = np.where(score > 0, shares.argmax(axis=1) if self.languages else 0, len(self.languages))
        used = shares > 0.005
        bounds = pa.array(np.append(0, np.cumsum(used.sum(axis=1))), pa.int32())
        found = pa.array(names[np.nonzero(used)[1]], pa.string())
        return [
            pa.array(names[main], pa.string()),
            pa.array(np.minimum(score, 1.0)),
            pa.ListArray.from_arrays(bounds, found),
            pa.ListArray.from_arrays(bounds, pa.array(shares[used])),
        ]


def _expect(likely: np.ndarray, starts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares after ``ROUNDS`` of expectation-maximisation, and the log-likelihood that they give.

    ``likely`` has a row for each language and a column for each word.
    """
    lengths = np.diff(starts)

    def totals(shares: np.ndarray) -> np.ndarray:
        total = np.full(likely.shape[1], 1e-300)
        for p, share in zip(likely, shares.T, strict=True):
            if share.any():
                total += p * np.repeat(share, lengths)
        return total

    for _ in range(ROUNDS):
        weights = 1 / totals(shares)
        shares = shares * np.stack([sum_by_text(p * weights, starts) for p in likely], axis=1) / lengths[:, None]
    return shares, sum_by_text(np.log(totals(shares)), starts)


def fit_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Learn letter sequences from about ``sample_per_language`` texts a language, chosen by hash of id and text.

    Rows without a language are left out. What comes to the driver is a count for each language and
    sequence of the sample, so a language with few or short texts keeps all of its own.
    """
    checkpoint_root(labelled.sparkSession)
    known = labelled.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("draw")
    ).where(F.col("lang").isNotNull())
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("docs")).checkpoint(eager=True)
    drawn = known.join(F.broadcast(sizes) if sizes.count() <= BROADCAST_LANGUAGES else sizes, "lang").where(
        F.pmod("draw", F.lit(1_000_003)) * F.col("docs") < F.lit(1_000_003) * F.lit(sample_per_language)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n in text_slices(batch.column("text")):
                part = batch.slice(start, n)
                starts, words = split_words(part.column("text"))
                text, code = letter_sequences(words.to_numpy(zero_copy_only=False))
                text = np.searchsorted(starts, text, "right") - 1
                names, lang = np.unique(np.array(part.column("lang").to_pylist(), dtype=object), return_inverse=True)
                for i, name in enumerate(names):
                    codes, found = np.unique(code[lang[text] == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes), pa.string()), pa.array(codes), pa.array(found)], ["lang", "code", "n"])

    counts = drawn.select("lang", "text").mapInArrow(count, "lang string, code bigint, n bigint")
    table = counts.groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    codes = np.unique(table["code"].to_numpy(dtype=np.int64))
    seen = np.full((len(codes) + 1, len(languages)), 0.5)
    seen[np.searchsorted(codes, table["code"]), np.searchsorted(languages, table["lang"]) if languages else []] += table["n"]
    return LanguageModel(languages, codes, np.log(seen / seen.sum(axis=0)))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """(row, found): the rows of ``docs`` with ``lang_pred``, ``score``, ``languages`` and ``shares`` in ``found``."""
    found = (
        StructType().add("lang_pred", StringType()).add("score", DoubleType())
        .add("languages", ArrayType(StringType())).add("shares", ArrayType(DoubleType()))
    )
    return map_texts(docs, text_col, found, model.judge)
