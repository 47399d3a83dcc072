"""Document quality by weak supervision: rules vote, a label model weighs them.

Each rule looks at one property of a text (symbol density, shouting, repeated
passages, ...) and votes *good* (1), *bad* (-1) or abstains (0). No rule decides
alone. How far each rule can be trusted is estimated without any labels by
expectation-maximisation over the vote patterns, and a document's votes then give
the probability that it is good text.

Only built-in column functions run over the documents. The estimation reads the
number of documents per vote pattern, at most ``3 ** len(RULES)`` rows however large
the corpus is.

Defined results: a null or empty text has zero counts and fails the base checks;
repeated rows and repeated ids are judged row by row; an empty table gives an empty
table; columns of the input other than the text and the id are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.session import checkpoint_root, spread

BLANK = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A rule's range against a text lies far outside normal writing, so it objects to good text at most this often.
MAX_FALSE_ALARMS = 0.01


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII blanks; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK), "")


def repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """How many words lie in windows of ``width`` words that occur at least twice in the text.

    Windows are compared by 64-bit hash. Only texts with a repeated window pay for sorting.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda s: let(F.sort_array(F.transform(F.filter(s, _has_twin(s)), lambda x: x["i"])), spans))

    def _has_twin(s: Column) -> Callable[[Column, Column], Column]:
        same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        return lambda x, i: same(x, i - 1) | same(x, i + 1)

    def spans(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - p, F.lit(width))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - width),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]),
    )
    repeated = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > width, repeated).otherwise(0)


def text_counts(text: Column) -> Column:
    """One struct with every count that the rules need (all bigint)."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    only = lambda kind: F.length(F.regexp_replace(text, rf"[^{kind}]+", ""))

    def counts(words: Column) -> Column:
        n = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": only("#*$%&|<>"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": repeated_words(words),
            "n_capitals": only(r"\p{Lu}"),
            "n_shouts": only("!?"),
            "n_distinct_words": F.size(F.array_distinct(words)),
        }
        return F.struct(*[c.cast("bigint").alias(k) for k, c in n.items()])

    return let(words_of(text), counts)


@dataclass(frozen=True)
class Rule:
    """A measure of the text with a range that speaks for it and a range that speaks against it."""

    name: str
    measure: Callable[[], Column]
    good: Callable[[Column], Column]
    bad: Callable[[Column], Column]

    def vote(self) -> Column:
        x = self.measure()
        return F.when(self.bad(x), -1).when(self.good(x), 1).otherwise(0).cast("tinyint").alias(self.name)


def _share(part: str, whole: str) -> Callable[[], Column]:
    return lambda: F.col(part) / F.greatest(F.col(whole), F.lit(1))


RULES = [
    Rule("symbols", _share("n_symbols", "n_words"), lambda x: x < 0.02, lambda x: x > 0.15),
    Rule("capitals", _share("n_capitals", "word_chars"), lambda x: x < 0.15, lambda x: x > 0.3),
    Rule("shouting", _share("n_shouts", "n_words"), lambda x: x < 0.05, lambda x: x > 0.2),
    Rule("repeats", _share("n_repeat_words", "n_words"), lambda x: x < 0.05, lambda x: x > 0.2),
    Rule("variety", _share("n_distinct_words", "n_words"), lambda x: x > 0.3, lambda x: x < 0.1),
    Rule("lines", _share("n_dup_lines", "n_words"), lambda x: x == 0, lambda x: x > 0.02),
]


@dataclass(frozen=True)
class LabelModel:
    """Share of good documents, and each rule's rate of bad votes on bad and on good documents."""

    good_share: float
    caught: dict[str, float]
    false_alarms: dict[str, float]

    def probability(self) -> Column:
        """Probability that a document with these votes is good."""
        logit = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, hit in self.caught.items():
            alarm = self.false_alarms[rule]
            logit = logit + F.when(F.col(rule) == -1, math.log(alarm / hit)).when(
                F.col(rule) == 1, math.log((1 - alarm) / (1 - hit))
            ).otherwise(0.0)
        return 1 / (1 + F.exp(-logit))


def fit_label_model(patterns: list[tuple[tuple[int, ...], int]], names: list[str], rounds: int = 100) -> LabelModel:
    """Expectation-maximisation over (votes, number of documents).

    A rule always stays more likely to object to bad text than to good text, so the two
    classes cannot change places. With no documents the starting values are returned.
    """
    good, hit, alarm = 0.85, [0.4] * len(names), [MAX_FALSE_ALARMS] * len(names)
    inside = lambda x, low, high: min(max(x, low), high)
    for _ in range(rounds if patterns else 0):
        totals = [[1e-9] * 4 for _ in names]  # bad and all votes on bad documents, then on good ones
        good_docs = all_docs = 0.0
        for votes, n in patterns:
            odds = math.log(good / (1 - good))
            for j, v in enumerate(votes):
                if v:
                    odds += math.log(alarm[j] / hit[j]) if v < 0 else math.log((1 - alarm[j]) / (1 - hit[j]))
            p = 1 / (1 + math.exp(-inside(odds, -500, 500)))
            good_docs, all_docs = good_docs + n * p, all_docs + n
            for t, v in zip(totals, votes, strict=True):
                if v:
                    t[0] += n * (1 - p) * (v < 0)
                    t[1] += n * (1 - p)
                    t[2] += n * p * (v < 0)
                    t[3] += n * p
        good = inside(good_docs / all_docs, 0.05, 0.99)
        alarm = [inside(t[2] / t[3], 0.001, MAX_FALSE_ALARMS) for t in totals]
        hit = [inside(t[0] / t[1], a + 0.01, 0.98) for t, a in zip(totals, alarm, strict=True)]
    return LabelModel(good, dict(zip(names, hit, strict=True)), dict(zip(names, alarm, strict=True)))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Counts, rule votes, ``quality_probability`` and ``kept`` for every row of ``docs``.

    A text under ``MIN_WORDS`` words, or with over ``MAX_REPEAT_PERCENT`` % of them in repeated
    windows, has ``base_failed`` and is never kept; the label model decides on the others.
    """
    checkpoint_root(docs.sparkSession)
    names = [r.name for r in RULES]
    counted = spread(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))).select(
        "doc_id", text_counts(F.col("_text")).alias("_n")
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    # the texts are read and counted once; what is kept of them is a few numbers a document
    voted = (
        counted.select("doc_id", "_n.*")
        .select("*", base_failed.alias("base_failed"), *[r.vote() for r in RULES])
        .checkpoint(eager=True)
    )
    patterns = [(tuple(r[:-1]), r[-1]) for r in voted.where("not base_failed").groupBy(*names).count().collect()]
    model = fit_label_model(sorted(patterns), names)
    return voted.withColumn("quality_probability", model.probability()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_probability") >= threshold)
    )
