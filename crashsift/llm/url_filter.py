"""Block and allow rules for URLs, looked up in a cascade of Bloom filters instead of a join.

A rule names a host and the beginning of a path. It fits that host and its subdomains; the
longest rule that fits a URL decides. Every pair of host ending and path beginning that occurs
in the corpus is a key. The first filter holds the listed keys, the second the keys of
the corpus that the first one takes for listed by mistake, the third the listed keys that the
second one takes for such mistakes, and so on until a filter makes none. For the keys of the
corpus the answer is then exact.

The first filter gets so many hash places that it mistakes about as many keys of the corpus as are listed.
All filters together then grow with the list and with the number of digits of the corpus's size, not with
the corpus itself, so they travel inside the query plan: about two bytes of the plan for each listed key and doubling of the corpus.

Hosts that no rule names are judged by the words between the dots and hyphens of their names. The words have a
cascade of their own, over all words that occur in the corpus's hosts.

Defined results: a null URL and one without ``://`` have an empty host and path, and no rule;
repeated rows are judged each; without rules every URL gets the default verdict.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.llm.quality import let
from crashsift.session import checkpoint_root

#: Hash places of a key in the filters after the first, at least; a key not in the filter passes one time in 16.
HASHES = 4
#: Words in a host's name that put it on the list of unwanted hosts.
UNWANTED = ["adult", "ads", "bets", "casino", "pills", "porn", "spam", "xxx"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host in lower case, path) of a URL; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit, longest first: endings of the host with beginnings of the path."""

    def keys(labels: Column) -> Column:
        count = F.size(labels)
        ends = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(labels, i, count), "."))
        starts = [F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]
        paired = F.flatten(F.transform(ends, lambda end: F.array(*[F.concat(end, s) for s in starts])))
        by_length = F.sort_array(F.transform(F.array_compact(paired), lambda k: F.struct(F.length(k), k.alias("key"))), asc=False)
        return F.transform(by_length, lambda x: x["key"])

    return let(F.split(host, r"\."), keys) if path_lengths else F.array().cast("array<string>")


@dataclass(frozen=True)
class Bloom:
    """A bit table as text: 64-bit words in decimal, so that it is a single constant of the plan."""

    bits: int
    hashes: int
    level: int
    words: str

    def has(self, key: Column) -> Column:
        table = F.split(F.lit(self.words), ",").cast("array<bigint>")
        found = F.lit(True)
        for place in _places(key, self.bits, self.hashes, self.level):
            found = found & (F.getbit(F.get(table, (place / 64).cast("int")), (place % 64).cast("int")) == 1)
        return found


def _places(key: Column, bits: int, hashes: int, level: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]


def build_bloom(keys: DataFrame, count: int, others: int, level: int) -> Bloom:
    """A filter over ``count`` keys (key) that takes about as many of the ``others`` for its own, or fewer.

    Its words are gathered as one row whose size follows the number of keys.
    """
    hashes = max(HASHES, math.ceil(math.log2(max(others, 1) / max(count, 1))))
    bits = math.ceil(max(count, 1) * hashes / math.log(2) / 64) * 64
    marked = keys.select(F.explode(F.array(*_places(F.col("key"), bits, hashes, level))).alias("place")).select(
        (F.col("place") / 64).cast("bigint").alias("word"), F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bit")
    )
    empty = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bit"))
    words = marked.unionByName(empty).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    row = words.agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("all")).select(
        F.array_join(F.transform("all", lambda x: x["bits"].cast("string")), ",")
    )
    return Bloom(bits, hashes, level, row.first()[0])


@dataclass(frozen=True)
class Cascade:
    """Filters in order; a key is listed if the first filter without it has an odd place (from 0)."""

    levels: tuple[Bloom, ...]

    def lists(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for i, bloom in reversed(list(enumerate(self.levels))):
            answer = F.when(~bloom.has(key), F.lit(i % 2 == 1)).otherwise(answer)
        return answer


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """Filters that tell the keys of ``listed`` from all others of ``universe`` (both: key, distinct)."""
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    count, others, levels = inside.count(), outside.count(), []
    while not levels or count:
        levels.append(build_bloom(inside, count, others, len(levels)))
        mistaken = outside.where(levels[-1].has(F.col("key"))).checkpoint(eager=True)
        inside, outside, count, others = mistaken, inside, mistaken.count(), count
    return Cascade(tuple(levels))


def host_words(host: Column) -> Column:
    """The words between the dots and hyphens of a host's name."""
    return F.split(host, "[.-]")


def filter_urls(
    pages: DataFrame, rules: DataFrame, blocked_words: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has (host, path, verdict: allow or block), each host and path once. Where no rule
    fits, a host with one of ``blocked_words`` (key, each once; by default ``UNWANTED``) is blocked, others allowed.
    """
    checkpoint_root(pages.sparkSession)
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().orderBy(F.length("path")).collect()]
    keyed = parts.withColumn("_keys", rule_keys(F.col("host"), F.col("path"), lengths))
    universe = keyed.select(F.explode("_keys").alias("key")).distinct().checkpoint(eager=True)
    listed = lambda verdict: rules.where(F.col("verdict") == verdict).select(F.concat("host", "path").alias("key"))
    block, allow = (build_cascade(universe, listed(v)) for v in ("block", "allow"))
    if blocked_words is None:
        blocked_words = pages.sparkSession.createDataFrame([(w,) for w in UNWANTED], "key string")
    words = parts.select(F.explode(host_words(F.col("host"))).alias("key")).distinct().checkpoint(eager=True)
    unwanted = build_cascade(words, blocked_words.join(words, "key", "left_semi"))
    judged = F.transform(
        "_keys",
        lambda k: F.struct(k.alias("rule"), F.when(block.lists(k), "block").when(allow.lists(k), "allow").alias("verdict")),
    )
    default = F.when(F.exists(host_words(F.col("host")), unwanted.lists), "block").otherwise("allow")
    return keyed.withColumn("_rule", F.get(F.filter(judged, lambda x: x["verdict"].isNotNull()), F.lit(0))).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", default).alias("verdict")
    )
