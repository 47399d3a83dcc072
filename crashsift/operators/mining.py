"""Log templates learnt from the logs themselves.

A tree of fixed depth sorts the distinct messages: by their number of words, the first word, then the second and the
third. A word with more than ``MAX_BRANCHES`` values under its node varies, and becomes a placeholder. Beyond
the third word, what all messages of a leaf share stays, and the rest are placeholders too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACEHOLDER = "*"
MAX_BRANCHES = 5
#: Words that the tree branches on after the first.
DEPTH = 2


def learn_templates(messages: DataFrame, text: str = "clean_message", max_branches: int = MAX_BRANCHES) -> DataFrame:
    """(message, template) for every distinct message; the order and number of rows make no difference."""
    distinct = messages.select(F.col(text).alias("message")).distinct()
    tree = distinct.withColumn("words", F.split("message", " ")).select("message", "words", F.size("words").alias("n"), F.get("words", F.lit(0)).alias("word0"))
    node = ["n", "word0"]
    for level in range(1, DEPTH + 1):
        word = F.get("words", F.lit(level))
        values = tree.groupBy(*[F.col(c).alias(f"_{c}") for c in node]).agg(F.count_distinct(word).alias("values"))
        at_node = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in node]
        kept = F.when(F.col("values") > max_branches, PLACEHOLDER).otherwise(word)
        tree = tree.join(values, at_node).select("message", "words", *node, kept.alias(f"word{level}"))
        node.append(f"word{level}")
    leaf = F.struct(*node)
    tree = tree.select("message", "words", leaf.alias("leaf"))
    rest = tree.select("leaf", F.posexplode(F.slice("words", DEPTH + 2, F.greatest(F.size("words"), F.lit(1)))).alias("place", "word"))
    shared = rest.groupBy("leaf", "place").agg(F.when(F.min("word") == F.max("word"), F.min("word")).otherwise(PLACEHOLDER).alias("word"))
    tails = shared.groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("tail"))
    first = [F.col(f"leaf.word{i}") for i in range(DEPTH + 1)]
    template = F.concat_ws(" ", *first, F.col("tail.word"))
    named = tree.select("message", "leaf").join(tails.withColumnRenamed("leaf", "_leaf"), F.col("leaf").eqNullSafe(F.col("_leaf")), "left")
    return named.select("message", template.alias("template"))


def mine_templates(logs: DataFrame) -> DataFrame:
    """One row per learnt template of logs (clean_message, host, ts): its logs, messages, hosts and times."""
    counts = logs.groupBy("clean_message", "host").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    named = counts.join(learn_templates(counts), F.col("clean_message") == F.col("message"))
    return named.groupBy("template").agg(
        F.sum("n").alias("n_logs"), F.count_distinct("clean_message").alias("n_messages"), F.count_distinct("host").alias("n_hosts"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )
