"""Ready-to-run jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url) as Parquet. Every job reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.llm import importance, language, minhash, mixing, packing, quality, repeats, simhash, surrogates, token_counts, url_filter, vector_search
from crashsift.llm.quality import words_of

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
SOURCE_WEIGHTS = (1, 2, 3)
#: Anyone with the key can link surrogates to originals: set your own in production.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "surrogates of the example jobs")


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are good text, by rules that vote and a label model that weighs them."""
    return quality.judge_quality(table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document under a byte vocabulary (a rank file; by default one in TOKENIZER_DIR)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counter = token_counts.TokenCounter.build(token_counts.read_vocabulary(path))
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, counter).select("row.doc_id", "found.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixing.plan_mix(table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten largest inner products for every hundredth vector, over all vectors."""
    return vector_search.top_inner_products(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return surrogates.replace_personal_data(table(spark, sf_dir, "documents"), SURROGATE_KEY)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    return repeats.repeated_passages(table(spark, sf_dir, "documents"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages may be used, by rules on host and path and by a list of unwanted hosts."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(table(spark, sf_dir, "pages"), rules)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences; lengths are in words."""
    docs = table(spark, sf_dir, "documents").select("doc_id", F.size(words_of(F.col("text"))).alias("n_words"))
    return packing.pack_sequences(docs, "n_words")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, that no language is learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of every document, its share, and the other languages in it."""
    docs = table(spark, sf_dir, "documents")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    judged = language.identify_languages(docs.select("doc_id", "text"), model)
    return judged.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "found.*")


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One document in twenty, drawn so that the words of the sample are like those of the benchmark; all documents with weight and score."""
    ranks = importance.importance_ranks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")


def document_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents share most of their four-word shingles, and the one of each group to keep."""
    return minhash.near_duplicates(table(spark, sf_dir, "documents"))
