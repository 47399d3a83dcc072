"""From raw documents to packed training sequences, in stages that each read what the last one kept.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet and
read again for the next one. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.llm import language, mixing, packing, simhash, surrogates
from crashsift.llm.quality import words_of
from crashsift.llm.queries import SOURCE_WEIGHTS, SURROGATE_KEY
from crashsift.llm.texts import row_key
from crashsift.session import fresh_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one or several of the languages that the labels name; without labels, all that have letters."""
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.identify_languages(docs, model).where(F.col("found.lang_pred") != language.UNKNOWN).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, or any if none has an id.

    A row that repeats the id and the text of another goes too.
    """
    keyed = docs.withColumn("_row", row_key())
    groups = simhash.near_duplicates(keyed, id_col="_row").groupBy(F.col("doc_id").alias("_row"), "component_id").count()
    ids = keyed.select("_row", "doc_id").distinct()
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row", "count")).alias("first")
    first = groups.join(ids, "_row").groupBy("component_id").agg(smallest).select("first._row", "first.count").checkpoint(eager=True)
    kept = keyed.join(first, "_row", "left_semi")
    repeated = first.where("count > 1")
    if not repeated.isEmpty():
        once = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        kept = kept.join(repeated, "_row", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data; the stated length follows the new text."""
    clean = surrogates.replace_personal_data(docs, SURROGATE_KEY)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target; a document taken twice is there twice."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences: (doc_id, start, length, sequence_id, sequence_length, offset, text).

    A row is a piece of a document with its own text, so the rows of a sequence, in order of ``offset``, are its
    contents. Documents longer than the longest sequence are cut; lengths and places are in words.
    """
    longest = F.lit(max(packing.SEQUENCE_LENGTHS))
    words = docs.select("doc_id", "text", words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), longest)
    own = F.when(F.size("words") <= longest, F.col("text")).otherwise(F.array_join(F.slice("words", F.col("start") + 1, longest), " "))
    length = F.least(longest, F.size("words") - F.col("start"))
    pieces = words.withColumn("start", F.explode(starts)).select(F.struct("doc_id", F.col("start").cast("bigint").alias("start"), own.alias("text")).alias("piece"), length.alias("length"))
    packed = packing.pack_sequences(pieces, "length", id_col="piece")
    return packed.select("doc_id.doc_id", "doc_id.start", "length", "sequence_id", "sequence_length", "offset", "doc_id.text")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what lies between them goes to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
