"""An anomaly model that is fitted once, stored, and applied to later logs.

The stored model holds the vocabulary with its weights, the forest and the score
that separates anomalies: one row of bounded size, whatever it was fitted on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.operators import batch as batch_ops
from crashsift.operators.features import TfidfModel, with_terms
from crashsift.operators.forest import Forest, iforest_score
from crashsift.plans import analysis
from crashsift.session import cache_scope, keep, release

MODEL_SCHEMA = (
    "terms array<string>, idf array<double>, n_rows bigint, sample_size bigint, offset double, trees array<struct<"
    "feature: array<bigint>, threshold: array<double>, left: array<bigint>, right: array<bigint>, path: array<double>>>"
)


@dataclass(frozen=True)
class AnomalyModel:
    """``offset`` is None for a model fitted on no logs; such a model scores nothing."""

    tfidf: TfidfModel
    forest: Forest | None
    offset: float | None


def fit_model(logs: DataFrame) -> AnomalyModel:
    """Fit vocabulary, weights, forest and percentile on all of ``logs``, as an analysis run does."""
    with cache_scope() as cached:
        batch = analysis.persisted_batch(logs)
        vectors = analysis.vectorize(batch)
        found = analysis.detect(batch, vectors)
    release(cached)
    return AnomalyModel(vectors.model, found.forest, found.offset)


def save_model(spark: SparkSession, model: AnomalyModel, folder: str) -> None:
    """Store the model in a new folder."""
    f = model.forest
    trees = [] if f is None else list(zip(*(a.tolist() for a in (f.feature, f.threshold, f.left, f.right, f.path)), strict=True))
    row = (list(model.tfidf.terms), list(model.tfidf.idf), model.tfidf.n_rows, f.psi if f else 0, model.offset, trees)
    spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1).write.parquet(folder)


def load_model(spark: SparkSession, folder: str) -> AnomalyModel:
    row = spark.read.schema(MODEL_SCHEMA).parquet(folder).first()
    forest = Forest(*(np.array(a) for a in zip(*row.trees, strict=True)), row.sample_size) if row.trees else None
    return AnomalyModel(TfidfModel(tuple(row.terms), tuple(row.idf), row.n_rows), forest, row.offset)


def score_logs(logs: DataFrame, model: AnomalyModel) -> DataFrame:
    """(log_id, clean_message, known_terms, anomaly_score, is_anomaly) for every log.

    Each distinct template is scored once. A score depends on nothing but the model and the template.
    """
    batch = keep(batch_ops.analysis_batch(logs).select("log_id", "clean_message"))
    templates = with_terms(batch.select("clean_message").distinct())
    known = F.size(F.array_distinct(model.tfidf.vocabulary_positions())) if model.tfidf.width else F.lit(0)
    vectors = model.tfidf.transform(templates.withColumn("known_terms", known)).drop("tokens", "terms")
    if model.forest is None:
        scored = vectors.withColumn("raw_score", F.lit(None).cast("double"))
    else:
        scored = iforest_score(vectors, model.forest)
    score = F.col("raw_score") - F.lit(model.offset).cast("double")
    results = scored.select(
        "clean_message", "known_terms", score.alias("anomaly_score"), F.coalesce(score < 0, F.lit(False)).alias("is_anomaly")
    )
    return batch_ops.attach_results(batch, results).select("log_id", "clean_message", "known_terms", "anomaly_score", "is_anomaly")
