"""One analysis run over the log store, and the boot-time crash job built on it.

templates -> TF-IDF -> Isolation Forest -> anomalies -> scaling -> DBSCAN ->
root-cause report and anomaly records. Model steps run on distinct templates
with weights; results are joined back to log rows once, at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.operators import batch as batch_ops
from crashsift.operators import cluster, features, forest, report
from crashsift.session import cache_scope, checkpoint_root, keep, release

ANALYSIS_COLUMNS = ["log_id", "ts", "level", "message", "source", "host", "clean_message"]


def persisted_batch(stored_logs: DataFrame, limit: int | None = None) -> DataFrame:
    """The analysis batch with templates, kept in memory (spilling to disk) for reuse.

    Templates cost regular-expression work per row and every later step reads
    them; a lost cached block is recomputed from the store scan.
    """
    return keep(batch_ops.analysis_batch(stored_logs, limit).select(*ANALYSIS_COLUMNS))


@dataclass
class Vectors:
    """Weighted templates with TF-IDF ``features``, and the fitted vocabulary."""

    templates: DataFrame
    model: features.TfidfModel
    vocabulary: DataFrame
    weighted: DataFrame  # cached templates with terms, before vectorising


def vectorize(batch: DataFrame, max_features: int = features.MAX_FEATURES) -> Vectors:
    """Fit TF-IDF over the batch's weighted templates and vectorize each template once."""
    checkpoint_root(batch.sparkSession)
    weighted = keep(features.with_terms(batch_ops.template_weights(batch)))
    model, vocab = features.fit_tfidf(weighted, max_features)
    templates = keep(model.transform(weighted).drop("tokens", "terms"))
    return Vectors(templates, model, vocab, weighted)


@dataclass
class Detection:
    templates: DataFrame  # + raw_score, anomaly_score, anomaly
    offset: float | None
    n_rows: int
    forest: forest.Forest | None = None


def detect(
    batch: DataFrame,
    vectors: Vectors,
    contamination: float = forest.CONTAMINATION,
    n_trees: int = forest.N_TREES,
    sample_size: int = forest.SAMPLE_SIZE,
    seed: int = forest.SEED,
    approximate_offset: bool = False,
) -> Detection:
    """Fit the forest on log rows, score each template and flag the anomalous ones."""
    n_rows = vectors.model.n_rows
    if n_rows == 0:
        empty = vectors.templates.withColumn("raw_score", F.lit(None).cast("double"))
        return Detection(forest.flag_anomalies(empty, None), None, 0)
    fitted = forest.fit_forest(batch, vectors.templates, n_rows, n_trees, sample_size, seed)
    scored = keep(forest.iforest_score(vectors.templates, fitted))
    if approximate_offset:
        rows = batch.select("clean_message").join(scored.select("clean_message", "raw_score"), "clean_message")
        offset = forest.approx_score_offset(rows, contamination)
    else:
        offset = forest.score_offset(scored, contamination)
    return Detection(forest.flag_anomalies(scored, offset), offset, n_rows, fitted)


def cluster_anomalies(
    anomalies: DataFrame,
    eps: float = cluster.EPS,
    min_samples: int = cluster.MIN_SAMPLES,
) -> DataFrame:
    """Cluster anomaly rows (log_id, ts, clean_message, features, ...); adds ``cluster_id``.

    Scaling statistics come from the anomaly rows only, repeats counted.
    """
    templates = keep(cluster.anomaly_templates(anomalies))
    scaled = cluster.standardize(templates)
    labels = cluster.dbscan_templates(scaled, eps, min_samples)
    return batch_ops.attach_results(anomalies.drop("features"), labels.select("clean_message", "cluster_id"))


@dataclass
class AnalysisResult:
    scored: DataFrame  # every batch row with anomaly and anomaly_score
    clustered: DataFrame  # anomalous rows with cluster_id
    records: DataFrame  # anomaly records of this run
    summary: DataFrame  # one-row root-cause summary
    vocabulary: DataFrame
    offset: float | None
    batch: DataFrame  # the persisted analysis batch
    cached: list[DataFrame]  # everything this run cached, batch included

    def release(self) -> None:
        """Drop what the run cached, once its results have been written or read."""
        release(self.cached)


def analyze_logs(
    stored_logs: DataFrame,
    as_of,
    run_id: str,
    limit: int | None = batch_ops.BATCH_SIZE,
    max_features: int = features.MAX_FEATURES,
    contamination: float = forest.CONTAMINATION,
    eps: float = cluster.EPS,
    min_samples: int = cluster.MIN_SAMPLES,
    root_cause_rule: str = "largest",
    approximate_offset: bool = False,
) -> AnalysisResult:
    """Analyse the newest ``limit`` stored logs (all of them for ``None``).

    Intermediate results are cached for the run; ``release()`` drops them.
    """
    with cache_scope() as cached:
        batch = persisted_batch(stored_logs, limit)
        vectors = vectorize(batch, max_features)
        detection = detect(batch, vectors, contamination, approximate_offset=approximate_offset)
        per_template = detection.templates.select(
            "clean_message", "features", "anomaly_score", "anomaly"
        )
        scored = batch_ops.attach_results(batch, per_template)
        anomalies = scored.where(F.col("anomaly") == 1)
        # clustering iterates; cut its lineage so report plans stay small
        clustered = cluster_anomalies(anomalies, eps, min_samples).checkpoint(eager=True)
    return AnalysisResult(
        scored=scored.drop("features"),
        clustered=clustered,
        records=report.anomaly_record(clustered, run_id, as_of, root_cause_rule),
        summary=report.root_cause_summary(clustered),
        vocabulary=vectors.vocabulary,
        offset=detection.offset,
        batch=batch,
        cached=cached,
    )
