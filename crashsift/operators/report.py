"""Root-cause report over clustered anomalies.

Input rows are anomalous logs with ``cluster_id`` (-1 for noise) and the
analysis columns (log_id, ts, level, message, source, host). The largest
cluster is the likely root cause; a tie goes to the cluster seen first in row
order, which is the lower cluster number. Per-cluster samples use a per-group
limit, so no cluster is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashsift.operators.batch import row_order
from crashsift.operators.ordering import with_global_index
from crashsift.session import utc_instant

NOISE = -1
# Sample rows shown per cluster in the report.
N_SAMPLES = 5
# Which cluster the stored ``is_root_cause`` flag marks: the largest, or cluster 0 as
# the original job stored it.
ROOT_CAUSE_RULES = ("largest", "cluster_zero")


def anomaly_rate(scored: DataFrame) -> DataFrame:
    """One row: analysed logs, anomalies among them, and their percentage (null for no logs)."""
    return scored.agg(
        F.count(F.lit(1)).alias("total_logs"),
        F.count_if(F.col("anomaly") == 1).alias("anomaly_count"),
    ).select(
        F.col("total_logs").cast("bigint"),
        F.col("anomaly_count").cast("bigint"),
        F.try_divide(F.col("anomaly_count") * F.lit(100.0), F.col("total_logs")).alias("anomaly_pct"),
    )


def anomaly_filter(scored: DataFrame) -> DataFrame:
    """The flagged rows of a scored batch."""
    return scored.where(F.col("anomaly") == 1)


def noise_split(clustered: DataFrame) -> DataFrame:
    """Each anomaly with ``part``: 'member' of a cluster or 'noise'."""
    return clustered.select(
        "log_id",
        "cluster_id",
        F.when(F.col("cluster_id") == NOISE, F.lit("noise")).otherwise(F.lit("member")).alias("part"),
    )


def cluster_overview(clustered: DataFrame) -> DataFrame:
    """One row: anomalies (noise included), noise points and distinct non-noise clusters."""
    return clustered.agg(
        F.count(F.lit(1)).cast("bigint").alias("anomaly_count"),
        F.count_if(F.col("cluster_id") == NOISE).cast("bigint").alias("noise_count"),
        F.count_distinct(F.when(F.col("cluster_id") != NOISE, F.col("cluster_id")))
        .cast("bigint")
        .alias("cluster_count"),
    )


def cluster_sizes(clustered: DataFrame) -> DataFrame:
    """Rows per cluster, noise excluded."""
    return (
        clustered.where(F.col("cluster_id") != NOISE)
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    )


def cluster_level_counts(clustered: DataFrame) -> DataFrame:
    """Level histogram of each non-noise cluster."""
    return (
        clustered.where(F.col("cluster_id") != NOISE)
        .groupBy("cluster_id", "level")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def cluster_ranking(clustered: DataFrame) -> DataFrame:
    """Clusters by size descending; ties by first row in row order (the lower cluster number)."""
    first_key = F.struct((-F.unix_micros("ts")).alias("t"), F.col("log_id").alias("id"))
    per_cluster = (
        clustered.where(F.col("cluster_id") != NOISE)
        .groupBy("cluster_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("cluster_size"),
            F.min(first_key).alias("_first"),
        )
    )
    ranked = with_global_index(
        per_cluster,
        [F.col("cluster_size").desc(), F.col("_first").asc(), F.col("cluster_id").asc()],
        "_pos",
    )
    return ranked.select(
        (F.col("_pos") + 1).cast("int").alias("rank"), "cluster_id", "cluster_size"
    )


def root_cause_cluster(clustered: DataFrame, weight: Column | None = None) -> DataFrame:
    """Zero or one row: the largest cluster, first seen winning ties; a row may stand for ``weight`` logs."""
    size = F.sum(F.lit(1) if weight is None else weight)
    first_key = F.struct((-F.unix_micros("ts")).alias("t"), F.col("log_id").alias("id"))
    per_cluster = (
        clustered.where(F.col("cluster_id") != NOISE)
        .groupBy("cluster_id")
        .agg(
            size.cast("bigint").alias("cluster_size"),
            F.min(first_key).alias("_first"),
        )
    )
    return (
        per_cluster.orderBy(F.col("cluster_size").desc(), F.col("_first").asc())
        .limit(1)
        .select("cluster_id", "cluster_size")
    )


def cluster_samples(clustered: DataFrame, n_samples: int = N_SAMPLES) -> DataFrame:
    """The first ``n_samples`` rows of each cluster and of the noise, in row order."""
    w = Window.partitionBy("cluster_id").orderBy(*row_order())
    return (
        clustered.withColumn("sample_no", F.row_number().over(w))
        .where(F.col("sample_no") <= n_samples)
        .select("cluster_id", "sample_no", "log_id", "ts", "level", "message")
    )


def root_cause_summary(clustered: DataFrame, n_samples: int = N_SAMPLES) -> DataFrame:
    """One row: root cluster, its size, sample messages, level histogram and the anomaly total.

    Cluster fields are null when every anomaly is noise or there are none.
    The parts (total, root cluster, its samples, its level counts) are each
    at most a few rows; they are stacked and folded by one aggregate, so no
    part is joined to another and nothing but these bounded rows is gathered.
    """
    root = root_cause_cluster(clustered)
    root_id = F.broadcast(root.select(F.col("cluster_id").alias("_root")))  # zero or one row
    in_root = F.col("cluster_id") == F.col("_root")
    sample_t = "struct<n:int,message:string>"
    level_t = "struct<level:string,n:bigint>"

    def part(df, total=None, root_col=None, size=None, sample=None, level=None):
        return df.select(
            (total if total is not None else F.lit(None)).cast("bigint").alias("total"),
            (root_col if root_col is not None else F.lit(None)).cast("bigint").alias("root"),
            (size if size is not None else F.lit(None)).cast("bigint").alias("size"),
            (sample if sample is not None else F.lit(None)).cast(sample_t).alias("sample"),
            (level if level is not None else F.lit(None)).cast(level_t).alias("level"),
        )

    totals = part(clustered.agg(F.count(F.lit(1)).alias("n")), total=F.col("n"))
    roots = part(root, root_col=F.col("cluster_id"), size=F.col("cluster_size"))
    samples = part(
        cluster_samples(clustered, n_samples).join(root_id, in_root, "left_semi"),
        sample=F.struct(F.col("sample_no").alias("n"), F.col("message")),
    )
    levels = part(
        cluster_level_counts(clustered).join(root_id, in_root, "left_semi"),
        level=F.struct("level", "n"),
    )
    stacked = totals.unionByName(roots).unionByName(samples).unionByName(levels)
    has_root = F.max("root").isNotNull()
    return stacked.agg(
        F.max("root").alias("root_cause_cluster"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("anomaly_count"),
        F.max("size").alias("cluster_size"),
        F.when(
            has_root,
            F.transform(F.array_sort(F.collect_list("sample")), lambda x: x["message"]),
        ).alias("sample_messages"),
        F.when(has_root, F.map_from_entries(F.collect_list("level")))
        .cast("map<string,bigint>")
        .alias("log_levels"),
    )


def anomaly_record(
    clustered: DataFrame,
    run_id: str,
    as_of,
    root_cause_rule: str = "largest",
    root: DataFrame | None = None,
) -> DataFrame:
    """The stored record of each anomaly, with ``is_root_cause`` by the chosen rule.

    ``largest`` flags the report's root cluster; ``cluster_zero`` flags cluster 0
    as the original job stored it. ``root`` (cluster_id) names the root cluster where ``clustered`` has only some of the anomalies.
    """
    if root_cause_rule not in ROOT_CAUSE_RULES:
        raise ValueError(f"root_cause_rule must be one of {ROOT_CAUSE_RULES}")
    if root_cause_rule == "largest":
        root = root_cause_cluster(clustered) if root is None else root
        root = F.broadcast(root.select(F.col("cluster_id").alias("_root")))
        flagged = clustered.join(root, F.col("cluster_id") == F.col("_root"), "left").withColumn(
            "is_root_cause", F.col("_root").isNotNull()
        )
    else:
        flagged = clustered.withColumn("is_root_cause", F.col("cluster_id") == F.lit(0))
    return flagged.select(
        F.lit(run_id).alias("run_id"),
        "log_id",
        "ts",
        "level",
        "message",
        "source",
        "host",
        F.col("anomaly_score").cast("double").alias("anomaly_score"),
        F.col("cluster_id").cast("bigint").alias("cluster_id"),
        F.col("is_root_cause").cast("boolean").alias("is_root_cause"),
        utc_instant(as_of).alias("analysed_at"),
    )
