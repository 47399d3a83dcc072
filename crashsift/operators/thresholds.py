"""Alert thresholds for any range of days, from one small summary of scores for each day.

A summary is a quantile sketch (KLL). Sketches of neighbouring days merge into that of the range,
so the scores themselves are read once, when their day is summed up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Size of a sketch: ranks are off by about a quarter of a per cent; up to so many scores they are exact.
SKETCH_SIZE = 2048
WORST_SHARE = 0.2


def daily_score_summaries(anomalies: DataFrame, ts: str = "ts", score: str = "anomaly_score") -> DataFrame:
    """(day, n_scores, scores): how many anomalies each UTC day has, and a sketch of their scores."""
    return anomalies.where(F.col(score).isNotNull()).groupBy(F.to_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("n_scores"), F.kll_sketch_agg_double(score, F.lit(SKETCH_SIZE)).alias("scores")
    )


def period_score_thresholds(summaries: DataFrame, share: float = WORST_SHARE) -> DataFrame:
    """(first_day, last_day, n_scores, score_threshold) for every range between two days that have a summary.

    Each range is the one before it plus one day.
    """
    earliest = summaries.agg(F.min("day")).first()[0]
    days = summaries.select(F.col("day").alias("first_day"))
    ranges = summaries.withColumn("first_day", F.explode(F.sequence(F.lit(earliest).cast("date"), F.col("day")))).join(days, "first_day")
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = ranges.select("first_day", F.col("day").alias("last_day"), F.sum("n_scores").over(so_far).alias("n_scores"), F.kll_merge_agg_double("scores", F.lit(SKETCH_SIZE)).over(so_far).alias("scores"))
    return merged.select("first_day", "last_day", "n_scores", F.kll_sketch_get_quantile_double("scores", F.lit(share)).alias("score_threshold"))
