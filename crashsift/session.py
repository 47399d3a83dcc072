"""Session settings and shared-folder helpers used by every job.

All jobs reason in UTC: log dates, naive timestamps in staged files and the
"now" of a run are UTC instants. Spark renders and truncates timestamps in the
session time zone, so jobs pin it before they build a plan.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Per-group limits up to this size are planned as a partial limit before the
# shuffle (WindowGroupLimit); the collection cap of 5,000 rows per host needs it
# raised from Spark's default of 1,000.
WINDOW_GROUP_LIMIT_THRESHOLD = 100_000


def use_utc(spark: SparkSession) -> None:
    """Pin the session to UTC and enable the optimizer features the jobs rely on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    current = int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if current < WINDOW_GROUP_LIMIT_THRESHOLD:
        spark.conf.set(
            "spark.sql.optimizer.windowGroupLimitThreshold", str(WINDOW_GROUP_LIMIT_THRESHOLD)
        )


def utc_instant(value) -> Column:
    """A timestamp for an instant given as ISO text or datetime; naive means UTC, None the time of the query.

    The literal is built from ISO text with an explicit zone, so it does not
    depend on the session or Python process time zone.
    """
    if value is None:
        return F.current_timestamp()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        text = value.isoformat()
    else:
        text = str(value).strip().replace(" ", "T")
    if not (text.endswith("Z") or "+" in text[10:] or "-" in text[10:]):
        text = text + "Z"
    return F.lit(text).cast("timestamp")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh temporary
    folder; on a cluster a missing setting is an error, because a folder local
    to one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="crashsift-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """The folders directly under ``folder``, in order of their names; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory())
    return [f"{folder.rstrip('/')}/{name}" for name in names]


def publish(spark: SparkSession, written: str, target: str, replaced: Callable[[str], bool]) -> None:
    """Move the folders under ``written`` to ``target``, in the place of those there whose names ``replaced`` picks.

    Nothing is deleted: what was there moves to ``target/_replaced``, which readers skip, as they skip every name that
    begins with an underscore. Only names change, on the driver; a broken move is completed by writing again.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def move(source: str, folder: str) -> None:
        fs.mkdirs(path(folder))
        if not fs.rename(path(source), path(folder, source.rsplit("/", 1)[1])):
            raise OSError(f"could not move {source} to {folder}")

    aside = f"{target.rstrip('/')}/_replaced/{uuid.uuid4().hex}"
    for old in subfolders(spark, target):
        if replaced(old.rsplit("/", 1)[1]):
            move(old, aside)
    for new in subfolders(spark, written):
        move(new, target.rstrip("/"))


def spread(df):
    """Spread rows over all cores before CPU-heavy per-row work, if the input has too few splits.

    A small table stored as one file scans as one partition, which would run
    regular-expression or JSON work on a single core. Large inputs already
    have more splits than cores and are returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


_CACHE_SCOPES: list[list] = []


def keep(df):
    """Cache a result that later steps read several times (memory, spilling to disk).

    Lost blocks are recomputed from a short lineage; iterative steps, whose
    lineage grows, cut it with ``checkpoint()`` instead. The cached DataFrame
    is recorded in every open ``cache_scope`` so its owner can release it.
    """
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    for scope in _CACHE_SCOPES:
        scope.append(kept)
    return kept


@contextmanager
def cache_scope():
    """Collect the DataFrames cached by ``keep`` inside the block, for releasing later."""
    scope: list = []
    _CACHE_SCOPES.append(scope)
    try:
        yield scope
    finally:
        _CACHE_SCOPES.remove(scope)


def release(cached) -> None:
    """Unpersist every DataFrame of a cache scope."""
    for df in cached:
        df.unpersist()
