"""TF-IDF, isolation forest and DBSCAN against hand-worked cases and brute force."""

import datetime as dt
import math
import random

import brute
import numpy as np
import pytest
from compare import assert_same, rows_of
from pyspark.sql import functions as F

from crashsift.operators import batch as batch_ops
from crashsift.operators import cluster, features, report
from crashsift.plans import analysis
from crashsift.plans import queries as q


def _batch(spark, cleans):
    base = dt.datetime(2024, 1, 1)
    rows = [(f"id{i:04d}", base - dt.timedelta(seconds=i), c) for i, c in enumerate(cleans)]
    return spark.createDataFrame(rows, "log_id string, ts timestamp, clean_message string")


def test_four_row_tfidf(spark):
    cleans = ["disk failed", "disk the disk failed", "empty message", "the system is down"]
    batch = _batch(spark, cleans)
    vectors = analysis.vectorize(batch)
    vocab = {r.term: (r.idx, r.df, r.idf) for r in vectors.vocabulary.collect()}
    assert sorted(vocab) == ["disk", "disk disk", "disk failed", "failed", "message"]
    assert abs(vocab["disk"][2] - 1.510826) < 1e-6 and abs(vocab["message"][2] - 1.916291) < 1e-6
    got = {r.clean_message: r.features for r in vectors.templates.collect()}
    expect = {
        "disk failed": [0.577350, 0, 0.577350, 0.577350, 0],
        "disk the disk failed": [0.725058, 0.459822, 0.362529, 0.362529, 0],
        "empty message": [0, 0, 0, 0, 1],
        "the system is down": [0, 0, 0, 0, 0],
    }
    for k, v in expect.items():
        assert np.allclose(got[k], v, atol=1e-6)


def test_tfidf_matches_python_over_store(spark, tables_dir):
    batch = batch_ops.analysis_batch(spark.read.parquet(f"{tables_dir}/stored_logs.parquet"), None)
    rows = batch.select("log_id", "clean_message").collect()
    vocab, idf, vecs = brute.tfidf([r.clean_message for r in rows], features.STOP_WORDS)
    got_vocab = q.batch_vocabulary(spark, tables_dir).orderBy("idx").collect()
    assert [r.term for r in got_vocab] == vocab
    got_idf = {r.term: r.idf for r in q.vocabulary_idf(spark, tables_dir).collect()}
    assert np.allclose([got_idf[t] for t in vocab], idf, atol=1e-12)
    got = {r.log_id: r.features for r in q.row_vectors(spark, tables_dir).collect()}
    assert len(got) == len(rows)
    worst = max(float(np.abs(np.array(got[r.log_id]) - v).max()) for r, v in zip(rows, vecs))
    assert worst < 1e-9


def test_forest_ignores_partitioning(spark, small_dir):
    stored = spark.read.parquet(f"{small_dir}/stored_logs.parquet")
    batch = batch_ops.analysis_batch(stored, None)
    vectors = analysis.vectorize(batch)
    one = analysis.detect(batch, vectors).templates.select("clean_message", "raw_score")
    batch2 = batch_ops.analysis_batch(stored.repartition(7), None)
    vectors2 = analysis.vectorize(batch2)
    two = analysis.detect(batch2, vectors2).templates.select("clean_message", "raw_score")
    assert_same(rows_of(one), rows_of(two))


def _labels(spark, values, eps, min_samples=2, scale=False):
    base = dt.datetime(2024, 1, 1)
    rows = [(f"id{i:03d}", base - dt.timedelta(seconds=i), f"t{i:03d}", [float(v) for v in vec])
            for i, vec in enumerate(values)]
    df = spark.createDataFrame(rows, "log_id string, ts timestamp, clean_message string, features array<double>")
    templates = cluster.anomaly_templates(df)
    if scale:
        templates = cluster.standardize(templates)
    else:
        templates = templates.withColumn("scaled", F.col("features"))
    labels = {r.clean_message: r.cluster_id for r in cluster.dbscan_templates(templates, eps, min_samples).collect()}
    return [labels[f"t{i:03d}"] for i in range(len(values))]


@pytest.mark.parametrize(
    "values,scale,eps,want",
    [
        ([0, 0, 1, 1, 1, 0.5], True, 0.8, [0, 0, 1, 1, 1, -1]),
        ([0, 0.75, 1.5, 5], False, 0.8, [0, 0, 0, -1]),
        ([0, 0.5], False, 0.5, [0, 0]),
        ([9, 0, 0, 9], False, 0.8, [0, 1, 1, 0]),
        ([0, 5, 10], False, 0.8, [-1, -1, -1]),
    ],
)
def test_cluster_cases(spark, values, scale, eps, want):
    assert _labels(spark, [[v] for v in values], eps, scale=scale) == want


def test_dbscan_matches_brute_force(spark):
    rng = random.Random(5)
    for trial in range(3):
        n = 40
        pts = [[rng.choice([0.0, 0.3, 1.0, 2.0]) + rng.random() * 0.5 for _ in range(3)] for _ in range(n)]
        pts += [pts[3], pts[3], pts[10]]  # repeated vectors
        min_samples = 2 if trial < 2 else 3
        got = _labels(spark, pts, 0.8, min_samples)
        want = brute.dbscan(np.array(pts), 0.8, min_samples)
        if min_samples == 2:
            assert got == want
        else:
            # border points may be reachable from two clusters; cores and noise must agree
            assert [g == -1 for g in got] == [w == -1 for w in want]


@pytest.mark.parametrize("min_samples", [2, 4])
def test_crowds_cluster_like_single_points(spark, min_samples):
    """Crowds about eps apart, some bridged only by their outermost members, with single points around them."""
    rng = random.Random(min_samples)
    centres = [[0, 0, 0], [0.86, 0, 0], [0, 0.8, 0.1], [4, 4, 4], [4.84, 4, 4], [9, 0, 0]]
    points = [[x + rng.uniform(-0.05, 0.05) for x in c] for c in centres for _ in range(12)]
    points += [[rng.uniform(-1, 10), rng.uniform(-1, 5), rng.uniform(-1, 5)] for _ in range(40)]
    points += [[9 + 0.8 * math.cos(a), 0.8 * math.sin(a), 0.0] for a in range(6)]
    rng.shuffle(points)
    frame = spark.createDataFrame(
        [(f"t{i:03d}", 1, f"l{i:03d}", dt.datetime(2024, 1, 1), p) for i, p in enumerate([[float(x) for x in p] for p in points])],
        "clean_message string, weight bigint, first_log_id string, first_ts timestamp, scaled array<double>",
    )
    found = {r.clean_message: r for r in cluster.dbscan_templates(frame, 0.8, min_samples, crowded=4).collect()}
    got = [found[f"t{i:03d}"].cluster_id for i in range(len(points))]
    distance = np.linalg.norm(np.array(points)[:, None] - np.array(points), axis=2) <= 0.8
    core = distance.sum(axis=1) >= min_samples
    assert [found[f"t{i:03d}"].core for i in range(len(points))] == core.tolist()
    want = brute.dbscan(np.array(points), 0.8, min_samples)
    assert [g for g, c in zip(got, core, strict=True) if c] == [w for w, c in zip(want, core, strict=True) if c]
    assert all((g == -1) == (w == -1) for g, w in zip(got, want, strict=True))


def test_neighbours_are_linked_without_listing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(cluster, "BLOCK_POINTS", 50)
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(0, 0.05, (200, 6)), rng.normal(3, 0.4, (60, 6))])
    rows = [(i, g, 1, p.tolist()) for g in "ab" for i, p in enumerate(points, 1000 * (g == "b"))]
    frame = spark.createDataFrame(rows, "node bigint, host string, weight bigint, scaled array<double>")
    nodes, links = cluster._core_links(frame, 3, "scaled", 0.8, ["host"], cluster.main_directions(frame, "scaled"))
    near = np.linalg.norm(points[:, None] - points, axis=2) <= 0.8
    core = near.sum(axis=1) >= 3
    assert {r.node: r.core for r in nodes.collect()} == {n: bool(core[n % 1000]) for n, *_ in rows}
    found = [(r.a, r.b) for r in links.collect()]
    assert all(a // 1000 == b // 1000 and (core[a % 1000] and core[b % 1000] or near[a % 1000, b % 1000]) for a, b in found)
    # 200 points in a ball make 19,900 pairs; each of the few meetings of blocks links 100 points at most
    assert len(found) < 8_000


def test_a_crowd_is_compared_as_a_few_units(spark):
    close = spark.range(3000).select(
        F.col("id").alias("node"), F.lit(1).alias("weight"), F.array(*[F.rand(i) * 0.01 for i in range(5)]).alias("scaled")
    ).checkpoint()
    crowds = cluster.find_crowds(close, 2, "scaled", 0.8, [], cluster.main_directions(close, "scaled"))
    assert crowds.count() >= 3000 - 16 * cluster.CROWDED
    assert crowds.select("centre").distinct().count() <= 16 * cluster.CROWD_CENTRES


def test_summary_cases(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [
        ("a", base, "ERROR", "m1", 0), ("b", base - dt.timedelta(seconds=1), "ERROR", "m2", 0),
        ("c", base - dt.timedelta(seconds=2), "WARN", "m3", 1), ("d", base - dt.timedelta(seconds=3), "ERROR", "m3", 1),
        ("e", base - dt.timedelta(seconds=4), "INFO", "m4", -1),
    ]
    df = spark.createDataFrame(rows, "log_id string, ts timestamp, level string, message string, cluster_id bigint")
    s = report.root_cause_summary(df).collect()[0]
    assert (s.root_cause_cluster, s.anomaly_count, s.cluster_size) == (0, 5, 2)
    assert s.sample_messages == ["m1", "m2"] and s.log_levels == {"ERROR": 2}
    noise_only = df.where("cluster_id = -1")
    s2 = report.root_cause_summary(noise_only).collect()[0]
    assert (s2.root_cause_cluster, s2.anomaly_count, s2.sample_messages, s2.log_levels) == (None, 1, None, None)
    empty = df.where("false")
    s3 = report.root_cause_summary(empty).collect()[0]
    assert s3.anomaly_count == 0 and s3.root_cause_cluster is None
    ranking = report.cluster_ranking(df).orderBy("rank").collect()
    assert [(r.rank, r.cluster_id, r.cluster_size) for r in ranking] == [(1, 0, 2), (2, 1, 2)]


def test_neighbours_match_brute_force(spark):
    rng = random.Random(9)
    points = [[rng.choice([0.0, 1.0, 2.0]) + rng.random() * 0.6 for _ in range(4)] for _ in range(150)] + [[1.0] * 4] * 3
    frame = spark.createDataFrame([(f"t{i:03d}", i % 2, v) for i, v in enumerate(points)], "t string, g int, scaled array<double>")
    near = {(i, j) for i in range(153) for j in range(i + 1, 153) if np.linalg.norm(np.subtract(points[i], points[j])) <= 1.1}
    name = lambda pairs: sorted((f"t{i:03d}", f"t{j:03d}") for i, j in pairs)
    assert len(near) > 100
    assert sorted((r.src, r.dst) for r in cluster.eps_neighbors(frame, "t", eps=1.1).collect()) == name(near)
    same = cluster.eps_neighbors(frame, "t", eps=1.1, group=["g"]).collect()
    assert sorted((r.src, r.dst) for r in same) == name((i, j) for i, j in near if (i - j) % 2 == 0)
    assert cluster.eps_neighbors(frame.limit(1), "t").count() == cluster.eps_neighbors(frame.limit(0), "t").count() == 0


def test_equal_vectors_are_compared_once(spark, monkeypatch):
    compared, within = [], cluster._pairs_within
    monkeypatch.setattr(cluster, "LISTED", 7, raising=False)
    monkeypatch.setattr(cluster, "_pairs_within", lambda points, *rest: compared.append(points.count()) or within(points, *rest))
    rows = [(f"t{i:02d}", i, [float(i % 3 // 2 * 5), 0.5 * (i % 3 % 2)]) for i in range(60)]
    found = cluster.eps_neighbors(spark.createDataFrame(rows, "t string, n int, scaled array<double>"), "t", extra=["n"]).collect()
    want = {(a[0], b[0], math.dist(a[2], b[2]), a[1], b[1]) for a in rows for b in rows if a[0] < b[0] and math.dist(a[2], b[2]) <= 0.8}
    assert len(found) == len(want) and {(r.src, r.dst, r.distance, r.n_src, r.n_dst) for r in found} == want
    assert compared == [3]


def test_terms_are_counted_without_moving_rows(spark, capsys):
    rows = [("a", ["x", "y", "x", "x y"]), ("b", []), ("a", ["y"]), (None, ["z", "z"])]
    counts = features.term_counts(spark.createDataFrame(rows, "log_id string, terms array<string>"), "log_id")
    got = sorted((str(r.log_id), r.term, r.tf) for r in counts.collect())
    assert got == [("None", "z", 2), ("a", "x", 2), ("a", "x y", 1), ("a", "y", 1), ("a", "y", 1)]
    counts.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_report_parts(spark):
    base = dt.datetime(2026, 2, 3)
    clusters = [1, 1, 0, -1, 0, 1, -1, 2]
    rows = [(f"l{i}", base - dt.timedelta(seconds=i), "ERROR" if i % 2 else "WARN", f"m{i}", "app", "H", -0.1 * i, c) for i, c in enumerate(clusters)]
    df = spark.createDataFrame(rows, "log_id string, ts timestamp, level string, message string, source string, host string, anomaly_score double, cluster_id bigint")
    scored = df.withColumn("anomaly", (F.col("cluster_id") >= 0).cast("int"))
    assert report.anomaly_rate(scored).collect() == [(8, 6, 75.0)]
    assert report.anomaly_rate(scored.limit(0)).collect() == [(0, 0, None)]
    assert {r.log_id for r in report.noise_split(df).where("part = 'noise'").collect()} == {"l3", "l6"}
    assert report.noise_split(df).where("part = 'member'").count() == 6
    assert report.cluster_overview(df).collect() == [(8, 2, 3)]
    assert sorted(report.cluster_sizes(df).collect()) == [(0, 2), (1, 3), (2, 1)]
    for rule, root in (("largest", 1), ("cluster_zero", 0)):
        records = report.anomaly_record(df, "r", base, rule).collect()
        assert {r.log_id for r in records if r.is_root_cause} == {f"l{i}" for i, c in enumerate(clusters) if c == root}
        assert sorted((r.log_id, r.message, r.cluster_id, r.anomaly_score) for r in records) == sorted((r[0], r[3], r[7], r[6]) for r in rows)
        assert {(r.run_id, r.source, r.host) for r in records} == {("r", "app", "H")}
