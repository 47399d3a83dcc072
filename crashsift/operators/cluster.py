"""Density clustering of anomalous templates (DBSCAN; Ester et al., KDD 1996).

Anomalies are clustered as weighted templates: rows with equal templates have
equal vectors, so a template of weight w stands for w points at distance 0.

* Scaling: z-scores per feature over the anomaly rows (population deviation);
  a feature constant over the anomalies becomes 0.
* Neighbours: an exact similarity self-join. Every vector is projected onto the
  few orthonormal directions along which the anomalies vary most, and each
  projection is cut into cells of width ``eps``. Points in the order of their cells
  form blocks. A projection never increases a distance, so only blocks whose
  projections come within ``eps`` of each other meet. Each meeting is one task's
  work: matrix products rule out most pairs, and the true distance decides on the rest.
* Crowds: distinct vectors that lie close to a common centre are all neighbours
  of each other, so where many meet they are joined as one unit. Units are
  compared by centre and radius, and member by member only where that leaves
  open whether they touch and the answer could still change a cluster.
  Clustering needs no list of all pairs: a meeting yields the weight of each point's
  neighbours, and as many links as connect the core points that it brings together.
* Core points: a template is core when its own weight plus its neighbours'
  weights reach ``min_samples``.
* Clusters: connected components of core templates under the neighbour
  relation, found by alternating large-star and small-star rounds (Kiveris
  et al., SoCC 2014) with a checkpoint per round. A border template joins the
  lowest-numbered cluster among its core neighbours; the rest are noise (-1).
* Numbering: clusters are numbered 0, 1, ... by their first core row in row
  order (``ts`` descending, ``log_id`` ascending).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashsift.operators.ordering import with_global_index
from crashsift.session import checkpoint_root, keep

# DBSCAN settings: neighbourhood radius and the points (self included) that make a core point.
EPS = 0.8
MIN_SAMPLES = 2
# Projections used to cut the vector space into cells for the neighbour join.
N_PROJECTIONS = 4
# Points that one task compares with as many others.
BLOCK_POINTS = 1024
# A crowd's members lie within this share of eps of its centre, so all of them are neighbours.
CROWD_RADIUS = 1 / 8
# Crowds are looked for where a cell holds more distinct vectors than this, around so many centres at a time.
CROWDED = 64
CROWD_CENTRES = 16
# Clustering joins crowds only where a cell holds more distinct vectors than this; fewer are compared faster in blocks.
PACKED = 65_536
# Points with equal vectors that are listed together when all pairs are asked for.
LISTED = 512
# Safety bound on connected-component rounds; each round at least halves the work left.
MAX_COMPONENT_ROUNDS = 64


def anomaly_templates(anomalies: DataFrame, features: str = "features") -> DataFrame:
    """Collapse anomaly rows to templates: weight, first row (ts, log_id) and the shared vector."""
    first_key = F.struct((-F.unix_micros("ts")).alias("t"), F.col("log_id").alias("id"))
    return anomalies.groupBy("clean_message").agg(
        F.count(F.lit(1)).alias("weight"),
        F.min_by(F.struct("log_id", "ts"), first_key).alias("_first"),
        F.any_value(features).alias("features"),
    ).select(
        "clean_message",
        "weight",
        F.col("_first.log_id").alias("first_log_id"),
        F.col("_first.ts").alias("first_ts"),
        "features",
    )


def feature_moments(templates: DataFrame, features: str = "features", weight: str = "weight") -> list[tuple]:
    """Per feature position over weighted rows: (mean, population deviation, is_constant).

    Two passes (mean, then squared deviations) over one row per (template,
    position); only one row per feature position reaches the driver.
    """
    entries = templates.select(
        F.col(weight).cast("double").alias("_w"), F.posexplode(features).alias("j", "x")
    )
    first = entries.groupBy("j").agg(
        (F.sum(F.col("_w") * F.col("x")) / F.sum("_w")).alias("mean"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    )
    second = entries.join(F.broadcast(first), "j").groupBy("j", "mean", "lo", "hi").agg(
        F.sqrt(F.sum(F.col("_w") * (F.col("x") - F.col("mean")) ** 2) / F.sum("_w")).alias("sd")
    )
    rows = second.orderBy("j").collect()  # one row per feature position
    return [(r["mean"], r["sd"], r["lo"] == r["hi"]) for r in rows]


def standardize(templates: DataFrame, features: str = "features", weight: str = "weight",
                out: str = "scaled") -> DataFrame:
    """Add ``out``: z-scored features; constant features (min == max) give 0."""
    moments = feature_moments(templates, features, weight)
    if not moments:
        return templates.withColumn(out, F.array().cast("array<double>"))
    means = F.array(*[F.lit(float(m)) for m, _, _ in moments])
    scales = F.array(*[F.lit(float(s) if (s and not c) else 1.0) for _, s, c in moments])
    constant = F.array(*[F.lit(bool(c)) for _, _, c in moments])
    return templates.withColumn(
        out,
        F.transform(
            features,
            lambda x, j: F.when(F.get(constant, j), F.lit(0.0)).otherwise(
                (x - F.get(means, j)) / F.get(scales, j)
            ),
        ),
    )


def main_directions(points: DataFrame, vec: str, n: int = N_PROJECTIONS) -> list[list[float]]:
    """Up to ``n`` orthonormal directions along which the vectors vary most, none for fewer than two points.

    Shorter vectors count as filled up with zeros.
    """
    count, width = points.agg(F.count(F.lit(1)), F.max(F.size(vec))).first()
    if count < 2 or not width:
        return []
    filled = F.concat(vec, F.array_repeat(F.lit(0.0), F.lit(width) - F.size(vec)))
    model = PCA(k=min(n, width), inputCol="v", outputCol="_").fit(points.select(array_to_vector(filled).alias("v")))
    return model.pc.toArray().T.tolist()


def _dot(vec: Column, direction: list[float]) -> Column:
    coeffs = F.array(*[F.lit(float(c)) for c in direction])
    return F.aggregate(
        F.zip_with(vec, coeffs, lambda a, b: F.coalesce(a * b, F.lit(0.0))),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v
    )


def eps_neighbors(points: DataFrame, key: str, vec: str = "scaled", eps: float = EPS,
                  extra: list[str] | None = None, group: list[str] | None = None) -> DataFrame:
    """Pairs (src, dst) of distinct keys with ``src < dst`` whose vectors lie within ``eps``.

    With ``group`` columns, only points of the same group are paired.
    Output columns: group, src, dst, distance, plus ``<col>_src`` / ``<col>_dst`` for ``extra``.
    """
    group, extra = list(group or []), list(extra or [])
    spark = points.sparkSession
    checkpoint_root(spark)
    points = points.select(*group, key, vec, *extra).checkpoint(eager=True)
    # equal vectors have equal neighbours: each is compared once, and its points are listed in blocks
    vectors = points.groupBy(*group, vec).agg(F.min(key).alias("_v"), F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    block = F.pmod(F.xxhash64(key), F.ceil(F.col("_n") / LISTED)).alias("_block")
    listed = points.join(vectors, [*group, vec]).select(*group, "_v", block, F.struct(F.col(key).alias("key"), *extra).alias("_point"))
    listed = listed.groupBy(*group, "_v", "_block").agg(F.collect_list("_point").alias("_points")).checkpoint(eager=True)
    near = _pairs_within(vectors, "_v", vec, eps, [], group, main_directions(vectors, vec)).select(*group, F.col("src").alias("_a"), F.col("dst").alias("_b"), "_d2")
    same = vectors.select(*group, F.col("_v").alias("_a"), F.col("_v").alias("_b"), squared_distance(F.col(vec), F.col(vec)).alias("_d2")).where("_d2 = 0")
    end = lambda a, n, p: listed.select(*group, F.col("_v").alias(a), F.col("_block").alias(n), F.col("_points").alias(p))
    blocks = near.unionByName(same).join(end("_a", "_i", "_x"), [*group, "_a"]).join(end("_b", "_j", "_y"), [*group, "_b"]).where("_a != _b or _i <= _j")
    # few rows that yield many pairs each: dealt evenly over a fixed number of tasks
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    pairs = (
        blocks.withColumn("distance", F.sqrt("_d2")).repartition(tasks, "_a", "_i", "_b", "_j")
        .select(*group, "distance", (F.col("_a").eqNullSafe(F.col("_b")) & (F.col("_i") == F.col("_j"))).alias("_own"), "_y", F.explode("_x").alias("_p"))
        .select(*group, "distance", "_own", "_p", F.explode("_y").alias("_q"))
        .where("not _own or _p.key < _q.key")
    )
    first = F.col("_p.key") < F.col("_q.key")
    of = lambda c, one, other: F.when(first, F.col(f"{one}.{c}")).otherwise(F.col(f"{other}.{c}"))
    ends = [of(c, *sides).alias(f"{c}_{name}") for name, sides in (("src", ("_p", "_q")), ("dst", ("_q", "_p"))) for c in extra]
    return pairs.select(*group, of("key", "_p", "_q").alias("src"), of("key", "_q", "_p").alias("dst"), "distance", *ends)


def _in_blocks(points: DataFrame, vec: str, key: str, eps: float, group: list[str], directions: list[list[float]]) -> tuple[DataFrame, DataFrame]:
    """(points with their ``_block``, meetings of two blocks as rows ``_i``, ``_j`` for each ``_block`` of the two).

    Points are numbered by group and cell, so that a block takes up little room. Two blocks meet
    if their groups and their projections are close enough; each also meets itself.
    """
    # a little wider than eps, so that rounding can't part two neighbours
    place = F.array(*[_dot(F.col(vec), d) / F.lit(eps * (1 + 1e-9)) for d in directions]).cast("array<double>")
    cell = F.transform("_place", lambda x: F.floor(x))
    placed = with_global_index(points.withColumn("_place", place), [*map(F.col, group), cell, F.col(key)], "_block")
    placed = placed.withColumn("_block", F.floor(F.col("_block") / BLOCK_POINTS)).checkpoint(eager=True)
    ends = [f(F.get("_place", F.lit(i))).alias(f"{name}{i}") for i in range(len(directions)) for f, name in ((F.min, "_lo"), (F.max, "_hi"))]
    owner = F.struct(F.lit(0), *group)
    rooms = placed.groupBy("_block").agg(F.min(owner).alias("_from"), F.max(owner).alias("_to"), *ends)
    one, other = rooms.alias("one"), rooms.alias("other")
    close = (F.col("one._block") < F.col("other._block")) & (F.col("one._to") >= F.col("other._from"))
    for i in range(len(directions)):
        close &= (F.col(f"one._lo{i}") <= F.col(f"other._hi{i}") + 1) & (F.col(f"other._lo{i}") <= F.col(f"one._hi{i}") + 1)
    # one small row for each block
    meetings = one.join(F.broadcast(other), close | (F.col("one._block") == F.col("other._block"))).select(
        F.col("one._block").alias("_i"), F.col("other._block").alias("_j")
    )
    both = F.explode(F.array_distinct(F.array("_i", "_j")))
    return placed.drop("_place"), meetings.select("_i", "_j", both.alias("_block")).checkpoint(eager=True)


def _squares(by_feature: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the points ``a`` and ``b``, summed feature by feature as ``squared_distance`` does."""
    total = np.zeros(len(a))
    for feature in by_feature:
        total += (feature[a] - feature[b]) ** 2
    return total


def _near(table: pa.Table, vec: str, eps: float, group: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(rows of one block, rows of the other, which pairs of them are neighbours, vectors by feature) in a meeting; each pair once."""
    block, i, j = (table[c].to_numpy() for c in ("_block", "_i", "_j"))
    ones, others = np.flatnonzero(block == i), np.flatnonzero(block == j)
    sizes = pc.list_value_length(table[vec]).to_numpy()
    x = np.zeros((len(table), int(sizes.max())))
    x[np.arange(x.shape[1]) < sizes[:, None]] = pc.list_flatten(table[vec]).to_numpy()
    by_feature, length = np.ascontiguousarray(x.T), (x * x).sum(axis=1)
    # products are quick but inexact: what they leave open is worked out
    total = length[ones, None] + length[others]
    over, slack = total - 2 * x[ones] @ x[others].T - eps * eps, 1e-9 * eps * eps + 1e-11 * total
    near = over <= slack
    if i[0] == j[0]:
        near &= ones[:, None] < others
    for g in group:
        owner = table[g].combine_chunks().dictionary_encode().indices.to_numpy()
        near &= owner[ones, None] == owner[others]
    a, b = np.nonzero(near & (over >= -slack))
    near[a, b] = _squares(by_feature, ones[a], others[b]) <= eps * eps
    return ones, others, near, by_feature


def _pairs_within(points: DataFrame, key: str, vec: str, eps: float, extra: list[str], group: list[str],
                  directions: list[list[float]]) -> DataFrame:
    """The pairs of ``eps_neighbors`` with their squared distance ``_d2``."""

    def find(table: pa.Table) -> pa.Table:
        ones, others, near, by_feature = _near(table, vec, eps, group)
        a, b = np.nonzero(near)
        a, b = ones[a], others[b]
        turned = pc.less(table[key].take(b), table[key].take(a)).to_numpy()
        a, b = np.where(turned, b, a), np.where(turned, a, b)
        columns = {name: table[c].take(b if name.endswith("dst") else a) for name, c in out}
        return pa.table(columns | {"_d2": _squares(by_feature, a, b)})

    placed, meetings = _in_blocks(points.select(*group, key, vec, *extra), vec, key, eps, group, directions)
    types = {f.name: f.dataType.simpleString() for f in points.schema}
    out = [*[(g, g) for g in group], ("src", key), ("dst", key), *[(f"{c}_{end}", c) for c in extra for end in ("src", "dst")]]
    schema = ", ".join(f"`{name}` {types[c]}" for name, c in out) + ", _d2 double"
    return placed.join(F.broadcast(meetings), "_block").groupBy("_i", "_j").applyInArrow(find, schema)


def _spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a symmetric matrix of links: each point that isn't the first of its component, and that first one."""
    first, left = np.arange(len(linked)), linked.any(axis=1)
    for start in range(len(linked)):
        reached = np.array([start] if left[start] else [], int)
        while reached.size:
            left[reached], first[reached] = False, start
            reached = np.flatnonzero(linked[reached].any(axis=0) & left)
    joined = np.flatnonzero(first != np.arange(len(linked)))
    return joined, first[joined]


def _core_links(units: DataFrame, min_samples: int, vec: str, eps: float, group: list[str],
                directions: list[list[float]]) -> tuple[DataFrame, DataFrame]:
    """(nodes with ``core``, links (a, b)) of the points (group, node, weight, vec), without storing all pairs of neighbours.

    A meeting of two blocks yields each point's weight of neighbours, and then only as many links between core
    points as connect them. Other points have fewer than ``min_samples`` neighbours; their links to core points are all kept.
    """

    def weigh(table: pa.Table) -> pa.Table:
        ones, others, near, _ = _near(table, vec, eps, group)
        weight = table["weight"].to_numpy()
        around = np.concatenate([near @ weight[others], weight[ones] @ near])
        return pa.table({"node": table["node"].take(np.concatenate([ones, others])), "around": around})

    def link(table: pa.Table) -> pa.Table:
        ones, others, near, _ = _near(table, vec, eps, group)
        core = table["core"].to_numpy()
        linked = np.zeros((len(table), len(table)), bool)
        linked[np.ix_(ones, others)] = near & core[ones, None] & core[others]
        a, b = _spanning_links(linked | linked.T)
        c, d = np.nonzero(near & (core[ones, None] != core[others]))
        return pa.table({"a": table["node"].take(np.append(a, ones[c])), "b": table["node"].take(np.append(b, others[d]))})

    placed, meetings = _in_blocks(units.select(*group, "node", "weight", vec), vec, "node", eps, group, directions)
    meet = lambda points: points.join(F.broadcast(meetings), "_block").groupBy("_i", "_j")
    around = meet(placed).applyInArrow(weigh, "node bigint, around bigint").groupBy("node").agg(F.sum("around").alias("_around"))
    placed = placed.join(around, "node").withColumn("core", F.col("weight") + F.col("_around") >= min_samples).drop("_around").checkpoint(eager=True)
    links = meet(placed).applyInArrow(link, "a bigint, b bigint").checkpoint(eager=True)
    return placed.select(*group, "node", vec, "core"), links


def find_crowds(points: DataFrame, min_samples: int, vec: str, eps: float, group: list[str],
                directions: list[list[float]], crowded: int = CROWDED) -> DataFrame | None:
    """(node, centre, away): the points (group, node, weight, vec) that belong to a crowd, or None without any.

    Points of a crowded cell go to the nearest of a few of its points, if that is close enough.
    This is repeated while it takes in a fair share of those left; the others stay single.
    """
    width = eps * CROWD_RADIUS
    place = F.array(*[F.floor(_dot(F.col(vec), d) / F.lit(width)) for d in directions]).cast("array<bigint>")
    rest, cell, taken = points.select(*group, "node", "weight", vec, place.alias("cell")), [*group, "cell"], []
    drawn = Window.partitionBy(*cell).orderBy(F.xxhash64("node"), "node")
    while True:
        full = rest.groupBy(*cell).count().where(F.col("count") > crowded)
        if full.isEmpty():
            break
        left = rest.join(full, cell, "left_semi").checkpoint(eager=True)
        centres = (
            left.withColumn("_rank", F.row_number().over(drawn)).where(F.col("_rank") <= CROWD_CENTRES)
            .groupBy(*cell).agg(F.collect_list(F.struct(F.col("node").alias("centre"), F.col(vec).alias("at"))).alias("centres"))
        )
        away = F.transform("centres", lambda c: F.struct(F.sqrt(squared_distance(F.col(vec), c["at"])).alias("away"), c["centre"].alias("centre")))
        near = (
            left.join(centres, cell).select("node", "weight", F.array_min(away).alias("_nearest"))
            .select("node", "weight", "_nearest.*").where(F.col("away") <= width).checkpoint(eager=True)
        )
        taken.append(near)
        if near.count() * 10 < left.count():
            break
        rest = left.join(near, "node", "left_anti")
    if not taken:
        return None
    every = reduce(DataFrame.unionByName, taken)
    real = every.groupBy("centre").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w")).where((F.col("n") > 1) & (F.col("w") >= min_samples))
    crowds = every.join(real, "centre", "left_semi").select("node", "centre", "away").checkpoint(eager=True)
    return None if crowds.isEmpty() else crowds


def _touching(pairs: DataFrame, units: DataFrame, members: DataFrame, vec: str, eps: float) -> DataFrame:
    """(a, b, weight): pairs of units with members within ``eps``, and the weight of those members of b.

    Only members that the other unit's ball can reach are compared.
    """
    def facing(own: str, other: str) -> DataFrame:
        centre = units.select(F.col("node").alias(other), F.col(vec).alias("_at"), "radius")
        return (
            pairs.select("a", "b").join(centre, other)
            .join(members.select(F.col("unit").alias(own), F.col("node").alias(f"_n{own}"), F.col(vec).alias(f"_v{own}"), F.col("weight").alias(f"_w{own}")), own)
            .where(F.sqrt(squared_distance(F.col(f"_v{own}"), F.col("_at"))) <= (F.col("radius") + eps) * (1 + 1e-9))
            .drop("_at", "radius")
        )

    close = facing("a", "b").join(facing("b", "a"), ["a", "b"]).where(squared_distance(F.col("_va"), F.col("_vb")) <= float(eps) * float(eps))
    return close.select("a", "b", "_nb", "_wb").distinct().groupBy("a", "b").agg(F.sum("_wb").alias("weight"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = _both_ways(edges)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(smallest, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    both = _both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    linked = both.join(smallest, "u")
    return (
        linked.select(F.col("v").alias("a"), F.col("m").alias("b"))
        .unionByName(linked.select(F.col("u").alias("a"), F.col("m").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where(
        F.col("a") != F.col("b")
    )


def connected_components(edges: DataFrame, max_rounds: int = MAX_COMPONENT_ROUNDS) -> DataFrame:
    """(node, component): each node of an edge list (a, b: bigint) with the smallest node of its component.

    Rounds of large-star then small-star turn every component into a star
    around its smallest node; a round that changes nothing ends the loop.
    Nodes that appear in no edge are not listed.
    """
    checkpoint_root(edges.sparkSession)
    current = _ordered(edges).distinct().checkpoint(eager=True)
    for _ in range(max_rounds):
        nxt = _ordered(_small_star(_large_star(current))).distinct().checkpoint(eager=True)
        changed = nxt.exceptAll(current).unionByName(current.exceptAll(nxt)).limit(1).count() > 0
        current = nxt
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    both = _both_ways(current)
    return both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component")).select(
        F.col("u").alias("node"), "component"
    )


def dbscan_templates(
    templates: DataFrame,
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
    vec: str = "scaled",
    group: list[str] | None = None,
    crowded: int = PACKED,
) -> DataFrame:
    """Cluster labels for weighted templates (clean_message, weight, first_log_id, first_ts, vec).

    With ``group`` columns (for example the host) each group is clustered on
    its own, in the same pass, and numbered from 0. Returns group,
    clean_message, cluster_id (-1 for noise) and ``core``.
    """
    group = list(group or [])
    checkpoint_root(templates.sparkSession)
    # Templates with equal vectors are points at distance 0 of each other: merge
    # them first, so a crowd of identical vectors costs one point, not all pairs.
    first_key = F.struct((-F.unix_micros("first_ts")).alias("t"), F.col("first_log_id").alias("id"))
    merged = templates.groupBy(*group, vec).agg(
        F.sum("weight").alias("weight"),
        F.min_by(F.struct("first_log_id", "first_ts"), first_key).alias("_first"),
    ).select(*group, vec, "weight", "_first.first_log_id", "_first.first_ts")
    indexed = with_global_index(
        merged,
        [*[F.col(g).asc() for g in group], F.col("first_ts").desc(), F.col("first_log_id").asc()],
        "node",
    )
    directions = main_directions(indexed, vec)
    crowds = find_crowds(indexed, min_samples, vec, eps, group, directions, crowded)
    if crowds is None:
        nodes, found = _core_links(indexed, min_samples, vec, eps, group, directions)
        near = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        members = indexed.join(crowds, "node", "left").withColumn("centre", F.coalesce("centre", "node"))
        # a unit goes by its first member, so that clusters keep the order of their first rows
        sizes = members.groupBy("centre").agg(
            F.min("node").alias("unit"), F.sum("weight").alias("_all"), F.coalesce(F.max("away"), F.lit(0.0)).alias("radius")
        )
        members = members.join(sizes, "centre").checkpoint(eager=True)
        units = members.where("node = centre").select(
            *group, F.col("unit").alias("node"), vec, F.col("_all").alias("weight"), F.col("weight").alias("own"), "radius"
        )
        reach = 2 * units.agg(F.max("radius")).first()[0]
        square = float(eps) * float(eps)
        pairs = keep(
            _pairs_within(units, "node", vec, eps + reach, ["weight", "own", "radius"], group, directions)
            .withColumn("near", F.col("_d2") <= square)
            .where(F.col("near") | (F.sqrt("_d2") <= (F.col("radius_src") + F.col("radius_dst") + eps) * (1 + 1e-9)))
            .select("src", "dst", "near", F.sqrt("_d2").alias("distance"), *[f"{c}_{end}" for c in ("weight", "own", "radius") for end in ("src", "dst")])
        )
        pairs.count()  # found once, before several steps read them at the same time

        def seen_from(a: str, b: str) -> DataFrame:
            return pairs.select(F.col(a).alias("a"), F.col(b).alias("b"), "near", "distance", *[F.col(f"{c}_{b}").alias(c) for c in ("weight", "own", "radius")])

        links = seen_from("src", "dst").unionByName(seen_from("dst", "src"))

        def with_core(neighbours: DataFrame) -> DataFrame:
            total = neighbours.groupBy("a").agg(F.sum("weight").alias("_nw")).withColumnRenamed("a", "node")
            return units.join(total, "node", "left").withColumn(
                "core", (F.col("weight") + F.coalesce(F.col("_nw"), F.lit(0))) >= F.lit(min_samples)
            ).select(*group, "node", vec, "core")

        # of a crowd that may lie partly out of reach only the centre is sure to be a neighbour
        whole = F.col("distance") + F.col("radius") <= eps * (1 - 1e-9)
        nodes = with_core(links.where("near").select("a", F.when(whole, F.col("weight")).otherwise(F.col("own")).alias("weight")))
        near = links.where("near").select("a", "b")
        unsure = links.join(nodes.where("not core").select(F.col("node").alias("a")), "a", "left_semi")
        exact = _touching(unsure.where("radius > 0"), units, members, vec, eps).checkpoint(eager=True)
        late = with_core(unsure.where("near and radius = 0").select("a", "weight").unionByName(exact.select("a", "weight")))
        nodes = nodes.join(late.where("core").select("node", F.lit(True).alias("_late")), "node", "left").withColumn(
            "core", F.col("core") | F.coalesce("_late", F.lit(False))
        ).drop("_late").checkpoint(eager=True)
        near = near.unionByName(exact.select("a", "b")).unionByName(exact.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    core_ids = nodes.where("core").select("node")

    def between_cores(edges: DataFrame) -> DataFrame:
        return (
            edges.select("a", "b").where("a < b")
            .join(core_ids.withColumnRenamed("node", "a"), "a", "left_semi")
            .join(core_ids.withColumnRenamed("node", "b"), "b", "left_semi")
        )

    def labelled(edges: DataFrame) -> DataFrame:
        return (
            nodes.where("core")
            .select(*group, "node")
            .join(connected_components(edges), "node", "left")
            .select(*group, "node", F.coalesce("component", "node").alias("component"))
        )

    core_edges = between_cores(near)
    core_labels = labelled(core_edges)
    if crowds is not None:
        # units whose centres are too far apart may still touch; that matters only between clusters
        ends = [core_labels.select(F.col("node").alias(end), F.col("component").alias(f"_{end}")) for end in ("a", "b")]
        apart = between_cores(links.where("not near")).join(ends[0], "a").join(ends[1], "b").where("_a != _b")
        bridges = _touching(apart, units, members, vec, eps).select("a", "b").checkpoint(eager=True)
        if not bridges.isEmpty():
            core_labels = labelled(core_edges.unionByName(bridges))
    # node ids follow (group, row order), so a component's smallest node is its
    # first core row and groups occupy contiguous ranges of cluster numbers
    numbered = with_global_index(
        core_labels.select(*group, "component").distinct(), [F.col("component").asc()], "cluster_id"
    )
    if group:
        first_in_group = numbered.groupBy(*group).agg(F.min("cluster_id").alias("_base"))
        numbered = numbered.join(first_in_group, group).withColumn(
            "cluster_id", F.col("cluster_id") - F.col("_base")
        ).drop("_base")
    core_clusters = core_labels.join(numbered.drop(*group), "component").select("node", "cluster_id")
    # border templates: not core, but within eps of a core template
    border = (
        near.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .join(core_clusters.withColumnRenamed("node", "other"), "other")
        .groupBy("node")
        .agg(F.min("cluster_id").alias("_border_cluster"))
    )
    labels = (
        nodes.join(core_clusters, "node", "left")
        .join(border, "node", "left")
        .select(
            *group,
            "node",
            vec,
            F.when(F.col("core"), F.col("cluster_id"))
            .otherwise(F.coalesce(F.col("_border_cluster"), F.lit(-1)))
            .cast("bigint")
            .alias("cluster_id"),
            "core",
        )
    )
    if crowds is not None:
        labels = members.select(*group, F.col("unit").alias("node"), vec).join(labels.drop(*group, vec), "node")
    labels = labels.drop("node")
    return templates.select(*group, "clean_message", vec).join(labels, [*group, vec]).drop(vec)


def standardize_by_group(templates: DataFrame, group: list[str], features: str = "features",
                         weight: str = "weight", out: str = "scaled") -> DataFrame:
    """``standardize`` computed separately within each group, in one pass.

    Per-group statistics (one row per group and feature position) are joined
    back as arrays, so nothing is collected however many groups there are.
    """
    entries = templates.select(
        *group, F.col(weight).cast("double").alias("_w"), F.posexplode(features).alias("j", "x")
    )
    first = entries.groupBy(*group, "j").agg(
        (F.sum(F.col("_w") * F.col("x")) / F.sum("_w")).alias("mean"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    )
    second = entries.join(first, [*group, "j"]).groupBy(*group, "j", "mean", "lo", "hi").agg(
        F.sqrt(F.sum(F.col("_w") * (F.col("x") - F.col("mean")) ** 2) / F.sum("_w")).alias("sd")
    )
    per_group = second.groupBy(*group).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "j",
                    F.col("mean").alias("m"),
                    F.when((F.col("lo") == F.col("hi")) | (F.col("sd") == 0), F.lit(1.0))
                    .otherwise(F.col("sd"))
                    .alias("s"),
                    (F.col("lo") == F.col("hi")).alias("c"),
                )
            )
        ).alias("_stats")
    )
    joined = templates.join(per_group, group, "left")
    zipped = F.arrays_zip(F.col(features).alias("x"), F.col("_stats").alias("st"))
    scaled = F.transform(
        zipped,
        lambda z: F.when(z["st"]["c"], F.lit(0.0)).otherwise((z["x"] - z["st"]["m"]) / z["st"]["s"]),
    )
    return joined.withColumn(out, F.coalesce(scaled, F.array().cast("array<double>"))).drop("_stats")
