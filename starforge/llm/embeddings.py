"""Links between embeddings by cosine, found with cover trees that are traversed in pairs.

Vectors with the same label are dealt over blocks of bounded size, and each block gets a cover
tree: nested levels of balls whose radii halve, down to balls so small that all vectors in one
are linked. For every pair of blocks the two trees are descended together. A pair of balls
whose distance exceeds both radii by more than the threshold is dropped with all that lies
below it, one that lies wholly within the threshold is linked as a whole, and only what is left
is compared vector by vector. The result is exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.components import connected_components
from starforge.session import new_job_dir

COSINE = 0.93
BLOCK = 8192
TILE = 256
# Distances carry rounding errors; a bound only decides when it is missed by more than this.
SLACK = 1e-6
_NODE = np.dtype([("start", "<i4"), ("stop", "<i4"), ("first", "<i4"), ("last", "<i4"), ("radius", "<f8")])


class Tree(NamedTuple):
    """Unit vectors in tree order with their ids and numbers of copies, and the balls over them.

    A ball holds the vectors from ``start`` to ``stop``, is centred on the first of them, and has
    the balls from ``first`` to ``last`` below it. It has none if all its vectors are linked.
    """

    points: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    nodes: np.ndarray


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign every point to a centre within ``radius``, with centres further apart than that.

    Returns each point's centre, which is the place of a point; the first point is a centre.
    """
    owner, rest = np.full(len(points), -1), np.arange(len(points))
    while len(rest):
        head = rest[:256]
        near = distances(points[head], points[head]) <= radius
        free, picked = np.ones(len(head), bool), []
        for i in range(len(head)):
            if free[i]:
                picked.append(i)
                free &= ~near[i]
                free[i] = False
        apart = distances(points[rest], points[head[picked]])
        best = apart.argmin(1)
        best[picked], apart[picked, range(len(picked))] = range(len(picked)), 0
        found = apart[np.arange(len(rest)), best] <= radius
        owner[rest[found]] = head[picked][best[found]]
        rest = rest[~found]
    return owner


def cover_tree(points: np.ndarray, ids: np.ndarray, copies: np.ndarray, cosine: float) -> Tree:
    """Build the tree level by level from unit vectors."""
    linked = np.sqrt(2 - 2 * cosine) - SLACK
    order = np.arange(len(points))
    nodes, level = [(0, len(points), 0, 0, float(distances(points[:1], points).max()))], [0]
    bound = 2.0
    while level:
        bound /= 2
        below = []
        for at in level:
            start, stop, _, _, radius = nodes[at]
            if 2 * radius <= linked or stop - start == 1:
                continue
            own = order[start:stop]
            owner = cover(points[own], bound)
            # The ball's centre comes first again, and every other centre before its points.
            by_centre = np.lexsort((owner != np.arange(len(own)), owner))
            order[start:stop] = own[by_centre]
            cuts = np.flatnonzero(np.diff(owner[by_centre], prepend=-1))
            first = len(nodes)
            for a, b in zip(cuts, [*cuts[1:], len(own)], strict=True):
                ball = points[order[start + a : start + b]]
                reach = float(distances(ball[:1], ball).max()) if b - a > 1 else 0.0
                nodes.append((start + int(a), start + int(b), 0, 0, reach))
            nodes[at] = (start, stop, first, len(nodes), radius)
            below += range(first, len(nodes))
        level = below
    return Tree(points[order], ids[order], copies[order], np.array(nodes, _NODE))


def links_to(a: Tree, b: Tree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Descend two trees together, or one with itself.

    Returns how many vectors of ``b`` each vector of ``a`` is linked with, copies and, in the same
    tree, itself counted, and for each ball of ``b`` and then of ``a`` the first ball that links
    connect it with, so that one of ``a`` with any link is led to ``b``. Only balls without further
    ones below them are connected.
    """
    linked = np.sqrt(2 - 2 * cosine)
    copies = np.concatenate([[0], np.cumsum(b.copies)])
    weight = copies[b.nodes["stop"]] - copies[b.nodes["start"]]
    shift = 0 if a is b else len(b.nodes)
    group = np.arange(shift + len(a.nodes))
    found = np.zeros(len(a.points), np.int64)
    # What all vectors of a ball have in common: added where the ball starts, taken off where it stops.
    steps = np.zeros(len(a.points) + 1, np.int64)

    def join(x: np.ndarray, y: np.ndarray) -> None:
        nonlocal group
        x = x + shift
        while (apart := group[x] != group[y]).any():
            x, y = x[apart], y[apart]
            np.minimum.at(group, np.maximum(group[x], group[y]), np.minimum(group[x], group[y]))
            while (group[group] != group).any():
                group = group[group]

    todo = [(0, np.array([0]))]
    while todo:
        i, others = todo.pop()
        ball, rivals = a.nodes[i], b.nodes[others]
        ends = rivals["last"] == 0
        if ball["last"] == 0 and ends.all():
            # Neither can be split further, and the bounds leave the answer open.
            theirs = _ranges(rivals["start"], rivals["stop"])
            first = np.concatenate([[0], np.cumsum(rivals["stop"] - rivals["start"])[:-1]])
            for at in range(ball["start"], ball["stop"], TILE):
                rows = slice(at, min(at + TILE, ball["stop"]))
                near = a.points[rows] @ b.points[theirs].T >= cosine
                found[rows] += (near @ b.copies[theirs].astype(float)).astype(np.int64)
                met = others[np.logical_or.reduceat(near.any(0), first)]
                join(np.full(len(met), i), met)
            continue
        xs = np.arange(ball["first"], ball["last"]) if ball["last"] else np.array([i])
        ys = np.concatenate([others[ends], _ranges(rivals["first"][~ends], rivals["last"][~ends])])
        theirs = b.nodes[ys]
        centres = b.points[theirs["start"]].T
        for at in range(0, len(xs), TILE):
            x = xs[at : at + TILE]
            own = a.nodes[x]
            likeness = a.points[own["start"]] @ centres
            u, v = np.nonzero(likeness >= 1 - (own["radius"][:, None] + (theirs["radius"] + linked + SLACK)) ** 2 / 2)
            likeness, p, q = likeness[u, v], own[u], theirs[v]
            single = (p["stop"] - p["start"] == 1) & (q["stop"] - q["start"] == 1)
            within = np.sqrt(np.maximum(2 - 2 * likeness, 0)) + p["radius"] + q["radius"] <= linked - SLACK
            whole = np.where(single, likeness >= cosine, within & (p["last"] == 0) & (q["last"] == 0))
            more = np.bincount(u[whole], weight[ys[v[whole]]], len(x)).astype(np.int64)
            steps[own["start"]] += more
            np.subtract.at(steps, own["stop"], more)
            join(x[u[whole]], ys[v[whole]])
            u, v = u[~whole & ~single], v[~whole & ~single]
            cuts = np.flatnonzero(np.diff(u, prepend=-1))
            todo += [(x[u[k]], ys[part]) for k, part in zip(cuts, np.split(v, cuts[1:]), strict=False)]
    return found + np.cumsum(steps[:-1]), group


def _ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its stop, one range after the other."""
    size = (stop - start).astype(np.int64)
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding, label) with equal labels and a cosine of at least ``cosine``.

    Returns one row per input row: vec_id, n_links (other rows linked with it), component_id (the
    least vec_id that links lead to, its own included) and kept (whether that is its own). A row
    links with nothing if its label or vector is null, or its vector is empty, all zero or holds
    a null or a value that isn't finite. Vectors of different lengths don't link. Repeated rows link
    with each other; a row with a null vec_id links too, but gives no group its id. Other columns
    are ignored. ``cosine`` lies between 0 and 0.999. ``block`` is about how many vectors a tree
    holds; the result does not depend on it.
    """
    if not 0 < cosine <= 0.999:
        raise ValueError("cosine must lie between 0 and 0.999")
    spark = vectors.sparkSession
    folder = new_job_dir(spark, "vectors")
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    ).withColumn("key", F.when(usable, F.struct("label", F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))))
    # Equal vectors are compared once. The first coordinates' signs keep similar ones of a large label together.
    (
        rows.where("key is not null")
        .groupBy("key")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("class_id", F.monotonically_increasing_id())
        .write.parquet(f"{folder}/classes")
    )
    classes = spark.read.parquet(f"{folder}/classes")
    _blocks(classes, block).groupBy("label", "size", "cell", "part").applyInArrow(
        lambda table: _grown(table, cosine), "label string, size int, cell int, part int, centre array<double>, radius double, tree binary"
    ).withColumn("tree_id", F.monotonically_increasing_id()).write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")

    balls = trees.select("label", "size", "tree_id", "centre", "radius")
    gap = F.sqrt(F.aggregate(F.zip_with("x.centre", "y.centre", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, part: total + part))
    close = gap <= F.col("x.radius") + F.col("y.radius") + float(np.sqrt(2 - 2 * cosine)) + SLACK
    pairs = (
        balls.alias("x")
        .join(balls.alias("y"), F.expr("x.label = y.label and x.size = y.size and x.tree_id <= y.tree_id"))
        .where(close)
        .select(F.struct("x.tree_id", F.col("y.tree_id").alias("other")).alias("pair"))
    )
    sides = pairs.select("pair", F.explode(F.array_distinct(F.array("pair.tree_id", "pair.other"))).alias("tree_id"))
    (
        sides.join(trees.select("tree_id", "tree"), "tree_id")
        .groupBy("pair")
        .applyInArrow(lambda table: _descended(table, cosine), "class_id long, links long, root long")
        .write.parquet(f"{folder}/links")
    )
    links = spark.read.parquet(f"{folder}/links")

    groups = connected_components(links.select(F.col("class_id").alias("a"), F.col("root").alias("b")), folder)
    rooted = (
        classes.select("key", "class_id", "vec_id", "copies")
        .join(links.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id", "left")
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .withColumn("root", F.coalesce("component", "class_id"))
    )
    least = rooted.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    n_links = F.col("links") - 1
    found = rooted.join(least, "root").select("key", n_links.alias("n_links"), "component_id")
    return (
        rows.select("vec_id", "key")
        .join(found, "key", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )


def _blocks(classes: DataFrame, block: int) -> DataFrame:
    """Deal the vectors of each label over blocks of about ``block``, similar ones together."""
    rows = classes.select("class_id", "copies", "embedding", F.col("key.label").alias("label"), F.size("embedding").alias("size"))
    halvings = F.least(F.lit(16), F.col("size"), F.ceil(F.log2(F.count("*") / block))).cast("int")
    totals = rows.groupBy("label", "size").agg(F.greatest(F.lit(0), halvings).alias("signs"))
    cell = F.aggregate(F.slice("embedding", 1, F.col("signs")), F.lit(0), lambda bits, x: 2 * bits + (x > 0).cast("int"))
    celled = rows.join(totals, ["label", "size"]).withColumn("cell", cell).drop("signs")
    counts = celled.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / block).alias("parts"))
    part = F.pmod(F.xxhash64("class_id"), F.col("parts")).cast("int")
    return celled.join(counts, ["label", "size", "cell"]).withColumn("part", part).drop("parts")


def _grown(table: pa.Table, cosine: float) -> pa.Table:
    """The cover tree of one block's vectors, as one row."""
    table = table.combine_chunks()
    points = pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)
    points = points / np.abs(points).max(1, keepdims=True)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = cover_tree(points, table["class_id"].to_numpy(), table["copies"].to_numpy(), cosine)
    packed = np.array(points.shape).tobytes() + b"".join(part.tobytes() for part in tree)
    key = {name: table[name][:1] for name in ("label", "size", "cell", "part")}
    more = {"centre": [tree.points[0].tolist()], "radius": [float(tree.nodes[0]["radius"])], "tree": [packed]}
    return pa.table({name: pa.chunked_array(v) if isinstance(v, pa.Array) else v for name, v in (key | more).items()})


def _unpacked(packed: bytes) -> Tree:
    count, size = np.frombuffer(packed, np.int64, 2).tolist()
    points = np.frombuffer(packed, np.float64, count * size, 16).reshape(count, size)
    ids, copies = np.frombuffer(packed, np.int64, 2 * count, 16 + points.nbytes).reshape(2, count)
    return Tree(points, ids, copies, np.frombuffer(packed, _NODE, -1, 16 + points.nbytes + 16 * count))


def _descended(table: pa.Table, cosine: float) -> pa.Table:
    """Links between two trees, or within one where a pair has only one row, and a vector each one is connected with."""
    trees = [_unpacked(packed.as_py()) for packed in table["tree"]]
    found = []
    for own, other in (trees, trees[::-1]) if len(trees) == 2 else (trees * 2,):
        links, group = links_to(own, other, cosine)
        ends = np.flatnonzero(own.nodes["last"] == 0)
        ends = ends[np.argsort(own.nodes["start"][ends])]
        centre = np.concatenate([t.ids[t.nodes["start"]] for t in ([own] if own is other else [other, own])])
        root = np.repeat(centre[group[-len(own.nodes) :][ends]], own.nodes["stop"][ends] - own.nodes["start"][ends])
        found.append(pa.table({"class_id": own.ids, "links": links, "root": root}).filter(pa.array(links > 0)))
    return pa.concat_tables(found)
