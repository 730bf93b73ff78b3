"""Choosing documents so that sources meet target weights.

Documents are summed by the set of sources they belong to. A minimum-cost flow then
routes the words of each such pattern to the quotas of its sources. Repeating documents
costs more with every repetition, so words are repeated only where a quota needs it.
The flow sees one row per pattern, never a document. Last, each pattern's documents are
picked in a seeded order until none fits into what is left of its share.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import new_job_dir

MAX_REPEATS = 3
ORDER_BINS = 4096


def source_targets(
    sizes: Sequence[int], weights: Sequence[float], words: int, limit: float = MAX_REPEATS
) -> list[float]:
    """Share ``words`` by ``weights``, but give no source over ``limit`` times its size.

    What a source can't take is shared again by weight among the others.
    """
    left, targets = float(words), [0.0] * len(sizes)
    free = [i for i in range(len(sizes)) if sizes[i] > 0]
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > limit * sizes[i]]
        if not full:
            for i in free:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(limit * sizes[i])
            left -= targets[i]
        free = [i for i in free if i not in set(full)]
    return targets


def route(
    capacity: Sequence[int], members: Sequence[Sequence[int]], quota: Sequence[int], repeats: int = MAX_REPEATS
) -> list[int]:
    """Words to take from each pattern, so that as much of the quotas as possible is met at least cost.

    Pattern i holds ``capacity[i]`` words for the sources ``members[i]``. Its k-th use costs
    k * (k - 1) / 2 a word. Solved by successive cheapest augmenting paths.
    """
    start, end = 0, 1
    arcs: list[list[int]] = []  # to, room, cost; the reverse arc is at index ^ 1
    leaving: list[list[int]] = [[] for _ in range(2 + len(capacity) + len(quota))]

    def arc(a: int, b: int, room: int, cost: int) -> None:
        for here, there, free, price in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving[here].append(len(arcs))
            arcs.append([there, free, price])

    for i, words in enumerate(capacity):
        for k in range(repeats):
            arc(start, 2 + i, words, k * (k + 1) // 2)
        for source in members[i]:
            arc(2 + i, 2 + len(capacity) + source, repeats * words, 0)
    for source, words in enumerate(quota):
        arc(2 + len(capacity) + source, end, words, 0)

    while True:
        cost, via, todo, waiting = {start: 0}, {}, deque([start]), {start}
        while todo:
            here = todo.popleft()
            waiting.discard(here)
            for k in leaving[here]:
                there, room, price = arcs[k]
                if room and cost[here] + price < cost.get(there, 1 << 60):
                    cost[there], via[there] = cost[here] + price, k
                    if there not in waiting:
                        waiting.add(there)
                        todo.append(there)
        if end not in cost:
            break
        path, at = [], end
        while at != start:
            path.append(via[at])
            at = arcs[via[at] ^ 1][0]
        room = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= room
            arcs[k ^ 1][1] += room
    return [sum(arcs[k][1] for k in leaving[2 + i] if arcs[k][0] == start) for i in range(len(capacity))]


class Mix(NamedTuple):
    """``documents``: doc_id, sources, size, taken. ``targets``: source, source_size, target."""

    documents: DataFrame
    targets: DataFrame


def mix_documents(docs: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]], seed: int = 0) -> Mix:
    """Decide how many words of each document a mix takes.

    ``docs`` has doc_id, sources (array of strings) and size (words); other columns are
    ignored. ``weigh`` gets all sources, sorted with null last, and returns their weights.
    The targets share all words by weight, none above MAX_REPEATS times its source's size.
    A document is taken whole, 0 to MAX_REPEATS times, and its words count for each of its
    sources' quotas once. The choice depends only on the seed and the rows. Documents of
    size 0, or with no source, take nothing. Repeated rows are separate documents.
    """
    spark = docs.sparkSession
    folder = new_job_dir(spark, "mix")
    (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.array_sort(F.array_distinct("sources")).alias("sources"),
            F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
        )
        .withColumn("pattern", F.to_json(F.struct("sources"), {"ignoreNullFields": "false"}))
        .withColumn("row_id", F.monotonically_increasing_id())
        .withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size", "pattern"))
        .write.parquet(f"{folder}/documents")
    )
    rows = spark.read.parquet(f"{folder}/documents")
    patterns = rows.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("words")).collect()
    patterns.sort(key=lambda r: r.pattern)
    held = [[*dict.fromkeys(r.sources or [])] for r in patterns]
    sources: list[str | None] = sorted({s for x in held for s in x}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(sources)}
    sizes = [0] * len(sources)
    for r, own in zip(patterns, held, strict=True):
        for s in own:
            sizes[number[s]] += r.words
    targets = source_targets(sizes, weigh(sources), sum(r.words for r in patterns))
    words = route([r.words for r in patterns], [[number[s] for s in own] for own in held], [round(t) for t in targets])

    shares = pa.table(
        {
            "pattern": pa.array([r.pattern for r in patterns], pa.string()),
            "uses": pa.array([w // max(1, r.words) for w, r in zip(words, patterns, strict=True)], pa.int64()),
            "rest": pa.array([w % max(1, r.words) for w, r in zip(words, patterns, strict=True)], pa.int64()),
        }
    )
    _pick(rows, spark.createDataFrame(shares)).write.parquet(f"{folder}/picked")
    picked = spark.read.parquet(f"{folder}/picked")
    added, last = _fill(picked, folder)
    picked = picked.join(added.withColumn("added", F.lit(True)), "row_id", "left")
    extra = F.col("extra") | F.col("added").isNotNull() | F.col("row_id").isin(last)
    return Mix(
        picked.select("doc_id", "sources", "size", (F.col("size") * (F.col("uses") + extra.cast("long"))).alias("taken")),
        spark.createDataFrame(
            pa.table(
                {
                    "source": pa.array(sources, pa.string()),
                    "source_size": pa.array(sizes, pa.int64()),
                    "target": pa.array(targets, pa.float64()),
                }
            )
        ),
    )


def _pick(rows: DataFrame, shares: DataFrame) -> DataFrame:
    """Mark the first documents of each pattern, in seeded order, whose words fit into its rest.

    The running sum is taken within bins of the order, so a pattern of any size is spread
    over many tasks.
    """
    rows = rows.withColumn("bin", F.shiftrightunsigned("place", 64 - ORDER_BINS.bit_length() + 1))
    earlier = Window.partitionBy("pattern").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = rows.groupBy("pattern", "bin").agg(F.sum("size").alias("words"))
    bins = bins.select("pattern", "bin", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("pattern", "bin").orderBy("place", "row_id").rowsBetween(Window.unboundedPreceding, 0)
    running = F.col("before") + F.col("within")
    return (
        rows.withColumn("within", F.sum("size").over(inside))
        .join(bins, ["pattern", "bin"])
        .join(shares, "pattern")
        .select("row_id", "doc_id", "sources", "pattern", "size", "place", "uses", "rest", (running <= F.col("rest")).alias("extra"))
    )


def _fill(picked: DataFrame, folder: str) -> tuple[DataFrame, list[int]]:
    """The row_id of further documents, picked again and again until none fits into what is left of its pattern's rest.

    Then one more document of each pattern may go beyond the rest, if that comes closer to it;
    these are returned apart.
    """
    spark = picked.sparkSession
    taken = F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0)).alias("taken")
    left = {r.pattern: r.rest - r.taken for r in picked.groupBy("pattern").agg(F.first("rest").alias("rest"), taken).collect()}

    def room() -> DataFrame:
        columns = {"pattern": pa.array(left, pa.string()), "rest": pa.array(left.values(), pa.int64())}
        return spark.createDataFrame(pa.table(columns)).withColumn("uses", F.lit(0))

    unused = picked.where(~F.col("extra") & (F.col("size") > 0)).drop("uses", "rest", "extra")
    waiting, paths = unused, []
    while True:
        paths.append(f"{folder}/picked-{len(paths) + 1}")
        fitting = waiting.join(room(), "pattern").where("size <= rest").drop("uses", "rest")
        _pick(fitting, room()).write.parquet(paths[-1])
        more = spark.read.parquet(paths[-1])
        sums = more.groupBy("pattern").agg(taken).collect()
        if not sums:
            break
        for r in sums:
            left[r.pattern] -= r.taken
        waiting = more.where(~F.col("extra")).drop("uses", "rest", "extra")
    added = spark.read.parquet(*paths).where("extra").select("row_id")
    last = (
        unused.join(room(), "pattern")
        .where("size <= 2 * rest")
        .join(added, "row_id", "left_anti")
        .groupBy("pattern")
        .agg(F.min(F.struct(F.abs(F.col("rest") - F.col("size")), "place", "row_id")).alias("best"))
        .collect()
    )
    return added, [r.best.row_id for r in last]
