"""Near-duplicate groups of documents by fast similarity sketching.

A document's set is its distinct five-word shingles. The work runs in these steps:

1. Sketch every set: rounds of hashed bin placement fill all coordinates, and two
   sets agree in a coordinate with a probability equal to their similarity.
2. Keep one representative of each distinct set, so exact copies cost nothing more.
3. Band the sketches. Representatives that share a band meet in a bucket.
4. In each bucket, intersect the full sets exactly and keep a spanning forest of the
   links. The pairs of a bucket are never written out. A large bucket is cut into blocks,
   and only members of the same block are compared at first.
5. Compare the best-linked member of each large bucket with all others in it. This connects
   most families of near copies, at a cost in proportion to their size.
6. In large buckets, compare across blocks what is still unconnected, so no link is lost.
7. Take the connected components of the links.

The bands follow from the similarity asked for: a pair that just reaches it misses every
band with a probability below one in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.bits import key_bitmap, may_contain
from starforge.llm.words import mix, pieces, shingles, split_words
from starforge.operators.components import connected_components
from starforge.session import new_job_dir

SHINGLE_WORDS = 5
PERCENT = 85
BINS = 128
MISSED = 1e-6
BLOCK = 1024
MEETING = ("bucket", "block", "class_id", "row_key", "place")
_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))
_UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)


def banding(percent: int) -> tuple[int, int]:
    """How many bands of how many coordinates: the longest bands that miss a linked pair rarely enough."""
    for rows in range(BINS, 1, -1):
        if (1 - (percent / 100) ** rows) ** (BINS // rows) < MISSED:
            return BINS // rows, rows
    return BINS, 1


def near_duplicates(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` / 100 similarity.

    Reads doc_id and text, and ignores other columns. Returns one row per input row:
    doc_id, n_shingles, component_id (the least doc_id of its group) and kept (whether
    the row's doc_id is that least one). A text of fewer than ``size`` words is one
    shingle. A null or blank text has no shingles and is a group of its own. Rows
    with a null doc_id are grouped too; they never give a group its id. Rows that
    repeat a doc_id are handled as separate texts.
    """
    spark = docs.sparkSession
    folder = new_job_dir(spark, "neardup")
    bands, width = banding(percent)
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "row_key", F.xxhash64("doc_id", "text")
    )
    keyed.mapInArrow(
        lambda batches: _sketches(batches, size, bands * width),
        "doc_id long, row_key long, n_shingles long, set_a long, set_b long, sketch binary",
    ).write.parquet(f"{folder}/sketches")
    rows = spark.read.parquet(f"{folder}/sketches")

    same = ["n_shingles", "set_a", "set_b"]
    (
        rows.where("n_shingles > 0")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.first("sketch").alias("sketch"))
        .withColumn("class_id", F.monotonically_increasing_id())
        .write.parquet(f"{folder}/classes")
    )
    classes = spark.read.parquet(f"{folder}/classes")
    members = _bucket_members(classes, bands, width)
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    def links(meetings: DataFrame, name: str, find: Callable[[list[np.ndarray], int], list[tuple[int, int]]]) -> DataFrame:
        """Links between the full sets that meet in a bucket and block, as ``find`` gives them."""
        meetings.write.parquet(f"{folder}/{name}-members")
        meetings = spark.read.parquet(f"{folder}/{name}-members")
        wanted = key_bitmap(meetings, "row_key")
        texts = keyed.select("row_key", "text").mapInArrow(
            lambda batches: _only_wanted(batches, wanted.value), "row_key long, text string"
        )
        (
            meetings.join(texts, "row_key")
            .repartition("bucket", "block")
            .sortWithinPartitions("bucket", "block", "place")
            .select("bucket", "block", "class_id", "text")
            .mapInArrow(lambda batches: _links(batches, percent, size, find), "bucket long, a long, b long")
            .write.parquet(f"{folder}/{name}")
        )
        return spark.read.parquet(f"{folder}/{name}")

    edges = links(members.select(*MEETING), "near", spanning_links)
    large = members.where("parts > 1")
    if not large.isEmpty():
        edges = edges.unionByName(links(best_linked_and_all(large, edges), "star", links_of_first))
        so_far = connected_components(edges, f"{folder}/so-far")
        edges = edges.unionByName(links(unconnected(large, so_far), "across", spanning_links))
    groups = connected_components(edges, folder).withColumnRenamed("node", "class_id")

    rooted = classes.join(groups, "class_id", "left").withColumn("root", F.coalesce("component", "class_id"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_set = rooted.join(least, "root").select(*same, "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        rows.drop("sketch", "row_key")
        .join(by_set, same, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def _bucket_members(classes: DataFrame, bands: int, rows: int) -> DataFrame:
    """Where representatives meet: bucket, block, class_id and row_key, and the number of blocks as parts.

    Buckets with the same members count once. A bucket of more than BLOCK members is
    dealt over several blocks.
    """
    width = 2 * rows
    band = F.explode(
        F.transform(
            F.sequence(F.lit(0), F.lit(bands - 1)),
            lambda i: F.xxhash64(i, F.substring(F.col("sketch"), i * width + 1, F.lit(width))),
        )
    )
    banded = classes.select("class_id", "row_key", band.alias("bucket"))
    buckets = (
        banded.groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            F.expr("bit_xor(xxhash64(class_id))").alias("m1"),
            F.expr("bit_xor(xxhash64(class_id, 1))").alias("m2"),
        )
        .where("n > 1")
        .groupBy("n", "m1", "m2")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    )
    block = F.pmod(F.xxhash64("class_id"), F.col("parts")).alias("block")
    return banded.join(buckets, "bucket").select("bucket", block, "class_id", "row_key", "parts", F.lit(1).alias("place"))


def best_linked_and_all(large: DataFrame, edges: DataFrame) -> DataFrame:
    """The blocks of large buckets, each with the best-linked member of its bucket in front."""
    known = edges.groupBy("bucket", F.col("a").alias("class_id")).agg(F.count("*").alias("n"))
    best = (
        large.join(known, ["bucket", "class_id"], "left")
        .groupBy("bucket")
        .agg(F.max(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "class_id", "row_key", "parts")).alias("best"))
        .select("bucket", "best.*")
        .select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("block"), "class_id", "row_key")
    )
    return large.select(*MEETING).unionByName(best.withColumn("place", F.lit(0)).select(*MEETING))


def unconnected(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of large buckets, dealt over blocks so that any two of different groups share one.

    ``groups`` maps nodes to the components known so far. The members of each bucket's
    largest group don't meet each other again, and a bucket with a single group is left out.
    """
    component = F.coalesce("component", "class_id").alias("component")
    grouped = large.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select("bucket", "class_id", "row_key", component)
    sizes = grouped.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    buckets = (
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n"))
        .where("n > most.n")
        .select(
            "bucket",
            F.col("most.component").alias("main"),
            F.ceil((F.col("n") - F.col("most.n")) / BLOCK).alias("other_parts"),
            F.ceil(F.col("most.n") / BLOCK).alias("main_parts"),
        )
    )
    # Parts of the largest group come after those of all others.
    main, parts = F.col("component") == F.col("main"), F.col("other_parts") + F.col("main_parts")
    spread = F.xxhash64("class_id")
    own = F.when(main, F.col("other_parts") + F.pmod(spread, F.col("main_parts"))).otherwise(F.pmod(spread, F.col("other_parts")))
    met = F.sequence(F.lit(0).cast("long"), F.when(main, F.col("other_parts")).otherwise(parts) - 1)
    block = F.explode(
        F.transform(F.filter(met, lambda k: k != F.col("own")), lambda k: F.least("own", k) * F.col("parts") + F.greatest("own", k))
    )
    dealt = grouped.join(buckets, "bucket").withColumns({"own": own, "parts": parts})
    return dealt.select("bucket", block.alias("block"), "class_id", "row_key", F.lit(1).alias("place"))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, bounds in pieces(texts):
        words, _ = split_words(data, bounds, "space_lower")
        runs = shingles(words.hash, size)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            if b - a >= size:
                found = np.sort(runs[a : b - size + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield shingles(words.hash[a:b], int(b - a)) if b > a else words.hash[:0]


def sketch(items: np.ndarray) -> np.ndarray:
    """A value for each of BINS coordinates of a set that isn't empty.

    In each round every item falls into one random bin with a random value; earlier
    rounds win. Bins still empty after BINS rounds each take their least item of one
    more round that places all items there.
    """
    best = np.full(BINS, _UNSET)
    step = max(1, min(BINS, 2 * BINS // len(items)))
    for at in range(0, BINS, step):
        rounds = np.arange(at, min(at + step, BINS), dtype=np.uint64)[:, None]
        hashes = mix(items ^ _SEEDS[rounds])
        order = rounds << np.uint64(55)
        np.minimum.at(best, (hashes & np.uint64(BINS - 1)).ravel(), (order | (hashes >> np.uint64(9))).ravel())
        if (best != _UNSET).all():
            return best
    for k in np.flatnonzero(best == _UNSET):
        best[k] = mix(items ^ _SEEDS[BINS + k]).min()
    return best


def _sketches(batches: Iterator[pa.RecordBatch], size: int, coordinates: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        count, set_a, set_b, sketched = [], [], [], []
        for items in shingle_sets(batch.column("text"), size):
            count.append(len(items))
            set_a.append(mix(items ^ _SEEDS[0]).sum(dtype=np.uint64))
            set_b.append(mix(items ^ _SEEDS[1]).sum(dtype=np.uint64))
            sketched.append(mix(sketch(items)[:coordinates]).astype(np.uint16).tobytes() if len(items) else b"")
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("row_key"),
                pa.array(count, pa.int64()),
                pa.array(np.array(set_a, np.uint64).view(np.int64)),
                pa.array(np.array(set_b, np.uint64).view(np.int64)),
                pa.array(sketched, pa.binary()),
            ],
            ["doc_id", "row_key", "n_shingles", "set_a", "set_b", "sketch"],
        )


def _only_wanted(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(may_contain(bitmap, batch.column("row_key").to_numpy())))


def _links(
    batches: Iterator[pa.RecordBatch], percent: int, size: int, find: Callable[[list[np.ndarray], int], list[tuple[int, int]]]
) -> Iterator[pa.RecordBatch]:
    """Links of each block of sorted rows, as ``find`` gives them."""

    def linked(block: list[pa.RecordBatch]) -> list[tuple[int, int, int]]:
        rows = pa.Table.from_batches(block).combine_chunks()
        bucket, ids = rows["bucket"][0].as_py(), rows["class_id"].to_numpy()
        return [(bucket, ids[i], ids[j]) for i, j in find(list(shingle_sets(rows["text"], size)), percent)]

    open_rows: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        bucket, block = batch.column("bucket").to_numpy(), batch.column("block").to_numpy()
        cuts = np.flatnonzero((bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1])) + 1
        edges = []
        if open_rows and last != (bucket[0], block[0]):
            edges += linked(open_rows)
            open_rows = []
        for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            open_rows.append(batch.slice(a, b - a))
            if b < len(batch):
                edges += linked(open_rows)
                open_rows = []
        last = (bucket[-1], block[-1])
        yield _edge_batch(edges)
    if open_rows:
        yield _edge_batch(linked(open_rows))


def _edge_batch(edges: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = np.array(edges, np.int64).reshape(-1, 3).T
    return pa.RecordBatch.from_arrays([pa.array(c.copy()) for c in columns], ["bucket", "a", "b"])


def links_of_first(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """The first position with each one linked to it."""
    first, edges = sets[0], []
    for k, other in enumerate(sets[1:], start=1):
        common = len(np.intersect1d(first, other, assume_unique=True))
        if 100 * common >= percent * (len(first) + len(other) - common):
            edges.append((0, k))
    return edges


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets linked with each other.

    All intersections are counted at once as a matrix product over the shingles that
    at least two sets hold.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(held > 1) - 1
    shared = held[column] > 1
    owner, column = owner[shared], number[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float64)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (at, at + width))
        holds = np.zeros((len(sets), min(width, int(column[-1]) + 1 - at)), np.float32)
        holds[owner[a:b], column[a:b] - at] = 1
        common += holds @ holds.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    found, edges = np.zeros(len(sets), bool), []
    for root in range(len(sets)):
        if found[root]:
            continue
        found[root], todo = True, [root]
        while todo:
            i = todo.pop()
            more = np.flatnonzero(linked[i] & ~found)
            found[more] = True
            edges += [(i, int(j)) for j in more]
            todo += more.tolist()
    return edges
