"""Benchmark passages in documents, found by a prefix-filtered set join.

Every benchmark item gives windows of consecutive words. A document holds a window
only if it holds each of the window's short shingles, so the one rarest in the corpus
is enough to look for. The steps:

1. Count the benchmark's shingles in all documents. A window with a shingle that
   occurs nowhere is settled.
2. Keep the rarest shingle of each remaining window, with its place in the window.
3. Emit every document position that may hold such a shingle, with the words around.
4. Join on the shingle, apply the bounds that the place and the length set, and compare
   all words of the window.

Neither the benchmark nor the documents are sent to every task; only a bitmap of at most
16 MiB is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.bits import key_bitmap, may_contain
from starforge.llm.words import pieces, shingles, split_words
from starforge.session import new_job_dir

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
PERCENT = 5


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Which benchmark items each document repeats, and how much of it they cover.

    Reads doc_id and text of ``docs``, item_id and text of ``benchmark``, and ignores
    other columns. Words are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z folded. An item with fewer than ``window`` words is one window. Returns one row
    per document row: doc_id, n_words, n_hit (words inside any occurrence of a window),
    n_items, item_ids (sorted as strings) and contaminated (at least ``percent`` of the
    words are hit). Null and empty texts have no words. An item with a null id marks
    words but isn't listed.
    """
    spark = docs.sparkSession
    folder = new_job_dir(spark, "contamination")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        lambda batches: _windows(batches, window), "item_id string, words binary, keys array<long>"
    ).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    items.dropDuplicates(["words"]).withColumn("window_id", F.monotonically_increasing_id()).drop("item_id").write.parquet(
        f"{folder}/windows"
    )
    windows = spark.read.parquet(f"{folder}/windows")
    sizes = sorted(
        r[0] for r in windows.select(F.least(F.length("words") / 8, F.lit(SHINGLE_WORDS)).cast("int")).distinct().collect()
    )

    keys = windows.select("window_id", F.posexplode("keys").alias("place", "key"))
    bitmap = key_bitmap(keys, "key")
    counts = (
        docs.select("text")
        .mapInArrow(lambda batches: _key_counts(batches, bitmap.value, sizes), "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    rarest = (
        keys.join(counts, "key", "left")
        .groupBy("window_id")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "place")).alias("rarest"))
        .where("rarest.n > 0")
    )
    windows.join(rarest, "window_id").select("window_id", "words", "rarest.key", "rarest.place").write.parquet(
        f"{folder}/prefixes"
    )
    prefixes = spark.read.parquet(f"{folder}/prefixes")

    bitmap = key_bitmap(prefixes, "key")
    docs.mapInArrow(
        lambda batches: _key_places(batches, bitmap.value, sizes, window),
        "doc_id long, n_words long, places array<struct<key:long,at:int,before:int,around:binary>>",
    ).withColumn("row_id", F.monotonically_increasing_id()).write.parquet(f"{folder}/places")
    rows = spark.read.parquet(f"{folder}/places")

    length = (F.length("words") / 8).cast("int")
    _contained = F.expr("substring(around, (before - place) * 8 + 1, length(words)) = words")
    (
        rows.select("row_id", "n_words", F.explode("places").alias("p"))
        .select("row_id", "n_words", "p.*")
        .join(prefixes, "key")
        .where((F.col("at") >= F.col("place")) & (F.col("at") - F.col("place") + length <= F.col("n_words")) & _contained)
        .select("row_id", "window_id", (F.col("at") - F.col("place")).alias("start"), length.alias("length"))
        .write.parquet(f"{folder}/found")
    )
    found = spark.read.parquet(f"{folder}/found")

    order = Window.partitionBy("row_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = F.coalesce(F.max(end).over(order), F.lit(0))
    hit = (
        found.withColumn("new", F.greatest(F.lit(0), end - F.greatest("start", covered)))
        .groupBy("row_id")
        .agg(F.sum("new").alias("n_hit"))
    )
    listed = (
        found.select("row_id", "window_id")
        .distinct()
        .join(windows.select("window_id", "words"), "window_id")
        .join(items.select("item_id", "words").distinct(), "words")
        .groupBy("row_id")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        rows.drop("places")
        .join(hit, "row_id", "left")
        .join(listed, "row_id", "left")
        .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>")))
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size("item_ids").cast("long").alias("n_items"),
            "item_ids",
            ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"),
        )
    )


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each window of each item: the hashes of its words, and of its shingles in order."""
    for batch in batches:
        item, words_of, keys_of = [], [], []
        ids = batch.column("item_id").to_pylist()
        for at, data, bounds in pieces(batch.column("text")):
            words, _ = split_words(data, bounds, "alnum_lower")
            for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True), at):
                length = min(window, int(b - a))
                keys = shingles(words.hash[a:b], min(SHINGLE_WORDS, length))
                for start in range(a, b - length + 1) if length else ():
                    item.append(ids[row])
                    words_of.append(words.hash[start : start + length].tobytes())
                    keys_of.append(keys[start - a : start - a + max(1, length - SHINGLE_WORDS + 1)].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.string()), pa.array(words_of, pa.binary()), pa.array(keys_of, pa.list_(pa.int64()))],
            ["item_id", "words", "keys"],
        )


def _candidates(first: np.ndarray, hashes: np.ndarray, bitmap: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the ``size``-word shingles within one row that the bitmap lets through."""
    keys = shingles(hashes, size)
    at = np.flatnonzero(may_contain(bitmap, keys))
    row = np.searchsorted(first, at, "right")
    at = at[at + size <= first[row]]
    return at, keys[at]


def _key_counts(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = [np.zeros(0, np.uint64)]
        for _, data, bounds in pieces(batch.column("text")):
            words, _ = split_words(data, bounds, "alnum_lower")
            seen += [_candidates(words.first, words.hash, bitmap, size)[1] for size in sizes]
        keys, counts = np.unique(np.concatenate(seen), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


def _key_places(
    batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, sizes: list[int], window: int
) -> Iterator[pa.RecordBatch]:
    """Each row's word count and its places of wanted shingles, with ``window`` - 1 words to either side."""
    for batch in batches:
        n_words, per_row = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        key, at, before, around = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        for _, data, bounds in pieces(batch.column("text")):
            words, _ = split_words(data, bounds, "alnum_lower")
            found = [_candidates(words.first, words.hash, bitmap, size) for size in sizes]
            place = np.concatenate([at[-1][:0], *(p for p, _ in found)])
            order = np.argsort(place, kind="stable")
            place = place[order]
            row = np.searchsorted(words.first, place, "right") - 1
            low = np.maximum(words.first[row], place - window + 1)
            high = np.minimum(words.first[row + 1], place + window)
            around += [words.hash[a:b].tobytes() for a, b in zip(low, high, strict=True)]
            key.append(np.concatenate([key[0], *(k for _, k in found)])[order])
            at.append(place - words.first[row])
            before.append(place - low)
            n_words.append(np.diff(words.first))
            per_row.append(np.bincount(row, minlength=len(bounds) - 1))
        places = pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(key).view(np.int64)),
                pa.array(np.concatenate(at).astype(np.int32)),
                pa.array(np.concatenate(before).astype(np.int32)),
                pa.array(around, pa.binary()),
            ],
            ["key", "at", "before", "around"],
        )
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(per_row))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.concatenate(n_words)), pa.ListArray.from_arrays(pa.array(offsets), places)],
            ["doc_id", "n_words", "places"],
        )
