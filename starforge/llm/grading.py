"""Text quality on an ordered scale, learned from graded documents.

A cumulative-link model shares one weight per hashed text feature between all grades
and separates the grades by ordered thresholds: P(grade > k) = sigmoid(score - t_k). It
gives each document an expected grade and a probability for every tail of the scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.words import Hasher, byte_codes, mix, pieces, split_words

LOG_FEATURES = 18
MAX_RATED = 10_000
PREFIX_BYTES = 5
LENGTH_POWER = 0.2  # how far a score is scaled down with the number of features


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of rows: the bounds of each row's features, and the distinct features.

    Features are the hashed words (A-Z folded), their first bytes, their shapes (letters,
    digits and signs), and how much of the text repeats its own words.
    """
    space = np.uint64((1 << LOG_FEATURES) - 1)
    for _, data, bounds in pieces(texts):
        words, hasher = split_words(data, bounds, "space_lower")
        shapes = Hasher(byte_codes("shape")[data])(words.start, words.end)
        prefixes = mix(hasher(words.start, np.minimum(words.start + PREFIX_BYTES, words.end)))
        row = words.row.astype(np.uint64) << np.uint64(LOG_FEATURES)
        whole = np.unique(row | (words.hash & space))
        count = np.diff(words.first)
        distinct = np.bincount((whole >> np.uint64(LOG_FEATURES)).astype(np.int64), minlength=len(count))
        variety = np.round(10 * distinct / np.maximum(count, 1)).astype(np.uint64)
        length = np.log2(count + 1).astype(np.uint64)
        rows = np.arange(len(count), dtype=np.uint64) << np.uint64(LOG_FEATURES)
        extra = [rows | (mix(values + np.uint64(salt)) & space) for values, salt in ((variety, 1000), (length, 2000))]
        found = np.unique(np.concatenate([whole, row | (prefixes & space), row | (mix(shapes) & space), *extra]))
        yield np.searchsorted(found, np.append(rows, np.uint64(len(count) << LOG_FEATURES))), (found & space).astype(np.int32)


def scores(weights: np.ndarray, bounds: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Each row's summed weights, scaled down slightly for rows of many features."""
    sums = np.concatenate([[0.0], np.cumsum(weights[found], dtype=np.float64)])
    return np.diff(sums[bounds]) / np.diff(bounds) ** LENGTH_POWER


def fit_grades(docs: DataFrame, ratings: DataFrame, grades: int, max_rated: int = MAX_RATED) -> GradeModel:
    """Fit the model on at most ``max_rated`` graded documents, picked by a hash of their id.

    ``ratings`` has doc_id and grade (0 to ``grades`` - 1). Ratings with a null, and ratings
    of documents that don't exist, are skipped. Without any rating all documents score 0.
    """
    picked = (
        ratings.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("grade").cast("int").alias("grade"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(max_rated)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .select("grade", "text")
        .mapInArrow(_graded_features, "grade int, features array<int>")
        .toArrow()
        .combine_chunks()
    )
    if not len(rows):
        return GradeModel(np.zeros(1 << LOG_FEATURES, np.float32), np.zeros(grades - 1))
    lists = rows["features"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return _fit(rows["grade"].to_numpy(), lists.offsets.to_numpy(), lists.values.to_numpy(), grades)


def _graded_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for bounds, found in features(batch.column("text")):
            size = len(bounds) - 1
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found))
            yield pa.RecordBatch.from_arrays([batch.column("grade").slice(at, size), lists], ["grade", "features"])
            at += size


def _fit(grade: np.ndarray, bounds: np.ndarray, found: np.ndarray, grades: int, steps: int = 80) -> GradeModel:
    """Full-batch gradient descent with a step size for each weight (Adam)."""
    rate, decay = 0.2, 1e-4
    scale = 1 / np.diff(bounds) ** LENGTH_POWER
    share = np.cumsum(np.bincount(grade, minlength=grades))[:-1] / len(grade)
    share = np.clip(share, 1e-3, 1 - 1e-3)
    cuts = np.maximum.accumulate(np.log(share / (1 - share)))
    weights = np.zeros((1 << LOG_FEATURES) + grades - 1)
    weights[1 << LOG_FEATURES :] = cuts
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    above = grade[:, None] > np.arange(grades - 1)
    for step in range(1, steps + 1):
        score = scores(weights, bounds, found)
        miss = 1 / (1 + np.exp(weights[1 << LOG_FEATURES :] - score[:, None])) - above
        slope = np.bincount(found, np.repeat(miss.sum(1) * scale, np.diff(bounds)), 1 << LOG_FEATURES)
        slope = np.concatenate([slope, -miss.sum(0)]) / len(grade)
        slope[: 1 << LOG_FEATURES] += decay * weights[: 1 << LOG_FEATURES]
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights[1 << LOG_FEATURES :] = np.maximum.accumulate(weights[1 << LOG_FEATURES :])
    return GradeModel(weights[: 1 << LOG_FEATURES].astype(np.float32), weights[1 << LOG_FEATURES :])


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Add expected_grade and tails (P(grade > k) for each k) to every row of ``docs``.

    All other columns stay as they are; two of these names in the input are replaced. A
    null or blank text is graded 0 with empty tails' probabilities of 0.
    """
    docs = docs.drop("expected_grade", "tails")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType(list(docs.schema.fields)).add("expected_grade", "double").add("tails", T.ArrayType(T.DoubleType()))

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for batch in batches:
            tails = [np.zeros((0, len(thresholds)))]
            for bounds, found in features(batch.column("text")):
                score = scores(weights, bounds, found)
                tails.append(1 / (1 + np.exp(thresholds - score[:, None])))
            tail = np.concatenate(tails)
            tail[_blank(batch.column("text"))] = 0
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(tail) + 1, dtype=np.int32) * len(thresholds)), pa.array(tail.ravel())
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tail.sum(1)), lists], names=schema.names)

    return docs.mapInArrow(graded, schema)


def _blank(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.equal(pc.utf8_length(pc.ascii_trim_whitespace(texts)), 0), True).to_numpy(zero_copy_only=False)
