"""The language of a text by its nearest centroid.

A text is a TF-IDF vector of hashed three-byte runs of letters, scaled to length one. Each
language has several centroids, found by spherical k-means, since its texts differ in kind.
The centroid of highest cosine names the language. A text that is farther from it than
nearly all texts that formed it is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import pieces

BUCKETS = 4096
CENTROIDS = 4
MAX_PER_LANGUAGE = 1000
REJECTED_SHARE = 0.001
_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """For runs of texts: how often each hashed three-byte run occurs in each text."""
    for _, data, bounds in pieces(texts, rows=256):
        size = len(bounds) - 1
        codes = _LETTERS[data]
        grams = (codes[:-2] * np.uint32(961_748_941) ^ codes[1:-1] * np.uint32(2_654_435_761)) + codes[2:] * np.uint32(40_503)
        grams = (grams * np.uint32(2_246_822_519)) >> np.uint32(20)
        row = np.repeat(np.arange(size), np.diff(bounds))
        own = (row[:-2] == row[2:]) & ~((codes[:-2] == 32) & (codes[1:-1] == 32))
        yield np.bincount((row[:-2] * BUCKETS + grams)[own], minlength=size * BUCKETS).reshape(size, BUCKETS)


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    found = np.log1p(counts).astype(np.float32) * weights
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


class LanguageModel:
    """Gram weights, and each centroid with its language and least accepted cosine."""

    def __init__(self, weights: np.ndarray, langs: list[str], centroids: np.ndarray, least: np.ndarray) -> None:
        self.weights, self.langs, self.centroids, self.least = weights, langs, centroids, least


def fit_languages(docs: DataFrame, max_per_language: int = MAX_PER_LANGUAGE) -> LanguageModel:
    """Learn from doc_id, text and lang; rows with a null text or lang are skipped.

    The gram weights come from all rows. The centroids of a language come from about
    ``max_per_language`` of its rows, picked by a hash.
    """
    docs = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(np.zeros(BUCKETS, np.float32), [], np.zeros((0, BUCKETS)), np.zeros(0))
    held = {
        r.gram: r.n
        for r in docs.select("text").mapInArrow(_texts_with, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    }
    weights = np.log((1 + sum(sizes.values())) / (1 + np.array([held.get(g, 0) for g in range(BUCKETS)])))
    weights = weights.astype(np.float32)
    steps = 1 << 20
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(steps * max_per_language / n) + 1)])
    picked = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(steps)) < share[F.col("lang")])

    def clustered(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.concatenate([vectors(c, weights) for c in gram_counts(pa.array(rows["text"], pa.string()))])
        centres, least = _cluster(found)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": list(centres), "least": least})

    rows = picked.groupBy("lang").applyInPandas(clustered, "lang string, centre array<float>, least double").collect()
    rows.sort(key=lambda r: (r.lang, r.centre))
    return LanguageModel(
        weights, [r.lang for r in rows], np.array([r.centre for r in rows], np.float32), np.array([r.least for r in rows])
    )


def _texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for counts in gram_counts(batch.column("text")):
            held += (counts > 0).sum(0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(held)], ["gram", "n"])


def _cluster(found: np.ndarray, steps: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means that starts from vectors far from each other."""
    centres = found[:1]
    for _ in range(min(CENTROIDS, len(found)) - 1):
        centres = np.concatenate([centres, found[(found @ centres.T).max(1).argmin()][None]])
    for _ in range(steps):
        nearest = (found @ centres.T).argmax(1)
        sums = np.stack([found[nearest == k].sum(0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosine = found @ centres.T
    nearest = cosine.argmax(1)
    least = [np.quantile(c, REJECTED_SHARE) if len(c := cosine[nearest == k, k]) else 1.0 for k in range(len(centres))]
    return centres.astype(np.float32), np.array(least, float)


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (cosine, 0 to 1) and rejected for each row of ``docs`` (doc_id, text).

    A text without any letter, a null one included, is ``und`` with score 0, and rejected.
    So is every text if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def detected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            texts = batch.column("text")
            letters = [any(c.isalpha() for c in text.as_py() or "") for text in texts]
            if m.langs:
                cosine = [np.zeros((0, len(m.langs)))]
                cosine = np.concatenate([*cosine, *(vectors(c, m.weights) @ m.centroids.T for c in gram_counts(texts))])
                best = cosine.argmax(1) if len(batch) else np.zeros(0, int)
                score = np.where(letters, np.clip(cosine[np.arange(len(batch)), best], 0, 1), 0)
                langs = [m.langs[k] if ok else "und" for k, ok in zip(best, letters, strict=True)]
                rejected = (score < m.least[best]) | ~np.array(letters, bool)
            else:
                langs, score, rejected = ["und"] * len(batch), np.zeros(len(batch)), np.ones(len(batch), bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(score, pa.float64()), pa.array(rejected)],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(detected, "doc_id long, lang_pred string, score double, rejected boolean")
