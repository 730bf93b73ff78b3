"""Filtering URLs by rules, and by character models where no rule applies.

Rules name a host and a path prefix. The URLs that they decide teach two variable-order
Markov models of characters, one for accepted and one for rejected URLs. Other URLs are
judged by the difference of the models' log-likelihoods per character, against a
threshold calibrated on ruled URLs held out from the counts: halfway between the level
that nearly all accepted ones reach and the one that nearly all rejected ones stay below.

The models are tables of counts, which grow with the input and stay in Spark. URLs are scored
in batches, and each batch is sent the counts of the runs of characters that occur in it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import BASE, mix, pieces
from starforge.session import stored_once

ORDER = 5
BACKOFF = 2.0
MISJUDGED = 0.02
# URLs scored together. Larger batches share more runs of characters.
BATCH = 1 << 14


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z folded; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits as a struct of rule and verdict, or null.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """host, path, rule, score and verdict (allow or block) of each row of ``pages`` (page_id, url).

    ``rule`` is null where the models decide. ``score`` is their log-likelihood difference per
    byte; 0 for a null or empty URL, and for all URLs if the rules decide none. Other columns are
    ignored, and repeated rows are judged one by one.
    """
    rows = pages.select("page_id", "url").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    ruled = deciding_rule(F.col("host"), F.col("path"), rules)
    batch = F.pmod(F.xxhash64("page_id", "url"), F.lit(pages.count() // BATCH + 1))
    rows = rows.withColumns({"ruled": ruled, "held_out": F.pmod(F.xxhash64("url"), F.lit(5)) == 0, "batch": batch})
    counts = (
        rows.where("ruled is not null and not held_out")
        .select("url", (F.col("ruled.verdict") == "allow").alias("accepted"))
        .mapInArrow(_counted, "key long, accepted long, rejected long")
        .groupBy("key")
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    )
    asked = rows.select("batch", "url").mapInArrow(_asked, "batch long, key long").distinct()
    known = asked.join(counts, "key")
    own = rows.select("batch", "page_id", "url", "host", "path", "ruled.rule", F.col("ruled.verdict").alias("told"), "held_out")
    schema = ", ".join(f"{name} {kind}" for name, kind in own.dtypes if name != "batch") + ", score double"
    scored = stored_once(own.groupBy("batch").cogroup(known.groupBy("batch")).applyInArrow(_scored, schema), "urls")

    levels = {
        r.told: r.level
        for r in scored.where("held_out and told is not null")
        .groupBy("told")
        .agg(F.percentile_approx("score", F.array(F.lit(MISJUDGED), F.lit(1 - MISJUDGED))).alias("level"))
        .collect()
    }
    threshold = (levels["allow"][0] + levels["block"][1]) / 2 if len(levels) == 2 else 0.0
    judged = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", "score", F.coalesce("told", judged).alias("verdict"))


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys that the URLs of each batch contain; a key can come several times."""
    for rows in batches:
        group = rows.column("batch").to_numpy()
        order = np.argsort(group, kind="stable")
        group, urls = group[order], rows.column("url").take(pa.array(order))
        cuts = np.flatnonzero(np.diff(group, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(group)], strict=True):
            for _, data, bounds in pieces(urls[a:b]):
                keys = np.unique(np.concatenate([keys for pair in _grams(data, bounds) for keys in pair]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), group[a])), pa.array(keys.view(np.int64))], ["batch", "key"])


def _scored(urls: pa.Table, counts: pa.Table) -> pa.Table:
    """The rows of one batch with their scores, from the counts of all keys in it."""
    keys = counts["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    found = Counts(keys[order], np.stack([counts[name].to_numpy()[order].astype(np.float32) for name in ("rejected", "accepted")]))
    score = [np.zeros(0), *(_score(data, bounds, found) for _, data, bounds in pieces(urls["url"]))]
    return urls.drop_columns(["batch"]).append_column("score", pa.array(np.concatenate(score)))


def _grams(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the 64-bit keys of every byte's context, and of the context with the byte.

    Bytes before the start of a URL read as 0.
    """
    at = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    context = np.zeros(len(data), np.uint64)
    codes = data.astype(np.uint64) + np.uint64(1)
    for order in range(ORDER + 1):
        if order:
            earlier = np.concatenate([np.zeros(order, np.uint64), codes])[: len(data)]
            context = context * np.uint64(BASE) + np.where(at >= order, earlier, np.uint64(0))
        salted = mix(context + np.uint64(order << 32))
        yield salted, mix(salted ^ codes)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each key occurs in accepted and in rejected URLs; a key can come in several rows."""
    for batch in batches:
        accepted = batch.column("accepted").to_numpy(zero_copy_only=False).astype(bool)
        for first, data, bounds in pieces(batch.column("url")):
            own = np.repeat(accepted[first : first + len(bounds) - 1], np.diff(bounds))
            for pair in _grams(data, bounds):
                for keys in pair:
                    found, place, total = np.unique(keys, return_inverse=True, return_counts=True)
                    taken = np.bincount(place[own], minlength=len(found))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.array(taken), pa.array(total - taken)], ["key", "accepted", "rejected"]
                    )


class Counts(NamedTuple):
    """Sorted keys, and how often each occurs in rejected and in accepted URLs."""

    keys: np.ndarray
    found: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros((2, len(keys)), np.float32)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.found[:, at], np.float32(0))


def _score(data: np.ndarray, bounds: np.ndarray, counts: Counts) -> np.ndarray:
    """Each URL's mean log ratio of the two models.

    Each order's estimate leans on the next lower order as if it had been seen BACKOFF
    times, so an unseen context leaves the lower order's estimate as it is.
    """
    chance = np.full((2, len(data)), 1 / 256)
    for context, gram in _grams(data, bounds):
        chance = (counts.of(gram) + BACKOFF * chance) / (counts.of(context) + BACKOFF)
    sums = np.concatenate([[0.0], np.cumsum(np.log(chance[1]) - np.log(chance[0]))])
    return np.diff(sums[bounds]) / np.maximum(np.diff(bounds), 1)
