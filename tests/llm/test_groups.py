"""Near duplicates, contamination and connected components against brute force."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import bits, neardup
from starforge.llm.contamination import contaminated_documents
from starforge.llm.neardup import BINS, near_duplicates, sketch
from starforge.llm.words import mix
from starforge.operators.components import connected_components
from starforge.session import new_job_dir

DOCS = "doc_id long, text string, bucket string, n_shingles int"


def made_up_texts() -> list[str | None]:
    """Random words; copies with edits at several rates, blank, null, short and long texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Ünïc", "don't", "A-B"]
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "two words", "a b c d", "a b c d e", "A  b\nc d e"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([8, 60, 300]))
        for edits in (0, 0, 1, 2, 4, 8, 20):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return [*texts, " ".join(rng.choices(words, k=30_000))]


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    texts = made_up_texts()
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 85 * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    rows = near_duplicates(spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), r, r == i) for i, (s, r) in enumerate(zip(sets, root, strict=True))
    }


def test_large_buckets_keep_every_link(spark, monkeypatch):
    """Blocks of four: copies that are close to their original only, and a second family beside them."""
    monkeypatch.setattr(neardup, "BLOCK", 4)
    rng = random.Random(3)
    texts = []
    for name in "xy":
        base = [f"{name}{rng.randrange(10**6)}" for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(24):
            copy = list(base)
            for k in rng.sample(range(0, 400, 8), 5):
                copy[k] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [shingle_set(t) for t in texts]
    linked = [[100 * len(a & b) >= 85 * len(a | b) for b in sets[:25]] for a in sets[:25]]
    assert all(linked[0]) and sum(map(sum, linked)) < 25 * 25 / 4
    order = rng.sample(range(50), 50)
    rows = near_duplicates(spark.createDataFrame([(order[i], t, "x", 7) for i, t in enumerate(texts)], DOCS)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {order[i]: min(order[:25] if i < 25 else order[25:]) for i in range(50)}


def test_connected_families_meet_few_rows_again(spark):
    """20,000 members in one group and three outside it: rows in proportion, and each outsider meets all."""
    large = spark.range(20_003).select(F.lit(1).alias("bucket"), F.col("id").alias("class_id"), F.col("id").alias("row_key"))
    groups = spark.range(1, 20_000).select(F.col("id").alias("node"), F.lit(0).cast("long").alias("component"))
    again = neardup.unconnected(large, groups).cache()
    assert again.count() == 20_000 + 3 * 20
    outside = again.where("class_id >= 20000").groupBy("block").count().collect()
    assert [r["count"] for r in outside] == [3] * 20 and again.select("block").distinct().count() == 20
    assert neardup.unconnected(large.where("class_id < 20000"), groups).count() == 0


def test_near_duplicates_odd_rows(spark):
    rows = [(None, "a b c d e f", "x", 1), (4, "a b c d e f", "x", 1), (4, "a b c d e f", "x", 1), (4, "z", "x", 1), (None, None, "x", 1)]
    got = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(
        map(str, [(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (4, 1, 4, True), (None, 0, None, False)])
    )
    assert near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_sketch_agreement_estimates_similarity():
    items = mix(np.arange(3000, dtype=np.uint64))
    agreed = [(sketch(items[k : k + 900]) == sketch(items[k + 100 : k + 1000])).mean() for k in range(0, 2000, 50)]
    assert abs(np.mean(agreed) - 0.8) < 0.02
    for size in (1, 2, 40):
        assert len(np.unique(sketch(items[:size]))) > BINS // 2


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(60)] + [(200, 100), (300, 200), (5, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), new_job_dir(spark, "components"))
    assert {r.node: r.component for r in found.collect()} == {**{i: 0 for i in range(1, 61)}, 200: 100, 300: 100}


@pytest.mark.parametrize("items", [[], [("q", None), (None, ""), ("r", "...")], None])
def test_contamination_equals_brute_force(spark, items):
    rng = random.Random(9)
    words = [*"abcdefgh", "é1"]
    long = [" ".join(rng.choices(words, k=40)) for _ in range(6)]
    if items is None:
        items = [(str(i), t) for i, t in enumerate(long)] + [("10", long[0]), ("s", "A b!c"), ("one", "zz"), (None, long[1])]
    texts = [None, "", "zz", "zz ZZ, zz", long[0], long[1][4:50], "x " * 500 + long[2], long[3].upper() + " é1", " ".join(long)]
    texts += [" ".join(rng.choices(words, k=200)) for _ in range(5)]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = lambda t: split.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple, set] = {}
    for item, text in items:
        own = fold(text)
        for k in range(max(1, len(own) - 12)) if own else ():
            windows.setdefault(tuple(own[k : k + 13]), set()).add(item)
    want = {}
    for doc_id, text in enumerate(texts):
        own, hit, found = fold(text), set(), set()
        for window, named in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= named - {None}
        want[doc_id] = (len(own), len(hit), len(found), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = contaminated_documents(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.item_ids, r.contaminated) for r in got.collect()} == want


def test_bitmap_grows_with_its_keys(spark):
    held = spark.range(2_000_000).select(F.xxhash64("id").alias("key"))
    bitmap = bits.key_bitmap(held, "key").value
    keys = np.array(held.limit(1000).toPandas()["key"])
    assert bits.may_contain(bitmap, keys).all()
    absent = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 100_000)
    assert bits.may_contain(bitmap, absent).mean() < 0.07
