"""Periodic runs, similar vectors and the filter audit against brute force."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm.audit import audit_filters, failed_filters, order_weights
from starforge.llm.embeddings import similar_vectors
from starforge.llm.periodic import find_runs, periodic_runs
from starforge.llm.queries import run_summary

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, kept where no smaller period has the same stretch."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def periodic_texts() -> list[str | None]:
    """Made-up texts over few words, so that runs of many periods occur, nest and touch."""
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a  a\na a\ta a b", "é É " * 4]
    for _ in range(300):
        words = []
        while len(words) < rng.choice([5, 30, 90]):
            unit = rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=rng.choice([1, 2, 3, 4, 5, 7, 9]))
            words += (unit * rng.randint(1, 9))[: rng.randint(1, 60)]
        texts.append(" ".join(words) + rng.choice(["", "\n"]))
    return texts


def test_runs_equal_brute_force(spark):
    texts = periodic_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        want = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == want, text
        dropped = {k for a, n, p in want for k in range(a + p, a + n)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs(docs.limit(0)).collect() == []


def test_runs_of_a_very_long_text():
    unit = np.random.default_rng(1).integers(0, 1 << 60, 1000).astype(np.uint64)
    runs = find_runs(np.concatenate([unit[:7], np.tile(unit, 300), unit[:500], unit[:1]]), np.array([0, 300_508]))
    assert [(int(a), int(n), int(p)) for a, n, p in zip(*runs, strict=True)] == [(7, 300_500, 1000)]


def test_run_summary_tells_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 8), (2, None)], "doc_id long, text string")
    first, second = run_summary(docs).orderBy("doc_id").collect()
    assert first[:6] == (1, 2, 1, 8, 2, 4000) and second[:6] == (2, 0, None, None, None, None)


def brute_links(rows: list[tuple], cosine: float) -> dict:
    """Links and components of rows (vec_id, embedding, label) from all pairs."""
    def unit(v):
        if v is None or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        return np.array(v) / np.linalg.norm(np.array(v) / max(map(abs, v))) / max(map(abs, v))

    units = [unit(v) for _, v, _ in rows]
    links, root = Counter(), list(range(len(rows)))
    for i, (_, _, x) in enumerate(rows):
        for j, (_, _, y) in enumerate(rows[:i]):
            a, b = units[i], units[j]
            if x is not None and x == y and a is not None and b is not None and len(a) == len(b) and a @ b >= cosine:
                links.update([i, j])
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return {rows[i][0]: (links[i], min(rows[j][0] for j in range(len(rows)) if root[j] == root[i])) for i in range(len(rows))}


@pytest.mark.parametrize(("size", "block", "cosine"), [(2, 40, 0.93), (3, 7, 0.93), (3, 8192, 0.6), (24, 60, 0.93)])
def test_similar_vectors_equal_brute_force(spark, size, block, cosine):
    rng = np.random.default_rng(size)
    rows = []
    for k in range(60):
        centre = rng.normal(size=size)
        for spread in rng.choice([0, 0.02, 0.1, 0.3], rng.integers(1, 9)):
            rows.append(((centre + spread * rng.normal(size=size)) * rng.choice([1.0, 7.0]), int(k % 3)))
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(rows)]
    odd = [None, [], [0.0] * size, [None, *[1.0] * (size - 1)], [float("nan")] * size, [float("inf")] * size, [1.0] * (size + 1), [1e300] * size]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, [1e-300] * size, 0)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, key string")
    got = similar_vectors(frame, cosine, block).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute_links(rows, cosine)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_similar_vectors_repeated_rows(spark):
    rows = [(5, [1.0, 0.0], "a"), (5, [1.0, 0.0], "a"), (None, [2.0, 0.0], "a"), (None, None, "a"), (6, [0.0, 1.0], "a")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")
    want = [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 0, None, False), (6, 0, 6, True)]
    assert sorted(map(repr, map(tuple, similar_vectors(frame).collect()))) == sorted(map(repr, want))
    assert similar_vectors(frame.limit(0)).collect() == []


def test_orders_are_counted_over_the_subsets():
    orders = Counter((sum(1 << f for f in order[:k]), order[k]) for order in permutations(range(4)) for k in range(4))
    assert order_weights(4) == orders


def test_audit_equals_a_run_of_every_order(spark):
    rng = random.Random(8)
    texts: list[str | None] = [None, "", "", " ", "one $ word"]
    for _ in range(80):
        words = [f"w{i}" for i in rng.choices(range(rng.choice([30, 400])), k=rng.choice([20, 49, 50, 51, 90]))]
        texts.append(" ".join(words + ["ABCDEFGHIJ"] * rng.choice([0, 0, 2]) + ["a|b"] * rng.choice([0, 0, 1])))
    texts += rng.choices(texts, k=30)
    rows = [(i, t, rng.choice(["x", "y", ""]), rng.choice([True, False, None]), "?") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, good boolean, first string")
    flags = failed_filters(docs, F.col("source")).join(docs.select("doc_id", "good"), "doc_id")
    got = {(r.part, r.filter_order, r.step): r for r in audit_filters(flags, "ABCDE", "part", ["good"]).collect()}

    def fails(doc_id: int, text: str) -> str:
        words = WORD.findall(text)
        tests = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)]
        tests += [bool(re.search("[#$%&*|]", text)), text in [t or "" for t in texts[:doc_id]]]
        return "".join(name for name, failed in zip("ABCDE", tests, strict=True) if failed)

    failed = [fails(i, t or "") for i, t in enumerate(texts)]
    assert {len(f) for f in failed} >= {0, 1, 2, 3}
    shapley, seen = Counter(), 0
    for part in ("x", "y", ""):
        own = [(f, r[3]) for f, r in zip(failed, rows, strict=True) if r[2] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(f, good) for f, good in left if name in f]
                r = got[part, order, step]
                left = [x for x in left if name not in x[0]]
                total = sum(name in f for f, _ in own)
                assert (r.kept, r.removed, r.redundant) == (len(left), len(gone), total - len(gone))
                assert (r.unique_fails, r.good_lost) == (sum(f == name for f, _ in own), sum(bool(good) for _, good in gone))
                shapley[part, name] += len(gone)
                seen += 1
    assert seen == len(got) == 1800
    assert all(r.shapley == shapley[part, order[step - 1]] for (part, order, step), r in got.items())


def test_audit_of_odd_rows(spark):
    rows = [(1, "a", None), (1, "a", None), (None, "a", None), (2, "a", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted((r.part, r.E) for r in failed_filters(docs, F.coalesce("source", F.lit(""))).collect()) == [("", False)] * 3 + [("p", True)]
    assert audit_filters(failed_filters(docs.limit(0), F.col("source")), "ABCDE", "part").collect() == []
