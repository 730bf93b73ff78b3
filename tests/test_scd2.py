"""Type 2 history against a row-at-a-time model of the merge rule."""

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from starforge.operators.dimensions import scd2_merge
from starforge.plans.schema import WAREHOUSE

DAY1 = dt.datetime(2025, 3, 15, 12)
DAY2 = dt.datetime(2025, 3, 16, 12)


def _ne(a, b):
    return a is not None and b is not None and a != b


def _eq(a, b):
    return a is not None and b is not None and a == b


def sequential(dim, batch, today):
    """The merge one staged row at a time, as the rule states it."""
    dim = [dict(v) for v in dim]
    next_id = max([v["doctor_id"] for v in dim], default=0)
    for r in sorted(batch, key=lambda r: r["src_ord"]):
        for v in dim:
            if v["fullname"] == r["fullname"] and v["iscurrent"] and (
                _ne(v["specialty"], r["specialty"]) or _ne(v["phone"], r["phone"]) or _ne(v["email"], r["email"])
            ):
                v["iscurrent"], v["expiration_date"] = False, today
        if not any(
            v["fullname"] == r["fullname"] and v["iscurrent"] and _eq(v["specialty"], r["specialty"])
            and _eq(v["phone"], r["phone"]) and _eq(v["email"], r["email"])
            for v in dim
        ):
            next_id += 1
            dim.append(dict(doctor_id=next_id, src_ord=r["src_ord"], fullname=r["fullname"], specialty=r["specialty"],
                            phone=r["phone"], email=r["email"], effective_date=today, expiration_date=None,
                            iscurrent=True, created_run=None))
    return dim


def _merge(spark, dim_rows, batch_rows, as_of, block_rows=1 << 16):
    dim = spark.createDataFrame(dim_rows, WAREHOUSE["dim_doctor"]) if dim_rows else spark.createDataFrame(
        [], WAREHOUSE["dim_doctor"])
    batch = spark.createDataFrame(batch_rows, "src_ord bigint, fullname string, specialty string, phone string, email string")
    start = max([r["doctor_id"] for r in dim_rows], default=0)
    out = scd2_merge(dim, batch, "fullname", ["specialty", "phone", "email"], as_of, "doctor_id", "src_ord", start,
                     nullable="specialty", new_values={"created_run": F.lit(None).cast("string")},
                     block_rows=block_rows)
    return [r.asDict() for r in out.collect()]


def _random_batches(rng, histories):
    b1, b2, src = [], [], 0
    for h in range(histories):
        for batch in (b1, b2):
            for _ in range(rng.randint(0, 5)):
                src += 1
                batch.append(dict(src_ord=src, fullname=f"n{h}", specialty=rng.choice([None, "A", "B"]),
                                  phone=rng.choice(["1", "2"]), email=rng.choice(["e", "f"])))
    return b1, b2


def _key(rows):
    return sorted(tuple(sorted(r.items())) for r in rows)


@pytest.mark.parametrize("block_rows", [1 << 16, 3, 1])
def test_merge_matches_row_at_a_time_model_over_two_runs(spark, block_rows):
    rng = random.Random(20250315 + block_rows)
    b1, b2 = _random_batches(rng, 400)
    want1 = sequential([], b1, DAY1.date())
    got1 = _merge(spark, [], b1, DAY1, block_rows)
    assert _key(got1) == _key(want1)
    want2 = sequential(want1, b2, DAY2.date())
    got2 = _merge(spark, got1, b2, DAY2, block_rows)
    assert _key(got2) == _key(want2)


def test_one_very_frequent_name_spread_over_blocks(spark):
    # Made-up history: one name holds most rows, with phone changes and NULL specialties.
    rng = random.Random(7)
    batch = [dict(src_ord=i, fullname="hot" if i % 10 else f"n{i}", specialty=rng.choice([None, "A", "B", "B"]),
                  phone=rng.choice(["1"] * 9 + ["2"]), email="e") for i in range(1, 600)]
    want = sequential([], batch, DAY1.date())
    got = _merge(spark, [], batch, DAY1, block_rows=16)
    assert _key(got) == _key(want)


def test_new_ids_follow_arrival_order(spark):
    rows = [dict(src_ord=i, fullname=f"d{i % 3}", specialty="A" if i % 2 else "B", phone="1", email="e")
            for i in range(1, 30)]
    got = _merge(spark, [], rows, DAY1)
    by_src = sorted(got, key=lambda r: r["src_ord"])
    assert [r["doctor_id"] for r in by_src] == sorted(r["doctor_id"] for r in got)


def test_specialty_change_in_one_batch_then_rerun(spark):
    batch = [dict(src_ord=1, fullname="x", specialty="Cardiology", phone="1", email="e"),
             dict(src_ord=2, fullname="x", specialty="Neurology", phone="1", email="e")]
    first = _merge(spark, [], batch, DAY1)
    assert len(first) == 2
    assert [r["specialty"] for r in first if r["iscurrent"]] == ["Neurology"]
    second = _merge(spark, first, batch, DAY1)
    assert len(second) == 4
    assert sorted((r["specialty"], r["iscurrent"]) for r in second if r["src_ord"] == 2) == [
        ("Neurology", False), ("Neurology", True)]


def test_null_specialty_leaves_two_current_versions(spark):
    batch = [dict(src_ord=1, fullname="x", specialty=None, phone="1", email="e")]
    first = _merge(spark, [], batch, DAY1)
    second = _merge(spark, first, batch, DAY2)
    assert len(second) == 2 and all(r["iscurrent"] for r in second)


def test_unchanged_doctor_keeps_one_version_and_new_email_closes(spark):
    base = [dict(src_ord=1, fullname="x", specialty="A", phone="1", email="e")]
    first = _merge(spark, [], base, DAY1)
    same = _merge(spark, first, base, DAY2)
    assert len(same) == 1 and same[0]["iscurrent"]
    changed = _merge(spark, first, [dict(base[0], src_ord=2, email="f")], DAY2)
    old = [r for r in changed if r["src_ord"] == 1][0]
    new = [r for r in changed if r["src_ord"] == 2][0]
    assert old["expiration_date"] == DAY2.date() == new["effective_date"] and not old["iscurrent"]
    assert new["iscurrent"] and new["expiration_date"] is None
