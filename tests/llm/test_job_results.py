"""The whole result of ready-made jobs, digests included, on tables that the test writes."""

from hashlib import sha256

from starforge.llm import queries
from starforge.session import new_job_dir

PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"


def stored(spark, **tables) -> str:
    folder = new_job_dir(spark, "tables")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_contamination_job(spark):
    docs = [(1, f"x {PASSAGE.upper()}, y"), (2, "x " * 400 + PASSAGE), (3, None)]
    items = [("b", PASSAGE), ("10", f"{PASSAGE} fifteen"), ("9", "absent"), ("2", "y")]
    folder = stored(spark, documents=(docs, "doc_id long, text string"), benchmark=(items, "item_id string, text string"))
    got = sorted(tuple(r) for r in queries.benchmark_contamination(spark, folder).collect())
    assert got == [(1, 16, 15, 3, digest("10,2,b"), True), (2, 414, 14, 2, digest("10,b"), False), (3, 0, 0, 0, digest(""), False)]


def test_personal_data_job(spark):
    # Made-up addresses and numbers; the card number only passes its check digit.
    text = "é mail a@b.org or 10.0.0.1, card 4111 1111 1111 1111, phone +1 (555) 010-9999."
    folder = stored(spark, documents=([(1, text), (2, None)], "doc_id long, text string"))
    first, second = queries.personal_data(spark, folder).orderBy("doc_id").collect()
    found = [("email", "a@b.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    spans = ",".join(f"{kind}:{text.index(x)}:{text.index(x) + len(x)}" for kind, x in found)
    assert first[:6] == (1, 1, 1, 1, 1, digest(spans)) and first.spans == spans
    assert second[:] == (2, 0, 0, 0, 0, digest(""), "")


def test_source_mix_job(spark):
    docs = [(i, "w " * 10, "a") for i in range(60)] + [(100 + i, "w\tw\n" * 5, None) for i in range(60)] + [(200, None, "a")]
    folder = stored(spark, documents=(docs, "doc_id long, text string, source string"))
    rows = queries.source_mix(spark, folder).collect()
    assert {(r.doc_id >= 100 and r.doc_id < 200, r.source_size, r.target) for r in rows} == {(False, 600, 400.0), (True, 600, 800.0)}
    assert sum(r.taken for r in rows if 100 <= r.doc_id < 200) == 800 and sum(r.taken for r in rows) == 1200
    assert len(rows) == 121 and all(r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in rows)
