"""Streaming jobs against their batch versions, on files the tests write,
including a restart from the checkpoint after more files arrive."""

import datetime as dt
import tempfile

import pytest

from starforge import queries as Q
from starforge.plans import reports
from starforge.plans import staging as S
from starforge.plans import warehouse as W
from starforge.plans.schema import OPERATIONAL, WAREHOUSE
from starforge.streaming import fact_billing, fact_satisfaction
from starforge.streaming.doctor_history import read_history, start_doctor_history
from starforge.streaming.top_patients import read_report, start_top_patients

AS_OF = dt.datetime(2025, 3, 15, 12)
BORN = dt.date(1970, 1, 1)


def _appointments(rows):
    return [(i, "D", name, BORN, d, "r", "s") for i, (name, d) in enumerate(rows, start=1)]


def _write_files(spark, path, spec, chunks):
    for rows in chunks:
        spark.createDataFrame(rows, spec.schema()).coalesce(1).write.mode("append").parquet(path)


def test_top_patients_stream_counts_late_rows_once_across_restart(spark):
    spec = OPERATIONAL["appointments"]
    d = tempfile.mkdtemp(prefix="stream-")
    # Made-up visits; the last chunk holds a row dated months before its neighbours.
    rows = _appointments(
        [("A", dt.date(2025, 3, 1)), ("B", dt.date(2025, 2, 1)), ("A", dt.date(2025, 3, 2)),
         (None, dt.date(2025, 3, 3)), ("C", dt.date(2024, 11, 1)), ("B", dt.date(2025, 4, 1)),
         ("C", dt.date(2025, 1, 20)), ("A", dt.date(2024, 12, 16))]
    )
    src = f"{d}/src"
    _write_files(spark, src, spec, [rows[:3], rows[3:5]])

    def run():
        stream = spark.readStream.schema(spec.schema()).option("maxFilesPerTrigger", 1).parquet(src)
        start_top_patients(stream, AS_OF, f"{d}/report", f"{d}/checkpoint").awaitTermination()

    run()
    _write_files(spark, src, spec, [rows[5:]])
    run()
    got = [tuple(r) for r in read_report(spark, f"{d}/report").collect()]
    batch = reports.top_patients(spark.createDataFrame(rows, spec.schema()), AS_OF)
    assert got == [tuple(r) for r in batch.collect()]


def test_doctor_history_stream_equals_batch_merge_across_restart(spark):
    spec = OPERATIONAL["doctors"]
    d = tempfile.mkdtemp(prefix="stream-")
    rows = [(1, "x", "Cardiology", "1", "e"), (2, "y", None, "1", "e"), (3, "x", "Neurology", "1", "e"),
            (4, "x", "Cardiology", "2", "e"), (5, "y", None, "1", "e"), (6, "z", "Oncology", "1", "e"),
            (7, "x", "Cardiology", "3", "e"), (8, "y", "Pediatrics", "1", "f")]
    allowed = S.seed_rows(spark)
    for chunks in ([rows[:2], rows[2:5]], [rows[5:7], rows[7:]]):
        _write_files(spark, f"{d}/src", spec, chunks)
        stream = spark.readStream.schema(spec.schema()).option("maxFilesPerTrigger", 1).parquet(f"{d}/src")
        start_doctor_history(stream, allowed, AS_OF, f"{d}/out", f"{d}/checkpoint").awaitTermination()
    last_batch = spark.read.parquet(f"{d}/out/history/run=3")
    assert "y" in {r.fullname for r in last_batch.collect()} and last_batch.select("part").distinct().count() == 1
    cols = ["doctor_id", "src_ord", "fullname", "specialty", "phone", "email", "effective_date",
            "expiration_date", "iscurrent"]
    got = sorted(tuple(r) for r in read_history(spark, f"{d}/out").select(*cols).collect())
    staged = S.dedup_doctors(S.cleanse_doctors(S.stage_doctors(spark.createDataFrame(rows, spec.schema()), AS_OF),
                                               allowed))
    batch = W.merge_doctors(spark.createDataFrame([], WAREHOUSE["dim_doctor"]), staged, AS_OF, 0, "b")
    assert got == sorted(tuple(r) for r in batch.select(*cols).collect())


@pytest.mark.parametrize("table, module, start, view", [
    ("appointmentfeedback", fact_satisfaction, fact_satisfaction.start_fact_satisfaction, Q.fact_satisfaction_view),
    ("billing", fact_billing, fact_billing.start_fact_billing, Q.fact_billing_view),
])
def test_fact_stream_equals_refresh_facts_across_restart(spark, sf_small, table, module, start, view):
    r = Q.fresh_refresh(spark, sf_small, Q.AS_OF)
    dims = {t: r.table(t) for t in ("dim_patient", "dim_doctor", "dim_datetime", "dim_appointment")}
    spec = OPERATIONAL[table]
    source = spark.read.parquet(f"{sf_small}/{table}.parquet")
    ids = sorted(row[0] for row in source.select(spec.serial).collect())
    cuts = [ids[0], ids[len(ids) // 3], ids[2 * len(ids) // 3], ids[-1] + 1]
    d = tempfile.mkdtemp(prefix="stream-")

    def add_chunk(i):
        part = source.where((source[spec.serial] >= cuts[i]) & (source[spec.serial] < cuts[i + 1]))
        part.coalesce(1).write.mode("append").parquet(f"{d}/src")

    def run():
        stream = spark.readStream.schema(source.schema).option("maxFilesPerTrigger", 1).parquet(f"{d}/src")
        start(stream, dims, Q.AS_OF, f"{d}/facts", f"{d}/checkpoint").awaitTermination()

    add_chunk(0)
    add_chunk(1)
    run()
    add_chunk(2)
    run()
    want = view(r)
    got = module.read_facts(spark, f"{d}/facts").select(*want.columns).collect()
    assert len({r[0] for r in got}) == len(got)
    assert sorted((tuple(r)[1:] for r in got), key=repr) == sorted((tuple(r)[1:] for r in want.collect()), key=repr)
