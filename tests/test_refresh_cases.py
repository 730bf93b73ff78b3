"""Hand-made refresh cases: reruns, dropped orphans, backfill ties, namesakes,
restarts and the exact mean."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starforge.functions.columns import mean_of_sums
from starforge.plans import reports
from starforge.plans.refresh import (
    read_sources,
    refresh_incremental,
    refresh_warehouse,
    unread_ranges,
    waiting_rows_loaded,
)
from starforge.plans.schema import OPERATIONAL, WAREHOUSE
from starforge.queries import row_counts_view
from starforge.sources.tables import Warehouse, run_id_for

AS_OF = dt.datetime(2025, 3, 15, 12)
LATER = dt.datetime(2025, 3, 16, 12)
BORN = dt.date(1980, 5, 1)
VISIT = dt.date(2025, 3, 1)


def _tables(spark, **rows):
    out = {}
    for name, spec in OPERATIONAL.items():
        out[name] = spark.createDataFrame(rows.get(name, []), spec.schema())
    out["allowed_specialties"] = spark.createDataFrame([("Cardiology",)], "specialty string")
    return out


def _one_of_each(spark, specialty="Cardiology"):
    return _tables(
        spark,
        doctors=[(1, "Dr A", specialty, "1", "a@x")],
        patients=[(1, "Pat", BORN, "F", "2", "p@x", "1 Road\nTown")],
        appointments=[(1, "Dr A", "Pat", BORN, VISIT, "Checkup", "Completed")],
        billing=[(1, "Pat", BORN, "Dr A", VISIT, Decimal("100.00"), dt.date(2025, 3, 2), "Paid")],
        insurancedetails=[(1, "Pat", BORN, "Ins", "AB-1", dt.date(2026, 1, 1))],
        appointmentfeedback=[(1, "Pat", "Dr A", VISIT, 5, "good", dt.date(2025, 3, 3))],
    )


def _wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def _counts(r):
    return dict(r.row_counts())


def test_second_run_on_same_source_appends_again(spark):
    wh, src = _wh(spark), _one_of_each(spark)
    refresh_warehouse(spark, src, wh, AS_OF)
    c = _counts(refresh_warehouse(spark, src, wh, LATER))
    assert (c["dim_specialty"], c["dim_doctor"], c["dim_patient"], c["dim_insurance"], c["dim_appointment"],
            c["fact_billing"], c["fact_satisfaction"]) == (1, 1, 2, 3, 3, 3, 4)


def test_unlisted_doctor_drops_appointment_and_bill_but_dates_stay(spark):
    r = refresh_warehouse(spark, _one_of_each(spark, "Oncology"), _wh(spark), AS_OF)
    c = _counts(r)
    assert c["dim_doctor"] == 0 and c["dim_appointment"] == 0 and c["fact_billing"] == 0
    dates = {x.full_datetime for x in r.table("dim_datetime").collect()}
    assert {VISIT, dt.date(2025, 3, 2)} <= dates


def test_backfill_takes_lower_id_and_keeps_unmatched_bill(spark):
    src = _one_of_each(spark)
    src["appointments"] = spark.createDataFrame(
        [(1, "Dr A", "Pat", BORN, VISIT, "Checkup", "Completed"), (2, "Dr A", "Pat", BORN, VISIT, "Again", "Completed")],
        OPERATIONAL["appointments"].schema())
    src["billing"] = spark.createDataFrame(
        [(1, "Pat", BORN, "Dr A", VISIT, Decimal("1.00"), dt.date(2025, 3, 2), "Paid"),
         (2, "Pat", BORN, "Dr A", dt.date(2025, 3, 9), Decimal("2.00"), dt.date(2025, 3, 10), "Paid")],
        OPERATIONAL["billing"].schema())
    r = refresh_warehouse(spark, src, _wh(spark), AS_OF)
    facts = {f.billing_src: f for f in r.table("fact_billing").collect()}
    ids = {a.appointment_src: a.appointment_id for a in r.table("dim_appointment").collect()}
    assert facts[1].appointment_src == 1 and facts[1].appointment_id == ids[1] != ids[2]
    assert facts[2].appointment_src is None


def test_feedback_matches_patients_by_name_only(spark):
    src = _one_of_each(spark)
    src["patients"] = spark.createDataFrame(
        [(1, "Pat", BORN, "F", "2", "p@x", "a"), (2, "Pat", dt.date(1990, 1, 1), "M", "3", "q@x", "b")],
        OPERATIONAL["patients"].schema())
    facts = refresh_warehouse(spark, src, _wh(spark), AS_OF).table("fact_satisfaction").collect()
    assert sorted((f.patient_src, f.appointment_src) for f in facts) == [(1, 1), (2, None)]


def test_restart_after_partial_run_equals_one_run(spark):
    src = _one_of_each(spark)
    whole = _counts(refresh_warehouse(spark, src, _wh(spark), AS_OF))
    root = tempfile.mkdtemp(prefix="wh-")
    refresh_warehouse(spark, src, Warehouse(spark, root), AS_OF, stop_after="dim_appointment")
    assert Warehouse(spark, root).published_runs() == []
    resumed = _counts(refresh_warehouse(spark, src, Warehouse(spark, root), AS_OF))
    again = _counts(refresh_warehouse(spark, src, Warehouse(spark, root), AS_OF))
    assert whole == resumed == again


def test_rating_mean_rounds_once(spark):
    fact = spark.createDataFrame([(1, 2)] * 100 + [(1, 1)] * 19901, "doctor_id bigint, rating int")
    dim = spark.createDataFrame([(1, "Cardiology")], "doctor_id bigint, specialty string")
    spec = spark.createDataFrame([(1, "Cardiology")], "specialty_id bigint, specialty string")
    out = reports.rating_by_specialty(reports.rating_sums(fact), dim, spec).collect()
    assert out[0].avg_rating == Decimal("1.00")


def test_mean_is_never_rounded_from_a_cut_quotient(spark):
    cases = {(2010001, 2000001): "1.00", (1005, 1000): "1.01", (-1005, 1000): "-1.01", (0, 7): "0.00", (5, 0): None}
    rows = spark.createDataFrame(list(cases), "t long, n long")
    got = {(r.t, r.n): r.m for r in rows.select("t", "n", mean_of_sums(F.col("t"), F.col("n")).alias("m")).collect()}
    assert got == {k: v and Decimal(v) for k, v in cases.items()}


def test_refresh_with_an_earlier_clock_keeps_all_doctors(spark):
    wh, first = _wh(spark), _one_of_each(spark)
    refresh_warehouse(spark, first, wh, LATER)
    second = first | {"doctors": spark.createDataFrame([(1, "Dr B", "Cardiology", "3", "b@x")], OPERATIONAL["doctors"].schema())}
    refresh_warehouse(spark, second, Warehouse(spark, wh.root), AS_OF)
    doctors = refresh_warehouse(spark, second, Warehouse(spark, wh.root), AS_OF).table("dim_doctor").collect()
    assert {d.fullname for d in doctors} == {"Dr A", "Dr B"} and len({d.doctor_id for d in doctors}) == 2


def test_year_report_puts_null_total_first(spark):
    fact = spark.createDataFrame(
        [(1, 1, Decimal("5.00"), dt.date(2025, 12, 31)), (2, 1, None, dt.date(2025, 1, 1)), (1, 2, Decimal("7.00"), dt.date(2024, 12, 31))],
        "doctor_id bigint, datetime_id bigint, amount decimal(10,2), billing_date date")
    doctors = spark.createDataFrame([(1, "A"), (2, "B")], "doctor_id bigint, fullname string")
    dates = spark.createDataFrame([(1, 2025), (2, 2024)], "datetime_id bigint, year int")
    out = [tuple(r) for r in reports.billing_by_doctor(reports.billing_sums(fact), doctors, dates, AS_OF).collect()]
    assert out == [("B", None), ("A", Decimal("5.00"))]


def test_upcoming_excludes_today_after_midnight(spark):
    appts = spark.createDataFrame(
        [(1, "D", "P", BORN, dt.date(2025, 3, 15), "r", "s"), (2, "D", "P", BORN, dt.date(2025, 3, 16), "r", "s")],
        OPERATIONAL["appointments"].schema())
    docs = spark.createDataFrame([(1, "D", None, "1", "e")], OPERATIONAL["doctors"].schema())
    assert reports.upcoming_appointments(appts, docs, AS_OF).count() == 1
    assert reports.upcoming_appointments(appts, docs, dt.datetime(2025, 3, 15)).count() == 2


def test_top_patients_window_is_inclusive(spark):
    appts = spark.createDataFrame(
        [(i, "D", "P", BORN, d, "r", "s") for i, d in
         enumerate([dt.date(2024, 12, 14), dt.date(2024, 12, 15), dt.date(2025, 6, 1)], start=1)],
        OPERATIONAL["appointments"].schema())
    assert reports.top_patients(appts, AS_OF).first().total_appointments == 2


def test_row_counts_view_lists_every_table(spark):
    r = refresh_warehouse(spark, _one_of_each(spark), _wh(spark), AS_OF)
    assert row_counts_view(r).where(F.col("row_count") >= 0).count() == 9


def _upto(source, last):
    return {t: df.where(F.col(OPERATIONAL[t].serial) <= last) if t in OPERATIONAL else df for t, df in source.items()}


def test_incremental_refresh_reads_only_new_rows(spark, sf_small):
    source, wh = read_sources(spark, sf_small), _wh(spark)
    first = refresh_incremental(spark, _upto(source, 100), wh, AS_OF)
    marks = wh.read_marks()
    assert marks["billing"] == 100 and set(marks) == set(source) - {"allowed_specialties"}
    before = _counts(first)
    assert _counts(refresh_incremental(spark, _upto(source, 100), wh, LATER)) == before
    assert wh.published_runs() == [first.run_id]

    second = refresh_incremental(spark, source, wh, LATER)
    plain = _wh(spark)
    refresh_warehouse(spark, _upto(source, 100), plain, AS_OF)
    rest = {t: df.where(F.col(OPERATIONAL[t].serial) > 100) if t in OPERATIONAL else df for t, df in source.items()}
    want = refresh_warehouse(spark, rest, plain, LATER)
    waited = {r.src_id for r in waiting_rows_loaded(wh, first.run_id, second.run_id).where("source_table = 'billing'").collect()}
    keys = lambda r: sorted(f.billing_src for f in r.table("fact_billing").collect() if f.billing_src not in waited)
    assert keys(second) == keys(want)
    assert _counts(second)["dim_patient"] == _counts(want)["dim_patient"]


def test_stopped_incremental_refresh_keeps_its_range(spark, sf_small):
    source, wh = read_sources(spark, sf_small), _wh(spark)
    ranges = unread_ranges(_upto(source, 50), wh, "run")
    wh.mark_read(run_id_for(AS_OF), {t: high for t, (_, high) in ranges.items()}, AS_OF)
    refresh_incremental(spark, source, wh, AS_OF)
    assert wh.read_marks()["patients"] == 50


def test_rows_wait_for_their_patient_and_load_once(spark):
    source, wh = _one_of_each(spark), _wh(spark)
    late = source | {"patients": source["patients"].limit(0)}
    runs = [refresh_incremental(spark, late, wh, AS_OF)]
    assert _counts(runs[0])["fact_billing"] == 0
    more = spark.createDataFrame([(2, "Dr B", "Neurology", "3", "b@x")], OPERATIONAL["doctors"].schema())
    runs.append(refresh_incremental(spark, source, wh, LATER))
    runs.append(refresh_incremental(spark, source | {"doctors": source["doctors"].union(more)}, wh, LATER + dt.timedelta(days=1)))
    loaded = [sorted(tuple(r) for r in waiting_rows_loaded(wh, a.run_id, b.run_id).collect()) for a, b in zip(runs, runs[1:])]
    assert loaded == [[("appointmentfeedback", 1, 1), ("appointments", 1, 1), ("billing", 1, 1)], []]
    assert _counts(runs[2])["fact_billing"] == 1


def test_staging_is_kept_by_a_stopped_run_only(spark):
    source, wh = _one_of_each(spark), _wh(spark)
    run = refresh_warehouse(spark, source, wh, AS_OF, stop_after="dim_doctor").run_id
    folder = f"{wh.table_path('stg_billing')}/run={run}"
    assert spark.read.parquet(folder).count() == 1
    # The source has changed meanwhile; the resumed run goes on with what it staged.
    result = refresh_warehouse(spark, source | {"billing": source["billing"].limit(0)}, wh, AS_OF, report_staging=True)
    assert _counts(result)["fact_billing"] == 1 and not os.path.exists(folder)
    assert ("stg_billing", 1, 0) in result.staging_report


def test_an_undone_run_leaves_no_trace(spark):
    source, wh = _one_of_each(spark), _wh(spark)
    first = refresh_warehouse(spark, source, wh, AS_OF)
    before = {t: first.table(t).collect() for t in WAREHOUSE}
    changed = source | {"doctors": spark.createDataFrame([(2, "Dr A", "Neurology", "9", "a@x")], OPERATIONAL["doctors"].schema())}
    second = refresh_warehouse(spark, changed, wh, LATER)
    assert second.table("dim_doctor").count() == 2
    with pytest.raises(ValueError):
        wh.undo(first.run_id, LATER)
    wh.undo(second.run_id, LATER)
    for store in (wh, Warehouse(spark, wh.root)):
        assert {t: store.read(t, WAREHOUSE[t]).collect() for t in WAREHOUSE} == before
    again = refresh_warehouse(spark, changed, wh, LATER)
    assert again.table("dim_doctor").count() == 2 and again.table("fact_billing").count() == 3
