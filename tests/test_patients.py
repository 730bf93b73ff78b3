"""Charts, identities, missed visits and the research extract, on rows made up for the tests."""

import datetime as dt
import random

from starforge.plans.clinical import research_extract
from starforge.plans.patients import no_show_risk, patient_charts, patient_identities
from starforge.plans.schema import OPERATIONAL
from starforge.session import new_job_dir

BORN = dt.date(1980, 2, 29)
LEAP = dt.date(2024, 2, 28)


def _table(spark, name, rows):
    return spark.createDataFrame(rows, OPERATIONAL[name].schema())


def _tables(spark, **rows):
    return {t: _table(spark, t, rows.get(t, [])) for t in OPERATIONAL}


def test_charts_hold_every_row_in_date_order(spark):
    tables = _tables(
        spark,
        patients=[(1, "A", BORN, "F", "1", "a", "x"), (2, "A", BORN, None, "2", None, "y"), (3, "A", None, "F", "1", "a", "x"),
                  (4, "B", BORN, "M", None, None, None)],
        appointments=[(1, "D", "A", BORN, LEAP, "r", "s"), (2, None, "A", BORN, None, None, "s"), (3, "D", "A", BORN, LEAP, "r", "s"),
                      (4, "D", "a", BORN, LEAP, "r", "s"), (5, "D", "A", None, LEAP, "r", "s")],
    )
    got = {r.fullname: r for r in patient_charts(tables).collect()}
    assert set(got) == {"A", "B"}
    assert tuple(got["A"])[2:6] == (None, "2", None, "y")
    assert [tuple(v) for v in got["A"].visits] == [(2, None, None, None, "s"), (1, "D", LEAP, "r", "s"), (3, "D", LEAP, "r", "s")]
    assert got["A"].bills == got["B"].visits == got["B"].policies == []


def test_identities_follow_links_through_other_rows(spark):
    other = dt.date(1990, 1, 1)
    rows = [(5, "Ann  Lee ", BORN, "1", None), (2, "ann\tlee", other, "9", "X@y"), (9, "ANN LEE", None, "1", "x@Y"),
            (4, "Ann Lee", other, "7", None), (7, "Ann Lee", dt.date(2000, 1, 1), "7", None), (1, " ", BORN, "1", None),
            (3, None, BORN, "1", None), (6, "Bo", None, " ", ""), (8, "Bo", None, " ", "")]
    patients = _table(spark, "patients", [(i, n, b, None, p, e, None) for i, n, b, p, e in rows])
    got = {r[0]: tuple(r)[1:] for r in patient_identities(patients, new_job_dir(spark, "identities")).collect()}
    joined = (2, 4, 2)
    assert got == {5: joined, 2: joined, 9: joined, 4: joined, 7: (7, 1, 1), 1: (1, 1, 1), 3: (3, 1, 1), 6: (6, 1, 0), 8: (8, 1, 0)}


def test_risk_follows_reason_and_ignores_scored_statuses(spark):
    rng = random.Random(3)
    since = dt.date(2025, 1, 1)

    def visits(status_of_scored):
        rng.seed(3)
        for i in range(4000):
            reason, late = rng.choice(["check", "check", "check", "forgotten", None]), i % 4 == 0
            missed = rng.random() < (0.5 if reason == "forgotten" else 0.1)
            status = status_of_scored if late else " no-SHOW" if missed else "Completed"
            yield (i, f"D{i % 7}", f"P{i % 90}", BORN, since + dt.timedelta(days=i % 30 if late else -1 - i % 300), reason, status)

    def risks(status):
        table = _table(spark, "appointments", list(visits(status)))
        return {r.appointmentid: r.risk for r in no_show_risk(table, since).collect()}, table

    risk, table = risks(None)
    assert len(risk) == 1000 and all(0 < r < 1 for r in risk.values())
    by_reason = {True: [], False: []}
    for row in table.where("status is null").collect():
        by_reason[row.reason == "forgotten"].append(risk[row.appointmentid])
    high, low = (sum(v) / len(v) for v in (by_reason[True], by_reason[False]))
    assert abs(high - 0.5) < 0.08 and abs(low - 0.1) < 0.05
    assert risks("No-show")[0] == risk
    nothing_learned = no_show_risk(table.where("status is null"), since).select("risk").distinct().collect()
    assert [r.risk for r in nothing_learned] == [0.5]


def test_extract_hides_people_and_keeps_medications(spark):
    d1, d2 = dt.date(2023, 2, 28), dt.date(2023, 3, 1)
    records = _table(spark, "medicalrecords", [
        (1, "A", BORN, "D", d1, "flu", "t", "n"), (2, "A", BORN, "D", d2, None, "t", "n"), (3, "A", None, "A", d2, "flu", "t", "n"),
        (4, None, dt.date(1900, 1, 1), None, d2, "flu", "t", "n"), (5, "B", dt.date(2030, 1, 1), "D", None, "flu", "t", "n")])
    prescriptions = _table(spark, "prescriptions", [
        (i, "A", b, "D", d1, m, None, None, None) for i, (b, m) in enumerate([(BORN, "b"), (BORN, "B"), (BORN, "b"), (BORN, None), (None, "c")])])
    extract = research_extract(records, prescriptions, b"made-up secret")
    got = sorted(extract.collect(), key=lambda r: (r.year or 0, r.age or 0, r.doctor_key or ""))
    assert sorted(((r.year, r.age, r.days_since_first, r.diagnosis, r.medications) for r in got), key=repr) == sorted([
        (2023, 42, 0, "flu", ["B", "b", "b"]), (2023, 43, 1, None, []), (2023, None, None, "flu", []),
        (2023, 90, None, "flu", []), (None, None, None, "flu", [])], key=repr)
    assert len({r.patient_key for r in got}) == 3 and len({r.doctor_key for r in got}) == 3
    plan = extract._jdf.queryExecution().toString()
    assert "made-up secret" not in plan and b"made-up secret".hex() not in plan.lower()
    again = research_extract(records, prescriptions, b"another made-up secret").collect()
    assert not {r.doctor_key for r in again if r.doctor_key} & {r.doctor_key for r in got}
