"""The monthly billing report on rows the test builds, against a brute-force
total, and its plan: bills are summed per doctor and day before any join."""

import contextlib
import datetime as dt
import io
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from starforge.plans import reports
from starforge.plans.schema import WAREHOUSE


def _frames(spark):
    days = [(1, dt.date(2026, 1, 5)), (2, dt.date(2026, 1, 20)), (3, dt.date(2026, 2, 1))]
    dim_datetime = spark.createDataFrame(
        [(i, d, d, d.year, d.month, d.day) for i, d in days], WAREHOUSE["dim_datetime"])
    doctors = [(10, "A"), (11, None), (12, "B"), (13, "A")]
    dim_doctor = spark.createDataFrame(
        [(i, i, f"d{i}", s, "1", "e", dt.date(2026, 1, 1), None, True, "1") for i, s in doctors],
        WAREHOUSE["dim_doctor"])
    # Made-up facts: two bills on one doctor-day, one without a date key, one NULL specialty.
    facts = [(1, 10, 1, "10.50"), (2, 10, 1, "4.50"), (3, 11, 2, "7.00"), (4, 12, 3, "1.25"),
             (5, 13, 2, "2.00"), (6, 12, None, "99.00"), (7, 13, 3, "0.75")]
    fact_billing = spark.createDataFrame(
        [(b, b, 1, 1, doc, doc, day, None, None, None, Decimal(a), None, "paid") for b, doc, day, a in facts],
        WAREHOUSE["fact_billing"])
    return fact_billing, dim_doctor, dim_datetime, facts, dict(doctors), dict(days)


def test_monthly_billing_matches_brute_force(spark):
    fact_billing, dim_doctor, dim_datetime, facts, specialty, day = _frames(spark)
    want = defaultdict(lambda: [Decimal("0"), 0])
    for _, doc, d, amount in facts:
        if d is None:
            continue
        cell = want[(day[d].year, day[d].month, specialty[doc])]
        cell[0] += Decimal(amount)
        cell[1] += 1
    got = reports.monthly_billing_by_specialty(reports.billing_sums(fact_billing), dim_doctor, dim_datetime).collect()
    assert [(r.year, r.month, r.specialty) for r in got] == [(2026, 1, None), (2026, 1, "A"), (2026, 2, "A"),
                                                             (2026, 2, "B")]
    assert {(r.year, r.month, r.specialty): [r.total_billing, r.bill_count] for r in got} == dict(want)


def test_monthly_billing_sums_per_doctor_and_day_before_joining(spark):
    fact_billing, dim_doctor, dim_datetime, *_ = _frames(spark)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        reports.monthly_billing_by_specialty(reports.billing_sums(fact_billing), dim_doctor, dim_datetime).explain("formatted")
    tree = out.getvalue().split("\n\n")[0]
    lines = tree.splitlines()
    deepest_join = max(i for i, line in enumerate(lines) if "Join" in line)
    assert any("HashAggregate" in line for line in lines[deepest_join:])


def test_approximate_counts_stay_within_their_bound(spark):
    # One name holds a third of the visits and nobody's name a tenth; the rest spread over many names.
    n = 30_000
    name = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 10 == 1, None).otherwise(F.concat(F.lit("v"), (F.col("id") % 5000)))
    visits = spark.range(n).select(name.alias("patientfullname"), F.lit(dt.date(2026, 6, 1)).alias("appointmentdate")).repartition(6)
    exact = {r.patientfullname: r["count"] for r in visits.groupBy("patientfullname").count().collect()}
    for counters in (100, 10_000):
        top = reports.approx_top_patients(visits, dt.datetime(2026, 6, 15), counters=counters).collect()
        assert [r.patient_name for r in top[:2]] == ["hot", None]
        assert all(abs(r.total_appointments - exact[r.patient_name]) <= 3.5 * n / counters for r in top)
    assert reports.approx_top_patients(visits.limit(0), dt.datetime(2026, 6, 15)).collect() == []
