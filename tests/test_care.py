"""Episodes of care and referral paths on rows the test builds."""

import datetime as dt
from decimal import Decimal

from starforge.plans.care import care_episodes, referral_paths
from starforge.plans.schema import OPERATIONAL

BORN = dt.date(1980, 5, 1)


def day(n: int) -> dt.date:
    return dt.date(2026, 1, 1) + dt.timedelta(days=n)


def tables(spark):
    visits = [("Dr A", 0, " completed "), ("Dr B", 30, "COMPLETED"), ("Dr B", 61, "Completed"), ("Dr C", 62, "Cancelled"), ("Dr A", None, "Completed")]
    bills = [("Dr A", 0, "5.00"), ("Dr A", 0, None), (None, 30, "-1.50")]
    rows = {
        "appointments": [(i, d, "Pat", BORN, n if n is None else day(n), None, s) for i, (d, n, s) in enumerate(visits)],
        "billing": [(i, "Pat", BORN, d, day(n), a and Decimal(a), None, None) for i, (d, n, a) in enumerate(bills)],
        "medicalrecords": [(1, "Pat", BORN, "Dr A", day(61), None, None, None), (2, "Pat", None, "Dr A", day(61), None, None, None)],
        "prescriptions": [],
    }
    return {t: spark.createDataFrame(r, OPERATIONAL[t].schema()) for t, r in rows.items()}


def test_a_gap_of_more_than_thirty_days_ends_an_episode(spark):
    got = [tuple(r) for r in care_episodes(tables(spark)).orderBy("first_date").collect()]
    assert got == [
        ("Pat", BORN, day(0), day(30), 2, 0, 0, 3, 2, Decimal("3.50"), None),
        ("Pat", BORN, day(61), day(61), 1, 1, 0, 0, 2, Decimal("0.00"), 31),
    ]


def test_patients_move_within_thirty_days_across_periods(spark):
    own = tables(spark)
    got = {tuple(r) for r in referral_paths(own["appointments"], own["medicalrecords"]).collect()}
    # From day 0 to 30; the contacts of day 61 are 31 days after the last, or on one day.
    assert got == {("Dr A", "Dr B", 1, 1.0)}
    assert referral_paths(own["appointments"].limit(0), own["medicalrecords"].limit(0)).collect() == []
