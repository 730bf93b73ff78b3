"""Staging extracts, the allow-list and the insurance dimension on rows the test builds."""

import datetime as dt
from decimal import Decimal

from starforge.plans import staging as S
from starforge.plans import warehouse as W
from starforge.plans.schema import OPERATIONAL, WAREHOUSE

AS_OF = dt.datetime(2025, 3, 15, 12)
TODAY = AS_OF.date()
BORN, VISIT = dt.date(1980, 5, 1), dt.date(2025, 3, 1)


def staged(spark, table, row, stage):
    return [tuple(r) for r in stage(spark.createDataFrame([row], OPERATIONAL[table].schema()), AS_OF).collect()]


def test_extracts_rename_and_stamp_every_row(spark):
    doctor = (7, " Dr A", "", None, "a@x")
    assert staged(spark, "doctors", doctor, S.stage_doctors) == [(*doctor, TODAY, AS_OF)]
    patient = (7, None, None, "F", "2", "p@x", "1 Road\nTown")
    assert staged(spark, "patients", patient, S.stage_patients) == [(*patient, AS_OF)]
    bill = (7, "Pat", BORN, "Dr A", VISIT, Decimal("-1.00"), None, "paid ")
    assert staged(spark, "billing", bill, S.stage_billing) == [(*bill, None, AS_OF)]
    appointment = (7, "Dr A", "Pat", BORN, VISIT, None, "Completed")
    assert staged(spark, "appointments", appointment, S.stage_appointments) == [(7, *appointment, AS_OF)]
    policy = (7, "Pat", BORN, "Ins", None, dt.date(2001, 1, 1))
    assert staged(spark, "insurancedetails", policy, S.stage_insurance) == [(*policy, AS_OF)]
    feedback = (7, "Pat", "Dr A", VISIT, 10, "", None)
    assert staged(spark, "appointmentfeedback", feedback, S.stage_feedback) == [(*feedback, AS_OF)]


def test_seeding_adds_only_missing_specialties(spark):
    stored = spark.createDataFrame([("Cardiology",), ("neurology",), ("Oncology",)], "specialty string")
    added = sorted(r.specialty for r in S.seed_allow_list(stored).collect())
    assert added == ["Dermatology", "Neurology", "Orthopedics", "Pediatrics"]


def test_insurance_takes_every_patient_of_name_and_birth_date(spark):
    patients = [(21, 1, "Pat", BORN), (22, 2, "Pat", BORN), (23, 3, "Pat", VISIT), (24, 4, None, BORN)]
    patients = spark.createDataFrame([(*p, None, None, None, None) for p in patients], WAREHOUSE["dim_patient"])
    policies = [(1, "Pat", BORN, "Ins", "A", None), (2, "Pat", None, "Ins", "B", None), (3, None, BORN, "Ins", "C", None)]
    policies = S.stage_insurance(spark.createDataFrame(policies, OPERATIONAL["insurancedetails"].schema()), AS_OF)
    rows = W.new_insurance(policies, patients, 50).collect()
    assert sorted((r.src_ord, r.patient_id, r.patient_src, r.policy_number) for r in rows) == [(1, 21, 1, "A"), (1, 22, 2, "A")]
    assert len({r.insurance_id for r in rows}) == 2 and min(r.insurance_id for r in rows) > 50
