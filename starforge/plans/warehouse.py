"""Dimension and fact loads of the clinic warehouse.

Each function takes staging and dimension DataFrames and returns the rows to
append (or, for the doctor history, the new state of what changes). Lookups are exact
equi-joins on natural keys: a NULL matches nothing, several matches give several
rows, and nothing is deduplicated. Doctor lookups use current versions only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.dimensions import extend_date_dimension, extend_dimension, scd2_merge
from starforge.operators.keys import distinct_keys, reuse_in_scope
from starforge.sources.history import History

TRACKED = ["specialty", "phone", "email"]


def new_specialties(dim_specialty: DataFrame, stg_doctor: DataFrame, start: int) -> DataFrame:
    """Distinct non-NULL, non-empty specialties of staged doctors not yet stored."""
    values = stg_doctor.where(F.col("specialty").isNotNull() & (F.col("specialty") != ""))
    return extend_dimension(dim_specialty, values, "specialty", "specialty_id", start)


def merge_doctors(dim_doctor: DataFrame, stg_doctor: DataFrame, as_of: dt.datetime, start: int, run_id: str) -> DataFrame:
    """Type 2 history by name over specialty, phone and email (see ``scd2_merge``)."""
    batch = stg_doctor.select("src_ord", "fullname", "specialty", "phone", "email")
    return scd2_merge(
        dim_doctor,
        batch,
        key="fullname",
        tracked=TRACKED,
        nullable="specialty",
        as_of=as_of,
        id_col="doctor_id",
        order_col="src_ord",
        start=start,
        new_values={"created_run": F.lit(run_id)},
    )


def rows_of_changed_names(dim_doctor: DataFrame, stg_doctor: DataFrame) -> DataFrame:
    """Staged rows of the names whose history they change.

    A name stays as it is if it has one current version and all its staged rows equal that in
    every tracked column (NULL equals nothing)."""
    values = F.struct(*TRACKED)
    current = current_doctors(dim_doctor).groupBy("fullname").agg(F.min(values).alias("_least"), F.max(values).alias("_most"))
    same = F.col("_least") == F.col("_most")
    for c in TRACKED:
        same &= F.col(c) == F.col(f"_least.{c}")
    changed = stg_doctor.join(current, "fullname", "left").where(~F.coalesce(same, F.lit(False)))
    return stg_doctor.join(changed.select("fullname").distinct(), "fullname", "left_semi")


def changed_history(history: History, before: str | None, stg_doctor: DataFrame, as_of: dt.datetime, start: int,
                    run_id: str) -> DataFrame:
    """The new state of those parts of the doctor history that staged rows change since run ``before``."""
    if before is None:
        return merge_doctors(history.read(None), stg_doctor, as_of, start, run_id)
    known = history.read(before, history.parts_of(stg_doctor))
    changed = reuse_in_scope(rows_of_changed_names(known, stg_doctor))
    return merge_doctors(history.read(before, history.parts_of(changed)), changed, as_of, start, run_id)


def current_doctors(dim_doctor: DataFrame) -> DataFrame:
    return dim_doctor.where(F.col("iscurrent"))


def new_patients(stg_patient: DataFrame, start: int) -> DataFrame:
    """Every staged patient with a name and birth date, with no existence check."""
    rows = stg_patient.where(F.col("fullname").isNotNull() & F.col("birthdate").isNotNull())
    keyed = distinct_keys(rows, "patient_id", start)
    return keyed.select("patient_id", "src_ord", "fullname", "birthdate", "gender", "phone", "email", "address")


def patients_by_name_and_birth(dim_patient: DataFrame, name: str, birth: str) -> DataFrame:
    return dim_patient.select(
        "patient_id",
        F.col("src_ord").alias("patient_src"),
        F.col("fullname").alias(name),
        F.col("birthdate").alias(birth),
    )


def doctors_by_name(doctors: DataFrame, name: str) -> DataFrame:
    return doctors.select("doctor_id", F.col("src_ord").alias("doctor_src"), F.col("fullname").alias(name))


def unmatched_rows(staged: DataFrame, dim_patient: DataFrame, doctors: DataFrame) -> DataFrame:
    """Staged rows whose patient or current doctor is not in the dimensions (a NULL is in none).
    Patients match by name and birth date, or by name alone where the rows have no birth date."""
    person = [c for c in ("patient_fullname", "patient_birthdate") if c in staged.columns]
    patients = patients_by_name_and_birth(dim_patient, "patient_fullname", "patient_birthdate")
    known_patients = patients.select(*person).distinct().withColumn("_patient", F.lit(True))
    known_doctors = doctors_by_name(doctors, "doctor_fullname").select("doctor_fullname").distinct().withColumn("_doctor", F.lit(True))
    marked = staged.join(known_patients, person, "left").join(known_doctors, "doctor_fullname", "left")
    return marked.where("_patient is null or _doctor is null").select(*staged.columns)


def new_insurance(stg_insurance: DataFrame, dim_patient: DataFrame, start: int) -> DataFrame:
    """Policies with the key of each patient of the same name and birth date."""
    matched = stg_insurance.join(
        patients_by_name_and_birth(dim_patient, "patient_fullname", "patient_birthdate"),
        ["patient_fullname", "patient_birthdate"],
    )
    keyed = distinct_keys(matched, "insurance_id", start)
    return keyed.select(
        "insurance_id", "src_ord", "patient_id", "patient_src", "provider", "policy_number", "expiration_date"
    )


def new_dates(dim_datetime: DataFrame, stg_appointment: DataFrame, stg_billing: DataFrame,
              stg_feedback: DataFrame, start: int) -> DataFrame:
    """Unseen dates of appointments, cleansed bills and feedback, in that pass order."""
    return extend_date_dimension(
        dim_datetime,
        [(stg_appointment, "appointment_date"), (stg_billing, "billing_date"), (stg_feedback, "feedback_date")],
        start=start,
    )


def new_appointments(stg_appointment: DataFrame, dim_patient: DataFrame, doctors: DataFrame,
                     dim_datetime: DataFrame, start: int) -> DataFrame:
    """Appointments with patient, current-doctor and date keys, under new ids.
    ``doctors`` are the current versions; failed lookups drop the row."""
    matched = (
        stg_appointment.join(
            patients_by_name_and_birth(dim_patient, "patient_fullname", "patient_birthdate"),
            ["patient_fullname", "patient_birthdate"],
        )
        .join(doctors_by_name(doctors, "doctor_fullname"), ["doctor_fullname"])
        .join(
            dim_datetime.select("datetime_id", F.col("full_datetime").alias("appointment_date")),
            ["appointment_date"],
        )
        .withColumnRenamed("src_ord", "appointment_src")
        .drop("appointment_id")
    )
    keyed = distinct_keys(matched, "appointment_id", start)
    return keyed.select(
        "appointment_id", "appointment_src", "patient_id", "patient_src", "doctor_id", "doctor_src",
        "datetime_id", "appointment_date", "reason", "status",
    )


VISIT = ["patient_id", "doctor_id", "appointment_date"]


def by_visit(dim_appointment: DataFrame) -> DataFrame:
    """What bills and feedback look up of appointments, partitioned by patient, doctor and date.

    Persist it where several loads look into the same appointments: they are then moved once."""
    return dim_appointment.select("appointment_id", "appointment_src", *VISIT).repartition(*VISIT)


def appointment_matches(stg_billing: DataFrame, dim_appointment: DataFrame, dim_patient: DataFrame,
                        doctors: DataFrame) -> DataFrame:
    """Per cleansed bill: how many stored appointments share its patient name and
    birth date, current doctor name and date, and the one with the lowest source id.

    The distinct keys of the bills are looked up first, so only appointments that some
    bill of the batch matches are moved on, however many are stored. Bills and their
    appointments then meet in partitions by patient. The result keeps these partitions,
    so ``new_billing_facts`` finds the patients without moving the bills again.
    """
    key = ["patient_fullname", "patient_birthdate", "doctor_fullname", "appointment_date"]
    patient = key[:2]
    bills = reuse_in_scope(stg_billing.drop("appointment_id", "last_modified").repartition(*patient))
    matched = (
        bills.select(*key)
        .dropna()
        .distinct()
        .join(patients_by_name_and_birth(dim_patient, *patient), patient)
        .join(doctors_by_name(doctors, "doctor_fullname"), "doctor_fullname")
        .select(*key, "patient_id", "doctor_id")
        .join(dim_appointment.select("appointment_id", "appointment_src", *VISIT), VISIT)
        .select(*key, F.struct("appointment_src", "appointment_id").alias("_appointment"))
        .repartition(*patient)
    )
    same_visit = Window.partitionBy(*key)
    return (
        bills.withColumn("_bill", F.lit(True))
        .unionByName(matched, allowMissingColumns=True)
        .withColumn("match_count", F.count("_appointment").over(same_visit))
        .withColumn("_first", F.min("_appointment").over(same_visit))
        .where("_bill")
        .select(*bills.columns, "match_count", "_first.appointment_id", "_first.appointment_src")
    )


def new_billing_facts(billed: DataFrame, dim_patient: DataFrame, doctors: DataFrame,
                      dim_datetime: DataFrame, start: int) -> DataFrame:
    """Backfilled bills with a billing date, keyed by patient (name and birth
    date), current doctor and billing date."""
    matched = (
        billed.where(F.col("billing_date").isNotNull())
        .join(
            patients_by_name_and_birth(dim_patient, "patient_fullname", "patient_birthdate"),
            ["patient_fullname", "patient_birthdate"],
        )
        .join(doctors_by_name(doctors, "doctor_fullname"), ["doctor_fullname"])
        .join(
            dim_datetime.select(
                "datetime_id",
                F.col("full_datetime").alias("billing_date"),
                F.col("full_datetime").alias("billing_datetime"),
            ),
            ["billing_date"],
            "left",
        )
        .withColumnRenamed("src_ord", "billing_src")
    )
    keyed = distinct_keys(matched, "billing_id", start)
    return keyed.select(
        "billing_id", "billing_src", "patient_id", "patient_src", "doctor_id", "doctor_src", "datetime_id",
        "billing_datetime", "appointment_id", "appointment_src", "amount", "billing_date", "status",
    )


def new_satisfaction_facts(stg_feedback: DataFrame, dim_patient: DataFrame, doctors: DataFrame,
                           dim_datetime: DataFrame, dim_appointment: DataFrame, start: int) -> DataFrame:
    """Feedback keyed by patient (by name only), current doctor and feedback
    date, with every stored appointment of that patient, doctor and visit date,
    or a NULL appointment when none exists."""
    matched = (
        stg_feedback.join(
            dim_patient.select(
                "patient_id", F.col("src_ord").alias("patient_src"), F.col("fullname").alias("patient_fullname")
            ),
            ["patient_fullname"],
        )
        .join(doctors_by_name(doctors, "doctor_fullname"), ["doctor_fullname"])
        .join(dim_appointment.select("appointment_id", "appointment_src", *VISIT), VISIT, "left")
        .join(
            dim_datetime.select(
                "datetime_id",
                F.col("full_datetime").alias("feedback_date"),
                F.col("full_datetime").alias("feedback_datetime"),
            ),
            ["feedback_date"],
            "left",
        )
        .withColumnRenamed("src_ord", "feedback_src")
    )
    keyed = distinct_keys(matched, "satisfaction_id", start)
    return keyed.select(
        "satisfaction_id", "feedback_src", "patient_id", "patient_src", "doctor_id", "doctor_src", "datetime_id",
        "feedback_datetime", "appointment_id", "appointment_src", "rating", "comments", "feedback_date",
    )
