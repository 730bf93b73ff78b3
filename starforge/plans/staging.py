"""Staging extracts and cleansing rules of the warehouse refresh.

Staging is a full, unfiltered extract renamed to staging names, stamped with the
run clock (``last_modified``) and carrying the source serial key as ``src_ord``
(arrival order). Catalyst fuses each extract with its cleansing filter into the
Parquet scan. A refresh stores the result for as long as it works: its later steps
read the staged rows, a stopped run leaves them to look into, and a finished one
deletes them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.columns import as_of_date, as_of_timestamp, months_before
from starforge.operators.cleanse import keep_first
from starforge.operators.load import insert_ignore
from starforge.plans.schema import SEED_SPECIALTIES
from starforge.sources.tables import Warehouse


def _stamp(as_of: dt.datetime):
    return as_of_timestamp(as_of).alias("last_modified")


def stage_doctors(doctors: DataFrame, as_of: dt.datetime) -> DataFrame:
    return doctors.select(
        F.col("doctorid").cast("long").alias("src_ord"),
        "fullname",
        "specialty",
        "phone",
        "email",
        as_of_date(as_of).alias("effective_date"),
        _stamp(as_of),
    )


def stage_patients(patients: DataFrame, as_of: dt.datetime) -> DataFrame:
    return patients.select(
        F.col("patientid").cast("long").alias("src_ord"),
        "fullname",
        "birthdate",
        "gender",
        "phone",
        "email",
        "address",
        _stamp(as_of),
    )


def stage_billing(billing: DataFrame, as_of: dt.datetime) -> DataFrame:
    return billing.select(
        F.col("billid").cast("long").alias("src_ord"),
        F.col("patientfullname").alias("patient_fullname"),
        F.col("patientbirthdate").alias("patient_birthdate"),
        F.col("doctorfullname").alias("doctor_fullname"),
        F.col("appointmentdate").alias("appointment_date"),
        "amount",
        F.col("billingdate").alias("billing_date"),
        "status",
        F.lit(None).cast("long").alias("appointment_id"),
        _stamp(as_of),
    )


def stage_appointments(appointments: DataFrame, as_of: dt.datetime) -> DataFrame:
    return appointments.select(
        F.col("appointmentid").cast("long").alias("src_ord"),
        F.col("appointmentid").cast("long").alias("appointment_id"),
        F.col("doctorfullname").alias("doctor_fullname"),
        F.col("patientfullname").alias("patient_fullname"),
        F.col("patientbirthdate").alias("patient_birthdate"),
        F.col("appointmentdate").alias("appointment_date"),
        "reason",
        "status",
        _stamp(as_of),
    )


def stage_insurance(insurance: DataFrame, as_of: dt.datetime) -> DataFrame:
    return insurance.select(
        F.col("insuranceid").cast("long").alias("src_ord"),
        F.col("patientfullname").alias("patient_fullname"),
        F.col("patientbirthdate").alias("patient_birthdate"),
        "provider",
        F.col("policynumber").alias("policy_number"),
        F.col("expirationdate").alias("expiration_date"),
        _stamp(as_of),
    )


def stage_feedback(feedback: DataFrame, as_of: dt.datetime) -> DataFrame:
    return feedback.select(
        F.col("feedbackid").cast("long").alias("src_ord"),
        F.col("patientfullname").alias("patient_fullname"),
        F.col("doctorfullname").alias("doctor_fullname"),
        F.col("appointmentdate").alias("appointment_date"),
        "rating",
        "comments",
        F.col("feedbackdate").alias("feedback_date"),
        _stamp(as_of),
    )


def seed_rows(spark: SparkSession) -> DataFrame:
    """The seeded specialties, as literals: the optimizer knows their size and can broadcast them."""
    return spark.range(1).select(F.explode(F.array(*map(F.lit, SEED_SPECIALTIES))).alias("specialty"))


def seed_allow_list(allowed: DataFrame) -> DataFrame:
    """Seeded specialties missing from the stored allow-list (exact text)."""
    return insert_ignore(allowed, seed_rows(allowed.sparkSession), ["specialty"])


def doctor_reject_reason(allowed: DataFrame):
    """(marked allow-list, reason column) for the doctor cleansing rule.

    The allow-list is joined with a plain left join; Spark broadcasts it when its
    measured size is under the broadcast threshold. ``NOT IN`` semantics: a NULL
    specialty is never outside the list.
    """
    listed = allowed.select("specialty").distinct().withColumn("_listed", F.lit(True))
    return listed, (
        F.when(F.col("specialty").isNotNull() & F.col("_listed").isNull(), "specialty_not_allowed")
        .when(F.col("fullname").isNull(), "missing_name")
        .when(F.col("phone").isNull(), "missing_phone")
        .when(F.col("email").isNull(), "missing_email")
    )


def cleanse_doctors(stg: DataFrame, allowed: DataFrame) -> DataFrame:
    """Drop doctors with a specialty outside the allow-list or a NULL name,
    phone or email. NULL specialties stay; the empty string is outside.

    The NULL checks are plain conjuncts so they reach the scan; the allow-list
    test is a left join against the primary-keyed list."""
    listed, _ = doctor_reject_reason(allowed)
    present = stg.where(F.col("fullname").isNotNull() & F.col("phone").isNotNull() & F.col("email").isNotNull())
    marked = present.join(listed, "specialty", "left")
    return marked.where(F.col("specialty").isNull() | F.col("_listed").isNotNull()).select(*stg.columns)


def dedup_doctors(cleansed: DataFrame) -> DataFrame:
    """First-arrived row per (name, specialty); NULL-specialty rows all stay."""
    return keep_first(cleansed, ["fullname", "specialty"], "src_ord")


def patient_reject_reason(as_of: dt.datetime):
    return (
        F.when(F.col("fullname").isNull(), "missing_name")
        .when(F.col("birthdate").isNull(), "missing_birthdate")
        .when(F.col("birthdate") > as_of_date(as_of), "future_birthdate")
    )


def cleanse_patients(stg: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Drop patients with no name, no birth date or a birth date after today."""
    return stg.where(
        F.col("fullname").isNotNull() & F.col("birthdate").isNotNull() & (F.col("birthdate") <= as_of_date(as_of))
    )


def billing_reject_reason(as_of: dt.datetime, months: int = 12):
    cutoff = months_before(as_of, months)
    return F.when(F.col("billing_date").cast("timestamp_ntz") < cutoff, "too_old").when(
        F.col("amount") < 0, "negative_amount"
    )


def cleanse_billing(stg: DataFrame, as_of: dt.datetime, months: int = 12) -> DataFrame:
    """Drop bills dated, as midnight, before ``as_of`` minus ``months`` months,
    or with a negative amount. NULL dates and amounts stay.

    Written as one NULL-tolerant conjunct per column (the same rows as
    rejecting where either test is true) so Parquet can skip row groups."""
    cutoff = months_before(as_of, months)
    recent = F.col("billing_date").isNull() | (F.col("billing_date").cast("timestamp_ntz") >= cutoff)
    not_negative = F.col("amount").isNull() | (F.col("amount") >= 0)
    return stg.where(recent & not_negative)


@dataclass
class Staging:
    """The six staging tables of one refresh, cleansed and deduplicated."""

    doctor: DataFrame
    patient: DataFrame
    billing: DataFrame
    appointment: DataFrame
    insurance: DataFrame
    feedback: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f"stg_{f.name}": getattr(self, f.name) for f in fields(self)}

    def stored(self, wh: Warehouse, run_id: str, as_of: dt.datetime) -> Staging:
        """The same tables, written to the run's partitions. A resumed run finds those it wrote
        before it stopped, so a source that has changed since doesn't mix with them."""
        tables = self.tables()
        if not wh.written_tables(run_id).issuperset(tables):
            wh.write_together(tables, run_id, as_of)
        return Staging(*[wh.read_run(name, run_id, df.schema) for name, df in tables.items()])

    def reset(self, wh: Warehouse, run_id: str, count: bool = False) -> list[tuple[str, int, int]]:
        """Delete the run's staged rows; the tables stay, without rows. With ``count``, report
        each table's rows before and after (two small jobs per table)."""
        report = []
        for name, df in self.tables().items():
            before = df.count() if count else -1
            wh.drop_run(name, run_id)
            setattr(self, name.removeprefix("stg_"), wh.read_run(name, run_id, df.schema))
            report.append((name, before, self.tables()[name].count() if count else 0))
        return report


def build_staging(source: dict[str, DataFrame], allowed: DataFrame, as_of: dt.datetime) -> Staging:
    """Extract, cleanse and deduplicate the six refresh sources."""
    return Staging(
        doctor=dedup_doctors(cleanse_doctors(stage_doctors(source["doctors"], as_of), allowed)),
        patient=cleanse_patients(stage_patients(source["patients"], as_of), as_of),
        billing=cleanse_billing(stage_billing(source["billing"], as_of), as_of),
        appointment=stage_appointments(source["appointments"], as_of),
        insurance=stage_insurance(source["insurancedetails"], as_of),
        feedback=stage_feedback(source["appointmentfeedback"], as_of),
    )
