"""Questions about bills that span the source, the history and the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import is_true
from starforge.plans.staging import cleanse_billing, cleanse_patients, stage_billing, stage_patients


def bill_coverage(billing: DataFrame, insurance: DataFrame) -> DataFrame:
    """Each bill with every policy of its patient in force on the visit date, or one
    uncovered row. Repeated policy rows are one policy, which ends on their latest date."""
    person = ["patientfullname", "patientbirthdate"]
    policies = (
        insurance.where(F.col("expirationdate").isNotNull())
        .groupBy(*person, "provider", "policynumber")
        .agg(F.max("expirationdate").alias("expirationdate"))
    )
    in_force = F.col("p.expirationdate") >= F.col("b.appointmentdate")
    same = [F.col(f"b.{c}") == F.col(f"p.{c}") for c in person]
    return (
        billing.alias("b")
        .join(policies.alias("p"), [*same, in_force], "left")
        .select(
            "b.billid", "p.provider", "p.policynumber", "p.expirationdate", "b.amount", "b.status",
            F.col("p.expirationdate").isNotNull().alias("covered"),
        )
    )


def facts_by_event_version(history: DataFrame, patients: DataFrame, billing: DataFrame, feedback: DataFrame,
                           as_of: dt.datetime) -> DataFrame:
    """Billing and satisfaction facts beside the doctor version valid on their date and the
    current one, to see where looking up the current version misattributes a fact."""
    known = cleanse_patients(stage_patients(patients, as_of), as_of).select(
        F.col("src_ord").alias("patient_src"), "fullname", "birthdate"
    )
    by_birth = known.withColumnsRenamed({"fullname": "patient_fullname", "birthdate": "patient_birthdate"})
    bills = (
        cleanse_billing(stage_billing(billing, as_of), as_of)
        .where(F.col("billing_date").isNotNull())
        .join(by_birth, ["patient_fullname", "patient_birthdate"])
        .select(
            F.lit("fact_billing").alias("fact_table"), F.col("src_ord").alias("src_id"), "patient_src", "doctor_fullname",
            F.col("billing_date").alias("event_date"), "amount", F.lit(None).cast("int").alias("rating"),
        )
    )
    answers = feedback.join(known.withColumnRenamed("fullname", "patientfullname"), "patientfullname").select(
        F.lit("fact_satisfaction").alias("fact_table"), F.col("feedbackid").alias("src_id"), "patient_src",
        F.col("doctorfullname").alias("doctor_fullname"), F.col("feedbackdate").alias("event_date"),
        F.lit(None).cast("decimal(10,2)").alias("amount"), "rating",
    )
    versions = history.withColumnRenamed("fullname", "doctor_fullname")
    open_end = F.col("expiration_date").isNull() | (F.col("event_date") < F.col("expiration_date"))
    return (
        bills.unionByName(answers)
        .join(versions, "doctor_fullname")
        .withColumn("valid_at_event", is_true((F.col("effective_date") <= F.col("event_date")) & open_end))
        .withColumn("is_current", is_true(F.col("iscurrent")))
        .where("valid_at_event or is_current")
        .select("fact_table", "src_id", "patient_src", "doctor_id", "specialty", "event_date", "amount", "rating",
                "valid_at_event", "is_current")
    )


def billing_reconciliation(billing: DataFrame, fact_billing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per month of the billing date, how source bills become fact amounts: what cleansing
    rejected, what matched nobody, and what repeated matches added."""
    kept = cleanse_billing(stage_billing(billing, as_of), as_of).select(F.col("src_ord").alias("billid"), F.lit(True).alias("kept"))
    facts = fact_billing.groupBy(F.col("billing_src").alias("billid")).agg(F.count(F.lit(1)).alias("n"))
    bills = (
        billing.select("billid", "billingdate", F.coalesce("amount", F.lit(0)).cast("decimal(20,2)").alias("amount"))
        .join(kept, "billid", "left")
        .join(facts, "billid", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
    )

    def total(times: object, name: str):
        return F.sum(F.col("amount") * times).cast("decimal(20,2)").alias(name)

    rejected = F.col("kept").isNull()
    return bills.groupBy(F.trunc("billingdate", "month").alias("billing_month")).agg(
        F.count(F.lit(1)).alias("source_bills"),
        F.sum("n").alias("fact_rows"),
        total(F.lit(1), "source_amount"),
        total(rejected.cast("int"), "rejected_amount"),
        total((~rejected & (F.col("n") == 0)).cast("int"), "unmatched_amount"),
        total(F.greatest(F.col("n") - 1, F.lit(0)), "repeated_amount"),
        total(F.col("n"), "fact_amount"),
    )
