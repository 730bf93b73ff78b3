"""Data-quality views of the clinic tables and of a refresh.

These explain where rows go: which staged rows cleansing removes and why,
which source rows find no dimension match, which doctor names keep several
current versions, which source rows fan out into several facts, which load
keys repeat, and which values break the declared length limits.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import char_length_over
from starforge.plans import staging as S
from starforge.sources.specs import TableSpec


def cleansing_rejects(doctors: DataFrame, patients: DataFrame, billing: DataFrame, allowed: DataFrame,
                      as_of: dt.datetime) -> DataFrame:
    """One row per staged doctor, patient or bill that cleansing or doctor
    deduplication removes, with the first reason that applies."""
    stg_doc = S.stage_doctors(doctors, as_of)
    listed, doc_reason = S.doctor_reject_reason(allowed)
    marked = stg_doc.join(listed, "specialty", "left").withColumn("reason", doc_reason)
    doc_rejects = marked.where(F.col("reason").isNotNull()).select("src_ord", "reason")
    cleansed = marked.where(F.col("reason").isNull()).select(*stg_doc.columns)
    duplicates = cleansed.join(S.dedup_doctors(cleansed).select("src_ord"), "src_ord", "left_anti").select(
        "src_ord", F.lit("duplicate").alias("reason")
    )
    pat = S.stage_patients(patients, as_of).withColumn("reason", S.patient_reject_reason(as_of))
    bill = S.stage_billing(billing, as_of).withColumn("reason", S.billing_reject_reason(as_of))

    def tagged(df: DataFrame, table: str) -> DataFrame:
        return df.where(F.col("reason").isNotNull()).select(
            F.lit(table).alias("source_table"), F.col("src_ord").alias("src_id"), "reason"
        )

    return (
        tagged(doc_rejects.unionByName(duplicates), "doctors")
        .unionByName(tagged(pat, "patients"))
        .unionByName(tagged(bill, "billing"))
    )


def _flag(keys: DataFrame, name: str) -> DataFrame:
    return keys.distinct().withColumn(name, F.lit(True))


def orphan_source_rows(appointments: DataFrame, bills: DataFrame, feedback: DataFrame, dim_patient: DataFrame,
                       dim_doctor: DataFrame, dim_datetime: DataFrame) -> DataFrame:
    """Source appointments, cleansed bills (staging names) and feedback that a
    refresh loads nowhere, with the lookups that failed."""
    current = dim_doctor.where("iscurrent")
    by_name_birth = _flag(dim_patient.select(F.col("fullname").alias("_pn"), F.col("birthdate").alias("_pb")), "_p")
    by_name = _flag(dim_patient.select(F.col("fullname").alias("_pn")), "_p")
    doctor_names = _flag(current.select(F.col("fullname").alias("_dn")), "_d")
    dates = _flag(dim_datetime.select(F.col("full_datetime").alias("_dt")), "_t")

    def flags(df, src, pname, pbirth, dname, date_col, table, date_rule):
        j = df.join(doctor_names, F.col(dname) == F.col("_dn"), "left")
        if pbirth is None:
            j = j.join(by_name, F.col(pname) == F.col("_pn"), "left")
        else:
            j = j.join(by_name_birth, (F.col(pname) == F.col("_pn")) & (F.col(pbirth) == F.col("_pb")), "left")
        if date_rule == "dimension":
            j = j.join(dates, F.col(date_col) == F.col("_dt"), "left")
            no_date = F.col("_t").isNull()
        elif date_rule == "null":
            no_date = F.col(date_col).isNull()
        else:
            no_date = F.lit(False)
        out = j.select(
            F.lit(table).alias("source_table"),
            F.col(src).cast("long").alias("src_id"),
            F.col("_p").isNull().alias("no_patient"),
            F.col("_d").isNull().alias("no_doctor"),
            no_date.alias("no_date"),
        )
        return out.where(F.col("no_patient") | F.col("no_doctor") | F.col("no_date"))

    return (
        flags(appointments, "appointmentid", "patientfullname", "patientbirthdate", "doctorfullname",
              "appointmentdate", "appointments", "dimension")
        .unionByName(flags(bills, "src_ord", "patient_fullname", "patient_birthdate", "doctor_fullname",
                           "billing_date", "billing", "null"))
        .unionByName(flags(feedback, "feedbackid", "patientfullname", None, "doctorfullname",
                           "feedbackdate", "appointmentfeedback", "never"))
    )


def multi_current_doctors(dim_doctor: DataFrame) -> DataFrame:
    """Doctor names with two or more current versions."""
    return (
        dim_doctor.where("iscurrent")
        .groupBy(F.col("fullname").alias("doctor_name"))
        .agg(
            F.count(F.lit(1)).alias("current_versions"),
            F.count(F.when(F.col("specialty").isNull(), 1)).alias("null_specialty_versions"),
        )
        .where(F.col("current_versions") >= 2)
    )


def _rows_of(rows: DataFrame, several: DataFrame, key: list[str]) -> DataFrame:
    """The rows of keys that occur several times, with the count. Only these need
    the costly distinct counts."""
    return rows.join(several, key)


def fact_fanout(fact_billing: DataFrame, fact_satisfaction: DataFrame) -> DataFrame:
    """Source bills and feedback that became two or more fact rows."""

    def fan(df: DataFrame, src: str, table: str) -> DataFrame:
        rows = df.select(F.col(src).alias("src_id"), "patient_id", "doctor_id")
        several = rows.groupBy("src_id").agg(F.count(F.lit(1)).alias("fact_rows")).where("fact_rows >= 2")
        return (
            _rows_of(rows, several, ["src_id"])
            .groupBy("src_id", "fact_rows")
            .agg(
                F.count_distinct("patient_id").alias("patient_matches"),
                F.count_distinct("doctor_id").alias("doctor_matches"),
            )
            .select(F.lit(table).alias("source_table"), "src_id", "fact_rows", "patient_matches", "doctor_matches")
        )

    return fan(fact_billing, "billing_src", "billing").unionByName(
        fan(fact_satisfaction, "feedback_src", "appointmentfeedback")
    )


def duplicate_load_keys(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Load keys with no NULL part that occur on more than one row, with the
    number of rows and of distinct row contents (serial key ignored)."""
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        key = list(spec.load_key)
        content = [c for c in spec.names if c != spec.serial]
        complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
        rows = df.where(complete)
        several = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
        parts.append(
            _rows_of(rows, several, key)
            .groupBy(*key, "row_count")
            .agg(F.count_distinct(F.struct(*content)).alias("distinct_rows"))
            .select(
                F.lit(name).alias("table_name"),
                F.array(*[F.col(k).cast("string") for k in key]).alias("key_values"),
                "row_count",
                "distinct_rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def length_violations(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Every value longer than its column's limit once trailing spaces are
    removed; ``length`` counts characters before removal. One scan per table."""
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        limited = [c for c in spec.columns if c.length is not None]
        checks = [
            F.when(
                char_length_over(c.name, c.length),
                F.struct(F.lit(c.name).alias("column_name"), F.char_length(c.name).alias("length")),
            )
            for c in limited
        ]
        bad = F.filter(F.array(*checks), lambda x: x.isNotNull())
        parts.append(
            df.select(F.col(spec.serial).cast("long").alias("src_id"), F.explode(bad).alias("v")).select(
                F.lit(name).alias("table_name"), "src_id", "v.column_name", F.col("v.length").cast("int")
            )
        )
    return reduce(DataFrame.unionByName, parts)
