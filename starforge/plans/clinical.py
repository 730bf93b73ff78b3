"""Consultations and prescriptions: warehouse facts, and a de-identified extract."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.dimensions import extend_date_dimension
from starforge.operators.keys import distinct_keys
from starforge.plans import warehouse as W
from starforge.plans.schema import CLINICAL_FACTS, WAREHOUSE
from starforge.sources.tables import Warehouse, run_id_for

VISIT = ["patientfullname", "patientbirthdate", "doctorfullname"]


def _with_keys(rows: DataFrame, dim_patient: DataFrame, doctors: DataFrame, dim_datetime: DataFrame) -> DataFrame:
    """One row per matching patient and current doctor; the date may be unknown."""
    dates = dim_datetime.select("datetime_id", F.col("full_datetime").alias("event_date"))
    return (
        rows.join(W.patients_by_name_and_birth(dim_patient, "patientfullname", "patientbirthdate"), VISIT[:2])
        .join(W.doctors_by_name(doctors, "doctorfullname"), "doctorfullname")
        .join(dates, "event_date", "left")
    )


def new_record_facts(records: DataFrame, dim_patient: DataFrame, doctors: DataFrame, dim_datetime: DataFrame,
                     start: int) -> DataFrame:
    """Medical records with patient, current-doctor and date keys; failed lookups drop the row."""
    rows = records.withColumnsRenamed({"recordid": "record_src", "date": "event_date"})
    keyed = distinct_keys(_with_keys(rows, dim_patient, doctors, dim_datetime), "medical_record_id", start)
    return keyed.select(CLINICAL_FACTS["fact_medical_record"].names)


def new_prescription_facts(prescriptions: DataFrame, dim_patient: DataFrame, doctors: DataFrame,
                           dim_datetime: DataFrame, fact_record: DataFrame, start: int) -> DataFrame:
    """Prescriptions keyed like records, with the first record fact of the same patient,
    doctor and date, and how many there are."""
    visit = ["patient_id", "doctor_id", "event_date"]
    records = fact_record.groupBy(visit).agg(
        F.count("*").alias("record_matches"), F.min(F.struct("record_src", "medical_record_id")).alias("_record")
    )
    rows = prescriptions.withColumnsRenamed({"prescriptionid": "prescription_src", "recorddate": "event_date"})
    matched = (
        _with_keys(rows, dim_patient, doctors, dim_datetime)
        .join(records, visit, "left")
        .withColumn("record_matches", F.coalesce("record_matches", F.lit(0)))
        .select("*", "_record.*")
    )
    return distinct_keys(matched, "prescription_id", start).select(CLINICAL_FACTS["fact_prescription"].names)


def refresh_clinical(source: dict[str, DataFrame], wh: Warehouse, as_of: dt.datetime) -> None:
    """Append ``medicalrecords`` and ``prescriptions`` as facts to a refreshed warehouse.

    Runs after ``refresh_warehouse`` and, like it, resumes when stopped and publishes at the
    end. Rows are appended with no existence check, so pass only new ones."""
    run_id = f"{run_id_for(as_of)}-clinical"
    if wh.is_published(run_id):
        return
    records, prescriptions = source["medicalrecords"], source["prescriptions"]
    done = wh.written_tables(run_id)
    schemas = WAREHOUSE | CLINICAL_FACTS

    def extended(table: str, id_col: str, new_rows: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
        stored = wh.read(table, schemas[table])
        if table not in done:
            wh.write(table, run_id, new_rows(stored, wh.last_key(table)), as_of, id_col)
        return stored.unionByName(wh.read_run(table, run_id, schemas[table]))

    patients = wh.read("dim_patient", WAREHOUSE["dim_patient"])
    doctors = W.current_doctors(wh.read("dim_doctor", WAREHOUSE["dim_doctor"]))
    event_dates = [(records, "date"), (prescriptions, "recorddate")]
    dates = extended("dim_datetime", "datetime_id", lambda old, start: extend_date_dimension(old, event_dates, start=start))
    facts = extended(
        "fact_medical_record", "medical_record_id",
        lambda _, start: new_record_facts(records, patients, doctors, dates, start),
    )
    extended(
        "fact_prescription", "prescription_id",
        lambda _, start: new_prescription_facts(prescriptions, patients, doctors, dates, facts, start),
    )
    wh.publish(run_id, as_of)


def clinical_facts(wh: Warehouse) -> DataFrame:
    """Both clinical fact tables in one frame, by their source ids."""
    records, prescriptions = (wh.read(table, schema) for table, schema in CLINICAL_FACTS.items())
    records = records.withColumnRenamed("record_src", "src_id").withColumn("fact_table", F.lit("fact_medical_record"))
    prescriptions = prescriptions.withColumnRenamed("prescription_src", "src_id").withColumn(
        "fact_table", F.lit("fact_prescription")
    )
    return records.unionByName(prescriptions, allowMissingColumns=True).select(
        "fact_table", "src_id", "patient_src", "doctor_src", "event_date", "diagnosis", "treatment", "medication",
        "dosage", "frequency", "notes", "record_matches", "record_src",
    )


def _pseudonyms(secret: bytes) -> Callable[[Column], Column]:
    """Keyed digests. The secret travels inside the function: as a literal in built-in
    functions it would be readable in query plans and event logs."""

    @F.pandas_udf("string")
    def pseudonym(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.new(secret, v.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return pseudonym


def _age(birth: Column, day: Column) -> Column:
    """Completed years, 90 at most; NULL before birth."""
    before_birthday = F.date_format(day, "MMdd") < F.date_format(birth, "MMdd")
    years = F.year(day) - F.year(birth) - before_birthday.cast("int")
    return F.when(day >= birth, F.least(years, F.lit(90)))


def research_extract(records: DataFrame, prescriptions: DataFrame, secret: bytes) -> DataFrame:
    """Medical records without names, full dates or free text, and with the medications
    prescribed at them. Extracts made with one ``secret`` share their pseudonyms."""
    pseudonym = _pseudonyms(secret)
    patient = VISIT[:2]
    first = records.dropna(subset=patient).groupBy(patient).agg(F.min("date").alias("first_date"))
    medications = (
        prescriptions.dropna(subset=[*VISIT, "recorddate", "medication"])
        .groupBy(*VISIT, F.col("recorddate").alias("date"))
        .agg(F.sort_array(F.collect_list("medication")).alias("medications"))
    )
    # The date comes first and has no bar, so different patients never give the same text.
    patient_text = F.concat(F.lit("patient|"), F.col("patientbirthdate").cast("string"), F.lit("|"), "patientfullname")
    return (
        records.join(first, patient, "left")
        .join(medications, [*VISIT, "date"], "left")
        .select(
            pseudonym(patient_text).alias("patient_key"),
            pseudonym(F.concat(F.lit("doctor|"), "doctorfullname")).alias("doctor_key"),
            F.year("date").alias("year"),
            _age(F.col("patientbirthdate"), F.col("date")).alias("age"),
            F.date_diff("date", "first_date").alias("days_since_first"),
            "diagnosis",
            F.coalesce("medications", F.array().cast("array<string>")).alias("medications"),
        )
    )
