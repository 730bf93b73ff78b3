"""Declared schemas of the clinic's operational, staging and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

from starforge.sources.types import ddl_schema

from starforge.sources.specs import ColumnSpec as C
from starforge.sources.specs import TableSpec

# Specialties the refresh guarantees in the allow-list.
SEED_SPECIALTIES = ("Cardiology", "Neurology", "Orthopedics", "Pediatrics", "Dermatology")

OPERATIONAL = {
    "doctors": TableSpec(
        "doctors",
        (
            C("doctorid", "bigint", required=True),
            C("fullname", "string", 100),
            C("specialty", "string", 100),
            C("phone", "string", 25),
            C("email", "string", 100),
        ),
        serial="doctorid",
        load_key=("fullname",),
    ),
    "patients": TableSpec(
        "patients",
        (
            C("patientid", "bigint", required=True),
            C("fullname", "string", 100),
            C("birthdate", "date"),
            C("gender", "string", 1),
            C("phone", "string", 25),
            C("email", "string", 100),
            C("address", "string", 255),
        ),
        serial="patientid",
        load_key=("fullname", "birthdate"),
    ),
    "appointments": TableSpec(
        "appointments",
        (
            C("appointmentid", "bigint", required=True),
            C("doctorfullname", "string", 100),
            C("patientfullname", "string", 100),
            C("patientbirthdate", "date"),
            C("appointmentdate", "date"),
            C("reason", "string", 255),
            C("status", "string", 50),
        ),
        serial="appointmentid",
        load_key=("doctorfullname", "patientfullname", "patientbirthdate", "appointmentdate"),
    ),
    "medicalrecords": TableSpec(
        "medicalrecords",
        (
            C("recordid", "bigint", required=True),
            C("patientfullname", "string", 100),
            C("patientbirthdate", "date"),
            C("doctorfullname", "string", 100),
            C("date", "date"),
            C("diagnosis", "string", 255),
            C("treatment", "string"),
            C("notes", "string"),
        ),
        serial="recordid",
        load_key=("patientfullname", "patientbirthdate", "doctorfullname", "date"),
    ),
    "billing": TableSpec(
        "billing",
        (
            C("billid", "bigint", required=True),
            C("patientfullname", "string", 100),
            C("patientbirthdate", "date"),
            C("doctorfullname", "string", 100),
            C("appointmentdate", "date"),
            C("amount", "decimal(10,2)"),
            C("billingdate", "date"),
            C("status", "string", 50),
        ),
        serial="billid",
        load_key=("patientfullname", "patientbirthdate", "doctorfullname", "appointmentdate"),
    ),
    "prescriptions": TableSpec(
        "prescriptions",
        (
            C("prescriptionid", "bigint", required=True),
            C("patientfullname", "string", 100),
            C("patientbirthdate", "date"),
            C("doctorfullname", "string", 100),
            C("recorddate", "date"),
            C("medication", "string", 100),
            C("dosage", "string", 50),
            C("frequency", "string", 50),
            C("notes", "string"),
        ),
        serial="prescriptionid",
        load_key=("patientfullname", "patientbirthdate", "doctorfullname", "recorddate"),
    ),
    "insurancedetails": TableSpec(
        "insurancedetails",
        (
            C("insuranceid", "bigint", required=True),
            C("patientfullname", "string", 100),
            C("patientbirthdate", "date"),
            C("provider", "string", 100),
            C("policynumber", "string", 50),
            C("expirationdate", "date"),
        ),
        serial="insuranceid",
        load_key=("patientfullname", "patientbirthdate", "provider", "policynumber"),
    ),
    "appointmentfeedback": TableSpec(
        "appointmentfeedback",
        (
            C("feedbackid", "bigint", required=True),
            C("patientfullname", "string", 100),
            C("doctorfullname", "string", 100),
            C("appointmentdate", "date"),
            C("rating", "int"),
            C("comments", "string"),
            C("feedbackdate", "date"),
        ),
        serial="feedbackid",
        load_key=("patientfullname", "doctorfullname", "appointmentdate"),
    ),
}


# Landing file names of the operational tables.
CSV_FILES = {
    "doctors": "Doctors.csv",
    "patients": "Patients.csv",
    "appointments": "Appointments.csv",
    "medicalrecords": "MedicalRecords.csv",
    "billing": "Billing.csv",
    "prescriptions": "Prescriptions.csv",
    "insurancedetails": "InsuranceDetails.csv",
    "appointmentfeedback": "AppointmentFeedback.csv",
}

# Source tables a warehouse refresh reads.
REFRESH_SOURCES = (
    "doctors",
    "patients",
    "appointments",
    "billing",
    "insurancedetails",
    "appointmentfeedback",
    "allowed_specialties",
)


def _schema(ddl: str) -> T.StructType:
    return ddl_schema(ddl)


WAREHOUSE = {
    "allowed_specialties": _schema("specialty string"),
    "dim_specialty": _schema("specialty_id bigint, specialty string"),
    "dim_doctor": _schema(
        "doctor_id bigint, src_ord bigint, fullname string, specialty string, phone string, email string, "
        "effective_date date, expiration_date date, iscurrent boolean, created_run string"
    ),
    "dim_patient": _schema(
        "patient_id bigint, src_ord bigint, fullname string, birthdate date, gender string, phone string, "
        "email string, address string"
    ),
    "dim_insurance": _schema(
        "insurance_id bigint, src_ord bigint, patient_id bigint, patient_src bigint, provider string, "
        "policy_number string, expiration_date date"
    ),
    "dim_datetime": _schema(
        "datetime_id bigint, full_datetime date, date date, year int, month int, day int"
    ),
    "dim_appointment": _schema(
        "appointment_id bigint, appointment_src bigint, patient_id bigint, patient_src bigint, "
        "doctor_id bigint, doctor_src bigint, datetime_id bigint, appointment_date date, "
        "reason string, status string"
    ),
    "fact_billing": _schema(
        "billing_id bigint, billing_src bigint, patient_id bigint, patient_src bigint, doctor_id bigint, "
        "doctor_src bigint, datetime_id bigint, billing_datetime date, appointment_id bigint, "
        "appointment_src bigint, amount decimal(10,2), billing_date date, status string"
    ),
    "fact_satisfaction": _schema(
        "satisfaction_id bigint, feedback_src bigint, patient_id bigint, patient_src bigint, "
        "doctor_id bigint, doctor_src bigint, datetime_id bigint, feedback_datetime date, "
        "appointment_id bigint, appointment_src bigint, rating int, comments string, feedback_date date"
    ),
}

# Sums of each run's facts, from which the reports add up their totals.
WAREHOUSE |= {
    "sum_billing": _schema("doctor_id bigint, datetime_id bigint, billing_date date, amount decimal(20,2), bills bigint"),
    "sum_rating": _schema("doctor_id bigint, rating_total decimal(30,0), ratings bigint"),
}

# Facts of consultations, loaded after a refresh by a job of their own.
CLINICAL_FACTS = {
    "fact_medical_record": _schema(
        "medical_record_id bigint, record_src bigint, patient_id bigint, patient_src bigint, doctor_id bigint, "
        "doctor_src bigint, datetime_id bigint, event_date date, diagnosis string, treatment string, notes string"
    ),
    "fact_prescription": _schema(
        "prescription_id bigint, prescription_src bigint, patient_id bigint, patient_src bigint, doctor_id bigint, "
        "doctor_src bigint, datetime_id bigint, event_date date, medication string, dosage string, "
        "frequency string, notes string, record_matches bigint, medical_record_id bigint, record_src bigint"
    ),
}

# Type 2 histories, which each run changes in place rather than appends to: the name and the id of their rows.
HISTORY_TABLES = {"dim_doctor": ("fullname", "doctor_id")}

# Order in which a refresh writes the warehouse.
WAREHOUSE_TABLES = (
    "allowed_specialties",
    "dim_specialty",
    "dim_doctor",
    "dim_patient",
    "dim_insurance",
    "dim_datetime",
    "dim_appointment",
    "fact_billing",
    "fact_satisfaction",
)
