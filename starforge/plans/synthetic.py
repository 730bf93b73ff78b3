"""Seeded stand-in clinic data: the eight operational tables at any size.

Doctors and patients are independent rows; appointments and medical records
draw a doctor and a patient; bills and feedback draw an appointment,
prescriptions a medical record and policies a patient, copying the parent's
natural key. Dates are drawn up to the run's day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.generate import Draw, draw_parent, generate, generate_linked
from starforge.plans.schema import OPERATIONAL, SEED_SPECIALTIES

# Category values of the generated tables: statuses as the clinic system has them, the rest invented.
REASONS = ("Annual physical", "Test results", "Persistent cough", "Sprained ankle", "Second opinion")
APPOINTMENT_STATUSES = ("Completed", "Cancelled", "No-show")
DIAGNOSES = ("Migraine", "Anemia", "Bronchitis", "Sciatica", "Eczema")
TREATMENTS = ("Watchful waiting", "Course of tablets", "Referral to a specialist", "Minor procedure")
BILL_STATUSES = ("Paid", "Pending", "Overdue")
MEDICATIONS = ("Paracetamol", "Omeprazole", "Cetirizine", "Doxycycline", "Amlodipine")
DOSAGES = ("half a tablet at night", "one capsule with meals", "20 ml before bed", "three drops each morning")
FREQUENCIES = ("Every morning", "Every eight hours", "On alternate days", "During flare-ups")
PROVIDERS = ("Harbor Mutual", "Northwind Health", "Cedar Assurance", "Lantern Care", "Summit Cover")
GENDERS = ("M", "F")

# Invented name parts and prose vocabulary for stand-in people and notes.
FIRST_NAMES = (
    "Ada", "Bram", "Cleo", "Dorian", "Elin", "Farid", "Greta", "Hugo", "Ines", "Jonas", "Kira", "Luca",
    "Mara", "Nils", "Orla", "Pavel", "Quinn", "Rosa", "Soren", "Tala", "Umar", "Vera", "Wim", "Yara",
)
LAST_NAMES = (
    "Abernath", "Brightwell", "Castellan", "Dunmore", "Eastbrook", "Fairleigh", "Goldhaven", "Hollins",
    "Ivers", "Jessop", "Kettering", "Lindqvist", "Marlowe", "Northcote", "Oakhurst", "Pemberly", "Quarrie",
    "Rowntree", "Stanmore", "Thornbury", "Upwood", "Valecourt", "Whitlock", "Yardley",
)
STREETS = ("Maple", "Harbor", "Juniper", "Station", "Orchard", "Mill", "Granite", "Willow", "Lantern", "Cedar")
STREET_KINDS = ("Street", "Avenue", "Road", "Lane", "Way")
CITIES = ("Riverton", "Ashford", "Lakeview", "Brookfield", "Fairhaven", "Stonebridge", "Glenwood", "Milltown")
STATES = ("CA", "NY", "TX", "WA", "IL", "OR", "MA", "CO")
DOMAINS = ("example.com", "example.org", "example.net")
WORDS = (
    "patient", "reports", "mild", "pain", "since", "last", "week", "advised", "rest", "and", "fluids",
    "follow", "up", "in", "two", "weeks", "blood", "pressure", "stable", "no", "fever", "sleep", "improved",
    "review", "results", "next", "visit", "very", "helpful", "staff", "friendly", "waiting", "time", "short",
    "clear", "explanation", "would", "recommend", "clinic", "doctor",
)


def _name(d: Draw, prefix: str):
    return F.concat_ws(
        " ",
        d.pick(f"{prefix}:first", FIRST_NAMES),
        F.concat(d.letter(f"{prefix}:middle"), F.lit(".")),
        d.pick(f"{prefix}:last", LAST_NAMES),
    )


def _phone(d: Draw, prefix: str):
    return F.format_string("555-%s-%s", d.digits(f"{prefix}:phone3", 3), d.digits(f"{prefix}:phone4", 4))


def _email(d: Draw, prefix: str, name_col: str):
    local = F.lower(F.regexp_replace(F.col(name_col), r"[^A-Za-z]+", "."))
    return F.concat(local, d.row.cast("string"), F.lit("@"), d.pick(f"{prefix}:domain", DOMAINS))


def generate_doctors(spark: SparkSession, n: int, seed: int) -> DataFrame:
    base = generate(spark, n, {"fullname": lambda d: _name(d, "doctor")}, seed)
    d = Draw(seed, F.col("row_no"))
    return base.select(
        "row_no",
        "fullname",
        d.pick("doctor:specialty", SEED_SPECIALTIES).alias("specialty"),
        _phone(d, "doctor").alias("phone"),
        _email(d, "doctor", "fullname").alias("email"),
    )


def generate_patients(spark: SparkSession, n: int, seed: int, as_of: dt.datetime) -> DataFrame:
    today = F.lit(as_of.date().isoformat()).cast("date")
    youngest = F.add_months(today, -12 * 18)
    oldest = F.date_add(F.add_months(today, -12 * 91), 1)
    base = generate(spark, n, {"fullname": lambda d: _name(d, "patient")}, seed)
    d = Draw(seed, F.col("row_no"))
    address = F.format_string(
        "%d %s %s\n%s, %s %s",
        d.between("patient:number", 1, 9999),
        d.pick("patient:street", STREETS),
        d.pick("patient:street_kind", STREET_KINDS),
        d.pick("patient:city", CITIES),
        d.pick("patient:state", STATES),
        d.digits("patient:zip", 5),
    )
    return base.select(
        "row_no",
        "fullname",
        d.date("patient:birthdate", oldest, youngest).alias("birthdate"),
        d.pick("patient:gender", GENDERS).alias("gender"),
        _phone(d, "patient").alias("phone"),
        _email(d, "patient", "fullname").alias("email"),
        address.alias("address"),
    )


def generate_entities(spark: SparkSession, n_doctors: int, n_patients: int, seed: int,
                      as_of: dt.datetime) -> DataFrame:
    """Doctors and patients in one frame, ``entity`` telling them apart."""
    docs = generate_doctors(spark, n_doctors, seed).select(
        F.lit("doctor").alias("entity"), "row_no", "fullname", "specialty",
        F.lit(None).cast("date").alias("birthdate"), F.lit(None).cast("string").alias("gender"),
        "phone", "email", F.lit(None).cast("string").alias("address"),
    )
    pats = generate_patients(spark, n_patients, seed, as_of).select(
        F.lit("patient").alias("entity"), "row_no", "fullname", F.lit(None).cast("string").alias("specialty"),
        "birthdate", "gender", "phone", "email", "address",
    )
    return docs.unionByName(pats)


def _this_year(as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    return dt.date(as_of.year, 1, 1), as_of.date()


def generate_visits(spark: SparkSession, n: int, doctors: DataFrame, doctor_key: str, patients: DataFrame,
                    patient_key: str, seed: int, as_of: dt.datetime, kind: str, numbered: bool = False) -> DataFrame:
    """Appointments (``kind`` = appointment) or medical records (record): each
    row draws a doctor and a patient with replacement. Here and below, ``numbered`` says that
    the parents' keys count them 1, 2, ..."""
    start, end = _this_year(as_of)
    with_doctor = generate_linked(
        spark, n, doctors, doctor_key, {"doctorfullname": "fullname"},
        {"event_date": lambda d: d.date(f"{kind}:date", start, end)}, seed,
        draw_name=f"{kind}:doctor", parent_src="doctor_src", numbered=numbered,
    )
    both = draw_parent(
        with_doctor, patients, patient_key, {"patientfullname": "fullname", "patientbirthdate": "birthdate"}, seed,
        draw_name=f"{kind}:patient", parent_src="patient_src", numbered=numbered,
    )
    d = Draw(seed, F.col("row_no"))
    if kind == "appointment":
        extra = [d.pick("appointment:reason", REASONS).alias("reason"),
                 d.pick("appointment:status", APPOINTMENT_STATUSES).alias("status")]
    else:
        extra = [d.pick("record:diagnosis", DIAGNOSES).alias("diagnosis"),
                 d.pick("record:treatment", TREATMENTS).alias("treatment"),
                 d.text("record:notes", WORDS, 100).alias("notes")]
    return both.select(
        F.lit(kind).alias("kind"), "row_no", "doctor_src", "patient_src", "doctorfullname", "patientfullname",
        "patientbirthdate", "event_date", *extra,
    )


def generate_bills(spark, n, appointments, key, seed, as_of, numbered=False):
    start, end = _this_year(as_of)
    return generate_linked(
        spark, n, appointments, key,
        {"patientfullname": "patientfullname", "patientbirthdate": "patientbirthdate",
         "doctorfullname": "doctorfullname", "appointmentdate": "appointmentdate"},
        {
            "amount": lambda d: d.cents("bill:amount", 10000, 50000),
            "billingdate": lambda d: d.date("bill:date", start, end),
            "status": lambda d: d.pick("bill:status", BILL_STATUSES),
        },
        seed, draw_name="bill:appointment", numbered=numbered,
    )


def generate_feedback(spark, n, appointments, key, seed, as_of, numbered=False):
    start, end = _this_year(as_of)
    return generate_linked(
        spark, n, appointments, key,
        {"patientfullname": "patientfullname", "doctorfullname": "doctorfullname",
         "appointmentdate": "appointmentdate"},
        {
            "rating": lambda d: d.between("feedback:rating", 1, 5).cast("int"),
            "comments": lambda d: d.text("feedback:comments", WORDS, 200),
            "feedbackdate": lambda d: d.date("feedback:date", start, end),
        },
        seed, draw_name="feedback:appointment", numbered=numbered,
    )


def generate_prescriptions(spark, n, records, key, seed, numbered=False):
    return generate_linked(
        spark, n, records, key,
        {"patientfullname": "patientfullname", "patientbirthdate": "patientbirthdate",
         "doctorfullname": "doctorfullname", "recorddate": "date"},
        {
            "medication": lambda d: d.pick("rx:medication", MEDICATIONS),
            "dosage": lambda d: d.pick("rx:dosage", DOSAGES),
            "frequency": lambda d: d.pick("rx:frequency", FREQUENCIES),
            "notes": lambda d: d.text("rx:notes", WORDS, 100),
        },
        seed, draw_name="rx:record", numbered=numbered,
    )


def generate_policies(spark, n, patients, key, seed, as_of, numbered=False):
    return generate_linked(
        spark, n, patients, key,
        {"patientfullname": "fullname", "patientbirthdate": "birthdate"},
        {
            "provider": lambda d: d.pick("policy:provider", PROVIDERS),
            "policynumber": lambda d: F.concat(
                d.letter("policy:l1"), d.letter("policy:l2"), F.lit("-"), d.digits("policy:d5", 5), F.lit("-"),
                d.digits("policy:d4", 4),
            ),
            "expirationdate": lambda d: d.date("policy:expiry", dt.date(2020, 1, 1), as_of.date()),
        },
        seed, draw_name="policy:patient", numbered=numbered,
    )


def as_operational(df: DataFrame, table: str) -> DataFrame:
    """Rename the row number to the table's serial key, columns in file order."""
    spec = OPERATIONAL[table]
    return df.withColumnRenamed("row_no", spec.serial).select(*spec.names)


def generate_hospital(spark: SparkSession, counts: dict[str, int], seed: int, as_of: dt.datetime,
                      folder: str) -> dict[str, DataFrame]:
    """Write all eight operational tables with the given row counts to ``folder``, parents
    first. Children draw from the stored parents, so no parent is generated twice, and by their
    serial keys, which count them already."""
    tables: dict[str, DataFrame] = {}

    def store(table: str, rows: DataFrame) -> None:
        as_operational(rows, table).write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/{table}")
        tables[table] = spark.read.parquet(f"{folder}/{table}")

    def visits(table: str, kind: str, date: str) -> DataFrame:
        drawn = generate_visits(spark, counts[table], tables["doctors"], "doctorid", tables["patients"], "patientid",
                                seed, as_of, kind, numbered=True)
        return drawn.withColumnRenamed("event_date", date)

    store("doctors", generate_doctors(spark, counts["doctors"], seed))
    store("patients", generate_patients(spark, counts["patients"], seed, as_of))
    store("appointments", visits("appointments", "appointment", "appointmentdate"))
    store("medicalrecords", visits("medicalrecords", "record", "date"))
    appointments = tables["appointments"], "appointmentid", seed, as_of, True
    store("billing", generate_bills(spark, counts["billing"], *appointments))
    store("appointmentfeedback", generate_feedback(spark, counts["appointmentfeedback"], *appointments))
    store("prescriptions", generate_prescriptions(spark, counts["prescriptions"], tables["medicalrecords"], "recordid", seed, True))
    store("insurancedetails",
          generate_policies(spark, counts["insurancedetails"], tables["patients"], "patientid", seed, as_of, True))
    return tables


# Natural key each child table copies from its parent.
PARENT_KEYS = {
    "appointments": [("doctors", {"doctorfullname": "fullname"}),
                     ("patients", {"patientfullname": "fullname", "patientbirthdate": "birthdate"})],
    "medicalrecords": [("doctors", {"doctorfullname": "fullname"}),
                       ("patients", {"patientfullname": "fullname", "patientbirthdate": "birthdate"})],
    "billing": [("appointments", {k: k for k in
                                  ("patientfullname", "patientbirthdate", "doctorfullname", "appointmentdate")})],
    "appointmentfeedback": [("appointments", {k: k for k in
                                              ("patientfullname", "doctorfullname", "appointmentdate")})],
    "prescriptions": [("medicalrecords", {"patientfullname": "patientfullname",
                                          "patientbirthdate": "patientbirthdate",
                                          "doctorfullname": "doctorfullname", "recorddate": "date"})],
    "insurancedetails": [("patients", {"patientfullname": "fullname", "patientbirthdate": "birthdate"})],
}


def orphan_rows(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """Serial keys of ``table`` rows whose copied key matches no row of a parent."""
    df = tables[table]
    serial = OPERATIONAL[table].serial
    parts = [
        df.join(tables[parent].select(*[F.col(v).alias(k) for k, v in mapping.items()]), list(mapping), "left_anti")
        .select(serial)
        for parent, mapping in PARENT_KEYS.get(table, [])
    ]
    if not parts:
        return df.select(serial).limit(0)
    return reduce(DataFrame.unionByName, parts).distinct()
