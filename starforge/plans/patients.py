"""Patients across tables and registrations: charts, identities and missed visits."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.components import connected_components

# Chart lists: name, source table and the date they are ordered by.
CHART_LISTS = (
    ("visits", "appointments", "appointmentdate"),
    ("records", "medicalrecords", "date"),
    ("prescriptions", "prescriptions", "recorddate"),
    ("bills", "billing", "billingdate"),
    ("policies", "insurancedetails", "expirationdate"),
)


def patient_charts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per registered name and birth date, with contact data of the latest
    registration and every visit, record, prescription, bill and policy, by date.

    All tables are grouped by the patient, so each is shuffled once and then joined in place."""
    person = ["patientfullname", "patientbirthdate"]
    contact = ["gender", "phone", "email", "address"]
    charts = (
        tables["patients"].withColumnsRenamed({"fullname": person[0], "birthdate": person[1]})
        .dropna(subset=person)
        .groupBy(person)
        .agg(F.max_by(F.struct(*contact), "patientid").alias("_contact"))
        .select(*person, "_contact.*")
    )
    for name, table, date in CHART_LISTS:
        rows = tables[table].dropna(subset=person)
        serial, *others = [c for c in rows.columns if c not in person]
        entry = F.struct(F.col(date).alias("_date"), F.col(serial).alias("_serial"), F.struct(serial, *others).alias("row"))
        lists = rows.groupBy(person).agg(F.sort_array(F.collect_list(entry))["row"].alias(name))
        charts = charts.join(lists, person, "left").withColumn(
            name, F.coalesce(name, F.array().cast(lists.schema[name].dataType))
        )
    return charts.withColumnsRenamed({person[0]: "fullname", person[1]: "birthdate"})


def _comparable(text: str) -> Column:
    """Lower case, single spaces, none outside; NULL when blank."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))), F.lit(""))


def patient_identities(patients: DataFrame, folder: str) -> DataFrame:
    """Group registrations of one person: same name, and the same birth date or, where one
    has none, the same phone or email.

    Rows are linked to the least id that shares a name and trait, never to each other, and the
    links are followed with passes stored in ``folder``."""
    def filled(contact: str) -> Column:
        return F.when(_comparable(contact).isNotNull(), F.col(contact))

    undated = F.col("birthdate").isNull()
    traits = patients.select(
        "patientid", _comparable("fullname").alias("name"), undated.alias("undated"),
        F.explode(F.array(
            F.struct(F.lit("birth").alias("kind"), F.col("birthdate").cast("string").alias("value")),
            F.struct(F.lit("phone").alias("kind"), filled("phone").alias("value")),
            F.struct(F.lit("email").alias("kind"), F.lower(filled("email")).alias("value")),
        )).alias("trait"),
    ).select("patientid", "name", "undated", "trait.*").dropna(subset=["name", "value"])
    # Contact data links only through a row without a birth date, which then links to all.
    shared = (
        traits.groupBy("name", "kind", "value")
        .agg(F.min("patientid").alias("least"), F.count("*").alias("rows"), F.bool_or("undated").alias("any_undated"))
        .where("rows > 1 and (kind = 'birth' or any_undated)")
    )
    links = traits.join(shared, ["name", "kind", "value"]).select(F.col("patientid").alias("a"), F.col("least").alias("b"))
    persons = connected_components(links, folder).withColumnsRenamed({"node": "patientid", "component": "person_id"})
    rows = patients.select("patientid", "birthdate").join(persons, "patientid", "left").withColumn(
        "person_id", F.coalesce("person_id", "patientid")
    )
    sizes = rows.groupBy("person_id").agg(
        F.count("*").alias("person_rows"), F.count_distinct("birthdate").alias("birthdates")
    )
    return rows.join(sizes, "person_id").select("patientid", "person_id", "person_rows", "birthdates")


def _log_odds(share: Column) -> Column:
    return F.ln(share / (1 - share))


def no_show_risk(appointments: DataFrame, since: dt.date, prior_visits: int = 100) -> DataFrame:
    """The chance that a patient misses each appointment from ``since`` on.

    Learns from earlier appointments with a status how often a reason, a doctor and a patient
    go with a missed visit. Each share is drawn to the overall one as if by ``prior_visits``
    more visits, so rare values say little, and shifts the log-odds of the risk."""
    missed = (F.lower(F.trim("status")) == "no-show").cast("int")
    past = appointments.where((F.col("appointmentdate") < F.lit(since)) & F.col("status").isNotNull())
    visits, misses = past.agg(F.count("*"), F.coalesce(F.sum(missed), F.lit(0))).first()
    overall = (misses + 0.5) / (visits + 1)
    base = math.log(overall / (1 - overall))
    scored = appointments.where(F.col("appointmentdate") >= F.lit(since)).withColumn("_odds", F.lit(base))
    for factor in (["reason"], ["doctorfullname"], ["patientfullname", "patientbirthdate"]):
        share = (F.sum(missed) + prior_visits * overall) / (F.count("*") + prior_visits)
        shifts = past.dropna(subset=factor).groupBy(factor).agg((_log_odds(share) - base).alias("_shift"))
        scored = scored.join(shifts, factor, "left").withColumn(
            "_odds", F.col("_odds") + F.coalesce("_shift", F.lit(0.0))
        ).drop("_shift")
    return scored.select("appointmentid", "appointmentdate", (1 / (1 + F.exp(-F.col("_odds")))).alias("risk"))
