"""Courses of treatment: episodes of care, and the paths patients take between doctors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERSON = ["patientfullname", "patientbirthdate"]
EPISODE_DAYS = 30
REFERRAL_DAYS = 30
# What counts as care: name of its count, source table and the date it happened on.
CARE = (
    ("visits", "appointments", "appointmentdate"),
    ("records", "medicalrecords", "date"),
    ("prescriptions", "prescriptions", "recorddate"),
    ("bills", "billing", "appointmentdate"),
)


def took_place(status: Column) -> Column:
    """Whether a visit was completed, ignoring case and outer spaces."""
    return F.lower(F.trim(status)) == "completed"


def care_episodes(tables: dict[str, DataFrame], days: int = EPISODE_DAYS) -> DataFrame:
    """Group each patient's visits, records, prescriptions and bills into episodes of care.

    An episode ends where the patient's next row lies more than ``days`` days later. Only
    completed visits count, and rows without a patient name, birth date or date are left out.
    Returns one row per episode with its span, the rows of each table, the different doctors,
    the amount billed and the days since the patient's previous episode.

    Rows are first added up per patient and day. The windows then see at most one row per
    calendar day of a patient, however often they come."""

    def rows(name: str, table: str, day: str) -> DataFrame:
        source = tables[table].where(took_place(F.col("status"))) if name == "visits" else tables[table]
        amount = F.col("amount") if name == "bills" else F.lit(None)
        counts = [F.lit(int(other == name)).alias(other) for other, _, _ in CARE]
        return source.select(*PERSON, F.col(day).alias("day"), "doctorfullname", amount.cast("decimal(20,2)").alias("billed"), *counts)

    names = [name for name, _, _ in CARE]
    by_day = (
        reduce(DataFrame.unionByName, [rows(*care) for care in CARE])
        .dropna(subset=[*PERSON, "day"])
        .groupBy(*PERSON, "day")
        .agg(*[F.sum(n).alias(n) for n in names], F.collect_set("doctorfullname").alias("doctors"), F.sum("billed").alias("billed"))
    )
    in_order = Window.partitionBy(*PERSON).orderBy("day")
    apart = F.datediff("day", F.lag("day").over(in_order)) > days
    episodes = (
        by_day.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("episode", F.sum("begins").over(in_order))
        .groupBy(*PERSON, "episode")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            *[F.sum(n).alias(n) for n in names],
            F.size(F.array_distinct(F.flatten(F.collect_list("doctors")))).cast("long").alias("doctors"),
            F.coalesce(F.sum("billed"), F.lit(0)).cast("decimal(20,2)").alias("billed"),
        )
    )
    before = F.lag("last_date").over(Window.partitionBy(*PERSON).orderBy("first_date"))
    return episodes.withColumn("days_since_previous", F.datediff("first_date", before)).drop("episode")


def referral_paths(appointments: DataFrame, records: DataFrame, days: int = REFERRAL_DAYS) -> DataFrame:
    """How many patients go from one doctor to another within ``days`` days.

    Completed visits and medical records are contacts; those without a patient, doctor or date are
    left out. A patient goes from one doctor to another when a contact with the second follows one
    with the first by 1 to ``days`` days. Returns from_doctor, to_doctor, patients, and share (of all
    patients of from_doctor).

    Contacts meet only within two neighbouring periods of ``days`` days, so a patient of many
    years isn't compared with their whole history."""
    visits = appointments.where(took_place(F.col("status"))).select(*PERSON, "doctorfullname", F.col("appointmentdate").alias("day"))
    contacts = visits.union(records.select(*PERSON, "doctorfullname", "date")).dropna().distinct()
    contacts = contacts.withColumn("period", F.floor(F.unix_date("day") / days))
    later = contacts.select(*PERSON, F.col("doctorfullname").alias("to_doctor"), F.col("day").alias("next_day"), "period")
    earlier = contacts.select(
        *PERSON, F.col("doctorfullname").alias("from_doctor"), "day", F.explode(F.array("period", F.col("period") + 1)).alias("period")
    )
    moves = (
        earlier.join(later, [*PERSON, "period"])
        .where((F.col("from_doctor") != F.col("to_doctor")) & F.datediff("next_day", "day").between(1, days))
        .select(*PERSON, "from_doctor", "to_doctor")
        .distinct()
    )
    seen = contacts.select(*PERSON, "doctorfullname").distinct().groupBy(F.col("doctorfullname").alias("from_doctor")).agg(F.count("*").alias("seen"))
    return (
        moves.groupBy("from_doctor", "to_doctor")
        .agg(F.count("*").alias("patients"))
        .join(seen, "from_doctor")
        .select("from_doctor", "to_doctor", "patients", (F.col("patients") / F.col("seen")).alias("share"))
    )
