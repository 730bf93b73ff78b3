"""The four clinic reports: two over the operational tables, two over the
warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import as_of_timestamp, mean_of_sums


def three_months_before(as_of: dt.datetime, months: int = 3):
    return F.add_months(F.lit(as_of.date().isoformat()).cast("date"), -months)


def top_patients(appointments: DataFrame, as_of: dt.datetime, months: int = 3, k: int = 5) -> DataFrame:
    """The ``k`` patient names with the most appointments dated on or after
    ``months`` months before today (future visits count, namesakes merge, a NULL
    name is one group). Ties at the cut are broken by name.

    The grouped count is partially aggregated before its shuffle and the top-k
    is a bounded per-partition heap (``TakeOrderedAndProject``).
    """
    since = three_months_before(as_of, months)
    counts = (
        appointments.where(F.col("appointmentdate") >= since)
        .groupBy(F.col("patientfullname").alias("patient_name"))
        .agg(F.count(F.lit(1)).alias("total_appointments"))
    )
    return counts.orderBy(F.desc("total_appointments"), F.asc_nulls_first("patient_name")).limit(k)


def upcoming_appointments(appointments: DataFrame, doctors: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Appointments whose date, as midnight, is at or after ``as_of``, paired with
    every registered doctor of that exact name, earliest first."""
    upcoming = appointments.where(F.col("appointmentdate").cast("timestamp_ntz") >= as_of_timestamp(as_of))
    names = doctors.select(F.col("fullname").alias("doctorfullname"))
    return (
        upcoming.join(names, "doctorfullname")
        .select(
            F.col("doctorfullname").alias("doctor_name"),
            "appointmentdate",
            "reason",
            "status",
        )
        .orderBy("appointmentdate", "doctor_name")
    )


def billing_sums(fact_billing: DataFrame) -> DataFrame:
    """Billed amount and number of bills per doctor version and billing date. Sums of several
    refreshes add up, so each one stores those of its own facts and no report reads them again."""
    return fact_billing.groupBy("doctor_id", "datetime_id", "billing_date").agg(
        F.sum("amount").cast("decimal(20,2)").alias("amount"), F.count(F.lit(1)).alias("bills")
    )


def rating_sums(fact_satisfaction: DataFrame) -> DataFrame:
    """Sum and number of ratings per doctor version; they add up like ``billing_sums``."""
    return fact_satisfaction.groupBy("doctor_id").agg(
        F.sum(F.col("rating").cast("decimal(20,0)")).cast("decimal(30,0)").alias("rating_total"), F.count("rating").alias("ratings")
    )


def billing_by_doctor(sum_billing: DataFrame, dim_doctor: DataFrame, dim_datetime: DataFrame,
                      as_of: dt.datetime) -> DataFrame:
    """Total billed per doctor name over the calendar year of ``as_of``; versions
    of a doctor merge by name. NULL totals sort first.

    Reads ``billing_sums``. The filter on the billing date lets the scan skip other years. Sums
    are added up per doctor version before the doctor join."""
    year_dates = dim_datetime.where(F.col("year") == as_of.year).select("datetime_id")
    per_version = (
        sum_billing.where(F.col("billing_date").between(dt.date(as_of.year, 1, 1), dt.date(as_of.year, 12, 31)))
        .select("doctor_id", "datetime_id", "amount")
        .join(year_dates, "datetime_id")
        .groupBy("doctor_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        per_version.join(dim_doctor.select("doctor_id", F.col("fullname").alias("doctor_name")), "doctor_id")
        .groupBy("doctor_name")
        .agg(F.sum("amount").cast("decimal(20,2)").alias("total_billing"))
        .orderBy(F.desc_nulls_first("total_billing"), F.asc_nulls_first("doctor_name"))
    )


def rating_by_specialty(sum_rating: DataFrame, dim_doctor: DataFrame, dim_specialty: DataFrame) -> DataFrame:
    """Exact mean rating per specialty of each fact's doctor version, rounded
    once to two decimals; NULL specialties drop out, NULL means sort first.
    Reads ``rating_sums``."""
    return (
        sum_rating.join(dim_doctor.select("doctor_id", "specialty"), "doctor_id")
        .join(dim_specialty.select("specialty"), "specialty")
        .groupBy("specialty")
        .agg(mean_of_sums(F.sum("rating_total"), F.sum("ratings")).alias("avg_rating"))
        .orderBy(F.desc_nulls_first("avg_rating"), "specialty")
    )


def approx_top_patients(appointments: DataFrame, as_of: dt.datetime, months: int = 3, k: int = 5,
                        counters: int = 10_000) -> DataFrame:
    """Approximate ``top_patients`` from a sketch of ``counters`` names, whatever their number.

    Estimates are off by at most about 3.5 / ``counters`` of the rows counted: with the default
    under 0.0005 of them, so any name counted more than 0.001 of all rows above the fifth
    largest count is returned, and none counted more than that below it is."""
    recent = appointments.where(F.col("appointmentdate") >= three_months_before(as_of, months))
    top = recent.agg(F.call_function("approx_top_k", "patientfullname", F.lit(k), F.lit(counters)).alias("top")).select(F.inline("top"))
    return top.select(F.col("item").alias("patient_name"), F.col("count").alias("total_appointments")).orderBy(
        F.desc("total_appointments"), F.asc_nulls_first("patient_name")
    )


def monthly_billing_by_specialty(sum_billing: DataFrame, dim_doctor: DataFrame,
                                 dim_datetime: DataFrame) -> DataFrame:
    """Billed total and bill count per calendar month and specialty of each
    fact's doctor version, for trend reports. Facts without a billing date key
    drop out; a NULL specialty is its own group, so the totals reconcile with
    ``billing_by_doctor``. Ordered by month, then specialty (NULL first).

    Reads ``billing_sums``, and adds them up per doctor version and date with a map-side partial
    aggregate, so the joins see one row per doctor and day however many runs there were;
    the date dimension (one row per calendar day) is small enough for Spark's
    size-based broadcast.
    """
    per_day = sum_billing.groupBy("doctor_id", "datetime_id").agg(F.sum("amount").alias("amount"), F.sum("bills").alias("bills"))
    return (
        per_day.join(dim_datetime.select("datetime_id", "year", "month"), "datetime_id")
        .join(dim_doctor.select("doctor_id", "specialty"), "doctor_id")
        .groupBy("year", "month", "specialty")
        .agg(F.sum("amount").cast("decimal(20,2)").alias("total_billing"), F.sum("bills").alias("bill_count"))
        .orderBy("year", "month", F.asc_nulls_first("specialty"))
    )
