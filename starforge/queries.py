"""Ready-to-run jobs over a folder of operational tables (``<dir>/<table>.parquet``).

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
write (refreshes, loads) work in a fresh folder under ``spark.checkpoint.dir``.
All use the clock ``as_of`` = 2026-06-15 12:00:00 UTC unless given another.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.columns import row_digest
from starforge.operators.keys import max_key
from starforge.plans import care, clinical, money, patients, quality, reports
from starforge.plans import staging as S
from starforge.plans import warehouse as W
from starforge.plans.refresh import RefreshResult, read_sources, refresh_warehouse
from starforge.plans.schema import OPERATIONAL, WAREHOUSE, WAREHOUSE_TABLES
from starforge.session import DEFAULT_AS_OF, empty_table, new_job_dir
from starforge.sources.tables import Warehouse

AS_OF = DEFAULT_AS_OF
NEXT_DAY = DEFAULT_AS_OF + dt.timedelta(days=1)
SCORED_SINCE = dt.date(2026, 3, 15)  # three months before the clock


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fresh_refresh(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                  report_staging: bool = False) -> RefreshResult:
    """One refresh from the operational tables into a new, empty warehouse."""
    wh = Warehouse(spark, new_job_dir(spark, "warehouse"))
    return refresh_warehouse(spark, read_sources(spark, data_dir), wh, as_of, report_staging=report_staging)


def _counts_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# -- staging ------------------------------------------------------------------

def stage_doctors(spark, data_dir):
    return S.stage_doctors(_table(spark, data_dir, "doctors"), AS_OF)


def stage_patients(spark, data_dir):
    return S.stage_patients(_table(spark, data_dir, "patients"), AS_OF)


def stage_billing(spark, data_dir):
    return S.stage_billing(_table(spark, data_dir, "billing"), AS_OF)


def stage_appointments(spark, data_dir):
    return S.stage_appointments(_table(spark, data_dir, "appointments"), AS_OF)


def stage_insurance(spark, data_dir):
    return S.stage_insurance(_table(spark, data_dir, "insurancedetails"), AS_OF)


def stage_feedback(spark, data_dir):
    return S.stage_feedback(_table(spark, data_dir, "appointmentfeedback"), AS_OF)


# -- cleansing ----------------------------------------------------------------

def seeded_allow_list(spark, data_dir) -> DataFrame:
    stored = _table(spark, data_dir, "allowed_specialties").select("specialty")
    return stored.unionByName(S.seed_allow_list(stored))


def cleanse_doctors(spark, data_dir):
    stg = S.stage_doctors(_table(spark, data_dir, "doctors"), AS_OF)
    out = S.cleanse_doctors(stg, seeded_allow_list(spark, data_dir))
    return out.select("src_ord", "fullname", "specialty", "phone", "email", "effective_date")


def dedup_doctors(spark, data_dir):
    return S.dedup_doctors(cleanse_doctors(spark, data_dir))


def cleanse_patients(spark, data_dir):
    stg = S.stage_patients(_table(spark, data_dir, "patients"), AS_OF)
    return S.cleanse_patients(stg, AS_OF).drop("last_modified")


def cleanse_billing(spark, data_dir):
    stg = S.stage_billing(_table(spark, data_dir, "billing"), AS_OF)
    return S.cleanse_billing(stg, AS_OF).drop("appointment_id", "last_modified")


# -- allow-list ---------------------------------------------------------------

def seed_allow_list(spark, data_dir):
    """Seed the allow-list and write it as a table; return the stored list."""
    path = new_job_dir(spark, "allowed_specialties")
    seeded_allow_list(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -- warehouse ----------------------------------------------------------------
# ``*_view`` functions read one finished refresh; the (spark, data_dir) jobs run
# a refresh into a new warehouse first.

DIM_DOCTOR_COLUMNS = [
    "doctor_id", "src_ord", "fullname", "specialty", "phone", "email",
    "effective_date", "expiration_date", "iscurrent",
]


def dim_specialty_view(r: RefreshResult) -> DataFrame:
    return r.table("dim_specialty").select("specialty_id", "specialty")


def dim_doctor_view(r: RefreshResult) -> DataFrame:
    return r.table("dim_doctor").select(*DIM_DOCTOR_COLUMNS)


def dim_patient_view(r: RefreshResult) -> DataFrame:
    return r.table("dim_patient")


def dim_insurance_view(r: RefreshResult) -> DataFrame:
    return r.table("dim_insurance").select(
        "insurance_id", "src_ord", "patient_src", "provider", "policy_number", "expiration_date"
    )


def dim_datetime_view(r: RefreshResult) -> DataFrame:
    return r.table("dim_datetime")


def dim_appointment_view(r: RefreshResult) -> DataFrame:
    return r.table("dim_appointment").select(
        "appointment_id", "appointment_src", "patient_src", "doctor_src", "reason", "status", "appointment_date"
    )


def cleansed_bills(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return S.cleanse_billing(S.stage_billing(_table(spark, data_dir, "billing"), as_of), as_of)


def backfill_view(r: RefreshResult, bills: DataFrame) -> DataFrame:
    matched = W.appointment_matches(
        bills, r.table("dim_appointment"), r.table("dim_patient"), W.current_doctors(r.table("dim_doctor"))
    )
    return matched.select("src_ord", "match_count", "appointment_src")


def fact_billing_view(r: RefreshResult) -> DataFrame:
    return r.table("fact_billing").select(
        "billing_id", "billing_src", "patient_src", "doctor_src", "amount", "billing_date", "status",
        "billing_datetime", "appointment_src",
    )


def fact_satisfaction_view(r: RefreshResult) -> DataFrame:
    return r.table("fact_satisfaction").select(
        "satisfaction_id", "feedback_src", "patient_src", "doctor_src", "appointment_src", "rating", "comments",
        "feedback_date", "feedback_datetime",
    )


def row_counts_view(r: RefreshResult) -> DataFrame:
    return _counts_frame(r.warehouse.spark, r.row_counts(), "table_name string, row_count bigint")


def billing_by_doctor_view(r: RefreshResult, as_of: dt.datetime = AS_OF) -> DataFrame:
    return reports.billing_by_doctor(r.table("sum_billing"), r.table("dim_doctor"), r.table("dim_datetime"), as_of)


def monthly_billing_by_specialty_view(r: RefreshResult) -> DataFrame:
    return reports.monthly_billing_by_specialty(r.table("sum_billing"), r.table("dim_doctor"), r.table("dim_datetime"))


def rating_by_specialty_view(r: RefreshResult) -> DataFrame:
    return reports.rating_by_specialty(r.table("sum_rating"), r.table("dim_doctor"), r.table("dim_specialty"))


def orphan_view(r: RefreshResult, spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_source_rows(
        _table(spark, data_dir, "appointments"),
        cleansed_bills(spark, data_dir),
        _table(spark, data_dir, "appointmentfeedback"),
        r.table("dim_patient"),
        r.table("dim_doctor"),
        r.table("dim_datetime"),
    )


def multi_current_view(r: RefreshResult) -> DataFrame:
    return quality.multi_current_doctors(r.table("dim_doctor"))


def fanout_view(r: RefreshResult) -> DataFrame:
    return quality.fact_fanout(r.table("fact_billing"), r.table("fact_satisfaction"))


def dim_specialty(spark, data_dir):
    return dim_specialty_view(fresh_refresh(spark, data_dir))


def dim_doctor_scd2(spark, data_dir):
    return dim_doctor_view(fresh_refresh(spark, data_dir))


def dim_patient(spark, data_dir):
    return dim_patient_view(fresh_refresh(spark, data_dir))


def dim_insurance(spark, data_dir):
    return dim_insurance_view(fresh_refresh(spark, data_dir))


def dim_datetime(spark, data_dir):
    return dim_datetime_view(fresh_refresh(spark, data_dir))


def dim_appointment(spark, data_dir):
    return dim_appointment_view(fresh_refresh(spark, data_dir))


def billing_appointment_backfill(spark, data_dir):
    return backfill_view(fresh_refresh(spark, data_dir), cleansed_bills(spark, data_dir))


def fact_billing(spark, data_dir):
    return fact_billing_view(fresh_refresh(spark, data_dir))


def fact_satisfaction(spark, data_dir):
    return fact_satisfaction_view(fresh_refresh(spark, data_dir))


def warehouse_refresh(spark, data_dir):
    return row_counts_view(fresh_refresh(spark, data_dir))


def staging_reset(spark, data_dir):
    r = fresh_refresh(spark, data_dir, report_staging=True)
    return _counts_frame(spark, r.staging_report, "staging_table string, rows_before bigint, rows_after bigint")


def orphan_source_rows(spark, data_dir):
    return orphan_view(fresh_refresh(spark, data_dir), spark, data_dir)


def multi_current_doctors(spark, data_dir):
    return multi_current_view(fresh_refresh(spark, data_dir))


def fact_fanout(spark, data_dir):
    return fanout_view(fresh_refresh(spark, data_dir))


def cleansing_rejects(spark, data_dir):
    """Rejected staged rows with reasons, written to a quarantine table."""
    rejects = quality.cleansing_rejects(
        _table(spark, data_dir, "doctors"),
        _table(spark, data_dir, "patients"),
        _table(spark, data_dir, "billing"),
        seeded_allow_list(spark, data_dir),
        AS_OF,
    )
    path = new_job_dir(spark, "quarantine")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_load_keys(spark, data_dir):
    return quality.duplicate_load_keys(
        {t: _table(spark, data_dir, t) for t in OPERATIONAL}, OPERATIONAL
    )


def load_validation(spark, data_dir):
    return quality.length_violations({t: _table(spark, data_dir, t) for t in OPERATIONAL}, OPERATIONAL)


# -- two runs -----------------------------------------------------------------

def warehouse_refresh_rerun(spark, data_dir):
    """Refresh twice from the same source, a day apart, into one warehouse."""
    wh = Warehouse(spark, new_job_dir(spark, "warehouse"))
    first = refresh_warehouse(spark, read_sources(spark, data_dir), wh, AS_OF).row_counts()
    second = refresh_warehouse(spark, read_sources(spark, data_dir), wh, NEXT_DAY).row_counts()
    rows = [(t, a, b) for (t, a), (_, b) in zip(first, second)]
    return _counts_frame(spark, rows, "table_name string, rows_after_first bigint, rows_after_second bigint")


def refresh_undo(spark, data_dir):
    """Refresh twice by mistake, undo the second run, and compare every table with what the first run left."""

    def contents(r: RefreshResult) -> dict[str, tuple]:
        rows = {t: r.table(t) for t in WAREHOUSE_TABLES}
        return {t: df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first() for t, df in rows.items()}

    wh = Warehouse(spark, new_job_dir(spark, "warehouse"))
    first = contents(refresh_warehouse(spark, read_sources(spark, data_dir), wh, AS_OF))
    twice = refresh_warehouse(spark, read_sources(spark, data_dir), wh, NEXT_DAY)
    before = dict(twice.row_counts())
    wh.undo(twice.run_id, NEXT_DAY)
    after = contents(twice)
    rows = [(t, before[t], after[t][0], after[t] == first[t]) for t in WAREHOUSE_TABLES]
    return _counts_frame(spark, rows, "table_name string, rows_before bigint, rows_after bigint, restored boolean")


def dim_doctor_rerun(spark, data_dir):
    """Merge the same deduplicated doctors twice, a day apart, into one history.
    Each run's snapshot is written and read back before the next merge."""
    doctors = _table(spark, data_dir, "doctors")
    allowed = seeded_allow_list(spark, data_dir)
    dim = empty_table(spark, WAREHOUSE["dim_doctor"])
    path = new_job_dir(spark, "dim_doctor")
    for n, as_of in ((1, AS_OF), (2, NEXT_DAY)):
        stg = S.dedup_doctors(S.cleanse_doctors(S.stage_doctors(doctors, as_of), allowed))
        merged = W.merge_doctors(dim, stg, as_of, max_key(dim, "doctor_id"), str(n))
        merged.write.mode("overwrite").parquet(f"{path}/run={n}")
        dim = spark.read.schema(WAREHOUSE["dim_doctor"]).parquet(f"{path}/run={n}")
    return dim.select(F.col("created_run").cast("int").alias("run"), *DIM_DOCTOR_COLUMNS)


# -- reports ------------------------------------------------------------------

def top_patients(spark, data_dir):
    return reports.top_patients(_table(spark, data_dir, "appointments"), AS_OF)


def approx_top_patients(spark, data_dir):
    return reports.approx_top_patients(_table(spark, data_dir, "appointments"), AS_OF)


def upcoming_appointments(spark, data_dir):
    return reports.upcoming_appointments(
        _table(spark, data_dir, "appointments"), _table(spark, data_dir, "doctors"), AS_OF
    )


def billing_by_doctor(spark, data_dir):
    return billing_by_doctor_view(fresh_refresh(spark, data_dir))


def billing_report_from_source(spark, data_dir):
    """Refresh an empty warehouse, then report this year's billing per doctor."""
    return billing_by_doctor(spark, data_dir)


def rating_by_specialty(spark, data_dir):
    return rating_by_specialty_view(fresh_refresh(spark, data_dir))


def monthly_billing_by_specialty(spark, data_dir):
    return monthly_billing_by_specialty_view(fresh_refresh(spark, data_dir))



# -- bills across source, history and warehouse --------------------------------

def bill_coverage(spark, data_dir):
    """Which insurance policies cover each bill, and which bills none covers."""
    return money.bill_coverage(_table(spark, data_dir, "billing"), _table(spark, data_dir, "insurancedetails"))


def facts_by_event_version(spark, data_dir):
    """Facts beside the doctor version valid on their date and the current one."""
    tables = [_table(spark, data_dir, t) for t in ("doctorhistory", "patients", "billing", "appointmentfeedback")]
    return money.facts_by_event_version(*tables, AS_OF)


def reconciliation_view(r: RefreshResult, spark: SparkSession, data_dir: str) -> DataFrame:
    return money.billing_reconciliation(_table(spark, data_dir, "billing"), r.table("fact_billing"), AS_OF)


def billing_reconciliation(spark, data_dir):
    """Billed money per month, from the source to the facts of a fresh refresh."""
    return reconciliation_view(fresh_refresh(spark, data_dir), spark, data_dir)


# -- patients and consultations --------------------------------------------------

def clinical_refresh(spark, data_dir):
    """Medical records and prescriptions as facts of a freshly refreshed warehouse."""
    wh = fresh_refresh(spark, data_dir).warehouse
    source = {t: _table(spark, data_dir, t) for t in ("medicalrecords", "prescriptions")}
    clinical.refresh_clinical(source, wh, AS_OF)
    return clinical.clinical_facts(wh)


def research_extract(spark, data_dir, secret: bytes | None = None):
    """De-identified medical records. Without a ``secret`` a random one is used and
    forgotten, so the pseudonyms link nothing beyond this extract."""
    records, prescriptions = (_table(spark, data_dir, t) for t in ("medicalrecords", "prescriptions"))
    return clinical.research_extract(records, prescriptions, secret or secrets.token_bytes(32))


def patient_charts(spark, data_dir):
    """Everything stored about each patient, in one row."""
    return patients.patient_charts({t: _table(spark, data_dir, t) for t in OPERATIONAL})


def patient_identities(spark, data_dir):
    """Which patient registrations belong to one person."""
    return patients.patient_identities(_table(spark, data_dir, "patients"), new_job_dir(spark, "identities"))


def no_show_risk(spark, data_dir):
    """Chance of a missed visit for appointments of the last three months and to come."""
    return patients.no_show_risk(_table(spark, data_dir, "appointments"), SCORED_SINCE)


def care_episodes(spark, data_dir):
    """Each patient's courses of treatment: how long, how much care, and what was billed."""
    return care.care_episodes({t: _table(spark, data_dir, t) for _, t, _ in care.CARE})


def referral_paths(spark, data_dir):
    """Which doctors share patients, and where referrals lead."""
    return care.referral_paths(_table(spark, data_dir, "appointments"), _table(spark, data_dir, "medicalrecords"))


# -- files and appends --------------------------------------------------------

def _roundtrip_equal(table: DataFrame, back: DataFrame, spec) -> bool:
    """True when ``back`` (with ``src_line``) holds the table's rows in serial order."""
    from starforge.operators.keys import assign_keys

    values = row_digest([c.name for c in spec.file_columns])
    ranked = assign_keys(table.select(spec.serial, values.alias("stored")), "src_line", order_by=[spec.serial])
    joined = ranked.join(back.select("src_line", values.alias("read")), "src_line", "full_outer")
    return joined.where(~F.col("stored").eqNullSafe(F.col("read"))).limit(1).count() == 0


def csv_export(spark, data_dir):
    """Write each operational table as one headed CSV file and check
    that it reads back to the same rows in the same order."""
    from starforge.plans.operational import export_tables
    from starforge.sources.csv import read_csv

    tables = {t: _table(spark, data_dir, t) for t in OPERATIONAL}
    paths = export_tables(tables, new_job_dir(spark, "csv"))
    rows = []
    for name, df in tables.items():
        spec = OPERATIONAL[name]
        back = read_csv(spark, paths[name], spec)
        rows.append((name, df.count(), _roundtrip_equal(df, back, spec)))
    return _counts_frame(spark, rows, "table_name string, rows_written bigint, roundtrip_equal boolean")


def typed_append(spark, data_dir):
    """Append the bills to a new typed billing table (created on first write)."""
    from starforge.plans.operational import append_rows, read_stored

    spec = OPERATIONAL["billing"]
    path = f"{new_job_dir(spark, 'typed')}/billing"
    append_rows(_table(spark, data_dir, "billing").orderBy(spec.serial), path, spec)
    return read_stored(spark, path, spec)


# -- synthetic data -----------------------------------------------------------

SEED = 7


def _count(spark, data_dir, name) -> int:
    return _table(spark, data_dir, name).count()


def generate_entities(spark, data_dir):
    """Stand-in doctors and patients, as many as the given tables hold."""
    from starforge.plans import synthetic

    return synthetic.generate_entities(
        spark, _count(spark, data_dir, "doctors"), _count(spark, data_dir, "patients"), SEED, AS_OF
    )


def generate_encounters(spark, data_dir):
    """Stand-in appointments and records drawing the given doctors and patients."""
    from starforge.plans import synthetic

    doctors, patients = _table(spark, data_dir, "doctors"), _table(spark, data_dir, "patients")
    cols = ["kind", "row_no", "doctor_src", "patient_src", "doctorfullname", "patientfullname",
            "patientbirthdate", "event_date"]
    appts = synthetic.generate_visits(spark, _count(spark, data_dir, "appointments"), doctors, "doctorid",
                                      patients, "patientid", SEED, AS_OF, "appointment")
    recs = synthetic.generate_visits(spark, _count(spark, data_dir, "medicalrecords"), doctors, "doctorid",
                                     patients, "patientid", SEED, AS_OF, "record")
    return appts.select(*cols).unionByName(recs.select(*cols))


def generate_dependents(spark, data_dir):
    """Stand-in bills, feedback, prescriptions and policies drawing given parents."""
    from starforge.plans import synthetic

    appts = _table(spark, data_dir, "appointments")
    null_date = F.lit(None).cast("date")

    def shape(df, kind, date_col, amount=None, rating=None, policy=None):
        return df.select(
            F.lit(kind).alias("kind"), "row_no", "parent_src",
            (F.col(date_col) if date_col else null_date).alias("inherited_date"),
            (F.col(amount) if amount else F.lit(None).cast("decimal(10,2)")).alias("amount"),
            (F.col(rating) if rating else F.lit(None).cast("int")).alias("rating"),
            (F.col(policy) if policy else F.lit(None).cast("string")).alias("policy_number"),
        )

    bills = synthetic.generate_bills(spark, _count(spark, data_dir, "billing"), appts, "appointmentid", SEED, AS_OF)
    fb = synthetic.generate_feedback(spark, _count(spark, data_dir, "appointmentfeedback"), appts, "appointmentid",
                                     SEED, AS_OF)
    rx = synthetic.generate_prescriptions(spark, _count(spark, data_dir, "prescriptions"),
                                          _table(spark, data_dir, "medicalrecords"), "recordid", SEED)
    pol = synthetic.generate_policies(spark, _count(spark, data_dir, "insurancedetails"),
                                      _table(spark, data_dir, "patients"), "patientid", SEED, AS_OF)
    return (
        shape(bills, "bill", "appointmentdate", amount="amount")
        .unionByName(shape(fb, "feedback", "appointmentdate", rating="rating"))
        .unionByName(shape(rx, "prescription", "recorddate"))
        .unionByName(shape(pol, "policy", None, policy="policynumber"))
    )


def synthetic_hospital_data(spark, data_dir):
    """Generate all eight tables at the given tables' sizes, write them as
    landing CSV files, and count rows and orphans."""
    from starforge.plans import synthetic
    from starforge.plans.operational import export_tables

    counts = {t: _count(spark, data_dir, t) for t in OPERATIONAL}
    path = new_job_dir(spark, "synthetic")
    stored = synthetic.generate_hospital(spark, counts, SEED, AS_OF, f"{path}/tables")
    export_tables(stored, f"{path}/csv")
    rows = [(t, stored[t].count(), synthetic.orphan_rows(stored, t).count()) for t in OPERATIONAL]
    return _counts_frame(spark, rows, "table_name string, row_count bigint, orphan_rows bigint")
