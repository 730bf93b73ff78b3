"""The warehouse refresh job: operational tables to the next warehouse.

Order of work (each step reads the dimensions as updated by earlier steps):
seed the allow-list; stage and cleanse six sources; deduplicate doctors; extend
the specialty dimension; merge doctors into type 2 history; append patients,
insurance, dates and appointments; backfill bill appointment keys; append
billing and satisfaction facts, with the sums that reports read; publish; clear staging.

Each output is written to the run's own partition of its table and read back,
which both cuts the lineage for the next step and lets a stopped run resume:
completed writes are reused, partial ones rewritten, and nothing becomes
visible until the run publishes after its last write.

Warning: patients, insurance, appointments and facts are appended with no
existence check. Refreshing twice from the same source duplicates patients and
multiplies every fact that looks them up. Pass only new source rows (see
``refresh_incremental``) to avoid that.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.keys import reuse_in_scope, reuse_key_inputs
from starforge.plans import reports
from starforge.plans import warehouse as W
from starforge.plans.schema import OPERATIONAL, WAREHOUSE, WAREHOUSE_TABLES
from starforge.plans.staging import Staging, build_staging, seed_allow_list
from starforge.sources.tables import Warehouse, run_id_for

ID_COLUMNS = {
    "dim_specialty": "specialty_id",
    "dim_doctor": "doctor_id",
    "dim_patient": "patient_id",
    "dim_insurance": "insurance_id",
    "dim_datetime": "datetime_id",
    "dim_appointment": "appointment_id",
    "fact_billing": "billing_id",
    "fact_satisfaction": "satisfaction_id",
}


@dataclass
class RefreshResult:
    run_id: str
    warehouse: Warehouse
    staging_report: list[tuple[str, int, int]] = field(default_factory=list)
    staging: Staging | None = None

    def table(self, name: str) -> DataFrame:
        return self.warehouse.read(name, WAREHOUSE[name])

    def run_rows(self, name: str) -> DataFrame:
        """Rows this run wrote to a table (for dim_doctor, the whole history after it)."""
        return self.warehouse.read_run(name, self.run_id, WAREHOUSE[name])

    def row_counts(self) -> list[tuple[str, int]]:
        return [(t, self.table(t).count()) for t in WAREHOUSE_TABLES]


# Staged tables whose rows may wait, with the source, the table they load and their key there.
WAITING_TABLES = {
    "appointment": ("appointments", "dim_appointment", "appointment_src"),
    "billing": ("billing", "fact_billing", "billing_src"),
    "feedback": ("appointmentfeedback", "fact_satisfaction", "feedback_src"),
}


def waiting_rows_loaded(wh: Warehouse, waited: str, loaded: str) -> DataFrame:
    """For every row that run ``waited`` left waiting, how many rows it gave in run ``loaded``."""
    found = []
    for name, (source, table, key) in WAITING_TABLES.items():
        rows = wh.read_run(f"waiting_{name}", waited, T.StructType([T.StructField("src_ord", T.LongType())]))
        given = wh.read_run(table, loaded, WAREHOUSE[table]).groupBy(F.col(key).alias("src_ord")).agg(F.count("*").alias("n"))
        loads = F.coalesce("n", F.lit(0)).alias("loaded_rows")
        found.append(rows.join(given, "src_ord", "left").select(F.lit(source).alias("source_table"), F.col("src_ord").alias("src_id"), loads))
    return reduce(DataFrame.unionByName, found)


def stored_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.read(t, WAREHOUSE[t]) for t in WAREHOUSE_TABLES}


def refresh_warehouse(
    spark: SparkSession,
    source: dict[str, DataFrame],
    wh: Warehouse,
    as_of: dt.datetime,
    stop_after: str | None = None,
    report_staging: bool = False,
    keep_waiting: bool = False,
) -> RefreshResult:
    """Run (or resume) one refresh at ``as_of`` from ``source`` into ``wh``.

    ``source`` maps the operational table names (and ``allowed_specialties``,
    used to start the allow-list of an empty warehouse) to DataFrames.
    ``stop_after`` ends the run right after writing that table, unpublished,
    as a stopped run would. ``report_staging`` counts staging rows before the
    final reset. With ``keep_waiting``, appointments, bills and feedback whose patient
    or doctor isn't known yet are stored and join the next such run after its
    cleansing, instead of being dropped for good.
    """
    run_id = run_id_for(as_of)
    if wh.is_published(run_id):
        return RefreshResult(run_id, wh)
    done = wh.written_tables(run_id)
    stored = stored_tables(wh)

    def step(table: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if table not in done:
            with reuse_key_inputs():
                wh.write(table, run_id, compute(), as_of, ID_COLUMNS.get(table))
        return wh.read_run(table, run_id, WAREHOUSE[table])

    stopped = False

    def after(table: str) -> bool:
        nonlocal stopped
        stopped = stopped or table == stop_after
        return stopped

    # Allow-list: an empty warehouse starts from the source's stored list.
    allowed_before = stored["allowed_specialties"]
    if not wh.published_runs() and "allowed_specialties" in source:
        bootstrap = source["allowed_specialties"].select("specialty")
        allowed_new = step(
            "allowed_specialties",
            lambda: bootstrap.unionByName(seed_allow_list(bootstrap)),
        )
        allowed = allowed_new
    else:
        allowed_new = step("allowed_specialties", lambda: seed_allow_list(allowed_before))
        allowed = allowed_before.unionByName(allowed_new)
    if after("allowed_specialties"):
        return RefreshResult(run_id, wh)

    stg = build_staging(source, allowed, as_of)
    if keep_waiting:
        for name in WAITING_TABLES:
            staged = getattr(stg, name)
            setattr(stg, name, staged.unionByName(wh.read(f"waiting_{name}", staged.schema, snapshot=True)))
    stg = stg.stored(wh, run_id, as_of)

    step("dim_specialty", lambda: W.new_specialties(stored["dim_specialty"], stg.doctor, wh.last_key("dim_specialty")))
    if after("dim_specialty"):
        return RefreshResult(run_id, wh)

    dim_doctor = step(
        "dim_doctor",
        lambda: W.changed_history(
            wh.history("dim_doctor"), wh.last_run("dim_doctor"), stg.doctor, as_of, wh.last_key("dim_doctor"), run_id
        ),
    )
    if after("dim_doctor"):
        return RefreshResult(run_id, wh)
    doctors = W.current_doctors(dim_doctor)

    patients_new = step("dim_patient", lambda: W.new_patients(stg.patient, wh.last_key("dim_patient")))
    dim_patient = stored["dim_patient"].unionByName(patients_new)
    if after("dim_patient"):
        return RefreshResult(run_id, wh)

    step("dim_insurance", lambda: W.new_insurance(stg.insurance, dim_patient, wh.last_key("dim_insurance")))
    if after("dim_insurance"):
        return RefreshResult(run_id, wh)

    dates_new = step(
        "dim_datetime",
        lambda: W.new_dates(stored["dim_datetime"], stg.appointment, stg.billing, stg.feedback,
                            wh.last_key("dim_datetime")),
    )
    dim_datetime = stored["dim_datetime"].unionByName(dates_new)
    if after("dim_datetime"):
        return RefreshResult(run_id, wh)

    appts_new = step(
        "dim_appointment",
        lambda: W.new_appointments(stg.appointment, dim_patient, doctors, dim_datetime, wh.last_key("dim_appointment")),
    )
    dim_appointment = stored["dim_appointment"].unionByName(appts_new)
    if after("dim_appointment"):
        return RefreshResult(run_id, wh)

    with reuse_key_inputs():
        visits = reuse_in_scope(W.by_visit(dim_appointment))
        bills_new = step(
            "fact_billing",
            lambda: W.new_billing_facts(
                W.appointment_matches(stg.billing, visits, dim_patient, doctors),
                dim_patient, doctors, dim_datetime, wh.last_key("fact_billing"),
            ),
        )
        if after("fact_billing"):
            return RefreshResult(run_id, wh)

        step("sum_billing", lambda: reports.billing_sums(bills_new))

        feedback_new = step(
            "fact_satisfaction",
            lambda: W.new_satisfaction_facts(
                stg.feedback, dim_patient, doctors, dim_datetime, visits, wh.last_key("fact_satisfaction")
            ),
        )
        if after("fact_satisfaction"):
            return RefreshResult(run_id, wh)
        step("sum_rating", lambda: reports.rating_sums(feedback_new))

    if keep_waiting:
        waiting = {f"waiting_{name}": W.unmatched_rows(getattr(stg, name), dim_patient, doctors) for name in WAITING_TABLES}
        wh.write_together(waiting, run_id, as_of)
    wh.publish(run_id, as_of)
    result = RefreshResult(run_id, wh, staging=stg)
    result.staging_report = stg.reset(wh, run_id, count=report_staging)
    return result


def unread_ranges(source: dict[str, DataFrame], wh: Warehouse, run_id: str) -> dict[str, tuple[int, int]]:
    """For each source table with a serial key, the last key read by published runs and the last
    one that this run is to read. An unfinished run keeps the range it started with."""
    since, begun = wh.read_marks(), wh.read_by(run_id)
    ranges = {}
    for table, df in source.items():
        if table in OPERATIONAL:
            low = since.get(table, 0)
            high = begun[table] if begun else df.agg(F.max(OPERATIONAL[table].serial)).first()[0]
            ranges[table] = (low, max(low, high or 0))
    return ranges


def refresh_incremental(spark: SparkSession, source: dict[str, DataFrame], wh: Warehouse, as_of: dt.datetime) -> RefreshResult:
    """Run (or resume) a refresh from the source rows that no earlier incremental one has read.

    The commit log holds the largest serial key read of each source table. Only rows above it are
    read, and the filter reaches the scan. Rows that arrive while the run works are left to the next
    one, and rows whose patient or doctor isn't known yet wait until one brings them. Without new rows nothing is written and the run is not published. Serial keys have to
    be positive and become visible in increasing order. Rows that a plain refresh loaded are not
    marked, so feed a warehouse by one of the two.
    """
    run_id = run_id_for(as_of)
    if wh.is_published(run_id):
        return RefreshResult(run_id, wh)
    ranges = unread_ranges(source, wh, run_id)
    if all(low == high for low, high in ranges.values()) and wh.published_runs():
        return RefreshResult(run_id, wh)
    if not wh.read_by(run_id):
        wh.mark_read(run_id, {table: high for table, (_, high) in ranges.items()}, as_of)
    fresh = dict(source)
    for table, (low, high) in ranges.items():
        serial = F.col(OPERATIONAL[table].serial)
        fresh[table] = source[table].where((serial > low) & (serial <= high))
    return refresh_warehouse(spark, fresh, wh, as_of, keep_waiting=True)


def read_sources(spark: SparkSession, sf_dir: str, tables=None, where: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Operational tables stored as ``<dir>/<table>.parquet``; ``where`` filters
    a table by a SQL predicate (pushed into the scan)."""
    from starforge.plans.schema import REFRESH_SOURCES

    names = tables or REFRESH_SOURCES
    out = {}
    for t in names:
        df = spark.read.parquet(f"{sf_dir}/{t}.parquet")
        if where and t in where:
            df = df.where(F.expr(where[t]))
        out[t] = df
    return out
