"""Plan shape of the scan-heavy jobs: filters reach the Parquet scan, only the
needed columns are read, grouped counts combine before their shuffle, and the
first-row deduplication does not sort whole keys."""

import contextlib
import io
import os
import re
import tempfile

import pytest

from starforge import queries as Q
from starforge.operators.load import unseen_rows
from starforge.plans import staging as S
from starforge.plans import synthetic
from starforge.plans import warehouse as W
from starforge.plans.schema import OPERATIONAL, WAREHOUSE
from starforge.sources.csv import read_csv, write_csv
from starforge.sources.tables import Warehouse


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _scan_lines(plan: str, prefix: str) -> list[str]:
    return [line for line in plan.splitlines() if line.startswith(prefix)]


def test_bill_cleansing_is_pushed_into_the_scan(spark, sf_small):
    plan = _plan(Q.cleanse_billing(spark, sf_small))
    pushed = " ".join(_scan_lines(plan, "PushedFilters"))
    assert "GreaterThan(billingdate" in pushed
    assert "GreaterThanOrEqual(amount" in pushed


def test_doctors_are_not_shuffled_by_specialty(spark, sf_small):
    plan = _plan(Q.cleanse_doctors(spark, sf_small))
    assert "BroadcastHashJoin LeftOuter BuildRight" in plan


def test_doctor_null_checks_are_pushed_into_the_scan(spark, sf_small):
    plan = _plan(Q.cleanse_doctors(spark, sf_small))
    pushed = " ".join(_scan_lines(plan, "PushedFilters"))
    for col in ("fullname", "phone", "email"):
        assert f"IsNotNull({col})" in pushed


def test_top_patients_reads_two_columns_and_counts_before_the_shuffle(spark, sf_small):
    plan = _plan(Q.top_patients(spark, sf_small))
    assert _scan_lines(plan, "ReadSchema") == ["ReadSchema: struct<patientfullname:string,appointmentdate:date>"]
    assert "GreaterThanOrEqual(appointmentdate" in " ".join(_scan_lines(plan, "PushedFilters"))
    tree = plan.split("\n\n")[0]
    assert tree.index("Exchange") < tree.rindex("HashAggregate")
    assert "TakeOrderedAndProject" in plan


def test_first_row_per_name_uses_an_aggregate_not_a_window(spark, sf_small):
    plan = _plan(Q.dedup_doctors(spark, sf_small))
    tree = plan.split("\n\n")[0]
    assert "Window" not in tree
    assert "LeftSemi" in tree


@pytest.fixture
def no_small_tables(spark):
    """Plans as for tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_csv_lines_are_not_shuffled_to_number_their_records(spark, no_small_tables):
    spec = OPERATIONAL["doctors"]
    path = tempfile.mkdtemp(prefix="csv-") + "/doctors.csv"
    write_csv(spark.createDataFrame([(1, "a", None, "1", "e")], spec.schema()), path, ["doctorid"], [c.name for c in spec.file_columns])
    plan = _plan(read_csv(spark, path, spec))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_loads_compare_digests_of_keys(spark, no_small_tables):
    spec = OPERATIONAL["billing"]
    bills = spark.createDataFrame([], spec.schema())
    plan = _plan(unseen_rows(bills, bills, list(spec.load_key)))
    assert "hashpartitioning(_key" in plan and "hashpartitioning(patientfullname" not in plan


def test_bills_are_shuffled_by_patient_only(spark, no_small_tables):
    bills = S.stage_billing(spark.createDataFrame([(1, "p", None, "d", None, None, None, "Paid")], OPERATIONAL["billing"].schema()), Q.AS_OF)
    stored = tempfile.mkdtemp(prefix="dimensions-")
    dims = {}
    for table in ("dim_appointment", "dim_patient", "dim_doctor", "dim_datetime"):
        spark.createDataFrame([], WAREHOUSE[table]).write.parquet(f"{stored}/{table}")
        dims[table] = spark.read.schema(WAREHOUSE[table]).parquet(f"{stored}/{table}")
    billed = W.appointment_matches(bills, dims["dim_appointment"], dims["dim_patient"], dims["dim_doctor"])
    facts = billed.join(W.patients_by_name_and_birth(dims["dim_patient"], "patient_fullname", "patient_birthdate"),
                        ["patient_fullname", "patient_birthdate"])
    keys = [re.sub(r"#\d+L?", "", k) for k in re.findall(r"hashpartitioning\((patient_fullname.*?), \d+\)", _plan(facts))]
    # The bills, their distinct keys, the appointments found, and the patients of both lookups.
    assert keys == ["patient_fullname, patient_birthdate"] * 5


def _moved(df) -> list[str]:
    """What the plan says of each shuffle, the columns that it moves included."""
    return [part for part in _plan(df).split("\n\n") if re.match(r"\s*\(\d+\) Exchange", part)]


def test_bills_and_feedback_share_one_shuffle_of_appointments(spark, no_small_tables):
    stored = tempfile.mkdtemp(prefix="dimensions-")
    dims = {}
    for table in ("dim_appointment", "dim_patient", "dim_doctor", "dim_datetime"):
        spark.createDataFrame([], WAREHOUSE[table]).write.parquet(f"{stored}/{table}")
        dims[table] = spark.read.schema(WAREHOUSE[table]).parquet(f"{stored}/{table}")
    feedback = S.stage_feedback(spark.createDataFrame([(1, "p", "d", None, 5, "c", None)], OPERATIONAL["appointmentfeedback"].schema()), Q.AS_OF)
    visits = W.by_visit(dims["dim_appointment"]).persist()
    visits.count()
    facts = W.new_satisfaction_facts(feedback, dims["dim_patient"], dims["dim_doctor"], dims["dim_datetime"], visits, 0)
    moved = [part for part in _moved(facts) if "hashpartitioning(patient_id" in part]
    visits.unpersist()
    # Feedback is moved to the appointments, which only the shuffle that filled the stored copy moves.
    assert any("comments" in part for part in moved)
    assert all("REPARTITION" in part for part in moved if "appointment_src" in part)


def test_generated_text_is_not_shuffled(spark, no_small_tables):
    appointments = spark.createDataFrame([(1, "d", "p", None, None, "r", "s")], OPERATIONAL["appointments"].schema())
    feedback = synthetic.generate_feedback(spark, 5, appointments, "appointmentid", 7, Q.AS_OF, numbered=True)
    moved = _moved(feedback)
    # The numbers drawn and the appointments, which aren't numbered again.
    assert len(moved) == 2 and not any("comments" in part for part in moved)


def test_warehouse_files_are_compressed_with_zstd(spark):
    root = tempfile.mkdtemp(prefix="warehouse-")
    wh = Warehouse(spark, root)
    wh.write("dim_specialty", "1", spark.createDataFrame([(1, "Neurology")], WAREHOUSE["dim_specialty"]), Q.AS_OF)
    files = [f for f in os.listdir(f"{root}/dim_specialty/run=1") if f.endswith(".parquet")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
