import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.plans.operational import export_tables, load_operational, load_table
from starforge.plans.schema import OPERATIONAL
from starforge.session import shared_dir


def _bills(spark, rows):
    spec = OPERATIONAL["billing"]
    return spark.createDataFrame(rows, spec.schema(with_serial=False)).withColumn(
        "_line", F.monotonically_increasing_id())


def test_repeats_in_one_batch_all_land_and_reload_adds_nothing(spark):
    spec = OPERATIONAL["billing"]
    path = tempfile.mkdtemp(prefix="ops-") + "/billing"
    rows = [("p", dt.date(1990, 1, 1), "d", dt.date(2025, 1, 1), None, None, "Paid")] * 2
    assert load_table(spark, path, _bills(spark, rows), spec, "_line").count() == 2
    assert load_table(spark, path, _bills(spark, rows), spec, "_line").count() == 2


def test_null_key_rows_land_every_time(spark):
    spec = OPERATIONAL["patients"]
    path = tempfile.mkdtemp(prefix="ops-") + "/patients"
    batch = spark.createDataFrame([("p", None, "M", None, None, None)], spec.schema(with_serial=False)).withColumn(
        "_line", F.lit(1))
    assert load_table(spark, path, batch, spec, "_line").count() == 1
    stored = load_table(spark, path, batch, spec, "_line")
    assert sorted(r.patientid for r in stored.collect()) == [1, 2]


def test_numbered_rows_keep_their_numbers_and_later_ones_follow(spark):
    spec = OPERATIONAL["doctors"]
    path = tempfile.mkdtemp(prefix="ops-") + "/doctors"

    def load(*names):
        rows = [(n, None, "1", "e", i) for i, n in enumerate(names, 1)]
        batch = spark.createDataFrame(rows, _with_line(spec))
        return sorted((r.doctorid, r.fullname or "") for r in load_table(spark, path, batch, spec, "_line", numbered=True).collect())

    first = [(1, "a"), (2, "b"), (3, "a")]
    assert load("a", "b", "a") == first
    assert load("b", "c", None, "a", "d") == [*first, (4, "c"), (5, ""), (6, "d")]


def test_over_long_value_appends_nothing(spark):
    spec = OPERATIONAL["doctors"]
    path = tempfile.mkdtemp(prefix="ops-") + "/doctors"
    good = spark.createDataFrame([("a", None, "1", "e")], spec.schema(with_serial=False)).withColumn("_line", F.lit(1))
    load_table(spark, path, good, spec, "_line")
    bad = spark.createDataFrame([("b", None, "1" * 26, "e")], spec.schema(with_serial=False)).withColumn(
        "_line", F.lit(1))
    try:
        load_table(spark, path, bad, spec, "_line")
        raise AssertionError("expected the append to fail")
    except Exception as e:
        assert "phone" in str(e)
    assert spark.read.parquet(path).count() == 1


def test_bad_value_in_a_stored_key_fails_the_whole_file(spark):
    spec, root = OPERATIONAL["doctors"], tempfile.mkdtemp(prefix="ops-")
    # Made-up doctors; the second file repeats one with a phone number that is too long.
    good = spark.createDataFrame([(1, "a", None, "1", "e")], spec.schema())
    export_tables({"doctors": good}, f"{root}/one")
    assert load_operational(spark, f"{root}/one", f"{root}/store", ("doctors",))["doctors"].count() == 1
    bad = spark.createDataFrame([(1, "a", None, "1" * 40, "e"), (2, "b", None, "1", "e")], "doctorid long, fullname string, specialty string, phone string, email string")
    export_tables({"doctors": bad}, f"{root}/two")
    with pytest.raises(Exception, match="phone"):
        load_operational(spark, f"{root}/two", f"{root}/store", ("doctors",))
    assert spark.read.parquet(f"{root}/store/doctors").count() == 1
    shared = shared_dir(spark).removeprefix("file:")
    assert not os.path.isdir(shared) or not [x for x in os.listdir(shared) if x.startswith("landing-")]


@pytest.mark.parametrize("name", ["appointments", "medicalrecords", "prescriptions", "insurancedetails", "appointmentfeedback"])
def test_load_key_decides_what_is_new(spark, name):
    spec, path = OPERATIONAL[name], tempfile.mkdtemp(prefix="ops-") + f"/{name}"
    filled = {"string": "x", "date": dt.date(2025, 1, 1), "int": 3}
    row = {c.name: filled[c.dtype] for c in spec.file_columns}
    last = spec.load_key[-1]
    other = next((c for c in row if c not in spec.load_key), None)
    changed = row | ({other: None} if other else {})

    def load(*rows):
        batch = spark.createDataFrame([(*r.values(), i) for i, r in enumerate(rows)], _with_line(spec))
        return load_table(spark, path, batch, spec, "_line").count()

    assert load(row, row, row | {last: None}) == 3
    assert load(changed) == 3
    assert load(row | {last: None}) == 4


def _with_line(spec):
    return T.StructType([*spec.schema(with_serial=False).fields, T.StructField("_line", T.IntegerType())])
