import datetime as dt

from pyspark.sql import functions as F

from starforge.operators.cleanse import keep_first, reject
from starforge.plans import staging as S

AS_OF = dt.datetime(2025, 3, 15, 12)


def test_reject_keeps_false_and_null(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, -1)], "id int, v int")
    assert sorted(r.id for r in reject(df, F.col("v") < 0).collect()) == [1, 2]


def test_keep_first_keeps_earliest_and_every_null_key_row(spark):
    df = spark.createDataFrame(
        [(1, "a", "X", "p1"), (2, "a", "X", "p2"), (3, "b", None, "p"), (4, "b", None, "p"), (5, "a", "Y", "p")],
        "src_ord long, fullname string, specialty string, phone string",
    )
    assert sorted(r.src_ord for r in keep_first(df, ["fullname", "specialty"], "src_ord").collect()) == [1, 3, 4, 5]


def _doctors(spark, rows):
    return spark.createDataFrame(rows, "doctorid long, fullname string, specialty string, phone string, email string")


def test_cleanse_doctors_keeps_null_specialty_drops_unlisted_and_empty(spark):
    docs = _doctors(spark, [
        (1, "a", "Cardiology", "1", "e"), (2, "b", "Oncology", "1", "e"), (3, "c", None, "1", "e"),
        (4, "d", "", "1", "e"), (5, "e", "cardiology", "1", "e"), (6, "f", "Cardiology", None, "e"),
    ])
    allowed = spark.createDataFrame([("Cardiology",)], "specialty string")
    out = S.cleanse_doctors(S.stage_doctors(docs, AS_OF), allowed)
    assert sorted(r.src_ord for r in out.collect()) == [1, 3]


def test_cleanse_billing_cutoff_is_a_timestamp(spark):
    bills = spark.createDataFrame(
        [(1, dt.date(2024, 3, 15), 1.0), (2, dt.date(2024, 3, 16), 1.0), (3, None, 1.0),
         (4, dt.date(2025, 1, 1), -0.01), (5, dt.date(2025, 1, 1), 0.0), (6, dt.date(2025, 1, 1), None)],
        "billid long, billingdate date, amount double",
    ).select("billid", F.lit("p").alias("patientfullname"), F.lit(None).cast("date").alias("patientbirthdate"),
             F.lit("d").alias("doctorfullname"), F.lit(None).cast("date").alias("appointmentdate"),
             F.col("amount").cast("decimal(10,2)").alias("amount"), "billingdate", F.lit("Paid").alias("status"))
    out = S.cleanse_billing(S.stage_billing(bills, AS_OF), AS_OF)
    assert sorted(r.src_ord for r in out.collect()) == [2, 3, 5, 6]
    midnight = dt.datetime(2025, 3, 15)
    kept = S.cleanse_billing(S.stage_billing(bills, midnight), midnight)
    assert 1 in [r.src_ord for r in kept.collect()]


def test_cleanse_patients(spark):
    pats = spark.createDataFrame(
        [(1, "a", dt.date(2000, 1, 1)), (2, None, dt.date(2000, 1, 1)), (3, "c", None),
         (4, "d", dt.date(2025, 3, 15)), (5, "e", dt.date(2025, 3, 16)), (6, "", dt.date(2000, 1, 1))],
        "patientid long, fullname string, birthdate date",
    ).select("*", *[F.lit(None).cast("string").alias(c) for c in ("gender", "phone", "email", "address")])
    out = S.cleanse_patients(S.stage_patients(pats, AS_OF), AS_OF)
    assert sorted(r.src_ord for r in out.collect()) == [1, 4, 6]
