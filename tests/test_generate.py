import datetime as dt

from starforge.plans import synthetic
from starforge.session import new_job_dir
from pyspark.sql import functions as F

AS_OF = dt.datetime(2026, 6, 15, 12)
COUNTS = {"doctors": 20, "patients": 200, "appointments": 600, "medicalrecords": 300, "billing": 900,
          "prescriptions": 300, "insurancedetails": 150, "appointmentfeedback": 250}


def test_children_always_have_a_parent(spark):
    tables = synthetic.generate_hospital(spark, COUNTS, 7, AS_OF, new_job_dir(spark, "made-up"))
    for t, n in COUNTS.items():
        assert tables[t].count() == n
        assert synthetic.orphan_rows(tables, t).count() == 0


def test_same_seed_same_rows_under_any_partitioning(spark):
    a = synthetic.generate_hospital(spark, COUNTS, 7, AS_OF, new_job_dir(spark, "made-up"))["billing"].collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = synthetic.generate_hospital(spark, COUNTS, 7, AS_OF, new_job_dir(spark, "made-up"))["billing"].collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_numbered_parents_are_drawn_as_if_counted(spark):
    visits = synthetic.generate_hospital(spark, COUNTS, 7, AS_OF, new_job_dir(spark, "made-up"))["appointments"]
    drawn = [synthetic.generate_bills(spark, 900, visits, "appointmentid", 7, AS_OF, numbered) for numbered in (False, True)]
    counted, numbered = (sorted(map(tuple, df.collect())) for df in drawn)
    assert counted == numbered


def test_value_domains(spark):
    p = synthetic.generate_patients(spark, 500, 7, AS_OF)
    r = p.agg(F.min("birthdate"), F.max("birthdate")).first()
    assert r[0] > dt.date(1935, 6, 15) and r[1] <= dt.date(2008, 6, 15)
    assert {x.gender for x in p.select("gender").distinct().collect()} <= {"M", "F"}
    assert p.where(F.size(F.split("address", "\n")) != 2).count() == 0
    bills = synthetic.generate_bills(spark, 400, synthetic.as_operational(
        synthetic.generate_visits(spark, 50, synthetic.as_operational(synthetic.generate_doctors(spark, 5, 7), "doctors"),
                                  "doctorid", synthetic.as_operational(p, "patients"), "patientid", 7, AS_OF,
                                  "appointment").withColumnRenamed("event_date", "appointmentdate"), "appointments"),
        "appointmentid", 7, AS_OF)
    r = bills.agg(F.min("amount"), F.max("amount"), F.max("billingdate")).first()
    assert r[0] >= 100 and r[1] <= 500 and r[2] <= AS_OF.date()
