"""Every job with a DuckDB statement, on the small tables and on the odd ones
(NULLs, repeated rows, repeated keys), one refresh per folder."""

import pytest

import compare as C
from starforge import queries as Q
from starforge.plans.reference_sql import OPEN_KEYS, names, reference_sql

VIEWS = {
    "dim_specialty": lambda r, s, d: Q.dim_specialty_view(r),
    "dim_doctor_scd2": lambda r, s, d: Q.dim_doctor_view(r),
    "dim_patient": lambda r, s, d: Q.dim_patient_view(r),
    "dim_insurance": lambda r, s, d: Q.dim_insurance_view(r),
    "dim_datetime": lambda r, s, d: Q.dim_datetime_view(r),
    "dim_appointment": lambda r, s, d: Q.dim_appointment_view(r),
    "billing_appointment_backfill": lambda r, s, d: Q.backfill_view(r, Q.cleansed_bills(s, d)),
    "fact_billing": lambda r, s, d: Q.fact_billing_view(r),
    "fact_satisfaction": lambda r, s, d: Q.fact_satisfaction_view(r),
    "warehouse_refresh": lambda r, s, d: Q.row_counts_view(r),
    "billing_by_doctor": lambda r, s, d: Q.billing_by_doctor_view(r),
    "billing_report_from_source": lambda r, s, d: Q.billing_by_doctor_view(r),
    "rating_by_specialty": lambda r, s, d: Q.rating_by_specialty_view(r),
    "monthly_billing_by_specialty": lambda r, s, d: Q.monthly_billing_by_specialty_view(r),
    "orphan_source_rows": lambda r, s, d: Q.orphan_view(r, s, d),
    "multi_current_doctors": lambda r, s, d: Q.multi_current_view(r),
    "fact_fanout": lambda r, s, d: Q.fanout_view(r),
    "billing_reconciliation": lambda r, s, d: Q.reconciliation_view(r, s, d),
    "staging_reset": lambda r, s, d: s.createDataFrame(
        r.staging_report, "staging_table string, rows_before bigint, rows_after bigint"),
}

_refreshes = {}


def _refresh(spark, data_dir):
    if data_dir not in _refreshes:
        _refreshes[data_dir] = Q.fresh_refresh(spark, data_dir, report_staging=True)
    return _refreshes[data_dir]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_sql(spark, sf_small, odd_dir, folder, name):
    data_dir = sf_small if folder == "small" else odd_dir
    if name in VIEWS:
        df = VIEWS[name](_refresh(spark, data_dir), spark, data_dir)
    else:
        df = getattr(Q, name)(spark, data_dir)
    got = C.rows_of_spark(df)
    want = C.rows_of_duck(C.duck(data_dir), reference_sql(name))
    if name in OPEN_KEYS:
        assert len({r[0] for r in got}) == len(got)
        got, want = [r[1:] for r in got], [r[1:] for r in want]
    assert C.same_rows(got, want), C.diff(got, want)


@pytest.mark.parametrize("name", ["billing_by_doctor", "rating_by_specialty", "upcoming_appointments", "top_patients",
                                  "monthly_billing_by_specialty"])
def test_report_order(spark, sf_small, name):
    df = VIEWS[name](_refresh(spark, sf_small), spark, sf_small) if name in VIEWS else getattr(Q, name)(spark, sf_small)
    got = C.rows_of_spark(df)
    want = C.rows_of_duck(C.duck(sf_small), reference_sql(name))
    assert got == want
