"""Billing facts appended continuously against the dimensions of the last refresh.

Every micro-batch of bills is staged, cleansed, backfilled against the stored
appointments and keyed exactly as the batch refresh does. Fact ids are
distinct and lie above those of earlier batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.keys import reuse_key_inputs
from starforge.plans import staging as S
from starforge.plans import warehouse as W
from starforge.plans.schema import WAREHOUSE
from starforge.streaming.sink import last_key, read_batches, write_keyed_batch


def bill_facts(bills: DataFrame, dims: dict[str, DataFrame], as_of: dt.datetime, start: int) -> DataFrame:
    """Fact rows of a batch of operational bills."""
    staged = S.cleanse_billing(S.stage_billing(bills, as_of), as_of)
    doctors = W.current_doctors(dims["dim_doctor"])
    billed = W.appointment_matches(staged, dims["dim_appointment"], dims["dim_patient"], doctors)
    return W.new_billing_facts(billed, dims["dim_patient"], doctors, dims["dim_datetime"], start)


def start_fact_billing(bills: DataFrame, dims: dict[str, DataFrame], as_of: dt.datetime, sink_path: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the load; ``dims`` are static DataFrames of the stored dimensions. Appointments that are
    persisted as ``by_visit`` gives them are shuffled once, not for every batch."""
    def load(batch: DataFrame, batch_id: int) -> None:
        start = last_key(batch.sparkSession, sink_path, batch_id)
        with reuse_key_inputs():
            write_keyed_batch(bill_facts(batch, dims, as_of, start), sink_path, batch_id, "billing_id", start)

    writer = bills.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_facts(spark, sink_path: str) -> DataFrame:
    return read_batches(spark, sink_path, WAREHOUSE["fact_billing"]).drop("batch")
