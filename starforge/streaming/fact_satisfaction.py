"""Satisfaction facts appended continuously as feedback arrives, against the
dimensions of the last refresh.

Every micro-batch of feedback is staged and keyed exactly as the batch refresh
does: patient by name, current doctor by name, feedback date and, through the
appointment date, the stored appointment. Fact ids are distinct and lie above those
of earlier batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starforge.plans import staging as S
from starforge.plans import warehouse as W
from starforge.plans.schema import WAREHOUSE
from starforge.streaming.sink import last_key, read_batches, write_keyed_batch


def feedback_facts(feedback: DataFrame, dims: dict[str, DataFrame], as_of: dt.datetime, start: int) -> DataFrame:
    """Fact rows of a batch of operational feedback."""
    staged = S.stage_feedback(feedback, as_of)
    return W.new_satisfaction_facts(
        staged, dims["dim_patient"], W.current_doctors(dims["dim_doctor"]), dims["dim_datetime"],
        dims["dim_appointment"], start,
    )


def start_fact_satisfaction(feedback: DataFrame, dims: dict[str, DataFrame], as_of: dt.datetime, sink_path: str,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the load; ``dims`` are static DataFrames of the stored dimensions. Appointments that are
    persisted as ``by_visit`` gives them are shuffled once, not for every batch."""
    def load(batch: DataFrame, batch_id: int) -> None:
        start = last_key(batch.sparkSession, sink_path, batch_id)
        write_keyed_batch(feedback_facts(batch, dims, as_of, start), sink_path, batch_id, "satisfaction_id", start)

    writer = feedback.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_facts(spark, sink_path: str) -> DataFrame:
    return read_batches(spark, sink_path, WAREHOUSE["fact_satisfaction"]).drop("batch")
