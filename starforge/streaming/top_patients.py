"""Top-patients report kept current over a stream of appointments.

Per-name counts live in the streaming aggregation state (checkpointed, so a
restart neither loses nor double counts rows). No watermark is set: a row dated
months before its neighbours still counts. Each trigger writes the current top
``k`` (complete output mode, sorted and limited over the state).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.plans.reports import three_months_before


def top_patients_stream(appointments: DataFrame, as_of: dt.datetime, months: int = 3, k: int = 5) -> DataFrame:
    """The streaming top-k plan over a streaming appointments DataFrame."""
    since = three_months_before(as_of, months)
    return (
        appointments.where(F.col("appointmentdate") >= since)
        .groupBy(F.col("patientfullname").alias("patient_name"))
        .agg(F.count(F.lit(1)).alias("total_appointments"))
        .orderBy(F.desc("total_appointments"), F.asc_nulls_first("patient_name"))
        .limit(k)
    )


def start_top_patients(appointments: DataFrame, as_of: dt.datetime, sink_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the report; each trigger overwrites ``sink_path`` with the current top five."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_path)

    writer = (
        top_patients_stream(appointments, as_of)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_report(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).orderBy(F.desc("total_appointments"), F.asc_nulls_first("patient_name"))
