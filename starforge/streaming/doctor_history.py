"""Type 2 doctor history maintained over a stream of doctor registrations.

Each micro-batch is staged and cleansed; a row whose (name, specialty) pair
arrived in an earlier batch, or earlier in the same batch, is dropped (NULL
specialties never are). The rest merge, in arrival order, into the history, which
is stored in parts by name: a batch reads the parts of its own names and rewrites those
that it changes. Every pair that ever arrived has a version in the history, so that also
tells which pairs were seen. A replayed batch overwrites its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.keys import reuse_in_scope, reuse_key_inputs
from starforge.plans import staging as S
from starforge.plans import warehouse as W
from starforge.plans.schema import HISTORY_TABLES, WAREHOUSE
from starforge.sources.history import History


def _history(spark: SparkSession, out_path: str) -> History:
    return History(spark, f"{out_path}/history", WAREHOUSE["dim_doctor"], *HISTORY_TABLES["dim_doctor"])


def merge_batch(doctors: DataFrame, allowed: DataFrame, history: History, before: str | None, as_of: dt.datetime,
                run: str) -> DataFrame:
    """The new state of the parts that this batch changes."""
    staged = reuse_in_scope(S.dedup_doctors(S.cleanse_doctors(S.stage_doctors(doctors, as_of), allowed)))
    seen = history.read(before, history.parts_of(staged)).select("fullname", "specialty").distinct()
    fresh = reuse_in_scope(staged.join(seen, ["fullname", "specialty"], "left_anti"))
    return W.changed_history(history, before, fresh, as_of, history.last_key(before), run)


def start_doctor_history(doctors: DataFrame, allowed: DataFrame, as_of: dt.datetime, out_path: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the merge into the history stored at ``<out>/history``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        history, before = _history(batch.sparkSession, out_path), str(batch_id - 1) if batch_id else None
        with reuse_key_inputs():
            history.write(str(batch_id), before, merge_batch(batch, allowed, history, before, as_of, "stream"))

    writer = doctors.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_history(spark: SparkSession, out_path: str) -> DataFrame:
    """The history after the last finished batch."""
    history = _history(spark, out_path)
    return history.read(history.last_run())
