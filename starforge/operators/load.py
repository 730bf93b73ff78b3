"""Incremental, insert-only loads by natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.functions.columns import key_digest
from starforge.operators.keys import assign_keys, max_key, reuse_in_scope


def unseen_rows(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Batch rows whose key no stored row has.

    Keys compare with ``=``: a NULL in any key column matches nothing, so such
    rows always pass. Repeats inside the batch all pass (the comparison is with
    the target as it was before the load).

    Only digests of the keys are compared. Within ``reuse_key_inputs`` the unseen ones are found
    first, so that whole rows need no shuffle where these are few.
    """
    marked = batch.withColumn("_key", key_digest(key))
    known = target.select(key_digest(key).alias("_key"))
    unseen = marked.select("_key").where("_key is not null").distinct().join(known, "_key", "left_anti")
    held = reuse_in_scope(unseen)
    if held.is_cached:
        held.count()
    return marked.where("_key is null").unionByName(marked.join(held, "_key", "left_semi")).drop("_key")


def insert_missing(
    target: DataFrame,
    batch: DataFrame,
    key: list[str],
    serial: str,
    order_by: list[str],
    start: int | None = None,
) -> DataFrame:
    """New rows of an insert-only load, with serial keys continuing after the
    stored maximum in ``order_by`` order. The caller appends them."""
    offset = max_key(target, serial) if start is None else start
    fresh = unseen_rows(target, batch, key)
    return assign_keys(fresh, serial, order_by=order_by, start=offset)


def insert_ignore(target: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows to add so the target holds each key once (``ON CONFLICT DO NOTHING``)."""
    return rows.dropDuplicates(key).join(target.select(*key), on=key, how="left_anti")
