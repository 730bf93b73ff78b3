"""Dimension maintenance: append-only value dimensions, a date dimension and
type 2 history."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.columns import as_of_date
from starforge.operators.keys import assign_keys
from starforge.session import stored_once


def extend_dimension(dim: DataFrame, values: DataFrame, key: str, id_col: str, start: int) -> DataFrame:
    """New rows for the distinct ``values`` not yet in ``dim`` (exact match),
    numbered after ``start`` in key order. For dimensions of bounded size only."""
    fresh = values.select(key).distinct().join(dim.select(key), key, "left_anti")
    return assign_keys(fresh, id_col, order_by=[key], start=start, single_bucket=True).select(id_col, key)


def extend_date_dimension(
    dim: DataFrame,
    sources: list[tuple[DataFrame, str]],
    start: int,
    id_col: str = "datetime_id",
) -> DataFrame:
    """New rows of a date dimension from several date columns.

    Each source is one pass; a date gets the number of the first pass that
    holds it, and new ids follow (pass, date). Dates already stored are skipped,
    NULLs never enter. The result is one row per distinct date, a table bounded
    by the calendar span of the data, so it is numbered in one bucket.
    """
    passes = [
        df.select(F.col(c).alias("full_datetime"), F.lit(i).alias("_pass")).where(F.col(c).isNotNull())
        for i, (df, c) in enumerate(sources, start=1)
    ]
    dates = reduce(DataFrame.unionByName, passes)
    firsts = dates.groupBy("full_datetime").agg(F.min("_pass").alias("_pass"))
    fresh = firsts.join(dim.select("full_datetime"), "full_datetime", "left_anti")
    keyed = assign_keys(fresh, id_col, order_by=["_pass", "full_datetime"], start=start, single_bucket=True)
    d = F.col("full_datetime")
    return keyed.select(
        id_col,
        d.alias("full_datetime"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
    )


def _null_safe_changed(cols: list[str], w: Window) -> Column:
    terms = [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in cols]
    return reduce(lambda a, b: a | b, terms) if terms else F.lit(False)


def scd2_merge(
    dim: DataFrame,
    batch: DataFrame,
    key: str,
    tracked: list[str],
    as_of: dt.datetime,
    id_col: str,
    order_col: str,
    start: int,
    nullable: str | None = None,
    new_values: dict[str, Column] | None = None,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Merge ``batch`` into type 2 history ``dim`` and return the whole new dimension.

    The result equals processing the batch one row at a time in ``order_col``
    order, where row r (1) closes every current version of its key with a
    tracked value unequal to r's (a comparison with NULL is never unequal) and
    (2) adds a current version unless a current version equals r in every
    tracked column (NULL equals nothing).

    Without a loop: the current versions of the touched keys (by id) followed by
    the batch (by ``order_col``) form one sequence per key. A change of any
    non-nullable tracked column starts a segment, which closes everything
    before it. Inside a segment a row opens a version when its ``nullable``
    value is NULL or differs from the last non-NULL one before it; the last
    such non-NULL version of the last segment stays current, and so do its
    NULL versions. At most one tracked column may hold NULLs; a NULL in any
    other fails the job. Closings and new versions are dated ``as_of``'s day.
    The sequence is cut into blocks of ``block_rows`` consecutive ids so that
    one very frequent key is spread over many tasks (see ``_version_flags``).

    ``dim`` holds ``id_col, order_col, key, *tracked, effective_date,
    expiration_date, iscurrent`` and any extra columns; ``new_values`` gives
    those extras for new versions. New ids follow ``order_col`` after ``start``.
    """
    today = as_of_date(as_of)
    others = [c for c in tracked if c != nullable]
    extra_cols = [
        c for c in dim.columns
        if c not in {id_col, order_col, key, *tracked, "effective_date", "expiration_date", "iscurrent"}
    ]
    new_values = new_values or {}

    touched = batch.select(key).distinct().withColumn("_touched", F.lit(True))
    marked = dim.join(touched, key, "left").withColumn(
        "_open", F.col("iscurrent") & F.coalesce(F.col("_touched"), F.lit(False))
    ).drop("_touched")
    untouched = marked.filter(~F.col("_open")).drop("_open")
    opened = marked.filter(F.col("_open")).drop("_open")

    def checked(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.raise_error(F.lit(f"scd2_merge: NULL in {c}"))).otherwise(F.col(c))

    stored_seq = opened.select(
        F.lit(0).alias("_grp"), F.col(id_col).alias("_ord"), F.lit(True).alias("_stored"), *dim.columns
    )
    batch_seq = batch.select(
        F.lit(1).alias("_grp"),
        F.col(order_col).cast("long").alias("_ord"),
        F.lit(False).alias("_stored"),
        F.lit(None).cast("long").alias(id_col),
        F.col(order_col).cast("long").alias(order_col),
        F.col(key),
        *[checked(c).alias(c) if c in others else F.col(c) for c in tracked],
        F.lit(None).cast("date").alias("effective_date"),
        F.lit(None).cast("date").alias("expiration_date"),
        F.lit(None).cast("boolean").alias("iscurrent"),
        *[new_values.get(c, F.lit(None)).alias(c) for c in extra_cols],
    )
    seq = stored_seq.unionByName(batch_seq.select(*stored_seq.columns))

    # Closed stored versions and new versions both read one stored evaluation.
    seq = stored_once(_version_flags(seq, key, others, nullable, block_rows), "versions")
    closed_date = F.when(F.col("_current"), F.lit(None).cast("date")).otherwise(today)
    stored_out = seq.filter("_stored").select(
        *[
            closed_date.alias(c) if c == "expiration_date"
            else F.col("_current").alias(c) if c == "iscurrent"
            else F.col(c)
            for c in dim.columns
        ]
    )
    fresh = seq.filter(~F.col("_stored")).drop(id_col)
    fresh = assign_keys(fresh, id_col, order_by=[order_col], start=start)
    new_out = fresh.select(
        *[
            today.alias(c) if c == "effective_date"
            else closed_date.alias(c) if c == "expiration_date"
            else F.col("_current").alias(c) if c == "iscurrent"
            else F.col(c)
            for c in dim.columns
        ]
    )
    return untouched.unionByName(stored_out).unionByName(new_out)


def _version_flags(seq: DataFrame, key: str, others: list[str], nullable: str | None, block_rows: int) -> DataFrame:
    """Add ``_keep`` and ``_current`` to a per-key sequence ordered by
    (``_grp``, ``_ord``), keeping only the rows that are versions.

    The scan is split so that no task holds more than one block of one key:

    1. Inside each (key, block): local segments (a change of the non-nullable
       columns), and the last non-NULL ``nullable`` value before each row in
       its local segment.
    2. Per block, a summary row: first and last values, local segment count
       and the last non-NULL value of its trailing segment.
    3. Over the summaries of a key (one row per block): whether each block
       starts a new segment, global segment offsets, the value carried into
       each block, the last segment and its final non-NULL value ``L``.
    4. Back on the rows: global segment, previous non-NULL value, keep flag.
    5. Per block, then per key over the summaries: the last row of the last
       segment whose value differs from ``L``. A kept version is current when
       it lies in the last segment and is NULL, or holds ``L`` after that row.

    All joins are on (key, block) and all windows over rows are per block, so
    a key holding a large share of the rows is still spread evenly.
    """
    nv = F.col(nullable) if nullable else F.lit("")
    pos = F.struct("_grp", "_ord")
    block = [key, "_grp", "_blk"]
    seq = seq.withColumn("_blk", F.floor(F.col("_ord") / F.lit(block_rows)))

    # 1. local segments inside a block
    in_block = Window.partitionBy(*block).orderBy("_ord")
    first = F.lag("_ord").over(in_block).isNull()
    seq = seq.withColumn(
        "_lstart", F.when(first, 0).when(_null_safe_changed(others, in_block), 1).otherwise(0)
    ).withColumn("_lseg", F.sum("_lstart").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    in_lseg = Window.partitionBy(*block, "_lseg").orderBy("_ord")
    seq = seq.withColumn("_lprev", F.last(nv, ignorenulls=True).over(in_lseg.rowsBetween(Window.unboundedPreceding, -1)))

    # 2. block summaries
    sig = F.struct(*[F.col(c) for c in others]) if others else F.lit(0)
    tail = F.max(F.when(nv.isNotNull(), F.struct(F.col("_lseg").alias("seg"), F.col("_ord").alias("o"), nv.alias("v"))))
    summary = seq.groupBy(*block).agg(
        F.min_by(sig, F.col("_ord")).alias("_firstsig"),
        F.max_by(sig, F.col("_ord")).alias("_lastsig"),
        F.max("_lseg").alias("_nint"),
        tail.alias("_tail"),
    ).withColumn("_tnn", F.when(F.col("_tail.seg") == F.col("_nint"), F.col("_tail.v")))

    # 3. carry state across the blocks of a key
    by_key = Window.partitionBy(key).orderBy("_grp", "_blk")
    whole_key = Window.partitionBy(key)
    prev_sig = F.lag("_lastsig").over(by_key)
    summary = summary.withColumn(
        "_fs", F.when(prev_sig.isNull() | (prev_sig != F.col("_firstsig")), 1).otherwise(0)
    ).withColumn("_reset", ((F.col("_fs") == 1) | (F.col("_nint") > 0)).cast("int"))
    summary = summary.withColumn("_g", F.sum("_reset").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    in_group = Window.partitionBy(key, "_g").orderBy("_grp", "_blk")
    summary = summary.withColumn(
        "_out", F.last("_tnn", ignorenulls=True).over(in_group.rowsBetween(Window.unboundedPreceding, 0))
    )
    segs_before = F.coalesce(
        F.sum(F.col("_fs") + F.col("_nint")).over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    summary = summary.select(
        *block,
        "_fs",
        F.lag("_out").over(by_key).alias("_carry"),
        (segs_before + F.col("_fs")).alias("_segbase"),
        F.last("_out").over(by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_final"),
        (F.col("_fs") + F.col("_nint")).alias("_segs"),
    )
    summary = summary.withColumn("_lastseg", F.sum("_segs").over(whole_key)).drop("_segs")

    # 4. global segment, previous non-NULL value and keep flag per row
    seq = seq.join(summary, block)
    continues = (F.col("_lseg") == 0) & (F.col("_fs") == 0)
    prev_nn = F.when(continues, F.coalesce(F.col("_lprev"), F.col("_carry"))).otherwise(F.col("_lprev"))
    seq = seq.withColumn("_gseg", F.col("_segbase") + F.col("_lseg")).withColumn(
        "_keep", F.col("_stored") | nv.isNull() | prev_nn.isNull() | (nv != prev_nn)
    )
    in_last = F.col("_gseg") == F.col("_lastseg")

    # 5. last row of the last segment holding another value than the final one
    other_val = in_last & nv.isNotNull() & (nv != F.col("_final"))
    blocks_x = seq.groupBy(*block).agg(F.max(F.when(other_val, pos)).alias("_xb"))
    blocks_x = blocks_x.select(*block, F.max("_xb").over(whole_key).alias("_x"))
    seq = seq.join(blocks_x, block).filter("_keep")
    after_x = F.col("_x").isNull() | (pos > F.col("_x"))
    return seq.withColumn("_current", in_last & (nv.isNull() | ((nv == F.col("_final")) & after_x)))
