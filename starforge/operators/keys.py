"""Surrogate keys without a global sort in one task.

``assign_keys`` numbers rows ``start + 1, start + 2, ...`` in a stated total
order. Rows are grouped into order-preserving buckets; a tiny per-bucket count
table gives each bucket its offset (running total), is joined back, and a
``row_number`` inside each bucket finishes the job. The result depends only on
the data and the order, never on partitioning or task count.

``distinct_keys`` is for tables that need distinct keys only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket for integer serial orderings; the offset table has about
# rows / ROWS_PER_BUCKET entries (a million buckets is a few tens of MB).
ROWS_PER_BUCKET = 1 << 20


_reuse: ContextVar[list[DataFrame] | None] = ContextVar("starforge_key_inputs", default=None)


@contextmanager
def reuse_key_inputs() -> Iterator[None]:
    """Within this block ``assign_keys`` persists its input, so the counting
    pass and the numbering pass share one evaluation of it (typically a chain
    of joins) instead of running it twice. Persisted inputs are released when
    the block ends; wrap the action (e.g. the write) that consumes the keys.
    A lost cached block is recomputed from lineage with the same keys, since
    the numbering order is total."""
    token = _reuse.set([])
    try:
        yield
    finally:
        for df in _reuse.get() or []:
            df.unpersist()
        _reuse.reset(token)


def reuse_in_scope(df: DataFrame) -> DataFrame:
    """Persist ``df`` until the enclosing ``reuse_key_inputs`` block ends, so
    several outputs derived from it share one evaluation; outside such a block
    ``df`` is returned as it is."""
    held = _reuse.get()
    if held is None:
        return df
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    held.append(kept)
    return kept


def counted_bucket(df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> Column:
    """Order-preserving bucket of an integer key, of about ``rows_per_bucket`` rows each.

    The buckets are bounded by approximate quantiles of the key, so it doesn't matter how the keys
    are spread: a stray one far from the others shares its bucket with its neighbours."""
    buckets = df.agg(F.count(order_col)).first()[0] // rows_per_bucket + 1
    if buckets == 1:
        return F.lit(0)
    shares = [k / buckets for k in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(order_col, shares, max(10_000, 20 * buckets))).first()[0]
    return _bounds_below(F.col(order_col), sorted(set(bounds)))


def _bounds_below(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` lie below ``value``, found by halving."""
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    known = F.lit(bounds)

    def further(below: Column, step: Column) -> Column:
        return F.when(F.get(known, below + step - 1) < value, below + step).otherwise(below)

    return F.aggregate(F.lit(steps), F.lit(0), further)


def distinct_keys(df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col`` with distinct values above ``start``, as a sequence gives them.

    The values have gaps and no set order, and cost no shuffle or second pass. They are
    drawn when the rows are evaluated, so write the rows once and read them back."""
    return df.withColumn(id_col, F.lit(start + 1) + F.monotonically_increasing_id())


def assign_keys(
    df: DataFrame,
    id_col: str,
    order_by: list[str],
    start: int = 0,
    bucket: Column | None = None,
    single_bucket: bool = False,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + rank of each row under ``order_by``.

    ``order_by`` must be a total order (ties would make ranks arbitrary).
    ``bucket`` must be non-decreasing in that order; it defaults to ranges of
    ``order_by[0]``, which has to be an integer key (see ``counted_bucket``).
    ``single_bucket`` numbers all rows in one task with a plain window; use it
    only for inputs of bounded size, such as a specialty or date dimension.
    """
    if bucket is None and single_bucket:
        ranked = Window.orderBy(*order_by)
        return df.withColumn(id_col, (F.lit(start) + F.row_number().over(ranked)).cast("long"))
    df = reuse_in_scope(df)
    tagged = df.withColumn("_kbucket", counted_bucket(df, order_by[0]) if bucket is None else bucket)
    counts = tagged.groupBy("_kbucket").agg(F.count(F.lit(1)).alias("_kcount"))
    before = Window.orderBy("_kbucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_kbucket", F.coalesce(F.sum("_kcount").over(before), F.lit(0)).alias("_koffset"))
    in_bucket = Window.partitionBy("_kbucket").orderBy(*order_by)
    numbered = tagged.join(offsets, "_kbucket").withColumn(
        id_col,
        (F.lit(start) + F.col("_koffset") + F.row_number().over(in_bucket)).cast("long"),
    )
    return numbered.drop("_kbucket", "_koffset")


def max_key(df: DataFrame, col: str) -> int:
    """Largest stored key, or 0 for an empty table (a one-value aggregate)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0
