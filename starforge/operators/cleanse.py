"""Cleansing filters and first-row deduplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import not_true


def reject(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; keep false and NULL."""
    return df.filter(not_true(condition))


def keep_first(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_col`` (a unique column).

    Rows with a NULL in any key column never match another row and all stay.
    The first row per key is found with a partially aggregated ``min`` and a
    semi join on (key, order), so a hot key is combined map-side instead of being
    sorted in one task.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    keyed = df.filter(~any_null)
    firsts = keyed.groupBy(*key).agg(F.min(order_col).alias(order_col))
    kept = keyed.join(firsts, on=[*key, order_col], how="left_semi").select(*df.columns)
    return kept.unionByName(df.filter(any_null))
