"""Replay-safe micro-batch output.

Each micro-batch writes into its own ``batch=<id>`` folder with overwrite, so a
batch replayed after a restart replaces its earlier, possibly partial, output
instead of duplicating it. Readers take the batches below a given id.

A sink with surrogate keys also records the largest key after each batch beside its
rows, so the next batch need not look through all earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.keys import max_key
from starforge.session import read_if_present


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/batch={batch_id}")


def last_key(spark: SparkSession, path: str, batch_id: int) -> int:
    """The largest key written before this batch, as the batch before it recorded."""
    return spark.read.parquet(f"{path}-keys/batch={batch_id - 1}").first()[0] if batch_id else 0


def write_keyed_batch(df: DataFrame, path: str, batch_id: int, id_col: str, start: int) -> None:
    """Write a batch whose new keys lie above ``start`` and record the largest."""
    spark = df.sparkSession
    write_batch(df, path, batch_id)
    largest = max(start, max_key(spark.read.schema(df.schema).parquet(f"{path}/batch={batch_id}"), id_col))
    write_batch(spark.range(1).select(F.lit(largest).cast("long").alias("last_key")), f"{path}-keys", batch_id)


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Union of the batch folders (below ``before``), with the number of each row's ``batch``."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    df = read_if_present(spark, path, full)
    return df if before is None else df.where(F.col("batch") < before)
