"""Operational loads: landing CSV files into insert-only operational tables.

Each table is a Parquet folder that only ever receives appends. A load reads a
landing file with the table's declared types and limits, drops the rows whose
load key is already stored (a NULL in the key never matches, repeats inside
one file all land), numbers the rest after the stored maximum serial key in
file order, and appends them. Each file is first stored as a typed, checked landing
table, which is dropped after the load. So one bad value anywhere in a file fails its
load and appends nothing, also in a row whose key is stored already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import reuse_key_inputs
from starforge.operators.load import insert_missing
from starforge.plans.schema import CSV_FILES, OPERATIONAL
from starforge.sources.csv import read_csv, write_csv
from starforge.session import drop_job_dir, new_job_dir, read_if_present
from starforge.sources.specs import TableSpec, conform


def read_stored(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """An operational table folder, or an empty table when it does not exist."""
    return read_if_present(spark, path, spec.schema())


def new_rows(stored: DataFrame, batch: DataFrame, spec: TableSpec, order_col: str) -> DataFrame:
    """Batch rows with an unseen load key, serial keys assigned in ``order_col``
    order after the stored maximum."""
    return insert_missing(stored, batch, list(spec.load_key), spec.serial, order_by=[order_col])


def append_rows(rows: DataFrame, path: str, spec: TableSpec, keep: tuple[str, ...] = ()) -> None:
    """Append typed, checked rows to an operational table folder."""
    conform(rows, spec, keep=keep).write.mode("append").parquet(path)


def load_table(spark: SparkSession, stored_path: str, batch: DataFrame, spec: TableSpec,
               order_col: str, numbered: bool = False) -> DataFrame:
    """Insert-only load of one batch; returns the table as stored afterwards.

    ``numbered`` says that ``order_col`` counts the rows of the batch 1, 2, ... Into an empty table
    all of them land, so these numbers are the serial keys."""
    stored = read_stored(spark, stored_path, spec)
    if numbered and stored.isEmpty():
        append_rows(batch.withColumn(spec.serial, F.col(order_col)), stored_path, spec)
        return read_stored(spark, stored_path, spec)
    with reuse_key_inputs():
        append_rows(new_rows(stored, batch, spec, order_col), stored_path, spec)
    return read_stored(spark, stored_path, spec)


def load_operational(spark: SparkSession, csv_dir: str, store_dir: str,
                     tables: tuple[str, ...] = tuple(OPERATIONAL)) -> dict[str, DataFrame]:
    """Load the landing files ``<csv_dir>/<File>.csv`` into the operational
    tables under ``store_dir``. Returns each table as stored afterwards."""
    out = {}
    for name in tables:
        spec = OPERATIONAL[name]
        landing = new_job_dir(spark, f"landing-{name}")
        try:
            checked = read_csv(spark, f"{csv_dir}/{CSV_FILES[name]}", spec, line_col="_line")
            checked.write.option("compression", "zstd").parquet(landing)
            out[name] = load_table(spark, f"{store_dir}/{name}", spark.read.parquet(landing), spec, "_line", numbered=True)
        finally:
            drop_job_dir(spark, landing)
    return out


def load_summary(stored: dict[str, DataFrame]) -> list[tuple[str, int, int, int]]:
    """(table, stored rows, distinct complete load keys, rows with a NULL key part)."""
    rows = []
    for name, df in stored.items():
        key = list(OPERATIONAL[name].load_key)
        any_null = F.greatest(*[F.col(k).isNull().cast("int") for k in key]) if len(key) > 1 else (
            F.col(key[0]).isNull().cast("int"))
        r = df.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(F.when(any_null == 0, F.struct(*key))).alias("k"),
            F.sum(any_null).alias("nulls"),
        ).first()
        rows.append((name, int(r["n"]), int(r["k"]), int(r["nulls"] or 0)))
    return rows


def export_tables(tables: dict[str, DataFrame], csv_dir: str) -> dict[str, str]:
    """Write each operational table as one headed CSV file in serial-key order,
    serial key dropped. Returns the path of each."""
    paths = {}
    for name, df in tables.items():
        spec = OPERATIONAL[name]
        path = f"{csv_dir}/{CSV_FILES[name]}"
        write_csv(df, path, order_by=[spec.serial], columns=[c.name for c in spec.file_columns])
        paths[name] = path
    return paths
