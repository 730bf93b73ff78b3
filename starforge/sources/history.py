"""Type 2 history stored in parts by name, each with its own version.

A run writes only the parts in which some name changed, to ``<path>/run=<run>/part=<n>``, and
a list of which run holds each part, to ``<path>-parts/run=<run>``. The list has one row for each
part, so reading a run's state means reading that list and then exactly the folders it
names. A run that is repeated overwrites its own files and nobody else's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.keys import max_key
from starforge.session import empty_table, folders_in, read_if_present
from starforge.sources.types import ddl_schema

PARTS = 32
PLACES = ddl_schema("part int, run string, last_key bigint")


class History:
    """Rows in ``parts`` hash partitions by ``key``. A stored history keeps the number it began with."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, id_col: str, parts: int = PARTS):
        self.spark, self.path, self.schema = spark, path, schema
        self.key, self.id_col, self.parts = key, id_col, parts

    def part(self) -> Column:
        """The part that a row's name belongs to."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that the names of ``rows`` belong to."""
        return [r.part for r in rows.select(self.part().alias("part")).distinct().collect()]

    def places(self, run: str | None) -> dict[int, tuple[str, int]]:
        """For each part that holds rows after ``run``: the run that wrote it, and the largest id so far."""
        if run is None:
            return {}
        stored = read_if_present(self.spark, f"{self.path}-parts/run={run}", PLACES)
        return {r.part: (r.run, r.last_key) for r in stored.collect()}

    def read(self, run: str | None, parts: list[int] | None = None) -> DataFrame:
        """The history as ``run`` left it, or only some ``parts`` of it."""
        places = self.places(run)
        wanted = sorted(places if parts is None else places.keys() & set(parts))
        if not wanted:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/run={places[p][0]}/part={p}" for p in wanted])

    def last_run(self) -> str | None:
        """The latest of runs that are named by numbers."""
        runs = sorted((name.removeprefix("run=") for name in folders_in(self.spark, f"{self.path}-parts")), key=int)
        return next((run for run in reversed(runs) if self.places(run)), None)

    def last_key(self, run: str | None) -> int:
        return max((key for _, key in self.places(run).values()), default=0)

    def write(self, run: str, before: str | None, rows: DataFrame) -> int:
        """Replace the parts that ``rows`` belong to, on top of what run ``before`` left.

        ``rows`` must hold all rows of these parts. Returns the largest id so far."""
        folder, places = f"{self.path}/run={run}", self.places(before)
        # Rebalancing keeps a part in few files, but splits one that a frequent name makes large.
        placed = rows.withColumn("part", self.part()).hint("rebalance", "part")
        placed.write.mode("overwrite").partitionBy("part").parquet(folder)
        last, written = self.last_key(before), [name for name in folders_in(self.spark, folder) if name.startswith("part=")]
        if written:
            last = max(last, max_key(self.spark.read.schema(self.schema).parquet(folder), self.id_col))
        places |= {int(name.removeprefix("part=")): (run, last) for name in written}
        listed = self.spark.createDataFrame([(part, *place) for part, place in sorted(places.items())], PLACES)
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}-parts/run={run}")
        return last
