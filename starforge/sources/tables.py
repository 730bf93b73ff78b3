"""Warehouse store: Parquet tables partitioned by load run, plus a commit log.

Every table lives under ``<root>/<table>/run=<run_id>/``. A run writes each of
its outputs into its own partition (overwriting whatever a stopped attempt left
there) and records a ``written`` event per table in ``<root>/_commits``. Only
when every output is written does it record ``published``; readers see only
published runs. A restarted run therefore reuses completed writes, rewrites
partial ones, and publishes exactly once.

A run may also record how far it read each source table (a ``read`` event with the largest serial
key), so that the next one goes on from there. An ``undone`` event takes a published run back: its
partitions, its reading marks and its snapshots no longer count. Both are single appends to the
log, so neither is ever half done.

Append tables are the union of their published partitions. Snapshot tables
(rewritten whole by each run) are read from the run that was published last, also
when its clock is earlier than another's. So is type 2 history, of which a run writes
only the parts that it changes (see ``starforge.sources.history``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.plans.schema import HISTORY_TABLES, WAREHOUSE
from starforge.session import drop_job_dir, empty_table, read_if_present
from starforge.sources.history import History

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("event", T.StringType(), False),
        T.StructField("as_of", T.StringType(), False),
        T.StructField("number", T.LongType()),
        T.StructField("last_key", T.LongType()),
    ]
)


def run_id_for(as_of: dt.datetime) -> str:
    """Runs are identified by their clock: the same as_of is the same run."""
    return as_of.strftime("%Y%m%dT%H%M%S")


class Warehouse:
    """A folder of run-partitioned Parquet tables with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self._events: list[tuple[str, str, str, str, int, int]] | None = None

    # -- commit log -----------------------------------------------------------
    def events(self) -> list[tuple[str, str, str, str, int, int]]:
        """All commit events (a few rows per run and table). The log is read
        once per ``Warehouse`` object; this object's own writes are added as
        they happen (one writer per warehouse)."""
        if self._events is None:
            rows = read_if_present(self.spark, self.log_path, COMMIT_SCHEMA).collect()
            self._events = [(r.run_id, r.table_name, r.event, r.as_of, r.number or 0, r.last_key or 0) for r in rows]
        return self._events

    def reload(self) -> None:
        """Forget the cached log, e.g. after another process wrote to it."""
        self._events = None

    def _record(self, run_id: str, keys: dict[str, int], event: str, as_of: dt.datetime) -> None:
        """Append one event for each table in ``keys``, all in one file."""
        number = 1 + max((e[4] for e in self.events()), default=0)
        rows = [(run_id, table, event, as_of.isoformat(sep=" "), number, key) for table, key in keys.items()]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self.events().extend(rows)

    def _publications(self) -> dict[str, tuple[int, str]]:
        """When each run that counts was published, as its number in the log and its clock."""
        last = {}
        for e in sorted((e for e in self.events() if e[2] in ("published", "undone")), key=lambda e: e[4]):
            last[e[0]] = e
        return {run: (e[4], e[3]) for run, e in last.items() if e[2] == "published"}

    def published_runs(self) -> list[str]:
        """Published runs in clock order."""
        return [r for _, r in sorted((clock, run) for run, (_, clock) in self._publications().items())]

    def is_published(self, run_id: str) -> bool:
        return run_id in self.published_runs()

    def _since_undone(self, run_id: str) -> list[tuple[str, str, str, str, int, int]]:
        """A run's events, without those of an earlier attempt that was undone."""
        own = [e for e in self.events() if e[0] == run_id]
        undone = max((e[4] for e in own if e[2] == "undone"), default=-1)
        return [e for e in own if e[4] > undone]

    def written_tables(self, run_id: str) -> set[str]:
        return {e[1] for e in self._since_undone(run_id) if e[2] == "written"}

    def publish(self, run_id: str, as_of: dt.datetime) -> None:
        self._record(run_id, {"*": 0}, "published", as_of)

    def undo(self, run_id: str, as_of: dt.datetime) -> None:
        """Take back the run that was published last, as if it had never happened.

        Earlier runs can't be undone while later ones build on them. The surrogate keys of the run
        stay used. Its files stay until the same run is written again, but nothing reads them."""
        published = self._publications()
        if run_id not in published or published[run_id] != max(published.values()):
            raise ValueError(f"{run_id} is not the run published last")
        self._record(run_id, {"*": 0}, "undone", as_of)

    # -- reading marks ----------------------------------------------------------
    def mark_read(self, run_id: str, keys: dict[str, int], as_of: dt.datetime) -> None:
        """Record how far a run reads each source table. It counts once the run is published."""
        self._record(run_id, keys, "read", as_of)

    def read_by(self, run_id: str) -> dict[str, int]:
        """The marks that an unfinished or finished run recorded."""
        return {e[1]: e[5] for e in self._since_undone(run_id) if e[2] == "read"}

    def read_marks(self) -> dict[str, int]:
        """The largest serial key of each source table that published runs have read."""
        marks: dict[str, int] = {}
        for run in self.published_runs():
            for table, key in self.read_by(run).items():
                marks[table] = max(key, marks.get(table, key))
        return marks

    # -- tables ---------------------------------------------------------------
    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read_runs(self, table: str, schema: T.StructType, runs: list[str]) -> DataFrame:
        if not runs:
            return empty_table(self.spark, schema)
        if table in HISTORY_TABLES:
            return self.history(table).read(runs[-1])
        full = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
        df = self.spark.read.schema(full).parquet(self.table_path(table))
        return df.where(F.col("run").isin(runs)).drop("run")

    def _runs_with(self, table: str) -> list[str]:
        """The published runs that wrote a table, in the order of their publication."""
        published = self._publications()
        return [run for run in sorted(published, key=published.get) if table in self.written_tables(run)]

    def history(self, table: str) -> History:
        return History(self.spark, self.table_path(table), WAREHOUSE[table], *HISTORY_TABLES[table])

    def last_run(self, table: str) -> str | None:
        """The run published last of those that wrote a table."""
        return next(reversed(self._runs_with(table)), None)

    def read(self, table: str, schema: T.StructType, snapshot: bool = False) -> DataFrame:
        """The published state of a table."""
        runs = self._runs_with(table)
        if snapshot:
            runs = runs[-1:]
        return self._read_runs(table, schema, runs)

    def read_run(self, table: str, run_id: str, schema: T.StructType) -> DataFrame:
        """One run's partition of a table, committed or not; of a history, its state after that run."""
        return self._read_runs(table, schema, [run_id])

    def write(self, table: str, run_id: str, df: DataFrame, as_of: dt.datetime, key: str | None = None) -> None:
        """Overwrite this run's partition of ``table`` and record the write, with the
        largest value of the surrogate ``key``, which is observed as the rows are written.
        Of a history, ``df`` holds the changed parts."""
        if table in HISTORY_TABLES:
            last = self.history(table).write(run_id, self.last_run(table), df)
            self._record(run_id, {table: last}, "written", as_of)
            return
        seen = Observation()
        if key:
            df = df.observe(seen, F.max(key).alias("last_key"))
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.table_path(table)}/run={run_id}")
        self._record(run_id, {table: (seen.get["last_key"] or 0) if key else 0}, "written", as_of)

    def write_together(self, tables: dict[str, DataFrame], run_id: str, as_of: dt.datetime) -> None:
        """Overwrite this run's partitions of several tables, and record them once all are written."""
        for table, df in tables.items():
            df.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.table_path(table)}/run={run_id}")
        self._record(run_id, dict.fromkeys(tables, 0), "written", as_of)

    def drop_run(self, table: str, run_id: str) -> None:
        """Delete what a run wrote to a table that is only needed while the run works."""
        if table in self.written_tables(run_id):
            drop_job_dir(self.spark, f"{self.table_path(table)}/run={run_id}")

    def last_key(self, table: str) -> int:
        """The largest surrogate key that a published run gave in a table, or 0, from the log alone."""
        published = {e[0] for e in self.events() if e[2] == "published"}
        return max((e[5] for e in self.events() if e[0] in published and e[1] == table and e[2] == "written"), default=0)
