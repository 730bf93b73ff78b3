"""Session helpers: the run clock and the shared folder jobs write to."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_AS_OF = dt.datetime(2026, 6, 15, 12, 0, 0)

_fallback_dirs: dict[int, str] = {}
_scratch: ContextVar[list[str] | None] = ContextVar("starforge_scratch_folders", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. In local mode, when it is unset, a
    private folder is created once per session and registered as the checkpoint
    directory.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    key = id(spark.sparkContext)
    if key not in _fallback_dirs:
        master = conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="starforge-")
        spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
        _fallback_dirs[key] = path
    return _fallback_dirs[key]


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one job's outputs under the shared folder."""
    folder = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if (made := _scratch.get()) is not None:
        made.append(folder)
    return folder


@contextmanager
def scratch_folders(spark: SparkSession) -> Iterator[None]:
    """Delete all job folders named within this block when it ends. Store elsewhere what is to last."""
    token = _scratch.set([])
    try:
        yield
    finally:
        made = _scratch.get()
        _scratch.reset(token)
        for folder in made:
            drop_job_dir(spark, folder)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """No rows, in a form whose size the optimizer knows: unions drop it, and joins
    with it or with such a union can still broadcast."""
    return spark.createDataFrame([], schema).limit(0)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet folder, or no rows when nothing was ever written there. Other faults are raised."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders right under ``path``; none where nothing was ever written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory()] if files.exists(folder) else []


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that everything
    derived from it shares one evaluation and survives a lost executor."""
    path = new_job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_job_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``new_job_dir`` named and this job filled."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
