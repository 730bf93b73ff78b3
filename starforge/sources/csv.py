"""Headed CSV landing files.

Reading follows the landing rules: an explicit schema applied by position,
multi-line quoted fields, doubled quotes as the escape, an unquoted empty field
is NULL while ``""`` is the empty string, and any malformed value, wrong field
count or over-long string fails the whole read.

One file is read and written by many tasks. A quoted field may hold line breaks, so
where a record starts depends on all quotes before it. Each byte range of a file
therefore counts its quotes first, and running totals over these counts tell every
range whether it begins inside a field. Records are written to parts in parallel, and
one task then joins the parts' bytes into the file. The parts are compressed, as they are
read only once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.session import drop_job_dir, new_job_dir
from starforge.sources.specs import TableSpec, conform

FIELD_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = FIELD_OPTIONS | {"multiLine": "true", "mode": "FAILFAST"}
PART_OPTIONS = FIELD_OPTIONS | {"header": "false", "lineSep": "\n", "compression": "gzip"}

COPY_BYTES = 1 << 24
_LINES = "file string, block long, line long, value string, quotes long, odd boolean, even_starts long, odd_starts long"


def read_csv(spark: SparkSession, path: str, spec: TableSpec, line_col: str | None = "src_line") -> DataFrame:
    """Read a headed CSV file, or a folder of them, into the spec's file columns.

    Strings are read untyped-length and conformed afterwards, so an over-long
    value fails the read unless its excess is only spaces (then it is cut).
    ``line_col`` numbers records 1, 2, ... in file-name order, then file order.
    Files are split wherever Spark splits them. They are read twice, the first time only to
    count. Quotes must stand around whole fields or be doubled inside them; a file that ends
    inside a quoted field fails the read.
    """
    records = _records(spark, path)
    # This token takes the place of an unquoted empty field and is then read as NULL.
    # It is new for each read, so no text in a file can equal it.
    options = READ_OPTIONS | {"nullValue": uuid.uuid4().hex}
    parsed = F.from_csv("record", spec.schema(with_serial=False).toDDL(), options)
    rows = records.select("number", parsed.alias("row")).select(F.col("number").alias(line_col or "_number"), "row.*")
    return conform(rows, spec, with_serial=False, keep=(line_col,) if line_col else ())


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record but the headers, and its number over all files."""
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
        .mapInArrow(_counted_lines, _LINES)
    )
    # One row per byte range, so these windows over whole files stay small, and every task can hold
    # the result: the lines themselves are not shuffled.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.when(F.col("inside"), F.col("odd_starts")).otherwise(F.col("even_starts"))
    unclosed = F.sum("quotes").over(Window.partitionBy("file")) % 2 == 1
    blocks = (
        lines.groupBy("file", "block")
        .agg(F.sum("quotes").alias("quotes"), F.max("even_starts").alias("even_starts"), F.max("odd_starts").alias("odd_starts"))
        .withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
        .withColumn("inside", F.when(unclosed, F.raise_error(F.concat("file", F.lit(": ends inside a quoted field")))).otherwise(F.col("inside")))
        .withColumn("earlier", F.coalesce(F.sum(begun).over(before), F.lit(0)))
        .withColumn("header", F.min("earlier").over(Window.partitionBy("file")) + 1)
        .withColumn("files", F.dense_rank().over(Window.orderBy("file")))
        .select("file", "block", "inside", "earlier", "header", "files")
    )
    continues = F.col("odd") != F.col("inside")
    goes_on = continues != (F.col("quotes") % 2 == 1)
    own = F.when(F.col("inside"), F.col("odd_starts")).otherwise(F.col("even_starts"))
    placed = (
        lines.join(F.broadcast(blocks), ["file", "block"])
        .select("block", "line", "value", continues.alias("continues"), goes_on.alias("goes_on"), "header", "files", (F.col("earlier") + own).alias("record"))
        .where((F.col("record") > F.col("header")) & (F.col("continues") | ~F.col("value").isin("", "\r")))
        .withColumn("number", F.col("record") - F.col("files"))
    )
    whole = placed.where("not continues and not goes_on").select("number", F.col("value").alias("record"))
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = placed.where("continues or goes_on").groupBy("number").agg(F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("record"))
    return whole.unionByName(joined).withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def _counted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each byte range and count quotes and possible records.

    ``odd`` tells whether an odd number of quotes precedes the line in its range. ``even_starts``
    and ``odd_starts`` count the lines so far that start a record if the range begins outside or
    inside a quoted field.
    """
    last, line, quotes, starts = None, 0, 0, [0, 0]
    for batch in batches:
        if not len(batch):
            continue
        file, block, value = batch.column("file"), batch.column("block"), batch.column("value")
        changed = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1]))
        cuts = [0, *(np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1).tolist(), len(batch)]
        found = pc.count_substring(value, '"').to_numpy().astype(np.int64)
        filled = ~pc.is_in(value, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if last != (file[a], block[a]):
                last, line, quotes, starts = (file[a], block[a]), 0, 0, [0, 0]
            own = found[a:b]
            odd = (quotes + np.cumsum(own) - own) % 2 == 1
            begun = [starts[k] + np.cumsum((odd == bool(k)) & filled[a:b]) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [file[a:b], block[a:b], pa.array(np.arange(line, line + b - a)), value[a:b], pa.array(own), pa.array(odd), *map(pa.array, begun)],
                ["file", "block", "line", "value", "quotes", "odd", "even_starts", "odd_starts"],
            )
            line, quotes, starts = line + b - a, quotes + int(own.sum()), [int(s[-1]) for s in begun]


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None, columns: list[str] | None = None) -> None:
    """Write ``df`` as one headed CSV file, NULL as an unquoted empty field and
    the empty string as ``""``, in the order of ``order_by``.

    The rows are sorted and written by many tasks. One more task copies their bytes into a draft
    beside ``path`` and moves it into place, so that the file is there as a whole or not at all.
    """
    spark = df.sparkSession
    cols = columns or df.columns
    header = ",".join('"' + c.replace('"', '""') + '"' if set(c) & set(',"\r\n') else c for c in cols)
    parts = new_job_dir(spark, "csv-parts")
    out = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by) if order_by else df
    out.select(*cols).write.options(**PART_OPTIONS).csv(parts)

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _ in range(len(batch)):
                yield pa.RecordBatch.from_pydict({"bytes": [_assemble(parts, path, f"{header}\n".encode())]})

    spark.range(1, numPartitions=1).mapInArrow(assembled, "bytes long").collect()
    drop_job_dir(spark, parts)


def _assemble(parts: str, path: str, header: bytes) -> int:
    """Join the part files in the order of their names behind ``header``; returns the size."""
    source, folder = pa.fs.FileSystem.from_uri(parts)
    store, target = pa.fs.FileSystem.from_uri(path)
    found = source.get_file_info(pa.fs.FileSelector(folder))
    names = sorted(f.path for f in found if f.base_name.startswith("part-"))
    parent, _, name = target.rpartition("/")
    store.create_dir(parent)
    draft = f"{parent}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(header)
        for part in names:
            with source.open_input_stream(part, compression="gzip") as data:
                while piece := data.read(COPY_BYTES):
                    out.write(piece)
        size = out.tell()
    store.move(draft, target)
    return size
