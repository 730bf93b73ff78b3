"""From raw documents to token shards: the stages of a training corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is stored and read
back as the next stage's docs. All but the last return the columns of documents. ``run``
applies them to the documents table.

Decisions are joined back by a hash of id and text, so rows with a null or repeated id
are decided one by one. These joins always shuffle and build on the decisions: they
outgrow a broadcast soon, and so small trial runs take the plan of large ones. Further
columns are kept, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import contamination, grading, mixing, neardup, queries, shards
from starforge.session import drop_job_dir, new_job_dir, scratch_folders

SIMILAR_PERCENT = 80


def _keyed(docs: DataFrame) -> DataFrame:
    """All columns under names that no operator uses, and a key for each row."""
    return docs.select(*[F.col(c).alias(f"own_{c}") for c in docs.columns], F.xxhash64("doc_id", "text").alias("key"))


def _judged(keyed: DataFrame, *columns: str) -> DataFrame:
    """What an operator gets to see: the key as doc_id, and ``columns``."""
    return keyed.select(F.col("key").alias("doc_id"), *[F.col(f"own_{c}").alias(c) for c in columns])


def _restored(keyed: DataFrame, docs: DataFrame) -> DataFrame:
    return keyed.select(*[F.col(f"own_{c}").alias(c) for c in docs.columns])


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic or poor than good."""
    ratings = queries.label_grades(spark.read.parquet(f"{data_dir}/labels.parquet"))
    model = grading.fit_grades(docs, ratings, grades=3)
    graded = grading.grade_documents(_keyed(docs).withColumnRenamed("own_text", "text"), model)
    return _restored(graded.where(F.col("tails")[1] >= 0.5).withColumnRenamed("text", "own_text"), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    keyed = _keyed(docs)
    groups = neardup.near_duplicates(_judged(keyed, "text"), SIMILAR_PERCENT)
    kept = groups.where("kept").select(F.col("doc_id").alias("key"))
    return _restored(keyed.join(kept.hint("shuffle_hash"), "key", "left_semi").dropDuplicates(["key"]), docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    keyed = _keyed(docs)
    found = contamination.contaminated_documents(_judged(keyed, "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    dropped = found.where("contaminated").select(F.col("doc_id").alias("key"))
    return _restored(keyed.join(dropped.hint("shuffle_hash"), "key", "left_anti"), docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source reaches its share of the words.

    In every file all first copies precede all second ones, so that the copies of a document lie
    far apart and don't meet in one training sequence.
    """
    keyed = _keyed(docs)
    mix = mixing.mix_documents(queries.sized_documents(_judged(keyed, "text", "source")), queries.rising_weights)
    times = (
        mix.documents.where("taken > 0")
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.max(F.expr("taken div size")).cast("int").alias("times"))
    )
    copies = F.explode(F.sequence(F.lit(1), F.col("times")))
    repeated = keyed.join(times.hint("shuffle_hash"), "key").withColumn("copy", copies)
    return _restored(repeated.sortWithinPartitions("copy", "key"), docs)


def token_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token shards in training order; returns where each sequence lies."""
    return shards.write_shards(docs, new_job_dir(spark, "shards"), queries.token_layout())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("shards", token_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``, storing each in the shared folder.

    What a stage needed on the way, and the output of the one before it, is deleted once its own
    output is stored. The token shards and their index stay.
    """
    folder = new_job_dir(spark, "corpus")
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for name, stage in STAGES:
        output = f"{folder}/{name}"
        with nullcontext() if stage is token_shards else scratch_folders(spark):
            stage(spark, docs, data_dir).write.parquet(output)
        if before:
            drop_job_dir(spark, before)
        docs, before = spark.read.parquet(output), output
    return docs
