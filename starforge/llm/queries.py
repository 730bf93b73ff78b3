"""Ready-made jobs over a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import audit, contamination, embeddings, grading, language, mixing, neardup, outliers, periodic, pii, shards, urls
from starforge.session import new_job_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return neardup.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of every document that repeats benchmark passages, with a digest of the items."""
    found = contamination.contaminated_documents(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def label_grades(labels: DataFrame) -> DataFrame:
    """Grade the labelled documents: 0 toxic, 1 poor, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade and tail probabilities of every document, and whether it is good enough to keep."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = grading.fit_grades(docs, label_grades(_table(spark, data_dir, "labels")), grades=3)
    poor, good = F.col("tails")[0], F.col("tails")[1]
    return grading.grade_documents(docs, model).select(
        "doc_id", "expected_grade", poor.alias("p_not_toxic"), good.alias("p_good"), (good >= 0.5).alias("kept")
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, sources (the one in ``source``) and size (words) of each document."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return docs.select("doc_id", F.array("source").alias("sources"), size.alias("size"))


def rising_weights(sources: list[str | None]) -> list[int]:
    """Weights 1, 2, 3, repeating."""
    return [1 + i % 3 for i in range(len(sources))]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix with rising source weights takes of each document."""
    docs = _table(spark, data_dir, "documents")
    mix = mixing.mix_documents(sized_documents(docs), rising_weights)
    return (
        mix.documents.withColumn("source", F.col("sources")[0])
        .join(mix.targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def token_layout() -> shards.Layout:
    """Sequences of 2,048 tokens of the byte-level vocabulary in TOKENIZER_DIR."""
    return shards.Layout(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in the shared folder; returns where each sequence lies."""
    docs = _table(spark, data_dir, "documents")
    return shards.write_shards(docs, new_job_dir(spark, "shards"), token_layout())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.fit_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return language.detect_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


URL_RULES = (
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow each page's URL, by rule or by the character models."""
    return urls.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def statistic_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether they are usual for its language and source."""
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
    return outliers.reject_outliers(_table(spark, data_dir, "documents")).select(*columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(_places(base), 256).alias("base_sha256"), _places(F.col("spans")).alias("spans"))


def _places(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_summary(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, its longest one, and digests of all runs and of the collapsed text."""
    found = periodic.periodic_runs(docs)
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(order)
    start, length, period = -longest["start"], longest["length"], -longest["period"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.call_function("div", 1000 * length, period).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vectors of its label each vector is close to, and the group that such links form."""
    return embeddings.similar_vectors(_table(spark, data_dir, "embeddings"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each source in every order, good and toxic documents apart."""
    flags = audit.failed_filters(_table(spark, data_dir, "documents"), F.coalesce("source", F.lit("")))
    labels = _table(spark, data_dir, "labels").groupBy("doc_id")
    known = labels.agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return audit.audit_filters(flags.join(known, "doc_id", "left"), "ABCDE", "part", ["good", "toxic"])
