"""The corpus pipeline over small tables with odd rows."""

import os

import corpus_pipeline
from pyspark.sql import functions as F
from starforge.llm.neardup import banding


def test_copies_that_share_four_fifths_are_one_group(spark):
    words = [f"w{i}" for i in range(100)]
    # Two changed words leave 86 of 106 five-word runs in common, three leave 81 of 111.
    texts = [" ".join("new" + w if i in changed else w for i, w in enumerate(words)) for changed in ((), (30, 60), (20, 50, 80))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert corpus_pipeline.one_of_each_group(spark, docs, "").count() == 2
    assert banding(85) == (25, 5) and banding(80) == (32, 4)


def test_copies_lie_in_different_sequences(spark):
    # Source a is small and weighs as much as it can take, so its documents are repeated.
    rows = [(i, f"w{i} " * 9, "a" if i % 9 == 0 else "b") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"tails": F.lit(1), "_row_key": F.lit("x"), "key": F.lit(2), "taken": F.lit(3)})
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    path = f"{corpus_pipeline.new_job_dir(spark, 'mixed')}"
    mixed.write.parquet(path)
    stored = spark.read.parquet(path)
    assert stored.count() > stored.distinct().count()
    assert stored.where("tails = 1 and _row_key = 'x' and key = 2 and taken = 3").count() == stored.count()
    for r in corpus_pipeline.token_shards(spark, stored, "").select("doc_ids").collect():
        assert len(set(r.doc_ids)) == len(r.doc_ids)


def test_only_the_last_output_stays(spark, odd_dir):
    folder = corpus_pipeline.new_job_dir(spark, "x").removeprefix("file:").rpartition("/")[0]
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    corpus_pipeline.run(spark, odd_dir)
    left = sorted(name.partition("-")[0] for name in set(os.listdir(folder)) - before)
    assert left == ["corpus", "shards"]


def test_stages_keep_columns_and_write_every_document(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").cache()
    columns = docs.columns
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "near_duplicates", "benchmarks", "mix", "shards"]
    kept = corpus_pipeline.one_of_each_group(spark, docs, odd_dir)
    assert kept.columns == columns and 0 < kept.count() == kept.distinct().count() < docs.count()
    index = corpus_pipeline.run(spark, odd_dir)
    slots = sorted(r.slot for r in index.select("slot").collect())
    assert slots == list(range(len(slots))) and slots
    ids = {i for r in index.select("doc_ids").collect() for i in r.doc_ids}
    assert ids <= {r.doc_id for r in docs.select("doc_id").collect()}
