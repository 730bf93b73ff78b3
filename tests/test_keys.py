from pyspark.sql import functions as F

from starforge.operators.keys import assign_keys, counted_bucket, distinct_keys, max_key


def test_keys_dense_ordered_and_continue_after_start(spark):
    df = spark.range(0, 5000).select((F.col("id") * 3 + 7).alias("src"))
    out = assign_keys(df, "k", order_by=["src"], start=41).orderBy("src").collect()
    assert [r.k for r in out] == list(range(42, 42 + 5000))


def test_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("src"), (F.col("id") % 7).alias("g"))
    a = assign_keys(df.repartition(1), "k", order_by=["g", "src"], start=0, bucket=F.col("g"))
    b = assign_keys(df.repartition(9, "src"), "k", order_by=["g", "src"], start=0, bucket=F.col("g"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    ks = sorted(r.k for r in a.collect())
    assert ks == list(range(1, 3001))


def test_keys_small_buckets_cross_bucket_offsets(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("src"))
    out = assign_keys(df, "k", order_by=["src"], bucket=F.floor(F.col("src") / 64)).collect()
    assert all(r.k == r.src + 1 for r in out)


def test_max_key_of_empty_table_is_zero(spark):
    assert max_key(spark.createDataFrame([], "id bigint"), "id") == 0


def test_sparse_ids_need_few_buckets(spark):
    df = spark.range(3000).select((F.col("id") * (1 << 30)).alias("src"))
    assert df.select(counted_bucket(df, "src", rows_per_bucket=1000)).distinct().count() <= 4
    out = assign_keys(df, "k", order_by=["src"]).collect()
    assert all(r.k == r.src // (1 << 30) + 1 for r in out)


def test_stray_and_clustered_ids_fill_buckets_evenly(spark):
    df = spark.range(10_000).select(F.when(F.col("id") == 9999, 10**15).otherwise(F.pow("id", F.lit(3)).cast("long")).alias("src"))
    bucket = counted_bucket(df, "src", rows_per_bucket=1000)
    sizes = [r["count"] for r in df.groupBy(bucket.alias("b")).count().collect()]
    assert len(sizes) == 11 and max(sizes) < 2 * 10_000 / 11
    out = assign_keys(df, "k", order_by=["src"], bucket=bucket).orderBy("src").collect()
    assert [r.k for r in out] == list(range(1, 10_001))


def test_distinct_keys_of_a_heavy_fanout(spark):
    # One source row (5) fans out to 5000 rows; the others to one to three.
    rows = [(src, p) for src in range(100) for p in range(5000 if src == 5 else 1 + src % 3)]
    out = distinct_keys(spark.createDataFrame(rows, "src long, pid long").repartition(7), "k", start=10).collect()
    assert len({r.k for r in out}) == len(rows) and min(r.k for r in out) > 10
