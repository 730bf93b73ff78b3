"""How document filters interact: what each removes in any order of applying them.

Which filters ran before is a subset of all filters, and applying one more is an edge to a
larger subset. What an edge removes does not depend on the order of the earlier filters, so
documents are counted once per edge. Every order of the filters is a path through the edges.
Counting the paths that reach and leave each subset tells how many orders use an edge; with
these weights the edges add up to each filter's Shapley value, and one order's steps are read
from the same edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_UPPER_PERCENT = 5
SYMBOLS = r"[#$%&*|]"
MAX_FILTERS = 7


def failed_filters(docs: DataFrame, part: Column) -> DataFrame:
    """Which of five filters each row of ``docs`` (doc_id, text) fails: doc_id, part and five booleans.

    A: under MIN_WORDS words. B: under MIN_DISTINCT_PERCENT of the words distinct. C: over
    MAX_UPPER_PERCENT of the characters in A-Z. D: one of SYMBOLS. E: the same text as a row with a
    smaller doc_id. A null text is empty. Rows that repeat a doc_id are not each other's copies,
    and a row with a null doc_id is nobody's. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", WHITE), "")
    upper = F.length("text") - F.length(F.translate("text", UPPER, ""))
    rows = (
        docs.select("doc_id", part.alias("part"), text.alias("text"))
        .withColumn("words", words)
        .select(
            "doc_id",
            "part",
            (F.size("words") < MIN_WORDS).alias("A"),
            (100 * F.size(F.array_distinct("words")) < MIN_DISTINCT_PERCENT * F.size("words")).alias("B"),
            (100 * upper > MAX_UPPER_PERCENT * F.length("text")).alias("C"),
            F.col("text").rlike(SYMBOLS).alias("D"),
            F.xxhash64("text").alias("hash_a"),
            F.xxhash64(F.lit(1), "text").alias("hash_b"),
        )
    )
    # Joined by text and id together, so that a text with very many copies is spread over all tasks.
    first = rows.groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["hash_a", "hash_b", "doc_id"], "left").select("doc_id", "part", *"ABCD", copy.alias("E"))


def order_weights(filters: int) -> dict[tuple[int, int], int]:
    """How many orders apply each filter right after each set of others, by (set as bits, filter)."""
    every = (1 << filters) - 1
    reaching, leaving = [1] + [0] * every, [0] * every + [1]
    edges = [(state, f) for state in range(every) for f in range(filters) if not state >> f & 1]
    for state, f in edges:
        reaching[state | 1 << f] += reaching[state]
    for state, f in reversed(edges):
        leaving[state] += leaving[state | 1 << f]
    return {(state, f): reaching[state] * leaving[state | 1 << f] for state, f in edges}


def audit_filters(docs: DataFrame, filters: Sequence[str], part: str, losses: Sequence[str] = ()) -> DataFrame:
    """What each filter removes at each step of every order, per value of ``part``.

    ``filters`` names boolean columns of ``docs``, true or null where a document fails or has no
    say, by one letter each; there may be up to MAX_FILTERS, since all their orders are returned.
    ``losses`` names boolean columns of documents to be missed. Returns part, filter_order, step
    (from 1), and counts of documents: kept (after the step), removed (by it), redundant (failing
    its filter but removed before), unique_fails (failing only its filter), a column ``<loss>_lost``
    for each loss, and shapley (removed by its filter, summed over all orders). Null failures and
    losses count as false. No documents give no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters can be audited")
    spark = docs.sparkSession
    k = len(filters)
    failed = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    lost = [F.count_if(F.col(name)).alias(f"{name}_lost") for name in losses]
    kinds = docs.groupBy(F.col(part).alias("part"), failed.alias("failed")).agg(F.count("*").alias("n"), *lost)

    edge = F.explode(F.sequence(F.lit(0), F.lit((k << k) - 1))).alias("edge")
    state, bit = F.floor(F.col("edge") / k).cast("int"), F.expr(f"shiftleft(1, edge % {k})")
    before, fails = F.col("failed").bitwiseAND(F.col("state")) != 0, F.col("failed").bitwiseAND(F.col("bit")) != 0

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    edges = (
        kinds.select("*", edge)
        .withColumns({"state": state, "bit": bit})
        .where(F.col("state").bitwiseAND(F.col("bit")) == 0)
        .groupBy("part", "edge")
        .agg(
            total("n", ~before & ~fails).alias("kept"),
            total("n", ~before & fails).alias("removed"),
            total("n", before & fails).alias("redundant"),
            total("n", F.col("failed") == F.col("bit")).alias("unique_fails"),
            *[total(f"{name}_lost", ~before & fails).alias(f"{name}_lost") for name in losses],
        )
    )
    weights = spark.createDataFrame([(s * k + f, f, n) for (s, f), n in order_weights(k).items()], "edge int, filter int, orders long")
    steps = [
        ("".join(filters[f] for f in order), at + 1, sum(1 << f for f in order[:at]) * k + order[at])
        for order in permutations(range(k))
        for at in range(k)
    ]
    shapley = F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "filter"))
    # Both small tables have a size that follows from the number of filters.
    return (
        edges.join(F.broadcast(weights), "edge")
        .withColumn("shapley", shapley)
        .join(F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, edge int")), "edge")
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{n}_lost" for n in losses], "shapley")
    )
