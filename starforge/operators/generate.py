"""Seeded synthetic rows at any scale.

Every random value is a hash of (seed, column name, row number), so a table
depends only on its seed and size, never on partitioning or task count. Child
rows draw a parent uniformly with replacement by hashing to a dense parent
ordinal and equi-joining on it: no driver-side sampling and no broadcast of
the parent table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import assign_keys


class Draw:
    """Seeded value draws for one table; every method returns a ``Column``."""

    def __init__(self, seed: int, row: Column):
        self.seed = seed
        self.row = row

    def _h(self, name: str, *extra: Column) -> Column:
        return F.xxhash64(F.lit(self.seed), F.lit(name), self.row, *extra)

    def int(self, name: str, n: int | Column, *extra: Column) -> Column:
        """Uniform integer in [0, n)."""
        bound = F.lit(n) if isinstance(n, int) else n
        return F.pmod(self._h(name, *extra), bound.cast("long"))

    def between(self, name: str, lo: int, hi: int) -> Column:
        """Uniform integer in [lo, hi]."""
        return F.lit(lo) + self.int(name, hi - lo + 1)

    def pick(self, name: str, values: Sequence[str], *extra: Column) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), (self.int(name, len(values), *extra) + 1).cast("int"))

    def date(self, name: str, start: dt.date | Column, end: dt.date | Column) -> Column:
        """Uniform date in [start, end]."""
        s = F.lit(start.isoformat()).cast("date") if isinstance(start, dt.date) else start
        e = F.lit(end.isoformat()).cast("date") if isinstance(end, dt.date) else end
        return F.date_add(s, self.int(name, F.datediff(e, s) + 1).cast("int"))

    def cents(self, name: str, lo_cents: int, hi_cents: int) -> Column:
        """Uniform amount with two decimals in [lo, hi]."""
        return (self.between(name, lo_cents, hi_cents) / 100).cast("decimal(10,2)")

    def letter(self, name: str) -> Column:
        return F.char(F.lit(65) + self.int(name, 26))

    def digits(self, name: str, width: int) -> Column:
        return F.lpad(self.int(name, 10**width).cast("string"), width, "0")

    def text(self, name: str, words: Sequence[str], max_chars: int, max_words: int = 30) -> Column:
        """Words joined by spaces, at most ``max_chars`` characters, ending with a period."""
        vocab = F.array(*[F.lit(w) for w in words])
        count = (self.int(f"{name}:n", max_words) + 1).cast("int")
        chosen = F.transform(
            F.sequence(F.lit(1), count),
            lambda i: F.element_at(vocab, (self.int(name, len(words), i) + 1).cast("int")),
        )
        sentence = F.concat(F.initcap(F.array_join(chosen, " ")), F.lit("."))
        return F.substring(sentence, 1, max_chars)


ColumnMaker = Callable[[Draw], Column]


def generate(spark: SparkSession, n: int, columns: dict[str, ColumnMaker], seed: int,
             id_col: str = "row_no") -> DataFrame:
    """``n`` independent rows numbered 1..n with the given seeded columns."""
    base = spark.range(1, n + 1).withColumnRenamed("id", id_col)
    d = Draw(seed, F.col(id_col))
    return base.select(id_col, *[make(d).alias(name) for name, make in columns.items()])


def generate_linked(spark: SparkSession, n: int, parent: DataFrame, parent_order: str, copy: dict[str, str],
                    columns: dict[str, ColumnMaker], seed: int, draw_name: str = "parent",
                    id_col: str = "row_no", parent_src: str = "parent_src", numbered: bool = False) -> DataFrame:
    """``n`` rows with seeded columns that each draw one ``parent`` row (see ``draw_parent``).

    The columns depend on the row number alone, so they are made after the draw, which then
    moves numbers instead of whole rows."""
    drawn = draw_parent(generate(spark, n, {}, seed, id_col), parent, parent_order, copy, seed, draw_name, id_col,
                        parent_src, numbered)
    d = Draw(seed, F.col(id_col))
    return drawn.select(id_col, *[make(d).alias(name) for name, make in columns.items()], parent_src, *copy)


def draw_parent(children: DataFrame, parent: DataFrame, parent_order: str, copy: dict[str, str], seed: int,
                draw_name: str = "parent", id_col: str = "row_no", parent_src: str = "parent_src",
                numbered: bool = False) -> DataFrame:
    """Let each row draw one ``parent`` row uniformly with replacement and copy
    its columns (``copy`` maps child name to parent column).

    ``numbered`` says that ``parent_order`` counts the parents 1, 2, ... They are numbered in its
    order otherwise."""
    if numbered:
        parents = parent.withColumn("_ordinal", F.col(parent_order))
    else:
        parents = assign_keys(parent, "_ordinal", order_by=[parent_order], start=0)
    ordinal = parents.select(
        F.col("_ordinal"), F.col(parent_order).alias(parent_src), *[F.col(v).alias(k) for k, v in copy.items()]
    )
    drawn = Draw(seed, F.col(id_col)).int(draw_name, parent.count()) + 1
    children = children.withColumn("_ordinal", drawn)
    return children.join(ordinal, "_ordinal").drop("_ordinal")
