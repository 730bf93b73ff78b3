"""Declared table schemas and the typed conform step used before every append.

A ``TableSpec`` lists columns in file order with a Spark SQL type, an optional
character limit (the ``varchar(n)`` rule: trailing spaces beyond the limit are cut,
anything else over the limit is an error) and a required flag (``NOT NULL``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources.types import parse_type


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str
    length: int | None = None
    required: bool = False
    default: Any = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    serial: str | None = None
    load_key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def file_columns(self) -> tuple[ColumnSpec, ...]:
        """Columns of the landing file: everything but the serial key."""
        return tuple(c for c in self.columns if c.name != self.serial)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def schema(self, with_serial: bool = True) -> T.StructType:
        cols = self.columns if with_serial else self.file_columns
        return T.StructType(
            [T.StructField(c.name, parse_type(c.dtype), not c.required) for c in cols]
        )


def _failure(spec_name: str, column: str, what: str) -> Column:
    return F.raise_error(F.lit(f"{spec_name}.{column}: {what}"))


def conformed_column(spec_name: str, c: ColumnSpec, value: Column) -> Column:
    """Cast ``value`` to the column type and apply the length and NOT NULL rules.

    The checks are part of the column expression, so any job that materialises
    the column fails on the first bad row and commits no output.
    """
    typed = value.cast(c.dtype)
    if c.length is not None:
        over = F.char_length(typed) > F.lit(c.length)
        over_text = F.char_length(F.rtrim(typed)) > F.lit(c.length)
        typed = (
            F.when(over_text, _failure(spec_name, c.name, f"value longer than {c.length}"))
            .when(over, F.substring(typed, 1, c.length))
            .otherwise(typed)
        )
    if c.required:
        typed = F.when(typed.isNull(), _failure(spec_name, c.name, "NULL in required column")).otherwise(typed)
    return typed.cast(c.dtype).alias(c.name)


def conform(df: DataFrame, spec: TableSpec, with_serial: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the spec's columns in order: cast, fill absent columns with their
    default and enforce limits. ``keep`` passes extra columns through unchanged."""
    present = set(df.columns)
    cols = spec.columns if with_serial else spec.file_columns
    out = []
    for c in cols:
        value = F.col(c.name) if c.name in present else F.lit(c.default)
        out.append(conformed_column(spec.name, c, value))
    return df.select(*[F.col(k) for k in keep], *out)
