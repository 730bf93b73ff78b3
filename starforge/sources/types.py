"""Spark types from short DDL names, without needing a running session."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "bigint": T.LongType(),
    "long": T.LongType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}
_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")
_FIELD = re.compile(r"\s*(\w+)\s+(decimal\(\d+,\s*\d+\)|array<\w+>|\w+)\s*(?:,|$)")


def parse_type(name: str) -> T.DataType:
    name = name.strip().lower()
    if name in _SIMPLE:
        return _SIMPLE[name]
    m = _DECIMAL.fullmatch(name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    if name.startswith("array<") and name.endswith(">"):
        return T.ArrayType(parse_type(name[6:-1]))
    raise ValueError(f"unsupported type {name!r}")


def ddl_schema(ddl: str) -> T.StructType:
    """``"a bigint, b decimal(10,2)"`` as a ``StructType`` of nullable fields."""
    return T.StructType([T.StructField(n, parse_type(t)) for n, t in _FIELD.findall(ddl)])
