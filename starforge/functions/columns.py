"""Column-level building blocks.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(cond: Column) -> Column:
    """True only where ``cond`` is true; NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def not_true(cond: Column) -> Column:
    """Keep-mask for SQL ``DELETE ... WHERE cond``: false and NULL both survive."""
    return ~is_true(cond)


def as_of_timestamp(as_of: dt.datetime) -> Column:
    """The run clock as a ``timestamp_ntz`` literal (folded by Catalyst)."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def as_of_date(as_of: dt.datetime) -> Column:
    """The run's date, ``today``."""
    return F.lit(as_of.date().isoformat()).cast("date")


def months_before(as_of: dt.datetime, months: int) -> Column:
    """``as_of - interval 'n months'`` as a timestamp; day-of-month is clipped."""
    return as_of_timestamp(as_of) - F.make_ym_interval(F.lit(0), F.lit(months))


def mean_of_sums(total: Column, n: Column, scale: int = 2, precision: int = 12) -> Column:
    """Exact mean from a whole-number total and a row count, rounded once, half away
    from zero; NULL for no rows. Partial sums (e.g. per group, before a join) combine
    into the same value."""
    whole, n = total.cast("decimal(30,0)"), n.cast("decimal(20,0)")
    # Whole numbers only: a decimal quotient is cut to a few places before it could be rounded.
    units = F.call_function("div", F.abs(whole) * F.lit(2 * 10**scale) + n, n * F.lit(2))
    signed = F.when(whole < 0, -units).otherwise(units).cast("decimal(20,0)")
    return F.when(n > 0, signed * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal({precision},{scale})")


def char_length_over(col: Column | str, limit: int) -> Column:
    """True when a string is longer than ``limit`` code points once trailing
    spaces are removed (the rule of ``varchar(n)``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(F.rtrim(c)) > F.lit(limit)


def _sized(column: str) -> Column:
    text = F.col(column).cast("string")
    return F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)


def _digest(*parts: Column) -> Column:
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def key_digest(columns: list[str]) -> Column:
    """16 bytes that stand for a key of strings, dates or whole numbers; NULL if any part is NULL."""
    return _digest(*[_sized(c) for c in columns])


def row_digest(columns: list[str]) -> Column:
    """16 bytes that stand for the values of a row, in which NULL differs from the empty string."""
    return _digest(*[F.coalesce(_sized(c), F.lit("-")) for c in columns])
