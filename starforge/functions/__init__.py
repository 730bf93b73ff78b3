"""Column expressions shared by the operators and the hospital pipeline."""

from starforge.functions.columns import (
    as_of_date,
    as_of_timestamp,
    char_length_over,
    is_true,
    months_before,
    not_true,
)

__all__ = [
    "as_of_date",
    "as_of_timestamp",
    "char_length_over",
    "is_true",
    "months_before",
    "not_true",
]
