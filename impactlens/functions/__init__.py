"""Column expressions shared by the operators."""

from impactlens.functions.columns import (
    FLAG_COLUMNS,
    five_minute_bucket,
    is_error,
    count_measure,
    double_measure,
    parse_flag,
    safe_div,
    status_class,
)

__all__ = [
    "FLAG_COLUMNS",
    "five_minute_bucket",
    "is_error",
    "count_measure",
    "double_measure",
    "parse_flag",
    "safe_div",
    "status_class",
]
