"""Column expressions used across the layers and reports. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from triplake.functions.expressions import (
    calendar_parts,
    cast_numeric,
    cents,
    date_key,
    decode_flag,
    decode_labels,
    duration_minutes,
    exact_decimal,
    format_amount,
    half_up_mean,
    money_sum,
    rounded_ratio,
    surrogate_key,
    time_parts,
    unit_suffix,
)

__all__ = [
    "calendar_parts",
    "cast_numeric",
    "cents",
    "date_key",
    "decode_flag",
    "decode_labels",
    "duration_minutes",
    "exact_decimal",
    "format_amount",
    "half_up_mean",
    "money_sum",
    "rounded_ratio",
    "surrogate_key",
    "time_parts",
    "unit_suffix",
]
