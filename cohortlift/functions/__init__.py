"""Column-level helpers (rounding, cleaning, hashing) used across the library."""

from cohortlift.functions.scalar import (
    blank_to_null,
    floor_seconds,
    greatest1,
    hour_start,
    is_numeric_type,
    micros_between,
    nan_to_null,
    norm_text,
    ratio_or_zero,
    round4,
    safe_ratio,
    unit_uniform,
    wall_clock_micros,
)

__all__ = [
    "blank_to_null",
    "floor_seconds",
    "greatest1",
    "hour_start",
    "is_numeric_type",
    "micros_between",
    "nan_to_null",
    "norm_text",
    "ratio_or_zero",
    "round4",
    "safe_ratio",
    "unit_uniform",
    "wall_clock_micros",
]
