"""Column expressions shared by the operators.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round4(col: Column | str) -> Column:
    """Round to 4 decimal places, halves to even.

    ``rint(x * 1e4) / 1e4`` reproduces NumPy's rounding of report values; Spark's
    ``round`` and ``bround`` work on the decimal expansion and disagree with it on
    some halves.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(10000.0)) / F.lit(10000.0)


def norm_text(col: Column | str) -> Column:
    """Trim blanks and lower-case: how feed codes such as status are compared."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def blank_to_null(col: Column | str) -> Column:
    """The empty string becomes NULL; every other string is kept as stored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL (NaN would otherwise win every max and poison every mean)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def greatest1(col: Column) -> Column:
    """Denominator floor ``max(x, 1)``."""
    return F.greatest(col, F.lit(1))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or NULL (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0 when ``den`` is 0."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock (timestamp_ntz) value.

    Built from the value's own date and clock fields, so no session time zone
    (and no daylight-saving gap) is involved.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.extract(F.lit("SECOND"), c)
    return (F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000)
            + F.hour(c).cast("long") * F.lit(3_600_000_000)
            + F.minute(c).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end`` (wall-clock timestamps)."""
    return wall_clock_micros(end) - wall_clock_micros(start)


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal from a naive ``datetime``, without passing
    through any time zone (``lit`` of a datetime would make a zoned timestamp)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """The wall-clock hour a timestamp_ntz value falls in, as timestamp_ntz."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def floor_seconds(micros: Column) -> Column:
    """Whole seconds rounded down (also for negative spans)."""
    whole = micros - F.pmod(micros, F.lit(1_000_000))
    return (whole / F.lit(1_000_000)).cast("long")


def unit_uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform draw in [0, 1) fixed by ``seed`` and the row's values.

    It is a hash of the values, not a random stream, so it does not change with
    partitioning or task retries.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.NumericType, T.BooleanType))
