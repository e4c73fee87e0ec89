"""Checks of a cohort export: rows the training job must reject, and a column profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.columns import DEFAULT_COLUMNS, CohortColumns


class CohortRejected(ValueError):
    """Raised when a cohort export has rows the training job must not use."""


def non_negative_columns(columns: Sequence[str]) -> list[str]:
    """Columns that can never be negative: amounts, counts and the ``*_last_7d`` /
    ``*_before_day`` windows.  Tenure can be: users may top up before their
    recorded signup."""
    fixed = {"recharge_amount_on_day", "recharge_count_on_day", "wallet_balance_after_recharge"}
    return [c for c in columns if c in fixed or c.endswith("_last_7d") or c.endswith("_before_day")]


def validate_cohort(df: DataFrame, cols: CohortColumns = DEFAULT_COLUMNS) -> DataFrame:
    """One row per distinct rejected row and broken rule: ``user_id``,
    ``cohort_recharge_date``, ``reason``.  An empty result means the export is valid.

    Rules: null_user_id, null_cohort_date, bad_label (null or not 0/1),
    duplicate_key (another distinct row has the same key), negative_value.
    """
    uid, day, label = F.col(cols.user_id), F.col(cols.cohort_date), F.col(cols.label)
    checks = [
        ("null_user_id", uid.isNull()),
        ("null_cohort_date", day.isNull()),
        ("bad_label", label.isNull() | ~label.isin(0, 1)),
    ]
    negatives = [F.col(c) < 0 for c in non_negative_columns(df.columns)]
    if negatives:
        any_negative = negatives[0]
        for cond in negatives[1:]:
            any_negative = any_negative | cond
        checks.append(("negative_value", F.coalesce(any_negative, F.lit(False))))
    found = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    # only keys and reasons are dealt out to count the rows of a key
    flagged = df.distinct().select(uid.alias("user_id"), day.alias("cohort_recharge_date"), found.alias("__r"))
    key_rows = F.count(F.lit(1)).over(Window.partitionBy("user_id", "cohort_recharge_date"))
    repeated = F.col("user_id").isNotNull() & F.col("cohort_recharge_date").isNotNull() & (F.col("__n") > 1)
    reasons = F.concat("__r", F.array(F.when(repeated, F.lit("duplicate_key"))))
    return (flagged.withColumn("__n", key_rows).select("user_id", "cohort_recharge_date", F.explode(reasons).alias("reason"))
            .where(F.col("reason").isNotNull()))


def accepted_rows(df: DataFrame, rejected: DataFrame, cols: CohortColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The rows of ``df`` whose key is not among those that :func:`validate_cohort` rejected."""
    bad = rejected.select(F.col("user_id").alias("__user"), F.col("cohort_recharge_date").alias("__day")).distinct()
    same = F.col(cols.user_id).eqNullSafe(F.col("__user")) & F.col(cols.cohort_date).eqNullSafe(F.col("__day"))
    return df.join(bad, same, "left_anti")


def require_valid(rejected: DataFrame) -> None:
    """Stop when any row is rejected."""
    first = rejected.limit(1).collect()
    if first:
        raise CohortRejected(f"cohort export has rejected rows, e.g. {first[0].asDict()}")


def _missing(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(field.dataType, T.StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def _as_text(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        # Adding 0.0 turns -0.0 into 0.0, which compare equal.
        c = c + F.lit(0.0)
    return c.cast("string")


def cohort_column_quality(df: DataFrame) -> DataFrame:
    """Per column, in table order: rows, missing values (NULL, NaN or ''),
    distinct non-missing values and repeated rows (raw minus distinct rows).

    Distinct values of all columns are counted in one aggregation over a long
    ``(position, value)`` form; values are compared exactly.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(_missing(f)).alias(f"m{i}") for i, f in enumerate(fields)])
    distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("position"),
                               F.when(~_missing(f), _as_text(f)).alias("value"))
                      for i, f in enumerate(fields)])
    distinct_values = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
                       .groupBy("position").agg(F.count_distinct("value").alias("distinct_values")))
    names = F.array(*[F.lit(f.name) for f in fields])
    missing = F.array(*[F.col(f"m{i}") for i in range(len(fields))])
    long_counts = counts.select(
        "rows", (F.col("rows") - distinct_rows).alias("repeated_rows"),
        F.posexplode(F.arrays_zip(names.alias("n"), missing.alias("m"))).alias("pos", "z"))
    return (long_counts.select((F.col("pos") + 1).cast("int").alias("position"),
                               F.col("z.n").alias("column_name"), "rows",
                               F.col("z.m").cast("long").alias("missing"), "repeated_rows")
            .join(distinct_values, "position", "left")
            .select("position", "column_name", "rows", "missing",
                    F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
                    F.col("repeated_rows").cast("long"))
            .orderBy("position"))
