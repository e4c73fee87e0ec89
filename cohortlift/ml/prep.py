"""Fitted preprocessing: median and mode fill values, category vocabularies,
one-hot indicators and the dense feature vector.

Every statistic is fitted on training rows only and applied unchanged to the
rows to be scored.  Only the fitted values (one per feature, plus the
vocabularies) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.columns import FeatureRoles
from cohortlift.functions.scalar import blank_to_null, nan_to_null
from cohortlift.operators.approx import approx_median_fill
from cohortlift.operators.ranking import running_counts


def _numeric_long(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"),
                               nan_to_null(F.col(f).cast("double")).alias("value")) for f in numeric])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def impute_median(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Exact median of each numeric feature's non-null values (NaN is null).

    ``fill_value`` is the middle value, or the mean of the two middle values for
    an even count; NULL when the column has no value.  Equal values are counted
    first, and the distinct ones are put in order by a distributed sort, so neither
    a flag that most rows share nor a column of many values lands in one task.
    Returns ``feature, fill_value, non_null``.
    """
    spark = df.sparkSession
    names = spark.createDataFrame([(f, i) for i, f in enumerate(numeric)], "feature string, __pos int")
    if not numeric:
        return names.select("feature", F.lit(None).cast("double").alias("fill_value"),
                            F.lit(0).cast("long").alias("non_null"))
    values = _numeric_long(df, numeric).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("__n"))
    counted = running_counts(values, [F.col("value").asc()], "__n", ["feature"], "__before", "__m")
    lo = F.floor((F.col("__m") + 1) / 2)
    hi = F.floor((F.col("__m") + 2) / 2)
    # one value holds both middle places, or two neighbours hold one each
    middle = (counted.where((F.col("__before") < hi) & (F.col("__before") + F.col("__n") >= lo))
              .groupBy("feature").agg(F.avg("value").alias("fill_value"),
                                      F.max("__m").cast("long").alias("non_null")))
    return (F.broadcast(names).join(middle, "feature", "left")
            .select("feature", "fill_value", F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
                    "__pos")
            .orderBy("__pos").drop("__pos"))


def impute_mode(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Most frequent non-null value of each categorical feature, ties to the
    smallest value; the empty string counts as null.  Values are compared as
    stored.  Returns ``feature, fill_value, rows`` (NULL and 0 for an all-null
    column).  Two plain aggregations, no per-feature buffer of values."""
    spark = df.sparkSession
    names = spark.createDataFrame([(f, i) for i, f in enumerate(categorical)], "feature string, __pos int")
    if not categorical:
        return names.select("feature", F.lit(None).cast("string").alias("fill_value"),
                            F.lit(0).cast("long").alias("rows"))
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"),
                               blank_to_null(F.col(f).cast("string")).alias("value")) for f in categorical])
    counts = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows")))
    best = counts.groupBy("feature").agg(F.max("rows").alias("rows"))
    mode = (counts.join(best, ["feature", "rows"])
            .groupBy("feature").agg(F.min("value").alias("fill_value"), F.max("rows").alias("rows")))
    return (F.broadcast(names).join(mode, "feature", "left")
            .select("feature", "fill_value", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "__pos")
            .orderBy("__pos").drop("__pos"))


@dataclass(frozen=True)
class FillValues:
    """Fitted fill values and vocabularies, small enough for the driver."""

    numeric: dict[str, float]          # feature -> median (features with no value dropped)
    categorical: dict[str, str]        # feature -> mode
    vocab: dict[str, list[str]]        # feature -> sorted distinct filled values

    @property
    def numeric_features(self) -> list[str]:
        return list(self.numeric)

    def slot_names(self) -> list[str]:
        names = list(self.numeric)
        for f, values in self.vocab.items():
            names += [f"{f}_{v}" for v in values]
        return names

    def slot_sources(self) -> list[str]:
        """The feature of each slot."""
        return [*self.numeric, *(f for f, values in self.vocab.items() for _ in values)]


def filled_category(col: str, mode: str | None) -> Column:
    c = blank_to_null(F.col(col).cast("string"))
    return F.coalesce(c, F.lit(mode)) if mode is not None else c


def fit_fill_values(train: DataFrame, roles: FeatureRoles, exact_medians: bool = True) -> FillValues:
    """Fit medians, modes and vocabularies on the training rows.

    ``exact_medians=False`` uses the approximate median (a bounded sketch per
    column, rank error about 1e-4), for very large training cohorts.
    """
    if exact_medians:
        median_rows = impute_median(train, roles.numeric)
    else:
        median_rows = approx_median_fill(train, roles.numeric)
    medians = {r["feature"]: r["fill_value"] for r in median_rows.collect()}
    numeric = {f: float(medians[f]) for f in roles.numeric if medians.get(f) is not None}
    modes = {r["feature"]: r["fill_value"] for r in impute_mode(train, roles.categorical).collect()}
    vocab: dict[str, list[str]] = {f: [] for f in roles.categorical}
    if roles.categorical:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), filled_category(f, modes.get(f)).alias("value"))
                          for f in roles.categorical])
        for r in (train.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct().collect()):
            vocab[r["feature"]].append(r["value"])
    vocab = {f: sorted(v) for f, v in vocab.items()}
    return FillValues(numeric, {f: modes.get(f) for f in roles.categorical}, vocab)


def one_hot_long(df: DataFrame, fills: FillValues, keys: Sequence[str]) -> DataFrame:
    """One row per input row, categorical feature and vocabulary value:
    ``encoded = feature + '_' + value`` and ``indicator`` 1 or 0.  A value not in
    the vocabulary gives 0 for every indicator of that feature."""
    spark = df.sparkSession
    vocab_rows = [(f, v) for f, values in fills.vocab.items() for v in values]
    vocab = spark.createDataFrame(vocab_rows, "feature string, vocab_value string")
    feats = list(fills.vocab)
    if not feats:
        return spark.createDataFrame([], "feature string, encoded string, indicator int")
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), filled_category(f, fills.categorical[f]).alias("value"))
                      for f in feats])
    long_df = df.select(*keys, F.inline(pairs))
    # The vocabulary is already held on the driver; a shuffle join on a handful
    # of feature names would put all rows in a handful of tasks.
    return (long_df.join(F.broadcast(vocab), "feature")
            .select(*keys, "feature", F.concat_ws("_", F.col("feature"), F.col("vocab_value")).alias("encoded"),
                    F.coalesce((F.col("value") == F.col("vocab_value")).cast("int"), F.lit(0)).alias("indicator")))


def feature_array(fills: FillValues) -> Column:
    """The dense feature vector as ``array<double>``: filled numeric features,
    then one-hot indicators, in slot order."""
    slots = [F.coalesce(nan_to_null(F.col(f).cast("double")), F.lit(v)) for f, v in fills.numeric.items()]
    for f, values in fills.vocab.items():
        filled = filled_category(f, fills.categorical[f])
        slots += [F.coalesce((filled == F.lit(v)).cast("double"), F.lit(0.0)) for v in values]
    return F.array(*slots) if slots else F.array().cast("array<double>")
