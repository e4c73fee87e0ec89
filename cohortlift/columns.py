"""Column roles of a cohort table and the resolution of its feature list."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlift.functions.scalar import is_numeric_type


@dataclass(frozen=True)
class CohortColumns:
    """Names of the non-feature columns of a cohort table.

    Every other column of the labelled table is a feature, in table order.
    ``ignored`` lists columns of the scoring table that are never features
    (for example the export timestamp).
    """

    user_id: str = "user_id"
    cohort_date: str = "cohort_recharge_date"
    label: str = "future_recharged"
    ignored: tuple[str, ...] = ("exported_at",)

    @property
    def keys(self) -> list[str]:
        return [self.user_id, self.cohort_date]

    def non_features(self) -> set[str]:
        return {self.user_id, self.cohort_date, self.label, *self.ignored}


DEFAULT_COLUMNS = CohortColumns()


@dataclass(frozen=True)
class FeatureRoles:
    """The feature list of a labelled cohort, split by kind, in table order."""

    features: tuple[str, ...]
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    def position(self, name: str) -> int:
        return self.features.index(name) + 1


def resolve_roles(schema: T.StructType, cols: CohortColumns = DEFAULT_COLUMNS) -> FeatureRoles:
    """Every column but id, date and label (and ignored ones) is a feature.

    Integer, decimal, floating and boolean columns are numeric; all others are
    categorical.  Arrays, maps and structs cannot be features and are rejected.
    """
    skip = cols.non_features()
    features, numeric, categorical = [], [], []
    for field in schema.fields:
        if field.name in skip:
            continue
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            raise ValueError(f"feature {field.name!r} has unsupported type {field.dataType.simpleString()}")
        features.append(field.name)
        (numeric if is_numeric_type(field.dataType) else categorical).append(field.name)
    return FeatureRoles(tuple(features), tuple(numeric), tuple(categorical))


def feature_roles(df: DataFrame, cols: CohortColumns = DEFAULT_COLUMNS) -> DataFrame:
    """One row per feature: position (1..), name and 'numeric' or 'categorical'.

    Only the schema is read, so the result is the same for an empty table.
    """
    roles = resolve_roles(df.schema, cols)
    rows = [(i + 1, f, "numeric" if f in roles.numeric else "categorical")
            for i, f in enumerate(roles.features)]
    spark: SparkSession = df.sparkSession
    return spark.createDataFrame(rows, "position int, feature string, feature_type string")


def check_scoring_columns(df: DataFrame, features: list[str] | tuple[str, ...]) -> None:
    """A feature missing from the table to be scored is an error; extras are ignored."""
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"cohort to score lacks columns of the model: {missing}")


def select_output(df: DataFrame, cols: CohortColumns = DEFAULT_COLUMNS,
                  score_col: str = "propensity_score") -> DataFrame:
    """The identity columns the table has (id, then date) and the score; every
    feature and helper column is dropped."""
    return df.select(*[c for c in cols.keys if c in df.columns], score_col)
