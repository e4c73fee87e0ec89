"""Explicit schemas and readers for the wallet app's tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Feeds are always read with their declared schema, so a drifting upstream file
fails loudly instead of changing types silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.functions.scalar import nan_to_null

RECHARGES_SCHEMA = T.StructType([
    T.StructField("recharge_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("recharge_ts", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("offer_code", T.StringType()),
    T.StructField("balance_after", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

APP_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("props", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

APP_USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("signup_ts", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("campaign_code", T.StringType()),
    T.StructField("city_tier", T.StringType()),
    T.StructField("push_enabled", T.BooleanType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

CAMPAIGNS_SCHEMA = T.StructType([
    T.StructField("campaign_code", T.StringType()),
    T.StructField("acquisition_source", T.StringType()),
    T.StructField("campaign_group", T.StringType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("launched_on", T.DateType()),
    T.StructField("budget", T.DoubleType()),
])

OFFERS_SCHEMA = T.StructType([
    T.StructField("offer_code", T.StringType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("discount_pct", T.DoubleType()),
    T.StructField("min_amount", T.DoubleType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

CONSULTATIONS_SCHEMA = T.StructType([
    T.StructField("consultation_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("is_free", T.BooleanType()),
    T.StructField("paid_minutes", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
])

# The cohort export: id, date, the 21 features in export order, then the label.
COHORT_FEATURE_FIELDS = [
    T.StructField("recharge_amount_on_day", T.DoubleType()),
    T.StructField("recharge_count_on_day", T.LongType()),
    T.StructField("wallet_balance_after_recharge", T.DoubleType()),
    T.StructField("days_since_signup", T.LongType()),
    T.StructField("lifetime_recharge_count_before_day", T.LongType()),
    T.StructField("lifetime_recharge_amount_before_day", T.DoubleType()),
    T.StructField("sessions_last_7d", T.LongType()),
    T.StructField("app_launches_last_7d", T.LongType()),
    T.StructField("notifications_clicked_last_7d", T.LongType()),
    T.StructField("consultations_last_7d", T.LongType()),
    T.StructField("paid_consult_minutes_last_7d", T.DoubleType()),
    T.StructField("avg_consult_rating", T.DoubleType()),
    T.StructField("has_used_coupon_on_day", T.LongType()),
    T.StructField("has_done_promo_recharge", T.LongType()),
    T.StructField("is_free_consultation_taken", T.LongType()),
    T.StructField("has_push_enabled", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("acquisition_source", T.StringType()),
    T.StructField("campaign_group", T.StringType()),
    T.StructField("city_tier", T.StringType()),
]
COHORT_KEY_FIELDS = [
    T.StructField("user_id", T.LongType()),
    T.StructField("cohort_recharge_date", T.DateType()),
]
COHORT_TRAIN_SCHEMA = T.StructType(
    COHORT_KEY_FIELDS + COHORT_FEATURE_FIELDS + [T.StructField("future_recharged", T.LongType())])
COHORT_SCORE_SCHEMA = T.StructType(
    COHORT_KEY_FIELDS + COHORT_FEATURE_FIELDS + [T.StructField("exported_at", T.TimestampNTZType())])

SCHEMAS = {
    "recharges": RECHARGES_SCHEMA,
    "app_events": APP_EVENTS_SCHEMA,
    "app_users": APP_USERS_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
    "offers": OFFERS_SCHEMA,
    "consultations": CONSULTATIONS_SCHEMA,
    "cohort_train": COHORT_TRAIN_SCHEMA,
    "cohort_score": COHORT_SCORE_SCHEMA,
}

# Strings that a CSV export uses for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def clean_cohort(df: DataFrame, tokens: tuple[str, ...] = ("",)) -> DataFrame:
    """Missing values become NULL: listed string tokens in string columns and NaN
    in floating columns.  Every other value, case and blanks included, is kept."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType) and tokens:
            c = F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c).cast(field.dataType)
        out.append(c.alias(field.name))
    return df.select(*out)


_CANDIDATES = [("bigint", T.LongType()), ("double", T.DoubleType()), ("boolean", T.BooleanType()),
               ("date", T.DateType()), ("timestamp_ntz", T.TimestampNTZType())]


def infer_text_schema(text: DataFrame) -> T.StructType:
    """Types for all-string columns whose missing values are already NULL.

    One aggregation counts, per column and candidate type, the values that do
    not cast; a column takes the first type every value casts to (integer,
    floating, boolean, date, timestamp), else it stays a string.  An all-NULL
    column stays a string.
    """
    checks = []
    for i, c in enumerate(text.columns):
        col = F.col(c)
        checks.append(F.count(col).alias(f"n{i}"))
        for j, (name, _) in enumerate(_CANDIDATES):
            checks.append(F.count_if(col.isNotNull() & col.try_cast(name).isNull()).alias(f"bad{i}_{j}"))
    row = text.agg(*checks).first()
    fields = []
    for i, c in enumerate(text.columns):
        chosen: T.DataType = T.StringType()
        if row[f"n{i}"]:
            for j, (_, dtype) in enumerate(_CANDIDATES):
                if row[f"bad{i}_{j}"] == 0:
                    chosen = dtype
                    break
        fields.append(T.StructField(c, chosen))
    return T.StructType(fields)


def read_cohort(spark: SparkSession, path: str, fmt: str = "parquet",
                schema: T.StructType | None = None,
                tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Read a cohort export: exact repeats count once, missing tokens become NULL.

    Repeats are removed on the raw rows, so the row count equals the number of
    distinct input rows.  CSV input is read as text and cast to ``schema`` after
    the tokens are nulled, so a stray ``NA`` cannot turn a numeric column into
    text; without a schema the types are inferred from the nulled text.  Columns go
    by the names in the header, in any order.
    """
    if fmt == "csv":
        reader = spark.read.option("header", True).option("escape", '"').option("emptyValue", "")
        raw = reader.option("inferSchema", False).csv(path)
        nulled = clean_cohort(raw.distinct(), tokens)
        schema = schema or infer_text_schema(nulled)
        return clean_cohort(nulled.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                            for f in schema.fields]), ())
    reader = spark.read if schema is None else spark.read.schema(schema)
    return clean_cohort(reader.parquet(path).distinct(), tokens)


def distinct_cohort(spark: SparkSession, data_dir: str, name: str,
                    tokens: tuple[str, ...] = ("",)) -> DataFrame:
    """Distinct rows of a cohort table with empty strings and NaN as NULL."""
    return clean_cohort(read_table(spark, data_dir, name).distinct(), tokens)
