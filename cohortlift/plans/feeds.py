"""Raw feed jobs: validation and quarantine, current state of each top-up, the user
dimension, app sessions, arrival delays and daily top-up summaries.

Conventions: feed codes (status, event type) are compared trimmed and
lower-cased; a top-up's day is the calendar date of ``recharge_ts``; an event's
day is the calendar date of ``event_ts`` (client time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.functions.scalar import floor_seconds, micros_between, norm_text, safe_ratio
from cohortlift.sources.sinks import write_partitions

STATUSES = ("success", "failed", "pending", "reversed")
RECHARGE_COLUMNS = ["recharge_id", "user_id", "recharge_ts", "recharge_date", "amount", "status",
                    "payment_method", "offer_code", "balance_after", "ingested_at"]
#: Of two versions of a recharge, the greater by these columns is the later one (NULL lowest).
VERSION_ORDER = ["ingested_at", "status", *[c for c in RECHARGE_COLUMNS if c not in ("ingested_at", "status", "recharge_id")]]


# --------------------------------------------------------------------------- recharges

def recharge_problems(df: DataFrame) -> Column:
    """Why a raw top-up row is rejected (NULL when it is valid)."""
    status = norm_text("status")
    return (F.when(F.col("amount").isNull(), F.lit("null_amount"))
             .when(F.col("amount") <= 0, F.lit("non_positive_amount"))
             .when(status.isNull() | ~status.isin(*STATUSES), F.lit("unknown_status")))


def split_recharges(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct raw rows split into (clean, quarantined).

    Clean rows have the status normalised and ``recharge_date`` added; every
    other value passes unchanged.  Quarantined rows keep their raw values and get
    a ``reason``.  Copies are dropped on the raw rows, so clean rows plus distinct
    quarantined rows equal the distinct input rows.
    """
    distinct = raw.distinct().withColumn("__problem", recharge_problems(raw))
    clean = (distinct.where(F.col("__problem").isNull())
             .withColumn("status", norm_text("status"))
             .withColumn("recharge_date", F.to_date("recharge_ts"))
             .select(*RECHARGE_COLUMNS))
    rejected = (distinct.where(F.col("__problem").isNotNull())
                .withColumnRenamed("__problem", "reason"))
    return clean, rejected


def clean_recharges(raw: DataFrame) -> DataFrame:
    """The valid, distinct top-up rows (every version of a recharge kept)."""
    return split_recharges(raw)[0]


def recharge_state(raw: DataFrame) -> DataFrame:
    """Current state of every recharge straight from the raw feed.

    The feed is hash-partitioned once by ``recharge_id``; removing copies, removing
    re-spelled duplicates and picking the latest version are all keyed by a
    superset of ``recharge_id``, so none of them shuffles again.  A recharge has a
    handful of versions, so no key is hot.
    """
    return current_state(clean_recharges(raw.repartition("recharge_id")))


def ingest_recharges(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate the feed, write the clean table partitioned by ``recharge_date``
    (replacing only the days present in the input) and the rejected rows with a
    reason to the quarantine table.  Rerunning on the same input gives the same
    tables.  Returns the clean rows."""
    clean, rejected = split_recharges(raw)
    write_partitions(clean, clean_path, "recharge_date", "recharge_id")
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return clean


def current_state(clean: DataFrame) -> DataFrame:
    """The latest version of each recharge: the row with the latest ``ingested_at``,
    ties to the alphabetically greatest status, and any remaining tie to the
    greatest row by the other columns in table order (NULL lowest); ``versions``
    counts the distinct valid rows of the recharge.

    One aggregation keyed by ``recharge_id``; the winner is the maximum of a
    struct led by ``(ingested_at, status)``, computed partially before the shuffle.
    """
    distinct = clean.distinct()
    latest = distinct.groupBy("recharge_id").agg(F.max(F.struct(*VERSION_ORDER)).alias("__v"),
                                                 F.count(F.lit(1)).alias("versions"))
    return latest.select("recharge_id", *[F.col(f"__v.{c}").alias(c) for c in RECHARGE_COLUMNS
                                          if c != "recharge_id"], "versions").select(*RECHARGE_COLUMNS, "versions")


def latest_versions(feed: DataFrame, *more: Column) -> DataFrame:
    """Per ``recharge_id``, its latest valid version (``latest``, NULL without one) and all users that
    its rows name, since a correction may name another one and the earlier must hear of it; with
    ``more`` aggregates.  One aggregation without joins, so ``feed`` may be a stream."""
    rows = feed.withColumns({"valid": recharge_problems(feed).isNull(), "status": norm_text("status"),
                             "recharge_date": F.to_date("recharge_ts")})
    return rows.groupBy("recharge_id").agg(F.max(F.when(F.col("valid"), F.struct(*VERSION_ORDER))).alias("latest"),
                                           F.collect_set("user_id").alias("users"), *more)


def successful_recharges(raw: DataFrame) -> DataFrame:
    """Current states whose status is success."""
    return recharge_state(raw).where(F.col("status") == "success")


def newer_than(a: str, b: str) -> Column:
    """Row ``a`` supersedes row ``b``, in the order that :func:`current_state` uses."""
    def order(row: str) -> Column:
        return F.struct(*[F.col(f"{row}.{c}") for c in VERSION_ORDER])

    return order(a) > order(b)


def merge_states(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``target`` by ``recharge_id`` (both current-state
    tables over disjoint ingest-time ranges): the newer row wins and ``versions``
    add up.  Recharges present on one side only pass through."""
    t = target.select(F.col("recharge_id"), F.struct(*[c for c in RECHARGE_COLUMNS if c != "recharge_id"],
                                                     "versions").alias("t"))
    u = updates.select(F.col("recharge_id"), F.struct(*[c for c in RECHARGE_COLUMNS if c != "recharge_id"],
                                                      "versions").alias("u"))
    joined = t.join(u, "recharge_id", "full_outer")
    pick = F.when(F.col("t").isNull(), F.col("u")).when(F.col("u").isNull(), F.col("t")) \
            .when(newer_than("u", "t"), F.col("u")).otherwise(F.col("t"))
    versions = F.coalesce(F.col("t.versions"), F.lit(0)) + F.coalesce(F.col("u.versions"), F.lit(0))
    return joined.select("recharge_id", pick.alias("__w"), versions.alias("versions")).select(
        "recharge_id", *[F.col(f"__w.{c}").alias(c) for c in RECHARGE_COLUMNS if c != "recharge_id"],
        F.col("versions").cast("long").alias("versions"))


# --------------------------------------------------------------------------- users

def canonical_spelling(df: DataFrame, col: str) -> DataFrame:
    """For each trimmed, case-folded value of ``col``: the most frequent trimmed
    spelling over the whole table, ties to the smallest.  One row per value."""
    trimmed = F.trim(F.col(col))
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(F.lower(trimmed).alias("__k"), trimmed.alias("__spelling"))
              .agg(F.count(F.lit(1)).alias("__n")))
    best = counts.groupBy("__k").agg(F.max("__n").alias("__n"))
    return (counts.join(best, ["__k", "__n"]).groupBy("__k")
            .agg(F.min("__spelling").alias(f"__{col}")))


def load_user_profiles(users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per user with cleaned country and device spellings, trimmed city
    tier, signup date, and acquisition source and campaign group resolved from
    the campaign code ('Organic' without a code; group 'Unmapped' when the code is
    missing or unknown)."""
    country = canonical_spelling(users, "country")
    device = canonical_spelling(users, "device_type")
    camp = campaigns.select("campaign_code", F.col("acquisition_source").alias("__src"),
                            F.col("campaign_group").alias("__grp"))
    joined = (users
              .join(country, F.lower(F.trim(users["country"])) == country["__k"], "left").drop("__k")
              .join(device, F.lower(F.trim(users["device_type"])) == device["__k"], "left").drop("__k")
              .join(camp, "campaign_code", "left"))
    return joined.select(
        "user_id", F.to_date("signup_ts").alias("signup_date"),
        F.col("__country").alias("country"), F.col("__device_type").alias("device_type"),
        F.trim("city_tier").alias("city_tier"), "push_enabled",
        F.when(F.col("campaign_code").isNull(), F.lit("Organic")).otherwise(F.col("__src"))
         .alias("acquisition_source"),
        F.coalesce(F.col("__grp"), F.lit("Unmapped")).alias("campaign_group"))


# --------------------------------------------------------------------------- events

def normalised_events(events: DataFrame) -> DataFrame:
    """Events with ``event_type`` trimmed and lower-cased and ``event_date`` added."""
    return (events.withColumn("event_type", norm_text("event_type"))
            .withColumn("event_date", F.to_date("event_ts")))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: owner (smallest user id), start, end, whole-second
    duration, distinct events, app launches and screen views.

    Copies of an event share its session, so the first aggregation (keyed by
    session and event) removes them and the second rolls events up per session;
    both aggregate partially before their shuffle, so a very busy session does
    not land whole in one task.
    """
    ev = normalised_events(events).where(F.col("session_id").isNotNull())
    per_event = ev.groupBy("session_id", "event_id").agg(
        F.min("user_id").alias("user_id"), F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.max((F.col("event_type") == "app_launch").cast("int")).alias("launch"),
        F.max((F.col("event_type") == "screen_view").cast("int")).alias("view"))
    out = per_event.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.min("first_ts").alias("started_at"),
        F.max("last_ts").alias("ended_at"), F.count(F.lit(1)).alias("events"),
        F.sum("launch").cast("long").alias("app_launches"), F.sum("view").cast("long").alias("screen_views"))
    return out.select("session_id", "user_id", "started_at", "ended_at",
                      floor_seconds(micros_between("started_at", "ended_at")).alias("duration_seconds"),
                      "events", "app_launches", "screen_views")


def late_arrival_report(recharges: DataFrame, events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per feed and arrival day: rows, rows that arrived more than
    ``late_after_seconds`` after they happened, and the largest delay in whole
    seconds (rounded down).  Every raw row counts, copies included."""
    both = (recharges.select(F.lit("recharges").alias("feed"), F.col("recharge_ts").alias("happened"),
                             F.col("ingested_at").alias("arrived"))
            .unionByName(events.select(F.lit("app_events").alias("feed"), F.col("event_ts").alias("happened"),
                                       F.col("received_at").alias("arrived"))))
    delay = micros_between("happened", "arrived")
    agg = (both.groupBy("feed", F.to_date("arrived").alias("arrival_date"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(delay > F.lit(late_after_seconds * 1_000_000)).alias("late_rows"),
                F.max(delay).alias("__max_us")))
    return agg.select("feed", "arrival_date", F.col("rows").cast("long"), F.col("late_rows").cast("long"),
                      floor_seconds(F.col("__max_us")).alias("max_delay_seconds"))


# --------------------------------------------------------------------------- summaries

def user_recharge_summary(state: DataFrame) -> DataFrame:
    """Per user from the current state: successful and failed recharges, amount
    of the successful ones (0 if none), first and last success time and the
    number of distinct days with a success."""
    ok = F.col("status") == "success"
    return state.groupBy("user_id").agg(
        F.count_if(ok).cast("long").alias("successful"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failed"),
        F.coalesce(F.sum(F.when(ok, F.col("amount"))), F.lit(0.0)).alias("amount"),
        F.min(F.when(ok, F.col("recharge_ts"))).alias("first_success_ts"),
        F.max(F.when(ok, F.col("recharge_ts"))).alias("last_success_ts"),
        F.count_distinct(F.when(ok, F.col("recharge_date"))).cast("long").alias("active_days"))


def daily_recharge_totals(success: DataFrame, profiles: DataFrame) -> DataFrame:
    """Successful recharges, paying users and amount per day and user country.

    Recharges are first rolled up per user and day, so the join to the user
    dimension moves one row per active user-day (a heavy user is not a hot key),
    and distinct users become a plain count.
    """
    per_user_day = success.groupBy("user_id", "recharge_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"),
        F.count("amount").alias("n_amount"))
    with_country = per_user_day.join(profiles.select("user_id", "country"), "user_id", "left")
    return with_country.groupBy("recharge_date", "country").agg(
        F.sum("n").cast("long").alias("recharges"), F.count(F.lit(1)).cast("long").alias("users"),
        F.when(F.sum("n_amount") > 0, F.sum("amount")).alias("amount"))


def offer_usage_daily(success: DataFrame, offers: DataFrame) -> DataFrame:
    """Per day and offer type ('coupon', 'promo', 'unknown' code, or 'none'):
    successful recharges, their amount and their share of the day's recharges.

    Recharges are rolled up per day and code before joining the small offers
    dimension."""
    per_code = success.groupBy("recharge_date", "offer_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    typed = per_code.join(offers.select("offer_code", "offer_type"), "offer_code", "left").select(
        "recharge_date", "n", "amount",
        F.when(F.col("offer_code").isNull(), F.lit("none"))
         .otherwise(F.coalesce(F.col("offer_type"), F.lit("unknown"))).alias("offer_type"))
    out = typed.groupBy("recharge_date", "offer_type").agg(
        F.sum("n").cast("long").alias("recharges"), F.sum("amount").alias("amount"))
    day_total = out.groupBy("recharge_date").agg(F.sum("recharges").alias("__day"))
    return (out.join(day_total, "recharge_date")
            .withColumn("share", safe_ratio(F.col("recharges"), F.col("__day"))).drop("__day"))
