"""Cohort rows that late feed deliveries changed after the nightly scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.plans.cohort import EXPORT_COLUMNS, KEYS, build_cohort
from cohortlift.plans.feeds import successful_recharges
from cohortlift.session import shared_dir

#: When the cohort of a day is scored, in hours after the day's end.
SCORING_HOUR = 2


def _last_missing_night(arrived: Column, hour: int) -> Column:
    """The last cohort day whose scoring a row missed that arrived at this time."""
    return F.date_sub(F.to_date(arrived - F.make_dt_interval(hours=F.lit(hour))), 1)


def _scoring_time(day: Column, hour: int) -> Column:
    return F.date_add(day, 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour))


def _nights(first: Column, last: Column) -> Column:
    """One row for each day from ``first`` to ``last``; none if they are the other way round."""
    return F.explode(F.when(first <= last, F.sequence(first, last))).alias("night")


def touched_by_late_recharges(raw: DataFrame, first_day: dt.date, last_day: dt.date, hour: int) -> DataFrame:
    """Users and cohort days (user_id, night) for which a version of a top-up came too late."""
    of_one = raw.groupBy("recharge_id").agg(
        F.min(F.to_date("recharge_ts")).alias("day"), F.max("ingested_at").alias("arrived"),
        F.collect_set("user_id").alias("users"))  # one user, but for faulty rows
    nights = _nights(F.greatest(F.col("day"), F.lit(first_day)), F.least(_last_missing_night(F.col("arrived"), hour), F.lit(last_day)))
    return of_one.select("users", nights).select(F.explode("users").alias("user_id"), "night").distinct()


def touched_by_late_events(events: DataFrame, first_day: dt.date, last_day: dt.date, hour: int, days: int = 7) -> DataFrame:
    """Users and cohort days (user_id, night) for which an app event of the days before came too late."""
    day = F.to_date("event_ts")
    nights = _nights(F.greatest(F.date_add(day, 1), F.lit(first_day)),
                     F.least(F.date_add(day, days), _last_missing_night(F.col("received_at"), hour), F.lit(last_day)))
    return events.where("user_id is not null").select("user_id", nights).distinct()


def as_scored(pairs: DataFrame, raw: DataFrame, offers: DataFrame, events: DataFrame, consultations: DataFrame,
              profiles: DataFrame, first_day: dt.date, last_day: dt.date, hour: int) -> DataFrame:
    """The cohort rows of ``pairs`` (user_id, night) from what had arrived by each night's scoring.

    All nights are built at once: a user is taken apart into one for each night, with the rows
    known by then.
    """
    def by_night(table: DataFrame, *more: str) -> DataFrame:
        apart = {c: F.struct(F.col(c).alias("id"), "night") for c in ("user_id", *more)}
        return table.withColumns(apart).drop("night")

    # a version may name another user than the latest one does, so whole top-ups come along
    ids = raw.select("user_id", "recharge_id").join(pairs, "user_id").select("recharge_id", "night").distinct()
    known = raw.join(ids, "recharge_id").where(F.col("ingested_at") < _scoring_time(F.col("night"), hour))
    seen = events.join(pairs, "user_id").where((F.col("received_at") < _scoring_time(F.col("night"), hour))
                                               & (F.to_date("event_ts") < F.col("night")))
    recharges = by_night(known.select(*raw.columns, "night"), "recharge_id")
    built = build_cohort(successful_recharges(recharges), recharges, offers, by_night(seen),
                         by_night(consultations.join(pairs, "user_id")), by_night(profiles.join(pairs, "user_id")),
                         first_day, last_day, None)
    scored = built.where(F.col("user_id.night") == F.col("cohort_recharge_date")).withColumn("user_id", F.col("user_id.id"))
    same = (scored["user_id"] == pairs["user_id"]) & (scored["cohort_recharge_date"] == pairs["night"])
    return scored.join(pairs, same, "left_semi")


def _differs(a: Column, b: Column, is_double: bool) -> Column:
    """Whether two values differ; NULL equals NULL, and doubles may differ by a rounding error."""
    if not is_double:
        return ~a.eqNullSafe(b)
    close = F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * 1e-9
    return ~(a.eqNullSafe(b) | F.coalesce(close, F.lit(False)))


def compare_versions(early: DataFrame, late: DataFrame) -> DataFrame:
    """Rows that differ between two versions of a cohort: 'added', 'removed' or 'changed', and
    for the last the names of the features that differ, in column order."""
    kinds = dict(early.dtypes)
    features = [c for c in EXPORT_COLUMNS if c not in KEYS]
    a = early.select(*KEYS, F.struct(*features).alias("early"))
    b = late.select(*KEYS, F.struct(*features).alias("late"))
    named = [F.when(_differs(F.col(f"early.{c}"), F.col(f"late.{c}"), kinds[c] == "double"), F.lit(c)) for c in features]
    change = (F.when(F.col("early").isNull(), "added").when(F.col("late").isNull(), "removed").otherwise("changed"))
    found = a.join(b, KEYS, "full_outer").select(*KEYS, change.alias("change"), F.array_compact(F.array(*named)).alias("features"))
    none = F.array().cast("array<string>")
    return (found.where((F.col("change") != "changed") | (F.size("features") > 0))
            .withColumn("features", F.when(F.col("change") == "changed", F.col("features")).otherwise(none)))


def cohort_late_changes(raw: DataFrame, offers: DataFrame, events: DataFrame, consultations: DataFrame,
                        profiles: DataFrame, first_day: dt.date, last_day: dt.date, hour: int = SCORING_HOUR) -> DataFrame:
    """Per user and cohort day: how the cohort row differs from what the scoring at ``hour`` of the
    next day saw, because top-ups or app events arrived later.

    The latest version of the cohort is built once.  Only users for whom something came late are
    built again as they were at scoring time, which are few.
    """
    shared_dir(raw.sparkSession)
    late = build_cohort(successful_recharges(raw), raw, offers, events, consultations, profiles, first_day, last_day,
                        None).checkpoint(eager=True)
    in_cohort = late.select("user_id", F.col("cohort_recharge_date").alias("night"))
    by_events = touched_by_late_events(events, first_day, last_day, hour).join(in_cohort, ["user_id", "night"], "left_semi")
    pairs = touched_by_late_recharges(raw, first_day, last_day, hour).union(by_events).distinct().checkpoint(eager=True)
    early = as_scored(pairs, raw, offers, events, consultations, profiles, first_day, last_day, hour)
    same = (late["user_id"] == pairs["user_id"]) & (late["cohort_recharge_date"] == pairs["night"])
    return compare_versions(early, late.join(pairs, same, "left_semi"))
