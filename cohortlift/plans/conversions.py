"""How notifications lead to top-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.functions.scalar import micros_between, safe_ratio
from cohortlift.operators.asof import latest_before
from cohortlift.plans.feeds import normalised_events

HOUR = 3_600_000_000


def notification_conversions(success: DataFrame, events: DataFrame, hours: int = 24) -> DataFrame:
    """Per day with notification clicks: clicks, those that led to a top-up, their share, and the
    top-ups and amount that they led to.

    A successful top-up is credited to the user's latest click at or before it, if that is less than
    ``hours`` old, so none counts twice.  Top-ups count on the day of their click.
    """
    clicks = (normalised_events(events)
              .where((F.col("event_type") == "notification_click") & F.col("user_id").isNotNull())
              .select("event_id", "user_id", "event_ts").distinct())
    credited = latest_before(success.select("recharge_id", "user_id", "recharge_ts", "amount"), clicks,
                             "user_id", "recharge_ts", "event_ts", "event_id", "click")
    recent = micros_between(F.col("click.at"), F.col("recharge_ts")) < hours * HOUR
    per_click = credited.where(recent).groupBy("click").agg(
        F.count(F.lit(1)).alias("recharges"), F.sum("amount").alias("amount"))
    led = per_click.groupBy(F.to_date("click.at").alias("click_date")).agg(
        F.count(F.lit(1)).alias("converting_clicks"), F.sum("recharges").alias("recharges"),
        F.sum("amount").alias("amount"))
    days = clicks.groupBy(F.to_date("event_ts").alias("click_date")).agg(F.count(F.lit(1)).alias("clicks"))
    converting = F.coalesce("converting_clicks", F.lit(0)).cast("long")
    return days.join(led, "click_date", "left").select(
        "click_date", "clicks", converting.alias("converting_clicks"),
        safe_ratio(converting, F.col("clicks")).alias("conversion_rate"),
        F.coalesce("recharges", F.lit(0)).cast("long").alias("recharges"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"))
