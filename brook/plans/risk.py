"""What a device and a user did just before a checkout, for scoring its risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.operators.trailing import (DAY_SECONDS, HOUR_SECONDS, counted_for, distinct_for,
                                      later, trailing_sums)
from brook.plans.events import load_valid_events
from brook.plans.payments import captured, load_valid_updates, to_eur
from brook.session import materialize
from brook.sources.tables import read_table

DAY = DAY_SECONDS
WEEK = 7 * DAY_SECONDS


def checkout_features(events: DataFrame, updates: DataFrame, fx: DataFrame) -> DataFrame:
    """One row per checkout with counts over the hour, day and week before it.

    Nothing at or after the checkout's time changes its row.  The figures of a
    device are null without a device id, those of a user without a user id."""
    seen = materialize(events.select("event_id", "event_type", "event_time", "anon_id",
                                     "user_id"))
    checkouts = seen.where("event_type = 'checkout_started'").drop("event_type")
    one = F.lit(1).cast("long")
    by_device = [
        counted_for(seen, ["anon_id"], "event_time", later("event_time", HOUR_SECONDS),
                    "device_events_1h", one),
        distinct_for(seen, ["anon_id"], "event_time", "user_id", "event_id", WEEK,
                     "device_users_7d")]
    # Sums in decimals: what is taken away again leaves exactly nothing.
    eur = to_eur(captured(updates), fx, "event_time").where("amount_eur is not null")
    by_user = [
        counted_for(checkouts, ["user_id"], "event_time", later("event_time", DAY),
                    "user_checkouts_24h", one),
        counted_for(updates.where("status = 'failed'"), ["user_id"], "event_time",
                    later("event_time", DAY), "user_failed_24h", one),
        counted_for(eur, ["user_id"], "event_time", later("event_time", WEEK),
                    "user_captured_eur_7d", F.col("amount_eur").cast("decimal(38,12)"))]
    rows = trailing_sums(checkouts, by_device, ["anon_id"], "event_time")
    rows = trailing_sums(rows, by_user, ["user_id"], "event_time")
    return rows.select(
        "event_id", "event_time", "anon_id", "user_id", "device_events_1h", "device_users_7d",
        "user_checkouts_24h", "user_failed_24h",
        F.col("user_captured_eur_7d").cast("double").alias("user_captured_eur_7d"))


def checkout_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk features of every checkout."""
    return checkout_features(load_valid_events(spark, data_dir),
                             materialize(load_valid_updates(spark, data_dir)),
                             read_table(spark, data_dir, "fx_rates"))
