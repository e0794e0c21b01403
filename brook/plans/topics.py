"""Encoding rows as keyed JSON messages for topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.plans.events import EVENT_COLUMNS, load_valid_events
from brook.plans.payments import payment_status_table
from brook.sources.tables import read_table

# ISO-8601 in UTC with microseconds, e.g. 2026-03-01T00:12:39.812572Z.
ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC",
                "timestampFormat": ISO_MICROS_UTC}


def iso_utc(ts: str | Column) -> Column:
    """A timestamp as ISO-8601 UTC text with six fractional digits and Z.

    Requires the session time zone to be UTC (see brook.session)."""
    return F.date_format(ts, ISO_MICROS_UTC)


def json_value(*cols: Column) -> Column:
    """One JSON object of `cols`, nulls written as JSON null, as UTF-8 bytes."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS).cast("binary")


def topic_records(events: DataFrame, partitions: int = 4) -> DataFrame:
    """Shared-table events as topic records keyed by user id."""
    value = json_value(
        F.col("event_id"), iso_utc(F.col("ts").cast("timestamp")).alias("ts"),
        F.col("user_id"), F.col("event_type"), F.col("value"),
        F.col("props"))
    return events.select(
        F.col("user_id").cast("string").cast("binary").alias("key"),
        value.alias("value"), F.lit("events").alias("topic"),
        F.pmod(F.col("user_id"), F.lit(partitions)).cast("int")
        .alias("partition"),
        F.col("event_id").alias("offset"),
        F.col("ts").cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"))


def events_as_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared events table shaped like topic records."""
    return topic_records(read_table(spark, data_dir, "events"))


def encode_payment_status(status: DataFrame) -> DataFrame:
    """One message per payment: key payment_id, value every column as JSON
    with timestamps in ISO UTC micros and amount as a two-decimal string."""
    value = json_value(
        F.col("payment_id"), F.col("status"), F.col("update_seq"),
        F.col("amount").cast("decimal(12,2)").cast("string").alias("amount"),
        F.col("currency"), F.col("user_id"), F.col("checkout_event_id"),
        iso_utc("created_at").alias("created_at"),
        iso_utc("updated_at").alias("updated_at"), F.col("n_updates"))
    return status.select("payment_id",
                         F.col("payment_id").cast("binary").alias("key"),
                         value.alias("value"),
                         F.lit("payment-status").alias("topic"))


def topic_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's current status as a keyed JSON message."""
    return encode_payment_status(payment_status_table(spark, data_dir))


REPUBLISH_COLUMNS = [c for c in EVENT_COLUMNS
                     if c not in ("partition", "offset", "record_time")]


def enriched_messages(events: DataFrame, users: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Valid events with user and product attributes as keyed messages."""
    u = users.select("user_id", "segment", "country")
    p = products.select("product_id", "title", "category")
    j = events.join(u, "user_id", "left").join(p, "product_id", "left")
    cols = [iso_utc(c).alias(c) if c == "event_time" else F.col(c)
            for c in REPUBLISH_COLUMNS]
    value = json_value(*cols, F.col("segment"), F.col("country"),
                       F.col("title"), F.col("category"))
    key = F.coalesce(F.col("user_id").cast("string"), F.col("anon_id"))
    return j.select("event_id", key.cast("binary").alias("key"),
                    value.alias("value"),
                    F.lit("app-events-enriched").alias("topic"))


def enriched_event_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched valid events as messages for the downstream topic."""
    return enriched_messages(load_valid_events(spark, data_dir),
                             read_table(spark, data_dir, "app_users"),
                             read_table(spark, data_dir, "products"))
