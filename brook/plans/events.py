"""App-event ingestion: decode, validate, quarantine and deduplicate messages.

Every downstream job starts from `valid_events`, the clean event table: one
typed row per event_id, taken from its earliest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions import payload as P
from brook.operators.ranking import keep_first
from brook.sources.tables import read_records

EVENT_COLUMNS = [
    "event_id", "event_type", "event_time", "user_id", "anon_id", "session_id",
    "product_id", "qty", "price", "amount", "currency", "query", "page",
    "error_code", "os", "app_version", "partition", "offset", "record_time",
]

FIRST_DELIVERY = ["timestamp", "partition", "offset"]


def checked_records(records: DataFrame) -> DataFrame:
    """Messages with their decoded payload and `reason` (null when valid), in place of
    a `reason` that they were rejected for before.

    The rules are a step of their own: together with the decoding, Spark generates a
    method of more than 8,000 bytes of code, which the JVM never compiles."""
    return P.pinned(P.with_payload(records.drop("reason")), {"reason": P.invalid_reason()})


def typed_events(checked: DataFrame) -> DataFrame:
    """Valid messages as typed event rows, one per delivery (not deduplicated)."""
    return (checked.where(F.col("reason").isNull())
            .withColumn("event_type", F.col("_type"))
            .withColumn("record_time", F.col("timestamp")))


def valid_events(records: DataFrame) -> DataFrame:
    """The event table: one row per distinct event_id among valid messages,
    from the delivery with the smallest (timestamp, partition, offset)."""
    events = typed_events(checked_records(records))
    first = keep_first(events, ["event_id"], FIRST_DELIVERY)
    return first.select(*EVENT_COLUMNS)


def load_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(read_records(spark, data_dir))


def ingest_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, typed, deduplicated app events (batch form of the ingest job)."""
    return load_valid_events(spark, data_dir)


def quarantined(records: DataFrame) -> DataFrame:
    """Invalid messages, one per (partition, offset), bytes kept unchanged."""
    bad = checked_records(records).where(F.col("reason").isNotNull())
    return (bad.select("partition", "offset", "timestamp", "key", "value",
                       "reason")
            .dropDuplicates(["partition", "offset"]))


def quarantine_app_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that fails validation, with the first failing rule."""
    return quarantined(read_records(spark, data_dir))


def headers_map(headers: str = "headers"):
    """Header list as map<string,string>; on a repeated key the last wins."""
    h = F.col(headers)
    kept = F.filter(
        h, lambda x, i: x["key"].isNotNull() & ~F.array_contains(
            F.slice(F.transform(h, lambda y: y["key"]), i + 2,
                    F.greatest(F.size(h), F.lit(1))), x["key"]))
    entries = F.transform(
        kept, lambda x: F.struct(x["key"].alias("key"),
                                 x["value"].cast("string").alias("value")))
    return F.when(h.isNotNull(), F.map_from_entries(entries))


def decoded_topic(records: DataFrame) -> DataFrame:
    """Every message, typed payload fields beside its record metadata."""
    d = P.with_payload(records)
    obj = F.col("_is_object")
    payload_cols = ["event_id", "event_type", "event_time", "user_id", "anon_id",
                    "session_id", "product_id", "qty", "price", "amount",
                    "currency", "query", "page", "error_code", "os",
                    "app_version"]
    return d.select(
        "partition", "offset",
        F.col("timestamp").alias("record_time"),
        F.col("key").cast("string").alias("message_key"),
        obj.alias("parsed"),
        *[F.when(obj, F.col(c)).alias(c) for c in payload_cols],
        headers_map().alias("headers"),
    )


def topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message decoded, with nulls where the payload fails."""
    return decoded_topic(read_records(spark, data_dir))


def first_delivery_rows(records: DataFrame) -> DataFrame:
    """Messages that carry a string event_id and a parseable ts, one row per
    delivery (works on streams as well)."""
    d = P.with_payload(records)
    ok = (F.col("_is_object") & F.col("event_id").isNotNull()
          & F.col("event_time").isNotNull())
    return d.where(ok).select(
        "event_id", "event_time", "partition", "offset",
        F.col("timestamp").alias("record_time"), "value", "timestamp")


def first_deliveries(records: DataFrame) -> DataFrame:
    """Messages that carry an event_id and a parseable ts, one per event_id."""
    rows = first_delivery_rows(records)
    return keep_first(rows, ["event_id"], FIRST_DELIVERY).drop("timestamp")


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event_id once, from its earliest delivery, payload bytes kept."""
    return first_deliveries(read_records(spark, data_dir))


def device_fields_of(records: DataFrame) -> DataFrame:
    """Nested device strings and the presence of the extra `note` field."""
    d = P.with_payload(records)
    rows = d.where(F.col("_is_object") & F.col("event_id").isNotNull()).select(
        "event_id", "os", "app_version", "ua",
        F.variant_get(F.col(P.PAYLOAD), "$.note", "variant").isNotNull()
        .alias("has_note"),
        "timestamp", "partition", "offset")
    return keep_first(rows, ["event_id"], FIRST_DELIVERY).select(
        "event_id", "os", "app_version", "ua", "has_note")


def device_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device os, app_version and user agent lifted out of each payload."""
    return device_fields_of(read_records(spark, data_dir))


def error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """App errors with device, page and user, for the error dashboard."""
    ev = load_valid_events(spark, data_dir).where(
        F.col("event_type") == "app_error")
    return ev.select("event_id", "event_time", "error_code", "user_id", "os",
                     "app_version", "page",
                     F.date_trunc("hour", "event_time").alias("hour"))
