"""Declared schemas of the shop tables and a reader that enforces them.

Schemas are declared rather than inferred so that a streaming read of a
landing folder and a batch read of the same files yield identical columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Messages as the topic source yields them.
APP_RECORDS_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int, "
    "headers array<struct<key:string,value:binary>>"
)

PAYMENT_UPDATES_SCHEMA = (
    "payment_id string, update_seq int, status string, user_id bigint, "
    "checkout_event_id string, amount decimal(12,2), currency string, "
    "method string, failure_reason string, event_time timestamp, "
    "received_at timestamp, source_file string"
)

CHARGEBACKS_SCHEMA = (
    "chargeback_id bigint, payment_id string, reported_at timestamp, "
    "reason_code string, amount decimal(12,2), currency string"
)

APP_USERS_SCHEMA = (
    "user_id bigint, email string, display_name string, country string, "
    "segment string, signup_at timestamp, is_test boolean, "
    "marketing_opt_in boolean"
)

PROFILE_CHANGES_SCHEMA = (
    "lsn bigint, op string, user_id bigint, changed_at timestamp, "
    "email string, display_name string, country string, segment string, "
    "marketing_opt_in boolean"
)

PRODUCTS_SCHEMA = (
    "product_id bigint, sku string, title string, category string, "
    "brand string, list_price decimal(10,2), currency string, active boolean, "
    "updated_at timestamp"
)

FX_RATES_SCHEMA = (
    "currency string, valid_from timestamp, rate_to_eur double, "
    "published_at timestamp, provider string"
)

# The shared, topic-less event table.
EVENTS_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
    "value double, props string"
)

SCHEMAS = {
    "app_records": APP_RECORDS_SCHEMA,
    "payment_updates": PAYMENT_UPDATES_SCHEMA,
    "chargebacks": CHARGEBACKS_SCHEMA,
    "app_users": APP_USERS_SCHEMA,
    "profile_changes": PROFILE_CHANGES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "fx_rates": FX_RATES_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of `data_dir` with its declared schema.

    Column pruning and filter pushdown still reach the Parquet scan; the
    declared schema only fixes names and types.
    """
    # Every job reports UTC hours and dates, which Spark derives from the
    # session time zone.
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app_records topic table."""
    return read_table(spark, data_dir, "app_records")
