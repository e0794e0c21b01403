"""Event exports for people who may not see who did what."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.plans.events import load_valid_events
from brook.session import work_dir

TOKENS = {"event_token": "event_id", "user_token": "user_id",
          "device_token": "anon_id", "session_token": "session_id"}
KEPT = ["product_id", "qty", "price", "amount", "currency", "page",
        "error_code", "os", "app_version"]


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a value's text as lowercase hex; null stays null."""
    key = secret if len(secret) <= 64 else hashlib.sha256(secret).digest()
    inner, outer = (F.lit(bytearray(b ^ pad for b in key.ljust(64, b"\0")))
                    for pad in (0x36, 0x5C))
    text = value.cast("string").cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))),
                  256)


def pseudonymized(events: DataFrame, secret: bytes) -> DataFrame:
    """Events with tokens for the ids of events, users, devices and sessions,
    and without search text.  The same secret gives the same tokens, and
    without it nobody can work out the token of an id."""
    token = {t: keyed_hash(F.col(c), secret).alias(t)
             for t, c in TOKENS.items()}
    return events.select(
        token["event_token"], "event_time", "event_type", token["user_token"],
        token["device_token"], token["session_token"], *KEPT)


def pseudonymized_event_export(spark: SparkSession, data_dir: str
                               ) -> DataFrame:
    """The event table exported to files with tokens in place of ids.

    The secret is read from EXPORT_SECRET; without it each export gets one of
    its own that is not kept, so its tokens match no other export's.
    """
    secret = os.environ.get("EXPORT_SECRET") or secrets.token_hex(32)
    path = f"{work_dir(spark, 'event_export')}/events"
    pseudonymized(load_valid_events(spark, data_dir),
                  secret.encode()).write.parquet(path)
    return spark.read.parquet(path)
