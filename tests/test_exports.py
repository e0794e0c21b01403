"""Exported tokens hide ids but keep them apart."""

import hashlib
import hmac

from pyspark.sql import functions as F

from brook.plans.events import load_valid_events
from brook.plans.exports import keyed_hash, pseudonymized


def test_keyed_hash_is_hmac(spark):
    df = spark.createDataFrame([("a",), ("",), ("né",), (None,)], "v string")
    for secret in (b"made up for the test", b"x" * 100):
        got = [r[0] for r in df.select(keyed_hash(F.col("v"), secret)).collect()]
        assert got == [hmac.new(secret, v.encode(), hashlib.sha256).hexdigest()
                       for v in ("a", "", "né")] + [None]


def test_counts_survive_the_export(spark, sf001):
    events = load_valid_events(spark, sf001).checkpoint()
    out = pseudonymized(events, b"made up for the test")
    ids = ["event_id", "user_id", "anon_id", "session_id"]
    tokens = ["event_token", "user_token", "device_token", "session_token"]

    def counts(df, columns):
        return tuple(df.agg(*[f(c) for c in columns
                              for f in (F.count, F.count_distinct)]).first())

    assert counts(events, ids) == counts(out, tokens)
    assert "query" not in out.columns
