"""Encoded messages decode back to the rows they came from."""

from pyspark.sql import functions as F

from brook.plans import metrics, payments, segments, topics
from brook.plans.events import load_valid_events
from brook.plans.payments import captures_in_eur
from brook.sources.tables import read_table

STATUS_JSON = (
    "payment_id string, status string, update_seq int, amount string, "
    "currency string, user_id bigint, checkout_event_id string, "
    "created_at string, updated_at string, n_updates bigint")


def _iso(c):
    return F.to_timestamp(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")


def test_topic_encode_round_trip(spark, sf001):
    status = payments.payment_status_table(spark, sf001)
    msgs = topics.encode_payment_status(status)
    dec = msgs.select(F.from_json(F.col("value").cast("string"),
                                  STATUS_JSON).alias("j")).select("j.*")
    back = dec.select(
        "payment_id", "status", "update_seq",
        F.col("amount").cast("decimal(12,2)").alias("amount"), "currency",
        "user_id", "checkout_event_id", _iso("created_at").alias("created_at"),
        _iso("updated_at").alias("updated_at"), "n_updates")
    assert back.exceptAll(status).count() == 0
    assert status.exceptAll(back).count() == 0
    raw = msgs.select(F.col("value").cast("string")).first()[0]
    assert '"amount":"' in raw or '"amount":null' in raw


def test_events_as_topic_records_round_trip(spark, sf001):
    ev = read_table(spark, sf001, "events")
    recs = topics.events_as_topic_records(spark, sf001)
    schema = ("event_id bigint, ts string, user_id bigint, event_type string, "
              "value double, props string")
    dec = recs.select(F.from_json(F.col("value").cast("string"), schema)
                      .alias("j")).select("j.*")
    back = dec.select("event_id", _iso("ts").cast("timestamp_ntz").alias("ts"),
                      "user_id", "event_type", "value", "props")
    assert back.exceptAll(ev).count() == 0 and ev.exceptAll(back).count() == 0
    assert recs.where(F.col("partition") != F.col("offset") * 0 + F.pmod(
        F.col("key").cast("string").cast("long"), F.lit(4))).count() == 0


def test_segments_cover_active_users(spark, sf001):
    ev = load_valid_events(spark, sf001)
    feats = segments.user_features(ev, captures_in_eur(spark, sf001))
    out = segments.cluster_users(feats)
    totals = metrics.running_totals(ev.where(F.col("user_id").isNotNull()))
    j = out.join(totals.select("user_id", F.col("n_events").alias("t")),
                 "user_id", "full")
    assert j.where(F.col("segment").isNull() | F.col("t").isNull()
                   | (F.col("t") != F.col("n_events"))).count() == 0
    assert out.select("segment").distinct().count() > 1
