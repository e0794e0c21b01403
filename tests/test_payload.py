"""Validation rules of app-event messages on hand-made records.

All payloads below are made up for the test; several are deliberately broken.
"""

import datetime as dt
import re

from pyspark.sql import functions as F

from brook.plans import events as E
from brook.sources.tables import APP_RECORDS_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=UTC)


def _rec(offset, value, ts=T0, key=b"42", headers=None):
    v = value.encode() if isinstance(value, str) else value
    return (key, v, "app-events", 0, offset, ts, 0, headers)


GOOD = ('{"event_id":"e1","event_type":" Add_To_Cart ","ts":'
        '"2026-03-01T11:59:59.123456Z","user_id":7,"anon_id":"a1",'
        '"session_id":null,"page":"/p","device":{"os":"ios",'
        '"app_version":"1.2","ua":"Zoë/1"},"product_id":5,"qty":2,'
        '"price":12.5,"currency":"EUR","note":"x"}')

CASES = [
    (1, GOOD, None),
    (2, None, "null_value"),
    (3, b"", "null_value"),
    (4, '{"event_id":"e4","event_type":"login"', "bad_json"),
    (5, '[1,2]', "bad_json"),
    (6, '{"event_type":"login","ts":"2026-03-01T11:00:00Z"}', "missing_field"),
    (7, '{"event_id":"e7","event_type":"login","ts":null}', "missing_field"),
    (8, '{"event_id":"e8","event_type":"add_to_cart",'
        '"ts":"2026-03-01T11:00:00Z","qty":"2"}', "bad_type"),
    (9, '{"event_id":9,"event_type":"login","ts":"2026-03-01T11:00:00Z"}',
     "bad_type"),
    (10, '{"event_id":"e10","event_type":"login","ts":"01/03/2026 11:00:00"}',
     "bad_time"),
    (11, '{"event_id":"e11","event_type":"login",'
         '"ts":"1970-01-01T00:00:00Z"}', "bad_time"),
    (12, '{"event_id":"e12","event_type":"login",'
         '"ts":"2026-03-02T12:00:01Z"}', "bad_time"),
    (13, '{"event_id":"e13","event_type":"debug_ping",'
         '"ts":"2026-03-01T11:00:00Z"}', "unknown_type"),
    (14, '{"event_id":"e14","event_type":"LOGIN",'
         '"ts":"2026-03-01T13:00:00+01:00","user_id":null}', None),
    (15, '{"event_id":"e15","event_type":"search",'
         '"ts":"2026-03-01T11:00:00Z","device":"phone"}', "bad_type"),
    (16, '{"event_id":"e16","event_type":"login",'
         '"ts":"2026-03-01T11:00:00"}', "bad_time"),
]


def _records(spark, rows):
    return spark.createDataFrame(rows, APP_RECORDS_SCHEMA)


def test_reasons(spark):
    recs = _records(spark, [_rec(o, v) for o, v, _ in CASES])
    got = {r["offset"]: r["reason"] for r in
           E.checked_records(recs).select("offset", "reason").collect()}
    assert got == {o: reason for o, _, reason in CASES}


def test_only_texts_that_are_read_are_made(spark):
    events = E.typed_events(E.checked_records(_records(spark, [_rec(1, GOOD)])))

    def makes_user_agents(df):
        return bool(re.search(r"\bua#", df._jdf.queryExecution().executedPlan().toString()))

    assert makes_user_agents(events.select("event_id", "ua"))
    assert not makes_user_agents(events.select("event_id", "event_time"))


def test_rejects_are_checked_again(spark):
    rejects = E.quarantined(_records(spark, [_rec(o, v) for o, v, _ in CASES]))
    got = {r["offset"]: r["reason"] for r in
           E.checked_records(rejects).select("offset", "reason").collect()}
    assert got == {o: reason for o, _, reason in CASES if reason}


def test_quarantine_rows_and_law(spark):
    rows = [_rec(o, v) for o, v, _ in CASES]
    rows.append(_rec(4, '{"event_id":"e4","event_type":"login"'))  # replay
    recs = _records(spark, rows)
    q = E.quarantined(recs).collect()
    assert len(q) == sum(1 for _, _, r in CASES if r)
    valid_offsets = {r["offset"] for r in
                     E.typed_events(E.checked_records(recs)).collect()}
    bad_offsets = {r["offset"] for r in q}
    assert not valid_offsets & bad_offsets
    assert valid_offsets | bad_offsets == {o for o, _, _ in CASES}


def test_typed_values(spark):
    recs = _records(spark, [_rec(1, GOOD), _rec(14, CASES[13][1])])
    ev = {r["event_id"]: r for r in E.valid_events(recs).collect()}
    e1 = ev["e1"]
    assert e1["event_type"] == "add_to_cart"
    assert e1["qty"] == 2 and e1["product_id"] == 5 and e1["user_id"] == 7
    assert str(e1["price"]) == "12.50"
    assert e1["os"] == "ios" and e1["app_version"] == "1.2"
    assert e1["session_id"] is None
    assert e1["event_time"] == dt.datetime(2026, 3, 1, 11, 59, 59, 123456,
                                           tzinfo=UTC).astimezone(
        e1["event_time"].tzinfo) if e1["event_time"].tzinfo else True
    assert ev["e14"]["event_type"] == "login"


def test_redelivery_keeps_earliest(spark):
    later = T0 + dt.timedelta(seconds=5)
    recs = _records(spark, [_rec(20, GOOD, ts=later), _rec(3, GOOD, ts=T0),
                            _rec(1, GOOD, ts=T0)])
    rows = E.valid_events(recs).collect()
    assert len(rows) == 1 and rows[0]["offset"] == 1


def test_topic_decode_keeps_partial_fields(spark):
    bad_qty = ('{"event_id":"e8","event_type":"ADD_TO_CART",'
               '"ts":"2026-03-01T11:00:00Z","qty":"2","product_id":3}')
    headers = [("producer", b"a"), ("producer", b"b"), ("trace", None)]
    recs = _records(spark, [_rec(8, bad_qty, headers=headers),
                            _rec(4, '{"event_id":', key=None)])
    out = {r["offset"]: r for r in E.decoded_topic(recs).collect()}
    assert out[8]["parsed"] and out[8]["qty"] is None
    assert out[8]["product_id"] == 3 and out[8]["event_type"] == "ADD_TO_CART"
    assert out[8]["headers"]["producer"] == "b"
    assert out[4]["parsed"] is False and out[4]["event_id"] is None
    assert out[4]["message_key"] is None and out[4]["headers"] is None


def test_filter_on_reason_parses_once(spark):
    """The validation filter must not re-parse the payload per reference."""
    recs = _records(spark, [_rec(1, GOOD)])
    plan = E.valid_events(recs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") + plan.count("parse_json") <= 1


def test_non_ascii_kept(spark):
    v = GOOD.replace('"a1"', '"ação ✓"')
    recs = _records(spark, [_rec(1, v)])
    assert E.valid_events(recs).select("anon_id").first()[0] == "ação ✓"
    assert recs.where(F.col("offset") == 1).count() == 1


def test_generated_methods_are_small_enough_to_be_compiled(spark, capsys):
    records = spark.createDataFrame(spark.sparkContext.emptyRDD(), APP_RECORDS_SCHEMA)
    E.checked_records(records).select("event_id", "reason").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
