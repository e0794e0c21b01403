"""Spark plans against independent DuckDB statements of the same results."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from brook.plans import (anomalies, customers, events, journeys, matching, metrics,
                         oracles, payments, quality, repair, risk, sessions,
                         streams, users)
from brook.plans import shared_events as SE

_MODULES = [events, payments, users, sessions, matching, metrics, quality,
            anomalies, risk, streams, repair, journeys, customers]


# Generic stream operators applied to the shared events table.
_SHARED = {
    "file_stream": SE.replay_events,
    "file_sink": SE.sink_with_restart,
    "upsert_sink": SE.newest_event_per_user,
    "filter_project": SE.big_purchases,
    "json_fields": SE.props_fields,
    "enrich": SE.with_segment,
    "interval_join": SE.click_then_purchase,
    "interval_left_join": SE.clicks_with_purchase,
    "running_totals": SE.user_totals,
    "tumbling": SE.hourly_by_type,
    "sliding": SE.sliding_hour_by_type,
    "sessions": SE.user_gap_sessions,
    "window_rollup": SE.daily_from_hourly,
    "window_distinct": SE.daily_distinct_users,
    "window_top_k": SE.daily_top_spenders,
    "keyed_process": SE.first_purchase_over_500,
}


def _plan(name):
    if name in _SHARED:
        return _SHARED[name]
    for m in _MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


TABLES = ["app_records", "payment_updates", "chargebacks", "app_users",
          "profile_changes", "products", "fx_rates"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _coarse(v):
    return f"{v:.5g}" if isinstance(v, float) else repr(v)


def _rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: [_coarse(x) for x in r])


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_same, a, b))
    return a == b


def _duck(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES + ["events", "customer"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM "
                f"read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} tables")
    return d


@pytest.mark.parametrize("name", sorted(oracles.oracle_statements()))
def test_matches_duckdb(spark, data_dir, name):
    sql = oracles.oracle_statements()[name]
    df = _plan(name)(spark, data_dir)
    con = _duck(data_dir)
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    expected = _rows(rel.fetchall())
    got = _rows(tuple(r) for r in df.collect())
    assert len(got) == len(expected)
    bad = [(g, e) for g, e in zip(got, expected) if not _same(g, e)]
    assert not bad, bad[:3]
