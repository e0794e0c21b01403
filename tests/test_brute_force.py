"""Queries without an exact SQL statement, checked against brute-force
Python versions or their stated error bounds."""

import json
import os
import re
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from brook.plans import events, identity, matching, metrics, topics


def _valid(spark, d):
    return events.load_valid_events(spark, d)


def test_event_sample_is_stable_and_about_one_percent(spark, data_root):
    small = os.path.join(data_root, "sf0.01")
    big = os.path.join(data_root, "sf0.1")
    kept_small = {r[0] for r in metrics.event_sample(spark, small)
                  .select("event_id").collect()}
    kept_big = {r[0] for r in metrics.event_sample(spark, big)
                .select("event_id").collect()}
    ids_small = {r[0] for r in _valid(spark, small).select("event_id")
                 .collect()}
    ids_big = {r[0] for r in _valid(spark, big).select("event_id").collect()}
    assert 0.008 <= len(kept_big) / len(ids_big) <= 0.012
    common = ids_small & ids_big
    assert {i for i in common if i in kept_small} == {
        i for i in common if i in kept_big}
    again = {r[0] for r in metrics.event_sample(spark, small)
             .select("event_id").collect()}
    assert again == kept_small


def test_unique_visitors_within_bounds(spark, sf001):
    est = {r["window_start"]: (r["est_devices"], r["est_users"]) for r in
           metrics.hourly_unique_visitors_approx(spark, sf001).collect()}
    exact = {r["h"]: (r["d"], r["u"]) for r in _valid(spark, sf001).groupBy(
        F.date_trunc("hour", "event_time").alias("h")).agg(
        F.count_distinct("anon_id").alias("d"),
        F.count_distinct("user_id").alias("u")).collect()}
    assert set(est) == set(exact)
    for h, (ed, eu) in est.items():
        for e, x in ((ed, exact[h][0]), (eu, exact[h][1])):
            assert abs(e - x) <= (2 if x < 40 else 0.05 * x), (h, e, x)


def test_latency_quantiles_within_rank_bound(spark, sf001):
    lat = defaultdict(list)
    for r in matching.capture_latencies(spark, sf001).collect():
        lat[r["method"]].append(r["latency"])
    out = matching.payment_latency_quantiles_approx(spark, sf001).collect()
    assert {r["method"] for r in out} == set(lat)
    for r in out:
        xs = sorted(lat[r["method"]])
        n = len(xs)
        assert r["n"] == n
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(
                0.01 * n, 1), (r["method"], col)


def test_identity_stitching_matches_union_find(spark, sf001):
    rows = _valid(spark, sf001).select("anon_id", "user_id").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent.setdefault(parent[x], parent[x])
            x = parent[x]
        return x

    for a, u in rows:
        if a is not None:
            find(("a", a))
        if a is not None and u is not None:
            parent[find(("a", a))] = find(("u", u))
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for comp in members.values():
        users = [n[1] for n in comp if n[0] == "u"]
        devs = [n[1] for n in comp if n[0] == "a"]
        for d in devs:
            want[d] = (min(users) if users else None, len(users), len(devs))
    got = {r["anon_id"]: (r["identity_user_id"], r["n_users"], r["n_devices"])
           for r in identity.identity_stitching(spark, sf001).collect()}
    assert got == want


def _term(q):
    t = unicodedata.normalize("NFKC", q).lower()
    return re.sub(r"\s+", " ", t).strip()


def test_search_terms_match_brute_force(spark, sf001):
    rows = _valid(spark, sf001).where(
        (F.col("event_type") == "search") & F.col("query").isNotNull()
    ).select(F.to_date("event_time").alias("day"), "query", "user_id").collect()
    counts, users = Counter(), defaultdict(set)
    for day, q, u in rows:
        t = _term(q)
        if t:
            counts[(day, t)] += 1
            if u is not None:
                users[(day, t)].add(u)
    want = []
    for day in {d for d, _ in counts}:
        terms = sorted(((-n, t) for (d, t), n in counts.items() if d == day))
        for rank, (neg, t) in enumerate(terms[:20], 1):
            want.append((day, rank, t, -neg, len(users[(day, t)])))
    got = [tuple(r) for r in metrics.search_terms_top(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_search_term_ignores_case_width_and_spacing(spark):
    # Made-up queries differing only in case, width and spacing.
    df = spark.createDataFrame([("  Red\tShoes ",), ("ＲＥＤ  shoes",),
                                ("red shoes",)], "q string")
    terms = {r[0] for r in df.select(metrics.search_term(F.col("q")))
             .collect()}
    assert terms == {"red shoes"}


def test_republished_events_decode_to_the_events(spark, sf001):
    msgs = topics.enriched_event_republish(spark, sf001)
    ev = {r["event_id"]: r.asDict() for r in _valid(spark, sf001).collect()}
    n = 0
    for r in msgs.collect():
        v = json.loads(bytes(r["value"]).decode("utf-8"))
        e = ev[r["event_id"]]
        assert set(v) >= set(topics.REPUBLISH_COLUMNS)
        assert v["event_type"] == e["event_type"]
        assert v["user_id"] == e["user_id"] and v["qty"] == e["qty"]
        if e["price"] is not None:
            assert f"{v['price']:.2f}" == str(e["price"])
        key = str(e["user_id"]) if e["user_id"] is not None else e["anon_id"]
        assert bytes(r["key"]).decode() == key
        assert v["event_time"].endswith("Z") and len(v["event_time"]) == 27
        n += 1
    assert n == len(ev)
