"""Custom operators against brute-force versions on small built inputs."""

import datetime as dt
import decimal
import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from brook.streaming import operators as O
from brook.operators.asof import asof_join
from brook.operators.components import (bipartite_components,
                                         connected_components)
from brook.operators.interval_join import interval_join
from brook.operators.ranking import top_k
from brook.operators.together import pairs_together
from brook.plans.sessions import label_sessions, sessions_of

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 1, tzinfo=UTC)


def _t(minutes):
    return BASE + dt.timedelta(minutes=minutes)


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(1)
    versions = {}
    for cur in ["USD", "GBP"]:
        for m in sorted(rnd.sample(range(0, 3000), 40)):
            versions[(cur, m)] = rnd.random()
    rows = [(i, rnd.choice(["USD", "GBP", "XXX", None]),
             rnd.randrange(-100, 3500)) for i in range(300)]
    # Exact bucket edges and a version start itself.
    rows += [(1000, "USD", 60), (1001, "USD", 120), (1002, "GBP", 0)]
    v_df = spark.createDataFrame(
        [(c, _t(m), r) for (c, m), r in versions.items()],
        "currency string, valid_from timestamp, rate double")
    r_df = spark.createDataFrame([(i, c, _t(m)) for i, c, m in rows],
                                 "id int, currency string, t timestamp")
    got = {r["id"]: (r["valid_from"], r["rate"]) for r in asof_join(
        r_df, v_df, ["currency"], "t", "valid_from", ["rate"],
        bucket_seconds=3600).collect()}
    assert len(got) == len(rows)
    for i, c, m in rows:
        cands = [vm for (vc, vm) in versions if vc == c and vm <= m]
        if not cands:
            assert got[i] == (None, None), i
        else:
            best = max(cands)
            assert got[i][1] == versions[(c, best)], i


def test_interval_join_matches_brute_force(spark):
    rnd = random.Random(2)
    left = [(f"l{i}", rnd.choice([1, 2, None]), rnd.randrange(0, 600))
            for i in range(120)]
    right = [(f"r{i}", rnd.choice([1, 2, None]), rnd.randrange(0, 600))
             for i in range(120)]
    right += [("edge0", 1, left[0][2]), ("edge30", 1, left[0][2] + 30),
              ("out31", 1, left[0][2] + 31)]
    left[0] = ("l0", 1, left[0][2])
    l_df = spark.createDataFrame([(a, k, _t(m)) for a, k, m in left],
                                 "lid string, k int, lt timestamp")
    r_df = spark.createDataFrame([(a, k, _t(m)) for a, k, m in right],
                                 "rid string, k int, rt timestamp")
    got = {(r["lid"], r["rid"]) for r in interval_join(
        l_df, r_df, ["k"], "lt", "rt", 30 * 60).collect()}
    want = {(a, b) for a, k, m in left for b, k2, m2 in right
            if k is not None and k == k2 and 0 <= m2 - m <= 30}
    assert got == want
    assert ("l0", "edge0") in got and ("l0", "edge30") in got
    assert ("l0", "out31") not in got


def test_sessions_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for dev in ["a", "b", "c"]:
        m = 0
        for i in range(80):
            m += rnd.choice([0, 1, 5, 29, 30, 31, 200, 1500])
            rows.append((f"{dev}{i}", dev, _t(m), rnd.choice(
                ["product_view", "checkout_started", "login"]),
                rnd.choice([None, 5, 9])))
    rows.append(("x0", None, _t(0), "login", None))
    df = spark.createDataFrame(
        rows, "event_id string, anon_id string, event_time timestamp, "
              "event_type string, user_id bigint")
    got = sorted((r["anon_id"], r["session_start"], r["n_events"])
                 for r in sessions_of(label_sessions(df)).collect())
    want = []
    for dev in ["a", "b", "c"]:
        ts = sorted(t for _, d, t, _, _ in rows if d == dev)
        start, n, prev = ts[0], 0, None
        for t in ts:
            if prev is not None and (t - prev) >= dt.timedelta(minutes=30):
                want.append((dev, start, n))
                start, n = t, 0
            n += 1
            prev = t
        want.append((dev, start, n))
    norm = sorted((d, s.astimezone(UTC), n) for d, s, n in want)
    assert [(d, s.astimezone(UTC), n) for d, s, n in got] == norm


def test_components_match_union_find(spark):
    rnd = random.Random(4)
    edges = [(f"d{rnd.randrange(60)}", rnd.randrange(40)) for _ in range(70)]
    edges += [("d1", 1), ("d2", 1), ("d2", 2), ("d3", 2)]
    df = spark.createDataFrame([(a, u, u) for a, u in edges],
                               "anon string, uid bigint, lab bigint")
    left, _ = bipartite_components(df, "anon", "uid", "lab")
    got = {r["anon"]: r["label"] for r in left.collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, u in edges:
        parent[find(("d", a))] = find(("u", u))
    comp_min = {}
    for a, u in edges:
        r = find(("u", u))
        comp_min[r] = min(comp_min.get(r, u), u)
    for a, _ in edges:
        assert got[a] == comp_min[find(("d", a))]


def test_top_k_unique_ranks_with_ties(spark):
    df = spark.createDataFrame(
        [("d", 1, 5), ("d", 2, 5), ("d", 3, 5), ("d", 4, 1), ("e", 9, 2)],
        "g string, pid int, n int")
    out = top_k(df, ["g"], [F.col("n").desc(), "pid"], 2).collect()
    got = sorted((r["g"], r["rank"], r["pid"]) for r in out)
    assert got == [("d", 1, 1), ("d", 2, 2), ("e", 1, 9)]


def test_nearest_rank_matches_sorting(spark):
    from brook.operators.quantiles import nearest_rank

    rnd = random.Random(5)
    rows = [("a", rnd.choice([1.0, 2.0, 2.0, 7.5, rnd.random() * 100]))
            for _ in range(500)]
    rows += [("b", 3.0)] * 4 + [("c", float(i)) for i in range(10)]
    rows += [("e", float(i)) for i in range(70)]
    rows += [("c", None), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    ps = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r["g"]: r for r in nearest_rank(df, ["g"], "v", ps).collect()}
    for g in "abce":
        xs = sorted(v for k, v in rows if k == g and v is not None)
        assert got[g]["n"] == len(xs)
        for name, p in ps.items():
            k = -(-int(p * 100) * len(xs) // 100)
            assert got[g][name] == xs[k - 1], (g, name)
    assert "d" not in got


def test_session_table_stitches_across_midnight(spark):
    from brook.plans.sessions import session_table

    rnd = random.Random(6)
    rows = []
    # Device "a" stays active across three midnights (gaps under 30 min);
    # "b" has random gaps, some exactly 30 minutes.
    m = 60 * 23
    for i in range(400):
        rows.append((f"a{i}", "a", _t(m), "login", None))
        m += rnd.choice([1, 10, 29])
    m = 60 * 22
    for i in range(300):
        rows.append((f"b{i}", "b", _t(m), "product_view", 3))
        m += rnd.choice([0, 5, 30, 31, 90, 29])
    df = spark.createDataFrame(
        rows, "event_id string, anon_id string, event_time timestamp, "
              "event_type string, user_id bigint")
    got = sorted((r["anon_id"], r["session_start"].astimezone(UTC),
                  r["n_events"]) for r in session_table(df).collect())
    want = sorted((r["anon_id"], r["session_start"].astimezone(UTC),
                   r["n_events"])
                  for r in sessions_of(label_sessions(df)).collect())
    assert got == want
    assert [g for g in got if g[0] == "a"][0][2] == 400


def test_sessions_over_several_days_take_no_sort_for_each_day(spark):
    # Pairs of events at one time, 20 minutes apart over three days; later one that
    # comes exactly 30 minutes after the last, just after midnight.
    times = [m for m in range(10, 3 * 1440, 20) for _ in (1, 2)] + [3 * 1440 + 20]
    df = spark.createDataFrame([(f"e{i}", "a", _t(m)) for i, m in enumerate(times)],
                               "event_id string, anon_id string, event_time timestamp")
    labeled = label_sessions(df)
    got = Counter(r["session_start"].astimezone(UTC) for r in labeled.collect())
    assert got == {_t(10): len(times) - 1, _t(3 * 1440 + 20): 1}
    assert "SortAggregate" not in labeled._jdf.queryExecution().executedPlan().toString()


def test_windows_roll_up_and_any_field_type_is_lifted(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1, h), '{"p": 1.25, "d": {"a": 1, "b": "x"}}')
         for h in range(24)], "ts timestamp, props string")
    lifted = O.json_fields(rows, "props", "p decimal(12,2), d struct<a:int,b:string>")
    assert lifted.columns == ["ts", "props", "p", "d"]
    hours = O.tumbling(lifted, "ts", "1 hour", [], {"total": F.sum("p")},
                       flat=False)
    days = O.window_rollup(hours, "1 day", [], {"total": F.sum("total")})
    assert sum(r["total"] for r in days.collect()) == 30


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id as a", "id + 1 as b")
    got = connected_components(chain, "a", "b").collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(301)]


def test_allowed_lateness_matches_a_replay(spark, sf001):
    import collections
    import datetime as dt

    from brook.plans.events import load_valid_events
    from brook.plans.quality import hourly_with_lateness, judged_by_hour

    events = load_valid_events(spark, sf001).checkpoint()
    want, late, largest = collections.Counter(), collections.Counter(), None
    for e in sorted(events.collect(), key=lambda e: (
            e["record_time"], e["partition"], e["offset"])):
        start = e["event_time"].replace(minute=0, second=0, microsecond=0)
        closed = largest is not None and (
            largest - dt.timedelta(minutes=10) >= start + dt.timedelta(hours=1))
        (late if closed else want)[start, e["event_type"]] += 1
        largest = max(largest or e["event_time"], e["event_time"])
    judged = judged_by_hour(events)
    got = hourly_with_lateness(judged).collect()
    assert len(got) == len(want.keys() | late.keys())
    for r in got:
        place = r["window_start"], r["event_type"]
        assert (r["n_events"], r["n_too_late"]) == (want[place], late[place])
    assert judged.where("too_late").count() == late.total() > 0


def test_rate_corrected_after_midnight_changes_only_the_final_sum(spark):
    from brook.plans.payments import PAYMENT_COLUMNS, revenue_restatement
    at = lambda text: dt.datetime.fromisoformat(f"2026-03-{text}+00:00")
    row = lambda i, paid, received, currency: (
        f"p{i}", 1, "captured", 1, None, decimal.Decimal(10), currency, "card", None, at(paid),
        at(received), "f")
    updates = spark.createDataFrame(
        [row(1, "02 12:00", "02 12:01", "USD"), row(2, "02 13:00", "03 00:00", "USD"),
         row(3, "02 14:00", "02 23:59:59", "EUR"), row(4, "02 15:00", "02 16:00", "SEK")],
        "payment_id string, update_seq int, status string, user_id long, checkout_event_id string, "
        "amount decimal(12,2), currency string, method string, failure_reason string, "
        "event_time timestamp, received_at timestamp, source_file string").select(*PAYMENT_COLUMNS)
    rate = lambda held, rate, published: ("USD", at(held), rate, at(published), "x")
    fx = spark.createDataFrame(
        # Held since noon, published later that day, and corrected after midnight.
        [rate("01 00:00", 0.5, "01 00:00"), rate("02 12:00", 0.8, "02 20:00"),
         rate("02 12:00", 0.9, "03 00:00"), rate("02 12:30", 2.0, "04 00:00")],
        "currency string, valid_from timestamp, rate_to_eur double, published_at timestamp, provider string")
    got = revenue_restatement(updates, fx).collect()
    assert [tuple(r) for r in got] == [(dt.date(2026, 3, 2), 3, 1, 18.0, 20.0, 39.0)]


def test_trailing_sums_against_all_pairs(spark):
    from brook.operators.trailing import counted_for, distinct_for, later, trailing_sums
    rnd = random.Random(8)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Few distinct times, so that many are equal or exactly a range apart.
    facts = [(i, rnd.choice(["hot", "hot", "b", None]), start + dt.timedelta(minutes=30 * rnd.randrange(90)),
              rnd.choice([1, 2, 3, None])) for i in range(400)]
    rows = spark.createDataFrame(facts, "id long, k string, t timestamp, v long")
    got = trailing_sums(rows, [
        counted_for(rows, ["k"], "t", later("t", 7200), "n", F.lit(1).cast("long")),
        distinct_for(rows, ["k"], "t", "v", "id", 36000, "d")], ["k"], "t").collect()
    assert len(got) == len(facts)
    for r in got:
        past = lambda hours: [f for f in facts if f[1] == r["k"] and dt.timedelta(0)
                              < r["t"].replace(tzinfo=dt.timezone.utc) - f[2] <= dt.timedelta(hours=hours)]
        want = (None, None) if r["k"] is None else (
            len(past(2)), len({f[3] for f in past(10)} - {None}))
        assert (r["n"], r["d"]) == want


def test_distinct_values_change_only_where_they_begin_or_end_to_count(spark):
    from brook.operators.trailing import distinct_for, trailing_sums
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    minutes = lambda m: None if m is None else start + dt.timedelta(minutes=m)
    facts = [("a", minutes(m % 50), 1) for m in range(200)]  # repeated within an hour
    odd = [("a", minutes(10), None), (None, minutes(10), 1), ("b", None, 2)]
    rows = spark.createDataFrame(facts + odd, "k string, t timestamp, v long").withColumn(
        "id", F.lit(None).cast("long"))
    changes = distinct_for(rows, ["k"], "t", "v", "id", 3600, "d")
    assert changes.where("k = 'a'").count() == 2
    asked = spark.createDataFrame(
        [("a", minutes(0)), ("a", minutes(1)), ("a", minutes(109)), ("a", minutes(110)),
         ("b", minutes(5)), (None, minutes(20))], "k string, t timestamp")
    got = {(r.k, r.t.timestamp()): r.d for r in trailing_sums(asked, [changes], ["k"], "t").collect()}
    assert [got["a", minutes(m).timestamp()] for m in (0, 1, 109, 110)] == [0, 1, 1, 0]
    assert got["b", minutes(5).timestamp()] == 0 and got[None, minutes(20).timestamp()] is None


def test_sessions_of_a_hot_key_equal_session_windows(spark):
    rnd = random.Random(21)
    # Many equal times and gaps of exactly half an hour; some keys and times are null.
    rows = [(rnd.choice([1, 1, 1, 2, None]), rnd.choice([None, "a"]),
             None if i % 50 == 0 else _t(5 * rnd.randrange(2500)), i) for i in range(900)]
    df = spark.createDataFrame(rows, "k long, b string, ts timestamp, v long")
    aggs = {"n": F.count("*"), "total": F.sum("v"), "distinct": F.count_distinct("v")}
    got = O.sessions(df, "ts", "30 minutes", ["k", "b"], aggs)
    want = df.groupBy(F.session_window("ts", "30 minutes").alias("w"), "k", "b").agg(
        *[c.alias(n) for n, c in aggs.items()]).select("w.start", "w.end", "k", "b", *aggs)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, want.collect())))
    assert O.sessions(df, "ts", "1 hour", [], {"n": F.count("*")}).agg(F.sum("n")).first()[0] == 882


def test_pairs_together_equal_plain_counting(spark):
    rnd = random.Random(5)
    groups = {g: set(rnd.sample(range(-40, 400), rnd.choice([1, 2, 3, 8, 90]))) for g in range(300)}
    counts = Counter(pair for items in groups.values()
                     for pair in itertools.combinations(sorted(items), 2))
    members = spark.createDataFrame(
        [(g, item) for g, items in groups.items() for item in items], "g int, item long")
    for least in (1, 3):
        got = pairs_together(members, "g", "item", least).collect()
        assert sorted(map(tuple, got)) == sorted(
            (*pair, n) for pair, n in counts.items() if n >= least)


def test_pairs_together_does_not_write_the_pairs_of_a_large_group(spark):
    """40,000 items in one group are 800 million pairs, of which another holds three."""
    members = spark.range(40_000).selectExpr("0 as g", "id").union(
        spark.createDataFrame([(1, 7), (1, 20_000), (1, 39_999)], "g int, id long"))
    got = pairs_together(members, "g", "id", 2).collect()
    assert sorted(map(tuple, got)) == [(7, 20_000, 2), (7, 39_999, 2), (20_000, 39_999, 2)]
