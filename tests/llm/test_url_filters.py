"""Dated URL lists against a walk through each entry's changes."""

import datetime as dt
import itertools
import random

from brook.llm import url_filters

CHANGES = "entry string, action string, at timestamp, url string"
CAPTURES = "page_id long, url string, fetched_at timestamp, entry string"
START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def day(n):
    return START + dt.timedelta(days=n)


def covers(entry, host, path):
    name, _, below = entry.partition("/")
    parts = [p for p in path.split("/") if p]
    wanted = [p for p in below.split("/") if p]
    return (host == name or host.endswith("." + name)) and parts[:len(wanted)] == wanted


def test_captures_meet_the_entries_of_their_time(spark):
    rnd = random.Random(5)
    hosts = ["a.example", "www.a.example", "b.example", "notb.example"]
    paths = ["", "/", "/ads", "/ads/x", "/adsense", "/x/ads"]
    entries = ["a.example", "www.a.example", "b.example", "example", "a.example/ads", "b.example/x/ads"]
    # Few days, so that an entry often changes twice at one time.
    changes = [(rnd.choice(entries), rnd.choice(["add", "remove"]), day(rnd.randrange(12)), "other column")
               for _ in range(60)]
    odd = [(None, "add", day(0), ""), ("b.example", None, day(0), ""), ("b.example", "add", None, "")]
    captures = [(i, f"https://user@{host.upper()}:8080{path}?q=/ads#f", day(at), "other column")
                for i, (host, path, at) in enumerate(itertools.product(hosts, paths, range(13)))]
    got = url_filters.screen(
        spark.createDataFrame(captures + captures[:5], CAPTURES),
        spark.createDataFrame(changes + changes[:9] + odd, CHANGES)).collect()
    assert len(got) == len(captures)
    found = {r["page_id"]: (r["listed"], r["entry"], r["listed_since"]) for r in got}
    hits = 0
    for i, (host, path, at) in enumerate(itertools.product(hosts, paths, range(13))):
        in_force = []
        for entry in entries:
            past = sorted((when, action) for name, action, when, _ in changes
                          if name == entry and when <= day(at))
            if past and past[-1][1] == "add" and covers(entry, host, path):
                in_force.append((len(entry), entry, past[-1][0]))
        listed, entry, since = found[i]
        assert listed == bool(in_force)
        if in_force:
            hits += 1
            assert (entry, since.astimezone(dt.timezone.utc)) == max(in_force)[1:]
    assert 50 < hits < len(captures) - 50


def test_captures_without_url_or_list(spark):
    rows = [(1, None, day(1), ""), (2, "https://a.example/", None, ""), (3, "", day(1), ""),
            (None, "https://a.example/", day(1), ""), (5, "no address", day(1), "")]
    captures = spark.createDataFrame(rows, CAPTURES)
    listed = spark.createDataFrame([("a.example", "add", day(0), "")], CHANGES)
    got = {r["page_id"]: r["listed"] for r in url_filters.screen(captures, listed).collect()}
    assert got == {1: False, 2: False, 3: False, None: True, 5: False}
    assert url_filters.screen(captures, listed.limit(0)).where("listed").count() == 0
    assert url_filters.screen(captures.limit(0), listed).count() == 0
