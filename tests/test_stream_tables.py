"""Tables that streams keep: cut into batches and restarted, they equal one pass
over all rows."""

import collections
import datetime as dt
import os
import random
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brook.plans import events, journeys, quality, repair, streams
from brook.sources.files import file_stream
from brook.sources.tables import APP_RECORDS_SCHEMA, read_records
from brook.streaming import lateness, summaries
from brook.streaming.operators import tumbling, window_top_k
from brook.streaming.sinks import read_top_k, run_to_end, top_k_sink


@pytest.fixture()
def land(data_root, scratch):
    """Writes a share of the topic's messages, in order of their time, as the next
    file of a folder."""
    order = [(c, "ascending") for c in ("timestamp", "partition", "offset")]
    rows = pq.read_table(os.path.join(data_root, "sf0.01", "app_records.parquet")).sort_by(order)
    folder = f"{scratch}/landing"
    os.makedirs(folder)

    def write(i, start, end):
        path = f"{folder}/part-{i:04d}.parquet"
        pq.write_table(rows.slice(int(start * rows.num_rows), int((end - start) * rows.num_rows) + 1), path)
        os.utime(path, (1_700_000_000 + i,) * 2)
        return folder

    return write


def test_lateness_does_not_depend_on_batches(spark, scratch, sf001, land):
    # The second share repeats a part of the first.
    for i, (start, end) in enumerate([(0, 0.3), (0.2, 0.6), (0.6, 0.61), (0.61, 1)]):
        folder = land(i, start, end)
        if i != 1:
            run_to_end(lateness.lateness_stream(
                file_stream(spark, folder, APP_RECORDS_SCHEMA, files_per_batch=1),
                f"{scratch}/table", f"{scratch}/checkpoint"))
    whole = quality.judged_by_hour(events.load_valid_events(spark, sf001))
    rows = lambda df: sorted(map(str, df.select("event_id", "watermark", "window_end").collect()))
    for too_late in (False, True):
        got = rows(lateness.stored_events(spark, f"{scratch}/table", too_late))
        assert got and got == rows(whole.where(F.col("too_late") == too_late))
    # A batch that runs again writes the same rows again; they are read once.
    stored = spark.read.schema(lateness.SCHEMA).parquet(f"{scratch}/table/events")
    last = stored.where("batch = 1").select("*")
    last.write.mode("append").partitionBy(*lateness.PARTS).parquet(f"{scratch}/table/events")
    assert lateness.stored_events(spark, f"{scratch}/table").count() == whole.count()


def exact(spark, folder):
    rows = events.load_valid_events(spark, folder).select(
        F.to_date("event_time").alias("day"), "user_id", "anon_id").distinct().collect()
    for day in {r["day"] for r in rows}:
        near = lambda days: [r for r in rows if 0 <= (day - r["day"]).days < days]
        count = lambda column, days: len({r[column] for r in near(days)} - {None})
        yield day, [count(c, days) for days in (1, 7) for c in ("user_id", "anon_id")]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_active_users_within_bounds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r[0]: r[1:] for r in streams.rolling_active_users_approx(spark, folder).collect()}
    want = dict(exact(spark, folder))
    assert got.keys() == want.keys()
    for day, counts in want.items():
        for estimate, count in zip(got[day], counts):
            assert abs(estimate - count) <= (2 if count < 40 else 0.05 * count)


def test_summaries_take_late_and_repeated_events(spark, scratch, sf001, land):
    for i, (start, end) in enumerate([(0.5, 1), (0, 0.5), (0.3, 0.7)]):
        run_to_end(summaries.summarize_visitors_stream(
            file_stream(spark, land(i, start, end), APP_RECORDS_SCHEMA), f"{scratch}/hours",
            f"{scratch}/checkpoint"))
    summaries.merge_summaries(spark, f"{scratch}/hours", f"{scratch}/merged")
    merged = spark.read.parquet(f"{scratch}/merged")
    assert merged.count() == merged.select("hour").distinct().count()
    whole = summaries.hourly_sketches(events.load_valid_events(spark, sf001))
    rows = lambda df: sorted(map(tuple, summaries.active_over_days(df, 7).collect()))
    near = lambda a, b: all(abs(x - y) <= 0.03 * y + 1 for x, y in zip(a[1:], b[1:]))
    want = rows(whole)
    for table in (merged, spark.read.parquet(f"{scratch}/hours")):
        got = rows(table)
        assert [r[0] for r in got] == [r[0] for r in want]
        assert all(map(near, got, want))


def test_ranked_windows_of_a_stream(spark, scratch):
    rnd = random.Random(3)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = sorted((start + dt.timedelta(minutes=rnd.randrange(3000)), rnd.randrange(12), rnd.randrange(50))
                  for _ in range(2000))
    schema = "ts timestamp, user long, value long"
    order = [F.desc("total"), F.col("user")]
    hourly = lambda df: tumbling(df, "ts", "1 hour", ["user"], {"total": F.sum("value")}, "5 minutes")

    def run(part):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/rows")
        run_to_end(top_k_sink(hourly(file_stream(spark, f"{scratch}/rows", schema)), order, 3,
                              f"{scratch}/top", f"{scratch}/checkpoint"))

    run(rows[:700])
    run(rows[700:])
    run([(start + dt.timedelta(days=100), 0, 0)])  # closes the last windows
    got = read_top_k(spark, f"{scratch}/top").where(F.col("window_start") < start + dt.timedelta(days=50))
    want = window_top_k(hourly(spark.createDataFrame(rows, schema)), order, 3)
    text = lambda df: sorted(map(str, df.select(want.columns).collect()))
    assert text(got) == text(want)


def test_a_second_replay_adds_nothing(spark, scratch, sf001):
    records = read_records(spark, sf001)
    table = events.valid_events(records).withColumn("reason", F.lit(None).cast("string")).withColumn(
        "event_date", F.to_date("event_time"))
    table.write.partitionBy("event_date").parquet(f"{scratch}/events")
    before = table.count()
    sizes = []
    for _ in range(2):
        repair.replay(events.quarantined(records), f"{scratch}/events")
        now = spark.read.parquet(f"{scratch}/events")
        sizes.append(now.count())
        assert now.select("event_id").distinct().count() == sizes[-1]
        assert now.where("reason is null").count() == before
    assert before < sizes[0] == sizes[1]


def test_search_conversion_against_a_walk_through_sessions(spark, sf001):
    term = lambda text: " ".join(unicodedata.normalize("NFKC", text).lower().split())
    rows = [r for r in events.load_valid_events(spark, sf001).collect()]
    found = {r["event_id"]: [term(r["query"]), 0] for r in rows
             if r["event_type"] == "search" and r["query"] is not None and term(r["query"])}
    devices = collections.defaultdict(list)
    for r in rows:
        if r["anon_id"] is not None:
            devices[r["anon_id"]].append(r)
    for own in devices.values():
        latest = last = None
        # Of searches at one time the smallest id comes last, and before what is added then.
        own.sort(key=lambda r: r["event_id"], reverse=True)
        for r in sorted(own, key=lambda r: (r["event_time"], r["event_type"] == "add_to_cart")):
            if last is not None and r["event_time"] - last >= dt.timedelta(minutes=30):
                latest = None
            last = r["event_time"]
            if r["event_id"] in found:
                latest = r["event_id"]
            elif r["event_type"] == "add_to_cart" and latest:
                found[latest][1] += 1
    want = collections.defaultdict(list)
    for name, adds in found.values():
        want[name].append(adds)
    got = {r["term"]: tuple(r)[1:] for r in journeys.search_conversion(spark, sf001).collect()}
    assert got == {name: (len(adds), sum(map(bool, adds)), sum(adds), sum(map(bool, adds)) / len(adds))
                   for name, adds in want.items()}
    assert sum(row[2] for row in got.values()) > 0
