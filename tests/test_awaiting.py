"""Alerts for missing follow-ups: cuts, restarts and the size of the state."""

import datetime as dt
import os
import random
import shutil
import subprocess
import sys

import pytest

import brook
from brook.sources.files import file_stream
from brook.streaming.awaiting import latest_alerts, missing_followups
from brook.streaming.sinks import file_sink, run_to_end

# All events here are made up for the test.

SCHEMA = "id string, at timestamp, seq int, status string"
START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)
WAIT = 30


def events():
    rnd = random.Random(12)
    rows = []
    for i in range(120):
        begun = rnd.randrange(2000)
        # Outcomes before the start, in time, exactly at the end, late, or never.
        for seq, after in enumerate([0, *rnd.sample([-5, 3, WAIT, WAIT + 1, 90, 700, 0], 2)], 1):
            status = "created" if seq == 1 else rnd.choice(["paid", "failed", "seen"])
            rows.append((f"k{i}", START + (begun + after) * MINUTE, seq, status))
    rows += [("again", START + m * MINUTE, seq, status) for m, seq, status in (
        (10, 1, "created"), (20, 2, "paid"), (1500, 3, "created"))]
    rows += [("never begun", START, 1, "paid"), ("later only", START, 1, "seen")]
    return sorted(rows + rows[::7], key=lambda row: row[1])


def expected(rows):
    for key in {row[0] for row in rows}:
        own = {row[1:] for row in rows if row[0] == key}
        begun = min((at for at, _, status in own if status == "created"), default=None)
        if begun is None:
            continue
        alert = begun + WAIT * MINUTE
        outcome = min(((at, -seq, status) for at, seq, status in own
                       if status in ("paid", "failed")), default=None)
        if outcome is None or outcome[0] > alert:
            last = max((seq, status) for at, seq, status in own if at <= alert)[1]
            yield (key, begun, alert, last, *((outcome[2], outcome[0]) if outcome else (None, None)))


@pytest.mark.parametrize("parts", [1, 5])
def test_alerts_do_not_depend_on_cuts_or_restarts(spark, scratch, parts):
    rows, size = events(), 0
    landing = f"{scratch}/landing"

    def run(part):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = file_sink(missing_followups(
            file_stream(spark, landing, SCHEMA), "id", "at", "seq", "status", ["created"],
            ["paid", "failed"], WAIT * 60, "1 minute"), f"{scratch}/alerts", f"{scratch}/checkpoint")
        run_to_end(query)
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    step = -(-len(rows) // parts)
    for i in range(0, len(rows), step):
        size = run(rows[i:i + step])
    # Rows far ahead end the waits, and then the memory of them.
    for years in (1, 2):
        last = run([("end", START + dt.timedelta(days=365 * years), 1, "seen")])
    assert last < size / 10
    got = latest_alerts(spark.read.parquet(f"{scratch}/alerts"))
    utc = lambda value: value.astimezone(dt.timezone.utc) if isinstance(value, dt.datetime) else value
    assert sorted(map(str, (tuple(map(utc, row)) for row in got.collect()))) == sorted(
        map(str, expected(rows)))


def followups(spark, scratch, rows, delay):
    """Land the rows as one file, process them and return the progress of each batch."""
    landing = f"{scratch}/landing"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    query = file_sink(missing_followups(
        file_stream(spark, landing, SCHEMA), "id", "at", "seq", "status", ["created"], ["paid"],
        WAIT * 60, delay), f"{scratch}/alerts", f"{scratch}/checkpoint")
    run_to_end(query)
    return [batch["stateOperators"][0] for batch in query.recentProgress if batch["stateOperators"]]


def test_a_wait_with_an_outcome_in_time_needs_no_timeout(spark, scratch):
    rows = [(f"k{i}", START + m * MINUTE, seq, status) for i in range(20)
            for m, seq, status in ((i, 1, "created"), (i + WAIT, 2, "paid"))]
    rows += [("stalled", START, 1, "created"), ("end", START + 1000 * MINUTE, 1, "seen")]
    first, *later = followups(spark, scratch, rows, "1 minute")
    assert first["numRowsUpdated"] == 22
    assert sum(batch["numRowsUpdated"] for batch in later) == 1
    assert [row.key for row in spark.read.parquet(f"{scratch}/alerts").collect()] == ["stalled"]


def test_an_earlier_start_may_follow_an_outcome_by_the_whole_delay(spark, scratch):
    """With a delay longer than the wait, an outcome can turn out to be late."""
    followups(spark, scratch, [("k", START + 100 * MINUTE, 2, "created"),
                               ("k", START + 110 * MINUTE, 3, "paid")], "2 hours")
    followups(spark, scratch, [("k", START + 60 * MINUTE, 1, "created")], "2 hours")
    followups(spark, scratch, [("end", START + 1000 * MINUTE, 1, "seen")], "2 hours")
    (row,) = latest_alerts(spark.read.parquet(f"{scratch}/alerts")).collect()
    assert (row.key, row.last_status, row.outcome) == ("k", "created", "paid")
    assert row.waiting_since.timestamp() == (START + 60 * MINUTE).timestamp()


SHIPPED = """
import sys
root, library, folder = sys.argv[1:]
sys.path.insert(0, root)
from pyspark.sql import SparkSession
from brook.sources.files import file_stream
from brook.streaming.awaiting import missing_followups
from brook.streaming.sinks import file_sink, run_to_end
spark = SparkSession.builder.master("local[2]").config("spark.sql.shuffle.partitions", 2).config(
    "spark.ui.enabled", False).getOrCreate()
spark.sparkContext.addPyFile(library)
schema = "id string, at timestamp, seq int, status string"
spark.sql("select 'k', timestamp'2026-03-01', 1, 'created' union all "
          "select 'end', timestamp'2027-03-01', 1, 'seen'").toDF(
    "id", "at", "seq", "status").write.parquet(f"{folder}/landing")
run_to_end(file_sink(missing_followups(
    file_stream(spark, f"{folder}/landing", schema), "id", "at", "seq", "status", ["created"],
    ["paid"], 1800, "1 minute"), f"{folder}/alerts", f"{folder}/checkpoint"))
print("alerts:", *[row.key for row in spark.read.parquet(f"{folder}/alerts").collect()])
"""


def test_alerts_where_only_the_session_ships_the_library(scratch):
    """In a session with Spark's own settings, state store included, whose Python
    workers find the library by `addPyFile` alone."""
    root = os.path.dirname(os.path.dirname(brook.__file__))
    library = shutil.make_archive(f"{scratch}/library", "zip", root, "brook")
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SHIPPED, root, library, scratch], cwd=scratch,
                          env=env, capture_output=True, text=True)
    assert "alerts: k" in done.stdout, done.stderr[-2000:]
