"""The generic stream operators applied to the shared `events` table
(event_id, ts, user_id, event_type, value, props) and the `customer` lookup.

`ts` is stored without zone and read as UTC.  Amounts are summed as
decimal(18,2) and turned into doubles last, so sums do not depend on order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.operators.interval_join import interval_join as pair_in_time
from brook.session import work_dir
from brook.sources.files import file_stream as stream_files
from brook.sources.tables import EVENTS_SCHEMA, read_table, table_path
from brook.streaming import operators as O
from brook.streaming.sinks import KeyedTable, file_sink, run_to_end, upsert_sink

# Shared events with a UTC event-time column.
EVENTS_UTC_SCHEMA = ("event_id bigint, ts timestamp, user_id bigint, "
                     "event_type string, value double, props string")

DELAY = "10 minutes"


def events_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = read_table(spark, data_dir, "events")
    return ev.withColumn("ts", F.col("ts").cast("timestamp"))


def _money(col: str = "value"):
    return F.sum(F.col(col).cast("decimal(18,2)"))


def _counts():
    return {"n_events": F.count(F.lit(1)),
            "total_value": _money().cast("double")}


def replay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events table replayed as a file stream and read back from its
    sink, with `ts` as a UTC timestamp."""
    run = work_dir(spark, "events_replay")
    src = stream_files(spark, table_path(data_dir, "events"), EVENTS_SCHEMA)
    src = src.withColumn("ts", F.col("ts").cast("timestamp"))
    run_to_end(file_sink(src, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema(EVENTS_UTC_SCHEMA).parquet(f"{run}/out")


def sink_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events appended to a file sink in two runs that share a checkpoint
    (the second resumes after a stop); the table holds each event once."""
    run = work_dir(spark, "events_sink")
    land = f"{run}/landing"
    ev = read_table(spark, data_dir, "events")
    half = ev.where(F.col("ts") < F.lit("2024-01-15").cast("timestamp_ntz"))
    half.write.parquet(f"{land}/part=0")
    for i in range(2):
        if i == 1:
            ev.exceptAll(half).write.parquet(f"{land}/part=1")
        src = spark.readStream.schema(EVENTS_SCHEMA + ", part int").parquet(
            land).drop("part")
        run_to_end(file_sink(src, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema(EVENTS_SCHEMA).parquet(f"{run}/out")


def newest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sink keeping each user's newest event by (ts, event_id)."""
    run = work_dir(spark, "events_upsert")
    src = stream_files(spark, table_path(data_dir, "events"), EVENTS_SCHEMA)
    table = KeyedTable(spark, f"{run}/table", ["user_id"], EVENTS_SCHEMA,
                       [F.desc("ts"), F.desc("event_id")])
    run_to_end(upsert_sink(src, table, f"{run}/checkpoint"))
    return table.read()


def big_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases worth 100 or more."""
    ev = events_utc(spark, data_dir)
    return O.filter_project(
        ev, (F.col("event_type") == "purchase") & (F.col("value") >= 100),
        ["event_id", "ts", "user_id", "value"])


def props_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `k` field lifted out of each event's JSON props."""
    return O.json_fields(events_utc(spark, data_dir), "props", "k int")


def with_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with the market segment of their customer."""
    cust = read_table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("user_id"), "c_mktsegment")
    return O.enrich(events_utc(spark, data_dir), cust, "user_id")


def _clicks_and_purchases(spark: SparkSession, data_dir: str):
    ev = events_utc(spark, data_dir)
    clicks = ev.where(F.col("event_type") == "click").select(
        F.col("event_id").alias("click_id"), "user_id",
        F.col("ts").alias("click_ts"))
    buys = ev.where(F.col("event_type") == "purchase").select(
        F.col("event_id").alias("purchase_id"), "user_id",
        F.col("ts").alias("purchase_ts"), F.col("value").alias("purchase_value"))
    return clicks, buys


def click_then_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks followed by a purchase of the same user within an hour."""
    clicks, buys = _clicks_and_purchases(spark, data_dir)
    return pair_in_time(clicks, buys, ["user_id"], "click_ts", "purchase_ts",
                        3600)


def clicks_with_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click, with the purchases of the same user within an hour
    after it, or nulls when none followed."""
    clicks, buys = _clicks_and_purchases(spark, data_dir)
    return pair_in_time(clicks, buys, ["user_id"], "click_ts", "purchase_ts",
                        3600, how="left")


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count and value per user since the start."""
    return O.running_totals(events_utc(spark, data_dir), ["user_id"],
                            _counts())


def hourly_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and value per hour and event type (tumbling windows)."""
    return O.tumbling(events_utc(spark, data_dir), "ts", "1 hour",
                      ["event_type"], _counts(), DELAY)


def sliding_hour_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and value per type over 1-hour windows every 30 minutes."""
    return O.sliding(events_utc(spark, data_dir), "ts", "1 hour",
                     "30 minutes", ["event_type"], _counts(), DELAY)


def user_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's events grouped until 30 quiet minutes."""
    return O.sessions(events_utc(spark, data_dir), "ts", "30 minutes",
                      ["user_id"], _counts(), DELAY)


def daily_from_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-type windows rolled up into days."""
    ev = events_utc(spark, data_dir)
    hourly = ev.groupBy(F.window("ts", "1 hour").alias("window"),
                        "event_type").agg(F.count(F.lit(1)).alias("n"),
                                          _money().alias("v"))
    return O.window_rollup(hourly, "1 day", ["event_type"],
                           {"n_events": F.sum("n"),
                            "total_value": F.sum("v").cast("double")})


def daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per day."""
    return O.window_distinct(events_utc(spark, data_dir), "ts", "1 day",
                             "user_id", DELAY, exact=True)


def daily_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 users per day by summed value, ties to the lower user_id."""
    ev = events_utc(spark, data_dir)
    daily = O.tumbling(ev, "ts", "1 day", ["user_id"],
                       {"total_value": _money().cast("double")})
    return O.window_top_k(daily, [F.col("total_value").desc(),
                                  F.col("user_id")], 3)


FIRST_OVER_SCHEMA = ("user_id bigint, event_id bigint, ts timestamp, "
                     "value double, total_cents bigint")


def first_purchase_over_500(spark: SparkSession, data_dir: str,
                            **source: int) -> DataFrame:
    """Per user, the purchase that first takes the user's purchase total to
    500 or more, found by a stateful stream whatever order the files come in.
    `source` takes the batch bounds of a file stream."""
    run = work_dir(spark, "keyed_process")
    src = stream_files(spark, table_path(data_dir, "events"), EVENTS_SCHEMA,
                       **source)
    buys = (src.where(F.col("event_type") == "purchase")
            .withColumn("ts", F.col("ts").cast("timestamp")))
    fn = O.threshold_crossing("value", ["ts", "event_id"], 50_000,
                              ["user_id", "event_id", "ts", "value"])
    out = O.keyed_process(buys, ["user_id"], fn, FIRST_OVER_SCHEMA,
                          "rows binary")
    table = KeyedTable(spark, f"{run}/out", ["user_id"], FIRST_OVER_SCHEMA)
    run_to_end(upsert_sink(out, table, f"{run}/checkpoint"))
    return table.read()


def deduplicated_events(events: DataFrame) -> DataFrame:
    """Each event_id once (the earliest delivery by ts)."""
    return O.deduplicate(events, ["event_id"], "ts", DELAY)


def valid_messages(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Topic-shaped event records split into decoded events and rejects."""
    return O.quarantine(records, "value", "event_id bigint, ts string, "
                        "user_id bigint, event_type string, value double, "
                        "props string", ["event_id", "ts"])
