"""Distinct counts that roll up: mergeable sketches per hour, kept in a table.

A HyperLogLog sketch of a set does not change when a value is added again, and
the union of two sketches is the sketch of both sets.  So each micro-batch simply
appends the sketches of the hours that it touches: late events join those of their
hour, and events or batches that come twice change nothing.  Days and weeks are
unions of the stored rows; no event is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.plans.events import valid_events

#: 2 ** 14 registers: a standard error of 0.8 %, at 8 to 16 KB for a large set.
SKETCH_BITS = 14
COUNTED = {"users": "user_id", "devices": "anon_id"}


def hourly_sketches(events: DataFrame) -> DataFrame:
    """One row per hour of event time with a sketch of its users and devices."""
    hour = F.date_trunc("hour", "event_time")
    return events.groupBy(hour.alias("hour")).agg(*[
        F.hll_sketch_agg(column, F.lit(SKETCH_BITS)).alias(name)
        for name, column in COUNTED.items()]).withColumn("day", F.to_date("hour"))


def summarize_visitors_stream(records: DataFrame, path: str, checkpoint: str,
                              available_now: bool = True):
    """Append the hourly sketches of every micro-batch of a topic to the table at
    `path`, in folders by day."""

    def write(batch: DataFrame, batch_id: int) -> None:
        hourly_sketches(valid_events(batch)).write.mode("append").partitionBy(
            "day").parquet(path)

    query = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query).start()


def merge_summaries(spark: SparkSession, path: str, merged_path: str) -> None:
    """Write the table with one row per hour to a new place, for shorter reads."""
    spark.read.parquet(path).groupBy("hour", "day").agg(*[
        F.hll_union_agg(name).alias(name) for name in COUNTED]).write.partitionBy(
        "day").parquet(merged_path)


def active_over_days(summaries: DataFrame, days: int) -> DataFrame:
    """For each day with a summary, the estimated users and devices of that day
    (`est_users_1d`) and of the `days` up to it, each counted once."""
    daily = summaries.groupBy("day").agg(*[
        F.hll_union_agg(name).alias(name) for name in COUNTED])
    # A day's sketches count towards the days after it; the union of each day is
    # small, so copying it is cheap.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    spread = daily.select("*", ahead).select(
        F.date_add("day", F.col("ahead")).alias("day"), "ahead", *COUNTED)
    size = lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")
    of_day = lambda name: F.max(F.when(F.col("ahead") == 0, F.col(name)))
    return spread.groupBy("day").agg(
        F.min("ahead").alias("nearest"),
        *[size(of_day(name)).alias(f"est_{name}_1d") for name in COUNTED],
        *[size(F.hll_union_agg(name)).alias(f"est_{name}_{days}d") for name in COUNTED]
    ).where("nearest = 0").drop("nearest")
