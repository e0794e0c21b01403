"""Hourly counts that wait for late events, and a table of those that came too late.

Spark drops rows behind the watermark without a trace.  Here every event is stored
with the watermark it met, and its hour is closed to it when that watermark has
passed the end.  The largest event time so far is carried from batch to batch in a
small table, so the verdicts do not depend on how the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.plans.events import valid_events
from brook.plans.quality import judged_by_hour
from brook.session import materialize

SCHEMA = ("event_id string, event_type string, event_time timestamp, record_time timestamp, "
          "partition int, offset bigint, watermark timestamp, window_start timestamp, "
          "window_end timestamp, batch bigint, too_late boolean, event_date date")
LARGEST = "batch bigint, event_time timestamp"
PARTS = ["too_late", "event_date"]


def lateness_stream(records: DataFrame, path: str, checkpoint: str,
                    available_now: bool = True):
    """Store each valid event of a topic once below `path`, too-late ones apart.

    Messages come in order of their time.  A batch looks at the rows of earlier
    batches only, so one that runs again writes the same rows again, which
    `stored_events` reads once."""
    spark = records.sparkSession
    for name, schema, parts in (("events", SCHEMA, PARTS), ("largest", LARGEST, [])):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*parts).parquet(
            f"{path}/{name}")

    def write(batch: DataFrame, batch_id: int) -> None:
        events = materialize(valid_events(batch).withColumn("event_date", F.to_date("event_time")))
        # A redelivered event has the date it had before; a batch spans few dates.
        dates = [row[0] for row in events.select("event_date").distinct().collect()]
        earlier = spark.read.schema(SCHEMA).parquet(f"{path}/events").where(
            F.col("event_date").isin(dates) & (F.col("batch") < batch_id))
        fresh = events.join(earlier.select("event_id"), "event_id", "left_anti")
        largest = spark.read.schema(LARGEST).parquet(f"{path}/largest").where(
            F.col("batch") < batch_id).agg(
            F.unix_micros(F.max("event_time"))).first()[0]
        judged = judged_by_hour(fresh, largest).withColumn(
            "batch", F.lit(batch_id).cast("long")).withColumn("event_date", F.to_date("event_time"))
        judged.select(*[column.split()[0] for column in SCHEMA.split(", ")]).write.mode(
            "append").partitionBy(*PARTS).parquet(f"{path}/events")
        judged.groupBy("batch").agg(F.max("event_time").alias("event_time")).write.mode(
            "append").parquet(f"{path}/largest")

    query = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query).start()


def stored_events(spark: SparkSession, path: str, too_late: bool | None = None) -> DataFrame:
    """The events that `lateness_stream` stored: all, those that came too late, or
    the others."""
    events = spark.read.schema(SCHEMA).parquet(f"{path}/events")
    if too_late is not None:
        events = events.where(F.col("too_late") == too_late)
    return events.dropDuplicates(["event_id"])
