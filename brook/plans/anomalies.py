"""Anomaly detectors over event counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.payload import EVENT_TYPES
from brook.plans.events import load_valid_events

# Observation period of the volume detector, and the first hour it scores
# (the first seven days only serve as history).
PERIOD_START = "2026-03-01 00:00:00"
PERIOD_END = "2026-03-15 00:00:00"
SCORING_START = "2026-03-08 00:00:00"

SPIKE_WINDOW_MINUTES = 5
SPIKE_HISTORY_WINDOWS = 12
SPIKE_MIN_ERRORS = 10
SPIKE_FACTOR = 3.0


def hourly_grid(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Every hour in [start, end) crossed with the documented event types;
    its size is fixed by the period, not by the data."""
    hours = spark.sql(
        f"SELECT explode(sequence(timestamp'{start}', "
        f"timestamp'{end}' - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS window_start")
    return hours.withColumn(
        "event_type", F.explode(F.array(*[F.lit(t) for t in EVENT_TYPES])))


def volume_anomalies(events: DataFrame, spark: SparkSession,
                     start: str = PERIOD_START, end: str = PERIOD_END,
                     scoring_start: str = SCORING_START,
                     days: int = 7, z_limit: float = 3.0) -> DataFrame:
    ev = events.where((F.col("event_time") >= F.lit(start).cast("timestamp"))
                      & (F.col("event_time") < F.lit(end).cast("timestamp")))
    counts = ev.groupBy(F.date_trunc("hour", "event_time")
                        .alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"))
    grid = hourly_grid(spark, start, end)
    full = grid.join(counts, ["window_start", "event_type"], "left").fillna(
        0, ["n_events"])
    full = full.withColumn("_hod", F.hour("window_start")).withColumn(
        "_day", F.datediff(F.to_date("window_start"), F.lit(start[:10])))
    w = (Window.partitionBy("event_type", "_hod").orderBy("_day")
         .rangeBetween(-days, -1))
    s = (full.withColumn("mean", F.avg("n_events").over(w))
         .withColumn("_n", F.count(F.lit(1)).over(w))
         .withColumn("std", F.stddev_pop("n_events").over(w)))
    s = s.where((F.col("window_start") >= F.lit(scoring_start)
                 .cast("timestamp")) & (F.col("_n") == days))
    flagged = s.where((F.col("std") > 0) & (F.abs(F.col("n_events")
                                                  - F.col("mean"))
                                            > z_limit * F.col("std")))
    return flagged.select("window_start", "event_type", "n_events", "mean",
                          "std", ((F.col("n_events") - F.col("mean"))
                                  / F.col("std")).alias("z"))


def event_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose count is over three standard deviations from the same
    hour on the seven previous days."""
    return volume_anomalies(load_valid_events(spark, data_dir), spark)


def error_spikes(events: DataFrame) -> DataFrame:
    """5-minute windows where an error code occurs at least 10 times and at
    least three times its mean over the 12 windows before (empty windows
    count 0)."""
    err = events.where(F.col("event_type") == "app_error")
    size = SPIKE_WINDOW_MINUTES * 60
    idx = F.floor(F.unix_seconds("event_time") / size).cast("long")
    counts = err.groupBy(
        idx.alias("_w"),
        F.coalesce(F.col("error_code"), F.lit("unknown")).alias("error_code")
    ).agg(F.count(F.lit(1)).alias("n_errors"))
    w = (Window.partitionBy("error_code").orderBy("_w")
         .rangeBetween(-SPIKE_HISTORY_WINDOWS, -1))
    s = counts.withColumn(
        "baseline", F.coalesce(F.sum("n_errors").over(w), F.lit(0))
        / F.lit(float(SPIKE_HISTORY_WINDOWS)))
    hit = s.where((F.col("n_errors") >= SPIKE_MIN_ERRORS)
                  & (F.col("n_errors") >= SPIKE_FACTOR * F.col("baseline")))
    return hit.select(F.timestamp_seconds(F.col("_w") * size)
                      .alias("window_start"), "error_code", "n_errors",
                      "baseline")


def error_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-code spikes per 5-minute window against the trailing hour."""
    return error_spikes(load_valid_events(spark, data_dir))
