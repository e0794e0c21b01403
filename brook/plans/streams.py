"""Queries answered by running a real stream over a table's files and
reading its sink back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.plans import fraud
from brook.plans.matching import checkout_payment_pairs
from brook.plans.quality import hourly_with_lateness
from brook.session import materialize, work_dir
from brook.sources.files import file_stream
from brook.sources.tables import (APP_RECORDS_SCHEMA, PAYMENT_UPDATES_SCHEMA,
                                  read_table, table_path)
from brook.streaming import jobs, lateness, summaries
from brook.streaming.sinks import KeyedTable, file_sink, run_to_end


def payment_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment landing files read as a stream with a declared schema and
    delivered unchanged to a Parquet sink, read back as a table."""
    run = work_dir(spark, "payment_file_stream")
    src = file_stream(spark, table_path(data_dir, "payment_updates"),
                      PAYMENT_UPDATES_SCHEMA)
    run_to_end(file_sink(src, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema(PAYMENT_UPDATES_SCHEMA).parquet(f"{run}/out")


def raw_record_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message archived once per (topic, partition, offset) in
    date-partitioned folders by a checkpointed stream."""
    run = work_dir(spark, "raw_record_archive")
    src = file_stream(spark, table_path(data_dir, "app_records"),
                      APP_RECORDS_SCHEMA)
    run_to_end(jobs.archive_records_stream(src, f"{run}/archive",
                                           f"{run}/checkpoint"))
    return jobs.archived_records(spark, f"{run}/archive")


def _score_captures(spark: SparkSession, data_dir: str) -> str:
    """Run the scoring stream over the landed payment updates with the last
    saved model; returns the folder of its tables."""
    run = work_dir(spark, "fraud_scoring")
    updates = file_stream(spark, table_path(data_dir, "payment_updates"),
                          PAYMENT_UPDATES_SCHEMA)
    pairs = materialize(checkout_payment_pairs(spark, data_dir).select(
        "payment_id", "payment_time", "checkout_time"))
    run_to_end(jobs.fraud_scoring_stream_job(
        updates, read_table(spark, data_dir, "fx_rates"), pairs,
        fraud.latest_model(spark, data_dir, pairs), f"{run}/scores", f"{run}/alerts",
        f"{run}/checkpoint"))
    return run


def fraud_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured payment scored by a stream with the saved model, and
    flagged at or above the threshold fixed in training."""
    run = _score_captures(spark, data_dir)
    return KeyedTable(spark, f"{run}/scores", ["payment_id"],
                      jobs.SCORES_SCHEMA).read()


def fraud_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for each captured payment that the scoring stream flags."""
    run = _score_captures(spark, data_dir)
    return KeyedTable(spark, f"{run}/alerts", ["payment_id"],
                      jobs.FRAUD_ALERTS_SCHEMA).read()


def stalled_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments without an outcome 30 minutes after they were created, with the
    outcome that came later.

    The landed updates run through the alerting stream.  A last row far in the
    future, in a folder of its own, then ends all waits."""
    run = work_dir(spark, "stalled_payments")
    updates = read_table(spark, data_dir, "payment_updates")
    updates.limit(0).write.parquet(f"{run}/end")

    def process() -> None:
        landed = file_stream(spark, table_path(data_dir, "payment_updates"),
                             PAYMENT_UPDATES_SCHEMA)
        end = file_stream(spark, f"{run}/end", PAYMENT_UPDATES_SCHEMA)
        run_to_end(jobs.stalled_payments_stream(landed.union(end), f"{run}/alerts",
                                                f"{run}/checkpoint"))

    process()
    far = F.lit("2200-01-01").cast("timestamp")
    last = spark.range(1).select(
        F.lit("").alias("payment_id"), F.lit(1).alias("update_seq"),
        F.lit("authorized").alias("status"), F.lit(0).cast("decimal(12,2)").alias("amount"),
        far.alias("event_time"), far.alias("received_at"))
    updates.limit(0).unionByName(last, allowMissingColumns=True).write.mode(
        "append").parquet(f"{run}/end")
    process()
    return jobs.stalled_payments(spark, f"{run}/alerts")


def allow_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour and type when late ones are waited for ten minutes, counted
    by a resumable stream that stores too-late events apart."""
    run = work_dir(spark, "lateness")
    records = file_stream(spark, table_path(data_dir, "app_records"), APP_RECORDS_SCHEMA)
    run_to_end(lateness.lateness_stream(records, f"{run}/table", f"{run}/checkpoint"))
    return hourly_with_lateness(lateness.stored_events(spark, f"{run}/table"))


def rolling_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users and devices per day and over the seven days up to it, within a
    few percent, from the hourly sketches that a stream keeps."""
    run = work_dir(spark, "visitor_summaries")
    records = file_stream(spark, table_path(data_dir, "app_records"), APP_RECORDS_SCHEMA)
    run_to_end(summaries.summarize_visitors_stream(records, f"{run}/hours", f"{run}/checkpoint"))
    return summaries.active_over_days(spark.read.parquet(f"{run}/hours"), 7)
