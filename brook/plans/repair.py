"""Repairing quarantined messages whose faults are known.

Two faults can be repaired, also together: a time written as `dd/mm/yyyy hh:mm:ss`
is taken as UTC, and an optional field of the wrong JSON type counts as absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions import payload as P
from brook.operators.ranking import keep_first
from brook.plans.events import (EVENT_COLUMNS, FIRST_DELIVERY, checked_records, load_valid_events,
                                quarantined, typed_events)
from brook.session import work_dir
from brook.sources.tables import read_records

LOCAL_TIME = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"


def recovered_events(rejects: DataFrame) -> DataFrame:
    """The event rows of the rejected messages that are valid once repaired, with the
    `reason` they were rejected for.  Of several with one event_id, the first
    delivery counts."""
    checked = checked_records(rejects).where(F.col("reason").isin("bad_type", "bad_time"))
    # A field that was taken as absent has no JSON type; then the usual rules apply.
    kinds = {}
    for field, kind in P.FIELD_KINDS.items():
        if field not in P.REQUIRED_FIELDS:
            name = f"_k_{field}"
            fits = P.kind_matches(F.col(name), kind)
            if kind in ("integer", "number"):
                fits &= F.col(field).isNotNull()
            kinds[name] = F.when(fits, F.col(name))
    text = F.when(F.col("_ts_text").rlike(LOCAL_TIME), F.col("_ts_text"))
    repaired = checked.withColumnsRenamed({"reason": "_rejected"}).withColumns({
        **kinds, "event_time": F.coalesce(
            "event_time", F.try_to_timestamp(text, F.lit("dd/MM/yyyy HH:mm:ss")))})
    valid = typed_events(repaired.withColumn("reason", P.invalid_reason()))
    return keep_first(valid, ["event_id"], FIRST_DELIVERY).select(
        *EVENT_COLUMNS, F.col("_rejected").alias("reason"))


def replay(rejects: DataFrame, table_path: str) -> None:
    """Append the recovered events that the event table lacks.

    The table has the columns of an event, `reason` (null for events that were valid
    at once) and `event_date`, by which it is partitioned.  Rows that are there stay
    as they are, so a second replay, or one after a stop halfway, adds only what is
    missing."""
    found = recovered_events(rejects).withColumn("event_date", F.to_date("event_time"))
    known = rejects.sparkSession.read.parquet(table_path).select("event_id")
    found.join(known, "event_id", "left_anti").write.mode("append").partitionBy(
        "event_date").parquet(table_path)


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that a replay of the quarantine adds to the event table."""
    run = work_dir(spark, "repair")
    (load_valid_events(spark, data_dir)
     .select(*EVENT_COLUMNS, F.lit(None).cast("string").alias("reason"),
             F.to_date("event_time").alias("event_date"))
     .write.partitionBy("event_date").parquet(f"{run}/events"))
    replay(quarantined(read_records(spark, data_dir)), f"{run}/events")
    return spark.read.parquet(f"{run}/events").where("reason is not null").select(
        *EVENT_COLUMNS, "reason")
