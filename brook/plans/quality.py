"""Reports on the topic itself: offsets, redeliveries, ordering, lateness,
clock skew, payload shape, producers and hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions import payload as P
from brook.operators.ranges import RANGE, in_ranges
from brook.operators.ranking import top_k
from brook.operators.sequence import previous_in_order
from brook.plans.events import checked_records, load_valid_events
from brook.session import materialize
from brook.sources.tables import read_records

OFFSET_BUCKET = 1 << 16
WATERMARK_DELAY_SECONDS = 10 * 60


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir)


def consumer_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, rows, replays and missing offsets."""
    per_offset = _records(spark, data_dir).groupBy(
        "topic", "partition", "offset").agg(F.count(F.lit(1)).alias("c"))
    g = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.sum("c").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_offsets"),
        F.count(F.when(F.col("c") > 1, F.lit(1))).alias("n_replayed"))
    return g.withColumn("n_missing", F.col("max_offset") - F.col("min_offset")
                        + 1 - F.col("n_offsets"))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: replays of one offset versus re-sends at a new offset."""
    d = P.with_payload(_records(spark, data_dir))
    rows = d.where(F.col("_is_object") & F.col("event_id").isNotNull())
    per_po = rows.groupBy("event_id", "partition", "offset").agg(
        F.count(F.lit(1)).alias("c"), F.min("timestamp").alias("t"))
    per_event = per_po.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_po"), F.sum("c").alias("n_rows"),
        F.min("t").alias("t"))
    g = per_event.groupBy(F.to_date("t").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum(F.col("n_rows") - F.col("n_po")).cast("long").alias("n_replays"),
        F.sum(F.col("n_po") - 1).cast("long").alias("n_resends"),
        F.count(F.when(F.col("n_po") > 1, F.lit(1))).alias("n_events_resent"))
    return g


def out_of_order_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: share of messages older than the message before them."""
    ok = materialize(checked_records(_records(spark, data_dir))
                     .where(F.col("reason").isNull())
                     .select("partition", "offset", "event_time")
                     .dropDuplicates(["partition", "offset"]))
    bucket = F.floor(F.col("offset") / OFFSET_BUCKET).cast("long")
    prev = previous_in_order(ok, ["partition"], ["offset"], bucket,
                             ["event_time"])
    back = (F.unix_micros("_prev.event_time")
            - F.unix_micros("event_time")) / 1e6
    late = F.col("_prev").isNotNull() & (back > 0)
    return prev.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(late, F.lit(1))).alias("n_out_of_order"),
        F.max(F.when(late, back)).alias("max_backstep_seconds"))


def event_time_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events stamped after their message was produced, per OS and version."""
    ev = load_valid_events(spark, data_dir)
    skew = (F.unix_micros("event_time") - F.unix_micros("record_time")) / 1e6
    skewed = F.col("event_time") > F.col("record_time")
    return ev.groupBy(
        F.coalesce(F.col("os"), F.lit("unknown")).alias("os"),
        F.coalesce(F.col("app_version"), F.lit("unknown"))
        .alias("app_version")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(skewed, F.lit(1))).alias("n_skewed"),
        F.max(F.when(skewed, skew)).alias("max_skew_seconds"))


LAG_BUCKETS = [  # (name, lower bound in seconds, inclusive)
    ("lt_1s", 0), ("1s_1m", 1), ("1m_1h", 60), ("1h_6h", 3600),
    ("6h_plus", 21600)]


def lag_bucket(lag: Column) -> Column:
    expr = F.when(lag < 0, F.lit("negative"))
    for (name, _), (_, upper) in zip(LAG_BUCKETS, LAG_BUCKETS[1:]):
        expr = expr.when(lag < upper, F.lit(name))
    return expr.otherwise(F.lit(LAG_BUCKETS[-1][0]))


def event_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-to-producer delay buckets per hour and operating system."""
    ev = load_valid_events(spark, data_dir)
    lag = (F.unix_micros("record_time") - F.unix_micros("event_time")) / 1e6
    return ev.groupBy(F.date_trunc("hour", "event_time").alias("hour"),
                      F.coalesce(F.col("os"), F.lit("unknown")).alias("os"),
                      lag_bucket(lag).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.max(lag).alias("max_lag_seconds"))


def with_watermark(events: DataFrame,
                   delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Events with the `watermark` each meets when the topic is read in
    (record_time, partition, offset) order: the largest event time before it
    less the delay, null for the first.

    The running maximum is global, so it is computed within ranges of the order
    that hold about equally many rows, and combined with the maximum of all
    earlier ranges from a table with one row per range.
    """
    order = ["record_time", "partition", "offset"]
    e = in_ranges(materialize(events.select(
        "event_id", "event_type", "event_time", *order)), order)
    within = (Window.partitionBy(RANGE).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    ranges = e.groupBy(RANGE).agg(F.max("event_time").alias("_max")).select(
        RANGE, F.max("_max").over(before).alias("_before"))
    largest = F.greatest("_within", "_before")
    return (e.withColumn("_within", F.max("event_time").over(within))
            .join(ranges, RANGE)
            .withColumn("watermark", largest - F.make_dt_interval(
                secs=F.lit(delay_seconds)))
            .drop("_within", "_before", RANGE))


def late_events(events: DataFrame,
                delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Events older than the watermark they meet."""
    late = with_watermark(events, delay_seconds).where(
        F.col("event_time") < F.col("watermark"))
    return late.select(
        "event_id", "event_time", "record_time", "watermark",
        ((F.unix_micros("watermark") - F.unix_micros("event_time")) / 1e6)
        .alias("lateness_seconds"))


def judged_by_hour(events: DataFrame, largest: int | None = None) -> DataFrame:
    """Events with their hour and whether they come `too_late` for it: when the
    watermark they meet is at or past its end.  `largest` is the largest event time
    before the first of them, in microseconds."""
    delay = F.make_dt_interval(secs=F.lit(WATERMARK_DELAY_SECONDS))
    before = F.timestamp_micros(F.lit(largest).cast("long")) - delay
    hour = F.window("event_time", "1 hour")
    return materialize(
        with_watermark(events).withColumn("watermark", F.greatest("watermark", before))
        .withColumn("_w", hour).select("*", F.col("_w.start").alias("window_start"),
                                       F.col("_w.end").alias("window_end")).drop("_w")
        .withColumn("too_late", F.coalesce(F.col("watermark") >= F.col("window_end"),
                                           F.lit(False))))


def hourly_with_lateness(judged: DataFrame) -> DataFrame:
    """Events per hour and type, and apart from them those that came too late."""
    return judged.groupBy("window_start", "window_end", "event_type").agg(
        F.count_if(~F.col("too_late")).alias("n_events"),
        F.count_if("too_late").alias("n_too_late"))


def late_event_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events that a 10-minute watermark would drop as late."""
    return late_events(load_valid_events(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and top-level payload field: presence, nulls, documented."""
    recs = _records(spark, data_dir).dropDuplicates(["partition", "offset"])
    text = F.col("value").cast("string")
    d = P.pinned(recs, {"_enclosed": P.enclosed(text)})
    d = P.pinned(d, {"_p": P.only_object(F.col("_enclosed"))})
    # Per message only which fields it has and whether each is JSON null;
    # written once, as it feeds both the per-day and the per-field counts.
    objs = materialize(d.where("_p is not null").select(
        F.to_date("timestamp").alias("day"),
        F.transform_values(
            F.variant_get("_p", "$", "map<string,variant>"),
            lambda k, v: F.is_variant_null(v)).alias("m")))
    per_day = objs.groupBy("day").agg(F.count(F.lit(1)).alias("n_messages"))
    fields = objs.select("day", F.explode("m").alias("field", "is_null"))
    g = fields.groupBy("day", "field").agg(
        F.count(F.when(~F.col("is_null"), F.lit(1))).alias("n_present"),
        F.count(F.when(F.col("is_null"), F.lit(1))).alias("n_null"))
    documented = F.col("field").isin(list(P.FIELD_KINDS) + ["device"])
    return g.join(per_day, "day").select(
        "day", "field", "n_messages", "n_present", "n_null",
        documented.alias("documented"))


def producer_of(headers: str = "headers") -> Column:
    """Value of the first `producer` header as text, else 'unknown'."""
    first = F.get(F.filter(F.col(headers), lambda h: h["key"] == "producer"),
                  0)
    return F.coalesce(first["value"].cast("string"), F.lit("unknown"))


def header_producer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, invalid messages and bytes per producer header and hour."""
    recs = _records(spark, data_dir).dropDuplicates(["partition", "offset"])
    c = checked_records(recs)
    return c.groupBy(F.date_trunc("hour", "timestamp").alias("hour"),
                     producer_of().alias("producer")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1)))
        .alias("n_invalid"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long")
        .alias("total_bytes"))


def minute_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and bytes per partition per minute of producer time."""
    g = _records(spark, data_dir).groupBy(
        F.window("timestamp", "1 minute").alias("w"), "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long")
        .alias("n_bytes"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    return g.select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "partition",
                    "n_messages", "n_bytes", "min_offset", "max_offset")


def top_keys_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top 10 message keys per hour with their share of the hour."""
    r = _records(spark, data_dir).select(
        F.date_trunc("hour", "timestamp").alias("hour"), "key")
    counts = r.groupBy("hour", "key").agg(F.count(F.lit(1)).alias("n_messages"))
    totals = counts.groupBy("hour").agg(F.sum("n_messages").alias("_total"))
    top = top_k(counts, ["hour"], [F.col("n_messages").desc(),
                                   F.col("key").asc_nulls_first()], 10)
    return top.join(totals, "hour").select(
        "hour", "rank", F.col("key").cast("string").alias("message_key"),
        "n_messages", (F.col("n_messages") / F.col("_total")).alias("share"))


def heavy_hitter_keys_approx(spark: SparkSession, data_dir: str,
                             min_share: float = 0.01) -> DataFrame:
    """Keys carrying at least `min_share` of a day's messages.

    Counts are exact (a distributed count per day and key with map-side
    partial aggregation), which meets the approximate bounds with no error.
    """
    r = _records(spark, data_dir).where(F.col("key").isNotNull()).select(
        F.to_date("timestamp").alias("day"), "key")
    counts = r.groupBy("day", "key").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("day").agg(F.sum("n").alias("_total"))
    j = counts.join(totals, "day").where(
        F.col("n") >= F.col("_total") * min_share)
    return j.select("day", F.col("key").cast("string").alias("message_key"),
                    F.col("n").alias("est_messages"))
