"""Device sessions (30 quiet minutes close a session) and the reports built
on them: funnel, cart abandonment, co-viewed products, daily statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.operators.quantiles import nearest_rank
from brook.operators.sequence import last_marker, previous_in_order, time_bucket
from brook.operators.together import pairs_together
from brook.plans.events import load_valid_events
from brook.session import materialize

SESSION_GAP_SECONDS = 30 * 60
DAY_SECONDS = 86400


def label_sessions(events: DataFrame, device: str = "anon_id",
                   gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add `session_start` to each event with a non-null device id.

    An event starts a new session when it comes `gap_seconds` or more after
    the device's previous event; equal times share a session.  Events are put in
    order within (device, day), so a very active device is not handled by one task.
    A table with one row per device and day then tells which days go on with a
    session of an earlier one.
    """
    gap = gap_seconds * 1_000_000
    day = Window.partitionBy(device, "_day").orderBy("event_time")
    days = Window.partitionBy(device).orderBy("_day")

    def follows(time: str, earlier: Column) -> Column:
        return F.coalesce(F.unix_micros(time) - F.unix_micros(earlier) < gap, F.lit(False))

    ev = events.where(F.col(device).isNotNull()).withColumn(
        "_day", time_bucket("event_time", DAY_SECONDS))
    ev = ev.withColumn("_start", F.when(
        ~follows("event_time", F.lag("event_time").over(day)), F.col("event_time")))
    # Events at the same time count as one here, whichever of them has the start.
    ev = materialize(ev.withColumn("session_start", F.max("_start").over(day)).drop("_start"))
    edges = ev.groupBy(device, "_day").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
        F.max("session_start").alias("_open")).withColumn(
        "_goes_on", follows("_first", F.lag("_last").over(days)))
    begun = F.when((F.col("_open") > F.col("_first")) | ~F.col("_goes_on"), F.col("_open"))
    edges = edges.withColumn("_since", F.last(begun, ignorenulls=True).over(
        days.rowsBetween(Window.unboundedPreceding, -1))).where("_goes_on").select(
        device, "_day", "_first", "_since")
    start = F.when(F.col("session_start") == F.col("_first"), F.col("_since")).otherwise(
        F.col("session_start"))
    return ev.join(edges, [device, "_day"], "left").withColumn("session_start", start).drop(
        "_day", "_first", "_since")


def sessions_of(labeled: DataFrame, device: str = "anon_id",
                gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    g = labeled.groupBy(device, "session_start").agg(
        F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("event_type") == "product_view", F.lit(1)))
        .alias("n_product_views"),
        F.max("user_id").alias("user_id"),
        F.max(F.col("event_type") == "checkout_started").alias("has_checkout"))
    return g.select(device, "session_start",
                    (F.col("_last") + F.make_dt_interval(
                        secs=F.lit(gap_seconds))).alias("session_end"),
                    "n_events", "n_product_views", "user_id", "has_checkout")


def labeled_events(events: DataFrame, *columns: str) -> DataFrame:
    """Events with their session start and the named columns, written because
    the session reports read them along several branches."""
    return materialize(label_sessions(events.select(
        "event_id", "anon_id", "event_time", "event_type", *columns)))


def session_table(events: DataFrame, device: str = "anon_id",
                  gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each device, without labeling single events.

    Spark's `session_window` merges events per (device, day), so the
    event-level sort is spread over days even for a very active device.
    Sessions that run over midnight are then stitched on the far smaller
    per-day session table: a day's first session continues the previous
    one when it starts before that session's end (last event + gap).
    """
    # Spark merges session windows that touch, so an event exactly one gap
    # after the last would join the session; a gap one microsecond shorter
    # makes "less than the gap" exact, and the microsecond is added back to
    # the end.
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    one_us = F.expr("INTERVAL 1 MICROSECOND")
    ev = events.where(F.col(device).isNotNull()).withColumn(
        "_day", time_bucket("event_time", DAY_SECONDS))
    t = F.col("event_type")
    part = ev.groupBy(device, "_day", F.session_window("event_time", gap)
                      .alias("_s")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(t == "product_view", F.lit(1)))
        .alias("n_product_views"),
        F.max("user_id").alias("user_id"),
        F.max(t == "checkout_started").alias("has_checkout"))
    part = part.select(device, "_day", F.col("_s.start").alias("_start"),
                       (F.col("_s.end") + one_us).alias("_end"), "n_events",
                       "n_product_views", "user_id", "has_checkout")
    part = materialize(part)
    prev = previous_in_order(part, [device], ["_start"], F.col("_day"),
                             ["_end"])
    continues = F.col("_prev").isNotNull() & (
        F.col("_start") < F.col("_prev._end"))
    marked = prev.withColumn("_first", F.when(~continues, F.col("_start")))
    stitched = last_marker(marked, [device], ["_start"], F.col("_day"),
                           "_first", "session_start")
    g = stitched.groupBy(device, "session_start").agg(
        F.max("_end").alias("session_end"),
        F.sum("n_events").cast("long").alias("n_events"),
        F.sum("n_product_views").cast("long").alias("n_product_views"),
        F.max("user_id").alias("user_id"),
        F.max("has_checkout").alias("has_checkout"))
    return g


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each device: start, end (+30 min), size, user, checkout."""
    return session_table(load_valid_events(spark, data_dir))


def session_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: session count, mean size, bounce rate, checkout rate and the
    lower median of session duration."""
    s = user_sessions(spark, data_dir).withColumn(
        "_dur", (F.unix_micros("session_end") - F.unix_micros("session_start")
                 - SESSION_GAP_SECONDS * 1_000_000) / 1e6)
    s = materialize(s.withColumn("day", F.to_date("session_start")))
    g = s.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.avg("n_events").alias("avg_events"),
        F.avg((F.col("n_events") == 1).cast("double")).alias("bounce_rate"),
        F.avg(F.col("has_checkout").cast("double")).alias("checkout_rate"))
    med = nearest_rank(s, ["day"], "_dur", {"median": 0.5})
    return g.join(med.select("day", "median"), "day").select(
        "day", "n_sessions", "avg_events", "bounce_rate", "checkout_rate",
        F.col("median").cast("double").alias("median_duration_seconds"))


def conversion_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per day reaching product view, cart, checkout and payment."""
    from brook.plans.matching import checkouts, created_payments, pair_checkouts
    from brook.plans.payments import load_valid_updates

    ev = materialize(load_valid_events(spark, data_dir).select(
        "event_id", "event_type", "event_time", "anon_id", "user_id", "amount", "currency"))
    labeled = labeled_events(ev)
    pairs = pair_checkouts(checkouts(ev),
                           created_payments(load_valid_updates(spark, data_dir)))
    paid_ids = (pairs.select("event_id").distinct()
                .withColumn("_paid", F.lit(True)))
    j = labeled.join(paid_ids, "event_id", "left")
    t = F.col("event_type")
    per_session = j.groupBy("anon_id", "session_start").agg(
        F.max(t == "product_view").alias("viewed"),
        F.max(t == "add_to_cart").alias("carted"),
        F.max(t == "checkout_started").alias("checkout"),
        F.max(F.coalesce((t == "checkout_started") & F.col("_paid"),
                         F.lit(False))).alias("paid"))

    def n(flag: str):
        return F.count(F.when(F.col(flag), F.lit(1)))

    return per_session.groupBy(F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("n_sessions"), n("viewed").alias("n_viewed"),
        n("carted").alias("n_carted"), n("checkout").alias("n_checkout"),
        n("paid").alias("n_paid"))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with cart adds but no checkout, with the cart value left per
    currency (null currency reported as 'unknown')."""
    labeled = labeled_events(load_valid_events(spark, data_dir),
                             "price", "qty", "currency")
    t = F.col("event_type")
    s = labeled.groupBy("anon_id", "session_start").agg(
        F.max(t == "add_to_cart").alias("_carted"),
        F.max(t == "checkout_started").alias("_checkout"))
    abandoned = s.where(F.col("_carted") & ~F.col("_checkout")).select(
        "anon_id", "session_start")
    cart = labeled.where(t.isin("add_to_cart", "remove_from_cart"))
    line = (F.coalesce(F.col("price"), F.lit(0).cast("decimal(12,2)"))
            * F.coalesce(F.col("qty"), F.lit(1)))
    signed = F.when(t == "add_to_cart", line).otherwise(-line)
    j = cart.join(abandoned, ["anon_id", "session_start"], "left_semi")
    g = j.groupBy("anon_id", "session_start",
                  F.coalesce(F.col("currency"), F.lit("unknown"))
                  .alias("currency")).agg(
        F.sum(signed).cast("decimal(18,2)").alias("cart_value"),
        F.count(F.when(t == "add_to_cart", F.lit(1))).alias("n_adds"))
    return g


def product_coview_pairs(spark: SparkSession, data_dir: str,
                         min_sessions: int = 2) -> DataFrame:
    """Unordered product pairs viewed together in at least `min_sessions`
    sessions, with the number of such sessions.

    Products viewed in fewer than `min_sessions` sessions cannot be part of
    a reported pair and are removed before pairs are counted, without dropping
    any reported pair.
    """
    labeled = label_sessions(load_valid_events(spark, data_dir).select(
        "event_id", "anon_id", "event_time", "event_type", "product_id"))
    views = materialize(
        labeled.where((F.col("event_type") == "product_view")
                      & F.col("product_id").isNotNull())
        .select(F.concat_ws("|", "anon_id", F.col("session_start").cast("string"))
                .alias("sid"), "product_id")
        .distinct())
    popular = (views.groupBy("product_id").count()
               .where(F.col("count") >= min_sessions).select("product_id"))
    return pairs_together(materialize(views.join(popular, "product_id", "left_semi")), "sid",
                          "product_id", min_sessions).toDF("product_a", "product_b", "n_sessions")
