"""Correlating checkouts with payments and carts with checkouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.payload import strip_spaces
from brook.operators.interval_join import interval_join
from brook.operators.quantiles import nearest_rank
from brook.operators.ranking import keep_first
from brook.plans.events import load_valid_events
from brook.plans.payments import (captured, current_status, load_valid_updates,
                                  to_eur)
from brook.session import materialize
from brook.sources.tables import read_table

MATCH_WINDOW_SECONDS = 30 * 60
CART_WINDOW_SECONDS = 60 * 60
SPEND_ALERT_EUR = 1000.0


def checkouts(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == "checkout_started").select(
        "event_id", "user_id", F.col("event_time").alias("checkout_time"),
        "amount", "currency")


def created_payments(valid_updates: DataFrame) -> DataFrame:
    return valid_updates.where(F.col("status") == "created").select(
        "payment_id", F.col("user_id").alias("p_user_id"),
        F.col("event_time").alias("payment_time"), "method",
        F.col("amount").alias("p_amount"), F.col("currency").alias("p_currency"),
        "checkout_event_id")


def pair_checkouts(chk: DataFrame, created: DataFrame) -> DataFrame:
    """Checkout/payment pairs of one user, payment 0-30 min after checkout."""
    right = created.withColumnRenamed("p_user_id", "user_id")
    return interval_join(chk.where(F.col("user_id").isNotNull()),
                         right.where(F.col("user_id").isNotNull()),
                         ["user_id"], "checkout_time", "payment_time",
                         MATCH_WINDOW_SECONDS)


def checkout_payment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    chk = checkouts(load_valid_events(spark, data_dir))
    created = created_payments(load_valid_updates(spark, data_dir))
    return pair_checkouts(chk, created)


def checkout_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts paired with payments created within 30 minutes after, with
    the user's country and segment."""
    pairs = checkout_payment_pairs(spark, data_dir)
    users = read_table(spark, data_dir, "app_users").select(
        "user_id", F.upper(strip_spaces(F.col("country"))).alias("country"),
        "segment")
    j = pairs.join(users, "user_id", "left")
    delay = F.floor((F.unix_micros("payment_time")
                     - F.unix_micros("checkout_time")) / 1_000_000)
    return j.select("event_id", "payment_id", "user_id", "checkout_time",
                    "payment_time", delay.cast("long").alias("delay_seconds"),
                    "amount", "currency", "country", "segment")


def abandoned_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each checkout with its first payment within 30 minutes, or none."""
    chk = materialize(checkouts(load_valid_events(spark, data_dir)))
    pairs = pair_checkouts(chk, created_payments(
        load_valid_updates(spark, data_dir)))
    first = keep_first(pairs.select("event_id", "payment_id", "payment_time"),
                       ["event_id"], ["payment_time", "payment_id"])
    j = chk.join(first, "event_id", "left")
    return j.select("event_id", "user_id", "checkout_time", "payment_id",
                    "payment_time", F.col("payment_id").isNull()
                    .alias("abandoned"))


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Created payments with no checkout by the same user 0-30 min before."""
    chk = checkouts(load_valid_events(spark, data_dir))
    created = created_payments(load_valid_updates(spark, data_dir))
    matched = pair_checkouts(chk, created).select("payment_id").distinct()
    o = created.join(matched, "payment_id", "left_anti")
    return o.select("payment_id", F.col("p_user_id").alias("user_id"),
                    "payment_time", "method", F.col("p_amount").alias("amount"),
                    F.col("p_currency").alias("currency"),
                    F.col("checkout_event_id").isNotNull()
                    .alias("has_checkout_ref"))


def cart_to_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-to-cart events paired with checkouts of the same device 0-60 min
    later."""
    ev = materialize(load_valid_events(spark, data_dir).where(
        F.col("anon_id").isNotNull()
        & F.col("event_type").isin("add_to_cart", "checkout_started")).select(
        "event_id", "anon_id", "product_id", "event_type", "event_time"))
    carts = ev.where(F.col("event_type") == "add_to_cart").select(
        F.col("event_id").alias("cart_event_id"), "anon_id", "product_id",
        F.col("event_time").alias("cart_time"))
    chk = ev.where(F.col("event_type") == "checkout_started").select(
        F.col("event_id").alias("checkout_event_id"), "anon_id",
        F.col("event_time").alias("checkout_time"))
    j = interval_join(carts, chk, ["anon_id"], "cart_time", "checkout_time",
                      CART_WINDOW_SECONDS)
    secs = F.floor((F.unix_micros("checkout_time") - F.unix_micros("cart_time"))
                   / 1_000_000).cast("long")
    return j.select("cart_event_id", "checkout_event_id", "anon_id",
                    "product_id", "cart_time", "checkout_time",
                    secs.alias("seconds_between"))


def checkout_ref_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each payment's checkout reference names a real checkout of the
    same user."""
    status = current_status(load_valid_updates(spark, data_dir)).where(
        F.col("checkout_event_id").isNotNull())
    ev = load_valid_events(spark, data_dir).select(
        F.col("event_id").alias("checkout_event_id"),
        F.col("event_type").alias("_type"), F.col("user_id").alias("_user"),
        "event_time", F.lit(True).alias("_found"))
    j = status.join(ev, "checkout_event_id", "left")
    ref = (F.when(F.col("_found").isNull(), F.lit("missing"))
           .when(F.col("_type") != "checkout_started", F.lit("wrong_type"))
           .when(F.col("user_id").isNull() | F.col("_user").isNull()
                 | (F.col("user_id") != F.col("_user")),
                 F.lit("user_mismatch"))
           .otherwise(F.lit("ok")))
    return j.select("payment_id", "checkout_event_id", ref.alias("ref_status"),
                    "event_time")


def capture_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from checkout to capture for each matched pair with a capture."""
    pairs = checkout_payment_pairs(spark, data_dir).select(
        "event_id", "payment_id", "checkout_time")
    caps = captured(load_valid_updates(spark, data_dir)).select(
        "payment_id", F.col("event_time").alias("capture_time"), "method")
    j = pairs.join(caps, "payment_id")
    lat = (F.unix_micros("capture_time") - F.unix_micros("checkout_time")) / 1e6
    return j.select(F.to_date("checkout_time").alias("day"), "method",
                    lat.alias("latency"))


def payment_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-rank p50/p90/p99 and max of checkout-to-capture latency."""
    lat = capture_latencies(spark, data_dir)
    q = nearest_rank(lat, ["day", "method"], "latency",
                     {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    mx = lat.groupBy("day", "method").agg(F.max("latency").alias("max"))
    return q.join(mx, ["day", "method"]).select(
        "day", "method", "n", *[F.col(c).cast("double").alias(c)
                                for c in ("p50", "p90", "p99")],
        F.col("max").cast("double"))


def payment_latency_quantiles_approx(spark: SparkSession,
                                     data_dir: str) -> DataFrame:
    """Latency quantiles per method from a mergeable sketch (1% rank error)."""
    lat = capture_latencies(spark, data_dir)
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], 1000)
    g = lat.groupBy("method").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("method", "n", F.col("q")[0].alias("q50"),
                    F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capture at which each user's EUR total first reaches 1,000."""
    valid = load_valid_updates(spark, data_dir)
    caps = captured(valid).where(
        F.col("user_id").isNotNull() & F.col("amount").isNotNull()
        & F.col("currency").isNotNull())
    caps = keep_first(caps, ["payment_id"], ["update_seq"]).select(
        "payment_id", "user_id", "event_time", "amount", "currency")
    eur = to_eur(caps, read_table(spark, data_dir, "fx_rates"), "event_time")
    eur = eur.where(F.col("amount_eur").isNotNull())
    return first_crossing(eur, SPEND_ALERT_EUR)


def first_crossing(eur: DataFrame, threshold: float) -> DataFrame:
    """Per user, the first capture (by event_time, payment_id) at which the
    running EUR sum reaches `threshold`."""
    from brook.operators.sequence import time_bucket
    from pyspark.sql import Window

    # Running sums per (user, day), plus the total of earlier days, so a
    # user with many captures is not summed by one task.
    day = time_bucket("event_time", 86400)
    e = eur.withColumn("_day", day)
    w = (Window.partitionBy("user_id", "_day")
         .orderBy("event_time", "payment_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    e = (e.withColumn("_in_sum", F.sum("amount_eur").over(w))
         .withColumn("_in_n", F.count(F.lit(1)).over(w)))
    daily = e.groupBy("user_id", "_day").agg(
        F.sum("amount_eur").alias("_ds"), F.count(F.lit(1)).alias("_dn"))
    wd = (Window.partitionBy("user_id").orderBy("_day")
          .rowsBetween(Window.unboundedPreceding, -1))
    daily = (daily.withColumn("_before", F.coalesce(F.sum("_ds").over(wd),
                                                    F.lit(0.0)))
             .withColumn("_nbefore", F.coalesce(F.sum("_dn").over(wd),
                                                F.lit(0))))
    j = e.join(daily.select("user_id", "_day", "_before", "_nbefore"),
               ["user_id", "_day"])
    j = (j.withColumn("total_eur", F.col("_before") + F.col("_in_sum"))
         .withColumn("n_payments", (F.col("_nbefore") + F.col("_in_n"))
                     .cast("long")))
    hit = j.where(F.col("total_eur") >= threshold)
    first = keep_first(hit, ["user_id"], ["event_time", "payment_id"])
    return first.select("user_id", "payment_id",
                        F.col("event_time").alias("alert_time"), "total_eur",
                        "n_payments")


RECOVERY_SECONDS = 86400


def payment_recovery(valid: DataFrame) -> DataFrame:
    """Each failed payment with `retried` and `seconds`: whether its user began another
    payment within a day, and how long it took until such a payment was captured.

    Only payments of one user that lie within a day of each other meet."""
    owners = current_status(valid).select("payment_id", F.col("user_id").alias("owner"))
    failed = keep_first(valid.where(F.col("status") == "failed"), ["payment_id"],
                        ["update_seq"]).select(
        "payment_id", "failure_reason", "method", F.col("event_time").alias("failed_at"))
    failed = materialize(failed.join(owners, "payment_id"))
    times = valid.where(F.col("status").isin("created", "captured")).groupBy("payment_id").agg(
        *[F.array_sort(F.collect_set(F.when(F.col("status") == status, F.col("event_time"))))
          .alias(status) for status in ("created", "captured")])
    began = times.join(owners, "payment_id").select(
        "owner", F.col("payment_id").alias("retry"), "captured",
        F.explode("created").alias("created_at"))
    in_time = lambda at: (at > F.col("failed_at")) & (
        at <= F.col("failed_at") + F.make_dt_interval(secs=F.lit(RECOVERY_SECONDS)))
    retries = interval_join(failed.select("payment_id", "owner", "failed_at"), began, ["owner"],
                            "failed_at", "created_at", RECOVERY_SECONDS).where(
        (F.col("retry") != F.col("payment_id")) & in_time(F.col("created_at")))
    made_good = retries.groupBy("payment_id").agg(
        F.min(F.array_min(F.filter("captured", in_time))).alias("captured_at"),
        F.lit(True).alias("retried"))
    return failed.join(made_good, "payment_id", "left").select(
        "payment_id", "failure_reason", "method", F.coalesce("retried", F.lit(False)).alias("retried"),
        ((F.unix_micros("captured_at") - F.unix_micros("failed_at")) / 1e6).alias("seconds"))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failure reason and method, how many failed payments users make good within
    a day, and how fast."""
    # A struct, since groups without a method must meet too.
    group = F.struct(F.coalesce("failure_reason", F.lit("unknown")).alias("failure_reason"),
                     "method").alias("kind")
    rows = materialize(payment_recovery(load_valid_updates(spark, data_dir)).select(
        group, "retried", "seconds"))
    counts = rows.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_failed"), F.count_if("retried").alias("n_retried"),
        F.count("seconds").alias("n_recovered"))
    medians = nearest_rank(rows, ["kind"], "seconds", {"median_seconds": 0.5})
    return counts.join(medians.drop("n"), "kind", "left").select(
        "kind.*", "n_failed", "n_retried", "n_recovered",
        (F.col("n_recovered") / F.col("n_failed")).alias("recovery_rate"), "median_seconds")
