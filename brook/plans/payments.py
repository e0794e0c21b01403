"""Payment updates: landing ingest, current status, currency conversion,
chargebacks and payment-side reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.payload import strip_spaces
from brook.operators.asof import asof_join, highest_since_join
from brook.operators.ranking import keep_first
from brook.sources.tables import read_table

PAYMENT_STATUSES = ["created", "authorized", "captured", "failed", "refunded"]

PAYMENT_COLUMNS = [
    "payment_id", "update_seq", "status", "user_id", "checkout_event_id",
    "amount", "currency", "method", "failure_reason", "event_time",
    "received_at", "source_file",
]

# Allowed status transitions of one payment, in update_seq order.
ALLOWED_TRANSITIONS = [
    ("created", "authorized"),
    ("created", "failed"),
    ("authorized", "captured"),
    ("authorized", "failed"),
    ("captured", "refunded"),
]


def normalized(updates: DataFrame) -> DataFrame:
    """Status trimmed and lower-cased, currency trimmed and upper-cased."""
    return (updates
            .withColumn("status", F.lower(strip_spaces(F.col("status"))))
            .withColumn("currency", F.upper(strip_spaces(F.col("currency")))))


def update_reason() -> Column:
    """First failing rule of a normalized update, or null when valid."""
    s = F.col("status")
    return (F.when(~F.coalesce(s.isin(PAYMENT_STATUSES), F.lit(False)),
                   F.lit("bad_status"))
            .when(~F.coalesce(F.col("update_seq") >= 1, F.lit(False)),
                  F.lit("bad_update_seq"))
            .when(F.col("event_time").isNull(), F.lit("missing_event_time"))
            .when(F.col("amount").isNull() & (s != "failed"),
                  F.lit("missing_amount")))


def checked_updates(updates: DataFrame) -> DataFrame:
    return normalized(updates).withColumn("reason", update_reason())


def valid_updates(updates: DataFrame) -> DataFrame:
    """Valid updates, one per (payment_id, update_seq).  Repeats of a key are
    copies of one update; the earliest landed copy is kept."""
    ok = checked_updates(updates).where(F.col("reason").isNull())
    return keep_first(ok, ["payment_id", "update_seq"],
                      ["received_at", "source_file"]).select(*PAYMENT_COLUMNS)


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Invalid updates with the first failing rule as `reason`."""
    return checked_updates(updates).where(F.col("reason").isNotNull())


def landed_rejects(updates: DataFrame) -> DataFrame:
    """Invalid updates as they landed, with the first failing rule as `reason`.  Of
    a re-delivered row the earliest copy is kept."""
    kept = F.struct(*[F.col(c).alias(c) for c in PAYMENT_COLUMNS])
    rejected = rejected_updates(updates.withColumn("_landed", kept))
    first = keep_first(rejected, ["payment_id", "update_seq"],
                       ["received_at", "source_file"])
    return first.select("_landed.*", "reason")


def payment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected payment update as it landed, with the first reason."""
    return landed_rejects(read_table(spark, data_dir, "payment_updates"))


def load_valid_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_updates(read_table(spark, data_dir, "payment_updates"))


def payment_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payment updates, normalized and without re-delivered rows."""
    return load_valid_updates(spark, data_dir)


def current_status(valid: DataFrame) -> DataFrame:
    """One row per payment: its newest update by update_seq, whatever the
    arrival order, plus attributes gathered over all its updates."""
    seq = F.col("update_seq")
    cur = F.max("update_seq")
    return valid.groupBy("payment_id").agg(
        F.max_by("status", seq).alias("status"),
        cur.alias("update_seq"),
        F.max_by("amount", F.when(F.col("amount").isNotNull(), seq))
        .alias("amount"),
        F.max_by("currency", F.when(F.col("currency").isNotNull(), seq))
        .alias("currency"),
        F.max("user_id").alias("user_id"),
        F.max("checkout_event_id").alias("checkout_event_id"),
        F.max(F.when(seq == 1, F.col("event_time"))).alias("created_at"),
        F.max_by("event_time", seq).alias("updated_at"),
        F.count_distinct("update_seq").alias("n_updates"),
    )


def payment_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row per payment (the update with the largest update_seq)."""
    return current_status(load_valid_updates(spark, data_dir))


def captured(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("status") == "captured")


def latest_rates(fx: DataFrame) -> DataFrame:
    """One rate per (currency, valid_from): the latest published correction."""
    return fx.groupBy("currency", "valid_from").agg(
        F.max_by("rate_to_eur", F.struct("published_at", "provider",
                                         "rate_to_eur")).alias("rate_to_eur"))


def to_eur(rows: DataFrame, fx: DataFrame, time: str, amount: str = "amount",
           currency: str = "currency") -> DataFrame:
    """Add rate_to_eur, rate_valid_from and amount_eur at each row's time.

    EUR converts at 1.  A null amount or currency, or no rate tick at or
    before the time, leaves the three columns null.
    """
    rates = latest_rates(fx)
    j = asof_join(rows, rates.withColumnRenamed("currency", currency),
                  [currency], time, "valid_from", ["rate_to_eur"])
    is_eur = F.col(currency) == "EUR"
    usable = F.col(amount).isNotNull() & F.col(currency).isNotNull()
    rate = F.when(usable, F.when(is_eur, F.lit(1.0))
                  .otherwise(F.col("rate_to_eur")))
    valid_from = F.when(usable & ~is_eur, F.col("valid_from"))
    return (j.withColumn("rate_to_eur", rate)
            .withColumn("rate_valid_from", valid_from)
            .drop("valid_from")
            .withColumn("amount_eur",
                        F.col(amount).cast("double") * F.col("rate_to_eur")))


def captures_in_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    caps = captured(load_valid_updates(spark, data_dir)).select(
        "payment_id", "event_time", "method", "currency", "amount", "user_id")
    return to_eur(caps, read_table(spark, data_dir, "fx_rates"), "event_time")


def fx_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each captured payment converted to EUR at the rate in force then."""
    return captures_in_eur(spark, data_dir).select(
        "payment_id", "event_time", "method", "currency", "amount",
        "rate_to_eur", "rate_valid_from", "amount_eur")


def hourly_revenue_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured EUR revenue per capture hour and payment method."""
    c = captures_in_eur(spark, data_dir).where(F.col("amount_eur").isNotNull())
    g = c.groupBy(F.window("event_time", "1 hour").alias("w"), "method").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.sum("amount_eur").alias("revenue_eur"))
    return g.select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "method",
                    "n_captures", "revenue_eur",
                    (F.col("revenue_eur") / F.col("n_captures"))
                    .alias("avg_eur"))


def rolling_24h_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured EUR revenue over 24-hour windows starting every hour.

    Captures are first summed per hour, so each capture is read once and the
    24 overlapping windows are formed from hourly partial sums.
    """
    c = captures_in_eur(spark, data_dir).where(F.col("amount_eur").isNotNull())
    hourly = c.groupBy(F.date_trunc("hour", "event_time").alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_eur").alias("s"))
    spread = hourly.withColumn(
        "window_start",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)),
                              lambda i: F.col("h") - F.make_dt_interval(
                                  F.lit(0), i))))
    g = spread.groupBy("window_start").agg(
        F.sum("n").alias("n_captures"), F.sum("s").alias("revenue_eur"))
    return g.select("window_start",
                    (F.col("window_start") + F.expr("INTERVAL 24 HOURS"))
                    .alias("window_end"), "n_captures", "revenue_eur")


def chargeback_rate_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of captured payments later charged back, per method and week."""
    caps = captured(load_valid_updates(spark, data_dir)).select(
        "payment_id", "method",
        F.to_date(F.date_trunc("week", "event_time")).alias("week_start"))
    charged = (read_table(spark, data_dir, "chargebacks")
               .select("payment_id").distinct()
               .withColumn("_cb", F.lit(True)))
    j = caps.join(charged, "payment_id", "left")
    g = j.groupBy("week_start", "method").agg(
        F.count_distinct("payment_id").alias("n_captured"),
        F.count_distinct(F.when(F.col("_cb"), F.col("payment_id")))
        .alias("n_charged_back"))
    return g.withColumn("rate", F.col("n_charged_back") / F.col("n_captured"))


def amounts_in_eur(valid: DataFrame, chargebacks: DataFrame, fx: DataFrame) -> DataFrame:
    """Every capture, refund and chargeback with its `kind` and `amount_eur` at the rate
    of its own time.  A refund without an amount takes that of the capture."""
    caps = captured(valid)
    capture_amount = caps.groupBy("payment_id").agg(
        F.max_by("amount", "update_seq").alias("_cap_amount"),
        F.max_by("currency", "update_seq").alias("_cap_currency"))
    refunds = (valid.where(F.col("status") == "refunded")
               .join(capture_amount, "payment_id", "left")
               .withColumn("_from_capture", F.col("amount").isNull())
               .withColumn("currency", F.when(F.col("_from_capture"),
                                              F.col("_cap_currency"))
                           .otherwise(F.col("currency")))
               .withColumn("amount", F.coalesce("amount", "_cap_amount")))
    columns = ["payment_id", "event_time", "amount", "currency"]
    parts = (caps.select(*columns, F.lit("captured").alias("kind"))
             .unionByName(refunds.select(*columns, F.lit("refunded").alias("kind")))
             .unionByName(chargebacks.select(
                 "payment_id", F.col("reported_at").alias("event_time"), "amount",
                 F.upper(strip_spaces(F.col("currency"))).alias("currency"),
                 F.lit("charged_back").alias("kind"))))
    return to_eur(parts, fx, "event_time")


def net_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily EUR captures minus refunds minus chargebacks."""
    conv = amounts_in_eur(load_valid_updates(spark, data_dir),
                          read_table(spark, data_dir, "chargebacks"),
                          read_table(spark, data_dir, "fx_rates"))
    day = F.to_date("event_time")
    e = F.col("amount_eur")

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, e)), F.lit(0.0))

    g = conv.groupBy(day.alias("day")).agg(
        total("captured").alias("captured_eur"),
        total("refunded").alias("refunded_eur"),
        total("charged_back").alias("charged_back_eur"),
        F.count(F.when(e.isNull(), F.lit(1))).alias("n_unconverted"))
    return g.select("day", "captured_eur", "refunded_eur", "charged_back_eur",
                    (F.col("captured_eur") - F.col("refunded_eur")
                     - F.col("charged_back_eur")).alias("net_eur"),
                    "n_unconverted")


def revenue_restatement(valid: DataFrame, fx: DataFrame) -> DataFrame:
    """Captured revenue per day as the next midnight saw it, and as it is now.

    At midnight only updates received and rates published by then were known.  A
    rate is known to all captures of the day it was published on, so it counts for
    captures from the start of that day, or from the time it holds from if that is
    later; of those, the latest to hold and then the latest published is in force.
    """
    day = F.to_date("event_time")
    caps = captured(valid).select(
        "event_time", "amount", "currency", day.alias("day"),
        (F.col("received_at") < F.date_add(day, 1).cast("timestamp")).alias("on_time"))
    now = to_eur(caps, fx, "event_time").drop("rate_to_eur", "rate_valid_from")
    rates = fx.select("currency", F.greatest("valid_from", F.date_trunc("day", "published_at"))
                      .alias("known"), "valid_from", "published_at", "provider",
                      F.col("rate_to_eur").alias("known_rate"))
    both = highest_since_join(now, rates, ["currency"], "event_time", "known",
                              ["valid_from", "published_at", "provider"], ["known_rate"])
    reported = F.col("amount").cast("double") * F.when(
        F.col("currency") == "EUR", F.lit(1.0)).otherwise(F.col("known_rate"))

    def total(value: Column, which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, value)), F.lit(0.0))

    on_time, eur = F.col("on_time"), F.col("amount_eur")
    return both.groupBy("day").agg(
        F.count_if(on_time).alias("n_on_time"), F.count_if(~on_time).alias("n_late"),
        total(reported, on_time).alias("reported_eur"), total(eur, ~on_time).alias("late_eur"),
        total(eur, F.lit(True)).alias("final_eur"))


def revenue_restatement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """What late payment updates and corrected rates change in each day's revenue."""
    return revenue_restatement(load_valid_updates(spark, data_dir),
                               read_table(spark, data_dir, "fx_rates"))


def late_chargeback_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments table with dispute columns from chargebacks."""
    status = payment_status_table(spark, data_dir)
    cb = read_table(spark, data_dir, "chargebacks").groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("n_chargebacks"),
        F.sum("amount").cast("decimal(18,2)").alias("disputed_amount"),
        F.min("reported_at").alias("first_reported_at"))
    j = status.join(cb, "payment_id", "left")
    n = F.coalesce(F.col("n_chargebacks"), F.lit(0)).cast("long")
    return j.select(
        "payment_id", "status", "amount", "currency",
        n.alias("n_chargebacks"),
        F.coalesce(F.col("disputed_amount"),
                   F.lit(0).cast("decimal(18,2)")).alias("disputed_amount"),
        "first_reported_at", (n > 0).alias("disputed"))


def payment_state_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose update sequence breaks the allowed status flow."""
    valid = load_valid_updates(spark, data_dir)
    w = Window.partitionBy("payment_id").orderBy("update_seq")
    allowed = F.array(*[F.lit(f"{a}>{b}") for a, b in ALLOWED_TRANSITIONS])
    steps = valid.select(
        "payment_id", "update_seq", "status",
        F.concat_ws(">", F.lag("status").over(w), F.col("status"))
        .alias("step"),
        F.lag("status").over(w).isNull().alias("first"))
    bad_step = (~F.col("first")) & ~F.array_contains(allowed, F.col("step"))
    g = steps.groupBy("payment_id").agg(
        F.sort_array(F.collect_list(F.struct("update_seq", "status")))
        .alias("_seq"),
        F.min("update_seq").alias("_min"), F.max("update_seq").alias("_max"),
        F.count(F.lit(1)).alias("_n"),
        F.max(bad_step.cast("int")).alias("_bad"))
    statuses = F.transform("_seq", lambda x: x["status"])
    first_status = F.col("_seq")[0]
    problem = (F.when((F.col("_min") != 1) | (F.col("_max") != F.col("_n")),
                      F.lit("seq_gap"))
               .when(first_status["status"] != "created", F.lit("bad_start"))
               .when(F.col("_bad") == 1, F.lit("bad_transition")))
    return (g.select("payment_id", problem.alias("problem"),
                     statuses.alias("statuses"))
            .where(F.col("problem").isNotNull()))
