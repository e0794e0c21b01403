"""Checkpointed streaming jobs.

Every job takes its input as a streaming DataFrame (a topic via
`brook.sources.kafka`, or a landing folder via `brook.sources.files`) and
explicit output and checkpoint paths.  All reuse the batch transformations of
`brook.plans`, so a stream and a batch run over the same input agree.
"""

from __future__ import annotations

import collections
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryListener

from brook.plans import events as E
from brook.plans import metrics as M
from brook.plans import payments as PAY
from brook.operators.ranking import keep_first
from brook.session import materialize
from brook.sources.tables import PAYMENT_UPDATES_SCHEMA
from brook.streaming.awaiting import latest_alerts, missing_followups
from brook.streaming.sinks import KeyedTable, file_sink

EVENT_TABLE_SCHEMA = (
    "event_id string, event_type string, event_time timestamp, "
    "user_id bigint, anon_id string, session_id string, product_id bigint, "
    "qty int, price decimal(12,2), amount decimal(12,2), currency string, "
    "query string, page string, error_code string, os string, "
    "app_version string, partition int, offset bigint, "
    "record_time timestamp, event_date date")

QUARANTINE_SCHEMA = ("partition int, offset bigint, timestamp timestamp, "
                     "key binary, value binary, reason string")

ARCHIVE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int, "
    "headers array<struct<key:string,value:binary>>, record_date date")

STATUS_SCHEMA = (
    "payment_id string, status string, update_seq int, amount decimal(12,2), "
    "currency string, user_id bigint, checkout_event_id string, "
    "created_at timestamp, updated_at timestamp, n_updates bigint")

HOURLY_SCHEMA = ("window_start timestamp, window_end timestamp, "
                 "event_type string, n_events bigint, n_users bigint, "
                 "n_sessions bigint")

ACTIVITY_SCHEMA = (
    "user_id bigint, day date, n_events bigint, n_product_views bigint, "
    "n_cart_adds bigint, n_checkouts bigint, first_event_time timestamp, "
    "last_event_time timestamp")


def _foreach(df: DataFrame, fn, checkpoint: str, available_now: bool = True):
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation",
                                               checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def event_table(spark: SparkSession, path: str) -> KeyedTable:
    """The event table, in folders by event date."""
    return KeyedTable(spark, path, ["event_id"], EVENT_TABLE_SCHEMA,
                      ["record_time", "partition", "offset"], part="event_date")


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["partition", "offset"], QUARANTINE_SCHEMA, ["batch"])


def ingest_app_events_stream(records: DataFrame, table_path: str,
                             quarantine_path: str, checkpoint: str,
                             available_now: bool = True):
    """Decode, validate and deduplicate a topic stream into the event table
    (partitioned by event date) and the quarantine table.

    Each micro-batch is checked once.  Of an event that was delivered more than
    once the tables show the earliest delivery by (timestamp, partition, offset),
    at any delay and in any order, and of a reject one row per (partition, offset).
    """
    table = event_table(records.sparkSession, table_path)
    quarantine = quarantine_table(records.sparkSession, quarantine_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = E.checked_records(batch).persist()
        try:
            first = E.valid_events(batch).withColumn(
                "event_date", F.to_date("event_time"))
            table.append(first, batch_id)
            bad = (checked.where(F.col("reason").isNotNull())
                   .select("partition", "offset", "timestamp", "key", "value",
                           "reason"))
            quarantine.append(bad, batch_id)
        finally:
            checked.unpersist()

    return _foreach(records, write, checkpoint, available_now)


def archive_records_stream(records: DataFrame, archive_path: str,
                           checkpoint: str, available_now: bool = True):
    """Archive every message unchanged in folders by the UTC date of its timestamp.
    `archived_records` reads them."""
    return file_sink(records.withColumn("record_date", F.to_date("timestamp")),
                     archive_path, checkpoint, ["record_date"], available_now)


def archived_records(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive, with each (topic, partition, offset) once, also where the source
    delivered it again."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path).dropDuplicates(
        ["topic", "partition", "offset"])


def payment_updates_stream(updates: DataFrame, updates_path: str,
                           status_path: str, rejects_path: str,
                           checkpoint: str, available_now: bool = True):
    """Landed payment updates: normalize and validate, append clean updates
    once per (payment_id, update_seq), quarantine rejects as they landed, and upsert the
    current-status row of every payment a batch touched.

    The status of a touched payment is recomputed from all its stored
    updates, so late lower updates never win and replays change nothing.
    """
    spark = updates.sparkSession
    stored = updates_table(spark, updates_path)
    status = KeyedTable(spark, status_path, ["payment_id"], STATUS_SCHEMA)
    rejects = rejects_table(spark, rejects_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = PAY.valid_updates(batch)
        rejects.append(PAY.landed_rejects(batch), batch_id)
        stored.append(valid, batch_id)
        status.append(PAY.current_status(stored.find(valid)), batch_id)

    return _foreach(updates, write, checkpoint, available_now)


def updates_table(spark: SparkSession, path: str) -> KeyedTable:
    """Clean payment updates; of a re-delivered one the earliest copy."""
    return KeyedTable(spark, path, ["payment_id", "update_seq"], PAYMENT_UPDATES_SCHEMA,
                      ["received_at", "source_file"])


def rejects_table(spark: SparkSession, path: str) -> KeyedTable:
    """Rejected payment updates as they landed; of a re-delivered one the earliest copy."""
    return KeyedTable(spark, path, ["payment_id", "update_seq"],
                      PAYMENT_UPDATES_SCHEMA + ", reason string", ["received_at", "source_file"])


def recompute_touched_stream(events: DataFrame, source_table: KeyedTable,
                             target: KeyedTable, key_cols: dict, compute,
                             checkpoint: str, available_now: bool = True,
                             date_col: str | None = "event_date"):
    """Keep `target` equal to `compute(source rows)` for every key a batch
    touches, late events included.

    `key_cols` maps each target key to its expression over event rows.  Each
    batch collects its touched keys, reads only the stored rows of those
    keys (pruning `date_col` partitions to the dates the batch touched), and
    upserts the recomputed rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        keys = batch.select(*[c.alias(f"_key_{n}")
                              for n, c in key_cols.items()]).distinct()
        days = None
        if date_col:
            # A micro-batch spans few days: this list is small.
            days = F.col(date_col).isin([r[0] for r in batch.select(
                F.to_date("event_time")).distinct().collect()])
        src = source_table.read(days)
        tagged = src.select("*", *[c.alias(f"_key_{n}")
                                   for n, c in key_cols.items()])
        mine = tagged.join(keys, keys.columns, "left_semi").drop(*keys.columns)
        target.append(compute(mine), batch_id)

    return _foreach(events, write, checkpoint, available_now)


def hourly_metrics_stream(events: DataFrame, event_table: KeyedTable,
                          metrics_path: str, checkpoint: str,
                          available_now: bool = True):
    """Hourly event metrics, recomputed for each touched hour and type."""
    spark = events.sparkSession
    target = KeyedTable(spark, metrics_path, ["window_start", "event_type"],
                        HOURLY_SCHEMA)
    return recompute_touched_stream(
        events, event_table, target,
        {"window_start": F.date_trunc("hour", "event_time"),
         "event_type": F.col("event_type")},
        M.hourly_metrics, checkpoint, available_now)


def user_daily_activity_stream(events: DataFrame, event_table: KeyedTable,
                               activity_path: str, checkpoint: str,
                               available_now: bool = True):
    """Per-user, per-day activity upserted in place as events arrive."""
    spark = events.sparkSession
    target = KeyedTable(spark, activity_path, ["user_id", "day"],
                        ACTIVITY_SCHEMA)
    return recompute_touched_stream(
        events.where(F.col("user_id").isNotNull()), event_table, target,
        {"user_id": F.col("user_id"), "day": F.to_date("event_time")},
        M.daily_activity, checkpoint, available_now)


def windowed_counts_stream(events: DataFrame, path: str, checkpoint: str,
                           delay: str = "10 minutes",
                           available_now: bool = True):
    """Append-mode hourly counts per event type with a watermark: a window is
    written once the watermark passes its end.  Rows later than the delay are
    dropped and show up in the query's `numRowsDroppedByWatermark`."""
    g = (events.withWatermark("event_time", delay)
         .groupBy(F.window("event_time", "1 hour").alias("w"), "event_type")
         .agg(F.count(F.lit(1)).alias("n_events")))
    out = g.select(F.col("w.start").alias("window_start"),
                   F.col("w.end").alias("window_end"), "event_type",
                   "n_events")
    return file_sink(out, path, checkpoint, trigger_once=available_now)


def payment_stream(spark: SparkSession, landing: str,
                   files_per_batch: int = 100) -> DataFrame:
    from brook.sources.files import file_stream

    return file_stream(spark, landing, PAYMENT_UPDATES_SCHEMA,
                       files_per_batch=files_per_batch)


def deduplicate_stream(records: DataFrame, path: str, checkpoint: str,
                       delay: str = "5 minutes", available_now: bool = True):
    """Drop redelivered messages so each event_id passes once, with bounded
    state: ids are remembered for `delay` of producer time past their first
    copy, which covers redeliveries that come within that delay."""
    d = E.first_delivery_rows(records)
    out = (d.withWatermark("timestamp", delay)
           .dropDuplicatesWithinWatermark(["event_id"])
           .drop("timestamp"))
    return file_sink(out, path, checkpoint, trigger_once=available_now)


def checkout_payment_match_stream(checkouts: DataFrame, created: DataFrame,
                                  path: str, checkpoint: str,
                                  delay: str = "1 hour",
                                  available_now: bool = True):
    """Stream-stream interval join: each checkout with the payments the same
    user created 0-30 minutes after it.  Watermarks on both sides bound the
    join state to `delay` plus the 30-minute window.

    `checkouts` has event_id, user_id, checkout_time, amount, currency;
    `created` has payment_id, p_user_id, payment_time.
    """
    c = checkouts.where(F.col("user_id").isNotNull()).withWatermark(
        "checkout_time", delay)
    p = created.where(F.col("p_user_id").isNotNull()).withWatermark(
        "payment_time", delay)
    j = c.join(p, F.expr(
        "user_id = p_user_id AND payment_time >= checkout_time AND "
        "payment_time <= checkout_time + INTERVAL 30 MINUTES"))
    out = j.select("event_id", "payment_id", "user_id", "checkout_time",
                   "payment_time", "amount", "currency")
    return file_sink(out, path, checkpoint, trigger_once=available_now)


class LateRows(StreamingQueryListener):
    """Counts the rows that stateful operators drop as too late, over a query's
    whole run (its `recentProgress` keeps only the last reports).  Register it
    with `spark.streams.addListener` before the query starts."""

    def __init__(self) -> None:
        self._dropped = collections.Counter()
        self._ended = collections.defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._dropped[str(event.progress.runId)] += sum(
            op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def dropped(self, query, wait_seconds: float = 60) -> int:
        """Rows dropped so far; all of them once the query has ended."""
        run = str(query.runId)
        if not query.isActive and not self._ended[run].wait(wait_seconds):
            raise TimeoutError("no notice of the query's end")
        return self._dropped[run]


def user_running_totals_stream(events: DataFrame, event_table: KeyedTable,
                               totals_path: str, checkpoint: str,
                               available_now: bool = True):
    """Per-user running totals since the stream began, upserted for every
    user a batch touches and recomputed from that user's stored events, so
    late events are counted."""
    spark = events.sparkSession
    target = KeyedTable(spark, totals_path, ["user_id"], RUNNING_SCHEMA)
    return recompute_touched_stream(
        events.where(F.col("user_id").isNotNull()), event_table, target,
        {"user_id": F.col("user_id")}, M.running_totals, checkpoint,
        available_now, date_col=None)


RUNNING_SCHEMA = ("user_id bigint, n_events bigint, n_checkouts bigint, "
                  "n_sessions bigint, first_event_time timestamp, "
                  "last_event_time timestamp")


USERS_SCHEMA = ("user_id bigint, email string, display_name string, "
                "country string, segment string, marketing_opt_in boolean, "
                "signup_at timestamp, is_test boolean, last_lsn bigint")

ALERTS_SCHEMA = ("user_id bigint, payment_id string, alert_time timestamp, "
                 "total_eur double, n_payments bigint")


def user_profile_merge_stream(changes: DataFrame, snapshot: DataFrame,
                              log_path: str, users_path: str,
                              checkpoint: str, available_now: bool = True):
    """Merge a change-log stream into the users table.

    Changes are stored once per lsn (a replayed change is ignored); every
    user a batch touches is recomputed from the snapshot and all of that
    user's stored changes in lsn order, so deletes and later re-creates land
    correctly whatever the batch boundaries.  A user deleted for good keeps
    a tombstone row (`deleted` true) which `current_users` leaves out.
    """
    from brook.plans.users import PROFILE_FIELDS, merge_changes

    spark = changes.sparkSession
    log = KeyedTable(spark, log_path, ["lsn"],
                     "lsn bigint, op string, user_id bigint, "
                     "changed_at timestamp, email string, "
                     "display_name string, country string, segment string, "
                     "marketing_opt_in boolean", ["batch"], lookup="user_id")
    users = KeyedTable(spark, users_path, ["user_id"],
                       USERS_SCHEMA + ", deleted boolean")

    def write(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
        touched = batch.select("user_id").distinct()
        snap = snapshot.join(touched, "user_id", "left_semi")
        alive = merge_changes(snap, log.find(touched)).withColumn("deleted", F.lit(False))
        gone = (touched.join(alive.select("user_id"), "user_id", "left_anti")
                .select("user_id", *[F.lit(None).alias(f) for f in PROFILE_FIELDS],
                        F.lit(None).cast("timestamp").alias("signup_at"),
                        F.lit(None).cast("boolean").alias("is_test"),
                        F.lit(None).cast("bigint").alias("last_lsn"),
                        F.lit(True).alias("deleted")))
        users.append(alive.unionByName(gone, allowMissingColumns=True), batch_id)

    return _foreach(changes, write, checkpoint, available_now)


def current_users(spark: SparkSession, snapshot: DataFrame,
                  users_path: str) -> DataFrame:
    """The users table: merged rows of changed users, snapshot rows of the
    others, without deleted users."""
    merged = KeyedTable(spark, users_path, ["user_id"],
                        USERS_SCHEMA + ", deleted boolean").read()
    untouched = snapshot.join(merged.select("user_id"), "user_id",
                              "left_anti").select(
        "user_id", "email", "display_name", "country", "segment",
        "marketing_opt_in", "signup_at", "is_test",
        F.lit(None).cast("bigint").alias("last_lsn"))
    return (merged.where(~F.col("deleted")).drop("deleted")
            .unionByName(untouched))


def spend_alerts_stream(captures: DataFrame, fx: DataFrame, store_path: str,
                        alerts_path: str, checkpoint: str,
                        available_now: bool = True):
    """Alert once per user when captured payments first reach 1,000 EUR.

    Capture updates are stored once per payment; each batch recomputes the
    alert of every user it touched from all of that user's stored captures
    (ordered by event_time, payment_id), so the alert does not depend on
    arrival order, and upserts it by user_id, so it exists once."""
    from brook.plans.matching import SPEND_ALERT_EUR, first_crossing
    from brook.plans.payments import to_eur

    spark = captures.sparkSession
    store = KeyedTable(spark, store_path, ["payment_id"],
                       "payment_id string, user_id bigint, "
                       "event_time timestamp, amount decimal(12,2), "
                       "currency string, update_seq int", ["update_seq"])
    alerts = KeyedTable(spark, alerts_path, ["user_id"], ALERTS_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        caps = (PAY.valid_updates(batch)
                .where((F.col("status") == "captured")
                       & F.col("user_id").isNotNull()
                       & F.col("amount").isNotNull()
                       & F.col("currency").isNotNull())
                .select("payment_id", "user_id", "event_time", "amount",
                        "currency", "update_seq"))
        store.append(caps, batch_id)
        touched = caps.select("user_id").distinct()
        # A payment counts with its first capture, whose user another may not have.
        mine = store.read().join(touched, "user_id", "left_semi")
        eur = to_eur(mine, fx, "event_time").where(F.col("amount_eur").isNotNull())
        alerts.append(first_crossing(eur, SPEND_ALERT_EUR), batch_id)

    return _foreach(captures, write, checkpoint, available_now)


DISPUTE_SCHEMA = (
    "payment_id string, status string, amount decimal(12,2), "
    "currency string, n_chargebacks bigint, disputed_amount decimal(18,2), "
    "first_reported_at timestamp, disputed boolean")


def chargeback_attach_stream(chargebacks: DataFrame, status: DataFrame,
                             store_path: str, disputes_path: str,
                             checkpoint: str, available_now: bool = True):
    """Upsert dispute columns of payments as chargebacks arrive, weeks after
    the capture.  Chargebacks are stored once per chargeback_id; every
    payment a batch touches is recomputed from all its stored chargebacks.
    `status` is the current payments table (one row per payment_id).
    Chargebacks of unknown payments are stored but produce no row."""
    spark = chargebacks.sparkSession
    store = KeyedTable(spark, store_path, ["chargeback_id"],
                       "chargeback_id bigint, payment_id string, "
                       "reported_at timestamp, reason_code string, "
                       "amount decimal(12,2), currency string",
                       ["batch"], lookup="payment_id")
    disputes = KeyedTable(spark, disputes_path, ["payment_id"],
                          DISPUTE_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, batch_id)
        agg = store.find(batch).groupBy("payment_id").agg(
            F.count(F.lit(1)).alias("n_chargebacks"),
            F.sum("amount").cast("decimal(18,2)").alias("disputed_amount"),
            F.min("reported_at").alias("first_reported_at"))
        disputes.append(status.join(agg, "payment_id").withColumn(
            "disputed", F.lit(True)), batch_id)

    return _foreach(chargebacks, write, checkpoint, available_now)


def disputes_table(spark: SparkSession, status: DataFrame,
                   disputes_path: str) -> DataFrame:
    """The payments table with dispute columns: upserted rows for disputed
    payments, zero disputes for the rest."""
    d = KeyedTable(spark, disputes_path, ["payment_id"], DISPUTE_SCHEMA).read()
    rest = status.join(d.select("payment_id"), "payment_id", "left_anti")
    return d.unionByName(rest.select(
        "payment_id", "status", "amount", "currency",
        F.lit(0).cast("long").alias("n_chargebacks"),
        F.lit(0).cast("decimal(18,2)").alias("disputed_amount"),
        F.lit(None).cast("timestamp").alias("first_reported_at"),
        F.lit(False).alias("disputed")))


def republish_stream(events: DataFrame, users: DataFrame, products: DataFrame,
                     out_path: str, checkpoint: str,
                     available_now: bool = True):
    """Enriched events as keyed JSON messages in a topic-shaped folder, once
    per event_id across restarts and replays."""
    from brook.plans.topics import enriched_messages

    out = messages_table(events.sparkSession, out_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        out.append(enriched_messages(batch, users, products), batch_id)

    return _foreach(events, write, checkpoint, available_now)


def messages_table(spark: SparkSession, path: str) -> KeyedTable:
    """Republished messages, the first of each event."""
    return KeyedTable(spark, path, ["event_id"],
                      "event_id string, key binary, value binary, topic string", ["batch"])


def stalled_payments_stream(updates: DataFrame, alerts_path: str, checkpoint: str,
                            delay: str = "1 minute", available_now: bool = True):
    """Write an alert when a created payment has no outcome 30 minutes after it was
    received, and a further row when the outcome comes later.

    `updates` come in the order in which they were received, but for `delay`.  Read
    the table with `stalled_payments`."""
    valid = PAY.checked_updates(updates).where(F.col("reason").isNull())
    return file_sink(missing_followups(
        valid, "payment_id", "received_at", "update_seq", "status", ["created"],
        ["captured", "failed", "refunded"], 30 * 60, delay), alerts_path, checkpoint,
        trigger_once=available_now)


def stalled_payments(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts table: one row per stalled payment, with its later outcome."""
    return latest_alerts(spark.read.parquet(alerts_path)).withColumnRenamed(
        "key", "payment_id")


SCORES_SCHEMA = "payment_id string, score double, flagged boolean"

FRAUD_ALERTS_SCHEMA = (
    "payment_id string, user_id bigint, captured_at timestamp, method string, "
    "amount decimal(12,2), currency string, score double, threshold double")


def fraud_scoring_stream_job(updates: DataFrame, fx: DataFrame,
                             pairs: DataFrame, model_dir: str,
                             scores_path: str, alerts_path: str,
                             checkpoint: str, available_now: bool = True):
    """Score each captured payment with the saved model as its capture lands,
    upsert (payment_id, score, flagged) into the scores table, and the flagged
    captures into the alerts table.  A payment is scored once: later captures
    replace nothing.  `pairs` is the checkout/payment pair table the features look
    up."""
    from brook.plans import fraud

    spark = updates.sparkSession
    model, threshold = fraud.load(spark, model_dir)
    scores = KeyedTable(spark, scores_path, ["payment_id"], SCORES_SCHEMA)
    alerts = KeyedTable(spark, alerts_path, ["payment_id"],
                        FRAUD_ALERTS_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        caps = PAY.captured(PAY.valid_updates(batch)).join(
            scores.read(F.col("batch") < batch_id).select("payment_id"),
            "payment_id", "left_anti")
        feats = fraud.features_of(caps, fx, pairs, None)
        scored = materialize(fraud.score(model, feats).select(
            "payment_id", "score",
            (F.col("score") >= F.lit(threshold)).alias("flagged")))
        first = keep_first(caps, ["payment_id"], ["update_seq"])
        flagged = scored.where("flagged").join(first, "payment_id").select(
            "payment_id", "user_id", F.col("event_time").alias("captured_at"),
            "method", "amount", "currency", "score",
            F.lit(threshold).alias("threshold"))
        alerts.append(flagged, batch_id)
        scores.append(scored, batch_id)

    return _foreach(updates, write, checkpoint, available_now)
