"""Users: change-log merge, profile history (SCD type 2), point-in-time
lookups, erasure and activation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.payload import strip_spaces
from brook.operators.asof import asof_join
from brook.operators.sequence import next_in_order
from brook.plans.events import EVENT_COLUMNS, load_valid_events
from brook.session import materialize
from brook.sources.tables import read_table

PROFILE_FIELDS = ["email", "display_name", "country", "segment",
                  "marketing_opt_in"]

# The users snapshot was taken at this instant (UTC).
SNAPSHOT_TIME = "2026-03-01 00:00:00"

# Change-log positions are split into ranges of this many lsn values, so the
# ordered pass over one user's changes runs in parallel across ranges.
LSN_BUCKET = 1 << 16

# A new user's events are dealt into this many shares, so that one task does
# not take all events of a busy user.
USER_SHARES = 32


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The change log with each lsn once (repeated deliveries are copies)."""
    return changes.dropDuplicates(["lsn"])


def merge_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Current users after applying the change log to the snapshot.

    Only a user's last change decides the outcome: c or u sets every profile
    field (nulls included), d removes the user.  This is one aggregation per
    user, with map-side partial aggregation, instead of a replay.
    """
    ch = distinct_changes(changes)
    last = ch.groupBy("user_id").agg(
        F.max_by(F.struct("op", *PROFILE_FIELDS), "lsn").alias("_last"),
        F.max("lsn").alias("last_lsn"),
        F.min_by("changed_at", "lsn").alias("_first_changed_at"))
    snap = users.select("user_id", *[F.col(f).alias(f"_s_{f}")
                                     for f in PROFILE_FIELDS],
                        "signup_at", "is_test", F.lit(True).alias("_in_snap"))
    j = snap.join(last, "user_id", "full")
    has_change = F.col("last_lsn").isNotNull()
    out = j.where(~has_change | (F.col("_last.op") != "d"))
    cols = [F.when(has_change, F.col(f"_last.{f}"))
            .otherwise(F.col(f"_s_{f}")).alias(f) for f in PROFILE_FIELDS]
    return out.select(
        "user_id", *cols,
        F.when(F.col("_in_snap"), F.col("signup_at"))
        .otherwise(F.col("_first_changed_at")).alias("signup_at"),
        "is_test", "last_lsn")


def user_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current users table: snapshot plus change log, deletes applied."""
    return merge_changes(read_table(spark, data_dir, "app_users"),
                         read_table(spark, data_dir, "profile_changes"))


def user_versions(users: DataFrame, changes: DataFrame,
                  snapshot_time: str = SNAPSHOT_TIME) -> DataFrame:
    """Profile versions with validity intervals (SCD type 2)."""
    snap = users.select(
        "user_id", F.lit(None).cast("bigint").alias("version_lsn"),
        F.lit(snapshot_time).cast("timestamp").alias("valid_from"),
        *PROFILE_FIELDS, F.lit("s").alias("op"),
        F.lit(-1).cast("bigint").alias("_ord"))
    ch = distinct_changes(changes).select(
        "user_id", F.col("lsn").alias("version_lsn"),
        F.col("changed_at").alias("valid_from"), *PROFILE_FIELDS, "op",
        F.col("lsn").alias("_ord"))
    seq = snap.unionByName(ch)
    bucket = F.when(F.col("_ord") < 0, F.lit(-1)).otherwise(
        F.floor(F.col("_ord") / LSN_BUCKET)).cast("long")
    nxt = next_in_order(seq, ["user_id"], ["_ord"], bucket, ["valid_from"])
    return (nxt.where(F.col("op") != "d")
            .select("user_id", "version_lsn", "valid_from",
                    F.col("_next.valid_from").alias("valid_to"),
                    *PROFILE_FIELDS,
                    F.col("_next").isNull().alias("is_current")))


def scd2_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's profile versions with valid_from / valid_to."""
    return user_versions(read_table(spark, data_dir, "app_users"),
                         read_table(spark, data_dir, "profile_changes"))


def versions_as_of(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach to each event the user's profile version in force at its time."""
    # Of versions starting at the same instant, the one with the largest lsn
    # wins (the snapshot version counts lowest).
    starts = versions.groupBy("user_id", "valid_from").agg(
        F.max_by(F.struct("version_lsn", "valid_to", "segment", "country"),
                 F.coalesce(F.col("version_lsn"), F.lit(-1))).alias("v"))
    starts = starts.select("user_id", "valid_from", F.col("v.*"))
    j = asof_join(events, starts, ["user_id"], "event_time", "valid_from",
                  ["version_lsn", "valid_to", "segment", "country"])
    found = (F.col("valid_from").isNotNull()
             & (F.col("valid_to").isNull()
                | (F.col("event_time") < F.col("valid_to"))))
    return j.select(
        "event_id", "user_id", "event_time",
        *[F.when(found, F.col(c)).alias(c)
          for c in ("version_lsn", "segment", "country")],
        found.alias("found"))


def users_as_of_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event of a known user with the profile version then in force."""
    ev = materialize(load_valid_events(spark, data_dir).where(
        F.col("user_id").isNotNull()).select("event_id", "user_id",
                                             "event_time"))
    return versions_as_of(ev, scd2_user_history(spark, data_dir))


def erased_user_ids(changes: DataFrame) -> DataFrame:
    """Users whose last change (largest lsn) is a delete."""
    last = distinct_changes(changes).groupBy("user_id").agg(
        F.max_by("op", "lsn").alias("op"))
    return last.where(F.col("op") == "d").select("user_id")


def erase_users(events: DataFrame, changes: DataFrame) -> DataFrame:
    """The event table without any event of an erased user.  Idempotent:
    erasing again removes nothing more."""
    return events.join(erased_user_ids(changes), "user_id", "left_anti")


def gdpr_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table after removing every event of deleted accounts."""
    ev = load_valid_events(spark, data_dir)
    kept = erase_users(ev, read_table(spark, data_dir, "profile_changes"))
    return kept.select(*EVENT_COLUMNS)


def new_user_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from sign-up to first event and first checkout for new users."""
    ch = distinct_changes(read_table(spark, data_dir, "profile_changes"))
    first = ch.groupBy("user_id").agg(
        F.min_by(F.struct("op", "changed_at"), "lsn").alias("f"))
    new = first.where(F.col("f.op") == "c").select(
        "user_id", F.col("f.changed_at").alias("created_at"))
    ev = load_valid_events(spark, data_dir).where(
        F.col("user_id").isNotNull()).select("user_id", "event_time",
                                             "event_type")
    new = materialize(new)
    share = F.pmod(F.xxhash64("event_time"), F.lit(USER_SHARES)).cast("int")
    shares = new.withColumn("share", F.explode(F.sequence(
        F.lit(0), F.lit(USER_SHARES - 1))))
    j = ev.withColumn("share", share).join(shares, ["user_id", "share"])
    after = F.col("event_time") >= F.col("created_at")
    g = j.groupBy("user_id", "share").agg(
        F.min(F.when(after, F.col("event_time"))).alias("first_event_time"),
        F.min(F.when(after & (F.col("event_type") == "checkout_started"),
                     F.col("event_time"))).alias("first_checkout_time"),
        F.count(F.when(F.col("event_time") < F.col("created_at"), F.lit(1)))
        .alias("n_events_before")).groupBy("user_id").agg(
        F.min("first_event_time").alias("first_event_time"),
        F.min("first_checkout_time").alias("first_checkout_time"),
        F.sum("n_events_before").alias("n_events_before"))
    return new.join(g, "user_id", "left").fillna(0, ["n_events_before"])


def user_attributes(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id", "segment",
        F.upper(strip_spaces(F.col("country"))).alias("country"), "is_test")


def enrich_with_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events with user segment, country and test flag; events of anonymous
    or unknown users are kept with null user columns."""
    u = user_attributes(users).withColumn("known_user", F.lit(True))
    j = events.join(u, "user_id", "left")
    return j.withColumn("known_user",
                        F.coalesce(F.col("known_user"), F.lit(False)))


def enrich_events_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid event with the attributes of its user, if known."""
    ev = load_valid_events(spark, data_dir)
    j = enrich_with_users(ev, read_table(spark, data_dir, "app_users"))
    return j.select("event_id", "event_time", "event_type", "user_id",
                    "segment", "country", "is_test", "known_user")
