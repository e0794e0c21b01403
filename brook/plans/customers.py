"""What is known about each customer: an overview for support and marketing, and the
full records for requests of access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.payload import strip_spaces
from brook.plans.events import load_valid_events
from brook.plans.metrics import running_totals
from brook.plans.payments import amounts_in_eur, current_status, load_valid_updates
from brook.plans.topics import iso_utc, json_value
from brook.plans.users import distinct_changes, user_profile_merge
from brook.session import materialize, work_dir
from brook.sources.tables import read_table


def payment_owners(valid: DataFrame) -> DataFrame:
    """The user of each payment that has one."""
    return current_status(valid).select("payment_id", "user_id").where(
        F.col("user_id").isNotNull())


def payment_totals(valid: DataFrame, chargebacks: DataFrame, fx: DataFrame) -> DataFrame:
    """Captures, refunds and chargebacks of each user, in EUR at the rate of their time."""
    kind = F.col("kind")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(kind == name, F.col("amount_eur"))), F.lit(0.0))

    return amounts_in_eur(valid, chargebacks, fx).join(
        payment_owners(valid), "payment_id").groupBy("user_id").agg(
        F.count_distinct(F.when(kind == "captured", F.col("payment_id"))).alias("n_captured"),
        F.count(F.when(kind == "charged_back", F.lit(1))).alias("n_chargebacks"),
        total("captured").alias("captured_eur"), total("refunded").alias("refunded_eur"),
        total("charged_back").alias("charged_back_eur"))


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current customer with profile, activity, payments and disputes.

    The table is written anew from all rows each time, so customers who deleted their
    account are no longer in it."""
    valid = materialize(load_valid_updates(spark, data_dir).select(
        "payment_id", "update_seq", "status", "user_id", "checkout_event_id", "amount",
        "currency", "event_time"))
    money = payment_totals(valid, read_table(spark, data_dir, "chargebacks"),
                           read_table(spark, data_dir, "fx_rates"))
    active = running_totals(load_valid_events(spark, data_dir).where(
        F.col("user_id").isNotNull())).select(
        "user_id", "n_events", "n_checkouts", "last_event_time")
    users = user_profile_merge(spark, data_dir).select(
        "user_id", "segment", F.upper(strip_spaces(F.col("country"))).alias("country"),
        "signup_at")
    path = f"{work_dir(spark, 'customers')}/overview"
    users.join(active, "user_id", "left").join(money, "user_id", "left").fillna(
        0, ["n_events", "n_checkouts", "n_captured", "n_chargebacks", "captured_eur",
            "refunded_eur", "charged_back_eur"]).write.parquet(path)
    return spark.read.parquet(path)


def records(rows: DataFrame, source: str, key: Column, time: str,
            user: str = "user_id") -> DataFrame:
    """Each of `rows` as one JSON object under the user it belongs to.  Column `user`
    is part of the object only where it is `user_id`."""
    fields = [iso_utc(name).alias(name) if kind == "timestamp" else F.col(name)
              for name, kind in rows.dtypes if name != user or user == "user_id"]
    return rows.where(F.col(user).isNotNull()).select(
        F.col(user).alias("user_id"), F.lit(source).alias("source"),
        key.cast("string").alias("record_key"), F.col(time).alias("record_time"),
        json_value(*fields).cast("string").alias("record"))


def user_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records that belong to a user, also a deleted one: profile, profile changes,
    events, payment updates and chargebacks.

    A payment belongs to one user with all its updates and chargebacks.  The files are
    in order of the users, so a filter on `user_id` reads only the parts that hold the
    user; a user with very many records has several files."""
    valid = materialize(load_valid_updates(spark, data_dir))
    owners = payment_owners(valid).withColumnRenamed("user_id", "_owner")
    payment_key = F.concat_ws("/", "payment_id", "update_seq")
    found = [
        records(read_table(spark, data_dir, "app_users"), "profile", F.col("user_id"),
                "signup_at"),
        records(distinct_changes(read_table(spark, data_dir, "profile_changes")), "change",
                F.col("lsn"), "changed_at"),
        records(load_valid_events(spark, data_dir), "event", F.col("event_id"), "event_time"),
        records(valid.join(owners, "payment_id"), "payment", payment_key, "event_time",
                "_owner"),
        records(read_table(spark, data_dir, "chargebacks").join(owners, "payment_id"),
                "chargeback", F.col("chargeback_id"), "reported_at", "_owner")]
    every = found[0]
    for rows in found[1:]:
        every = every.unionByName(rows)
    order = ["user_id", "source", "record_key"]
    path = f"{work_dir(spark, 'user_export')}/records"
    every.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return spark.read.parquet(path)
