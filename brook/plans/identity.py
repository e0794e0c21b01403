"""Identity stitching: devices and accounts linked by shared events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.operators.components import bipartite_components
from brook.plans.events import load_valid_events
from brook.session import materialize


def stitch(events: DataFrame) -> DataFrame:
    """One row per device id: the smallest user id of its identity (the
    connected component of devices and users linked by events carrying
    both), and the numbers of users and devices in that identity."""
    pairs = materialize(events.where(F.col("anon_id").isNotNull()).select(
        "anon_id", "user_id").distinct())
    devices = pairs.select("anon_id").distinct()
    edges = pairs.where(F.col("user_id").isNotNull()).withColumn("uid", F.col("user_id"))
    dev_lab, user_lab = bipartite_components(edges, "anon_id", "user_id", "uid")
    n_users = user_lab.groupBy("label").agg(F.count(F.lit(1)).alias("n_users"))
    n_devs = dev_lab.groupBy("label").agg(F.count(F.lit(1)).alias("n_devices"))
    labeled = devices.join(dev_lab, "anon_id", "left")
    out = labeled.join(n_users, "label", "left").join(n_devs, "label", "left")
    return out.select(
        "anon_id", F.col("label").alias("identity_user_id"),
        F.coalesce(F.col("n_users"), F.lit(0)).cast("long").alias("n_users"),
        F.coalesce(F.col("n_devices"), F.lit(1)).cast("long")
        .alias("n_devices"))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices linked to accounts through the events that carry both."""
    return stitch(load_valid_events(spark, data_dir))
