"""Behavioural user segments: k-means over per-user activity features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.plans.events import load_valid_events
from brook.plans.payments import captures_in_eur

N_SEGMENTS = 5
SEED = 7

FEATURES = ["n_events", "n_product_views", "n_searches", "n_cart_adds",
            "n_checkouts", "n_errors", "n_sessions", "n_active_days",
            "n_captures", "captured_amount"]


def user_features(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Per known user: activity counts over the period and captured spend in
    EUR (log-scaled later).  `updates` are captures with `amount_eur`."""
    t = F.col("event_type")

    def n(kind: str):
        return F.count(F.when(t == kind, F.lit(1)))

    act = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        n("product_view").alias("n_product_views"),
        n("search").alias("n_searches"), n("add_to_cart").alias("n_cart_adds"),
        n("checkout_started").alias("n_checkouts"),
        n("app_error").alias("n_errors"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.count_distinct(F.to_date("event_time")).alias("n_active_days"))
    pay = (updates.where(F.col("user_id").isNotNull())
           .groupBy("user_id").agg(
               F.count_distinct("payment_id").alias("n_captures"),
               F.sum("amount_eur").alias("captured_amount")))
    return act.join(pay, "user_id", "left").fillna(
        0, ["n_captures", "captured_amount"])


def cluster_users(features: DataFrame, k: int = N_SEGMENTS,
                  seed: int = SEED) -> DataFrame:
    logged = features.select(
        "user_id", *FEATURES,
        *[F.log1p(F.col(c).cast("double")).alias(f"_l_{c}") for c in FEATURES])
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_l_{c}" for c in FEATURES],
                        outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True),
        KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed)])
    model = pipe.fit(logged)
    return model.transform(logged).select("user_id", "segment", *FEATURES)


def user_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active user's behaviour segment (0..k-1) with its features."""
    feats = user_features(load_valid_events(spark, data_dir),
                          captures_in_eur(spark, data_dir)).checkpoint()
    return cluster_users(feats)
