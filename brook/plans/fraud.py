"""Chargeback-risk model for captured payments.

Features use only what is known at capture: method, currency, amount in EUR,
UTC hour of capture, and seconds from the matched checkout to payment
creation (with a flag when there is no matched checkout).  The model is a
Spark ML logistic regression, trained and applied as distributed jobs; the
fitted pipeline and its alert threshold are saved for the scoring job.
"""

from __future__ import annotations

import hashlib
import math
import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.operators.quantiles import nearest_rank
from brook.operators.ranking import keep_first
from brook.plans.matching import checkout_payment_pairs
from brook.plans.payments import captured, load_valid_updates, to_eur
from brook.session import checkpoint_root, materialize
from brook.sources.tables import read_table

TRAIN_BEFORE = "2026-03-11 00:00:00"
ALERT_PERCENTILE = 0.98


def features_of(captured_updates: DataFrame, fx: DataFrame,
                pairs: DataFrame, chargebacks: DataFrame | None) -> DataFrame:
    """Features of captured payments (one row per payment) from valid
    captured updates, exchange rates, checkout/payment pairs and, when
    given, chargebacks for the label."""
    caps = keep_first(captured_updates, ["payment_id"], ["update_seq"])
    caps = caps.select("payment_id", "event_time", "method", "currency",
                       "amount")
    eur = to_eur(caps, fx, "event_time")
    delay = pairs.groupBy("payment_id").agg(
        F.min(F.unix_micros("payment_time") - F.unix_micros("checkout_time"))
        .alias("_d"))
    f = eur.join(delay, "payment_id", "left")
    if chargebacks is not None:
        charged = (chargebacks.select("payment_id").distinct()
                   .withColumn("label", F.lit(True)))
        f = f.join(charged, "payment_id", "left")
    else:
        f = f.withColumn("label", F.lit(None).cast("boolean"))
    return f.select(
        "payment_id", "event_time",
        F.coalesce(F.col("method"), F.lit("unknown")).alias("method"),
        F.coalesce(F.col("currency"), F.lit("unknown")).alias("currency"),
        F.log1p(F.coalesce(F.col("amount_eur"), F.lit(0.0))).alias("log_eur"),
        F.col("amount_eur").isNull().cast("double").alias("no_eur"),
        F.sin(F.hour("event_time") * (2 * math.pi / 24)).alias("hour_sin"),
        F.cos(F.hour("event_time") * (2 * math.pi / 24)).alias("hour_cos"),
        F.log1p(F.coalesce(F.col("_d") / 1e6, F.lit(0.0)))
        .alias("log_delay"),
        F.col("_d").isNull().cast("double").alias("unmatched"),
        F.coalesce(F.col("label"), F.lit(False)).alias("label"))


def capture_features(spark: SparkSession, data_dir: str,
                     pairs: DataFrame | None = None) -> DataFrame:
    """One row per captured payment with its features and chargeback label.
    Give `pairs`, the checkout/payment pairs, where they are at hand: they take
    decoding the whole topic."""
    return features_of(captured(load_valid_updates(spark, data_dir)),
                       read_table(spark, data_dir, "fx_rates"),
                       checkout_payment_pairs(spark, data_dir) if pairs is None else pairs,
                       read_table(spark, data_dir, "chargebacks"))


def _pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=["method", "currency"],
                        outputCols=["method_i", "currency_i"],
                        handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=["method_i", "currency_i"],
                        outputCols=["method_v", "currency_v"],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=["method_v", "currency_v", "log_eur",
                                     "no_eur", "hour_sin", "hour_cos",
                                     "log_delay", "unmatched"],
                          outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="y",
                            regParam=0.01, maxIter=100)
    return Pipeline(stages=[idx, ohe, vec, scale, lr])


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    out = model.transform(features.withColumn("y", F.col("label")
                                              .cast("double")))
    return out.withColumn("score", vector_to_array("probability")[1])


def train(features: DataFrame, model_dir: str) -> tuple[PipelineModel, float]:
    """Fit on captures before TRAIN_BEFORE, save the pipeline and the score
    at the ALERT_PERCENTILE of training scores as the alert threshold into
    `model_dir`, which must not exist yet."""
    spark = features.sparkSession
    train_rows = features.where(F.col("event_time")
                                < F.lit(TRAIN_BEFORE).cast("timestamp"))
    model = _pipeline().fit(train_rows.withColumn(
        "y", F.col("label").cast("double")))
    model.write().save(f"{model_dir}/pipeline")
    scored = materialize(score(model, train_rows).select(
        "score", F.lit(True).alias("all")))
    thr = nearest_rank(scored, ["all"], "score",
                       {"t": ALERT_PERCENTILE}).select("t")
    thr.write.parquet(f"{model_dir}/threshold")
    return load(spark, model_dir)


def models_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the models trained on the tables of `data_dir` are saved, each in
    a folder named for its time."""
    tables = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/fraud_models/{tables}"


def latest_model(spark: SparkSession, data_dir: str,
                 pairs: DataFrame | None = None) -> str:
    """The folder of the last model saved for the tables of `data_dir`; one is
    trained if there is none yet, with `pairs` as in `capture_features`."""
    saved = spark._jvm.org.apache.hadoop.fs.Path(
        f"{models_folder(spark, data_dir)}/*/threshold/_SUCCESS")
    found = saved.getFileSystem(
        spark._jsc.hadoopConfiguration()).globStatus(saved)
    if found:
        return max(f.getPath().getParent().getParent().toString()
                   for f in found)
    return train_and_save(spark, data_dir, pairs)[1]


def train_and_save(spark: SparkSession, data_dir: str,
                   pairs: DataFrame | None = None) -> tuple[DataFrame, str]:
    """Train on the tables; returns the features and the model's folder."""
    # Written once: the optimizer makes many passes over them.
    feats = materialize(capture_features(spark, data_dir, pairs))
    model_dir = f"{models_folder(spark, data_dir)}/{time.time_ns()}"
    train(feats, model_dir)
    return feats, model_dir


def load(spark: SparkSession, model_dir: str) -> tuple[PipelineModel, float]:
    model = PipelineModel.load(f"{model_dir}/pipeline")
    t = spark.read.parquet(f"{model_dir}/threshold").first()["t"]
    return model, t


def fraud_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the chargeback model, and score the held-out captures."""
    feats, model_dir = train_and_save(spark, data_dir)
    held = feats.where(F.col("event_time")
                       >= F.lit(TRAIN_BEFORE).cast("timestamp"))
    return score(load(spark, model_dir)[0], held).select(
        "payment_id", "score", "label")


def score_captures(spark: SparkSession, data_dir: str,
                   model_dir: str) -> DataFrame:
    model, thr = load(spark, model_dir)
    s = score(model, capture_features(spark, data_dir))
    return s.select("payment_id", "score",
                    (F.col("score") >= F.lit(thr)).alias("flagged"))
