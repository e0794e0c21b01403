"""Windowed and daily event metrics over the clean event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.payload import strip_spaces
from brook.operators.ranking import top_k
from brook.plans.events import load_valid_events
from brook.sources.tables import read_table

PRODUCT_EVENT_TYPES = ["product_view", "add_to_cart", "remove_from_cart"]


def flatten_window(df: DataFrame) -> DataFrame:
    cols = [c for c in df.columns if c != "w"]
    return df.select(F.col("w.start").alias("window_start"),
                     F.col("w.end").alias("window_end"), *cols)


def hourly_metrics(events: DataFrame) -> DataFrame:
    """Events, distinct users and distinct sessions per hour and type."""
    g = events.groupBy(F.window("event_time", "1 hour").alias("w"),
                       "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("session_id").alias("n_sessions"))
    return flatten_window(g)


def hourly_event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events per epoch-aligned hour and event type."""
    return hourly_metrics(load_valid_events(spark, data_dir))


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Hourly window rows summed into days (additive counts only)."""
    g = hourly.groupBy(F.window("window_start", "1 day").alias("w"),
                       "event_type").agg(
        F.sum("n_events").cast("long").alias("n_events"))
    return flatten_window(g)


def daily_rollup_from_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily event totals per type, rolled up from the hourly windows."""
    return daily_rollup(hourly_event_metrics(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and devices per day."""
    ev = load_valid_events(spark, data_dir)
    return ev.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("anon_id").alias("n_devices"),
        F.count(F.lit(1)).alias("n_events"))


def hourly_unique_visitors_approx(spark: SparkSession,
                                  data_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct devices and users per hour."""
    ev = load_valid_events(spark, data_dir)
    g = ev.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.approx_count_distinct("anon_id", 0.01).alias("est_devices"),
        F.approx_count_distinct("user_id", 0.01).alias("est_users"))
    return flatten_window(g)


def daily_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 viewed products per day, ties to the lower product_id."""
    ev = load_valid_events(spark, data_dir).where(
        (F.col("event_type") == "product_view")
        & F.col("product_id").isNotNull())
    counts = ev.groupBy(F.to_date("event_time").alias("day"),
                        "product_id").agg(F.count(F.lit(1)).alias("n_views"))
    top = top_k(counts, ["day"], [F.col("n_views").desc(), "product_id"], 10)
    titles = read_table(spark, data_dir, "products").select("product_id",
                                                            "title")
    return top.join(titles, "product_id", "left").select(
        "day", "rank", "product_id", "n_views", "title")


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 products by units added to cart per 1-hour window every 15 min.

    Units are summed per product and quarter hour first; each quarter-hour
    sum then feeds the four windows covering it.
    """
    ev = load_valid_events(spark, data_dir).where(
        (F.col("event_type") == "add_to_cart")
        & F.col("product_id").isNotNull())
    q = ev.groupBy(F.window("event_time", "15 minutes").alias("q"),
                   "product_id").agg(
        F.sum(F.coalesce(F.col("qty"), F.lit(1)).cast("long")).alias("u"))
    spread = q.withColumn("window_start", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(3)),
        lambda i: F.col("q.start") - F.make_dt_interval(mins=i * 15))))
    units = spread.groupBy("window_start", "product_id").agg(
        F.sum("u").alias("units"))
    top = top_k(units, ["window_start"], [F.col("units").desc(), "product_id"],
                5)
    return top.select("window_start",
                      (F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                      .alias("window_end"), "rank", "product_id", "units")


def product_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Product events with catalogue attributes; unknown products kept."""
    pe = events.where(F.col("event_type").isin(PRODUCT_EVENT_TYPES))
    cat = products.select("product_id",
                          strip_spaces(F.col("title")).alias("title"),
                          "category", "brand", "list_price", "active")
    return pe.join(cat, "product_id", "left")


def enrich_events_with_products(spark: SparkSession,
                                data_dir: str) -> DataFrame:
    """Product view and cart events with their catalogue attributes."""
    j = product_events(load_valid_events(spark, data_dir),
                       read_table(spark, data_dir, "products"))
    return j.select("event_id", "event_time", "event_type", "product_id",
                    "title", "category", "brand", "list_price", "active",
                    "price", "currency")


def category_hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product views per hour and catalogue category."""
    j = product_events(load_valid_events(spark, data_dir),
                       read_table(spark, data_dir, "products"))
    v = j.where(F.col("event_type") == "product_view")
    return v.groupBy(F.date_trunc("hour", "event_time").alias("hour"),
                     F.coalesce(F.col("category"), F.lit("unknown"))
                     .alias("category")).agg(
        F.count(F.lit(1)).alias("n_views"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct("anon_id").alias("n_devices"))


def search_term(query: Column) -> Column:
    """NFKC-normalized, lower-cased query, trimmed, with each inner run of
    white space replaced by one space."""
    from brook.functions.text import nfkc

    t = F.regexp_replace(F.lower(nfkc(query)), r"(?U)\s+", " ")
    return F.trim(t)


def search_terms_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 normalized search terms per day."""
    ev = load_valid_events(spark, data_dir).where(
        (F.col("event_type") == "search") & F.col("query").isNotNull())
    t = ev.select(F.to_date("event_time").alias("day"),
                  search_term(F.col("query")).alias("term"), "user_id")
    t = t.where(F.col("term") != "")
    counts = t.groupBy("day", "term").agg(
        F.count(F.lit(1)).alias("n_searches"),
        F.count_distinct("user_id").alias("n_users"))
    top = top_k(counts, ["day"], [F.col("n_searches").desc(),
                                  F.col("term").asc()], 20)
    return top.select("day", "rank", "term", "n_searches", "n_users")


def sliding_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error share per OS over 10-minute windows sliding every minute.

    Events are counted per minute first; each minute then feeds the ten
    windows that cover it.
    """
    ev = load_valid_events(spark, data_dir)
    os_ = F.coalesce(F.col("os"), F.lit("unknown"))
    m = ev.groupBy(F.date_trunc("minute", "event_time").alias("m"),
                   os_.alias("os")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("event_type") == "app_error", F.lit(1)))
        .alias("e"))
    spread = m.withColumn("window_start", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(9)),
        lambda i: F.col("m") - F.make_dt_interval(mins=i))))
    g = spread.groupBy("window_start", "os").agg(
        F.sum("n").alias("n_events"), F.sum("e").alias("n_errors"))
    return g.select("window_start",
                    (F.col("window_start") + F.expr("INTERVAL 10 MINUTES"))
                    .alias("window_end"), "os", "n_events", "n_errors",
                    (F.col("n_errors") / F.col("n_events")).alias("error_rate"))


def event_sample(spark: SparkSession, data_dir: str,
                 per_mille: int = 10) -> DataFrame:
    """A stable ~1% sample: an event is kept when the 64-bit xxhash of its
    event_id falls in the lowest `per_mille`/1000 of the hash range, so the
    choice depends on the event_id alone."""
    ev = load_valid_events(spark, data_dir)
    h = F.pmod(F.xxhash64("event_id"), F.lit(1000))
    return ev.where(h < per_mille).select("event_id", "event_type",
                                          "event_time", "user_id")


def user_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user since the start: events, checkouts, sessions, first/last."""
    ev = load_valid_events(spark, data_dir).where(F.col("user_id").isNotNull())
    return running_totals(ev)


def running_totals(ev: DataFrame) -> DataFrame:
    return ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("event_type") == "checkout_started", F.lit(1)))
        .alias("n_checkouts"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"))


def daily_activity(ev: DataFrame) -> DataFrame:
    t = F.col("event_type")

    def n(kind: str) -> Column:
        return F.count(F.when(t == kind, F.lit(1)))

    return ev.groupBy("user_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        n("product_view").alias("n_product_views"),
        n("add_to_cart").alias("n_cart_adds"),
        n("checkout_started").alias("n_checkouts"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"))


def user_daily_activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user, per-day activity (the final state of the upserted table)."""
    ev = load_valid_events(spark, data_dir).where(F.col("user_id").isNotNull())
    return daily_activity(ev)


def cohorts(ev: DataFrame) -> DataFrame:
    """Users by their first active day, and the share of them that is active
    on each later day."""
    active = ev.where(F.col("user_id").isNotNull()).select(
        "user_id", F.to_date("event_time").alias("day")).distinct()
    first = active.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    counts = active.join(first, "user_id").groupBy(
        "cohort_day", F.date_diff("day", "cohort_day").alias("day_number")
    ).agg(F.count(F.lit(1)).alias("n_active"))
    size = first.groupBy("cohort_day").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(size, "cohort_day").select(
        "cohort_day", "day_number", "cohort_size", "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day retention of the users that became active on each day."""
    return cohorts(load_valid_events(spark, data_dir))
