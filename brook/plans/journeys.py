"""What visitors do within their sessions: paths between pages, searches that lead
to products in the cart, and how many sessions are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.operators.sequence import last_marker, previous_in_order, time_bucket
from brook.plans.events import load_valid_events
from brook.plans.metrics import search_term
from brook.plans.sessions import DAY_SECONDS, label_sessions, labeled_events, user_sessions
from brook.session import materialize

SESSION = ["anon_id", "session_start"]


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps between pages, entries (from null) and exits (to null)."""
    views = materialize(labeled_events(load_valid_events(spark, data_dir), "page")
                        .where("page is not null").select(*SESSION, "event_time", "event_id", "page"))
    order = ["event_time", "event_id"]
    before = previous_in_order(views, SESSION, order, time_bucket("event_time", DAY_SECONDS), ["page"])
    # Events on one page in a row are a single visit.
    visits = before.select(*SESSION, F.col("_prev.page").alias("from_page"),
                           F.col("page").alias("to_page")).where("not (from_page <=> to_page)")
    exits = views.groupBy(*SESSION).agg(F.max_by("page", F.struct(*order)).alias("from_page")).select(
        *SESSION, "from_page", F.lit(None).cast("string").alias("to_page"))
    step = ["from_page", "to_page"]
    steps = visits.union(exits).groupBy(*SESSION, *step).agg(F.count("*").alias("n")).groupBy(*step).agg(
        F.sum("n").alias("n_steps"), F.count("*").alias("n_sessions"))
    share = F.col("n_steps") / F.sum("n_steps").over(Window.partitionBy("from_page"))
    return steps.withColumn("share", share)


def search_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term, its searches and the products added to the cart after them.
    An added product is credited to the latest search before it in its session."""
    found = F.when(F.col("event_type") == "search", search_term(F.col("query")))
    events = materialize(load_valid_events(spark, data_dir).where(
        F.col("anon_id").isNotNull() | (F.col("event_type") == "search")).select(
        "event_id", "event_type", "event_time", "anon_id", found.alias("term")))
    searches = events.where("term <> ''").select("event_id", "term")
    labeled = materialize(label_sessions(events).where(
        "event_type = 'add_to_cart' or term <> ''"))
    # One marker per time: of searches at the same time, the smallest event_id.
    marks = labeled.where("term <> ''").groupBy(*SESSION, "event_time").agg(
        F.min("event_id").alias("search")).withColumn("_kind", F.lit(0))
    adds = labeled.where("event_type = 'add_to_cart'").select(
        *SESSION, "event_time", F.lit(1).alias("_kind"))
    credited = last_marker(adds.unionByName(marks, allowMissingColumns=True), SESSION,
                           ["event_time", "_kind"], time_bucket("event_time", DAY_SECONDS),
                           "search", "event_id").where("_kind = 1 and event_id is not null")
    n_adds = credited.groupBy("event_id").agg(F.count("*").alias("n_adds"))
    n = F.count("*")
    return searches.join(n_adds, "event_id", "left").groupBy("term").agg(
        n.alias("n_searches"), F.count("n_adds").alias("n_converted"),
        F.coalesce(F.sum("n_adds"), F.lit(0)).alias("n_cart_adds"),
        (F.count("n_adds") / n).alias("conversion_rate"))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour, the most sessions open at one moment, and when.

    Openings and closings are summed within minutes; a table with one row per minute
    adds the sessions that are open before."""
    sessions = materialize(user_sessions(spark, data_dir).select("session_start", "session_end"))
    hour = F.expr("INTERVAL 1 HOUR")
    micros = F.unix_micros
    last = F.date_trunc("hour", F.col("session_end") - F.expr("INTERVAL 1 MICROSECOND"))
    by_hour = sessions.select("*", F.explode(F.sequence(
        F.date_trunc("hour", "session_start"), last, hour)).alias("hour"))
    inside = (micros(F.least("session_end", F.col("hour") + hour))
              - micros(F.greatest("session_start", "hour")))
    hours = materialize(by_hour.groupBy("hour").agg(
        F.count_if(F.col("session_start") >= F.col("hour")).alias("n_started"),
        (F.sum(inside) / 3_600_000_000).alias("avg_open")))
    # Every hour has a point at its start, which changes nothing.
    points = (sessions.select("session_start", F.lit(1)).union(
        sessions.select("session_end", F.lit(-1))).union(hours.select("hour", F.lit(0)))
        .toDF("at", "change").groupBy("at").agg(
            F.sum("change").alias("change"), F.max("change").alias("kind"))
        .withColumn("minute", F.date_trunc("minute", "at")))
    points = materialize(points)
    upto = Window.partitionBy("minute").orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = points.groupBy("minute").agg(F.sum("change").alias("n")).select(
        "minute", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("open"))
    level = points.withColumn("n", F.sum("change").over(upto)).join(minutes, "minute").where(
        "kind >= 0").select(F.date_trunc("hour", "at").alias("hour"), "at",
                            (F.col("n") + F.col("open")).alias("n"))
    peaks = level.groupBy("hour").agg(
        F.max("n").alias("peak_sessions"),
        F.min_by("at", F.struct(-F.col("n"), "at")).alias("peak_at"))
    return hours.join(peaks, "hour").select("hour", "peak_sessions", "peak_at", "n_started", "avg_open")
