"""Exact nearest-rank percentiles without holding a group in one task.

The percentile p of n values is the value of rank ceil(p * n) in ascending
order.  Spark's `percentile_disc` keeps every distinct value of a group in
one aggregation buffer; for a large group (a busy day's sessions) that is
unbounded.  Here:

1. per group: the count, and approximate percentiles just below and just
   above each wanted one, which cut the values into a few buckets;
2. equal values are counted together, then per (group, bucket);
3. a running sum over the few buckets of a group finds, for every target rank,
   the bucket that holds it and the rank inside that bucket;
4. only the values of those buckets are ranked to pick the exact one.

A wanted rank lies between its two neighbours, in a bucket of about
4 / ACCURACY of the group's rows, however the values are spread.  Were an
approximation off, another bucket would hold the rank and the result be the
same.  Rows with a null value are ignored, as in SQL aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def nearest_rank(df: DataFrame, groups: Sequence[str], value: str,
                 percentiles: dict[str, float]) -> DataFrame:
    """One row per group: `n` and one column per entry of `percentiles`
    (name -> p in (0, 1]) holding the exact nearest-rank value."""
    v = df.where(F.col(value).isNotNull()).select(*groups, F.col(value)
                                                  .alias("_v"))
    around = sorted({min(max(p + d / ACCURACY, 0.0), 1.0)
                     for p in percentiles.values() for d in (-2, 2)})
    stats = v.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", around, ACCURACY).alias("_ends"))
    bucket = F.size(F.filter("_ends", lambda end: end < F.col("_v")))
    values = (v.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_m"))
              .join(stats.select(*groups, "_ends"), list(groups))
              .select(*groups, "_v", "_m", bucket.alias("_b")))
    counts = values.groupBy(*groups, "_b").agg(F.sum("_m").alias("_c"))
    w = (Window.partitionBy(*groups).orderBy("_b")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = counts.withColumn("_cum", F.sum("_c").over(w))
    # Target ranks, one row per (group, percentile).
    targets = stats.select(*groups, "n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"),
                 # Exact decimal product: in doubles 0.9 * 70 > 63.
                 F.ceil(F.lit(str(p)).cast("decimal(12,9)") * F.col("n"))
                 .cast("long").alias("k"))
        for name, p in percentiles.items()])).alias("_t")).select(
        *groups, "n", F.col("_t.name").alias("_name"),
        F.col("_t.k").alias("_k"))
    located = targets.join(counts, list(groups)).where(
        (F.col("_cum") - F.col("_c") < F.col("_k"))
        & (F.col("_k") <= F.col("_cum"))).select(
        *groups, "n", "_name", "_b",
        (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r"))
    wanted = located.select(*groups, "_b").distinct()
    upto = (Window.partitionBy(*groups, "_b").orderBy("_v")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (values.join(wanted, [*groups, "_b"], "left_semi")
              .withColumn("_last", F.sum("_m").over(upto)))
    picked = located.join(ranked, [*groups, "_b"]).where(
        (F.col("_last") - F.col("_m") < F.col("_r"))
        & (F.col("_r") <= F.col("_last")))
    out = picked.groupBy(*groups, "n").pivot(
        "_name", list(percentiles)).agg(F.first("_v"))
    return out
