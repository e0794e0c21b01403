"""Per-key ordered operations that stay parallel when one key is hot.

`lag`/`lead` over a window partitioned by the key alone sends all rows of a
key to one task; a device or user holding a third of the events would then
be sorted by a single core.  These helpers partition by (key, bucket), where
the bucket is a coarse slice of the ordering (an hour or a day of event
time), and repair the bucket edges from a small table with one row per
non-empty (key, bucket).  The bucket must be non-decreasing in the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

B = "_seq_bucket"


def time_bucket(ts: str | Column, seconds: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("long")


def previous_in_order(df: DataFrame, keys: Sequence[str],
                      order: Sequence[str], bucket: Column,
                      carry: Sequence[str], out: str = "_prev") -> DataFrame:
    """Add `out`: a struct of `carry` from the previous row of the same keys
    in `order` (null for the first row)."""
    v = df.withColumn(B, bucket)
    w = Window.partitionBy(*keys, B).orderBy(*order)
    v = v.withColumn("_prev_in", F.lag(F.struct(*carry)).over(w))
    lasts = v.groupBy(*keys, B).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_blast"))
    wb = Window.partitionBy(*keys).orderBy(B)
    lasts = lasts.withColumn("_prev_b", F.lag("_blast").over(wb)).drop("_blast")
    return (v.join(lasts, [*keys, B], "left")
            .withColumn(out, F.coalesce("_prev_in", "_prev_b"))
            .drop("_prev_in", "_prev_b", B))


def next_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  bucket: Column, carry: Sequence[str],
                  out: str = "_next") -> DataFrame:
    """Add `out`: a struct of `carry` from the next row of the same keys in
    `order` (null for the last row)."""
    v = df.withColumn(B, bucket)
    w = Window.partitionBy(*keys, B).orderBy(*order)
    v = v.withColumn("_next_in", F.lead(F.struct(*carry)).over(w))
    firsts = v.groupBy(*keys, B).agg(
        F.min_by(F.struct(*carry), F.struct(*order)).alias("_bfirst"))
    wb = Window.partitionBy(*keys).orderBy(B)
    firsts = (firsts.withColumn("_next_b", F.lead("_bfirst").over(wb))
              .drop("_bfirst"))
    return (v.join(firsts, [*keys, B], "left")
            .withColumn(out, F.coalesce("_next_in", "_next_b"))
            .drop("_next_in", "_next_b", B))


def last_marker(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                bucket: Column, marker: str, out: str) -> DataFrame:
    """Add `out`: the last non-null `marker` at or before each row of the
    same keys in `order`.  With a session-start marker this labels every row
    with the start of its session."""
    v = df.withColumn(B, bucket)
    w = (Window.partitionBy(*keys, B).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    v = v.withColumn("_mark_in", F.last(marker, ignorenulls=True).over(w))
    lasts = v.groupBy(*keys, B).agg(
        F.max_by(marker, F.when(F.col(marker).isNotNull(), F.struct(*order)))
        .alias("_bmark"))
    wb = (Window.partitionBy(*keys).orderBy(B)
          .rowsBetween(Window.unboundedPreceding, -1))
    lasts = (lasts.withColumn("_mark_b",
                              F.last("_bmark", ignorenulls=True).over(wb))
             .drop("_bmark"))
    return (v.join(lasts, [*keys, B], "left")
            .withColumn(out, F.coalesce("_mark_in", "_mark_b"))
            .drop("_mark_in", "_mark_b", B))


def gap_sessions(df: DataFrame, keys: Sequence[str], time: str, gap: Column,
                 out: str, bucket_seconds: int = 86400) -> DataFrame:
    """Add `out`, the time at which the row's session starts: a row more than `gap`
    after the one before it starts a new one.  Null keys are keys like others; rows
    without a time are left out.

    Only the distinct times of a key are put in order, in slices of
    `bucket_seconds`, so a key that holds much of the data is spread over tasks."""
    rows = df.where(F.col(time).isNotNull()).withColumn(
        "_key", F.struct(*keys) if keys else F.struct(F.lit(0)))
    times = rows.select("_key", F.col(time).alias("_time")).distinct()
    bucket = time_bucket("_time", bucket_seconds)
    before = previous_in_order(times, ["_key"], ["_time"], bucket, ["_time"])
    starts = F.coalesce(F.col("_time") > F.col("_prev._time") + gap, F.lit(True))
    marked = before.withColumn("_start", F.when(starts, F.col("_time")))
    found = last_marker(marked, ["_key"], ["_time"], bucket, "_start", out).select(
        F.col("_key").alias("_of"), "_time", out)
    return rows.join(found, (F.col("_key") == F.col("_of")) & (F.col(time) == F.col("_time"))).drop(
        "_key", "_of", "_time")
