"""Sums over the time just before a row, for ranges of any length.

What counts for a while is written as two changes: one that adds it when it
begins to count and one that takes it away when it has counted long enough.  A
row's sum is then that of all changes before it, so many ranges of different
lengths need one ordered pass.  The pass is split by (key, time bucket), so a
key that holds much of the data is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brook.operators.sequence import next_in_order, time_bucket
from brook.session import materialize

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
AT = "_at"


def later(time: str | Column, seconds: int) -> Column:
    return (F.col(time) if isinstance(time, str) else time) + F.make_dt_interval(
        secs=F.lit(seconds))


def counted_for(facts: DataFrame, keys: Sequence[str], time: str, until: Column,
                out: str, value: Column) -> DataFrame:
    """Changes that let `value` of each fact count in `out` for the rows after
    its time, up to and including the time `until`."""
    change = lambda at, by: F.struct(at.alias(AT), by.alias(out))
    return facts.select(*keys, F.inline(F.array(
        change(F.col(time), value), change(until, -value))))


def distinct_for(facts: DataFrame, keys: Sequence[str], time: str, column: str,
                 order: str, seconds: int, out: str) -> DataFrame:
    """Changes that count in `out` how many different values of `column` the last
    `seconds` hold.

    Facts with the same value in one slice of `seconds` follow each other in time, so
    the value counts without a break from the first of them until `seconds` after the
    last, or until the first of a later slice.  Only these spans are put in order; they
    are written once, as `trailing_sums` reads the changes twice.  Facts at equal times
    give one span, so `order`, which tells them apart, makes no difference."""
    spans = materialize(
        facts.dropna(subset=[*keys, column])
        .groupBy(*keys, column, time_bucket(time, seconds).alias("_slice"))
        .agg(F.min(time).alias("_first"), F.max(time).alias("_last")))
    following = next_in_order(spans, [*keys, column], ["_first"], F.col("_slice"), ["_first"])
    until = F.least(F.col("_next._first"), later("_last", seconds))
    return counted_for(following, keys, "_first", until, out, F.lit(1).cast("long"))


def trailing_sums(rows: DataFrame, changes: Sequence[DataFrame], keys: Sequence[str],
                  time: str, bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Add to each row the sum of every column of `changes` over the changes of the
    same keys that come before the row's time, 0 where there are none.

    Rows with a null key get nulls.  `changes` come from the functions above."""
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), changes)
    sums = [c for c in every.columns if c not in (*keys, AT)]
    asked = rows.select(*keys, F.col(time).alias(AT), F.lit(0).alias("_kind"),
                        F.struct(*rows.columns).alias("_row"))
    # At equal times the row comes first: it sees what happened before it alone.
    both = asked.unionByName(every.dropna(subset=list(keys)).withColumn("_kind", F.lit(1)),
                             allowMissingColumns=True).withColumn(
        "_bucket", time_bucket(AT, bucket_seconds))
    within = (Window.partitionBy(*keys, "_bucket").orderBy(AT, "_kind")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = (Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    buckets = both.groupBy(*keys, "_bucket").agg(
        *[F.sum(c).alias(c) for c in sums]).select(
        *keys, "_bucket", *[F.sum(c).over(before).alias(f"_{c}") for c in sums])
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    found = both.select("*", *[F.sum(c).over(within).alias(f"_in_{c}") for c in sums])
    zero = F.lit(0)
    return (found.where("_row is not null").join(buckets, [*keys, "_bucket"], "left")
            .select("_row.*", *[F.when(known, F.coalesce(f"_in_{c}", zero)
                                       + F.coalesce(f"_{c}", zero)).alias(c) for c in sums]))
