"""Running sums and row numbers over an order that no single task sorts.

A window over a whole table, or over a key that holds much of it, runs in one
task.  Here the rows are dealt into ranges of the order of about equal row
counts; sums run within a range, and a small table with one row per key and
range adds what lies before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brook.session import materialize

RANGE = "_range"


def in_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """`df` with the number of its range in column `_range`, written once so
    that later steps see the same ranges.  `order` should have few ties: rows
    equal in it share a range."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(parts, *order)
                       .withColumn(RANGE, F.spark_partition_id()))


def running_sum(ranged: DataFrame, keys: Sequence[str], order: Sequence[str],
                value: Column, out: str) -> DataFrame:
    """Add `out`: the sum of `value` over the rows of the same keys up to and
    including this one, in `order`.  `ranged` comes from `in_ranges` with an
    order that starts with the keys or is `order` itself; keys must not be
    null."""
    rows = ranged.withColumn("_value", value)
    within = Window.partitionBy(*keys, RANGE).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*keys, RANGE).agg(F.sum("_value").alias("_sum")).select(
        *keys, RANGE, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    return (rows.withColumn("_within", F.sum("_value").over(within))
            .join(offsets, [*keys, RANGE])
            .withColumn(out, F.col("_within") + F.col("_before"))
            .drop("_value", "_within", "_before"))
