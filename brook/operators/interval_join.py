"""Interval join: pair rows of two inputs with equal keys whose times lie
0 to `within` apart (right after left, both ends included).

The join is an equi-join on (keys, time bucket) with buckets as wide as
`within`: a right row at time t can only pair with left rows in its own
bucket or the one before, so each right row is sent to two buckets and the
range predicate is checked after the equi-join.  A hot key is spread over
its time buckets, and adaptive execution splits any bucket that is still
too large.  No pair is ever formed outside the time range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.operators.sequence import time_bucket


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  left_time: str, right_time: str, within_seconds: int,
                  how: str = "inner") -> DataFrame:
    """Rows of `left` and `right` with equal non-null `keys` and
    left_time <= right_time <= left_time + within.

    `right` columns must not clash with `left` columns except for `keys`,
    which appear once.  `how` may be "inner" or "left" (left rows without a
    pair are kept once, with null right columns).
    """
    lb = "_ij_bucket"
    l2 = left.withColumn(lb, time_bucket(left_time, within_seconds))
    rb = time_bucket(right_time, within_seconds)
    r2 = (right.withColumn(lb, F.explode(F.array(rb, rb - 1)))
          .select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                  *[c for c in right.columns if c not in keys], lb)
          .withColumnRenamed(lb, "_r_bucket"))
    cond = [l2[k] == r2[f"_r_{k}"] for k in keys]
    cond += [l2[lb] == r2["_r_bucket"],
             r2[right_time] >= l2[left_time],
             r2[right_time] <= l2[left_time]
             + F.make_dt_interval(secs=F.lit(within_seconds))]
    j = l2.join(r2, cond, how)
    return j.drop(lb, "_r_bucket", *[f"_r_{k}" for k in keys])
