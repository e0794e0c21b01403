"""Keep-first deduplication and per-group top-k.

Both use `row_number()` over a window with a `<= k` filter.  Spark rewrites
that filter into a WindowGroupLimit that also runs *before* the shuffle, so
each map task forwards at most k rows per key: a key holding a third of all
rows still ships only k rows per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def keep_first(df: DataFrame, keys: Sequence[ColumnLike],
               order: Sequence[ColumnLike]) -> DataFrame:
    """One row per `keys`: the first by `order` (which should be total)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_first_rank", F.row_number().over(w))
            .where(F.col("_first_rank") == 1)
            .drop("_first_rank"))


def top_k(df: DataFrame, groups: Sequence[ColumnLike],
          order: Sequence[ColumnLike], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The best `k` rows of each group, ranked 1..k by `order`.

    `order` must break ties so that ranks are unique.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))
