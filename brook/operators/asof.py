"""As-of join: attach to each row the version of a slowly changing value in
force at the row's time.

Spark has no native as-of join.  Rows and versions are put in one order of
time, and the last version is carried forward to the rows after it.  The pass
is split by (key, time bucket), so that a hot key (one currency holding a
third of all payments) does not land in one task; each version is one row,
however long it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brook.operators.sequence import last_marker, time_bucket

HOUR_SECONDS = 3600


def asof_join(rows: DataFrame, versions: DataFrame, keys: Sequence[str],
              time: str, start: str, value_cols: Sequence[str],
              bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Left-join each row of `rows` to the version of `versions` (one row per
    (keys, start)) whose start is the latest not after `rows[time]`.

    Adds `start` and `value_cols`; they are null when no version precedes the
    row, or when a key or the time is null.  `rows` is read twice: write it
    first where it is expensive to compute.
    """
    asked = rows.select(*keys, F.col(time).alias("_at"),
                        F.lit(1).alias("_kind"),
                        F.struct(*rows.columns).alias("_row"))
    # At equal times the version comes first, so it holds for the row.
    known = versions.dropna(subset=[*keys, start]).select(
        *keys, F.col(start).alias("_at"), F.lit(0).alias("_kind"),
        F.struct(start, *value_cols).alias("_version"))
    found = last_marker(asked.unionByName(known, allowMissingColumns=True),
                        keys, ["_at", "_kind"],
                        time_bucket("_at", bucket_seconds), "_version",
                        "_found")
    return found.where(F.col("_row").isNotNull()).select(
        "_row.*", *[F.col(f"_found.{c}").alias(c)
                    for c in (start, *value_cols)])


def highest_since_join(rows: DataFrame, versions: DataFrame, keys: Sequence[str],
                       time: str, since: str, rank: Sequence[str],
                       value_cols: Sequence[str],
                       bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Left-join each row of `rows` to the version of the highest `rank` among those
    of the same keys whose `since` is not after `rows[time]`.

    This serves versions that hold from one time and become known at another: with
    `since` the later of both and `rank` the time they hold from, a row gets the
    version in force as it was known then.  Adds `value_cols`, null where no version
    is known, or where a key or the time is null."""
    asked = rows.select(*keys, F.col(time).alias("_at"), F.lit(1).alias("_kind"),
                        F.struct(*rows.columns).alias("_row"))
    known = versions.dropna(subset=[*keys, since]).select(
        *keys, F.col(since).alias("_at"), F.lit(0).alias("_kind"),
        F.struct(F.struct(*rank).alias("rank"), F.struct(*value_cols).alias("values"))
        .alias("_version"))
    both = asked.unionByName(known, allowMissingColumns=True).withColumn(
        "_bucket", time_bucket("_at", bucket_seconds))
    within = (Window.partitionBy(*keys, "_bucket").orderBy("_at", "_kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    buckets = both.groupBy(*keys, "_bucket").agg(F.max("_version").alias("_version")).select(
        *keys, "_bucket", F.max("_version").over(before).alias("_before"))
    # Of two structs, the greatest is the one of higher rank; nulls do not count.
    found = (both.withColumn("_within", F.max("_version").over(within))
             .where("_row is not null").join(buckets, [*keys, "_bucket"], "left")
             .withColumn("_found", F.array_max(F.array("_within", "_before"))))
    return found.select("_row.*", *[F.col(f"_found.values.{c}").alias(c) for c in value_cols])
