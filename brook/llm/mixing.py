"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times it is taken on average.  Among
all rates that meet the token targets of the sources, the ones nearest to one
(by relative entropy) have an exponential form: they rise or fall with a
document's size, by one coefficient for each source.  The coefficients solve a
convex dual problem; each Newton step sums over all documents, on the cluster.
Rates are then rounded to whole copies such that no source strays from its
target by more than about its longest document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.llm.rows import ROW, numbered
from brook.operators.ranges import in_ranges, running_sum
from brook.session import materialize

#: Most copies of one document.
MOST_COPIES = 2
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
#: A source is solved when its rates meet the target this closely.
TOLERANCE = 1e-6
#: Starts tried when rates are rounded.
STARTS = 32


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float,
                   most: float = MOST_COPIES) -> list[float]:
    """Split `total` by weight, but give no source more than `most` times its
    size; what that leaves over is split again among the others."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i] if full else weights[i] * unit)
            total -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def balance(sized: DataFrame, targets: dict[int, float], scale: dict[int, float],
            most: int = MOST_COPIES) -> dict[int, float]:
    """The coefficient of each source `at` that makes the rates
    min(most, exp(coefficient * size / scale)) meet its target.

    The dual's slope is the excess of tokens over the target.  Its root lies
    between bounds that every step narrows; a Newton step that leaves them is
    replaced by their middle, so the search always ends.
    """
    solved: dict[int, float] = {}
    now = {at: 0.0 for at in targets}
    low, high = dict.fromkeys(now, -math.inf), dict.fromkeys(now, math.inf)
    while now:
        step = sized.sparkSession.createDataFrame(
            [(at, value, scale[at]) for at, value in now.items()],
            "at int, coefficient double, unit double")
        x = F.col("size") / F.col("unit")
        free = F.exp(F.least(F.col("coefficient") * x, F.lit(math.log(most))))
        sums = (sized.join(F.broadcast(step), "at")
                .select("at", "size", x.alias("x"), free.alias("rate"))
                .groupBy("at").agg(
                    F.sum(F.col("size") * F.col("rate")),
                    F.sum(F.when(F.col("rate") < most, F.col("size") * F.col("x")
                                 * F.col("rate")).otherwise(0.0))).collect())
        for at, tokens, slope in sums:
            value, excess = now[at], tokens - targets[at]
            if abs(excess) <= TOLERANCE * targets[at]:
                solved[at] = now.pop(at)
                continue
            (high if excess > 0 else low)[at] = value
            step = value - excess / slope if slope else math.inf
            if not low[at] < step < high[at]:
                bounds = [b for b in (low[at], high[at]) if math.isfinite(b)]
                step = (sum(bounds) / 2 if len(bounds) == 2
                        else value + math.copysign(1 + abs(value), -excess))
            if high[at] - low[at] < 1e-12 * max(1.0, abs(value)):
                solved[at] = now.pop(at)
            else:
                now[at] = step
    return solved


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
        most: int = MOST_COPIES, key: str = "doc_id", source: str = "source",
        text: str = "text", also: Sequence[str] = ()) -> DataFrame:
    """`key`, `source`, `size` in words, `source_size`, `target`, `copies`, and
    the columns `also`, which put rows of equal size and key in order.

    The sources in code point order, null last, have the weights in turn, and
    together take `share` times all words.  A null or empty text has no words
    and is not taken.  Equal input gives equal copies; repeated rows are
    rounded one by one.  Other columns are left out.  The driver holds one
    figure for each source.
    """
    words = F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))
    sized = materialize(documents.select(
        F.col(key), F.col(source), F.coalesce(words, F.lit(0)).cast("long").alias("size"),
        *also))
    totals = sorted(sized.groupBy(source).agg(
        F.sum("size").alias("total"), F.max("size").alias("longest"),
        F.sum(F.col("size").cast("double") ** 2).alias("squares")).collect(),
        key=lambda row: (row[source] is None, row[source] or ""))
    if not totals:
        return sized.select(key, source, "size", F.lit(0).cast("long").alias("source_size"),
                            F.lit(0.0).alias("target"), F.lit(0).alias("copies"), *also)
    sizes = [row["total"] for row in totals]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                             share * sum(sizes), most)
    # Sizes count in units of their mean, weighted by size: exponents stay small.
    scale = {i: row["squares"] / row["total"] for i, row in enumerate(totals)
             if row["total"]}
    table = sized.sparkSession.createDataFrame(
        [(i, row[source], sizes[i], targets[i]) for i, row in enumerate(totals)],
        f"at int, name {sized.schema[source].dataType.simpleString()}, "
        "source_size long, target double")
    placed = materialize(sized.join(F.broadcast(table), F.col(source).eqNullSafe(
        F.col("name"))).drop("name"))
    found = balance(placed, {i: t for i, t in enumerate(targets)
                             if 0 < t < most * sizes[i]}, scale, most)
    rates = sized.sparkSession.createDataFrame(
        [(i, found.get(i), scale.get(i, 1.0)) for i in range(len(sizes))],
        "at int, coefficient double, unit double")
    rate = F.when(F.col("size") == 0, 0.0).when(
        F.col("coefficient").isNull(), float(most)).otherwise(F.least(
            F.lit(float(most)), F.exp(F.least(F.lit(1.0), F.col("coefficient")
                                              * F.col("size") / F.col("unit")))))
    order = ["at", "size", key, *also]
    ranged = in_ranges(placed.join(F.broadcast(rates), "at").withColumn(
        "rate", F.round(rate * (1 << 30)).cast("long")), order)
    # A document's copies are the whole numbers that its rate adds to the sum
    # of those before it.  With sizes in order, errors cancel between
    # neighbours of about the same size.  Where the sum starts is free: of a
    # few starts, each source takes the one that comes nearest to its target.
    # Whole copies before a document do not matter, so their sum need not fit a long.
    summed = materialize(running_sum(
        ranged, ["at"], order[1:], F.col("rate").cast("decimal(20,0)"), "upto")
        .withColumn("upto", (F.col("upto") % (1 << 30)).cast("long")))

    def copies(start: Column) -> Column:
        return (F.shiftright(F.col("upto") + start, 30)
                - F.shiftright(F.col("upto") - F.col("rate") + start, 30)).cast("int")

    starts = [i * (1 << 30) // STARTS for i in range(STARTS)]
    tried = summed.groupBy("at").agg(*[
        F.sum(F.col("size") * copies(F.lit(start))) for start in starts]).collect()
    chosen = sized.sparkSession.createDataFrame(
        [(at, min(zip(sums, starts), key=lambda s: abs(s[0] - targets[at]))[1])
         for at, *sums in tried], "at int, start long")
    return summed.join(F.broadcast(chosen), "at").select(
        key, source, "size", "source_size", "target",
        copies(F.col("start")).alias("copies"), *also)


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """What the mix takes of every document, in words."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix(documents).select("doc_id", "size", "source_size", "target",
                                 (F.col("size") * F.col("copies")).alias("taken"),
                                 "source", "copies")


def repeated(spark, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents, each row as often as the mix takes it."""
    rows = numbered(documents)
    taken = mix(rows.withColumn("_text", F.xxhash64("text")), also=["_text", ROW])
    return rows.join(taken.where("copies > 0").select(ROW, "copies"), ROW).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))).select(documents.columns)
