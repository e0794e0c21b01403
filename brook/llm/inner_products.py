"""Exact highest inner products by posting lists.

A vector is a sparse row: its whole-number components that are not zero.  Each
component of a block of vectors has a posting list of the vectors that have it.
A query goes through its own components one after another and adds each posting,
times the query's weight, to an array with one score per vector of the block.
Nothing is skipped, so the best of all blocks together are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.operators.ranking import top_k
from brook.session import materialize

#: Components of the vectors, and of the queries, that meet in one task.
BLOCK_COMPONENTS = 1_500_000
#: Units that a component of 1.0 has.
SCALE = 1024

Posting = tuple[np.ndarray, np.ndarray]


def whole_numbers(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """`id` and `vector`, each component times `scale` and rounded down.  Only
    vectors whose components are all finite numbers are kept, and one for each
    key: the smallest."""
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (vectors.select(F.col(key).alias("id"),
                           F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & usable)
            .select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def postings(values: np.ndarray, lengths: np.ndarray) -> dict[int, Posting]:
    """For each component, the rows where it is not zero and its weights there.
    The rows lie end to end in `values`."""
    row = np.repeat(np.arange(lengths.size), lengths)
    component = np.arange(values.size) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    used = np.flatnonzero(values)
    used = used[np.argsort(component[used], kind="stable")]
    names, starts = np.unique(component[used], return_index=True)
    return {int(name): (row[part], values[part])
            for name, part in zip(names, np.split(used, starts[1:]))}


def best_scores(lists: dict[int, Posting], names: np.ndarray, name: int, query: np.ndarray,
                k: int) -> Posting:
    """The names and scores of the `k` highest inner products with a query, but for
    the vector of the query's own name.  Ties go to the smaller name."""
    scores = np.zeros(names.size, np.int64)
    for component in np.flatnonzero(query).tolist():
        if component in lists:
            rows, weights = lists[component]
            scores[rows] += weights * query[component]
    others = np.flatnonzero(names != name)
    if others.size > k:
        ranked = scores[others]
        others = others[ranked >= np.partition(ranked, others.size - k)[others.size - k]]
    others = others[np.lexsort((names[others], -scores[others]))[:k]]
    return names[others], scores[others]


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id",
                     vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The `k` of `vectors` with the highest inner product with each row of
    `queries`, without the query's own key: `query_id`, `rank`, `vec_id`, `score`.

    Components are taken times `scale` and rounded down; the products are 64-bit
    whole numbers.  Equal scores go to the smaller key.  Vectors that are null or
    hold a null or a number that is not finite take no part, nor do rows without a
    key.  Components that a shorter vector lacks count as zero.  Repeated rows of a
    key count once, with the smallest of their vectors.  Other columns are left out.

    Vectors and queries are dealt into blocks by their keys, and each two blocks
    meet in a task of their own."""
    points = materialize(whole_numbers(vectors, key, vector, scale))
    asked = materialize(whole_numbers(queries, key, vector, scale))
    blocks = [math.ceil((side.agg(F.sum(F.size("vector") + 1)).first()[0] or 1) / BLOCK_COMPONENTS)
              for side in (points, asked)]

    def dealt(side: DataFrame, own: int, other: int, asks: bool) -> DataFrame:
        places = [F.pmod(F.xxhash64("id"), F.lit(blocks[own])).alias(f"block_{own}"),
                  F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long")))
                  .alias(f"block_{other}")]
        return side.select(*places, F.lit(asks).alias("asks"), "id", "vector")

    def rank(group: pa.Table) -> pa.Table:
        sides = []
        for asks in (False, True):
            side = group.filter(pa.compute.equal(group["asks"], asks))
            lists = side["vector"].combine_chunks()
            sides.append((side["id"].to_numpy(), lists.flatten().to_numpy(),
                          lists.value_lengths().to_numpy()))
        (names, values, lengths), (asking, weights, sizes) = sides
        lists = postings(values, lengths)
        found = [best_scores(lists, names, name, query, k) for name, query in
                 zip(asking.tolist(), np.split(weights, np.cumsum(sizes)[:-1]))]
        counts = [len(best) for best, _ in found]
        columns = [np.repeat(asking, counts), *(np.concatenate([np.zeros(0, np.int64), *side])
                                                for side in (zip(*found) if found else ((), ())))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"),
                                 (pa.array(x, pa.int64()) for x in columns))))

    found = dealt(points, 0, 1, False).unionByName(dealt(asked, 1, 0, True)).groupBy(
        "block_0", "block_1").applyInArrow(rank, "query_id long, vec_id long, score long")
    return top_k(found, ["query_id"], [F.desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score")


def highest_inner_products(spark, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product with every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return highest_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
