"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-random rotation turns a unit vector; the signed axis that lies
nearest to the result is its cell.  Near vectors often share a cell.  Several
rotations give several tables, and a query looks into more than one cell of
each, in the order in which they may hold near vectors.  All that it finds is
ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brook.session import materialize

#: Tables, and cells that a query looks into in each.  On vectors of 64
#: dimensions, most of them nearly orthogonal, these find about 99 % of the ten
#: nearest.
TABLES = 8
PROBES = 24
#: Vectors of a cell, and queries for it, that meet in one task at most.
BLOCK = 20_000


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; vectors are
    filled up with zeros to a power of two."""
    count, size = vectors.shape
    width = 1 << max(0, size - 1).bit_length()
    out = np.zeros((count, width))
    out[:, :size] = vectors
    random = np.random.default_rng(table)
    for _ in range(3):
        out *= random.choice([-1.0, 1.0], width)
        step = 1
        while step < width:
            pairs = out.reshape(count, -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                           2).reshape(count, width)
            step *= 2
        out /= np.sqrt(width)
    return out


def cells(vectors: np.ndarray, probes: int, tables: int = TABLES) -> np.ndarray:
    """For each vector, the numbers of its nearest `probes` cells per table."""
    found = []
    for table in range(tables):
        turned = rotate(vectors, table)
        signed = np.concatenate([turned, -turned], 1)
        nearest = np.argsort(-signed, 1, kind="stable")[:, :probes]
        found.append(nearest + table * signed.shape[1])
    return np.concatenate(found, 1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id",
            vector: str = "embedding", probes: int = PROBES,
            tables: int = TABLES) -> DataFrame:
    """The `k` nearest of `vectors` to each row of `queries` by Euclidean
    distance, without the query's own key: `query_id`, `rank`, `vec_id`, `score`.

    Equal distances go to the smaller key.  Vectors that are null, empty or
    zero, or hold a null or a number that is not finite, take no part; only
    vectors of the same length are compared.  A query for which the tables give
    fewer than `k` looks into all cells.  Repeated rows of a key count once, with
    the smallest of their vectors.  Other columns are left out.
    """
    number = F.col("vector")
    usable = F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    clean = lambda df: df.select(F.col(key).alias("id"), F.col(vector).cast("array<double>")
                                 .alias("vector")).where(
        F.col("id").isNotNull() & usable & F.exists(number, lambda x: x != 0)).groupBy(
        "id").agg(F.min("vector").alias("vector"))
    # Of equal vectors, no more than k and the query itself can be in a result.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = materialize(clean(vectors).withColumn("place", place)
                         .where(F.col("place") <= k + 1).drop("place"))
    asked = materialize(clean(queries))

    def search(asked: DataFrame, probes: int) -> DataFrame:
        spots, looks = _placed(points, 1, tables), _placed(asked, probes, tables)
        # How many blocks the vectors and the queries of a cell fill.
        blocks = materialize(
            spots.groupBy("cell").agg(F.count("*").alias("n")).join(
                looks.groupBy("cell").agg(F.count("*").alias("m")), "cell")
            .select("cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("n"),
                    F.ceil(F.col("m") / BLOCK).cast("int").alias("m")))
        own = lambda count: F.array(F.pmod(F.xxhash64("id"), F.col(count)).cast("int"))
        every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
        dealt = [rows.join(F.broadcast(blocks), "cell")
                 .withColumn("point_block", F.explode(own("n") if is_point else every("n")))
                 .withColumn("query_block", F.explode(every("m") if is_point else own("m")))
                 .select("cell", "point_block", "query_block", "id", "vector",
                         F.lit(is_point).alias("is_point"))
                 for rows, is_point in ((spots, True), (looks, False))]
        return materialize(dealt[0].union(dealt[1])
                           .groupBy("cell", "point_block", "query_block")
                           .applyInArrow(lambda group: _rank(group, k),
                                         "query_id long, vec_id long, score double").distinct())

    found = search(asked, probes)
    full = found.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= k)
    short = materialize(asked.join(full, F.col("id") == F.col("query_id"), "left_anti"))
    if not short.isEmpty():
        found = found.join(short, F.col("id") == F.col("query_id"), "left_anti").union(
            search(short, 1 << 30))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _placed(vectors: DataFrame, probes: int, tables: int) -> DataFrame:
    """`vectors` with each `cell` they fall into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(x) for x in batch.column(1)])
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                for at in range(0, rows.size, 500):
                    part = batch.take(pa.array(rows[at:at + 500]))
                    matrix = part.column(1).flatten().to_numpy().reshape(-1, length)
                    matrix = matrix / np.abs(matrix).max(1)[:, None]
                    found = cells(matrix, probes, tables) + (int(length) << 32)
                    again = pa.array(np.repeat(np.arange(len(found)), found.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [*part.take(again).columns, pa.array(found.ravel())],
                        ["id", "vector", "cell"])

    return vectors.mapInArrow(run, "id long, vector array<double>, cell long")


def _rank(group: pa.Table, k: int) -> pa.Table:
    """The nearest vectors of one block to each query in it."""
    is_point = group["is_point"].to_numpy()
    ids = group["id"].to_numpy()
    matrix = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    points, names = matrix[is_point], ids[is_point]
    out = []
    for query, name in zip(matrix[~is_point], ids[~is_point]):
        gap = points - query
        score = np.sqrt(np.einsum("ij,ij->i", gap, gap))
        score[names == name] = np.inf
        best = np.lexsort((names, score))[:k] if len(names) <= 4 * k else _lowest(score, names, k)
        best = best[names[best] != name]
        out.append((np.full(best.size, name), names[best], score[best]))
    columns = [np.concatenate(x) for x in zip(*out)] if out else [np.array([])] * 3
    return pa.table({"query_id": pa.array(columns[0], pa.int64()),
                     "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def _lowest(score: np.ndarray, names: np.ndarray, k: int) -> np.ndarray:
    """Places of the k lowest scores, ties to the smaller name."""
    near = np.flatnonzero(score <= np.partition(score, k - 1)[k - 1])
    return near[np.lexsort((names[near], score[near]))[:k]]


def nearest_vectors(spark, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
