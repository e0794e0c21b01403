"""Exact ranked search for terms, in trees of balls around documents.

A document is a sparse vector with one whole number for each term that occurs in
a query: how much an occurrence there is worth, given its count and the length of
the text.  A query is the vector of its terms' weights, and the score is the inner
product.

Every task puts its documents into a binary tree.  A node knows the centre of its
documents, the greatest distance of one from it, and the greatest excess over it
along each term.  Both bound what a query can score below the node.  The search
goes on at the node with the highest bound and ends when no bound reaches the
lowest score that still counts.  Bounds are floating-point numbers, rounded up by
more than their error; scores are computed in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.llm.rows import slices
from brook.operators.ranking import top_k
from brook.session import work_dir

#: Documents in one tree, and in a leaf at most.
TREE_SIZE = 8192
LEAF_SIZE = 64
#: Text bytes of the queries that one pass over the documents answers.
QUERY_BYTES = 150_000
#: The best of this many groups of tasks are ranked first, then the best of those.
GROUPS = 64

#: A-Z in lower case; every other ASCII character but letters and digits parts terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                    for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters of a text in UTF-8, with
    A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


class Queries:
    """Terms of a bounded set of queries, numbered, and how often each has them."""

    def __init__(self, names: list, texts: list[str]) -> None:
        self.names = names
        self.terms: dict[bytes, int] = {}
        rows = [[self.terms.setdefault(term, len(self.terms)) for term in terms(text.encode())]
                for text in texts]
        self.counts = np.zeros((len(rows), len(self.terms)), np.int64)
        for counts, row in zip(self.counts, rows):
            np.add.at(counts, row, 1)


def count_terms(documents: DataFrame, queries: Queries, key: str, text: str) -> DataFrame:
    """`key`, the `length` of each document in terms, and how often it holds those
    `terms` that occur in a query (`counts`)."""
    numbers = queries.terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = numbers.get
        for batch in slices(batches):
            lengths, found = [], []
            for value in batch.column(1):
                words = terms(value.as_buffer().to_pybytes()) if value.is_valid else []
                lengths.append(len(words))
                held = [number for number in map(find, words) if number is not None]
                found.append(np.unique(np.array(held, np.int32), return_counts=True))
            edges = pa.array(np.cumsum([0, *(len(held) for held, _ in found)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()),
                 *(pa.ListArray.from_arrays(edges, pa.array(np.concatenate(side), pa.int32()))
                   for side in zip(*found))],
                ["id", "length", "terms", "counts"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, F.col(text).cast("string")).mapInArrow(
        run, f"id {kind}, length long, terms array<int>, counts array<int>")


class BallTree:
    """Sparse rows of whole numbers, none negative, in a tree of balls.

    `row`, `term` and `value` name the entries, row by row.  Node `i` has the nodes
    `2 * i + 1` and `2 * i + 2` below it; the last level are leaves."""

    def __init__(self, lengths: np.ndarray, term: np.ndarray, value: np.ndarray,
                 size: int) -> None:
        depth = max(0, math.ceil(math.log2(max(lengths.size, 1) / LEAF_SIZE)))
        self.first_leaf = (1 << depth) - 1
        row = np.repeat(np.arange(lengths.size), lengths)
        leaf = self._split(lengths.size, row, term, value.astype(float), size, depth)
        order = np.argsort(leaf, kind="stable")
        #: Rows in the order of their leaves, and where each leaf starts.
        self.rows = order
        self.leaf_starts = np.searchsorted(leaf[order], np.arange(self.first_leaf + 2))
        entries = np.argsort(np.argsort(order)[row], kind="stable")
        self.term, self.value = term[entries], value[entries]
        self.row_starts = np.append(0, np.cumsum(lengths[order]))
        self._measure(leaf, row, term, value.astype(float), size)

    @staticmethod
    def _split(rows: int, row: np.ndarray, term: np.ndarray, value: np.ndarray, size: int,
               depth: int) -> np.ndarray:
        """The leaf of each row.  Each node parts its rows in halves along the line
        between a row far from its centre and the row farthest from that one."""
        node = np.zeros(rows, np.int64)
        square = np.bincount(row, value * value, rows)
        for level in range(depth):
            nodes = 1 << level
            count = np.bincount(node, minlength=nodes)

            def distance(centres: np.ndarray) -> np.ndarray:
                shared = np.bincount(row, value * centres[node[row], term], rows)
                return square - 2 * shared + (centres * centres).sum(1)[node]

            def farthest(far: np.ndarray) -> np.ndarray:
                order = np.lexsort((far, node))
                picked = np.full(rows, -1)
                last = np.cumsum(count) - 1
                picked[order[last]] = np.arange(nodes)
                chosen = picked[row] >= 0
                out = np.zeros((nodes, size))
                out[picked[row[chosen]], term[chosen]] = value[chosen]
                return out

            centre = np.bincount(node[row] * size + term, value, nodes * size).reshape(
                nodes, size) / count[:, None]
            one = farthest(distance(centre))
            from_one = distance(one)
            along = from_one - distance(farthest(from_one))
            place = np.empty(rows, np.int64)
            place[np.lexsort((along, node))] = np.arange(rows)
            place -= (np.cumsum(count) - count)[node]
            node = node * 2 + (place >= (count // 2)[node])
        return node

    def _measure(self, leaf: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray,
                 size: int) -> None:
        """Centre, radius, and greatest excess over the centre, of every node."""
        leaves = self.first_leaf + 1
        place = leaf[row] * size + term
        total = np.bincount(place, value, leaves * size).reshape(leaves, size)
        order = np.argsort(place, kind="stable")
        used, starts = np.unique(place[order], return_index=True)
        highest = np.zeros(leaves * size)
        if used.size:
            highest[used] = np.maximum.reduceat(value[order], starts)
        highest = highest.reshape(leaves, size)
        count, node = np.bincount(leaf, minlength=leaves), leaf
        square = np.bincount(row, value * value, leaf.size)
        levels = []
        while True:
            centre = total / np.maximum(count, 1)[:, None]
            far = square - 2 * np.bincount(row, value * centre[node[row], term], leaf.size)
            radius = np.zeros(len(count))
            np.maximum.at(radius, node, far + (centre * centre).sum(1)[node])
            # The square is a difference of large numbers: allow for its error.
            scale = np.zeros(len(count))
            np.maximum.at(scale, node, square)
            levels.append((centre, np.sqrt(radius + 1e-9 * scale), highest - centre))
            if len(count) == 1:
                break
            total, count = total[::2] + total[1::2], count[::2] + count[1::2]
            highest, node = np.maximum(highest[::2], highest[1::2]), node // 2
        self.centre, self.radius, self.excess = (
            np.concatenate(side) for side in zip(*reversed(levels)))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query, what a row below each node can score at most."""
        queries = queries.astype(float)
        spread = np.minimum(np.sqrt((queries * queries).sum(1))[:, None] * self.radius,
                            queries @ self.excess.T)
        return (queries @ self.centre.T + spread) * (1 + 1e-9) + 1

    def search(self, query: np.ndarray, bounds: np.ndarray, names: np.ndarray,
               best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """`best`, names and scores, together with the rows that belong there: the
        `k` highest scores above 0, ties to the smaller name."""
        least = best[1][-1] if best[1].size == k else 1
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < least:
                break
            if node < self.first_leaf:
                for below in (2 * node + 1, 2 * node + 2):
                    if bounds[below] >= least:
                        heapq.heappush(queue, (-bounds[below], below))
                continue
            start, end = self.leaf_starts[node - self.first_leaf:][:2]
            if start == end:
                continue
            edges = self.row_starts[start:end + 1]
            held = slice(edges[0], edges[-1])
            scores = np.add.reduceat(self.value[held] * query[self.term[held]],
                                     edges[:-1] - edges[0])
            good = np.flatnonzero(scores >= least)
            if good.size:
                found = (np.append(best[0], names[self.rows[start:end][good]]),
                         np.append(best[1], scores[good]))
                order = np.lexsort((found[0], -found[1]))[:k]
                best = found[0][order], found[1][order]
                least = best[1][-1] if order.size == k else 1
        return best


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray,
            documents: int, length: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best rows of a task for each query.  Scores of a tree set what the next
    one has to reach."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    best = [none] * len(queries.names)
    asked = queries.counts * weights

    def trees() -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_SIZE):
                held.append(batch.slice(start, TREE_SIZE))
                if sum(x.num_rows for x in held) >= TREE_SIZE:
                    yield pa.Table.from_batches(held)
                    held = []
        if held:
            yield pa.Table.from_batches(held)

    for table in trees():
        lists, counts = table["terms"].combine_chunks(), table["counts"].combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        times = counts.flatten().to_numpy().astype(np.int64)
        norm = 75 + 25 * table["length"].to_numpy() * documents // length
        value = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(norm, lengths))
        tree = BallTree(lengths, lists.flatten().to_numpy(), value, asked.shape[1])
        names, bounds = table["id"].to_numpy(), tree.bounds(asked)
        best = [tree.search(*query, names, found, k) for *query, found in zip(asked, bounds, best)]
    counts = [len(names) for names, _ in best]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.arange(len(best)), counts), pa.int64()),
         *(pa.array(np.concatenate([none[0], *side]), pa.int64()) for side in zip(*best))],
        ["query", "doc_id", "score"])


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id",
                   text: str = "text", item: str = "item_id") -> DataFrame:
    """The `k` documents with the highest score for each row of `items`, by the
    terms of its `text`: `item_id`, `rank`, `doc_id`, `score`.

    A term of weight w that occurs tf times in a document adds
    `w * ((1000000000 * tf) div (1000 * tf + 12 * m))` for each time that the item
    has it.  w is `floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`, for N documents
    that have terms and df that have this one; m is 75 and 25 times the document's
    length over the mean length, rounded down.  Only scores above 0 count; equal ones
    go to the smaller key.

    Null and empty texts have no terms.  Repeated rows are documents of their own.
    Rows without a key count in N, df and the mean length, but are not ranked.  Items
    without a key are left out; of those that share one, the smallest text counts.
    Other columns are left out.  Items are answered in blocks of a bounded size, one
    pass over the documents each."""
    spark = documents.sparkSession
    asked = items.where(F.col(item).isNotNull()).groupBy(F.col(item).alias("item")).agg(
        F.coalesce(F.min(text), F.lit("")).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text") + 500)).first()[0] or 0
    blocks = max(1, math.ceil(size / QUERY_BYTES))
    results = [_answered(documents, _queries(asked.where(
        F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)), k, key, text)
        for block in range(blocks)]
    path = work_dir(spark, "search")
    for result in results:
        result.write.mode("append").parquet(f"{path}/ranked")
    return spark.read.parquet(f"{path}/ranked").withColumnsRenamed({"item": item, "doc_id": key})


def _queries(items: DataFrame) -> Queries:
    rows = items.orderBy("item").toArrow()
    return Queries(rows["item"].to_pylist(), rows["text"].to_pylist())


def _answered(documents: DataFrame, queries: Queries, k: int, key: str, text: str) -> DataFrame:
    """The ranked documents of one block of queries."""
    spark = documents.sparkSession
    path = f"{work_dir(spark, 'search')}/terms"
    count_terms(documents, queries, key, text).write.parquet(path)
    counted = spark.read.parquet(path)
    total, length = counted.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(queries.terms))
    frequency[held["term"].to_numpy()] = held["count"].to_numpy()
    weights = np.floor(1000 * np.log((2 * total + 2) / (2 * frequency + 1))).astype(np.int64)
    found = counted.where("id is not null and size(terms) > 0").mapInArrow(
        lambda batches: _search(batches, queries, weights, total, length, k),
        "query long, doc_id long, score long")
    order = [F.desc("score"), "doc_id", "task"]
    best = top_k(found.withColumn("task", F.spark_partition_id()),
                 ["query", F.col("task") % GROUPS], order, k)
    names = spark.createDataFrame(
        pa.table({"query": pa.array(range(len(queries.names)), pa.int64()),
                  "item": pa.array(queries.names, pa.int64())}))
    return top_k(best, ["query"], order, k).join(F.broadcast(names), "query").select(
        "item", "rank", "doc_id", "score")


def ranked_documents(spark, data_dir: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    documents, items = (spark.read.parquet(f"{data_dir}/{name}.parquet")
                        for name in ("documents", "benchmark"))
    return rank_documents(documents, items)
