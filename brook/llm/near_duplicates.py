"""Near-duplicate documents by consistent weighted sampling.

A document is a weighted set of runs of five words.  A run weighs its count in
the document times a factor that falls with the number of documents that hold
it.  Each sample picks one run of a set such that two sets pick the same one
as often as their weighted Jaccard similarity says.  Documents that agree in a
whole band of samples are candidates; their texts are then compared exactly.

Equal texts are folded into one before anything else.  Within a bucket of
candidates every text is first compared with one of them, which folds a large
group of copies into a class.  Texts of a bucket that are then still in different
classes are all compared, many at a time.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.llm.rows import ROW, numbered, slices, small_batches, texts
from brook.llm.words import STEP, mixed, shingles
from brook.operators.components import connected_components
from brook.session import materialize

WORDS = 5
SIMILARITY = 0.8
#: Two documents at the least similarity share one of the bands with a
#: probability of 1 - (1 - 0.8 ** 4) ** 16 = 0.9998.
BANDS = 16
BAND_SAMPLES = 4
#: A bucket with more than this is dealt into blocks that meet two at a time.
#: The size of a text is its length, and as much again as `TEXT_SIZE`.
BLOCK_SIZE = 4_000_000
TEXT_SIZE = 2_000
#: Runs that are looked up at a time when blocks meet.
COLUMNS = 4096

#: The elements of a set in order, and the level of each one's weight.
WeightedSet = tuple[np.ndarray, np.ndarray]

#: Document counts are kept for hashed runs, so their table has a fixed size.
COUNT_BITS = 16
#: Weights are rounded to powers of this, so that samples can use a table.
WEIGHT_BASE = 1.1
#: The highest level stands for more repeats than a text can hold.
LEVELS = 256
POOL_BITS = 14


def run_weights(documents: DataFrame, text: str = "text") -> np.ndarray:
    """The weight of each hashed run, as a logarithm to the base of the weight
    levels: that of 2 for rare ones, falling to that of 1 for those in every
    document.  The narrow range keeps copies alike that make up much
    of a corpus, whose own runs are frequent because of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(1 << COUNT_BITS, np.int64), 0
        for batch in slices(batches, 0):
            rows += batch.num_rows
            held = [np.unique(shingles(value, WORDS)) for value in texts(batch, 0)]
            hashed = np.concatenate(held) >> np.uint64(64 - COUNT_BITS)
            counts += np.bincount(hashed.view(np.int64), minlength=counts.size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(counts[used], rows))],
            ["hashed", "n"])

    table = (documents.select(text).mapInArrow(run, "hashed long, n long")
             .groupBy("hashed").agg(F.sum("n").alias("n")).toArrow())
    found = dict(zip(table["hashed"].to_pylist(), table["n"].to_pylist()))
    total, counts = found.pop(-1, 0), np.zeros(1 << COUNT_BITS)
    counts[list(found)] = list(found.values())
    # Runs that share a hashed place add up; what is usual there says nothing.
    own = np.maximum(counts - 1.25 * np.median(counts), 0)
    rare = np.log((total + 1) / (np.minimum(own, total) + 1)) / np.log(total + 2)
    return np.log(1 + rare) / np.log(WEIGHT_BASE)


def weighted_runs(text: str, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of a text in order of their number, and the level of
    each one's weight."""
    runs, counts = np.unique(shingles(text, WORDS), return_counts=True)
    level = weights[(runs >> np.uint64(64 - COUNT_BITS)).view(np.int64)]
    level += np.log(counts) / np.log(WEIGHT_BASE)
    return runs, np.minimum(np.rint(level), LEVELS - 1).astype(np.int64)


def text_bands(text: str, weights: np.ndarray) -> np.ndarray:
    """The bands by which a text meets others.

    A text that repeats runs also has those of the set that counts each run
    once.  By these it meets texts that differ in how often they repeat."""
    runs, levels = weighted_runs(text, weights)
    once = np.rint(weights[(runs >> np.uint64(64 - COUNT_BITS)).view(np.int64)]).astype(np.int64)
    found = bands(runs, levels)
    return found if np.array_equal(levels, once) else np.union1d(found, bands(runs, once))


@functools.lru_cache
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Improved consistent weighted sampling, worked out for every weight level
    and for a pool of random draws: the rank of a run (the lowest is picked)
    and the quantum of its weight.  Then a multiplier for each sample."""
    random, pool = np.random.default_rng(7), 1 << POOL_BITS
    r, c = random.gamma(2, 1, pool), random.gamma(2, 1, pool)
    beta = random.uniform(0, 1, pool)
    rank = np.empty((LEVELS, pool), np.float32)
    quantum = np.empty((LEVELS, pool), np.int32)
    for level in range(LEVELS):
        quantum[level] = np.floor(level * np.log(WEIGHT_BASE) / r + beta)
        rank[level] = np.log(c) - r * (quantum[level] - beta) - r
    factors = random.integers(0, 1 << 63, BANDS * BAND_SAMPLES, np.uint64) * np.uint64(2)
    return rank.ravel(), quantum.ravel(), factors + np.uint64(1)


def bands(runs: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A number for each band of samples of one weighted set; none for an
    empty set."""
    if not runs.size:
        return np.zeros(0, np.int64)
    rank, quantum, factors = _draws()
    picked = np.empty(factors.size, np.uint64)
    offset = (levels << POOL_BITS).view(np.uint64)
    together = max(1, 50_000 // runs.size)  # samples whose numbers fit the cache
    for i in range(0, factors.size, together):
        place = runs * factors[i:i + together, None]
        place >>= np.uint64(64 - POOL_BITS)
        place += offset
        place = place.view(np.int64)
        best = rank.take(place).argmin(1)
        chosen = quantum[place[np.arange(len(best)), best]].astype(np.int64)
        picked[i:i + together] = runs[best] + chosen.view(np.uint64)
    out = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_SAMPLES):
        out = mixed(out * STEP + picked[i::BAND_SAMPLES])
    return out.view(np.int64)


def similarity(a: WeightedSet, b: WeightedSet) -> tuple[float, float]:
    """Jaccard similarity of two sets: weighted, and plain."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    weight_a, weight_b = WEIGHT_BASE ** a[1], WEIGHT_BASE ** b[1]
    shared = np.minimum(weight_a[in_a], weight_b[in_b]).sum()
    return (shared / max(weight_a.sum() + weight_b.sum() - shared, 1e-9),
            in_a.size / max(a[0].size + b[0].size - in_a.size, 1))


def possible(asking: list[WeightedSet], others: list[WeightedSet],
             threshold: float) -> np.ndarray:
    """Whether each set of `asking` may have a similarity of the threshold to
    each of `others`.  The plain one is exact.  The weighted one is too high
    where a shared element weighs more in the set that asks."""
    sides = []
    for sets in (asking, others):
        weights = WEIGHT_BASE ** np.concatenate([levels for _, levels in sets])
        row = np.repeat(np.arange(len(sets)), [elements.size for elements, _ in sets])
        sides.append((np.concatenate([elements for elements, _ in sets]), row, weights))
    shared = np.intersect1d(sides[0][0], sides[1][0])
    both = np.zeros((2, len(asking), len(others)), np.float32)
    for i in range(0, shared.size, COLUMNS):
        columns, tables = shared[i:i + COLUMNS], []
        for (elements, row, weights), sets in zip(sides, (asking, others)):
            place = np.minimum(np.searchsorted(columns, elements), columns.size - 1)
            here = columns[place] == elements
            table = np.zeros((len(sets), columns.size), np.float32)
            table[row[here], place[here]] = weights[here]
            tables.append(table)
        held = (tables[1] > 0).astype(np.float32).T
        both[0] += tables[0] @ held
        both[1] += (tables[0] > 0).astype(np.float32) @ held
    out = np.zeros(both.shape[1:], bool)
    for common, of in zip(both, (lambda row, weights, n: np.bincount(row, weights, n),
                                 lambda row, weights, n: np.bincount(row, minlength=n))):
        a, b = (of(row, weights, len(sets)).astype(np.float32)
                for (_, row, weights), sets in zip(sides, (asking, others)))
        # J >= t is the same as common * (1 + t) >= t * (a + b).
        out |= common * (1.0001 * (1 + threshold)) >= threshold * (a[:, None] + b)
    return out


def links_between(asking: list[WeightedSet], others: list[WeightedSet],
                  labels: list[int], other_labels: list[int],
                  threshold: float) -> list[tuple[int, int]]:
    """Pairs of alike sets, by their places, that connect all labels which
    alike sets connect.  Pairs that would connect nothing new are left out."""
    parent: dict[int, int] = {}

    def root(label: int) -> int:
        while (above := parent.get(label, label)) != label:
            parent[label] = parent.get(above, above)
            label = above
        return label

    found = []
    apart = np.array(labels)[:, None] != np.array(other_labels)
    for i, j in np.argwhere(possible(asking, others, threshold) & apart).tolist():
        a, b = root(labels[i]), root(other_labels[j])
        if a != b and max(similarity(asking[i], others[j])) >= threshold:
            parent[a] = b
            found.append((i, j))
    return found


def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each `box` as one batch, from rows that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        box = batch["box"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(box)) + 1).tolist(), box.size]
        for start, end in itertools.pairwise(edges):
            if held and held[0]["box"][0].as_py() != box[start]:
                yield pa.concat_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.concat_batches(held)


def links_within_buckets(members: DataFrame, classes: DataFrame, contents: DataFrame,
                         sets_of: Callable[[pa.Array], list[WeightedSet]],
                         threshold: float) -> DataFrame:
    """Pairs (`a`, `b`) of alike documents that connect different classes of a
    bucket.

    The documents outside a bucket's largest class ask, and all of the bucket
    answer.  Both are dealt into blocks of a bounded size.  Each two blocks
    that meet are a box of their own, so no task holds a large bucket."""
    kind = members.schema["doc"].dataType.simpleString()
    known = contents.groupBy("doc").agg(
        F.sum(F.length("content") + TEXT_SIZE).alias("size")).join(
        classes, F.col("doc") == F.col("node"), "left").select(
        "doc", "size", F.xxhash64(F.coalesce("component", "doc")).alias("label"))
    labelled = materialize(members.join(known, "doc"))
    several = materialize(
        labelled.groupBy("bucket", "label").agg(F.sum("size").alias("size"))
        .groupBy("bucket").agg(F.sum("size").alias("size"),
                               F.max(F.struct("size", "label")).alias("main"))
        .where("size > main.size")
        .select("bucket", F.col("main.label").alias("main"),
                F.ceil((F.col("size") - F.col("main.size")) / BLOCK_SIZE).alias("asking"),
                F.ceil(F.col("size") / BLOCK_SIZE).alias("answering")))
    rows = labelled.join(several, "bucket")

    def dealt(rows: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        return rows.select("bucket", "doc", "label", F.lit(asks).alias("asks"),
                           F.pmod(F.xxhash64("doc"), own).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
                           .alias(other))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for box in boxes(batches):
            asks = box["asks"].to_numpy(zero_copy_only=False)
            if asks.all() or not asks.any():
                continue
            places = np.flatnonzero(asks), np.flatnonzero(~asks)
            sides = [box.take(pa.array(place)) for place in places]
            found = links_between(*(sets_of(side["content"]) for side in sides),
                                  *(side["label"].to_pylist() for side in sides), threshold)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [side["doc"].take(pa.array(place)) for side, place in zip(sides, zip(*found))],
                    ["a", "b"])

    both = dealt(rows.where("label <> main"), True, "asking", "answering").unionByName(
        dealt(rows, False, "answering", "asking"))
    return (both.select(F.xxhash64("bucket", "asking", "answering").alias("box"),
                        "asks", "doc", "label")
            .join(contents, "doc").repartition("box").sortWithinPartitions("box")
            .select("box", "asks", "doc", "label", "content")
            .mapInArrow(meet, f"a {kind}, b {kind}"))


def join_buckets(members: DataFrame, contents: DataFrame,
                 sets_of: Callable[[pa.Array], list[WeightedSet]],
                 threshold: float = SIMILARITY) -> DataFrame:
    """Classes of documents that buckets bring together: `node`, `component`.

    `members` has `bucket` and `doc`, `contents` has `doc` and `content` (text
    or binary), and `sets_of` makes weighted sets of contents.  A document with
    several contents is alike to what any of them is alike to.  First every
    document is compared with its bucket's smallest, which folds a large group
    into few classes.  Then all documents of a bucket meet that are in
    different classes.
    """
    kind = members.schema["doc"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            # Pairs lie together by `b`; its set is made once.
            known = batch["content_b"].dictionary_encode()
            second = sets_of(known.dictionary)
            keep = [max(similarity(a, second[b])) >= threshold for a, b in
                    zip(sets_of(batch["content_a"]), known.indices.to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    first = materialize(members.groupBy("bucket").agg(F.min("doc").alias("b")))
    pairs = (members.select("bucket", F.col("doc").alias("a")).join(first, "bucket")
             .where("a <> b").select("a", "b").distinct())
    links = materialize(
        pairs.join(contents.select(F.col("doc").alias("a"), F.col("content").alias("content_a")), "a")
        .join(contents.select(F.col("doc").alias("b"), F.col("content").alias("content_b")), "b")
        .select("a", "b", "content_a", "content_b")
        .mapInArrow(compare, f"a {kind}, b {kind}"))
    classes = materialize(connected_components(links, "a", "b"))
    more = links_within_buckets(members, classes, contents, sets_of, threshold)
    return connected_components(links.union(more), "a", "b")


def near_duplicate_classes(documents: DataFrame, key: str = "doc_id",
                           text: str = "text",
                           threshold: float = SIMILARITY) -> DataFrame:
    """`key` and `class_id`: the smallest key among the documents that a chain
    of pairs of at least `threshold` similarity connects, the document's own
    where there is none.

    Similar are equal texts, and texts whose runs of five words have a weighted
    or a plain Jaccard similarity of the threshold.  A null text is an empty
    one, and empty texts are equal.  Texts of fewer than five words are one
    run; those without a word are only like equal ones.  Rows that repeat a key
    have the class of their own text each, and classes that would be named after
    the same key are one; `one_of_each` tells such rows apart.  Rows without a
    key are left out, and so are other columns.
    """
    kind = documents.schema[key].dataType.simpleString()
    source = documents.where(F.col(key).isNotNull()).select(
        F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    weights = run_weights(source)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            signed = [text_bands(value, weights) for value in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(signed, pa.list_(pa.int64()))],
                ["doc", "digest", "bands"])

    signed = materialize(source.withColumn("digest", F.unhex(F.md5("text"))).mapInArrow(
        sign, f"doc {kind}, digest binary, bands array<long>"))
    distinct = materialize(signed.groupBy("digest").agg(
        F.min("doc").alias("first"), F.any_value("bands").alias("bands")))
    members = distinct.select(F.explode("bands").alias("bucket"), F.col("first").alias("doc"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(materialize(shared.select("bucket")), "bucket"))
    # Only the texts of candidates are needed from here on.
    wanted = materialize(members.select("doc").distinct())
    candidates = materialize(source.join(wanted, "doc", "left_semi").distinct()
                             .withColumnRenamed("text", "content"))

    def sets_of(column: pa.Array) -> list[WeightedSet]:
        return [weighted_runs(value, weights) for value in column.to_pylist()]

    classes = join_buckets(members, candidates, sets_of, threshold)
    named = distinct.join(classes, distinct["first"] == classes["node"], "left").select(
        "digest", F.coalesce("component", "first").alias("class_id"))
    return signed.join(materialize(named), "digest").select(
        F.col("doc").alias(key), "class_id")


def document_classes(spark, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))


def one_of_each(spark, documents: DataFrame, data_dir: str) -> DataFrame:
    """One row of each class of near duplicates: the one with the smallest id.
    Rows that share an id are told apart.  Rows without one are compared too, and
    kept only where no row of their class has an id."""
    small_batches(spark)
    rows = numbered(documents)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), ROW)
    kept = (near_duplicate_classes(rows, ROW).join(rows.select(ROW, order.alias("order")), ROW)
            .groupBy("class_id").agg(F.min("order").alias("order"))
            .select(F.col(f"order.{ROW}").alias(ROW)))
    return rows.join(kept, ROW, "left_semi").select(documents.columns)
