"""Document quality by a factorisation machine.

A document is a set of features: its hashed words, and the ranges in which
figures about its structure and length fall.  The model adds a weight for each
feature and an interaction for each pair, taken from the product of two short
vectors.  The sum over all pairs equals half the difference of a squared sum
and a sum of squares, so a score takes time in proportion to the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.llm.rows import slices, small_batches, texts
from brook.llm.words import word_ids

WORD_BITS = 14
FIGURES = 14
#: Ranges of each figure; their borders split the sample evenly.
RANGES = 16
FACTORS = 8
#: Labelled documents that the model is fitted on, at most.  Those with the
#: smallest hash of their id are taken, so the choice does not follow any order.
SAMPLE_ROWS = 12_000
EPOCHS = 6


def figures(text: str, ids: np.ndarray, distinct: int) -> np.ndarray:
    """What the text looks like: shares of kinds of characters and words."""
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8),
                      minlength=256)
    count = lambda chars: raw[np.frombuffer(chars, np.uint8)].sum()
    size, words = max(1, raw.sum()), max(1, ids.size)
    upper, lower = raw[65:91].sum(), raw[97:123].sum()
    return np.array([
        np.log1p(size), upper / max(1, upper + lower), count(b"0123456789") / size,
        count(b".,") / words, count(b"!?") / words, count(b"|") / words,
        count(b"#$%&*+<=>@\\^_`{}~") / words, count(b"\n") / words,
        count(b"()[]:;'\"/-") / words, raw[128:].sum() / size,
        distinct / words, distinct / np.sqrt(words),
        np.count_nonzero(ids[1:] == ids[:-1]) / words, size / words])


@dataclass
class FactorisationMachine:
    borders: np.ndarray  # of the figures' ranges
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def features(self, words: np.ndarray, about: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the features, and the value of each.  The words of a
        text share a length of one."""
        ranges = (self.borders < about[:, None]).sum(1) + RANGES * np.arange(FIGURES)
        value = 1 / np.sqrt(max(1, words.size))
        return (np.concatenate([words, ranges + (1 << WORD_BITS)]),
                np.concatenate([np.full(words.size, value), np.ones(FIGURES)]))

    def score(self, text: str) -> float:
        columns, values = self.features(*describe(text))
        vectors = self.vectors[columns] * values[:, None]
        total = vectors.sum(0)
        pairs = (total @ total - np.einsum("ij,ij", vectors, vectors)) / 2
        return float(_chance(self.bias + self.weights[columns] @ values + pairs))


def describe(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the hashed words, and the figures."""
    ids = word_ids(text)
    distinct = np.unique(ids)
    words = (distinct >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    return (words[np.diff(words, prepend=-1) > 0],
            figures(text, ids, distinct.size))


def _chance(logit):
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit(described: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray) -> FactorisationMachine:
    """Gradient descent on the log loss with steps that shrink per weight.
    Without both labels the score is the share of label 1, or a half."""
    size, random = (1 << WORD_BITS) + FIGURES * RANGES, np.random.default_rng(0)
    about = np.array([a for _, a in described]).reshape(-1, FIGURES)
    borders = (np.quantile(about, np.arange(1, RANGES) / RANGES, axis=0).T
               if len(about) else np.zeros((FIGURES, RANGES - 1)))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorisationMachine(borders, float(np.log(share / (1 - share))),
                                 np.zeros(size), np.zeros((size, FACTORS)))
    if len(set(labels.tolist())) < 2:
        return model
    model.vectors = random.normal(0, 0.05, (size, FACTORS))
    rows = [model.features(*d) for d in described]
    seen_w, seen_v = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6)
    for _ in range(EPOCHS):
        for batch in np.array_split(random.permutation(len(rows)),
                                    -(-len(rows) // 128)):
            columns = np.concatenate([rows[i][0] for i in batch])
            x = np.concatenate([rows[i][1] for i in batch])[:, None]
            lengths = np.array([rows[i][0].size for i in batch])
            starts = np.cumsum(lengths) - lengths
            vectors = model.vectors[columns] * x
            total = np.add.reduceat(vectors, starts)
            logit = (model.bias + np.add.reduceat(model.weights[columns] * x[:, 0], starts)
                     + (total ** 2 - np.add.reduceat(vectors ** 2, starts)).sum(1) / 2)
            error = (_chance(logit) - labels[batch]) / len(batch)
            model.bias -= 0.5 * error.sum()
            step = np.repeat(error, lengths)[:, None] * x
            used, place = np.unique(columns, return_inverse=True)
            slope_w = np.bincount(place, step[:, 0]) + 1e-6 * model.weights[used]
            by_pair = step * (np.repeat(total, lengths, 0) - vectors)
            slope_v = np.stack([np.bincount(place, by_pair[:, f])
                                for f in range(FACTORS)], 1) + 1e-6 * model.vectors[used]
            seen_w[used] += slope_w ** 2
            seen_v[used] += slope_v ** 2
            model.weights[used] -= 0.1 * slope_w / np.sqrt(seen_w[used])
            model.vectors[used] -= 0.03 * slope_v / np.sqrt(seen_v[used])
    return model


def train(documents: DataFrame, labels: DataFrame, label: str = "quality",
          key: str = "doc_id", text: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit a model on at most `sample_rows` labelled documents.

    A document with several labels counts with the smallest.  Rows without a
    key or label take no part; a null text is an empty one.
    """
    sample = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(key).agg(F.min(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs = [describe(value) for value in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([w for w, _ in pairs],
                                                            pa.list_(pa.int32())),
                 pa.array([a for _, a in pairs], pa.list_(pa.float64()))],
                [key, "_label", "words", "about"])

    kind = documents.schema[key].dataType.simpleString()
    # The sample has a bounded number of short rows.
    rows = (documents.select(key, text).join(F.broadcast(sample), key)
            .mapInArrow(run, f"`{key}` {kind}, _label int, words array<int>, "
                             "about array<double>").toArrow().sort_by(key))
    return fit([(np.array(w, np.int64), np.array(a)) for w, a in
                zip(rows["words"].to_pylist(), rows["about"].to_pylist())],
               np.array(rows["_label"].to_pylist(), float))


def score(documents: DataFrame, model: FactorisationMachine, key: str = "doc_id",
          text: str = "text") -> DataFrame:
    """`key` and `score`, the chance of label 1, for every row and its whole
    text; null and empty texts are scored too.  Other columns are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.score(t) for t in texts(batch)],
                                           pa.float64())], [key, "score"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, score double")


def held_out(key: str = "doc_id"):
    """A third of all documents, by their id, is kept back for tests."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw the held-out third."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return score(documents, train(documents, labels)).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def accepted(spark, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the model does not reject, with all their columns."""
    small_batches(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    model = train(documents, labels)

    @F.pandas_udf("double")
    def quality(values):
        return values.fillna("").map(model.score)

    return documents.where(quality("text") >= 0.5)
