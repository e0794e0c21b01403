"""Fingerprints of documents from the words around common ones.

Common words such as articles stand all over running text but seldom in menus
and other page furniture.  Each of them, with the two content words after it,
forms a signature.  The content words that this leaves over are cut into short
pieces, which are signatures too, so every part of a text counts, also in
languages whose common words are not known here.  The set of signatures is a
document's fingerprint.  Sets are compared by Jaccard similarity, and only where
their lengths allow the similarity that is asked for.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.llm.near_duplicates import WeightedSet, join_buckets
from brook.llm.rows import slices, texts
from brook.llm.words import STEP, mixed, word_ids
from brook.session import materialize

#: Frequent short words of English, German, French and Spanish.
COMMON = """
the a an and of to in is it that this for on with as at by or from be are was not
der die das den dem ein eine und ist in im von zu mit auf sich für nicht als auch
le la les un une des du de et en est que qui dans pour sur au pas ce il
el los las una y del que se por con para su no lo es
""".split()
#: Content words in a signature.
CHAIN = 2
#: Most content words in a piece; most pieces end earlier.
PIECE = 8

_BEGINNING = np.uint64(0)
_COMMON_IDS = np.unique(np.array([_BEGINNING] + [
    xxhash.xxh3_64_intdigest(word.encode()) for word in COMMON], np.uint64))
_FACTORS = np.cumprod(np.full(PIECE, STEP))


def pieces(content: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number for each piece of the content words at `places`.

    One word in four begins a piece wherever it stands, so an edit changes only
    the pieces around it.
    """
    words, count = content[places], np.arange(places.size)
    begins = words & np.uint64(3) == 0
    begins[:1] = True
    begins[1:] |= np.diff(places) > 1
    offset = (count - np.maximum.accumulate(np.where(begins, count, 0))) % PIECE
    return np.add.reduceat(words * _FACTORS[offset], np.flatnonzero(offset == 0))


def signatures(text: str) -> np.ndarray:
    """The distinct signatures of a text as sorted 32-bit numbers.

    The beginning of the text counts as a common word.  Every content word is
    in a signature.  A text with too few
    content words has one signature for its whole row of words; one without
    words has one for its characters.  Only an empty text has no signature.
    """
    words = word_ids(text)
    ids = np.append(_BEGINNING, words)
    common = np.isin(ids, _COMMON_IDS)
    content = ids[~common]
    # The number of content words before a common word is the place of the
    # first one after it.
    after = np.cumsum(~common)[common]
    anchors = ids[common][after + CHAIN <= content.size]
    after = after[after + CHAIN <= content.size]
    found = anchors
    for i in range(CHAIN):
        found = found * STEP + content[after + i]
    left = np.ones(content.size, bool)
    for i in range(CHAIN):
        left[after + i] = False
    if found.size and left.any():
        found = np.append(found, pieces(content, np.flatnonzero(left)))
    if not found.size and text:
        found = np.array([xxhash.xxh3_64_intdigest(
            words.tobytes() or text.encode("utf-8", "replace"))], np.uint64)
    return np.unique((mixed(found) >> np.uint64(32)).astype(np.uint32))


def written(signs: np.ndarray) -> str:
    """A set of signatures as text."""
    return base64.b64encode(signs.astype("<u4").tobytes()).decode()


def read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sets; 0 where it must be below `least`
    because one set is much longer.  Two empty sets are alike."""
    short, long = sorted((a.size, b.size))
    if not long:
        return 1.0
    if short / long < least:
        return 0.0
    shared = np.intersect1d(a, b, assume_unique=True).size
    return shared / (short + long - shared)


def fingerprint(documents: DataFrame, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """`key` and `signatures` of every row; a null text is an empty one, and
    other columns are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            signs = [signatures(value).astype(np.int64) for value in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(signs, pa.list_(pa.int64()))],
                [key, "signatures"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, signatures array<long>")


def alike_classes(fingerprints: DataFrame, key: str = "doc_id",
                  threshold: float = 0.8) -> DataFrame:
    """`key` and `class_id`, the smallest key that a chain of pairs of at least
    the threshold connects with it.  Takes the result of `fingerprint`.

    Sets are dealt out by length: a set can only match sets of its own class of
    lengths and of the next one.  Of two sets that match, the first few
    signatures in a fixed order share at least one; documents meet by those.
    Equal sets are folded into one first.  Rows without a key are left out.
    """
    sets = materialize(fingerprints.where(F.col(key).isNotNull())
                       .groupBy("signatures").agg(F.min(key).alias("doc")))
    length = F.size("signatures")
    band = F.floor(F.log(F.greatest(length, F.lit(1))) / F.log(F.lit(1 / threshold)))
    first = F.slice("signatures", 1, F.greatest(F.lit(1), (
        length - F.ceil(length * threshold - 1e-9) + 1).cast("int")))
    members = materialize(
        sets.where(length > 0).select("doc", F.explode(first).alias("sign"), band.alias("band"))
        .select("doc", F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"), "sign")
        .select("doc", F.xxhash64("band", "sign").alias("bucket")))
    contents = sets.select("doc", F.to_json("signatures").alias("content"))

    def sets_of(column: pa.Array) -> list[WeightedSet]:
        found = [np.array(json.loads(value), np.int64) for value in column.to_pylist()]
        return [(signs, np.zeros(signs.size, np.int64)) for signs in found]

    classes = join_buckets(members, contents, sets_of, threshold)
    named = sets.join(classes, sets["doc"] == classes["node"], "left").select(
        "signatures", F.coalesce("component", "doc").alias("class_id"))
    return fingerprints.where(F.col(key).isNotNull()).join(
        named, "signatures").select(key, "class_id")


def with_next(documents: DataFrame, run, schema: str, key: str = "doc_id",
              text: str = "text") -> DataFrame:
    """Apply `run` to every document and the next one by key, the first after
    the last.  `run` gets an iterator of (key, text, next text).

    The documents are dealt into ranges of keys of about equal counts.  The
    first document of each range also goes to the range before, so every range
    is complete without the others.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One key for each range.
    starts = np.sort([row[1] for row in documents.select(key).where(
        F.col(key).isNotNull()).repartitionByRange(parts, key).groupBy(
        F.spark_partition_id()).agg(F.min(key)).collect()])
    count = max(1, len(starts))

    @F.pandas_udf("int")
    def part(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, keys, "right") - 1).astype("int32")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        before = None
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if before and not before[2]:
                    yield before[0], before[1], row[1]
                before = row

    dealt = (documents.where(F.col(key).isNotNull())
             .select(key, F.coalesce(text, F.lit("")).alias("text"), part(key).alias("part"))
             .withColumn("starts", F.col(key).isin(starts.tolist())
                         if len(starts) < 2 else F.array_contains(
                             F.array(*map(F.lit, starts.tolist())), F.col(key))))
    both = F.array(F.struct("part", F.lit(False).alias("ahead")), F.struct(
        F.pmod(F.col("part") - 1, F.lit(count)).alias("part"), F.lit(True).alias("ahead")))
    return (dealt.withColumn("to", F.explode(F.when(F.col("starts"), both)
                                             .otherwise(F.slice(both, 1, 1))))
            .repartitionById(count, F.col("to.part"))
            .select(key, "text", F.col("to.ahead").alias("ahead"))
            .sortWithinPartitions("ahead", key)
            .mapInArrow(lambda batches: run(pairs(slices(batches))), schema))


def _compare(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of the query below, some hundred at a time."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]
    ready, own = [], None
    for key, text, following in rows:
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        own = signatures(text) if own is None else own
        changed, ahead = signatures(edited), signatures(following)
        ready.append((key, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                      written(own), written(changed), likeness(own, changed),
                      likeness(own, ahead)))
        own = ahead  # the next row's text
        if len(ready) == 500:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*ready))), names)
            ready = []
    if ready:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*ready))), names)


def edited_fingerprints(spark, data_dir: str) -> DataFrame:
    """How the fingerprint of every document takes an edit: its second half
    replaced by the beginning of the next document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return with_next(documents, _compare, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"))
