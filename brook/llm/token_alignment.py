"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers cut the same bytes, so their tokens can be matched by where they
end.  Where both end a token at the same byte, a group ends.  Over most of a text
the two agree token by token: their lists of ends then differ by a fixed shift of
the index alone, and such stretches are jumped over by comparing ever longer
slices.  Only where the slices differ are the ends compared one by one, which
gives an irregular group and the shift that holds after it.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brook.llm.bpe import read_spec, vocabulary
from brook.llm.rows import ROW, slices, texts, tokenizer_file
from brook.session import work_dir

#: Text bytes aligned at a time.
SLICE_BYTES = 1_000_000
#: Groups with more links than this are counted by their distinct tokens.
MANY_LINKS = 10_000
#: Between tokens of a group, before a group, and between its two sides.
_SIGNS = ",;|"
#: Linked pairs whose document counts every task holds: the most frequent ones, a
#: dozen megabytes.  The rest are looked up by a join.
HELD_PAIRS = 500_000
#: The fast library for byte-level vocabularies cannot take longer white space.
LONG_SPACE = re.compile(r"\s{5000}")
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

ALIGNED = "ids_a array<int>, ids_b array<int>, stops_a array<int>, stops_b array<int>"


class ByteTokens:
    """Ids of a byte-level BPE vocabulary, which keep every text as it is; special
    tokens count as plain text."""

    def __init__(self, spec: str) -> None:
        vocab = vocabulary(spec)
        self.bytes_of = [vocab.bytes_of.get(i, b"") for i in range(max(vocab.bytes_of) + 1)]
        self.spec = spec
        special = set(vocab.special.values())
        self.fast = tiktoken.Encoding(
            "plain", pat_str=SPLIT, special_tokens={},
            mergeable_ranks={b: i for i, b in vocab.bytes_of.items() if i not in special})

    @functools.cached_property
    def thorough(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.spec)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids, np.int32)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int32)


class PieceTokens:
    """Ids of a sentence-piece model, which puts a space before each text."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i)
            else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece,
                                          range(self.model.get_piece_size())))]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


@functools.lru_cache(maxsize=1)
def _tokenizers(spec: str, model: bytes) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(spec), PieceTokens(model)


def irregular_groups(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int, int, int]]:
    """The groups that are not one token on either side: the indexes of the first
    and after the last token in both lists.

    The lists hold the byte at which each token ends; both end at the same last
    byte.  All other tokens stand for each other one by one."""
    found = []
    i = j = 0
    size = len(ends_a)
    while i < size:
        # Double the slice while it is alike, then halve it down to the first
        # difference.  Slices of unequal lengths, at the end of a list, differ.
        width, step = 1, 2.0
        while width:
            if ends_a[i:i + width] == ends_b[j:j + width] and i < size:
                i += width
                j += width
            else:
                step = 0.5
            width = int(width * step)
        if i >= size:
            break
        first_i, first_j = i, j
        end_a, end_b = ends_a[i], ends_b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = ends_a[i]
            else:
                j += 1
                end_b = ends_b[j]
        i += 1
        j += 1
        found.append((first_i, i, first_j, j))
    return found


def shared_stops(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each group, the index after its last token in either list."""
    groups = np.array(irregular_groups(ends_a.tolist(), ends_b.tolist()), np.int64).reshape(-1, 4)
    stops = []
    for ends, starts, after in ((ends_a, groups[:, 0], groups[:, 1]),
                                (ends_b, groups[:, 2], groups[:, 3])):
        # Every token ends a group but those before the last of an irregular one.
        inside = np.zeros(ends.size + 1, np.int32)
        np.add.at(inside, starts, 1)
        np.add.at(inside, after - 1, -1)
        stops.append(np.flatnonzero(np.cumsum(inside[:-1]) == 0).astype(np.int32) + np.int32(1))
    return stops[0], stops[1]


def _aligned(batches: Iterator[pa.RecordBatch], spec: str,
             model: bytes) -> Iterator[pa.RecordBatch]:
    """Batches of a key and a text, with the columns of `ALIGNED` for the text."""
    a, b = _tokenizers(spec, model)
    sizes_a, sizes_b = (np.array([len(x) for x in side.bytes_of]) for side in (a, b))
    for batch in slices(batches, limit=SLICE_BYTES):
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for text in texts(batch):
            found = [np.zeros(0, np.int32)] * 4
            if text:
                text = " " + text
                ids_b = b.encode(text[1:])
                if b"".join(map(b.bytes_of.__getitem__, ids_b)) == text.encode():
                    ids_a, ids_b = a.encode(text), np.array(ids_b, np.int32)
                    found = [ids_a, ids_b, *shared_stops(np.cumsum(sizes_a[ids_a]),
                                                         np.cumsum(sizes_b[ids_b]))]
            for column, values in zip(columns, found):
                column.append(values)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, column)]), pa.int32()),
                pa.array(np.concatenate(column))) for column in columns)],
            [batch.schema.names[0], "ids_a", "ids_b", "stops_a", "stops_b"])


def align(documents: DataFrame, byte_tokenizer: str, piece_model: str,
          key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `key`, the ids of both tokenizers (`ids_a`, `ids_b`)
    and, for each group of tokens that cover the same bytes, the index after its
    last token in either (`stops_a`, `stops_b`).

    `byte_tokenizer` is the path of a byte-level BPE vocabulary, `piece_model` that
    of a sentence-piece model that starts texts with a space; the other one gets
    the same space.  All four lists are empty for null and empty texts, and where
    the sentence-piece model does not keep the text as it is.  Repeated rows stay repeated;
    other columns are left out, so none can clash."""
    spec, model = read_spec(byte_tokenizer), _read(piece_model)
    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        lambda batches: _aligned(batches, spec, model), f"`{key}` {kind}, {ALIGNED}")


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the length of each list."""
    return column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())


def linked_pairs(ids: tuple[np.ndarray, np.ndarray], stops: tuple[np.ndarray, np.ndarray],
                 of_group: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The linked pairs of each document and how often it links them.

    A pair is a number, `ids_a * width + ids_b`, below 2 ** 40; the number of the
    document, `of_group`, stands in the bits above."""
    starts = [np.append(0, stop[:-1]) for stop in stops]
    counts = [stop - start for stop, start in zip(stops, starts)]
    links = counts[0].astype(np.int64) * counts[1]
    several = np.flatnonzero((links > 1) & (links <= MANY_LINKS))
    group = np.repeat(several, links[several])
    place = np.arange(group.size) - np.repeat(
        np.cumsum(links[several]) - links[several], links[several])
    single = np.flatnonzero(links == 1)
    left = np.concatenate([starts[0][single], starts[0][group] + place // counts[1][group]])
    right = np.concatenate([starts[1][single], starts[1][group] + place % counts[1][group]])
    document = of_group[np.concatenate([single, group])].astype(np.int64) << 40
    pairs, times = np.unique(
        document + ids[0][left].astype(np.int64) * width + ids[1][right], return_counts=True)
    large = [(pairs, times)]
    for group in np.flatnonzero(links > MANY_LINKS):
        (a, n_a), (b, n_b) = (np.unique(x[start[group]:stop[group]], return_counts=True)
                              for x, start, stop in zip(ids, starts, stops))
        large.append((((int(of_group[group]) << 40) + a.astype(np.int64)[:, None] * width + b)
                      .ravel(), np.outer(n_a, n_b).ravel()))
    if len(large) == 1:
        return pairs, times
    pairs, place = np.unique(np.concatenate([x for x, _ in large]), return_inverse=True)
    total = np.zeros(pairs.size, np.int64)
    np.add.at(total, place, np.concatenate([x for _, x in large]))
    return pairs, total


def _summaries(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Of aligned documents: counts, a digest of the groups, and the linked pairs."""
    shown: list[str] = []
    for batch in batches:
        (ids_a, n_a), (ids_b, n_b), (stops_a, n_groups), (stops_b, _) = (
            _flat(batch[name]) for name in ("ids_a", "ids_b", "stops_a", "stops_b"))
        of_group = np.repeat(np.arange(len(n_a)), n_groups)
        stops = [stop + np.repeat(np.cumsum(n) - n, n_groups)
                 for stop, n in ((stops_a, n_a), (stops_b, n_b))]
        starts = [np.append(0, stop[:-1])[:stop.size] for stop in stops]
        pairs, times = (linked_pairs((ids_a, ids_b), tuple(stops), of_group, width)
                        if stops_a.size else (np.zeros(0, np.int64),) * 2)
        document = pairs >> 40
        held = np.searchsorted(document, np.arange(len(n_a) + 1)).astype(np.int32)
        links = np.append(0, np.cumsum(times))[held]
        # Tokens in written order: those of A in a group, then those of B.  Each
        # goes with the sign before it, by its place in a table of both.
        written = np.empty(ids_a.size + ids_b.size, np.int64)
        marks = np.full(written.size, _SIGNS.index(","))
        counts = [stop - start for stop, start in zip(stops, starts)]
        written[np.arange(ids_a.size) + np.repeat(starts[1], counts[0])] = ids_a
        written[np.arange(ids_b.size) + np.repeat(stops[0], counts[1])] = ids_b
        marks[starts[0] + starts[1]] = _SIGNS.index(";")
        marks[stops[0] + starts[1]] = _SIGNS.index("|")
        highest = int(written.max(initial=0))
        if (highest + 1) * len(_SIGNS) > len(shown):
            shown = [f"{sign}{i}" for i in range(2 * highest + 1) for sign in _SIGNS]
        edges = np.append(0, np.cumsum(n_a + n_b)).tolist()
        codes = (written * len(_SIGNS) + marks).tolist()
        digests = [hashlib.sha256("".join(map(shown.__getitem__, codes[start:end]))[1:].encode()).hexdigest()
                   if end > start else "" for start, end in zip(edges, edges[1:])]
        lists = [pa.ListArray.from_arrays(pa.array(held), pa.array(x))
                 for x in (pairs & (1 << 40) - 1, times.astype(np.int64))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(x.astype(np.int64)) for x in (
                n_a, n_b, n_groups, np.diff(links))), pa.array(digests, pa.string()), *lists],
            [batch.schema.names[0], "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
             "pairs", "times"])


def link_counts(summaries: DataFrame, width: int) -> DataFrame:
    """In how many documents each pair is linked: `pair`, `n`, and whether that is
    the `best` count of the pair's first token."""
    counts = (summaries.select(F.explode("pairs").alias("pair"))
              .groupBy("pair").agg(F.count("*").alias("n")))
    highest = F.max("n").over(Window.partitionBy(F.expr(f"pair div {width}")))
    return counts.select("pair", "n", (F.col("n") == highest).alias("best"))


def link_scores(summaries: DataFrame, counts: DataFrame) -> DataFrame:
    """`summaries` with `n_best`, the links whose count is their first token's
    highest, and `count_sum`, the sum of the counts of all links.

    Every task holds the counts of the most frequent pairs, `HELD_PAIRS` at most.
    Rarer ones are joined."""
    level = F.floor(F.log2("n"))
    least, total = 64, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > HELD_PAIRS:
            break
        least = row["level"]
    table = counts.where(level >= least).orderBy("pair").toArrow()
    known, n, best = (table[name].to_numpy() for name in ("pair", "n", "best"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (pairs, lengths), (times, _) = _flat(batch["pairs"]), _flat(batch["times"])
            place = np.searchsorted(known, pairs)
            place[place == known.size] = 0
            held = known[place] == pairs if known.size else np.zeros(pairs.size, bool)
            sums = [np.zeros(pairs.size, np.int64) for _ in range(2)]
            sums[0][held] = times[held] * best[place[held]]
            sums[1][held] = times[held] * n[place[held]]
            edges = np.append(0, np.cumsum(lengths))
            totals = [np.diff(np.append(0, np.cumsum(x))[edges]) for x in sums]
            rest = pa.array(np.append(0, np.cumsum(~held))[edges].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["pairs", "times"]).columns, *map(pa.array, totals),
                 *(pa.ListArray.from_arrays(rest, pa.array(x[~held])) for x in (pairs, times))],
                names)

    kept = [field for field in summaries.schema if field.name not in ("pairs", "times")]
    names = [field.name for field in kept] + ["n_best", "count_sum", "pairs", "times"]
    scored = summaries.select(*(f.name for f in kept), "pairs", "times").mapInArrow(
        run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
        + ", n_best long, count_sum long, pairs array<long>, times array<long>")
    if total <= HELD_PAIRS:
        return scored.drop("pairs", "times")
    rare = (scored.select(ROW, F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select(ROW, "link.*").withColumnRenamed("pairs", "pair")
            .join(counts.where(level < least), "pair").groupBy(ROW).agg(
                F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                F.sum(F.col("times") * F.col("n")).alias("more")))
    add = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return scored.join(rare, ROW, "left").select(
        *(f.name for f in kept), add("n_best", "more_best"), add("count_sum", "more"))


def token_links(documents: DataFrame, byte_tokenizer: str, piece_model: str,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: `n_a` and `n_b` tokens, `n_groups`, `n_links`, `n_best`,
    `count_sum` and `groups_sha256`.

    Every token of a group is linked to every token of the other tokenizer in it.
    A pair of ids counts once for each row that links it.  `groups_sha256` is the
    digest of the groups written as `a1,a2|b1;a3|b2`.  Documents without tokens, as
    `align` has them, have zeros and an empty digest."""
    spec, model = read_spec(byte_tokenizer), _read(piece_model)
    width = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    kind = documents.schema[key].dataType.simpleString()
    spark = documents.sparkSession
    path = work_dir(spark, "alignment")
    documents.select(key, text).mapInArrow(
        lambda batches: _summaries(_aligned(batches, spec, model), width),
        f"`{key}` {kind}, n_a long, n_b long, n_groups long, n_links long, "
        "groups_sha256 string, pairs array<long>, times array<long>").withColumn(
        ROW, F.monotonically_increasing_id()).write.parquet(f"{path}/documents")
    summaries = spark.read.parquet(f"{path}/documents")
    link_counts(summaries, width).write.parquet(f"{path}/pairs")
    return link_scores(summaries, spark.read.parquet(f"{path}/pairs")).select(
        key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark, data_dir: str, byte_tokenizer: str | None = None,
                      piece_model: str | None = None) -> DataFrame:
    """How the tokens of every document's whole text align."""
    return token_links(spark.read.parquet(f"{data_dir}/documents.parquet"),
                       byte_tokenizer or tokenizer_file("byte_bpe_50k.json"),
                       piece_model or tokenizer_file("piece_bpe_32k.model"))
