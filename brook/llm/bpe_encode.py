"""Exact BPE encoding in one pass over each piece, and decoding.

Merging pairs again and again takes time that grows with the square of a long
piece.  Here every prefix of the piece gets the last token of its encoding:
an automaton over the vocabulary names all tokens that end at a position, and
exactly one of them may follow the last token of the prefix before it.  Which
tokens may stand side by side depends on the two alone.  Following the stored
tokens back from the end gives the ids.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.llm.bpe import Vocabulary, read_spec, split_pieces, vocabulary
from brook.llm.rows import slices, texts, tokenizer_file

#: Pieces whose ids a worker remembers, and pairs of tokens likewise.
REMEMBERED_PIECES = 300_000
REMEMBERED_PAIRS = 1_000_000
NEVER = 1 << 60


class PrefixEncoder:
    """Encodes pieces of text; keeps the ids of the pieces it meets first."""

    def __init__(self, vocab: Vocabulary) -> None:
        self.vocab = vocab
        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.ids.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.letters = [vocab.letters[chr(b)] for b in range(256)]
        self.pairs: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.right_edge = functools.lru_cache(maxsize=None)(
            lambda token: self._edge(token, 1))
        self.left_edge = functools.lru_cache(maxsize=None)(
            lambda token: self._edge(token, 0))

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols that stand at one side of a token while it is built,
        each with the rank of the merge that swallows it."""
        edge, until = [(token, NEVER)], NEVER
        while token in self.vocab.parts:
            *halves, until = self.vocab.parts[token]
            token = halves[side]
            edge.append((token, until))
        return edge

    def may_follow(self, left: int, right: int) -> bool:
        """Whether both tokens survive next to each other: no merge across
        their border comes before the merges inside them.  Of equal ranks the
        leftmost goes first."""
        merges, right_side = self.vocab.merges, self.left_edge(right)
        for a, a_until in self.right_edge(left):
            for b, b_until in right_side:
                merge = merges.get((a, b))
                if merge and merge[0] < a_until and merge[0] <= b_until:
                    return False
        return True

    def piece_ids(self, piece: str) -> list[int]:
        shown = "".join([self.letters[b] for b in piece.encode("utf-8", "replace")])
        whole = self.vocab.ids.get(shown)
        if whole is not None:
            return [whole]
        pairs = self.pairs
        last, lengths = [-1] * (len(shown) + 1), [0] * (len(shown) + 1)
        for end, (length, token) in self.automaton.iter(shown):
            end += 1
            if last[end] >= 0:
                continue
            if end > length:
                before = last[end - length]
                if before < 0:
                    continue
                fits = pairs.get(pair := before << 32 | token)
                if fits is None:
                    fits = self.may_follow(before, token)
                    if len(pairs) < REMEMBERED_PAIRS:
                        pairs[pair] = fits
                if not fits:
                    continue
            last[end], lengths[end] = token, length
        ids, at = [], len(shown)
        while at:
            ids.append(last[at])
            at -= lengths[at]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        out, known = [], self.pieces
        for section in self.vocab.sections(text):
            if isinstance(section, int):
                out.append(np.int32(section).tobytes())
                continue
            for piece in split_pieces(section):
                ids = known.get(piece)
                if ids is None:
                    ids = np.array(self.piece_ids(piece), np.int32).tobytes()
                    if len(known) < REMEMBERED_PIECES and len(piece) < 64:
                        known[piece] = ids
                out.append(ids)
        return b"".join(out)


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> PrefixEncoder:
    return PrefixEncoder(vocabulary(spec))


def encode(documents: DataFrame, tokenizer: str, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """One row per document: `key` and `ids`, the whole text in tokens.

    Special tokens written out in a text become their ids.  Null and empty
    texts have no ids; repeated rows stay repeated; other columns are left out,
    so none can clash.  `tokenizer` is the path of a vocabulary file.
    """
    spec = read_spec(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(spec).encode
        for batch in slices(batches):
            ids = [encode_text(value) for value in texts(batch)]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
            values = np.frombuffer(b"".join(ids), np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                pa.array(offsets.astype(np.int32)), pa.array(values))], [key, "ids"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text)).mapInArrow(
        run, f"`{key}` {kind}, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """`key`, `ids` and `decoded`, the text that the ids stand for.  Bytes that
    are not UTF-8 become replacement characters; null ids count as none."""
    spec = read_spec(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = vocabulary(spec).bytes_of.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                decoded = [b"".join(map(bytes_of, ids.values.to_numpy().tolist()
                                        if ids.is_valid else []))
                           .decode("utf-8", "replace") for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(decoded, pa.string())],
                    [key, "ids", "decoded"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "ids").mapInArrow(
        run, f"`{key}` {kind}, ids array<int>, decoded string")


def token_ids(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decode(encode(documents, tokenizer), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)
        .alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
