"""Token counts by merging the symbols of many pieces at once.

The pieces of a batch lie end to end in one array of symbols.  In each round
every piece applies its own lowest-ranked pair, all pieces at the same time;
pieces without a pair left drop out.  What survives is the token count.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.llm.bpe import Vocabulary, read_spec, split_pieces, vocabulary
from brook.llm.rows import slices, texts, tokenizer_file

#: Pieces whose count a worker remembers.
REMEMBERED_PIECES = 500_000
NO_PAIR = np.iinfo(np.int32).max


class RankMerger:
    def __init__(self, vocab: Vocabulary) -> None:
        self.vocab = vocab
        self.byte_symbols = np.array(vocab.byte_ids, np.int64)
        keys = np.array([a << 32 | b for a, b in vocab.merges], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        ranked = np.array(list(vocab.merges.values()), np.int64)[order]
        self.ranks, self.merged = ranked[:, 0].astype(np.int32), ranked[:, 1]
        self.counts: dict[str, int] = {}

    def count_pieces(self, pieces: list[bytes]) -> np.ndarray:
        """Tokens of each piece; no piece is empty."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts, owners = lengths.copy(), np.arange(len(pieces))
        symbols = self.byte_symbols[np.frombuffer(b"".join(pieces), np.uint8)]
        while symbols.size:
            starts = np.cumsum(lengths) - lengths
            pairs = symbols[:-1] << 32 | symbols[1:]
            found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            rank = np.full(symbols.size, NO_PAIR, np.int32)
            rank[:-1] = np.where(self.keys[found] == pairs, self.ranks[found], NO_PAIR)
            rank[starts[1:] - 1] = NO_PAIR
            lowest = np.minimum.reduceat(rank, starts)
            at = np.flatnonzero((rank == np.repeat(lowest, lengths))
                                & (rank != NO_PAIR))
            # A symbol repeated in a row gives pairs that overlap; from the
            # left, every other one of such a run is merged.
            new_run = np.diff(at, prepend=-2) != 1
            place = np.arange(at.size)
            at = at[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            symbols[at] = self.merged[found[at]]
            piece = np.repeat(np.arange(lengths.size), lengths)
            gone = np.bincount(piece[at], minlength=lengths.size)
            active = lowest != NO_PAIR
            keep = active[piece]
            keep[at + 1] = False
            counts[owners] -= gone
            symbols = symbols[keep]
            lengths, owners = (lengths - gone)[active], owners[active]
        return counts

    def count_texts(self, values: list[str]) -> list[int]:
        known, totals, split = self.counts, [], []
        for value in values:
            sections = list(self.vocab.sections(value))
            totals.append(sum(isinstance(x, int) for x in sections))
            split.append([piece for section in sections if isinstance(section, str)
                          for piece in split_pieces(section)])
        new = list({piece for pieces in split for piece in pieces
                    if piece not in known})
        if new:
            fresh = dict(zip(new, self.count_pieces(
                [piece.encode("utf-8", "replace") for piece in new]).tolist()))
            if len(known) + len(fresh) > REMEMBERED_PIECES:
                room = max(0, REMEMBERED_PIECES - len(known))
                known.update(list(fresh.items())[:room])
                return [total + sum(known.get(p) or fresh[p] for p in pieces)
                        for total, pieces in zip(totals, split)]
            known.update(fresh)
        return [total + sum(map(known.__getitem__, pieces))
                for total, pieces in zip(totals, split)]


@functools.lru_cache(maxsize=2)
def merger(spec: str) -> RankMerger:
    return RankMerger(vocabulary(spec))


def count_tokens(documents: DataFrame, tokenizer: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document: `key`, `n_bytes` (UTF-8) and `n_tokens` of the
    whole text.

    A special token written out in a text is one token.  Null and empty texts
    have none; repeated rows stay repeated; other columns are left out.
    """
    spec = read_spec(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = merger(spec).count_texts
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2),
                 pa.array(count(texts(batch)), pa.int64())],
                [key, "n_bytes", "n_tokens"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(
        F.col(key), F.col(text),
        F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
        .alias("n_bytes")).mapInArrow(run, f"`{key}` {kind}, n_bytes long, n_tokens long")


def document_tokens(spark, data_dir: str, tokenizer: str | None = None,
                    limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of `limit`."""
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(documents, tokenizer).withColumn(
        "over_limit", F.col("n_tokens") > limit)
