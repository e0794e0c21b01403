"""Alignment of two tokenizers against a plain count of all token pairs."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from brook.llm import token_alignment
from brook.llm.rows import tokenizer_file
from brook.llm.token_alignment import shared_stops

# All texts here are made up for the test.


@pytest.fixture(scope="module")
def paths():
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plain_groups(ends_a, ends_b):
    shared = sorted(set(ends_a) & set(ends_b))
    return [ends_a.index(end) + 1 for end in shared], [ends_b.index(end) + 1 for end in shared]


def test_groups_end_where_both_lists_end():
    rnd = random.Random(4)
    for _ in range(3000):
        size, apart = rnd.randrange(1, 80), rnd.choice([0.02, 0.3, 0.9])
        ends_a, ends_b = ([i for i in range(1, size) if rnd.random() > apart] + [size]
                          for _ in range(2))
        got = shared_stops(np.array(ends_a), np.array(ends_b))
        assert tuple(x.tolist() for x in got) == plain_groups(ends_a, ends_b)


def texts():
    rnd = random.Random(9)
    letters = list(" \n'tsrevlldm09²½aaébß日_-=!\t") + [" the", " house", "tion", "<s>", "<0x0A>"]
    return [None, "", " ", "▁x", "a b ▁", "the house of the house", "the house of the house",
            "x" + "=" * 3001, "-" * 2999 + "é", " " * 12_000 + "x", "<|endoftext|> and </s>",
            "日本語 テスト 😀😀 \x00"] + [
        "".join(rnd.choice(letters) for _ in range(rnd.randrange(1, 60))) for _ in range(150)]


def expected(texts, paths):
    import sentencepiece
    import tokenizers
    a = tokenizers.Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    letters = token_alignment.vocabulary(token_alignment.read_spec(paths[0])).bytes_of
    piece = lambda i: (bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                       else b.id_to_piece(i).replace("▁", " ").encode())
    found, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a, ids_b = a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")
        pieces = [letters[i] for i in ids_a], [piece(i) for i in ids_b]
        groups = []
        if text and b"".join(pieces[0]) == whole == b"".join(pieces[1]):
            ends = []
            for side in pieces:
                at = 0
                ends.append([at := at + len(x) for x in side])
            i = j = 0
            for x, y in zip(*plain_groups(*ends)):
                groups.append((ids_a[i:x], ids_b[j:y]))
                i, j = x, y
        links = Counter()
        for left, right in groups:
            for (x, n), (y, m) in ((p, q) for p in Counter(left).items()
                                   for q in Counter(right).items()):
                links[x, y] += n * m
        counts.update(links.keys())
        found.append((groups, links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for groups, links in found:
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups),
               sum(links.values()), sum(n for p, n in links.items() if counts[p] == best[p[0]]),
               sum(n * counts[p] for p, n in links.items()),
               hashlib.sha256(shown.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("held", [500_000, 40, 0])
def test_links_and_counts(spark, paths, monkeypatch, held):
    monkeypatch.setattr(token_alignment, "HELD_PAIRS", held)
    rows = texts()
    # A column of the name of a result does no harm; a row may lack its id.
    documents = spark.createDataFrame(
        [(i or None, t, "clash") for i, t in enumerate(rows)], "doc_id long, text string, pairs string")
    got = {r[0] or 0: tuple(r[1:]) for r in token_alignment.token_links(documents, *paths).collect()}
    assert got == dict(enumerate(expected(rows, paths)))


def test_no_rows(spark, paths):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align(empty, *paths).count() == 0
    assert token_alignment.token_links(empty, *paths).count() == 0
