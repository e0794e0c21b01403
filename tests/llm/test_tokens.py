"""Encoding, decoding and counting against the tokenizers library."""

import random

import pytest

from brook.llm import bpe_encode, token_counts
from brook.llm.rows import tokenizer_file


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


def odd_texts():
    rnd = random.Random(3)
    letters = list(" \n'tsrevlldm09²½Ⅷaaébß日_-!\t \x85　\x1c")
    return [None, "", "a" * 5000, "É" * 900, "<|endoftext|>x <|endoftext|>",
            "  two  spaces \n\n", "日本語 テスト 😀😀"] + [
        "".join(rnd.choice(letters) for _ in range(rnd.randrange(60))) for _ in range(500)]


def test_ids_counts_and_round_trip(spark, path):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(path)
    texts = odd_texts()
    # A column of the name of a result does no harm.
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string")
    want = {i: library.encode(t or "", add_special_tokens=False).ids
            for i, t in enumerate(texts)}
    decoded = bpe_encode.decode(bpe_encode.encode(rows, path), path).collect()
    assert {r["doc_id"]: r["ids"] for r in decoded} == want
    assert {r["doc_id"]: r["decoded"] for r in decoded} == {
        i: library.decode(ids, skip_special_tokens=False) for i, ids in want.items()}
    counts = token_counts.count_tokens(rows, path).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in counts} == {
        i: len(ids) for i, ids in want.items()}
    assert all(r["n_bytes"] == len((texts[r["doc_id"]] or "").encode()) for r in counts)


def test_no_rows(spark, path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe_encode.encode(empty, path).count() == 0
    assert token_counts.count_tokens(empty, path).count() == 0
