"""Results against slow and plain calculations, and the whole pipeline on small rows."""

import hashlib
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from brook.llm import bpe_encode, document_quality, fingerprints, mixing
from brook.llm.rows import tokenizer_file


def test_edited_texts_and_their_likeness(spark, scratch):
    rnd = random.Random(4)
    words = "the river and a stone of old light in this garden with small birds on it".split()
    write = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    rows = [(i * 3, write(rnd.randrange(1, 200))) for i in range(40)]
    rows += [(200, None), (201, ""), (202, "x"), (203, "é𝄞" * 31), (204, rows[3][1]), (205, write(20_000))]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(
        f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(spark, scratch).collect()}
    assert len(got) == len(rows)
    signs = lambda text: set(fingerprints.signatures(text).tolist())
    alike = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for (key, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following, row = text or "", following or "", got[key]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert set(fingerprints.read(row["fingerprint"]).tolist()) == signs(text)
        assert set(fingerprints.read(row["edited_fingerprint"]).tolist()) == signs(edited)
        assert row["near_edited"] == pytest.approx(alike(signs(text), signs(edited)))
        assert row["near_next"] == pytest.approx(alike(signs(text), signs(following)))
    assert got[204]["fingerprint"] == got[rows[3][0]]["fingerprint"]


def test_quality_sums_every_pair_of_features():
    texts = ["Plain words stand here.", "OTHER!! OTHER!! words", "", "one two three four five"] * 4
    described = [document_quality.describe(text) for text in texts]
    model = document_quality.fit(described, np.array([1, 0, 0, 1] * 4, float))
    for text, (words, about) in zip(texts[:4], described):
        columns, values = model.features(words, about)
        logit = model.bias + sum(model.weights[c] * x for c, x in zip(columns, values))
        for i, j in itertools.combinations(range(len(columns)), 2):
            logit += model.vectors[columns[i]] @ model.vectors[columns[j]] * values[i] * values[j]
        assert model.score(text) == pytest.approx(1 / (1 + math.exp(-logit)))


def test_copies_follow_the_tilted_rates(spark):
    # One source shrinks, and the other is taken twice as a whole.
    sizes = {"a": [1, 4, 9, 30, 80], "b": [2, 5, 40]}
    count = {"a": 60, "b": 25}
    rows = [(i, source, "w " * size) for source in sizes for size in sizes[source]
            for i in range(count[source])]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string"),
                     weights=(1, 3), share=0.9).collect()
    for source, own in sizes.items():
        target = next(r["target"] for r in got if r["source"] == source)
        total = lambda slope: sum(count[source] * s * min(2, math.exp(slope * s)) for s in own)
        if target >= total(math.inf) - 1e-6:
            slope = math.inf
        else:
            low, high = -10.0, 10.0
            for _ in range(200):
                slope = (low + high) / 2
                low, high = (slope, high) if total(slope) < target else (low, slope)
        copies = Counter()
        for r in got:
            if r["source"] == source:
                copies[r["size"]] += r["copies"]
        for size in own:
            assert abs(copies[size] - count[source] * min(2, math.exp(min(slope * size, 9)))) < 1.01


def test_pipeline_keeps_clean_texts_once_or_twice(spark, scratch):
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(rnd.randrange(2, 8)))
    good = [" ".join(word() for _ in range(80)).capitalize() + "." for _ in range(300)]
    poor = [" ".join([word()] * 40 + [word() + "!!" for _ in range(40)]).upper() for _ in range(300)]
    labels = [(i, int(i < 300)) for i in range(600)]
    # Copies, exact and near, and rows without an id.
    more = [good[0]] * 20 + [good[1] + " end"] * 3
    rows = [(i, "s", text) for i, text in enumerate(good + poor + more)] + [
        (None, "s", good[2]), (None, "s", None)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    encoded = corpus_pipeline.run(spark, scratch)
    decoded = Counter(r["decoded"] for r in bpe_encode.decode(
        encoded, tokenizer_file("byte_bpe_50k.json")).collect())
    decoded.pop("", None)
    assert set(decoded) <= set(good) and len(decoded) >= 290
    assert set(decoded.values()) <= {1, 2}
    assert {good[0], good[1], good[2]} <= set(decoded)
