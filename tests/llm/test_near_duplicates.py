import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brook.llm import near_duplicates
from brook.llm.fingerprints import (alike_classes, fingerprint, likeness, signatures,
                                    with_next)
from brook.llm.near_duplicates import (links_between, near_duplicate_classes, one_of_each,
                                       possible, similarity)
from brook.llm.words import shingles

# Words and texts here are made up for the test.


def corpus():
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(5))
    rows = []
    for _ in range(60):
        base = [word() for _ in range(rnd.randrange(30, 300))]
        for _ in range(rnd.choice([1, 1, 2, 5])):
            copy = list(base)
            for _ in range(rnd.choice([0, 1, 2, 12])):
                copy[rnd.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    return rows + [None, "", "one", "one", "!!", "?", "x " * 30_000, "x " * 30_001]


def components(sets, texts, alike):
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in range(len(sets)):
        for b in range(a):
            if (texts[a] or "") == (texts[b] or "") or alike(sets[a], sets[b]) >= 0.8:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in range(len(sets))}


def test_classes_equal_those_of_all_pairs(spark):
    texts = corpus()
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, class_id int")
    sets = [np.unique(shingles(t or "", 5)) for t in texts]
    plain = lambda a, b: (n := np.intersect1d(a, b).size) / max(1, a.size + b.size - n)
    want = components(sets, texts, plain)
    assert {r[0]: r[1] for r in near_duplicate_classes(rows).collect()} == want
    kept = one_of_each(spark, rows, "")
    assert kept.columns == rows.columns
    assert {r[0] for r in kept.collect()} == set(want.values())


def test_one_row_of_each_class_is_kept(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(50)) for name in "abcd")
    rows = [(1, a), (1, a), (2, a), (2, b), (3, c), (3, c + " more"), (None, c), (None, d),
            (None, d), (None, None), (4, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in one_of_each(spark, documents, "").collect()]
    assert len(got) == 5 and {(1, a), (2, b), (None, d), (4, "")} < set(got)
    assert len(set(got) & {(3, c), (3, c + " more")}) == 1


def test_all_texts_of_a_key_are_compared(spark):
    first, second = ([f"{name}{i}" for i in range(200)] for name in "ab")
    texts = [(1, first), (1, second), (2, [*first, "more"]), (3, [*second, "more"])]
    documents = spark.createDataFrame([(key, " ".join(words)) for key, words in texts],
                                      "doc_id long, text string")
    assert {tuple(r) for r in near_duplicate_classes(documents).collect()} == {
        (1, 1), (2, 1), (3, 1)}


def test_texts_that_differ_in_repeats_alone(spark):
    rows = []
    for i in range(20):
        once = " ".join(f"t{i}w{j}" for j in range(100))
        line = " ".join(f"t{i}line{j}" for j in range(10))
        rows += [(3 * i + at, " ".join([once, *[line] * times]))
                 for at, times in enumerate((2, 20, 60))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicate_classes(documents).collect()} == {
        (i, i - i % 3) for i in range(60)}


def test_one_large_group(spark):
    base = [f"w{i}" for i in range(200)]
    rows = spark.createDataFrame([(i, " ".join(base[:i % 200] + [f"new{i}"] + base[i % 200 + 1:]))
                                  for i in range(2000)], "doc_id long, text string")
    assert near_duplicate_classes(rows).select("class_id").distinct().count() == 1


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SIZE, 100_000])
def test_a_crowd_about_as_alike_as_it_takes(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIZE", block)
    rnd = random.Random(3)
    base = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(300):
        # Each text has some of 40 changes, which are the same in every text.
        changed = set(rnd.sample(range(40), rnd.randrange(9, 13)))
        texts.append(" ".join(f"new{j // 10}" if j % 10 == 5 and j // 10 in changed else word
                              for j, word in enumerate(base)))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [np.unique(shingles(t, 5)) for t in texts]
    plain = lambda a, b: (n := np.intersect1d(a, b).size) / max(1, a.size + b.size - n)
    want = components(sets, texts, plain)
    assert 20 < len(set(want.values())) < 290
    got = {r[0]: r[1] for r in near_duplicate_classes(rows).collect()}
    # A weighted similarity can join more, so classes may only be larger.
    assert all(got[i] == got[of] for i, of in want.items())
    assert len(set(got.values())) > 1


def test_links_connect_what_all_pairs_connect():
    rnd = np.random.default_rng(1)
    sets = []
    for _ in range(80):
        elements = np.unique(rnd.integers(0, 60, rnd.integers(0, 60)).astype(np.uint64))
        sets.append((elements, rnd.integers(0, 12, elements.size)))
    sets += sets[:5]
    asking, others = sets[:30], sets[30:]
    alike = {(i, j) for i, a in enumerate(asking) for j, b in enumerate(others)
             if max(similarity(a, b)) >= 0.5}
    bound = possible(asking, others, 0.5)
    assert alike and all(bound[i, j] for i, j in alike)
    found = links_between(asking, others, list(range(30)), list(range(30, 85)), 0.5)
    assert set(found) <= alike
    groups = lambda links: nodes(links, 30, 85)
    assert groups(found) == groups(alike)


def nodes(links, start, count):
    label = list(range(count))
    for i, j in sorted(links):
        a, b = sorted((label[i], label[start + j]))
        label = [a if x == b else x for x in label]
    return label


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_classes(empty).count() == 0


def test_every_part_of_a_text_without_common_words_counts():
    rnd = random.Random(8)
    words = [f"item{rnd.randrange(10 ** 6)}" for _ in range(150)]
    own = signatures(" ".join(words))
    assert likeness(own, signatures(" ".join(words[:33]))) < 0.4
    for start in range(0, 150, 10):
        other = [*words[:start], *(f"new{i}" for i in range(10)), *words[start + 10:]]
        assert 0.6 < likeness(own, signatures(" ".join(other))) < 1
    # One more word moves all others, but changes only what is around it.
    assert likeness(own, signatures(" ".join([*words[:40], "more", *words[40:]]))) > 0.85
    assert likeness(signatures("one two three"), signatures("one two four")) < 0.8


def test_fingerprint_classes(spark):
    texts = corpus()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [signatures(t or "") for t in texts]
    want = components(sets, texts, likeness)
    assert {r[0]: r[1] for r in alike_classes(fingerprint(rows)).collect()} == want


def test_every_document_meets_the_next(spark):
    rows = [(i * 7 % 1000, f"t{i * 7 % 1000}") for i in range(1000)] + [(5000, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")

    def run(triples):
        found = [(key, text, following) for key, text, following in triples]
        yield pa.RecordBatch.from_pylist(
            [dict(zip("abc", row)) for row in found],
            pa.schema([("a", pa.int64()), ("b", pa.string()), ("c", pa.string())]))

    got = with_next(documents, run, "a long, b string, c string")
    assert max(got.groupBy(F.spark_partition_id()).count().toPandas()["count"]) < 500
    want = [(i, f"t{i}", f"t{i + 1}" if i < 999 else "") for i in range(1000)] + [(5000, "", "t0")]
    assert sorted(map(tuple, got.collect())) == want
