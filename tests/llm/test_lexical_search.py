"""Ranked search against scores of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from brook.llm import lexical_search
from brook.llm.lexical_search import BallTree

# All texts here are made up for the test.

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    small = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    return [word.translate(small) for word in TERM.findall(text or "")]


def expected(documents, items, k):
    held = [(name, Counter(terms(text))) for name, text, *_ in documents]
    held = [(name, counts) for name, counts in held if counts]
    total, length = len(held), sum(sum(counts.values()) for _, counts in held)
    frequency = Counter(term for _, counts in held for term in counts)
    for item, text in items:
        scores = []
        for name, counts in held:
            m = 100 - 25 + 25 * sum(counts.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in terms(text) if t in counts)
            if score > 0 and name is not None:
                scores.append((-score, name))
        for rank, (score, name) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, name, -score


@pytest.mark.parametrize("tree, leaf, query_bytes", [(8192, 64, 150_000), (150, 4, 4_000)])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, tree, leaf, query_bytes):
    for name, value in (("TREE_SIZE", tree), ("LEAF_SIZE", leaf), ("QUERY_BYTES", query_bytes)):
        monkeypatch.setattr(lexical_search, name, value)
    rnd = random.Random(6)
    words = [f"w{i}" for i in range(120)] + ["É", "é", "The", "日本", "x1"]
    text = lambda n: rnd.choice([" ", "_", ", "]).join(
        words[int(rnd.paretovariate(0.6)) % len(words)] for _ in range(n))
    documents = [(i, text(rnd.randrange(1, 90)), "clash") for i in range(900)]
    documents += [(2000 + i, documents[5][1], "") for i in range(60)]
    documents += [(3000, None, ""), (3001, "", ""), (3002, "-- !", ""), (3003, "w1 " * 40_000, ""),
                  (None, documents[7][1], ""), (8, documents[8][1], ""), (8, documents[8][1], "")]
    items = [(i, text(rnd.randrange(1, 30))) for i in range(25)] + [
        (100, None), (101, "zzz"), (102, "w3 W3 w3"), (103, documents[5][1])]
    rows = spark.createDataFrame(documents, "doc_id long, text string, score string").repartition(5)
    asked = spark.createDataFrame(items + [(None, "w1"), (102, "w3 W3 w3"), (102, "x")],
                                  "item_id long, text string")
    got = sorted(map(tuple, lexical_search.rank_documents(rows, asked).collect()))
    assert got == list(expected(documents, items, 20))


def test_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(documents, items).count() == 0
    full = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert lexical_search.rank_documents(full, items.limit(0)).count() == 0


def test_bounds_hold_and_prune():
    random_ = np.random.default_rng(3)
    # Rows of eight topics, each with terms of its own.
    lengths = random_.integers(1, 9, 1000)
    topic = np.repeat(random_.integers(0, 8, 1000), lengths)
    term = topic * 40 + random_.integers(0, 40, topic.size)
    value = random_.integers(1, 10 ** 6, term.size)
    tree = BallTree(lengths, term, value, 320)
    row = np.repeat(np.arange(1000), lengths)
    dense = np.zeros((1000, 320))
    np.add.at(dense, (row, term), value)
    query = np.zeros((1, 320), np.int64)
    query[0, 40:60] = random_.integers(0, 9000, 20)
    bounds, scores = tree.bounds(query)[0], dense @ query[0]
    for leaf in range(tree.first_leaf + 1):
        held = tree.rows[slice(*tree.leaf_starts[leaf:leaf + 2])]
        node = tree.first_leaf + leaf
        while True:
            assert (scores[held] <= bounds[node]).all()
            if not node:
                break
            node = (node - 1) // 2
    best = np.sort(scores)[-20]
    assert (bounds[tree.first_leaf:] < best).mean() > 0.5
