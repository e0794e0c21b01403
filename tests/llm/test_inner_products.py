"""Highest inner products against all products."""

import math
import random

import pytest

from brook.llm import inner_products

NAN, INF = float("nan"), float("inf")


def expected(rows, asked, k):
    whole = {}
    for name, vector, *_ in rows:
        if name is not None and vector is not None and all(
                x is not None and math.isfinite(x) for x in vector):
            vector = [math.floor(1024 * x) for x in vector]
            whole[name] = min(whole.get(name, vector), vector)
    for query in sorted(set(asked) & set(whole)):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], vector)), name)
                        for name, vector in whole.items() if name != query)
        for rank, (score, name) in enumerate(scores[:k], 1):
            yield query, rank, name, -score


@pytest.mark.parametrize("components", [1_500_000, 700])
def test_all_products(spark, monkeypatch, components):
    monkeypatch.setattr(inner_products, "BLOCK_COMPONENTS", components)
    rnd = random.Random(2)
    rows = [(i, [rnd.choice([0.0, 0.0, rnd.gauss(0, 1), 0.5]) for _ in range(12)], "clash")
            for i in range(300)]
    common = [0.25] * 12
    rows += [(i, common, "clash") for i in range(300, 420)]
    rows += [(500, None, ""), (501, [], ""), (502, [0.0] * 12, ""), (503, [NAN] * 12, ""),
             (504, [None, 1.0], ""), (505, [INF], ""), (506, [1.0, -2.0], ""), (None, common, ""),
             (300, common, ""), (310, [9.0] * 12, ""), (-7, [-0.0001] * 12, "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    asked = [*range(0, 420, 20), 500, 501, 502, 506]
    got = inner_products.highest_products(vectors, vectors.where(vectors.vec_id.isin(asked)), k=7)
    assert sorted(map(tuple, got.collect())) == list(expected(rows, asked, 7))


def test_few_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0]), (1, [-1.0]), (2, [0.5])], schema)
    got = inner_products.highest_products(few, few.where("vec_id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, 512 * 1024), (0, 2, 1, -1024 * 1024)]
    none = few.limit(0)
    assert inner_products.highest_products(none, none).count() == 0
    assert inner_products.highest_products(few, none).count() == 0
