"""Quality, mixing, archives and vector search on small and odd rows."""

import io
import random
from collections import Counter

import numpy as np
import pytest

from brook.llm import document_quality, mixing, nearest, warc


def test_quality_on_held_out_rows(spark):
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(rnd.randrange(2, 8)))
    good = lambda: " ".join(word() for _ in range(80)).capitalize() + "."
    poor = lambda: " ".join([word()] * 40 + [word() + "!!" for _ in range(40)]).upper()
    rows = [(i, good() if i % 3 else poor()) for i in range(600)]
    documents = spark.createDataFrame(rows + [(9000, None), (9001, ""), (9002, "a" * 300_000)],
                                      "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (7, None)],
                                   "doc_id long, quality int")
    got = {r[0]: r[1] for r in document_quality.score(
        documents, document_quality.train(documents, labels)).collect()}
    assert len(got) == 603 and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)]
    assert np.mean(right) > 0.95


def test_quality_without_labels(spark):
    documents = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = document_quality.train(documents, labels)
    assert document_quality.score(documents, model).first()["score"] == pytest.approx(0.5)


def test_targets_stop_at_the_cap():
    assert mixing.capped_targets([100, 100, 1000], [3, 1, 2], 1800) == pytest.approx(
        [200, 200, 1400])
    assert mixing.capped_targets([0, 10], [1, 1], 15) == pytest.approx([0, 15])


def test_mix_meets_targets_and_is_stable(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice(["a", "b", "b", "b", None]), "w " * int(rnd.paretovariate(1) * 20))
            for i in range(2000)] + [(5000, "c", None), (5001, "c", ""), (5001, "c", "")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix(documents).collect()
    assert len(got) == len(rows)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r["source"] == source]
        taken = sum(r["size"] * r["copies"] for r in own)
        assert abs(taken - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1
        assert all(0 <= r["copies"] <= 2 for r in own)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(documents.repartition(3)).collect()))
    assert mixing.mix(documents.limit(0)).count() == 0


def test_rows_without_a_key_or_with_a_common_one_are_mixed_one_by_one(spark):
    keys = [None] * 40 + [7] * 40 + list(range(100, 140))
    rows = [(key, "a", f"t{i} " * (5 + i % 9)) for i, key in enumerate(keys)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = Counter(map(tuple, mixing.repeated(spark, documents, "").collect()))
    assert set(got) <= set(rows) and max(got.values()) <= 2
    words = lambda row: len(row[2].split())
    taken = sum(words(row) * n for row, n in got.items())
    assert abs(taken - 1.5 * sum(map(words, rows))) <= 13
    again = mixing.repeated(spark, documents.repartition(3), "").collect()
    assert Counter(map(tuple, again)) == got


def test_archives_round_trip(spark, scratch):
    long = "<p>é</p>WARC/1.0\r\n\r\n" * 100
    rows = [(1, "http://a.example/x", long), (2, "http://b.example\r\nX: y", long), (3, None, None),
            (4, "http://a.example/", "short"), (5, "u", "short"), (-6, "u", "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc")
    got = {int(r["capture"].split(":")[2]): r for r in warc.captures(
        warc.read_records(spark, f"{scratch}/warc")).collect()}
    assert len(got) == 6
    assert got[1]["response"]["record_type"] == "revisit"
    assert got[1]["response"]["refers_to"] == got[2]["response"]["record_id"]
    assert got[1]["response"]["payload_bytes"] == len(long.encode())
    for page, _, html in rows[1:]:
        assert got[page]["payload"].decode() == (html or "")
        assert got[page]["request"] and got[page]["metadata"]


def test_every_row_is_archived(spark, scratch):
    long, short = "<p>again</p>" * 200, "<p>short</p>"
    rows = ([(None, "u", long)] * 3 + [(4, "u", long), (4, "u", long), (4, "v", short), (None, None, None),
            (5, "u", short), (5, "u", short), (3, "u", long), (None, "w", short * 300), (None, "w", short * 300)])
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        f"{scratch}/pages.parquet")
    got = warc.archived_pages(spark, scratch).collect()
    n, m = len(long), len(short)
    kinds = Counter((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in got)
    assert kinds == Counter([(None, n, "revisit", 4)] * 3 + [
        (4, n, "response", None), (4, n, "revisit", 4), (3, n, "revisit", 4), (4, m, "response", None),
        (None, 0, "response", None), (5, m, "response", None), (5, m, "response", None),
        (None, 300 * m, "response", None), (None, 300 * m, "revisit", None)])
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(empty, f"{scratch}/none")
    assert warc.captures(warc.read_records(spark, f"{scratch}/none")).count() == 0


def test_records_with_other_digests():
    record = (b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <a>\r\n"
              b"WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n"
              b"Content-Length: 40\r\n\r\nHTTP/1.1 200 OK\r\nContent-Length: 12\r\n\r\n\r\n\r\n\r\n")
    only, = warc.parse(io.BytesIO(record))
    assert only["payload_bytes"] == 12
    assert only["payload_digest"] == "da39a3ee5e6b4b0d3255bfef95601890afd80709"


def test_nearest_vectors(spark):
    random_ = np.random.default_rng(0)
    matrix = random_.normal(size=(600, 24))
    matrix[100:200] = matrix[100]  # one common vector
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 24), (1003, [float("nan")] * 24),
           (1004, [None] * 24), (1005, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect()
    hits = 0
    for query in range(0, 600, 20):
        distance = np.sqrt(((matrix - matrix[query]) ** 2).sum(1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(600), distance))[:10].tolist()
        own = sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        if query == 100:
            assert [r["vec_id"] for r in own] == want
        hits += len(set(want) & {r["vec_id"] for r in own})
    assert hits >= 0.9 * 300
    few = nearest.nearest(vectors.where("vec_id < 5"), vectors.where("vec_id = 0"))
    assert few.count() == 4


def test_repeated_vectors_count_once(spark):
    rows = [(1, [1.0, 2.0])] * 12 + [(i, [1.0, 2.0]) for i in range(2, 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest(vectors, vectors.where("vec_id = 5"), k=6).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [1, 2, 3, 4, 6, 7]
