import numpy as np
from pyspark.sql import functions as F

from brook.llm.resharding import cheapest_flow, flow_between, reshard


def test_flow_moves_the_fewest_bytes():
    random = np.random.default_rng(1)
    for _ in range(200):
        old, new = random.integers(1, 12, 2)
        sizes = random.integers(0, 1000, old)
        edges = np.sort(random.integers(0, sizes.sum() + 1, new - 1))
        room = np.diff([0, *edges, sizes.sum()])
        flow = cheapest_flow(sizes, room)
        assert (flow >= 0).all()
        assert (flow.sum(1) == sizes).all() and (flow.sum(0) == room).all()
        stays = sum(min(a, b) for a, b in zip(sizes, room))
        assert np.trace(flow) == stays


def test_many_old_shards_move_as_few_bytes():
    random = np.random.default_rng(2)
    sizes = random.integers(0, 1000, 100_000)
    total = int(sizes.sum())
    room = [total * (i + 1) // 16 - total * i // 16 for i in range(16)]
    flow = flow_between(sizes.tolist(), room)
    assert (flow >= 0).all() and (flow.sum(1) == sizes).all() and (flow.sum(0) == room).all()
    assert np.trace(flow[:16]) == sum(min(a, b) for a, b in zip(sizes, room))
    few = flow_between(sizes[:5].tolist(), [int(sizes[:5].sum()), 0, 0, 0, 0, 0, 0])
    assert (few.sum(1) == sizes[:5]).all()


def test_rows_without_an_id_or_with_a_common_one_are_moved_once(spark, scratch):
    rows = [(None if i % 5 < 3 else 7, f"text {i}", "clash") for i in range(1000)]
    source = f"{scratch}/source"
    (spark.createDataFrame(rows, "doc_id long, text string, _size string").repartition(4)
     .write.parquet(source))
    moved = reshard(spark.read.parquet(source), f"{scratch}/moved", shards=7)
    assert sorted(r["text"] for r in moved.collect()) == sorted(text for _, text, _ in rows)
    none = f"{scratch}/none"
    spark.read.parquet(source).limit(0).write.parquet(none)
    assert reshard(spark.read.parquet(none), f"{scratch}/moved_none").count() == 0


def test_rows_survive_and_shards_are_even(spark, scratch):
    rows = [(i, None if i % 50 == 0 else "x" * (i % 37), "old") for i in range(3000)]
    rows += [(5, "again", "old")]
    source = f"{scratch}/source"
    (spark.createDataFrame(rows, "doc_id long, text string, shard string")
     .repartition(5).write.parquet(source))
    moved = reshard(spark.read.parquet(source), f"{scratch}/moved", shards=7)
    got = moved.select("doc_id", "text").collect()
    assert sorted(map(str, got)) == sorted(str(r) for r in spark.read.parquet(source)
                                           .select("doc_id", "text").collect())
    sizes = [r[1] for r in moved.groupBy("shard").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)).collect()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) < 4 * 37


def test_shards_that_fit_are_not_rewritten(spark, scratch):
    source = f"{scratch}/source"
    (spark.createDataFrame([(i, "abc") for i in range(40)], "doc_id long, text string")
     .repartitionByRange(4, "doc_id").write.parquet(source))
    documents = spark.read.parquet(source)
    counts = documents.groupBy(F.input_file_name()).count().select("count").collect()
    if len({r[0] for r in counts}) == 1:
        assert reshard(documents, f"{scratch}/moved", shards=4).count() == 40
        assert not __import__("os").path.exists(f"{scratch}/moved")
