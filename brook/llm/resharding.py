"""Moving a corpus to another number of shards with as few bytes as possible.

The shards that exist and the room in the new ones form a flow problem: bytes
that stay in the shard of the same number cost nothing, others cost one each.
The cheapest flow says how many bytes go from where to where.  Each transfer
takes a block of documents that follow each other in their file, so a few numbers
describe the whole move, and only shards that lose or gain rows are written.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.operators.ranges import in_ranges, running_sum
from brook.session import materialize, work_dir

SHARDS = 16
#: Text bytes that one task writes.
PIECE_BYTES = 128 << 20


def cheapest_flow(sizes: Sequence[int], room: Sequence[int]) -> np.ndarray:
    """Bytes from each old shard (row) to each new one (column).  The sums of
    `sizes` and `room` are equal.

    Sends bytes along a cheapest way as long as any are left.  A way may lead
    back over a transfer, which then shrinks.
    """
    left, free = np.array(sizes, np.int64), np.array(room, np.int64)
    flow = np.zeros((left.size, free.size), np.int64)
    cost = 1.0 - np.eye(left.size, free.size)
    while left.any():
        at_old, at_new = np.where(left > 0, 0.0, np.inf), np.full(free.size, np.inf)
        back, came = np.full(left.size, -1), np.full(free.size, -1)
        while True:
            ways = at_old[:, None] + cost
            nearer = ways.min(0) < at_new
            came[nearer] = ways.argmin(0)[nearer]
            at_new = np.minimum(at_new, ways.min(0))
            returns = np.where(flow > 0, at_new - cost, np.inf)
            better = returns.min(1) < at_old
            if not better.any():
                break
            back[better] = returns.argmin(1)[better]
            at_old = np.minimum(at_old, returns.min(1))
        new = int(np.where(free > 0, at_new, np.inf).argmin())
        path, end = [], new
        while True:
            old = int(came[end])
            path.append((old, end))
            if back[old] < 0:
                break
            end = int(back[old])
            path.append((old, end))
        amount = min(left[old], free[new], *(flow[p] for p in path[1::2]))
        for i, step in enumerate(path):
            flow[step] += -amount if i % 2 else amount
        left[old] -= amount
        free[new] -= amount
    return flow


def flow_between(sizes: Sequence[int], room: Sequence[int]) -> np.ndarray:
    """As `cheapest_flow`, for any number of old shards.

    Those without a new shard of their number cost the same wherever they go.  They
    are one shard to the search, and what that one sends is dealt to them in order."""
    extra = np.array(sizes[len(room):], np.int64)
    flow = cheapest_flow([*sizes[:len(room)], extra.sum()], room)
    ends, new_ends = np.cumsum(extra), np.cumsum(flow[-1])
    shared = (np.minimum(ends[:, None], new_ends)
              - np.maximum((ends - extra)[:, None], new_ends - flow[-1]))
    return np.concatenate([flow[:-1], np.maximum(shared, 0)])


def reshard(documents: DataFrame, path: str, shards: int = SHARDS,
            text: str = "text") -> DataFrame:
    """The documents with their new `shard`, from 0 on, of about equal bytes.

    The files that `documents` is read from are the old shards, in order of
    their names.  Shards that change are written below `path`, which must not
    exist; the others are read where they are.  A document counts the bytes of
    its text plus one, a null text none.  Rows are told apart by their place in
    their file, so that those without an id, or with a common one, are moved like
    all others.  A column named `shard` is replaced.  The driver holds one figure for
    each file.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    columns = [c for c in documents.columns if c != "shard"]
    named = documents.select(*columns, F.col("_metadata.file_path").alias("_file"),
                             F.col("_metadata.row_index").alias("_at"))
    sizes = dict(sorted(named.groupBy("_file").agg(F.sum(size)).collect()))
    total = sum(sizes.values())
    room = [total * (i + 1) // shards - total * i // shards for i in range(shards)]
    flow = flow_between(list(sizes.values()), room)

    # Each old shard is cut, in order of its rows, into what stays and what goes.
    files = spark.createDataFrame([(f, i) for i, f in enumerate(sizes)], "_file string, _old int")
    old = named.join(F.broadcast(files), "_file").drop("_file")
    blocks, changed = [], set()
    for i, row in enumerate(flow.tolist()):
        start = 0
        for new in sorted(np.flatnonzero(row).tolist(), key=lambda new: (new != i, new)):
            blocks.append((i, start, start + row[new], new))
            start += row[new]
            changed |= {i, new} if new != i else set()
    cuts = spark.createDataFrame(blocks, "_old int, _start long, _end long, shard int")
    placed = running_sum(in_ranges(old.select("_old", "_at", size.alias("_size")), ["_old", "_at"]),
                         ["_old"], ["_at"], F.col("_size"), "_upto")
    middle = F.col("_upto") - F.ceil(F.col("_size") / 2)
    border = materialize(
        placed.join(F.broadcast(cuts), "_old")
        .where((middle >= F.col("_start")) & (middle < F.col("_end")))
        .groupBy("_old", "shard").agg(F.min("_at").alias("_from"), F.max("_at").alias("_to")))
    moved = (old.join(F.broadcast(border), "_old")
             .where(F.col("_at").between(F.col("_from"), F.col("_to"))))
    if not changed:
        return moved.select(*columns, "shard")
    # Several tasks write a shard, so that none needs to fit into one.
    pieces = 1 + total // (shards * PIECE_BYTES)
    piece = F.pmod(F.xxhash64("_old", "_at"), F.lit(pieces))
    (moved.where(F.col("shard").isin(sorted(changed)))
     .repartitionById(shards * pieces, (F.col("shard") * pieces + piece).cast("int"))
     .select(*columns, "shard").write.partitionBy("shard").parquet(path))
    moved = moved.select(*columns, "shard")
    written = spark.read.schema(moved.schema).parquet(path)
    stays = set(range(shards)) - changed
    return written.union(moved.where(F.col("shard").isin(sorted(stays)))) if stays else written


def sharded_documents(spark, data_dir: str) -> DataFrame:
    """Every document's shard and place in it after a move to 16 shards."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    shards = reshard(documents, f"{work_dir(spark, 'shards')}/rows")
    rows = shards.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "shard")
    order = ["shard", "doc_id"]
    return running_sum(in_ranges(rows, order), ["shard"], ["doc_id"], F.lit(1), "n").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("n") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
