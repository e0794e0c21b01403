"""Pairs of items that occur together in groups, such as products in sessions.

A group of n items holds n * (n - 1) / 2 pairs, too many to write one by one where
groups are large.  So items are dealt into blocks, and each two blocks are a tile: a
group sends it its items in both, and the tile counts its pairs in a table in memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blocks are so many that one has about this many items, and that a tile counts
#: about so many pairs.  Small inputs get a few blocks as well, to keep all cores busy.
ITEMS_PER_BLOCK = 2048
PAIRS_PER_TILE = 20_000_000
LEAST_BLOCKS = 6


def pairs_together(members: DataFrame, group: str, item: str, least: int) -> DataFrame:
    """Pairs `item_a` < `item_b` that at least `least` groups hold, with their number
    `n`.  `members` are distinct rows of a group and an integer item, read twice."""
    sizes = members.groupBy(group).agg(F.count("*").cast("double").alias("n"))
    n_pairs = sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    n_items = members.agg(F.approx_count_distinct(item)).first()[0]
    blocks = int(max(LEAST_BLOCKS, n_items / ITEMS_PER_BLOCK, (2 * n_pairs / PAIRS_PER_TILE) ** 0.5))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        same = rows["i"].iat[0] == rows["j"].iat[0]
        items, places, sizes = [], [], []
        for side in ("left", "left" if same else "right"):
            found, at = np.unique(np.concatenate(rows[side].to_numpy()), return_inverse=True)
            items.append(found)
            places.append(at)
            sizes.append(rows[side].map(len).to_numpy())
        (a, b), (x, y) = items, places
        x_end, y_end = np.cumsum(sizes[0]), np.cumsum(sizes[1])
        n = np.zeros((len(a), len(b)), dtype="int32")
        single = (sizes[0] == 1) & (sizes[1] == 1)
        np.add.at(n, (x[x_end[single] - 1], y[y_end[single] - 1]), 1)
        for k in np.flatnonzero(~single):
            n[np.ix_(x[x_end[k] - sizes[0][k]:x_end[k]], y[y_end[k] - sizes[1][k]:y_end[k]])] += 1
        if same:  # each pair once, and no item with itself
            n = np.triu(n, 1)
        x, y = np.nonzero(n >= least)
        return pd.DataFrame({"item_a": np.minimum(a[x], b[y]), "item_b": np.maximum(a[x], b[y]),
                             "n": n[x, y].astype("int64")})

    parts = members.groupBy(group, F.pmod(F.xxhash64(item), F.lit(blocks)).alias("i")).agg(
        F.collect_list(F.col(item).cast("long")).alias("left"))
    tiles = parts.join(parts.toDF(group, "j", "right"), group).where(
        "i < j or i = j and size(left) > 1").select(
        "i", "j", "left", F.when(F.col("i") < F.col("j"), F.col("right")).alias("right"))
    return tiles.groupBy("i", "j").applyInPandas(count, "item_a long, item_b long, n long")
