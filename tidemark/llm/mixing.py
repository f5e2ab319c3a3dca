"""Mixing sources to target weights in blocks of equal size.

Words are dealt out like seats in a parliament.  The mixture is a number of
equal blocks; Sainte-Laguë apportionment gives each block to the source with
the highest quotient ``target / (2 * blocks so far + 1)``, and a source's
blocks to its shards in the same way.  Within a shard, documents stand in a
seeded order on one line of words, and the quota takes whole passes over the
line plus its first blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 50                  # words
SHARD = 1_000_000           # words of one source that share a line


def apportion(votes: Sequence[float], seats: int) -> np.ndarray:
    """Sainte-Laguë apportionment of ``seats`` to ``votes``; ties go to the
    earlier entry.  Without votes nobody gets a seat."""
    votes = np.asarray(votes, dtype=float)
    if seats <= 0 or votes.sum() <= 0:
        return np.zeros(len(votes), np.int64)
    won = np.floor(votes * (seats / votes.sum()) + 0.5).astype(np.int64)
    spare = seats - int(won.sum())
    if spare > 0:
        queue = [(-v / (2 * w + 1), i) for i, (v, w) in enumerate(zip(votes, won)) if v > 0]
        heapq.heapify(queue)
        for _ in range(spare):
            _, i = queue[0]
            won[i] += 1
            heapq.heapreplace(queue, (-votes[i] / (2 * won[i] + 1), i))
    elif spare < 0:
        queue = [(v / (2 * w - 1), -i) for i, (v, w) in enumerate(zip(votes, won)) if w > 0]
        heapq.heapify(queue)
        for _ in range(-spare):
            _, i = heapq.heappop(queue)
            won[-i] -= 1
            if won[-i]:
                heapq.heappush(queue, (votes[-i] / (2 * won[-i] - 1), i))
    return won


def targets(sizes: Sequence[int], weights: Sequence[float], share: float,
            repeats: float = 2.0) -> np.ndarray:
    """Words that each source gives to a mixture of ``share`` times all words,
    in proportion to ``weights``.  No target passes ``repeats`` times the
    source's size; what is cut off is shared again by weight."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    out, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = share * sizes.sum()
    while free.any():
        level = left / weights[free].sum()
        full = free & (weights * level > repeats * sizes)
        if not full.any():
            out[free] = weights[free] * level
            break
        out[full] = repeats * sizes[full]
        left -= out[full].sum()
        free &= ~full
    return out


def mix(docs: DataFrame, weights: Sequence[float] = (1.0,), share: float = 1.0,
        repeats: int = 2, seed: int = 0) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``size`` in words, further columns) with
    ``source_size``, ``target`` and ``taken`` appended: the words of the source,
    its target and how many words of the document the mixture takes, repeats
    counted.

    Sources in code-point order, null last, take ``weights`` in turn, again and
    again.  A source's blocks are apportioned within half a block of its target,
    and no document is taken more than ``repeats`` times.  A null size counts as
    0.  Rows alike in id, source and size may stand for each other; the same
    input and seed give the same mixture.  The driver holds one row per source.
    """
    docs = docs.drop("source_size", "target", "taken") \
        .withColumn("size", F.coalesce(F.col("size"), F.lit(0)).cast("long"))
    spark, asked = docs.sparkSession, docs.columns
    # Further columns travel in one of their own, so that no name is taken.
    further = [c for c in asked if c not in ("doc_id", "source", "size")]
    docs = docs.select("doc_id", "source", "size", F.struct(
        F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in further]).alias("_further"))
    rows = docs.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [int(r["size"]) for r in rows]
    goal = targets(sizes, np.resize(np.asarray(weights, float), len(rows)), share, repeats)
    won = apportion(goal, round(float(goal.sum()) / BLOCK))
    recipe = spark.createDataFrame(
        [(r.source, s, float(g), int(w), max(1, -(-s // SHARD)))
         for r, s, g, w in zip(rows, sizes, goal, won)],
        "source string, source_size long, target double, blocks long, shards long")
    placed = docs.join(F.broadcast(recipe), docs["source"].eqNullSafe(recipe["source"])) \
        .drop(recipe["source"]) \
        .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size")) \
        .withColumn("_shard", F.pmod(F.xxhash64("_order"), F.col("shards")))

    def quotas(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("_shard")
        return cells[["source", "_shard", "words"]].assign(
            quota=apportion(cells["words"], int(cells["blocks"].iloc[0])))

    cells = placed.groupBy("source", "_shard", "blocks").agg(F.sum("size").alias("words")) \
        .groupBy("source").applyInPandas(quotas,
                                         "source string, _shard long, words long, quota long")
    line = Window.partitionBy("source", "_shard").orderBy("_order", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("_end", F.sum("size").over(line))
    parts = F.greatest(F.lit(1), F.ceil(F.col("words") / BLOCK))
    quota = F.least(F.col("quota"), repeats * parts)
    first = (quota % parts) * BLOCK
    extra = F.greatest(F.lit(0), F.least("_end", first) - (F.col("_end") - F.col("size")))
    taken = F.floor(quota / parts) * F.col("size") + extra
    return placed.join(
        cells.withColumnRenamed("source", "_source").withColumnRenamed("_shard", "_cell"),
        F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_cell"))) \
        .select(*[F.col(f"_further.`{c}`").alias(c) if c in further else F.col(c) for c in asked],
                "source_size", "target", taken.cast("long").alias("taken"))
