"""Running folds with a function of the user's, in parallel.

A fold gives every record the result of combining all records of its key up to it, in
order.  ``combine`` may be any associative function of two states: a merge of sets, a
product, the newest value that is not missing.  A state machine fits too, if its state is
written as a function: what a stretch of records does to each state in which it may begin.
Such functions can be combined without knowing the state at the start.

Within a chunk, each record first combines with the one before it, then with the state
two before, four before, and so on: as many passes as the chunk's size has binary digits, over
rows that stay where they are.  Chunk totals are folded in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import CHUNK

Combine = Callable[[Column, Column], Column]


def ordered_fold(df: DataFrame, by: list[str], order: list[str], chunk: Column, state: Column,
                 combine: Combine, name: str) -> DataFrame:
    """Add ``name``, the fold of ``state`` over the ``by`` key's records in ``order`` up to
    this one, and ``name_before``, the same without this one (null for the first).

    ``combine(earlier, later)`` must be associative and give the type of ``state``.  Null
    states are passed to it like others.  ``chunk`` must never decrease along ``order``
    within a key; ``by`` and ``order`` columns must not be null.
    """
    pk = [*by, CHUNK]
    x = df.withColumn(CHUNK, F.coalesce(chunk, F.lit(0).cast("bigint"))) \
        .withColumn("_state", F.struct(state.alias("v")))
    rows = x.groupBy(*pk).count().agg(F.max("count"), F.count_distinct(CHUNK)).first()
    within = Window.partitionBy(*pk).orderBy(*order)
    local = _prefixes(x, within, rows[0] or 1, combine).withColumn("_earlier", F.lag("_state").over(within))
    totals = local.groupBy(*pk).agg(F.max_by("_state", F.struct(*order)).alias("_state"))
    across = Window.partitionBy(*by).orderBy(CHUNK)
    offsets = _prefixes(totals, across, rows[1], combine) \
        .select(*pk, F.lag("_state").over(across).alias("_offset"))
    both = local.join(offsets, pk)
    upto = _join(F.col("_offset"), F.col("_state"), combine)
    before = F.when(F.col("_earlier").isNull(), F.col("_offset")) \
        .otherwise(_join(F.col("_offset"), F.col("_earlier"), combine))
    return both.select(*df.columns, upto["v"].alias(name), before["v"].alias(f"{name}_before"))


def _join(earlier: Column, later: Column, combine: Combine) -> Column:
    """States are wrapped, so that a missing one differs from one that is null."""
    return F.when(earlier.isNull(), later).otherwise(F.struct(combine(earlier["v"], later["v"]).alias("v")))


def _prefixes(df: DataFrame, window: Window, longest: int, combine: Combine) -> DataFrame:
    reach = 1
    while reach < longest:
        df = df.withColumn("_back", F.lag("_state", reach).over(window)) \
            .withColumn("_state", _join(F.col("_back"), F.col("_state"), combine)).drop("_back")
        reach *= 2
    return df
