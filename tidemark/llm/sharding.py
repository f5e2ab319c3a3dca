"""A reproducible shuffle into shards, by a permutation that can be computed.

Rows get global numbers in a fixed order.  A Feistel network permutes the
numbers; where it leads outside the table it is applied again (cycle walking),
so it permutes exactly the numbers in use.  The place of any row follows from
its number alone, and the row at any place from the inverse, without a lookup.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mix
from tidemark.operators.numbering import number_rows

ROUNDS = 6


def permute(numbers: np.ndarray, count: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """The places of row ``numbers`` in a shuffle of ``count`` rows, or with
    ``inverse`` the numbers of the rows at those places."""
    half = max(1, ((count - 1).bit_length() + 1) // 2)
    shift, mask = np.uint64(half), np.uint64((1 << half) - 1)
    rounds = range(ROUNDS)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(seed * ROUNDS + 1))
    out = np.array(numbers, dtype=np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for i in (reversed(rounds) if inverse else rounds):
            if inverse:
                left, right = right ^ (mix(left + keys[i]) & mask), left
            else:
                left, right = right, left ^ (mix(right + keys[i]) & mask)
        out[walking] = left << shift | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def shard_rows(rows: DataFrame, order: list[str | Column], shards: int = 16, seed: int = 0
               ) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` and ``slot`` appended.

    Shards differ by at most one row, and the slots of each count up from 0.
    ``order`` fixes the row numbers and so the shuffle: the same rows and seed
    give the same shards on any cluster.  Nulls sort first; rows equal in
    ``order`` may stand for each other.
    """
    numbered, count = number_rows(rows.drop("row_number", "shard", "slot"), order)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), count, seed))

    return numbered.withColumn("_place", place("row_number")) \
        .withColumn("shard", (F.col("_place") % shards).cast("int")) \
        .withColumn("slot", F.floor(F.col("_place") / shards)).drop("_place")
