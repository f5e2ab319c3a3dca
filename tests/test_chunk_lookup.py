"""The chunk number of a value among sorted bounds."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from tidemark.operators.scan import _count_at_or_below


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 10, 63, 4000])
def test_counts_bounds_at_or_below(spark, n):
    bounds = [3 * i for i in range(n)]
    got = spark.range(-2, 3 * n + 3, 1 + n // 50).select(
        "id", _count_at_or_below(F.col("id"), bounds).alias("chunk")).collect()
    assert [r.chunk for r in got] == [bisect.bisect_right(bounds, r.id) for r in got]
    null = spark.range(1).select(_count_at_or_below(F.lit(None).cast("long"), bounds).alias("c"))
    assert null.first().c == 0
