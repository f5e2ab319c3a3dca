"""Aggregates with an accumulator of the user's."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators import accumulate
from tidemark.operators.windows import with_arrival_window


class GeometricMean:
    """Of positive values; other values are only counted."""

    def create(self):
        return 0.0, 0, 0

    def add(self, state, rows):
        good = rows["vc"][rows["vc"] > 0]
        return self.merge(state, (sum(map(math.log, good)), len(good), len(rows) - len(good)))

    def merge(self, a, b):
        return tuple(x + y for x, y in zip(a, b))

    def result(self, state):
        total, good, others = state
        return math.exp(total / good) if good else None, others


def test_result_per_key_and_window(spark, monkeypatch):
    monkeypatch.setattr(accumulate, "STATES", 3)
    rows = [(k, i, v) for i, (k, v) in enumerate([("a", 2), ("a", 8), (None, 3), ("b", -1), ("a", None), (None, 27)] * 20)]
    df = spark.createDataFrame(rows, "id string, s long, vc int").repartition(7).withColumn("t", F.timestamp_seconds("s"))
    placed = with_arrival_window(df, "t", "60 seconds").select("id", "window_start", "vc")
    found = accumulate.accumulate(placed, ["id", "window_start"], GeometricMean(), "mean double, others long")
    got = sorted((r.id or "", r.window_start.minute, r.mean and round(r.mean, 9), r.others) for r in found.collect())
    assert got == [("", 0, 9, 0), ("", 1, 9, 0), ("a", 0, 4, 10), ("a", 1, 4, 10), ("b", 0, None, 10), ("b", 1, None, 10)]


def test_a_hot_key_moves_one_state_for_each_task(spark):
    df = spark.range(0, 50_000, 1, 4).select(F.lit("hot").alias("id"), (F.col("id") % 9).cast("int").alias("vc"))
    assert accumulate.partial_states(df, ["id"], GeometricMean()).count() == 4
    assert accumulate.accumulate(df, ["id"], GeometricMean(), "mean double, others long").first().others == \
        pytest.approx(50_000 / 9, abs=1)
    assert accumulate.accumulate(df.limit(0), ["id"], GeometricMean(), "mean double, others long").count() == 0
