"""Running folds and alarms against sequential loops, and chunks sized by rows."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import scan
from tidemark.operators.alarms import threshold_alarms
from tidemark.operators.fold import ordered_fold
from tidemark.operators.scan import ordered_scan, range_chunk, running_count, running_sum

KEYS = st.sampled_from(["hot", "hot", "hot", "b"])


def folded(spark, rows, width, state, combine):
    """``seq`` to the fold up to it and before it, in chunks of ``width``."""
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, k string, v int")
    found = ordered_fold(df, ["k"], ["seq"], F.expr(f"seq div {width}"), state, combine, "f")
    assert found.columns == ["seq", "k", "v", "f", "f_before"]
    return {r.seq: (r.f, r.f_before) for r in found.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(KEYS, st.none() | st.integers(0, 9)), min_size=1, max_size=40), st.integers(1, 50))
def test_joined_text_matches_a_loop_under_any_chunking(spark, rows, width):
    # Order matters for this function, and it treats a missing value unlike a missing record.
    got = folded(spark, rows, width, F.coalesce(F.col("v").cast("string"), F.lit("-")), F.concat)
    sofar = {}
    for i, (k, v) in enumerate(rows):
        before = sofar.get(k)
        sofar[k] = (before or "") + ("-" if v is None else str(v))
        assert got[i] == (sofar[k], before)


def test_newest_value_that_is_not_missing(spark):
    rows = [("a", v) for v in (None, 3, None, None, 5, None)]
    got = folded(spark, rows, 2, F.col("v"), lambda earlier, later: F.coalesce(later, earlier))
    assert [got[i][0] for i in range(6)] == [None, 3, 3, 3, 5, 5]


def alarms_by_loop(levels):
    found, on = [], None
    for i, v in enumerate(levels):
        if on is None and v >= 80:
            on = [i, None, v, 1]
            found.append(on)
        elif on is not None and v < 60:
            on[1], on = i, None
        elif on is not None:
            on[2:] = max(on[2], v), on[3] + 1
    return [tuple(a) for a in found]


@pytest.mark.parametrize("chunks", [1, 7, 200])
def test_alarms_match_a_loop(spark, chunks):
    rng = random.Random(chunks)
    levels = {k: [rng.choice([30, 59, 60, 70, 79, 80, 95]) for _ in range(n)] for k, n in (("a", 300), ("b", 1), ("c", 40))}
    rows = [(k, i, v) for k, vs in levels.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "id string, seq long, vc int")
    found = threshold_alarms(df, "id", ["seq"], "vc", 80, 60, range_chunk(df, "seq", chunks)).collect()
    got = {k: sorted((r.raised.seq, r.cleared.seq if r.cleared else None, r.peak, r.readings)
                     for r in found if r.id == k) for k in levels}
    assert got == {k: alarms_by_loop(vs) for k, vs in levels.items()}


def test_chunks_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_CHUNK", 50)
    times = "cast(if(id < 4990, 1000000 + pmod(id * 7919, 4990), (id - 4995) * 1000000000) as long)"
    df = spark.range(5000).select(F.expr(times).alias("t"), F.when(F.col("id") == 3, None).otherwise(F.col("id")).alias("seq"))
    sized = df.select("t", range_chunk(df, "t", 8).alias("c")).groupBy("c").agg(
        F.count("*").alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi")).orderBy("c").collect()
    assert all(a.hi < b.lo for a, b in zip(sized, sized[1:])) and max(r.n for r in sized) < 120
    total = ordered_scan(df.fillna(3), [], ["t", "seq"], range_chunk(df, "t", 8), {"n": running_count()})
    assert sorted(r.n for r in total.collect()) == list(range(1, 5001))


def test_totals_of_many_chunks_are_scanned_in_groups(spark):
    df = spark.range(1000).select("id", F.expr("if(id % 3 = 0, 'a', 'b')").alias("k"))
    chunk = F.struct(F.expr("id div 5").alias("c"))
    got = ordered_scan(df, ["k"], ["id"], chunk, {"s": running_sum(F.col("id"))}, coarse=F.expr("chunk.c div 16"))
    sofar = {"a": 0, "b": 0}
    for r in got.orderBy("id").collect():
        sofar[r.k] += r.id
        assert r.s == sofar[r.k]
