"""Per-record running aggregates: the value so far at every record.

A stream aggregate emits one row per input record, the aggregate of the key's
records up to and including it in arrival order (``seq``).  All of these use
:mod:`tidemark.operators.scan`, so a hot key is split into ``seq`` chunks and
scanned in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import (Agg, ordered_scan, range_chunk,
                                     running_count)
from tidemark.session import materialize


def rolling(df: DataFrame, key: str, order: str, value: str, kind: str,
            name: str, chunks: int | None = None,
            dedupe_on: list[str] | None = None) -> DataFrame:
    """Running ``sum``/``min``/``max`` of ``value`` per ``key`` along ``order``,
    plus ``first_ts``-style access: column ``_first`` holds the key's first
    record (smallest ``order``) as a struct of all columns."""
    v = F.col(value).cast("bigint") if kind == "sum" else F.col(value)
    first = F.struct(F.col(order).alias("_o"), *[F.col(c) for c in df.columns])
    return ordered_scan(df, [key], [order], range_chunk(df, order, chunks),
                        {name: Agg(kind, v), "_first": Agg("min", first)},
                        dedupe_on=dedupe_on)


def running_holder(df: DataFrame, key: str, order: str, value: str,
                   chunks: int | None = None,
                   dedupe_on: list[str] | None = None) -> DataFrame:
    """Column ``holder``: the whole record with the largest ``value`` so far,
    the latest (largest ``order``) winning ties."""
    holder = F.struct(F.col(value).alias("_v"), F.col(order).alias("_o"),
                      *[F.col(c) for c in df.columns])
    return ordered_scan(df, [key], [order], range_chunk(df, order, chunks),
                        {"holder": Agg("max", holder)}, dedupe_on=dedupe_on)


def running_total(df: DataFrame, keys: list[str], order: str, value: str | Column,
                  name: str, chunk: Column | None = None,
                  dedupe_on: list[str] | None = None) -> DataFrame:
    """64-bit running sum of ``value`` per ``keys`` along ``order``."""
    v = (F.col(value) if isinstance(value, str) else value).cast("bigint")
    chunk = chunk if chunk is not None else range_chunk(df, order)
    return ordered_scan(df, keys, [order], chunk, {name: Agg("sum", v)},
                        dedupe_on=dedupe_on)


def arrival_position(df: DataFrame, order: str, name: str = "position",
                     dedupe_on: list[str] | None = None) -> DataFrame:
    """0-based position of each row in ``order`` over the whole input."""
    out = ordered_scan(df, [], [order], range_chunk(df, order),
                       {name: running_count()}, dedupe_on=dedupe_on)
    return out.withColumn(name, F.col(name) - 1)


def lanes(df: DataFrame, order: str, n_lanes: int, name: str = "lane",
          dedupe_on: list[str] | None = None) -> DataFrame:
    """Deal rows to ``n_lanes`` lanes round-robin in ``order``: the k-th row
    (0-based) goes to lane ``k mod n_lanes``."""
    pos = arrival_position(df, order, "_k", dedupe_on=dedupe_on)
    # Written out, so a scan per lane that follows does not repeat this one.
    return materialize(pos.withColumn(name, F.pmod(F.col("_k"), F.lit(n_lanes)).cast("int"))
                       .drop("_k"))


def flush_every(df: DataFrame, key: str, order: str, value: str, every: int,
                dedupe_on: list[str] | None = None) -> DataFrame:
    """At every ``every``-th record of a key (in ``order``), the count and
    64-bit sum of ``value`` over the ``every - 1`` records before it.

    Records are numbered by a running count; records ``(b*every + 1) ..
    (b*every + every)`` form block ``b`` whose last record triggers the flush,
    so the flush is a plain ``groupBy`` over blocks.
    """
    numbered = ordered_scan(df, [key], [order], range_chunk(df, order),
                            {"n": running_count()}, dedupe_on=dedupe_on)
    block = F.expr(f"(n - 1) div {every}")
    trigger = (F.col("n") % every) == 0
    per_block = (numbered.withColumn("_block", block)
                 .groupBy(key, "_block")
                 .agg(F.max(F.when(trigger, F.col("n"))).alias("n"),
                      F.max(F.when(trigger, F.col(order))).alias(order),
                      F.count(F.when(~trigger, F.lit(1))).alias("readings"),
                      F.sum(F.when(~trigger, F.col(value).cast("bigint"))).alias("vc_sum")))
    return per_block.where(F.col("n").isNotNull()).select(
        key, "n", order, "readings", F.coalesce("vc_sum", F.lit(0).cast("bigint")).alias("vc_sum"))
