"""Watermarks, lateness and late-data handling on arrival-ordered records.

A bounded-disorder watermark after records ``r1..rk`` (in arrival order) is
``max(ts) - delay - 1``.  A record meets the watermark left by the records
*before* it; it is late for a window when ``window_end - 1 <= watermark``
(the window had already closed).  The running maximum is an unkeyed ordered
scan, computed in two phases over ``seq`` chunks, so it is parallel across
the whole input rather than a single-task sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import bucket_start
from tidemark.operators.scan import Agg, ordered_scan, range_chunk


def with_arrival_watermark(df: DataFrame, order: str | list[str], ts: str | Column,
                           delay_ms: int, name: str = "watermark",
                           inclusive: bool = False, chunk: Column | None = None,
                           dedupe_on: list[str] | None = None) -> DataFrame:
    """Add ``name``: the largest ``ts`` among earlier records (also this one
    when ``inclusive``) minus ``delay_ms`` minus 1; null when there is none.

    ``ts`` may be an expression that is null for records that must not move
    time (markers-only watermarks pass ``when(is_marker, ts)``).
    """
    orders = [order] if isinstance(order, str) else list(order)
    t = F.col(ts) if isinstance(ts, str) else ts
    if chunk is None:
        chunk = range_chunk(df, orders[0])
    out = ordered_scan(df, [], orders, chunk, {"_m": Agg("max", t)},
                       inclusive=inclusive, dedupe_on=dedupe_on)
    return (out.withColumn(name, F.col("_m") - F.lit(delay_ms + 1)).drop("_m"))


def late_for_window(window_end: str | Column, watermark: str | Column) -> Column:
    """True when the window had closed before the record arrived."""
    we = F.col(window_end) if isinstance(window_end, str) else window_end
    wm = F.col(watermark) if isinstance(watermark, str) else watermark
    return F.coalesce((we - 1) <= wm, F.lit(False))


def count_kept_per_window(df: DataFrame, keys: list[str], ts: str, size_ms: int,
                          watermark: str = "watermark") -> DataFrame:
    """Per key and tumbling window, the records that were not late on arrival."""
    start = bucket_start(ts, size_ms)
    x = (df.withColumn("window_start", start)
         .withColumn("window_end", F.col("window_start") + F.lit(size_ms)))
    kept = x.where(~late_for_window("window_end", watermark))
    return kept.groupBy(*keys, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("count"))
