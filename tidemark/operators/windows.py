"""Time windows: tumbling and sliding buckets, per-window aggregates, top-N.

Event-time windows work on epoch-millisecond columns and return bounds as
epoch milliseconds; arrival-time (processing-time) windows work on timestamp
columns with :func:`pyspark.sql.functions.window` and return timestamps.
Aggregations are plain ``groupBy`` aggregates, so Spark combines partially
before the shuffle and a hot key costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import bucket_start, col_of, sliding_starts


def with_event_window(df: DataFrame, ts: str, size_ms: int,
                      slide_ms: int | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end`` (epoch ms) for each window
    holding ``ts``; a sliding window gives one row per window."""
    if slide_ms is None or slide_ms == size_ms:
        start = bucket_start(ts, size_ms)
        out = df.withColumn("window_start", start)
    else:
        out = df.withColumn("window_start",
                            F.explode(sliding_starts(ts, size_ms, slide_ms)))
    return out.withColumn("window_end", F.col("window_start") + F.lit(size_ms))


def with_arrival_window(df: DataFrame, t: str, size: str,
                        slide: str | None = None) -> DataFrame:
    """Add timestamp ``window_start``/``window_end`` of epoch-aligned windows."""
    w = F.window(t, size, slide) if slide else F.window(t, size)
    return (df.withColumn("_w", w)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end")).drop("_w"))


def count_per_window(df: DataFrame, keys: list[str], ts: str, size_ms: int,
                     slide_ms: int | None = None, name: str = "count") -> DataFrame:
    """Rows per key and event-time window."""
    w = with_event_window(df, ts, size_ms, slide_ms)
    return (w.groupBy(*keys, "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias(name)))


def ordered_list(value: str | Column, order: str | Column) -> Column:
    """Aggregate: the values of a group as an array sorted by ``order``.

    Null values stay as null elements.
    """
    pairs = F.array_sort(F.collect_list(F.struct(col_of(order).alias("o"),
                                                 col_of(value).alias("v"))))
    return F.transform(pairs, lambda p: p["v"])


def top_n_per_window(counts: DataFrame, n: int, item: str,
                     count: str = "count", window_cols: tuple[str, ...] = (
                         "window_start", "window_end")) -> DataFrame:
    """The ``n`` items with the largest ``count`` per window, ties by item
    ascending, with their 1-based ``rank``.

    ``row_number() <= n`` lets Spark cut each partition to its top ``n``
    before the shuffle (a group limit), so no window's full item list moves.
    """
    w = Window.partitionBy(*window_cols).orderBy(F.col(count).desc(), F.col(item))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select(*window_cols, F.col("rank").cast("int").alias("rank"),
                    item, count))
