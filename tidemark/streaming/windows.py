"""Windowed aggregates on streams, emitted once when the watermark closes
each window (append mode), with late records dropped by the watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import epoch_millis


def spark_delay(delay_ms: int) -> str:
    """The ``withWatermark`` delay giving a watermark of ``max - delay_ms - 1``.

    Spark's watermark is ``max - delay`` and it drops a record when its window
    ends before the watermark; a window closed by ``max - delay_ms - 1``
    (``end - 1 <= watermark``) is then exactly one dropped with
    ``delay = delay_ms - 1``.  A zero delay cannot go lower, so ordered input
    keeps records of a window ending exactly at the latest time.
    """
    return f"{max(delay_ms - 1, 0)} milliseconds"


def event_time_counts_stream(readings: DataFrame, key: str, size: str = "5 seconds",
                             delay_ms: int = 2000) -> DataFrame:
    """Records per key and tumbling event-time window, allowing ``delay_ms``
    of disorder; records whose window had closed are dropped."""
    x = (readings.select(key, F.timestamp_millis("ts").alias("event_time"))
         .withWatermark("event_time", spark_delay(delay_ms)))
    counts = x.groupBy(key, F.window("event_time", size).alias("window")).count()
    return counts.select(key, epoch_millis("window.start").alias("window_start"),
                         epoch_millis("window.end").alias("window_end"), "count")
