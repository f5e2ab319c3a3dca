"""Event-time helpers on epoch milliseconds.

Windows are epoch-aligned and half-open, ``[start, start + size)``; starts use
floor division so negative times land in the right bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ts_ms: str | Column) -> Column:
    """UTC timestamp of an epoch-millisecond value."""
    return F.timestamp_millis(col_of(ts_ms))


def epoch_millis(t: str | Column) -> Column:
    """Epoch milliseconds of a timestamp, truncating the microseconds."""
    return F.unix_millis(col_of(t))


def bucket_start(ts_ms: str | Column, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` holding ``ts_ms``."""
    ts = col_of(ts_ms)
    return ts - F.pmod(ts, F.lit(size_ms).cast("bigint"))


def sliding_starts(ts_ms: str | Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window holding ``ts_ms``.

    A window ``[s, s + size)`` holds the time when ``s`` is a multiple of the
    slide with ``ts - size < s <= ts``; there are ``ceil(size / slide)`` or
    fewer such starts.
    """
    ts = col_of(ts_ms)
    last = bucket_start(ts, slide_ms)
    n = -(-size_ms // slide_ms)
    starts = F.array(*[last - F.lit(i * slide_ms) for i in range(n)])
    return F.filter(starts, lambda s: s > ts - F.lit(size_ms))
