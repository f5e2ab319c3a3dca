"""Timer-driven outputs computed on complete (bounded) input.

The streaming forms live in :mod:`tidemark.streaming.state`; these give the
same rows for a stored table, where every timer eventually fires.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import range_chunk

# Functions over batches of views are shipped to Python workers by value, so executors need
# numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def delayed_emit(records: DataFrame, key: str, at: str, delay_seconds: int) -> DataFrame:
    """An ``arrival`` row per record and one ``follow_up`` row per key and
    distinct arrival instant, ``delay_seconds`` later.

    Timers on one key for the same instant coincide, so they fire once.
    """
    arrivals = records.select(F.lit("arrival").alias("kind"), F.col(key).alias(key),
                              F.col("seq"), F.col(at).alias("at"))
    follow = (records.select(key, at).distinct()
              .select(F.lit("follow_up").alias("kind"), F.col(key),
                      F.lit(None).cast("bigint").alias("seq"),
                      (F.col(at) + F.make_dt_interval(secs=F.lit(delay_seconds))).alias("at")))
    return arrivals.unionByName(follow)


# --- periodic view report -----------------------------------------------------------------------

NONE = -(1 << 63)       # no report is pending
PARTS = "username string, chunk long, n long, upto array<long>, ends array<long>"
STARTS = "username string, chunk long, before long, skip long, carried long, final long"
REPORTS = "username string, report_at long, views long"


def periodic_report(views: DataFrame, interval_ms: int, chunk: Column | None = None) -> DataFrame:
    """Per user, cumulative view counts at report deadlines.

    ``views``: distinct ``(seq, username, ts)`` with non-null user and time.
    A view that finds no report pending schedules one ``interval_ms`` later, which
    counts all of the user's views with ``ts <= deadline``.

    Whether a view schedules a report depends on all before it.  Each user's views are
    cut into chunks of time (``chunk`` must rise with ``ts``), and a chunk is first
    described by what it does to a deadline pending at its start: which one is pending at
    its end.  A deadline reaches only ``interval_ms`` into a chunk, so this is a short
    list.  The descriptions are then followed from chunk to chunk, and with the
    deadline at its start known, each chunk gives its reports by itself.
    """
    chunk = range_chunk(views, "ts") if chunk is None else chunk
    keys = ["username", "chunk"]
    placed = views.select("username", chunk.cast("long").alias("chunk"), "ts").repartition(*keys)
    starts = placed.sortWithinPartitions(*keys, "ts") \
        .mapInPandas(lambda it: (_describe(x, interval_ms) for x in _whole_groups(it, keys)), PARTS) \
        .repartition("username").sortWithinPartitions(*keys).mapInPandas(_follow, STARTS)
    return placed.join(starts, keys).sortWithinPartitions(*keys, "ts") \
        .mapInPandas(lambda it: (_reports(x, interval_ms) for x in _whole_groups(it, keys)), REPORTS)


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The same sorted rows, cut so that no group of ``keys`` is split."""
    kept = None
    for batch in batches:
        rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        if len(rows):
            cut = _group_starts(rows, keys)[-1]
            kept = rows.iloc[cut:]
            if cut:
                yield rows.iloc[:cut]
    if kept is not None:
        yield kept


def _group_starts(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for key in keys:
        values = rows[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _next_reports(rows: pd.DataFrame, interval_ms: int) -> tuple[np.ndarray, ...]:
    """Times, the start and end of each group, and for each view the first one after
    its deadline (the end of its group, if there is none)."""
    ts = rows["ts"].to_numpy(np.int64)
    first = _group_starts(rows, ["username", "chunk"])
    end = np.append(first[1:], len(rows))
    after = np.concatenate([a + np.searchsorted(ts[a:b], ts[a:b] + interval_ms, side="right")
                            for a, b in zip(first, end)])
    return ts, first, end, after


def _describe(rows: pd.DataFrame, interval_ms: int) -> pd.DataFrame:
    """For each chunk: if the first view after the pending deadline is the one at
    ``upto[i]``, then ``ends[i]`` is pending when the chunk ends."""
    ts, first, end, after = _next_reports(rows, interval_ms)
    counts = np.minimum(after[first] + 1, end) - first
    group = np.repeat(np.arange(len(first)), counts)
    origin = np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts) + first[group]
    last, moving = origin.copy(), np.arange(len(origin))
    while len(moving):
        following = after[last[moving]]
        inside = following < end[group[moving]]
        moving = moving[inside]
        last[moving] = following[inside]
    cuts = np.cumsum(counts)[:-1]
    return pd.DataFrame({
        "username": rows["username"].to_numpy()[first], "chunk": rows["chunk"].to_numpy()[first], "n": end - first,
        "upto": np.split(ts[origin], cuts), "ends": np.split(ts[last] + interval_ms, cuts)})


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each chunk starts with: the number of the user's views ``before`` it, how many
    views to ``skip`` because they belong to the pending report, that report's deadline if
    it is ``carried`` into this chunk and ends there, and the one left at the user's end."""
    columns = [c.split()[0] for c in STARTS.split(", ")]
    held, before, pending = None, 0, NONE
    for batch in batches:
        out = []
        for user, chunk, n, upto, ends in batch.itertuples(index=False):
            if held and held[0] != user:
                held[5], before, pending = pending, 0, NONE
            if held:
                out.append(held)
            skip = int(np.searchsorted(upto, pending, side="right")) if pending != NONE else 0
            held = [user, chunk, before, skip, NONE, NONE]
            if skip < len(upto):
                held[4], pending = pending, int(ends[skip])
            before += n
        yield pd.DataFrame(out, columns=columns)
    if held:
        held[5] = pending
        yield pd.DataFrame([held], columns=columns)


def _reports(rows: pd.DataFrame, interval_ms: int) -> pd.DataFrame:
    ts, first, end, after = _next_reports(rows, interval_ms)
    users = rows["username"].to_numpy()
    before, skip, carried, final = (rows[c].to_numpy(np.int64)[first] for c in ("before", "skip", "carried", "final"))
    found = [(first[there], at[there], (before + more)[there])
             for at, more in ((carried, skip), (final, end - first)) for there in [at != NONE]]
    group = np.flatnonzero(first + skip < end)
    opener = (first + skip)[group]
    while len(group):
        following = after[opener]
        inside = following < end[group]          # others are carried into the next chunk
        group, opener, following = group[inside], opener[inside], following[inside]
        found.append((opener, ts[opener] + interval_ms, before[group] + following - first[group]))
        opener = following
    at, deadlines, views = (np.concatenate(x) for x in zip(*found))
    return pd.DataFrame({"username": users[at], "report_at": deadlines, "views": views})
