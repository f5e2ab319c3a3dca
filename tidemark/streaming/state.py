"""Keyed state and timers on streams (``transformWithStateInPandas``).

These are the streaming forms of the timer-driven jobs whose batch forms are
in :mod:`tidemark.operators.timers`.
State lives in the RocksDB state store and is checkpointed with the query,
so pending timers and pending records survive a restart.

Rows of one key arrive in no particular order.  View reports apply them in
event-time order all the same: they keep what they need to correct an earlier answer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor,
                                                      StatefulProcessorHandle, TimerValues)

from tidemark.functions.time import epoch_millis
from tidemark.session import use_disk_state

# Processors run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_keyed_state(rows: DataFrame, key: str, processor: StatefulProcessor, schema: str,
                     time_mode: str = "none") -> DataFrame:
    """``processor`` on the rows of each ``key``."""
    use_disk_state(rows.sparkSession)
    return rows.groupBy(key).transformWithStateInPandas(processor, schema, "append", time_mode)


# --- delayed follow-ups on processing-time timers ------------------------------------------

DELAYED_SCHEMA = "kind string, id string, seq bigint, at timestamp"


class DelayedEmit(StatefulProcessor):
    """Emit an arrival row per record now, and a follow-up ``delay_ms``
    later on a processing-time timer; equal timers of a key fire once."""

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame],
                        timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            for at in pdf["at_ms"].drop_duplicates():
                self.handle.registerTimer(int(at) + self.delay_ms)
            yield pd.DataFrame({"kind": "arrival", "id": pdf["id"], "seq": pdf["seq"],
                                "at": pd.to_datetime(pdf["at_ms"], unit="ms")})

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        at = pd.to_datetime([expiredTimerInfo.getExpiryTimeInMs()], unit="ms")
        yield pd.DataFrame({"kind": ["follow_up"], "id": [key[0]],
                            "seq": pd.array([None], dtype="Int64"), "at": at})

    def close(self) -> None:
        pass


def delayed_emit_stream(records: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """``records``: a stream of ``id, seq, arrived_at``."""
    x = records.select("id", "seq", epoch_millis("arrived_at").alias("at_ms"))
    return with_keyed_state(x, "id", DelayedEmit(delay_seconds * 1000), DELAYED_SCHEMA, "processingTime")


# --- periodic view report -------------------------------------------------------------------

REPORT_SCHEMA = "username string, slot bigint, reached bigint, report_at bigint, views bigint"
SLOT_MS = 3_600_000
NONE = -(1 << 63)       # no report is pending


class PeriodicReport(StatefulProcessor):
    """Per user: a view with no report pending schedules one ``interval_ms`` later.

    One call takes a whole group of users, since a call costs far more than a view.
    Their views are kept in slots of an hour, with the deadline that was pending for each
    user when the slot began and when it ended.  A view that comes late changes its user's
    own slot, and the next one only if the deadline between them moves.  Every
    changed slot of a user is given anew: its reports, how many views of the slot each of
    them adds, and the latest time that the group's new views have ``reached``.
    """

    def __init__(self, interval_ms: int):
        self.interval_ms, self.slot_ms = interval_ms, max(SLOT_MS, interval_ms)

    def init(self, handle: StatefulProcessorHandle) -> None:
        # Users with their number of views and deadlines, and then the views in the same order.
        self.slots = handle.getMapState("slots", "slot bigint", "users binary, views binary")

    def _stored(self, slot: int, known: dict[int, tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The slot as ``known`` in this call, or else from the state store: names, a row of
        (number of views, begins, ends) for each, and rows of (time, ``seq``)."""
        if slot not in known:
            users, views = self.slots.getValue((slot,)) or (None, b"")
            names, facts = np.empty(0, object), np.empty((0, 3), np.int64)
            if users:
                table = pa.ipc.open_stream(users).read_all()
                names = table["name"].to_numpy()
                facts = np.column_stack([table[c].to_numpy() for c in ("n", "begins", "ends")])
            known[slot] = names, facts, np.frombuffer(views, np.int64).reshape(-1, 2)
        return known[slot]

    def _store(self, slot: int, known: dict[int, tuple], names: np.ndarray, facts: np.ndarray, views: np.ndarray) -> None:
        known[slot] = names, facts, views
        users = pa.record_batch([pa.array(names, pa.string()), *map(pa.array, facts.T.copy())], ["name", "n", "begins", "ends"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, users.schema) as out:
            out.write_batch(users)
        self.slots.updateValue((slot,), (sink.getvalue().to_pybytes(), views.tobytes()))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame],
                        timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True)
        added = {slot: (part["username"].to_numpy(object), part[["ts", "seq"]].to_numpy(np.int64))
                 for slot, part in new.groupby(new["ts"] // self.slot_ms)}
        nothing = np.empty(0, object), np.empty((0, 2), np.int64)
        waiting, known, found = sorted(map(int, added)), {}, []
        while waiting:
            slot = waiting.pop(0)
            reports, moved = self._change(slot, known, *added.get(slot, nothing))
            if reports is not None:
                found.append(reports)
            if moved and slot + 1 not in waiting[:1] and len(self._stored(slot + 1, known)[0]):
                waiting.insert(0, slot + 1)
        if found:
            yield pd.concat(found, ignore_index=True).assign(reached=new["ts"].max())[
                ["username", "slot", "reached", "report_at", "views"]]

    def _change(self, slot: int, known: dict[int, tuple], users: np.ndarray,
                views: np.ndarray) -> tuple[pd.DataFrame | None, bool]:
        """Add views to a slot.  Gives the reports of all users for whom it changes, and whether
        a deadline at its end has moved."""
        names, old, stored = self._stored(slot, known)
        code, names = pd.factorize(np.concatenate([names, users]))       # stored users keep their places
        user = np.concatenate([np.repeat(np.arange(len(old)), old[:, 0]), code[len(old):]])
        views = np.concatenate([stored, views])
        order = np.lexsort((views[:, 1], views[:, 0], user))
        user, views = user[order], views[order]
        once = np.ones(len(user), bool)
        once[1:] = (user[1:] != user[:-1]) | (views[1:] != views[:-1]).any(axis=1)
        user, views = user[once], views[once]

        facts = np.full((len(names), 3), NONE, np.int64)
        facts[:, 0] = np.bincount(user, minlength=len(names))
        before, earlier, _ = self._stored(slot - 1, known)
        open_ = earlier[:, 2] != NONE
        if open_.any():
            at = pd.Index(before[open_]).get_indexer(names)
            facts[:, 1] = np.where(at >= 0, earlier[open_, 2][at], NONE)
        old = np.concatenate([old, np.full((len(names) - len(old), 3), NONE, np.int64)])
        facts[:, 2] = old[:, 2]
        changed = np.flatnonzero((facts[:, :2] != old[:, :2]).any(axis=1))
        if not len(changed):
            return None, False
        mine = np.isin(user, changed)
        who, at, n, facts[changed, 2] = self._reports(views[mine, 0] - slot * self.slot_ms, facts[changed, 0],
                                                      facts[changed, 1], slot * self.slot_ms)
        self._store(slot, known, names, facts, views)
        return pd.DataFrame({"username": names[changed[who]], "slot": slot, "report_at": at, "views": n}), \
            bool((facts[:, 2] != old[:, 2]).any())

    def _reports(self, ts: np.ndarray, n: np.ndarray, pending: np.ndarray, start: int) -> tuple[np.ndarray, ...]:
        """Users (by number), deadlines and the views that each adds, and what is pending for each
        user at the end of the slot.  ``ts`` has the times since ``start`` of ``n`` views for each
        user; ``pending`` may be ``NONE``."""
        end = np.cumsum(n)
        first, base = end - n, np.arange(len(n)) * (self.slot_ms + self.interval_ms + 1)
        place = np.repeat(base, n) + ts                                 # rises through all users
        after = np.searchsorted(place, place + self.interval_ms, side="right")
        opener = np.where(pending == NONE, first, np.searchsorted(place, base + np.maximum(pending - start, -1), side="right"))
        carried = np.flatnonzero(opener > first)
        found = [(carried, pending[carried], (opener - first)[carried])]
        ends, group = np.full(len(n), NONE, np.int64), np.flatnonzero(opener < end)
        opener = opener[group]
        while len(group):
            following, deadline = after[opener], start + ts[opener] + self.interval_ms
            found.append((group, deadline, following - opener))
            ends[group] = np.where(deadline >= start + self.slot_ms, deadline, NONE)
            more = following < end[group]
            group, opener = group[more], following[more]
        return *(np.concatenate(x) for x in zip(*found)), ends

    def close(self) -> None:
        pass


def report_changes(views: DataFrame, interval_ms: int = 1000, groups: int = 256) -> DataFrame:
    """``views``: a stream of ``seq, username, ts`` with known user and time, in
    any order, copies included.  Each slot that a micro-batch changes comes with all of its reports.

    Users are dealt to ``groups``, which must stay the same for a checkpoint."""
    dealt = views.select("username", "ts", "seq", F.pmod(F.xxhash64("username"), F.lit(groups)).alias("part"))
    return with_keyed_state(dealt, "part", PeriodicReport(interval_ms), REPORT_SCHEMA)


# --- per-record running aggregates -----------------------------------------------------------

RUNNING_KINDS = ("sum", "min", "max", "max_by", "count")


class RunningAggregate(StatefulProcessor):
    """Per key, one output row per input row: the aggregate of the key's rows
    so far in ``seq`` order, and the key's first row.

    ``kind``: ``sum``, ``min``, ``max`` (of ``value``), ``count``, or
    ``max_by`` (the row holding the largest value, the latest winning ties).
    """

    def __init__(self, kind: str, columns: list[str]):
        if kind not in RUNNING_KINDS:
            raise ValueError(kind)
        self.kind, self.columns = kind, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", "value bigint, n bigint")
        self.first = handle.getValueState("first", "seq bigint, ts bigint")
        self.holder = handle.getValueState("holder", "seq bigint, ts bigint, value bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame],
                        timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values("seq")
        acc, n = self.acc.get() if self.acc.exists() else (None, 0)
        first = self.first.get() if self.first.exists() else None
        holder = self.holder.get() if self.holder.exists() else None
        out = []
        for seq, ts, value in batch[["seq", "ts", "value"]].itertuples(index=False):
            seq, ts, value = int(seq), int(ts), int(value)
            n += 1
            if first is None:
                first = (seq, ts)
            if self.kind == "sum":
                acc = value if acc is None else acc + value
            elif self.kind == "min":
                acc = value if acc is None else min(acc, value)
            elif self.kind == "max":
                acc = value if acc is None else max(acc, value)
            elif self.kind == "count":
                acc = n
            if holder is None or value >= holder[2]:
                holder = (seq, ts, value)
            out.append((key[0], seq, ts, first[1], acc, n, holder[0], holder[1], holder[2]))
        self.acc.update((acc, n))
        self.first.update(first)
        self.holder.update(holder)
        yield pd.DataFrame(out, columns=["key", "seq", "ts", "first_ts", "value", "n",
                                         "holder_seq", "holder_ts", "holder_value"])

    def close(self) -> None:
        pass


RUNNING_SCHEMA = ("key string, seq bigint, ts bigint, first_ts bigint, value bigint, n bigint, "
                  "holder_seq bigint, holder_ts bigint, holder_value bigint")


def running_stream(records: DataFrame, key: str, kind: str, value: str = "vc") -> DataFrame:
    """The running aggregate of ``value`` per ``key`` for every record of a
    stream of ``seq, key, ts, value`` (distinct records, in any order within a
    micro-batch).  Output: ``key, seq, ts`` (the record's), ``first_ts`` (the
    key's first record's), ``value`` (the aggregate), ``n`` (records so far),
    and the holder of the largest value."""
    x = records.select(F.col(key).alias("key"), "seq", "ts",
                       F.col(value).cast("bigint").alias("value"))
    return with_keyed_state(x, "key", RunningAggregate(kind, ["seq", "ts", "value"]), RUNNING_SCHEMA)


class FlushEvery(StatefulProcessor):
    """Per key, every ``every``-th record emits the count and sum of the
    records since the last flush, then starts again."""

    def __init__(self, every: int):
        self.every = every

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", "n bigint, count bigint, total bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame],
                        timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values("seq")
        n, count, total = self.state.get() if self.state.exists() else (0, 0, 0)
        out = []
        for seq, value in batch[["seq", "value"]].itertuples(index=False):
            n += 1
            if n % self.every == 0:
                out.append((key[0], n, int(seq), count, total))
                count, total = 0, 0
            else:
                count, total = count + 1, total + int(value)
        self.state.update((n, count, total))
        if out:
            yield pd.DataFrame(out, columns=["id", "n", "seq", "readings", "vc_sum"])

    def close(self) -> None:
        pass


def flush_every_stream(records: DataFrame, every: int = 10, key: str = "id",
                       value: str = "vc") -> DataFrame:
    """Streaming form of the count flush: ``records`` is a stream of ``seq``,
    key and value (distinct, value present)."""
    x = records.select(F.col(key).alias("id"), "seq", F.col(value).cast("bigint").alias("value"))
    return with_keyed_state(x, "id", FlushEvery(every),
                            "id string, n bigint, seq bigint, readings bigint, vc_sum bigint")
