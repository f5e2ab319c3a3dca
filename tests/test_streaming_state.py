"""Stateful streaming forms against their batch forms on small landing
folders."""

from __future__ import annotations

import datetime
import os
import tempfile
import time

from tidemark.sources.tables import KAFKA_RECORDS, PAGE_VIEWS
from tidemark.streaming import closing, state, tables
from tidemark.streaming.ingest import read_landing, run_to_end
from tidemark.streaming.windows import event_time_counts_stream

T0 = datetime.datetime(2024, 6, 3, 0, 0, 0)
FAR = 10 ** 12


def _run(df, trigger=None):
    w = tempfile.mkdtemp(prefix="tidemark-state-")
    q = (df.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{w}/ck").trigger(**(trigger or {"availableNow": True}))
         .start(f"{w}/out"))
    return q, f"{w}/out"


def _land(spark, rows, schema, files: int = 3, closing: list | None = None) -> str:
    w = tempfile.mkdtemp(prefix="tidemark-land-")
    step = -(-len(rows) // files)
    parts = [rows[i * step:(i + 1) * step] for i in range(files)]
    parts += [[r] for r in closing or []]
    for i, part in enumerate(p for p in parts if p):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{w}/f{i:03d}")
        time.sleep(0.05)
    return w


def test_windows_close_once_and_leave_out_late_views(spark, tmp_path):
    # The view at 4000 comes after 6500 closed the window up to 5000; the copy of
    # the first view comes last.
    times = [1000, 2000, 3000, 6500, 4000, 7000, 12000, 1000]
    seqs = [0, 1, 2, 3, 4, 5, 6, 0]
    urls = ["/a", "/a", "/b", "/c", "/b", "/c", "/b", "/a"]
    rows = [(i, "u", u, t, T0) for i, u, t in zip(seqs, urls, times)]
    views = read_landing(spark, _land(spark, rows, PAGE_VIEWS, files=3), PAGE_VIEWS, 1)
    job, out = closing.counting("url", 10_000, 5_000, finish=closing.best_urls(2)), str(tmp_path / "out")
    run_to_end(closing.close_windows(views, job, out, str(tmp_path / "ck")))
    closed = [tuple(r) for r in closing.read_closed_windows(spark, out).collect()]
    assert sorted(closed) == [(-5000, 5000, 1, "/a", 2), (-5000, 5000, 2, "/b", 1),
                              (0, 10000, 1, "/a", 2), (0, 10000, 2, "/b", 2)]
    assert closing.read_closed_windows(spark, out, job).count() == len(closed) + 3
    assert [(r.seq, r.window_end) for r in closing.read_late_records(spark, out).collect()] == [(4, 5000)]


def test_a_record_that_lands_after_higher_numbers_counts(spark, tmp_path):
    rows = [[(8, 1000), (11, 1200)], [(9, 1100), (8, 1000)], [(12, 1300), (9, 1100), (11, 1200)]]
    out = str(tmp_path / "out")
    for i, part in enumerate(rows):          # a new start for each file
        spark.createDataFrame([(s, "u", "/a", t, None) for s, t in part], PAGE_VIEWS).coalesce(1) \
            .write.parquet(str(tmp_path / f"in/{i}"))
        views = read_landing(spark, str(tmp_path / "in"), PAGE_VIEWS)
        job = closing.counting("url", 10_000)
        run_to_end(closing.close_windows(views, job, out, str(tmp_path / "ck")))
    assert [r["count"] for r in closing.read_closed_windows(spark, out, job).collect()] == [4]


def test_only_markers_close_hours(spark, tmp_path):
    hour = 3_600_000
    rows = [[(0, "s", 0, 10), (1, "s", hour // 4, 30), (2, "s", hour // 2, None), (3, "s", 5 * hour, 50)],
            [(4, "tick", hour - 1, 0), (5, "s", 3 * hour // 4, 70), (6, "tick", hour + 1, 0), (7, "s", 5, 99)],
            [(8, "s", hour + 5, -1), (9, "tick", 2 * hour + 1, 0), (9, "tick", 2 * hour + 1, 0)]]
    out, seen = str(tmp_path / "out"), []
    for i, part in enumerate(rows):
        spark.createDataFrame(part, "seq long, id string, ts long, vc int").coalesce(1) \
            .write.parquet(str(tmp_path / f"in/{i}"))
        readings = read_landing(spark, str(tmp_path / "in"), "seq long, id string, ts long, vc int")
        run_to_end(closing.close_windows(readings, closing.mean_levels("tick"), out, str(tmp_path / "ck")))
        seen.append([tuple(r) for r in closing.read_closed_windows(spark, out).collect()])
    assert seen == [[], [("s", 0, 3, 10 / 4 + 30 / 2 + 70 / 4)], [("s", 0, 3, 35.0)]]
    assert [r.seq for r in closing.read_late_records(spark, out).collect()] == [7]


def test_event_time_counts_stream_drops_late(spark):
    times = [1000, 2000, 3000, 4000, 6000, 6999, 7000, 12000, 11000, 12000, 17000,
             13000, 22000, FAR]
    rows = [(i, "s", "/x", t, T0) for i, t in enumerate(times)]
    # Spark drops rows with the watermark of the batch before, so one record
    # of another sensor separates 17000 from the late 13000.
    rows.insert(11, (50, "t", "/x", 17000, T0))
    landing = _land(spark, rows, PAGE_VIEWS, files=len(rows))
    stream = read_landing(spark, landing, PAGE_VIEWS, 1).withColumnRenamed("username", "id")
    q, out = _run(event_time_counts_stream(stream, "id"))
    q.awaitTermination()
    got = sorted((r.window_start, r["count"]) for r in spark.read.parquet(out).collect()
                 if r.window_start < FAR - 5000 and r.id == "s")
    assert got == [(0, 4), (5000, 3), (10000, 3), (15000, 1), (20000, 1)]


def test_buys_and_other_records_part_ways(spark, tmp_path):
    # Made-up messages.
    values = [b'{"name":"a","ts":1}', b'{"name":"b","ts":"2"}', b'{"name":"c"}', None, b"junk"]
    rows = [("t", i % 2, i, T0, None, v) for i, v in enumerate(values)]
    landing = _land(spark, rows + rows[:1], KAFKA_RECORDS, files=2)
    out = str(tmp_path / "out")
    for q in tables.ingest_buys(read_landing(spark, landing, KAFKA_RECORDS, 1), out, str(tmp_path / "ck")):
        q.awaitTermination()
    buys = spark.read.parquet(f"{out}/buys")
    assert sorted((r.name, r.ts) for r in buys.collect()) == [("a", 1), ("b", 2)]
    assert sorted(r.offset for r in spark.read.parquet(f"{out}/quarantine").collect()) == [2, 3, 4]


def test_delayed_emit_stream(spark):
    rows = [(0, "s", 1, 5, T0), (1, "s", 2, 6, T0), (2, "z", 3, 7, T0 + datetime.timedelta(seconds=1))]
    landing = _land(spark, rows, "seq long, id string, ts long, vc int, arrived_at timestamp", 1)
    recs = read_landing(spark, landing, "seq long, id string, ts long, vc int, arrived_at timestamp",
                        1)
    q, out = _run(state.delayed_emit_stream(recs, 10), trigger={"processingTime": "1 second"})
    try:
        # Timers in the past fire in the batch after they are set; poll the
        # committed output rather than waiting for the stream to go idle.
        deadline = time.time() + 90
        while time.time() < deadline:
            done = spark.read.schema(state.DELAYED_SCHEMA).parquet(out) \
                .where("kind = 'follow_up'").count() \
                if os.path.exists(f"{out}/_spark_metadata") else 0
            if done >= 2:
                break
            time.sleep(1)
    finally:
        q.stop()
    got = sorted((r.kind, r.id, r.seq, r.at) for r in spark.read.parquet(out).collect())
    later = datetime.timedelta(seconds=10)
    assert got == sorted([("arrival", "s", 0, T0), ("arrival", "s", 1, T0),
                          ("arrival", "z", 2, T0 + datetime.timedelta(seconds=1)),
                          ("follow_up", "s", None, T0 + later),
                          ("follow_up", "z", None, T0 + datetime.timedelta(seconds=1) + later)],
                         key=repr)


def test_running_aggregates_stream_restart(spark):
    from tidemark.sources.tables import SENSOR_READINGS
    rows = [(i, "hot" if i % 4 else "cold", 1000 + i, v, T0 + datetime.timedelta(seconds=i))
            for i, v in enumerate([20, 50, 50, 10, 30, -1, 9999, 7, 7, 3])]
    w = tempfile.mkdtemp(prefix="tidemark-run-")
    for kind in ("sum", "min", "max", "max_by", "count"):
        landing, out, ck = f"{w}/{kind}/in", f"{w}/{kind}/out", f"{w}/{kind}/ck"
        for part, half in enumerate((rows[:6], rows[6:])):
            spark.createDataFrame(half, SENSOR_READINGS).coalesce(1).write.parquet(
                f"{landing}/f{part}")
            q = (state.running_stream(read_landing(spark, landing, SENSOR_READINGS, 1), "id", kind)
                 .writeStream.format("parquet").option("checkpointLocation", ck)
                 .trigger(availableNow=True).start(out))
            q.awaitTermination()
        got = {r.seq: r for r in spark.read.parquet(out).collect()}
        assert len(got) == len(rows)
        for key in ("hot", "cold"):
            mine = [r for r in rows if r[1] == key]
            acc, best = None, None
            for n, (seq, _, ts, v, _) in enumerate(mine, 1):
                acc = {"sum": v if acc is None else acc + v,
                       "min": v if acc is None else min(acc, v),
                       "max": v if acc is None else max(acc, v),
                       "count": n, "max_by": None}[kind]
                best = (seq, v) if best is None or v >= best[1] else best
                r = got[seq]
                assert r.first_ts == mine[0][2] and r.n == n
                if kind == "max_by":
                    assert (r.holder_seq, r.holder_value) == best
                else:
                    assert r.value == acc


def test_flush_every_stream(spark):
    from tidemark.sources.tables import SENSOR_READINGS
    rows = [(i, "k", i, i, T0) for i in range(25)]
    landing = _land(spark, rows, SENSOR_READINGS, files=3)
    q, out = _run(state.flush_every_stream(read_landing(spark, landing, SENSOR_READINGS, 1)))
    q.awaitTermination()
    got = sorted((r.n, r.seq, r.readings, r.vc_sum) for r in spark.read.parquet(out).collect())
    assert got == [(10, 9, 9, sum(range(9))), (20, 19, 9, sum(range(10, 19)))]


def test_control_lookup_stream(spark):
    from tidemark.sources.tables import CONTROL_EVENTS, SENSOR_READINGS
    from tidemark.streaming import tables
    w = tempfile.mkdtemp(prefix="tidemark-ctl-")
    spark.createDataFrame([(0, 10, "1"), (1, 20, "0"), (2, 30, "x"), (3, 30, "1")],
                          CONTROL_EVENTS).write.parquet(f"{w}/controls")
    rows = [(10 + i, "s", t, 1, T0) for i, t in enumerate([5, 10, 25, 35, 30])]
    landing = _land(spark, rows, SENSOR_READINGS, files=2)
    run_to_end(tables.control_lookup_stream(spark, landing, f"{w}/controls", f"{w}/out",
                                            f"{w}/ck"))
    got = {r.seq: (r.control_seq, r.label) for r in spark.read.parquet(f"{w}/out").collect()}
    assert got == {10: (None, "other"), 11: (0, "config1"), 12: (1, "config0"),
                   13: (3, "config1"), 14: (3, "config1")}
