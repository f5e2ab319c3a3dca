"""Streaming jobs on small landing folders built here: every job is stopped
after part of its input and restarted from its checkpoint, and must neither
lose nor repeat records."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.sources.custom import SensorFeedSource
from tidemark.sources.parts import TextPartWriter
from tidemark.sources.tables import PAGE_VIEWS, SENSOR_LINES, SENSOR_READINGS
from tidemark.sources.text import read_text_folder
from tidemark.streaming import ingest, tables

T0 = datetime.datetime(2024, 6, 3, 0, 0, 0)


def _at(seconds: float) -> datetime.datetime:
    return T0 + datetime.timedelta(seconds=seconds)


def _land(spark, rows, schema, landing: str, name: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/{name}")


def _work() -> str:
    return tempfile.mkdtemp(prefix="tidemark-stream-")


def test_landing_lines_restart(spark):
    w = _work()
    # Made-up raw lines: padding, carriage return, blank and non-ASCII text.
    lines = [(i, line, _at(i)) for i, line in enumerate(
        ["a,1,2", " b , 1 ,2 ", "c,1,2\r", "", "\t", "ĉ,1,2", "d,1,2", "e,1,2"])]
    _land(spark, lines[:4], "seq long, line string, arrived_at timestamp", f"{w}/in", "f0")
    ingest.run_to_end(ingest.ingest_landing_lines(spark, f"{w}/in", f"{w}/out", f"{w}/ck"))
    # the second file carries a redelivered copy of seq 2
    _land(spark, lines[4:] + [lines[2]], "seq long, line string, arrived_at timestamp",
          f"{w}/in", "f1")
    ingest.run_to_end(ingest.ingest_landing_lines(spark, f"{w}/in", f"{w}/out", f"{w}/ck"))
    got = sorted((r.seq, r.line) for r in spark.read.parquet(f"{w}/out").collect())
    assert got == [(s, line) for s, line, _ in lines]


def test_lines_that_land_days_late_are_kept(spark):
    w = _work()
    schema = "seq long, line string, arrived_at timestamp"
    for name, rows in (("f0", [(5, "e,1,2", _at(90_000)), (6, "f,1,2", _at(180_000))]),
                       ("f1", [(1, "a,1,2", _at(0)), (5, "e,1,2", _at(90_000))])):
        _land(spark, rows, schema, f"{w}/in", name)
        ingest.run_to_end(ingest.ingest_landing_lines(spark, f"{w}/in", f"{w}/out", f"{w}/ck"))
    assert sorted(r.seq for r in spark.read.parquet(f"{w}/out").collect()) == [1, 5, 6]


def test_sensor_lines_quarantine(spark):
    w = _work()
    rows = [(0, "s1,1000,5", _at(0)), (1, "s1,1000", _at(1)), (2, "s1,x,5", _at(2)),
            (3, "s2,2000,-7,extra", _at(3))]
    _land(spark, rows, SENSOR_LINES, f"{w}/in", "f0")
    ingest.run_to_end(ingest.ingest_sensor_lines(spark, f"{w}/in", f"{w}/r", f"{w}/q",
                                                 f"{w}/ck"))
    good = sorted((r.seq, r.id, r.ts, r.vc) for r in spark.read.parquet(f"{w}/r").collect())
    bad = sorted((r.seq, r.line) for r in spark.read.parquet(f"{w}/q").collect())
    assert good == [(0, "s1", 1000, 5), (3, "s2", 2000, -7)]
    assert bad == [(1, "s1,1000"), (2, "s1,x,5")]


def test_page_views_partitioned_by_date(spark):
    w = _work()
    day = 86_400_000
    rows = [(0, "u", "/a", 5, _at(0)), (1, " u", "/a", day + 5, _at(1)),
            (2, None, "/a", 5, _at(2)), (3, "u", None, 5, _at(3)), (4, "u", "/b", None, _at(4))]
    _land(spark, rows, PAGE_VIEWS, f"{w}/in", "f0")
    ingest.run_to_end(ingest.ingest_page_views(spark, f"{w}/in", f"{w}/a", f"{w}/q", f"{w}/ck"))
    dates = sorted(d for d in os.listdir(f"{w}/a") if d.startswith("event_date="))
    assert dates == ["event_date=1970-01-01", "event_date=1970-01-02"]
    assert sorted(r.seq for r in spark.read.parquet(f"{w}/a").collect()) == [0, 1]
    assert sorted(r.seq for r in spark.read.parquet(f"{w}/q").collect()) == [2, 3, 4]


def test_rolling_text_sink_restart(spark):
    w = _work()
    rows = [(i, f"s{i % 2}", 1000 * i, None if i == 3 else i) for i in range(6)]
    with_time = [(*r, _at(i)) for i, r in enumerate(rows)]
    _land(spark, with_time[:3], SENSOR_READINGS, f"{w}/in", "f0")
    ingest.run_to_end(ingest.rolling_text_sink(spark, f"{w}/in", f"{w}/out", f"{w}/ck",
                                               trigger={"availableNow": True}))
    _land(spark, with_time[3:] + with_time[:1], SENSOR_READINGS, f"{w}/in", "f1")
    ingest.run_to_end(ingest.rolling_text_sink(spark, f"{w}/in", f"{w}/out", f"{w}/ck",
                                               trigger={"availableNow": True}))
    got = sorted(r.line for r in ingest.read_committed_text(spark, f"{w}/out").collect())
    want = sorted(f"{s},{i},{t},{'' if v is None else v}" for s, i, t, v in rows)
    assert got == want


def test_resumable_lanes(spark):
    w = _work()
    rows = [(i * 10, "s", i, i, _at(i)) for i in range(7)]
    _land(spark, rows[:4], SENSOR_READINGS, f"{w}/in", "f0")
    ingest.run_to_end(tables.resumable_lane_count(spark, f"{w}/in", f"{w}/out", f"{w}/ck"))
    _land(spark, rows[4:], SENSOR_READINGS, f"{w}/in", "f1")
    ingest.run_to_end(tables.resumable_lane_count(spark, f"{w}/in", f"{w}/out", f"{w}/ck"))
    got = [r["count"] for r in tables.read_lane_counts(spark, f"{w}/out").orderBy("seq").collect()]
    assert got == [1, 1, 1, 2, 2, 2, 3]


def test_word_count_table_restart(spark):
    w = _work()
    spark.createDataFrame([("a,b",), ("a",), ("",)], "value string").coalesce(1) \
        .write.text(f"{w}/in/0")
    ingest.run_to_end(tables.word_count_table(spark, f"{w}/in", f"{w}/t", f"{w}/ck"))
    spark.createDataFrame([("b,c,,",)], "value string").coalesce(1).write.text(f"{w}/in/1")
    ingest.run_to_end(tables.word_count_table(spark, f"{w}/in", f"{w}/t", f"{w}/ck"))
    got = {r.word: r["count"] for r in tables.read_word_counts(spark, f"{w}/t").collect()}
    assert got == {"a": 2, "b": 2, "c": 1, "": 1}


def test_word_counts_are_kept_in_the_table_alone(spark):
    w = _work()
    for i in range(3):
        spark.createDataFrame([("a,b",), (f"a,{i}",)], "value string").coalesce(1).write.text(f"{w}/in/{i}")
    query, = tables.word_count_table(spark, f"{w}/in", f"{w}/t", f"{w}/ck", files_per_batch=1)
    ingest.run_to_end([query])
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)
    assert {r.word: r["count"] for r in tables.read_word_counts(spark, f"{w}/t").collect()} == \
        {"a": 6, "b": 3, "0": 1, "1": 1, "2": 1}


def test_bucket_merge_restart(spark):
    w = _work()
    rows = [(0, "u", "/a", 1000, _at(0)), (1, "u", "/a", 2000, _at(1)),
            (2, "u", "/a", 6000, _at(2))]
    _land(spark, rows, PAGE_VIEWS, f"{w}/in", "f0")
    ingest.run_to_end(tables.bucket_count_merge(spark, f"{w}/in", f"{w}/t", f"{w}/ck"))
    # a late view for the first bucket arrives after the restart
    _land(spark, [(3, "u", "/a", 3000, _at(3)), (4, "u", None, 3000, _at(4))], PAGE_VIEWS,
          f"{w}/in", "f1")
    ingest.run_to_end(tables.bucket_count_merge(spark, f"{w}/in", f"{w}/t", f"{w}/ck"))
    got = sorted((r.url, r.window_start, r["count"])
                 for r in tables.read_bucket_totals(spark, f"{w}/t").collect())
    assert got == [("/a", 0, 3), ("/a", 5000, 1)]


def test_bucket_merge_tells_copies_without_a_state_store(spark):
    w = _work()
    for i, seqs in enumerate(([5, 9, 9], [9, 7, 5], [12, 7, 5])):
        _land(spark, [(s, "u", "/a", 1000, _at(0)) for s in seqs], PAGE_VIEWS, f"{w}/in", f"f{i}")
        queries = tables.bucket_count_merge(spark, f"{w}/in", f"{w}/t", f"{w}/ck")
        ingest.run_to_end(queries)
        assert not queries[0].lastProgress.stateOperators
    assert [r["count"] for r in tables.read_bucket_totals(spark, f"{w}/t").collect()] == [4]


def test_text_folder_numbers_lines(spark):
    w = _work()
    os.makedirs(f"{w}/docs/sub")
    # Made-up files: an empty line, a carriage return and a long line.
    files = {"one.txt": ["a,b", "", "c\r", "x" * 5000], "sub/two+three.txt": ["z"]}
    for name, lines in files.items():
        with open(f"{w}/docs/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    got = sorted((r.file, r.line_no, r.line) for r in read_text_folder(spark, f"{w}/docs").collect())
    want = sorted((name, i + 1, line) for name, lines in files.items()
                  for i, line in enumerate(lines))
    assert got == want


def test_text_folder_splits_large_files(spark):
    w = _work()
    os.makedirs(f"{w}/docs")
    lines = [f"line {i}" for i in range(20000)]
    with open(f"{w}/docs/big.txt", "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_text_folder(spark, f"{w}/docs")
        assert df.rdd.getNumPartitions() >= 1
        got = {r.line_no: r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: line for i, line in enumerate(lines)}


def test_feed_source_replays_partitions(spark):
    w = _work()
    spark.dataSource.register(SensorFeedSource)
    rows = [(i, f"s{i % 3}", 1000 * i, i, _at(i)) for i in range(40)]

    def land(sel):
        for p in range(4):
            part = [r for r in sel if r[0] % 4 == p]
            spark.createDataFrame(part, SENSOR_READINGS).coalesce(1).write.mode("append") \
                .parquet(f"{w}/feed/p={p}")

    land(rows[:20])
    q = ingest.ingest_sensor_feed(spark, f"{w}/feed", f"{w}/out", f"{w}/ck")
    q.processAllAvailable()
    q.stop()
    land(rows[20:] + rows[5:6])
    q = ingest.ingest_sensor_feed(spark, f"{w}/feed", f"{w}/out", f"{w}/ck")
    q.processAllAvailable()
    q.stop()
    out = spark.read.parquet(f"{w}/out")
    got = sorted((r.seq, r.id, r.ts, r.vc) for r in out.collect())
    assert got == [r[:4] for r in rows]
    assert out.where(F.unix_millis("event_time") != F.col("ts")).count() == 0
    batch = spark.read.format("sensor_feed").load(f"{w}/feed")
    assert batch.count() == 41


def _feed_file(path, seqs, mtime):
    """One file of a feed partition, with several row groups, of a given age."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    table = pa.table({"seq": seqs, "id": ["s"] * len(seqs), "ts": [1000 * i for i in seqs],
                      "vc": pa.array([1] * len(seqs), pa.int32()), "arrived_at": [_at(i) for i in seqs]})
    pq.write_table(table, path, row_group_size=3)
    os.utime(path, (mtime, mtime))


def test_feed_files_in_any_order_under_a_row_limit(spark, tmp_path):
    """An older file that appears later shifts no position, also across a restart."""
    spark.dataSource.register(SensorFeedSource)
    feed, sizes = str(tmp_path / "feed"), []
    steps = [[("p=0/b", range(10, 20), 2000), ("p=1/a", range(100, 104), 2000)],
             [("p=0/a", range(0, 10), 1000), ("p=2/a", range(200, 207), 500)], [], [("p=0/c", range(30, 31), 1)]]
    for files in steps:
        for name, seqs, mtime in files:
            _feed_file(f"{feed}/{name}.parquet", list(seqs), mtime)
        stream = spark.readStream.format("sensor_feed").option("log", str(tmp_path / "log")) \
            .option("maxRowsPerPartition", 4).load(feed)
        q = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck")) \
            .start(str(tmp_path / "out"))
        q.processAllAvailable()
        sizes += [p.numInputRows for p in q.recentProgress]
        q.stop()
    got = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r.seq for r in got.collect()) == [*range(20), 30, *range(100, 104), *range(200, 207)]
    assert 0 < max(sizes) <= 3 * 4
    with pytest.raises(Exception, match="log"):
        spark.readStream.format("sensor_feed").load(feed).writeStream.format("noop") \
            .option("checkpointLocation", str(tmp_path / "ck2")).start().processAllAvailable()


def _texts(*columns):
    return iter([pa.RecordBatch.from_arrays([pa.array(c, pa.string())], ["value"]) for c in columns])


def test_parts_stay_under_their_limit_and_appear_once(tmp_path):
    lines = ["é" * (i % 7) for i in range(200)] + [None, "x" * 90, "end"]
    writer = TextPartWriter(str(tmp_path), 50)
    first, repeated = (writer.write(_texts(lines[:120], [], lines[120:])) for _ in range(2))
    assert not list(tmp_path.glob("part-*"))                       # nothing is visible before the commit
    writer.commit([first, None], 3)
    parts = sorted(tmp_path.glob("part-*"))
    assert "".join(p.read_text() for p in parts) == "".join(f"{line or ''}\n" for line in lines)
    assert [p.stat().st_size for p in parts if p.stat().st_size > 50] == [91]     # the long line, alone
    # The micro-batch is repeated, after a stop between listing and naming its parts.
    parts[0].rename(tmp_path / first.parts[0])
    writer.commit([repeated], 3)
    assert sorted(tmp_path.glob("part-*")) == parts and not list(tmp_path.glob("_hidden/*"))


def test_snapshots_give_the_same_tables(spark, monkeypatch):
    """With a snapshot after every batch, merges and reads use the snapshots
    and still give the same totals across a restart."""
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 1)
    test_bucket_merge_restart(spark)
    test_word_count_table_restart(spark)
