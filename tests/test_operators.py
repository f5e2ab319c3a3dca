"""Operators on small inputs built here, with the expected rows spelled out.

Times are epoch milliseconds.  Inputs include nulls, repeated records,
negative times and keys that dominate the input.
"""

from __future__ import annotations

import random
import re
import datetime

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
import pytest
from pyspark.sql import functions as F
from tidemark.functions.text import split_dropping_trailing, strict_int, strict_long
from tidemark.functions.time import bucket_start, sliding_starts
from tidemark.operators import event_time as et
from tidemark.operators import reconcile, records, running, text, timers, windows
from tidemark.operators.lookup import label_by_latest_control
from tidemark.plans import bus as bus_plans
from tidemark.sources.bus import decode_buy
from tidemark.operators.scan import Agg, ordered_neighbors, ordered_scan, range_chunk
from tidemark.plans.lines import route_readings

SENSORS = "seq long, id string, ts long, vc int"
BASE = 1607527990000


def sensors_df(spark, rows):
    return spark.createDataFrame(rows, SENSORS)


# --- record transforms ----------------------------------------------------------------

def test_square_powers_even_parity(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 3, 4, None, -1])],
                               "seq long, vc int")
    sq = {r.seq: r.sq for r in records.square(df, "vc", "sq").collect()}
    assert sq == {0: 1, 1: 4, 2: 9, 3: 16, 4: None, 5: 1}
    pw = records.powers(df.where("vc is not null"), "vc")
    got = [r.vc for r in pw.orderBy("seq", "power").collect()]
    assert got == [1, 1, 1, 2, 4, 8, 3, 9, 27, 4, 16, 64, -1, 1, -1]
    assert [r.vc for r in df.where(records.is_even("vc")).orderBy("seq").collect()] == [2, 4]
    par = {r.vc: r.p for r in df.where("vc is not null")
           .select("vc", records.parity_key("vc").alias("p")).collect()}
    assert par == {1: "odd", 2: "even", 3: "odd", 4: "even", -1: "odd"}


def test_powers_do_not_wrap(spark):
    df = spark.createDataFrame([(0, 2_000_000), (1, 2_147_483_647)], "seq long, vc int")
    got = {(r.seq, r.power): r.vc for r in records.powers(df, "vc").collect()}
    assert got[(0, 3)] == 8_000_000_000_000_000_000
    assert got[(1, 2)] == 2_147_483_647 ** 2
    assert got[(1, 3)] is None  # beyond 64 bits: null rather than a wrapped value


def test_split_like_the_jvm(spark):
    cases = {"a,,b,,": ["a", "", "b"], ",a": ["", "a"], ",,": [], "": [""],
             "  ": ["  "], "x\r": ["x\r"], "a,\r": ["a", "\r"]}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.t for r in df.select("line", split_dropping_trailing(
        F.col("line"), ",").alias("t")).collect()}
    assert got == cases


def test_strict_numbers(spark):
    vals = ["12", "+12", "-12", " 12", "12 ", "12\r", "4.5", "", "n/a",
            "9223372036854775807", "9223372036854775808", "2147483648", "１２"]
    df = spark.createDataFrame([(v,) for v in vals], "f string")
    got = {r.f: (r.l, r.i) for r in df.select(
        "f", strict_long(F.col("f")).alias("l"), strict_int(F.col("f")).alias("i")).collect()}
    assert got["12"] == (12, 12) and got["+12"] == (12, 12) and got["-12"] == (-12, -12)
    for bad in [" 12", "12 ", "12\r", "4.5", "", "n/a", "１２"]:
        assert got[bad] == (None, None)
    assert got["9223372036854775807"] == (9223372036854775807, None)
    assert got["9223372036854775808"] == (None, None)
    assert got["2147483648"] == (2147483648, None)


def test_parse_and_route(spark):
    lines = ["sensor1,1,1", "ws-000001,5,7", "ws-000002,6,8", "other,1,1000",
             "ws-000001,5", " ws-000001,5,7", "ws-000001,5,7,extra", ",5,7", "ws-000001,x,7"]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    parsed = records.parse_delimited_reading(df)
    valid = {r.seq for r in parsed.where("valid").collect()}
    assert valid == {0, 1, 2, 3, 5, 6, 7}
    routed = {r.seq: (r.route, r.id, r.ts, r.vc, r.text)
              for r in route_readings(parsed.where("valid")).collect()}
    assert routed[1] == ("main", "ws-000001", 5, 7, None)
    assert routed[2] == ("second", None, None, None, "ws-000002,6,8")
    assert routed[3] == ("other", None, None, 1000, None)
    assert routed[5][0] == "other"  # a padded id is a different sensor
    assert routed[7] == ("other", None, None, 7, None)  # an empty id is kept


# --- ordered scans ------------------------------------------------------------------

def _rolling_fixture(spark):
    rows = [(0, "pier", BASE + 100, 31), (1, "pier", BASE + 900, 12), (2, "dam", BASE + 350, 7),
            (3, "pier", BASE + 1700, 31), (4, "dam", BASE + 360, 5)]
    return sensors_df(spark, rows)


def test_rolling_aggregates(spark):
    df = _rolling_fixture(spark)
    for kind, want in [("sum", [31, 43, 7, 74, 12]), ("min", [31, 12, 7, 12, 5]),
                       ("max", [31, 31, 7, 31, 7])]:
        out = running.rolling(df, "id", "seq", "vc", kind, "v", chunks=2)
        got = out.orderBy("seq").collect()
        assert [r.v for r in got] == want
        assert [r["_first"]["ts"] - BASE for r in got] == [100, 100, 350, 100, 350]
    holder = running.running_holder(df, "id", "seq", "vc", chunks=3).orderBy("seq").collect()
    assert [(r.holder.ts - BASE, r.holder.vc) for r in holder] == [
        (100, 31), (100, 31), (350, 7), (1700, 31), (350, 7)]


def test_lane_totals(spark):
    df = _rolling_fixture(spark)
    dealt = running.lanes(df, "seq", 2)
    out = running.running_total(dealt, ["lane"], "seq", "vc", "t").orderBy("seq").collect()
    assert [(r.lane, r.t) for r in out] == [(0, 31), (1, 12), (0, 38), (1, 43), (0, 43)]


def test_count_flush(spark):
    df = sensors_df(spark, [(i, "k", i, i) for i in range(25)])
    out = running.flush_every(df, "id", "seq", "vc", 10).orderBy("n").collect()
    assert [(r.n, r.seq, r.readings, r.vc_sum) for r in out] == [
        (10, 9, 9, sum(range(9))), (20, 19, 9, sum(range(10, 19)))]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),
                          st.integers(-50, 50)), min_size=1, max_size=60),
       st.integers(1, 7))
def test_ordered_scan_matches_sequential(spark, rows, chunks):
    """Any chunking gives the sequential running results, copies dropped."""
    data = [(i * 3, k, v) for i, (k, v) in enumerate(rows)]
    data_with_copies = data + data[::4]
    df = spark.createDataFrame(data_with_copies, "seq long, k string, v long")
    out = ordered_scan(df, ["k"], ["seq"], range_chunk(df, "seq", chunks),
                       {"s": Agg("sum", F.col("v")), "m": Agg("max", F.col("v")),
                        "p": Agg("max", F.col("v"))}, dedupe_on=["seq"])
    prev = ordered_scan(df, ["k"], ["seq"], range_chunk(df, "seq", chunks),
                        {"p": Agg("max", F.col("v"))}, inclusive=False, dedupe_on=["seq"])
    got = {r.seq: (r.s, r.m) for r in out.collect()}
    got_prev = {r.seq: r.p for r in prev.collect()}
    pdf = pd.DataFrame(data, columns=["seq", "k", "v"])
    for key, g in pdf.groupby("k"):
        g = g.sort_values("seq")
        sums, maxes = g.v.cumsum().tolist(), g.v.cummax().tolist()
        prevs = [None] + maxes[:-1]
        for seq, s, m, p in zip(g.seq, sums, maxes, prevs):
            assert got[seq] == (s, m)
            assert got_prev[seq] == p
    assert len(got) == len(data)


def test_neighbors_across_chunks(spark):
    df = spark.createDataFrame([(i, "k" if i % 5 else "z", i * 10) for i in range(40)],
                               "seq long, key string, ts long")
    out = ordered_neighbors(df, ["key"], ["seq"], range_chunk(df, "seq", 6), ["seq"])
    got = {r.seq: (r.prev.seq if r.prev else None, r.next.seq if r.next else None)
           for r in out.collect()}
    ks = [i for i in range(40) if i % 5]
    for a, b in zip(ks, ks[1:]):
        assert got[a][1] == b and got[b][0] == a
    assert got[ks[0]][0] is None and got[ks[-1]][1] is None


# --- windows, watermarks and late data ------------------------------------------------

def test_sliding_starts_and_negative_times(spark):
    df = spark.createDataFrame([(999,), (1000,), (4000,), (5000,), (-1,)], "t long")
    got = {r.t: sorted(r.s) for r in df.select("t", sliding_starts("t", 5000, 4000)
                                              .alias("s")).collect()}
    assert got == {999: [-4000, 0], 1000: [0], 4000: [0, 4000], 5000: [4000],
                   -1: [-4000]}
    assert [r.b for r in df.select(bucket_start("t", 5000).alias("b"))
            .orderBy("t").collect()] == [-5000, 0, 0, 0, 5000]


def test_top_n_per_window(spark):
    views = spark.createDataFrame([("a", 1000), ("a", 2000), ("b", 3000), ("c", 6000),
                                   ("c", 7000), ("c", 8000), ("a", 6500), ("a", 7500)],
                                  "url string, ts long")
    counts = windows.count_per_window(views, ["url"], "ts", 10000, 5000)
    top = windows.top_n_per_window(counts, 2, "url")
    got = {(r.window_end, r.rank): (r.url, r["count"]) for r in top.collect()}
    assert got[(5000, 1)] == ("a", 2) and got[(5000, 2)] == ("b", 1)
    assert got[(10000, 1)] == ("a", 4) and got[(10000, 2)] == ("c", 3)
    assert got[(15000, 1)] == ("c", 3) and got[(15000, 2)] == ("a", 2)


def test_late_drop_counts(spark):
    times = [1000, 2000, 3000, 4000, 6000, 6999, 7000, 12000, 11000, 12000, 17000,
             13000, 22000]
    df = sensors_df(spark, [(i, "sensor1", t, 10) for i, t in enumerate(times)])
    marked = et.with_arrival_watermark(df, "seq", "ts", 2000, chunk=range_chunk(df, "seq", 4))
    counts = et.count_kept_per_window(marked, ["id"], "ts", 5000)
    got = [r["count"] for r in counts.orderBy("window_start").collect()]
    assert got == [4, 3, 3, 1, 1]


def test_marker_watermark(spark):
    df = sensors_df(spark, [(0, "s", 1000, 1), (1, "s", 6000, 1), (2, "s", 60000, 1),
                            (3, "wm-marker", 5000, 0)])
    is_marker = F.col("id") == "wm-marker"
    marked = et.with_arrival_watermark(df, "seq", F.when(is_marker, F.col("ts")), 0)
    counts = et.count_kept_per_window(marked.where(~is_marker), ["id"], "ts", 5000)
    closed = counts.where(F.col("window_end") - 1 <= 5000 - 1).collect()
    assert [(r.window_start, r["count"]) for r in closed] == [(0, 1)]


# --- joins and lookups ----------------------------------------------------------------


def test_control_lookup_keeps_every_reading(spark):
    controls = spark.createDataFrame([(0, 10, "1"), (1, 20, "0"), (2, 30, "x"),
                                      (3, 30, "1"), (4, None, "0")],
                                     "seq long, ts long, value string")
    far = 9_000_000_000_000_000
    data = sensors_df(spark, [(10, "s", 5, 1), (11, "s", 10, 1), (12, "s", 25, 1),
                              (13, "s", 35, 1), (14, "s", 30, 1), (15, "s", None, 1),
                              (16, "s", far, 1)])
    want = {10: (None, "other"), 11: (0, "config1"), 12: (1, "config0"),
            13: (3, "config1"), 14: (3, "config1"), 15: (None, "other"), 16: (3, "config1")}
    got = {r.seq: (r.control_seq, r.label)
           for r in label_by_latest_control(data, controls).collect()}
    assert got == want


@pytest.mark.parametrize("text, valid, name", [
    ('{"name":"a","ts":1}', True, "a"), ('{"name":"a","ts":1} \n', True, "a"),
    ('{"name":"a","name":"b"}', True, "b"), ('{"name":"a"} junk', False, None),
    ('{"name":"a"}]', False, None), ('{"name":"a"}} x', False, None),
    ('{"name":"a"}, {"b":1}', False, None), ('{"a":{}}, "b":1', False, None),
    ("[1]", False, None), ("", False, None)])
def test_a_buy_is_one_json_object(spark, text, valid, name):
    record = spark.createDataFrame([(bytearray(text.encode()),)], "value binary")
    row = decode_buy(record).first()
    assert (row.valid, row.name) == (valid, name)


# --- reconciliation and timers -------------------------------------------------------

def test_reconcile_fixture(spark):
    events = spark.createDataFrame(
        [(0, "order-1", "app", 1000), (1, "order-2", "app", 2000),
         (2, "order-1", "third-party", 3000), (3, "order-3", "third-party", 4000),
         # order-4: a repeat replaces the pending app record, then a late partner
         (4, "order-4", "app", 100), (5, "order-4", "app", 200),
         (6, "order-4", "third-party", 5300), (7, "order-4", "third-party", 20000)],
        "seq long, order_id string, channel string, ts long")
    got = {(r.order_id, r.status, r.app_seq, r.third_party_seq, r.decided_at)
           for r in reconcile.reconcile(events, 5000).collect()}
    assert got == {("order-1", "matched", 0, 2, 3000),
                   ("order-2", "third_party_missing", 1, None, 7000),
                   ("order-3", "app_missing", None, 3, 9000),
                   ("order-4", "third_party_missing", 5, None, 5200),
                   ("order-4", "app_missing", None, 6, 10300),
                   ("order-4", "app_missing", None, 7, 25000)}


def test_periodic_report_fixture(spark):
    views = spark.createDataFrame([(i, "u", t) for i, t in
                                   enumerate([1000, 1500, 2000, 2500, 5000])]
                                  + [(9, "v", 7)], "seq long, username string, ts long")
    got = sorted((r.username, r.report_at, r.views)
                 for r in timers.periodic_report(views, 1000).collect())
    assert got == [("u", 2000, 3), ("u", 3500, 4), ("u", 6000, 5), ("v", 1007, 1)]


def test_delayed_emit_fixture(spark):
    t = datetime.datetime(2024, 6, 3, 0, 0, 0)
    recs = spark.createDataFrame([(0, "s", t), (1, "s", t), (2, "z", t)],
                                 "seq long, id string, arrived_at timestamp")
    got = sorted((r.kind, r.id, r.seq, r.at) for r in
                 timers.delayed_emit(recs, "id", "arrived_at", 10).collect())
    later = t + datetime.timedelta(seconds=10)
    assert [g for g in got if g[0] == "follow_up"] == [("follow_up", "s", None, later),
                                                     ("follow_up", "z", None, later)]
    assert len([g for g in got if g[0] == "arrival"]) == 3


# --- text -------------------------------------------------------------------------

def test_word_counts(spark):
    # ("f", 1..4) are made-up file lines exercising empty and comma-only lines.
    df = spark.createDataFrame([("f", 1, "a,,b,,"), ("f", 2, ",a"), ("f", 3, ",,"),
                                ("f", 4, ""), ("g", 1, "a b  a")],
                               "file string, line_no long, line string")
    counts = {r.word: r["count"] for r in text.word_count(
        text.tokenize(df.where("file = 'f'"))).collect()}
    assert counts == {"a": 2, "b": 1, "": 3}
    spaced = {r.word: r["count"] for r in text.word_count(
        text.tokenize(df.where("file = 'g'"), " ")).collect()}
    assert spaced == {"a": 2, "b": 1, "": 1}
    run = text.running_word_count(text.tokenize(df), lines_per_chunk=1)
    a = [r["count"] for r in run.where("word = 'a'").orderBy("file", "line_no", "pos").collect()]
    assert a == [1, 2]


def test_key_value_lines(spark):
    df = spark.createDataFrame([(0, "a,2"), (1, "a,3,x"), (2, "b, 3"), (3, "b"), (4, ",-4")],
                               "seq long, line string")
    got = {r.seq: (r.key, r.value, r.valid) for r in records.parse_key_value(df).collect()}
    assert got == {0: ("a", 2, True), 1: ("a", 3, True), 2: (None, None, False),
                   3: (None, None, False), 4: ("", -4, True)}
    avg = (records.parse_key_value(df).where("valid and key = 'a'")
           .agg(F.avg("value")).first()[0])
    assert avg == 2.5


def _reports_by_fold(ts_by_user: dict[str, list[int]], interval: int) -> list[tuple]:
    out = []
    for user, ts in ts_by_user.items():
        ts = sorted(ts)
        deadline = None
        for t in ts:
            if deadline is None or t > deadline:
                deadline = t + interval
                out.append((user, deadline, sum(1 for x in ts if x <= deadline)))
    return sorted(out)


@pytest.mark.parametrize("width", [1, 100, 1000, 1001, 7000, 10**6])
def test_periodic_reports_under_any_chunking(spark, width):
    """A crawler that views every 600 ms never pauses for the 1 s interval, so chains of
    reports that begin at neighbouring views never merge."""
    rng = random.Random(width)
    ts = {"crawler": [600 * i for i in range(300)], "person": [0, 500, 5000, 5400, 9000],
          "busy": [rng.randrange(-20_000, 20_000) for _ in range(500)], "once": [7], "twice": [7, 7]}
    rows = [(i, u, t) for i, (u, t) in enumerate((u, t) for u, v in ts.items() for t in v)]
    views = spark.createDataFrame(rows, "seq long, username string, ts long")
    want = _reports_by_fold(ts, 1000)
    got = sorted((r.username, r.report_at, r.views)
                 for r in timers.periodic_report(views, 1000, F.floor(F.col("ts") / width)).collect())
    assert got == want


def test_quarantine_and_valid_buys_make_up_the_topic(spark, small_dir):
    decoded = bus_plans.kafka_json_source(spark, small_dir)
    held = bus_plans.quarantined_buys(spark, small_dir)
    assert held.columns == ["topic", "partition", "offset", "kafka_ts", "value"]
    assert 0 < held.count() == decoded.where("not valid").count()
