"""Live joins and reports with a deadline, one small file at a time."""

from __future__ import annotations

import glob
import time

import pytest
from pyspark.sql import functions as F

from tables import rows_of_spark
from tidemark.operators import reconcile, timers
from tidemark.session import STATE_STORE
from tidemark.sources.tables import PAGE_VIEWS, PAYMENT_EVENTS, PURCHASES
from tidemark.streaming import joins, settling
from tidemark.streaming.ingest import read_landing, run_to_end

MINUTE = 60_000


class Landing:
    """A landing folder for each schema; every call of ``add`` lands one file in it."""

    def __init__(self, spark, folder, *schemas):
        self.spark, self.folder, self.schemas, self.files = spark, str(folder), schemas, 0

    def streams(self):
        return [read_landing(self.spark, f"{self.folder}/in{i}", s, 1) for i, s in enumerate(self.schemas)]

    def add(self, *inputs):
        for i, (schema, rows) in enumerate(zip(self.schemas, inputs)):
            self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{self.folder}/in{i}/{self.files:03d}")
        self.files += 1
        time.sleep(0.02)


def view(seq, user, ts, url="/p"):
    return seq, user, url, ts, None


def test_payments_are_reported_once_due_and_corrected(spark, tmp_path):
    rows = [[(0, "o1", "app", 1000), (1, "o2", "app", 2000)],
            [(2, "o1", "third-party", 3000), (3, "o3", "third-party", 4000), (0, "o1", "app", 1000)],
            [(4, "o4", "app", 100), (5, "o4", "app", 200), (6, "o4", "third-party", 5300), (7, "o4", "app", 20_000)],
            [(8, "o2", "third-party", 6000), (9, None, "app", 21_000)]]       # o2's partner comes very late
    landing, out = Landing(spark, tmp_path, PAYMENT_EVENTS), str(tmp_path / "out")
    open_orders = []
    for part in rows:
        landing.add(part)
        run_to_end(settling.reconcile_payments(landing.streams()[0], out, str(tmp_path / "ck"), 5000))
        found = settling.read_payments(spark, out).collect()
        latest = max(r[3] for p in rows[:landing.files] for r in p if r[1])
        assert all(r.decided_at < latest for r in found)
        open_orders.append({r.order_id: r.status for r in found if r.order_id == "o2"})
    assert open_orders == [{}, {}, {"o2": "third_party_missing"}, {"o2": "matched"}]
    distinct = spark.createDataFrame([r for p in rows for r in p if r[1]], PAYMENT_EVENTS).distinct()
    want = reconcile.reconcile(distinct, 5000)
    assert rows_of_spark(settling.read_payments(spark, out, ended=True).select(want.columns)) == rows_of_spark(want)


def test_view_reports_wait_for_their_deadline(spark, tmp_path):
    parts = [[1500, 1000], [2500, 2000], [5000, 3_599_900], [3_600_500, 3_601_000, 3_599_500], [1600]]
    rows = [[view(10 * i + j, "u", t) for j, t in enumerate(p)] for i, p in enumerate(parts)]
    rows[3] += [view(90, "v", 1200), view(90, "v", 1200), view(91, None, 7), view(92, "v", None)]
    landing, out = Landing(spark, tmp_path, PAGE_VIEWS), str(tmp_path / "out")
    seen = []
    for part in rows:
        landing.add(part)
        run_to_end(settling.periodic_reports(landing.streams()[0], out, str(tmp_path / "ck"), 1000))
        seen.append({(r.report_at, r.views) for r in settling.read_reports(spark, out).collect() if r.username == "u"})
    assert seen[:3] == [set(), {(2000, 3)}, {(2000, 3), (3500, 4), (6000, 5)}]
    assert {(2000, 4), (3500, 5)} <= seen[4]                 # the last view belongs to the first report
    distinct = spark.createDataFrame([r for p in rows for r in p], PAGE_VIEWS).select("seq", "username", "ts") \
        .dropna().distinct()
    assert rows_of_spark(settling.read_reports(spark, out, ended=True)) == \
        rows_of_spark(timers.periodic_report(distinct, 1000))


def test_view_reports_take_many_users_together(spark, tmp_path):
    landing, out = Landing(spark, tmp_path, PAGE_VIEWS), str(tmp_path / "out")
    rows = [view(i, f"u{i % 1000}", -500 + 400 * (i // 1000)) for i in range(3000)]       # from before 1970 on
    landing.add(rows)
    query, = settling.periodic_reports(landing.streams()[0], out, str(tmp_path / "ck"), 1000)
    run_to_end([query])
    assert 0 < max(o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"]) <= 512
    found = {(r.username, r.report_at, r.views) for r in settling.read_reports(spark, out, ended=True).collect()}
    assert found == {(f"u{i}", 500, 3) for i in range(1000)}


def test_carts_are_reported_when_both_streams_have_passed_and_withdrawn(spark, tmp_path):
    landing, out = Landing(spark, tmp_path, PAGE_VIEWS, PURCHASES), str(tmp_path / "out")
    steps = [([view(1, "a", 0, "/cart"), view(2, "b", 0, "/cart"), view(3, "b", 10 * MINUTE, "/cart")],
              [(1, "c", 0, 5)], set()),
             ([view(4, "z", 30 * MINUTE)], [(2, "c", MINUTE, 5)], set()),          # purchases lag behind
             ([view(5, None, 31 * MINUTE)], [(3, "c", 30 * MINUTE, 5)], {1, 3}),
             ([view(1, "a", 0, "/cart")], [(4, "a", 10 * MINUTE, 5), (5, None, 0, 5)], {3})]
    for views, buys, want in steps:
        landing.add(views, buys)
        run_to_end(settling.abandoned_carts(*landing.streams(), out, str(tmp_path / "ck")))
        assert {r.seq for r in settling.read_carts(spark, out).collect()} == want


def test_pairs_come_with_the_later_record_and_old_state_is_dropped(spark, tmp_path):
    landing = Landing(spark, tmp_path, PAGE_VIEWS, PURCHASES)
    hour, kept, found = 60 * MINUTE, [], []
    for i in range(6):
        at = (100 + i * 3) * hour
        # Every purchase lands one file before the first view that belongs to it.
        views = [view(100 * i + j, "u", at - 3 * hour + j * MINUTE, f"/{i}") for j in range(-12, 8)] if i else []
        landing.add(views + views[:1] + [view(10_000 + i, None, at)], [(i, "u", at, 5), (i, "u", at, 5)])
        buys, seen = reversed(landing.streams())
        pairs = joins.purchase_view_pairs_stream(buys, seen, memory="1 hour")
        q = pairs.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck")) \
            .trigger(availableNow=True).start(str(tmp_path / "out"))
        q.awaitTermination()
        kept.append(sum(s.numRowsTotal for s in q.lastProgress.stateOperators))
        found.append(spark.read.parquet(str(tmp_path / "out")).count())
    assert found == [0, 16, 32, 48, 64, 80]              # ten minutes before to five after
    assert max(kept[3:]) <= max(kept[:3])


def _busy_user(spark, tmp_path):
    """One user with 300 views and 20 purchases within five minutes, and copies of them."""
    landing = Landing(spark, tmp_path, PAGE_VIEWS, PURCHASES)
    views, buys = [view(i, "u", 1000 * i) for i in range(1, 301)], [(i, "u", 15_000 * i, 5) for i in range(1, 21)]
    landing.add(views + views[:9], buys + buys[:9])
    return reversed(landing.streams())


def test_views_of_a_busy_user_are_joined_in_packs(spark, tmp_path):
    q = joins.purchase_view_pairs_stream(*_busy_user(spark, tmp_path)).writeStream.format("parquet") \
        .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start(str(tmp_path / "out"))
    q.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).distinct().count() == 20 * 300
    joined = [s.numRowsTotal for p in q.recentProgress for s in p.stateOperators if "Join" in s.operatorName]
    assert 0 < max(joined) <= 3                        # one pack of views, and one of purchases in each slot


def test_journeys_do_not_spread_out_the_views(spark, tmp_path):
    near = joins.purchases_with_views_stream(*_busy_user(spark, tmp_path))
    near.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck")) \
        .trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
    found = spark.read.parquet(str(tmp_path / "out")).select("purchase_id", F.size("near").alias("views")).collect()
    assert sorted(map(tuple, found)) == [(i, 300) for i in range(1, 21)]


def test_jobs_start_in_a_session_without_the_librarys_settings(spark, tmp_path):
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    plain = spark.newSession()
    for start in (settling.periodic_reports, settling.reconcile_payments):
        plain.conf.set(STATE_STORE, default)
        name = start.__name__
        schema, row = (PAGE_VIEWS, view(1, "u", 5)) if name == "periodic_reports" else \
            (PAYMENT_EVENTS, (1, "o", "app", 5))
        landing = Landing(plain, tmp_path / name, schema)
        landing.add([row])
        run_to_end(start(landing.streams()[0], str(tmp_path / name / "out"), str(tmp_path / name / "ck")))
        assert glob.glob(str(tmp_path / name / "out/results/batch=0/*.parquet"))


@pytest.mark.parametrize("rows", [[], [(7, None, 100, 5)]])
def test_purchases_without_views_or_user_have_journeys(spark, tmp_path, rows):
    landing, out = Landing(spark, tmp_path, PAGE_VIEWS, PURCHASES), str(tmp_path / "out")
    landing.add([view(1, "u", 100), view(2, None, 100), view(3, "u", None)], rows + [(8, "other", 100, 5)])
    views, buys = landing.streams()
    run_to_end(joins.purchase_journeys_stream(buys, views, out, str(tmp_path / "ck")))
    found = joins.read_journeys(spark, out)
    assert {r.purchase_id for r in found.collect()} == {8, *(r[0] for r in rows)}
    assert found.where((F.col("views") > 0) | F.col("entry_url").isNotNull()).isEmpty()
