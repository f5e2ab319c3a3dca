"""Jobs without a reference statement, against row-by-row Python versions."""

from __future__ import annotations

import os

import pytest

import brute
from tables import data_root, rows_of_spark
from tidemark.plans import bus, payments, sensors

FOLDERS = ["sf0.01", "odd"]


def _folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconcile_payments(spark, folder):
    got = rows_of_spark(payments.reconcile_payments(spark, _folder(folder)))
    assert got == brute.reconcile(_folder(folder))
    assert {r[1] for r in got} == {"matched", "app_missing", "third_party_missing"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciliation_summary(spark, folder):
    got = rows_of_spark(payments.reconciliation_summary(spark, _folder(folder)))
    assert got == brute.reconciliation_summary(_folder(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_kafka_text_source(spark, folder):
    df = bus.kafka_text_source(spark, _folder(folder))
    got = rows_of_spark(df.select("topic", "partition", "offset", "value_text"))
    assert got == brute.kafka_text(_folder(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_kafka_json_source(spark, folder):
    df = bus.kafka_json_source(spark, _folder(folder))
    got = rows_of_spark(df.select("topic", "partition", "offset", "name", "ts", "valid"))
    assert got == brute.kafka_json(_folder(folder))
    # event_time is the UTC instant of ts
    bad = df.where("(ts is null) <> (event_time is null) or unix_millis(event_time) <> ts")
    assert bad.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_kafka_buy_counts(spark, folder):
    got = rows_of_spark(bus.kafka_buy_counts(spark, _folder(folder)))
    assert got == brute.kafka_buy_counts(_folder(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_kafka_json_producer(spark, folder):
    got = rows_of_spark(bus.kafka_json_producer(spark, _folder(folder)))
    assert got == brute.producer(_folder(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_vc_quantiles(spark, folder):
    exact = brute.vc_per_sensor_hour(_folder(folder))
    rows = sensors.approx_vc_quantiles(spark, _folder(folder)).collect()
    assert len(rows) == len(exact)
    for r in rows:
        values = exact[(r.id, r.window_start)]
        assert r.readings == len(values)
        assert brute.rank_ok(values, r.p50, 0.5)
        assert brute.rank_ok(values, r.p95, 0.95)
