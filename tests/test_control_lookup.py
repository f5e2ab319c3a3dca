"""The control lookup by a broadcast index and by a scan."""

from __future__ import annotations

import random

import pytest

from tidemark.operators.lookup import INDEX_BYTES, label_by_latest_control

ROWS = "seq long, ts long, value string"


def in_force(controls, ts):
    seen = [(t, s, v) for s, t, v in controls if t is not None and ts is not None and t <= ts]
    latest = max(seen, key=lambda c: c[:2]) if seen else (None, None, None)
    return latest[1], {"1": "config1", "0": "config0"}.get(latest[2], "other")


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 0])
@pytest.mark.parametrize("n", [0, 1, 2, 300])
def test_each_record_gets_the_latest_control(spark, n, index_bytes):
    rng = random.Random(n)
    # Most controls in one hour, some at once, one ages before and one without a time.
    times = [rng.choice([0, rng.randrange(3_600_000), 5_000, 10**12]) for _ in range(n)]
    controls = [(i, t, rng.choice(["1", "0", "off", None])) for i, t in enumerate(times)] + [(n, None, "1")]
    records = [(i, rng.choice([None, -5, 0, 5_000, 10**12 + 1, rng.randrange(3_600_000)]), "x") for i in range(200)]
    found = label_by_latest_control(spark.createDataFrame(records, ROWS), spark.createDataFrame(controls, ROWS),
                                    index_bytes)
    assert found.columns == ["seq", "ts", "value", "control_seq", "label"]
    assert sorted((r.seq, r.control_seq, r.label) for r in found.collect()) == \
        [(s, *in_force(controls, ts)) for s, ts, _ in records]


def test_records_stay_where_they_are(spark, capsys):
    records = spark.range(100).selectExpr("id as seq", "id as ts")
    controls = spark.createDataFrame([(1, 5, "1"), (2, 9, "0")], ROWS)
    label_by_latest_control(records, controls).explain()
    plan = capsys.readouterr().out
    to_records = plan[:plan.index("BroadcastExchange")]
    assert "BroadcastHashJoin" in to_records and "Exchange" not in to_records
