"""As-of lookup of a low-volume control stream.

Each data record is labelled by the control in force at its event time: the
control with the largest ``(ts, seq)`` among those with ``ts`` at or before
the record's.

Controls are few, so an index of them goes to every task, and records stay where they
are.  The index cuts time into slots, about as many as there are controls, and lists the
controls in force in each; a record looks up its slot and finds its control among a few.
Controls that take more than ``INDEX_BYTES`` are merged with the records in time order
instead, and a parallel scan carries the latest one forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, ordered_scan, range_chunk

INDEX_BYTES = 64 << 20
ROW_BYTES = 64           # a row of the index without its value, generously


def control_label(value: F.Column) -> F.Column:
    """``config1`` for exactly "1", ``config0`` for exactly "0", else ``other``."""
    return (F.when(value == F.lit("1"), F.lit("config1"))
            .when(value == F.lit("0"), F.lit("config0"))
            .otherwise(F.lit("other")))


def label_by_latest_control(data: DataFrame, controls: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Add ``control_seq`` (null when no control is in force) and ``label``.

    Every record is kept; one without a ``ts`` has no control in force.
    Controls without a ``ts`` are never in force.
    """
    timed = controls.where(F.col("ts").isNotNull())
    count, size, ends = timed.agg(
        F.count("*"), F.sum(F.coalesce(F.octet_length("value"), F.lit(0)) + ROW_BYTES),
        F.percentile_approx("ts", [0.01, 0.99])).first()
    # A control is listed once in each slot that it reaches into: at most three times on average.
    if 3 * (size or 0) <= index_bytes:
        found = _by_index(data, timed, count, ends or [0, 0])
    else:
        found = _by_scan(data, timed)
    return found.withColumn("label", control_label(F.col("_v"))).drop("_v")


def _by_index(data: DataFrame, controls: DataFrame, count: int, ends: list[int]) -> DataFrame:
    slots, low = max(2 * count, 1), ends[0]
    width = max((ends[1] - low) // slots, 1)

    def slot(ts: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(slots), F.floor((ts - low) / width)))

    latest = controls.groupBy("ts").agg(F.max(F.struct("seq", "value")).alias("c"))
    until = F.lead("ts").over(Window.orderBy("ts"))
    index = latest.select(F.col("ts").alias("_from"), until.alias("_until"), F.col("c.seq").alias("control_seq"),
                          F.col("c.value").alias("_v"))
    last = F.when(F.col("_until").isNull(), F.lit(slots)).otherwise(slot(F.col("_until") - 1))
    index = index.withColumn("_slot", F.explode(F.sequence(slot(F.col("_from")), last.cast("bigint"))))
    in_force = (slot(F.col("ts")) == F.col("_slot")) & (F.col("ts") >= F.col("_from")) \
        & (F.col("_until").isNull() | (F.col("ts") < F.col("_until")))
    # The slot of a record without a time is the first one, but the time range leaves it out.
    return data.join(F.broadcast(index), in_force, "left").select(*data.columns, "control_seq", "_v")


def _by_scan(data: DataFrame, controls: DataFrame) -> DataFrame:
    control = "struct<ts:bigint,seq:bigint,value:string>"
    c = controls.select(
        F.col("ts").alias("_t"), F.lit(0).alias("_kind"), F.col("seq").alias("_s"),
        F.struct("ts", "seq", "value").cast(control).alias("_ctl"))
    d = data.where(F.col("ts").isNotNull()).select(
        F.col("ts").alias("_t"), F.lit(1).alias("_kind"), F.col("seq").alias("_s"),
        F.lit(None).cast(control).alias("_ctl"), F.struct(*data.columns).alias("_row"))
    # At equal times controls come first.
    merged = c.withColumn("_row", F.lit(None).cast(d.schema["_row"].dataType)).unionByName(d)
    scanned = ordered_scan(merged, [], ["_t", "_kind", "_s"], range_chunk(merged, "_t"),
                           {"_latest": Agg("max", F.col("_ctl"))})
    timed = scanned.where(F.col("_kind") == 1).select(
        "_row.*", F.col("_latest.seq").alias("control_seq"), F.col("_latest.value").alias("_v"))
    return timed.union(data.where(F.col("ts").isNull()).select(
        *data.columns, F.lit(None).cast("bigint").alias("control_seq"), F.lit(None).cast("string").alias("_v")))
