"""Outcomes that a stream settles at a deadline, written once event time has passed it.

Many answers about an order or a user are open until a deadline: a payment is missing
only when its partner has stayed away long enough.  Each micro-batch settles the keys
that it touches, from all their records.  What is not due yet waits in a table of
pending keys, and is written by the first micro-batch that takes event time past its
deadline.  A record that comes later settles its key again, which replaces what was
written before.

Each micro-batch with number N writes its own folders ``batch=N``: ``results`` (the keys
that changed, each with all outcomes that are due), ``pending`` (keys with outcomes that
are not) and ``progress`` (the time that each input has reached).  It reads only earlier
ones, so a repeated micro-batch writes the same.  Deadlines lie a short time ahead, so
few keys are pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.tables import folder_ids, maybe_snapshot, read_versioned

NEVER = -(1 << 63)


def write_due(changes: DataFrame, reached: list[int | None], batch_id: int, output: str,
              keys: list[str], deadline: str) -> None:
    """Write the outcomes that are due after one micro-batch.

    ``changes`` has one row for each changed key: ``keys``, which are not null, and
    ``outcomes``, an array of structs with the field ``deadline`` in epoch
    milliseconds.  ``reached`` is the latest time in the micro-batch for each input;
    event time is what all inputs have reached.
    """
    spark = changes.sparkSession
    earlier = [i for i in folder_ids(spark, f"{output}/progress", "batch") if i < batch_id]
    old = [NEVER] * len(reached)
    if earlier:
        old = list(spark.read.parquet(f"{output}/progress/batch={earlier[-1]}").first()["reached"])
    new = [max(a, NEVER if b is None else b) for a, b in zip(old, reached)]
    before, now = min(old), min(new)
    current = changes.select(*keys, "outcomes", F.lit(True).alias("_changed"))
    if earlier:
        waiting = spark.read.schema(changes.select(*keys, "outcomes").schema) \
            .parquet(f"{output}/pending/batch={earlier[-1]}")
        current = current.unionByName(waiting.join(changes.select(*keys), keys, "left_anti")
                                      .withColumn("_changed", F.lit(False)))
    current = current.persist()
    passed = current.where(F.col("_changed") | F.exists(
        "outcomes", lambda o: (o[deadline] >= before) & (o[deadline] < now)))
    for name, rows in (
            ("results", passed.select(*keys, F.filter("outcomes", lambda o: o[deadline] < now).alias("outcomes"))),
            ("pending", current.where(F.exists("outcomes", lambda o: o[deadline] >= now)).drop("_changed")),
            ("progress", spark.createDataFrame([(new,)], "reached array<long>"))):
        rows.write.mode("overwrite").parquet(f"{output}/{name}/batch={batch_id}")
    maybe_snapshot(spark, f"{output}/results", batch_id, keys, ["outcomes"])
    current.unpersist()


def read_due(spark: SparkSession, output: str, keys: list[str], ended: bool = False) -> DataFrame:
    """``keys`` and the fields of all outcomes that are due; if the input has
    ``ended``, of all outcomes."""
    rows = read_versioned(spark, f"{output}/results", keys, ["outcomes"])
    if ended:
        last = folder_ids(spark, f"{output}/progress", "batch")[-1]
        waiting = spark.read.schema(rows.schema).parquet(f"{output}/pending/batch={last}")
        rows = rows.join(waiting, keys, "left_anti").unionByName(waiting)
    return rows.select(*keys, F.inline("outcomes"))
