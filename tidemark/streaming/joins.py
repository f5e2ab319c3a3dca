"""Interval joins of two live streams: purchases and the page views around them.

Both sides stay in the state store until event time is so far ahead that no partner
can come, counting the disorder that is allowed (``memory``).  As in the join of stored
tables, users are cut into time slots as wide as the interval, so a busy one is spread
over many tasks.  What a micro-batch brings for a user and slot is kept in packs, since the
state store is read once for each pair that it joins: packs are few where pairs are many.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import event_time
from tidemark.session import use_disk_state

# Packs are made in Python workers, which need pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMORY = "24 hours"
PURCHASE = ["purchase_id", "username", "ts", "amount_cents"]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``owner``, ``closes`` and ``record``, with all records of an owner and slot in one array."""
    for batch in batches:
        if not len(batch):
            continue
        rows = batch.take(pc.sort_indices(batch, [("owner", "ascending"), ("closes", "ascending")]))
        owner, closes, record = (rows.column(i) for i in range(3))
        new = np.ones(len(rows), bool)
        new[1:] = np.logical_or(*[pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in (owner, closes)])
        first = np.flatnonzero(new)
        records = pa.ListArray.from_arrays(pa.array(np.append(first, len(rows)), pa.int32()), record)
        yield pa.RecordBatch.from_arrays([owner.take(first), closes.take(first), records], ["owner", "closes", "records"])


def _packed(rows: DataFrame, name: str, identity: str, slot: Column, record: list[str | Column],
            ends: Callable[[Column], Column], memory: str) -> DataFrame:
    """The records with user and time, each once, as arrays ``name`` by user and ``slot``, which
    stands as the time at which it ``ends``."""
    once = rows.where("username is not null and ts is not null").withColumn("slot", slot).select(
        F.col("username").alias("owner"), event_time(ends(F.col("slot"))).alias("closes"),
        F.struct(*record).alias("record"), F.col(identity).alias("identity")) \
        .withWatermark("closes", memory).dropDuplicatesWithinWatermark(["identity", "closes"]).drop("identity")
    # The field ``closes`` carries the watermark along.
    owner, closes, one = once.schema.fields
    return once.repartition("owner", "closes") \
        .mapInArrow(_pack, T.StructType([owner, closes, T.StructField("records", T.ArrayType(one.dataType))])) \
        .select(F.col("owner").alias(f"{name}_owner"), F.col("closes").alias(f"{name}_closes"), F.col("records").alias(name))


def purchases_with_views_stream(buys: DataFrame, views: DataFrame, before_ms: int = 600_000,
                                after_ms: int = 300_000, memory: str = MEMORY) -> DataFrame:
    """Each purchase of the stream ``buys`` with an array ``near`` of the same user's views of the
    stream ``views`` in ``[ts - before_ms, ts + after_ms]``: ``view_ts``, ``view_seq`` and ``url``.

    A purchase comes again with every pack of views that has some near it.  Copies count
    once.  Only records that are more than ``memory`` behind what both streams have reached
    are ignored.
    """
    use_disk_state(buys.sparkSession)
    width = before_ms + after_ms + 1

    def ends(slot: Column) -> Column:
        """When no purchase near a view of the slot can follow."""
        return (slot + 1) * width + before_ms

    # A slot ends up to this long after its records.
    memory = f"{memory} {width + before_ms + after_ms} milliseconds"
    left = _packed(buys, "buys", "purchase_id", F.explode(F.sequence(
        F.floor((F.col("ts") - before_ms) / width), F.floor((F.col("ts") + after_ms) / width))), buys.columns, ends, memory)
    right = _packed(views, "views", "seq", F.floor(F.col("ts") / width),
                    [F.col("ts").alias("view_ts"), F.col("seq").alias("view_seq"), "url"], ends, memory)

    def with_near(buy: Column) -> Column:
        near = F.filter("views", lambda v: v["view_ts"].between(buy["ts"] - before_ms, buy["ts"] + after_ms))
        return F.struct(*[buy[name].alias(name) for name in buys.columns], near.alias("near"))

    return left.join(right, F.expr("buys_owner = views_owner and buys_closes = views_closes")) \
        .select(F.inline(F.transform("buys", with_near))).where(F.size("near") > 0)


def purchase_view_pairs_stream(buys: DataFrame, views: DataFrame, before_ms: int = 600_000,
                               after_ms: int = 300_000, memory: str = MEMORY) -> DataFrame:
    """Each purchase of the stream ``buys`` with the same user's views of the stream
    ``views`` in ``[ts - before_ms, ts + after_ms]``.

    The columns of ``buys`` come with ``view_seq``, ``view_ts`` and ``url``.  A pair is
    written with the later of its records.  Copies count once.  Only records that are
    more than ``memory`` behind what both streams have reached are ignored.
    """
    return purchases_with_views_stream(buys, views, before_ms, after_ms, memory) \
        .select(*buys.columns, F.inline("near")).select(*buys.columns, "view_seq", "view_ts", "url")


# --- purchases with their journeys ---------------------------------------------------------------

def _joined_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(PURCHASE).agg(F.sum("views").alias("views"), F.min("entry").alias("entry"),
                                       F.max("last").alias("last"), F.min("next").alias("next"))


def purchase_journeys_stream(buys: DataFrame, views: DataFrame, output: str, checkpoint: str,
                             before_ms: int = 600_000, after_ms: int = 300_000, memory: str = MEMORY,
                             trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep a table of every purchase with the views around it.

    Each micro-batch writes what it adds to a purchase (a number of views, the first
    and the last), and :func:`read_journeys` puts the parts together.  A purchase is
    there as soon as it arrives, with or without views or a user.
    """
    buys = buys.select(PURCHASE)
    near = purchases_with_views_stream(buys, views, before_ms, after_ms, memory)
    earlier = F.filter("near", lambda v: v["view_ts"] <= F.col("ts"))
    part = {"views": F.size("near").cast("long"), "entry": F.array_min(earlier), "last": F.array_max(earlier),
            "next": F.array_min(F.filter("near", lambda v: v["view_ts"] > F.col("ts")))}
    found = near.select(*PURCHASE, *[value.alias(name) for name, value in part.items()])
    alone = buys.select(*PURCHASE, F.lit(0).cast("long").alias("views"), *[
        F.lit(None).cast(found.schema[name].dataType).alias(name) for name in ("entry", "last", "next")])
    parts = found.unionByName(alone)

    def step(batch: DataFrame, batch_id: int) -> None:
        _joined_parts(batch).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return [parts.writeStream.foreachBatch(step).option("checkpointLocation", f"{checkpoint}/journeys")
            .trigger(**(trigger or {"availableNow": True})).start()]


def read_journeys(spark: SparkSession, output: str) -> DataFrame:
    """One row for each purchase: its fields, the number of ``views`` around it,
    ``entry_url`` and ``last_url`` (the first and the last up to it) and ``next_url``."""
    return _joined_parts(spark.read.parquet(output)) \
        .select(*PURCHASE, "views", F.col("entry.url").alias("entry_url"), F.col("last.url").alias("last_url"),
                F.col("next.url").alias("next_url"))
