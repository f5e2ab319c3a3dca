"""Live reports with a deadline: missing payments, abandoned carts, periodic view counts.

Records come in any order and in copies.  Each job keeps the records of a key in the
state store, settles the key again with every new one, and writes an outcome once event
time has passed its deadline (:mod:`tidemark.streaming.due`).  At the end of input the
rows equal those over the stored tables, however the stream was cut and restarted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import bucket_start, epoch_millis, event_time
from tidemark.operators.reconcile import reconcile
from tidemark.operators.scan import ordered_scan, running_sum
from tidemark.session import use_disk_state
from tidemark.streaming import state
from tidemark.streaming.due import read_due, write_due

Step = Callable[[DataFrame, int], None]


def _start(rows: DataFrame, step: Step, checkpoint: str, trigger: dict | None) -> list[StreamingQuery]:
    """``step`` on the rows that each micro-batch changes, if there are any."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            step(batch, batch_id)
        batch.unpersist()

    use_disk_state(rows.sparkSession)
    return [rows.writeStream.outputMode("update").foreachBatch(run)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()]


# --- payments --------------------------------------------------------------------------------

def reconcile_payments(events: DataFrame, output: str, checkpoint: str, timeout_ms: int = 5_000,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Match the confirmations ``events (seq, order_id, channel, ts)`` of both channels.

    An order's confirmations are kept for good, so that one that comes late, even by
    days, corrects the outcome.
    """
    orders = events.where("order_id is not null").groupBy("order_id").agg(
        F.collect_set(F.struct("seq", "channel", "ts")).alias("records"), F.max("ts").alias("reached"))

    def step(batch: DataFrame, batch_id: int) -> None:
        found = reconcile(batch.select("order_id", F.inline("records")), timeout_ms)
        outcomes = F.collect_list(F.struct(*[c for c in found.columns if c != "order_id"]))
        write_due(found.groupBy("order_id").agg(outcomes.alias("outcomes")), [batch.agg(F.max("reached")).first()[0]],
                  batch_id, output, ["order_id"], "decided_at")

    return _start(orders, step, f"{checkpoint}/orders", trigger)


def read_payments(spark: SparkSession, output: str, ended: bool = False) -> DataFrame:
    """The outcomes of all orders that event time has decided, or all if the input has ``ended``."""
    return read_due(spark, output, ["order_id"], ended)


# --- carts -----------------------------------------------------------------------------------

def abandoned_carts(views: DataFrame, buys: DataFrame, output: str, checkpoint: str, wait_ms: int = 600_000,
                    cart: str = "/cart", memory: str = "24 hours", trigger: dict | None = None) -> list[StreamingQuery]:
    """Report views of the page ``cart`` after which their user neither buys nor opens
    the cart again within ``wait_ms``.

    A user's carts and purchases are grouped in overlapping windows of twice that
    length, so that each view has a window with all that can follow it.  A window is
    forgotten once both streams are ``memory`` past it.  All other views only tell how
    far the stream has come.
    """
    opened = (F.col("url") == cart) & F.col("username").isNotNull()
    seen = views.where("ts is not null").select(
        F.when(opened, F.col("username")).alias("username"), F.lit(0).alias("bought"), "seq", "ts",
        event_time("ts").alias("time")).withWatermark("time", memory)
    bought = buys.where("ts is not null").select(
        "username", F.lit(1).alias("bought"), F.col("purchase_id").alias("seq"), "ts",
        event_time("ts").alias("time")).withWatermark("time", memory)
    span = F.window("time", f"{2 * wait_ms} milliseconds", f"{wait_ms} milliseconds")
    event = F.when(F.col("username").isNotNull(), F.struct("ts", "bought", "seq"))
    users = seen.unionByName(bought).groupBy("username", span.alias("span")).agg(
        F.collect_set(event).alias("events"),
        *[F.max(F.when(F.col("bought") == i, F.col("ts"))).alias(f"reached_{i}") for i in (0, 1)])
    # In order of time a purchase follows the views of the same instant.
    ordered = "array_sort(events)"
    followed = f"transform({ordered}, (e, i) -> struct(e, get({ordered}, i + 1).ts as next))"
    left = (f"filter({followed}, x -> x.e.bought = 0 and x.e.ts < slot + {wait_ms}"
            f" and (x.next is null or x.next > x.e.ts + {wait_ms}))")
    outcomes = f"transform({left}, x -> struct(x.e.seq as seq, x.e.ts as ts, x.e.ts + {wait_ms} as abandoned_at))"

    def step(batch: DataFrame, batch_id: int) -> None:
        changes = batch.where("username is not null").withColumn("slot", epoch_millis("span.start")) \
            .select("username", "slot", F.expr(outcomes).alias("outcomes"))
        reached = batch.agg(F.max("reached_0"), F.max("reached_1")).first()
        write_due(changes, list(reached), batch_id, output, ["username", "slot"], "abandoned_at")

    return _start(users, step, f"{checkpoint}/carts", trigger)


def read_carts(spark: SparkSession, output: str, ended: bool = False) -> DataFrame:
    """``seq, username, ts, abandoned_at`` of all carts that event time has shown to be
    abandoned; if the input has ``ended``, those still waiting are too."""
    return read_due(spark, output, ["username", "slot"], ended).select("seq", "username", "ts", "abandoned_at")


# --- view reports ----------------------------------------------------------------------------

def periodic_reports(views: DataFrame, output: str, checkpoint: str, interval_ms: int = 1_000,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Report each user's number of views at deadlines ``interval_ms`` after the first
    view with no report pending."""
    def step(batch: DataFrame, batch_id: int) -> None:
        changes = batch.groupBy("username", "slot").agg(
            F.collect_list(F.struct("report_at", "views")).alias("outcomes"))
        write_due(changes, [batch.agg(F.max("reached")).first()[0]], batch_id, output,
                  ["username", "slot"], "report_at")

    return _start(state.report_changes(views.dropna(subset=["username", "ts"]), interval_ms), step,
                  f"{checkpoint}/reports", trigger)


def read_reports(spark: SparkSession, output: str, ended: bool = False) -> DataFrame:
    """``username, report_at, views`` of all reports that are due, or all if the input has ``ended``."""
    added = read_due(spark, output, ["username", "slot"], ended).groupBy("username", "report_at") \
        .agg(F.sum("views").alias("added"))
    total = ordered_scan(added, ["username"], ["report_at"], bucket_start("report_at", state.SLOT_MS),
                         {"views": running_sum(F.col("added"))})
    return total.select("username", "report_at", "views")
