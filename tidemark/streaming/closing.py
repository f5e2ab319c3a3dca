"""Windows on a stream, each written once when it closes.

The watermark moves with every record, not with every micro-batch, so results do not
depend on how the stream is cut or where it is restarted.  Any records may move it: all,
or only the time markers of a feed.  Records of a micro-batch are taken in ``seq`` order.
One that lands late, after higher ``seq``, is taken when it comes; a redelivered copy, told
by its ``seq``, is left out.

A micro-batch with number N writes five folders ``batch=N``: the ``seq`` it has ``seen``, its
``parts`` of the windows (such as counts), the records that came too ``late``, the windows that
it ``closed``, and its ``progress``.  To close a window it reads the parts that earlier
micro-batches wrote of it, and nothing else, so open windows are never written again.  It
reads only earlier folders, so a repeated micro-batch writes the same.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import event_time as et
from tidemark.operators import windows
from tidemark.operators.scan import ordered_scan, range_chunk, running_max
from tidemark.streaming.tables import folder_ids

Rows = Callable[[DataFrame], DataFrame]
BOUNDS = ["window_start", "window_end"]
PROGRESS = ("time long, batches array<struct<batch:long,first_seq:long,last_seq:long,"
            "first_end:long,last_end:long>>")


@dataclass(frozen=True)
class WindowJob:
    """What happens to the records of each window.

    ``part`` turns the records of one micro-batch, with ``window_start`` and
    ``window_end``, into the rows to keep until the window closes, and ``close`` all
    such rows of closed windows into the result.  ``clock`` is the time to which a record moves the watermark
    (null: it doesn't), less ``delay_ms``; records that are not ``counted`` only do that.
    """

    size_ms: int
    part: Rows
    close: Rows
    slide_ms: int | None = None
    delay_ms: int = 0
    clock: Column | str = "ts"
    counted: Column | str = "true"

    def watermark(self, time: Column | int | None) -> Column:
        return (F.lit(time).cast("long") if not isinstance(time, Column) else time) - (self.delay_ms + 1)


def counting(key: str, size_ms: int, slide_ms: int | None = None, delay_ms: int = 0,
             finish: Rows = lambda counts: counts, **kw) -> WindowJob:
    """Count records per ``key`` and window; ``finish`` turns the counts of closed
    windows into the rows to write."""
    def add(parts: DataFrame) -> DataFrame:
        return finish(parts.groupBy(key, *BOUNDS).agg(F.sum("count").alias("count")))

    return WindowJob(size_ms, lambda rows: rows.groupBy(key, *BOUNDS).agg(F.count(F.lit(1)).alias("count")), add,
                     slide_ms, delay_ms, **kw)


def close_windows(records: DataFrame, job: WindowJob, output: str, checkpoint: str,
                  trigger: dict | None = None) -> list[StreamingQuery]:
    """Run ``job`` on the stream ``records``, which has ``seq`` and ``ts``, not null."""
    clock, counted = (F.expr(c) if isinstance(c, str) else c for c in (job.clock, job.counted))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        time, batches = _progress(spark, output, batch_id)
        low, high = batch.agg(F.min("seq"), F.max("seq")).first()
        if low is None:
            return
        known = [b["batch"] for b in batches if b["first_seq"] <= high and b["last_seq"] >= low]
        if known:
            seen = _read(spark, output, "seen", known).where(F.col("seq").between(low, high))
            batch = batch.join(seen, "seq", "left_anti")
        batch = batch.dropDuplicates(["seq"]).withColumn("_clock", clock).withColumn("_counted", counted).persist()
        placed = windows.with_event_window(
            ordered_scan(batch, [], ["seq"], range_chunk(batch, "seq"), {"_time": running_max(F.col("_clock"))},
                         inclusive=False), "ts", job.size_ms, job.slide_ms).where("_counted")
        late = et.late_for_window("window_end", job.watermark(F.greatest("_time", F.lit(time).cast("long"))))
        plain = placed.withColumn("_late", late).drop("_time", "_clock", "_counted").persist()

        def write(name: str, rows: DataFrame) -> None:
            rows.write.mode("overwrite").parquet(f"{output}/{name}/batch={batch_id}")

        write("seen", batch.select("seq").sort("seq"))
        write("late", plain.where("_late").drop("_late"))
        write("parts", job.part(plain.where("not _late").drop("_late")))
        ends = _read(spark, output, "parts", [batch_id]).agg(F.min("window_end"), F.max("window_end")).first()
        latest = max((t for t in (time, batch.agg(F.max("_clock")).first()[0]) if t is not None), default=None)
        batches = [*map(tuple, batches), (batch_id, low, high, *ends)]
        parts = _open_parts(spark, output, job, batches, time)
        write("closed", job.close(parts.where(et.late_for_window("window_end", job.watermark(latest)))))
        write("progress", spark.createDataFrame([(latest, batches)], PROGRESS).coalesce(1))
        plain.unpersist()
        batch.unpersist()

    return [records.writeStream.foreachBatch(step).option("checkpointLocation", f"{checkpoint}/windows")
            .trigger(**(trigger or {"availableNow": True})).start()]


def _read(spark: SparkSession, output: str, name: str, batches: list[int]) -> DataFrame:
    return spark.read.parquet(*[f"{output}/{name}/batch={i}" for i in batches])


def _progress(spark: SparkSession, output: str, before: int = 1 << 62) -> tuple[int | None, list]:
    """The largest time so far, and which ``seq`` and windows each micro-batch holds."""
    done = [i for i in folder_ids(spark, f"{output}/progress", "batch") if i < before]
    return tuple(_read(spark, output, "progress", done[-1:]).first()) if done else (None, [])


def _open_parts(spark: SparkSession, output: str, job: WindowJob, batches: list, time: int | None) -> DataFrame:
    """The parts of all windows that were open at ``time``."""
    passed = -(1 << 63) if time is None else time - job.delay_ms
    having = [b[0] for b in batches if b[4] is not None and b[4] > passed] or [batches[-1][0]]
    return _read(spark, output, "parts", having).where(F.col("window_end") > passed)


def read_closed_windows(spark: SparkSession, output: str, job: WindowJob | None = None) -> DataFrame:
    """The rows of all closed windows; with the ``job``, the input has ended and the open
    windows are closed as well."""
    time, batches = _progress(spark, output)
    closed = _read(spark, output, "closed", [b["batch"] for b in batches])
    if job is None:
        return closed
    return closed.unionByName(job.close(_open_parts(spark, output, job, batches, time)))


def read_late_records(spark: SparkSession, output: str) -> DataFrame:
    """Records with a window that had closed before they came."""
    return _read(spark, output, "late", [b["batch"] for b in _progress(spark, output)[1]])


# --- jobs ------------------------------------------------------------------------------------

def best_urls(n: int = 2) -> Rows:
    """The ``n`` most viewed URLs of each window."""
    return lambda counts: windows.top_n_per_window(counts, n, "url")


def mean_levels(marker: str, size_ms: int = 3_600_000, lowest: int = 0, highest: int = 99) -> WindowJob:
    """Each sensor's mean level per window, weighted by how long each level holds: until the
    sensor's next one in the window, or the window's end.

    Only records with the id ``marker`` move the watermark.  Values outside ``lowest`` to
    ``highest`` are no levels.
    """
    is_marker = F.col("id") == marker

    def means(levels: DataFrame) -> DataFrame:
        following = F.lead("ts").over(Window.partitionBy("id", "window_start").orderBy("ts", "seq"))
        held = levels.withColumn("held", F.coalesce(following, "window_end") - F.col("ts"))
        return held.groupBy("id", F.col("window_start").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("levels"), (F.sum(F.col("vc") * F.col("held")) / F.sum("held")).alias("mean_level"))

    return WindowJob(size_ms, lambda rows: rows.where(F.col("vc").between(lowest, highest))
                     .select("id", "seq", "ts", "vc", *BOUNDS), means,
                     clock=F.when(is_marker, F.col("ts")), counted=~is_marker)
