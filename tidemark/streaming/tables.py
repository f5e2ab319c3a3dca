"""Streaming jobs that keep state in tables: counters that resume after a
restart and upserted totals.

Writes happen in ``foreachBatch``.  Each micro-batch writes its rows into its
own folder ``batch=<id>`` with overwrite, so when a restarted query replays
a batch it rewrites the same folder instead of adding rows twice.  A table's
current content is, per key, the row of the latest batch.  Only the keys a
batch touches are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import bucket_start
from tidemark.operators.scan import default_chunks, ordered_scan, running_count
from tidemark.operators.text import tokenize, word_count
from tidemark.sources import bus
from tidemark.sources.custom import SensorFeedSource
from tidemark.sources.tables import PAGE_VIEWS, SENSOR_READINGS
from tidemark.streaming.ingest import drop_redelivered, read_landing


def _batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch={batch_id}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


# Every this many micro-batches a table also gets a compacted snapshot, so
# readers read one snapshot and the few batches after it.
SNAPSHOT_EVERY = 20


def folder_ids(spark: SparkSession, table: str, prefix: str) -> list[int]:
    """The ids of ``table/<prefix>=<id>`` folders (by listing only)."""
    if not _exists(spark, table):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        tag = f"{prefix}="
        if name.startswith(tag) and name[len(tag):].isdigit():
            ids.append(int(name[len(tag):]))
    return sorted(ids)


def _versions_before(spark: SparkSession, table: str, batch_id: int,
                     schema: str | None = None) -> DataFrame | None:
    """Rows that describe the table before ``batch_id``: the latest snapshot
    taken before it and the batches written after that snapshot, each row with
    the ``batch`` that wrote it."""
    snaps = [i for i in folder_ids(spark, table, "snapshot") if i < batch_id]
    base = snaps[-1] if snaps else -1
    parts = []
    if snaps:
        snap = spark.read.parquet(f"{table}/snapshot={base}")
        parts.append(snap.withColumn("batch", F.lit(base).cast("int")))
    for i in folder_ids(spark, table, "batch"):
        if base < i < batch_id:
            part = spark.read.parquet(_batch_path(table, i))
            parts.append(part.withColumn("batch", F.lit(i).cast("int")))
    if not parts:
        return None
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def _earlier_batches(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """The table's rows as written before ``batch_id``, with their ``batch``."""
    return _versions_before(spark, table, batch_id)


def latest_version(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values written by the latest batch."""
    latest = F.max_by(F.struct(*values), F.col("batch")).alias("_v")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v)
                                                        for v in values])


def read_versioned(spark: SparkSession, table: str, keys: list[str],
                   values: list[str]) -> DataFrame:
    """The current content of an upserted table."""
    rows = _versions_before(spark, table, 1 << 62)
    if rows is None:
        raise FileNotFoundError(table)
    return latest_version(rows, keys, values)


def maybe_snapshot(spark: SparkSession, table: str, batch_id: int, keys: list[str],
                    values: list[str], partition_by: list[str] | None = None) -> None:
    """After every ``SNAPSHOT_EVERY``-th batch, write the table's content as of
    that batch as ``snapshot=<batch>``; rewriting it on a replay is harmless."""
    if batch_id == 0 or batch_id % SNAPSHOT_EVERY:
        return
    rows = _versions_before(spark, table, batch_id + 1)
    if rows is None:
        return
    writer = latest_version(rows, keys, values).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/snapshot={batch_id}")


# --- resumable lane counter ---------------------------------------------------------

LANE_PROGRESS = T.StructType([T.StructField("total", T.LongType()),
                              T.StructField("lane", T.IntegerType()),
                              T.StructField("count", T.LongType())])


def _latest_earlier_batch(spark: SparkSession, table: str, batch_id: int) -> str | None:
    """The folder of the latest batch before ``batch_id`` (by listing only)."""
    if not _exists(spark, table):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch=") and name[6:].isdigit() and int(name[6:]) < batch_id:
            ids.append(int(name[6:]))
    return _batch_path(table, max(ids)) if ids else None


def _lane_batch(batch: DataFrame, batch_id: int, output: str, progress: str,
                n_lanes: int) -> None:
    spark = batch.sparkSession
    # The batch is read more than once; keep it instead of re-running the
    # stateful deduplication.
    batch = batch.persist()
    n, lo, hi = batch.agg(F.count(F.lit(1)), F.min("seq"), F.max("seq")).first()
    if not n:
        batch.unpersist()
        return  # a batch run only to move the watermark: the counts stand
    total, lane_counts = 0, [0] * n_lanes
    last = _latest_earlier_batch(spark, progress, batch_id)
    if last is not None:
        for row in spark.read.schema(LANE_PROGRESS).parquet(last).collect():
            total = row["total"]
            lane_counts[row["lane"]] = row["count"]
    width = max(1, -(-(hi - lo + 1) // default_chunks(batch)))
    chunk = F.expr(f"(seq - ({lo}L)) div {width}L")
    numbered = ordered_scan(batch.select("seq"), [], ["seq"], chunk, {"_pos": running_count()})
    k = F.col("_pos") - 1 + F.lit(total)
    out = numbered.select("seq", F.pmod(k, F.lit(n_lanes)).cast("int").alias("lane"),
                          (F.expr(f"(_pos - 1 + {total}) div {n_lanes}") + 1).alias("count"))
    out.write.mode("overwrite").parquet(_batch_path(output, batch_id))
    # Records total .. total + n - 1 were dealt round-robin.
    for lane in range(n_lanes):
        first = total + (lane - total) % n_lanes
        lane_counts[lane] += max(0, -(-(total + n - first) // n_lanes))
    rows = [(total + n, lane, lane_counts[lane]) for lane in range(n_lanes)]
    spark.createDataFrame(rows, LANE_PROGRESS).coalesce(1).write.mode("overwrite") \
        .parquet(_batch_path(progress, batch_id))
    batch.unpersist()


def resumable_lane_count(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         n_lanes: int = 3, files_per_batch: int = 2,
                         trigger: dict | None = None) -> list[StreamingQuery]:
    """Deal landed readings round-robin to ``n_lanes`` lanes in ``seq`` order
    and emit each lane's running count.

    The per-lane counts after every batch are stored with the batch, so a
    restart resumes from the last finished batch; positions inside a batch
    come from a parallel scan.
    """
    readings = drop_redelivered(read_landing(spark, landing, SENSOR_READINGS, files_per_batch),
                                ["seq"]).select("seq")
    progress = f"{checkpoint}/lane_progress"
    q = (readings.writeStream.option("checkpointLocation", f"{checkpoint}/lanes")
         .foreachBatch(lambda df, bid: _lane_batch(df, bid, output, progress, n_lanes))
         .trigger(**(trigger or {"availableNow": True})).start())
    return [q]


def read_lane_counts(spark: SparkSession, output: str) -> DataFrame:
    return (spark.read.schema("seq bigint, lane int, count bigint, batch bigint")
            .parquet(output).select("seq", "lane", "count"))


# --- word-count table ---------------------------------------------------------------

def word_count_table(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     files_per_batch: int = 2, trigger: dict | None = None,
                     delimiter: str = ",") -> list[StreamingQuery]:
    """Count words of text files arriving in ``landing`` and keep a table of
    current counts; each batch rewrites only the words it touched.

    A batch adds its own counts to those that earlier batches wrote, so a replayed
    batch counts nothing twice, and the table is all that a restart needs.
    """
    lines = (spark.readStream.format("text").schema("value string").option("lineSep", "\n")
             .option("maxFilesPerTrigger", files_per_batch)
             .option("recursiveFileLookup", "true").load(landing)
             .withColumnRenamed("value", "line"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = word_count(tokenize(batch, delimiter))
        earlier = _earlier_batches(spark, table, batch_id)
        if earlier is not None:
            old = latest_version(earlier, ["word"], ["count"]).withColumnRenamed("count", "_old")
            counts = counts.join(old, "word", "left") \
                .select("word", (F.col("count") + F.coalesce("_old", F.lit(0))).alias("count"))
        counts.write.mode("overwrite").parquet(_batch_path(table, batch_id))
        maybe_snapshot(spark, table, batch_id, ["word"], ["count"])

    return [lines.writeStream.option("checkpointLocation", f"{checkpoint}/words")
            .foreachBatch(upsert).trigger(**(trigger or {"availableNow": True})).start()]


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_versioned(spark, table, ["word"], ["count"])


# --- merged bucket totals -------------------------------------------------------------

def _new_records(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The records of a micro-batch that no earlier one had, each once, told by ``seq``.

    The ``seq`` of every micro-batch are kept in a folder of ``seen``, with their range, and only
    folders that may hold one of this micro-batch are read.
    """
    spark = batch.sparkSession
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    last = _latest_earlier_batch(spark, f"{seen}/ranges", batch_id)
    ranges = [tuple(r) for r in spark.read.parquet(last).first()["ranges"]] if last else []
    known = [_batch_path(f"{seen}/ids", i) for i, first, end in ranges if first <= high and end >= low]
    if known:
        batch = batch.join(spark.read.parquet(*known).where(F.col("seq").between(low, high)), "seq", "left_anti")
    new = batch.dropDuplicates(["seq"]).persist()
    new.select("seq").write.mode("overwrite").parquet(_batch_path(f"{seen}/ids", batch_id))
    spark.createDataFrame([([*ranges, (batch_id, low, high)],)], "ranges array<struct<batch:long,first:long,last:long>>") \
        .coalesce(1).write.mode("overwrite").parquet(_batch_path(f"{seen}/ranges", batch_id))
    return new


def _merge_partials(batch: DataFrame, batch_id: int, table: str, seen: str, size_ms: int) -> None:
    spark = batch.sparkSession
    if batch.isEmpty():
        return
    batch = _new_records(batch, batch_id, seen)
    partial = (batch.withColumn("window_start", bucket_start("ts", size_ms))
               .groupBy("url", "window_start").agg(F.count(F.lit(1)).alias("_p")))
    partial = partial.withColumn("bucket_day", F.expr("window_start div 86400000"))
    earlier = _earlier_batches(spark, table, batch_id)
    if earlier is None:
        merged = partial.withColumn("count", F.col("_p"))
    else:
        days = [r[0] for r in partial.select("bucket_day").distinct().collect()]
        old = latest_version(earlier.where(F.col("bucket_day").isin(days)),
                             ["url", "window_start", "bucket_day"], ["count"])
        merged = (partial.join(old, ["url", "window_start", "bucket_day"], "left")
                  .withColumn("count", F.coalesce(F.col("count"), F.lit(0)) + F.col("_p")))
    (merged.select("url", "window_start", (F.col("window_start") + size_ms).alias("window_end"),
                   "count", "bucket_day")
     .write.mode("overwrite").partitionBy("bucket_day").parquet(_batch_path(table, batch_id)))
    maybe_snapshot(spark, table, batch_id, ["url", "window_start", "bucket_day"],
                    ["window_end", "count"], partition_by=["bucket_day"])
    batch.unpersist()


def bucket_count_merge(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       size_ms: int = 5_000, files_per_batch: int = 2,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Merge each batch's partial view counts per URL and bucket into a
    totals table: new keys are inserted, existing keys get the partial added.

    Late views simply produce another partial for their old bucket.  The
    totals are partitioned by day, so a batch reads back only the days it
    touches; a replayed batch reads only earlier batches, so no partial is
    added twice.
    """
    views = read_landing(spark, landing, PAGE_VIEWS, files_per_batch) \
        .where("url is not null and ts is not null").select("seq", "url", "ts")
    q = (views.writeStream.option("checkpointLocation", f"{checkpoint}/buckets")
         .foreachBatch(lambda df, bid: _merge_partials(df, bid, table, f"{checkpoint}/seen", size_ms))
         .trigger(**(trigger or {"availableNow": True})).start())
    return [q]


def read_bucket_totals(spark: SparkSession, table: str) -> DataFrame:
    return read_versioned(spark, table, ["url", "window_start"], ["window_end", "count"])


# --- control lookup on a stream --------------------------------------------------------------

def control_lookup_stream(spark: SparkSession, landing: str, controls_path: str, output: str,
                          checkpoint: str, files_per_batch: int = 2,
                          trigger: dict | None = None) -> list[StreamingQuery]:
    """Label landed readings by the control in force at their time.  Every
    micro-batch re-reads the control table, so new controls apply from the
    next batch, and looks them up as in the batch job."""
    from tidemark.operators.lookup import label_by_latest_control
    from tidemark.sources.tables import CONTROL_EVENTS

    readings = drop_redelivered(read_landing(spark, landing, SENSOR_READINGS, files_per_batch),
                                ["seq"]).select("seq", "id", "ts", "vc")

    def label(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        controls = spark.read.schema(CONTROL_EVENTS).parquet(controls_path).dropDuplicates(["seq"])
        labelled = label_by_latest_control(batch, controls)
        labelled.select("seq", "id", "ts", "vc", "control_seq", "label") \
            .write.mode("overwrite").parquet(_batch_path(output, batch_id))
        batch.unpersist()

    q = (readings.writeStream.option("checkpointLocation", f"{checkpoint}/controls")
         .foreachBatch(label).trigger(**(trigger or {"availableNow": True})).start())
    return [q]


# --- buys from the message bus ---------------------------------------------------------------

def ingest_buys(records: DataFrame, output: str, checkpoint: str,
                trigger: dict | None = None) -> list[StreamingQuery]:
    """Write the buys of a stream of topic records to ``output/buys`` and every
    other record, as it came, to ``output/quarantine``.

    Offsets rise within a partition of the topic.  The last one of each is stored
    with every micro-batch, and records up to it are redelivered copies.
    """
    place = ["topic", "partition"]

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        marks = batch.groupBy(*place).agg(F.max("offset").alias("last"))
        new = batch.dropDuplicates([*place, "offset"])
        last = _latest_earlier_batch(spark, f"{output}/progress", batch_id)
        if last is not None:
            # One row per partition of the topic.
            before = spark.read.parquet(last)
            new = new.join(F.broadcast(before), place, "left") \
                .where(F.col("last").isNull() | (F.col("offset") > F.col("last"))).drop("last")
            marks = marks.unionByName(before).groupBy(*place).agg(F.max("last").alias("last"))
        decoded = bus.decode_buy(new).persist()
        is_buy = F.col("valid") & F.col("name").isNotNull() & F.col("ts").isNotNull()
        decoded.where(is_buy).select(*place, "offset", "kafka_ts", "name", "ts") \
            .write.mode("overwrite").parquet(_batch_path(f"{output}/buys", batch_id))
        decoded.where(~is_buy).select(*place, "offset", "value") \
            .write.mode("overwrite").parquet(_batch_path(f"{output}/quarantine", batch_id))
        marks.coalesce(1).write.mode("overwrite").parquet(_batch_path(f"{output}/progress", batch_id))
        decoded.unpersist()
        batch.unpersist()

    return [records.writeStream.option("checkpointLocation", f"{checkpoint}/buys")
            .foreachBatch(step).trigger(**(trigger or {"availableNow": True})).start()]


# --- newest reading per sensor ---------------------------------------------------------------

LEVEL = ["seq", "ts", "vc", "readings"]


def current_sensor_levels(spark: SparkSession, feed: str, table: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep each sensor's newest reading and its number of readings in ``table``,
    from the partitioned sensor feed.

    A late reading counts but replaces no newer one.  Copies are told by ``seq``
    however late they come, so the state holds the ``seq`` of every reading.
    Read the table with :func:`read_sensor_levels`.
    """
    spark.dataSource.register(SensorFeedSource)
    readings = spark.readStream.format("sensor_feed").option("log", f"{checkpoint}/feed_log").load(feed) \
        .select("seq", "id", "ts", "vc").dropDuplicates(["seq"])
    newest = F.max("newest").alias("newest")

    def step(batch: DataFrame, batch_id: int) -> None:
        levels = batch.select("id", F.struct("ts", "seq", "vc").alias("newest")) \
            .groupBy("id").agg(newest, F.count(F.lit(1)).alias("readings"))
        earlier = _earlier_batches(spark, table, batch_id)
        if earlier is not None:
            old = latest_version(earlier, ["id"], LEVEL).select(
                "id", F.struct("ts", "seq", "vc").alias("newest"), "readings")
            levels = levels.unionByName(old).groupBy("id").agg(newest, F.sum("readings").alias("readings"))
        levels.select("id", "newest.seq", "newest.ts", "newest.vc", "readings") \
            .write.mode("overwrite").parquet(_batch_path(table, batch_id))
        maybe_snapshot(spark, table, batch_id, ["id"], LEVEL)

    return readings.writeStream.option("checkpointLocation", f"{checkpoint}/levels") \
        .foreachBatch(step).trigger(**(trigger or {"processingTime": "1 second"})).start()


def read_sensor_levels(spark: SparkSession, table: str) -> DataFrame:
    return read_versioned(spark, table, ["id"], LEVEL)
