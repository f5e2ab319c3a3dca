"""Streaming ingest from landing folders into tables, exactly once.

Every job reads a landing folder as a stream with an explicit schema, a few
files per micro-batch, and writes with Spark's file sink, whose commit log
(``_spark_metadata``) makes each batch visible once and only once, also when
a stopped job restarts from its checkpoint.  Readers that go through the
commit log see only finished files.

Redelivered copies share their record id.  A record that comes late, even by
days, is kept, and so the state store holds the id of every record, on the
executors' disks and spread by key.  Start a new checkpoint to begin afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import event_time
from tidemark.operators import records
from tidemark.sources.parts import GIB, TextParts
from tidemark.sources.tables import PAGE_VIEWS, SENSOR_LINES, SENSOR_READINGS

LANDING_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])


def read_landing(spark: SparkSession, folder: str, schema: T.StructType,
                 files_per_batch: int = 2, fmt: str = "parquet") -> DataFrame:
    """A folder of landing files as a stream, ``files_per_batch`` at a time,
    oldest first."""
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .option("recursiveFileLookup", "true")
            .load(folder))


def drop_redelivered(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep the first copy of each record, however late a record or copy comes."""
    return df.dropDuplicates(key)


def start_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
           partition_by: list[str] | None = None, trigger: dict | None = None,
           options: dict | None = None) -> StreamingQuery:
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to drain their input and stop."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# --- raw line landing ---------------------------------------------------------------

def ingest_landing_lines(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         files_per_batch: int = 2,
                         trigger: dict | None = None) -> list[StreamingQuery]:
    """Append each landed line once to the ``output`` table (``seq``, ``line``)."""
    lines = read_landing(spark, landing, LANDING_LINES, files_per_batch)
    kept = drop_redelivered(lines, ["seq"]).select("seq", "line")
    return [start_sink(kept, output, f"{checkpoint}/lines", trigger=trigger)]


def ingest_sensor_lines(spark: SparkSession, landing: str, readings: str, quarantine: str,
                        checkpoint: str, files_per_batch: int = 2,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Type landed ``id,ts,vc`` lines into a readings table; lines that do not
    parse go, with ``seq`` and ``line``, to a quarantine table.

    Two queries share the source, each with its own checkpoint and sink.
    """
    lines = read_landing(spark, landing, SENSOR_LINES, files_per_batch)
    parsed = records.parse_delimited_reading(
        drop_redelivered(lines, ["seq"]))
    good = parsed.where(F.col("valid")).select(
        "seq", "id", "ts", "vc", event_time("ts").alias("event_time"))
    bad = parsed.where(~F.col("valid")).select("seq", "line")
    return [start_sink(good, readings, f"{checkpoint}/readings", trigger=trigger),
            start_sink(bad, quarantine, f"{checkpoint}/quarantine", trigger=trigger)]


def ingest_page_views(spark: SparkSession, landing: str, accepted: str, quarantine: str,
                      checkpoint: str, files_per_batch: int = 2,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """Validate landed page views: complete views (user, URL and time
    present, values kept exactly) go to ``accepted``, partitioned by the UTC
    event date; incomplete ones go with all fields to ``quarantine``.
    Late views are accepted like any other."""
    views = drop_redelivered(read_landing(spark, landing, PAGE_VIEWS, files_per_batch),
                             ["seq"])
    complete = (F.col("username").isNotNull() & F.col("url").isNotNull()
                & F.col("ts").isNotNull())
    ok = (views.where(complete)
          .select("seq", "username", "url", "ts", event_time("ts").alias("event_time"))
          # The UTC date, whatever the session time zone.
          .withColumn("event_date", F.date_from_unix_date(F.floor(F.col("ts") / 86_400_000)
                                                          .cast("int"))))
    bad = views.where(~complete).select("seq", "username", "url", "ts", "arrived_at")
    return [start_sink(ok, accepted, f"{checkpoint}/accepted", partition_by=["event_date"],
                   trigger=trigger),
            start_sink(bad, quarantine, f"{checkpoint}/quarantine", trigger=trigger)]


# --- rolling text files ---------------------------------------------------------------

# Part files roll at 15 minutes of age, 5 minutes without input, or 1 GiB.
ROLL_INTERVAL = "5 minutes"


def reading_line(df: DataFrame) -> DataFrame:
    """``seq,id,ts,vc`` in decimal, an empty field for a null value."""
    return df.select(F.concat_ws(",", F.col("seq").cast("string"), F.col("id"),
                                 F.col("ts").cast("string"),
                                 F.coalesce(F.col("vc").cast("string"), F.lit("")))
                     .alias("value"))


def rolling_text_sink(spark: SparkSession, landing: str, output: str, checkpoint: str,
                      files_per_batch: int = 2, max_bytes: int = GIB,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """Write landed readings as UTF-8 text lines into part files of at most ``max_bytes``.

    Every part is closed and published at the end of its micro-batch (see
    :mod:`tidemark.sources.parts`), so a 5-minute processing-time trigger bounds both the
    age (under 15 minutes) and the idle time (under 5 minutes) of an open part.
    """
    readings = drop_redelivered(read_landing(spark, landing, SENSOR_READINGS, files_per_batch),
                                ["seq"])
    spark.dataSource.register(TextParts)
    return [start_sink(reading_line(readings), output, f"{checkpoint}/text", fmt="text_parts",
                       trigger=trigger or {"processingTime": ROLL_INTERVAL}, options={"maxBytes": str(max_bytes)})]


def read_committed_text(spark: SparkSession, output: str) -> DataFrame:
    """The lines of every committed part file."""
    return spark.read.format("text").schema("value string").option("lineSep", "\n").load(output) \
        .withColumnRenamed("value", "line")


# --- user-defined partitioned source --------------------------------------------------

def ingest_sensor_feed(spark: SparkSession, feed: str, output: str, checkpoint: str) -> StreamingQuery:
    """Stream the partitioned sensor feed (see :mod:`tidemark.sources.custom`)
    into a readings table stamped with event time.

    The query checkpoint records every partition's position; a restarted
    query resumes each partition from there.  Returns the running query;
    call ``processAllAvailable()`` and ``stop()`` to end a bounded run.
    """
    from tidemark.sources.custom import SensorFeedSource
    spark.dataSource.register(SensorFeedSource)
    feed_rows = spark.readStream.format("sensor_feed").option("log", f"{checkpoint}/feed_log").load(feed)
    kept = drop_redelivered(feed_rows, ["seq"]).select(
        "seq", "id", "ts", "vc", "event_time")
    return start_sink(kept, output, f"{checkpoint}/feed", trigger={"processingTime": "1 second"})
