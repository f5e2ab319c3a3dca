"""Jobs over message-bus records: text and JSON decoding, windowed buy
counts, and encoding operator-typed lines for publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import event_time as et
from tidemark.operators.scan import range_chunk
from tidemark.sources import bus
from tidemark.sources.tables import distinct_records, read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return distinct_records(read_table(spark, root, "kafka_records"), "kafka_records")


def kafka_text_source(spark: SparkSession, root: str) -> DataFrame:
    """Record values of the topic as UTF-8 text."""
    return bus.decode_text(_records(spark, root))


def kafka_json_source(spark: SparkSession, root: str) -> DataFrame:
    """Buy records decoded into buyer name and event time, invalid ones marked."""
    return bus.decode_buy(_records(spark, root)).select(
        "topic", "partition", "offset", "name", "ts", "event_time", "valid")


def quarantined_buys(spark: SparkSession, root: str) -> DataFrame:
    """Records whose value is no JSON object, as they came; tombstones too."""
    return bus.decode_buy(_records(spark, root)).where(~F.col("valid")).select(
        "topic", "partition", "offset", "kafka_ts", "value")


def kafka_buy_counts(spark: SparkSession, root: str, size_ms: int = 5_000,
                     delay_ms: int = 2_000) -> DataFrame:
    """Buys per buyer and 5 s event-time window under a 2 s disorder
    watermark, in topic arrival order (append time, partition, offset)."""
    decoded = bus.decode_buy(_records(spark, root)).where(
        F.col("valid") & F.col("name").isNotNull() & F.col("ts").isNotNull())
    decoded = decoded.withColumn("_arrival", F.unix_micros("kafka_ts"))
    # Chunk bounds come from the stored times, so nothing is decoded for them.
    times = read_table(spark, root, "kafka_records").select(
        F.unix_micros("kafka_ts").alias("_arrival"))
    marked = et.with_arrival_watermark(decoded, ["_arrival", "partition", "offset"], "ts",
                                       delay_ms, chunk=range_chunk(times, "_arrival"))
    return et.count_kept_per_window(marked, ["name"], "ts", size_ms).select(
        "name", "window_start", "window_end", "count")


def kafka_json_producer(spark: SparkSession, root: str) -> DataFrame:
    """Messages for every publishable ``name,ts,partition`` line."""
    lines = read_table(spark, root, "producer_lines")
    return (bus.encode_producer_lines(lines).where(F.col("status") == "sent")
            .select("seq", "partition", "key", "value"))


def kafka_producer_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines that could not be published, with their ``seq``."""
    lines = read_table(spark, root, "producer_lines")
    return (bus.encode_producer_lines(lines).where(F.col("status") == "rejected")
            .select("seq", "line"))
