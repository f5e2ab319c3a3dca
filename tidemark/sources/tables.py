"""Readers for the event tables, each with an explicit schema.

Nothing is inferred from the data: every reader declares its columns, so a
changed file fails loudly instead of silently changing types.  Records may be
redelivered as exact copies; :func:`distinct_records` keeps one per identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_VIEWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])

PURCHASES = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("amount_cents", T.LongType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
])

SENSOR_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PAYMENT_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.LongType()),
])

CONTROL_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("value", T.StringType()),
])

KAFKA_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

PRODUCER_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "page_views": PAGE_VIEWS,
    "purchases": PURCHASES,
    "sensor_readings": SENSOR_READINGS,
    "sensor_lines": SENSOR_LINES,
    "text_lines": TEXT_LINES,
    "payment_events": PAYMENT_EVENTS,
    "control_events": CONTROL_EVENTS,
    "kafka_records": KAFKA_RECORDS,
    "producer_lines": PRODUCER_LINES,
}

# The columns that identify one record; rows equal in them are redelivered copies.
IDENTITY: dict[str, list[str]] = {
    "page_views": ["seq"],
    "purchases": ["purchase_id"],
    "sensor_readings": ["seq"],
    "sensor_lines": ["seq"],
    "text_lines": ["file", "line_no"],
    "payment_events": ["seq"],
    "control_events": ["seq"],
    "kafka_records": ["topic", "partition", "offset"],
    "producer_lines": ["seq"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def distinct_records(df: DataFrame, table: str, *extra: str) -> DataFrame:
    """One row per record identity; copies are exact, so any row will do.

    ``extra`` columns are functions of the identity (for example a derived key)
    and are added to the hash key so a following aggregate on them can reuse
    the same partitioning instead of shuffling again.
    """
    return df.dropDuplicates(list(extra) + IDENTITY[table])
