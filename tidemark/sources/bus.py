"""Message-bus (Kafka) records: reading, decoding and encoding.

A Kafka topic read by Spark is a DataFrame with ``topic``, ``partition``,
``offset``, ``timestamp``, ``key`` and ``value`` columns; the functions here
take such a DataFrame (with the arrival time named ``kafka_ts``) and work the
same on a stream or on a stored copy of the topic.  Decoding is done with
built-in UTF-8 and JSON-variant expressions, so it stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import digits_long, split_dropping_trailing, strict_long
from tidemark.functions.time import event_time

TOPIC_PARTITIONS = 8
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def kafka_stream(spark: SparkSession, servers: str, topic: str, group_id: str,
                 starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to ``topic`` as a consumer group, starting from the latest
    offsets when the query has no checkpoint yet (later runs resume from the
    offsets recorded in the checkpoint).  Needs the Kafka connector."""
    df = (spark.readStream.format("kafka")
          .option("kafka.bootstrap.servers", servers)
          .option("subscribe", topic)
          .option("kafka.group.id", group_id)
          .option("startingOffsets", starting_offsets)
          .load())
    return df.withColumnRenamed("timestamp", "kafka_ts")


def value_text(value: Column) -> Column:
    """UTF-8 text of a binary value; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_text(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, kafka_ts, value_text``; key bytes ignored."""
    return records.select("topic", "partition", "offset", "kafka_ts",
                          value_text(F.col("value")).alias("value_text"))


def _member(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def decode_buy(records: DataFrame) -> DataFrame:
    """Decode JSON buy records into ``name``, ``ts``, ``event_time``, ``valid``.

    ``valid``: the value is present, valid UTF-8 and a JSON object.  ``name``
    is the member ``name`` when it is a JSON string (the last one, if repeated); ``ts`` is the member
    ``ts`` when it is a JSON integer, or a string of ASCII digits, within the
    signed 64-bit range.  Member order and extra members do not matter.
    """
    text = F.col("value").cast("string")
    # The parser stops after the first value.  Text that is one member of an array
    # and of an object at once has nothing after it.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    doc = F.when(in_object.isNotNull(), F.try_variant_get(in_array, "$[0]", "variant"))
    valid = (F.col("value").isNotNull() & F.is_valid_utf8(text)
             & F.coalesce(F.schema_of_variant(doc).startswith("OBJECT<"), F.lit(False)))
    name_v = _member(doc, "name")
    ts_v = _member(doc, "ts")
    name = F.when(F.schema_of_variant(name_v) == "STRING",
                  F.try_variant_get(name_v, "$", "string"))
    ts_type = F.schema_of_variant(ts_v)
    ts = (F.when(ts_type.isin(*_INTEGER_TYPES), F.try_variant_get(ts_v, "$", "bigint"))
          .when(ts_type == "STRING", digits_long(F.try_variant_get(ts_v, "$", "string"))))
    x = records.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return (x.withColumn("name", F.when(F.col("valid"), name))
            .withColumn("ts", F.when(F.col("valid"), ts))
            .withColumn("event_time", event_time("ts")))


def encode_producer_lines(lines: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Turn ``name,ts,partition`` lines into messages.

    Adds ``status``: ``blank`` for empty or white-space lines (nothing is
    sent), ``sent`` or ``rejected``.  Sent lines get ``partition``, a null
    ``key`` and ``value`` = ``{"name":N,"ts":T}`` as compact JSON.
    """
    fields = split_dropping_trailing(F.col("line"), ",")
    x = lines.withColumn("_f", fields)
    ts = strict_long(F.get(F.col("_f"), 1))
    part = digits_long(F.get(F.col("_f"), 2))
    ok = (F.size("_f") >= 3) & ts.isNotNull() & part.isNotNull() & (part < partitions)
    # White space as the JVM's Character.isWhitespace defines it: space
    # separators except the no-break ones, plus tab, line and file separators.
    blank = F.col("line").rlike(r"^[\t\n\x0B\f\r\x1C-\x1F\p{Z}&&[^\xA0\u2007\u202F]]*\z")
    status = (F.when(blank, F.lit("blank"))
              .when(F.coalesce(ok, F.lit(False)), F.lit("sent"))
              .otherwise(F.lit("rejected")))
    msg = F.to_json(F.struct(F.get(F.col("_f"), 0).alias("name"), ts.alias("ts")))
    return (x.withColumn("status", status)
            .withColumn("partition", F.when(F.col("status") == "sent", part.cast("int")))
            .withColumn("key", F.lit(None).cast("binary"))
            .withColumn("value", F.when(F.col("status") == "sent", msg))
            .drop("_f"))


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key``, ``value`` and ``partition`` to ``topic`` (batch)."""
    (messages.select("key", F.col("value").cast("binary").alias("value"), "partition")
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
