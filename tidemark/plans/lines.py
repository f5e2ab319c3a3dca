"""Jobs over raw ``id,ts,vc`` sensor lines: parsing, routing, merging and
late-data counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import event_time as et
from tidemark.operators import records
from tidemark.operators.scan import range_chunk
from tidemark.sources.tables import distinct_records, read_table

ROUTES = {"ws-000001": "main", "ws-000002": "second"}


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct line: ``seq``, ``line``, ``id``, ``ts``, ``vc``,
    ``valid``."""
    df = distinct_records(read_table(spark, root, "sensor_lines").select("seq", "line"),
                          "sensor_lines")
    return records.parse_delimited_reading(df)


def parse_sensor_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings from raw lines; unparseable lines marked invalid."""
    return parsed_lines(spark, root).select("seq", "line", "id", "ts", "vc", "valid")


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines that do not parse, with their ``seq``."""
    return parsed_lines(spark, root).where(~F.col("valid")).select("seq", "line")


def route_readings(valid: DataFrame, routes: dict[str, str] = ROUTES) -> DataFrame:
    """First-match routing of parsed readings.

    ``main``: the record (id, ts, vc).  ``second``: a text line ``id,ts,vc``.
    ``other``: the value only.
    """
    route = records.route_by_equality("id", routes, "other")
    x = valid.withColumn("route", route)
    is_main = F.col("route") == "main"
    is_second = F.col("route") == "second"
    text = F.concat_ws(",", F.col("id"), F.col("ts").cast("string"), F.col("vc").cast("string"))
    return x.select(
        "seq", "route",
        F.when(is_main, F.col("id")).alias("id"),
        F.when(is_main, F.col("ts")).alias("ts"),
        F.when(~is_second, F.col("vc")).alias("vc"),
        F.when(is_second, text).alias("text"))


def route_sensor_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings routed to ``main``, ``second`` or ``other``."""
    valid = parsed_lines(spark, root).where(F.col("valid"))
    return route_readings(valid)


def union_streams(spark: SparkSession, root: str) -> DataFrame:
    """The typed feed and the parsed lines merged, duplicates kept."""
    readings = distinct_records(
        read_table(spark, root, "sensor_readings").select("seq", "id", "ts", "vc"),
        "sensor_readings")
    lines = parsed_lines(spark, root).where(F.col("valid"))
    return records.tag_and_union({"readings": readings, "lines": lines}, "source",
                                 ["seq", "id", "ts", "vc"])


def late_drop_count(spark: SparkSession, root: str, size_ms: int = 5_000,
                    delay_ms: int = 2_000) -> DataFrame:
    """Per sensor and 5 s window, parsed readings not late on arrival under a
    2 s bounded-disorder watermark."""
    valid = parsed_lines(spark, root).where(F.col("valid")).select("seq", "id", "ts")
    # Chunk bounds come from the stored offsets, so nothing is parsed for them.
    chunk = range_chunk(read_table(spark, root, "sensor_lines").select("seq"), "seq")
    marked = et.with_arrival_watermark(valid, "seq", "ts", delay_ms, chunk=chunk)
    return et.count_kept_per_window(marked, ["id"], "ts", size_ms).select(
        "id", "window_start", "window_end", "count")
