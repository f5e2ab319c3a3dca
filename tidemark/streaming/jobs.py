"""Streaming jobs by name, for the command line.

Each takes ``(spark, landing_folder, output_folder, **parameters)``; the
checkpoint and any side tables (quarantine) go below ``output_folder``, so
one output folder holds one job's complete, restartable state.  Landing jobs
run until their folder is drained (``availableNow``); timer and message-bus
jobs run until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import records
from tidemark.sources import bus
from tidemark.sources.tables import (PAGE_VIEWS, PAYMENT_EVENTS, PURCHASES, SENSOR_LINES,
                                     SENSOR_READINGS, read_table)
from tidemark.streaming import closing, ingest, joins, settling, state, tables, windows


def _landing_lines(spark: SparkSession, landing: str, output: str, **kw) -> None:
    ingest.run_to_end(ingest.ingest_landing_lines(
        spark, landing, f"{output}/lines", f"{output}/_checkpoint", **kw))


def _sensor_lines(spark: SparkSession, landing: str, output: str, **kw) -> None:
    ingest.run_to_end(ingest.ingest_sensor_lines(
        spark, landing, f"{output}/readings", f"{output}/quarantine",
        f"{output}/_checkpoint", **kw))


def _page_views(spark: SparkSession, landing: str, output: str, **kw) -> None:
    ingest.run_to_end(ingest.ingest_page_views(
        spark, landing, f"{output}/accepted", f"{output}/quarantine",
        f"{output}/_checkpoint", **kw))


def _rolling(spark: SparkSession, landing: str, output: str, **kw) -> None:
    ingest.run_to_end(ingest.rolling_text_sink(
        spark, landing, f"{output}/parts", f"{output}/_checkpoint", **kw))


def _lanes(spark: SparkSession, landing: str, output: str, **kw) -> None:
    ingest.run_to_end(tables.resumable_lane_count(
        spark, landing, f"{output}/counts", f"{output}/_checkpoint", **kw))


def _words(spark: SparkSession, landing: str, output: str, **kw) -> None:
    ingest.run_to_end(tables.word_count_table(
        spark, landing, f"{output}/words", f"{output}/_checkpoint", **kw))


def _buckets(spark: SparkSession, landing: str, output: str, **kw) -> None:
    ingest.run_to_end(tables.bucket_count_merge(
        spark, landing, f"{output}/totals", f"{output}/_checkpoint", **kw))


STREAM_JOBS = {
    "landing_line_stream": _landing_lines,
    "ingest_sensor_lines": _sensor_lines,
    "ingest_page_views": _page_views,
    "rolling_file_sink": _rolling,
    "resumable_lane_count": _lanes,
    "streaming_word_count_table": _words,
    "bucket_count_merge": _buckets,
}


# --- keyed state, timers and closed windows --------------------------------------------------

def _dedupe(spark: SparkSession, landing: str, schema, files_per_batch: int = 2):
    return ingest.drop_redelivered(ingest.read_landing(spark, landing, schema, files_per_batch),
                                   ["seq"])


def _sink(df, output: str, trigger: dict | None = None) -> None:
    ingest.run_to_end([ingest.start_sink(df, f"{output}/result", f"{output}/_checkpoint/result",
                                     trigger=trigger)])


def _final(rows, output: str) -> None:
    rows.write.mode("overwrite").parquet(f"{output}/final")


def _windows(records_, job: closing.WindowJob, output: str, ended: int, markers_close: bool = False) -> None:
    """Closed windows go to ``output/closed``.  Once the input has ``ended``, all of them
    go to ``output/final``, also those still open, unless only markers close windows."""
    ingest.run_to_end(closing.close_windows(records_, job, output, f"{output}/_checkpoint"))
    if ended:
        _final(closing.read_closed_windows(records_.sparkSession, output, None if markers_close else job), output)


def _top_n_stream(spark: SparkSession, landing: str, output: str, n: int = 2, ended: int = 0,
                  files_per_batch: int = 2) -> None:
    views = ingest.read_landing(spark, landing, PAGE_VIEWS, files_per_batch).dropna(subset=["url", "ts"])
    _windows(views.select("seq", "ts", "url"), closing.counting("url", 10_000, 5_000, finish=closing.best_urls(n)),
             output, ended)


def _late_drop_stream(spark: SparkSession, landing: str, output: str, delay_ms: int = 2_000,
                      ended: int = 0, files_per_batch: int = 2) -> None:
    lines = ingest.read_landing(spark, landing, SENSOR_LINES, files_per_batch)
    valid = records.parse_delimited_reading(lines).where(F.col("valid"))
    _windows(valid.select("seq", "ts", "id"), closing.counting("id", 5_000, delay_ms=delay_ms), output, ended)


def _marker_stream(spark: SparkSession, landing: str, output: str, marker: str = "wm-marker",
                   ended: int = 0, files_per_batch: int = 2) -> None:
    readings = ingest.read_landing(spark, landing, SENSOR_READINGS, files_per_batch).select("seq", "ts", "id")
    is_marker = F.col("id") == marker
    _windows(readings, closing.counting("id", 5_000, clock=F.when(is_marker, F.col("ts")), counted=~is_marker),
             output, ended, markers_close=True)


def _level_stream(spark: SparkSession, landing: str, output: str, marker: str = "wm-marker",
                  ended: int = 0, files_per_batch: int = 2) -> None:
    readings = ingest.read_landing(spark, landing, SENSOR_READINGS, files_per_batch).drop("arrived_at")
    _windows(readings, closing.mean_levels(marker), output, ended, markers_close=True)


def _settle(spark: SparkSession, output: str, queries: list, read, ended: int) -> None:
    """Outcomes are written as they fall due; once the input has ``ended``, all of them
    go to ``output/final``."""
    ingest.run_to_end(queries)
    if ended:
        _final(read(spark, f"{output}/outcomes", True), output)


def _reconcile_stream(spark: SparkSession, landing: str, output: str, timeout_ms: int = 5000,
                      ended: int = 0, files_per_batch: int = 2) -> None:
    events = ingest.read_landing(spark, landing, PAYMENT_EVENTS, files_per_batch)
    _settle(spark, output, settling.reconcile_payments(events, f"{output}/outcomes", f"{output}/_checkpoint", timeout_ms),
            settling.read_payments, ended)


def _report_stream(spark: SparkSession, landing: str, output: str, interval_ms: int = 1000,
                   ended: int = 0, files_per_batch: int = 2) -> None:
    views = ingest.read_landing(spark, landing, PAGE_VIEWS, files_per_batch)
    _settle(spark, output, settling.periodic_reports(views, f"{output}/outcomes", f"{output}/_checkpoint", interval_ms),
            settling.read_reports, ended)


# --- page views and purchases, landing in a folder each -----------------------------------------

def _views_and_buys(spark: SparkSession, landing: str, files_per_batch: int) -> tuple[DataFrame, DataFrame]:
    return tuple(ingest.read_landing(spark, f"{landing}/{name}", schema, files_per_batch)
                 for name, schema in (("page_views", PAGE_VIEWS), ("purchases", PURCHASES)))


def _cart_stream(spark: SparkSession, landing: str, output: str, wait_ms: int = 600_000,
                 ended: int = 0, files_per_batch: int = 2) -> None:
    views, buys = _views_and_buys(spark, landing, files_per_batch)
    _settle(spark, output, settling.abandoned_carts(views, buys, f"{output}/outcomes", f"{output}/_checkpoint", wait_ms),
            settling.read_carts, ended)


def _pair_stream(spark: SparkSession, landing: str, output: str, before_ms: int = 600_000,
                 after_ms: int = 300_000, files_per_batch: int = 2) -> None:
    views, buys = _views_and_buys(spark, landing, files_per_batch)
    _sink(joins.purchase_view_pairs_stream(buys, views, before_ms, after_ms).select(
        "purchase_id", "username", F.col("ts").alias("purchase_ts"), "view_seq", "view_ts", "url"), output)


def _journey_stream(spark: SparkSession, landing: str, output: str, ended: int = 0,
                    files_per_batch: int = 2, **kw) -> None:
    views, buys = _views_and_buys(spark, landing, files_per_batch)
    ingest.run_to_end(joins.purchase_journeys_stream(buys, views, f"{output}/parts", f"{output}/_checkpoint", **kw))
    if ended:
        _final(joins.read_journeys(spark, f"{output}/parts"), output)


def _feed_readings(spark: SparkSession, feed: str, output: str) -> None:
    ingest.ingest_sensor_feed(spark, feed, f"{output}/readings", f"{output}/_checkpoint").awaitTermination()


def _sensor_levels(spark: SparkSession, feed: str, output: str) -> None:
    tables.current_sensor_levels(spark, feed, f"{output}/levels", f"{output}/_checkpoint").awaitTermination()


def _delayed_stream(spark: SparkSession, landing: str, output: str,
                    delay_seconds: int = 10, **kw) -> None:
    readings = _dedupe(spark, landing, SENSOR_READINGS, **kw)
    q = ingest.start_sink(state.delayed_emit_stream(readings, delay_seconds), f"{output}/result",
                      f"{output}/_checkpoint/result", trigger={"processingTime": "1 second"})
    q.awaitTermination()


def _running_stream(spark: SparkSession, landing: str, output: str, kind: str = "sum",
                    **kw) -> None:
    readings = _dedupe(spark, landing, SENSOR_READINGS, **kw).where(F.col("vc").isNotNull())
    _sink(state.running_stream(readings, "id", kind), output)


def _flush_stream(spark: SparkSession, landing: str, output: str, every: int = 10, **kw) -> None:
    readings = _dedupe(spark, landing, SENSOR_READINGS, **kw).where(F.col("vc").isNotNull())
    _sink(state.flush_every_stream(readings, every), output)


def _control_stream(spark: SparkSession, landing: str, output: str, controls: str = "",
                    **kw) -> None:
    ingest.run_to_end(tables.control_lookup_stream(
        spark, landing, controls, f"{output}/result", f"{output}/_checkpoint", **kw))


# --- message bus -----------------------------------------------------------------------------

def _kafka_text(spark: SparkSession, servers: str, output: str, topic: str = "buy-events",
                group: str = "tidemark-text") -> None:
    records_ = bus.kafka_stream(spark, servers, topic, group)
    q = ingest.start_sink(bus.decode_text(records_), f"{output}/result",
                      f"{output}/_checkpoint/result", trigger={"processingTime": "10 seconds"})
    q.awaitTermination()


def _kafka_buy_counts(spark: SparkSession, servers: str, output: str, topic: str = "buy-events",
                      group: str = "tidemark-buys") -> None:
    decoded = bus.decode_buy(bus.kafka_stream(spark, servers, topic, group))
    good = decoded.where(F.col("valid") & F.col("name").isNotNull() & F.col("ts").isNotNull())
    counts = windows.event_time_counts_stream(good.select("name", "ts"), "name")
    q = ingest.start_sink(counts, f"{output}/result", f"{output}/_checkpoint/result",
                      trigger={"processingTime": "10 seconds"})
    q.awaitTermination()


def _ingest_buys(spark: SparkSession, servers: str, output: str, topic: str = "buy-events",
                 group: str = "tidemark-buy-table") -> None:
    for q in tables.ingest_buys(bus.kafka_stream(spark, servers, topic, group), output,
                                f"{output}/_checkpoint", trigger={"processingTime": "10 seconds"}):
        q.awaitTermination()


def _publish_lines(spark: SparkSession, tables_dir: str, output: str, servers: str,
                   topic: str = "buy-events") -> None:
    lines = read_table(spark, tables_dir, "producer_lines")
    encoded = bus.encode_producer_lines(lines).persist()
    encoded.where(F.col("status") == "rejected").select("seq", "line") \
        .write.mode("overwrite").parquet(f"{output}/rejected")
    bus.write_kafka(encoded.where(F.col("status") == "sent"), servers, topic)
    encoded.unpersist()


STREAM_JOBS.update({
    "running_aggregate_stream": _running_stream,
    "count_flush_stream": _flush_stream,
    "control_lookup_stream": _control_stream,
    "window_top_n_stream": _top_n_stream,
    "reconcile_payments_stream": _reconcile_stream,
    "periodic_view_report_stream": _report_stream,
    # The input is a folder with one landing folder each for page_views and purchases.
    "abandoned_carts": _cart_stream,
    "interval_join_stream": _pair_stream,
    "purchase_journeys": _journey_stream,
    "late_drop_count_stream": _late_drop_stream,
    "marker_closed_windows_stream": _marker_stream,
    "hourly_mean_levels": _level_stream,
    "delayed_emit_stream": _delayed_stream,
    # The input is the folder of the partitioned feed.
    "custom_sensor_source": _feed_readings,
    "current_sensor_levels": _sensor_levels,
    # The input argument of the message-bus jobs is the bootstrap server list
    # (the producer takes the table folder and a ``servers`` parameter).
    "kafka_text_source_stream": _kafka_text,
    "ingest_buys": _ingest_buys,
    "kafka_buy_counts_stream": _kafka_buy_counts,
    "kafka_json_producer_publish": _publish_lines,
})
