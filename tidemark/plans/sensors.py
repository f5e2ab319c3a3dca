"""Jobs over water-level sensor readings: transforms, running aggregates,
windows, watermarks and control lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import bucket_start, event_time
from tidemark.operators import event_time as et
from tidemark.operators import records, running, timers, windows
from tidemark.operators.alarms import threshold_alarms
from tidemark.operators.lookup import label_by_latest_control
from tidemark.operators.scan import range_chunk
from tidemark.sources.tables import distinct_records, read_table

MARKER_ID = "wm-marker"


def _readings(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    df = read_table(spark, root, "sensor_readings")
    return df.select(*cols) if cols else df


def _valued(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Readings with a value (null readings dropped), not yet deduplicated."""
    return _readings(spark, root, *cols).where(F.col("vc").isNotNull())


# --- record transforms -------------------------------------------------------

def map_square(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the square of its value (null stays null)."""
    df = distinct_records(_readings(spark, root, "seq", "vc"), "sensor_readings")
    return records.square(df, "vc", "vc_squared").select("seq", "vc", "vc_squared")


def flat_map_powers(spark: SparkSession, root: str) -> DataFrame:
    """Each reading expanded to its value, square and cube."""
    df = distinct_records(_valued(spark, root, "seq", "vc"), "sensor_readings")
    return records.powers(df, "vc").select("seq", "power", F.col("vc").alias("value"))


def filter_even(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose value is even."""
    df = _readings(spark, root, "seq", "id", "ts", "vc").where(records.is_even("vc"))
    return distinct_records(df, "sensor_readings")


def key_by_parity(spark: SparkSession, root: str) -> DataFrame:
    """Readings keyed by value parity: count and sum per key."""
    df = distinct_records(_valued(spark, root, "seq", "vc"), "sensor_readings")
    return (df.withColumn("parity", records.parity_key("vc"))
            .groupBy("parity")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum(F.col("vc").cast("bigint")).alias("vc_sum")))


# --- running aggregates ------------------------------------------------------

def _rolling(spark: SparkSession, root: str, kind: str, name: str) -> DataFrame:
    df = _valued(spark, root, "seq", "id", "ts", "vc")
    out = running.rolling(df, "id", "seq", "vc", kind, name, dedupe_on=["seq"])
    return out.select("seq", "id", F.col("_first.ts").alias("ts"), name)


def rolling_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor at every reading: running sum, time of the first reading."""
    return _rolling(spark, root, "sum", "vc_sum")


def rolling_min(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor at every reading: running minimum, time of the first reading."""
    return _rolling(spark, root, "min", "vc_min")


def rolling_max(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor at every reading: running maximum, time of the first reading."""
    return _rolling(spark, root, "max", "vc_max")


def rolling_max_by(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor at every reading: the whole reading with the largest value
    so far, the latest winning ties."""
    df = _valued(spark, root, "seq", "id", "ts", "vc")
    out = running.running_holder(df, "id", "seq", "vc", dedupe_on=["seq"])
    return out.select("seq", F.col("holder.seq").alias("holder_seq"), "id",
                      F.col("holder.ts").alias("ts"), F.col("holder.vc").alias("vc"))


def keyed_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: each reading's value replaced by the running total."""
    df = _valued(spark, root, "seq", "id", "ts", "vc")
    out = running.running_total(df, ["id"], "seq", "vc", "vc_total", dedupe_on=["seq"])
    return out.select("seq", "id", "ts", "vc_total")


def lane_running_total(spark: SparkSession, root: str, n_lanes: int = 2) -> DataFrame:
    """Unkeyed running sum kept separately per round-robin lane."""
    df = distinct_records(_valued(spark, root, "seq", "ts", "vc"), "sensor_readings")
    dealt = running.lanes(df, "seq", n_lanes)
    out = running.running_total(dealt, ["lane"], "seq", "vc", "vc_total")
    return out.select("seq", "lane", "ts", "vc_total")


def count_flush(spark: SparkSession, root: str, every: int = 10) -> DataFrame:
    """Per sensor, every tenth reading emits count and sum of the nine before."""
    df = _valued(spark, root, "seq", "id", "vc")
    return running.flush_every(df, "id", "seq", "vc", every, dedupe_on=["seq"])


def resumable_lane_count_batch(spark: SparkSession, root: str,
                               n_lanes: int = 3) -> DataFrame:
    """Running record count per round-robin lane (the bounded form of the
    resumable streaming counter)."""
    df = distinct_records(_readings(spark, root, "seq"), "sensor_readings")
    dealt = running.lanes(df, "seq", n_lanes)
    out = running.running_total(dealt, ["lane"], "seq", F.lit(1), "count")
    return out.select("seq", "lane", "count")


# --- windows ------------------------------------------------------------------

def event_time_count(spark: SparkSession, root: str, size_ms: int = 5_000) -> DataFrame:
    """Readings per sensor and 5 s event-time window over the complete input."""
    df = distinct_records(_readings(spark, root, "seq", "id", "ts"), "sensor_readings")
    return windows.count_per_window(df, ["id"], "ts", size_ms).select(
        "id", "window_start", "window_end", "count")


def sensor_window_summary(spark: SparkSession, root: str,
                          size_ms: int = 60_000) -> DataFrame:
    """Count, min, max, sum and mean per sensor and one-minute window."""
    df = distinct_records(_valued(spark, root, "seq", "id", "ts", "vc"), "sensor_readings")
    w = windows.with_event_window(df, "ts", size_ms)
    return (w.groupBy("id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("vc").alias("vc_min"),
                 F.max("vc").alias("vc_max"),
                 F.sum(F.col("vc").cast("bigint")).alias("vc_sum"))
            .withColumn("vc_avg", F.col("vc_sum") / F.col("readings")))


def tumbling_collect_all(spark: SparkSession, root: str) -> DataFrame:
    """All readings of each 5 s arrival-time window, across sensors, as a
    sorted list of ``seq``."""
    df = distinct_records(_readings(spark, root, "seq", "arrived_at"), "sensor_readings")
    w = windows.with_arrival_window(df, "arrived_at", "5 seconds")
    return (w.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.array_sort(F.collect_list("seq")).alias("seqs")))


def _collect(spark: SparkSession, root: str, slide: str | None) -> DataFrame:
    df = distinct_records(_readings(spark, root, "seq", "id", "vc", "arrived_at"),
                          "sensor_readings")
    w = windows.with_arrival_window(df, "arrived_at", "5 seconds", slide)
    return (w.groupBy("id", "window_start", "window_end")
            .agg(windows.ordered_list("vc", "seq").alias("vcs")))


def tumbling_collect(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 5 s arrival-time window, the values in arrival order."""
    return _collect(spark, root, None)


def sliding_collect(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, values in 5 s arrival-time windows starting every 4 s."""
    return _collect(spark, root, "4 seconds")


def window_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 5 s arrival-time window, the 64-bit sum of values."""
    df = distinct_records(_valued(spark, root, "seq", "id", "vc", "arrived_at"),
                          "sensor_readings")
    w = windows.with_arrival_window(df, "arrived_at", "5 seconds")
    return (w.groupBy("id", "window_start", "window_end")
            .agg(F.sum(F.col("vc").cast("bigint")).alias("vc_sum")))


def window_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and 5 s arrival-time window, the mean value."""
    df = distinct_records(_valued(spark, root, "seq", "id", "vc", "arrived_at"),
                          "sensor_readings")
    w = windows.with_arrival_window(df, "arrived_at", "5 seconds")
    return (w.groupBy("id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("readings"),
                 (F.sum(F.col("vc").cast("bigint")) / F.count(F.lit(1))).alias("vc_avg")))


# --- watermarks ---------------------------------------------------------------

def bounded_disorder_watermark(spark: SparkSession, root: str,
                               delay_ms: int = 5_000) -> DataFrame:
    """Each reading with its event time and the watermark after it."""
    df = _readings(spark, root, "seq", "id", "ts")
    out = et.with_arrival_watermark(df, "seq", "ts", delay_ms, inclusive=True,
                                    dedupe_on=["seq"])
    return out.select("seq", "id", "ts", event_time("ts").alias("event_time"),
                      "watermark")


def lateness_audit(spark: SparkSession, root: str, delay_ms: int = 5_000) -> DataFrame:
    """Each reading with the watermark in force on arrival and its lateness."""
    df = _readings(spark, root, "seq", "id", "ts")
    out = et.with_arrival_watermark(df, "seq", "ts", delay_ms, dedupe_on=["seq"])
    return out.select("seq", "id", "ts", "watermark",
                      (F.col("watermark") - F.col("ts")).alias("behind_ms"),
                      F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False))
                      .alias("late"))


def monotonic_window_count(spark: SparkSession, root: str,
                           size_ms: int = 5_000) -> DataFrame:
    """Per sensor and 5 s window, readings not behind the latest time seen."""
    df = _readings(spark, root, "seq", "id", "ts")
    out = et.with_arrival_watermark(df, "seq", "ts", 0, dedupe_on=["seq"])
    return et.count_kept_per_window(out, ["id"], "ts", size_ms).select(
        "id", "window_start", "window_end", "count")


def marker_closed_windows(spark: SparkSession, root: str,
                          size_ms: int = 5_000, marker: str = MARKER_ID) -> DataFrame:
    """Per sensor and 5 s window, counts of windows that marker records
    (the only records that move time) have closed."""
    df = _readings(spark, root, "seq", "id", "ts")
    is_marker = F.col("id") == F.lit(marker)
    out = et.with_arrival_watermark(df, "seq", F.when(is_marker, F.col("ts")), 0,
                                    dedupe_on=["seq"])
    final = df.where(is_marker).agg(F.max("ts")).first()[0]
    counts = et.count_kept_per_window(out.where(~is_marker), ["id"], "ts", size_ms)
    if final is None:
        return counts.limit(0).select("id", "window_start", "window_end", "count")
    closed = counts.where((F.col("window_end") - 1) <= F.lit(final - 1))
    return closed.select("id", "window_start", "window_end", "count")


# --- control lookup -----------------------------------------------------------

def control_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each reading labelled by the latest control value in force at its time."""
    data = distinct_records(_readings(spark, root, "seq", "id", "ts", "vc"),
                            "sensor_readings")
    controls = distinct_records(read_table(spark, root, "control_events"),
                                "control_events")
    labelled = label_by_latest_control(data, controls)
    return labelled.select("seq", "id", "ts", "vc", "control_seq", "label")


# --- timers and approximate aggregates -------------------------------------------

def delayed_emit(spark: SparkSession, root: str, delay_seconds: int = 10) -> DataFrame:
    """An arrival row per reading and a follow-up 10 s of processing time
    later, one per sensor and arrival instant."""
    df = distinct_records(_readings(spark, root, "seq", "id", "arrived_at"),
                          "sensor_readings")
    return timers.delayed_emit(df, "id", "arrived_at", delay_seconds)


def approx_vc_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per sensor and hour."""
    df = distinct_records(_valued(spark, root, "seq", "id", "ts", "vc"), "sensor_readings")
    w = windows.with_event_window(df, "ts", 3_600_000)
    q = F.percentile_approx("vc", [0.5, 0.95], accuracy)
    return (w.groupBy("id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("id", "window_start", "window_end", "readings",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def sensor_outages(spark: SparkSession, root: str, silence_ms: int = 600_000) -> DataFrame:
    """Times in which a sensor sent nothing for more than ``silence_ms``; the last
    one stays open if the sensor is still silent when the feed ends.

    No outage fits between two readings of one slot of ``silence_ms``, so only the
    first and last reading of each slot are compared.
    """
    readings = _readings(spark, root, "id", "ts")
    feed_end = readings.agg(F.max("ts")).first()[0]
    slots = readings.groupBy("id", bucket_start("ts", silence_ms).alias("slot")) \
        .agg(F.min("ts").alias("first"), F.max("ts").alias("silent_from"))
    until = F.lead("first").over(Window.partitionBy("id").orderBy("slot"))
    end = F.coalesce("silent_until", F.lit(feed_end).cast("bigint"))
    return slots.select("id", "silent_from", until.alias("silent_until")) \
        .withColumn("silent_ms", end - F.col("silent_from")).where(F.col("silent_ms") > silence_ms)


def level_alarms(spark: SparkSession, root: str, raise_at: int = 80, clear_below: int = 60) -> DataFrame:
    """Each sensor's high-water alarms, from the reading that raised one to the one that cleared it.

    Faults and spikes, values outside 0 to 99, are skipped."""
    raw = _readings(spark, root, "seq", "id", "ts", "vc").where(F.col("vc").between(0, 99))
    found = threshold_alarms(distinct_records(raw, "sensor_readings"), "id", ["ts", "seq"], "vc",
                             raise_at, clear_below, range_chunk(raw, "ts"))
    return found.select("id", F.col("raised.seq").alias("raised_seq"), F.col("raised.ts").alias("raised_at"),
                        F.col("cleared.ts").alias("cleared_at"), F.col("peak").alias("peak_vc"), "readings")
