"""The catalogue of named batch jobs, for the command line and the tests.

Every job is a function ``(spark, input_folder, **parameters) -> DataFrame``.
Streaming jobs, which also need output and checkpoint folders, are in
:mod:`tidemark.streaming.jobs`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import bus, clicks, lines, payments, sensors, site, text

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    # page views and purchases
    "sliding_url_count": clicks.sliding_url_count,
    "window_top_n_all": clicks.window_top_n_all,
    "window_top_n": clicks.window_top_n,
    "window_join": clicks.window_join,
    "interval_join": clicks.interval_join,
    "interval_join_reverse": clicks.interval_join_reverse,
    "top_urls_before_purchase": clicks.top_urls_before_purchase,
    "split_views_by_user": clicks.split_views_by_user,
    "co_map_merge": clicks.co_map_merge,
    "late_arrivals_per_window": clicks.late_arrivals_per_window,
    "bucket_url_count": clicks.bucket_url_count,
    "approx_distinct_users_per_window": clicks.approx_distinct_users_per_window,
    "approx_top_urls": clicks.approx_top_urls,
    "periodic_view_report": clicks.periodic_view_report,
    "user_sessions": site.user_sessions,
    "checkout_funnel": site.checkout_funnel,
    "revenue_by_last_view": site.revenue_by_last_view,
    "hourly_site_report": site.hourly_site_report,
    # sensor readings
    "map_square": sensors.map_square,
    "flat_map_powers": sensors.flat_map_powers,
    "filter_even": sensors.filter_even,
    "key_by_parity": sensors.key_by_parity,
    "rolling_sum": sensors.rolling_sum,
    "rolling_min": sensors.rolling_min,
    "rolling_max": sensors.rolling_max,
    "rolling_max_by": sensors.rolling_max_by,
    "keyed_running_total": sensors.keyed_running_total,
    "lane_running_total": sensors.lane_running_total,
    "count_flush": sensors.count_flush,
    "event_time_count": sensors.event_time_count,
    "sensor_window_summary": sensors.sensor_window_summary,
    "tumbling_collect_all": sensors.tumbling_collect_all,
    "tumbling_collect": sensors.tumbling_collect,
    "sliding_collect": sensors.sliding_collect,
    "window_reduce": sensors.window_reduce,
    "window_avg": sensors.window_avg,
    "bounded_disorder_watermark": sensors.bounded_disorder_watermark,
    "lateness_audit": sensors.lateness_audit,
    "monotonic_window_count": sensors.monotonic_window_count,
    "marker_closed_windows": sensors.marker_closed_windows,
    "control_lookup": sensors.control_lookup,
    "delayed_emit": sensors.delayed_emit,
    "sensor_outages": sensors.sensor_outages,
    "level_alarms": sensors.level_alarms,
    "approx_vc_quantiles": sensors.approx_vc_quantiles,
    # raw sensor lines
    "parse_sensor_lines": lines.parse_sensor_lines,
    "route_sensor_lines": lines.route_sensor_lines,
    "union_streams": lines.union_streams,
    "late_drop_count": lines.late_drop_count,
    "quarantined_lines": lines.quarantined_lines,
    # text files
    "tokenize_lines": text.tokenize_lines,
    "batch_word_count": text.batch_word_count,
    "word_count_space_split": text.word_count_space_split,
    "running_word_count": text.running_word_count,
    # payments
    "reconcile_payments": payments.reconcile_payments,
    "reconciliation_summary": payments.reconciliation_summary,
    # message bus
    "kafka_text_source": bus.kafka_text_source,
    "kafka_json_source": bus.kafka_json_source,
    "kafka_buy_counts": bus.kafka_buy_counts,
    "kafka_json_producer": bus.kafka_json_producer,
    "kafka_producer_rejects": bus.kafka_producer_rejects,
    "quarantined_buys": bus.quarantined_buys,
}

# Jobs whose output is written partitioned by a column, one folder per value.
PARTITION_OUTPUT: dict[str, str] = {
    "split_views_by_user": "route",
    "route_sensor_lines": "route",
}


def run(spark: SparkSession, name: str, input_dir: str, **params) -> DataFrame:
    return JOBS[name](spark, input_dir, **params)
