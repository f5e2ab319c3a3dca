"""The streaming jobs that close windows or settle keys, run by name, stopped and
run again on files that land later, give the rows of the batch jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tables import duck, rows_of_duck, rows_of_spark
from tidemark.plans import reference_sql
from tidemark.plans.catalog import JOBS
from tidemark.sources.tables import read_table
from tidemark.streaming.jobs import STREAM_JOBS


@pytest.mark.parametrize("job, table", [
    ("late_drop_count", "sensor_lines"),
    ("reconcile_payments", "payment_events"),
    ("marker_closed_windows", "sensor_readings")])
def test_job_resumes_and_equals_batch(spark, small_dir, tmp_path, job, table):
    rows = read_table(spark, small_dir, table)
    middle = rows.approxQuantile("seq", [0.5], 0.01)[0]
    landing, output = str(tmp_path / "landing"), str(tmp_path / "output")
    for part, ended in ((F.col("seq") <= middle, 0), (F.col("seq") > middle - 20, 1)):
        rows.where(part).coalesce(1).write.mode("append").parquet(landing)
        STREAM_JOBS[f"{job}_stream"](spark, landing, output, ended=ended)
    final = spark.read.parquet(f"{output}/final")
    assert rows_of_spark(final) == rows_of_spark(JOBS[job](spark, small_dir).select(final.columns))


def test_mean_levels_resume_and_equal_sql(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "sensor_readings")
    for part in (F.col("seq") <= 500, F.col("seq") > 480):
        rows.where(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        STREAM_JOBS["hourly_mean_levels"](spark, str(tmp_path / "landing"), str(tmp_path / "output"), ended=1)
    columns, want = rows_of_duck(duck(small_dir), reference_sql("hourly_mean_levels"))
    assert rows_of_spark(spark.read.parquet(str(tmp_path / "output/final")).select(columns)) == want and want


@pytest.mark.parametrize("job", ["running_aggregate_stream", "count_flush_stream"])
def test_keyed_state_follows_deduplication(spark, small_dir, tmp_path, job):
    rows = read_table(spark, small_dir, "sensor_readings").where("seq % 5 = 0")
    rows.coalesce(1).write.parquet(str(tmp_path / "landing"))
    STREAM_JOBS[job](spark, str(tmp_path / "landing"), str(tmp_path / "output"))
    written = spark.read.parquet(str(tmp_path / "output/result"))
    assert written.count() > 0
    if job == "running_aggregate_stream":
        assert written.count() == rows.where("vc is not null").select("seq").distinct().count()
