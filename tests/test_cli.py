"""The command-line entry point writes a job's result where it is told."""

from __future__ import annotations

import os
import tempfile

from tidemark.__main__ import main


def test_batch_job_writes_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="tidemark-cli-"), "rolling_sum")
    assert main(["rolling_sum", "--input", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["seq", "id", "ts", "vc_sum"]
