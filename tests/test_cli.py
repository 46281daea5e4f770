"""The command line lists jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from tidepool.__main__ import available, main


def test_lists_report_jobs():
    jobs = available()
    assert "top_airlines" in jobs and "aviation_load" in jobs and "movement_extracts" not in jobs


def test_writes_a_result(spark, small, scratch):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir=scratch), "top")
    assert main(["top_airlines", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
