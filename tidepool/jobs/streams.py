"""Streaming jobs over a landing folder holding the movement extract files.

Each landing folder has its own checkpoint and output under the shared work
folder, so running a job again resumes from its saved progress: files already
processed add nothing, and newly landed files are processed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans.loads import landing_key
from tidepool.streaming import movements
from tidepool.sources.zones import work_path


def flight_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    base = work_path(spark, "streams", "flights", landing_key(folder))
    return movements.run_flight_stream(spark, folder, f"{base}/table", f"{base}/checkpoint")


def airport_daily_traffic_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = work_path(spark, "streams", "daily_departures", landing_key(folder))
    return movements.run_daily_traffic_stream(spark, folder, f"{base}/table", f"{base}/checkpoint")
