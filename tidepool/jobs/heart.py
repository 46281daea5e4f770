"""Heart-patient jobs over a folder with ``heart_patients``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans import heart
from tidepool.sources.tables import read_table


def patients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "heart_patients").select(*heart.HEART_COLUMNS)


def heart_status(spark: SparkSession, folder: str) -> DataFrame:
    return heart.status(patients(spark, folder))


def heart_complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return heart.complete_rows(patients(spark, folder))


def heart_gaps_as_null(spark: SparkSession, folder: str) -> DataFrame:
    return heart.gaps_as_null(patients(spark, folder))


def heart_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    return heart.gap_fill(patients(spark, folder))


def heart_disease_risk(spark: SparkSession, folder: str) -> DataFrame:
    return heart.disease_risk(patients(spark, folder))


def heart_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return heart.correlations(patients(spark, folder))
