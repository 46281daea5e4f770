"""Character-table jobs over a folder with ``characters``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans import characters as ch
from tidepool.sources.delimited import read_delimited, write_delimited
from tidepool.sources.tables import read_text_table
from tidepool.sources.zones import work_path


def typed(spark: SparkSession, folder: str) -> DataFrame:
    return ch.characters_typed(read_text_table(spark, folder, "characters", ch.CHARACTER_COLUMNS))


def characters_typed(spark: SparkSession, folder: str) -> DataFrame:
    return typed(spark, folder)


def character_columns_by_position(spark: SparkSession, folder: str) -> DataFrame:
    return ch.columns_by_position(typed(spark, folder))


def characters_upper_names(spark: SparkSession, folder: str) -> DataFrame:
    return ch.upper_names(typed(spark, folder))


def characters_with_constant(spark: SparkSession, folder: str) -> DataFrame:
    return ch.with_new_constant(typed(spark, folder))


def hair_missing_flags(spark: SparkSession, folder: str) -> DataFrame:
    return ch.hair_missing_flags(typed(spark, folder))


def character_height_fix(spark: SparkSession, folder: str) -> DataFrame:
    return ch.height_fix(typed(spark, folder))


def extreme_height_characters(spark: SparkSession, folder: str) -> DataFrame:
    return ch.extreme_heights(typed(spark, folder))


def characters_missing_hair(spark: SparkSession, folder: str) -> DataFrame:
    return ch.missing_hair(typed(spark, folder))


def fill_character_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return ch.fill_gaps(typed(spark, folder))


def impute_height_mean(spark: SparkSession, folder: str) -> DataFrame:
    return ch.impute_height(typed(spark, folder))


def character_means(spark: SparkSession, folder: str) -> DataFrame:
    return ch.means(typed(spark, folder))


def character_maxima(spark: SparkSession, folder: str) -> DataFrame:
    return ch.maxima(typed(spark, folder))


def character_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ch.distinct_per_column(typed(spark, folder))


def colour_pairs_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return ch.colour_pairs(typed(spark, folder))


def colour_pairs_repeated(spark: SparkSession, folder: str) -> DataFrame:
    return ch.colour_pairs_repeated(typed(spark, folder))


def colour_pairs_csv_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the distinct colour pairs as CSV with a header to a fresh folder
    (inside the shared work folder unless ``target`` is given) and read them back."""
    path = target or work_path(spark, "exports", "colour_pairs", uuid.uuid4().hex)
    write_delimited(ch.colour_pairs(typed(spark, folder)), path)
    return read_delimited(spark, path, sep=",", schema="hair_color string, skin_color string", multi_line=True)


def character_status(spark: SparkSession, folder: str) -> DataFrame:
    return ch.status(typed(spark, folder))


def character_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ch.numeric_profile(typed(spark, folder))


def character_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return ch.category_frequencies(typed(spark, folder))


def characters_by_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    return ch.by_birth_year(typed(spark, folder))


def first_characters(spark: SparkSession, folder: str) -> DataFrame:
    return ch.first_rows(typed(spark, folder))


def last_characters(spark: SparkSession, folder: str) -> DataFrame:
    return ch.last_rows(typed(spark, folder))


def heights_in_metres(spark: SparkSession, folder: str) -> DataFrame:
    return ch.heights_in_metres(typed(spark, folder))


def character_labels(spark: SparkSession, folder: str) -> DataFrame:
    return ch.labels(typed(spark, folder))
