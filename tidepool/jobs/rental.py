"""Rental jobs over a folder with ``rental_listings`` and ``state_georef``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans import rental as rt
from tidepool.sources.tables import read_text_table


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_table(spark, folder, "rental_listings", rt.LISTING_COLUMNS)


def states(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_table(spark, folder, "state_georef", rt.STATE_COLUMNS)


def rentals(spark: SparkSession, folder: str) -> DataFrame:
    return rt.clean_rentals(listings(spark, folder), states(spark, folder))


def clean_rentals(spark: SparkSession, folder: str) -> DataFrame:
    return rentals(spark, folder)


def well_rated_non_gasoline(spark: SparkSession, folder: str) -> DataFrame:
    return rt.well_rated_non_gasoline(rentals(spark, folder))


def states_fewest_rentals(spark: SparkSession, folder: str) -> DataFrame:
    return rt.states_fewest_rentals(rentals(spark, folder))


def unmatched_rental_states(spark: SparkSession, folder: str) -> DataFrame:
    return rt.unmatched_rental_states(listings(spark, folder), states(spark, folder))


def rentals_by_state_fuel(spark: SparkSession, folder: str) -> DataFrame:
    return rt.rentals_by_state_fuel(rentals(spark, folder))


def rentals_by_make_year(spark: SparkSession, folder: str) -> DataFrame:
    return rt.rentals_by_make_year(rentals(spark, folder))


def state_listing_share(spark: SparkSession, folder: str) -> DataFrame:
    return rt.state_listing_share(rentals(spark, folder))


def owner_fleets(spark: SparkSession, folder: str) -> DataFrame:
    return rt.owner_fleets(listings(spark, folder))
